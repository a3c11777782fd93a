"""End-to-end tests of job outputs, including that resumed runs match uninterrupted runs."""

from __future__ import annotations

import numpy as np
import pytest
from slideloom.operators.heatmaps import HeatmapStyle
from slideloom.operators.ledger import resolve_settings
from slideloom.operators.manifest import locate_slides
from slideloom.operators.scores import filter_finite_scores
from slideloom.operators.training_logs import get_final_predictions
from slideloom.plans.catalogue import (
    write_resolved_work_list,
    label_cohort,
    migrate_work_list,
    write_manifest,
)
from slideloom.plans.heatmaps import render_scores
from slideloom.plans.inference import infer_work_list
from slideloom.plans.tissue import import_annotations
from slideloom.plans.work_list import WorkListOptions, process_work_list
from slideloom.presets import PRESETS
from slideloom.sources.csv_files import read_manifest, read_process_list
from slideloom.sources.slide_store import SlideStore
from slideloom.sources.tables import read_table, read_tables
from slideloom.sources.versions import VersionedFolder
from slideloom.tasks import SUBTYPE, TUMOR
from tests.brute_force import networks, pixels, work_list
from tests.helpers import (
    collect_tuples,
    assert_rows_equal,
    group_by_slide,
    read_csv_rows,
)


def _stored(spark, folder, table="rows"):
    return SlideStore(spark, str(folder)).read(table)


def _read_stored_images(spark, folder):
    return {
        slide: pixels.assemble_tiles(tiles)
        for slide, tiles in group_by_slide(_stored(spark, folder).collect()).items()
    }


def test_manifest_round_trip(spark, awkward_dir, tmp_path):
    files, labels = read_tables(spark, awkward_dir, "slide_files", "case_labels")
    labelled = write_manifest(files, "/archive/scans", f"{tmp_path}/labelled", labels)
    columns = ["full_path", "case_id", "slide_id", "label"]
    assert_rows_equal(
        read_manifest(spark, f"{tmp_path}/labelled"),
        collect_tuples(labelled.manifest.select(*columns)),
    )
    assert read_manifest(spark, f"{tmp_path}/labelled", files.limit(0)).isEmpty()

    write_manifest(files, "/archive/scans/", f"{tmp_path}/plain")
    rows = read_csv_rows(tmp_path / "plain")
    assert list(rows[0]) == ["case_id", "slide_id", "full_path"]
    assert labelled[1:] == (
        len(rows),
        len({row["case_id"] for row in rows}),
        labelled.manifest.count(),
    )


def test_locate_slides_uses_per_source_root(spark, awkward_dir):
    files, slides = read_tables(spark, awkward_dir, "slide_files", "slides")
    north_slides = slides.filter("source = 'north'").distinct()
    located = locate_slides(
        north_slides, files, slides, "/archive/scans", {"north": "/mnt/north"}
    ).collect()
    assert located and all(
        row.source_path == f"/mnt/north/{row.slide_id}.svs" for row in located
    )


def test_resolved_work_list_round_trips_without_preset(spark, awkward_dir, tmp_path):
    entries = read_table(spark, awkward_dir, "process_list")
    resolved = write_resolved_work_list(entries, f"{tmp_path}/list", PRESETS["biopsy"])
    assert_rows_equal(
        resolve_settings(read_process_list(spark, f"{tmp_path}/list")),
        collect_tuples(resolved),
    )


def test_partial_work_list_is_filled_from_preset(spark, tmp_path):
    (tmp_path / "list.csv").write_text(
        "slide_id,close,use_otsu\r\n007.svs,1,\r\n007.svs,6.0,TRUE\r\n7,,\r\n"
    )
    entries = read_process_list(spark, f"{tmp_path}/list.csv").drop("sthresh")
    settings = resolve_settings(entries, PRESETS["biopsy"]).select(
        "slide_id", "close_size", "use_otsu", "sthresh"
    )
    assert_rows_equal(settings, [("007", 6, True, 15), ("7", 2, False, 15)])


def test_migrated_entries_leave_seg_level_unset(spark, awkward_dir, tmp_path):
    migrate_work_list(
        *read_tables(spark, awkward_dir, "process_list", "slides"), f"{tmp_path}/list"
    )
    written = {
        (row["seg_level"], row["a_h"], row["max_n_holes"], row["contour_fn"])
        for row in read_csv_rows(tmp_path)
    }
    assert written == {("-1", "1.0", "2", "four_pt")}


def test_unmapped_labels_are_reported_and_raise_in_strict_mode(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(ValueError, match="has no class for"):
        label_cohort(
            read_table(spark, awkward_dir, "slides"),
            [TUMOR, SUBTYPE],
            {},
            str(tmp_path),
            strict=True,
        )
    unmapped = {
        (row["task"], row["value"]) for row in read_csv_rows(tmp_path / "unmapped")
    }
    assert unmapped == {
        ("tumor", "Tumor_tissue"),
        ("tumor", ""),
        ("subtype", "subtype_1 "),
    }


def test_unreadable_annotation_files_are_reported_with_reason(
    spark, awkward_dir, tmp_path
):
    import_annotations(
        read_table(spark, awkward_dir, "annotation_files"), str(tmp_path)
    )
    reasons = {
        row["file_path"]: row["reason"]
        for row in read_csv_rows(tmp_path / "unreadable")
    }
    assert reasons.keys() == {f"/marks/{n}.xml" for n in range(4, 14)} | {
        f"/marks/{n}.txt" for n in range(3, 15)
    }
    assert reasons["/marks/5.xml"] == "coordinate '1,5' is not a number"


def test_resumed_work_list_matches_uninterrupted_run(spark, awkward_dir, tmp_path):
    entries, slides, tiles = read_tables(
        spark, awkward_dir, "process_list", "slides", "slide_tiles"
    )

    def run(folder, pending_entries=entries, **options):
        ledger = process_work_list(
            pending_entries,
            slides,
            tiles,
            f"{tmp_path}/{folder}",
            WorkListOptions(**options),
        )
        return {row.slide_id: row for row in ledger.collect()}

    baseline = run("unbroken")
    processed = {slide for slide, row in baseline.items() if row.status == "processed"}
    first_batch = run(
        "pieces", entries.filter("slide_name LIKE 's%'"), patch=False, stitch=False
    ).keys()
    patched = run("pieces", segment=False)
    assert {
        slide
        for slide, row in patched.items()
        if (row.status, row.process) == ("tbp", 1)
    } == processed - first_batch
    resumed = run("pieces")
    assert (
        {slide for slide, row in resumed.items() if row.status == "already_exist"}
        == processed & first_batch
        != processed
    )

    for store in ("patches", "stitches"):
        resumed_df, baseline_df = (
            _stored(spark, tmp_path / folder / store)
            for folder in ("pieces", "unbroken")
        )
        assert_rows_equal(resumed_df, collect_tuples(baseline_df))
    patches = group_by_slide(_stored(spark, tmp_path / "pieces/patches").collect())
    images = pixels.images(awkward_dir)
    expected = {
        slide: pixels.stitch(images[slide], [patch[1:] for patch in patches[slide]])[1]
        for slide in processed
    }
    np.testing.assert_equal(
        _read_stored_images(spark, tmp_path / "pieces/stitches"), expected
    )

    ledger_path = VersionedFolder(spark, f"{tmp_path}/pieces/ledger").latest()
    assert resolve_settings(read_process_list(spark, ledger_path)).isEmpty()
    ledger_rows = [
        row for row in read_csv_rows(ledger_path) if row["slide_id"] in resumed
    ]
    assert all(
        (float(row["seg_secs"]) > 0) == (row["status"] == "processed")
        for row in ledger_rows
    )
    assert baseline["007"].seg_secs > baseline["7"].seg_secs


def test_inference_stores_predicted_branch_and_preserves_existing_attention(
    spark, awkward_dir, tmp_path
):
    tables = read_tables(
        spark, awkward_dir, "process_list", "patch_features", "checkpoints"
    )
    for fold in (0, 1):
        infer_work_list(*tables, SUBTYPE, "subtype_multi", fold, str(tmp_path))
    expected = []
    for row in read_csv_rows(
        f"{VersionedFolder(spark, f'{tmp_path}/results').latest()}/predictions"
    ):
        bag = networks.bags(awkward_dir)[row["slide_id"]]
        output = networks.attention_forward(
            networks.weights(awkward_dir, "subtype_multi"), bag.features
        )
        scores = output.attention[:, output.logits.argmax()]
        expected += [
            (p.patch_id, p.x, p.y, score)
            for p, score in zip(bag.patches, scores, strict=True)
        ]
    assert_rows_equal(
        _stored(spark, tmp_path / "attention").select("patch_id", "x", "y", "score"),
        expected,
    )


def test_heatmap_is_rerendered_when_style_or_scores_change(
    spark, awkward_dir, tmp_path
):
    tiles, contours, scores = read_tables(
        spark, awkward_dir, "slide_tiles", "tissue_contours", "patch_scores"
    )
    tiles, white_style = tiles.filter("slide_id = '007'"), HeatmapStyle(
        white_canvas=True
    )

    def render(grid, style, folder):
        rendered = render_scores(
            filter_finite_scores(scores, grid),
            tiles,
            contours,
            style,
            f"{tmp_path}/{folder}",
        )
        return sorted(collect_tuples(rendered))

    on_slide, on_white = (
        render("coarse", style, "used") for style in (HeatmapStyle(), white_style)
    )
    assert (
        on_slide
        != on_white
        != render("dense", white_style, "used")
        == render("dense", white_style, "fresh")
    )
