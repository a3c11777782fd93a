"""Test segmentation review, work list heatmaps and cross-level patch extraction against whole-image references."""

from __future__ import annotations

from dataclasses import replace
from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F

from slideloom.cli import main
from slideloom.operators.levels import build_next_level
from slideloom.plans.work_list import (
    WorkListOptions,
    process_work_list,
    initialise_work_list,
)
from slideloom.queries import attention, images
from slideloom.sources.csv_files import read_process_list
from slideloom.sources.slide_store import SlideStore
from slideloom.sources.tables import append_table, read_table, read_tables
from slideloom.sources.versions import VersionedFolder
from tests.brute_force import geometry, networks, pixels, work_list
from tests.helpers import collect_tuples, assert_rows_equal, read_csv_rows


def _regions_to_contours(regions, downsample):
    def trace_ring(region, hole=None):
        return [
            {"x": x * downsample, "y": y * downsample}
            for x, y in pixels.follow_border(region.pixels, hole)
        ]

    return [
        SimpleNamespace(
            contour_no=contour_no,
            ring=trace_ring(region),
            holes=[trace_ring(region, hole) for hole in region.kept],
        )
        for contour_no, region in regions.items()
    ]


def _rasterize_rings(rings, image):
    width, (h, w, _) = max(50 // image.d, 1), image.pixels.shape
    offsets = [
        (dx, dy)
        for dx in range(-width, width)
        for dy in range(-width, width)
        if np.hypot(dx, dy) <= width / 2
    ]
    points = {
        (x + dx, y + dy)
        for ring in rings
        for x, y in geometry.scale_vertices(ring, image.d)
        for dx, dy in offsets
    }
    return {(x, y) for x, y in points if 0 <= x < w and 0 <= y < h}


def test_review_segmentation(spark, data_dir):
    expected = []
    default_result = SimpleNamespace(status="not_waiting", regions=None)
    for slide_id, image in pixels.images(data_dir).items():
        initial_regions = dict(
            enumerate(
                pixels.regions(pixels.slide_components(data_dir)[slide_id], image.d)
            )
        )
        result = work_list.segmented(data_dir).get(slide_id, default_result)
        final_regions = initial_regions if result.regions is None else result.regions
        contours = _regions_to_contours(final_regions, image.d)
        holes = [hole for contour in contours for hole in contour.holes]
        blue_pixels = _rasterize_rings(holes, image)
        green_pixels = (
            _rasterize_rings([contour.ring for contour in contours], image)
            - blue_pixels
        )
        n_pixels = sum(len(region.pixels) for region in final_regions.values())
        expected.append(
            (
                slide_id,
                result.status,
                len(initial_regions),
                len(final_regions),
                len(holes),
                n_pixels,
                len(green_pixels),
                len(blue_pixels),
            )
        )
    assert_rows_equal(images.review_segmentation(spark, data_dir), expected)


def test_ledger_edit_reprocesses_only_edited_slide(spark, awkward_dir, tmp_path):
    entries_df, slides_df, tiles_df = read_tables(
        spark, awkward_dir, "process_list", "slides", "slide_tiles"
    )
    options = WorkListOptions(stitch=False, preview=False)

    def run_work_list(work_list_df, subdir):
        ledger_df = process_work_list(
            work_list_df, slides_df, tiles_df, f"{tmp_path}/{subdir}", options
        )
        saved_df = read_process_list(
            spark, VersionedFolder(spark, f"{tmp_path}/{subdir}/ledger").latest()
        )
        return (
            ledger_df,
            saved_df,
            sorted(
                collect_tuples(SlideStore(spark, f"{tmp_path}/{subdir}/patches").read())
            ),
        )

    first_ledger_df, saved_df, original_patches = run_work_list(entries_df, "used")
    metadata_cols = ("slide_name", "label", "x1", "y1", "x2", "y2")
    latest_entries = work_list.get_latest_entries(awkward_dir).values()
    assert_rows_equal(
        saved_df.select(*metadata_cols),
        [
            tuple(getattr(entry, name) for name in metadata_cols)
            for entry in latest_entries
        ],
    )

    target = first_ledger_df.orderBy(F.desc("n_patches")).first()
    threshold = F.when(F.col("slide_name") == target.slide_name, 250).otherwise(
        F.col("sthresh")
    )
    uses_otsu = F.col("use_otsu") & (F.col("slide_name") != target.slide_name)
    edited_df = entries_df.withColumns({"sthresh": threshold, "use_otsu": uses_otsu})
    second_ledger_df, _, updated_patches = run_work_list(edited_df, "used")
    assert_rows_equal(
        second_ledger_df.filter("status = 'processed'").select("slide_id"),
        [(target.slide_id,)],
    )
    assert original_patches != updated_patches == run_work_list(edited_df, "fresh")[2]


def test_malformed_cell_invalidates_one_slide_and_preserves_all_entries(
    spark, awkward_dir, tmp_path
):
    slides_df, tiles_df = read_tables(spark, awkward_dir, "slides", "slide_tiles")
    tiles_df = tiles_df.filter("slide_id IN ('s0', 's1', 's2', 's3', 's4')")
    output_dir = f"{tmp_path}/work"
    initialise_work_list(tiles_df, output_dir)
    # The malformed values, including the letter O in place of a zero, are intentional test data.
    edited_csv = "slide_id,process,sthresh,use_otsu,seg_secs\ns0.svs,1,1O,,\ns1.svs,1,10,,soon\ns2.svs,0,,maybe,\n"
    (tmp_path / "edited.csv").write_text(edited_csv)
    options = WorkListOptions(patch=False, stitch=False, preview=False)
    ledger_df = process_work_list(
        read_process_list(spark, f"{tmp_path}/edited.csv"),
        slides_df,
        tiles_df,
        output_dir,
        options,
    )
    assert_rows_equal(
        ledger_df.select("slide_id", "status"), [("s0", "invalid"), ("s1", "processed")]
    )
    saved_rows = read_csv_rows(VersionedFolder(spark, f"{output_dir}/ledger").latest())
    saved_values = sorted(
        (row["slide_id"], row["sthresh"], row["use_otsu"]) for row in saved_rows
    )
    assert saved_values[:3] == [
        ("s0", "1O", "false"),
        ("s1", "10", "false"),
        ("s2", "", "maybe"),
    ]
    assert saved_values[3:] == [("s3", "8", "false"), ("s4", "8", "false")]


def _compute_patch_attention(data_dir, weights, image, contours, step, shift, size=256):
    corners = [
        xy
        for contour in contours
        for xy in geometry.corners(contour, "four_pt_hard", (step, step), size, shift)
    ]
    patches = [pixels.crop_patch(image, *corner, size) for corner in corners]
    return corners, (
        networks.attention_forward(weights, networks.encode(data_dir, patches))
        if corners
        else None
    )


def _compute_heatmap_stats(data_dir, image, contours):
    weights = networks.weights(data_dir, "subtype_multi")
    (coarse_corners, coarse_output), (dense_corners, dense_output) = (
        _compute_patch_attention(data_dir, weights, image, contours, *grid)
        for grid in ((256, 48), (128, 64))
    )
    if not coarse_corners:
        return 0, None, None, 0, 0, None
    y_hat = coarse_output.logits.argmax()
    scores = dense_output.attention[:, y_hat] if dense_output else []
    percentiles = [
        networks.percentile(score, coarse_output.attention[:, y_hat], 1e-9)
        for score in scores
    ]
    scored_patches = [
        (*corner, percentile / 100)
        for corner, percentile in zip(dense_corners, percentiles, strict=True)
    ]
    counts, heatmap = pixels.heat_grid(image.pixels.shape[:2], image.d, scored_patches)
    covered_values = heatmap[(counts > 0) & pixels.contour_mask(image, contours)]
    prediction = (
        networks.CLASSES["subtype"][y_hat],
        networks.softmax(coarse_output.logits)[y_hat],
    )
    return (
        len(coarse_corners),
        *prediction,
        len(dense_corners),
        len(covered_values),
        covered_values.mean() if len(covered_values) else None,
    )


def test_create_listed_heatmaps(spark, data_dir):
    class_names = dict(zip("012", networks.CLASSES["subtype"], strict=True)) | {
        None: "Unspecified"
    }
    entries = work_list.get_latest_entries(data_dir)
    expected = []
    for slide_id, result in work_list.segmented(data_dir, "vis_level").items():
        stats, label = [None] * 7, entries[slide_id].label
        if result.status == "processed":
            image = pixels.images(data_dir)[slide_id]
            stats = len(result.regions), *_compute_heatmap_stats(
                data_dir, image, _regions_to_contours(result.regions, image.d)
            )
        expected.append(
            (slide_id, result.status, class_names.get(label, label), *stats)
        )
    assert_rows_equal(attention.create_listed_heatmaps(spark, data_dir), expected)


def extract_patches_across_levels(data_dir):
    """Segment tissue in each image at half resolution and yield patches cropped from the original image."""
    for slide_id, image in pixels.images(data_dir).items():
        (h, w), downsample = np.floor_divide(image.pixels.shape[:2], 2), 2 * image.d
        coarse_image = np.floor(
            image.pixels[: 2 * h, : 2 * w].reshape(h, 2, w, 2, 3).mean(axis=(1, 3))
            + 0.5
        )
        regions = (
            pixels.regions(
                pixels.find_components(pixels.tissue_mask(coarse_image)), downsample
            )
            if h and w
            else []
        )
        for contour_no, corner in (
            (n, xy)
            for n, region in enumerate(regions)
            for xy in pixels.region_patch_corners(region, downsample)
        ):
            patch = pixels.crop_patch(image, *corner)
            if (
                pixels.saturation(patch).mean() >= 5
                and patch.mean(axis=(0, 1)).max() >= 50
            ):
                yield slide_id, contour_no, *corner, len(patch), patch.tobytes()


def test_segments_and_extracts_patches_at_different_pyramid_levels(
    spark, data_dir, tmp_path
):
    fine_tiles_df = read_table(spark, data_dir, "slide_tiles")
    append_table(fine_tiles_df, str(tmp_path), "slide_tiles")
    append_table(build_next_level(fine_tiles_df), str(tmp_path), "slide_levels")
    main(["cut", "--data", str(tmp_path), "--output", f"{tmp_path}/cut"])
    assert_rows_equal(
        SlideStore(spark, f"{tmp_path}/cut/pictures").read(),
        extract_patches_across_levels(data_dir),
    )
    sizes = [
        (slide_id, *np.floor_divide(image.pixels.shape[:2], 2))
        for slide_id, image in pixels.images(data_dir).items()
    ]
    previews_df = (
        SlideStore(spark, f"{tmp_path}/cut/previews")
        .read()
        .select("slide_id", "level_h", "level_w")
    )
    assert {size for size in sizes if all(size[1:])} <= set(collect_tuples(previews_df))
