"""Tests for scan ingestion, file listing, encoders and settings files."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from slideloom.operators.manifest import find_slides
from slideloom.operators.patching import PatchGrid, contours_to_patches
from slideloom.plans.catalogue import ingest_scans
from slideloom.plans.heatmaps import HeatmapSettings, PatchSampleSpec
from slideloom.plans.tissue import store_features, store_patches, store_scan_features
from slideloom.plans.work_list import validate_slides
from slideloom.presets import DEFAULT_PRESET
from slideloom.runtime import create_local_df
from slideloom.settings import load_settings
from slideloom.sources import listing
from slideloom.sources.tables import read_levels, read_table, read_tables
from tests.brute_force import pixels
from tests.helpers import collect_tuples, assert_rows_equal, group_by_slide


class _ArrayScan:
    """Fake scan reader backed by a NumPy file holding one pyramid level at 32x downsampling."""

    def __init__(self, path):
        self.level = np.load(path)
        h, w, _ = self.level.shape
        self.level_dimensions = (
            [(32 * w, 32 * h), (w, h), (w // 4, h // 4)]
            if w > 1
            else [(20_000, 20_000)]
        )

    def read_region(self, location, level, size):
        if level == 2:
            return self.level[::4, ::4][: size[1], : size[0]]
        if location[0] and not self.level.any():
            raise RuntimeError("made-up corrupt tile")
        scale = {0: 32, 1: 1}[level]
        region = self.level[location[1] // 32 :, location[0] // 32 :][
            : size[1] // scale, : size[0] // scale
        ]
        return region.repeat(scale, axis=0).repeat(scale, axis=1)

    def close(self):
        del self.level


def test_ingest_scans_writes_dataset_tables(spark, tmp_path):
    rgba = np.random.default_rng(0).integers(256, size=(70, 2100, 4), dtype=np.uint8)
    np.save(tmp_path / "a.npy", rgba)
    files = [
        ("a", f"{tmp_path}/a.npy"),
        ("a", f"{tmp_path}/copy/a.npy"),
        ("lost", f"{tmp_path}/lost.npy"),
    ]
    ingest_scans(
        create_local_df(spark, files, "slide_id string, full_path string"),
        str(tmp_path),
        _ArrayScan,
    )
    entries, slides, tiles = read_tables(
        spark, str(tmp_path), "process_list", "slides", "slide_tiles"
    )
    assert (pixels.assemble_tiles(tiles.collect()) == rgba[..., :3]).all()
    statuses = validate_slides(entries, slides, tiles, DEFAULT_PRESET).select(
        "slide_id", "status"
    )
    assert_rows_equal(statuses, [("a", "processed"), ("lost", "no_image")])


def test_invalid_scans_are_quarantined_and_rerun_is_incremental(spark, tmp_path):
    valid_image = np.random.default_rng(1).integers(
        256, size=(8, 80, 3), dtype=np.uint8
    )
    scans = {
        "good": valid_image,
        "corrupt": np.zeros((8, 2100, 3), np.uint8),
        "huge": valid_image[:1, :1],
        "late": valid_image,
    }
    for name, level in scans.items():
        np.save(tmp_path / f"{name}.npy", level)
    files = [(name, f"{tmp_path}/{name}.npy") for name in scans]
    manifest = create_local_df(spark, files, "slide_id string, full_path string")
    for run_manifest in (manifest.filter("slide_id != 'late'"), manifest):
        failures = ingest_scans(
            run_manifest, str(tmp_path), _ArrayScan, downsamples=(64, 128)
        )

    reasons = [
        ("corrupt", "tiles", "RuntimeError: made-up corrupt tile"),
        ("huge", "levels", "level 0 is too large"),
    ]
    assert_rows_equal(failures, [(*reason, 2) for reason in reasons])
    assert [
        table.count()
        for table in read_tables(spark, str(tmp_path), "slides", "process_list")
    ] == [4, 4]
    for level, expected in ((1, valid_image), (2, valid_image[::4, ::4])):
        tiles = group_by_slide(read_levels(spark, str(tmp_path), level).collect())
        assert tiles.keys() == {"good", "late"}
        assert all(
            np.array_equal(pixels.assemble_tiles(slide_tiles), expected)
            for slide_tiles in tiles.values()
        )


def test_missing_scan_is_ingested_on_retry(spark, tmp_path):
    manifest = create_local_df(
        spark, [("a", f"{tmp_path}/a.npy")], "slide_id string, full_path string"
    )
    assert_rows_equal(
        ingest_scans(manifest, str(tmp_path), _ArrayScan).select("stage", "attempts"),
        [("header", 1)],
    )
    np.save(tmp_path / "a.npy", level := np.full((8, 80, 3), 7, np.uint8))
    for _ in range(2):
        assert ingest_scans(manifest, str(tmp_path), _ArrayScan).isEmpty()
    entries, slides, tiles = read_tables(
        spark, str(tmp_path), "process_list", "slides", "slide_tiles"
    )
    assert [table.count() for table in (entries, slides, tiles)] == [1, 1, 2]
    assert (pixels.assemble_tiles(tiles.collect()) == level).all()
    assert_rows_equal(
        validate_slides(entries, slides, tiles, DEFAULT_PRESET).select("status"),
        [("processed",)],
    )


def _build_global_average_pool_model() -> bytes:
    """Build an ONNX model with a single GlobalAveragePool node by encoding its protobuf fields directly."""

    def encode_field(field_number, *parts):
        payload = b"".join(parts)
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_float_tensor(field_number, name):
        return encode_field(
            field_number,
            encode_field(1, name),
            encode_field(2, encode_field(1, b"\x08\x01")),
        )

    node = encode_field(
        1,
        encode_field(1, b"x"),
        encode_field(2, b"y"),
        encode_field(4, b"GlobalAveragePool"),
    )
    graph = encode_field(
        7,
        node,
        encode_field(2, b"g"),
        encode_float_tensor(11, b"x"),
        encode_float_tensor(12, b"y"),
    )
    return b"\x08\x08" + graph + encode_field(8, b"\x10\x0d")


@pytest.mark.parametrize(
    ("name", "text"),
    [
        (
            "run.json",
            '{"fold": 3, "style": {"alpha": 0.9}, "samples": [{"name": "few", "k": 2}]}',
        ),
        ("run.toml", 'fold = 3\nstyle.alpha = 0.9\n[[samples]]\nname = "few"\nk = 2'),
        ("run.yaml", "fold: 3\nstyle: {alpha: 0.9}\nsamples:\n  - {name: few, k: 2}"),
    ],
)
def test_overrides_take_precedence_over_settings_file(tmp_path, name, text):
    if name.endswith(".yaml"):
        pytest.importorskip("yaml")
    (tmp_path / name).write_text(text)
    settings = load_settings(
        HeatmapSettings(), f"{tmp_path}/{name}", ["fold=4", "style.colour_map=coolwarm"]
    )
    assert (settings.fold, settings.style.alpha, settings.style.colour_map) == (
        4,
        0.9,
        "coolwarm",
    )
    assert settings.samples == (PatchSampleSpec("few", k=2),)


def test_example_settings_file_is_valid():
    example_path = Path(__file__).parents[1] / "examples" / "heatmaps.toml"
    assert len(load_settings(HeatmapSettings(), str(example_path)).samples) == 2


@pytest.mark.parametrize(
    "override",
    ["folds=1", "style.colour_map=plaid", "style.alpha=2", "encoder.kind=magic"],
)
def test_invalid_settings_are_rejected(override):
    with pytest.raises(ValueError):
        load_settings(HeatmapSettings(), overrides=[override])


def test_centre_shift_increases_with_grid_overlap():
    grids = [PatchGrid.overlapping(overlap) for overlap in (0.0, 0.25, 0.9, 0.95)]
    assert [(grid.step, grid.centre_shift) for grid in grids] == [
        (256, 0.375),
        (192, 0.5),
        (25, 0.5),
        (12, 0.625),
    ]


def test_flat_directory_is_listed_in_bounded_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "PAGE_FILES", 10)
    for n in range(25):
        (tmp_path / f"_{n}.svs").touch()
    batches = listing._scan_directories(
        iter([pa.record_batch({"path": [bytes(tmp_path)]})])
    )
    assert [len(batch) for batch in batches] == [10, 10, 5]


def test_hadoop_uri_listing_is_paginated(spark, tmp_path, monkeypatch):
    for size, name in enumerate(
        ["_a.svs", ".b.svs", "c d%20.svs", "_case/e.svs", "case/deep/f.svs"]
    ):
        (tmp_path / "scans" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "scans" / name).write_bytes(bytes(size))
    # Fake the S3 bucket by mounting a local directory through Hadoop ViewFs.
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set(
        "fs.s3a.impl", "org.apache.hadoop.fs.viewfs.ViewFileSystemOverloadScheme"
    )
    hadoop_conf.set(
        "fs.viewfs.mounttable.bucket.link./scans", (tmp_path / "scans").as_uri()
    )
    monkeypatch.setattr(listing, "PAGE_FILES", 2)
    remote_df, local_df = (
        listing.list_files(spark, f"{root}/scans")
        for root in ("s3a://bucket", tmp_path)
    )
    assert_rows_equal(
        remote_df,
        [
            (path.replace(str(tmp_path), "s3a://bucket"), *rest)
            for path, *rest in collect_tuples(local_df)
        ],
    )
    assert len(remote_df.inputFiles()) == 1 + 3
    slides = find_slides(
        remote_df, listing.normalise_path(spark, "s3a://bucket/scans")
    ).select("case_id", "slide_id")
    assert_rows_equal(
        slides,
        [
            ("_a", "_a"),
            (".b", ".b"),
            ("c d%20", "c d%20"),
            ("_case", "e"),
            ("deep", "f"),
        ],
    )
