"""Decode scan files into the `levels` column of `slides`, into `slide_tiles`, and into patch images.

Executors open the files directly, so the files must be accessible from every executor. The default opener requires
openslide-python; any opener that provides compatible `level_dimensions`, `read_region` and `close` also works.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import closing
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slideloom.functions.pyramid import (
    SEGMENTATION_DOWNSAMPLE,
    best_level,
    is_too_large,
    level_downsample,
)
from slideloom.operators.arrow_rows import Columns, KernelRow, map_rows
from slideloom.operators.blocks import (
    BLOCK_KEY,
    IMAGE_COLUMNS,
    TILE_COLUMNS,
    TILE_SCHEMA,
    get_block_box,
    to_tiles,
    explode_to_blocks,
)
from slideloom.operators.faults import fault_of
from slideloom.operators.lookups import join_lookup
from slideloom.runtime import spread

ScanOpener = Callable[[str], Any]
# Width and height, in pixels, of the block decoded each time a file is opened.
_READ_SIZE = 2048


def open_scan(path: str) -> Any:
    """Open a scan with OpenSlide."""
    import openslide

    return openslide.OpenSlide(path)


def read_headers(manifest: DataFrame, opener: ScanOpener = open_scan) -> DataFrame:
    """Add `levels` to each manifest row from the file at `full_path`. Files that fail to open get a `fault` instead."""

    def read_header(row: KernelRow) -> Columns:
        try:
            with closing(opener(row.full_path)) as scan:
                dimensions, fault = np.array(scan.level_dimensions), None
        except Exception as error:
            dimensions, fault = np.empty((0, 2), int), fault_of(error)
        return {
            "levels": [{"w": dimensions[:, 0], "h": dimensions[:, 1]}],
            "fault": [fault],
        }

    schema = "levels array<struct<w: int, h: int>>, fault string"
    headers = map_rows(
        spread(manifest, "full_path"), read_header, schema, manifest.columns
    )
    return headers.withColumn("levels", F.expr("if(fault IS NULL, levels, NULL)"))


def select_pyramid_levels(
    headers: DataFrame, downsamples: Sequence[float] = (SEGMENTATION_DOWNSAMPLE,)
) -> DataFrame:
    """For each readable slide and target downsample, select the last level whose downsample does not exceed it.

    The level for the first downsample is flagged `is_main`. Levels that are too large to process get a `fault`.
    """
    level_numbers = F.array_distinct(
        F.array(*(best_level("levels", downsample) for downsample in downsamples))
    )
    levels_df = headers.filter("levels IS NOT NULL").select(
        "*", F.posexplode(level_numbers).alias("place", "level_no")
    )
    derived_columns = {
        "exact_downsample": level_downsample("levels", "level_no"),
        "fault": F.when(
            is_too_large("levels", "level_no"),
            F.format_string("level %d is too large", "level_no"),
        ),
    }
    return levels_df.withColumns(derived_columns).selectExpr(
        "slide_id",
        "full_path",
        "level_no",
        "place = 0 AS is_main",
        *derived_columns,
        "int(rint(exact_downsample)) AS downsample",
        "levels[level_no].w AS level_w",
        "levels[level_no].h AS level_h",
    )


def read_tiles(levels_df: DataFrame, opener: ScanOpener = open_scan) -> DataFrame:
    """Decode the levels from `select_pyramid_levels` into tiles. A block that fails yields one row with its `fault`.

    Each block is decoded independently, so a large level is distributed across tasks.
    """

    def decode_block(block: KernelRow) -> Columns:
        box = get_block_box(block)
        origin = round(box.left * block.exact_downsample), round(
            box.top * block.exact_downsample
        )
        try:
            with closing(opener(block.full_path)) as scan:
                tiles = to_tiles(
                    np.asarray(
                        scan.read_region(origin, block.level_no, box.shape[::-1])
                    )[..., :3],
                    box,
                )
        except Exception as error:
            return {name: [None] for name in TILE_COLUMNS} | {
                "fault": [fault_of(error)]
            }
        return tiles | {"fault": [None] * len(tiles["rgb"])}

    with_block_size = levels_df.withColumn("block_size", F.lit(_READ_SIZE))
    blocks = explode_to_blocks(
        with_block_size, ("0", "level_w"), ("0", "level_h"), _READ_SIZE
    )
    return map_rows(
        spread(blocks, *BLOCK_KEY),
        decode_block,
        f"{TILE_SCHEMA}, fault string",
        [*IMAGE_COLUMNS, "is_main"],
    )


def get_scan_paths(manifest: DataFrame) -> DataFrame:
    """Return one (slide_id, full_path) row per slide, keeping the first path in sort order if there are several."""
    return manifest.groupBy("slide_id").agg(F.min("full_path").alias("full_path"))


def read_patch_images(
    patches: DataFrame, scans: DataFrame, opener: ScanOpener = open_scan
) -> DataFrame:
    """Add each patch's image as `side` and `rgb`, so that a high-resolution level never has to be stored in full.

    `scans` provides each slide's `full_path`, `patch_level` and `patch_size`. A shape's neighbouring patches are read
    in batches, opening the file once per batch. A batch that cannot be read gets a `fault` and a single black pixel
    as a placeholder for each image, so downstream steps need no special case before the slide is excluded.
    """
    shape_columns = [column for column in patches.columns if column not in ("x", "y")]

    def decode_batch(batch: KernelRow) -> Columns:
        corners = zip(
            batch.corners["x"].tolist(), batch.corners["y"].tolist(), strict=True
        )
        n_patches, side, fault = len(batch.corners["x"]), batch.patch_size, None
        try:
            with closing(opener(batch.full_path)) as scan:
                regions = (
                    scan.read_region(corner, batch.patch_level, (side, side))
                    for corner in corners
                )
                rgb = [
                    np.asarray(region)[..., :3].reshape(side, side, 3).tobytes()
                    for region in regions
                ]
        except Exception as error:
            side, rgb, fault = 1, [bytes(3)] * n_patches, fault_of(error)
        return batch.corners | {
            "side": np.full(n_patches, side),
            "rgb": rgb,
            "fault": [fault] * n_patches,
        }

    patches_with_blocks = join_lookup(patches, scans).selectExpr(
        "*", *(f"{axis} div {_READ_SIZE} AS block_{axis}" for axis in "xy")
    )
    batch_key = [
        *shape_columns,
        "block_x",
        "block_y",
        "full_path",
        "patch_level",
        "patch_size",
    ]
    batches = (
        spread(patches_with_blocks, *batch_key)
        .groupBy(*batch_key)
        .agg(F.expr("collect_set(struct(x, y)) AS corners"))
    )
    return map_rows(
        batches,
        decode_batch,
        "x int, y int, side int, rgb binary, fault string",
        shape_columns,
    )
