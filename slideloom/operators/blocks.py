"""Partition images into square blocks, the unit of pixel processing.

Images are read as tiles and can have 100 million pixels, so no task ever holds a whole image. Tiles are regrouped
into blocks, each with a margin of neighbouring pixels as wide as the filter radius. Other inputs for a block
(patches, masks, strokes) are grouped by the same key and joined to it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slideloom.functions.basics import exprs
from slideloom.operators.arrow_rows import Columns, KernelRow
from slideloom.operators.lookups import (
    MAX_BLOOM_FILTER_KEYS,
    fits_broadcast,
    join_lookup,
    prefilter_by_keys,
    materialize_unless_small,
)
from slideloom.operators.scanlines import WORD_BITS, explode_range
from slideloom.runtime import materialise

TILE = 64
BLOCK = 512
ROWS_PER_CHUNK = 32_768
BLOCK_KEY = ["slide_id", "block_x", "block_y"]
IMAGE_COLUMNS = ("slide_id", "level_no", "downsample", "level_w", "level_h")
TILE_SCHEMA = "tile_x int, tile_y int, w int, h int, rgb binary"
TILE_COLUMNS = ("tile_x", "tile_y", "w", "h", "rgb")
# Rendered tiles may also store per-pixel statistics in `figures`, which is null if no patch covers the tile.
TILE_WITH_STATS_SCHEMA = f"{TILE_SCHEMA}, figures binary"
IS_VALID_TILE = "length(rgb) = 3L * w * h"

_PER_TILE_COLUMNS = (*TILE_COLUMNS, "figures", "n_painted", "total_heat")


class Box(NamedTuple):
    """A pixel bounding box from (left, top) inclusive to (right, bottom) exclusive."""

    left: int
    top: int
    right: int
    bottom: int

    @property
    def shape(self) -> tuple[int, int]:
        """Height and width."""
        return self.bottom - self.top, self.right - self.left

    def grown(self, margin: int) -> Box:
        """Return the box padded by `margin` on every side."""
        return Box(
            self.left - margin,
            self.top - margin,
            self.right + margin,
            self.bottom + margin,
        )

    def clipped(self, other: Box) -> Box:
        """Return the intersection with `other`, which may be empty."""
        left = max(self.left, other.left)
        top = max(self.top, other.top)
        return Box(
            left,
            top,
            max(left, min(self.right, other.right)),
            max(top, min(self.bottom, other.bottom)),
        )

    def within(self, outer: Box) -> tuple[slice, slice]:
        """Return the slices that select this box from an array covering `outer`."""
        rows = slice(self.top - outer.top, self.bottom - outer.top)
        return rows, slice(self.left - outer.left, self.right - outer.left)

    def positions(self, mask: np.ndarray | None = None) -> dict[str, np.ndarray]:
        """Return `x` and `y` of all pixels, or of those selected by `mask`, in row-major order."""
        rows, columns = np.nonzero(np.ones(self.shape, bool) if mask is None else mask)
        return {"x": columns + self.left, "y": rows + self.top}


def get_block_box(block: KernelRow, margin: int = 0) -> Box:
    """Return the block's bounding box, padded by `margin` and clipped to the image."""
    left = block.block_x * block.block_size
    top = block.block_y * block.block_size
    block_box = Box(left, top, left + block.block_size, top + block.block_size)
    return block_box.grown(margin).clipped(Box(0, 0, block.level_w, block.level_h))


def read_pixels(block: KernelRow, box: Box) -> np.ndarray:
    """Read the RGB pixels of `box` from a block's tiles, filling missing areas with black."""
    pixels = np.zeros((*box.shape, 3), np.uint8)
    clipped_box = box.clipped(Box(0, 0, block.level_w, block.level_h))
    for x, y, w, h, rgb in zip(
        *(block.tiles[name].tolist() for name in TILE_COLUMNS), strict=True
    ):
        tile = Box(x, y, x + w, y + h)
        overlap = tile.clipped(clipped_box)
        pixels[overlap.within(box)] = np.frombuffer(rgb, np.uint8).reshape(h, w, 3)[
            overlap.within(tile)
        ]
    return pixels


def unpack_bits(bits: np.ndarray) -> np.ndarray:
    """Unpack each bitmask word into a row of booleans."""
    return (bits[:, None] >> np.arange(WORD_BITS) & 1).astype(bool)


def to_tiles(pixels: np.ndarray, box: Box) -> Columns:
    """Split the pixels of `box` into `TILE_SCHEMA` rows."""
    tiles = [
        Box(x, y, x + TILE, y + TILE).clipped(box)
        for y in range(box.top, box.bottom, TILE)
        for x in range(box.left, box.right, TILE)
    ]
    return {
        "tile_x": [tile.left for tile in tiles],
        "tile_y": [tile.top for tile in tiles],
        "w": [tile.shape[1] for tile in tiles],
        "h": [tile.shape[0] for tile in tiles],
        "rgb": [pixels[tile.within(box)].tobytes() for tile in tiles],
    }


def to_tiles_with_stats(pixels: np.ndarray, stats: np.ndarray, box: Box) -> Columns:
    """Build `TILE_WITH_STATS_SCHEMA` rows. The first field of `stats` must be zero where no patch covers the pixel."""
    stats_by_tile = (
        np.frombuffer(buffer, stats.dtype) for buffer in to_tiles(stats, box)["rgb"]
    )
    encoded_stats = [
        records.tobytes() if records[stats.dtype.names[0]].any() else None
        for records in stats_by_tile
    ]
    return to_tiles(pixels, box) | {"figures": encoded_stats}


def split_channels(pixels: np.ndarray) -> dict[str, np.ndarray]:
    """Split pixels into `r`, `g` and `b` columns."""
    return dict(zip("rgb", pixels.reshape(-1, 3).T, strict=True))


def get_image_metadata(tiles: DataFrame) -> DataFrame:
    """Return one row per slide with its image-level metadata columns."""
    return tiles.drop(*_PER_TILE_COLUMNS).distinct()


def explode_to_blocks(
    df: DataFrame, x_range: tuple[str, str], y_range: tuple[str, str], block_size: int
) -> DataFrame:
    """Explode each row to every block of its image that overlaps the inclusive (first, last) pixel ranges."""
    for name, (first, last), size in (
        ("block_x", x_range, "level_w"),
        ("block_y", y_range, "level_h"),
    ):
        first_block = f"int(greatest({first}, 0) div {block_size})"
        df = explode_range(
            df,
            name,
            first_block,
            f"int(floor(least({last}, {size} - 1) / {block_size}))",
        )
    return df


def build_image_blocks(
    tiles: DataFrame, margin: str = "0", block_size: int = BLOCK
) -> DataFrame:
    """Return one row per image block, with the distinct valid `tiles` that overlap the block or its margin.

    `margin` is a SQL expression and may vary by slide. Non-tile columns must be constant within a slide and are
    passed through. Blocks without valid tiles are included so that missing regions render as black.
    """
    metadata_columns = [
        column
        for column in tiles.columns
        if column not in ("slide_id", *_PER_TILE_COLUMNS)
    ]
    margin_sql = f"bigint({margin})"
    block_tiles = explode_to_blocks(
        tiles.filter(IS_VALID_TILE),
        (f"tile_x - {margin_sql}", f"{margin_sql} + tile_x + w - 1"),
        (f"tile_y - {margin_sql}", f"{margin_sql} + tile_y + h - 1"),
        block_size,
    ).selectExpr(
        *BLOCK_KEY, *metadata_columns, f"struct({', '.join(TILE_COLUMNS)}) AS tile"
    )
    all_blocks = explode_to_blocks(
        get_image_metadata(tiles), ("0", "level_w"), ("0", "level_h"), block_size
    )
    agg_exprs = exprs(
        *(f"any_value({c}) AS {c}" for c in metadata_columns),
        "collect_set(tile) AS tiles",
    )
    blocks = (
        block_tiles.unionByName(all_blocks, allowMissingColumns=True)
        .groupBy(*BLOCK_KEY)
        .agg(*agg_exprs)
    )
    return blocks.withColumn("block_size", F.lit(block_size))


def gather(
    df: DataFrame,
    output_column: str,
    fields: Sequence[str],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Collect each block's distinct `fields` into an array. Its length must be bounded by the block's area."""
    return df.groupBy(*BLOCK_KEY, *extra_keys).agg(
        F.expr(f"collect_set(struct({', '.join(fields)})) AS {output_column}")
    )


def collect_in_chunks(
    df: DataFrame,
    output_column: str,
    fields: Sequence[str],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Apply `gather` to skewed data, returning one row per block and chunk (`lot`) of up to about `ROWS_PER_CHUNK` rows.

    The input is materialised and counted first, so that only skewed blocks are split.
    """
    materialised = materialise(df.select(*BLOCK_KEY, *extra_keys, *fields))
    return gather(
        _assign_chunks(materialised, _find_skewed_blocks(materialised), fields),
        output_column,
        fields,
        [*extra_keys, "lot"],
    )


def _find_skewed_blocks(df: DataFrame) -> DataFrame:
    return materialize_unless_small(
        df.groupBy(*BLOCK_KEY)
        .agg(F.expr(f"ceil(count(*) / {ROWS_PER_CHUNK}) AS n_lots"))
        .filter("n_lots > 1")
    )


def _assign_chunks(
    df: DataFrame, skewed_blocks: DataFrame, fields: Sequence[str]
) -> DataFrame:
    chunk_sql = f"pmod(xxhash64({', '.join(fields)}), coalesce(n_lots, 1)) AS lot"
    return join_lookup(df, skewed_blocks, "left", BLOCK_KEY).selectExpr("*", chunk_sql)


def select_tiles_for_blocks(
    tiles: DataFrame, blocks: DataFrame, reach: str = "0", block_size: int = BLOCK
) -> DataFrame:
    """Explode valid tiles to the materialised `blocks` they overlap, extending each block right and down by `reach`.

    Other tiles are filtered out at scan time. If there are too many blocks for the Bloom filter, neighbouring blocks
    share a filter key, which adds little overhead because tissue is contiguous.
    """
    extents = [
        (f"tile_{axis} - bigint({reach})", f"tile_{axis} - 1L + {side}")
        for axis, side in ("xw", "yh")
    ]
    n_blocks = (
        0
        if fits_broadcast(blocks)
        else blocks.agg(F.approx_count_distinct(F.xxhash64(*BLOCK_KEY))).first()[0]
    )
    bucket_width = max(math.ceil(math.sqrt(n_blocks / MAX_BLOOM_FILTER_KEYS)), 1)
    keys = exprs(
        "slide_id", f"block_x div {bucket_width}", f"block_y div {bucket_width}"
    )
    return prefilter_by_keys(
        explode_to_blocks(tiles.filter(IS_VALID_TILE), *extents, block_size),
        blocks,
        keys,
    )


def collect_chunks_with_tiles(
    df: DataFrame,
    output_column: str,
    fields: Sequence[str],
    tiles: DataFrame,
    reach: str = "0",
    block_size: int = BLOCK,
) -> DataFrame:
    """Collect rows as in `collect_in_chunks` and add each chunk's `tiles` from `select_tiles_for_blocks`.

    The remaining columns of `df` are treated as image metadata. Only the required tiles are shuffled, and only once,
    because they are replicated across a skewed block's chunks before the shuffle.
    """
    materialised = materialise(df)
    chunk_keys = [*BLOCK_KEY, "lot"]
    skewed_blocks = _find_skewed_blocks(materialised)
    metadata_columns = [c for c in df.columns if c not in (*BLOCK_KEY, *fields)]
    agg_exprs = f"collect_set(struct({', '.join(fields)})) AS {output_column}", *(
        f"any_value({c}) AS {c}" for c in metadata_columns
    )
    chunks = (
        _assign_chunks(materialised, skewed_blocks, fields)
        .groupBy(*chunk_keys)
        .agg(*exprs(*agg_exprs))
    )
    required_tiles = join_lookup(
        select_tiles_for_blocks(tiles, materialised, reach, block_size),
        skewed_blocks,
        "left",
        BLOCK_KEY,
    )
    replicated_tiles = required_tiles.selectExpr(
        "*", "explode(sequence(0L, coalesce(n_lots, 1) - 1)) AS lot"
    )
    tiles_by_chunk = gather(replicated_tiles, "tiles", TILE_COLUMNS, ["lot"])
    return chunks.join(tiles_by_chunk.hint("merge"), chunk_keys, "left").withColumn(
        "block_size", F.lit(block_size)
    )


def join_to_blocks(
    blocks: DataFrame, aggregated: DataFrame, how: str = "left"
) -> DataFrame:
    """Join per-block aggregates to their blocks.

    Spark estimates sizes from the source files, but both sides are much larger once expanded, so a sort-merge join
    hint prevents either from being broadcast.
    """
    return blocks.join(aggregated.hint("merge"), BLOCK_KEY, how)
