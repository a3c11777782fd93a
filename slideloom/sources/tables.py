"""Fixed schemas and I/O for the input tables, each a Parquet file or directory named `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slideloom.runtime import create_local_df
from slideloom.sources.versions import path_exists

RING_TYPE = "array<struct<x: int, y: int>>"
# Length of a valid feature vector in `patch_features`.
FEATURE_DIM = 32

# `slide_tiles` holds one pyramid level per slide, and `slide_levels` holds any additional levels.
_TILE_SCHEMA = """slide_id string, level_no int, downsample int, level_w int, level_h int,
    tile_x int, tile_y int, w int, h int, rgb binary"""

SCHEMAS = {
    "slide_files": "full_path string, size_bytes bigint, modified_at timestamp",
    "case_labels": "line_no bigint, case_id string, label string",
    "slides": """slide_id string, case_id string, source string, label string, subtype string,
        levels array<struct<w: int, h: int>>""",
    "process_list": """entry_id bigint, slide_name string, saved_at timestamp, process int, status string,
        seg_level int, sthresh int, mthresh int, close_size int, use_otsu boolean, a_t double, a_h double,
        max_n_holes int, a int, keep_ids string, exclude_ids string, use_padding boolean, contour_fn string,
        label string, x1 int, y1 int, x2 int, y2 int, seg_secs double, patch_secs double, stitch_secs double""",
    "slide_tiles": _TILE_SCHEMA,
    "slide_levels": _TILE_SCHEMA,
    "tissue_contours": f"slide_id string, contour_no bigint, ring {RING_TYPE}, holes array<{RING_TYPE}>",
    "annotation_files": "file_path string, slide_id string, body string",
    "patch_features": "patch_id bigint, slide_id string, x int, y int, features array<float>",
    "patch_scores": "patch_id bigint, slide_id string, grid string, x int, y int, score float",
    "split_files": "task string, fold int, row_no bigint, train string, val string, test string",
    "checkpoints": "model string, fold int, tensor string, shape array<int>, weights array<float>",
    "bag_outputs": """output_id bigint, run string, fold int, epoch int, split string, slide_id string, y int,
        logits array<float>, probs array<float>, inst_loss double, logged_at timestamp""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from a data directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame with its schema if it does not exist."""
    table_exists = path_exists(spark, f"{data_dir}/{name}.parquet")
    return (
        read_table(spark, data_dir, name)
        if table_exists
        else create_local_df(spark, [], SCHEMAS[name])
    )


def read_levels(
    spark: SparkSession, data_dir: str, level: int | None = None
) -> DataFrame:
    """Read the tiles of all pyramid levels in a data directory, or only those of the given `level`."""
    tiles = read_table(spark, data_dir, "slide_tiles").union(
        read_optional_table(spark, data_dir, "slide_levels")
    )
    return tiles if level is None else tiles.filter(f"level_no = {level}")


def append_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Append `df` to a table in a data directory. It must contain all of the table's columns."""
    df.to(StructType.fromDDL(SCHEMAS[name])).write.parquet(
        f"{data_dir}/{name}.parquet", "append"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from a data directory, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read a table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    # A plain path must be a directory; a glob also matches a table that is a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
