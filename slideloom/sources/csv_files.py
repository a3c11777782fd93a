"""Read and write user-facing CSV files: label files, dataset lists, manifests, process lists and reports."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slideloom.presets import DISPLAY_SCHEMA, UNREADABLE_CELLS_COLUMN
from slideloom.runtime import create_local_df, materialise, estimate_size_bytes
from slideloom.sources.tables import SCHEMAS
from slideloom.sources.versions import path_exists

log = logging.getLogger(__name__)

# RFC 4180 quoting, with leading and trailing whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CELL_PATTERN = '(?:(?:"[^"]*+")++|[^",]*+)'
# Matches a complete single-line record. Whitespace-only lines are excluded, as only the multiLine reader keeps them.
_COMPLETE_RECORD_PATTERN = (
    rf"\A(?![\x00-\x20]++\z){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"
)
# Maps column names in older process lists and presets to their current names.
_LEGACY_COLUMN_NAMES = {"slide_id": "slide_name", "close": "close_size"}
_JSON_IGNORE_NULLS_SQL = "map('ignoreNullFields', 'true')"


def write_csv(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), append: bool = False
) -> None:
    """Create or append to a directory of CSV files with headers, partitioned by `partition_by`."""
    df.write.options(**_CSV_OPTIONS).partitionBy(*partition_by).csv(
        path, "append" if append else "error"
    )


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV with a header. The schema is never inferred, so IDs keep their leading zeros.

    Without a schema, every column is a string. An empty cell is null and a quoted empty cell is the empty string. A
    file too large for one task is split on line boundaries, unless it might contain multiline records.
    """
    raw_df = spark.read.options(
        **_CSV_OPTIONS, multiLine=not _should_split_input(spark, path), nullValue="\0"
    ).csv(path)
    return conform_to_schema(raw_df, schema) if schema else raw_df


def _should_split_input(spark: SparkSession, path: str) -> bool:
    lines = spark.read.text(path)
    is_large = estimate_size_bytes(lines) > spark._jconf.filesMaxPartitionBytes()
    return (
        is_large
        and lines.filter(~F.col("value").rlike(_COMPLETE_RECORD_PATTERN)).isEmpty()
    )


def conform_to_schema(raw_df: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns by name and cast them. Missing columns are filled with nulls."""
    return raw_df.selectExpr(
        *(
            f"cast({expr} AS {dtype}) AS {name}"
            for name, expr, dtype in _iter_column_exprs(raw_df, schema)
        )
    )


def _iter_column_exprs(
    raw_df: DataFrame, schema: str
) -> Iterator[tuple[str, str, str]]:
    """Yield (name, SQL expression to cast, target type) for each column in the schema."""
    source_dtypes = dict(raw_df.dtypes)
    for field in StructType.fromDDL(schema):
        name = field.name
        dtype = field.dataType.simpleString()
        if dtype == "string" or source_dtypes.get(name) != "string":
            yield name, name if name in source_dtypes else "NULL", dtype
        else:
            # Spreadsheets write integers as "8.0" when their column contains an empty cell.
            expr = (
                rf"regexp_replace({name}, r'\.0+$', '')"
                if dtype in ("int", "bigint")
                else name
            )
            yield name, f"nullif(trim({expr}), '')", dtype


def _add_row_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Add row IDs that increase in file order. The result is materialised so that task retries cannot change them."""
    return materialise(
        df.drop(id_column).selectExpr(
            f"monotonically_increasing_id() AS {id_column}", "*"
        )
    )


def read_case_labels(spark: SparkSession, path: str | None) -> DataFrame | None:
    """Read a label file with the `case_labels` schema. Return None if it is missing or lacks `case_id` or `label`."""
    if path is None:
        return None
    if not path_exists(spark, path):
        log.warning("%s does not exist; going on without labels", path)
        return None
    raw_df = read_csv(spark, path)
    if not {"case_id", "label"} <= set(raw_df.columns):
        log.warning(
            "%s has no case_id and label columns; going on without labels", path
        )
        return None
    return _add_row_ids(raw_df.select("case_id", "label"), "line_no")


def read_dataset(
    spark: SparkSession, path: str, label_columns: Sequence[str] = ("label", "subtype")
) -> DataFrame:
    """Read a dataset list or labelled manifest as the `slides` columns without pyramid levels, all as strings."""
    columns = ["slide_id", "case_id", "source", *label_columns]
    return read_csv(spark, path, ", ".join(f"{name} string" for name in columns))


def read_manifest(
    spark: SparkSession, path: str, files: DataFrame | None = None
) -> DataFrame:
    """Read a manifest. If a `files` listing is given, keep only the rows whose file is still listed."""
    manifest = read_csv(
        spark, path, "full_path string, case_id string, slide_id string, label string"
    )
    return manifest if files is None else manifest.join(files, "full_path", "left_semi")


def read_settings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a process list or preset as strings, renaming legacy columns to match `process_list`."""
    raw_df = read_csv(spark, path)
    return raw_df.withColumnsRenamed(
        {
            old: new
            for old, new in _LEGACY_COLUMN_NAMES.items()
            if new not in raw_df.columns
        }
    )


def read_process_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a hand-edited process list or a saved ledger with the `process_list` schema. Later lines are newer.

    A value that fails to cast becomes null, and its raw text is kept in `UNREADABLE_CELLS_COLUMN`, which invalidates
    only that entry. Malformed timestamps and durations become null without invalidating the entry.
    """
    raw_df = read_settings_csv(spark, path)
    entries = (
        raw_df if "entry_id" in raw_df.columns else _add_row_ids(raw_df, "entry_id")
    )
    column_exprs = list(
        _iter_column_exprs(entries, f"{SCHEMAS['process_list']}, {DISPLAY_SCHEMA}")
    )
    malformed_sql = ", ".join(
        f"string(if(try_cast({expr} AS {dtype}) IS NULL, {expr}, NULL)) AS {name}"
        for name, expr, dtype in column_exprs
        if not name.endswith(("_at", "_secs"))
    )
    cast_exprs = (
        f"try_cast({expr} AS {dtype}) AS {name}" for name, expr, dtype in column_exprs
    )
    return entries.selectExpr(
        *cast_exprs,
        f"nullif(to_json(struct({malformed_sql}), {_JSON_IGNORE_NULLS_SQL}), '{{}}') AS {UNREADABLE_CELLS_COLUMN}",
    )


def write_process_list(
    entries: DataFrame, path: str, unchanged_entries: DataFrame | None = None
) -> None:
    """Write resolved settings, plus any `unchanged_entries`, as a process list that can be edited and read back.

    Malformed values are written verbatim, so users can find them and they do not fall back to the preset's values.
    """
    column_exprs = [
        (
            f"if(size({name}) = 0, 'none', coalesce(array_join({name}, ','), 'unreadable')) AS {name}"
            if dtype == "array<int>"
            else name
        )
        for name, dtype in entries.dtypes
    ]
    output_df = entries.selectExpr(*column_exprs)
    output_columns = output_df.drop(UNREADABLE_CELLS_COLUMN).columns
    if unchanged_entries is not None:
        output_df = output_df.unionByName(unchanged_entries, allowMissingColumns=True)
    if UNREADABLE_CELLS_COLUMN in output_df.columns:
        output_columns = [
            f"coalesce(get_json_object({UNREADABLE_CELLS_COLUMN}, '$.{name}'), string({name})) AS {name}"
            for name in output_columns
        ]
    write_csv(output_df.selectExpr(*output_columns), path)


def write_run_settings(
    spark: SparkSession, settings: Mapping[str, object], path: str
) -> None:
    """Write a run's settings as (setting, value) rows alongside its results."""
    rows = [
        (name, None if value is None else str(value))
        for name, value in settings.items()
    ]
    write_csv(
        create_local_df(spark, rows, "setting string, value string").coalesce(1), path
    )
