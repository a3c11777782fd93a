"""Streaming job that maintains the latest state of each slide from process list entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slideloom.operators.ledger import with_slide_id
from slideloom.streaming.sinks import UpsertTable, start


def _get_ledger_table(spark: SparkSession, output: str) -> UpsertTable:
    schema = "slide_id string, entry_id bigint, process int, status string"
    return UpsertTable(spark, f"{output}/ledger", ["slide_id"], schema)


def start_ledger(
    entries: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert the entry with the highest `entry_id` per slide, so late-arriving entries never overwrite newer ones."""
    entry_sql = "struct(entry_id, coalesce(process, 1) AS process, coalesce(status, 'tbp') AS status)"
    slide_entries = with_slide_id(entries.filter("slide_name IS NOT NULL"))
    latest_entries = (
        slide_entries.groupBy("slide_id")
        .agg(F.expr(f"max({entry_sql}) AS entry"))
        .select("slide_id", "entry.*")
    )
    writer = latest_entries.writeStream.outputMode("update").foreachBatch(
        _get_ledger_table(entries.sparkSession, output).upsert
    )
    return start(entries.sparkSession, writer, output, interval)


def read_ledger(spark: SparkSession, output: str) -> DataFrame:
    """Return the current state of each slide."""
    return _get_ledger_table(spark, output).read()
