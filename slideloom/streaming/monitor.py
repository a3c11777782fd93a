"""Streaming job that monitors the per-class accuracy of running training jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from slideloom.functions.basics import exprs
from slideloom.functions.vectors import argmax
from slideloom.operators.training_logs import EPOCH_KEYS, is_valid_output
from slideloom.streaming.sinks import UpsertTable, deduplicate_stream, start

_MONITOR_KEYS = [*EPOCH_KEYS, "y"]


def _get_monitor_table(spark: SparkSession, output: str) -> UpsertTable:
    schema = "run string, fold int, epoch int, split string, y int, n_bags bigint, n_correct bigint, accuracy double"
    return UpsertTable(spark, f"{output}/monitor", _MONITOR_KEYS, schema)


def start_monitor(
    bag_outputs: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate valid training epoch outputs and upsert the counts and accuracy of the affected classes."""
    valid_outputs = bag_outputs.filter("epoch IS NOT NULL").filter(is_valid_output())
    predictions = deduplicate_stream(
        valid_outputs.select(
            "output_id", *_MONITOR_KEYS, argmax("probs").alias("y_hat")
        ),
        "output_id",
    )
    counts = predictions.groupBy(*_MONITOR_KEYS).agg(
        *exprs("count(*) AS n_bags", "count_if(y_hat = y) AS n_correct")
    )
    writer = counts.selectExpr(
        "*", "n_correct / n_bags AS accuracy"
    ).writeStream.outputMode("update")
    table = _get_monitor_table(bag_outputs.sparkSession, output)
    return start(
        bag_outputs.sparkSession, writer.foreachBatch(table.upsert), output, interval
    )


def read_monitor(spark: SparkSession, output: str) -> DataFrame:
    """Return the running accuracy per run, fold, epoch, split and true class."""
    return _get_monitor_table(spark, output).read()
