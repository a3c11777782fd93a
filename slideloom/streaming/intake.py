"""Enqueue slides from a stream of file listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from slideloom.operators.manifest import identify_slides
from slideloom.runtime import materialise
from slideloom.streaming.sinks import deduplicate_stream, start

_QUEUE_SCHEMA = "slide_id string, full_path string, case_id string, status string"


def start_intake(
    listings: DataFrame,
    root: str,
    features: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends newly listed slides under `root` to the queue, deduplicated by `slide_id`.

    A slide's status is "already_exist" if it had `features` when the query started, otherwise "tbp" (to be processed).
    """
    encoded_slides = materialise(
        features.selectExpr("slide_id", "'already_exist' AS status").distinct()
    )
    new_slides = deduplicate_stream(identify_slides(listings, root), "slide_id")
    queue_df = new_slides.join(encoded_slides, "slide_id", "left").fillna(
        {"status": "tbp"}
    )
    writer = queue_df.writeStream.format("parquet").option(
        "path", f"{output_dir}/queue"
    )
    return start(listings.sparkSession, writer, output_dir, trigger_interval)


def read_queue(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the slides queued so far."""
    return spark.read.schema(_QUEUE_SCHEMA).parquet(f"{output_dir}/queue")
