"""Streaming job that segments, patches and encodes slides as their files are listed.

Slides are deduplicated using Spark's state store. Each micro-batch writes to the same stores as a batch run and
appends slide statuses to the process list, so the output directory can serve as input to the ledger stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from slideloom.operators.ledger import get_latest_entries, build_status_entries
from slideloom.operators.lookups import filter_by_slides
from slideloom.operators.manifest import identify_slides
from slideloom.plans.extraction import BagExtractor
from slideloom.sources.csv_files import conform_to_schema
from slideloom.sources.tables import SCHEMAS, append_table, read_optional_table
from slideloom.sources.versions import VersionedFolder
from slideloom.streaming.sinks import deduplicate_stream, start

# Sequence numbers that order a slide's status entries. Scan ingestion uses the preceding number.
_ARRIVED, _SETTLED = 2, 3


def start_processing(
    listings: DataFrame,
    root: str,
    read_tiles: Callable[[], DataFrame],
    extractor: BagExtractor,
    interval: str | None = None,
) -> StreamingQuery:
    """Extract a bag once for each newly listed slide under `root`. Tiles are reloaded via `read_tiles` per micro-batch.

    Slides already completed by any run are marked "already_exist". The rest are marked "tbp" (to be processed), then
    "processed", "no_image" (no tiles) or "failed". The stream does not retry "no_image" or "failed" slides; a batch
    run of the same extractor does.
    """
    spark, output = extractor.spark, extractor.output

    def process_batch(new_slides: DataFrame, batch_id: int) -> None:
        def get_initial_statuses() -> DataFrame:
            completed = extractor.finished().selectExpr(
                "*", "'already_exist' AS status"
            )
            return new_slides.join(completed, "slide_id", "left").fillna("tbp")

        def process_pending_slides() -> DataFrame:
            tiles = filter_by_slides(read_tiles(), pending)
            if tiles.select("slide_id").isEmpty():
                return pending.selectExpr("*", "'no_image' AS status")
            # A pending slide can only exist already if an interrupted attempt at this batch wrote it.
            statuses = (
                extractor.run(tiles)
                .select("slide_id", "status")
                .replace("already_exist", "processed", "status")
            )
            return pending.join(statuses, "slide_id", "left").fillna("no_image")

        # count() evaluates every partition, even on replay, which Spark requires to commit its state.
        if new_slides.persist().count():
            pending = (
                _append_batch_statuses(
                    spark, output, batch_id, _ARRIVED, get_initial_statuses
                )
                .filter("status = 'tbp'")
                .select("slide_id")
            )
            _append_batch_statuses(
                spark, output, batch_id, _SETTLED, process_pending_slides
            )
        new_slides.unpersist()

    slides = deduplicate_stream(
        identify_slides(listings, root).select("slide_id"), "slide_id"
    )
    return start(
        spark, slides.writeStream.foreachBatch(process_batch), output, interval
    )


def _append_batch_statuses(
    spark: SparkSession,
    output: str,
    batch_id: int,
    sequence_no: int,
    compute_statuses: Callable[[], DataFrame],
) -> DataFrame:
    """Append a batch's statuses to the process list. They are computed once, so a replay only adds exact duplicates."""
    status_store = VersionedFolder(spark, f"{output}/batches/{batch_id}/{sequence_no}")
    if not status_store.versions():
        with status_store.new_version() as path:
            build_status_entries(compute_statuses(), sequence_no).write.parquet(path)
    entries = spark.read.parquet(status_store.latest())
    append_table(
        conform_to_schema(entries, SCHEMAS["process_list"]), output, "process_list"
    )
    return entries


def read_processed(extractor: BagExtractor) -> DataFrame:
    """Return every slide listed so far with its `status`, plus its bag `summary` if any run has extracted the bag."""
    entries = get_latest_entries(
        read_optional_table(extractor.spark, extractor.output, "process_list")
    )
    summary = extractor.summary()
    status_sql = "if(n_patches IS NULL, status, 'processed') AS status"
    return entries.join(summary, "slide_id", "left").selectExpr(
        "slide_id", status_sql, *summary.columns[1:]
    )
