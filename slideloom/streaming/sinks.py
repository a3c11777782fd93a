"""Shared streaming utilities: an idempotent upsert table, deduplication and query startup.

All job state is kept in Spark's state store. A micro-batch never reads the output of earlier batches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from slideloom.operators.ordering import limit_per_group
from slideloom.runtime import is_local, create_local_df, resolve_hadoop_path
from slideloom.sources.versions import path_exists

# Duplicates can arrive at any time, so IDs are never evicted. Store them on executor disk with changelog checkpointing.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class UpsertTable:
    """A merge-on-read Parquet table that resolves each key to its latest row.

    Each micro-batch appends only its changed rows, tagged with the batch ID. Existing data is never rewritten.
    """

    def __init__(
        self, spark: SparkSession, root: str, keys: Sequence[str], schema: str
    ) -> None:
        self.spark = spark
        self.root = root
        self.keys = list(keys)
        self.schema = schema

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        if not path_exists(self.spark, f"{self.root}/rows"):
            return create_local_df(self.spark, [], self.schema)
        df = self.spark.read.schema(f"{self.schema}, batch_id bigint").parquet(
            f"{self.root}/rows"
        )
        return limit_per_group(df, self.keys, "batch_id DESC", 1).drop(
            "batch_id", "pick_no"
        )

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. The signature matches the `foreachBatch` callback.

        On replay, an interrupted batch is written again, which only adds duplicates. A committed batch is skipped.
        """
        file_system, commit_marker = resolve_hadoop_path(
            self.spark, f"{self.root}/finished/{batch_id}"
        )
        if file_system.exists(commit_marker):
            # The rows are already written, but upstream operators must still run to commit their state.
            changes.write.format("noop").mode("append").save()
            return
        changes.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.parquet(
            f"{self.root}/rows", "append"
        )
        file_system.create(commit_marker, False).close()


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each key. No watermark is used because duplicates can arrive at any time.

    Streaming `dropDuplicates` shuffles every row, so each Arrow batch is deduplicated locally first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[key].dictionary_encode().indices, return_index=True)[1]
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def start(
    spark: SparkSession, writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Start a query that checkpoints under `output` and resumes from that checkpoint on restart.

    The query triggers every `interval`, such as "1 minute". Without an interval, it processes all available data and
    stops. State is kept in RocksDB unless the session configures another state store provider.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_local(spark):
        # State is kept per shuffle partition and never coalesced; the default of 200 is far too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    with ExitStack() as stack:
        for key, value in defaults.items():
            if not spark.conf.get(key, None):
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        return (
            writer.option("checkpointLocation", f"{output}/progress")
            .trigger(**trigger)
            .start()
        )
