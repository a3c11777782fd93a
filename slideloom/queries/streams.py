"""Streaming jobs that run until all available source files have been processed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slideloom.operators.encoders import build_encoder
from slideloom.plans.extraction import BagExtractor, Extraction
from slideloom.queries.catalogue import ARCHIVE_ROOT
from slideloom.runtime import new_scratch_path
from slideloom.sources.checkpoints import load_network
from slideloom.sources.tables import read_table, stream_table
from slideloom.streaming.intake import read_queue, start_intake
from slideloom.streaming.ledger import read_ledger, start_ledger
from slideloom.streaming.monitor import read_monitor, start_monitor
from slideloom.streaming.predictions import read_predictions, start_predictions
from slideloom.streaming.processing import read_processed, start_processing


def stream_slide_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest slide listings into a deduplicated queue, flagging slides that already have features."""
    output_dir = new_scratch_path(spark, "intake")
    features = read_table(spark, data_dir, "patch_features")
    start_intake(
        stream_table(spark, data_dir, "slide_files"), ARCHIVE_ROOT, features, output_dir
    ).awaitTermination()
    return read_queue(spark, output_dir)


def stream_slide_processing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment, patch and encode listed slides as they arrive, and return each slide's status and stored bag."""
    extractor = BagExtractor(
        spark,
        Extraction(build_encoder(spark, data_dir)),
        new_scratch_path(spark, "processing"),
    )
    read_tiles = partial(read_table, spark, data_dir, "slide_tiles")
    listings = stream_table(spark, data_dir, "slide_files")
    start_processing(listings, ARCHIVE_ROOT, read_tiles, extractor).awaitTermination()
    return read_processed(extractor)


def stream_ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed process list records into the ledger and return each slide's current state."""
    output_dir = new_scratch_path(spark, "ledger")
    start_ledger(
        stream_table(spark, data_dir, "process_list"), output_dir
    ).awaitTermination()
    return read_ledger(spark, output_dir)


def stream_slide_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each slide's tumor probability from the patch feature stream."""
    output_dir = new_scratch_path(spark, "predictions")
    network = load_network(read_table(spark, data_dir, "checkpoints"), "tumor_gated")
    start_predictions(
        stream_table(spark, data_dir, "patch_features"), network, output_dir
    ).awaitTermination()
    return read_predictions(spark, output_dir).selectExpr(
        "slide_id", "bag_size", "probs[1] AS p_1", "y_hat"
    )


def stream_training_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update per-class accuracy by epoch from the stream of logged training outputs."""
    output_dir = new_scratch_path(spark, "monitor")
    start_monitor(
        stream_table(spark, data_dir, "bag_outputs"), output_dir
    ).awaitTermination()
    return read_monitor(spark, output_dir)
