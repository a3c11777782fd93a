"""Persist a language ID model as Parquet, so it can be trained once and label later crawls consistently."""

from __future__ import annotations

import numpy as np
from pyspark.sql import SparkSession

from slideloom.llm.language_id import MAX_LANGUAGES, LanguageModel
from slideloom.runtime import LARGE_ROW_PARQUET_OPTIONS, create_local_df
from slideloom.sources.versions import VersionedFolder

_LANGUAGES_SCHEMA = (
    "lang string, codeword array<int>, accuracy array<double>, n_buckets int"
)
_BIT_WEIGHTS_SCHEMA = "bit int, weights binary"


def save_language_model(spark: SparkSession, model: LanguageModel, folder: str) -> None:
    """Write the model as a new version of `folder`, with one row per language and one row of weights per bit.

    Earlier versions are retained, and an interrupted write is never committed.
    """
    entries = zip(
        model.languages, model.codewords.tolist(), model.accuracy.tolist(), strict=True
    )
    language_rows = ((*entry, len(model.weights)) for entry in entries)
    bit_rows = (
        (bit, weights.astype("<f4").tobytes())
        for bit, weights in enumerate(model.weights.T)
    )
    with VersionedFolder(spark, folder).new_version() as path:
        create_local_df(spark, language_rows, _LANGUAGES_SCHEMA).coalesce(
            1
        ).write.parquet(f"{path}/languages")
        create_local_df(spark, bit_rows, _BIT_WEIGHTS_SCHEMA).write.options(
            **LARGE_ROW_PARQUET_OPTIONS
        ).parquet(f"{path}/bits")


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the latest model saved to `folder`. Its predictions and scores match the original's exactly."""
    versioned_folder = VersionedFolder(spark, folder)
    if not versioned_folder.versions():
        raise FileNotFoundError(f"no language model has been saved to {folder}")
    path = versioned_folder.latest()

    def read_sorted_rows(table: str, schema: str) -> list:
        if (
            len(
                rows := spark.read.schema(schema)
                .parquet(f"{path}/{table}")
                .take(MAX_LANGUAGES + 1)
            )
            > MAX_LANGUAGES
        ):
            raise ValueError(f"{path} has more {table} than a language model can")
        return sorted(rows)

    language_rows = read_sorted_rows("languages", _LANGUAGES_SCHEMA)
    bit_rows = read_sorted_rows("bits", _BIT_WEIGHTS_SCHEMA)
    if any(len(row.codeword) != len(bit_rows) for row in language_rows):
        raise ValueError(f"{path} lacks the weights of some bits")
    shape = (len(language_rows), len(bit_rows))
    n_buckets = language_rows[0].n_buckets if language_rows else 0
    weights = np.frombuffer(b"".join(row.weights for row in bit_rows), "<f4").reshape(
        len(bit_rows), n_buckets
    )
    return LanguageModel(
        tuple(row.lang for row in language_rows),
        np.array([row.codeword for row in language_rows], int).reshape(shape),
        np.ascontiguousarray(weights.T),
        np.array([row.accuracy for row in language_rows], float).reshape(shape),
    )
