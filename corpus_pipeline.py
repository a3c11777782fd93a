"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage is a function of (spark, docs, sf_dir), where `docs` is the output of the previous stage and `sf_dir` is the
data directory. All stages except the last preserve the `documents` schema. This module belongs to `slideloom.llm`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slideloom.llm.mixing import mix_sources, select_mixed_documents, tempered_mixture
from slideloom.llm.packing import order_sequences
from slideloom.llm.queries import read_corpus_table, packing_plan, toxicity_model
from slideloom.llm.simhash import SimHashConfig, drop_near_duplicates
from slideloom.llm.toxicity import drop_toxic
from slideloom.runtime import materialise


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the `labels` table in `sf_dir`.

    Null and empty texts are scored on the bias term alone, and long texts are not truncated. A score of exactly 0.5
    counts as toxic. Null ids and duplicate rows get no special handling. All columns are preserved, and empty input
    yields empty output.
    """
    return drop_toxic(docs, toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the document with the smallest id in each near-duplicate cluster.

    Null, empty and wordless texts form a single cluster, and long texts are not truncated. Only one row is kept among
    exact duplicates or rows with the same id in a cluster. All columns are preserved, and empty input yields empty
    output.
    """
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=4, max_bits=4))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources to square-root weights and return the documents in mixing schedule order.

    Each row counts as one block regardless of its text, and a null source is treated as a source of its own. Null ids
    and duplicate rows each take a slot, with ties broken by content. All columns are preserved, and empty input yields
    empty output.
    """
    return select_mixed_documents(docs, tempered_mixture(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk within 2,048-token sequences, numbered in mixing order.

    Each document's slot is recovered by mixing again at the current source proportions. A null or empty text becomes a
    single end token, and long texts are split into chunks. Rows with null ids, duplicate rows and rows of equal length
    are placed individually. Other columns are ignored, and empty input yields empty output.
    """
    ids_df = docs.select("doc_id", "source")
    return order_sequences(
        materialise(packing_plan(docs)),
        materialise(mix_sources(ids_df, tempered_mixture(ids_df, 1))),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_targets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
