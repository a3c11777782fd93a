"""Corpus operators with their standard settings, each exposed as a function of (spark, data_dir).

`data_dir` contains the Parquet tables `documents`, `labels`, `benchmark`, `embeddings` and `pages`, each stored as
`<name>.parquet`. Tokenizer files are loaded from the directory set by `TOKENIZER_DIR`.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slideloom.llm.alignment import align_tokens, score_links
from slideloom.llm.exact_search import top_inner_products
from slideloom.llm.language_id import identify_languages, train_language_model
from slideloom.llm.lattice import UnigramModel
from slideloom.llm.lm_scoring import score_documents
from slideloom.llm.mixing import mix_sources, tempered_mixture
from slideloom.llm.packing import tokenize_into_pieces, pack_pieces
from slideloom.llm.projection_search import build_index, nearest_neighbours
from slideloom.llm.resampling import resample_by_importance
from slideloom.llm.sharding import assign_shards, text_bytes
from slideloom.llm.simhash import near_duplicate_groups
from slideloom.llm.site_templates import extract_main_text
from slideloom.llm.token_counts import count_tokens
from slideloom.llm.token_spans import load_span_tokenizer
from slideloom.llm.tokenizer import load_tokenizer, resolve_tokenizer_path
from slideloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from slideloom.runtime import materialise


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(n_folds: int, remainder: int = 0) -> Column:
    """Flag one in `n_folds` documents, by id hash, as held out from training. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == remainder, F.lit(True)
    ).alias("held_out")


def reference_sql(name: str) -> str:
    """Load a query's reference DuckDB SQL, which is written for clarity rather than scalability."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, and flag those that exceed a 1,024-token context."""
    tokenizer = load_tokenizer(resolve_tokenizer_path("byte_bpe_50k.json"))
    counts_df = count_tokens(read_corpus_table(spark, data_dir, "documents"), tokenizer)
    return counts_df.withColumn("over_limit", F.col("n_tokens") > 1024)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 40 shards of nearly equal byte size, in id order, with a checksum of each text.

    Each document adds 16 bytes of overhead to its text. `law` names the quantity being balanced. Adding a shard moves
    every byte-balanced boundary, so `grown_shard` is always null.
    """
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    entries_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", text_bytes(16).alias("size"), checksum
    )
    sharded_df = assign_shards(materialise(entries_df), 40, F.col("size"))
    return sharded_df.selectExpr(
        *entries_df.columns,
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's likelihood over all segmentations, using 32,000 fixed pieces fitted on a 90% split."""
    vocabulary = UnigramModel.load(resolve_tokenizer_path("piece_bpe_32k.model"))
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"), vocabulary, held_out(10)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by SimHash over four-word shingles, linking those within Hamming distance 4."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each document piece a position in a 2,048-token sequence, replacing its token ids with a checksum."""
    pieces_df = tokenize_into_pieces(
        docs, load_tokenizer(resolve_tokenizer_path("word_bpe_49k.json"))
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `packing_plan` for all documents."""
    return packing_plan(read_corpus_table(spark, data_dir, "documents"))


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 integer inner products between every 100th vector and all other vectors."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    return top_inner_products(vectors_df.filter("vec_id % 100 = 0"), vectors_df)


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the labelled rows of `docs`, holding out 20% of them."""
    return train_toxicity(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(~held_out(5)),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify each document with the `toxicity_model`."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", held_out(5), "text"
    )
    return score_toxicity(docs, toxicity_model(docs, data_dir)).drop("text")


def projected_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 approximate nearest neighbours of every 100th vector using a projection index."""
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors_df.filter("vec_id % 100 = 0"), build_index(vectors_df)
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing site template boilerplate."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in a mix that weights sources by the square root of their size, without repeats."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, tempered_mixture(docs))


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to the benchmark texts, and rank it in a 25% importance-weighted sample."""
    docs, target_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return resample_by_importance(docs, target_df).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""
    tokenizer_a, tokenizer_b = (
        load_span_tokenizer(resolve_tokenizer_path(name))
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    aligned_df = align_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        tokenizer_a,
        tokenizer_b,
        with_widths=False,
    )
    hashed_df = aligned_df.withColumn(
        "groups_sha256", F.expr("if(n_groups = 0, '', sha2(groups, 256))")
    ).drop("groups")
    metric_columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return score_links(hashed_df).documents.select(
        "doc_id", *metric_columns, "groups_sha256"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of them, and flag uncertain predictions."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", held_out(3, remainder=1), "text", "lang"
    )
    return identify_languages(
        docs.drop("lang"), train_language_model(docs.filter("NOT held_out"))
    ).drop("text")
