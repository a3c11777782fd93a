"""Skew-aware joins of per-slide or per-case lookups to tables where a single key may hold most of the rows."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slideloom.runtime import (
    materialise,
    get_optimised_plan,
    estimate_size_bytes,
    get_parallelism,
)

NUM_SALTS = 16
_SALTS_PER_TASK = 8
_SALT_TYPES = ("int", "bigint", "string")

# Maximum number of 64-bit words in a Bloom filter, which bounds its broadcast size. Each key sets four bits of one word.
_BLOOM_FILTER_WORDS = 1 << 21
_KEYS_PER_WORD = 4
# With up to this many keys, `prefilter_by_keys` has a false positive rate of about 0.5%.
MAX_BLOOM_FILTER_KEYS = _BLOOM_FILTER_WORDS * _KEYS_PER_WORD
_LISTED_SLIDES = 256


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size of the frame is within `spark.sql.autoBroadcastJoinThreshold`. No job is run."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def materialize_unless_small(lookup: DataFrame) -> DataFrame:
    """Materialise the lookup unless it is known to be broadcastable. Call this first if it is joined several times.

    Spark estimates an aggregate's size from its source table, so the true size is only known once it is materialised.
    """
    return lookup if fits_broadcast(lookup) else materialise(lookup)


def with_salt(df: DataFrame) -> DataFrame:
    """Add a `salt` column in the range [0, `NUM_SALTS`)."""
    return df.withColumn("salt", _salt_column(df, NUM_SALTS))


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    how: str = "inner",
    keys: Sequence[str] = ("slide_id",),
) -> DataFrame:
    """Join `df` to a `lookup` that has one or a few rows per key, avoiding partition skew.

    A plain join sends a hot key to one task, and later aggregations that include the key stay in that task too. A
    lookup that is small enough is broadcast instead. Otherwise each hot key is salted in proportion to its row count:
    its rows are distributed across the salts and its lookup rows replicated. Counting would compute the output of a
    Python kernel twice, so in that case every key gets `NUM_SALTS`. Adaptive execution can split salts further.
    """
    lookup = materialize_unless_small(
        lookup.select(*keys) if how in ("left_semi", "left_anti") else lookup
    )
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    with_salt_counts = _make_salt_counter(df.select(*keys))
    salted_df = with_salt_counts(df).select(
        *df.columns, _salt_column(df, "n_salts").alias("salt")
    )
    replicated_lookup = with_salt_counts(lookup).select(
        *lookup.columns, F.expr("explode(sequence(0, n_salts - 1)) AS salt")
    )
    return salted_df.join(
        replicated_lookup.hint("shuffle_hash"), [*keys, "salt"], how
    ).drop("salt")


def prefilter_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Drop rows whose `keys` are not in `lookup`, map-side. False positives are possible; false negatives are not.

    This avoids shuffling large rows that a later join would drop. Keys that are small enough to broadcast are
    matched exactly. Larger key sets use a Bloom filter of bounded size, stored as a table of 64-bit words.
    """
    key_hash = F.xxhash64(*keys)
    lookup_hashes = materialize_unless_small(
        lookup.select(key_hash.alias("wanted_key")).distinct()
    )
    if fits_broadcast(lookup_hashes):
        return df.join(
            F.broadcast(lookup_hashes), key_hash == F.col("wanted_key"), "left_semi"
        )
    n_words = min(1 + lookup_hashes.count() // _KEYS_PER_WORD, _BLOOM_FILTER_WORDS)

    def get_word_and_bitmask(hash_column: str) -> tuple[Column, Column]:
        bitmask = " | ".join(
            f"shiftleft(1L, int(shiftright({hash_column}, {shift}) & 63))"
            for shift in range(0, 24, 6)
        )
        return F.expr(f"shiftrightunsigned({hash_column}, 24) % {n_words}"), F.expr(
            bitmask
        )

    word_index, bitmask = get_word_and_bitmask("wanted_key")
    bloom_filter = lookup_hashes.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(bitmask).alias("filter_bits")
    )
    word_index, bitmask = get_word_and_bitmask("own_key")
    might_contain = (word_index == F.col("filter_word")) & (
        bitmask.bitwiseAND(F.col("filter_bits")) == bitmask
    )
    return (
        df.withColumn("own_key", key_hash)
        .join(F.broadcast(bloom_filter), might_contain, "left_semi")
        .drop("own_key")
    )


def filter_by_slides(df: DataFrame, slides: DataFrame) -> DataFrame:
    """Filter `df` to the materialised `slides`. Small sets use an IN filter to allow Parquet predicate pushdown."""
    if (
        len(slide_rows := slides.select("slide_id").take(_LISTED_SLIDES + 1))
        > _LISTED_SLIDES
    ):
        return join_lookup(df, slides, "left_semi")
    return df.where(F.col("slide_id").isin([slide_id for (slide_id,) in slide_rows]))


def _salt_column(df: DataFrame, n_salts: int | str) -> Column:
    """Hash the row's integer and string columns into a salt that is deterministic across task retries."""
    hash_columns = ", ".join(name for name, dtype in df.dtypes if dtype in _SALT_TYPES)
    return F.expr(f"int(pmod(xxhash64({hash_columns}), {n_salts}))")


def _make_salt_counter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds `n_salts` per key, so each salt holds a small fraction of a task's share of `keys`.

    Fewer than `_SALTS_PER_TASK` keys per task can need more than one salt, which bounds the broadcast size.
    """
    if re.search("InArrow|InPandas|EvalPython", get_optimised_plan(keys)):
        return lambda df: df.withColumn("n_salts", F.lit(NUM_SALTS))
    key_hash = F.xxhash64(
        *(F.col(field.name).try_cast(field.dataType) for field in keys.schema)
    )
    key_counts = materialise(keys.groupBy(key_hash.alias("large_key")).count())
    n_rows = key_counts.agg(F.sum("count")).first()[0] or 0
    rows_per_salt = 1 + n_rows // (_SALTS_PER_TASK * get_parallelism(keys.sparkSession))
    hot_keys = key_counts.where(f"count > {rows_per_salt}").selectExpr(
        "large_key", f"int(ceil(count / {rows_per_salt})) AS n_salts"
    )
    return lambda df: df.join(
        F.broadcast(hot_keys), key_hash == F.col("large_key"), "left"
    ).fillna(1, ["n_salts"])
