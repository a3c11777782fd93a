"""Interleave sources according to target weights, using only built-in Spark functions.

Each source is shuffled and split into blocks, and the `slideloom.llm.pfair` schedule assigns one block to each slot of
the mix. Weights are integer shares of a period, after which the schedule repeats; only the part that the mix needs is
computed. Each document's slot is then derived from its block number alone.

Sources with equal quotas are scheduled as one group and share its slots round-robin. Each such slot lies between the
release time and deadline of the source's own block, so the fairness bound holds per source for any group size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slideloom.llm import pfair
from slideloom.llm.frames import column, content_hash, passthrough_struct
from slideloom.operators.lookups import fits_broadcast, join_lookup
from slideloom.operators.ordering import with_running_totals, shuffle_rows
from slideloom.runtime import create_local_df, materialise, get_parallelism

_OUTPUT_COLUMNS = [
    "weight",
    "block",
    "block_offset",
    "release",
    "deadline",
    "slot",
    "in_mix",
]


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for a weighted mixture of sources.

    `weights` are relative and may cover any number of sources. They are read as exact decimals, to a precision of 18
    digits of their sum. Unlisted sources and the null source are pooled into one source with weight `rest`. A block
    holds `block_size` documents or, if `size_column` is set, the documents that start within `block_size` units of that
    column. The mix has `n_slots` slots; by default it ends when the first source is exhausted.
    """

    weights: Mapping[str, float]
    rest: float = 0.0
    n_slots: int | None = None
    size_column: str | None = None
    block_size: int = 1

    def __post_init__(self) -> None:
        weights = [*self.weights.values(), self.rest]
        if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
            raise ValueError("weights must be finite, not negative, and not all zero")
        if self.block_size < 1:
            raise ValueError("give blocks a positive size")

    def shares(self) -> dict[str | None, int]:
        """Return the slots per period for each source with nonzero weight. The None key is the `rest` pool."""
        raw_weights = [*sorted(self.weights.items()), (None, self.rest)]
        weights = {
            name: Fraction(str(weight)) for name, weight in raw_weights if weight
        }
        total = sum(weights.values())
        period = min(
            math.lcm(*((weight / total).denominator for weight in weights.values())),
            pfair.MAX_PERIOD,
        )
        return {
            name: max(1, round(weight / total * period))
            for name, weight in weights.items()
        }


@dataclass(frozen=True)
class QuotaMixture:
    """A mixture that takes an exact number of blocks from each source, for any number of sources.

    `sources` has one row per `source_key`. Sources with equal quotas form a group that shares a `source_no`; `seat` is
    the source's index within the group and `n_seats` is the group size. `slots` holds the slot count for each
    `source_no`. Unlisted sources have zero weight.
    """

    sources: DataFrame
    slots: list[int]
    size_column: str | None = None
    block_size: int = 1

    @property
    def n_slots(self) -> int:
        """The total number of slots in the mix."""
        return sum(self.slots)


def tempered_mixture(
    docs: DataFrame,
    exponent: float = 0.5,
    size_column: str | None = None,
    block_size: int = 1,
) -> MixtureConfig | QuotaMixture:
    """Build a temperature-scaled mixture that downsamples large sources without repeating any data.

    A source's target is the corpus size times its share of size ** `exponent`, capped at the source's own size. Every
    source, including the null source, has its own target. Only the distinct sizes are collected to the driver, and
    there are fewer than sqrt(2 n) of those for n blocks.
    """
    if block_size < 1:
        raise ValueError("give blocks a positive size")
    totals_df = (
        docs.groupBy(_source_key())
        .agg(F.sum(_document_size(size_column)).alias("amount"))
        .filter("amount > 0")
    )
    sizes_df = materialise(
        totals_df.selectExpr(
            "source_key", f"(amount + {block_size - 1}) div {block_size} AS n_blocks"
        )
    )
    size_histogram = dict(sizes_df.groupBy("n_blocks").count().collect())
    if not size_histogram:
        return MixtureConfig({}, 1, 1, size_column, block_size)
    total_blocks = sum(size * n for size, n in size_histogram.items())
    scale = total_blocks / math.fsum(
        size**exponent * n for size, n in size_histogram.items()
    )
    targets_df = sizes_df.withColumn(
        "target",
        F.least("n_blocks", F.ceil(scale * F.pow("n_blocks", float(exponent)))),
    )
    groups = sorted(targets_df.groupBy("target").count().collect())
    sources_df = shuffle_rows(targets_df, ["target"], "source_key", 0).select(
        "source_key",
        (F.array_position(F.lit([target for target, _ in groups]), F.col("target")) - 1)
        .cast("int")
        .alias("source_no"),
        F.col("position").alias("seat"),
        F.col("group_size").alias("n_seats"),
    )
    return QuotaMixture(
        materialise(sources_df),
        [target * n for target, n in groups],
        size_column,
        block_size,
    )


def mix_sources(
    docs: DataFrame, mixture: MixtureConfig | QuotaMixture, seed: int = 0
) -> DataFrame:
    """Assign each row a position in the mix by `source` and `doc_id`. The mix is ordered by `slot`, `block_offset`.

    Adds the source's effective `weight`; the row's `block` and `block_offset` within its source; the block's `release`,
    `deadline` and `slot`; and `in_mix`, which is true if the slot is before the end of the mix. Rows past the end get
    slots in later periods if the mix spans a full period, and no slot otherwise. `seed` controls the shuffle order.

    Rows from zero-weight sources get nulls and are not in the mix. Null or negative sizes count as 0. Null and
    duplicate ids are scheduled normally, with ties broken by content. Other columns pass through, unless an output
    column of the same name replaces them. Empty input returns an empty result.
    """
    rows_df = docs.select(
        passthrough_struct(docs, _OUTPUT_COLUMNS),
        *_sampling_columns(mixture, seed),
        content_hash(docs).alias("content"),
    )
    return _schedule_documents(rows_df, mixture).select("row.*", *_OUTPUT_COLUMNS)


def select_mixed_documents(
    docs: DataFrame, mixture: MixtureConfig | QuotaMixture, seed: int = 0
) -> DataFrame:
    """Return the rows that `mix_sources` includes in the mix, in mix order and with only their original columns.

    Only ids are scheduled. The full rows are then joined to their slots and shuffled straight to the output partition.
    """
    hashed_df = docs.select(
        passthrough_struct(docs, []),
        *_sampling_columns(mixture, seed),
        content_hash(docs).alias("content"),
    )
    rows_df = hashed_df.withColumn("key", F.xxhash64("draw", "source_key", "amount"))
    ids_df = rows_df.selectExpr(
        "struct(draw, key) AS row", "source_key", "amount", "draw", "key AS content"
    )
    slots_df = materialise(
        _schedule_documents(ids_df, mixture)
        .filter("in_mix")
        .select("row.*", "slot", "block_offset")
    )
    join_keys = ["draw", "key"]
    if not rows_df.groupBy(*join_keys).count().filter("count > 1").isEmpty():
        copy_no_sql = (
            "row_number() OVER (PARTITION BY draw, key ORDER BY {}) AS copy_no"
        )
        rows_df = rows_df.selectExpr("*", copy_no_sql.format("content"))
        slots_df = slots_df.selectExpr("*", copy_no_sql.format("slot"))
        join_keys.append("copy_no")
    n_partitions = get_parallelism(docs.sparkSession)
    n_slots = 1 + (slots_df.agg(F.max("slot")).first()[0] or 0)
    partitioned_df = rows_df.join(slots_df, join_keys).repartitionById(
        n_partitions, F.expr(f"int(slot * {n_partitions} div {n_slots})")
    )
    return partitioned_df.sortWithinPartitions("slot", "block_offset").select("row.*")


def _sampling_columns(mixture: MixtureConfig | QuotaMixture, seed: int) -> list[Column]:
    return [
        _source_key(),
        _document_size(mixture.size_column).alias("amount"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
    ]


def _schedule_documents(
    df: DataFrame, mixture: MixtureConfig | QuotaMixture
) -> DataFrame:
    spark = df.sparkSession
    rows_df, shares = _with_source_positions(df, mixture)
    # Compute running totals per range of the random sort key, so even the largest source is spread over all tasks.
    range_bucket = F.shiftright("draw", 61 - get_parallelism(spark).bit_length())
    totals_df = with_running_totals(
        rows_df,
        ["source_no", "seat"],
        range_bucket,
        "draw, content",
        {"through": "amount"},
    )
    blocks_df = totals_df.selectExpr(
        "row",
        "source_no",
        "seat",
        "n_seats",
        "through",
        f"if(source_no >= 0, (through - amount) div {mixture.block_size}, NULL) AS block",
        f"if(source_no >= 0, (through - amount) % {mixture.block_size}, NULL) AS block_offset",
    )
    n_slots = mixture.n_slots
    if n_slots is None:
        missing_blocks = _first_missing_blocks(rows_df, shares, mixture.block_size)
        n_slots = min(
            -(-(block + 1) * sum(shares) // shares[source_no])
            for source_no, block in missing_blocks
        )
    schedule_df = materialise(
        pfair.build_pfair_schedule(spark, shares, min(n_slots, sum(shares)))
    )
    is_periodic = n_slots >= sum(shares)
    if mixture.n_slots is None:
        single_source_exprs = "0 AS seat", "1 AS n_seats", "0 AS through"
        missing_df = create_local_df(
            spark, missing_blocks, "source_no int, block long"
        ).selectExpr("*", *single_source_exprs)
        n_slots = (
            _with_slots(missing_df, schedule_df, shares, is_periodic)
            .agg(F.min("slot"))
            .first()[0]
        )
    return _with_slots(blocks_df, schedule_df, shares, is_periodic).selectExpr(
        "*", f"coalesce(slot < {n_slots}, false) AS in_mix"
    )


def _source_key() -> Column:
    """Return `source` as a non-null join key."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("source_key")


def _document_size(size_column: str | None) -> Column:
    return (
        F.greatest(column(size_column).cast("long"), F.lit(0))
        if size_column
        else F.lit(1)
    )


def _with_source_positions(
    df: DataFrame, mixture: MixtureConfig | QuotaMixture
) -> tuple[DataFrame, list[int]]:
    """Return the rows with `source_no`, `seat` and `n_seats` added, and the slots per period for each `source_no`."""
    if isinstance(mixture, QuotaMixture):
        sources_df = mixture.sources
        shares = mixture.slots
        default_source_no = -1
    else:
        shares_by_name = mixture.shares()
        source_nos = {name: source_no for source_no, name in enumerate(shares_by_name)}
        shares = list(shares_by_name.values())
        source_rows = [
            (f"={name}", source_nos.get(name, -1), 0, 1) for name in mixture.weights
        ]
        default_source_no = source_nos.get(None, -1)
        sources_df = create_local_df(
            df.sparkSession,
            source_rows,
            "source_key string, source_no int, seat long, n_seats long",
        )
    return (
        join_lookup(df, sources_df, "left", ["source_key"]).fillna(
            {"source_no": default_source_no, "seat": 0, "n_seats": 1}
        ),
        shares,
    )


def _first_missing_blocks(
    df: DataFrame, shares: list[int], block_size: int
) -> list[tuple[int, int]]:
    """Return each configured source's `source_no` and the index one past its last block."""
    source_sizes = dict(df.groupBy("source_no").sum("amount").collect())
    return [
        (source_no, -(-source_sizes.get(source_no, 0) // block_size))
        for source_no in range(len(shares))
    ]


def _with_slots(
    blocks_df: DataFrame, schedule_df: DataFrame, shares: list[int], is_periodic: bool
) -> DataFrame:
    """Add each block's slot from `schedule_df`, which must cover a full period if `is_periodic` is true."""
    period = sum(shares)
    shares_df = create_local_df(
        blocks_df.sparkSession, enumerate(shares), "source_no int, share long"
    )
    # Zero-weight rows never match a source. Use their running total as the join key to avoid skew.
    turn_sql = f"coalesce((block * n_seats + seat){' % share' if is_periodic else ''}, through)"
    weighted_df = join_lookup(blocks_df, shares_df, "left", ["source_no"])
    keyed_df = weighted_df.selectExpr(
        "*", "share div n_seats AS own_share", f"{turn_sql} AS turn"
    )
    release_sql, deadline_sql = pfair.block_window_sql("block", "own_share", period)
    join_strategy = "broadcast" if fits_broadcast(schedule_df) else "shuffle_hash"
    return keyed_df.join(
        schedule_df.hint(join_strategy), ["source_no", "turn"], "left"
    ).selectExpr(
        "*",
        f"own_share / {period}D AS weight",
        f"if(tick IS NULL, NULL, {release_sql}) AS release",
        f"if(tick IS NULL, NULL, {deadline_sql}) AS deadline",
        f"if(tick IS NULL, NULL, (block div own_share) * {period}L + tick) AS slot",
    )
