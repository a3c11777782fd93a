"""Proportionate-fair (Pfair) scheduling for any number of sources, using only built-in Spark functions.

Block j (0-based) of a source with weight w is released at slot floor(j / w) and due before slot ceil((j + 1) / w).
Earliest-deadline-first (EDF) scheduling meets every deadline, so after any t slots a source's block count differs from
w * t by less than one (Baruah, Cohen, Plaxton and Varvel, "Proportionate progress", 1996).

Slots are partitioned into intervals (the `stretch` column). The blocks still pending at the end of an interval can be
derived from release times alone, without scheduling the earlier slots. This assigns every block to an interval, and the
intervals are then scheduled independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slideloom.functions.basics import exprs
from slideloom.operators.ordering import (
    over,
    cumulative_window_sql,
    with_running_totals,
)
from slideloom.runtime import create_local_df, materialise, spread

# For two values up to this limit, the product is exact as a Spark decimal and the quotient fits in a long.
MAX_PERIOD = 10**18

_MIN_INTERVAL_SLOTS = 1024
_INTERVALS_PER_SLICE = 4096


def block_window_sql(block_sql: str, share_sql: str, period: int) -> tuple[str, str]:
    """Return SQL for a block's release time and deadline, given that its source has `share_sql` slots per `period`."""
    # Use a type wide enough to multiply the period by a block number without overflow.
    period_sql = (
        f"{period}L" if period < 1 << 24 else f"cast({period} AS decimal(19, 0))"
    )
    return (
        f"{block_sql} * {period_sql} div {share_sql}",
        f"(({block_sql} + 1) * {period_sql} - 1) div {share_sql} + 1",
    )


def build_pfair_schedule(
    spark: SparkSession, shares: Sequence[int], n_slots: int
) -> DataFrame:
    """Return one row per `tick` below `n_slots`, with the scheduled `source_no` and its 0-based block index `turn`.

    A source's weight is its share divided by the sum of `shares`. Deadline ties go to the lowest `source_no`.
    """
    interval_size = max(_MIN_INTERVAL_SLOTS, len(shares))
    n_intervals = -(-max(n_slots, 1) // interval_size)
    blocks_df = materialise(_released_blocks(spark, shares, interval_size, n_intervals))
    deferred_df = (
        _pending_blocks(blocks_df, interval_size, n_intervals)
        .groupBy("source_no", "turn")
        .agg(F.expr("max(stretch) + 1 AS later"))
    )
    assigned_df = blocks_df.join(deferred_df, ["source_no", "turn"], "left").withColumn(
        "stretch", F.coalesce("later", "stretch")
    )
    # In deadline order, each block takes the first free slot at or after its release. This is equivalent to EDF.
    queue_sql = f"sort_array(collect_list(struct(deadline, source_no, turn, release - stretch * {interval_size} AS wish)))"
    scheduled_df = _assign_free_slots(
        spread(assigned_df.filter(f"stretch < {n_intervals}"), "stretch"), queue_sql
    )
    return scheduled_df.selectExpr(
        f"stretch * {interval_size} + place AS tick", "source_no", "turn"
    ).filter(f"tick < {n_slots}")


def _released_blocks(
    spark: SparkSession, shares: Sequence[int], interval_size: int, n_intervals: int
) -> DataFrame:
    """Return every block released within the intervals, with its interval (`stretch`) and backlog change (`dip`).

    The backlog is the number of blocks released but not yet scheduled. It does not depend on which blocks are chosen,
    and its local minima occur just before a release. `dip` is the change in backlog from the start of the interval to
    just before the block's release, and `later_dip` is the minimum `dip` of later releases in the same interval.
    """
    period = sum(shares)
    source_rows = [
        (source_no, share, -(-n_intervals * interval_size * share // period))
        for source_no, share in enumerate(shares)
    ]
    sources_df = create_local_df(
        spark, source_rows, "source_no int, share long, n_turns long"
    )
    chunks_df = sources_df.selectExpr(
        "*", f"explode(sequence(0L, n_turns - 1, {interval_size})) AS first"
    )
    turn_sql = (
        f"explode(sequence(first, least(first + {interval_size}, n_turns) - 1)) AS turn"
    )
    turns_df = spread(chunks_df, "source_no", "first").selectExpr(
        "source_no", "share", turn_sql
    )
    release_sql, deadline_sql = block_window_sql("turn", "share", period)
    blocks_df = turns_df.selectExpr(
        "source_no", "turn", f"{release_sql} AS release", f"{deadline_sql} AS deadline"
    )
    backlog_delta_sql = f"rank() OVER (PARTITION BY stretch ORDER BY release) - 1 - release % {interval_size} AS dip"
    later_releases_window = over(
        ["stretch"], "release DESC", "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    deltas_df = blocks_df.selectExpr(
        "*", f"release div {interval_size} AS stretch"
    ).selectExpr("*", backlog_delta_sql)
    return deltas_df.selectExpr("*", f"min(dip) {later_releases_window} AS later_dip")


def _pending_blocks(
    blocks_df: DataFrame, interval_size: int, n_intervals: int
) -> DataFrame:
    """Return one row per block and interval (`stretch`) where the block is still pending at the end of the interval.

    Only blocks released before the boundary and due after it are candidates, at most one per source. All other released
    blocks are due sooner, so a candidate is scheduled only when the backlog is too small to include it. Of the blocks
    released by a given time, the number still pending cannot exceed the minimum backlog since then. Within that limit,
    the blocks with the latest deadlines remain pending.
    """
    stats_df = blocks_df.groupBy("stretch").agg(
        *exprs(
            "count(*) AS n", f"min(if(release % {interval_size} > 0, dip, NULL)) low"
        )
    )
    intervals_df = (
        blocks_df.sparkSession.range(n_intervals)
        .toDF("stretch")
        .join(stats_df, "stretch", "left")
        .fillna(0, ["n"])
    )
    slice_no = F.expr(f"stretch div {_INTERVALS_PER_SLICE}")
    backlog_growth = {"at_end": f"n - {interval_size}"}
    totals_df = with_running_totals(
        intervals_df.selectExpr("*", "0 AS mix"),
        ["mix"],
        slice_no,
        "stretch",
        backlog_growth,
    )
    backlogs_df = totals_df.selectExpr(
        "stretch", "low", "at_end", f"at_end - n + {interval_size} AS at_start"
    )

    last_interval_sql = f"least((deadline - 1) div {interval_size}, {n_intervals}) - 1"
    spanning_df = blocks_df.filter(f"stretch <= {last_interval_sql}").withColumnRenamed(
        "stretch", "first"
    )
    candidates_df = spanning_df.selectExpr(
        "*", f"explode(sequence(first, {last_interval_sql})) AS stretch"
    ).join(backlogs_df, "stretch")
    min_backlog_sql = "least(at_end, at_start + if(stretch = first, later_dip, low))"
    bounded_df = candidates_df.selectExpr(
        "*",
        f"min({min_backlog_sql}) {cumulative_window_sql(['source_no', 'turn'], 'stretch')} AS room",
    )
    queue_sql = "sort_array(collect_list(struct(deadline, source_no, turn, at_end - room AS wish, at_end)), false)"
    return _assign_free_slots(spread(bounded_df, "stretch"), queue_sql).filter(
        "place < at_end"
    )


def _assign_free_slots(df: DataFrame, queue_sql: str) -> DataFrame:
    """Assign each entry of an interval's queue, in order, the first free slot (`place`) at or after its `wish`.

    Occupancy is tracked with one character per slot, so finding and claiming a slot costs about one string copy.
    """
    next_free_sql = "locate('o', state.free, int(greatest(member.wish, 0)) + 1)"
    slots_sql = f"""aggregate(
        queue,
        struct(repeat('o', int(size(queue) + greatest(array_max(queue.wish), 0))) AS free, '' AS taken),
        (state, member) -> transform(
            array({next_free_sql}),
            at -> struct(overlay(state.free, 'x', at) AS free, concat(state.taken, ',', at - 1) AS taken)
        )[0],
        state -> cast(split(substring(state.taken, 2), ',') AS array<int>)
    )"""
    queues_df = df.groupBy("stretch").agg(F.expr(f"{queue_sql} AS queue"))
    assignments_sql = f"inline_outer(arrays_zip(queue, {slots_sql})) AS (member, place)"
    return queues_df.selectExpr("stretch", assignments_sql).select(
        "stretch", "member.*", "place"
    )
