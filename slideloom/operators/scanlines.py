"""Exact scanline filling of polygon rings, implemented entirely in Spark SQL.

Testing every point against every edge is O(points * vertices). Instead, each edge is exploded into the scanlines it
intersects, and a window pairs the intersections on each scanline into spans (the even-odd rule). The cost is
proportional to the perimeter, and the scanlines of a very large contour are distributed across many tasks.

Runs of up to `WORD_BITS` adjacent positions are then processed together as a bitmask.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from slideloom.functions.rings import explode_ring_edges
from slideloom.operators.ordering import over, cumulative_window_sql

WORD_BITS = 32


def _other_columns(df: DataFrame, *excluded: str) -> list[str]:
    return [column for column in df.columns if column not in excluded]


def explode_range(df: DataFrame, name: str, first: str, last: str) -> DataFrame:
    """Repeat each row for every integer from `first` to `last` inclusive, dropping rows with an empty range."""
    return df.selectExpr(
        "*",
        f"explode(if({first} <= {last}, sequence({first}, {last}), NULL)) AS {name}",
    )


def explode_rings(contours: DataFrame) -> DataFrame:
    """Explode contours into one row per `ring`. `ring_no` 0 is the exterior ring, followed by its holes."""
    rings_sql = (
        "posexplode(concat(array(ring), coalesce(holes, array()))) AS (ring_no, ring)"
    )
    return contours.selectExpr(*_other_columns(contours, "ring", "holes"), rings_sql)


def explode_edges(rings: DataFrame, downsample: str | None = None) -> DataFrame:
    """Explode `ring` into edges from (x1, y1) to (x2, y2) with y1 <= y2, scaled down by `downsample` if given."""
    passthrough = _other_columns(rings, "ring")
    endpoints = {
        "x1": "if(tail.y <= head.y, tail.x, head.x)",
        "y1": "least(tail.y, head.y)",
        "x2": "if(tail.y <= head.y, head.x, tail.x)",
        "y2": "greatest(tail.y, head.y)",
    }
    scaled = (
        f"floor({coord} / {downsample})" if downsample else f"bigint({coord})"
        for coord in endpoints.values()
    )
    return (
        rings.select(*passthrough, explode_ring_edges("ring"))
        .selectExpr(*passthrough, *scaled)
        .toDF(*passthrough, *endpoints)
    )


def intersect_scanlines(edges: DataFrame) -> DataFrame:
    """Replace each edge with its intersection with the row's scanline `y`, which must lie between its endpoints.

    An edge *crosses* at `meet_x`, unless the scanline is at `y2`. There it only *touches*, from `meet_x` to
    `touch_to`, so that no vertex is counted twice. Only integer positions are tested, so a crossing between two
    integers is snapped to their midpoint, which keeps the arithmetic exact.
    """

    def crossing_sql(dy: str) -> str:
        return f"x1 + {dy} * (x2 - x1) div (y2 - y1) + sign({dy} * (x2 - x1) % (y2 - y1)) / 2"

    # Only edges spanning over half the coordinate range can overflow 64 bits, so those use decimal arithmetic.
    return edges.selectExpr(
        *_other_columns(edges, "x1", "y1", "x2", "y2"),
        f"""CASE WHEN y1 = y2 THEN least(x1, x2) WHEN y = y2 THEN x2
                 WHEN y2 - y1 < {2**31} THEN {crossing_sql("(y - y1)")}
                 ELSE {crossing_sql("cast(y - y1 AS decimal(11, 0))")} END AS meet_x""",
        "CASE WHEN y1 = y2 THEN greatest(x1, x2) WHEN y = y2 THEN x2 END AS touch_to",
    )


def compute_scanline_spans(
    intersections: DataFrame, ring_keys: Sequence[str], strictly: str = "false"
) -> DataFrame:
    """Return the integer spans `first_x` to `last_x` of each scanline `y` that lie inside the ring or on its boundary.

    The boundary is excluded for rings matching the SQL predicate `strictly`. Spans on one scanline may overlap.
    """
    partition_keys = [*ring_keys, "y"]
    windowed = intersections.selectExpr(
        "*",
        f"count_if(touch_to IS NULL) {cumulative_window_sql(partition_keys, 'meet_x')} % 2 = 1 AS goes_inside",
        f"max(coalesce(touch_to, meet_x)) {cumulative_window_sql(partition_keys, 'meet_x')} AS edge_ends",
        f"lead(meet_x) {over(partition_keys, 'meet_x')} AS next_x",
    )
    return windowed.selectExpr(
        *_other_columns(intersections, "meet_x", "touch_to"),
        f"if({strictly}, floor(edge_ends) + 1, ceil(meet_x)) AS first_x",
        f"""if({strictly}, if(goes_inside, ceil(next_x) - 1, NULL),
                           greatest(touch_to, if(goes_inside, floor(next_x), NULL))) AS last_x""",
    ).filter("first_x <= last_x")


def explode_words(df: DataFrame, first: str, last: str) -> DataFrame:
    """Repeat each row for every bitmask `word` that overlaps positions `first` to `last`."""
    return explode_range(
        df, "word", f"floor({first} / {WORD_BITS})", f"floor({last} / {WORD_BITS})"
    )


def word_mask_sql(first: str, last: str) -> str:
    """Return SQL for the bitmask of positions `first` to `last` within the row's `word`."""

    def bit_value_sql(position: str) -> str:
        return f"shiftleft(1L, int(least(greatest({position} - word * {WORD_BITS}, 0), {WORD_BITS})))"

    return f"greatest({bit_value_sql(f'{last} + 1')} - {bit_value_sql(first)}, 0)"


def explode_bits(df: DataFrame, mask_column: str) -> DataFrame:
    """Repeat each row for every `bit` that is set in `mask_column`."""
    return df.selectExpr("*", f"explode(sequence(0, {WORD_BITS - 1})) AS bit").filter(
        f"getbit({mask_column}, bit) = 1"
    )
