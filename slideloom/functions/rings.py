"""Geometry expressions for rings: implicitly closed arrays of (x, y) vertices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _next_vertices_sql(ring: str) -> str:
    return f"concat(slice({ring}, 2, size({ring})), slice({ring}, 1, 1))"


def _area_sql(ring: str, downsample: str | None = None) -> str:
    """Build SQL for the trapezoid form of the shoelace formula, whose products are exact in double precision."""
    div_sql = f" div {downsample}" if downsample else ""
    trapezoid = (
        f"(double(a.x{div_sql}) + b.x{div_sql}) * (double(b.y{div_sql}) - a.y{div_sql})"
    )
    trapezoids = f"zip_with({ring}, {_next_vertices_sql(ring)}, (a, b) -> {trapezoid})"
    return (
        f"abs(aggregate({trapezoids}, 0D, (total, trapezoid) -> total + trapezoid)) / 2"
    )


def explode_ring_edges(ring: str) -> Column:
    """Explode a ring into one row per edge, with start vertex `tail` and end vertex `head`."""
    return F.expr(
        f"inline(arrays_zip({ring}, {_next_vertices_sql(ring)})) AS (tail, head)"
    )


def ring_area(ring: str, downsample: str | None = None) -> Column:
    """Return the absolute shoelace area (0 for a point or line), dividing coordinates by `downsample` if given."""
    return F.expr(_area_sql(ring, downsample))


def ring_areas(rings: str) -> Column:
    """Return the area of each ring in an array, or an empty array for null input."""
    return F.expr(
        f"coalesce(transform({rings}, member -> {_area_sql('member')}), array())"
    )


def ring_extent(ring: str, axis: str) -> Column:
    """Return the size in pixels of the ring's bounding box along "x" or "y"."""
    return F.expr(f"1L + array_max({ring}.{axis}) - array_min({ring}.{axis})")
