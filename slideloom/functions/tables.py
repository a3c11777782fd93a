"""Table-valued functions for Spark SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

# With a single generator in the body, a lateral call is planned as a projection of the outer rows instead of a join.
_PATCH_GRID_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION patch_grid(
    min_x BIGINT, min_y BIGINT, max_x BIGINT, max_y BIGINT, step BIGINT DEFAULT 256
)
RETURNS TABLE (x INT, y INT)
RETURN SELECT inline(flatten(transform(
    CASE WHEN step < 1 THEN raise_error('the step of patch_grid must be positive')
         WHEN min_x <= max_x AND min_y <= max_y THEN sequence(min_y, max_y, step) END,
    corner_y -> transform(
        sequence(min_x, greatest(min_x, max_x), greatest(step, 1)),
        corner_x -> struct(int(corner_x) AS x, int(corner_y) AS y)
    )
)))"""


def register_sql_functions(spark: SparkSession) -> None:
    """Register `patch_grid(min_x, min_y, max_x, max_y [, step])` in the session.

    The function returns patch corners (x, y) spaced `step` apart, from the minimum to the maximum inclusive. It
    returns no rows if either range is empty or null:

        SELECT slide_id, x, y FROM regions, LATERAL patch_grid(min_x, min_y, max_x, max_y, 128)

    All corners from one call must fit in a single row. `slideloom.operators.patching.generate_grid_candidates` has no
    such limit.
    """
    spark.sql(_PATCH_GRID_DDL)
