"""Tissue coverage of each patch in a grid.

Edges are exploded to the grid rows they overlap, which distributes a very large contour across tasks and avoids a
patch-to-polygon join. Each task then clips its rows in bulk; see `slideloom.kernels.clipping`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slideloom.kernels.clipping import Edges, compute_tissue_areas
from slideloom.kernels.network import Bags
from slideloom.operators.scanlines import explode_range
from slideloom.runtime import spread

# Coverage below this threshold is a rounding error or a sliver, and is reported as 0.
MIN_COVERAGE = 1e-6

_EDGE_COLUMNS = Edges._fields[1:]
_GRID_COLUMNS = (
    "grid_x",
    "grid_y",
    "n_x",
    "n_y",
    "size_x",
    "size_y",
    "step_x",
    "step_y",
)
_PATCHES_PER_CHUNK = 1 << 18


def compute_patch_coverage(edges: DataFrame, shape_key: Sequence[str]) -> DataFrame:
    """Return one row per shape and grid patch, with the patch corner (x, y) and its `tissue_share` from 0 to 1.

    Each edge has a `ring_no`, endpoints (x1, y1) and (x2, y2) with y1 <= y2, and its shape's grid: origin `grid_x`,
    patch count `n_x`, patch size `size_x` and stride `step_x`, and likewise for y. Other columns are passed through.
    """
    passthrough = [
        name for name in edges.columns if name not in (*_EDGE_COLUMNS, *_GRID_COLUMNS)
    ]
    row_edges = explode_range(
        edges,
        "grid_row",
        "greatest(ceil((y1 - size_y - grid_y) / step_y), 0)",
        "least(floor((y2 - grid_y) / step_y), n_y - 1)",
    ).selectExpr("*", "int(grid_y + grid_row * step_y) AS y")
    relative_edges = F.expr(
        "collect_list(struct(ring_no, x1 - grid_x, y1 - y, x2 - grid_x, y2 - y)) AS edges"
    )
    grid_rows = (
        spread(row_edges, *shape_key, "y")
        .groupBy(*passthrough, "y", *_GRID_COLUMNS)
        .agg(relative_edges)
    )
    patch_schema = StructType.fromDDL("x int, y int, tissue_share double")
    return grid_rows.mapInArrow(
        partial(_clip_rows, passthrough),
        StructType([*grid_rows.select(*passthrough).schema, *patch_schema]),
    )


def _clip_rows(
    kept: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_ids = np.cumsum(batch["n_x"].to_numpy()) // _PATCHES_PER_CHUNK
        group_keys = np.column_stack(
            [
                *(batch[name].to_numpy() for name in ("size_x", "size_y", "step_x")),
                chunk_ids,
            ]
        )
        for key in np.unique(group_keys, axis=0):
            (width, height, step, _), rows = key, batch.filter(
                (group_keys == key).all(axis=1)
            )
            edge_lists = rows["edges"]
            n_patches = rows["n_x"].to_numpy()
            columns = edge_lists.value_parent_indices(), *edge_lists.flatten().flatten()
            edges = Edges(*(column.to_numpy() for column in columns))
            coverage = compute_tissue_areas(edges, n_patches, width, height, step) / (
                width * height
            )
            _, offsets, row_indices = Bags.of_sizes(n_patches)
            x = rows["grid_x"].to_numpy()[row_indices] + step * (
                np.arange(len(row_indices)) - offsets[row_indices]
            )
            patch_columns = {"x": x.astype(np.int32), "y": rows["y"].take(row_indices)}
            patch_columns["tissue_share"] = np.where(
                coverage < MIN_COVERAGE, 0, np.minimum(coverage, 1)
            )
            yield pa.record_batch(
                {name: rows[name].take(row_indices) for name in kept} | patch_columns
            )
