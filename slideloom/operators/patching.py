"""Generate a grid of patches over tissue, given as contours or as the borders of segmented regions.

Each shape's grid starts at the corner of its bounding box. These optional columns adjust it per shape:

* `contour_fn`: the name of a tissue test that overrides the grid's;
* `scale_x`, `scale_y`: scale factors from a coarser patching level to full resolution;
* `limit_w`, `limit_h`: the bounds that patches must fit within (null for no limit);
* `roi`: a box (x1, y1, x2, y2) that clamps the grid origin and must contain all patch corners (null for none).

All other columns are passed through to the patches.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import InitVar, dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slideloom.functions.basics import exprs
from slideloom.operators import scanlines
from slideloom.operators.contours import is_chosen
from slideloom.operators.lookups import join_lookup
from slideloom.operators.shares import compute_patch_coverage
from slideloom.runtime import spread

PATCH_SIZE = 256
# Grid rows per partitioning band: small shapes stay in one task, and large ones are split across tasks.
_BAND_ROWS = 16
_MAX_TEST_POINTS = 9


@dataclass(frozen=True)
class TissueTest:
    """Sample points in a patch, and a `rule` that accepts or rejects it based on which points lie in tissue.

    On each axis a point is at the patch's "corner", its "centre", shifted from the centre to the "near" or the "far"
    side, or at a fraction of the side length. The rule is any function of a tuple of booleans. It is evaluated once per
    combination to build a truth table, never per patch. A patch whose centre is strictly inside a hole is always dropped.
    To filter patches by area coverage rather than by sample points, use a `ShareTest`.
    """

    points: tuple[tuple[str | float, str | float], ...]
    rule: InitVar[Callable[[tuple[bool, ...]], bool]] = any
    verdicts: tuple[bool, ...] = field(init=False, repr=False)

    def __post_init__(self, rule: Callable[[tuple[bool, ...]], bool]) -> None:
        if not 1 <= len(self.points) <= _MAX_TEST_POINTS or rule(
            (False,) * len(self.points)
        ):
            raise ValueError(
                f"a test has 1 to {_MAX_TEST_POINTS} points, and needs at least one in the tissue"
            )
        combinations = product((False, True), repeat=len(self.points))
        object.__setattr__(
            self, "verdicts", tuple(bool(rule(inside)) for inside in combinations)
        )


@dataclass(frozen=True, eq=False)
class ShareTest:
    """A patch filter whose `condition` is a SQL string or a Column.

    It can reference the patch's exact `tissue_share`, its corner `x` and `y`, and its shape's pass-through columns.
    """

    condition: str | Column

    @classmethod
    def at_least(cls, min_coverage: float) -> ShareTest:
        """Create a test that requires tissue coverage, rounded to six decimals, of at least `min_coverage`."""
        if not 0 <= min_coverage <= 1:
            raise ValueError("a share lies between 0 and 1")
        return cls(f"round(tissue_share, 6) >= {float(min_coverage)}D")

    def accepts(self) -> Column:
        """Return the condition as a Column, treating null as false."""
        return F.coalesce(
            (
                F.expr(self.condition)
                if isinstance(self.condition, str)
                else self.condition
            ),
            F.lit(False),
        )


def _truth_table_sql(truth_table: Sequence[bool], masks: Sequence[str]) -> str:
    """Compile a truth table to bitwise SQL over the points' hit `masks`, recursively branching on the first point."""
    if len(set(truth_table)) == 1:
        return "-1L" if truth_table[0] else "0L"
    outside = truth_table[: len(truth_table) // 2]
    inside = truth_table[len(truth_table) // 2 :]
    is_monotonic = all(map(operator.le, outside, inside))
    if_outside = (
        _truth_table_sql(outside, masks[1:])
        if is_monotonic
        else f"(~{masks[0]} & {_truth_table_sql(outside, masks[1:])})"
    )
    return f"(({masks[0]} & {_truth_table_sql(inside, masks[1:])}) | {if_outside})"


_FOUR_POINT_OFFSETS = tuple(product(("near", "far"), repeat=2))

TISSUE_TESTS = {
    "basic": TissueTest((("corner", "corner"),)),
    "center": TissueTest((("centre", "centre"),)),
    "four_pt": TissueTest(_FOUR_POINT_OFFSETS),
    "four_pt_hard": TissueTest(_FOUR_POINT_OFFSETS, all),
}


@dataclass(frozen=True)
class PatchGrid:
    """A grid of square patches with side `size` and stride `step`. `centre_shift` is a fraction of half the side.

    `test` is a name in `TISSUE_TESTS` or a custom test. A shape's `contour_fn` never overrides a custom test.
    """

    size: int = PATCH_SIZE
    step: int = PATCH_SIZE
    test: str | TissueTest | ShareTest = "four_pt"
    centre_shift: float = 0.5

    def __post_init__(self) -> None:
        if isinstance(self.test, str) and self.test not in TISSUE_TESTS:
            raise ValueError(
                f"unknown tissue test {self.test!r}; choose from {sorted(TISSUE_TESTS)}"
            )
        if self.size < 1 or self.step < 1 or not 0 <= self.centre_shift <= 1:
            raise ValueError(
                "size and step must be positive, and centre_shift between 0 and 1"
            )

    @classmethod
    def overlapping(
        cls, overlap: float, size: int = PATCH_SIZE, shift_points: bool = True
    ) -> PatchGrid:
        """Create an overlapping grid for heatmaps. Higher overlap requires patches to lie further inside the tissue."""
        shift = 0.375 if overlap < 0.25 else 0.5 if overlap < 0.95 else 0.625
        return cls(
            size,
            int(size * (1 - overlap)),
            "four_pt_hard",
            shift if shift_points else 0.0,
        )


DEFAULT_GRID = PatchGrid()


class _GridBuilder:
    """Builds a patch grid over a DataFrame of shapes with bounds `min_x`, `min_y`, `max_x`, `max_y`.

    Attributes:
        number: the column that identifies a shape within a slide.
        tests, points: the active tissue tests and all their sample points.
        size, step: SQL for a patch's full-resolution size and stride, by axis.
        offset: SQL for the offset of each kind of sample point from the patch's corner.
    """

    def __init__(
        self, shapes: DataFrame, number: str, grid: PatchGrid, every_test: bool = False
    ) -> None:
        self.number = number
        self.given = set(shapes.columns)
        self.tests: Mapping[str, TissueTest] = TISSUE_TESTS
        if isinstance(grid.test, TissueTest):
            self.tests = (TISSUE_TESTS if every_test else {}) | {"own_test": grid.test}
        elif (
            isinstance(grid.test, str)
            and not every_test
            and "contour_fn" not in self.given
        ):
            self.tests = {grid.test: TISSUE_TESTS[grid.test]}
        self.points = {point for test in self.tests.values() for point in test.points}
        scale = {
            axis: f"scale_{axis}" if f"scale_{axis}" in self.given else "1"
            for axis in "xy"
        }
        self.size = {axis: f"({grid.size}L * {scale[axis]})" for axis in "xy"}
        self.step = {axis: f"({grid.step}L * {scale[axis]})" for axis in "xy"}
        centre = f"({self.size['x']} div 2)"
        shift = f"floor({centre} * {grid.centre_shift}D)"
        self.offset = {
            "corner": "0",
            "near": f"({centre} - {shift})",
            "centre": centre,
            "far": f"({centre} + {shift})",
        }
        fractions = {
            position for point in self.points for position in point
        } - self.offset.keys()
        self.offset |= {
            fraction: f"floor({self.size['x']} * {float(fraction)}D)"
            for fraction in fractions
        }

    def anchor(self, shapes: DataFrame) -> DataFrame:
        """Replace the bounds with the grid origin (`grid_x`, `grid_y`) and patch counts per axis (`n_x`, `n_y`)."""
        columns = {}
        for axis, limit in (("x", "limit_w"), ("y", "limit_h")):
            first = f"bigint(min_{axis})"
            last = f"bigint(max_{axis})"
            if "roi" in self.given:
                first = f"greatest({first}, roi.{axis}1)"
                last = f"least({last}, roi.{axis}2 - 1L)"
            if limit in self.given:
                last = f"least({last}, {limit} - {self.size[axis]})"
            columns[f"grid_{axis}"] = F.expr(first)
            columns[f"n_{axis}"] = F.expr(
                f"greatest(floor(({last} - {first}) / {self.step[axis]}) + 1, 0)"
            )
        return shapes.withColumns(columns).drop(
            "min_x", "min_y", "max_x", "max_y", "roi", "limit_w", "limit_h"
        )

    def probe_lines(self, edges: DataFrame) -> DataFrame:
        """Explode each edge into one row per sample-point scanline `y` between its `y1` and `y2`."""
        exterior_offsets = ", ".join(sorted({self.offset[dy] for _, dy in self.points}))
        offsets = f"if(ring_no = 0, array_distinct(array({exterior_offsets})), array({self.offset['centre']}))"
        grid_rows = scanlines.explode_range(
            edges.selectExpr("*", f"explode({offsets}) AS dy"),
            "grid_row",
            f"greatest(ceil((y1 - dy - grid_y) / {self.step['y']}), 0)",
            f"least(floor((y2 - dy - grid_y) / {self.step['y']}), n_y - 1)",
        )
        scanline_y = f"grid_y + grid_row * {self.step['y']} + dy AS y"
        return grid_rows.selectExpr(
            "*", scanline_y, f"grid_row div {_BAND_ROWS} AS band"
        )

    def accept(self, intersections: DataFrame) -> DataFrame:
        """Compute a bitmask of accepted patches per shape, `grid_row` and `word`, in a column named after each test."""
        band_keys = ["slide_id", self.number, "band"]
        spans = scanlines.compute_scanline_spans(
            spread(intersections, *band_keys),
            [*band_keys, "grid_row", "ring_no"],
            strictly="ring_no > 0",
        )
        words = scanlines.explode_words(
            spans, self._first_column(self.size["x"]), self._last_column("0")
        )

        def hit_mask_sql(dx: str, condition: str) -> str:
            bits = scanlines.word_mask_sql(
                self._first_column(self.offset[dx]), self._last_column(self.offset[dx])
            )
            return f"bit_or(if({condition}, {bits}, 0L))"

        def accepted_mask_sql(name: str) -> str:
            test = self.tests[name]
            masks = [
                hit_mask_sql(dx, f"ring_no = 0 AND dy = {self.offset[dy]}")
                for dx, dy in test.points
            ]
            return f"{_truth_table_sql(test.verdicts, masks)} & ~{hit_mask_sql('centre', 'ring_no > 0')} AS {name}"

        keys = [
            column
            for column in words.columns
            if column not in ("ring_no", "dy", "y", "first_x", "last_x")
        ]
        return words.groupBy(*keys).agg(*exprs(*map(accepted_mask_sql, self.tests)))

    def corners(self, accepted: DataFrame) -> DataFrame:
        """Explode the bitmasks into one (x, y) row per accepted patch corner."""
        selected_mask = next(iter(self.tests))
        if len(self.tests) > 1:
            selected_mask = (
                "CASE contour_fn "
                + " ".join(f"WHEN '{test}' THEN {test}" for test in self.tests)
                + " END"
            )
        temp_columns = {
            "grid_x",
            "grid_y",
            "n_x",
            "n_y",
            "grid_row",
            "band",
            "word",
            *self.tests,
        }
        return scanlines.explode_bits(
            accepted.selectExpr("*", f"{selected_mask} AS chosen"), "chosen"
        ).selectExpr(
            *(column for column in accepted.columns if column not in temp_columns),
            f"int(grid_x + (word * {scanlines.WORD_BITS} + bit) * {self.step['x']}) AS x",
            f"int(grid_y + grid_row * {self.step['y']}) AS y",
        )

    def shares(self, edges: DataFrame) -> DataFrame:
        """Compute tissue coverage as one (x, y, tissue_share) row per patch."""
        dimensions = {f"size_{axis}": size for axis, size in self.size.items()}
        dimensions |= {f"step_{axis}": step for axis, step in self.step.items()}
        with_dimensions = edges.withColumns(
            {name: F.expr(expr) for name, expr in dimensions.items()}
        )
        return compute_patch_coverage(with_dimensions, ["slide_id", self.number])

    def _first_column(self, dx: str) -> str:
        """Build SQL for the first grid column whose point at offset `dx` is at or after the span's start."""
        return f"greatest(ceil((first_x - grid_x - {dx}) / {self.step['x']}), 0)"

    def _last_column(self, dx: str) -> str:
        """Build SQL for the last grid column whose point at offset `dx` is at or before the span's end."""
        return f"least(floor((last_x - grid_x - {dx}) / {self.step['x']}), n_x - 1)"


def _with_bounds(contours: DataFrame) -> DataFrame:
    return contours.selectExpr(
        "*",
        "array_min(ring.x) AS min_x",
        "array_min(ring.y) AS min_y",
        "array_max(ring.x) AS max_x",
        "array_max(ring.y) AS max_y",
    )


def _filter_tissue_patches(builder: _GridBuilder, anchored: DataFrame) -> DataFrame:
    edges = scanlines.explode_edges(scanlines.explode_rings(anchored))
    return builder.accept(scanlines.intersect_scanlines(builder.probe_lines(edges)))


def generate_grid_candidates(
    contours: DataFrame, grid: PatchGrid = DEFAULT_GRID
) -> DataFrame:
    """Generate every patch corner (x, y) of each contour's grid, in tissue or not. An empty range yields no rows."""
    builder = _GridBuilder(contours, "contour_no", grid)
    anchored = builder.anchor(_with_bounds(contours)).drop("ring", "holes")
    grid_rows = spread(
        scanlines.explode_range(anchored, "grid_row", "0L", "n_y - 1"),
        "slide_id",
        "contour_no",
        "grid_row",
    )
    return scanlines.explode_range(
        grid_rows, "grid_column", "0L", "n_x - 1"
    ).selectExpr(
        *anchored.drop("grid_x", "grid_y", "n_x", "n_y").columns,
        f"int(grid_x + grid_column * {builder.step['x']}) AS x",
        f"int(grid_y + grid_row * {builder.step['y']}) AS y",
    )


def compute_tissue_coverage(
    contours: DataFrame, grid: PatchGrid = DEFAULT_GRID
) -> DataFrame:
    """Return the `generate_grid_candidates` patches with `tissue_share`, the fraction inside the contour minus holes."""
    builder = _GridBuilder(contours, "contour_no", grid)
    return builder.shares(
        scanlines.explode_edges(
            scanlines.explode_rings(builder.anchor(_with_bounds(contours)))
        )
    )


def contours_to_patches(
    contours: DataFrame, grid: PatchGrid = DEFAULT_GRID
) -> DataFrame:
    """Return the full-resolution corners (x, y) of each contour's patches, using a single shuffle."""
    if isinstance(grid.test, ShareTest):
        return (
            compute_tissue_coverage(contours, grid)
            .filter(grid.test.accepts())
            .drop("tissue_share")
        )
    builder = _GridBuilder(contours, "contour_no", grid)
    return builder.corners(
        _filter_tissue_patches(builder, builder.anchor(_with_bounds(contours)))
    )


def patch_regions(
    regions: DataFrame, borders: DataFrame, grid: PatchGrid = DEFAULT_GRID
) -> DataFrame:
    """Return the full-resolution corners (x, y) of each segmented region's patches, without tracing contours.

    A border already records where a pixel row enters or leaves a region, so it can be used in place of an edge.
    """
    optional_columns = [
        c
        for c in ("contour_fn", "scale_x", "scale_y", "limit_w", "limit_h", "roi")
        if c in regions.columns
    ]
    shapes = regions.select(
        "slide_id",
        "region_no",
        "downsample",
        "min_x",
        "min_y",
        "max_x",
        "max_y",
        *optional_columns,
    )
    builder = _GridBuilder(shapes, "region_no", grid)
    anchored = join_lookup(
        borders, builder.anchor(shapes), keys=["slide_id", "region_no"]
    )
    if isinstance(grid.test, ShareTest):
        endpoints = {"x1": "x", "y1": "y", "x2": "x", "y2": "y + 1"}
        vertical_edges = anchored.withColumns(
            {
                name: F.expr(f"bigint({expr}) * downsample")
                for name, expr in endpoints.items()
            }
        )
        return (
            builder.shares(vertical_edges.drop("x", "y", "downsample"))
            .filter(grid.test.accepts())
            .drop("tissue_share")
        )
    edges = anchored.withColumns(
        {
            "y1": F.expr("bigint(y) * downsample"),
            "y2": F.expr("(y + 1L) * downsample - 1"),
            "meet_x": F.expr("double(x) * downsample - 0.5"),
            "touch_to": F.expr("bigint(NULL)"),
        }
    )
    return builder.corners(
        builder.accept(
            builder.probe_lines(edges.drop("x", "y", "downsample")).drop("y1", "y2")
        )
    )


def count_by_test(contours: DataFrame, grid: PatchGrid = DEFAULT_GRID) -> DataFrame:
    """Count each contour's candidate patches (`n_candidates`) and those accepted by each tissue test (`n_<test>`)."""
    builder = _GridBuilder(contours, "contour_no", grid, every_test=True)
    anchored = builder.anchor(_with_bounds(contours))
    tests = list(builder.tests)
    keys = ["slide_id", "contour_no"]
    candidates = anchored.selectExpr(
        *keys, "n_x * n_y AS n", *(f"0L AS {test}" for test in tests)
    )
    accepted = _filter_tissue_patches(builder, anchored).selectExpr(*keys, "0L", *tests)
    counts = exprs(
        "sum(n) AS n_candidates",
        *(f"sum(bit_count({test})) AS n_{test}" for test in tests),
    )
    return candidates.union(accepted).groupBy(*keys).agg(*counts)


def with_padding_limits(settings: DataFrame) -> DataFrame:
    """Add `limit_w` and `limit_h` to rows that have `use_padding` and `levels`."""
    return settings.selectExpr(
        "*", *(f"if(use_padding, NULL, levels[0].{dim}) AS limit_{dim}" for dim in "wh")
    )


def apply_slide_settings(
    contours: DataFrame, settings: DataFrame, pyramids: DataFrame
) -> DataFrame:
    """Filter contours by each slide's valid settings, and add the slide's tissue test and padding limits."""
    valid_settings = with_padding_limits(
        settings.filter("valid").join(pyramids, "slide_id")
    )
    joined = join_lookup(
        contours,
        valid_settings.select(
            "slide_id", "keep_ids", "exclude_ids", "contour_fn", "limit_w", "limit_h"
        ),
    )
    return joined.filter(is_chosen("contour_no")).drop("keep_ids", "exclude_ids")


def with_level_scales(pyramids: DataFrame, level: int) -> DataFrame:
    """Add `scale_x` and `scale_y` for patching at a pyramid level; each level past a slide's last doubles the scale."""
    nearest_level = f"least({level}, size(levels) - 1)"

    def scale_sql(dim: str) -> str:
        return f"shiftleft(levels[0].{dim} div levels[{nearest_level}].{dim}, {level} - {nearest_level})"

    return pyramids.selectExpr(
        "*", f"{scale_sql('w')} AS scale_x", f"{scale_sql('h')} AS scale_y"
    )


def get_level_scales(pyramids: DataFrame, level: int) -> DataFrame:
    """Return (slide_id, scale_x, scale_y) as computed by `with_level_scales`."""
    return with_level_scales(pyramids, level).select("slide_id", "scale_x", "scale_y")
