"""Tests that results do not depend on how an image is partitioned into blocks."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from slideloom.kernels import filters
from slideloom.operators import heatmaps, images, thresholding
from slideloom.operators.blocks import get_image_metadata
from slideloom.operators.patching import contours_to_patches
from slideloom.operators.previews import (
    count_overlay_pixels,
    draw_overlay,
    build_outline_overlay,
)
from slideloom.operators.scores import filter_finite_scores, with_percentiles
from slideloom.presets import Preset
from slideloom.runtime import create_local_df
from slideloom.sources.tables import RING_TYPE, SCHEMAS, read_table
from tests.awkward import to_arrow_table, make_stained_image, make_tile_rows
from tests.brute_force import geometry, pixels
from tests.helpers import assert_rows_equal, group_by_slide

UNFILTERED_PRESET = Preset(mthresh=1, close_size=0, a_t=0.0, a_h=0.0, max_n_holes=1000)
SMALL_IMAGES = arrays(np.uint8, array_shapes(min_dims=2, max_dims=2, max_side=12))


@settings(deadline=None, derandomize=True, database=None)
@given(SMALL_IMAGES, st.sampled_from([1, 3, 7, 15, 17, 41]), st.integers(0, 255))
def test_median_filters_match_reference(values, size, threshold):
    assert (
        filters.median_filter(values, size) == pixels.median_filter(values, size)
    ).all()
    assert (
        filters.median_exceeds(values, size, threshold)
        == (pixels.median_filter(values, size) > threshold)
    ).all()


@settings(deadline=None, derandomize=True, database=None)
@given(SMALL_IMAGES, st.integers(-1, 30))
def test_morphological_close_and_gaussian_blur_match_reference(values, size):
    assert (
        filters.morphological_close(values > 100, size)
        == pixels.close(values > 100, size)
    ).all()
    assert filters.gaussian_blur(values, 4) == pytest.approx(
        pixels.blur(values, 4, 1.7)
    )


def _make_edge_case_masks():
    rng = np.random.default_rng(3)
    y, x = np.mgrid[:45, :50]
    edge_distance = np.minimum(np.minimum(x, 49 - x), np.minimum(y, 44 - y))
    return {
        "chessboard": (x + y) % 2 == 0,
        "nested squares": edge_distance % 2 == 0,
        "nested diamonds": (abs(x - 24) + abs(y - 22)) % 3 == 0,
        "serpentine": (y % 2 == 0) | (x == np.where(y % 4 == 1, 0, 49)),
        "one row": rng.random((1, 70)) < 0.5,
        "one column": rng.random((70, 1)) < 0.5,
        **{
            f"noise {density}": rng.random((41, 66)) < density
            for density in (0.3, 0.45, 0.6, 0.8)
        },
    }


@pytest.mark.parametrize("close_size", [140, 5000])
def test_large_closing_kernel_is_exact_without_large_block_margins(spark, close_size):
    rng = np.random.default_rng(5)
    sparse_mask = np.zeros((500, 420), bool)
    for x, y in rng.integers(0, (415, 495), (9, 2)):
        sparse_mask[y : y + 6, x : x + 6] = True
    image = make_stained_image(sparse_mask, rng)
    preset = Preset(close_size=close_size)
    tiles = spark.createDataFrame(to_arrow_table(make_tile_rows("s", image, 32)))
    expected = geometry.runs(
        pixels.points(pixels.tissue_mask(image, close_size=close_size))
    )
    assert_rows_equal(
        thresholding.compute_tissue_runs(tiles, preset, 64),
        [("s", *run) for run in expected],
    )
    assert (
        thresholding.build_mask_blocks(tiles, preset, 64)
        .selectExpr("max(size(tiles))")
        .first()[0]
        == 9
    )


def test_each_ring_type_has_a_distinct_colour(spark):
    def make_square(low, high):
        return [
            (32 * x, 32 * y)
            for x, y in ((low, low), (high, low), (high, high), (low, high))
        ]

    tiles = spark.createDataFrame(
        to_arrow_table(make_tile_rows("s", np.full((40, 40, 3), 99, np.uint8), 32))
    )
    contours = create_local_df(
        spark,
        [("s", 1, make_square(2, 38), [make_square(5, 8)])],
        SCHEMAS["tissue_contours"],
    )
    overlay = build_outline_overlay(
        tiles,
        contours,
        create_local_df(
            spark, [("s", make_square(8, 10))], f"slide_id string, ring {RING_TYPE}"
        ),
    )
    rendered = _assemble_images(draw_overlay(tiles, overlay))["s"]
    green = [0, 255, 0]
    blue = [0, 0, 255]
    red = [255, 0, 0]
    black = [0, 0, 0]
    background = [99, 99, 99]
    assert [rendered[n, n].tolist() for n in (2, 3, 5, 8, 9, 20, 38)] == [
        green,
        background,
        blue,
        red,
        background,
        black,
        green,
    ]
    assert_rows_equal(count_overlay_pixels(overlay), [("s", 4 * 36, 4 * 3 - 1, 4 * 2)])


@pytest.mark.parametrize("width", [2, 3, 64, 250, 2**31 - 1])
def test_stroke_has_round_caps_and_requested_width(spark, width):
    tiles = spark.createDataFrame(
        to_arrow_table(make_tile_rows("s", np.full((300, 600, 3), 99, np.uint8), 1))
    )
    contours = create_local_df(
        spark, [("s", 1, [(400, 100), (520, 100)], None)], SCHEMAS["tissue_contours"]
    )
    y, x = np.mgrid[:300, :600]
    stroke_mask = np.hypot(x - x.clip(400, 520), y - 100) <= width / 2
    assert_rows_equal(
        count_overlay_pixels(build_outline_overlay(tiles, contours, None, width)),
        [("s", stroke_mask.sum(), 0, 0)],
    )


def _assemble_images(tiles):
    return {
        slide: pixels.assemble_tiles(slide_tiles)
        for slide, slide_tiles in group_by_slide(tiles.collect()).items()
    }


def test_crop_keeps_region_of_interest(spark, awkward_dir):
    schema = "slide_id string, roi struct<x1: int, y1: int, x2: int, y2: int>"
    rois = create_local_df(
        spark, [("007", (3300, -50, 18_000, 2500)), ("7", (900, 900, 100, 100))], schema
    )
    cropped = _assemble_images(
        images.crop_to_roi(read_table(spark, awkward_dir, "slide_tiles"), rois)
    )
    expected = {
        slide: image.pixels
        for slide, image in pixels.images(awkward_dir).items()
        if slide != "7"
    }
    np.testing.assert_equal(cropped, expected | {"007": expected["007"][:78, 103:562]})


def test_thresholded_heatmap_on_white_canvas(spark):
    tiles = spark.createDataFrame(
        to_arrow_table(make_tile_rows("s", np.full((8, 24, 3), 99, np.uint8), 32))
    )
    patches = [("s", 0, 0, 90.0), ("s", 128, 0, 10.0), ("s", 512, 0, 20.0)]
    ranked_df = create_local_df(
        spark, patches, "slide_id string, x int, y int, percentile double"
    )
    empty_contours = create_local_df(spark, [], SCHEMAS["tissue_contours"])
    for threshold in (0.5, -1):
        style = heatmaps.HeatmapStyle(
            alpha=1, white_canvas=True, inside_tissue=False, threshold=threshold
        )
        layers = heatmaps.add_heat(
            heatmaps.build_heatmap_canvas(tiles, empty_contours, style),
            ranked_df,
            get_image_metadata(tiles),
            style,
        )
        high_colour = [128, 0, 0]
        tie_colour = [0, 0, 128]
        background = [255, 255, 255]
        assert _assemble_images(heatmaps.render_tiles(layers, style))["s"][
            0, ::4
        ].tolist() == [high_colour, tie_colour, *[background] * 4]


def test_custom_colour_map_and_summary_without_per_pixel_stats(spark):
    tiles = spark.createDataFrame(
        to_arrow_table(make_tile_rows("s", np.full((8, 24, 3), 99, np.uint8), 32))
    )
    patches = [("s", 0, 0, 25.0), ("s", 256, 0, 100.0)]
    ranked_df = create_local_df(
        spark, patches, "slide_id string, x int, y int, percentile double"
    )
    style = heatmaps.HeatmapStyle(
        "#000000,#c80000,#FFff00", alpha=1, inside_tissue=False
    )
    canvas = heatmaps.build_heatmap_canvas(
        tiles, create_local_df(spark, [], SCHEMAS["tissue_contours"]), style
    )
    rendered_df = heatmaps.render_tiles(
        heatmaps.add_heat(canvas, ranked_df, get_image_metadata(tiles), style), style
    )
    assert "figures" not in rendered_df.columns
    assert _assemble_images(rendered_df)["s"][0, ::8].tolist() == [
        [100, 0, 0],
        [255, 255, 0],
        [99, 99, 99],
    ]
    assert_rows_equal(
        heatmaps.summarise_rendered_tiles(rendered_df), [("s", 128, 0.625)]
    )
