"""Tests for block-wise image queries against whole-image reference implementations."""

from __future__ import annotations

from collections import Counter

import numpy as np

from slideloom.queries import images, models
from tests.brute_force import geometry, networks, pixels, work_list
from tests.helpers import assert_rows_equal, group_by_slide, table_rows


def _load_slide_images(data_dir):
    return pixels.images(data_dir).items()


def _iter_regions(data_dir):
    for slide, image in _load_slide_images(data_dir):
        for region_no, region in enumerate(
            pixels.regions(pixels.slide_components(data_dir)[slide], image.d)
        ):
            yield slide, region_no, region, image.d


def _iter_slide_patches(data_dir):
    contours = group_by_slide(table_rows(data_dir, "tissue_contours"))
    for slide, image in _load_slide_images(data_dir):
        yield slide, image, [
            (c.contour_no, *corner)
            for c in contours[slide]
            for corner in geometry.corners(c)
        ]


def test_smooth_saturation(spark, data_dir):
    expected = []
    for slide, image in _load_slide_images(data_dir):
        saturation = pixels.saturation(image.pixels)
        expected += pixels.pixel_rows(
            slide, saturation, pixels.median_filter(saturation)
        )
    assert_rows_equal(images.smooth_saturation(spark, data_dir), expected)


def test_otsu_thresholds(spark, data_dir):
    expected = []
    for slide, image in _load_slide_images(data_dir):
        values = pixels.median_filter(pixels.saturation(image.pixels))
        threshold = pixels.otsu_threshold(values)
        expected.append(
            (
                slide,
                threshold,
                values.size,
                (values > threshold).sum(),
                (values > threshold).mean(),
            )
        )
    assert_rows_equal(images.otsu_thresholds(spark, data_dir), expected)


def test_close_tissue_mask(spark, data_dir):
    masks = {
        slide: pixels.points(pixels.tissue_mask(image.pixels))
        for slide, image in _load_slide_images(data_dir)
    }
    expected = [
        (slide, *run) for slide, mask in masks.items() for run in geometry.runs(mask)
    ]
    assert_rows_equal(images.close_tissue_mask(spark, data_dir), expected)


def test_label_tissue_components(spark, data_dir):
    expected = [
        row
        for item in pixels.slide_components(data_dir).items()
        for row in pixels.component_rows(*item)
    ]
    assert_rows_equal(images.label_tissue_components(spark, data_dir), expected)


def test_find_tissue_holes(spark, data_dir):
    expected = [
        row
        for item in pixels.slide_components(data_dir).items()
        for row in pixels.hole_rows(*item)
    ]
    assert_rows_equal(images.find_tissue_holes(spark, data_dir), expected)


def test_segment_tissue(spark, data_dir):
    expected = [
        (
            slide,
            n,
            len(region.pixels),
            *np.multiply(region.bounds, downsample),
            len(region.kept),
            sum(map(len, region.kept)),
        )
        for slide, n, region, downsample in _iter_regions(data_dir)
    ]
    assert_rows_equal(images.segment_tissue(spark, data_dir), expected)


def test_trace_tissue_outlines(spark, data_dir):
    expected = {
        (slide, region_no, ring_no): [
            (x * downsample, y * downsample)
            for x, y in pixels.follow_border(region.pixels, hole)
        ]
        for slide, region_no, region, downsample in _iter_regions(data_dir)
        for ring_no, hole in enumerate([None, *region.kept])
    }
    actual = images.trace_tissue_outlines(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(expected)
    for row in actual:
        expected_ring = expected[row[:3]]
        assert pixels.is_same_cycle(
            [tuple(vertex) for vertex in row.ring], expected_ring
        )
        assert (row.n_border, row.area) == (
            len(set(expected_ring)),
            geometry.area(expected_ring),
        )


def test_patches_from_mask(spark, data_dir):
    expected = [
        (slide, n, *corner)
        for slide, n, region, downsample in _iter_regions(data_dir)
        for corner in pixels.region_patch_corners(region, downsample)
    ]
    assert_rows_equal(images.patches_from_mask(spark, data_dir), expected)


def test_segment_and_patch_slides(spark, data_dir):
    pyramids = work_list.pyramids(data_dir)
    expected = []
    for slide, result in work_list.segmented(data_dir).items():
        counts, settings = (None, None), result.settings
        if result.status == "processed":
            downsample, size = pixels.images(data_dir)[slide].d, pyramids[slide][0]
            corners = [
                xy
                for region in result.regions.values()
                for xy in pixels.region_patch_corners(
                    region, downsample, settings.contour_fn
                )
            ]
            counts = len(result.regions), sum(
                settings.use_padding or work_list.patch_fits(corner, size)
                for corner in corners
            )
        expected.append((slide, result.status, result.level, *counts))
    assert_rows_equal(images.segment_and_patch_slides(spark, data_dir), expected)


def test_classify_slides_from_pixels(spark, data_dir):
    expected = []
    for slide, image in _load_slide_images(data_dir):
        regions = pixels.regions(pixels.slide_components(data_dir)[slide], image.d)
        patch_images = [
            pixels.crop_patch(image, *xy)
            for region in regions
            for xy in pixels.region_patch_corners(region, image.d)
        ]
        prediction = None, None
        if patch_images:
            features = networks.encode(data_dir, patch_images)
            p_1 = networks.softmax(
                networks.attention_forward(
                    networks.weights(data_dir, "tumor_gated"), features
                ).logits
            )[1]
            prediction = p_1, int(p_1 > 0.5)
        expected.append((slide, len(regions), len(patch_images), *prediction))
    assert_rows_equal(
        models.classify_slides_from_pixels(spark, data_dir), expected, tolerance=1e-6
    )


def test_patch_colour_stats(spark, data_dir):
    def compute_colour_stats(patch_image):
        saturation = pixels.saturation(patch_image).mean()
        means = patch_image.mean(axis=(0, 1))
        dark_frac = (patch_image < 20).all(axis=2).mean()
        bright_frac = (patch_image > 220).all(axis=2).mean()
        return (
            saturation,
            *means,
            dark_frac,
            bright_frac,
            saturation < 5,
            (means < 40).all(),
            dark_frac > 0.05,
            bright_frac > 0.2,
        )

    expected = [
        (slide, x, y, *compute_colour_stats(pixels.crop_patch(image, x, y)))
        for slide, image in _load_slide_images(data_dir)
        for y in range(0, image.pixels.shape[0] * image.d, 256)
        for x in range(0, image.pixels.shape[1] * image.d, 256)
    ]
    assert_rows_equal(images.patch_colour_stats(spark, data_dir), expected)


def test_downsample_slides(spark, data_dir):
    expected = []
    for slide, image in _load_slide_images(data_dir):
        h, w = np.floor_divide(image.pixels.shape[:2], 4)
        means = image.pixels[: 4 * h, : 4 * w].reshape(h, 4, w, 4, 3).mean(axis=(1, 3))
        expected += pixels.pixel_rows(
            slide, *pixels.split_channels(np.floor(means + 0.5).astype(int))
        )
    assert_rows_equal(images.downsample_slides(spark, data_dir), expected)


def _has_tissue(patch_image):
    return (
        pixels.saturation(patch_image).mean() >= 5
        and (patch_image.mean(axis=(0, 1)) >= 40).any()
    )


def test_extract_patch_images(spark, data_dir):
    expected = []
    for slide, image, patches in _iter_slide_patches(data_dir):
        for patch in patches:
            patch_image = pixels.crop_patch(image, *patch[1:])
            if _has_tissue(patch_image):
                expected.append(
                    (slide, *patch, len(patch_image), patch_image.tobytes())
                )
    assert_rows_equal(images.extract_patch_images(spark, data_dir), expected)


def test_extract_patch_features(spark, data_dir):
    expected = [
        (
            slide,
            *patch,
            networks.encode(data_dir, [pixels.crop_patch(image, *patch[1:])])[
                0
            ].tolist(),
        )
        for slide, image, patches in _iter_slide_patches(data_dir)
        for patch in patches
    ]
    assert_rows_equal(
        images.extract_patch_features(spark, data_dir), expected, tolerance=1e-6
    )


def test_stitch_patches(spark, data_dir):
    expected = []
    for slide, image, patches in _iter_slide_patches(data_dir):
        coverage_mask, canvas = pixels.stitch(image, patches)
        expected += pixels.pixel_rows(
            slide, *pixels.split_channels(canvas), where=coverage_mask
        )
    assert_rows_equal(images.stitch_patches(spark, data_dir), expected)


def test_draw_patch_grids(spark, data_dir):
    actual = {
        row.slide_id: pixels.decode_png(row.png)
        for row in images.draw_patch_grids(spark, data_dir).collect()
    }
    expected = {
        slide: pixels.stitch(
            image,
            [p for p in patches if _has_tissue(pixels.crop_patch(image, *p[1:]))],
            grid=True,
        )[1]
        for slide, image, patches in _iter_slide_patches(data_dir)
    }
    np.testing.assert_equal(actual, expected)


def test_render_patch_mosaics(spark, data_dir):
    rows = images.render_patch_mosaics(spark, data_dir).collect()
    mosaics = {row.slide_id: pixels.decode_png(row.png) for row in rows}
    for slide, image, patches in _iter_slide_patches(data_dir):
        if n := min(len(patches), 100):
            mosaic, zoom = mosaics.pop(slide), image.d // 4
            assert mosaic.shape == (64 * -(-n // 10), 64 * min(n, 10), 3)
            patch_counts = Counter(
                mosaic[i // 10 * 64 :, i % 10 * 64 :][:64:zoom, :64:zoom].tobytes()
                for i in range(n)
            )
            assert patch_counts <= Counter(
                pixels.crop_patch(image, *patch[1:]).tobytes() for patch in patches
            )
    assert not mosaics
