"""Tests for attention sampling, heat grids and heatmaps against a patch-by-patch reference implementation."""

from __future__ import annotations

from functools import cache

import numpy as np
import pytest

from slideloom.kernels.colour import apply_colour_map
from slideloom.queries import attention
from tests.brute_force import geometry, networks, pixels, work_list
from tests.helpers import (
    collect_tuples,
    assert_rows_equal,
    group_by_slide,
    group_by,
    table_rows,
)


def test_approximate_score_quantiles(spark, data_dir):
    actual = group_by(
        attention.approximate_score_quantiles(spark, data_dir).collect(),
        lambda row: row[:2],
    )
    grids = {
        grid: networks.ranked_scores(data_dir, grid) for grid in ("coarse", "dense")
    }
    groups = {
        (slide, grid): patches
        for grid, slides in grids.items()
        for slide, patches in slides.items()
    }
    assert actual.keys() == groups.keys()
    for key, patches in groups.items():
        scores, rows = np.sort([patch.score for patch in patches]), sorted(actual[key])
        assert [row.percent for row in rows] == [1, 5, 25, 48, 50, 52, 75, 95, 99]
        assert [row.score for row in rows] == sorted(row.score for row in rows)
        for row in rows:
            ranks = np.flatnonzero(scores == row.score) + 1
            assert row.n_scores == len(scores)
            assert (
                np.abs(ranks - len(scores) * row.percent / 100).min()
                <= 0.001 * len(scores) + 1
            )


def _filter_mid_percentiles(patches):
    return [patch for patch in patches if 45 <= patch.percentile <= 55]


def _filter_near_median(patches):
    low, high = np.quantile([patch.percentile for patch in patches], [0.48, 0.52])
    return [patch for patch in patches if low - 1e-9 <= patch.percentile <= high + 1e-9]


@pytest.mark.parametrize(
    ("query", "choose"),
    [
        (attention.sample_score_range, _filter_mid_percentiles),
        (attention.sample_median_patches, _filter_near_median),
    ],
)
def test_sampling_by_attention(spark, data_dir, query, choose):
    samples = group_by_slide(query(spark, data_dir).collect())
    for slide, patches in networks.ranked_scores(data_dir, "coarse").items():
        eligible = {(p.patch_id, p.x, p.y): p.percentile for p in choose(patches)}
        rows = samples.pop(slide, [])
        assert sorted(row.pick_no for row in rows) == list(range(min(5, len(eligible))))
        assert len({row.patch_id for row in rows}) == len(rows)
        for row in rows:
            assert (row.n_eligible, row.percentile) == (
                len(eligible),
                pytest.approx(eligible[row[3:6]]),
            )
    assert not samples


def test_sample_patch_mosaic(spark, data_dir):
    samples = group_by_slide(attention.sample_patch_mosaic(spark, data_dir).collect())
    slides = group_by_slide(table_rows(data_dir, "patch_features"))
    assert samples.keys() == slides.keys()
    for slide, rows in samples.items():
        patches = {(p.patch_id, p.x, p.y) for p in slides[slide]}
        layout = [
            (n, len(patches), 64 * (n % 10), 64 * (n // 10))
            for n in range(min(100, len(patches)))
        ]
        assert sorted((row.pick_no, *row[5:]) for row in rows) == layout
        assert len({row[2:5] for row in rows} & patches) == len(rows)


def _to_heat_values(patches):
    return [(patch.x, patch.y, patch.percentile / 100) for patch in patches]


def test_blur_heat_cells(spark, data_dir):
    pyramids = work_list.pyramids(data_dir)
    expected = []
    for slide, patches in networks.ranked_scores(data_dir, "dense").items():
        if slide in pyramids:
            # Cap the canvas size, since all cells beyond the patches plus the blur radius are empty.
            extent = (
                np.max([(patch.x, patch.y) for patch in patches], axis=0) // 32 + 20
            )
            w, h = np.minimum(np.floor_divide(pyramids[slide][0], 32), extent)
            counts, heat = pixels.heat_grid((h, w), 32, _to_heat_values(patches))
            expected += pixels.pixel_rows(
                slide, heat, pixels.blur(heat, 4, 1.7), where=counts > 0
            )
    assert_rows_equal(attention.blur_heat_cells(spark, data_dir), expected)


def _expected_heatmap_rows(data_dir, slide, patches):
    image = pixels.images(data_dir)[slide]
    counts, heat = pixels.heat_grid(image.pixels.shape[:2], image.d, patches)
    overlay_mask = pixels.contour_mask(
        image, group_by_slide(table_rows(data_dir, "tissue_contours"))[slide]
    )
    colours = np.where(
        overlay_mask[..., None],
        0.6 * image.pixels + 0.4 * pixels.jet(heat),
        image.pixels,
    )
    return pixels.pixel_rows(
        slide,
        counts,
        heat,
        overlay_mask,
        *pixels.split_channels(colours),
        where=counts > 0,
    )


def _assert_heatmap_matches(df, expected):
    actual, expected = sorted(collect_tuples(df)), sorted(expected)
    assert_rows_equal([row[:-3] for row in actual], [row[:-3] for row in expected])
    assert (
        np.abs(
            np.subtract([row[-3:] for row in actual], [row[-3:] for row in expected])
        ).max(initial=0)
        < 0.501
    )


def test_render_saved_heatmaps(spark, data_dir):
    expected = [
        row[:3] + row[4:]
        for slide, patches in networks.ranked_scores(data_dir, "coarse").items()
        if slide in pixels.images(data_dir)
        for row in _expected_heatmap_rows(data_dir, slide, _to_heat_values(patches))
    ]
    _assert_heatmap_matches(attention.render_saved_heatmaps(spark, data_dir), expected)


def test_render_smoothed_heatmaps(spark, data_dir):
    rendered = group_by_slide(
        attention.render_smoothed_heatmaps(spark, data_dir).collect()
    )
    scored = networks.ranked_scores(data_dir, "dense")
    contours = group_by_slide(table_rows(data_dir, "tissue_contours"))
    assert rendered.keys() == scored.keys() & pixels.images(data_dir).keys()
    for slide, rows in rendered.items():
        image = pixels.images(data_dir)[slide]
        radius = 128 // image.d
        sigma = 0.3 * (radius - 1) + 0.8
        counts, heat = pixels.heat_grid(
            image.pixels.shape[:2], image.d, _to_heat_values(scored[slide])
        )
        overlay_mask = (counts > 0) & pixels.contour_mask(image, contours[slide])
        colours = np.where(
            overlay_mask[..., None],
            apply_colour_map(pixels.blur(heat, radius, sigma), "coolwarm"),
            image.pixels,
        )
        blurred = np.stack(
            [
                pixels.blur(channel, radius, sigma)
                for channel in pixels.split_channels(colours)
            ],
            axis=-1,
        )
        expected = pixels.pixel_rows(
            slide,
            *pixels.split_channels(
                pixels.fit(np.rint((blurred + image.pixels) / 2), 256)
            ),
        )
        assert [row[:3] for row in sorted(rows)] == [
            row[:3] for row in sorted(expected)
        ]
        assert (
            np.abs(
                np.subtract(
                    [r[3:] for r in sorted(rows)], [r[3:] for r in sorted(expected)]
                )
            ).max()
            <= 1
        )


def test_render_roi_heatmaps(spark, data_dir):
    scored = networks.ranked_scores(data_dir, "dense")
    contours = group_by_slide(table_rows(data_dir, "tissue_contours"))
    expected = []
    for slide, (x1, y1, x2, y2) in work_list.rois(data_dir).items():
        if slide in scored and (image := pixels.images(data_dir).get(slide)):
            roi_patches = [
                patch
                for patch in scored[slide]
                if x1 <= patch.x <= x2 and y1 <= patch.y <= y2
            ]
            roi_scores = np.array([patch.score for patch in roi_patches])
            patches = [
                (p.x, p.y, networks.percentile(p.score, roi_scores) >= 50)
                for p in roi_patches
            ]
            _, heat = pixels.heat_grid(image.pixels.shape[:2], image.d, patches)
            overlay_mask = (heat > 0) & pixels.contour_mask(image, contours[slide])
            colours = np.where(
                overlay_mask[..., None],
                0.6 * image.pixels + 0.4 * pixels.jet(heat > 0.5),
                image.pixels,
            )
            left, top, right, bottom = (
                max(edge, 0) // image.d for edge in (x1, y1, x2, y2)
            )
            expected += pixels.pixel_rows(
                slide, *pixels.split_channels(colours[top:bottom, left:right])
            )
    _assert_heatmap_matches(attention.render_roi_heatmaps(spark, data_dir), expected)


@cache
def _expected_dense_attention(data_dir):
    contours = group_by_slide(table_rows(data_dir, "tissue_contours"))
    weights = networks.weights(data_dir, "subtype_multi")
    rows = []

    def score_patches(slide, image, step, shift):
        corners = {
            c.contour_no: geometry.corners(c, "four_pt_hard", (step, step), 256, shift)
            for c in contours[slide]
        }
        patches = [
            (contour_no, *corner)
            for contour_no, contour_corners in corners.items()
            for corner in contour_corners
        ]
        patch_images = [pixels.crop_patch(image, *patch[1:]) for patch in patches]
        return patches, (
            networks.attention_forward(weights, networks.encode(data_dir, patch_images))
            if patches
            else None
        )

    for slide, image in pixels.images(data_dir).items():
        (_, coarse), (patches, dense) = score_patches(
            slide, image, 256, 48
        ), score_patches(slide, image, 128, 64)
        if coarse and dense:
            y_hat = int(coarse.logits.argmax())
            for patch, raw_score in zip(
                patches, dense.attention[:, y_hat], strict=True
            ):
                rows.append(
                    (
                        slide,
                        *patch,
                        y_hat,
                        raw_score,
                        networks.percentile(
                            raw_score, coarse.attention[:, y_hat], 1e-9
                        ),
                    )
                )
    return rows


def test_score_dense_attention(spark, data_dir):
    assert_rows_equal(
        attention.score_dense_attention(spark, data_dir),
        _expected_dense_attention(data_dir),
    )


def test_create_attention_heatmaps(spark, data_dir):
    expected = [
        pixel_row
        for slide, rows in group_by(
            _expected_dense_attention(data_dir), lambda row: row[0]
        ).items()
        for pixel_row in _expected_heatmap_rows(
            data_dir, slide, [(row[2], row[3], row[6] / 100) for row in rows]
        )
    ]
    _assert_heatmap_matches(
        attention.create_attention_heatmaps(spark, data_dir), expected
    )
