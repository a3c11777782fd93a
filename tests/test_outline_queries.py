"""Compare patches and masks derived from contours with a brute-force point-in-polygon reference."""

from __future__ import annotations

import ast
import re
from collections import Counter
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np

from slideloom.queries import attention, outlines
from tests.brute_force import geometry, networks, pixels, work_list
from tests.helpers import assert_rows_equal, group_by_slide, table_rows


def _read_contours(data_dir):
    return table_rows(data_dir, "tissue_contours")


def test_patch_saved_contours(spark, data_dir):
    expected = [
        (c.slide_id, c.contour_no, *corner)
        for c in _read_contours(data_dir)
        for corner in geometry.corners(c)
    ]
    assert_rows_equal(outlines.patch_saved_contours(spark, data_dir), expected)


def test_compare_contour_tests(spark, data_dir):
    def count_patches(contour):
        n_candidates = np.prod(
            np.ptp(geometry.scale_vertices(contour.ring), axis=0) // 256 + 1
        )
        contour_fns = ("basic", "center", "four_pt", "four_pt_hard")
        return n_candidates, *(
            len(geometry.corners(contour, contour_fn)) for contour_fn in contour_fns
        )

    expected = [
        (c.slide_id, c.contour_no, *count_patches(c)) for c in _read_contours(data_dir)
    ]
    assert_rows_equal(outlines.compare_contour_tests(spark, data_dir), expected)


def test_patch_with_slide_settings(spark, data_dir):
    settings_by_slide = work_list.settings(data_dir)
    pyramids = work_list.pyramids(data_dir)
    expected = []
    for c in _read_contours(data_dir):
        settings = settings_by_slide.get(c.slide_id)
        if not (settings and settings.valid and c.slide_id in pyramids):
            continue
        if (
            c.contour_no in (settings.keep_ids or [c.contour_no])
            and c.contour_no not in settings.exclude_ids
        ):
            corners = geometry.corners(c, settings.contour_fn)
            valid_corners = [
                xy
                for xy in corners
                if settings.use_padding
                or work_list.patch_fits(xy, pyramids[c.slide_id][0])
            ]
            expected += [
                (c.slide_id, c.contour_no, *corner, settings.contour_fn)
                for corner in valid_corners
            ]
    assert_rows_equal(outlines.patch_with_slide_settings(spark, data_dir), expected)


def test_patch_at_coarser_level(spark, data_dir):
    pyramids = work_list.pyramids(data_dir)
    expected = []
    for c in _read_contours(data_dir):
        if levels := pyramids.get(c.slide_id):
            size = (
                (256 * np.floor_divide(levels[0], levels[1])).tolist()
                if len(levels) > 1
                else [512, 512]
            )
            corners = geometry.corners(c, step=size, size=size[0])
            expected += [
                (c.slide_id, c.contour_no, *corner, *size) for corner in corners
            ]
    assert_rows_equal(outlines.patch_at_coarser_level(spark, data_dir), expected)


def test_overlap_patch_grid(spark, data_dir):
    rois = work_list.rois(data_dir)
    expected = [
        (c.slide_id, c.contour_no, *corner, c.slide_id in rois)
        for c in _read_contours(data_dir)
        for corner in geometry.corners(
            c, "four_pt_hard", step=(128, 128), roi=rois.get(c.slide_id)
        )
    ]
    assert_rows_equal(outlines.overlap_patch_grid(spark, data_dir), expected)


def test_rasterise_contours(spark, data_dir):
    expected = [
        (slide, *run)
        for slide, contours in group_by_slide(_read_contours(data_dir)).items()
        for run in geometry.runs(geometry.rasterise_tissue(contours, 32))
    ]
    assert_rows_equal(outlines.rasterise_contours(spark, data_dir), expected)


def test_tissue_coverage(spark, data_dir):
    contours = group_by_slide(_read_contours(data_dir))
    expected = []
    for slide, levels in work_list.pyramids(data_dir).items():
        w, h = (side // 32 for side in levels[0])
        n_tissue = sum(
            x < w and y < h for x, y in geometry.rasterise_tissue(contours[slide], 32)
        )
        expected.append((slide, w * h, n_tissue, n_tissue / (w * h)))
    assert_rows_equal(outlines.tissue_coverage(spark, data_dir), expected)


def test_filter_grey_contours(spark, data_dir):
    expected = []
    for c in _read_contours(data_dir):
        if image := pixels.images(data_dir).get(c.slide_id):
            saturation = pixels.saturation(image.pixels)
            inside = saturation[
                geometry.ring_covers(
                    geometry.scale_vertices(c.ring, image.d),
                    *np.indices(saturation.shape)[::-1],
                )
            ]
            w, h = np.ptp(geometry.scale_vertices(c.ring), axis=0) + 1
            mean = inside.mean() if inside.size else None
            keep = (
                20 * w * h > saturation.size * image.d**2
                or min(w, h) < image.d
                or mean is None
                or mean > 15.5
            )
            expected.append((c.slide_id, c.contour_no, inside.size, mean, keep))
    assert_rows_equal(outlines.filter_grey_contours(spark, data_dir), expected)


def _parse_xml_points(body):
    def parse_coordinate(element, attribute):
        return float(
            re.fullmatch(
                r"[-+]?[0-9.]+([eE][-+]?[0-9]+)?", element.getAttribute(attribute)
            )[0]
        )

    for annotation in minidom.parseString(body).getElementsByTagName("Annotation"):
        yield [
            (parse_coordinate(c, "X"), parse_coordinate(c, "Y"))
            for c in annotation.getElementsByTagName("Coordinate")
        ]


def _parse_text_points(body):
    for shape in [] + ast.literal_eval(body.strip()):
        yield from (
            part if shape["type"] == "Polygon" else sum(part, [])
            for part in shape["coordinates"]
        )


def _parse_rings(file):
    try:
        parse_points = (
            _parse_xml_points if file.file_path.endswith(".xml") else _parse_text_points
        )
        rings = [
            [(int(x + 0), int(y + 0)) for x, y in ring]
            for ring in parse_points(file.body)
            if ring
        ]
    except (
        ExpatError,
        SyntaxError,
        TypeError,
        ValueError,
        OverflowError,
        AttributeError,
    ):
        return []
    in_range = all(
        -(2**31) <= value < 2**31 for ring in rings for point in ring for value in point
    )
    return sorted(rings, key=geometry.area, reverse=True) if in_range else []


def test_parse_annotations(spark, data_dir):
    for extension, query in (
        (".xml", outlines.parse_xml_annotations),
        (".txt", outlines.parse_text_annotations),
    ):
        expected = [
            (
                file.file_path,
                n,
                file.slide_id,
                len(ring),
                geometry.area(ring),
                [{"x": x, "y": y} for x, y in ring],
            )
            for file in table_rows(data_dir, "annotation_files")
            if file.file_path.endswith(extension)
            for n, ring in enumerate(_parse_rings(file))
        ]
        assert_rows_equal(query(spark, data_dir), expected)


def test_attention_in_annotations(spark, data_dir):
    files = group_by_slide(table_rows(data_dir, "annotation_files"))
    expected = []
    for slide, patches in networks.ranked_scores(data_dir, "coarse").items():
        if rings := [ring for file in files[slide] for ring in _parse_rings(file)]:
            x, y, percentiles = (
                np.array([getattr(p, name) for p in patches])
                for name in ("x", "y", "percentile")
            )
            is_annotated = np.any(
                [geometry.ring_covers(ring, x + 128, y + 128) for ring in rings], axis=0
            )
            groups = percentiles[is_annotated], percentiles[~is_annotated]
            expected.append(
                (
                    slide,
                    *map(len, groups),
                    *(group.mean() if group.size else None for group in groups),
                )
            )
    assert_rows_equal(attention.attention_in_annotations(spark, data_dir), expected)


def test_outline_previews_draw_every_vertex_using_only_outline_colours(spark, data_dir):
    previews = outlines.draw_outline_previews(spark, data_dir).collect()
    preview_images = {
        preview.slide_id: pixels.decode_png(preview.png) for preview in previews
    }
    contours = group_by_slide(_read_contours(data_dir))
    palette = {(0, 255, 0), (0, 0, 255), (255, 0, 0), (0, 0, 0)}
    colour_counts = Counter()
    assert preview_images.keys() == pixels.images(data_dir).keys()
    for slide, image in pixels.images(data_dir).items():
        rendered = preview_images[slide]
        colour_counts.update(
            map(tuple, rendered[(rendered != image.pixels).any(axis=2)].tolist())
        )
        rings = [
            ring
            for contour in contours[slide]
            for ring in (contour.ring, *(contour.holes or ()))
        ]
        for x, y in (
            vertex
            for ring in rings
            for vertex in geometry.scale_vertices(ring, image.d)
        ):
            assert (
                y >= rendered.shape[0]
                or x >= rendered.shape[1]
                or tuple(rendered[y, x]) in palette
            )
    assert set(colour_counts) == palette
