"""Expected work list results, derived from the reference SQL."""

from __future__ import annotations

from functools import cache
from types import SimpleNamespace

from tests.brute_force import pixels
from tests.helpers import run_reference_sql, table_rows


def _query_by_slide(data_dir: str, query_name: str) -> dict[str, SimpleNamespace]:
    columns, rows = run_reference_sql(data_dir, query_name)
    return {
        row[0]: SimpleNamespace(**dict(zip(columns, row, strict=True))) for row in rows
    }


def settings(data_dir: str) -> dict[str, SimpleNamespace]:
    return _query_by_slide(data_dir, "resolve_process_parameters")


def get_selected_levels(data_dir: str) -> dict[str, SimpleNamespace]:
    return _query_by_slide(data_dir, "choose_pyramid_levels")


def pyramids(data_dir: str) -> dict[str, list[tuple[int, int]]]:
    slides = table_rows(data_dir, "slides")
    return {
        s.slide_id: [(level["w"], level["h"]) for level in s.levels]
        for s in slides
        if s.levels
    }


def get_latest_entries(data_dir: str) -> dict[str, SimpleNamespace]:
    entries = sorted(
        table_rows(data_dir, "process_list"), key=lambda entry: entry.entry_id
    )
    return {
        entry.slide_name.removesuffix(".svs"): entry
        for entry in entries
        if entry.slide_name is not None
    }


def rois(data_dir: str) -> dict[str, tuple[int, int, int, int]]:
    boxes = {
        slide_id: (e.x1, e.y1, e.x2, e.y2)
        for slide_id, e in get_latest_entries(data_dir).items()
    }
    return {slide_id: box for slide_id, box in boxes.items() if None not in box}


def patch_fits(corner: tuple[int, int], size: tuple[int, int]) -> bool:
    return corner[0] + 256 <= size[0] and corner[1] + 256 <= size[1]


@cache
def segmented(
    data_dir: str, usual_level: str = "seg_level"
) -> dict[str, SimpleNamespace]:
    """Return each pending slide's `status` and, if processed, its `level` and selected `regions` keyed by number."""
    slide_pyramids = pyramids(data_dir)
    selected_levels = get_selected_levels(data_dir)
    results = {}
    for slide_id, params in settings(data_dir).items():
        levels = slide_pyramids.get(slide_id, [])
        image = pixels.images(data_dir).get(slide_id)
        level = (
            getattr(selected_levels[slide_id], usual_level)
            if levels and params.seg_level < 0
            else params.seg_level
        )
        result = results[slide_id] = SimpleNamespace(
            status="no_image", level=None, regions=None, settings=params
        )
        if not params.valid:
            result.status = "invalid"
        elif 0 <= level < len(levels) and levels[level][0] * levels[level][1] > 10**8:
            result.status = "failed_seg"
        elif 0 <= level < len(levels) and image and image.level_no == level:
            mask = pixels.tissue_mask(
                image.pixels,
                params.mthresh,
                params.sthresh,
                params.close_size,
                params.use_otsu,
            )
            candidates = enumerate(
                pixels.regions(
                    pixels.find_components(mask),
                    image.d,
                    params.a_t,
                    params.a_h,
                    params.max_n_holes,
                )
            )
            result.status, result.level = "processed", level
            result.regions = {
                n: region
                for n, region in candidates
                if n in (params.keep_ids or [n]) and n not in params.exclude_ids
            }
    return results
