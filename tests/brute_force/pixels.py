"""In-memory reference implementations of image filters, flood fill and border following."""

from __future__ import annotations

import zlib
from fractions import Fraction
from functools import cache
from types import SimpleNamespace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tests.brute_force import geometry
from tests.helpers import group_by_slide, table_rows

NEIGHBOURS_4 = [(1, 0), (0, 1), (-1, 0), (0, -1)]
NEIGHBOURS_8_CLOCKWISE = [
    (1, 0),
    (1, 1),
    (0, 1),
    (-1, 1),
    (-1, 0),
    (-1, -1),
    (0, -1),
    (1, -1),
]


def assemble_tiles(tiles) -> np.ndarray:
    pixels = np.zeros((tiles[0].level_h, tiles[0].level_w, 3), np.uint8)
    for t in tiles:
        if t.rgb is not None and len(t.rgb) == 3 * t.w * t.h:
            tile = np.frombuffer(t.rgb, np.uint8).reshape(t.h, t.w, 3)
            pixels[t.tile_y : t.tile_y + t.h, t.tile_x : t.tile_x + t.w] = tile
    return pixels


@cache
def images(data_dir: str) -> dict[str, SimpleNamespace]:
    return {
        slide_id: SimpleNamespace(
            pixels=assemble_tiles(tiles),
            d=tiles[0].downsample,
            level_no=tiles[0].level_no,
        )
        for slide_id, tiles in group_by_slide(
            table_rows(data_dir, "slide_tiles")
        ).items()
    }


def crop_patch(image, x: int, y: int, size: int = 256) -> np.ndarray:
    side = size // image.d
    crop = image.pixels[y // image.d :, x // image.d :][:side, :side]
    patch = np.zeros((side, side, 3), np.uint8)
    patch[: crop.shape[0], : crop.shape[1]] = crop
    return patch


def saturation(pixels: np.ndarray) -> np.ndarray:
    channel_max = pixels.max(axis=-1).astype(float)
    channel_min = pixels.min(axis=-1)
    return np.floor(
        255 * (channel_max - channel_min) / np.maximum(channel_max, 1) + 0.5
    ).astype(int)


def median_filter(values: np.ndarray, kernel_size: int = 7) -> np.ndarray:
    windows = sliding_window_view(
        np.pad(values.astype(np.int16), kernel_size // 2, mode="edge"),
        (kernel_size, kernel_size),
    )
    return np.median(windows, axis=(2, 3)).astype(int)


def otsu_threshold(values: np.ndarray) -> int:
    def between_class_variance(threshold):
        low = values[values <= threshold]
        high = values[values > threshold]
        if not (low.size and high.size):
            return 0
        return (
            low.size
            * high.size
            * (
                Fraction(int(low.sum()), low.size)
                - Fraction(int(high.sum()), high.size)
            )
            ** 2
        )

    return max(range(256), key=between_class_variance)


def close(mask: np.ndarray, size: int) -> np.ndarray:
    def reduce_windows(rows, reducer):
        return np.array(
            [
                reducer(rows[max(i - size // 2, 0) : i + size - size // 2], axis=0)
                for i in range(len(rows))
            ]
        )

    for reducer in (np.any, np.all) if size > 0 else ():
        mask = reduce_windows(reduce_windows(mask, reducer).T, reducer).T
    return mask


def tissue_mask(
    pixels: np.ndarray, mthresh=7, sthresh=8, close_size=4, use_otsu=False
) -> np.ndarray:
    smoothed = median_filter(saturation(pixels), mthresh)
    return close(
        smoothed > (otsu_threshold(smoothed) if use_otsu else sthresh), close_size
    )


def points(mask: np.ndarray) -> set[tuple[int, int]]:
    return {(x, y) for y, x in np.argwhere(mask).tolist()}


def first_pixel(pixels: set) -> tuple[int, int]:
    return min(pixels, key=lambda point: point[::-1])


def _flood_fill(pixels: set, offsets) -> list[set]:
    """Return the connected components in row-major order of their first pixels."""
    unvisited, components = set(pixels), []
    for seed in sorted(pixels, key=lambda point: point[::-1]):
        if seed in unvisited:
            unvisited.remove(seed)
            queue = [seed]
            for x, y in queue:
                for dx, dy in offsets:
                    if (x + dx, y + dy) in unvisited:
                        unvisited.remove((x + dx, y + dy))
                        queue.append((x + dx, y + dy))
            components.append(set(queue))
    return components


def find_components(mask: np.ndarray) -> list[SimpleNamespace]:
    """Return each connected component's pixels, bounding box and holes.

    Holes are sorted largest first. Background that touches the bounding box is not a hole.
    """
    components = []
    for pixels in _flood_fill(points(mask), NEIGHBOURS_8_CLOCKWISE):
        (x0, y0), (x1, y1) = (
            np.min(list(pixels), axis=0).tolist(),
            np.max(list(pixels), axis=0).tolist(),
        )
        background = {
            (x, y) for x in range(x0, x1 + 1) for y in range(y0, y1 + 1)
        } - pixels
        holes = [
            region
            for region in _flood_fill(background, NEIGHBOURS_4)
            if all(x0 < x < x1 and y0 < y < y1 for x, y in region)
        ]
        holes.sort(key=len, reverse=True)
        components.append(
            SimpleNamespace(pixels=pixels, bounds=(x0, y0, x1, y1), holes=holes)
        )
    return components


@cache
def slide_components(data_dir: str) -> dict[str, list]:
    return {
        slide_id: find_components(tissue_mask(image.pixels))
        for slide_id, image in images(data_dir).items()
    }


def regions(
    components: list, downsample: int, a_t=1.0, a_h=1.0, max_n_holes=2
) -> list[SimpleNamespace]:
    unit_area = 262144 / downsample**2
    return [
        SimpleNamespace(
            **vars(component),
            kept=[
                hole
                for hole in component.holes[:max_n_holes]
                if len(hole) > a_h * unit_area
            ],
        )
        for component in components
        if len(component.pixels) > a_t * unit_area
    ]


def region_patch_corners(
    region, downsample: int, tissue_test: str = "four_pt"
) -> list[tuple[int, int]]:
    def contains_points(pixels, x, y):
        return np.array(
            [
                point in pixels
                for point in zip(
                    (x // downsample).tolist(), (y // downsample).tolist(), strict=True
                )
            ]
        )

    filled_region = region.pixels.union(*region.holes)
    x, y = geometry.grid(
        np.multiply(region.bounds[:2], downsample),
        np.multiply(region.bounds[2:], downsample),
        (256, 256),
    )
    in_tissue = geometry.passes_tissue_test(
        tissue_test, lambda *point: contains_points(filled_region, *point), x, y
    )
    in_tissue &= ~contains_points(set().union(*region.kept), x + 128, y + 128)
    return list(zip(x[in_tissue].tolist(), y[in_tissue].tolist(), strict=True))


def follow_border(pixels: set, hole: set | None = None) -> list[tuple[int, int]]:
    """Trace the contour of a component or one of its holes using Suzuki and Abe's border following (1985)."""

    def find_next_neighbour(centre, after, direction):
        start = NEIGHBOURS_8_CLOCKWISE.index(
            (after[0] - centre[0], after[1] - centre[1])
        )
        offsets = (
            NEIGHBOURS_8_CLOCKWISE[(start + direction * n) % 8] for n in range(1, 9)
        )
        return next(
            (
                p
                for dx, dy in offsets
                if (p := (centre[0] + dx, centre[1] + dy)) in pixels
            ),
            None,
        )

    x, y = first_pixel(hole or pixels)
    first, background = ((x - 1, y), (x, y)) if hole else ((x, y), (x - 1, y))
    last = find_next_neighbour(first, background, 1)
    contour, previous = [first], last
    while last and not (
        (next_pixel := find_next_neighbour(contour[-1], previous, -1)) == first
        and contour[-1] == last
    ):
        previous = contour[-1]
        contour.append(next_pixel)
    return contour


def is_same_cycle(contour: list, other: list) -> bool:
    starts = [
        (path, n)
        for path in (other, other[::-1])
        for n, point in enumerate(path)
        if point == contour[0]
    ]
    return any(path[n:] + path[:n] == contour for path, n in starts)


def blur(values: np.ndarray, radius: int, sigma: float) -> np.ndarray:
    weights = np.exp(-np.arange(-radius, radius + 1) ** 2 / (2 * sigma**2))
    windows = sliding_window_view(
        np.pad(values, radius, mode="reflect"), (2 * radius + 1,) * 2
    )
    return np.einsum("yxij,i,j->yx", windows, weights, weights) / weights.sum() ** 2


def heat_grid(shape: tuple[int, int], d: int, patches) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and mean value of the (x, y, value) patches covering each cell at downsample factor `d`."""
    counts = np.zeros(shape, int)
    totals = np.zeros(shape)
    for x, y, value in patches:
        window = np.s_[
            -(-y // d) : -(-y // d) + 256 // d, -(-x // d) : -(-x // d) + 256 // d
        ]
        counts[window] += 1
        totals[window] += value
    return counts, totals / np.maximum(counts, 1)


def jet(values: np.ndarray) -> np.ndarray:
    red = np.interp(values, [0, 0.35, 0.66, 0.89, 1], [0, 0, 1, 1, 0.5])
    green = np.interp(values, [0, 0.125, 0.375, 0.64, 0.91, 1], [0, 0, 1, 1, 0, 0])
    blue = np.interp(values, [0, 0.11, 0.34, 0.65, 1], [0.5, 1, 1, 0, 0])
    return 255 * np.stack([red, green, blue], axis=-1)


def contour_mask(image, contours, use_holes: bool = True) -> np.ndarray:
    mask = np.zeros(image.pixels.shape[:2], bool)
    for x, y in geometry.rasterise_tissue(contours, image.d, use_holes):
        mask[y : y + 1, x : x + 1] = True
    return mask


def stitch(image, patches, grid: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Paste the (number, x, y) patches in order and return the coverage mask and the stitched canvas."""
    canvas = np.zeros_like(image.pixels)
    covered = np.zeros(image.pixels.shape[:2], bool)
    for _, x, y in sorted(patches):
        left = -(-x // image.d)
        top = -(-y // image.d)
        side = 256 // image.d
        window = np.s_[top : top + side, left : left + side]
        h, w = covered[window].shape
        canvas[window], covered[window] = crop_patch(image, x, y)[:h, :w], True
        if grid:
            canvas[window][:1] = canvas[window][:, :1] = 0
    return covered, canvas


def decode_png(png: bytes) -> np.ndarray:
    """Decode an unfiltered 8-bit RGB PNG, verifying the CRC of every chunk."""
    assert png[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, offset = {}, 8
    while offset < len(png):
        end = offset + 8 + int.from_bytes(png[offset : offset + 4])
        assert zlib.crc32(png[offset + 4 : end]) == int.from_bytes(png[end : end + 4])
        chunks[bytes(png[offset + 4 : offset + 8])], offset = (
            png[offset + 8 : end],
            end + 4,
        )
    w = int.from_bytes(chunks[b"IHDR"][:4])
    h = int.from_bytes(chunks[b"IHDR"][4:8])
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        h, 1 + 3 * w
    )
    assert not scanlines[:, 0].any()
    return scanlines[:, 1:].reshape(h, w, 3)


def pixel_rows(
    slide_id: str, *planes: np.ndarray, where: np.ndarray | None = None
) -> list[tuple]:
    """Return a (slide_id, x, y, *plane values) row per pixel, optionally filtered by the `where` mask."""
    y, x = np.nonzero(np.ones(planes[0].shape, bool) if where is None else where)
    return [
        (slide_id, *row)
        for row in zip(
            *(a.tolist() for a in (x, y, *(p[y, x] for p in planes))), strict=True
        )
    ]


def split_channels(pixels: np.ndarray) -> np.ndarray:
    return np.moveaxis(pixels, -1, 0)


def component_rows(slide_id: str, components: list) -> list[tuple]:
    return [
        (slide_id, n, *first_pixel(c.pixels), len(c.pixels), c.bounds[0], *c.bounds[2:])
        for n, c in enumerate(components)
    ]


def hole_rows(slide_id: str, components: list) -> list[tuple]:
    tissue = set().union(*(component.pixels for component in components))
    return [
        (
            slide_id,
            component_no,
            hole_no,
            *first_pixel(hole),
            len(hole),
            len(hole - tissue),
        )
        for component_no, component in enumerate(components)
        for hole_no, hole in enumerate(component.holes)
    ]


def fit(pixels: np.ndarray, max_side: int) -> np.ndarray:
    """Downsample the image by block averaging so that neither side exceeds `max_side`."""
    longest_side = max(*pixels.shape[:2], max_side)
    sizes = [
        (side, max(side * max_side // longest_side, 1)) for side in pixels.shape[:2]
    ]
    rows, columns = (
        [slice(i * old // new, (i + 1) * old // new) for i in range(new)]
        for old, new in sizes
    )
    means = [
        [pixels[row, column].mean(axis=(0, 1)) for column in columns] for row in rows
    ]
    return np.floor(np.add(means, 0.5)).astype(int)
