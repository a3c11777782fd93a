"""Colour maps and PNG encoding."""

from __future__ import annotations

import re
import struct
import zlib

import numpy as np

# Linearly interpolated (value, intensity) control points for the red, green and blue channels.
COLOUR_MAPS = {
    "jet": (
        ((0, 0), (0.35, 0), (0.66, 1), (0.89, 1), (1, 0.5)),
        ((0, 0), (0.125, 0), (0.375, 1), (0.64, 1), (0.91, 0), (1, 0)),
        ((0, 0.5), (0.11, 1), (0.34, 1), (0.65, 0), (1, 0)),
    ),
    # Moreland's blue-grey-red diverging map, sampled at five points.
    "coolwarm": (
        ((0, 0.230), (0.25, 0.553), (0.5, 0.865), (0.75, 0.958), (1, 0.706)),
        ((0, 0.299), (0.25, 0.689), (0.5, 0.865), (0.75, 0.603), (1, 0.016)),
        ((0, 0.754), (0.25, 0.995), (0.5, 0.865), (0.75, 0.482), (1, 0.150)),
    ),
}


def colour_ramp(colour_map: str) -> list[np.ndarray]:
    """Return per-channel control points for a named map, or for evenly spaced colours such as "#000000,#ff8000"."""
    if colour_map in COLOUR_MAPS:
        return [np.transpose(points) for points in COLOUR_MAPS[colour_map]]
    if not re.fullmatch(r"#[0-9a-fA-F]{6}(,#[0-9a-fA-F]{6})+", colour_map):
        raise ValueError(
            f"unknown colour map {colour_map!r}; choose from {sorted(COLOUR_MAPS)}, or list colours"
        )
    intensities = (
        np.array([list(bytes.fromhex(colour[1:])) for colour in colour_map.split(",")])
        / 255
    )
    return [
        np.stack([np.linspace(0, 1, len(intensities)), channel])
        for channel in intensities.T
    ]


def apply_colour_map(values: np.ndarray, colour_map: str) -> np.ndarray:
    """Map values in [0, 1] to unrounded RGB colours in [0, 255], stacked along a new last axis."""
    return 255 * np.stack(
        [np.interp(values, *points) for points in colour_ramp(colour_map)], axis=-1
    )


def encode_png(rgb: np.ndarray) -> bytes:
    """Encode an RGB image as an 8-bit PNG."""

    def encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    h, w, _ = rgb.shape
    unfiltered_scanlines = np.pad(rgb.reshape(h, 3 * w), ((0, 0), (1, 0)))
    header = encode_chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0))
    image_data = encode_chunk(b"IDAT", zlib.compress(unfiltered_scanlines.tobytes()))
    return b"\x89PNG\r\n\x1a\n" + header + image_data + encode_chunk(b"IEND", b"")
