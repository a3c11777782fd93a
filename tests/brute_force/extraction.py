"""Reference implementation of bag extraction from a whole image."""

from __future__ import annotations

from functools import cache

import numpy as np

from tests.brute_force import networks, pixels


def extract_bag(data_dir: str, image) -> tuple[int, np.ndarray]:
    """Return the number of tissue regions and the feature vectors of their patches."""
    regions = pixels.regions(
        pixels.find_components(pixels.tissue_mask(image.pixels)), image.d
    )
    patches = [
        pixels.crop_patch(image, *xy)
        for region in regions
        for xy in pixels.region_patch_corners(region, image.d)
    ]
    return len(regions), (
        networks.encode(data_dir, patches) if patches else np.empty((0, 32))
    )


def summary(n_regions: int, features: np.ndarray) -> tuple:
    """Return the region count, patch count and mean feature vector."""
    return (
        n_regions,
        len(features),
        features.mean(axis=0).tolist() if len(features) else None,
    )


@cache
def bags(data_dir: str) -> dict[str, tuple[int, np.ndarray]]:
    return {
        slide: extract_bag(data_dir, image)
        for slide, image in pixels.images(data_dir).items()
    }


def summaries(data_dir: str) -> dict[str, tuple]:
    return {slide: summary(*bag) for slide, bag in bags(data_dir).items()}
