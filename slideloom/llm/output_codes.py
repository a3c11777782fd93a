"""Error-correcting output codes (Dietterich and Bakiri, 1995) with loss-weighted decoding (Escalera et al.,
"On the decoding process in ternary error-correcting output codes", 2010)."""

from __future__ import annotations

import math

import numpy as np

from slideloom.kernels.network import softmax

_BITS_PER_DOUBLING = 10
_NUM_RANDOM_TRIALS = 32


def design_codewords(n_classes: int, seed: int = 0) -> np.ndarray:
    """Build a +1/-1 code matrix with one row per class. Each bit is a distinct binary split of the classes.

    Small class counts use the exhaustive code. Larger ones use 10 * log2(n_classes) bits: several random codes are
    sampled, and the one with the largest minimum Hamming distance is returned.
    """
    n_bits = math.ceil(_BITS_PER_DOUBLING * math.log2(max(n_classes, 1)))
    n_splits = 2 ** max(n_classes - 1, 0) - 1
    if n_splits <= n_bits:
        return 1 - 2 * (
            2 * np.arange(1, n_splits + 1) >> np.arange(n_classes)[:, None] & 1
        )
    rng = np.random.default_rng(seed)

    def sample_code_matrix() -> np.ndarray:
        splits = set()
        while len(splits) < n_bits:
            if -1 in (split := (1, *rng.choice([-1, 1], n_classes - 1).tolist())):
                splits.add(split)
        return np.transpose(sorted(splits))

    return max(
        (sample_code_matrix() for _ in range(_NUM_RANDOM_TRIALS)), key=least_distance
    )


def least_distance(codewords: np.ndarray) -> int:
    """Return the minimum Hamming distance d between codewords. The code corrects fewer than d / 2 bit errors."""
    distances = (codewords.shape[1] - codewords @ codewords.T.astype(float)) / 2
    return int(
        distances[np.triu_indices(len(codewords), 1)].min(
            initial=max(codewords.shape[1], 1)
        )
    )


def decode(
    margins: np.ndarray, codewords: np.ndarray, accuracy: np.ndarray
) -> np.ndarray:
    """Convert each row of margins to class probabilities, with the highest going to the nearest codeword.

    The distance to a codeword is the logistic loss over its bits, each weighted by the `accuracy` of that bit's
    classifier on the class. The bits all rely on the same evidence, so distances are scaled to make the log odds
    between the closest classes roughly equal to the mean margin of the bits that distinguish them.
    """
    weights = accuracy / accuracy.sum(axis=1, keepdims=True)
    distances = sum(
        np.logaddexp(0, -bit * margins) @ (weights * (codewords == bit)).T
        for bit in (-1, 1)
    )
    return softmax(-distances * codewords.shape[1] / least_distance(codewords))
