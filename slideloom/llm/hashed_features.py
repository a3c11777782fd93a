"""Word n-grams and skip-grams of a batch of texts, hashed to 32 bits."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from slideloom.llm.batches import split_words

# Distances between paired words: bigrams, and skip-grams that skip one or two words.
PAIR_DISTANCES = (1, 2, 3)
# Word prefixes of these lengths are also emitted as features, so that inflected forms share weights.
STEM_LENGTHS = (3, 4, 5, 6, 7)
# Set on word-pair features and clear on single-word features.
PAIR_BIT = np.uint32(1 << 31)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

Filter = Callable[[np.ndarray], np.ndarray]


def extract_hashed_features(
    texts: pa.Array, hash_filter: Filter | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and value of each text's distinct features, sorted by row and hash.

    If given, `hash_filter` selects the hashes to keep. Words are lowercased runs of letters and digits. A value is the
    square root of the feature's frequency, about 1 for one occurrence in 200 words, which normalises for text length.
    """
    words, rows = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " ")
    )
    occurrences = _iter_feature_occurrences(
        words, rows, hash_filter or (lambda hashes: np.ones(len(hashes), bool))
    )
    keys = np.concatenate(
        [row_indices << 32 | hashes for row_indices, hashes in occurrences]
    )
    keys.sort()
    run_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    counts = np.diff(run_starts, append=len(keys))
    keys = keys[run_starts]
    n_words = np.bincount(rows)[keys >> 32]
    return (
        keys >> 32,
        keys.astype(np.uint32),
        np.sqrt(300 * counts / (n_words + 100), dtype=np.float32),
    )


def _iter_feature_occurrences(
    words: pa.Array, rows: np.ndarray, hash_filter: Filter
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    hashes = _hash_strings(vocabulary)
    lengths = pc.utf8_length(vocabulary).to_numpy()
    variants = [(hashes, lengths > 0)]
    variants += [
        (~_hash_strings(pc.utf8_slice_codeunits(vocabulary, 0, n)), lengths > n)
        for n in STEM_LENGTHS
    ]
    for variant_hashes, has_variant in variants:
        word_features = _to_31_bits(variant_hashes)
        positions = np.flatnonzero((has_variant & hash_filter(word_features))[word_ids])
        yield rows[positions], word_features[word_ids[positions]]
    token_hashes = hashes[word_ids]
    for distance in PAIR_DISTANCES:
        pairs = (
            _to_31_bits(
                token_hashes[:-distance] * np.uint64(2 * distance + 1)
                + token_hashes[distance:]
            )
            | PAIR_BIT
        )
        positions = np.flatnonzero(
            (rows[:-distance] == rows[distance:]) & hash_filter(pairs)
        )
        yield rows[positions], pairs[positions]


def _hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64)[
        encoded.indices.to_numpy()
    ]


def _to_31_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes * _GOLDEN_RATIO >> np.uint64(33)).astype(np.uint32)
