"""Segmentation lattices over a subword vocabulary, computed for one batch of words at a time."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from slideloom.llm.batches import get_bytes_and_offsets
from slideloom.llm.tokenizer import WORD_BOUNDARY_MARKER

_END_PROBABILITY = 1e-3
_WINDOW_BYTES = 1 << 15


@dataclass(frozen=True)
class UnigramModel:
    """A unigram language model that samples subword pieces (byte strings) independently until the end-of-text token.

    The pieces are stored in a trie: `arcs[i]` is the arc into node i + 1, encoded as 256 * parent + byte.
    `log_p[node]` is the natural log probability of the piece ending at that node, or -inf if there is none. The root
    represents end-of-text. Words are prefixed with a space, and a piece can only contain a space as its first byte,
    so no piece crosses a word boundary.
    """

    arcs: np.ndarray
    log_p: np.ndarray

    @classmethod
    def of(cls, weights: dict[bytes, float]) -> UnigramModel:
        """Build a model from relative piece weights. Missing single bytes are added with the smallest given weight."""
        weights = {
            bytes([byte]): min(weights.values()) for byte in range(256)
        } | weights
        arc_to_node, terminal_nodes = {}, []
        for piece in weights:
            node = 0
            for byte in piece:
                node = arc_to_node.setdefault(256 * node + byte, len(arc_to_node) + 1)
            terminal_nodes.append(node)
        relative_weights = np.array(list(weights.values()))
        log_p = np.full(len(arc_to_node) + 1, -np.inf)
        log_p[terminal_nodes] = np.log(
            (1 - _END_PROBABILITY) * relative_weights / relative_weights.sum()
        )
        log_p[0] = np.log(_END_PROBABILITY)
        return cls(np.array(list(arc_to_node)), log_p)

    @classmethod
    def load(cls, path: str | Path) -> UnigramModel:
        """Load the pieces that can occur in lowercase words from a SentencePiece model, weighted by their scores.

        Unigram scores are log probabilities. BPE scores are integers that only rank the pieces, so the ranks are
        converted to weights using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        ids = [
            i
            for i in range(len(processor))
            if not any(is_special(i) for is_special in special_checks)
        ]
        ids.sort(key=processor.get_score, reverse=True)
        scores = np.array([processor.get_score(i) for i in ids])
        relative_weights = (
            np.exp(scores) if (scores % 1).any() else 1 / (10 + np.arange(len(ids)))
        )
        weights = Counter()
        for piece, weight in zip(
            processor.id_to_piece(ids), relative_weights, strict=True
        ):
            piece_bytes = piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
            if piece_bytes == piece_bytes.lower() and b" " not in piece_bytes[1:]:
                weights[piece_bytes] += weight
        return cls.of(dict(weights))

    def adapted(self, counts: np.ndarray, prior_strength: float) -> UnigramModel:
        """Return a model re-estimated from per-node `counts` plus `prior_strength` pseudo-counts from this model."""
        with np.errstate(divide="ignore"):
            return replace(
                self,
                log_p=np.log(
                    (counts + prior_strength * np.exp(self.log_p))
                    / (counts.sum() + prior_strength)
                ),
            )


class Lattice:
    """All segmentations of a batch of words. Words longer than one window are processed in windows to bound memory."""

    def __init__(self, model: UnigramModel, words: pa.Array) -> None:
        is_long = pc.binary_length(words).to_numpy() > _WINDOW_BYTES
        self._n_words = len(words)
        self._parts = [
            ([i], _LongWordLattice(model, words[i : i + 1]))
            for i in np.flatnonzero(is_long)
        ]
        if not is_long.all():
            self._parts.append(
                (~is_long, _ShortWordLattice(model, words.filter(~is_long)))
            )

    def log_likelihoods(self) -> np.ndarray:
        """Return the natural log likelihood of each word, marginalised over all its segmentations."""
        result = np.empty(self._n_words)
        for selector, lattice in self._parts:
            result[selector] = lattice.log_likelihoods()
        return result

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each node's piece over all segmentations, weighted by `word_counts`."""
        return sum(
            lattice.expected_counts(word_counts[selector])
            for selector, lattice in self._parts
        )


class _ShortWordLattice:
    """A single lattice over the concatenated words, with an edge for every piece match.

    A cut point is a position that no edge spans. It lies on every path, so the sum over paths factorises over the
    segments between cut points. The recursion is vectorised across all segments and advances one byte per step.
    """

    def __init__(self, model: UnigramModel, words: pa.Array) -> None:
        data, offsets = get_bytes_and_offsets(words)
        text = np.insert(data, offsets, ord(" "))
        self._model = model
        self._word_bounds = offsets + np.arange(len(offsets))
        self._starts, self._ends, self._nodes = _find_piece_matches(model, text)
        self._is_joint = _find_cut_points(self._starts, self._ends, len(text))
        self._forward = _forward_pass(
            self._starts, self._ends, model.log_p[self._nodes], self._is_joint
        )

    def log_likelihoods(self) -> np.ndarray:
        return np.add.reduceat(
            np.where(self._is_joint, self._forward, 0), self._word_bounds[:-1] + 1
        )

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        last_pos = len(self._is_joint) - 1
        log_p = self._model.log_p[self._nodes]
        backward = _forward_pass(
            last_pos - self._ends, last_pos - self._starts, log_p, self._is_joint[::-1]
        )[::-1]
        log_alpha = (
            np.where(self._is_joint, 0, self._forward)
            - backward[_previous_cut_points(self._is_joint)]
        )
        log_beta = np.where(self._is_joint, 0, backward)
        position_weights = np.repeat(word_counts, np.diff(self._word_bounds))
        edge_counts = position_weights[self._starts] * np.exp(
            log_alpha[self._starts] + log_p + log_beta[self._ends]
        )
        return np.bincount(self._nodes, edge_counts, len(self._model.log_p))


class _LongWordLattice:
    """A lattice over one long word that only holds the edges starting in the current window in memory.

    The forward scores at the first few positions of each window are carried over from the previous window and saved
    for the backward pass.
    """

    def __init__(self, model: UnigramModel, word: pa.Array) -> None:
        self._model = model
        self._text = np.insert(get_bytes_and_offsets(word)[0], 0, ord(" "))
        self._firsts = range(0, len(self._text), _WINDOW_BYTES)
        self._carried = [np.zeros(1)]
        self._reach = 0
        nodes = np.arange(1, len(model.log_p))
        while len(nodes):
            self._reach = self._reach + 1
            nodes = np.setdiff1d(model.arcs[nodes - 1] // 256, 0)
        for window_start in self._firsts:
            width, starts, ends, nodes = self._edges(window_start)
            self._carried.append(
                _resume_forward_pass(
                    self._carried[-1], starts, ends, model.log_p[nodes]
                )[width:].copy()
            )

    def log_likelihoods(self) -> np.ndarray:
        return self._carried[-1][:1]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(self._model.log_p))
        backward_carry = np.zeros(1)
        for window_start, forward_carry in reversed(
            list(zip(self._firsts, self._carried, strict=False))
        ):
            width, starts, ends, nodes = self._edges(window_start)
            last_pos = width + len(backward_carry) - 1
            log_p = self._model.log_p[nodes]
            log_alpha = (
                _resume_forward_pass(forward_carry, starts, ends, log_p)
                - self.log_likelihoods()
            )
            log_beta = _resume_forward_pass(
                backward_carry[::-1], last_pos - ends, last_pos - starts, log_p
            )[::-1]
            counts += np.bincount(
                nodes, np.exp(log_alpha[starts] + log_p + log_beta[ends]), len(counts)
            )
            backward_carry = log_beta[: self._reach]
        return word_counts * counts

    def _edges(
        self, window_start: int
    ) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
        """Return the window's width and the start, end and trie node of each piece that starts inside it."""
        chunk = self._text[window_start : window_start + _WINDOW_BYTES + self._reach]
        starts, ends, nodes = _find_piece_matches(
            self._model, np.append(chunk, np.uint8(ord(" ")))
        )
        in_window = starts < _WINDOW_BYTES
        return (
            min(len(chunk), _WINDOW_BYTES),
            starts[in_window],
            ends[in_window],
            nodes[in_window],
        )


def _find_piece_matches(model: UnigramModel, text: np.ndarray) -> list[np.ndarray]:
    """Return the start, end and trie node of every piece match before the text's trailing space."""
    arcs, matches = pa.array(model.arcs), []
    starts = np.arange(len(text) - 1)
    nodes = np.zeros(len(text) - 1, np.int64)
    while len(starts):
        length = len(matches) + 1
        arc_indices = (
            pc.index_in(256 * nodes + text[starts + length - 1], arcs)
            .fill_null(-1)
            .to_numpy()
        )
        starts = starts[arc_indices >= 0]
        nodes = arc_indices[arc_indices >= 0] + np.int64(1)
        is_piece = np.isfinite(model.log_p[nodes])
        matches.append((starts[is_piece], starts[is_piece] + length, nodes[is_piece]))
    return [np.concatenate(arrays) for arrays in zip(*matches, strict=True)]


def _find_cut_points(
    starts: np.ndarray, ends: np.ndarray, n_positions: int
) -> np.ndarray:
    return (
        np.cumsum(
            np.bincount(starts + 1, minlength=n_positions)
            - np.bincount(ends, minlength=n_positions)
        )
        == 0
    )


def _previous_cut_points(is_cut_point: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(
        np.where(is_cut_point, np.arange(len(is_cut_point)), 0)
    )


def _forward_pass(
    starts: np.ndarray, ends: np.ndarray, log_p: np.ndarray, is_cut_point: np.ndarray
) -> np.ndarray:
    """Return each position's forward score: the log of the sum over all paths to it from the previous cut point."""
    depths = ends - _previous_cut_points(is_cut_point)[starts]
    order = np.argsort(depths.astype(np.min_scalar_type(depths.max())), kind="stable")
    # Position 0 always holds log(1), so it serves as the start state of every segment.
    sources = np.where(is_cut_point[starts], 0, starts)[order]
    ends = ends[order]
    log_p = log_p[order]
    log_alpha = np.full(len(is_cut_point), -np.inf)
    log_alpha[0] = 0
    for lo, hi in pairwise(np.cumsum(np.bincount(depths)).tolist()):
        np.logaddexp.at(
            log_alpha, ends[lo:hi], log_alpha[sources[lo:hi]] + log_p[lo:hi]
        )
    return log_alpha


def _resume_forward_pass(
    carry: np.ndarray, starts: np.ndarray, ends: np.ndarray, log_p: np.ndarray
) -> np.ndarray:
    """Return the log of the sum over all paths to each position, seeding the leading positions with `carry`.

    The carried scores become edges from a prepended virtual position, where every path then starts.
    """
    starts = np.append(np.zeros(len(carry), int), starts + 1)
    ends = np.append(np.arange(len(carry)), ends) + 1
    is_cut_point = _find_cut_points(starts, ends, ends.max() + 1)
    log_alpha = _forward_pass(starts, ends, np.append(carry, log_p), is_cut_point)
    return log_alpha[1:] + np.cumsum(np.where(is_cut_point, log_alpha, 0))[:-1]
