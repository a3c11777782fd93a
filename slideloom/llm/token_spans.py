"""Compute the end byte offset of each token in a text.

Tokenizers report character offsets, which are exact except where several tokens share one character: byte-level
tokens that split a multibyte character, and SentencePiece's byte-fallback tokens. Those end offsets are computed
backwards from the next exact offset, using the decoded byte lengths of the tokens.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from slideloom.llm.batches import get_bytes_and_offsets
from slideloom.llm.tokenizer import (
    WORD_BOUNDARY_MARKER,
    split_at_word_boundaries,
    supports_word_splitting,
)

_SEPARATOR = "\n"
# Every SentencePiece normaliser except the identity modifies this string.
_NORMALISER_PROBE = "  Ａ́\t\nA  "


class CharacterSpans(NamedTuple):
    """Per-token id, passage index, and character span within the concatenated passages."""

    ids: np.ndarray
    passages: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class ByteSpans(NamedTuple):
    """Per-token id, passage index and end byte offset, plus whether each passage round-trips losslessly."""

    ids: np.ndarray
    passages: np.ndarray
    ends: np.ndarray
    is_lossless: np.ndarray


def load_span_tokenizer(path: str | Path) -> SpanTokenizer:
    """Load a byte-level Hugging Face tokenizer (`.json`) or a SentencePiece model (`.model`)."""
    classes_by_suffix = {".json": ByteLevelSpans, ".model": PieceSpans}
    path = Path(path)
    if path.suffix not in classes_by_suffix:
        raise ValueError(
            f"a tokenizer file ends in {' or '.join(classes_by_suffix)}: {path}"
        )
    return classes_by_suffix[path.suffix](path.read_bytes())


class SpanTokenizer(ABC):
    """Base class for tokenizers that report spans. Special tokens are never added and are parsed as plain text."""

    def __init__(self, content: bytes) -> None:
        self.content = content

    def byte_spans(self, passages: pa.Array, are_words: bool) -> ByteSpans:
        """Encode each passage independently and return the byte spans of its tokens.

        Passages must start with a space, unless `are_words` is set and they come from `split_at_word_boundaries`.
        """
        ids, passage_indices, starts, ends = self._character_spans(
            passages.to_numpy(zero_copy_only=False).tolist(), are_words
        )
        data, _ = get_bytes_and_offsets(passages)
        decoded, decoded_offsets = get_bytes_and_offsets(self._token_bytes.take(ids))
        approx_ends = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))[ends]
        is_exact = (starts < ends) & (ends <= np.roll(starts, -1)) | (
            np.diff(passage_indices, append=-1) != 0
        )
        next_exact = np.flatnonzero(is_exact)[np.cumsum(is_exact) - is_exact]
        byte_ends = approx_ends[next_exact] - (
            decoded_offsets[1:][next_exact] - decoded_offsets[1:]
        )

        offsets = decoded_offsets[
            np.searchsorted(passage_indices, np.arange(len(passages) + 1))
        ]
        decoded_passages = pa.Array.from_buffers(
            pa.large_binary(),
            len(passages),
            [None, *map(pa.py_buffer, (offsets, decoded))],
        )
        is_lossless = pc.equal(
            decoded_passages, passages.cast(pa.large_binary())
        ).to_numpy(zero_copy_only=False)
        return ByteSpans(ids, passage_indices, byte_ends, is_lossless)

    @property
    @abstractmethod
    def keeps_words_apart(self) -> bool:
        """Whether splitting a text with `split_at_word_boundaries` leaves its tokenization unchanged."""

    def may_join(self, pair: str) -> bool:
        """Return whether one token can span this letter-punctuation pair. Assumes `keeps_words_apart` is true."""
        return False

    @property
    @abstractmethod
    def _token_bytes(self) -> pa.Array:
        """The decoded bytes of each token, indexed by token id."""

    @abstractmethod
    def _character_spans(self, passages: list[str], are_words: bool) -> CharacterSpans:
        """Return the character spans reported by the underlying tokenizer."""


class ByteLevelSpans(SpanTokenizer):
    """Span tokenizer backed by a byte-level Hugging Face tokenizer."""

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        # Disable the post-processor, which would trim spaces from the spans.
        config = json.loads(self.content) | dict.fromkeys(
            ("post_processor", "truncation", "padding")
        )
        tokenizer = tokenizers.Tokenizer.from_str(json.dumps(config))
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def keeps_words_apart(self) -> bool:
        return supports_word_splitting(json.loads(self.content))

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """The vocabulary, decoded to raw bytes.

        Visible Latin-1 characters map to themselves. Code points from U+0100 map to the remaining bytes, in order.
        """
        remapped_bytes = [
            byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
        ]
        to_latin_1 = dict(enumerate(remapped_bytes, start=0x100))
        tokens = (
            self._library.id_to_token(token_id) or ""
            for token_id in range(self._library.get_vocab_size())
        )
        return pa.array(
            [
                token.translate(to_latin_1).encode("latin-1", "ignore")
                for token in tokens
            ]
        )

    def _character_spans(self, passages: list[str], are_words: bool) -> CharacterSpans:
        encoding = self._library.encode(
            passages, is_pretokenized=True, add_special_tokens=False
        )
        passage_indices = np.array(encoding.word_ids, np.int64)
        spans = (
            _spans_to_array(encoding.offsets)
            + _passage_start_offsets(passages)[passage_indices]
        )
        return CharacterSpans(np.array(encoding.ids, np.int64), passage_indices, *spans)


class PieceSpans(SpanTokenizer):
    """Span tokenizer backed by a SentencePiece model that prepends a space to its input."""

    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def keeps_words_apart(self) -> bool:
        """Whether the model preserves word boundaries.

        BPE, whose scores are ranks, only merges into vocabulary pieces, so it preserves any boundary no piece spans.
        """
        processor = self._library
        non_byte_ids = [
            token_id
            for token_id in range(len(processor))
            if not processor.is_byte(token_id)
        ]
        pieces = self._token_bytes.take(non_byte_ids).cast(pa.string())
        return (
            all(processor.get_score(token_id).is_integer() for token_id in non_byte_ids)
            and processor.normalize(_NORMALISER_PROBE)
            == f" {_NORMALISER_PROBE}".replace(" ", WORD_BOUNDARY_MARKER)
            and len(non_byte_ids) < len(processor)
            and not pc.any(pc.match_substring(pieces, _SEPARATOR)).as_py()
            and len(split_at_word_boundaries(pieces)[0]) == len(pieces)
        )

    def may_join(self, pair: str) -> bool:
        return pc.any(pc.match_substring(self._token_bytes, pair)).as_py()

    @cached_property
    def _token_bytes(self) -> pa.Array:
        def decode(token_id: int) -> bytes:
            piece = self._library.id_to_piece(token_id)
            is_byte = self._library.is_byte(token_id)
            return (
                bytes.fromhex(piece[3:-1])
                if is_byte
                else piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
            )

        return pa.array(map(decode, range(len(self._library))))

    def _character_spans(self, passages: list[str], are_words: bool) -> CharacterSpans:
        passage_starts = _passage_start_offsets(passages)
        if not are_words:
            ids, spans = zip(
                *(self._encode(passage[1:]) for passage in passages), strict=True
            )
            passage_indices = np.repeat(np.arange(len(ids)), list(map(len, ids)))
            return CharacterSpans(
                np.concatenate(ids),
                passage_indices,
                *(np.hstack(spans) + passage_starts[passage_indices] + 1),
            )
        # Encode all words in one call, prefixing each with a separator that is always a standalone token.
        ids, spans = self._encode(_SEPARATOR + _SEPARATOR.join(passages))
        separator_offsets = passage_starts + np.arange(len(passages))
        passage_indices = np.searchsorted(separator_offsets, spans[0], "right") - 1
        is_word_token = spans[0] > separator_offsets[passage_indices]
        return CharacterSpans(
            ids[is_word_token],
            passage_indices[is_word_token],
            *(spans - passage_indices - 1)[:, is_word_token],
        )

    def _encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and spans from the result proto, which SentencePiece exposes as an offset mapping."""
        encoded = self._library.encode_as_offset_mapping(text)
        return np.array(encoded["ids"], np.int64), _spans_to_array(encoded["offsets"])


def _passage_start_offsets(passages: list[str]) -> np.ndarray:
    return np.cumsum([0, *map(len, passages[:-1])])


def _spans_to_array(spans: list[tuple[int, int]]) -> np.ndarray:
    return (
        np.fromiter(chain.from_iterable(spans), np.int64, 2 * len(spans))
        .reshape(-1, 2)
        .T
    )
