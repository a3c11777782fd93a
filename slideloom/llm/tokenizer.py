"""Ready-made tokenizers inside tasks.

A tokenizer file is read once, where the job is submitted, and travels with the job; executors need no copy of it.
"""

from __future__ import annotations

import json
import os
import re
from abc import ABC, abstractmethod
from array import array
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from slideloom.llm.batches import get_bytes_and_offsets

WORD_BOUNDARY_MARKER = "▁"
# Every call looks all remembered words up again, so texts are best encoded in slices this large.
ENCODING_BYTES = 8 << 20
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_REMEMBERED_BYTES = 64 << 20
_WORDS_PER_CALL = 256
_WORD_DELIMITERS = " \n.,"

# Parts of a tokenizer file that are known to treat the text on either side of a word's end independently.
_WORD_PATTERN = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
_SPECIAL_TOKEN_PATTERN = re.compile(r"[<\[][^\s.,]*")
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": _WORD_PATTERN,
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """A file of the tokenizer folder, which is by default the one named by `TOKENIZER_DIR`."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str | Path) -> Tokenizer:
    """The tokenizer in a `.json` file of the tokenizers library or a `.model` file of SentencePiece."""
    kinds = {".json": JsonTokenizer, ".model": SentencePieceTokenizer}
    path = Path(path)
    if path.suffix not in kinds:
        raise ValueError(f"a tokenizer file ends in {' or '.join(kinds)}: {path}")
    return kinds[path.suffix](path.read_bytes())


class Tokenizer(ABC):
    """Encodes without added special tokens, truncation or padding."""

    def __init__(self, content: bytes) -> None:
        self.content = content

    @abstractmethod
    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """The token ids of each text."""

    @abstractmethod
    def word_starts(self, text: str) -> tuple[int, list[tuple[int, int]]]:
        """The number of tokens, and (characters before, tokens before) for each place that no merge can cross."""

    @property
    @abstractmethod
    def look_ahead(self) -> int:
        """How many characters after a word can decide where it ends."""


class JsonTokenizer(Tokenizer):
    """A tokenizer of the tokenizers library. Where that is exact, a task encodes each distinct word only once."""

    def __init__(self, content: bytes) -> None:
        super().__init__(content)
        self._word_by_word = supports_word_splitting(json.loads(content))
        self._forget_words()

    def _forget_words(self) -> None:
        self._words, self._word_ids = pa.array([], pa.large_string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        library = tokenizers.Tokenizer.from_buffer(self.content)
        library.no_truncation()
        library.no_padding()
        return library

    @cached_property
    def look_ahead(self) -> int:
        """Word patterns look at up to three more characters, and a special string may begin at any of them."""
        return 3 + max(
            (
                len(token.content)
                for token in self._library.get_added_tokens_decoder().values()
            ),
            default=0,
        )

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        if not self._word_by_word:
            encodings = (
                self._library.encode(text, add_special_tokens=False)
                for text in texts.to_pylist()
            )
            return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
        if self._words.nbytes + self._word_ids.nbytes > _REMEMBERED_BYTES:
            self._forget_words()
        words, first_words = split_at_word_boundaries(texts)
        n_known = len(self._words)
        # A dictionary lists values in order of first appearance, so known words keep their numbers.
        numbered = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = numbered.dictionary
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(self._words[n_known:])]
        )
        by_word = self._word_ids.take(numbered.indices[n_known:])
        return pa.LargeListArray.from_arrays(
            by_word.offsets.take(first_words), by_word.values
        )

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        is_plain = pc.match_substring_regex(words, "^ [A-Za-z]+$").to_numpy(
            zero_copy_only=False
        )
        others = batched(words.filter(~is_plain).to_pylist(), _WORDS_PER_CALL)
        encoded = pa.concat_arrays(
            [
                *map(self._encode_joined, others),
                self._encode_plain(words.filter(is_plain)),
            ]
        )
        return encoded.take(np.argsort(np.argsort(is_plain, kind="stable")))

    def _encode_plain(self, words: pa.Array) -> pa.LargeListArray:
        """A space and ASCII letters are one word, which goes straight to the model, spelt as the library spells it."""
        normalizer = self._library.normalizer
        tokenize = self._library.model.tokenize
        normalized = normalizer.normalize_str(" A") if normalizer else " A"
        [(sample, _)] = self._library.pre_tokenizer.pre_tokenize_str(normalized)
        spelt = pc.replace_substring(
            pc.ascii_lower(words) if sample[-1] == "a" else words, " ", sample[:-1]
        )
        ids, offsets = array("I"), [0]
        for word in spelt.to_numpy(zero_copy_only=False):
            ids.fromlist([token.id for token in tokenize(word)])
            offsets.append(len(ids))
        return pa.LargeListArray.from_arrays(offsets, np.asarray(ids))

    def _encode_joined(self, words: tuple[str, ...]) -> pa.LargeListArray:
        """The library is quicker on running text, so words are joined wherever they could have been cut apart."""
        starts = np.cumsum([0, *map(len, words)])
        apart = (
            i
            for i in range(1, len(words))
            if words[i][0] not in " \n" or words[i - 1][-1].isspace()
        )
        runs = [0, *apart, len(words)]
        texts = ["".join(words[first:end]) for first, end in pairwise(runs)]
        encoding = self._library.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        places = starts[runs][encoding.word_ids] + [
            start for start, _ in encoding.offsets
        ]
        return pa.LargeListArray.from_arrays(
            np.searchsorted(places, starts), pa.array(encoding.ids, pa.uint32())
        )

    def word_starts(self, text: str) -> tuple[int, list[tuple[int, int]]]:
        encoding = self._library.encode(text, add_special_tokens=False)
        offsets = encoding.offsets
        firsts = np.flatnonzero(np.diff(encoding.word_ids)) + 1
        return len(encoding), [(offsets[token][0], token) for token in firsts.tolist()]


class SentencePieceTokenizer(Tokenizer):
    """A SentencePiece model. Its words start at a word mark, provided that no piece reaches across one."""

    look_ahead = 1

    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def _pieces_cross_words(self) -> bool:
        pieces = self._library.id_to_piece(list(range(len(self._library))))
        return any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in pieces
        )

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        return pa.array(
            self._library.encode(texts.to_pylist(), num_threads=1), _TOKEN_IDS_TYPE
        )

    def word_starts(self, text: str) -> tuple[int, list[tuple[int, int]]]:
        pieces = self._library.encode(text, out_type=str)
        normalized, offsets = self._library.normalize(text, with_offsets=True)
        tokens = _find_word_boundaries(pieces)
        characters = _find_word_boundaries(normalized)
        if self._pieces_cross_words or len(tokens) != len(characters):
            return len(pieces), []
        return len(pieces), [
            (offsets[character], token)
            for character, token in zip(characters, tokens, strict=True)
        ]


def _find_word_boundaries(parts: str | list[str]) -> list[int]:
    return [
        i
        for i in range(1, len(parts))
        if parts[i].startswith(WORD_BOUNDARY_MARKER)
        and not parts[i - 1].endswith(WORD_BOUNDARY_MARKER)
    ]


def supports_word_splitting(spec: dict) -> bool:
    """Whether a text may be cut between a word and one of the `_GAPS` after it without changing its tokens."""

    def steps(part: str, members: str) -> list[dict]:
        return spec[part].get(members, [spec[part]]) if spec.get(part) else []

    splitters = steps("pre_tokenizer", "pretokenizers")
    byte_level = [
        step
        for step in splitters
        if step["type"] == "ByteLevel" and not step["add_prefix_space"]
    ]
    return (
        all(step in _WORD_NORMALIZERS for step in steps("normalizer", "normalizers"))
        and all(step == _WORD_SPLITTER or step in byte_level for step in splitters)
        and any(
            step == _WORD_SPLITTER or step.get("use_regex", True)
            for step in splitters[:1]
        )
        and all(
            _SPECIAL_TOKEN_PATTERN.fullmatch(token["content"]) and not token["rstrip"]
            for token in spec["added_tokens"]
        )
        and not spec["model"].get("dropout")
    )


def split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts where a word certainly ends. Returns the parts, and the offsets of each text's parts among them.

    That is before a space or line feed that follows printable ASCII or a two-byte character from U+00C0 on, none of
    which is white space, and before a full stop or comma that follows an ASCII letter.
    """
    data, bounds = get_bytes_and_offsets(texts)
    gaps = 2 + np.flatnonzero(
        np.isin(np.arange(256), list(_WORD_DELIMITERS.encode()))[data[2:]]
    )
    last, lead = data[gaps - 1], data[gaps - 2]
    after_letter = (last | 0x20 >= ord("a")) & (last | 0x20 <= ord("z"))
    after_ink = ((last > 0x20) & (last < 0x7F)) | ((lead >= 0xC3) & (lead <= 0xDF))
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[gaps] = np.where(data[gaps] > ord(" "), after_letter, after_ink)
    is_cut[bounds] = True
    cuts = np.flatnonzero(is_cut)
    parts = pa.LargeStringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)
    )
    return parts, np.searchsorted(cuts, bounds)
