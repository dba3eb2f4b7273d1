"""Tokenization with the ``tokenizers`` library, caching the token ids of common words."""

from __future__ import annotations

import json
import re
import string
from array import array
from collections.abc import Callable, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from dialtally.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    get_bytes_and_offsets,
)
from dialtally.llm.words import BY_WHITE_SPACE_LOWER

# Preprocessing for lowercasing word BPE. It drops whitespace and never matches across it.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin-1 letters, which normalization only lowercases, and an optional trailing punctuation mark.
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]?)")

# Byte-level models map each byte to its Latin-1 character, or to U+0100 and up if unprintable.
_UNPRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TO_CODEPOINT = {
    value: 256 + index for index, value in enumerate(_UNPRINTABLE_BYTES)
}

_CACHED_WORDS = 300_000
_CACHED_WORD_BYTES = 48


def _build_safe_split_table() -> np.ndarray:
    """Build a lookup table of byte pairs in lowercased text that no word pattern match can span."""
    letters = list(string.ascii_lowercase.encode())
    punctuation = list(string.punctuation.encode())
    standalone = list(b" 0123456789")
    can_split = np.zeros((256, 256), bool)
    can_split[np.ix_(letters, punctuation)] = can_split[
        np.ix_(punctuation, letters)
    ] = True
    can_split[ord("'"), letters] = False
    can_split[standalone, :] = can_split[:, standalone] = True
    return can_split


_SAFE_SPLIT_TABLE = _build_safe_split_table()


class TextEncoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)`` as packed bytes.

    The library spends most of its time on preprocessing. If the tokenizer config shows that words
    can be encoded independently, their ids are looked up in a per-word cache instead.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _encodes_word_by_word(json.loads(tokenizer_json))
        self._words = _WordCache(self._encode_word)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added_tokens = [token.content.encode().lower() for token in added_tokens]

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as packed uint32 token ids. Invalid bytes are treated as U+FFFD."""
        if self._by_word:
            return b"".join(map(self._words.__getitem__, text.split()))
        return self._encode_whole(text.decode(errors="replace"))

    def encode_block(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode a block of texts. Words differing only in case or punctuation share one lookup."""
        splittable = [self._is_divisible(text) for text in texts]
        split_encodings = iter(
            self._encode_in_pieces(list(compress(texts, splittable)))
        )
        pairs = zip(texts, splittable, strict=True)
        return [
            next(split_encodings) if was_split else self.encode(text)
            for text, was_split in pairs
        ]

    def _is_divisible(self, text: bytes) -> bool:
        """Return whether lowercasing A-Z and splitting within words preserves the token ids."""
        # These are the lead bytes of combining accents, which may compose with only one letter case.
        if not self._by_word or b"\xcc" in text or b"\xcd" in text:
            return False
        return b"<" not in text or not any(
            map(text.lower().__contains__, self._added_tokens)
        )

    def _encode_in_pieces(self, texts: Sequence[bytes]) -> list[bytes]:
        joined = b" ".join([b"", *texts, b""]).translate(BY_WHITE_SPACE_LOWER)
        values = np.frombuffer(joined, np.uint8)
        split_points = np.flatnonzero(
            _SAFE_SPLIT_TABLE.take(values[:-1].astype(np.uint16) << 8 | values[1:])
        )
        is_piece = values[1:][split_points[:-1]] != ord(" ")
        pieces = to_binary_array(
            joined.translate(None, b" "),
            lengths_to_offsets(np.diff(split_points)[is_piece]),
        )
        dict_encoded = pieces.dictionary_encode()
        piece_token_ids = list(
            map(self._words.__getitem__, dict_encoded.dictionary.to_numpy(False))
        )
        ids, id_offsets = get_bytes_and_offsets(
            pa.array(piece_token_ids, pa.binary()).take(dict_encoded.indices)
        )
        text_offsets = np.searchsorted(
            split_points[:-1][is_piece],
            lengths_to_offsets([len(text) + 1 for text in texts]),
        )
        return to_binary_array(ids, id_offsets[text_offsets]).to_pylist()

    def _encode_whole(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        word_match = _PLAIN_WORD.fullmatch(text)
        if not word_match:
            return self._encode_whole(text)
        if word_match[2]:
            return self._words[word[:-1]] + self._words[word[-1:]]
        normalized = text.lower()
        if not normalized.isascii():
            normalized = (
                normalized.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
            )
        return array(
            "I", [token.id for token in self._tokenizer.model.tokenize(normalized)]
        ).tobytes()


def _encodes_word_by_word(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<\S+>", token["content"]) for token in config["added_tokens"]
        )
    )


class _WordCache(dict):
    """A bounded two-generation cache. Words unused for a full generation are evicted."""

    def __init__(self, encode: Callable[[bytes], bytes]):
        super().__init__()
        self._encode, self._older = encode, {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self._older.get(word) or self._encode(word)
        if len(self) >= _CACHED_WORDS:
            self._older = self.copy()
            self.clear()
        if len(word) <= _CACHED_WORD_BYTES:
            self[word] = ids
        return ids
