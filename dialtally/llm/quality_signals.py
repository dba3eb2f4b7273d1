"""Text features for the quality classifier.

The signals cover character composition, word statistics, repetition, and the fraction of a text's
byte n-grams that are rare in the corpus.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import numpy as np

from dialtally.llm.arrays import lengths_to_offsets, run_starts
from dialtally.llm.words import Words, ngram_hashes

_PROSE_PUNCTUATION = ".,;:!?'\"()-"

# The fraction of a text in each byte class is a signal. Non-ASCII bytes count as lowercase letters.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n\r",
    b".",
    b",;:",
    b"!?",
    b"'\"()-",
    bytes(ord(char) for char in string.punctuation if char not in _PROSE_PUNCTUATION),
    bytes(value for value in range(128) if chr(value) not in string.printable),
)
_BYTE_CLASS_MEMBERSHIP = np.array(
    [[value in members for members in _BYTE_CLASSES] for value in range(256)], float
)
_REPEAT_LENGTHS = (1, 2, 3, 8)
_BYTE_NGRAM_LENGTHS = (2, 3, 4)
_NGRAM_HASH_BITS = 18

# Smoothing terms added to denominators to avoid extreme ratios for very short texts.
_EXTRA_BYTES, _EXTRA_WORDS = 30, 5

SIGNAL_COUNT = (
    len(_BYTE_CLASSES) + len(_BYTE_NGRAM_LENGTHS) + 5 + 2 * len(_REPEAT_LENGTHS)
)
NGRAM_BUCKETS = len(_BYTE_NGRAM_LENGTHS) << _NGRAM_HASH_BITS


def hash_byte_ngrams(text: bytes) -> Iterator[np.ndarray]:
    """Yield byte n-gram hashes in text order for each length. All are below ``NGRAM_BUCKETS``."""
    four_grams = np.ndarray(len(text), "<u4", text + bytes(4), strides=1)
    for length_index, length in enumerate(_BYTE_NGRAM_LENGTHS):
        ngrams = four_grams[: max(len(text) - length + 1, 0)] & (256**length - 1)
        yield (ngrams * 0x9E3779B1) >> (32 - _NGRAM_HASH_BITS) | (
            length_index << _NGRAM_HASH_BITS
        )


def mark_rare_ngrams(ngram_counts: np.ndarray, fraction: float) -> np.ndarray:
    """Flag the rarest n-grams of each length, up to ``fraction`` of that length's total count."""
    masks = []
    for counts in np.split(ngram_counts, len(_BYTE_NGRAM_LENGTHS)):
        sorted_counts = np.sort(counts)
        masks.append(
            counts
            < sorted_counts[
                sorted_counts.cumsum().searchsorted(fraction * counts.sum())
            ]
        )
    return np.concatenate(masks)


def compute_signals(texts: Sequence[bytes], rare_mask: np.ndarray) -> np.ndarray:
    """Compute one row of signals over each full text. ``rare_mask`` flags rare n-gram buckets."""
    histograms = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    sizes = histograms.sum(axis=1)
    offsets = lengths_to_offsets(sizes)
    byte_counts = [histograms @ _BYTE_CLASS_MEMBERSHIP]
    for length, hashes in zip(
        _BYTE_NGRAM_LENGTHS, hash_byte_ngrams(b"".join(texts)), strict=True
    ):
        ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
        low, high = np.flatnonzero(rare_mask.take(hashes)).searchsorted(
            [offsets[:-1], ends]
        )
        byte_counts.append(high - low)
    byte_ratios = np.column_stack(byte_counts) / (sizes[:, None] + _EXTRA_BYTES)

    words = Words(texts)
    hashes, lengths = words.hashes(), words.lengths()
    adjacent_repeats = np.zeros(len(words), bool)
    bigram_starts = words.window_starts(2)
    adjacent_repeats[bigram_starts] = hashes[bigram_starts] == hashes[bigram_starts + 1]
    word_features = (
        np.minimum(lengths, 30),
        lengths == 1,
        lengths > 30,
        adjacent_repeats,
    )
    totals = [words.totals(values) for values in word_features]
    for length in _REPEAT_LENGTHS:
        totals += _repetition_signals(words, hashes, length)
    word_ratios = np.column_stack(totals) / (words.counts[:, None] + _EXTRA_WORDS)
    # Square roots separate small ratios from zero, so even a little noise is detectable.
    return np.column_stack(
        [np.sqrt(byte_ratios), np.sqrt(word_ratios), np.log1p(words.counts)]
    )


def _repetition_signals(
    words: Words, hashes: np.ndarray, length: int
) -> list[np.ndarray]:
    """Count word n-gram repeats per text, both in total and for the most frequent n-gram."""
    starts = words.window_starts(length)
    truncated_hashes = (ngram_hashes(hashes, starts, length) >> 24) & (2**40 - 1)
    keys = np.sort(words.text_of(starts) << 40 | truncated_hashes)
    group_starts = run_starts(keys)
    text_indices = keys[group_starts] >> 40
    repeats = np.diff(group_starts, append=len(keys)) - 1
    max_repeats = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_repeats, text_indices, repeats)
    return [np.bincount(text_indices, repeats, len(words.counts)), max_repeats]
