"""Array-backed word tokenization for a block of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash

from dialtally.llm.arrays import lengths_to_offsets, to_binary_array, ranges

_SPACE = ord(" ")
_BYTES = [bytes([value]) for value in range(256)]

# Tokenization rules. Each is a byte translation table that maps every separator to a space.
BY_WHITE_SPACE = b"".join(b" " if byte.isspace() else byte for byte in _BYTES)
BY_WHITE_SPACE_LOWER = BY_WHITE_SPACE.lower()
ALPHANUMERIC_LOWER = b"".join(
    byte.lower() if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)


class Words:
    """The words of several UTF-8 texts, indexed consecutively across all texts.

    Text ``i`` has ``counts[i]`` words, with indices in ``[bounds[i], bounds[i + 1])``.
    """

    def __init__(self, texts: Sequence[bytes], rule: bytes = BY_WHITE_SPACE):
        self.texts = texts
        self._joined = b" ".join([b"", *texts, b""]).translate(rule)
        in_word = np.frombuffer(self._joined, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self._starts)

    def lengths(self) -> np.ndarray:
        """Return each word's length in bytes."""
        return self._ends - self._starts

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self._joined.split()), np.uint64
        )

    def numbered(self) -> tuple[pa.BinaryArray, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        words = to_binary_array(
            self._joined.translate(None, b" "), lengths_to_offsets(self.lengths())
        )
        encoded = words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return the words joined and padded with single spaces, and those spaces' offsets."""
        return b" ".join([b"", *self._joined.split(), b""]), lengths_to_offsets(
            self.lengths() + 1
        )

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every sliding window of ``size`` words within a text."""
        return ranges(self.bounds[:-1], np.maximum(self.counts - size + 1, 0))

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and length of every sliding window.

        A text with at least one word but fewer than ``size`` forms a single window.
        """
        lengths = np.minimum(self.counts, size)
        window_counts = np.where(lengths > 0, self.counts - lengths + 1, 0)
        text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
        return (
            text_indices,
            ranges(self.bounds[:-1], window_counts),
            lengths[text_indices],
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(lengths_to_offsets(values)[self.bounds])

    def covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count the words of each text covered by the given sorted, disjoint word spans."""
        return np.diff(
            lengths_to_offsets(ends - starts)[np.searchsorted(starts, self.bounds)]
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the texts minus these sorted, disjoint word spans, preserving all other bytes."""
        text_indices = self.text_of(starts)
        byte_starts = self._starts[starts] - self._text_starts[text_indices]
        byte_ends = self._ends[ends - 1] - self._text_starts[text_indices]
        span_bounds = np.searchsorted(starts, self.bounds)
        texts = list(self.texts)
        for text_idx in np.unique(text_indices):
            text, spans = texts[text_idx], slice(
                span_bounds[text_idx], span_bounds[text_idx + 1]
            )
            gaps = zip(
                [0, *byte_ends[spans]], [*byte_starts[spans], len(text)], strict=True
            )
            texts[text_idx] = b"".join(text[start:end] for start, end in gaps)
        return texts


def ngram_hashes(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a position-independent rolling hash of each n-gram from its word hashes."""
    base = 0x9E3779B97F4A7C15
    powers = np.full(len(hashes), base, np.uint64).cumprod()
    inverses = np.full(len(hashes), pow(base, -1, 2**64), np.uint64).cumprod()
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), (hashes * powers).cumsum()])
    return (
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverses[starts]
    ).view(np.int64)
