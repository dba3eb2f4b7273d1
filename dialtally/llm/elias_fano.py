"""Elias-Fano coding of a non-decreasing sequence of unsigned 64-bit integers.

For n values up to u, the low log2(u / n) bits of each value are stored verbatim. The high bits of
value i, plus i, give the position of a set bit in a bit vector of under 3n bits. Reading value i
is therefore a select query for the i-th set bit, which starts from the sampled 32-bit position of
every 256th set bit. The total size is about log2(u / n) + 2 bits per value.
"""

from __future__ import annotations

import struct

import numpy as np

SELECT_STRIDE = 256

# The value count and the number of low bits per value.
_HEADER = struct.Struct("<IB")
_MAX_VALUES = 2**30


def pack(values: np.ndarray) -> bytes:
    """Encode sorted values as a header, select samples, low bits and the high bit vector."""
    values = np.asarray(values, np.uint64)
    if not 0 < len(values) <= _MAX_VALUES or (values[1:] < values[:-1]).any():
        raise ValueError(f"expected 1 to {_MAX_VALUES} values in ascending order")
    width = min(max((int(values[-1]) // len(values)).bit_length() - 1, 0), 63)
    low_bits = np.empty((len(values), width), np.uint8)
    for bit in range(width):
        low_bits[:, bit] = values >> bit & 1
    positions = (values >> width).astype(np.int64) + np.arange(len(values))
    high_bits = np.zeros(positions[-1] + 1, np.uint8)
    high_bits[positions] = 1
    samples = positions[::SELECT_STRIDE].astype("<u4")
    parts = (samples, np.packbits(low_bits), np.packbits(high_bits))
    return _HEADER.pack(len(values), width) + b"".join(part.tobytes() for part in parts)


class EliasFano:
    """Random access to an Elias-Fano encoded sequence without fully decoding it."""

    def __init__(self, packed: bytes):
        self._count, self._width = _HEADER.unpack_from(packed)
        self._samples = np.frombuffer(
            packed, "<u4", -(-self._count // SELECT_STRIDE), _HEADER.size
        )
        bits = np.frombuffer(
            packed, np.uint8, offset=_HEADER.size + self._samples.nbytes
        )
        self._low, self._high = np.split(bits, [-(-self._count * self._width // 8)])

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        return int(self.values(index, index + 1)[0])

    def values(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in the index range ``[start, stop)``."""
        if not 0 <= start < stop <= self._count:
            raise IndexError(f"no values {start} to {stop} among {self._count}")
        high_bits = (self._select(start, stop) - np.arange(start, stop)).astype(
            np.uint64
        )
        low_bits = _unpack_bits(self._low, start * self._width, stop * self._width)
        weights = 1 << np.arange(self._width, dtype=np.uint64)
        return (
            high_bits << self._width
            | low_bits.reshape(stop - start, self._width) @ weights
        )

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Locate the set bits of rank ``[start, stop)`` by scanning between enclosing samples."""
        start_sample = start // SELECT_STRIDE
        stop_sample = -(-stop // SELECT_STRIDE)
        start_bit = int(self._samples[start_sample])
        stop_bit = (
            int(self._samples[stop_sample])
            if stop_sample < len(self._samples)
            else 8 * len(self._high)
        )
        positions = start_bit + np.flatnonzero(
            _unpack_bits(self._high, start_bit, stop_bit)
        )
        return positions[start % SELECT_STRIDE :][: stop - start]


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)])[start % 8 :][
        : stop - start
    ]
