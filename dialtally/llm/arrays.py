"""Index arithmetic for variable-length runs stored contiguously in a flat array."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` of all runs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return index 0 and every index where any column differs from its previous value."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and merge overlapping half-open spans. Adjacent spans are not merged."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] >= max_ends[:-1]
    return starts[is_start], max_ends[np.roll(is_start, -1)]


def slice_by_budget(lengths: ArrayLike, budget: int) -> Iterator[tuple[int, int]]:
    """Group runs into (start, stop) slices that exceed the budget by less than their last run."""
    slice_starts = run_starts(lengths_to_offsets(lengths)[:-1] // budget)
    return pairwise([*slice_starts.tolist(), len(lengths)])


def to_list_array(values: ArrayLike, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per run."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array with one value per run, without copying the bytes."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_bytes_and_offsets(
    strings: pa.BinaryArray | pa.StringArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of an Arrow string array's data buffer, and the value offsets."""
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[strings.offset :][
        : len(strings) + 1
    ]
    return np.frombuffer(data or b"", np.uint8), offsets.astype(np.int64)
