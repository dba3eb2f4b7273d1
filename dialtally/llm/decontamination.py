"""Detect and remove benchmark contamination in training text.

Each shard of training documents is indexed once, in the task that reads it, and all benchmark
phrases are searched in that index. The documents are never shuffled. The benchmark is written to
shared storage in blocks of bounded size, so no process has to hold all of it in memory.

Overlapping windows share search work. Each item is split into *anchors* of half a window, so every
window contains a complete anchor. Anchors are searched first as a prefilter, then only the windows
of matching anchors. Anchors containing a word outside the shard's vocabulary are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from dialtally.llm.arrays import (
    lengths_to_offsets,
    merge_spans,
    to_list_array,
    ranges,
    run_starts,
)
from dialtally.llm.fm_index import FmIndex
from dialtally.llm.storage import open_file
from dialtally.llm.tasks import BLOCK_BYTES, map_texts, pick
from dialtally.llm.words import ALPHANUMERIC_LOWER, Words
from dialtally.session import create_work_folder

_RESULT_SCHEMA = """
    n_words BIGINT, n_hit BIGINT, contaminated BOOLEAN, item_ids ARRAY<STRING>,
    spans ARRAY<STRUCT<start: INT, end: INT>>, clean_text STRING"""

# The end-of-document symbol, which never occurs in a phrase, and the first vocabulary symbol.
_DOCUMENT_END, _FIRST_WORD = 1, 2

# Each process caches only the first blocks for reuse across shards. If later blocks could evict
# them, a large benchmark would thrash the LRU cache, evicting each block before its next use.
_BLOCK_CACHE_SIZE = 8


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    keep: Sequence[str] = (),
    shard_bytes: int | None = None,
    block_items: int = 20_000,
) -> DataFrame:
    """Flag the words of each document covered by a ``window``-word n-gram of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. An item shorter than ``window`` is matched whole, and
    an item with no words is ignored. An item with a null id is matched but not listed.

    In addition to ``doc_id`` and the ``keep`` columns, the result contains:

    * ``n_words`` and ``n_hit``, the total and flagged word counts;
    * ``contaminated``, true if any words are flagged and they make up at least ``min_percent``;
    * ``item_ids``, the distinct ids of the matched items, sorted as strings;
    * ``spans``, the flagged words as zero-based, half-open ranges, with overlaps merged;
    * ``clean_text``, the text with those spans removed, or null if nothing matched.
    """
    if window < 1:
        raise ValueError("a window holds at least one word")
    paths = _write_blocks(benchmark, block_items)
    # Every shard searches every block, so a large benchmark justifies the memory of larger shards.
    shard_bytes = shard_bytes or BLOCK_BYTES * int(np.clip(len(paths), 1, 4))

    def search_shard(texts: list[bytes]) -> Sequence[ArrayLike]:
        shard = _Shard(texts)
        for path in paths[:_BLOCK_CACHE_SIZE]:
            shard.search(_read_block_cached(path, window))
        for path in paths[_BLOCK_CACHE_SIZE:]:
            shard.search(_read_block(path, window))
        return shard.findings(min_percent)

    return map_texts(docs, search_shard, _RESULT_SCHEMA, keep, shard_bytes)


def _write_blocks(benchmark: DataFrame, block_items: int) -> list[str]:
    """Write the items to as few Parquet files as possible, since every shard opens every file."""
    spark = benchmark.sparkSession
    folder = create_work_folder(benchmark.sparkSession)
    items = pick(benchmark, "item_id", "text").where("text IS NOT NULL")
    items = items.selectExpr(
        "string(item_id) AS item_id", "binary(string(text)) AS text"
    )
    partitioned_df = items.distinct().repartition(items.count() // block_items + 1)
    partitioned_df.write.option("maxRecordsPerFile", block_items).parquet(
        folder, "append"
    )
    return [
        unquote(uri)
        for uri in spark.read.schema(items.schema).parquet(folder).inputFiles()
    ]


class _BenchmarkAnchors:
    """The anchors of one block of benchmark items, each mapped to its range of windows."""

    def __init__(self, items: pa.Table, window: int):
        words = Words(items["text"].to_pylist(), ALPHANUMERIC_LOWER)
        self.item_ids = items["item_id"].to_pylist()
        self.vocabulary, self.numbers = words.numbered()
        items, starts, lengths = words.phrases(window)
        anchor_size = (window + 1) // 2
        anchors = starts + (words.bounds[items] - starts) % anchor_size
        offsets = run_starts(anchors)
        self.anchor_starts = anchors[offsets]
        self.anchor_lengths = lengths[offsets].clip(max=anchor_size)
        self._items = items[offsets]
        self._starts = starts[offsets]
        self._lengths = lengths[offsets]
        self._windows = np.diff(offsets, append=len(starts))

    def windows(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the item index, start position and length of each window of the given anchors."""
        counts = self._windows[anchors]
        anchor_indices = np.repeat(anchors, counts)
        return (
            self._items[anchor_indices],
            ranges(self._starts[anchors], counts),
            self._lengths[anchor_indices],
        )


def _read_block(path: str, window: int) -> _BenchmarkAnchors:
    with open_file(path) as source:
        return _BenchmarkAnchors(pq.ParquetFile(source).read(use_threads=False), window)


@lru_cache(maxsize=_BLOCK_CACHE_SIZE)
def _read_block_cached(path: str, window: int) -> _BenchmarkAnchors:
    return _read_block(path, window)


class _Shard:
    """A shard of documents with its FM-index and accumulated matches."""

    def __init__(self, texts: list[bytes]):
        self._words = Words(texts, ALPHANUMERIC_LOWER)
        self._vocabulary, word_ids = self._words.numbered()
        self._index = FmIndex(
            np.insert(word_ids + _FIRST_WORD, self._words.bounds[1:], _DOCUMENT_END)
        )
        self._document_ends = self._words.bounds[1:] + np.arange(len(texts))
        self._starts = self._ends = np.empty(0, np.int64)
        self._items = [set() for _ in texts]

    def search(self, block: _BenchmarkAnchors) -> None:
        # Out-of-vocabulary (OOV) words map to symbol 0, which matches nothing.
        word_ids = pc.index_in(block.vocabulary, self._vocabulary).fill_null(
            -_FIRST_WORD
        )
        symbols = word_ids.to_numpy()[block.numbers] + _FIRST_WORD
        starts = block.anchor_starts
        lengths = block.anchor_lengths
        oov_cumsum = lengths_to_offsets(symbols == 0)
        anchors = np.flatnonzero(oov_cumsum[starts] == oov_cumsum[starts + lengths])
        _, counts = self._index.search(symbols, starts[anchors], lengths[anchors])
        items, starts, lengths = block.windows(anchors[counts > 0])
        first_rows, counts = self._index.search(symbols, starts, lengths)

        # Identical phrases share the same index rows, so deduplicate them before locating.
        item_ids_by_match: dict[tuple[int, int, int], set[str | None]] = {}
        for i in np.flatnonzero(counts):
            match_key = first_rows[i], counts[i], lengths[i]
            item_ids_by_match.setdefault(match_key, set()).add(block.item_ids[items[i]])
        if not item_ids_by_match:
            return
        first_rows, counts, lengths = np.array(list(item_ids_by_match)).T
        positions = self._index.locate(ranges(first_rows, counts))
        matches = np.repeat(np.arange(len(counts)), counts)
        doc_indices = np.searchsorted(self._document_ends, positions)

        starts = positions - doc_indices
        self._starts, self._ends = merge_spans(
            np.append(self._starts, starts),
            np.append(self._ends, starts + lengths[matches]),
        )
        item_ids = list(item_ids_by_match.values())
        for pair in np.unique(doc_indices << 32 | matches).tolist():
            self._items[pair >> 32] |= item_ids[pair & 0xFFFFFFFF]

    def findings(self, min_percent: int) -> Sequence[ArrayLike]:
        words = self._words
        starts = self._starts
        ends = self._ends
        hit_counts = words.covered(starts, ends)
        doc_offsets = words.bounds[words.text_of(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
        )
        cleaned = zip(words.without(starts, ends), hit_counts, strict=True)
        return (
            words.counts,
            hit_counts,
            (hit_counts > 0) & (100 * hit_counts >= min_percent * words.counts),
            [sorted(items - {None}) for items in self._items],
            to_list_array(spans, np.searchsorted(starts, words.bounds)),
            pa.array(
                [text if hits else None for text, hits in cleaned], pa.binary()
            ).view(pa.string()),
        )
