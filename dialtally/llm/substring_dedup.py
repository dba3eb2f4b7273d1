"""Exact substring deduplication: remove passages that also occur in an earlier document.

1. **Find candidates.** A window's *anchor* is the minimum hash of its half-length word n-grams, so
   equal windows have equal anchors. Adjacent windows usually share an anchor and are shuffled as
   one *window run*. Runs whose anchor occurs in only one document are dropped, and runs equal to an
   earlier run are matched as a whole. Only the rest are compared window by window.
2. **Extract phrases.** Each candidate passage is covered with windows, and the text of these
   *phrases* is extracted from the earliest document that contains them.
3. **Match phrases.** Documents are hash-partitioned into shards of bounded size. Each shard builds
   an Aho-Corasick automaton from its candidate phrases and scans all its documents with it.

Hashes only generate candidates. Words are removed only on an exact match with an earlier document.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtally.llm.arrays import merge_spans, ranges, run_starts
from dialtally.llm.tasks import (
    BLOCK_BYTES,
    Batches,
    OutputSchema,
    iter_blocks,
    freeing_shuffles,
    prepare_task_input,
)
from dialtally.llm.words import Words, ngram_hashes
from dialtally.operators.scaling import salted_join
from dialtally.session import materialize

# A run is ``windows`` consecutive windows from word ``start``. ``content`` hashes all its words.
_WINDOW_RUN_SCHEMA = (
    "anchor BIGINT, content BIGINT, doc_id BIGINT, start INT, windows INT"
)
_PHRASE_SCHEMA = "origin BIGINT, origin_start INT, phrase BINARY"
_RESULT_SCHEMA = "text STRING, n_words BIGINT, n_removed BIGINT"
_ROW_BYTES = 64


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 50,
    keep: Sequence[str] = (),
    shard_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove each sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace, and windows are matched against the original input. Returns
    ``doc_id``, the ``keep`` columns, the remaining ``text``, ``n_words`` and ``n_removed``.

    Whitespace outside the removed spans is preserved, and a null text becomes empty. Duplicates
    within a document, or between rows that share an id, are kept. Null ids have no ordering, so
    those rows lose no words and cause no removals in other rows.
    """
    if window < 1:
        raise ValueError("a window holds at least one word")
    result_schema = OutputSchema(_RESULT_SCHEMA)
    rows = prepare_task_input(docs, keep, result_schema.spark.names)
    shards = _Shards(rows, window, shard_bytes)

    with freeing_shuffles(docs.sparkSession):
        window_runs = materialize(
            _filter_shared_anchors(materialize(_build_window_runs(rows, window)))
        )
        with_origin = materialize(_with_first_occurrence(window_runs))
        unresolved = _filter_shared_anchors(with_origin.where("origin = doc_id")).drop(
            "origin", "origin_start"
        )
        windows = materialize(
            shards.visit(
                unresolved, "doc_id", _hash_windows, OutputSchema(_WINDOW_RUN_SCHEMA)
            )
        )
        duplicates = with_origin.union(_with_first_occurrence(windows)).where(
            "origin < doc_id"
        )
        covering_windows = _select_covering_windows(duplicates, window).select(
            shards.of("doc_id"), "origin", "origin_start"
        )
        covering_windows = materialize(covering_windows.distinct())

    requests = covering_windows.selectExpr(
        "origin AS doc_id", "origin_start AS start", "1 AS windows"
    )
    phrases = shards.visit(
        requests.distinct(), "doc_id", _extract_phrases, OutputSchema(_PHRASE_SCHEMA)
    )
    shard_phrases = salted_join(
        covering_windows, phrases, ["origin", "origin_start"], spread_by=["shard"]
    )
    deduplicated = shards.visit(
        shard_phrases, None, _remove_phrases, result_schema.after_kept(rows)
    )
    return deduplicated.select("kept.*", *result_schema.spark.names)


class _Shards:
    """Documents hash-partitioned by id into shards that fit in a task's memory."""

    def __init__(self, rows: DataFrame, window: int, shard_bytes: int):
        [total_bytes] = rows.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()
        self._count = (total_bytes or 0) // shard_bytes + 1
        self._window = window
        self._rows = rows.select("*", self.of(F.expr("ifnull(doc_id, xxhash64(text))")))

    def of(self, doc_id: Column | str) -> Column:
        return F.pmod(F.xxhash64(doc_id), F.lit(self._count)).alias("shard")

    def visit(
        self,
        requests: DataFrame,
        id_col: str | None,
        func: Callable[[pa.Table, pa.Table, int], Sequence[ArrayLike]],
        schema: OutputSchema,
    ) -> DataFrame:
        """Cogroup documents and requests by shard and apply ``func`` to each group.

        Requests are routed by the document id in ``id_col`` if given, otherwise by ``shard``.
        """
        window = self._window
        if id_col:
            requests = requests.select("*", self.of(id_col))

        def process_shard(docs: pa.Table, shard_requests: pa.Table) -> pa.Table:
            return schema.table(*func(docs, shard_requests, window))

        cogrouped = self._rows.groupBy("shard").cogroup(requests.groupBy("shard"))
        return cogrouped.applyInArrow(process_shard, schema.spark)


def _build_window_runs(rows: DataFrame, window: int) -> DataFrame:
    """Group each document's windows into consecutive runs that share an anchor."""
    schema = OutputSchema(_WINDOW_RUN_SCHEMA)
    ngram_size = (window + 1) // 2

    def process_partition(batches: Batches) -> Batches:
        for block in iter_blocks(batches):
            words = Words(block["text"].to_pylist())
            hashes = words.hashes()
            starts = words.window_starts(window)
            ngrams = ngram_hashes(
                hashes, np.arange(len(words) - ngram_size + 1), ngram_size
            )
            anchors = _sliding_min(ngrams, window - ngram_size + 1)[starts]
            text_indices = words.text_of(starts)
            run_offsets = run_starts(anchors, text_indices)
            run_lengths = np.diff(run_offsets, append=len(starts))
            starts = starts[run_offsets]
            text_indices = text_indices[run_offsets]
            yield schema.batch(
                anchors[run_offsets],
                ngram_hashes(hashes, starts, run_lengths + window - 1),
                block["doc_id"].take(text_indices),
                starts - words.bounds[text_indices],
                run_lengths,
            )

    return (
        rows.where("doc_id IS NOT NULL")
        .drop("kept")
        .mapInArrow(process_partition, schema.spark)
    )


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Compute the sliding minimum over ``size`` values by repeatedly doubling the width."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def _filter_shared_anchors(stretches: DataFrame) -> DataFrame:
    """Keep the window runs whose anchor occurs in more than one document."""
    anchors = stretches.groupBy("anchor").agg(
        F.expr("min(doc_id) < max(doc_id) AS recurs")
    )
    shared_anchors = anchors.where("recurs").select("anchor")
    return salted_join(
        stretches,
        shared_anchors,
        ["anchor"],
        "left_semi",
        spread_by=["doc_id", "start"],
    )


def _with_first_occurrence(stretches: DataFrame) -> DataFrame:
    """Add each run's first occurrence: document id ``origin`` and word offset ``origin_start``."""
    keys = ["anchor", "content"]
    # Pack both numbers into one decimal, since min over structs cannot use hash aggregation.
    packed_position = f"CAST(doc_id AS DECIMAL(19)) * {2**32} + start"
    first_occurrences = stretches.groupBy(*keys).agg(
        F.expr("min(doc_id) AS origin"),
        F.expr(f"int(pmod(min({packed_position}), {2**32})) AS origin_start"),
    )
    return salted_join(
        stretches, first_occurrences, keys, spread_by=["doc_id", "start"]
    )


def _select_covering_windows(duplicates: DataFrame, window: int) -> DataFrame:
    """Merge adjacent duplicates into passages and cover each with windows from its origin.

    Except for a passage's first and last, windows align to a fixed grid so that copies share them.
    """
    alignment_keys = ["doc_id", "origin", "shift"]
    cumulative_windows = F.sum("windows").over(
        Window.partitionBy(*alignment_keys).orderBy("start")
    )
    passages = (
        duplicates.selectExpr(
            "doc_id", "origin", "origin_start - start AS shift", "start", "windows"
        )
        .repartition(*alignment_keys)
        .distinct()
        .withColumn("skipped", F.expr("start + windows") - cumulative_windows)
        .groupBy(*alignment_keys, "skipped")
        .agg(
            F.expr("min(start + shift) AS low"),
            F.expr("max(start + shift + windows - 1) AS high"),
        )
    )
    grid = f"sequence(low - low % {window}, high + {window - 1}, {window})"
    return passages.selectExpr("*", f"explode({grid}) AS point").selectExpr(
        "doc_id", "origin", "least(greatest(point, low), high) AS origin_start"
    )


def _locate_requests(
    docs: pa.Table, words: Words, requests: pa.Table, window: int
) -> pa.Table:
    """Add each request's starting ``word`` offset within the shard.

    A request yields one row per document that has its id and is long enough to contain its span.
    """
    extents = pa.table(
        {"doc_id": docs["doc_id"], "base": words.bounds[:-1], "size": words.counts}
    )
    requests = requests.join(extents, "doc_id", join_type="inner", use_threads=False)
    start, windows, base, size = (
        requests[name].to_numpy() for name in ("start", "windows", "base", "size")
    )
    with_offsets = requests.append_column("word", pa.array(base + start))
    return with_offsets.filter(start + windows + window - 1 <= size)


def _hash_windows(
    docs: pa.Table, stretches: pa.Table, window: int
) -> Sequence[ArrayLike]:
    """Explode window runs into single-window runs, each with its own content hash."""
    words = Words(docs["text"].to_pylist())
    stretches = _locate_requests(docs, words, stretches, window)
    run_lengths = stretches["windows"].to_numpy()
    run_indices = np.repeat(np.arange(len(run_lengths)), run_lengths)
    return (
        stretches["anchor"].take(run_indices),
        ngram_hashes(
            words.hashes(), ranges(stretches["word"].to_numpy(), run_lengths), window
        ),
        stretches["doc_id"].take(run_indices),
        ranges(stretches["start"].to_numpy(), run_lengths),
        np.ones(len(run_indices), np.int32),
    )


def _extract_phrases(
    docs: pa.Table, wanted: pa.Table, window: int
) -> Sequence[ArrayLike]:
    """Extract the requested windows' text, padded with spaces so that only whole words match."""
    words = Words(docs["text"].to_pylist())
    wanted = _locate_requests(docs, words, wanted, window)
    normalized, space_offsets = words.spaced()
    starts = wanted["word"].to_numpy()
    spans = zip(
        space_offsets[starts].tolist(),
        space_offsets[starts + window].tolist(),
        strict=True,
    )
    return (
        wanted["doc_id"],
        wanted["start"],
        [normalized[start : end + 1] for start, end in spans],
    )


def _remove_phrases(
    docs: pa.Table, phrases: pa.Table, window: int
) -> Sequence[ArrayLike]:
    """Remove every occurrence of each phrase from documents with a larger id than its origin."""
    words = Words(docs["text"].to_pylist())
    normalized, space_offsets = words.spaced()
    matches = _find_occurrences(phrases, normalized)
    ends = np.searchsorted(space_offsets, matches["end"])
    starts = ends - window
    text_indices = words.text_of(starts)
    doc_ids = docs["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
    is_duplicate = (ends <= words.bounds[text_indices + 1]) & (
        matches["origin"] < doc_ids[text_indices]
    )
    spans = merge_spans(starts[is_duplicate], ends[is_duplicate])
    remaining_texts = pa.array(words.without(*spans), pa.binary()).view(pa.string())
    return docs["kept"], remaining_texts, words.counts, words.covered(*spans)


def _find_occurrences(phrases: pa.Table, text: bytes) -> np.ndarray:
    """Return the last byte offset of each phrase match, and that phrase's earliest origin."""
    automaton = ahocorasick.Automaton()
    phrases = phrases.sort_by([("origin", "descending")]).to_pydict()
    for phrase, origin in zip(phrases["phrase"], phrases["origin"], strict=True):
        # The automaton requires strings. Latin-1 maps each byte to exactly one character.
        automaton.add_word(phrase.decode("latin-1"), origin)
    automaton.make_automaton()
    matches = automaton.iter(text.decode("latin-1")) if len(automaton) else ()
    return np.fromiter(matches, [("end", np.int64), ("origin", np.int64)])
