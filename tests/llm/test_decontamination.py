import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dialtally.llm.decontamination import find_contamination
from dialtally.llm.fm_index import FmIndex, suffix_array
from tests.llm.samples import make_df, make_edge_case_rows, prose, sorted_tuples, words

ITEM_COLUMNS = ("item_id", "text")


@given(st.lists(st.sampled_from([1, 2, 2**30]), max_size=80))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols)).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.integers(0, 6), min_size=1, max_size=3),
)
def test_fm_index_locates_every_occurrence(symbols, pattern):
    index = FmIndex(np.array(symbols))
    [first], [count] = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


def brute_force(rows, items, window):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    item_ids_by_ngram = {}
    for item_id, tokens in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(tokens) - window + 1, 1) if tokens else 0):
            item_ids_by_ngram.setdefault(
                tuple(tokens[start : start + window]), set()
            ).add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, tokens in ((doc_id, tokenize(text)) for doc_id, text in rows):
        positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if ids := item_ids_by_ngram.get(tuple(tokens[start : start + length])):
                    positions.update(range(start, start + length))
                    matched_ids |= ids - {None}
        yield doc_id, len(tokens), len(positions), 20 * len(positions) >= len(
            tokens
        ) > 0, sorted(map(str, matched_ids))


def assert_matches_brute_force(spark, rows, items, window, **options):
    result_df = find_contamination(
        make_df(spark, rows), make_df(spark, items, ITEM_COLUMNS), window, **options
    )
    assert sorted_tuples(result_df.drop("spans", "clean_text")) == sorted_tuples(
        list(brute_force(rows, items, window))
    )


@pytest.mark.parametrize("window", [1, 4, 5])
def test_multiple_shards_and_blocks_match_brute_force(spark, window):
    rng = random.Random(0)

    def make_random_rows(count, length_limit):
        lengths = (rng.randrange(length_limit) for _ in range(count))
        return [
            (i, "-".join(rng.choices("aAbcé", k=length)))
            for i, length in enumerate(lengths)
        ]

    assert_matches_brute_force(
        spark,
        make_random_rows(60, 50),
        make_random_rows(30, 14),
        window,
        shard_bytes=400,
        block_items=3,
    )


def test_edge_case_documents_and_items_match_brute_force(spark):
    tail = " ".join(prose(1, 60_000).split()[-20:])
    items = [
        (10, tail),
        (9, "TWICE the"),
        (9, "the same"),
        (11, None),
        (12, "?"),
        (None, "least"),
    ]
    assert_matches_brute_force(
        spark, make_edge_case_rows(), [*items, items[0], (2, "ab " * 15)], 13
    )


def test_flags_five_percent_overlap_and_removes_matched_spans(spark):
    item = words(1, 13)
    rows = [
        (1, "x " * 247 + "(" + ", ".join(item) + ")."),
        (2, "x " * 248 + " ".join(item)),
        (3, " ".join(item[:12])),
        (4, item[12]),
    ]
    benchmark_df = make_df(spark, [(1, " ".join(item))], ITEM_COLUMNS)
    result_df = find_contamination(make_df(spark, rows, partitions=1), benchmark_df)
    assert sorted_tuples(
        result_df.select("doc_id", "contaminated", "spans", "clean_text")
    ) == [
        (1, True, [(247, 260)], "x " * 247 + "()."),
        (2, False, [(248, 261)], "x " * 248),
        (3, False, [], None),
        (4, False, [], None),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert_matches_brute_force(spark, [], [(1, "a")], 13)
    assert_matches_brute_force(spark, [(1, "a"), (2, None)], [], 13)
