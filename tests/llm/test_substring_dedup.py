import random

import pytest

from dialtally.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.samples import make_df, make_edge_case_rows, prose, sorted_tuples, words


def brute_force(rows, window):
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_seen = {}
    for doc_id, tokens in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(tokens) - window + 1):
            first_seen.setdefault(tuple(tokens[start : start + window]), doc_id)
    for doc_id, tokens in tokenized:
        removed = set()
        for start in range(len(tokens) - window + 1):
            if (
                doc_id is not None
                and first_seen[tuple(tokens[start : start + window])] < doc_id
            ):
                removed.update(range(start, start + window))
        remaining = [word for i, word in enumerate(tokens) if i not in removed]
        yield doc_id, remaining, len(tokens), len(removed)


def assert_matches_brute_force(spark, rows, window, **options):
    deduped_rows = remove_duplicate_substrings(
        make_df(spark, rows), window, **options
    ).collect()
    actual = [
        (doc_id, text.encode().split(), *counts)
        for doc_id, text, *counts in deduped_rows
    ]
    assert sorted_tuples(actual) == sorted_tuples(list(brute_force(rows, window)))


@pytest.mark.parametrize("window", [1, 6, 11])
def test_matches_brute_force_on_highly_repetitive_text(spark, window):
    rng = random.Random(window)
    rows = [
        (
            rng.randrange(-40, 40),
            " ".join(rng.choices(["a", "aa"], k=rng.randrange(40))),
        )
        for _ in range(90)
    ]
    assert_matches_brute_force(spark, rows, window, shard_bytes=1500)


def test_matches_brute_force_on_edge_cases_near_duplicates_and_boilerplate(spark):
    edited = prose(1, 60_000).split()
    edited[100::777] = ["edit"] * len(edited[100::777])
    boilerplate = words(0, 70)
    rows = [
        *make_edge_case_rows(),
        (50, " ".join(edited)),
        (51, "ab " * 90),
        (None, " ".join(boilerplate)),
        *(
            (i, " ".join(words(i, i % 60) + boilerplate + words(-i - 500, 9)))
            for i in range(100, 300)
        ),
    ]
    assert_matches_brute_force(spark, rows, 50, shard_bytes=50_000)


def test_default_minimum_match_length_is_50_words(spark):
    passage = words(1, 50)
    rows = [
        (1, " ".join(passage * 2)),
        (2, "Before.\n" + "\t".join(passage) + "\n\nAfter."),
        (3, " ".join(passage[:49]) + " other"),
    ]
    deduped_df = remove_duplicate_substrings(
        make_df(spark, rows), keep=["a.b", "n_words", "shard"]
    )
    assert sorted_tuples(deduped_df) == [
        (1, "a.b", "shard", rows[0][1], 100, 0),
        (2, "a.b", "shard", "Before.\n\n\nAfter.", 52, 50),
        (3, "a.b", "shard", rows[2][1], 50, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_df(spark, [])).collect() == []
