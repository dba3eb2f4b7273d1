import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from dialtally.llm import queries
from dialtally.llm.importance import NgramFeatures, resample, word_offsets
from tests.llm.samples import make_df, make_edge_case_rows, prose, sorted_tuples

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_force(rows, target, features, percent, min_words, seed):
    """Compute the expected (doc_id, n_features, weight, score, rank) rows one feature at a time."""

    def tokenize(text):
        return WORD.findall((text or "").encode().lower())

    def hash_ngrams(text):
        tokens = tokenize(text)
        return [
            zlib.crc32(b" ".join(tokens[start : start + length])) % features.buckets
            for length in range(features.shortest, features.longest + 1)
            for start in range(len(tokens) - length + 1)
        ]

    corpus_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in target for bucket in hash_ngrams(text))
    corpus_size, target_size = (
        counts.total() + features.buckets for counts in (corpus_counts, target_counts)
    )

    def compute_log_ratio(bucket):
        ratio = (
            (target_counts[bucket] + 1)
            * corpus_size
            / ((corpus_counts[bucket] + 1) * target_size)
        )
        return math.floor(1000 * math.log(ratio))

    results, eligible = [], []
    for doc_id, text in rows:
        log_ratios = list(map(compute_log_ratio, hash_ngrams(text)))
        results.append(
            [
                doc_id,
                len(log_ratios),
                sum(log_ratios) // max(len(log_ratios), 1),
                None,
                None,
            ]
        )
        if doc_id is not None:
            uniform = (
                int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
            ) / 2**32
            results[-1][3] = results[-1][2] + math.floor(
                -1000 * math.log(-math.log(uniform))
            )
            eligible += [results[-1]] * (len(tokenize(text)) >= min_words)
    eligible.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(eligible[: len(eligible) * percent // 100], start=1):
        row[4] = rank
    return sorted_tuples(results)


def test_query_matches_brute_force(spark, data_dir):
    folder = data_dir / "sf0.01"
    docs = pq.read_table(folder / "documents.parquet").to_pydict()
    target = pq.read_table(folder / "benchmark.parquet")["text"].to_pylist()
    rows = list(zip(docs["doc_id"], docs["text"], strict=True))
    expected = brute_force(
        rows, target, NgramFeatures(), percent=10, min_words=20, seed=2024
    )
    sampled_df = queries.benchmark_like_sample(spark, str(folder))
    assert sorted_tuples(sampled_df) == expected
    assert {dtype for _, dtype in sampled_df.dtypes} == {"bigint"}


@pytest.mark.parametrize(
    ("features", "percent", "target"),
    [
        (NgramFeatures(), 100, [prose(1, 50), None, "", "ÀÉ word", "ÀÉ word"]),
        (NgramFeatures(1, 3, 97), 50, ["ab " * 9, "twice the same"]),
        (NgramFeatures(2, 2, 1), 0, []),
    ],
)
def test_edge_case_rows_match_brute_force(spark, features, percent, target):
    rows = make_edge_case_rows()
    target_df = make_df(spark, list(enumerate(target)), ("item_id", "text"))
    sampled_df = resample(make_df(spark, rows), target_df, percent, 1, 7, features)
    assert sorted_tuples(sampled_df.drop("n_words")) == brute_force(
        rows, target, features, percent, 1, 7
    )


def test_ties_at_sample_cutoff_prefer_smaller_ids(spark):
    rows = [(doc_id % 5000, "same text") for doc_id in range(15_001)]
    sampled_df = resample(
        make_df(spark, rows), make_df(spark, rows[:1]), percent=50, min_words=2
    )
    assert sorted_tuples(sampled_df.drop("n_words")) == brute_force(
        rows, ["same text"], NgramFeatures(), 50, 2, 0
    )


def test_sampling_favors_target_distribution(spark):
    topics = ["apple pear plum cherry ", "iron zinc tin copper "]
    rows = [(doc_id, topics[doc_id % 5 == 0] * 10) for doc_id in range(1000)]
    sampled_df = resample(make_df(spark, rows), make_df(spark, [(0, topics[1] * 5000)]))
    assert (
        sorted_tuples(sampled_df.where("rank > 0").selectExpr("doc_id % 5"))
        == [(0,)] * 100
    )


def test_empty_input_returns_no_rows(spark):
    assert resample(make_df(spark, []), make_df(spark, [(0, "target")])).collect() == []


def test_word_offsets_count_bytes_across_chunks_and_invalid_utf8():
    # The last word is deliberately invalid UTF-8.
    text = ("é" * 3000 + " a-b 🙂,").encode() * 3 + b"\xff\xfe"
    assert word_offsets(text).T.tolist() == [
        list(word.span()) for word in WORD.finditer(text)
    ]
