"""Importance resampling to select documents that resemble a target dataset.

Corpus and target are each modelled by a histogram of hashed word n-grams. A document's weight is
the mean log ratio of the two over its features, and adding Gumbel noise turns top-k selection into
sampling without replacement (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023). Logarithms are stored as integers scaled by 1000, so that sums are exact.

Each text is tokenized once. Its sparse histogram is materialized and reused for both the corpus
counts and its weight. Only documents that reach the score cutoff are sorted.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from operator import itemgetter

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from dialtally.functions.constants import typed_literal
from dialtally.llm.arrays import lengths_to_offsets, to_list_array
from dialtally.llm.tasks import map_texts, pick
from dialtally.operators.scaling import numbered
from dialtally.session import materialize

# In lowercased text, words consist of digits, lowercase letters and non-ASCII characters.
_WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
# The splitter uses many times its input size in memory, so feed it short chunks of whole words.
_CHUNK_PATTERN = re.compile(f"(?s).{{1,1024}}{_WORD_CHARACTER}*")

_HISTOGRAM_SCHEMA = (
    "n_words BIGINT, n_features BIGINT, buckets ARRAY<INT>, counts ARRAY<INT>"
)


@dataclass(frozen=True)
class NgramFeatures:
    """N-grams of ``shortest`` to ``longest`` words, joined by spaces and hashed with CRC-32."""

    shortest: int = 1
    longest: int = 1
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if not 1 <= self.shortest <= self.longest or self.buckets < 1:
            raise ValueError("features need at least one word and one bucket")

    def histograms(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_features``, non-empty ``buckets`` and ``counts``."""
        return map_texts(docs, self._count, _HISTOGRAM_SCHEMA)

    def totals(self, histograms_df: DataFrame) -> list[int]:
        """Return the total feature count per bucket across all histograms."""
        exploded_df = histograms_df.selectExpr("inline(arrays_zip(buckets, counts))")
        bucket_counts = dict(exploded_df.groupBy("buckets").sum("counts").collect())
        return [bucket_counts.get(bucket, 0) for bucket in range(self.buckets)]

    def _count(self, texts: list[bytes]) -> Sequence[ArrayLike]:
        lowercased = b" ".join(texts).lower()
        starts, ends = word_offsets(lowercased)
        n_words = np.diff(
            np.searchsorted(
                starts, lengths_to_offsets([len(text) + 1 for text in texts])
            )
        )
        doc_indices = np.repeat(np.arange(len(texts)), n_words)
        words = list(
            map(lowercased.__getitem__, map(slice, starts.tolist(), ends.tolist()))
        )

        doc_bucket_keys = []
        checksums = list(map(zlib.crc32, words))
        for n in range(1, self.longest + 1):
            if n > 1:
                # Compute each n-gram's checksum incrementally from that of its (n-1)-gram prefix.
                last_words = (b" " + word for word in words[n - 1 :])
                checksums = list(map(zlib.crc32, last_words, checksums))
            if n >= self.shortest:
                start_doc = doc_indices[: len(checksums)]
                end_doc = doc_indices[n - 1 :]
                keys = (
                    start_doc * self.buckets
                    + np.array(checksums, np.int64) % self.buckets
                )
                doc_bucket_keys.append(keys[start_doc == end_doc])
        unique_keys, counts = np.unique(
            np.concatenate(doc_bucket_keys), return_counts=True
        )
        offsets = np.searchsorted(unique_keys, self.buckets * np.arange(len(texts) + 1))
        n_features = np.diff(lengths_to_offsets(counts)[offsets])
        return (
            n_words,
            n_features,
            to_list_array(unique_keys % self.buckets, offsets),
            to_list_array(counts, offsets),
        )


UNIGRAMS = NgramFeatures()


def word_offsets(lowercased: bytes) -> np.ndarray:
    """Return the start and end byte offsets of the words in lowercased text."""
    splitter = Split(Regex(f"{_WORD_CHARACTER}+"), "removed", invert=True)
    offsets = [np.empty(0, np.int64)]
    # Latin-1 maps each byte to one character, so any input decodes and offsets are in bytes.
    for chunk in _CHUNK_PATTERN.finditer(lowercased.decode("latin-1")):
        spans = map(itemgetter(1), splitter.pre_tokenize_str(chunk[0]))
        offsets.append(
            np.fromiter(chain.from_iterable(spans), np.int64) + chunk.start()
        )
    return np.concatenate(offsets).reshape(-1, 2).T


def bucket_log_ratios(corpus: Sequence[int], target: Sequence[int]) -> list[int]:
    """Return ``floor(1000 * log(p_target / p_corpus))`` per bucket, with add-one smoothing."""
    corpus_size, target_size = (
        float(sum(counts) + len(counts)) for counts in (corpus, target)
    )
    return [
        math.floor(
            1000
            * math.log((n_target + 1) * corpus_size / ((n_corpus + 1) * target_size))
        )
        for n_corpus, n_target in zip(corpus, target, strict=True)
    ]


def importance_weights(
    docs: DataFrame, target: DataFrame, features: NgramFeatures = UNIGRAMS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features`` and ``weight``, the floored mean log ratio.

    ``target`` needs only a ``text`` column. An empty target is treated as uniform over the buckets.
    A text without features has weight 0. Neither input is deduplicated.
    """
    histograms_df = materialize(features.histograms(docs))
    target_hist_df = features.histograms(
        pick(target, "text").withColumn("doc_id", F.lit(0))
    )
    log_ratios = bucket_log_ratios(
        features.totals(histograms_df), features.totals(target_hist_df)
    )
    lookup = typed_literal(log_ratios, "ARRAY<BIGINT>")
    terms = F.zip_with(
        "buckets", "counts", lambda bucket, count: F.get(lookup, bucket) * count
    )
    total = F.aggregate(terms, F.lit(0).cast("BIGINT"), lambda acc, x: acc + x)
    return histograms_df.withColumn("total", total).selectExpr(
        "doc_id",
        "n_words",
        "n_features",
        "if(n_features = 0, 0, (total - pmod(total, n_features)) DIV n_features) AS weight",
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 0,
    features: NgramFeatures = UNIGRAMS,
) -> DataFrame:
    """Return each row's :func:`importance_weights`, noisy ``score``, and ``rank`` if sampled.

    Of the rows with at least ``min_words`` words, the top ``percent`` by score (rounded down) are
    sampled, with ties broken by ascending id. The noise depends only on the seed and the id, so
    duplicate rows get equal scores and consecutive ranks. A row with a null id has a weight but a
    null score, and is excluded from sampling.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent lies between 0 and 100")
    weighted_df = importance_weights(docs, target, features)
    scored_df = materialize(
        weighted_df.withColumn("score", F.col("weight") + _gumbel_noise(seed))
    )
    is_eligible = F.expr(f"n_words >= {min_words} AND score IS NOT NULL")
    sample_size, cutoff = _sample_size_and_cutoff(scored_df.where(is_eligible), percent)
    is_candidate = is_eligible & (F.col("score") >= cutoff)

    # Add the materialized row index to the sort key so duplicates don't all land in one task.
    candidates_df = scored_df.where(is_candidate).withColumn(
        "place", F.col("_metadata.row_index")
    )
    ranked_df = numbered(
        candidates_df, [F.desc("score"), "doc_id", "place"], number_type="BIGINT"
    )
    ranked_df = ranked_df.selectExpr(
        *scored_df.columns, f"if(position <= {sample_size}, position, NULL) AS rank"
    )
    return ranked_df.unionByName(
        scored_df.where(~is_candidate), allowMissingColumns=True
    )


def _gumbel_noise(seed: int) -> Column:
    hash_expr = f"bigint(conv(left(sha2('{seed}:' || doc_id, 256), 8), 16, 10))"
    return F.expr(f"floor(-1000D * ln(-ln(({hash_expr} + 0.5D) / {2**32}D)))")


def _sample_size_and_cutoff(eligible_df: DataFrame, percent: int) -> tuple[int, int]:
    """Return the sample size and the minimum score needed to be sampled.

    Scores are integer logs scaled by 1000, so any corpus has under 100,000 distinct ones to collect.
    """
    histogram = (
        eligible_df.groupBy("score")
        .count()
        .toArrow()
        .sort_by([("score", "descending")])
    )
    if not len(histogram):
        return 0, 0
    cum_counts = np.cumsum(histogram["count"])
    sample_size = int(cum_counts[-1]) * percent // 100
    return (
        sample_size,
        histogram["score"][int(np.searchsorted(cum_counts, sample_size))].as_py(),
    )
