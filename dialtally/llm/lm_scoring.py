"""Document scoring with a recurrent language model trained on the corpus itself.

Text is split on ASCII whitespace, with A-Z lowercased and one end token appended per document.
The most frequent words get their own symbols. Any other word maps to its *shape*, a class based on
its prefix and trailing punctuation. Its probability is that of the shape times its add-one smoothed
relative frequency within the shape, so every word in the corpus still has its own probability.

All tokens are counted and used for training. Counts for a bounded number of frequent words are
broadcast. The rest stay in a table and use a salted join, to handle skew from words that are rare
in training but frequent in the scored text. Long words are keyed by a digest and otherwise treated
like any other word.
"""

from __future__ import annotations

import copy
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtally.llm.arrays import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    to_list_array,
)
from dialtally.llm.gru import Gru
from dialtally.llm.learning import Adam
from dialtally.llm.tasks import (
    BLOCK_BYTES,
    Batches,
    OutputSchema,
    iter_blocks,
    freeing_shuffles,
    map_texts,
    prepare_task_input,
)
from dialtally.llm.words import BY_WHITE_SPACE_LOWER, Words
from dialtally.operators.scaling import salted_join
from dialtally.session import materialize

_PREFIX_CLASSES = 127
_TRAILING_PUNCTUATION = (b".", b",;:", b"!?")
_SHAPE_COUNT = _PREFIX_CLASSES * (len(_TRAILING_PUNCTUATION) + 1)

# Points at which replica weights are averaged, in sixteenths of the training documents. The first
# round is short so that the replicas' hidden units stay aligned.
_AVERAGING_POINTS = (0, 2, 8, 16)
# Larger blocks allow larger batches, which cost less per token.
_BLOCK_BYTES = 2 * BLOCK_BYTES
_MAX_KEY_BYTES = 36
# Weights are averaged in fixed point at this resolution, so that sums are order-independent.
_WEIGHT_UNIT = 2.0**-40
_WEIGHT_CHUNKS = 64


@dataclass(frozen=True)
class Settings:
    """Model size and training hyperparameters."""

    named_words: int = 1500
    hidden: int = 16
    classes: int = 32
    backpropagation_steps: int = 16
    learning_rate: float = 0.02
    # Maximum number of words to broadcast with their counts.
    broadcast_words: int = 2**18
    # Target number of tokens per shard. Shards grow beyond this once most_shards is reached.
    shard_tokens: int = 2**20
    most_shards: int = 2**16


class _Lexicon:
    """Counts of the frequent words, and a mapping from any word to its network symbol."""

    def __init__(
        self,
        top_words: pa.Table,
        shape_masses: np.ndarray,
        documents: int,
        vocab_size: int,
    ):
        self.words = top_words["word"].combine_chunks()
        self.counts = top_words["count"].to_numpy()
        self.documents = documents
        self.named = min(vocab_size, len(top_words))
        vocab_masses = self.counts[: self.named] + 1
        vocab_mass_by_shape = np.bincount(
            top_words["shape"].to_numpy()[: self.named], vocab_masses, _SHAPE_COUNT
        )
        # Order: shapes, vocabulary words, end token. Each shape reserves mass for one unseen word.
        masses = np.concatenate(
            [shape_masses - vocab_mass_by_shape + 1, vocab_masses, [documents + 1]]
        )
        order = np.argsort(-masses, kind="stable")
        self.masses = masses[order]
        self._symbols = np.argsort(order).astype(np.int32)
        self.end = int(self._symbols[-1])

    def look_up(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count. The count is 0 for words not in the lexicon."""
        ranks = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        symbols = self._symbols[
            np.where(ranks < self.named, _SHAPE_COUNT + ranks, _word_shapes(words))
        ]
        return symbols, np.append(self.counts, 0)[ranks]


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with the exact word ``counts`` of its training text."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int
    lexicon: Broadcast
    network: Gru

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each document, returning its ``doc_id`` and:

        * ``n_tokens``, the token count, and ``n_known``, how many of those were seen in training;
        * ``score``, the model's log10 probability of the whole text;
        * ``base_score``, the log10 probability under an add-one smoothed unigram model;
        * ``perplexity``, the model's per-token perplexity.

        A null or empty text is scored as a single end token.
        """
        lexicon, network = self.lexicon, self.network
        schema = """n_tokens BIGINT, n_known BIGINT, log_counts DOUBLE, log_context DOUBLE,
                     rare_words ARRAY<STRUCT<word: BINARY, uses: BIGINT>>"""
        scored_df = map_texts(
            docs,
            lambda texts: _score(texts, lexicon.value, network),
            schema,
            (),
            _BLOCK_BYTES,
        )
        # Assign each row a surrogate key, which is stable once materialized.
        scored_df = materialize(
            scored_df.withColumn("row", F.monotonically_increasing_id())
        )
        rare_words_df = scored_df.selectExpr("row", "inline(rare_words)")
        # Sum as decimals so that the result is order-independent.
        log_rare = (
            "double(sum(CAST(uses * log10(count + 1) AS DECIMAL(24,12)))) AS log_rare"
        )
        rare_totals_df = (
            salted_join(rare_words_df, self.counts, ["word"], spread_by=["row"])
            .groupBy("row")
            .agg(F.expr("sum(uses) AS n_rare"), F.expr(log_rare))
        )
        joined_df = scored_df.join(rare_totals_df, "row", "left").fillna(
            0, ["n_rare", "log_rare"]
        )
        smoothed_total = self.tokens + self.distinct_tokens + 1
        return joined_df.selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + n_rare AS n_known",
            "log_counts + log_rare + log_context AS score",
            f"log_counts + log_rare - n_tokens * log10({smoothed_total}) AS base_score",
            "power(10, -score / n_tokens) AS perplexity",
        )


def fit_language_model(
    docs: DataFrame, settings: Settings | None = None
) -> LanguageModel:
    """Count all tokens in ``docs``, then train the network on them for one epoch.

    Documents are hash-partitioned into shards and sorted deterministically. Each shard trains its
    own replica, and the replicas are averaged after each round, so the model does not depend on how
    ``docs`` is partitioned. Rows are not deduplicated. If ``docs`` is empty, all symbols are
    equally likely.
    """
    settings = settings or Settings()
    input_df = prepare_task_input(docs).drop("kept")
    counts_df = materialize(_count_words(input_df))
    n_docs = input_df.count()
    token_counts, distinct_counts = np.zeros((2, _SHAPE_COUNT), np.int64)
    for shape, *totals in (
        counts_df.groupBy("shape").agg(F.sum("count"), F.count("*")).collect()
    ):
        token_counts[shape], distinct_counts[shape] = totals

    lexicon = _Lexicon(
        _most_frequent_words(counts_df, settings),
        token_counts + distinct_counts,
        n_docs,
        settings.named_words,
    )
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(lexicon)
    network = Gru(lexicon.masses, lexicon.end, settings.hidden, settings.classes)
    n_tokens = int(token_counts.sum()) + n_docs
    n_buckets = _AVERAGING_POINTS[-1]
    hashed_df = input_df.select("text", F.xxhash64("doc_id", "text").alias("draw"))
    for start, end in pairwise(_AVERAGING_POINTS):
        n_shards = n_tokens * (end - start) // (n_buckets * settings.shard_tokens) + 1
        round_df = hashed_df.where(
            F.pmod("draw", F.lit(n_buckets)).between(start, end - 1)
        )
        sharded_df = round_df.repartition(min(n_shards, settings.most_shards), "draw")
        network = _train(
            sharded_df.sortWithinPartitions("draw"), lexicon_bc, network, settings
        )
    distinct_tokens = int(distinct_counts.sum()) + (n_docs > 0)
    return LanguageModel(counts_df, n_tokens, distinct_tokens, lexicon_bc, network)


def _dictionary_encode(words: Words) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the keys of the distinct words, and each word's index into them.

    Long words are hashed. Their keys retain the bytes that determine the shape, and include a space
    so that they cannot collide with a real word.
    """
    dictionary, indices = words.numbered()
    is_long = pc.greater(pc.binary_length(dictionary), _MAX_KEY_BYTES)
    digests = [
        word[:2] + b" " + sha256(word).digest() + word[-1:]
        for word in dictionary.filter(is_long).to_pylist()
    ]
    return (
        pc.replace_with_mask(dictionary, is_long, pa.array(digests, pa.binary())),
        indices,
    )


def _word_shapes(words: pa.BinaryArray) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(words)
    first, last = offsets[:-1], offsets[1:] - 1
    prefix_hash = (
        data[first] * np.int32(31) + data[np.minimum(first + 1, last)]
    ) % _PREFIX_CLASSES
    punct_masks = [np.isin(data[last], list(chars)) for chars in _TRAILING_PUNCTUATION]
    return prefix_hash + _PREFIX_CLASSES * np.select(
        punct_masks, range(1, len(punct_masks) + 1)
    )


def _tokenize_blocks(batches: Batches) -> Iterable[Words]:
    for block in iter_blocks(batches, _BLOCK_BYTES):
        yield Words(block["text"].to_pylist(), BY_WHITE_SPACE_LOWER)


def _count_words(df: DataFrame) -> DataFrame:
    schema = OutputSchema("word BINARY, shape INT, count BIGINT")

    def count_partition(batches: Batches) -> Batches:
        for words in _tokenize_blocks(batches):
            dictionary, indices = _dictionary_encode(words)
            yield schema.batch(
                dictionary, _word_shapes(dictionary), np.bincount(indices)
            )

    partial_counts_df = df.mapInArrow(count_partition, schema.spark)
    return partial_counts_df.groupBy("word", "shape").agg(F.expr("sum(count) AS count"))


def _most_frequent_words(counts_df: DataFrame, settings: Settings) -> pa.Table:
    """Return the words to broadcast, in descending order of frequency.

    The count threshold is computed first, so that only these words are collected to the driver.
    """
    # N tokens have fewer than sqrt(2 N) distinct counts, so this is safe to collect.
    histogram = counts_df.groupBy("count").agg(F.expr("count(*) AS words")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"]) > settings.broadcast_words
    ]
    top_words = counts_df.where(
        F.col("count") > int(excluded_counts.max(initial=0))
    ).toArrow()
    return top_words.sort_by([("count", "descending"), ("word", "ascending")])


def _train(
    df: DataFrame, lexicon: Broadcast, initial_network: Gru, settings: Settings
) -> Gru:
    """Train a replica on each partition and average the replicas, weighted by token count.

    The weights are summed in chunks, so that no task receives every replica in full.
    """
    replica_schema = OutputSchema("piece INT, tokens BIGINT, weights BINARY")
    sum_schema = OutputSchema("piece INT, units BINARY")

    def train_partition(batches: Batches) -> Batches:
        network = copy.deepcopy(initial_network)
        n_tokens = 0
        optimiser = Adam(network.weights, epsilon=1e-5)
        for words in _tokenize_blocks(batches):
            dictionary, indices = _dictionary_encode(words)
            symbols, _ = lexicon.value.look_up(dictionary)
            stream = np.insert(symbols[indices], words.bounds[1:], network.end)
            network.learn(
                stream,
                optimiser,
                settings.backpropagation_steps,
                settings.learning_rate,
            )
            n_tokens += len(stream)
        if n_tokens:
            flat_weights = np.concatenate(
                [value.ravel() for value in network.weights.values()]
            )
            chunks = [
                chunk.tobytes()
                for chunk in np.array_split(flat_weights, _WEIGHT_CHUNKS)
            ]
            yield replica_schema.batch(
                np.arange(_WEIGHT_CHUNKS), [n_tokens] * _WEIGHT_CHUNKS, chunks
            )

    def sum_weights(batches: Batches) -> Batches:
        totals = defaultdict(int)
        scale = lexicon.value.masses.sum() * _WEIGHT_UNIT
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            # Prepend a 1 to accumulate the denominator of the weighted average.
            weighted = (
                np.append(1.0, np.frombuffer(row["weights"], np.float32))
                * row["tokens"]
            )
            totals[row["piece"]] += (weighted / scale).round().astype(np.int64)
        yield sum_schema.batch(
            list(totals), [total.tobytes() for total in totals.values()]
        )

    chunks_df = df.mapInArrow(train_partition, replica_schema.spark).repartition(
        "piece"
    )
    with freeing_shuffles(df.sparkSession):
        sums_df = materialize(chunks_df.mapInArrow(sum_weights, sum_schema.spark))
    totals = [
        np.frombuffer(buffer, np.int64) for _, buffer in sorted(sums_df.collect())
    ]
    if not totals:
        return initial_network
    averaged = copy.deepcopy(initial_network)
    means = np.concatenate([total[1:] / total[0] for total in totals])
    offsets = lengths_to_offsets(
        [value.size for value in initial_network.weights.values()]
    )[1:-1]
    for value, mean in zip(
        averaged.weights.values(), np.split(means, offsets), strict=True
    ):
        value.flat = mean
    return averaged


def _score(
    texts: list[bytes], lexicon: _Lexicon, network: Gru
) -> list[np.ndarray | pa.Array]:
    """Compute scores without the rare words' counts, and return those words for a later join.

    A token's probability is (count + 1) * (symbol probability / symbol mass).
    ``log_counts`` sums the log10 of the first factor and ``log_context`` that of the second.
    """
    words = Words(texts, BY_WHITE_SPACE_LOWER)
    dictionary, indices = _dictionary_encode(words)
    symbols, counts = (values[indices] for values in lexicon.look_up(dictionary))
    rare_idx = np.flatnonzero(counts == 0)
    doc_word_keys, freqs = np.unique(
        words.text_of(rare_idx) << 32 | indices[rare_idx], return_counts=True
    )
    entries = pa.StructArray.from_arrays(
        [dictionary.take(doc_word_keys % 2**32), freqs], ["word", "uses"]
    )
    rare_words = to_list_array(
        entries, np.searchsorted(doc_word_keys >> 32, np.arange(len(texts) + 1))
    )

    symbols = np.insert(symbols, words.bounds[1:], lexicon.end)
    counts = np.insert(counts, words.bounds[1:], lexicon.documents)
    lengths = words.counts + 1
    log_context = (
        network.log_likelihoods(symbols, lengths) - np.log(lexicon.masses)[symbols]
    )
    per_token = (counts > 0, np.log10(counts + 1), log_context / np.log(10))
    totals = [
        np.add.reduceat(values, lengths_to_offsets(lengths)[:-1])
        for values in per_token
    ]
    return [lengths, *totals, rare_words]
