"""A positive-unlabelled (PU) quality classifier, trained on trusted documents and unlabelled text.

Unlabelled text is a mixture of positives (good documents) and negatives, with some class prior. The
risk on negatives can therefore be estimated without negative labels: it is the loss on unlabelled
text minus the prior times the loss on trusted text. Training keeps that estimate non-negative, to
avoid overfitting the positives (Kiryo et al., "Positive-Unlabeled Learning
with Non-Negative Risk Estimator", 2017). The prior is found by best-bin estimation (Garg et al.,
"Mixture Proportion Estimation and PU Learning", 2021).

Signals are extracted once per text. Each training step aggregates the unlabelled loss and its
gradient over all documents on the executors. Only the trusted set is a bounded sample.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtally.llm.arrays import to_list_array
from dialtally.llm.learning import Adam, Weights, sigmoid
from dialtally.llm.quality_signals import (
    SIGNAL_COUNT,
    NGRAM_BUCKETS,
    compute_signals,
    mark_rare_ngrams,
    hash_byte_ngrams,
)
from dialtally.llm.tasks import (
    Batches,
    OutputSchema,
    iter_blocks,
    pick,
    prepare_task_input,
)
from dialtally.session import materialize

_HIDDEN_UNITS = 16
_STEPS = 25
_LEARNING_RATE = 0.03
_WEIGHT_DECAY = 2e-3
_SCORE_BIN_COUNT = 1000
# The least frequent n-grams count as rare while their total stays under this corpus fraction.
_RARE_NGRAM_FRACTION = 0.01
# Target number of documents per training task. Tasks read more once the task limit is reached.
_TASK_ROWS, _MOST_TASKS = 2**18, 2**12

_SCORES_SCHEMA = "score DOUBLE, accepted BOOLEAN"

Sums = dict[str, np.ndarray]
# Applies a function to each batch of signals in the unlabelled corpus and sums the results.
CorpusAggregator = Callable[[Callable[[np.ndarray], Sums]], Sums]


@dataclass(frozen=True)
class Network:
    """An MLP with one hidden layer, over signals standardised against the trusted texts.

    The largest absolute deviation is subtracted from the logit. This rejects out-of-distribution
    texts, which the bounded hidden units alone could classify either way.
    """

    center: np.ndarray
    scale: np.ndarray
    weights: Weights

    def probability(self, signals: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of signals."""
        return self._forward(signals)[-1]

    def histogram(self, signals: np.ndarray) -> Sums:
        """Count the texts in each of the score ``bins``."""
        return {
            "bins": np.histogram(self.probability(signals), _SCORE_BIN_COUNT, (0, 1))[0]
        }

    def loss(self, signals: np.ndarray, label: int) -> Sums:
        """Return the count of ``rows``, summed logistic ``loss`` for a label, and its gradients."""
        inputs, hidden, scores = self._forward(signals)
        logit_grads = scores - label
        hidden_grads = np.outer(logit_grads, self.weights["output"]) * (1 - hidden**2)
        return {
            "rows": np.array(len(signals)),
            "loss": -np.log(1 - np.abs(logit_grads) + 1e-12).sum(),
            "hidden": inputs.T @ hidden_grads,
            "hidden_bias": hidden_grads.sum(axis=0),
            "output": logit_grads @ hidden,
            "output_bias": logit_grads.sum(keepdims=True),
        }

    def _forward(
        self, signals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (signals - self.center) / self.scale
        weights = self.weights
        # Unlike matmul, einsum rounds each row the same way regardless of the rest of the batch.
        hidden = np.tanh(
            np.einsum("rs,sh->rh", inputs, weights["hidden"]) + weights["hidden_bias"]
        )
        logits = (hidden * weights["output"]).sum(axis=1) + weights["output_bias"]
        return inputs, hidden, sigmoid(logits - np.abs(inputs).max(axis=1))


@dataclass(frozen=True)
class QualityModel:
    """A trained network with its rare n-gram mask and the class prior used to fit it."""

    network: Network
    unfamiliar: np.ndarray
    prior: float

    def score(self, docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return ``doc_id``, the ``keep`` columns, a ``score`` in [0, 1] and ``accepted`` (>= 0.5).

        The score depends only on the text. Null and empty texts get the same non-null score.
        """
        return _score_documents(
            _extract_signals(docs, self.unfamiliar, keep), self.network
        )


class QualityFit(NamedTuple):
    """A fitted model and its ``score`` output for the training documents."""

    model: QualityModel
    scored: DataFrame


def fit_quality(
    docs: DataFrame,
    trusted: DataFrame,
    trusted_rows: int = 10_000,
    prior: float | None = None,
    keep: Sequence[str] = (),
) -> QualityFit:
    """Fit a quality classifier on ``docs``, using those listed in ``trusted.doc_id`` as positives.

    At most ``trusted_rows`` positives are sampled by hash. The ``prior``, the fraction of good
    documents, is estimated if not given. Null, duplicate and unmatched ids in ``trusted`` are
    ignored, while ``docs`` is not deduplicated. With fewer than two trusted documents, training is
    skipped and the model scores every text 0.5.
    """
    trusted_ids_df = pick(trusted, "doc_id").distinct()
    rare_ngram_mask = _find_rare_ngrams(docs)
    signals_df = materialize(_extract_signals(docs, rare_ngram_mask, keep))
    positives_df = signals_df.select("kept.doc_id", "signals").join(
        trusted_ids_df, "doc_id", "left_semi"
    )
    positives = _sample_signals(materialize(positives_df), trusted_rows)
    if len(positives) < 2:
        zero_weights = {name: 0 * value for name, value in _initial_weights().items()}
        network = Network(np.zeros(1), np.full(1, np.inf), zero_weights)
        prior = 0.5
    else:
        network, prior = train(positives, _build_corpus_aggregator(signals_df), prior)
    return QualityFit(
        QualityModel(network, rare_ngram_mask, prior),
        _score_documents(signals_df, network),
    )


def train(
    positives: np.ndarray, aggregate: CorpusAggregator, prior: float | None
) -> tuple[Network, float]:
    """Return the trained network and class prior. Each fit warm-starts from the previous one."""
    mean = positives.mean(axis=0, dtype=float)
    std = positives.std(axis=0, dtype=float)
    network = Network(mean, 2 * std + 0.1, _initial_weights())
    if prior is None:
        # The ranking does not depend on the prior. It is evaluated on held-out positives.
        network = minimise_risk(network, positives[::2], aggregate, prior=0.5)
        histograms = network.histogram(positives[1::2]), aggregate(network.histogram)
        initial_prior = best_bin_prior(*(hist["bins"] for hist in histograms))
        # The minimum of many noisy ratios is biased low, so re-estimate at the decision threshold.
        network = minimise_risk(network, positives, aggregate, initial_prior)
        histograms = network.histogram(positives), aggregate(network.histogram)
        prior = best_bin_prior(
            *(hist["bins"].reshape(2, -1).sum(axis=1) for hist in histograms)
        )
        # Overestimating the prior causes false positives, so subtract one standard error.
        prior = max(prior - (prior * (1 - prior) / len(positives)) ** 0.5, 0.01)
    return minimise_risk(network, positives, aggregate, prior), prior


def minimise_risk(
    start: Network, positives: np.ndarray, aggregate: CorpusAggregator, prior: float
) -> Network:
    """Minimise the non-negative PU risk by gradient descent, with one corpus pass per step."""
    network = replace(
        start, weights={name: value.copy() for name, value in start.weights.items()}
    )
    optimiser = Adam(network.weights)
    weight_decay = _WEIGHT_DECAY + 1 / len(positives)
    for step in range(_STEPS):
        grads = risk_gradients(network, positives, aggregate, prior)
        for name in ("hidden", "output"):
            grads[name] += weight_decay * network.weights[name]
        optimiser.step(grads, _LEARNING_RATE * (1 - step / _STEPS))
    return network


def risk_gradients(
    network: Network, positives: np.ndarray, aggregate: CorpusAggregator, prior: float
) -> Weights:
    """Return the gradient of the PU risk for each weight.

    If the estimated risk on negatives is below zero, the step only increases that estimate.
    """
    unlabelled = aggregate(partial(network.loss, label=0))
    pos_weight = prior / len(positives)
    loss_as_neg, loss_as_pos = (network.loss(positives, label) for label in (0, 1))
    neg_risk = {
        name: unlabelled[name] / unlabelled["rows"] - pos_weight * loss_as_neg[name]
        for name in loss_as_neg
    }
    if neg_risk["loss"] < 0:
        return {name: -neg_risk[name] for name in network.weights}
    return {
        name: neg_risk[name] + pos_weight * loss_as_pos[name]
        for name in network.weights
    }


def best_bin_prior(positive_bins: np.ndarray, unlabelled_bins: np.ndarray) -> float:
    """Estimate the fraction of positives in unlabelled text from two score histograms.

    Above a score that only positives reach, the fraction of unlabelled documents is the prior times
    the fraction of trusted ones. The threshold is chosen to minimise the upper bound on that ratio.
    """
    positive_tail, unlabelled_tail = (
        bins[::-1].cumsum() / bins.sum() for bins in (positive_bins, unlabelled_bins)
    )
    error_margin = positive_bins.sum() ** -0.5 + unlabelled_bins.sum() ** -0.5
    best_bin = np.argmin(
        (unlabelled_tail + error_margin) / np.maximum(positive_tail, 1e-12)
    )
    return float(
        np.clip(unlabelled_tail[best_bin] / positive_tail[best_bin], 0.01, 0.99)
    )


def _initial_weights() -> Weights:
    rng = np.random.default_rng(0)
    return {
        "hidden": rng.normal(0, 0.1, (SIGNAL_COUNT, _HIDDEN_UNITS)),
        "hidden_bias": np.zeros(_HIDDEN_UNITS),
        "output": rng.normal(0, 0.1, _HIDDEN_UNITS),
        "output_bias": np.full(1, 2.0),
    }


def _sample_signals(rows: DataFrame, limit: int) -> np.ndarray:
    """Sample the signals of at most ``limit`` rows by hash, independently of partitioning."""
    sample_key = F.pmod(F.xxhash64("doc_id", "signals"), F.lit(2**52)) / 2**52
    sample_df = (
        rows.where(sample_key * rows.count() < limit).orderBy(sample_key).limit(limit)
    )
    return _to_signal_matrix(sample_df.toArrow()["signals"].combine_chunks())


def _find_rare_ngrams(docs: DataFrame) -> np.ndarray:
    """Count hashed byte n-grams across all texts and return a mask of the rarest."""
    schema = OutputSchema("spelling INT, uses BIGINT")

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(NGRAM_BUCKETS, np.int64)
        for block in iter_blocks(batches):
            # Separators as wide as an n-gram make counts independent of which texts are adjacent.
            for hashes in hash_byte_ngrams(
                b"    ".join([b"", *block["text"].to_pylist(), b""])
            ):
                counts += np.bincount(hashes, minlength=NGRAM_BUCKETS)
        counts[np.concatenate([*hash_byte_ngrams(b"    ")])] = 0
        yield schema.batch(np.flatnonzero(counts), counts[counts > 0])

    counts_df = (
        prepare_task_input(docs)
        .select("text")
        .mapInArrow(count_partition, schema.spark)
    )
    buckets, counts = counts_df.groupBy("spelling").sum("uses").toArrow().columns
    return mark_rare_ngrams(
        np.bincount(buckets, counts, NGRAM_BUCKETS), _RARE_NGRAM_FRACTION
    )


def _extract_signals(
    docs: DataFrame, rare_ngram_mask: np.ndarray, keep: Sequence[str]
) -> DataFrame:
    """Return each row's passthrough columns as the ``kept`` struct, and its ``signals``."""
    input_df = prepare_task_input(docs, keep, OutputSchema(_SCORES_SCHEMA).spark.names)
    schema = OutputSchema("signals ARRAY<FLOAT>").after_kept(input_df)

    def extract_partition(batches: Batches) -> Batches:
        for block in iter_blocks(batches):
            signals = compute_signals(
                block["text"].to_pylist(), rare_ngram_mask
            ).astype(np.float32)
            offsets = SIGNAL_COUNT * np.arange(len(block) + 1)
            yield schema.batch(block["kept"], to_list_array(signals.ravel(), offsets))

    return input_df.mapInArrow(extract_partition, schema.spark)


def _score_documents(signals_df: DataFrame, network: Network) -> DataFrame:
    schema = OutputSchema(_SCORES_SCHEMA).after_kept(signals_df)

    def score_partition(batches: Batches) -> Batches:
        for batch in batches:
            scores = network.probability(_to_signal_matrix(batch["signals"]))
            yield schema.batch(batch["kept"], scores, scores >= 0.5)

    return signals_df.mapInArrow(score_partition, schema.spark).select(
        "kept.*", "score", "accepted"
    )


def _build_corpus_aggregator(signals_df: DataFrame) -> CorpusAggregator:
    """Build an aggregator over pickled signal matrices, so training steps skip row decoding."""
    schema = OutputSchema("packed BINARY")

    def serialize_batches(batches: Batches) -> Batches:
        for batch in batches:
            yield schema.batch([pickle.dumps(_to_signal_matrix(batch["signals"]))])

    n_tasks = min(signals_df.count() // _TASK_ROWS + 1, _MOST_TASKS)
    matrices_df = materialize(
        signals_df.select("signals").mapInArrow(serialize_batches, schema.spark)
    )

    def merge_sums(left: Sums, right: Sums) -> Sums:
        return {name: left.get(name, 0) + right.get(name, 0) for name in left | right}

    def aggregate(map_fn: Callable[[np.ndarray], Sums]) -> Sums:
        def sum_partition(batches: Batches) -> Batches:
            signals = (
                pickle.loads(blob.as_py())
                for batch in batches
                for blob in batch["packed"]
            )
            yield schema.batch(
                [pickle.dumps(reduce(merge_sums, map(map_fn, signals), {}))]
            )

        partials = (
            matrices_df.coalesce(n_tasks)
            .mapInArrow(sum_partition, schema.spark)
            .collect()
        )
        return reduce(merge_sums, (pickle.loads(row.packed) for row in partials))

    return aggregate


def _to_signal_matrix(signals: pa.ListArray) -> np.ndarray:
    return signals.flatten().to_numpy().reshape(-1, SIGNAL_COUNT)
