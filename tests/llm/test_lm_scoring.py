import math
from collections import Counter

import numpy as np
import pytest

from dialtally.llm import gru, queries
from dialtally.llm.lm_scoring import Settings, fit_language_model
from tests.llm.samples import make_df, make_edge_case_rows, sorted_tuples

END = 3


@pytest.fixture
def network():
    network = gru.Gru(np.arange(9, 0, -1) ** 2, END, hidden=4, classes=3)
    rng = np.random.default_rng(1)
    network.weights = {
        name: rng.normal(size=initial.shape)
        for name, initial in network.weights.items()
    }
    return network


def test_backpropagation_matches_finite_differences(network):
    inputs = np.array([[0, END], [5, 8], [END, 1], [2, END]])
    targets = np.array([[5, 8], [END, 1], [2, END], [7, -1]])
    state = np.full((2, 4), 0.3)
    _, gradients, _ = network.backpropagate(inputs, targets, state)
    for name, weights in network.weights.items():
        for index in np.ndindex(weights.shape):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                weights[index] += step
                losses.append(network.backpropagate(inputs, targets, state)[0])
            assert gradients[name][index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_next_symbol_probabilities_sum_to_one(network):
    documents = np.array([[1, 7, symbol, END] for symbol in range(9)])
    scores = network.log_likelihoods(documents.ravel(), np.full(9, 4)).reshape(9, 4)
    assert np.exp(scores[:, 2]).sum() == pytest.approx(1)


def test_hidden_state_persists_across_windows_and_resets_between_documents(
    network, monkeypatch
):
    rng = np.random.default_rng(0)
    documents = [
        np.append(rng.integers(4, 9, size), END) for size in (40, 0, 7, 25, 3, 7)
    ]
    individual = [
        network.log_likelihoods(symbols, np.array([len(symbols)]))
        for symbols in documents
    ]
    monkeypatch.setattr(gru, "_SCORED_TOKENS", 8)
    batched = network.log_likelihoods(
        np.concatenate(documents), np.array([*map(len, documents)])
    )
    assert batched == pytest.approx(np.concatenate(individual))


def test_scores_match_sequential_reference_gru(network):
    symbols = [*np.random.default_rng(2).integers(4, 9, 30), 0, 1, END]
    weights = network.weights
    classes = [range(0, 2), range(2, 4), range(4, 9)]

    def log_softmax(layer, state):
        logits = layer @ np.append(state, 1)
        return logits - np.log(np.exp(logits).sum())

    expected, state = [], np.zeros(4)
    for previous, symbol in zip([END, *symbols], symbols, strict=False):
        embedded = weights["embedding"][:, previous]
        recurrent = state @ weights["recurrent"]
        update, reset = 1 / (1 + np.exp(-embedded[:2] - recurrent[:2]))
        state = update * state + (1 - update) * np.tanh(
            embedded[2] + reset * recurrent[2]
        )
        [(class_id, members)] = [
            (i, ids) for i, ids in enumerate(classes) if symbol in ids
        ]
        in_class_log_prob = log_softmax(weights["symbol"][members], state)[
            members.index(symbol)
        ]
        expected.append(
            log_softmax(weights["class"], state)[class_id] + in_class_log_prob
        )
    scores = network.log_likelihoods(np.array(symbols), np.array([len(symbols)]))
    assert scores == pytest.approx(expected, abs=1e-5)


def test_scores_are_independent_of_partitioning(spark, sample_rows):
    def compute_scores(partitions):
        docs_df = make_df(spark, sample_rows, partitions=partitions)
        model = fit_language_model(docs_df, Settings(shard_tokens=10_000))
        return dict(model.score(docs_df).select("doc_id", "score").collect())

    assert compute_scores(1) == pytest.approx(compute_scores(8), rel=1e-6)


def test_long_frequent_word_is_included_in_lexicon(spark):
    rows = [(i, f"{'x' * 65} {'x' * 64}y{'x' * i}") for i in range(30)]
    model = fit_language_model(make_df(spark, rows), Settings(broadcast_words=5))
    assert model.lexicon.value.counts.tolist() == [30]
    assert model.distinct_tokens == 32


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.mark.parametrize(
    "training", [slice(0), slice(None, None, 2)], ids=["nothing", "half"]
)
def test_counts_are_exact_for_words_outside_broadcast_lexicon(
    spark, sample_rows, training
):
    rows = make_edge_case_rows() + sample_rows[:40]
    counts = Counter(token for _, text in rows[training] for token in tokens(text))
    total = counts.total() + len(counts) + 1
    model = fit_language_model(
        make_df(spark, rows[training]), Settings(broadcast_words=50)
    )
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))

    expected = []
    for doc_id, text in rows:
        frequencies = [counts[token] for token in tokens(text)]
        base_score = sum(math.log10((count + 1) / total) for count in frequencies)
        expected.append(
            (
                doc_id,
                len(frequencies),
                len(frequencies) - frequencies.count(0),
                base_score,
            )
        )
    scored_df = model.score(make_df(spark, rows)).select(
        "doc_id", "n_tokens", "n_known", "base_score", "score"
    )
    for (*fields, base_score, score), expected_row in zip(
        sorted_tuples(scored_df), sorted_tuples(expected), strict=True
    ):
        assert (*fields, pytest.approx(base_score)) == expected_row
        assert -math.inf < score < 0
    assert model.score(make_df(spark, [])).collect() == []


def test_word_order_is_learned(spark):
    cycle = "one two three four five six "
    model = fit_language_model(make_df(spark, [(i, cycle * 30) for i in range(200)]))
    eval_rows = [(0, cycle * 5), (1, " ".join(reversed(cycle.split() * 5)))]
    forward, backward = sorted(model.score(make_df(spark, eval_rows)).collect())
    assert forward.base_score == pytest.approx(backward.base_score)
    assert forward.score > forward.base_score / 2 > backward.base_score > backward.score


def test_model_beats_unigram_baseline_on_held_out_text(spark, data_dir):
    scored_df = queries.language_model_scores(spark, str(data_dir / "sf0.01")).where(
        "held_out"
    )
    [gain] = scored_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()
    assert gain > 0.1
