import random
import re

import numpy as np
import pytest

from dialtally.llm import quality, queries
from dialtally.llm.quality import Network, best_bin_prior, fit_quality, risk_gradients
from dialtally.llm.quality_signals import NGRAM_BUCKETS, compute_signals
from tests.llm.samples import make_df, junk, make_edge_case_rows, prose, sorted_tuples

GOOD, BAD = range(700), range(700, 1000)
ROWS = [(i, (prose if i in GOOD else junk)(i, 40 + i % 200)) for i in (*GOOD, *BAD)]


@pytest.fixture(scope="module")
def fitted(spark):
    trusted = [(doc_id,) for doc_id in (*GOOD[::2], 0, None, -5)]
    return fit_quality(
        make_df(spark, ROWS), make_df(spark, trusted, ["doc_id"]), trusted_rows=400
    )


@pytest.fixture(scope="module")
def model(fitted):
    return fitted.model


@pytest.fixture
def network():
    shapes = {"hidden": (2, 3), "hidden_bias": 3, "output": 3, "output_bias": 1}
    rng = np.random.default_rng(0)
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    return Network(np.zeros(2), np.ones(2), weights)


def test_estimates_class_prior_without_negative_labels(model):
    assert model.prior == pytest.approx(0.7, abs=0.05)


def test_classifies_unlabelled_documents(spark, fitted):
    scored_rows = fitted.scored.collect()
    assert np.mean([row.accepted == (row.doc_id in GOOD) for row in scored_rows]) > 0.99
    assert sorted_tuples(fitted.model.score(make_df(spark, ROWS))) == sorted_tuples(
        scored_rows
    )


def test_distributed_training_matches_local_training(spark):
    model, _ = fit_quality(make_df(spark, ROWS), make_df(spark, ROWS[:300]), prior=0.7)
    signals = compute_signals(
        [text.encode() for _, text in ROWS], model.unfamiliar
    ).astype(np.float32)
    network, _ = quality.train(
        signals[:300], lambda summarise: summarise(signals), prior=0.7
    )
    expected = pytest.approx(network.probability(signals), abs=1e-3)
    assert model.network.probability(signals) == expected


def test_risk_is_computed_over_all_documents(spark, monkeypatch):
    def fake_train(positives, corpus, prior):
        assert 20 < len(positives) <= 50
        assert corpus(lambda signals: {"rows": len(signals)}) == {"rows": len(ROWS)}
        raise InterruptedError

    monkeypatch.setattr(quality, "train", fake_train)
    monkeypatch.setattr(quality, "_TASK_ROWS", 100)
    with pytest.raises(InterruptedError):
        fit_quality(
            make_df(spark, ROWS, partitions=8), make_df(spark, ROWS), trusted_rows=50
        )


def test_trains_on_edge_case_rows(spark):
    docs_df = make_df(spark, make_edge_case_rows())
    scores = [row.score for row in fit_quality(docs_df, docs_df).scored.collect()]
    assert len(scores) == len(make_edge_case_rows())
    assert all(0.5 <= score <= 1 for score in scores)


def test_rejects_gibberish_formatted_like_good_text(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    rng = random.Random(0)
    docs_df = queries.read_table(spark, folder, "documents")
    model, scored_df = fit_quality(
        docs_df, queries.trusted_documents(spark, folder), keep=["text"]
    )

    def garble_word(match):
        # Replace the word with random consonants, preserving only its length.
        return "".join(rng.choices("bcdfghjklmnpqrstvwxz", k=len(match[0])))

    accepted = scored_df.where("accepted").collect()
    garbled = [
        (row.doc_id, re.sub(r"\b[a-z]+\b", garble_word, row.text)) for row in accepted
    ]
    assert model.score(make_df(spark, garbled)).where("accepted").count() < 0.05 * len(
        accepted
    )


def test_edge_case_scores_depend_only_on_text(spark, model):
    scored_rows = model.score(
        make_df(spark, make_edge_case_rows()), keep=["text", "score"]
    ).collect()
    assert len(scored_rows) == len(make_edge_case_rows())
    assert all(0 <= row.score <= 1 for row in scored_rows)
    text_score_pairs = {(row.text or "", row.score) for row in scored_rows}
    assert len(text_score_pairs) == len(dict(text_score_pairs))


@pytest.mark.parametrize(
    "rows", [[], make_edge_case_rows()], ids=["no rows", "odd rows"]
)
def test_accepts_all_documents_when_trusted_set_is_empty(spark, rows):
    docs_df = make_df(spark, rows)
    scored_df = fit_quality(docs_df, make_df(spark, [], ["doc_id"])).scored
    assert [row[1:] for row in scored_df.collect()] == [(0.5, True)] * len(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_predicts_held_out_labels(spark, data_dir, scale):
    folder = str(data_dir / scale)
    held_out_df = queries.quality_scores(spark, folder).where("held_out")
    labelled_df = held_out_df.join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    by_label = labelled_df.selectExpr(
        "quality", "int(predicted = quality) AS right"
    ).groupBy("quality")
    assert [recall > 0.95 for _, recall in by_label.avg("right").collect()] == [
        True,
        True,
    ]


@pytest.mark.parametrize(("prior", "negative"), [(0.01, False), (0.9, True)])
def test_non_negative_risk_gradients_match_finite_differences(network, prior, negative):
    positives = np.array([[0.1, 0], [0, -0.2]])
    unlabelled = np.array([[2, 1], [-3, 1], [0.5, 2]])

    def compute_loss():
        positive_probs = network.probability(positives)
        unlabelled_probs = network.probability(unlabelled)
        negative_class_risk = (
            prior * np.log(1 - positive_probs).mean()
            - np.log(1 - unlabelled_probs).mean()
        )
        assert (negative_class_risk < 0) == negative
        return (
            -negative_class_risk
            if negative
            else negative_class_risk - prior * np.log(positive_probs).mean()
        )

    gradients = risk_gradients(
        network, positives, lambda summarise: summarise(unlabelled), prior
    )
    for name, weights in network.weights.items():
        for index in np.ndindex(weights.shape):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                weights[index] += step
                losses.append(compute_loss())
            assert gradients[name][index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


def test_best_bin_threshold_excludes_all_negatives():
    assert best_bin_prior(
        np.array([0, 500, 500]), np.array([400, 300, 300])
    ) == pytest.approx(0.6)


def test_signals_cover_end_of_long_text_and_are_independent_of_batch():
    text = prose(1, 30_000).encode()
    unfamiliar = np.arange(NGRAM_BUCKETS) % 2 == 0
    [individual] = compute_signals([text], unfamiliar)
    _, batched, extended = compute_signals([b"a a", text, text + b" $$$"], unfamiliar)
    assert individual.tolist() == batched.tolist() != extended.tolist()
