"""Propensity models for a call connecting and for a connected call having a positive outcome.

Both are logistic regressions with feature hashing, which avoids collecting an index of tenants or
campaigns. They train on weighted aggregates of identical calls rather than on individual calls.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtally.operators.scaling import filter_without_pushdown
from dialtally.operators.sessions import with_dimensions
from dialtally.session import materialize
from dialtally.vocabulary import Vocabulary

# Precision of the Gaussian prior on each coefficient (L2 regularization). A category with about
# 40 calls is shrunk to half of its observed effect.
PRIOR_PRECISION = 10.0
# Calls with identical features are not independent, especially duplicates. This correlation keeps
# the effective sample size of any such group below 100.
CORRELATION = 0.01
MAX_PASSES = 15


@dataclass(frozen=True)
class PropensitySpec:
    """A model's binary ``label`` and ``features``, defined in SQL over cleaned calls."""

    label: str
    features: Mapping[str, str]
    # Number of hash buckets shared by all categories. Should be well above the number of tenants.
    hash_width: int = 2**16

    def fit(self, calls: DataFrame) -> PipelineModel | None:
        """Fit a model that can be saved and loaded, or return None if ``calls`` is empty."""
        train_df = materialize(self._weighted_cells(calls))
        total_weight = train_df.selectExpr("sum(weight)").first()[0]
        if not total_weight:
            return None
        hasher = FeatureHasher(
            numFeatures=self.hash_width,
            inputCols=list(self.features),
            outputCol="features",
        )
        estimator = LogisticRegression(
            labelCol=self.label,
            weightCol="weight",
            probabilityCol="chances",
            family="binomial",
            regParam=PRIOR_PRECISION / total_weight,
            standardization=False,
            maxIter=MAX_PASSES,
            tol=1e-4,
        )
        return PipelineModel([hasher, estimator.fit(hasher.transform(train_df))])

    def score(self, model: PipelineModel | None, calls: DataFrame) -> DataFrame:
        """Add the predicted ``probability`` to each call. Return no rows if ``model`` is None."""
        if model is None:
            return calls.limit(0).withColumn("probability", F.lit(0.0))
        scored = model.transform(self._described(calls))
        return scored.withColumn("probability", vector_to_array(F.col("chances"))[1])

    def _weighted_cells(self, calls: DataFrame) -> DataFrame:
        """Return one row per feature and label combination, weighted by effective sample size."""
        label_weights_sql = f"stack(2, 1, worth * rate, 0, worth * (1 - rate)) AS ({self.label}, weight)"
        return (
            self._described(calls)
            .groupBy(*self.features)
            .agg(
                F.expr(f"avg({self.label}) AS rate"),
                F.expr(f"count(*) / (1 + {CORRELATION}D * (count(*) - 1)) AS worth"),
            )
            .selectExpr(*self.features, label_weights_sql)
            .where("weight > 0")
        )

    def _described(self, calls: DataFrame) -> DataFrame:
        return calls.selectExpr(
            "*", *[f"{sql} AS {name}" for name, sql in self.features.items()]
        )


# Use only features known before dialling. Language is detected during the call, so geography
# inferred from it would cause target leakage.
CONNECT_PROPENSITY = PropensitySpec(
    "connected",
    {
        "of_tenant": "tenant",
        "at_hour": "string(call_hour)",
        "on_weekday": "string(weekday(call_date))",
        "for_use_case": "use_case",
        "to_state": "given_state",
        "to_region": "given_region",
    },
)

# Duration is both a continuous and a bucketed feature, so the model can fit non-linear effects.
POSITIVE_OUTCOME_PROPENSITY = PropensitySpec(
    "positive",
    {
        "of_tenant": "tenant",
        "for_use_case": "use_case",
        "log_length": "log2(1 + least(greatest(duration_sec, 0), 3600))",
        "length_band": "string(floor(log2(1 + least(greatest(duration_sec, 0), 3600))))",
    },
)


def connect_scores(
    calls: DataFrame, vocabulary: Vocabulary, score_from: date
) -> DataFrame:
    """Train on measured calls started before ``score_from`` and score those from that date on."""
    train_df, scoring_df = _split(
        calls, F.expr("date(started_at)") < score_from, vocabulary
    )
    scored = CONNECT_PROPENSITY.score(CONNECT_PROPENSITY.fit(train_df), scoring_df)
    return scored.select("session_id", "tenant", "connected", "probability")


def outcome_scores(
    calls: DataFrame, vocabulary: Vocabulary, score_from: date
) -> DataFrame:
    """Score connected calls from ``score_from`` on, training on earlier ones with an outcome."""
    connected = calls.where("connected = 1")
    train_df, scoring_df = _split(
        connected, F.col("call_date") < score_from, vocabulary
    )
    return POSITIVE_OUTCOME_PROPENSITY.score(
        POSITIVE_OUTCOME_PROPENSITY.fit(train_df.where("disposed = 1")), scoring_df
    ).selectExpr(
        "session_id",
        "tenant",
        "if(disposed = 1, positive, NULL) AS positive",
        "probability",
    )


def _split(
    calls: DataFrame, is_train: Column, vocabulary: Vocabulary
) -> list[DataFrame]:
    """Split calls into training and scoring sets, cleaning each only after filtering."""
    splits = (
        filter_without_pushdown(calls, condition) for condition in (is_train, ~is_train)
    )
    return [with_dimensions(df, vocabulary) for df in splits]
