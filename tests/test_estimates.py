"""Validate approximate queries against exact results and models against held-out data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from dialtally import Vocabulary
from dialtally.models import forecast, propensity, segments
from dialtally.operators.ledger import build_daily_ledger, parse_sms_charges
from dialtally.operators.sessions import parse_measured_calls
from dialtally.queries import insights
from dialtally.queries.sql import SqlQueryCatalog
from tests.rows import answered, call, make_df, sms_bill, sorted_tuples
from tests.twins import run_sql

MAY = date(2024, 5, 1)


def run_reference_query(folder, name):
    return run_sql(folder, SqlQueryCatalog().statement(name)).to_pandas()


def result(spark, query, folder):
    return query(spark, str(folder)).toArrow().to_pandas()


def connect_scores(spark, records):
    calls = parse_measured_calls(make_df(spark, "call_sessions", records), Vocabulary())
    return sorted_tuples(
        propensity.connect_scores(calls, Vocabulary(), MAY), "probability"
    )


def area_under_curve(labels, scores):
    positive_ranks = scores.rank()[labels == 1]
    n_pos = labels.sum()
    return (
        (positive_ranks.sum() - n_pos * (n_pos + 1) / 2) / n_pos / (len(labels) - n_pos)
    )


@pytest.fixture(scope="module")
def folder(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture(scope="module")
def calls(folder):
    return run_reference_query(folder, "clean_calls")


@pytest.fixture(scope="module", params=["ordinary", "awkward"])
def any_folder(request, folder, awkward_dir):
    return folder if request.param == "ordinary" else awkward_dir


def test_quantile_rank_error_is_within_one_percent(spark, any_folder):
    connected = run_reference_query(any_folder, "clean_calls").query("connected == 1")
    durations_by_group = dict(
        list(connected.groupby(["tenant", "use_case"]).duration_sec)
    )
    estimates = result(spark, insights.approx_duration_quantiles, any_folder)
    assert len(estimates) == len(durations_by_group)
    for row in estimates.itertuples():
        durations = durations_by_group[row.tenant, row.use_case].to_numpy()
        assert row.calls == len(durations)
        for quantile, value in (
            (0.5, row.p50_sec),
            (0.9, row.p90_sec),
            (0.99, row.p99_sec),
        ):
            assert value in durations
            assert (durations < value).mean() <= quantile + 0.01
            assert (durations <= value).mean() >= quantile - 0.01


def test_reach_distinct_counts_are_within_five_percent(spark, any_folder):
    calls = run_reference_query(any_folder, "clean_calls")
    expected = {}
    for period in run_reference_query(any_folder, "report_periods").itertuples():
        period_calls = calls[
            calls.call_date.between(period.period_start, period.period_end)
        ]
        for region, rows in period_calls.groupby("region"):
            executions = rows[rows.execution_id.fillna("") != ""].groupby(
                ["tenant", "execution_id"]
            )
            campaigns = rows.groupby(["tenant", "campaign"])
            distinct_counts = (
                rows.tenant.nunique(),
                executions.ngroups,
                campaigns.ngroups,
            )
            expected[period.period_name, region] = (
                len(rows),
                pytest.approx(distinct_counts, rel=0.05),
            )
    reach = sorted_tuples(insights.approx_period_reach(spark, str(any_folder)))
    assert {row[:2]: (row[2], row[3:]) for row in reach} == expected


def test_heavy_hitters_include_frequent_and_exclude_rare_campaigns(spark, any_folder):
    exact_counts = (
        run_reference_query(any_folder, "flat_calls")
        .groupby(["tenant", "campaign"])
        .size()
    )
    heavy_hitters = result(spark, insights.approx_heavy_campaigns, any_folder)
    heavy_hitters = heavy_hitters.set_index(["tenant", "campaign"]).sessions
    shares = exact_counts / exact_counts.sum()
    assert set(heavy_hitters.index) >= set(exact_counts[shares >= 0.002].index)
    assert set(heavy_hitters.index) <= set(exact_counts[shares >= 0.001].index)
    assert (exact_counts[heavy_hitters.index] == heavy_hitters).all()


def test_connect_scores_outperform_hour_only_baseline(spark, folder, calls):
    local_time_calls = calls.query("time_source == 'start_time'")
    train = local_time_calls[local_time_calls.call_date < MAY]
    holdout = local_time_calls[local_time_calls.call_date >= MAY]
    scored = result(spark, insights.connect_propensity_model, folder).merge(
        holdout, how="outer"
    )
    baseline_scores = scored.call_hour.map(
        train.groupby("call_hour").connected.mean()
    ).fillna(0.5)
    assert len(scored) == len(holdout)
    assert scored.probability.between(0, 1).all()
    baseline_auc = area_under_curve(scored.connected, baseline_scores)
    assert area_under_curve(scored.connected, scored.probability) > baseline_auc + 0.03
    assert scored.probability.mean() == pytest.approx(scored.connected.mean(), abs=0.05)


def test_outcome_scores_outperform_duration_only_baseline(spark, folder, calls):
    holdout = calls[(calls.connected == 1) & (calls.call_date >= MAY)]
    scored = result(spark, insights.positive_outcome_model, folder)
    scored = scored.merge(
        holdout[["session_id", "duration_sec", "disposed"]], how="outer"
    )
    assert len(scored) == len(holdout)
    assert scored.probability.between(0, 1).all()
    assert (scored.positive.isna() == (scored.disposed == 0)).all()
    labeled = scored.dropna()
    baseline_auc = area_under_curve(labeled.positive, labeled.duration_sec)
    assert area_under_curve(labeled.positive, labeled.probability) > baseline_auc
    assert labeled.probability.mean() == pytest.approx(
        labeled.positive.mean(), abs=0.05
    )


def test_connect_scores_ignore_post_call_features(spark):
    def make_call_pair(start):
        post_call_fields = {"language": "tamil", "duration": "60", "code": "PTP"}
        return [answered(start=start, **post_call_fields), call(start=start)]

    records = make_call_pair("2024-04-01 10:00:00") * 50 + make_call_pair(
        "2024-05-06 10:00:00"
    )
    assert connect_scores(spark, records) == [(pytest.approx(0.5),)] * 2


def test_connect_scores_are_robust_to_duplicate_calls(spark):
    def make_hourly_pairs(day):
        starts = [f"2024-{day} {hour:02}:00:00" for hour in range(8, 20)]
        return [build(start=start) for start in starts for build in (call, answered)]

    history = [
        record for day in range(1, 8) for record in make_hourly_pairs(f"04-{day:02}")
    ] * 60
    duplicates = [answered(start="2024-04-01 10:00:00")] * (len(history) // 2)
    scores = connect_scores(spark, [*history, *duplicates, *make_hourly_pairs("05-06")])
    assert np.mean(scores) == pytest.approx(0.5, abs=0.1)


@pytest.mark.parametrize(
    ("history", "scores"), [([], []), ([call], [(0,)]), ([answered], [(1,)])]
)
def test_connect_scores_with_little_or_no_training_data(spark, history, scores):
    records = [build(start="2024-04-01 10:00:00") for build in history]
    assert (
        connect_scores(spark, [*records, call(start="2024-05-06 10:00:00")]) == scores
    )


def test_forecast_outperforms_trailing_mean_baseline(spark, folder):
    sms_ledger = run_reference_query(folder, "billing_daily_ledger").query(
        "channel == 'sms'"
    )
    history = sms_ledger[
        sms_ledger.bill_date.between(date(2024, 4, 11), date(2024, 5, 8))
    ]
    mean_cost = history.groupby("tenant").cost.sum() / 28
    forecasts = result(spark, insights.sms_cost_forecast, folder).merge(
        sms_ledger, how="left"
    )
    assert forecasts.groupby("tenant").bill_date.nunique().to_dict() == dict.fromkeys(
        mean_cost.index, 14
    )
    assert (forecasts.bill_date.min(), forecasts.bill_date.max()) == (
        date(2024, 5, 9),
        date(2024, 5, 22),
    )
    assert (forecasts.actual_cost == forecasts.cost.fillna(0)).all()
    assert (forecasts.forecast_cost >= 0).all()
    baseline_error = (
        (forecasts.actual_cost - forecasts.tenant.map(mean_cost)).abs().sum()
    )
    assert (
        forecasts.actual_cost - forecasts.forecast_cost
    ).abs().sum() < 0.95 * baseline_error


def test_forecast_ignores_data_after_cutoff_and_handles_edge_case_histories(spark):
    bills = [
        sms_bill("once", "2024-05-02", cost="28"),
        sms_bill("once", "2024-05-09", cost="1000"),
        sms_bill("refunded", "2024-05-01", cost="-5"),
        sms_bill("idle", "2024-04-11"),
        sms_bill("gone", "2024-04-10", cost="5"),
    ]
    ledger = build_daily_ledger(parse_sms_charges(make_df(spark, "sms_billing", bills)))
    cutoff_date = date(2024, 5, 8)
    with_future, without_future = (
        sorted_tuples(
            forecast.forecast_costs(df, cutoff_date),
            "tenant",
            "bill_date",
            "forecast_cost",
        )
        for df in (ledger, ledger.where(F.col("bill_date") <= cutoff_date))
    )
    assert with_future == without_future
    assert {row[0] for row in without_future} == {"once", "refunded", "idle"}
    assert all(0 <= cost <= 28 for *_, cost in without_future)


def test_segment_inertia_does_not_exceed_day_part_baseline(spark, any_folder):
    local_time_calls = run_reference_query(any_folder, "strict_calls").query(
        "time_source == 'start_time'"
    )
    counts = pd.crosstab(local_time_calls.tenant, local_time_calls.call_hour)
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    def compute_centroid_distances(labels):
        return np.linalg.norm(
            profiles - profiles.groupby(labels).transform("mean"), axis=1
        )

    assignments = result(spark, insights.tenant_calling_segments, any_folder)
    assignments = assignments.set_index("tenant").sort_index()
    assert assignments.sessions.to_dict() == counts.sum(axis=1).to_dict()
    assert assignments.busiest_hour.to_dict() == counts.idxmax(axis=1).to_dict()
    assert assignments.segment.between(0, 3).all()
    assert assignments.distance.to_numpy() == pytest.approx(
        compute_centroid_distances(assignments.segment)
    )
    baseline_distances = compute_centroid_distances(
        np.digitize(assignments.busiest_hour, segments.DAY_PARTS)
    )
    assert (assignments.distance**2).sum() <= (baseline_distances**2).sum() + 1e-12
