"""Test planning reports against brute-force results and at boundary conditions."""

from datetime import datetime, timedelta
from random import Random

from dialtally import Vocabulary
from dialtally.operators import call_audits, insights
from dialtally.operators.sessions import clean_calls
from dialtally.operators.spellings import cluster_state_spellings
from tests.rows import answered, call, make_df, sorted_tuples


def make_clean_calls(spark, records):
    return clean_calls(make_df(spark, "call_sessions", records), Vocabulary())


def test_peak_concurrency_matches_brute_force(spark):
    rng, midnight = Random(5), datetime(2024, 5, 2)
    intervals = [
        (
            midnight
            + timedelta(days=rng.choice([0, 1, 4]), seconds=rng.randint(-20, 20)),
            timedelta(seconds=rng.choice([1, 2, 5, 10, 86_400, 200_000])),
        )
        for _ in range(200)
    ]
    expected = {}
    for timestamp, _ in sorted(intervals):
        concurrency = sum(
            start <= timestamp < start + duration for start, duration in intervals
        )
        if concurrency > expected.get(timestamp.date(), (0,))[0]:
            expected[timestamp.date()] = (concurrency, str(timestamp.time()))
    records = [
        answered(start=str(start), duration=f"{duration.total_seconds():.0f}")
        for start, duration in intervals
    ]
    peaks_df = insights.compute_peak_concurrency(make_clean_calls(spark, records))
    rows = sorted_tuples(peaks_df, "call_date", "peak_calls", "peak_time")
    assert {row[0]: row[1:] for row in rows} == expected


def test_connect_rate_alerts_only_strictly_below_half_of_28_day_baseline(spark):
    def make_daily_calls(tenant, date, connected):
        builders = [answered] * connected + [call] * (20 - connected)
        return [build(tenant, start=f"{date} 10:00:00") for build in builders]

    cases = {
        "half": ("2024-04-29", 5),
        "below": ("2024-04-29", 4),
        "stale": ("2024-04-30", 0),
    }
    records = [
        r
        for name in cases
        for r in make_daily_calls(name, "2024-04-01", 10)
        + make_daily_calls(name, *cases[name])
    ]
    drops_df = insights.detect_connect_rate_drops(make_clean_calls(spark, records))
    assert sorted_tuples(drops_df.where("alert"), "tenant") == [("below",)]


def test_hour_ranking_breaks_connect_rate_ties_by_call_volume(spark):
    counts_by_hour = {9: (7, 14), 10: (14, 28), 11: (7, 14), 12: (19, 0), 13: (8, 12)}
    records = [
        build(start=f"2024-05-02 {hour:02}:00:00")
        for hour, (connected, missed) in counts_by_hour.items()
        for build in [answered] * connected + [call] * missed
    ]
    ranking_df = insights.rank_calling_hours(make_clean_calls(spark, records))
    assert sorted_tuples(ranking_df, "position", "call_hour") == [
        (1, 13),
        (2, 10),
        (3, 9),
        (4, 11),
    ]


def test_arrival_lag_is_floored_and_measured_from_ist_start_time(spark):
    arrival_times = ["04:29:59.9", "04:30:00", "05:29:59.9", "05:30:00"]
    records = [
        call(stored=f"2024-05-02 {time}", start="2024-05-02 10:00:00")
        for time in arrival_times
    ]
    profile_df = call_audits.profile_arrival_lateness(make_clean_calls(spark, records))
    assert sorted_tuples(profile_df, "bucket", "max_lag_sec", "share") == [
        ("negative", -1, 0.25),
        ("within_1h", 3599, 0.5),
        ("within_24h", 3600, 0.25),
    ]


def test_clusters_long_spellings_with_single_edit_at_any_position(spark):
    rng, expected = Random(9), {}
    edits = [(70, position) for position in (0, 31, 32, 33, 63, 64, 69)]
    edits += [(64, 63), (1089, 1088), (1089, 33), (20_000, 19_999)]
    for length, position in edits:
        for inserted, num_removed, cluster_size in (
            ("é", 0, 2),
            ("", 1, 2),
            ("é", 1, 2),
            ("éé", 1, 1),
        ):
            text = "".join(rng.choices("abcdefgh", k=length))
            edited = (
                text[: position + 1 - num_removed] + inserted + text[position + 1 :]
            )
            expected |= {text: cluster_size, edited: cluster_size}
    clusters_df = cluster_state_spellings(
        make_clean_calls(spark, [call(state=s) for s in expected]), Vocabulary()
    )
    assert dict(sorted_tuples(clusters_df, "spelling", "cluster_size")) == expected
