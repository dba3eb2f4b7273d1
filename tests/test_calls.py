"""Tests for call cleaning, rollups and dashboard metrics, using hand-computed cases."""

import pytest

from dialtally import Tables, Vocabulary
from dialtally.operators import dashboard, rollup
from dialtally.operators.sessions import clean_calls, parse_measured_calls
from dialtally.vocabulary import MAX_RULES
from tests.rows import answered, call, make_df, sorted_tuples

AFTERNOON = {"start": "2024-01-05 15:49:00", "flag": "pd", "campaign": "A"}
SIX_CALLS = [
    answered(**AFTERNOON, duration="60", code="ptp", language="tamizh"),
    answered(
        **AFTERNOON | {"campaign": "B"}, duration="30", code="RTP", language="tamil"
    ),
    call(**AFTERNOON, duration="abc", code="NC", language="Tamil/English", state="**"),
    call(
        **AFTERNOON,
        answer="x",
        status="failed",
        code="XYZ",
        language="tamil",
        region="india"
    ),
    call(
        start="2024-01-05T09:05:00",
        duration="10",
        answer="x",
        status=" completed ",
        code=" PTP ",
        language="hi",
    ),
    {"session_id": 0, "tenant": "acme"},
]
TAMIL_ROW = ("TAMIL NADU", "PDM", "tamil", "SOUTH", "05-01-2024", "03:00:00 PM")


def make_clean_calls(spark, records, vocabulary=None, **options):
    sessions_df = make_df(spark, "call_sessions", records)
    return clean_calls(sessions_df, vocabulary or Vocabulary(), **options)


def get_counters_by_label(calls_df):
    rollup_df = rollup.to_stored_schema(rollup.hourly_rollup(calls_df)).drop(
        "tenant", *rollup.CALL_HOUR_KEYS
    )
    return {row[:6]: row[6:] for row in sorted_tuples(rollup_df)}


def test_language_cleaning(spark):
    cases = {
        "\tHindi\n": "hindi",
        "te_IN": "telugu",
        "hindi english": "hindi",
        "తెలుగు": "telugu",
        "english": "english",
        "1d": "1d",
        "***": "***",
        **dict.fromkeys(
            ["english/hindi", "hindi, tamil/telugu", "multi_language"], "unknown"
        ),
        **dict.fromkeys(
            ["both/hindi", "-hindi", "? ?", "1e3", "NaN", "१२", "", None], "unknown"
        ),
    }
    calls_df = make_clean_calls(spark, [call(language=raw) for raw in cases])
    assert dict(sorted_tuples(calls_df, "raw_language", "language")) == cases


def test_junk_values_are_case_sensitive_but_aliases_are_not(spark):
    cases = {
        "abc": "UNKNOWN",
        "Abc": "ABC",
        " Pre_Due": "PRE DUE",
        "a  b": "A  B",
        None: "UNKNOWN",
    }
    calls_df = make_clean_calls(spark, [call(flag=raw) for raw in cases])
    assert dict(sorted_tuples(calls_df, "raw_use_case", "use_case")) == cases


def test_case_conversion_follows_unicode_rules(spark):
    calls_df = make_clean_calls(spark, [call(language="İΟΔΟΣ", state="straße")])
    assert sorted_tuples(calls_df, "language", "state") == [
        ("İΟΔΟΣ".lower(), "STRASSE")
    ]


def test_state_and_region_are_imputed_independently(spark):
    calls_df = make_clean_calls(
        spark, [call(state="pune"), call(state="kt", region="north-1", language="kn")]
    )
    assert sorted_tuples(
        calls_df, "state", "state_source", "region", "region_source"
    ) == [
        ("KARNATAKA", "language", "NORTH", "given"),
        ("MAHARASHTRA", "given", "UNKNOWN", "none"),
    ]


def test_vocabulary_table_replaces_default_rules(spark):
    rules = [
        ("disposition", "IT'S \\OK", "positive"),
        ("language_region", "tulu", "COAST"),
    ]
    vocabulary = Vocabulary.from_table(make_df(spark, "vocabulary", rules))
    records = [
        call(code="it's \\ok", language="tulu/x"),
        call(code="PTP", language="hi"),
    ]
    assert sorted_tuples(
        make_clean_calls(spark, records, vocabulary), "outcome", "language", "region"
    ) == [
        ("other", "hi", "UNKNOWN"),
        ("positive", "tulu", "COAST"),
    ]


def test_default_vocabulary_matches_standard_dataset(spark, data_dir):
    assert (
        Tables(spark, str(data_dir / "sf0.001")).vocabulary == Tables(spark).vocabulary
    )


def test_rejects_oversized_vocabulary(spark):
    rules_df = spark.range(MAX_RULES + 1).selectExpr(
        "'k' kind", "string(id) term", "'c' canonical"
    )
    with pytest.raises(ValueError, match="more than"):
        Vocabulary.from_table(rules_df)


def test_hourly_rollup_with_strict_parsing(spark):
    hindi_key = ("UNKNOWN", "UNKNOWN", "hindi", "NORTH", "05-01-2024", "04:00:00 AM")
    undated_key = (
        "UNKNOWN",
        "UNKNOWN",
        "unknown",
        "UNKNOWN",
        "01-01-2020",
        "12:00:00 AM",
    )
    assert get_counters_by_label(make_clean_calls(spark, SIX_CALLS)) == {
        TAMIL_ROW: (4, 2, 4, 90, 1, 2, 1, 3),
        hindi_key: (1, 0, 1, 10, 0, 0, 1, 0),
        undated_key: (1, 0, 0, 0, 0, 0, 0, 0),
    }


def test_hourly_rollup_with_lenient_parsing(spark):
    hindi_key = ("UNKNOWN", "UNKNOWN", "hindi", "NORTH", "05-01-2024", "09:00:00 AM")
    assert get_counters_by_label(make_clean_calls(spark, SIX_CALLS, lenient=True)) == {
        TAMIL_ROW: (4, 2, 4, 90, 1, 2, 1, 3),
        hindi_key: (1, 1, 1, 10, 1, 0, 0, 1),
    }


def test_kpi_rates_are_uncapped_and_scorecard_rates_are_capped(spark):
    calls_df = make_clean_calls(spark, SIX_CALLS)
    assert sorted_tuples(dashboard.compute_kpis(calls_df)) == [
        (6, 2, 33.33, 0.0, 1, 2, 2, 5, 250.0, 3, 150.0, 1)
    ]
    metrics = ("conn_pct", "success", "efficiency_rate", "mht", "duration_h")
    assert sorted_tuples(dashboard.build_scorecard(calls_df), *metrics) == [
        (33.33, 50.0, 100.0, 50.0, 0.03)
    ]


def test_language_breakdown_reports_share_of_all_connected_calls(spark):
    calls_df = make_clean_calls(spark, [*SIX_CALLS, answered(), answered()])
    breakdown_df = dashboard.compute_breakdowns(calls_df, ["language"]).where("shown")
    assert sorted_tuples(breakdown_df, "position", "label", "conn_pct") == [
        (1, "Hindi", 0),
        (2, "Tamil", 50),
    ]


def test_success_rate_is_zero_without_connected_calls(spark):
    scorecard_df = dashboard.build_scorecard(
        make_clean_calls(spark, [call(code="PTP", duration="9")])
    )
    assert sorted_tuples(scorecard_df, "success", "efficiency_rate", "mht") == [
        (0, 0, 0)
    ]


def test_cleaning_after_aggregation_matches_row_level_cleaning(spark, awkward_dir):
    sessions_df = Tables(spark, str(awkward_dir))["call_sessions"]
    vocabulary = Vocabulary()
    raw_counts_df = rollup.raw_hourly_counts(
        parse_measured_calls(sessions_df, vocabulary)
    )
    expected_df = rollup.campaign_rollup(clean_calls(sessions_df, vocabulary))
    assert sorted_tuples(
        rollup.clean_raw_counts(raw_counts_df, vocabulary)
    ) == sorted_tuples(expected_df)
