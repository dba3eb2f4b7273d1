"""Queries that clean and aggregate call records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtally.operators import dashboard, rollup, sessions, spellings
from dialtally.operators.tenants import get_selected_tenants
from dialtally.plans.feed_ingest import REJECTED, SESSIONS, ingest_feed
from dialtally.queries.common import read_clean_calls, read_measured_calls, open_store
from dialtally.sinks.rollup_csv import publish_rollup_csv, read_rollup_csv
from dialtally.sources.session_feed import parse_feed_sessions
from dialtally.sources.tables import Tables
from dialtally.vocabulary import Vocabulary


def session_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return each call's time, duration, connected flag and outcome, using strict parsing."""
    return read_measured_calls(spark, folder).select(
        "session_id",
        "tenant",
        "time_source",
        "call_date",
        "call_hour",
        "duration_sec",
        "connected",
        "disposed",
        "positive",
        "negative",
        "other",
        "listen",
    )


def session_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each call's normalized language, state, region, use case and campaign."""
    return sessions.with_dimensions(
        *_read_raw_calls_and_vocabulary(spark, folder)
    ).select(
        "session_id", "tenant", "language", "state", "region", "use_case", "campaign"
    )


def normalize_language(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw language with its normalized name, display name and call count."""
    return spellings.profile_language_spellings(
        *_read_raw_calls_and_vocabulary(spark, folder)
    )


def normalize_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw and normalized states and regions, flagging values inferred from the language."""
    return spellings.profile_geography_spellings(
        *_read_raw_calls_and_vocabulary(spark, folder)
    )


def normalize_use_case(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw campaign flag with its normalized use case and call count."""
    return spellings.profile_use_case_spellings(
        *_read_raw_calls_and_vocabulary(spark, folder)
    )


def state_spelling_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-identical state spellings as candidates for the alias list."""
    return spellings.cluster_state_spellings(
        *_read_raw_calls_and_vocabulary(spark, folder)
    )


def raw_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count calls per hour by raw dimensions, so that any alias list can be applied later."""
    return rollup.raw_hourly_counts(read_measured_calls(spark, folder))


def campaign_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate call metrics by hour, normalized dimensions and campaign."""
    return rollup.campaign_rollup(read_clean_calls(spark, folder))


def campaign_rollup_from_raw_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the raw hourly counts, and derive the campaign rollup from that table alone."""
    raw_counts = open_store(spark, output).publish(
        "raw_counts", raw_hourly_counts(spark, folder)
    )
    return rollup.clean_raw_counts(raw_counts, Tables(spark, folder).vocabulary)


def calls_to_company_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each selected tenant's volume, rates and handling time directly from its calls."""
    scorecard = dashboard.build_scorecard(read_measured_calls(spark, folder))
    return scorecard.join(
        get_selected_tenants(Tables(spark, folder)["tenants"]), "tenant", "left_semi"
    )


def rollup_csv_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the hourly rollup of all calls as CSV, and read the rows back."""
    hourly = rollup.to_stored_schema(
        rollup.hourly_rollup(read_clean_calls(spark, folder))
    )
    csv_rows = read_rollup_csv(publish_rollup_csv(hourly, open_store(spark, output)))
    return csv_rows.withColumn("duration_sec", F.expr("bigint(duration_sec)"))


def session_json_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Store the feed's valid messages as typed sessions, and return every message's status."""
    snapshot = ingest_feed(Tables(spark, folder), open_store(spark, output))
    accepted = snapshot.read(SESSIONS).withColumnRenamed("session_id", "message_id")
    return accepted.unionByName(snapshot.read(REJECTED)).selectExpr(
        "message_id",
        "tenant",
        "status",
        "created_at",
        "duration_sec",
        "execution_id",
        "call_info.StartTime AS start_time",
        "model_data.disposition_code",
        "model_data.language_detected",
        "user_info.row.CAMPAIGN_FLAG AS campaign_flag",
    )


def call_rollup_lenient(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the hourly rollup of the JSON feed, using lenient parsing."""
    tables = Tables(spark, folder)
    calls = sessions.clean_calls(
        parse_feed_sessions(tables["session_feed"]), tables.vocabulary, lenient=True
    )
    hourly = rollup.with_integer_seconds(
        rollup.hourly_rollup(rollup.with_decimal_seconds(calls))
    )
    return open_store(spark, output).publish("feed_rollup", hourly)


def mixed_source_daily_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Combine daily counts from typed sessions (strict parsing) and the JSON feed (lenient)."""
    tables = Tables(spark, folder)
    feed_sessions = parse_feed_sessions(tables["session_feed"])
    return rollup.combine_daily_call_counts(
        sessions.parse_measured_calls(tables["call_sessions"], tables.vocabulary),
        sessions.parse_measured_calls(feed_sessions, tables.vocabulary, lenient=True),
    )


def _read_raw_calls_and_vocabulary(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, Vocabulary]:
    tables = Tables(spark, folder)
    return sessions.flatten(tables["call_sessions"]), tables.vocabulary
