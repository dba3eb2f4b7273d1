"""Queries for the stored rollup and the dashboard built from it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dialtally.operators import call_audits, dashboard
from dialtally.operators.dashboard import BREAKDOWN_METRICS, COMPANY_METRICS
from dialtally.operators.rollup import (
    CALL_HOUR_KEYS,
    renormalize_dimensions,
    consolidate,
    repair_rollup,
)
from dialtally.plans.call_refresh import rebuild_dashboard
from dialtally.queries.common import SNAPSHOT_TIME, open_store, cast_decimals_to_double
from dialtally.sinks.dashboard_document import read_dashboard_numbers
from dialtally.sources.rollup_csv import read_cells, parse_rollup_rows
from dialtally.sources.tables import Tables


def rollup_csv_import(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    csv_path: str | None = None,
) -> DataFrame:
    """Write the consolidated rollup from ``stored_rollup``, or from the files at ``csv_path``."""
    rollup = (
        parse_rollup_rows(read_cells(spark, csv_path))
        if csv_path
        else _read_rollup(spark, folder)
    )
    imported_rollup = open_store(spark, output).publish(
        "imported_rollup", consolidate(rollup)
    )
    return cast_decimals_to_double(imported_rollup.drop(*CALL_HOUR_KEYS))


def rollup_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the current cleaning rules to the stored rollup and parse its labels."""
    return cast_decimals_to_double(
        repair_rollup(_read_rollup(spark, folder), Tables(spark, folder).vocabulary)
    )


def rollup_consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count each tenant's stored rollup rows with inconsistent metrics or invalid labels."""
    return call_audits.count_rollup_inconsistencies(_read_rollup(spark, folder))


def dashboard_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the twelve headline KPIs."""
    return dashboard.compute_kpis(_read_rollup(spark, folder))


def dashboard_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Return volume, rates, handling time and hours for every tenant that has calls."""
    return _get_visible_breakdown(
        _read_rollup(spark, folder), "company", figures=COMPANY_METRICS
    )


def dashboard_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return volume, outcomes and rates per region."""
    return _get_visible_breakdown(_read_rollup(spark, folder), "region")


def dashboard_by_use_case(spark: SparkSession, folder: str) -> DataFrame:
    """Return volume, outcomes and rates per use case."""
    return _get_visible_breakdown(_read_normalized_rollup(spark, folder), "usecase")


def dashboard_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's outcomes and share of all connected calls."""
    return _get_visible_breakdown(
        _read_normalized_rollup(spark, folder), "language", "key AS language"
    )


def dashboard_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return volume, outcomes and rates per day."""
    return _get_visible_breakdown(
        _read_rollup(spark, folder), "date", "date(key) AS call_date"
    )


def dashboard_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return volume, outcomes and rates per hour of the day."""
    return _get_visible_breakdown(
        _read_rollup(spark, folder), "hour", "key AS hour_label"
    )


def company_date_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tenant's calls, connections, positive outcomes and hours by day."""
    return dashboard.build_company_date_series(_read_rollup(spark, folder))


def company_hour_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``company_date_series`` metrics by hour of the day, over the same rollup rows."""
    return dashboard.build_company_hour_series(
        dashboard.filter_valid_dates(_read_rollup(spark, folder))
    )


def dashboard_rebuild(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Publish the dashboard document from the stored rollup, and return all its numeric values."""
    rollup = _read_rollup(spark, folder)
    vocabulary = Tables(spark, folder).vocabulary
    snapshot = rebuild_dashboard(
        rollup, vocabulary, open_store(spark, output), run_time
    )
    return read_dashboard_numbers(snapshot)


def _read_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return parse_rollup_rows(Tables(spark, folder)["stored_rollup"])


def _read_normalized_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return renormalize_dimensions(
        _read_rollup(spark, folder), Tables(spark, folder).vocabulary
    )


def _get_visible_breakdown(
    lines: DataFrame,
    section: str,
    *key_exprs: str,
    figures: Sequence[str] = BREAKDOWN_METRICS,
) -> DataFrame:
    breakdown = dashboard.compute_breakdowns(lines, [section]).where("shown")
    return breakdown.selectExpr(*key_exprs, "label", "position", *figures)
