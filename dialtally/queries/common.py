"""Defaults, readers and conversions shared by the predefined queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from dialtally.operators.ledger import (
    union_charges,
    parse_call_charges,
    build_daily_ledger,
)
from dialtally.operators.sessions import (
    clean_calls,
    parse_measured_calls,
    parse_timed_calls,
)
from dialtally.session import create_work_folder
from dialtally.sinks.store import Store
from dialtally.sources.tables import Tables

# Snapshot time of the standard dataset, used as the default run time.
SNAPSHOT_TIME = datetime(2024, 5, 22, 16, 30, tzinfo=UTC)


def open_store(spark: SparkSession, output: str | None) -> Store:
    """Open the store at ``output``, or a new temporary store if no path is given."""
    return Store(spark, output or create_work_folder(spark))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply only after all exact arithmetic on them is done."""
    columns = [
        (
            f"double({field.name}) AS {field.name}"
            if isinstance(field.dataType, DecimalType)
            else field.name
        )
        for field in df.schema
    ]
    return df.selectExpr(*columns)


def read_timed_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Read all calls with their time, duration and connected flag."""
    return parse_timed_calls(Tables(spark, folder)["call_sessions"])


def read_measured_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Read all calls with their time and all metrics."""
    tables = Tables(spark, folder)
    return parse_measured_calls(tables["call_sessions"], tables.vocabulary)


def read_clean_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Read all calls with their time, metrics and normalized dimensions."""
    tables = Tables(spark, folder)
    return clean_calls(tables["call_sessions"], tables.vocabulary)


def read_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Read all call and SMS billing documents."""
    tables = Tables(spark, folder)
    return union_charges(tables["call_billing"], tables["sms_billing"])


def read_call_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Read the call billing documents and aggregate them by day."""
    return build_daily_ledger(parse_call_charges(Tables(spark, folder)["call_billing"]))
