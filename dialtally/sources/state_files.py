"""Readers for a one-off migration of a single-machine job's JSON state files, keyed by tenant.

Each reader returns the table of the same name, ready to be passed to ``Tables(given=...)``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtally.files import HadoopPath
from dialtally.functions.clock import parse_iso_ignoring_offset
from dialtally.functions.json_values import unwrap_extended_json
from dialtally.sources.json_documents import with_document


class CorruptStateFileError(ValueError):
    """Raised for a malformed state file, as treating it as empty would silently discard history."""


def read_call_checkpoints(spark: SparkSession, path: str) -> DataFrame:
    """Read checkpoints stored as ``{"last_time": ..., "done_ids": [...]}`` or legacy timestamps."""
    checkpoints = _read_entries(spark, path, "VARIANT").select(
        "tenant",
        parse_iso_ignoring_offset(
            unwrap_extended_json(F.col("entry"), "last_time")
        ).alias("last_time"),
        F.try_variant_get("entry", "$.done_ids", "ARRAY<STRING>").alias("done_ids"),
    )
    if not checkpoints.where("last_time IS NULL").isEmpty():
        raise CorruptStateFileError(f"{path} has an entry without a readable time")
    return checkpoints


def read_stored_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read each tenant's nested ledger as a JSON string."""
    return _read_entries(spark, path, "VARIANT").selectExpr(
        "tenant", "to_json(entry) AS ledger_json"
    )


def read_billing_checkpoints(spark: SparkSession, path: str) -> DataFrame:
    """Read billing checkpoints, flattening each entry's fields into columns."""
    entry_type = """STRUCT<last_run: STRING, call_days_cached: BIGINT, sms_days_cached: BIGINT,
                      call_last_date: DATE, sms_last_date: DATE>"""
    checkpoints = _read_entries(spark, path, entry_type).select("tenant", "entry.*")
    return checkpoints.withColumn(
        "last_run", parse_iso_ignoring_offset(F.col("last_run"))
    )


def _read_entries(spark: SparkSession, path: str, entry_type: str) -> DataFrame:
    """Read (tenant, entry) rows from a file, or from a folder of files sharded by tenant."""
    raw_df = spark.read.text(path, wholetext=True)
    parsed_df = with_document(raw_df, F.col("value"), f"MAP<STRING, {entry_type}>")
    if (
        HadoopPath(spark, path).file_size() == 0
        or not parsed_df.where("document IS NULL").isEmpty()
    ):
        raise CorruptStateFileError(f"{path} is not one JSON object")
    return parsed_df.selectExpr("explode(document) AS (tenant, entry)")
