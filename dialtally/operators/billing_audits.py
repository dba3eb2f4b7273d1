"""Audits that reconcile the billing ledger with its source and with recorded calls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialtally.operators.ledger import IS_ACTIVE_DAY, LEDGER_KEYS, MEASURES
from dialtally.operators.restatement import ACCOUNT_KEYS, RESTATEMENT_WINDOW_DAYS


def find_rejected_documents(charges: DataFrame) -> DataFrame:
    """Return documents the ledger drops for an invalid date, with reason, quantity and cost."""
    return charges.where("bill_date IS NULL").selectExpr(
        "channel",
        "doc_id",
        "tenant",
        """CASE WHEN year IS NULL OR month IS NULL OR day IS NULL THEN 'missing_field'
                WHEN year NOT BETWEEN 1 AND 9999 THEN 'bad_year'
                WHEN month NOT BETWEEN 1 AND 12 THEN 'bad_month'
                ELSE 'bad_day' END AS reason""",
        "calls + sms_count AS quantity",
        "cost",
    )


def find_duplicate_documents(charges: DataFrame) -> DataFrame:
    """Return groups of documents with identical charges on one active day, and their excess cost.

    The ledger sums them without deduplicating, so each group is a likely overcharge.
    """
    return (
        charges.where(f"bill_date IS NOT NULL AND {IS_ACTIVE_DAY}")
        .groupBy(*LEDGER_KEYS, *MEASURES)
        .agg(F.expr("min(doc_id) AS first_doc_id"), F.expr("count(*) AS copies"))
        .where("copies > 1")
        .selectExpr(
            *LEDGER_KEYS, "first_doc_id", "copies", "cost * (copies - 1) AS excess_cost"
        )
    )


def find_missing_days(ledger: DataFrame) -> DataFrame:
    """Return the date gaps between each account's entries. Inactive entries count as present."""
    previous_date = F.lag("bill_date").over(
        Window.partitionBy(*ACCOUNT_KEYS).orderBy("bill_date")
    )
    return (
        ledger.withColumn("days", F.datediff("bill_date", previous_date) - 1)
        .where("days > 0")
        .selectExpr(
            *ACCOUNT_KEYS,
            "bill_date - days AS gap_start",
            "bill_date - 1 AS gap_end",
            "days",
        )
    )


def find_ledger_drift(stored: DataFrame, source: DataFrame) -> DataFrame:
    """Return the days where two ledgers differ, flagging those outside the restatement window."""
    measures_sql = f"struct({', '.join(MEASURES)})"
    stored_days = stored.selectExpr(
        *LEDGER_KEYS, f"{measures_sql} AS stored", f"{IS_ACTIVE_DAY} AS active"
    )
    source_days = source.selectExpr(*LEDGER_KEYS, f"{measures_sql} AS source")
    latest_active = F.expr("max(if(active, bill_date, NULL))").over(
        Window.partitionBy(*ACCOUNT_KEYS)
    )
    return (
        stored_days.join(source_days, list(LEDGER_KEYS), "full")
        .withColumn("age", F.datediff(latest_active, "bill_date"))
        .where("stored IS DISTINCT FROM source")
        .selectExpr(
            *LEDGER_KEYS,
            """CASE WHEN stored IS NULL THEN 'not_stored'
                    WHEN source IS NULL THEN 'not_in_source'
                    ELSE 'changed' END AS status""",
            "stored.cost AS stored_cost",
            "source.cost AS source_cost",
            f"(age >= {RESTATEMENT_WINDOW_DAYS}) IS TRUE AS out_of_reach",
        )
    )


def reconcile_usage(calls: DataFrame, call_ledger: DataFrame) -> DataFrame:
    """Compare recorded and billed calls for every tenant and day present in either input."""
    recorded = calls.groupBy("tenant", F.expr("call_date AS report_date")).agg(
        F.expr("count(*) AS sessions"), F.expr("sum(duration_sec) AS session_seconds")
    )
    billed = call_ledger.selectExpr(
        "tenant",
        "bill_date AS report_date",
        "calls AS billed_calls",
        "duration_sec AS billed_seconds",
        "cost AS billed_cost",
    )
    return (
        recorded.join(billed, ["tenant", "report_date"], "full")
        .fillna(0)
        .selectExpr(
            "*",
            """CASE WHEN sessions = billed_calls THEN 'match'
                    WHEN billed_calls = 0 THEN 'unbilled'
                    WHEN sessions = 0 THEN 'no_sessions'
                    ELSE 'mismatch' END AS status""",
        )
    )
