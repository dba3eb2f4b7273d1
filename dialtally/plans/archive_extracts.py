"""Extract archived records for specific executions or tenants."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtally.functions.clock import utc_date
from dialtally.operators.checkpoints import EXECUTION_KEYS
from dialtally.operators.ledger import union_charges
from dialtally.operators.scaling import spread_join
from dialtally.operators.sessions import CALL_KEYS
from dialtally.parallel import run_concurrently
from dialtally.session import materialize
from dialtally.sources.archive import LAYOUTS, ArchivedTable
from dialtally.sources.tables import Tables


def fetch_calls(
    archive_path: str, executions: DataFrame, *, all_fields: bool = False
) -> DataFrame:
    """Return all archived calls for the given (tenant, execution_id) keys, ignoring duplicate keys.

    Each row includes ``arrival_date`` and ``execution_days``, the number of distinct arrival dates
    for its execution. A null date counts as one day. Only the matching dates are scanned.
    """
    calls = ArchivedTable.open(executions.sparkSession, archive_path, "call_sessions")
    day_count = F.expr(
        "count(DISTINCT ifnull(string(arrival_date), '')) AS execution_days"
    )
    matched = materialize(
        calls.execution_entries(executions).groupBy(*EXECUTION_KEYS).agg(day_count)
    )
    candidates = calls.of_executions(calls.rows(all_fields=all_fields), matched)
    return spread_join(candidates, matched, EXECUTION_KEYS, spread_by=CALL_KEYS)


def extract_tenants(archive_path: str, tenants: DataFrame, output_path: str) -> Tables:
    """Copy the given tenants' archived calls and charges, unchanged, to a new table directory."""
    spark = tenants.sparkSession
    requested = materialize(
        tenants.selectExpr("tenant", "date(NULL) AS since").distinct()
    )

    def extract_table(table: ArchivedTable) -> None:
        candidates = table.of_tenants(table.rows(all_fields=True), requested).to(
            table.fields
        )
        tenant_names = requested.select("tenant")
        record_keys = [table.layout.record_id]
        matched = spread_join(
            candidates, tenant_names, ["tenant"], "left_semi", spread_by=record_keys
        )
        matched.write.parquet(f"{output_path}/{table.name}.parquet")

    all_tables = (ArchivedTable.open(spark, archive_path, name) for name in LAYOUTS)
    loaded_tables = [table for table in all_tables if table.loads]
    if not loaded_tables:
        raise LookupError(f"{archive_path} holds no load")
    run_concurrently(spark, *(partial(extract_table, table) for table in loaded_tables))
    return Tables(spark, output_path)


def list_records(extract: Tables) -> DataFrame:
    """Return one row per call or billing document, with its ``source``, date and cost, if any."""
    calls = extract.optional("call_sessions").select(
        F.lit("session").alias("source"),
        F.expr("session_id AS record_id"),
        "tenant",
        utc_date(F.col("created_at")).alias("record_date"),
        "execution_id",
        F.expr("user_info.row.CAMPAIGN_NAME AS campaign_name"),
    )
    charges = union_charges(
        extract.optional("call_billing"), extract.optional("sms_billing")
    )
    documents = charges.selectExpr(
        "channel AS source",
        "doc_id AS record_id",
        "tenant",
        "bill_date AS record_date",
        "cost",
    )
    return calls.unionByName(documents, allowMissingColumns=True)
