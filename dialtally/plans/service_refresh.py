"""Run the call and billing refreshes together, for a source with tenant discovery."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dialtally.parallel import run_concurrently
from dialtally.plans.billing_refresh import BILLING_CHECKPOINTS, refresh_billing
from dialtally.plans.call_refresh import refresh_calls, build_run_report
from dialtally.sinks.store import Store
from dialtally.sources.tables import Tables


def open_service_stores(
    spark: SparkSession, state_folder: str, *, gzip_documents: bool = False
) -> tuple[Store, Store]:
    """Open the ``calls`` and ``billing`` stores in a state folder."""
    open_store = partial(Store, spark, gzip_documents=gzip_documents)
    return open_store(f"{state_folder}/calls"), open_store(f"{state_folder}/billing")


def refresh_service(source: Tables, state_folder: str, run_time: datetime) -> DataFrame:
    """Refresh the ``calls`` and ``billing`` stores in a folder and return a per-tenant report.

    The refreshes run concurrently, so one completes even if the other fails.
    """
    call_store, billing_store = open_service_stores(source.spark, state_folder)
    call_snapshot, billing_snapshot = run_concurrently(
        source.spark,
        lambda: refresh_calls(source, call_store, run_time),
        lambda: refresh_billing(source, billing_store, run_time),
    )
    return build_run_report(call_snapshot).join(
        billing_snapshot.read(BILLING_CHECKPOINTS), "tenant", "left"
    )
