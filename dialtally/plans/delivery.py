"""Export published files to stable paths for consumers that do not read the stores directly.

Each path is a directory of numbered part files. An export is written to a staging directory first,
then each part atomically replaces the previous one. Stale parts are truncated. Existing files are
never deleted, and unrelated files in the directory are left unchanged.
"""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtally.files import HadoopPath
from dialtally.operators.rollup import STORED_SECONDS_TYPE
from dialtally.parallel import run_concurrently
from dialtally.sinks.billing_document import BILLING_DOCUMENT, published_costs
from dialtally.sinks.dashboard_document import assemble_pages, read_document_numbers
from dialtally.sinks.rollup_csv import CSV_OPTIONS, format_csv_rows
from dialtally.sinks.rollup_store import read_rollup
from dialtally.sinks.store import Snapshot
from dialtally.sources.rollup_csv import read_cells

ROLLUP_FILE = "session_analytics_realtime.csv"
DASHBOARD_FILE = "dashboard_data.json"
BILLING_FILE = "billing_data.json"


def export_published_files(calls: Snapshot, billing: Snapshot, folder: str) -> None:
    """Export the full rollup as CSV and the published dashboard and billing documents, in UTF-8."""
    spark = calls.store.spark
    billing_report = spark.read.text(billing.paths(BILLING_DOCUMENT))
    run_concurrently(
        spark,
        partial(
            _replace,
            format_csv_rows(read_rollup(calls)),
            folder,
            ROLLUP_FILE,
            "csv",
            **CSV_OPTIONS,
        ),
        partial(_replace, assemble_pages(calls), folder, DASHBOARD_FILE, "json"),
        partial(_replace, billing_report, folder, BILLING_FILE, "text"),
    )


def build_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tenant's key metrics from the three exported files for reconciliation."""
    grouped_csv = read_cells(spark, f"{folder}/{ROLLUP_FILE}").groupBy("tenant")
    rollup_totals = grouped_csv.agg(
        F.expr("count(*) AS csv_rows"),
        F.expr("sum(bigint(total)) AS csv_total"),
        F.expr(
            f"double(sum(CAST(duration_sec AS {STORED_SECONDS_TYPE}))) AS csv_seconds"
        ),
    )
    metrics = read_document_numbers(spark, [f"{folder}/{DASHBOARD_FILE}"]).where(
        "section = 'company'"
    )
    company_metrics = metrics.groupBy(F.expr("label AS tenant")).agg(
        F.expr("bigint(max(value) FILTER (WHERE metric = 'total')) AS dashboard_total"),
        F.expr("max(value) FILTER (WHERE metric = 'connPct') AS conn_pct"),
    )
    return (
        rollup_totals.join(company_metrics, "tenant", "left")
        .join(
            published_costs(spark, [f"{folder}/{BILLING_FILE}"], "this_year"),
            "tenant",
            "full",
        )
        .fillna(0, ["csv_rows", "csv_total", "csv_seconds"])
    )


def _replace(
    rows: DataFrame, folder: str, name: str, file_format: str, **options: str
) -> None:
    make_path = partial(HadoopPath, rows.sparkSession)
    suffix = name.rpartition(".")[2]
    with make_path(folder).scratch_folder() as staging_dir:
        rows.write.save(staging_dir, file_format, "append", **options)
        existing_parts = make_path(f"{folder}/{name}/part-*").matches()
        stale_parts = {
            part
            for part in existing_parts
            if re.fullmatch(rf"part-\d+\.{suffix}", part)
        }
        for index, staged_part in enumerate(
            make_path(f"{staging_dir}/part-*").matches()
        ):
            part = f"part-{index:05d}.{suffix}"
            make_path(f"{staging_dir}/{staged_part}").move_to(
                make_path(f"{folder}/{name}/{part}"), overwrite=True
            )
            stale_parts.discard(part)
        for part in stale_parts:
            make_path(f"{folder}/{name}/{part}").create(b"", overwrite=True)
