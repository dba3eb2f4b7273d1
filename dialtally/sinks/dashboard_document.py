"""The dashboard as a nested JSON document.

The document is stored in two tables: a :mod:`paginated <dialtally.sinks.pages>` *overview* of KPIs
and breakdowns, and a :mod:`company page <dialtally.sinks.company_pages>` per tenant with that
tenant's series. :func:`assemble_pages` merges them into the full document.
"""

import json
from datetime import datetime
from functools import partial
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtally.functions.clock import IST, as_utc
from dialtally.operators import dashboard
from dialtally.operators.dashboard import BREAKDOWN_METRICS, COMPANY_METRICS
from dialtally.operators.rollup import renormalize_dimensions
from dialtally.operators.scaling import numbered
from dialtally.sinks.company_pages import (
    COMPANY_PAGES,
    FOLDER_DIGITS,
    POINTS_PER_PART,
    SERIES,
    invalidate_all_pages,
    write_due_pages,
)
from dialtally.sinks.pages import (
    TENANTS_PER_PAGE,
    json_entry_expr,
    ordered_list,
    collect_ordered_map,
)
from dialtally.sinks.store import Snapshot, Store
from dialtally.vocabulary import Vocabulary

DASHBOARD = "dashboard"

# Maps each list section of the document to its label field and metrics.
_SECTION_FIELDS = {
    "company": ("name", COMPANY_METRICS),
    "region": ("name", BREAKDOWN_METRICS),
    "usecase": ("name", BREAKDOWN_METRICS),
    "language": ("name", BREAKDOWN_METRICS),
    "date": ("d", BREAKDOWN_METRICS),
    "hour": ("h", BREAKDOWN_METRICS),
}

# Companies also add their series to assembled pages, so other sections fit more entries per page.
_ENTRIES_PER_PAGE = "if(section = 'company', page_size, 100 * page_size)"


def publish_dashboard(
    margins: DataFrame,
    vocabulary: Vocabulary,
    store: Store,
    run_time: datetime,
    page_size: int = TENANTS_PER_PAGE,
) -> Snapshot:
    """Rebuild and commit the entire dashboard from a materialized table of dashboard margins."""
    snapshot = invalidate_all_pages(store.current())
    return write_dashboard(snapshot, margins, vocabulary, run_time, page_size).commit()


def write_dashboard(
    saved: Snapshot,
    margins: DataFrame,
    vocabulary: Vocabulary,
    run_time: datetime,
    page_size: int,
    folder_digits: int = FOLDER_DIGITS,
) -> Snapshot:
    """Write the overview and re-render stale company pages, to be published by the next commit."""
    return saved.together(
        partial(_write_dashboard_overview, margins, vocabulary, run_time, page_size),
        partial(write_due_pages, margins, run_time, digits=folder_digits),
    )


def assemble_pages(snapshot: Snapshot) -> DataFrame:
    """Merge the company series into the overview pages, with up to ``page_size`` tenants each.

    If all tenants fit on one page, the result is a single page.
    """
    overview = snapshot.read(DASHBOARD)
    company_pages = snapshot.read(COMPANY_PAGES)
    page_size, last_updated = overview.select("page_size", "last_updated").first()
    tenant_positions = numbered(
        company_pages.where("part = 0").select("tenant"), ["tenant"]
    )
    series = company_pages.join(tenant_positions, "tenant").selectExpr(
        f"(position - 1) DIV {page_size} AS page",
        "part",
        "tenant",
        *(f"{name}[tenant] AS {name}" for name in SERIES),
    )
    return (
        overview.unionByName(series, allowMissingColumns=True)
        .groupBy("page", F.expr("ifnull(part, 0) AS part"))
        .agg(
            F.lit(page_size).alias("page_size"),
            F.lit(last_updated).alias("last_updated"),
            F.expr("any_value(kpis, true) AS kpis"),
            *(
                F.expr(f"flatten(collect_list({name})) AS {name}")
                for name in _SECTION_FIELDS
            ),
            *(collect_ordered_map("tenant", name) for name in SERIES),
        )
    )


def read_dashboard_numbers(snapshot: Snapshot) -> DataFrame:
    """Read a snapshot's dashboard with :func:`read_document_numbers`."""
    paths = snapshot.paths(DASHBOARD) + snapshot.paths(COMPANY_PAGES)
    return read_document_numbers(snapshot.store.spark, paths)


def read_document_numbers(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Flatten a dashboard document to one row per metric value, with its position and label."""
    entry_type = "MAP<STRING, STRING>"
    schema_fields = [
        f"page BIGINT, part BIGINT, page_size BIGINT, kpis {entry_type}",
        *[f"{name} ARRAY<{entry_type}>" for name in _SECTION_FIELDS],
        *[f"{name} MAP<STRING, ARRAY<{entry_type}>>" for name in SERIES],
    ]
    pages = spark.read.load(paths, "json", ", ".join(schema_fields), mode="FAILFAST")
    sections_by_tenant = pages.selectExpr(
        "page",
        "ifnull(part, 0) AS part",
        "page_size",
        "map('', array(kpis)) AS kpis",
        *[f"map('', ifnull({name}, array())) AS {name}" for name in _SECTION_FIELDS],
        *SERIES,
    )
    return (
        sections_by_tenant.unpivot(
            ["page", "part", "page_size"], None, "section", "lists"
        )
        .selectExpr(
            "section",
            f"""if(section IN {tuple(_SECTION_FIELDS)}, page * {_ENTRIES_PER_PAGE}, part * {POINTS_PER_PART})
                AS skipped""",
            "explode(lists) AS (tenant, entries)",
        )
        .selectExpr(
            "section", "tenant", "skipped", "posexplode(entries) AS (index, entry)"
        )
        .selectExpr(
            "section",
            "tenant",
            "int(if(section = 'kpis', 0, skipped + index + 1)) AS position",
            "coalesce(entry.name, entry.d, entry.h, '') AS label",
            "explode(entry) AS (metric, value)",
        )
        .where("metric NOT IN ('name', 'd', 'h')")
        .withColumn("value", F.expr("double(value)"))
    )


def _format_last_updated(run_time: datetime) -> Column:
    return F.lit(f"{as_utc(run_time).astimezone(IST):%Y-%m-%d %H:%M:%S %Z}")


def _write_dashboard_overview(
    margins: DataFrame,
    vocabulary: Vocabulary,
    run_time: datetime,
    page_size: int,
    saved: Snapshot,
) -> Snapshot:
    """Write the overview, updating only ``last_updated`` if its inputs are unchanged."""
    input_files = sorted(margins.inputFiles())
    inputs_json = json.dumps([input_files, vocabulary.rules, page_size], sort_keys=True)
    fingerprint = sha256(inputs_json.encode()).hexdigest()
    if input_files and saved.notes.get("dashboard_basis") == fingerprint:
        pages = saved.read(DASHBOARD).withColumn(
            "last_updated", _format_last_updated(run_time)
        )
    else:
        pages = _build_overview_pages(margins, vocabulary, run_time, page_size)
    return saved.write(DASHBOARD, pages, "json").noting(dashboard_basis=fingerprint)


def _build_overview_pages(
    margins: DataFrame, vocabulary: Vocabulary, run_time: datetime, page_size: int
) -> DataFrame:
    """Return one row per overview page, with the KPIs on page 0."""
    normalized_mix = renormalize_dimensions(margins.where("margin = 'mix'"), vocabulary)
    overview_margins = margins.where("margin IN ('company', 'date', 'hour')").union(
        normalized_mix
    )
    breakdowns = dashboard.compute_breakdowns(overview_margins, list(_SECTION_FIELDS))
    entry_exprs = {
        name: json_entry_expr(*fields) for name, fields in _SECTION_FIELDS.items()
    }
    visible_entries = (
        breakdowns.where("shown")
        .withColumn("page_size", F.lit(page_size))
        .selectExpr(
            f"(position - 1) DIV {_ENTRIES_PER_PAGE} AS page",
            "position",
            *(
                f"if(section = '{name}', {expr}, NULL) AS {name}"
                for name, expr in entry_exprs.items()
            ),
        )
    )
    kpis = dashboard.compute_kpis_from_companies(
        breakdowns.where("section = 'company'")
    )
    return (
        visible_entries.unionByName(
            kpis.selectExpr("0L AS page", "struct(*) AS kpis"), True
        )
        .groupBy("page")
        .agg(
            F.lit(page_size).alias("page_size"),
            _format_last_updated(run_time).alias("last_updated"),
            F.expr("any_value(kpis, true) AS kpis"),
            *map(ordered_list, _SECTION_FIELDS),
        )
    )
