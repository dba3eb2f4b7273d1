"""The billing report as a nested, :mod:`paginated <dialtally.sinks.pages>` JSON document."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtally.functions import calendar
from dialtally.functions.clock import as_utc
from dialtally.functions.json_values import is_number
from dialtally.operators.billing_report import filter_recent_days
from dialtally.operators.ledger import CHANNEL_MEASURES, with_ledger_coverage
from dialtally.operators.scaling import numbered
from dialtally.sinks.ledger_json import nest_ledger_days
from dialtally.sinks.pages import TENANTS_PER_PAGE, collect_ordered_map
from dialtally.sinks.store import Snapshot

BILLING_DOCUMENT = "billing_document"

# Fields repeated on every page.
_HEADER_FIELDS = (
    "last_updated",
    "reference_date",
    "fiscal_year",
    "period_meta",
    "totals",
)
# Maximum object nesting depth under a header field, a company or a tenant's daily data.
_NESTING_DEPTH = 3


def list_billed_companies(tenants: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the billed tenants with their coverage in a condensed ledger and ``position``."""
    return numbered(
        with_ledger_coverage(tenants, ledger),
        [F.asc_nulls_last("report_order"), "tenant"],
    )


def build_billing_pages(
    companies: DataFrame,
    ledger: DataFrame,
    periods: DataFrame,
    totals: DataFrame,
    run_time: datetime,
    page_size: int = TENANTS_PER_PAGE,
) -> DataFrame:
    """Split the output of :func:`list_billed_companies` into pages of ``page_size`` companies.

    Page 0 exists even if there are no companies. Daily ledger rows are shuffled by page as flat
    rows and only nested afterwards.
    """
    as_of = calendar.reference_date(run_time)
    company_entries = companies.join(_build_period_maps(periods), "tenant").selectExpr(
        "position",
        """struct(display_name AS name, tenant AS db, call, sms,
                  latest_call_date, latest_sms_date,
                  call_days_cached, sms_days_cached) AS company""",
    )
    recent_days = filter_recent_days(ledger, as_of).join(
        companies.select("tenant", "position"), "tenant"
    )
    first_page_placeholder = companies.sparkSession.sql("SELECT 1 AS position")
    rows_by_page = (
        company_entries.unionByName(
            recent_days.drop("tenant"), allowMissingColumns=True
        )
        .unionByName(first_page_placeholder, allowMissingColumns=True)
        .selectExpr("*", f"(position - 1) DIV {page_size} AS page")
        .repartition("page")
    )
    company_agg = F.expr("any_value(company, true) AS company")
    items = nest_ledger_days(
        rows_by_page, ["page", "position"], company_agg
    ).selectExpr(
        "page",
        """if(company IS NULL, NULL,
              struct(position, company.db AS tenant, company,
                     struct(company.name, days.call, days.sms) AS daily)) AS item""",
    )
    as_of_col = F.lit(as_of)
    return (
        items.groupBy("page")
        .agg(
            F.expr(
                "array_sort(collect_list(item), (a, b) -> a.position - b.position) AS items"
            )
        )
        .withColumns(
            {
                "page_size": F.lit(page_size),
                "last_updated": F.lit(f"{as_utc(run_time):%Y-%m-%d %H:%M} UTC"),
                "reference_date": as_of_col,
                "this_year_label": calendar.fiscal_label(as_of_col),
                "last_year_label": calendar.fiscal_label(as_of_col, -1),
                "overall": _build_overall_summary(totals),
            }
        )
        .selectExpr(
            "page",
            "page_size",
            "last_updated",
            "reference_date",
            "struct(this_year_label, last_year_label) AS fiscal_year",
            "overall.*",
            "items.company AS companies",
            "map_from_arrays(items.tenant, items.daily) AS daily_data",
        )
    )


def read_billing_scalars(snapshot: Snapshot) -> DataFrame:
    """Flatten the published document to one row per scalar, keyed by its slash-separated path."""
    header_schema = ", ".join(f"{name} VARIANT" for name in _HEADER_FIELDS)
    schema = f"""page BIGINT, page_size BIGINT, {header_schema},
                 companies ARRAY<VARIANT>, daily_data MAP<STRING, VARIANT>"""
    pages = snapshot.store.spark.read.load(
        snapshot.paths(BILLING_DOCUMENT), "json", schema, mode="FAILFAST"
    )
    header_nodes = ", ".join(f"'{name}', {name}" for name in _HEADER_FIELDS)
    nodes = pages.selectExpr(f"""explode_outer(map_concat(
                if(page = 0, map({header_nodes}), map()),
                map_from_arrays(
                    transform(companies, (entry, i) -> 'companies/' || (page * page_size + i + 1)),
                    companies),
                transform_keys(daily_data, (tenant, entry) -> 'daily_data/' || tenant)
            )) AS (path, node)""")
    for _ in range(_NESTING_DEPTH):
        nodes = (
            nodes.selectExpr("*", "try_cast(node AS MAP<STRING, VARIANT>) AS fields")
            .selectExpr(
                "path",
                "if(fields IS NULL, node, NULL) AS leaf",
                "explode_outer(fields) AS (k, v)",
            )
            .selectExpr("concat_ws('/', path, k) AS path", "ifnull(v, leaf) AS node")
        )
    return (
        nodes.where("node IS NOT NULL")
        .withColumn("numeric", is_number(F.col("node")))
        .selectExpr(
            "path",
            "if(numeric, double(node), NULL) AS number_value",
            "if(numeric, NULL, string(node)) AS text_value",
        )
    )


def published_costs(spark: SparkSession, paths: list[str], period: str) -> DataFrame:
    """Read each tenant's ``billing_days`` and call and SMS costs for ``period`` from a document."""
    cost_map_type = "MAP<STRING, STRUCT<cost: DOUBLE>>"
    schema = f"""companies ARRAY<STRUCT<db: STRING, call: {cost_map_type}, sms: {cost_map_type}>>,
                 daily_data MAP<STRING, STRUCT<call: {cost_map_type}, sms: {cost_map_type}>>"""
    day_counts_expr = "transform_values(daily_data, (tenant, own) -> size(own.call) + size(own.sms)) AS days"
    return (
        spark.read.load(paths, "json", schema, mode="FAILFAST")
        .selectExpr("companies", day_counts_expr)
        .selectExpr("inline(companies)", "days")
        .select(
            F.expr("db AS tenant"),
            *[
                F.col(name)[period]["cost"].alias(f"{name}_cost")
                for name in CHANNEL_MEASURES
            ],
            F.expr("bigint(days[db]) AS billing_days"),
        )
    )


def _with_period_order(periods: DataFrame) -> DataFrame:
    period_names = F.lit(list(calendar.PERIODS))
    return periods.withColumn(
        "period_order", F.array_position(period_names, F.col("period_name"))
    )


def _build_period_maps(periods: DataFrame) -> DataFrame:
    """Return one row per tenant with a period -> measures map for each channel."""
    channel_structs = _with_period_order(periods).selectExpr(
        "*",
        "struct(calls, call_cost AS cost, duration_sec) AS call",
        "struct(sms_cost AS cost, sms_count, sms_units) AS sms",
    )
    return channel_structs.groupBy("tenant").agg(
        *[
            collect_ordered_map("period_name", channel, "period_order")
            for channel in CHANNEL_MEASURES
        ]
    )


def _build_overall_summary(totals: DataFrame) -> Column:
    """Return the date ranges and grand totals of the ten periods as a scalar subquery."""
    entries = _with_period_order(totals).selectExpr(
        "*",
        "struct(period_start AS start, period_end AS end) AS period_meta",
        "struct(call_cost, call_calls, sms_cost, sms_count) AS totals",
    )
    map_aggs = [
        collect_ordered_map("period_name", name, "period_order")
        for name in ("period_meta", "totals")
    ]
    return entries.agg(*map_aggs).selectExpr("struct(*)").scalar()
