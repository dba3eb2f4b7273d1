"""Aggregations for the sections of the call dashboard.

Each accepts stored rollup rows, merged or not, or any coarser aggregate with the keys it needs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtally.functions import clock
from dialtally.functions.dimensions import UNKNOWN, UNKNOWN_LANGUAGE
from dialtally.functions.ratios import (
    capped_percent,
    seconds_to_hours,
    percent,
    ratio,
    round_exact,
)
from dialtally.functions.text import title_case
from dialtally.operators.rollup import (
    COUNTERS,
    sum_deltas,
    sum_counters,
    with_line_counts,
)
from dialtally.operators.scaling import filter_without_pushdown, numbered, sum_columns

OUTCOME_COUNTERS = ("total", "connected", "positive", "negative", "other", "disposed")
BREAKDOWN_METRICS = (*OUTCOME_COUNTERS, "conn_pct", "success", "efficiency_rate")
COMPANY_METRICS = (*BREAKDOWN_METRICS, "listen", "mht", "duration_h")
SERIES_METRICS = ("total", "connected", "positive", "duration_h")

# Pre-aggregations of the rollup. The first two serve the per-company series. The rest are much
# smaller and serve all other sections.
GROUPING_SETS = {
    "days": ("tenant", "call_date"),
    "hours": ("tenant", "hour_label", "dated"),
    "company": ("tenant",),
    "date": ("call_date",),
    "hour": ("hour_label",),
    "mix": ("region", "use_case", "language"),
}
_GROUPING_KEYS = tuple(
    dict.fromkeys(key for keys in GROUPING_SETS.values() for key in keys)
)

_INVALID_HOUR_SORT_KEY = 24


def _hour_sort_key(hour_label: Column) -> Column:
    """Return a sort key that orders labels by hour of day, with unparseable labels last."""
    return F.ifnull(clock.parse_hour_label(hour_label), F.lit(_INVALID_HOUR_SORT_KEY))


@dataclass(frozen=True)
class Breakdown:
    """A section with one entry per value of a rollup ``column``, cast to a string ``key``."""

    column: str
    # SQL predicate on the key and counters that selects the entries to display.
    shown: str
    label: Callable[[Column], Column] = lambda key: key
    # Sort expression for entries. Ties are broken by key.
    rank: Callable[[Column], Column] = lambda key: F.lit(0)


BREAKDOWNS = {
    "company": Breakdown("tenant", "total > 0"),
    "region": Breakdown("region", f"key NOT IN ('', '{UNKNOWN}')"),
    "usecase": Breakdown("use_case", f"key <> '{UNKNOWN}'"),
    "language": Breakdown("language", f"key <> '{UNKNOWN_LANGUAGE}'", title_case),
    "date": Breakdown("call_date", "true", clock.display_date),
    # Only the format is validated, so invalid times such as 14:00:00 PM are shown too.
    "hour": Breakdown(
        "hour_label",
        r"key RLIKE r'\A\d\d?:\d\d:\d\d [AP]M\z'",
        clock.display_hour,
        _hour_sort_key,
    ),
}


def aggregate_grouping_sets(rollup: DataFrame) -> DataFrame:
    """Aggregate all :data:`GROUPING_SETS` in one pass, as sums a refresh can update incrementally.

    Output is sorted by grouping set, so readers of the small sets can skip the large ones.
    """
    flagged = with_line_counts(rollup).selectExpr("*", "call_date IS NOT NULL AS dated")
    grouping_flags = {
        name: [f"grouping({key})" for key in keys]
        for name, keys in GROUPING_SETS.items()
    }
    cases = [
        f"WHEN {' + '.join(flags)} = 0 THEN '{name}'"
        for name, flags in grouping_flags.items()
    ]
    aggregated = flagged.groupingSets(
        list(GROUPING_SETS.values()), *_GROUPING_KEYS
    ).agg(
        F.expr(f"CASE {' '.join(cases)} END AS margin"),
        *sum_columns(*COUNTERS, "lines"),
    )
    return aggregated.sortWithinPartitions("margin")


def merge_margins(increments: DataFrame) -> DataFrame:
    """Merge the grouping set aggregates of several rollups by summing them."""
    return sum_deltas(increments, *_GROUPING_KEYS, "margin").sortWithinPartitions(
        "margin"
    )


def with_metrics(counters: DataFrame, connect_denominator: str = "total") -> DataFrame:
    """Add the connect, success and efficiency rates, mean handling time and duration in hours."""
    seconds = F.col("duration_sec").cast("DOUBLE")
    return counters.withColumns(
        {
            "conn_pct": percent("connected", connect_denominator),
            "success": capped_percent("positive", "connected"),
            "efficiency_rate": capped_percent("disposed", "connected"),
            "mht": round_exact(ratio(seconds, "connected"), 1),
            "duration_h": seconds_to_hours(seconds),
        }
    )


def build_scorecard(rollup: DataFrame) -> DataFrame:
    """Return unordered metrics for each tenant with calls. Also accepts measured calls as input."""
    active_tenants = sum_counters(rollup, "tenant").where("total > 0")
    return with_metrics(active_tenants).selectExpr("tenant", *COMPANY_METRICS)


def compute_kpis(rollup: DataFrame) -> DataFrame:
    """Return the twelve KPIs as one row, all zeros for empty input. Rates are not capped."""
    return compute_kpis_from_companies(sum_counters(rollup, "tenant"))


def compute_kpis_from_companies(companies: DataFrame) -> DataFrame:
    """Compute the same KPIs as :func:`compute_kpis` from one row of counters per tenant."""
    totals = companies.selectExpr(
        *[
            f"ifnull(sum({name}), 0) AS {name}"
            for name in (*OUTCOME_COUNTERS, "duration_sec")
        ],
        "ifnull(sum(positive + negative), 0) AS listen_count",
        "count_if(total > 0) AS companies_count",
    )
    return totals.withColumn("hours", seconds_to_hours(F.col("duration_sec"))).select(
        F.expr("total AS total_calls"),
        F.expr("connected AS connected_calls"),
        percent("connected", "total").alias("connect_rate"),
        round_exact(F.col("hours"), 1).alias("total_hours"),
        "positive",
        "negative",
        "other",
        "disposed",
        percent("disposed", "connected").alias("efficiency_rate"),
        "listen_count",
        percent("listen_count", "connected").alias("listen_rate"),
        "companies_count",
    )


def compute_breakdowns(rollup: DataFrame, sections: Sequence[str]) -> DataFrame:
    """Compute the requested :data:`BREAKDOWNS` in one pass, with positions and metrics.

    Each section excludes rows where its column is null. Entries that are not ``shown`` sort last.

    Language is detected only after a call connects, so a per-language connect rate is meaningless.
    For languages, ``conn_pct`` is the share of all connected calls instead.
    """
    specs = {name: BREAKDOWNS[name] for name in sections}
    key, section = F.col("key"), F.col("section")

    def build_section_case(get_expr: Callable[[Breakdown], Column]) -> Column:
        return F.coalesce(
            *[F.when(section == name, get_expr(spec)) for name, spec in specs.items()]
        )

    stack_args = ", ".join(
        f"'{name}', string({spec.column})" for name, spec in specs.items()
    )
    counter_columns = [name for name in (*COUNTERS, "lines") if name in rollup.columns]
    unpivoted = rollup.selectExpr(
        f"stack({len(specs)}, {stack_args}) AS (section, key)", *counter_columns
    )
    entries = sum_deltas(
        unpivoted.where("key IS NOT NULL"), "section", "key"
    ).withColumns(
        {
            "shown": build_section_case(lambda spec: F.expr(spec.shown)),
            "label": build_section_case(lambda spec: spec.label(key)),
            "rank": build_section_case(lambda spec: spec.rank(key)),
        }
    )
    entries = numbered(entries, [F.desc("shown"), "rank", "key"], section="section")
    connect_denominator = F.col("total")
    if "language" in specs:
        total_connected = (
            entries.where(section == "language").selectExpr("sum(connected)").scalar()
        )
        connect_denominator = F.when(section == "language", total_connected).otherwise(
            connect_denominator
        )
    return with_metrics(
        entries.withColumn("connect_base", connect_denominator), "connect_base"
    )


def filter_valid_dates(rollup: DataFrame) -> DataFrame:
    """Keep rows with a valid ``call_date``."""
    return filter_without_pushdown(rollup, "call_date IS NOT NULL")


def build_company_date_series(rollup: DataFrame) -> DataFrame:
    """Return each tenant's metrics by valid date, earliest first."""
    return _build_series(filter_valid_dates(rollup), BREAKDOWNS["date"])


def build_company_hour_series(valid_date_rollup: DataFrame) -> DataFrame:
    """Return each tenant's metrics by hour label in time order, with unparseable labels last."""
    return _build_series(
        valid_date_rollup.where("hour_label <> ''"), BREAKDOWNS["hour"]
    )


def _build_series(rollup: DataFrame, axis: Breakdown) -> DataFrame:
    key = F.col(axis.column)
    tenant_window = Window.partitionBy("tenant").orderBy(axis.rank(key), key)
    points = sum_deltas(rollup, "tenant", axis.column).withColumns(
        {
            "label": axis.label(key),
            "position": F.row_number().over(tenant_window),
            "duration_h": seconds_to_hours(F.col("duration_sec")),
        }
    )
    return points.selectExpr(
        "tenant", axis.column, "label", "position", *SERIES_METRICS
    )
