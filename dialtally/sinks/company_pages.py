"""Per-company dashboard pages, re-rendered only when the company's metrics change.

A page is one JSON line with the ``tenant``, its render time (``drawn_at``), and the tenant's
``compDateData`` and ``compHourData`` entries. Long series are split into lines numbered by
``part``. Pages are partitioned into folders by the leading hex digits of the tenant name's MD5.

Stale pages are marked as due in the same commit as the change that invalidated them, so if a run
stops before publishing, the next run picks them up.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from hashlib import md5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtally.functions.clock import as_utc
from dialtally.operators import dashboard
from dialtally.operators.dashboard import SERIES_METRICS
from dialtally.operators.scaling import repartition_by_key, gathered_by, spread_join
from dialtally.sinks.pages import json_entry_expr, ordered_list
from dialtally.sinks.store import Snapshot

COMPANY_PAGES = "company_pages"
DUE_PAGES = "due_pages"

# Maps each series name to the field that holds a point's label.
SERIES = {"compDateData": "d", "compHourData": "h"}
POINTS_PER_PART = 2_000
FOLDER_DIGITS = 1

# Possible values of ``pages_due`` in the snapshot metadata.
_ALL, _LISTED, _NONE = "all", "listed", "none"


def invalidate_all_pages(saved: Snapshot) -> Snapshot:
    """Mark all pages as stale, so that the next publish drops and rebuilds them."""
    return saved.noting(pages_due=_ALL)


def mark_due(changed: DataFrame, saved: Snapshot) -> Snapshot:
    """Add the tenants in ``changed`` to those whose pages the next publish will render."""
    due_status = saved.notes.get("pages_due", _ALL)
    stale_tenants = changed.select("tenant")
    if due_status == _ALL:
        return saved
    if due_status == _LISTED:
        stale_tenants = stale_tenants.union(saved.read(DUE_PAGES))
    return saved.write(DUE_PAGES, stale_tenants.distinct()).noting(pages_due=_LISTED)


def write_due_pages(
    margins: DataFrame, run_time: datetime, saved: Snapshot, digits: int = FOLDER_DIGITS
) -> Snapshot:
    """Re-render stale pages, removing those of tenants that no longer have any rows.

    Other pages in the affected partitions are copied without a shuffle. All other partitions are
    left untouched.
    """
    due_status = saved.notes.get("pages_due", _ALL)
    partition_col = F.expr(f"left(md5(tenant), {digits})")
    if due_status == _ALL or saved.notes.get("page_digits") != digits:
        pages = _render_pages(margins, run_time, partition_col)
        saved = saved.write_parts(
            COMPANY_PAGES, pages, partition_col, file_format="json"
        )
    elif due_status == _LISTED:
        stale_tenants = saved.read(DUE_PAGES)
        point_keys = ["call_date", "hour_label"]
        [partitions] = stale_tenants.select(F.collect_set(partition_col)).first()
        tenant_margins = spread_join(
            margins, stale_tenants, ["tenant"], "left_semi", spread_by=point_keys
        )
        unchanged_pages = saved.read(COMPANY_PAGES, partitions).join(
            stale_tenants, "tenant", "left_anti"
        )
        pages = unchanged_pages.unionByName(
            _render_pages(tenant_margins, run_time, partition_col)
        )
        saved = saved.write_parts(
            COMPANY_PAGES, pages, partition_col, partitions, "json"
        )
    return saved.noting(pages_due=_NONE, page_digits=digits)


def read_page_points(
    snapshot: Snapshot, tenants: Sequence[str] | None = None
) -> DataFrame:
    """Read the data points of the published pages, optionally filtered to ``tenants``.

    When filtering, only those tenants' partitions are read. ``series`` is ``date`` or ``hour``.
    """
    if tenants is None:
        pages = snapshot.read(COMPANY_PAGES)
    else:
        digits = snapshot.notes["page_digits"]
        partitions = {md5(tenant.encode()).hexdigest()[:digits] for tenant in tenants}
        pages = snapshot.read(COMPANY_PAGES, partitions).where(
            F.col("tenant").isin(*tenants)
        )
    date_points, hour_points = (
        pages.selectExpr(
            "*", f"posexplode({field}[tenant]) AS (index, point)"
        ).selectExpr(
            "tenant",
            f"'{name}' AS series",
            f"int(part * {POINTS_PER_PART} + index + 1) AS position",
            "point.*",
            "timestamp(drawn_at) AS drawn_at",
        )
        for name, field in zip(("date", "hour"), SERIES, strict=True)
    )
    return date_points.union(hour_points).withColumnsRenamed(
        {"d": "label", "durationH": "duration_h"}
    )


def _render_pages(
    margins: DataFrame, run_time: datetime, partition_col: Column
) -> DataFrame:
    """Return one row per tenant and part, clustered by ``partition_col``."""
    # Margins are pre-aggregated, so one shuffle covers both merging and numbering the points.
    margins = repartition_by_key(margins, "tenant")
    series_dfs = (
        dashboard.build_company_date_series(margins.where("margin = 'days'")),
        dashboard.build_company_hour_series(
            margins.where("margin = 'hours' AND dated")
        ),
    )
    date_points, hour_points = (
        df.selectExpr(
            "tenant",
            "position",
            f"{json_entry_expr(label_field, SERIES_METRICS)} AS {name}",
        )
        for (name, label_field), df in zip(SERIES.items(), series_dfs, strict=True)
    )
    all_points = date_points.unionByName(hour_points, allowMissingColumns=True)
    part_number = F.expr(f"(position - 1) DIV {POINTS_PER_PART} AS part")
    point_lists = all_points.groupBy("tenant", part_number).agg(
        *map(ordered_list, SERIES)
    )
    return point_lists.selectExpr(
        "tenant",
        "part",
        f"'{as_utc(run_time).isoformat()}' AS drawn_at",
        *(
            f"if(size({name}) = 0, map(), map(tenant, {name})) AS {name}"
            for name in SERIES
        ),
    ).transform(gathered_by, partition_col)
