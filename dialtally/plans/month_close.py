"""Month-end close: reprocess a month's charges to catch changes too old for the nightly run."""

from __future__ import annotations

import logging
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtally.functions.calendar import reference_date
from dialtally.operators.ledger import (
    ACCOUNT_KEYS,
    CHANNEL_MEASURES,
    expand_to_accounts,
    union_charges,
    unpivot_channels,
    build_daily_ledger,
)
from dialtally.operators.ledger_months import count_day_changes
from dialtally.operators.tenants import get_billed_tenants
from dialtally.plans.billing_refresh import (
    STANDARD_RULES,
    BillingRules,
    compute_reported_periods,
    bootstrap_ledger,
    write_report,
)
from dialtally.session import materialize
from dialtally.sinks.billing_document import BILLING_DOCUMENT, published_costs
from dialtally.sinks.ledger_store import LEDGER, month_key, write_ledger
from dialtally.sinks.store import Snapshot, Store
from dialtally.sources.tables import Tables

MONTH_CLOSE = "month_close"

log = logging.getLogger(__name__)


def close_month(
    source: Tables,
    store: Store,
    month: date,
    run_time: datetime,
    rules: BillingRules = STANDARD_RULES,
) -> Snapshot:
    """Rebuild billed tenants' ledger rows for the month containing ``month``, and republish.

    An account keeps its stored rows if the source has none for that month or cannot be read. Only
    that month is rewritten. The ledger, its summary, the report and the ``month_close`` table,
    which records each account's outcome, are committed together.
    """
    snapshot = bootstrap_ledger(source, store.current())
    month_start = month.replace(day=1)
    tenants = get_billed_tenants(source["tenants"])
    months = [month_key(month_start)]
    charges = union_charges(
        *(_documents(source, channel, month_start) for channel in CHANNEL_MEASURES)
    )
    source_ledger = materialize(
        build_daily_ledger(charges).join(tenants, "tenant", "left_semi")
    )
    stored_ledger = snapshot.read(LEDGER, months)

    periods = compute_reported_periods(source, snapshot, reference_date(run_time))
    costs = unpivot_channels(
        periods.where("period_name = 'last_month_total'"), "cost", "cost_before"
    )
    outcomes = expand_to_accounts(tenants).join(
        count_day_changes(stored_ledger, source_ledger), ACCOUNT_KEYS, "left"
    )
    outcomes = outcomes.join(costs, ACCOUNT_KEYS).withColumn(
        "month_start", F.lit(month_start)
    )

    closed_ledger = stored_ledger.join(
        source_ledger, ACCOUNT_KEYS, "left_anti"
    ).unionByName(source_ledger)
    return (
        write_ledger(snapshot, closed_ledger, months)
        .together(
            lambda base: base.write(MONTH_CLOSE, outcomes),
            partial(write_report, source, run_time, rules),
        )
        .commit()
    )


def build_close_report(snapshot: Snapshot) -> DataFrame:
    """Report each billed account's close action and the change in last month's published cost."""
    read_costs = partial(
        published_costs, snapshot.store.spark, snapshot.paths(BILLING_DOCUMENT)
    )
    return (
        snapshot.read(MONTH_CLOSE)
        .join(
            unpivot_channels(read_costs("last_month_total"), "cost", "cost_after"),
            ACCOUNT_KEYS,
        )
        .join(
            unpivot_channels(read_costs("this_year"), "cost", "year_cost"), ACCOUNT_KEYS
        )
        .selectExpr(
            *ACCOUNT_KEYS,
            "if(days_added IS NULL, 'keep', 'replace') AS action",
            *(
                f"ifnull(days_{change}, 0) AS days_{change}"
                for change in ("added", "removed", "changed")
            ),
            "cost_before",
            "cost_after",
            "CAST(cost_after AS DECIMAL(35,2)) - cost_before AS adjustment",
            "year_cost",
        )
    )


def _documents(source: Tables, channel: str, month_start: date) -> DataFrame:
    month_filter = F.expr(f"year = {month_start.year} AND month = {month_start.month}")
    fetched = source.fetch(f"{channel}_billing", [month_filter])
    if failure_count := fetched.failures.count():
        log.warning(
            "the %s charges of %d tenants cannot be read and stay",
            channel,
            failure_count,
        )
    return fetched.pruning.since(fetched.rows, F.lit(month_start))
