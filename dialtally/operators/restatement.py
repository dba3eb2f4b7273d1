"""Restate a stored ledger with late-arriving and corrected charges.

The most recent days of a ledger are provisional when stored. Each nightly run therefore re-reads
every billed tenant and channel after a cutoff a few days before its latest active day, and applies
one of three actions:

``replace``
    The source returned documents. They overwrite the stored days after the cutoff.
``keep``
    The source returned no documents, which is more likely an outage than a refund. Nothing changes.
``full``
    The ledger has no active day and hence no cutoff. The full history is added to it.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dialtally.functions.clock import timestamp_literal
from dialtally.operators.ledger import (
    ACCOUNT_KEYS,
    CHANNEL_MEASURES,
    LEDGER_KEYS,
    LEDGER_MONTH,
    MEASURES,
    expand_to_accounts,
    build_daily_ledger,
    with_ledger_coverage,
)
from dialtally.operators.ledger_months import TAIL_DAYS
from dialtally.operators.pruning import Pruning
from dialtally.operators.scaling import apply_bloom_filter, sum_columns, in_range
from dialtally.session import fits_broadcast, materialize

RESTATEMENT_WINDOW_DAYS = 3

# Compare field by field, as a document store does, so invalid dates can also fall after a cutoff.
_AFTER_CUTOFF = """
    cutoff IS NULL
    OR year > year(cutoff)
    OR year = year(cutoff) AND month > month(cutoff)
    OR year = year(cutoff) AND month = month(cutoff) AND day > day(cutoff)
"""


def find_cutoffs(
    tenants: DataFrame, ledger: DataFrame, lookback_days: int = RESTATEMENT_WINDOW_DAYS
) -> DataFrame:
    """Return each account's ``latest_active_date`` and ``cutoff`` from a condensed ledger."""
    latest = ledger.groupBy(*ACCOUNT_KEYS).agg(
        F.expr("max(last_active_date) AS latest_active_date")
    )
    accounts = expand_to_accounts(tenants).join(latest, ACCOUNT_KEYS, "left")
    return accounts.withColumn(
        "cutoff", F.date_sub("latest_active_date", lookback_days)
    )


class Scan(NamedTuple):
    """A subset of a channel's ``accounts`` and a static predicate for the documents they need."""

    kind: str
    channel: str
    accounts: Column
    documents: Column
    # Start date of the read, if all accounts in the scan share one.
    since: Column | None = None

    def narrow(self, df: DataFrame, cutoffs: DataFrame, pruning: Pruning) -> DataFrame:
        """Apply source-level pruning to skip the channel's documents this scan does not need."""
        if self.since is not None:
            return pruning.since(df, self.since)
        scan_cutoffs = cutoffs.where((F.col("channel") == self.channel) & self.accounts)
        return pruning.of_tenants(
            df, scan_cutoffs.selectExpr("tenant", "cutoff AS since")
        )


def plan_scans(cutoffs: DataFrame) -> list[Scan]:
    """Split each channel's accounts into scans so old cutoffs do not widen the read for the rest.

    Most accounts are ``current`` and are read from the month of the median cutoff. Accounts with
    an earlier cutoff (``dormant``) or no cutoff (``full``) get separate scans.
    """
    month_index = F.expr("year(cutoff) * 12 + month(cutoff) - 1 AS month")
    month_stats = cutoffs.groupBy("channel", month_index).agg(
        F.expr("count(*) AS accounts"),
        F.expr("min(tenant) AS low"),
        F.expr("max(tenant) AS high"),
    )
    month_stats, scans = month_stats.collect(), []
    for channel in CHANNEL_MEASURES:
        stats_by_month = {
            row.month: row for row in month_stats if row.channel == channel
        }
        if no_cutoff := stats_by_month.pop(None, None):
            scans.append(
                Scan(
                    "full",
                    channel,
                    F.isnull("cutoff"),
                    _tenant_range_filter([no_cutoff]),
                )
            )
        if not stats_by_month:
            continue
        months = sorted(stats_by_month)
        cumulative_counts = list(
            accumulate(stats_by_month[month].accounts for month in months)
        )
        median_month = months[
            bisect_right(cumulative_counts, cumulative_counts[-1] // 2)
        ]
        first_day = F.expr(
            f"make_date({median_month // 12}, {median_month % 12 + 1}, 1)"
        )
        is_current = F.col("cutoff") >= first_day
        scans.append(
            Scan(
                "current",
                channel,
                is_current,
                _from_month_filter(median_month),
                first_day,
            )
        )
        if dormant_stats := [
            stats_by_month[month] for month in months if month < median_month
        ]:
            document_filter = _from_month_filter(months[0]) & _tenant_range_filter(
                dormant_stats
            )
            scans.append(Scan("dormant", channel, ~is_current, document_filter))
    return scans


def _from_month_filter(months_since_year_zero: int) -> Column:
    year, month_offset = divmod(months_since_year_zero, 12)
    return F.expr(f"year > {year} OR year = {year} AND month > {month_offset}")


def _tenant_range_filter(ranges: Sequence[Row]) -> Column:
    return in_range(
        "tenant", min(row.low for row in ranges), max(row.high for row in ranges)
    )


def _prefilter_by_cutoffs(df: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Drop most unmatched rows with a Bloom filter if joining to the cutoffs needs a shuffle."""
    return (
        df if fits_broadcast(cutoffs) else apply_bloom_filter(df, cutoffs, ACCOUNT_KEYS)
    )


def _read_daily_charges(
    charges: DataFrame, cutoffs: DataFrame, scans: Sequence[Scan]
) -> DataFrame:
    """Return daily totals after the cutoffs, given at most one scan per channel.

    Aggregating before the join avoids skew from hot accounts. Scans with a long lookback drop other
    accounts' documents before aggregating, even if the cutoffs are too large to broadcast.
    """
    account_filter = document_filter = F.lit(False)
    for scan in scans:
        account_filter |= (F.col("channel") == scan.channel) & scan.accounts
        document_filter |= (F.col("channel") == scan.channel) & scan.documents
    charges = charges.where(document_filter)
    scan_cutoffs = cutoffs.where(account_filter)
    if any(scan.since is None for scan in scans):
        charges = _prefilter_by_cutoffs(charges, scan_cutoffs)
    by_day = charges.groupBy(*LEDGER_KEYS, "year", "month", "day")
    cutoff_lookup = scan_cutoffs.selectExpr(
        "tenant AS owner", "channel AS line", "cutoff"
    )
    join_condition = F.expr(f"tenant = owner AND channel = line AND ({_AFTER_CUTOFF})")
    daily_totals = by_day.agg(*sum_columns(*MEASURES, "documents"))
    return daily_totals.join(cutoff_lookup, join_condition, "left_semi").drop(
        "year", "month", "day"
    )


@dataclass(frozen=True)
class Restatement:
    """A stored ledger, its cutoffs, and the source charges after those cutoffs."""

    stored: DataFrame
    cutoffs: DataFrame
    # Daily totals. Invalid dates are kept as null, since their documents show the read succeeded.
    fetched: DataFrame
    # The (tenant, channel, error) of each failed read. These returned no documents.
    failures: DataFrame

    @classmethod
    def read(
        cls,
        stored: DataFrame,
        cutoffs: DataFrame,
        scans: Sequence[Scan],
        read_charges: Callable[[Sequence[Scan]], DataFrame],
        failures: DataFrame,
    ) -> Restatement:
        """Read and materialize the charges after the cutoffs so that all results are consistent."""
        kinds = sorted({"current", *(scan.kind for scan in scans)})
        scan_groups = ([scan for scan in scans if scan.kind == kind] for kind in kinds)
        daily_dfs = [
            _read_daily_charges(read_charges(group), cutoffs, group)
            for group in scan_groups
        ]
        return cls(
            stored, cutoffs, materialize(reduce(DataFrame.union, daily_dfs)), failures
        )

    def actions(self) -> DataFrame:
        """Return the cutoffs with the ``documents`` count, ``newest_day`` and ``action``."""
        fetch_stats = self.fetched.groupBy(*ACCOUNT_KEYS).agg(
            *sum_columns("documents"), F.expr("max(bill_date) AS newest_day")
        )
        return (
            self.cutoffs.join(fetch_stats, ACCOUNT_KEYS, "left")
            .fillna(0, ["documents"])
            .selectExpr(
                "*",
                """CASE WHEN cutoff IS NULL THEN 'full'
                        WHEN documents = 0 THEN 'keep'
                        ELSE 'replace' END AS action""",
            )
        )

    def outcomes(self) -> DataFrame:
        """Return each account's ``outcome``: its action, or ``failed`` with the ``error``."""
        outcome = "if(error IS NULL, action, 'failed') AS outcome"
        actions = self.actions().join(self.failures, ACCOUNT_KEYS, "left")
        return actions.selectExpr(
            *ACCOUNT_KEYS, "cutoff", "documents", outcome, "error"
        )

    def outline(self) -> DataFrame:
        """Return the actions with ``tail_days``, the number of stored days after each cutoff."""
        tail = self.stored.join(self.cutoffs, ACCOUNT_KEYS).where("bill_date > cutoff")
        tail_days = tail.groupBy(*ACCOUNT_KEYS).agg(F.expr("count(*) AS tail_days"))
        return (
            self.actions()
            .join(tail_days, ACCOUNT_KEYS, "left")
            .fillna(0, ["tail_days"])
            .select(
                *ACCOUNT_KEYS,
                "latest_active_date",
                "cutoff",
                "documents",
                "tail_days",
                "action",
            )
        )

    def ledger(self, *, guarded: bool = False) -> DataFrame:
        """Return the restated ledger. Settled days pass through without re-aggregation.

        If ``guarded``, only documents with valid dates can overwrite stored days, and a full read
        replaces the stored inactive days instead of adding to them.
        """
        columns = (*LEDGER_KEYS, *MEASURES)
        fetched = self._evidence(guarded)
        fetched_accounts = self.cutoffs.join(
            fetched, ACCOUNT_KEYS, "left_semi"
        ).selectExpr(*ACCOUNT_KEYS, "cutoff", "cutoff IS NULL AS read_in_full")
        stored = self.stored.join(fetched_accounts, ACCOUNT_KEYS, "left")
        settled = stored.where(
            "read_in_full IS NULL OR bill_date <= cutoff"
        ).selectExpr(*columns)
        updates = fetched.selectExpr(*columns)
        if not guarded:
            candidates = _prefilter_by_cutoffs(
                self.stored, self.cutoffs.where("cutoff IS NULL")
            )
            inactive_days = candidates.join(
                fetched_accounts.where("read_in_full"), ACCOUNT_KEYS
            )
            updates = build_daily_ledger(
                updates.union(inactive_days.selectExpr(*columns))
            )
        return settled.unionByName(updates)

    def changed_months(self, summary: DataFrame, *, guarded: bool = False) -> list[str]:
        """Return months with inserted, updated or deleted days, using the stored ledger's summary.

        A dormant account is re-read every night, but changes no month as long as its fetched days
        match the stored ones. A month whose tail does not extend back to the cutoff is treated as
        changed. The result is safe to collect because the calendar bounds the number of months.
        """
        compare_columns = [*LEDGER_KEYS, *MEASURES]
        fetched_accounts = self.cutoffs.join(
            self._evidence(guarded), ACCOUNT_KEYS, "left_semi"
        )
        tails = summary.join(fetched_accounts, ACCOUNT_KEYS).selectExpr(
            *ACCOUNT_KEYS,
            "cutoff",
            "inline(tail)",
            f"cutoff IS NULL AND NOT {guarded} AS added_to",
            f"""last_active_date IS NOT NULL
                AND (cutoff >= last_active_date - {TAIL_DAYS}) IS NOT TRUE AS too_short""",
        )
        combined = tails.where("cutoff IS NULL OR bill_date > cutoff").unionByName(
            self.fetched.where("bill_date IS NOT NULL"), allowMissingColumns=True
        )
        any_nonzero = " OR ".join(f"{name} <> 0" for name in MEASURES)
        is_changed = f"""any(too_short)
                      OR if(any(added_to), count(documents) > 0 AND ({any_nonzero}), count(*) = 1)"""
        diff = (
            combined.groupBy(*compare_columns)
            .agg(F.expr(is_changed).alias("changes"))
            .where("changes")
        )
        return diff.selectExpr(f"sort_array(collect_set({LEDGER_MONTH}))").first()[0]

    def progress(
        self, previous: DataFrame, ledger: DataFrame, run_time: datetime
    ) -> DataFrame:
        """Return the billing checkpoints for the new condensed ledger. No read depends on them.

        A channel's last date is updated only if documents with valid dates were fetched.
        """
        last_date_exprs = [
            f"""max(if(channel = '{channel}' AND newest_day IS NOT NULL,
                       greatest(newest_day, latest_active_date), NULL)) AS {channel}_reached"""
            for channel in CHANNEL_MEASURES
        ]
        tenants = self.actions().groupBy("tenant").agg(*map(F.expr, last_date_exprs))
        last_dates = previous.select("tenant", "call_last_date", "sms_last_date")
        updated = (
            with_ledger_coverage(tenants, ledger)
            .join(last_dates, "tenant", "left")
            .withColumn("last_run", timestamp_literal(run_time))
            .selectExpr(
                "tenant",
                "last_run",
                "call_days_cached",
                "sms_days_cached",
                "ifnull(call_reached, call_last_date) AS call_last_date",
                "ifnull(sms_reached, sms_last_date) AS sms_last_date",
            )
        )
        return updated.unionByName(previous.join(self.cutoffs, "tenant", "left_anti"))

    def _evidence(self, guarded: bool) -> DataFrame:
        return self.fetched.where("bill_date IS NOT NULL") if guarded else self.fetched
