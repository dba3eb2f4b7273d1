"""Incremental read planning and checkpoint updates for the hourly refresh.

Calls are uploaded in batches called executions. A checkpoint holds a tenant's watermark (the time
of its last successful run) and its processed executions. Each selected tenant uses one read mode:

``first_run``
    The tenant has no checkpoint: read all of its calls.
``new_executions``
    The tenant has recent unprocessed executions: read only their calls, regardless of age.
``late_sessions``
    Otherwise: read the calls stored since the tenant's last run.

An archive lags behind its source. A late-archived call (*straggler*) was stored by the time of a
tenant's last run but archived after it. These are identified by load number and read in any mode.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dialtally.functions.clock import as_utc, timestamp_literal, utc_date
from dialtally.operators.checkpoints import (
    EXECUTION_KEYS,
    MAX_RETAINED_EXECUTION_IDS,
    advance_watermarks,
    extend_id_lists,
    deduplicate_executions,
    explode_execution_ids,
    get_watermarks,
    of_tenants,
    join_id_lists,
)
from dialtally.operators.pruning import NO_PRUNING, Pruning
from dialtally.operators.scaling import (
    Lookup,
    with_pushdown_barrier,
    semi_join_by_keys,
    apply_bloom_filter,
    spread_join,
    in_range,
)
from dialtally.operators.sessions import CALL_KEYS
from dialtally.operators.tenants import get_selected_tenants
from dialtally.session import fits_broadcast, materialize

LOOKBACK = timedelta(hours=72)

# Tenants that need a similar range of calls share a scan. Those whose last run predates the
# lookback window use a separate backlog scan, so they do not widen the scan for other tenants.
_MODE_BY_SCAN = {
    "history": "first_run",
    "executions": "new_executions",
    "latest": "late_sessions",
    "backlog": "late_sessions",
}


def is_stored_by(run_time: datetime) -> Column:
    """Return a predicate for calls stored by ``run_time``. A null ``created_at`` always matches."""
    return F.isnull("created_at") | (F.col("created_at") <= timestamp_literal(run_time))


@dataclass(frozen=True)
class Increment:
    """The plan for one incremental refresh."""

    run_time: datetime
    checkpoints: DataFrame
    # Each tenant's done_ids. May include superseded lists, since their IDs were also processed.
    lists: DataFrame
    executions: DataFrame
    # The last_time, mode and scan of each selected tenant.
    modes: DataFrame
    # Executions in the lookback window, with created_at and an already-processed flag (counted).
    recent: DataFrame
    # Bounds of each active scan: earliest last_time, tenant range and new execution ID range.
    extents: Mapping[str, Row]
    # The latest load number visible to this run, when reading from an archive.
    last_load: int | None = None

    @classmethod
    def find(
        cls,
        tenants: DataFrame,
        checkpoints: DataFrame,
        executions: DataFrame,
        run_time: datetime,
        lookback: timedelta = LOOKBACK,
        *,
        by_time_only: bool = False,
        counted: DataFrame | None = None,
        lists: DataFrame | None = None,
    ) -> Increment:
        """Determine each selected tenant's read mode without reading calls or old executions.

        With ``by_time_only``, new executions are still recorded but do not affect the mode.
        ``counted`` is the previous run's :meth:`counted_after` result. Pass ``lists`` when the
        ``done_ids`` are stored separately from the checkpoints.
        """
        lookback_start = timestamp_literal(as_utc(run_time) - lookback)
        lists = checkpoints if lists is None else lists
        recent_executions = materialize(
            _get_recent_executions(executions, lists, counted, lookback_start)
        )
        id_ranges = (
            recent_executions.where("NOT counted")
            .groupBy("tenant")
            .agg(*_min_max_aggregates("execution_id"))
        )
        watermarks = checkpoints.select("tenant", "last_time")
        tenant_state = get_selected_tenants(tenants).join(watermarks, "tenant", "left")
        tenant_state = tenant_state.join(id_ranges, "tenant", "left").withColumn(
            "horizon", lookback_start
        )
        modes = materialize(
            tenant_state.selectExpr(
                "* EXCEPT (horizon)",
                f"""CASE WHEN last_time IS NULL THEN 'first_run'
                         WHEN low_execution_id IS NULL OR {by_time_only} THEN 'late_sessions'
                         ELSE 'new_executions' END AS mode""",
                """CASE mode WHEN 'first_run' THEN 'history'
                             WHEN 'new_executions' THEN 'executions'
                             ELSE if(last_time > horizon, 'latest', 'backlog') END AS scan""",
            )
        )
        extents = modes.groupBy("scan").agg(
            F.expr("unix_micros(min(last_time)) AS since"),
            F.expr("min(low_execution_id) AS low_id"),
            F.expr("max(high_execution_id) AS high_id"),
            *_min_max_aggregates("tenant"),
        )
        extents_by_scan = {row.scan: row for row in extents.collect()}
        modes = modes.select("tenant", "last_time", "mode", "scan")
        return cls(
            run_time,
            checkpoints,
            lists,
            executions,
            modes,
            recent_executions,
            extents_by_scan,
        )

    @property
    def starts_over(self) -> bool:
        """Whether this is a full load, meaning that no selected tenant has a checkpoint."""
        return set(self.extents) <= {"history"}

    def without(self, tenants: DataFrame) -> Increment:
        """Return a copy of the plan that excludes ``tenants``, deferring them to a later run."""
        return replace(self, modes=self.modes.join(tenants, "tenant", "left_anti"))

    def only_first_runs(self) -> Increment:
        """Return a copy of the plan restricted to tenants without a checkpoint."""
        extents = {
            scan: extent for scan, extent in self.extents.items() if scan == "history"
        }
        return replace(
            self, modes=self.modes.where("mode = 'first_run'"), extents=extents
        )

    def source_filters(self) -> list[Column]:
        """Return pushdown predicates on literals. Every selected call matches at least one.

        Any source can apply them to its file statistics or indexes, but they only filter tenants
        and executions by range. An archive locates them exactly via the pruning in :meth:`pick`.
        """
        return [self._bound(scan) for scan in self.extents] or [F.lit(False)]

    def new_executions(self, tenants: DataFrame) -> DataFrame:
        """Return the distinct executions this run processes for the given (tenant, mode) rows.

        The result includes ``created_at`` and a ``first_run`` flag.
        """
        unprocessed = self._uncounted(tenants.where("mode <> 'first_run'"))
        unprocessed = unprocessed.withColumn("first_run", F.lit(False))
        first_runs = tenants.where("mode = 'first_run'")
        if "history" not in self.extents or first_runs.isEmpty():
            return unprocessed
        history = deduplicate_executions(of_tenants(self.executions, first_runs))
        return unprocessed.unionByName(history.withColumn("first_run", F.lit(True)))

    def pick(
        self,
        sessions: DataFrame,
        pruning: Pruning = NO_PRUNING,
        *,
        repeatable: bool = False,
    ) -> DataFrame:
        """Select the calls to process in this refresh, tagged with their tenant's ``mode``.

        Set ``repeatable`` if every read returns the same calls. When the tenants or executions are
        too large to broadcast, this allows an initial key-only read that avoids shuffling the calls.
        """
        if not self.extents:
            return sessions.limit(0).withColumn("mode", F.lit(""))
        tenant_scans = _with_since_date(self.modes.where("scan <> 'executions'"))
        requested_keys = pruning.having_rows(tenant_scans).select(
            "scan", "tenant", "last_time"
        )
        new_executions = self._uncounted(self.modes.where("scan = 'executions'"))
        requested_keys = requested_keys.unionByName(
            new_executions.selectExpr("'executions' AS scan", *EXECUTION_KEYS),
            allowMissingColumns=True,
        )
        lookup = Lookup.of(requested_keys)
        scan_results = [
            _filter_requested_calls(
                scan,
                self._candidates(scan, sessions, pruning),
                lookup.where(F.col("scan") == scan),
                repeatable=repeatable,
            ).withColumn("mode", F.lit(_MODE_BY_SCAN[scan]))
            for scan in self.extents
        ]
        # The pushdown barrier lets downstream expressions compile once instead of once per scan.
        return reduce(DataFrame.union, scan_results).withColumn(
            "mode", with_pushdown_barrier(F.col("mode"))
        )

    def with_stragglers(
        self, selected_calls: DataFrame, read_loads_after: Callable[[int], DataFrame]
    ) -> DataFrame:
        """Add late-archived calls to the :meth:`pick` result, skipping loads all tenants have read."""
        if "last_load" not in self.checkpoints.columns:
            return selected_calls
        watermarks = get_watermarks(self.checkpoints).join(
            self.modes, "tenant", "left_semi"
        )
        min_last_load = watermarks.agg(F.min("last_load")).first()[0]
        if min_last_load in (None, self.last_load):
            return selected_calls
        late_calls = spread_join(
            read_loads_after(min_last_load),
            watermarks,
            ["tenant"],
            "left_semi",
            spread_by=CALL_KEYS,
            condition="load_number > last_load AND (created_at > last_time) IS NOT TRUE",
        )
        new_executions = self._uncounted(
            self.modes.where("scan = 'executions'")
        ).select(*EXECUTION_KEYS)
        missed_calls = spread_join(
            late_calls, new_executions, EXECUTION_KEYS, "left_anti", spread_by=CALL_KEYS
        )
        return selected_calls.unionByName(
            missed_calls.withColumn("mode", F.lit("late_sessions"))
        )

    def fresh_or_picked(
        self, sessions: DataFrame, pruning: Pruning = NO_PRUNING
    ) -> DataFrame:
        """Return checkpointed tenants' calls stored after ``last_time`` or flagged as ``picked``."""
        resumed_tenants = self.modes.where("mode <> 'first_run'")
        min_watermark = resumed_tenants.selectExpr("min(last_time)").scalar()
        new_calls = sessions.where(F.col("created_at") > min_watermark)
        candidates = pruning.of_tenants(new_calls, _with_since_date(resumed_tenants))
        candidates = candidates.withColumn("if_fresh", F.lit(True))
        if "executions" in self.extents:
            execution_calls = self._candidates("executions", sessions, pruning)
            candidates = candidates.union(
                execution_calls.withColumn("if_fresh", F.lit(False))
            )
        dedup_condition = "if_fresh = ((created_at > last_time) IS TRUE)"
        with_mode = spread_join(
            candidates,
            resumed_tenants,
            ["tenant"],
            spread_by=CALL_KEYS,
            condition=dedup_condition,
        )
        new_executions = self._uncounted(resumed_tenants).selectExpr(
            *EXECUTION_KEYS, "true AS is_new"
        )
        return spread_join(
            with_mode, new_executions, EXECUTION_KEYS, "left", spread_by=CALL_KEYS
        ).selectExpr(
            "* EXCEPT (is_new, if_fresh)",
            "if(mode = 'new_executions', is_new, created_at > last_time) IS TRUE AS picked",
        )

    def outcomes(self, added_counts: DataFrame, failures: DataFrame) -> DataFrame:
        """Return each selected tenant's run outcome, given the ``total`` calls added for it.

        A first run with no calls is marked ``retry``, as the history may not have arrived yet.
        """
        counts = added_counts.groupBy("tenant").agg(
            F.expr("sum(total) AS sessions_added")
        )
        errors = failures.groupBy("tenant").agg(F.expr("min(error) AS error"))
        return (
            self.modes.join(counts, "tenant", "left")
            .join(errors, "tenant", "left")
            .fillna(0, ["sessions_added"])
            .selectExpr(
                "tenant",
                "mode",
                "if(error IS NULL, sessions_added, 0) AS sessions_added",
                """CASE WHEN error IS NOT NULL THEN 'failed'
                        WHEN mode = 'first_run' AND sessions_added = 0 THEN 'retry'
                        ELSE 'done' END AS outcome""",
                "error",
            )
        )

    def advance(
        self, outcomes: DataFrame, kept_ids: int = MAX_RETAINED_EXECUTION_IDS
    ) -> DataFrame:
        """Return all post-run checkpoints, with ``advanced`` and the ``dropped_count`` of old IDs."""
        return join_id_lists(
            self.times_after(outcomes), self.extended(self.lists, outcomes, kept_ids)
        )

    def times_after(self, outcomes: DataFrame) -> DataFrame:
        """Return the post-run checkpoint watermarks, without the execution ID lists."""
        succeeded = outcomes.where("outcome = 'done'")
        return advance_watermarks(
            self.checkpoints, succeeded, self.run_time, self.last_load
        )

    def gained(self, outcomes: DataFrame) -> DataFrame:
        """Return the executions this run processed successfully, with their ``created_at``."""
        return self.new_executions(outcomes.where("outcome = 'done'")).drop("first_run")

    def extended(
        self, lists: DataFrame, outcomes: DataFrame, kept_ids: int
    ) -> DataFrame:
        """Add the newly processed IDs to ``lists``. A successful first run starts a new list."""
        first_runs = outcomes.where("outcome = 'done' AND mode = 'first_run'")
        retained_lists = lists.join(first_runs, "tenant", "left_anti")
        return extend_id_lists(
            retained_lists, self.gained(outcomes), self.executions, kept_ids
        )

    def counted_after(self, outcomes: DataFrame) -> DataFrame:
        """Return all executions in the lookback window processed as of this run, with no size cap."""
        newly_processed = self._uncounted(outcomes.where("outcome = 'done'"))
        return self.recent.where("counted").drop("counted").unionByName(newly_processed)

    def _uncounted(self, tenants: DataFrame) -> DataFrame:
        """Return the given tenants' unprocessed executions within the lookback window."""
        unprocessed = self.recent.where("NOT counted").drop("counted")
        if all(extent.low_id is None for extent in self.extents.values()):
            return unprocessed.limit(0)
        return unprocessed.join(tenants, "tenant", "left_semi")

    def _candidates(
        self, scan: str, sessions: DataFrame, pruning: Pruning
    ) -> DataFrame:
        """Return a scan's candidate calls after applying its bounds and pruning."""
        calls = sessions.where(self._bound(scan))
        tenants = self.modes.where(F.col("scan") == scan)
        if scan == "executions":
            return pruning.of_executions(calls, self._uncounted(tenants))
        if scan == "latest":
            return pruning.since(calls, utc_date(self._since(scan)))
        return pruning.of_tenants(calls, _with_since_date(tenants))

    def _since(self, scan: str) -> Column:
        return F.timestamp_micros(F.lit(self.extents[scan].since))

    def _bound(self, scan: str) -> Column:
        extent = self.extents[scan]
        if scan == "executions":
            return in_range("execution_id", extent.low_id, extent.high_id)
        in_tenant_range = in_range("tenant", extent.low_tenant, extent.high_tenant)
        if scan == "history":
            return in_tenant_range
        return in_tenant_range & (F.col("created_at") > self._since(scan))


def _get_recent_executions(
    executions: DataFrame,
    lists: DataFrame,
    counted: DataFrame | None,
    lookback_start: Column,
) -> DataFrame:
    candidates = executions.selectExpr(
        *EXECUTION_KEYS, "created_at", "false AS counted"
    )
    if counted is not None:
        candidates = candidates.unionByName(counted.withColumn("counted", F.lit(True)))
    candidates = candidates.where(F.col("created_at") > lookback_start)
    processed_ids = explode_execution_ids(lists)
    if not fits_broadcast(lists):
        # The ID lists extend far beyond the lookback window; prefilter to avoid shuffling old IDs.
        processed_ids = apply_bloom_filter(processed_ids, candidates, EXECUTION_KEYS)
    grouped = candidates.groupBy(*EXECUTION_KEYS)
    deduplicated = grouped.agg(
        F.expr("max(created_at) AS created_at"), F.expr("any(counted) AS counted")
    )
    key_matches = [
        F.col(name) == F.col(f"seen.{name}").outer() for name in EXECUTION_KEYS
    ]
    is_processed = (
        F.col("counted") | processed_ids.where(key_matches[0] & key_matches[1]).exists()
    )
    return deduplicated.alias("seen").select(
        *EXECUTION_KEYS, "created_at", is_processed.alias("counted")
    )


def _filter_requested_calls(
    scan: str, calls: DataFrame, lookup: Lookup, *, repeatable: bool
) -> DataFrame:
    """Filter a scan's calls to those requested by the tenants or executions in ``lookup``."""
    join_keys = EXECUTION_KEYS if scan == "executions" else ["tenant"]
    if lookup.small or not repeatable:
        return _filter_unprocessed_calls(calls, lookup, join_keys)
    if _MODE_BY_SCAN[scan] != "late_sessions":
        return semi_join_by_keys(calls, lookup, join_keys, spread_by=CALL_KEYS)
    # Deduplicate tenants so that none ends up in both branches of the union below.
    lookup = Lookup.of(
        lookup.rows.groupBy("tenant").agg(F.expr("min(last_time) AS last_time"))
    )
    # Tenants from the same run share a last_time, so a literal filter can replace the lookup.
    watermark_counts = lookup.rows.groupBy("last_time").count()
    [most_common_micros] = watermark_counts.selectExpr(
        "unix_micros(max_by(last_time, count))"
    ).first()
    watermark = F.timestamp_micros(F.lit(most_common_micros))
    new_calls = calls.where(F.col("created_at") > watermark)
    shares_watermark = F.col("last_time") == watermark
    matched_calls = semi_join_by_keys(
        new_calls, lookup.where(shares_watermark), join_keys, spread_by=CALL_KEYS
    )
    return matched_calls.union(
        _filter_unprocessed_calls(calls, lookup.where(~shares_watermark), join_keys)
    )


def _filter_unprocessed_calls(
    calls: DataFrame, lookup: Lookup, join_keys: list[str]
) -> DataFrame:
    is_unprocessed = "last_time IS NULL OR created_at > last_time"
    return spread_join(
        calls,
        lookup,
        join_keys,
        "left_semi",
        spread_by=CALL_KEYS,
        condition=is_unprocessed,
    )


def _with_since_date(tenants: DataFrame) -> DataFrame:
    return tenants.withColumn("since", utc_date(F.col("last_time")))


def _min_max_aggregates(column: str) -> list[Column]:
    return [
        F.expr(f"min({column}) AS low_{column}"),
        F.expr(f"max({column}) AS high_{column}"),
    ]
