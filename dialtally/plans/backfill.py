"""Backfill a date range to fix missed or double-counted calls without changing older history."""

from __future__ import annotations

import logging
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtally.functions.clock import timestamp_literal
from dialtally.operators.checkpoints import get_watermarks
from dialtally.operators.rollup import join_tenants, stored_rollup
from dialtally.operators.scaling import filter_without_pushdown, spread_join
from dialtally.operators.sessions import (
    CALL_KEYS,
    parse_measured_calls,
    with_dimensions,
)
from dialtally.operators.tenants import get_selected_tenants
from dialtally.plans.call_refresh import (
    STANDARD_RULES,
    CallRules,
    Progress,
    read_current_rollup,
    draw_dashboard,
)
from dialtally.session import materialize
from dialtally.sinks.checkpoint_store import CHECKPOINTS
from dialtally.sinks.rollup_store import (
    ROLLUP,
    apply_rollup_correction,
    take_over_rollup,
)
from dialtally.sinks.store import Snapshot, Store
from dialtally.sources.tables import Tables

BACKFILLED_TENANTS = "backfilled_tenants"

log = logging.getLogger(__name__)


def backfill_days(
    source: Tables,
    state: Store,
    start_date: date,
    end_date: date,
    run_time: datetime,
    rules: CallRules = STANDARD_RULES,
    *,
    tenants: DataFrame | None = None,
) -> Snapshot:
    """Recompute the rollup for an inclusive date range and republish the dashboard.

    Covers selected tenants that have a checkpoint, optionally restricted to ``tenants``, and their
    calls stored up to that checkpoint. Later calls are left to the refresh, so checkpoints do not
    advance. Tenants whose read fails keep their rows; ``backfilled_tenants`` lists the others.
    """
    if start_date > end_date:
        raise ValueError("the first day lies after the last")
    snapshot = state.current()
    checkpoints = Progress.load(source, snapshot).checkpoints
    selected_tenants = get_selected_tenants(source["tenants"])
    if tenants is not None:
        selected_tenants = selected_tenants.join(tenants, "tenant", "left_semi")
    sessions = source.fetch(
        "call_sessions", _build_source_filters(start_date, end_date, rules)
    )
    if failure_count := sessions.failures.count():
        log.warning("%d tenants cannot be read and are not recounted", failure_count)
    target_tenants = materialize(
        get_watermarks(checkpoints)
        .join(selected_tenants, "tenant", "left_semi")
        .join(sessions.failures, "tenant", "left_anti")
    )

    in_range = F.col("call_date").between(start_date, end_date)
    calls = parse_measured_calls(
        _filter_checkpointed_calls(sessions.rows, target_tenants),
        source.vocabulary,
        lenient=rules.lenient,
    )
    calls = with_dimensions(filter_without_pushdown(calls, in_range), source.vocabulary)
    recomputed_rollup = stored_rollup(calls, lenient=rules.lenient)

    snapshot = take_over_rollup(read_current_rollup(source, snapshot), snapshot).write(
        BACKFILLED_TENANTS, target_tenants
    )
    if CHECKPOINTS not in snapshot:
        snapshot = snapshot.write(CHECKPOINTS, checkpoints)
    existing_rollup = join_tenants(
        snapshot.read(ROLLUP).where(in_range),
        target_tenants.select("tenant"),
        "left_semi",
    )
    updated_snapshot = apply_rollup_correction(
        existing_rollup, recomputed_rollup, snapshot
    )
    return draw_dashboard(source, run_time, rules, updated_snapshot).commit()


def _filter_checkpointed_calls(
    sessions: DataFrame, checkpoints: DataFrame
) -> DataFrame:
    """Keep calls stored, and archived if applicable, as of their tenant's checkpoint."""
    join_condition = "created_at IS NULL OR created_at <= last_time"
    if "last_load" in checkpoints.columns and "load_number" in sessions.columns:
        join_condition = f"({join_condition}) AND (load_number > last_load) IS NOT TRUE"
    return spread_join(
        sessions,
        checkpoints,
        ["tenant"],
        "left_semi",
        spread_by=CALL_KEYS,
        condition=join_condition,
    )


def _build_source_filters(
    start_date: date, end_date: date, rules: CallRules
) -> list[Column]:
    """Build a filter per call date source: start time, then ``created_at``, then a default."""
    if rules.lenient:
        # Start times without zero padding cannot be compared lexicographically.
        return []
    start_ts = datetime.combine(start_date, time.min)
    end_ts = datetime.combine(end_date, time.max)
    return [
        F.col("call_info.StartTime").between(str(start_date), f"{end_date} 23:59:59"),
        F.col("created_at").between(
            timestamp_literal(start_ts), timestamp_literal(end_ts)
        ),
        F.isnull("created_at"),
    ]
