"""The call analytics jobs: initial build, hourly refresh, tenant reset and dashboard rebuild.

Their store holds the hourly ``rollup``, its dashboard aggregates (``margins``), the ``checkpoints``
with their ``done_ids``, the recent ``counted_executions``, the last run's ``outcomes``, the
``dashboard`` and the ``company_pages``. A run writes increments, ID lists and pages only for
changed tenants. Tables rewritten in full have one small row per tenant or recent execution.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtally.operators import dashboard
from dialtally.operators.checkpoints import MAX_RETAINED_EXECUTION_IDS
from dialtally.operators.increments import LOOKBACK, Increment, is_stored_by
from dialtally.operators.rollup import join_tenants, stored_rollup
from dialtally.operators.sessions import clean_calls
from dialtally.parallel import run_concurrently
from dialtally.plans.runs import RunMarker
from dialtally.schemas import TABLE_SCHEMAS
from dialtally.session import materialize, create_empty_df
from dialtally.sinks.checkpoint_store import CHECKPOINTS, DONE_IDS, write_checkpoints
from dialtally.sinks.company_pages import FOLDER_DIGITS
from dialtally.sinks.dashboard_document import publish_dashboard, write_dashboard
from dialtally.sinks.pages import TENANTS_PER_PAGE
from dialtally.sinks.rollup_store import (
    MARGINS,
    ROLLUP,
    add_to_rollup,
    apply_rollup_correction,
    replace_rollup,
    take_over_rollup,
)
from dialtally.sinks.store import Snapshot, SnapshotTransform, Store
from dialtally.sources.rollup_csv import parse_rollup_rows
from dialtally.sources.tables import Tables
from dialtally.vocabulary import Vocabulary

COUNTED_EXECUTIONS = "counted_executions"
OUTCOMES = "outcomes"
CALLS_COUNTED_MARKER = RunMarker("calls_counted_at")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CallRules:
    """Configuration for selecting, parsing and publishing calls.

    A ``gapless`` run ignores executions and processes each tenant's calls stored after its last run
    and up to this one. It neither misses calls added to old executions nor double-counts calls.
    Unless it reads an archive, it assumes that ``created_at`` is never backdated.
    """

    lenient: bool = False
    gapless: bool = False
    # How long after its creation an unprocessed execution remains eligible.
    lookback: timedelta = LOOKBACK
    # Maximum execution IDs per checkpoint. IDs within the lookback window are tracked regardless.
    kept_ids: int = MAX_RETAINED_EXECUTION_IDS
    page_size: int = TENANTS_PER_PAGE
    # Number of hex digits in company page directory names.
    folder_digits: int = FOLDER_DIGITS


STANDARD_RULES = CallRules()


@dataclass(frozen=True)
class Progress:
    """Checkpoint state from previous runs."""

    checkpoints: DataFrame
    # The checkpoints' execution ID lists, which a store keeps in a separate table.
    lists: DataFrame | None = None
    # All processed executions in the lookback window, including those beyond the ID list limit.
    counted: DataFrame | None = None

    @classmethod
    def load(cls, source: Tables, saved: Snapshot) -> Progress:
        """Load saved progress. A new store falls back to the source's ``call_checkpoints``."""
        checkpoints, id_lists, counted_executions = (
            saved.read(name) if name in saved else None
            for name in (CHECKPOINTS, DONE_IDS, COUNTED_EXECUTIONS)
        )
        if checkpoints is None:
            checkpoints = source.optional("call_checkpoints")
        archived = source.archived("call_sessions")
        if archived is None or archived.identity != saved.notes.get("archive"):
            checkpoints = checkpoints.drop("last_load")
        return cls(
            checkpoints,
            checkpoints if id_lists is None else id_lists,
            counted_executions,
        )


def read_current_rollup(source: Tables, saved: Snapshot) -> DataFrame:
    """Read the stored rollup increments. A new store falls back to the source's rollup rows."""
    return (
        saved.read(ROLLUP)
        if ROLLUP in saved
        else parse_rollup_rows(source.optional("stored_rollup"))
    )


def refresh_calls(
    source: Tables, state: Store, run_time: datetime, rules: CallRules = STANDARD_RULES
) -> Snapshot:
    """Process calls as in :func:`count_new_calls` and republish the dashboard even if none are new.

    The dashboard is written concurrently with the checkpoints and committed separately afterwards.
    """
    dashboard_step = partial(draw_dashboard, source, run_time, rules)
    return _count(source, state.current(), run_time, rules, dashboard_step).commit()


def count_new_calls(
    source: Tables, state: Store, run_time: datetime, rules: CallRules = STANDARD_RULES
) -> Snapshot:
    """Add new calls as of ``run_time`` to the rollup and save progress.

    Counters and checkpoints are committed atomically, and rerunning a committed run time is a
    no-op, so an interrupted run is safe to retry. A tenant whose read fails is recorded in
    ``outcomes``, keeps its checkpoint and is retried on the next run.
    """
    return _count(source, state.current(), run_time, rules)


def build_calls(
    source: Tables, output: Store, run_time: datetime, rules: CallRules = STANDARD_RULES
) -> Snapshot:
    """Aggregate the selected tenants' full history, replacing the store's existing contents."""
    empty_progress = Progress(
        create_empty_df(source.spark, TABLE_SCHEMAS["call_checkpoints"])
    )
    run = _RunContext.read(source, empty_progress, run_time, rules)
    dashboard_step = partial(draw_dashboard, source, run_time, rules)
    return _run_full_rebuild(run, output.current(), dashboard_step).commit()


def reset_tenants(
    source: Tables,
    state: Store,
    run_time: datetime,
    rules: CallRules = STANDARD_RULES,
    *,
    also: Sequence[str] = (),
    checkpoints: DataFrame | None = None,
) -> Snapshot:
    """Recompute the rollup rows of selected tenants that have no checkpoint, and republish.

    After losing checkpoints, run this before the next refresh, which would otherwise double-count
    these tenants' history. Selected tenants listed in ``also``, or missing from ``checkpoints`` if
    provided, are recomputed even if they have a stored checkpoint. Other tenants, and those whose
    read fails, are left unchanged.
    """
    saved = state.current()
    progress = Progress.load(source, saved)
    valid_checkpoints = progress.checkpoints.where(~F.col("tenant").isin(*also))
    if checkpoints is not None:
        valid_checkpoints = valid_checkpoints.join(checkpoints, "tenant", "left_semi")
    reset_progress = replace(progress, checkpoints=valid_checkpoints)
    run, saved = run_concurrently(
        source.spark,
        partial(
            _RunContext.read,
            source,
            reset_progress,
            run_time,
            rules,
            only_first_runs=True,
        ),
        partial(take_over_rollup, read_current_rollup(source, saved), saved),
    )
    target_tenants = run.increment.without(run.failures).modes.select("tenant")
    # Unchanged tenants must retain their checkpoints, or the next refresh would double-count them.
    retained_checkpoints = progress.checkpoints.join(
        target_tenants, "tenant", "left_anti"
    )
    run = replace(
        run, increment=replace(run.increment, checkpoints=retained_checkpoints)
    )

    def apply_correction(base: Snapshot) -> Snapshot:
        existing_rollup = join_tenants(base.read(ROLLUP), target_tenants, "left_semi")
        return draw_dashboard(
            source,
            run_time,
            rules,
            apply_rollup_correction(existing_rollup, run.rollup, base),
        )

    return saved.together(
        apply_correction, partial(run.save_progress, run.rollup)
    ).commit()


def republish(
    source: Tables, state: Store, run_time: datetime, rules: CallRules = STANDARD_RULES
) -> Snapshot:
    """Publish the dashboard from the current rollup. A new store imports the source's rollup."""
    saved = state.current()
    saved = take_over_rollup(read_current_rollup(source, saved), saved)
    return draw_dashboard(source, run_time, rules, saved).commit()


def draw_dashboard(
    source: Tables, run_time: datetime, rules: CallRules, saved: Snapshot
) -> Snapshot:
    """Update the dashboard from the snapshot's rollup, without committing."""
    layout = rules.page_size, rules.folder_digits
    return write_dashboard(
        saved, saved.read(MARGINS), source.vocabulary, run_time, *layout
    )


def rebuild_dashboard(
    rollup: DataFrame,
    vocabulary: Vocabulary,
    output: Store,
    run_time: datetime,
    page_size: int = TENANTS_PER_PAGE,
) -> Snapshot:
    """Publish the dashboard from a stored rollup, without reading call records."""
    aggregates = materialize(dashboard.aggregate_grouping_sets(rollup))
    return publish_dashboard(aggregates, vocabulary, output, run_time, page_size)


def build_run_report(saved: Snapshot) -> DataFrame:
    """Report each selected tenant's last run outcome, ``last_time`` and ``stored_total``."""
    companies = saved.read(MARGINS).where("margin = 'company'")
    totals = companies.groupBy("tenant").agg(F.expr("sum(total) AS stored_total"))
    return (
        saved.read(OUTCOMES)
        .join(saved.read(CHECKPOINTS).select("tenant", "last_time"), "tenant", "left")
        .join(totals, "tenant", "left")
        .fillna(0, ["stored_total"])
    )


@dataclass(frozen=True)
class _RunContext:
    """Data read from the source for a single run."""

    rules: CallRules
    increment: Increment
    failures: DataFrame
    # Materialized, except in a full rebuild, which writes the history directly to the store.
    rollup: DataFrame
    # ID of the archive that the calls were read from, if any.
    archive: str | None

    @classmethod
    def read(
        cls,
        source: Tables,
        progress: Progress,
        run_time: datetime,
        rules: CallRules,
        *,
        only_first_runs: bool = False,
    ) -> _RunContext:
        def aggregate_sessions(sessions: DataFrame) -> DataFrame:
            calls = clean_calls(sessions, source.vocabulary, lenient=rules.lenient)
            return stored_rollup(calls, lenient=rules.lenient)

        executions = source.fetch("executions")
        increment = Increment.find(
            source["tenants"],
            progress.checkpoints,
            executions.rows,
            run_time,
            rules.lookback,
            by_time_only=rules.gapless,
            counted=progress.counted,
            lists=progress.lists,
        )
        if only_first_runs:
            increment = increment.only_first_runs()
        sessions = source.fetch("call_sessions", increment.source_filters())
        if rules.gapless:
            sessions = sessions._replace(
                rows=sessions.rows.where(is_stored_by(run_time))
            )
        if archived := sessions.archived:
            increment = replace(increment, last_load=archived.last_load)
        failures = executions.failures.union(sessions.failures)
        readable_increment = increment.without(failures)
        if increment.starts_over and not only_first_runs:
            # Every selected tenant is read in full, so tenants can be filtered after aggregation.
            unfiltered_rollup = aggregate_sessions(sessions.rows)
            rollup = join_tenants(
                unfiltered_rollup,
                readable_increment.modes.select("tenant"),
                "left_semi",
            )
        else:
            is_repeatable = source.is_repeatable("call_sessions")
            new_sessions = readable_increment.pick(
                sessions.rows, sessions.pruning, repeatable=is_repeatable
            )
            if archived:
                new_sessions = readable_increment.with_stragglers(
                    new_sessions, lambda load: archived.rows(after_load=load)
                )
            rollup = materialize(aggregate_sessions(new_sessions))
        return cls(rules, increment, failures, rollup, archived and archived.identity)

    def save_progress(self, written_rollup: DataFrame, saved: Snapshot) -> Snapshot:
        increment = self.increment
        max_retained_ids = self.rules.kept_ids
        saved = saved.write(OUTCOMES, increment.outcomes(written_rollup, self.failures))
        outcomes = saved.read(OUTCOMES)
        return saved.together(
            partial(write_checkpoints, increment, outcomes, max_retained_ids),
            lambda base: base.write(
                COUNTED_EXECUTIONS, increment.counted_after(outcomes)
            ),
        ).noting(archive=self.archive)

    def commit(self, written_rollup: DataFrame, saved: Snapshot) -> Snapshot:
        return CALLS_COUNTED_MARKER.commit(
            self.save_progress(written_rollup, saved), self.increment.run_time
        )


def _count(
    source: Tables,
    saved: Snapshot,
    run_time: datetime,
    rules: CallRules,
    *concurrent_steps: SnapshotTransform,
) -> Snapshot:
    """Count new calls and commit. ``concurrent_steps`` see the new counters but stay uncommitted."""
    if CALLS_COUNTED_MARKER.reached(saved, run_time):
        return saved.together(*concurrent_steps)
    run, saved = run_concurrently(
        source.spark,
        lambda: _RunContext.read(source, Progress.load(source, saved), run_time, rules),
        lambda: take_over_rollup(read_current_rollup(source, saved), saved),
    )
    if run.increment.starts_over:
        log.info("no selected tenant has a checkpoint; the rollup is built afresh")
        return _run_full_rebuild(run, saved, *concurrent_steps)
    return add_to_rollup(run.rollup, saved).together(
        partial(run.commit, run.rollup), *concurrent_steps
    )


def _run_full_rebuild(
    run: _RunContext, saved: Snapshot, *concurrent_steps: SnapshotTransform
) -> Snapshot:
    updated_snapshot = replace_rollup(run.rollup, saved)
    return updated_snapshot.together(
        partial(run.commit, updated_snapshot.read(ROLLUP)), *concurrent_steps
    )
