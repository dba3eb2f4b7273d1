"""Run the jobs from a shell or a scheduler: ``python -m dialtally COMMAND --help``."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime, timedelta
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtally.functions.constants import typed_literal
from dialtally.plans import (
    archive_extracts,
    archive_load,
    arrival_refresh,
    backfill,
    billing_refresh,
    call_refresh,
    delivery,
    feed_ingest,
    intake,
    migration,
    month_close,
)
from dialtally.plans.billing_refresh import BillingRules
from dialtally.plans.call_refresh import CallRules
from dialtally.queries import archive, billing, calls, dashboard, insights, refresh
from dialtally.session import build_session
from dialtally.sinks.ledger_json import publish_ledger_json
from dialtally.sinks.ledger_store import LEDGER
from dialtally.sinks.rollup_csv import publish_rollup_csv
from dialtally.sinks.rollup_store import read_rollup
from dialtally.sinks.store import Snapshot, Store
from dialtally.sources import state_files
from dialtally.sources.archive import LAYOUTS, ArchivedTable
from dialtally.sources.databases import ExportedDatabases, mongodb_databases
from dialtally.sources.rollup_csv import read_cells
from dialtally.sources.tables import Tables
from dialtally.streaming.catalog import DEDUPLICATED_STREAMS, STREAMS

REPORTS = {
    name: query
    for module in (calls, dashboard, refresh, archive, billing, insights)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

# Files of earlier state that a new store can take over: option -> (table, reader).
_STATE_FILES = {
    "rollup-csv": ("stored_rollup", read_cells),
    "call-checkpoint-json": ("call_checkpoints", state_files.read_call_checkpoints),
    "ledger-json": ("stored_ledger", state_files.read_stored_ledger),
    "billing-checkpoint-json": (
        "billing_checkpoints",
        state_files.read_billing_checkpoints,
    ),
}

# The exit status of a run that was committed although some tenants could not be read.
EXIT_PARTIAL_FAILURE = 3

Command = Callable[[Tables, Store, Namespace], int | None]
Rules = TypeVar("Rules", CallRules, BillingRules)

log = logging.getLogger(__name__)


def refresh_calls(source: Tables, store: Store, options: Namespace) -> int:
    """Count the new calls and republish the dashboard. Meant to run hourly."""
    rules = _build_rules(CallRules, options)
    return _call_exit_status(
        call_refresh.refresh_calls(source, store, options.run_time, rules)
    )


def build_calls(source: Tables, store: Store, options: Namespace) -> int:
    """Count all calls afresh and publish the dashboard."""
    rules = _build_rules(CallRules, options)
    return _call_exit_status(
        call_refresh.build_calls(source, store, options.run_time, rules)
    )


def reset_tenants(source: Tables, store: Store, options: Namespace) -> int:
    """Recount the tenants that have lost their checkpoint, and any named; then republish."""
    rules = _build_rules(CallRules, options)
    saved = call_refresh.reset_tenants(
        source, store, options.run_time, rules, also=options.also
    )
    return _call_exit_status(saved)


def backfill_days(source: Tables, store: Store, options: Namespace) -> None:
    """Recount a range of days in the stored rollup, and republish the dashboard."""
    days = (options.first_day, options.last_day)
    rules = _build_rules(CallRules, options)
    backfill.backfill_days(source, store, *days, options.run_time, rules)


def load_archive(source: Tables, store: Store, options: Namespace) -> None:
    """Add the new files of calls and charges to the archive that --store names."""
    settings = {"up_to": options.up_to, "folders": _resolve_folders(options)}
    for table in archive_load.load_archive(source, store.folder, **settings):
        log.info("%s: %d loads", table.name, table.last_load)


def merge_archive(source: Tables, store: Store, options: Namespace) -> None:
    """Merge the small loads of the archive that --store names. Meant to run daily."""
    for table in map(archive_load.merge_loads, _open_archived_tables(store)):
        log.info(
            "%s: %d loads in %d folders", table.name, table.last_load, len(table.loads)
        )


def take_in(source: Tables, store: Store, options: Namespace) -> None:
    """Archive the new files of calls, and add them to an hourly rollup of all tenants."""
    intake.ingest_landing_files(
        source, _get_archive_path(source), store, _resolve_folders(options)
    )


def extract_tenants(source: Tables, store: Store, options: Namespace) -> None:
    """Copy these tenants' archived calls and charges to the new folder that --store names."""
    tenants = source.spark.tvf.explode(
        typed_literal(options.tenants, "ARRAY<STRING>")
    ).toDF("tenant")
    archive_extracts.extract_tenants(_get_archive_path(source), tenants, store.folder)


def fetch_calls(source: Tables, store: Store, options: Namespace) -> None:
    """Store the archived calls of some executions, with all their fields."""
    wanted = source.spark.read.parquet(options.executions)
    found = archive_extracts.fetch_calls(
        _get_archive_path(source), wanted, all_fields=True
    )
    store.publish("fetched_calls", found)


def import_checkpoints(source: Tables, store: Store, options: Namespace) -> None:
    """Give the call and billing stores the checkpoint files of a single-machine job."""
    stores = store, Store(source.spark, options.billing_store)
    migration.import_checkpoint_files(options.call_file, options.billing_file, *stores)


def deliver(source: Tables, store: Store, options: Namespace) -> None:
    """Copy the rollup as CSV and both documents to fixed names in a folder."""
    billed = Store(source.spark, options.billing_store).current()
    delivery.export_published_files(store.current(), billed, options.folder)


def refresh_by_arrival(source: Tables, store: Store, options: Namespace) -> None:
    """Count, by tenant and hour, the calls stored since the last run."""
    arrival_refresh.refresh_by_arrival(source, store, options.run_time)


def rebuild_dashboard(source: Tables, store: Store, options: Namespace) -> None:
    """Publish the dashboard from the stored rollup, reading no calls."""
    rollup = call_refresh.read_current_rollup(source, store.current())
    page_size = _build_rules(CallRules, options).page_size
    call_refresh.rebuild_dashboard(
        rollup, source.vocabulary, store, options.run_time, page_size
    )


def export_csv(source: Tables, store: Store, options: Namespace) -> None:
    """Publish the stored rollup as CSV."""
    publish_rollup_csv(read_rollup(store.current()), store)


def refresh_billing(source: Tables, store: Store, options: Namespace) -> int:
    """Restate the ledger and publish the billing report. Meant to run nightly."""
    rules = _build_rules(BillingRules, options)
    offline = options.offline
    saved = billing_refresh.refresh_billing(
        source, store, options.run_time, rules, offline=offline
    )
    return 0 if offline else _billing_exit_status(saved)


def build_billing(source: Tables, store: Store, options: Namespace) -> int:
    """Build the ledger afresh and publish the billing report."""
    rules = _build_rules(BillingRules, options)
    return _billing_exit_status(
        billing_refresh.build_billing(source, store, options.run_time, rules)
    )


def close_month(source: Tables, store: Store, options: Namespace) -> None:
    """Read all charges of one month again, and republish the billing report."""
    rules = _build_rules(BillingRules, options)
    month_close.close_month(source, store, options.month, options.run_time, rules)


def export_ledger(source: Tables, store: Store, options: Namespace) -> None:
    """Publish the stored ledger as one nested JSON object per tenant."""
    publish_ledger_json(store.current().read(LEDGER), store)


def ingest_feed(source: Tables, store: Store, options: Namespace) -> None:
    """Store the JSON feed as typed sessions and rejected messages."""
    feed_ingest.ingest_feed(source, store)


def stream(source: Tables, store: Store, options: Namespace) -> None:
    """Keep a table current from files as they arrive."""
    if options.remember and options.name not in DEDUPLICATED_STREAMS:
        raise SystemExit(
            f"--remember applies only to {' and '.join(DEDUPLICATED_STREAMS)}"
        )
    memory = {"remember": options.remember} if options.remember else {}
    STREAMS[options.name](source, store, options.every, **memory).awaitTermination()


def report(source: Tables, store: Store, options: Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables and store its result."""
    query = REPORTS[options.name]
    timed = "run_time" in inspect.signature(query).parameters
    rows = query(
        source.spark, options.input, **({"run_time": options.run_time} if timed else {})
    )
    store.publish(options.name, rows)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, then list the store's tables and where they are."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dialtally").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    store = Store(spark, options.store)
    status = (
        options.command(_source(spark, options), store, options)
        if options.command
        else None
    )
    saved = store.current()
    for name in saved.tables:
        print(name, *saved.paths(name))
    if not options.command:
        for holder in (store, *_open_archived_tables(store)):
            for path in holder.unused_paths():
                print("unused", path)
    return status or 0


def _build_rules(kind: type[Rules], options: Namespace) -> Rules:
    """The standard rules, changed by the options that were given."""
    given = {field.name: getattr(options, field.name, None) for field in fields(kind)}
    return kind(**{name: value for name, value in given.items() if value is not None})


def _call_exit_status(saved: Snapshot) -> int:
    return _exit_status(
        saved.read(call_refresh.OUTCOMES), "sessions_added", "calls added"
    )


def _billing_exit_status(saved: Snapshot) -> int:
    return _exit_status(
        saved.read(billing_refresh.BILLING_OUTCOMES), "documents", "documents read"
    )


def _exit_status(outcomes: DataFrame, counter: str, counted: str) -> int:
    """Log how a run ended for its tenants, and tell the scheduler whether any of them failed."""
    summary = (
        outcomes.groupBy("outcome")
        .agg(F.count_distinct("tenant"), F.sum(counter))
        .collect()
    )
    for row in summary:
        log.info("%s: %d tenants, %d %s", *row, counted)
    return (
        EXIT_PARTIAL_FAILURE if any(row.outcome == "failed" for row in summary) else 0
    )


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _resolve_folders(options: Namespace) -> archive_load.Folders:
    usual = (
        archive_load.BY_TENANT
        if options.by_tenant_only
        else archive_load.BY_PERIOD_AND_TENANT
    )
    return usual._replace(buckets=options.buckets or usual.buckets)


def _open_archived_tables(store: Store) -> list[ArchivedTable]:
    return [ArchivedTable.open(store.spark, store.folder, name) for name in LAYOUTS]


def _get_archive_path(source: Tables) -> str:
    if source.archive is None:
        raise SystemExit("name the archive with --archive")
    return source.archive


def _source(spark: SparkSession, options: Namespace) -> Tables:
    paths = {
        table: (getattr(options, table), read) for table, read in _STATE_FILES.values()
    }
    given = {table: read(spark, path) for table, (path, read) in paths.items() if path}
    tables = Tables(spark, options.input, options.format, given, options.archive)
    if options.mongodb is not None:
        return mongodb_databases(tables, options.mongodb or None)
    return (
        ExportedDatabases.from_folder(tables, options.export)
        if options.export
        else tables
    )


def _parser() -> ArgumentParser:
    common = ArgumentParser(add_help=False)
    common.add_argument("--store", required=True, help="folder for state and results")
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")
    paging = ArgumentParser(add_help=False)
    paging.add_argument(
        "--page-size", type=_positive, help="tenants per page of a document"
    )
    both_stores = ArgumentParser(add_help=False)
    both_stores.add_argument(
        "--billing-store", required=True, help="--store is that of the calls"
    )
    bucketing = ArgumentParser(add_help=False)
    bucketing.add_argument(
        "--buckets", type=_positive, help="tenant folders of a new archive"
    )
    bucketing.add_argument(
        "--by-tenant-only", action="store_true", help="no folders by time"
    )
    inputs = _input_options()
    call_rules = _call_options()

    parser = ArgumentParser(
        prog="dialtally", description="Call and billing analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command, *settings: ArgumentParser) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        parents = [common, inputs, *settings]
        subparser = commands.add_parser(name, parents=parents, help=command.__doc__)
        subparser.set_defaults(command=command)
        return subparser

    for command in (refresh_calls, build_calls):
        add(command, call_rules, paging)
    add(reset_tenants, call_rules, paging).add_argument(
        "--also",
        nargs="+",
        default=[],
        metavar="TENANT",
        help="recount despite a checkpoint",
    )
    recount = add(backfill_days, call_rules, paging)
    for name in ("first_day", "last_day"):
        recount.add_argument(name, type=date.fromisoformat, help="ISO date, included")
    takeover = add(import_checkpoints, both_stores)
    for name in ("call_file", "billing_file"):
        takeover.add_argument(
            name, help="JSON file of checkpoints, or a folder of them"
        )
    add(deliver, both_stores).add_argument(
        "folder", help="where readers fetch the files"
    )
    add(rebuild_dashboard, paging)
    nightly = add(refresh_billing, paging)
    nightly.add_argument("--offline", action="store_true", help="read no documents")
    nightly.add_argument(
        "--guarded", action="store_true", help="distrust future and idle days"
    )
    nightly.add_argument(
        "--restated-days", type=_positive, help="how many days are read again"
    )
    add(build_billing, paging)
    add(close_month, paging).add_argument("month", type=_month, help="such as 2024-04")
    for command in (
        export_csv,
        export_ledger,
        refresh_by_arrival,
        ingest_feed,
        merge_archive,
    ):
        add(command)
    add(load_archive, bucketing).add_argument(
        "--up-to",
        type=datetime.fromisoformat,
        help="hold back the calls stored after this time",
    )
    add(take_in, bucketing)
    add(extract_tenants).add_argument("tenants", nargs="+", metavar="TENANT")
    add(fetch_calls).add_argument(
        "executions", help="Parquet table of tenant and execution_id"
    )
    streaming = add(stream)
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument(
        "--every", help='keep running, with a batch every "5 minutes" or so'
    )
    streaming.add_argument(
        "--remember", help='expect repeats only within "30 days" or so'
    )
    add(report).add_argument(
        "name", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS)
    )
    status = commands.add_parser(
        "status", parents=[common], help="List used and unused folders."
    )
    status.set_defaults(command=None)
    return parser


def _input_options() -> ArgumentParser:
    inputs = ArgumentParser(add_help=False)
    inputs.add_argument("--input", help="folder of input tables")
    inputs.add_argument("--format", default="parquet", help="format of those tables")
    inputs.add_argument(
        "--archive", help="archive of calls and charges; INPUT/archive by default"
    )
    inputs.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="ISO time, in UTC unless it has an offset; give it again to repeat a stopped run",
    )
    databases = inputs.add_mutually_exclusive_group()
    databases.add_argument(
        "--export", help="folder of tenant databases exported as JSON lines"
    )
    databases.add_argument(
        "--mongodb",
        nargs="*",
        metavar="DATABASE",
        help="read these databases, or discover them",
    )
    for option, (table, _) in _STATE_FILES.items():
        inputs.add_argument(
            f"--{option}", dest=table, metavar="PATH", help="state to start from"
        )
    return inputs


def _call_options() -> ArgumentParser:
    rules = ArgumentParser(add_help=False)
    rules.add_argument("--lenient", action="store_true", help="parse calls forgivingly")
    rules.add_argument(
        "--gapless", action="store_true", help="pick calls by arrival time alone"
    )
    rules.add_argument(
        "--kept-ids", type=_positive, help="execution ids to remember per tenant"
    )
    rules.add_argument(
        "--folder-digits", type=_positive, help="in the names of page folders"
    )
    rules.add_argument(
        "--lookback",
        type=lambda hours: timedelta(hours=_positive(hours)),
        metavar="HOURS",
        help="how far back to look for uncounted executions",
    )
    return rules
