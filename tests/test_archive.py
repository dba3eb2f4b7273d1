"""Tests for exactly-once archive ingestion and for partition and row group pruning on read."""

import json
import os
import re
from datetime import date, timedelta
from hashlib import md5

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dialtally import Store, Tables
from dialtally.plans import archive_load
from dialtally.plans.archive_extracts import extract_tenants, fetch_calls
from dialtally.plans.archive_load import BY_PERIOD, BY_TENANT, load_archive, load_table
from dialtally.plans.billing_refresh import read_restatement
from dialtally.plans.call_refresh import count_new_calls, build_run_report
from dialtally.plans.intake import build_intake_report, ingest_landing_files
from dialtally.queries import refresh
from dialtally.session import materialize
from dialtally.sources.archive import EXECUTION_INDEX
from dialtally.sources.ledger_json import parse_ledgers
from tests.faults import stop_at_first_commit
from tests.rows import (
    append,
    call,
    call_bill,
    make_df,
    poll,
    make_stored_table,
    tenant,
    sorted_tuples,
    utc,
)
from tests.work import measuring

YESTERDAY = utc("2024-05-21 12:00")
NOON = utc("2024-05-22 12:00")
TENANTS = ["aardvark", *(f"m{number}" for number in range(8)), "zebra"]
DAYS = [str(date(2024, 5, 22) - timedelta(days=5 * i)) for i in range(12)]
BUSY_DAY = 800


def execution_id(tenant_name, day):
    """Return a hashed execution ID whose sort order is unrelated to its date."""
    return md5(f"{tenant_name}{day}".encode()).hexdigest()[:24]


def corrupt_files(files):
    """Overwrite files with invalid bytes so that any attempt to read them fails."""
    files = list(files)
    assert files
    for path in files:
        path.write_bytes(b"spoilt")


@pytest.fixture
def load(spark, tmp_path):
    """Return a function that writes any given calls to a landing file and runs an archive load."""

    def run_load(*calls, up_to=None):
        if calls:
            append(tmp_path, call_sessions=calls)
        tables = Tables(spark, str(tmp_path))
        return load_table(tables, tables.archive, "call_sessions", up_to)

    return run_load


@pytest.fixture(scope="module")
def service(spark, tmp_path_factory):
    """Archive 12 days of calls. The first and last tenants are new; ``m0`` has a new execution."""
    base_dir = tmp_path_factory.mktemp("service")
    checkpointed_tenants = TENANTS[1:-1]
    calls = [
        call(name, execution_id(name, day), f"{day} 04:00")
        for name in TENANTS
        for day in DAYS[1:]
        for _ in range(BUSY_DAY if name in checkpointed_tenants else 5)
    ]
    calls += [call("m0", "80", timestamp) for timestamp in (DAYS[0], DAYS[7], None)]
    calls += [call("m1", "80", "2024-05-22 04:00"), call("m2", "80", DAYS[9])]
    append(
        base_dir,
        tenants=[*map(tenant, TENANTS), tenant("never calls")],
        call_sessions=calls,
        executions=[poll("m0", name, "2024-05-22") for name in ("0", "80", "80", "g")],
        call_checkpoints=[
            (name, utc("2024-05-22"), []) for name in checkpointed_tenants
        ],
    )
    tables = Tables(spark, str(base_dir))
    load_archive(tables, tables.archive)
    corrupt_files(base_dir.glob("call_sessions.parquet/*"))
    return tables, len(calls)


def test_calls_with_future_null_and_backdated_timestamps_are_archived_once(
    load, tmp_path
):
    load(call(stored="2024-05-01"), call(stored="2030-01-01"))
    corrupt_files(tmp_path.glob("call_sessions.parquet/*"))
    append(
        tmp_path,
        call_sessions=[call(stored=t) for t in ("2024-05-02", None, "2020-01-01")],
    )
    for path in tmp_path.glob("call_sessions.parquet/*"):
        os.utime(path, (1, 1))
    table = load()
    assert sorted_tuples(table.rows(), "load_number", "year(arrival_date)") == [
        (1, 2024),
        (1, 2030),
        (2, 2020),
        (2, 2024),
        (2, None),
    ]
    assert load().saved == table.saved


def test_load_defers_calls_after_cutoff_and_leaves_existing_files_unchanged(
    load, tmp_path
):
    timestamps = [
        None,
        "2024-05-21 12:00",
        "2024-05-21 23:59:59.999999",
        "2024-05-22 12:00:01",
    ]
    load(*(call(stored=timestamp) for timestamp in timestamps), up_to=YESTERDAY)
    initial_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("load=*/**/part-*")
    }
    load(up_to=YESTERDAY)
    load(call(stored="2024-05-20"), up_to=NOON)
    archived_df = load().rows()
    expected = [(1, 21), (1, None), (2, 20), (2, 21), (3, 22)]
    assert sorted_tuples(archived_df, "load_number", "day(arrival_date)") == expected
    assert len(initial_mtimes) == 2
    assert initial_mtimes == {path: path.stat().st_mtime_ns for path in initial_mtimes}


@pytest.mark.parametrize("after", [False, True])
def test_calls_and_index_entries_commit_atomically(load, after):
    load(call(execution="e1"))
    with stop_at_first_commit(after=after):
        load(call(execution="e1"))
    table = load()
    assert sorted_tuples(table.rows(), "load_number") == [(1,), (2,)]
    assert sorted_tuples(table.saved.read(EXECUTION_INDEX), "sum(records)") == [(2,)]


def test_schema_evolution_preserves_new_columns(spark, load, tmp_path):
    load({**call(), "transcript": "made-up words", "call_info": None})
    evolved_table = make_stored_table("call_sessions", [call()]).append_column(
        "agent", pa.array(["a7"])
    )
    pq.write_table(
        evolved_table, tmp_path / "call_sessions.parquet" / "new [1] 5%.parquet"
    )
    load()
    tenants_df = make_df(spark, "tenant STRING", [("acme",), ("acme",), ("Acme",)])
    extract_tenants(str(tmp_path / "archive"), tenants_df, str(tmp_path / "extract"))
    extracted_df = spark.read.parquet(
        str(tmp_path / "extract" / "call_sessions.parquet")
    )
    assert extracted_df.columns == evolved_table.column_names
    assert sorted_tuples(extracted_df, "transcript", "agent", "call_info IS NULL") == [
        ("made-up words", None, True),
        (None, "a7", False),
    ]


def test_fetch_reads_only_partitions_with_requested_executions(spark, service):
    tables, _ = service
    with measuring(spark) as metrics:
        fetched_df = fetch_calls(tables.archive, tables["executions"])
        actual = sorted_tuples(
            fetched_df, "tenant", "string(arrival_date)", "execution_days"
        )
    assert actual == [("m0", DAYS[7], 3), ("m0", DAYS[0], 3), ("m0", None, 3)]
    # Allow for one historical day of the three tenants in that bucket, plus two index scans.
    assert metrics.read < 3 * BUSY_DAY + 300


def test_hourly_run_reads_under_ten_percent_of_calls(spark, store, service):
    tables, total_calls = service
    with measuring(spark) as metrics:
        snapshot = count_new_calls(tables, store, NOON)
    added = sorted_tuples(
        build_run_report(snapshot).where("sessions_added > 0"),
        "tenant",
        "sessions_added",
    )
    assert added == [("aardvark", 55), ("m0", 3), ("m1", 1), ("zebra", 55)]
    assert metrics.read < total_calls / 10


def test_hourly_run_applies_partition_filters_to_every_scan(spark, service, capsys):
    refresh.incremental_sessions(spark, service[0].folder, NOON).explain("formatted")
    filters = re.findall(r"PartitionFilters: (.*)", capsys.readouterr().out)
    assert len(filters) == 3
    assert (
        sum(f"IN ({DAYS[7]}/24,{DAYS[0]}/24,24)" in predicate for predicate in filters)
        == 1
    )
    assert sum(">= 2024-05-22" in predicate for predicate in filters) == 1
    # These are the two new tenants' buckets. The tenant with no calls adds no bucket to the scan.
    assert re.search(r"tenant_bucket#\d+ IN \(10,30\)", " ".join(filters))


def test_dormant_and_new_accounts_skip_other_tenants_row_groups(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive_load, "ROW_GROUP_BYTES", 2**14)
    other_bills = [
        call_bill(f"other {i % 500}", "2023-03-20", i) for i in range(40_000)
    ]
    dormant_bills = [
        call_bill("dormant", day)
        for day in ("2023-01-31", (2023, 3, 32), (2023, 13, 1))
    ]
    append(
        tmp_path,
        tenants=list(map(tenant, ["a", "b", "dormant", "new", "z"])),
        call_billing=[*other_bills, *dormant_bills, call_bill("new", "2023-03-01")],
        sms_billing=[],
    )
    tables = Tables(spark, str(tmp_path))
    load_archive(tables, tables.archive, folders=BY_PERIOD)

    last_billed_dates = {"a": "2024-05-20", "b": "2024-05-20", "dormant": "2023-03-10"}
    ledgers = [
        (name, json.dumps({"call": {day: {"cost": 1}}}))
        for name, day in last_billed_dates.items()
    ]
    ledger_df = materialize(parse_ledgers(make_df(spark, "stored_ledger", ledgers)))
    with measuring(spark) as metrics:
        restatement = read_restatement(tables, ledger_df)
    actions = sorted_tuples(
        restatement.actions().where("documents > 0"), "tenant", "documents", "action"
    )
    assert actions == [("dormant", 2, "replace"), ("new", 1, "full")]
    assert metrics.read < len(other_bills) / 10


def test_multi_tenant_row_group_has_bloom_filter_on_tenant(spark, tmp_path):
    append(
        tmp_path, call_billing=[call_bill(f"t{i}", "2024-05-01") for i in range(2000)]
    )
    load_archive(
        Tables(spark, str(tmp_path)), str(tmp_path / "archive"), folders=BY_PERIOD
    )
    [file] = tmp_path.rglob("bill_month=*/*/part-*")
    for name, excluded in (("t77", False), ("t77 and a half", True)):
        probe = f"parquet_bloom_probe('{file}', 'tenant', '{name}')"
        assert duckdb.sql(f"SELECT bloom_filter_excludes FROM {probe}").fetchall() == [
            (excluded,)
        ]


def test_extract_reads_only_requested_tenant_buckets(spark, tmp_path):
    append(
        tmp_path,
        call_sessions=[call(name, stored=day) for name in TENANTS for day in DAYS],
    )
    load_archive(
        Tables(spark, str(tmp_path)), str(tmp_path / "archive"), folders=BY_TENANT
    )
    files = tmp_path.rglob("tenant_bucket=*/part-*")
    corrupt_files(
        path
        for path in files
        if pq.read_table(path)["tenant"][0].as_py().startswith("m")
    )
    tenants_df = make_df(
        spark, "tenant STRING", [("aardvark",), ("zebra",), ("unknown",)]
    )
    extract = extract_tenants(
        str(tmp_path / "archive"), tenants_df, str(tmp_path / "extract")
    )
    assert (
        sorted_tuples(extract["call_sessions"], "tenant")
        == [("aardvark",)] * 12 + [("zebra",)] * 12
    )


def test_intake_interrupted_after_archiving_counts_each_call_once(
    spark, store, tmp_path
):
    landing = Tables(spark, str(tmp_path))
    archive_path = str(tmp_path / "elsewhere")
    append(
        tmp_path, call_sessions=[call(stored="2030-01-01", duration="5"), call("idle")]
    )
    ingest_landing_files(landing, archive_path, store)
    append(
        tmp_path,
        call_sessions=[call(stored=t) for t in (None, "2024-05-01", "2030-01-01")],
    )
    with stop_at_first_commit(after=True):
        ingest_landing_files(landing, archive_path, store)
    corrupt_files(tmp_path.glob("call_sessions.parquet/*"))
    snapshot = ingest_landing_files(landing, archive_path, store)
    assert (
        ingest_landing_files(landing, archive_path, Store(spark, store.folder))
        == snapshot
    )
    assert sorted_tuples(build_intake_report(archive_path, snapshot)) == [
        ("acme", 3, 1, 1, 4, 4, 0, 5),
        ("idle", 0, 0, 0, 1, 1, 0, 0),
    ]
