"""Tests for database-per-tenant sources. All documents, including corrupt ones, are synthetic."""

import json
import sys

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from dialtally import Tables
from dialtally.plans.call_refresh import (
    count_new_calls,
    reset_tenants,
    build_run_report,
)
from dialtally.plans.service_refresh import refresh_service
from dialtally.sources.databases import (
    COLLECTIONS,
    ExportedDatabases,
    TenantDatabases,
    mongodb_databases,
)
from tests.rows import call, make_df, make_source, tenant, sorted_tuples, utc

YESTERDAY = utc("2024-05-21 12:00")
NOON = utc("2024-05-22 12:00")
ONE = utc("2024-05-22 13:00")


def test_failed_tenant_is_retried_on_next_run(spark, store):
    shared_tables = make_source(
        spark,
        tenants=[tenant("acme"), tenant("flaky")],
        executions=[],
        call_sessions=[call("acme", stored="2024-05-22 11:00")],
        call_checkpoints=[("acme", YESTERDAY, []), ("flaky", YESTERDAY, ["e1"])],
    )
    tenant_tables = make_source(
        spark, executions=[], call_sessions=[call("flaky", stored="2024-05-22 11:00")]
    )

    def refresh(run_time, open_table):
        snapshot = count_new_calls(
            TenantDatabases(shared_tables, ["flaky"], open_table), store, run_time
        )
        return sorted_tuples(
            build_run_report(snapshot),
            "outcome",
            "stored_total",
            "unix_seconds(last_time)",
        )

    def open_failing_table(database, name):
        return tenant_tables[name].withColumn(
            "execution_id", F.raise_error("timed out").cast("STRING")
        )

    assert refresh(NOON, open_failing_table) == [
        ("done", 1, NOON.timestamp()),
        ("failed", 0, YESTERDAY.timestamp()),
    ]
    assert (
        refresh(ONE, lambda database, name: tenant_tables[name])
        == [("done", 1, ONE.timestamp())] * 2
    )


def test_requested_tenant_is_recounted_only_if_readable(spark, store):
    tenant_names = ("acme", "flaky", "unnamed")
    tables = make_source(
        spark,
        tenants=list(map(tenant, tenant_names)),
        executions=[],
        call_sessions=list(map(call, tenant_names)),
        stored_rollup=[{"tenant": name, "total": "100"} for name in tenant_names],
        call_checkpoints=[(name, YESTERDAY, []) for name in tenant_names],
    )

    def open_failing_table(database, name):
        return tables[name].withColumn(
            "execution_id", F.raise_error("timed out").cast("STRING")
        )

    reset_tenants(
        TenantDatabases(tables, ["flaky"], open_failing_table),
        store,
        NOON,
        also=tenant_names[:2],
    )
    report = build_run_report(count_new_calls(tables, store, ONE))
    expected = {"acme": 1, "flaky": 100, "unnamed": 100}
    assert dict(sorted_tuples(report, "tenant", "stored_total")) == expected


def test_exported_databases_are_discovered_and_refreshed(spark, tmp_path):
    def write_export(database, collection, *lines):
        folder = tmp_path / "export" / f"tenant={database}" / f"collection={collection}"
        folder.mkdir(parents=True)
        (folder / "documents.json").write_text("\n".join(lines) + "\n\n")

    created_at = {"$date": "2024-05-22T11:00:00Z"}
    session_json = json.dumps({"execution_id": "e1", "created_at": created_at})
    write_export("007", "sessions", session_json, "{}")
    write_export(
        "007",
        "executions",
        json.dumps({"_id": {"$oid": "e1"}, "created_at": created_at}),
    )
    bill = {
        "year": "2024",
        "month": 5,
        "day": 20.0,
        "stats": {"total_calls": {"$numberLong": "3"}},
    }
    write_export("007", "billing", json.dumps(bill))
    write_export("cut", "sessions", session_json, session_json[:20])
    write_export("admin", "sessions", session_json)

    source = ExportedDatabases.from_folder(Tables(spark), str(tmp_path / "export"))
    assert sorted_tuples(source.fetch("executions").rows, "tenant", "execution_id") == [
        ("007", "e1")
    ]
    billing_df = source.fetch("call_billing").rows
    assert sorted_tuples(billing_df, "year", "day", "stats.total_calls") == [
        (2024, 20, 3)
    ]
    report = refresh_service(source, str(tmp_path / "state"), NOON)
    assert sorted_tuples(report, "tenant", "outcome", "stored_total") == [
        ("007", "done", 2),
        ("cut", "failed", 0),
    ]


@pytest.mark.parametrize("name", ["call_sessions", "executions"])
def test_parses_canonical_extended_json_dates(spark, name):
    payload = json.dumps({"created_at": {"$date": {"$numberLong": "1716375600001"}}})
    schema = "tenant STRING, collection STRING, payload STRING"
    export_df = make_df(spark, schema, [("acme", COLLECTIONS[name], payload)])
    parsed_df = ExportedDatabases(Tables(spark), export_df).fetch(name).rows
    assert sorted_tuples(parsed_df, "unix_millis(created_at)") == [(1716375600001,)]


def test_batched_read_isolates_failing_database(spark):
    tenant_names = [f"t{i}" for i in range(6)]
    executions_df = make_df(spark, "executions", [{}])

    def open_table(database, name):
        return (
            executions_df.where(F.raise_error("timed out").isNull())
            if database == "t4"
            else executions_df
        )

    fetched = TenantDatabases(Tables(spark), tenant_names, open_table).fetch(
        "executions"
    )
    assert sorted_tuples(fetched.failures, "tenant") == [("t4",)]
    assert sorted_tuples(fetched.rows, "tenant") == [
        (name,) for name in tenant_names if name != "t4"
    ]


def test_connector_reads_only_selected_databases(spark, monkeypatch):
    requests = []

    def fake_load(reader, path=None, **options):
        requests.append((options["format"], options["database"], options["collection"]))
        return make_df(spark, options["schema"], [("e1", NOON)])

    monkeypatch.setattr(DataFrameReader, "load", fake_load)
    fetched = mongodb_databases(Tables(spark), ["acme", "config"]).fetch("executions")
    assert requests == [("mongodb", "acme", "executions")]
    assert sorted_tuples(fetched.rows, "tenant", "execution_id") == [("acme", "e1")]
    assert fetched.failures.isEmpty()


def test_discovery_without_pymongo_raises_with_install_hint(spark, monkeypatch):
    monkeypatch.setitem(sys.modules, "pymongo", None)
    with pytest.raises(RuntimeError, match="install pymongo"):
        mongodb_databases(Tables(spark))
