"""Tests for tenant resets, backfills, file exports and checkpoint imports."""

import json
from datetime import date

import pytest

from dialtally.plans import call_refresh, delivery
from dialtally.plans.backfill import backfill_days
from dialtally.plans.billing_refresh import refresh_billing
from dialtally.plans.migration import build_checkpoint_report, import_checkpoint_files
from dialtally.plans.service_refresh import open_service_stores
from dialtally.queries import refresh
from dialtally.sinks.checkpoint_store import read_checkpoints
from dialtally.sinks.rollup_store import read_rollup
from dialtally.sources.state_files import CorruptStateFileError
from tests.rows import append, call, make_source, tenant, sorted_tuples, utc

YESTERDAY = utc("2024-05-21 12:00")
NOON = utc("2024-05-22 12:00")


def line(name, day="01-05-2024", total="100"):
    return {"tenant": name, "date_label": day, "total": total}


def test_reset_republishes_and_flags_the_same_rows_on_rerun(spark, tmp_path):
    append(
        tmp_path,
        tenants=list(map(tenant, ["acme", "lost", "gone"])),
        executions=[],
        call_sessions=[call("acme"), call("lost")],
        stored_rollup=list(map(line, ["acme", "lost", "gone"])),
        call_checkpoints=[("acme", YESTERDAY, [])],
    )
    folders = str(tmp_path), str(tmp_path / "state")
    diff_df = refresh.dashboard_reset_republish(spark, *folders)
    assert sorted_tuples(
        diff_df.where("metric IN ('total', 'total_calls')").drop("section", "metric")
    ) == [
        ("", 300, 101, False),
        ("acme", 100, 100, False),
        ("gone", 100, None, True),
        ("lost", 100, 1, True),
    ]
    rerun_df = refresh.rollup_tenant_reset(spark, *folders)
    assert sorted_tuples(rerun_df, "tenant", "total", "rebuilt") == [
        ("acme", 100, False),
        ("lost", 1, True),
    ]


def test_backfill_overwrites_its_date_range_regardless_of_date_format(spark, store):
    date_labels = ["30-04-2024", "2024-5-1", "07-05-2024", "16-05-2024", "junk"]
    tables = make_source(
        spark,
        tenants=[tenant("acme"), tenant("new")],
        call_checkpoints=[("acme", YESTERDAY, None)],
        stored_rollup=[line("new"), *(line("acme", label) for label in date_labels)],
        call_sessions=[
            call(stored="2024-05-01 00:00"),
            call(stored=None, start="2024-05-15 23:59:59"),
            call(stored="2024-05-21 12:00", start="2024-05-15 23:00:00"),
            call(stored="2024-05-21 12:00:00.000001", start="2024-05-15 23:00:00"),
            call(stored="2024-05-15 20:00", start="2024-05-16 00:00:00"),
            call("new", stored="2024-05-02 00:00"),
        ],
    )
    snapshot = backfill_days(tables, store, date(2024, 5, 1), date(2024, 5, 15), NOON)
    assert sorted_tuples(read_rollup(snapshot), "tenant", "date_label", "total") == [
        ("acme", "01-05-2024", 1),
        ("acme", "15-05-2024", 2),
        ("acme", "16-05-2024", 100),
        ("acme", "30-04-2024", 100),
        ("acme", "junk", 100),
        ("new", "01-05-2024", 100),
    ]
    assert sorted_tuples(read_checkpoints(snapshot)) == sorted_tuples(
        tables["call_checkpoints"]
    )


def test_export_replaces_previous_output_and_preserves_unrelated_files(spark, tmp_path):
    tables = make_source(
        spark, tenants=[tenant("billed")], stored_rollup=[line("société", total="3")]
    )
    call_store, billing_store = open_service_stores(spark, str(tmp_path))
    folder = tmp_path / "public"
    for name in (delivery.ROLLUP_FILE, delivery.DASHBOARD_FILE, delivery.BILLING_FILE):
        (folder / name).mkdir(parents=True)
        for part_number in (0, 7):
            (
                folder / name / f"part-0000{part_number}{(folder / name).suffix}"
            ).write_text("stale")
    (folder / "index.html").write_text("mine")

    published = call_refresh.republish(tables, call_store, NOON)
    delivery.export_published_files(
        published,
        refresh_billing(tables, billing_store, NOON, offline=True),
        str(folder),
    )
    assert sorted_tuples(delivery.build_delivery_report(spark, str(folder))) == [
        ("billed", 0, 0, 0, None, None, 0, 0, 0),
        ("société", 1, 3, 0, 3, 0, None, None, None),
    ]
    assert len(list(folder.iterdir())) == 4
    assert (folder / "index.html").read_text() == "mine"


def test_import_fails_on_corrupt_call_file_but_tolerates_corrupt_billing_file(
    spark, tmp_path
):
    stores = open_service_stores(spark, str(tmp_path))
    call_file = tmp_path / "calls.json"
    billing_file = tmp_path / "billing.json"
    # Synthetic files; some are deliberately truncated.
    billing_file.write_text('{"acme": {')
    for corrupt_content in ("", '{"acme": ', '{"acme": "yesterday"}'):
        call_file.write_text(corrupt_content)
        with pytest.raises(CorruptStateFileError):
            import_checkpoint_files(str(call_file), str(billing_file), *stores)
    assert [store.current().version for store in stores] == [0, 0]
    from_missing_files = import_checkpoint_files(
        f"{call_file}x", f"{billing_file}x", *stores
    )
    assert build_checkpoint_report(*from_missing_files).isEmpty()

    call_file.write_text(json.dumps({"acme": "2024-05-21T12:00:00.5"}, indent=2))
    imported = import_checkpoint_files(str(call_file), str(billing_file), *stores)
    assert sorted_tuples(
        build_checkpoint_report(*imported), "call_format", "last_run"
    ) == [("older", None)]
    calls = [call(stored=f"2024-05-21 12:00:00.{fraction}") for fraction in (5, 6)]
    tables = make_source(
        spark, tenants=[tenant("acme")], executions=[], call_sessions=calls
    )
    snapshot = call_refresh.count_new_calls(tables, stores[0], NOON)
    assert sorted_tuples(call_refresh.build_run_report(snapshot), "sessions_added") == [
        (1,)
    ]
    with pytest.raises(ValueError, match="already"):
        import_checkpoint_files(str(call_file), str(billing_file), *stores)
