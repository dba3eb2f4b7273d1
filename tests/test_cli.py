"""End-to-end CLI tests, from migrating single-machine state to publishing output files."""

import json
import re
from pathlib import Path

import pytest

from dialtally import Store, Tables
from dialtally.cli import REPORTS, EXIT_PARTIAL_FAILURE, main
from dialtally.plans.billing_refresh import BILLING_OUTCOMES, PUBLISHED_TOTALS
from dialtally.plans.delivery import build_delivery_report
from dialtally.sinks.dashboard_document import read_dashboard_numbers
from dialtally.sinks.ledger_store import LEDGER
from dialtally.sinks.rollup_csv import read_rollup_csv
from tests.rows import append, call, call_bill, poll, tenant, sorted_tuples

RUN_TIME = ["--run-time", "2024-05-22T22:00+05:30"]


def write_lines(path, *records):
    path.write_text("".join(json.dumps(record) + "\n" for record in records))
    return str(path)


def test_call_refresh_resumes_from_csv_and_checkpoint_file(store, tmp_path, capsys):
    write_lines(
        tmp_path / "tenants.json",
        {"tenant": "acme", "included": True, "excluded": False},
    )
    write_lines(tmp_path / "executions.json")
    sessions = [
        {"tenant": "acme", "created_at": f"2024-05-{day}T09:00:00Z"} for day in (20, 22)
    ]
    write_lines(tmp_path / "call_sessions.json", *sessions)
    (tmp_path / "old.csv").write_text(
        "Company name,Date,Total_calls\nacme,20-05-2024,7\n"
    )
    checkpoint_path = write_lines(
        tmp_path / "old.json", {"acme": "2024-05-21T00:00:00"}
    )

    common_args = [
        "--store",
        store.folder,
        "--input",
        str(tmp_path),
        "--format",
        "json",
        *RUN_TIME,
    ]
    legacy_state_args = [
        "--rollup-csv",
        str(tmp_path / "old.csv"),
        "--call-checkpoint-json",
        checkpoint_path,
    ]
    assert main(["refresh-calls", *common_args, *legacy_state_args]) == 0
    assert main(["export-csv", *common_args]) == 0

    snapshot = store.current()
    assert snapshot.paths("rollup_csv")[0] in capsys.readouterr().out
    rollup_df = read_rollup_csv(snapshot)
    assert sorted_tuples(rollup_df, "date_label", "total") == [
        ("20-05-2024", 7),
        ("22-05-2024", 1),
    ]
    assert ("total_calls", 8) in sorted_tuples(
        read_dashboard_numbers(snapshot), "metric", "value"
    )


def test_offline_billing_publishes_totals_from_ledger_file(store, tmp_path):
    write_lines(
        tmp_path / "tenants.json",
        {"tenant": "acme", "included": True, "excluded": False},
    )
    ledger_path = write_lines(
        tmp_path / "old.json", {"acme": {"call": {"2024-05-22": {"calls": 4}}}}
    )
    common_args = [
        "--store",
        store.folder,
        "--input",
        str(tmp_path),
        "--format",
        "json",
        *RUN_TIME,
    ]
    assert (
        main(
            ["refresh-billing", "--offline", "--ledger-json", ledger_path, *common_args]
        )
        == 0
    )
    totals_df = store.current().read(PUBLISHED_TOTALS)
    assert ("today", 4) in sorted_tuples(totals_df, "period_name", "call_calls")


def test_distinguishes_failed_billing_read_from_empty_read(store, tmp_path):
    bill = json.dumps(
        {"year": 2024, "month": 5, "day": 22, "stats": {"total_calls": 9}}
    )
    # Synthetic exports, one of them deliberately truncated.
    exports = {"acme": bill, "cut": f"{bill}\n{bill[:20]}"}
    for name, text in exports.items():
        folder = tmp_path / "export" / f"tenant={name}" / "collection=billing"
        folder.mkdir(parents=True)
        (folder / "documents.json").write_text(text)
    tenants = [
        {"tenant": name, "included": True, "excluded": False} for name in exports
    ]
    write_lines(tmp_path / "tenants.json", *tenants)
    stored_ledgers = {name: {"call": {"2024-05-22": {"calls": 4}}} for name in exports}

    common_args = [
        "--store",
        store.folder,
        "--input",
        str(tmp_path),
        "--format",
        "json",
        *RUN_TIME,
    ]
    common_args += ["--ledger-json", write_lines(tmp_path / "old.json", stored_ledgers)]
    exit_code = main(
        ["refresh-billing", "--export", str(tmp_path / "export"), *common_args]
    )

    assert exit_code == EXIT_PARTIAL_FAILURE
    assert sorted_tuples(store.current().read(LEDGER), "tenant", "calls") == [
        ("acme", 9),
        ("cut", 4),
    ]
    outcomes_df = store.current().read(BILLING_OUTCOMES).where("channel = 'call'")
    assert sorted_tuples(outcomes_df, "tenant", "outcome") == [
        ("acme", "replace"),
        ("cut", "failed"),
    ]


def test_remember_option_requires_deduplicating_stream(store):
    with pytest.raises(SystemExit, match="applies only to"):
        main(
            ["stream", "hourly_rollup", "--remember", "1 day", "--store", store.folder]
        )


def test_reports_are_stored_and_status_lists_superseded_paths(store, data_dir, capsys):
    common_args = [
        "--store",
        store.folder,
        "--input",
        str(data_dir / "sf0.001"),
        *RUN_TIME,
    ]
    main(["report", "billing_reference_dates", *common_args])
    [superseded_path] = store.current().paths("billing_reference_dates")
    main(["report", "billing_reference_dates", *common_args])
    main(["status", "--store", store.folder])
    assert f"unused {superseded_path}" in capsys.readouterr().out


def test_catalogue_lists_every_report():
    catalogue = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)`", catalogue, re.MULTILINE)) == sorted(
        REPORTS
    )


def test_stream_processes_single_file_table(store, data_dir):
    main(
        [
            "stream",
            "new_executions",
            "--store",
            store.folder,
            "--input",
            f"{data_dir}/sf0.001",
        ]
    )
    assert not store.current().read("new_executions").isEmpty()


def test_longer_lookback_includes_older_execution(store, tmp_path, caplog):
    old_record = {
        "tenant": "acme",
        "execution_id": "e1",
        "created_at": "2024-05-18T17:00:00Z",
    }
    write_lines(
        tmp_path / "tenants.json",
        {"tenant": "acme", "included": True, "excluded": False},
    )
    write_lines(tmp_path / "executions.json", old_record)
    write_lines(tmp_path / "call_sessions.json", old_record)
    write_lines(
        tmp_path / "call_checkpoints.json",
        {"tenant": "acme", "last_time": "2024-05-21"},
    )
    common_args = [
        "--store",
        store.folder,
        "--input",
        str(tmp_path),
        "--format",
        "json",
        *RUN_TIME,
    ]
    main(["refresh-calls", "--lookback", "96", *common_args])
    assert "done: 1 tenants, 1 calls added" in caplog.text


def test_migration_archive_backfill_and_delivery_end_to_end(spark, store, tmp_path):
    write_lines(
        tmp_path / "tenants.json",
        {"tenant": "acme", "included": True, "excluded": False},
    )
    write_lines(
        tmp_path / "call_sessions.json",
        {"tenant": "acme", "created_at": "2024-05-20T09:00:00Z"},
    )
    checkpoint_path = write_lines(
        tmp_path / "old.json", {"acme": "2024-05-21T00:00:00"}
    )
    archive_dir, billing_dir, public_dir = (
        str(tmp_path / name) for name in ("archive", "billing", "public")
    )

    for folder, *command in [
        (
            store.folder,
            "import-checkpoints",
            checkpoint_path,
            "absent.json",
            "--billing-store",
            billing_dir,
        ),
        (archive_dir, "load-archive"),
        (
            store.folder,
            "backfill-days",
            "2024-05-20",
            "2024-05-20",
            "--archive",
            archive_dir,
        ),
        (billing_dir, "refresh-billing", "--offline"),
        (store.folder, "deliver", public_dir, "--billing-store", billing_dir),
    ]:
        input_args = ["--input", str(tmp_path), "--format", "json"]
        assert main([*command, "--store", folder, *input_args, *RUN_TIME]) == 0
    assert sorted_tuples(
        build_delivery_report(spark, public_dir), "csv_total", "dashboard_total"
    ) == [(1, 1)]


def test_ingestion_archive_extracts_and_month_close_end_to_end(spark, tmp_path):
    append(
        tmp_path,
        tenants=[tenant("acme")],
        executions=[poll("other", "e1", None)],
        call_sessions=[call("acme", "e1"), call("other", "e1")],
        call_billing=[
            call_bill("acme", day, calls=3) for day in ("2024-03-31", "2024-04-30")
        ],
        sms_billing=[],
    )

    def run_cli(folder, *command):
        store = Store(spark, str(tmp_path / folder))
        assert (
            main(
                [*command, "--store", store.folder, "--input", str(tmp_path), *RUN_TIME]
            )
            == 0
        )
        return store.current()

    assert sorted_tuples(
        run_cli("intake", "take-in").read("hourly_rollup"), "total"
    ) == [(1,), (1,)]
    run_cli("archive", "load-archive")
    fetched_snapshot = run_cli(
        "fetched", "fetch-calls", str(tmp_path / "executions.parquet")
    )
    assert sorted_tuples(fetched_snapshot.read("fetched_calls"), "tenant") == [
        ("other",)
    ]
    extracted_tables = Tables(
        spark, run_cli("extract", "extract-tenants", "acme").store.folder
    )
    assert [
        extracted_tables[name].count() for name in ("call_sessions", "call_billing")
    ] == [1, 2]
    ledger_df = run_cli("billing", "close-month", "2024-04").read(LEDGER)
    assert sorted_tuples(ledger_df, "string(bill_date)", "calls") == [("2024-04-30", 3)]
