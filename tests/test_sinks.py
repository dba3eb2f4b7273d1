"""Tests for the store and published files, including reading the files back without Spark."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dialtally import Store, Tables, Vocabulary
from dialtally.functions.calendar import PERIODS
from dialtally.operators.dashboard import aggregate_grouping_sets
from dialtally.operators.rollup import consolidate
from dialtally.plans.billing_refresh import BillingRules, refresh_billing
from dialtally.queries.common import SNAPSHOT_TIME
from dialtally.schemas import ROLLUP_CSV_HEADER
from dialtally.session import materialize
from dialtally.sinks.billing_document import BILLING_DOCUMENT, read_billing_scalars
from dialtally.sinks.company_pages import COMPANY_PAGES
from dialtally.sinks.dashboard_document import (
    DASHBOARD,
    assemble_pages,
    read_dashboard_numbers,
    read_document_numbers,
    publish_dashboard,
)
from dialtally.sinks.rollup_csv import ROLLUP_CSV, publish_rollup_csv, read_rollup_csv
from dialtally.sources.rollup_csv import read_cells, parse_rollup_rows
from tests.rows import make_df, make_source, tenant, sorted_tuples


def list_part_files(snapshot, name):
    return [
        path
        for folder in snapshot.paths(name)
        for path in sorted(Path(folder).glob("part-*"))
    ]


def read_pages(snapshot, name):
    lines = [
        line
        for path in list_part_files(snapshot, name)
        for line in path.read_bytes().splitlines()
    ]
    return sorted(map(json.loads, lines), key=lambda page: page.get("page", 0))


def total(rows):
    return rows.selectExpr("sum(id) AS id")


def test_written_tables_are_invisible_until_committed(spark, store):
    store.publish("numbers", spark.range(1))
    staged = (
        store.current().write("numbers", spark.range(2)).write("more", spark.range(3))
    )
    assert store.current().read("numbers").count() == 1
    assert "more" not in store.current()
    assert sorted(store.unused_paths()) == sorted(
        staged.paths("numbers") + staged.paths("more")
    )
    staged.commit()
    assert [store.current().read(name).count() for name in ("numbers", "more")] == [
        2,
        3,
    ]


def test_conflicting_concurrent_commit_fails(spark, store):
    stale_snapshot = store.current().write("numbers", spark.range(1))
    store.publish("numbers", spark.range(2))
    with pytest.raises(FileExistsError):
        stale_snapshot.commit()
    assert store.current().read("numbers").count() == 2


def test_step_commits_independently_of_concurrent_steps(spark, store):
    snapshot = (
        store.current()
        .write("kept", spark.range(1))
        .write("shown", spark.range(1))
        .commit()
    )
    merged = snapshot.together(
        lambda base: base.write("shown", spark.range(3)),
        lambda base: base.write("counted", spark.range(2)).commit(step="counted"),
    )

    def get_row_counts():
        return {
            name: store.current().read(name).count() for name in store.current().tables
        }

    assert get_row_counts() == {"kept": 1, "counted": 2, "shown": 1}
    assert merged.commit().notes == {"step": "counted"}
    assert get_row_counts() == {"kept": 1, "counted": 2, "shown": 3}


def test_increments_are_compacted_at_threshold(spark, tmp_path):
    snapshot = Store(spark, str(tmp_path), fold_at=2).current()
    for num_added, expected_path_count in enumerate([1, 1, 2, 1, 2, 2, 3, 1], start=1):
        snapshot = snapshot.add("sum", spark.range(1, 2), total).commit()
        assert len(snapshot.paths("sum")) == expected_path_count
        assert sorted_tuples(snapshot.read_merged("sum", total)) == [(num_added,)]


def test_csv_round_trip_preserves_special_characters(spark, store):
    states = [
        "a,b",
        'a"b',
        '"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        " a ",
        "",
        "a\\",
        '\\"',
        "#a",
        "केरल",
    ]
    records = [
        {"tenant": s, "state": s, "total": "1", "duration_sec": "1.5"} for s in states
    ]
    rollup = parse_rollup_rows(make_df(spark, "stored_rollup", records))
    publish_rollup_csv(rollup.limit(1), store)
    snapshot = publish_rollup_csv(rollup, store)

    written_rows = []
    for path in list_part_files(snapshot, ROLLUP_CSV):
        with path.open(encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file)
        assert header == list(ROLLUP_CSV_HEADER.values())
        written_rows += rows
    assert sorted(row[1] for row in written_rows) == sorted(states)
    assert {tuple(row[10:13]) for row in written_rows} == {("1.5", "0.025", "0.0004")}
    assert sorted_tuples(read_rollup_csv(snapshot), "tenant", "state") == sorted_tuples(
        rollup, "tenant", "state"
    )
    imported = parse_rollup_rows(read_cells(spark, snapshot.paths(ROLLUP_CSV)[0]))
    assert sorted_tuples(consolidate(imported)) == sorted_tuples(rollup)


def test_small_dashboard_assembles_into_single_document(spark, store):
    record = {
        "tenant": "société",
        "date_label": "5-1-2024",
        "hour_label": "03:00:00 PM",
    }
    record |= {"language": "hi", "total": "4", "connected": "2", "duration_sec": "1962"}
    aggregates = aggregate_grouping_sets(
        parse_rollup_rows(make_df(spark, "stored_rollup", [record]))
    )
    snapshot = publish_dashboard(
        materialize(aggregates), Vocabulary(), store, SNAPSHOT_TIME
    )
    [document] = read_pages(
        snapshot.write("bound", assemble_pages(snapshot), "json"), "bound"
    )
    point = {"total": 4, "connected": 2, "positive": 0, "durationH": 0.55}
    assert document["last_updated"] == "2024-05-22 22:00:00 IST"
    assert document["kpis"]["connect_rate"] == document["company"][0]["connPct"] == 50
    assert document["region"] == document["usecase"] == []
    assert document["language"][0]["name"] == "Hindi"
    assert document["compDateData"] == {"société": [{"d": "05 Jan 2024", **point}]}
    assert document["compHourData"] == {"société": [{"h": "3:00 PM", **point}]}
    assert any(
        "société".encode() in path.read_bytes()
        for path in list_part_files(snapshot, DASHBOARD)
    )


def test_pagination_preserves_dashboard_values(spark, store, data_dir):
    rollup = parse_rollup_rows(
        Tables(spark, str(data_dir / "sf0.001"))["stored_rollup"]
    )
    aggregates = materialize(aggregate_grouping_sets(rollup))
    unpaged = publish_dashboard(aggregates, Vocabulary(), store, SNAPSHOT_TIME)
    paged = publish_dashboard(
        aggregates, Vocabulary(), store, SNAPSHOT_TIME, page_size=1
    )
    assert len(read_pages(unpaged, DASHBOARD)) == 1
    assert read_pages(paged, DASHBOARD)[1]["date"]
    assembled = read_document_numbers(
        spark, paged.write("bound", assemble_pages(paged), "json").paths("bound")
    )
    assert (
        sorted_tuples(assembled)
        == sorted_tuples(read_dashboard_numbers(paged))
        == sorted_tuples(read_dashboard_numbers(unpaged))
    )


def test_long_hourly_series_is_split_across_pages(spark, store):
    rollup = parse_rollup_rows(
        make_df(spark, "stored_rollup", [{"tenant": "a", "date_label": "5-1-2024"}])
    )
    labels = F.expr("explode(transform(sequence(100001, 200000), n -> string(n)))")
    aggregates = materialize(
        aggregate_grouping_sets(rollup.withColumn("hour_label", labels))
    )
    snapshot = publish_dashboard(aggregates, Vocabulary(), store, SNAPSHOT_TIME)
    assert [
        len(page["compHourData"]["a"]) for page in read_pages(snapshot, COMPANY_PAGES)
    ] == [2000] * 50
    points = read_dashboard_numbers(snapshot).where(
        "section = 'compHourData' AND metric = 'total'"
    )
    assert sorted_tuples(points, "count_if(label = string(position + 100000))") == [
        (100_000,)
    ]


def test_pagination_preserves_billing_document_values(spark, store, awkward_dir):
    tables = Tables(spark, str(awkward_dir))
    unpaged = refresh_billing(tables, store, SNAPSHOT_TIME, offline=True)
    paged = refresh_billing(
        tables, store, SNAPSHOT_TIME, BillingRules(page_size=3), offline=True
    )
    assert [len(page["companies"]) for page in read_pages(paged, BILLING_DOCUMENT)] == [
        3,
        3,
        2,
    ]
    assert sorted_tuples(read_billing_scalars(paged)) == sorted_tuples(
        read_billing_scalars(unpaged)
    )


def test_billing_document_preserves_nulls_and_report_order(spark, store):
    tenants = [tenant("a"), tenant("b", report_order=2), tenant("c", report_order=1)]
    tables = make_source(
        spark, tenants=tenants, stored_ledger=[("c", '{"sms": {"2024-05-22": {}}}')]
    )
    snapshot = refresh_billing(tables, store, SNAPSHOT_TIME, offline=True)
    [document] = read_pages(snapshot, BILLING_DOCUMENT)
    assert [company["db"] for company in document["companies"]] == ["c", "b", "a"]
    assert document["companies"][0]["latest_sms_date"] is None
    assert (
        list(document["totals"])
        == list(document["companies"][0]["call"])
        == list(PERIODS)
    )
    assert document["daily_data"]["a"] == {"name": None, "call": {}, "sms": {}}
    idle_day = {"cost": 0, "sms_count": 0, "sms_units": 0}
    assert document["daily_data"]["c"]["sms"] == {"2024-05-22": idle_day}
