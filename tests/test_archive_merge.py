"""Tests that compacting archive loads reduces the file count without changing query results."""

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from dialtally import Tables, cli
from dialtally.plans.archive_extracts import fetch_calls
from dialtally.plans.archive_load import (
    BY_PERIOD_AND_TENANT,
    BY_TENANT,
    count_folders_to_keep,
    load_table,
    merge_loads,
)
from dialtally.plans.intake import build_intake_report, ingest_landing_files
from dialtally.sources.archive import ArchivedTable
from tests.faults import stop_at_first_commit
from tests.rows import append, call, make_df, make_stored_table, sorted_tuples


@pytest.fixture
def tables(spark, tmp_path):
    return Tables(spark, str(tmp_path))


def load(tables, *calls, folders=BY_PERIOD_AND_TENANT):
    append(Path(tables.folder), call_sessions=calls)
    return load_table(tables, tables.archive, "call_sessions", folders=folders)


def files_per_folder(table):
    return [
        len(list(Path(table.load_path(name)).rglob("part-*"))) for name in table.loads
    ]


@given(st.lists(st.integers(1, 10**6), min_size=1, max_size=200))
def test_folder_count_and_write_amplification_are_logarithmic(load_sizes):
    folder_sizes, total_rewritten = [], 0
    for size in load_sizes:
        folder_sizes.append(size)
        if (keep_count := count_folders_to_keep(folder_sizes)) < len(folder_sizes):
            folder_sizes[keep_count:] = [sum(folder_sizes[keep_count:])]
            total_rewritten += folder_sizes[-1]
    doublings = math.log2(sum(load_sizes) / min(load_sizes))
    assert len(folder_sizes) <= doublings + 1
    assert total_rewritten <= sum(load_sizes) * (doublings + 1)


@pytest.mark.parametrize("folders", [BY_PERIOD_AND_TENANT, BY_TENANT])
def test_compacts_small_loads_with_all_columns_without_rewriting_history(
    spark, tables, folders
):
    history = [call(f"t{i}", "old", "2024-03-01") for i in range(20)]
    [first_load] = load(tables, *history, folders=folders).loads
    load(tables, call("acme", "e1", None), folders=folders)
    new_batch = make_stored_table("call_sessions", [call("acme", "e1", None)])
    path = Path(tables.folder, "call_sessions.parquet", "newer.parquet")
    pq.write_table(new_batch.append_column("agent", pa.array(["a7"])), path)
    before = load(tables, call("zebra", "e2", None), folders=folders)

    after = merge_loads(before)
    assert list(after.loads.values()) == [1, 2] and first_load in after.loads
    assert files_per_folder(before)[1:] == [1, 2] and files_per_folder(after)[1:] == [2]
    for load_number, expected_count in enumerate([23, 3, 2, 0]):
        before_df, after_df = (
            table.rows(all_fields=True, after_load=load_number)
            for table in (before, after)
        )
        assert (
            sorted(after_df.collect()) == sorted(before_df.collect())
            and after_df.count() == expected_count
        )
    assert after.rows(all_fields=True).where("agent = 'a7'").count() == 1
    executions_df = make_df(
        spark, "tenant STRING, execution_id STRING", [("acme", "e1")]
    )
    assert fetch_calls(tables.archive, executions_df).count() == 2
    assert merge_loads(after) == after


def test_intake_counts_calls_once_after_compacting_processed_and_new_loads(
    tables, store, tmp_path
):
    append(tmp_path, call_sessions=[call()])
    ingest_landing_files(tables, tables.archive, store)
    assert len(merge_loads(load(tables, call(), call(stored=None))).loads) == 1
    table = load(tables, call())
    assert sorted_tuples(table.rows(), "load_number") == [(1,), (2,), (2,), (3,)]
    report_df = build_intake_report(
        tables.archive, ingest_landing_files(tables, tables.archive, store)
    )
    assert sorted_tuples(report_df, "added", "archived", "stored_total") == [(3, 4, 4)]


def test_interrupted_or_stale_compaction_preserves_data_and_status_lists_orphans(
    tables, capsys
):
    load(tables, call())
    stale_table = load(tables, call(), call(stored=None))
    with stop_at_first_commit(after=False):
        merge_loads(stale_table)
    load(tables, call())
    with pytest.raises(FileExistsError):
        merge_loads(stale_table)

    for command in ("merge-archive", "status"):
        assert cli.main([command, "--store", tables.archive]) == 0
    table = ArchivedTable.open(tables.spark, tables.archive, "call_sessions")
    [merged_load] = table.loads
    assert (table.rows().count(), stale_table.rows().count()) == (4, 3)
    orphan_lines = [
        line for line in capsys.readouterr().out.splitlines() if "/load=" in line
    ]
    assert len(orphan_lines) == 5 and not any(
        merged_load in line for line in orphan_lines
    )
