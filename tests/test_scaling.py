"""Check the query plans and results of optimizations for large and skewed data."""

import re
from collections import Counter
from random import Random
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dialtally import Tables
from dialtally.cli import REPORTS
from dialtally.operators.components import find_component_roots
from dialtally.operators.increments import Increment
from dialtally.operators.scaling import (
    top_n_per_group,
    numbered,
    salted_join,
    spread_join,
)
from dialtally.session import materialize, get_shared_root
from tests.rows import (
    make_arrow_table,
    call,
    make_df,
    poll,
    make_source,
    tenant,
    sorted_tuples,
    utc,
)
from tests.work import measuring

JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def fresh(spark):
    """An isolated session whose configuration a test can safely change."""
    return spark.newSession()


def capture_plan(df, capsys, mode="formatted"):
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("how", "hot_key"),
    [("inner", 0), ("left", "NULL"), ("left_semi", 0), ("left_anti", 999)],
)
@pytest.mark.parametrize("join", [salted_join, spread_join])
def test_join_distributes_hot_key_across_partitions(fresh, join, how, hot_key):
    fresh.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    fresh.conf.set("spark.sql.adaptive.enabled", "false")
    fresh.conf.set("spark.sql.shuffle.partitions", "32")
    facts = fresh.range(60_000).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id % 1000) AS key", "id"
    )
    lookup = fresh.range(900).selectExpr("id AS key", "-id AS value")
    joined = join(facts, lookup, ["key"], how, spread_by=["id"])
    assert sorted_tuples(joined) == sorted_tuples(facts.join(lookup, "key", how))
    partition_sizes = Counter(sorted_tuples(joined, "spark_partition_id()"))
    assert max(partition_sizes.values()) < 0.1 * partition_sizes.total()


def test_small_lookup_is_joined_without_shuffle(spark, capsys):
    facts = spark.range(60_000).selectExpr("id % 7 AS key", "id")
    joined = salted_join(facts, spark.range(5).toDF("key"), ["key"], spread_by=["id"])
    assert "hashpartitioning" not in capture_plan(joined, capsys)


def test_history_is_not_shuffled_when_broadcast_is_disabled(fresh):
    fresh.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    pending_calls = [
        call("busy", "e7"),
        call("new", stored=None),
        call("quiet", None, "2024-05-22 00:30"),
    ]
    skipped_calls = [call("busy", "e1", "2024-05-22 00:30"), call("quiet", "e7")]
    # These rows fall within the new tenant and execution ranges, so static filters cannot prune them.
    history = [call("busy", "e8")] * 20_000
    increment = Increment.find(
        make_df(
            fresh, "tenants", list(map(tenant, ["also new", "busy", "quiet", "new"]))
        ),
        make_df(
            fresh,
            "call_checkpoints",
            [(t, utc("2024-05-22"), []) for t in ("busy", "quiet")],
        ),
        make_df(
            fresh,
            "executions",
            [poll("busy", e, "2024-05-22 00:30") for e in ("e7", "e9")],
        ),
        utc("2024-05-22 01:00"),
    )
    sessions = materialize(
        make_df(fresh, "call_sessions", [*pending_calls, *skipped_calls, *history])
    )
    with measuring(fresh) as metrics:
        selected_ids = sorted_tuples(increment.pick(sessions), "session_id")
    assert set(selected_ids) == {(record["session_id"],) for record in pending_calls}
    assert metrics.shuffled < len(history) / 10


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_lagging_tenant_extends_only_its_own_read_window(fresh, broadcast_limit):
    fresh.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    watermarks = {"a": "2024-05-22", "b": "2024-05-22", "lagging": "2024-02-01"}
    times = ("2024-01-01", "2024-03-01", "2024-05-22 00:30")
    increment = Increment.find(
        make_df(fresh, "tenants", list(map(tenant, watermarks))),
        make_df(
            fresh,
            "call_checkpoints",
            [(t, utc(time), []) for t, time in watermarks.items()],
        ),
        make_df(fresh, "executions", []),
        utc("2024-05-22 01:00"),
    )
    tables = make_source(
        fresh, call_sessions=[call(t, None, time) for t in watermarks for time in times]
    )
    fetched_df = tables.fetch("call_sessions", increment.source_filters()).rows
    for df in (fetched_df, increment.pick(tables["call_sessions"])):
        assert sorted_tuples(df, "tenant") == [
            ("a",),
            ("b",),
            ("lagging",),
            ("lagging",),
        ]


def test_row_numbers_are_consecutive_across_partitions(fresh):
    fresh.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = fresh.range(3000).selectExpr(
        "id DIV 2000 AS section", "(id * 7) % 3000 AS value"
    )
    numbered_df = numbered(df, [F.desc("value")], section="string(section)")
    assert len(numbered_df.inputFiles()) > 1
    for section in (0, 1):
        pairs = sorted(
            sorted_tuples(
                numbered_df.where(f"section = {section}"), "position", "value"
            )
        )
        assert pairs == list(
            enumerate(sorted((v for _, v in pairs), reverse=True), start=1)
        )


def test_salted_ranking_returns_exact_top_n(spark):
    df = spark.range(30_000).selectExpr("if(id < 3, 'small', 'hot') AS key", "id")
    top_df = top_n_per_group(df, ["key"], [F.desc("id")], 5, spread_by="id")
    expected = [("hot", p, 30_000 - p) for p in range(1, 6)]
    expected += [("small", p, 3 - p) for p in (1, 2, 3)]
    assert sorted_tuples(top_df, "key", "position", "id") == expected
    assert dict(sorted_tuples(top_df, "key", "group_size")) == {
        "hot": 29_997,
        "small": 3,
    }


def test_connected_components_of_chain_ring_and_star(spark):
    nodes = Random(1).sample(range(400), 400)
    chain = nodes[:200]
    ring = nodes[200:300]
    star = nodes[300:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *zip(ring, ring[1:] + ring[:1], strict=True),
    ]
    edges += [(star[0], node) for node in star] * 2
    expected = {
        node: min(component)
        for component in (chain, ring, star)
        for node in sorted(component)[1:]
    }
    assert (
        dict(sorted_tuples(find_component_roots(make_df(spark, "a INT, b INT", edges))))
        == expected
    )


def test_hourly_read_skips_historical_files(spark, tmp_path):
    folder = tmp_path / "call_sessions.parquet"
    folder.mkdir()
    new_calls = [
        call("busy", "e7"),
        call("new"),
        call("quiet", "e7", "2024-05-22 00:30"),
    ]
    pq.write_table(
        make_arrow_table("call_sessions", new_calls), folder / "fresh.parquet"
    )
    # The tenant and ID ranges span the target values, so only dictionary filtering can skip these rows.
    history = [call("busy", "e1", "2024-01-01"), call("quiet", "e9", "2024-02-01")]
    # A column of the wrong type makes any read of this file's rows fail.
    unreadable = make_arrow_table("call_sessions", history).set_column(
        0, "session_id", [["a", "b"]]
    )
    pq.write_table(
        unreadable, folder / "old.parquet", use_dictionary=["tenant", "execution_id"]
    )

    increment = Increment.find(
        make_df(spark, "tenants", [tenant("busy"), tenant("quiet"), tenant("new")]),
        make_df(
            spark,
            "call_checkpoints",
            [(t, utc("2024-05-22"), []) for t in ("busy", "quiet")],
        ),
        make_df(spark, "executions", [poll("busy", "e7", "2024-05-22 00:30")]),
        utc("2024-05-22 01:00"),
    )
    tables = Tables(spark, str(tmp_path))
    assert len(increment.pick(tables["call_sessions"]).collect()) == 3
    with pytest.raises(Exception, match=r"old\.parquet"):
        tables.fetch("call_sessions").rows.collect()


def test_unused_nested_fields_are_pruned(spark, data_dir, capsys):
    plan = capture_plan(
        REPORTS["calls_to_company_scorecard"](spark, str(data_dir / "sf0.001")), capsys
    )
    [schema] = re.findall("ReadSchema.*call_info.*", plan)
    assert "disposition_code" in schema
    assert not re.search("transcript|StartTime|language_detected|user_info", schema)


@pytest.mark.parametrize(
    "name", ["campaign_rollup", "raw_hourly_counts", "rollup_repair"]
)
def test_rollups_shuffle_once_and_stay_within_jit_limit(fresh, data_dir, capsys, name):
    fresh.conf.set("spark.sql.adaptive.enabled", "false")
    df = REPORTS[name](fresh, str(data_dir / "sf0.001"))
    plan = capture_plan(df, capsys, "simple")
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan
    assert not re.search("Python|Join", plan)
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", capture_plan(df, capsys, "codegen")
    )
    assert max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT


@pytest.mark.parametrize(
    "name", ["billing_grand_totals", "billing_period_backfill", "call_period_kpis"]
)
def test_period_reports_avoid_cross_joins(spark, data_dir, capsys, name):
    plan = capture_plan(REPORTS[name](spark, str(data_dir / "sf0.001")), capsys)
    assert not re.search("Cartesian|NestedLoop", plan)


def test_top_campaigns_applies_group_limit_before_shuffle(spark, data_dir, capsys):
    plan = capture_plan(
        REPORTS["top_campaigns"](spark, str(data_dir / "sf0.001")), capsys, "simple"
    )
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_materialize_writes_to_shared_root(spark):
    files = materialize(spark.range(1)).inputFiles()
    assert files
    assert all(get_shared_root(spark).removeprefix("file:") in file for file in files)


def test_cluster_requires_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_shared_root(make_cluster_session({"spark.checkpoint.dir": "hdfs:///work/"}))
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_root(make_cluster_session({}))
