"""Test that jobs minimize shuffles and keep per-task load bounded as tables grow."""

import json
from collections import Counter
from datetime import date, timedelta
from itertools import product
from pathlib import Path
from random import Random

import pytest

from dialtally import Store, Tables
from dialtally.operators.call_audits import find_duplicate_calls
from dialtally.operators.increments import Increment
from dialtally.operators.insights import DRILLDOWN_FILTERS, build_drilldown_cube
from dialtally.operators.rollup import COUNTERS
from dialtally.operators.scaling import (
    Lookup,
    semi_join_by_keys,
    apply_bloom_filter,
    spread_join,
)
from dialtally.plans import delivery
from dialtally.plans.billing_refresh import read_restatement, refresh_billing
from dialtally.plans.call_refresh import OUTCOMES, CallRules, count_new_calls, republish
from dialtally.plans.service_refresh import open_service_stores
from dialtally.queries.refresh import ingest_summary
from dialtally.session import materialize
from dialtally.sinks.billing_document import BILLING_DOCUMENT, published_costs
from dialtally.sinks.company_pages import read_page_points, write_due_pages
from dialtally.sinks.rollup_store import MARGINS, read_rollup, take_over_rollup
from dialtally.sources.databases import ExportedDatabases, TenantDatabases
from dialtally.sources.rollup_csv import read_cells, parse_rollup_rows
from tests.faults import stop_at_first_commit
from tests.rows import (
    append,
    call,
    call_bill,
    make_df,
    poll,
    make_source,
    tenant,
    sorted_tuples,
    utc,
)
from tests.work import measuring

NOON = utc("2024-05-22 12:00")
ONE = utc("2024-05-22 13:00")
HISTORY_SIZE = 20_000


@pytest.fixture
def plain(spark):
    """A session with no runtime filters and a broadcast threshold that fits 600 tenants but few copies."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "32k")
    session.conf.set("spark.sql.optimizer.runtime.bloomFilter.enabled", "false")
    return session


@pytest.fixture
def service(plain, tmp_path):
    """Tables with two pending calls and history that tenant or ID range filters cannot prune."""
    pending_calls = [call("t300", "e1", "2024-05-22 11:30"), call("t007")]
    append(
        tmp_path,
        tenants=[tenant(f"t{i:03}") for i in range(600)],
        call_checkpoints=[("t300", utc("2024-05-22 11:00"), [])],
        executions=[
            poll("t300", execution_id, "2024-05-22 11:30")
            for execution_id in ("e1", "e9")
        ],
        call_sessions=[
            *pending_calls,
            *(call("t300", "e5") for _ in range(HISTORY_SIZE)),
        ],
    )
    return Tables(plain, str(tmp_path))


def test_ingest_summary_does_not_shuffle_history(plain, service):
    with measuring(plain) as metrics:
        rows = sorted_tuples(
            ingest_summary(plain, service.folder), "tenant", "sessions"
        )
    assert [row for row in rows if row[1]] == [("t007", 1), ("t300", 1)]
    assert metrics.shuffled < HISTORY_SIZE / 4


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_unmatched_facts_are_filtered_before_shuffle_join(plain, how):
    plain.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    facts = plain.range(100_000).selectExpr("nullif(id, 0) AS key", "id")
    lookup = plain.range(200).selectExpr(
        "nullif(id DIV 2 * 999, 0) AS key", "id AS value"
    )
    with measuring(plain) as metrics:
        joined = sorted_tuples(
            spread_join(facts, lookup, ["key"], how, spread_by=["id"])
        )
    assert joined == sorted_tuples(facts.join(lookup, "key", how))
    assert metrics.shuffled < 10_000


def get_sessions_added(snapshot):
    return sorted_tuples(
        snapshot.read(OUTCOMES).where("sessions_added > 0"), "tenant", "sessions_added"
    )


def test_resumed_refresh_does_not_shuffle_history(plain, service, tmp_path):
    state_store = Store(plain, str(tmp_path / "store"))
    count_new_calls(service, state_store, NOON)
    append(tmp_path, call_sessions=[call("t300", "e1", "2024-05-22 12:30")])
    with measuring(plain) as metrics:
        snapshot = count_new_calls(service, state_store, ONE)
    assert get_sessions_added(snapshot) == [("t300", 1)]
    assert metrics.shuffled < HISTORY_SIZE / 4


def make_rollup_rows(num_tenants, num_days):
    labels = [
        f"{date(2020, 1, 1) + timedelta(day):%d-%m-%Y}" for day in range(num_days)
    ]
    return [
        {"tenant": f"t{i:03}", "date_label": label, "total": "1"}
        for i, label in product(range(num_tenants), labels)
    ]


def test_csv_text_is_not_shuffled(spark, tmp_path):
    source_df = spark.range(2000).selectExpr(
        "string(id) AS `Company name`",
        "sha2(string(id), 512) || sha2(string(-id), 512) AS State",
    )
    source_df.write.csv(str(tmp_path / "lines"), header=True)
    with measuring(spark) as metrics:
        actual = sorted_tuples(
            read_cells(spark, str(tmp_path / "lines")), "tenant", "state"
        )
    assert actual == sorted_tuples(source_df)
    assert metrics.shuffled_bytes < 2000 * 256 / 4


def test_rollup_import_shuffles_full_rows_only_for_duplicate_keys(spark, store):
    rows = make_rollup_rows(50, 100)
    raw_df = make_df(spark, "stored_rollup", [*rows, *rows[:10]])
    wide_df = raw_df.selectExpr(
        "* EXCEPT (state)", "sha2(tenant || date_label, 512) AS state"
    )
    with measuring(spark) as metrics:
        snapshot = take_over_rollup(parse_rollup_rows(wide_df), store.current())
    assert Counter(sorted_tuples(read_rollup(snapshot), "total")) == {
        (1,): len(rows) - 10,
        (2,): 10,
    }
    assert metrics.shuffled_bytes < len(rows) * 128 / 4


def test_gzipped_documents_are_exported_as_plain_text(spark, tmp_path):
    ledger = json.dumps({"call": {"2024-05-20": {"cost": 2}}})
    tables = make_source(
        spark,
        tenants=[tenant("t000")],
        stored_rollup=make_rollup_rows(1, 3),
        stored_ledger=[("t000", ledger)],
    )
    call_store, billing_store = open_service_stores(
        spark, str(tmp_path), gzip_documents=True
    )
    snapshot = refresh_billing(tables, billing_store, NOON, offline=True)
    folder = tmp_path / "public"
    delivery.export_published_files(
        republish(tables, call_store, NOON), snapshot, str(folder)
    )
    assert {
        part.suffix for part in Path(*snapshot.paths(BILLING_DOCUMENT)).glob("part-*")
    } == {".gz"}
    text = "".join(
        part.read_text() for part in (folder / delivery.BILLING_FILE).glob("part-*")
    )
    assert json.loads(text)["daily_data"]["t000"]["call"]["2024-05-20"]["cost"] == 2
    report_df = delivery.build_delivery_report(spark, str(folder))
    assert sorted_tuples(report_df) == [("t000", 3, 3, 0, 3, 0, 2, 0, 1)]


def test_company_page_points_are_shuffled_once(spark, store):
    rows = make_rollup_rows(20, 200)
    snapshot = take_over_rollup(
        parse_rollup_rows(make_df(spark, "stored_rollup", rows)), store.current()
    )
    with measuring(spark) as metrics:
        snapshot = write_due_pages(snapshot.read(MARGINS), NOON, snapshot)
    positions = Counter(sorted_tuples(read_page_points(snapshot), "position"))
    assert positions == {(position,): 20 for position in range(1, 201)}
    assert metrics.shuffled < 1.1 * len(rows)


def test_hourly_refresh_does_not_shuffle_history(plain, service, tmp_path):
    with measuring(plain) as metrics:
        snapshot = count_new_calls(service, Store(plain, str(tmp_path / "store")), NOON)
    assert sorted_tuples(read_rollup(snapshot), "tenant", "total") == [
        ("t007", 1),
        ("t300", 1),
    ]
    assert metrics.shuffled < HISTORY_SIZE / 4


def test_exported_databases_do_not_shuffle_history(plain, service, tmp_path):
    # Synthetic documents.
    old, new = (
        (
            "t300",
            "sessions",
            json.dumps({"created_at": {"$date": f"2024-{day}T11:30:00Z"}}),
        )
        for day in ("01-05", "05-22")
    )
    documents = [new, *[old] * HISTORY_SIZE]
    export_df = make_df(
        plain, "tenant STRING, collection STRING, payload STRING", documents
    )
    with measuring(plain) as metrics:
        databases = ExportedDatabases(service, export_df)
        snapshot = count_new_calls(
            databases, Store(plain, str(tmp_path / "store")), NOON
        )
    assert get_sessions_added(snapshot) == [("t300", 1)]
    assert metrics.shuffled < HISTORY_SIZE / 4


def test_refresh_with_failed_tenant_does_not_shuffle_history(plain, service, tmp_path):
    missing = Tables(plain, str(tmp_path / "missing"))
    databases = TenantDatabases(service, ["t007"], lambda database, name: missing[name])
    with measuring(plain) as metrics:
        snapshot = count_new_calls(
            databases, Store(plain, str(tmp_path / "store")), NOON
        )
    assert sorted_tuples(
        snapshot.read(OUTCOMES).where("outcome = 'failed'"), "tenant"
    ) == [("t007",)]
    assert get_sessions_added(snapshot) == [("t300", 1)]
    assert metrics.shuffled < HISTORY_SIZE / 4


def test_only_candidate_duplicates_are_grouped_by_content(plain):
    plain.conf.set("spark.dialtally.groupsPerTask", "100")
    unique_calls = [
        call(campaign=Random(seed).randbytes(128).hex()) for seed in range(2000)
    ]
    # Hashing skips nulls, so these two distinct calls collide.
    colliding_calls = [call(state="x"), call(region="x")]
    pair = [call(state="y") for _ in range(2)]
    large_group = [call(state="z") for _ in range(300)]
    sessions = make_df(
        plain, "call_sessions", [*unique_calls, *colliding_calls, *pair, *large_group]
    )
    with measuring(plain) as metrics:
        actual = sorted_tuples(
            find_duplicate_calls(sessions),
            "copies",
            "first_session_id",
            "last_session_id",
        )
    assert actual == [
        (len(group), group[0]["session_id"], group[-1]["session_id"])
        for group in (pair, large_group)
    ]
    assert metrics.shuffled_bytes < len(unique_calls) * 256 / 4


def test_gapless_refresh_does_not_shuffle_history(plain, service, tmp_path):
    state_store = Store(plain, str(tmp_path / "store"))
    with measuring(plain) as metrics:
        snapshot = count_new_calls(service, state_store, NOON, CallRules(gapless=True))
    assert get_sessions_added(snapshot) == [("t007", 1), ("t300", 1)]
    assert metrics.shuffled < HISTORY_SIZE / 4


def test_interrupted_billing_refresh_builds_document_once(spark, store):
    days = [f"{date(2024, 1, 1) + timedelta(day)}" for day in range(140)]
    names = [f"t{i}" for i in range(20)]
    tables = make_source(
        spark,
        tenants=list(map(tenant, names)),
        call_billing=[
            call_bill(name, day, 1, "1") for name, day in product(names, days)
        ],
        sms_billing=[],
    )
    with measuring(spark) as metrics:
        with stop_at_first_commit(after=True):
            refresh_billing(tables, store, NOON)
        snapshot = refresh_billing(tables, store, NOON)
    costs = published_costs(spark, snapshot.paths(BILLING_DOCUMENT), "current_month")
    assert sorted_tuples(costs, "call_cost", "billing_days") == [(19, len(days))] * len(
        names
    )
    assert store.unused_paths() == []
    assert metrics.shuffled < 5 * len(names) * len(days)


def test_cube_partition_count_scales_with_cell_count(plain):
    plain.conf.set("spark.dialtally.groupsPerTask", "800")
    calls = plain.range(2000).selectExpr(
        "if(id < 100, 'large', string(id DIV 4)) AS tenant",
        "DATE '2024-05-01' AS call_date",
        "string(id % 2) AS region",
        "if(id % 4 = 0, 'All', string(id)) AS use_case",
        "'hindi' AS language",
        *[f"1 AS {name}" for name in COUNTERS],
    )
    expected = Counter(
        (name, *combination)
        for name, *dimensions in sorted_tuples(
            calls, "tenant", "'2024-05'", *DRILLDOWN_FILTERS[1:]
        )
        for combination in product(*[(value, "All") for value in dimensions])
    )
    columns = ("tenant", *DRILLDOWN_FILTERS, "total", "spark_partition_id()")
    cube = sorted_tuples(build_drilldown_cube(calls), *columns)
    assert sorted((row[:-2], row[-2]) for row in cube) == sorted(expected.items())
    assert max(Counter(row[-1] for row in cube).values()) < len(cube) / 12


def test_checkpointed_ids_outside_lookback_window_are_not_shuffled(plain):
    plain.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    old_ids = [f"old{i}" for i in range(HISTORY_SIZE)]
    checkpoints = [
        ("a", NOON, [*old_ids, "e1", "e1", None]),
        ("b", NOON, None),
        (None, NOON, ["e1"]),
    ]
    uncounted = [("a", "e2"), ("a", None), ("b", "e1"), (None, "e1")]
    polls = [
        poll(*execution, "2024-05-22 11:30") for execution in [("a", "e1"), *uncounted]
    ]
    tables = make_source(
        plain,
        tenants=[tenant("a"), tenant("b")],
        call_checkpoints=checkpoints,
        executions=[*polls, poll("a", "old0", "2024-01-05 11:30")],
    )
    with measuring(plain) as metrics:
        increment = Increment.find(
            tables["tenants"], tables["call_checkpoints"], tables["executions"], ONE
        )
    recent = Counter(
        sorted_tuples(increment.recent, "tenant", "execution_id", "counted")
    )
    assert recent == Counter(
        [("a", "e1", True), *((*execution, False) for execution in uncounted)]
    )
    assert metrics.shuffled < HISTORY_SIZE / 4


@pytest.fixture
def crowded(plain, tmp_path):
    """A new tenant with a long history, plus a set of checkpointed tenants too large to broadcast."""
    names = [Random(seed).randbytes(512).hex() for seed in range(80)]
    pending_calls = [call(name, "e1", "2024-05-22 11:30") for name in names[:3]]
    append(
        tmp_path,
        tenants=list(map(tenant, ["new", "lost", *names])),
        call_checkpoints=[(name, utc("2024-05-22 11:00"), []) for name in names],
        executions=[poll(name, "e1", "2024-05-22 11:30") for name in names],
        call_sessions=[
            *pending_calls,
            call(names[0], "e0", "2024-05-22 11:30"),
            call("lost"),
            *(call("new") for _ in range(HISTORY_SIZE)),
        ],
    )
    return Tables(plain, str(tmp_path))


def get_added_call_counts(snapshot):
    return sorted(count for _, count in get_sessions_added(snapshot))


def test_initial_load_is_not_shuffled_with_many_new_executions(
    plain, crowded, tmp_path
):
    with measuring(plain) as metrics:
        snapshot = count_new_calls(crowded, Store(plain, str(tmp_path / "store")), NOON)
    assert get_added_call_counts(snapshot) == [1, 1, 1, 1, HISTORY_SIZE]
    assert metrics.shuffled < HISTORY_SIZE / 2


@pytest.fixture
def long_billed(plain):
    """Active accounts with 4,000 daily rows, whose names sort between two accounts with no cutoff."""
    plain.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    days = [f"{date(2024, 5, 5) - timedelta(day)}" for day in range(400)]
    names = [f"t{i}" for i in range(10)]
    active_ledger = json.dumps({"call": {day: {"calls": 1} for day in days}})
    idle_ledger = json.dumps({"call": {days[0]: {"duration_sec": 7}}})
    billing_keys = [*product(names, days), ("a", days[0]), ("z", days[-1])]
    return make_source(
        plain,
        tenants=list(map(tenant, ["a", *names, "z"])),
        stored_ledger=[("a", idle_ledger), *((name, active_ledger) for name in names)],
        call_billing=[call_bill(name, day, 2, "1") for name, day in billing_keys],
        sms_billing=[],
    )


def test_full_reload_does_not_shuffle_charges_of_other_accounts(plain, long_billed):
    stored_df = long_billed.imported_ledger
    with measuring(plain) as metrics:
        fetched_df = read_restatement(long_billed, stored_df).fetched
    assert (
        sorted(Counter(sorted_tuples(fetched_df, "tenant")).values())
        == [1] * 2 + [3] * 10
    )
    assert metrics.shuffled < stored_df.count() / 4


def test_finding_idle_accounts_does_not_reshuffle_ledger(plain, long_billed):
    stored_df = long_billed.imported_ledger
    restatement = read_restatement(long_billed, stored_df)
    [(seconds,)] = sorted_tuples(
        restatement.fetched.where("tenant = 'a'"), "duration_sec"
    )
    with measuring(plain) as metrics:
        ledger = materialize(restatement.ledger())
    assert Counter(sorted_tuples(ledger, "calls")) == {(1,): 3970, (2,): 32}
    assert sorted_tuples(ledger.where("tenant = 'a'"), "duration_sec") == [
        (seconds + 7,)
    ]
    assert metrics.shuffled < 1.25 * stored_df.count()


def test_initial_load_is_not_shuffled_when_another_tenant_fails(
    plain, crowded, tmp_path
):
    missing = Tables(plain, str(tmp_path / "missing"))
    databases = TenantDatabases(crowded, ["lost"], lambda database, name: missing[name])
    with measuring(plain) as metrics:
        snapshot = count_new_calls(
            databases, Store(plain, str(tmp_path / "store")), NOON
        )
    assert sorted_tuples(
        snapshot.read(OUTCOMES).where("outcome = 'failed'"), "tenant"
    ) == [("lost",)]
    assert get_added_call_counts(snapshot) == [1, 1, 1, HISTORY_SIZE]
    assert metrics.shuffled < HISTORY_SIZE / 2


def test_initial_load_is_not_shuffled_with_many_gapless_tenants(
    plain, crowded, tmp_path
):
    state_store = Store(plain, str(tmp_path / "store"))
    with measuring(plain) as metrics:
        snapshot = count_new_calls(crowded, state_store, NOON, CallRules(gapless=True))
    assert get_added_call_counts(snapshot) == [1, 1, 1, 2, HISTORY_SIZE]
    assert metrics.shuffled < HISTORY_SIZE / 2


def make_long_names(count):
    """Return names long enough that 100 exceed the ``plain`` session's broadcast threshold."""
    return [Random(seed).randbytes(256).hex() for seed in range(count)]


def test_calls_are_not_shuffled_with_many_new_tenants_and_executions(plain, tmp_path):
    names = make_long_names(200)
    new, resumed = names[:100], names[100:]
    append(
        tmp_path,
        tenants=list(map(tenant, ["lost", *names])),
        call_checkpoints=[(name, utc("2024-05-22 11:00"), []) for name in resumed],
        executions=[poll(name, "e1", "2024-05-22 11:30") for name in resumed],
        call_sessions=[
            *(
                call(name, "e1")
                for name in (new[0], resumed[0])
                for _ in range(HISTORY_SIZE)
            ),
            *(call(name, None) for name in (new[1], resumed[1], "lost")),
        ],
    )
    shared = Tables(plain, str(tmp_path))
    missing = Tables(plain, str(tmp_path / "missing"))
    databases = TenantDatabases(shared, ["lost"], lambda database, name: missing[name])
    with measuring(plain) as metrics:
        snapshot = count_new_calls(
            databases, Store(plain, str(tmp_path / "store")), NOON
        )
    assert sorted_tuples(
        snapshot.read(OUTCOMES).where("outcome = 'failed'"), "tenant"
    ) == [("lost",)]
    assert dict(get_sessions_added(snapshot)) == {
        new[0]: HISTORY_SIZE,
        new[1]: 1,
        resumed[0]: HISTORY_SIZE,
    }
    assert metrics.shuffled < HISTORY_SIZE / 4


@pytest.mark.parametrize("broadcast_limit", ["32k", "-1"])
def test_semi_join_drops_bloom_filter_false_positives(plain, broadcast_limit):
    plain.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    keys = ["a", "b"]
    facts = plain.range(100_000).selectExpr(
        "nullif(id DIV 4, 0) AS a", "nullif(id % 2, 0) AS b"
    )
    lookup = facts.where("a IS NULL OR a % 500 = 0")
    expected = Counter(facts.join(lookup, keys, "left_semi").collect())
    assert apply_bloom_filter(facts.dropna(), lookup, keys).count() > expected.total()
    matched_df = semi_join_by_keys(
        facts, Lookup(lookup, small=False), keys, spread_by=keys
    )
    assert Counter(matched_df.collect()) == expected


def test_caller_supplied_table_is_not_repeatable(plain, service):
    overridden_tables = Tables(
        plain, service.folder, given={"call_sessions": service["call_sessions"]}
    )
    for tables, repeatable in ((service, True), (overridden_tables, False)):
        databases = TenantDatabases(tables, [], lambda database, name: service[name])
        assert tables.is_repeatable("call_sessions") is repeatable
        assert databases.is_repeatable("call_sessions") is repeatable


def test_calls_are_not_shuffled_when_many_tenants_share_a_watermark(plain, tmp_path):
    lagging, ahead, unlisted, *aligned = make_long_names(103)
    watermarks = [
        (lagging, "09:00"),
        (ahead, "11:00"),
        *product([lagging, *aligned], ["10:00"]),
    ]
    times = ("09:00", "09:30", "10:00", "10:30", "11:00", "11:30", "12:30")
    timestamps = [None, *(f"2024-05-22 {time}" for time in times)]
    calling_tenants = (lagging, ahead, unlisted, aligned[0])
    append(
        tmp_path,
        tenants=list(map(tenant, [lagging, ahead, *aligned])),
        call_checkpoints=[
            (name, utc(f"2024-05-22 {time}"), []) for name, time in watermarks
        ],
        executions=[],
        call_sessions=[
            *(
                call(name, None, timestamp)
                for name, timestamp in product(calling_tenants, timestamps)
            ),
            *(call(aligned[1], None, "2024-05-22 10:30") for _ in range(HISTORY_SIZE)),
        ],
    )
    tables = Tables(plain, str(tmp_path))
    state_store = Store(plain, str(tmp_path / "store"))
    with measuring(plain) as metrics:
        snapshot = count_new_calls(tables, state_store, NOON, CallRules(gapless=True))
    assert dict(get_sessions_added(snapshot)) == {
        lagging: 5,
        ahead: 1,
        aligned[0]: 3,
        aligned[1]: HISTORY_SIZE,
    }
    assert metrics.shuffled < HISTORY_SIZE / 4
