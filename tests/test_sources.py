"""Readers of JSON, CSV and state files. Every payload here, corrupted or not, is made up."""

import json
from datetime import date
from decimal import Decimal

import pytest

from dialtally import Tables
from dialtally.operators.rollup import consolidate
from dialtally.plans.feed_ingest import REJECTED, SESSIONS, ingest_feed
from dialtally.sources import state_files
from dialtally.sources.ledger_json import parse_ledgers
from dialtally.sources.rollup_csv import read_cells, parse_rollup_rows
from dialtally.sources.session_feed import parse_messages
from tests.rows import make_df, make_source, sorted_tuples, utc


def parse_payloads(spark, payloads, expression):
    feed = make_df(
        spark, "session_feed", [(n, "acme", text) for n, text in enumerate(payloads)]
    )
    rows = sorted(sorted_tuples(parse_messages(feed), "message_id", expression))
    return [value for _, value in rows]


def test_only_one_complete_object_is_a_document(spark):
    good = '{"created_at": "2024-05-21"}'
    broken = [
        None,
        "",
        "null",
        "5",
        good[:-1],
        f"[{good}]",
        f"{good} x",
        f"{good},1",
        f"{good}]",
    ]
    broken += [f"{good},1] x", good.replace('"', "'"), '{"a": NaN}', '{"STATE": 01}']
    assert set(parse_payloads(spark, broken, "status")) == {"malformed"}
    assert parse_payloads(spark, [f"\n {good}\t", "{}", good.upper()], "status") == [
        "ok",
        "no_created_at",
        "no_created_at",
    ]


def test_numbers_in_text_fields_stay_as_written(spark):
    written = ["2", "2.0", "1.50", "-0", "1E3", "9" * 50]
    payloads = [
        f'{{"user_info": {{"row": {{"CAMPAIGN_FLAG" :\n{n}}}}}}}' for n in written
    ]
    assert parse_payloads(spark, payloads, "user_info.row.CAMPAIGN_FLAG") == written


def test_text_that_looks_like_a_field_is_left_alone(spark):
    text = 'x "STATE": 5 \\"REGION":1.0'
    assert parse_payloads(
        spark, [json.dumps({"execution_id": text})], "execution_id"
    ) == [text]


def test_durations_depend_on_their_json_type(spark):
    cases = {
        "12.9": 12,
        "-12.9": -12,
        "1e2": 100,
        '"12.9"': 0,
        '" +12\\t"': 12,
        "true": 0,
    }
    cases |= {str(2**63 - 1): 2**63 - 1, str(2**63): 0, "1e999": 0, "null": 0, "[5]": 0}
    cases |= {
        "9.223372036854775808e18": 0,
        "-9.223372036854775808E+18": -(2**63),
        "0e999": 0,
    }
    cases |= {
        "12." + "9" * 41: 12,
        "0.0012e4": 12,
        "5e-1": 0,
        "1" + "0" * 1200 + "e-1199": 10,
    }
    payloads = [f'{{"call_info": {{"Duration": {value}}}}}' for value in cases]
    assert parse_payloads(spark, payloads, "duration_sec") == list(cases.values())


def test_an_offset_stays_under_a_day_and_the_feed_takes_no_epoch_date(spark):
    offsets = {"+23:59": True, "-22:99": True, "+23:60": False, "-24:00": False}
    payloads = [
        json.dumps({"created_at": f"2024-05-21T10:00:00{text}"}) for text in offsets
    ]
    payloads.append('{"created_at": {"$date": 1716375600000}}')
    assert parse_payloads(spark, payloads, "status = 'ok'") == [
        *offsets.values(),
        False,
    ]


def test_ingest_keeps_rejects_and_redeliveries_out_of_the_sessions(spark, store):
    good = (1, "acme", '{"created_at": {"$date": "2024-03-10T02:30:00.1234567+05:30"}}')
    feed = [good, good, (2, "acme", "{"), (3, "acme", '{"created_at": 5}')]
    saved = ingest_feed(make_source(spark, session_feed=feed), store)
    stored_at = round(utc("2024-03-10 02:30:00.123456").timestamp() * 1e6)
    assert sorted_tuples(
        saved.read(SESSIONS), "session_id", "unix_micros(created_at)"
    ) == [(1, stored_at)]
    assert sorted_tuples(saved.read(REJECTED), "status") == [
        ("malformed",),
        ("no_created_at",),
    ]


def test_ledger_costs_round_half_even_and_junk_is_skipped(spark):
    ledger = """{"call": {
        "2024-05-01": {"cost": 0.0000025, "calls": 2.9, "sms_count": 8},
        "2024-05-02": {"cost": 3.5e-6, "calls": "4"},
        "2024-05-03": {"cost": 0.00000250000000000001, "calls": true},
        "2024-05-07": {"cost": "1E3", "calls": -2.5e1},
        "2024-05-04": {"cost": 123456789012345678.0000005},
        "2024-05-05": 7, "2024-5-6": {}, "total": {"cost": 1}},
        "sms": [], "mail": {"2024-05-01": {}}}"""
    days = parse_ledgers(
        make_df(spark, "stored_ledger", [("acme", ledger), ("cut", ledger[:-1])])
    )
    assert sorted_tuples(days, "day(bill_date)", "cost", "calls", "sms_count") == [
        (1, Decimal("0.000002"), 2, 0),
        (2, Decimal("0.000004"), 0, 0),
        (3, Decimal("0.000003"), 0, 0),
        (4, Decimal("123456789012345678"), 0, 0),
        (7, 0, -25, 0),
    ]


def test_csv_files_of_different_layouts_are_matched_by_header(spark, tmp_path):
    current = (
        "Company name,State,Total_calls,Positive disposition,Other disposition,Disposed calls\r\n"
        'acme,"GOA, ""N""\nside",2,1,1,\r\n'
        "acme, padded ,-,1\r\n"
    )
    older = (
        "\ufeff Total_calls ,Company name,Positive disposition,State\n"
        '3.0,acme,2,"GOA, ""N""\nside"'
    )
    (tmp_path / "current.csv").write_bytes(current.encode())
    (tmp_path / "older [1] 5%+.csv").write_bytes(older.encode())
    (tmp_path / "empty.csv").touch()
    merged = consolidate(parse_rollup_rows(read_cells(spark, str(tmp_path))))
    assert sorted_tuples(merged, "state", "total", "positive", "other", "disposed") == [
        (" padded ", 0, 1, 0, 0),
        ('GOA, "N"\nside', 5, 3, 1, 2),
    ]


def test_a_csv_file_without_the_header_is_refused(spark, tmp_path):
    (tmp_path / "bare.csv").write_text("acme,GOA,2\nacme,GOA,3\n")
    with pytest.raises(ValueError, match=r"bare\.csv"):
        read_cells(spark, str(tmp_path))


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_tables_read_alike_in_other_formats(spark, awkward_dir, tmp_path, file_format):
    sessions = Tables(spark, str(awkward_dir))["call_sessions"]
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    sessions.write.save(
        f"{tmp_path}/call_sessions.{file_format}", file_format, **options
    )
    copy = Tables(spark, str(tmp_path), file_format)["call_sessions"]
    recent = "created_at IS NULL OR unix_seconds(created_at) > 0"
    assert sorted_tuples(copy.where(recent)) == sorted_tuples(sessions.where(recent))


def test_state_files_become_tables(spark, tmp_path):
    def read(reader, content):
        path = tmp_path / f"{reader.__name__}.json"
        path.write_text(json.dumps(content, indent=2))
        return reader(spark, str(path))

    time = "2024-05-21T08:30:00"
    seconds = utc("2024-05-21 08:30").timestamp()
    calls = {"new": {"last_time": time, "done_ids": ["e1"]}, "old": time}
    calls = read(state_files.read_call_checkpoints, calls)
    assert sorted_tuples(calls, "tenant", "unix_seconds(last_time)", "done_ids") == [
        ("new", seconds, ["e1"]),
        ("old", seconds, None),
    ]
    notes = {"acme": {"last_run": time, "sms_last_date": "2024-05-20"}}
    notes = read(state_files.read_billing_checkpoints, notes)
    assert sorted_tuples(notes, "unix_seconds(last_run)") == [(seconds,)]
    assert sorted_tuples(notes, "call_last_date", "sms_last_date") == [
        (None, date(2024, 5, 20))
    ]
    ledgers = read(
        state_files.read_stored_ledger, {"acme": {"sms": {"2024-05-20": {"cost": 1.5}}}}
    )
    assert sorted_tuples(parse_ledgers(ledgers), "tenant", "channel", "cost") == [
        ("acme", "sms", 1.5)
    ]


def test_a_damaged_state_file_is_an_error(spark, tmp_path):
    (tmp_path / "state.json").write_text('{"acme": "2024-05-21T08:30:00"')
    with pytest.raises(Exception, match="not one JSON object"):
        state_files.read_call_checkpoints(spark, str(tmp_path / "state.json")).collect()
