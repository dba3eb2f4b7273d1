"""A small set of tables in which nearly every value is an edge case.

All of the data is synthetic, including the deliberately corrupted JSON.
"""

import json
from random import Random

import pyarrow.parquet as pq

from dialtally.default_rules import DEFAULT_RULES
from dialtally.functions.calendar import PERIODS
from dialtally.operators.rollup import COUNTERS
from tests.rows import make_stored_table, call, call_bill, poll, sms_bill, tenant, utc

TENANTS = [
    "acme",
    "Acme",
    " acme",
    "admin",
    'a,"b"\nc',
    "ज़ेड",
    "a/b",
    "idle",
    "lost",
    "unlisted",
]
EXECUTIONS = [None, "", "e1", "E1", "e2", "e3", "e4", "e5"]
INSTANTS = [
    None,
    "1969-12-31 23:59:59.5",
    "2024-03-10 02:30",
    "2024-03-31 16:30",
    "2024-04-30 16:30:00.000001",
    "2024-05-19 16:30",
    "2024-05-19 16:30:00.000001",
    "2024-05-21 08:30",
    "2024-05-22 16:30",
    "2024-05-23 00:00",
]
CALL_TEXT = {
    "start": [
        *["2024-03-10 02:30:00", "2024-05-21 14:00:00", "2024-05-21 23:59:59"] * 3,
        *[None, "", "2024-02-30 10:00:00", "2024-05-22T09:00:00", "2024-5-2 9:5:7"],
        *["2024-05-22 24:00:00", "2024-05-22 10:00:60", "2024-05-22 10:00:00\n"],
        *["0000-01-01 00:00:00", "1969-12-31 23:59:59", "२०२४-05-22 10:00:00"],
        *["0001-01-01 00:00:00", "1582-10-10 10:00:00", "9999-12-31 23:59:59"],
    ],
    "duration": [
        *[
            None,
            "",
            "0",
            "1",
            "+7",
            "-3",
            "007",
            " 45\t",
            "12.5",
            "1e2",
            "90000",
            "१२",
            "5\n",
        ],
        *["2147483647", "2147483648", "9223372036854775808"],
    ],
    "answer": [None, "", " ", "yes", "yes", "yes"],
    "status": [None, "failed", " completed", "COMPLETED", "completed", "completed"],
    "code": [None, "", " ", "ptp", "PTP\xa0", "greeting only", "NC", "XYZ"],
    "language": [
        *[
            None,
            "",
            "? ?",
            "1e3",
            "NaN",
            "-.5",
            "१२",
            "1d",
            "***",
            "\u2003Hindi\u3000",
            "te_IN",
        ],
        *[
            "hindi, tamil/telugu",
            "english/hindi",
            "/hindi",
            "hi - en",
            "multi_language",
            "o'dia2x",
        ],
    ],
    "state": [
        *[
            None,
            "",
            "**",
            "kt",
            "unknown",
            " Pune\n",
            "kerala",
            "kerla",
            "keralaa",
            "karla",
        ],
        *['Goa, "north"', "a\r\nb", "a\rb", "back\\slash", "केरला", "केरलाा"],
    ],
    "region": [None, "", "india", "South Zone", "\x85north", "zone 9"],
    "campaign": [None, "", " ", "UNKNOWN", "Spring", "spring", "Spring ", "Ünique"],
    "flag": [None, "", "abc", "Abc", "2", "pre-due", "PD", "All", "two  words", "#1"],
}
BILL_DAYS = [
    *[
        "2023-01-31",
        "2023-03-31",
        "2023-04-01",
        "2023-05-22",
        "2024-02-29",
        "2024-03-28",
    ],
    *[
        "2024-03-30",
        "2024-03-31",
        "2024-04-01",
        "2024-04-22",
        "2024-05-17",
        "2024-05-19",
    ],
    *["2024-05-20", "2024-05-22", "2024-12-31", "0003-01-01", "1582-10-10"],
]
INVALID_DAYS = [
    (2024, 5, 32),
    (2023, 2, 29),
    (2024, 13, 1),
    (0, 1, 1),
    (10000, 1, 1),
    (2025, None, 1),
]
COSTS = [None, "0", "0", "1.004", "1.005", "1.015", "-2.5", "0.000001", "123456.789012"]
COUNTS = [None, 0, 0, 1, 7, -1]
COUNTER_CELLS = [
    None,
    "",
    "-",
    "0",
    "1",
    "2",
    "32",
    "3.0",
    "2.75",
    "-1.5",
    " +4\t",
    "1e3",
    ".5",
    "5.",
]
COUNTER_CELLS += ["1234567890123", "३", "7\n"]
DATE_LABELS = [
    None,
    "",
    "soon",
    "21-05-2024",
    " 21-5-2024",
    "2024-05-21",
    "30-02-2024",
    "1-1-24",
]
HOUR_LABELS = [
    None,
    "",
    "noon",
    "02:00:00 PM",
    "2:00:00 PM",
    "12:30:00 AM",
    " 02:00:00 pm",
]
HOUR_LABELS += [
    "14:00:00 PM",
    "00:00:00 AM",
    "011:00:00 AM",
    "02:00:60 PM",
    "02:00:00 PM\n",
]
JSON_TIMES = [
    *["2024-05-21", "2024-05-21T23:59:59.9999999Z", "2024-03-10 02:30:00+05:30"] * 2,
    *[
        {"$date": "2024-05-22T01:02:03-08:00"},
        {"$date": 1716339723000},
        {"$DATE": "2024-05-21"},
    ],
    *[
        None,
        20240521,
        "2024-02-30",
        "2024-05-21T24:00:00",
        "2024-05-21T10:00",
        " 2024-05-21",
    ],
]


def write_edge_case_tables(folder, seed=7):
    for name, records in _generate_tables(Random(seed)).items():
        pq.write_table(make_stored_table(name, records), folder / f"{name}.parquet")


def _generate_tables(rng):
    choice = rng.choice
    active_tenants = [name for name in TENANTS if name != "idle"] + ["acme"] * 4

    def make_call():
        text_fields = {field: choice(values) for field, values in CALL_TEXT.items()}
        record = call(
            choice(active_tenants), choice(EXECUTIONS), choice(INSTANTS), **text_fields
        )
        if rng.random() < 0.1:
            record[choice(["call_info", "model_data", "user_info"])] = None
        return record

    def make_payload():
        document = {**make_call(), "created_at": choice(JSON_TIMES)}
        if document["call_info"] and rng.random() < 0.4:
            document["call_info"]["Duration"] = choice(
                [12.9, -12.9, 7, 1e30, True, [1], 2**40]
            )
        if rng.random() < 0.2:
            document["model_data"] = choice(
                [{"language_detected": 0.85}, "text", [1], 5]
            )
            document["user_info"] = {
                "row": choice([{"CAMPAIGN_FLAG": 2.0}, {"state": "goa"}, []])
            }
        return _maybe_corrupt(rng, json.dumps(document))

    def make_ledger_json():
        def make_day_entry():
            numbers = [0, 0, 3, 2.9, -1, "4", True, None]
            measures = {
                name: choice(numbers) for name in ("calls", "duration_sec", "sms_count")
            }
            return choice(
                [
                    {**measures, "cost": choice([0, 0, 1.005, 2.5e-6, 3.5e-6, "1"])},
                    {},
                    5,
                ]
            )

        keys = [*BILL_DAYS, "2024-5-1", "2024-02-30", "total"]
        channels = rng.sample(["call", "sms", "CALL", "mail"], 3)
        return json.dumps(
            {
                c: {key: make_day_entry() for key in rng.sample(keys, 9)}
                for c in channels
            }
        )

    def make_bill(factory, **kwargs):
        day = choice([*BILL_DAYS * 2, *INVALID_DAYS, "0001-01-01", "9999-12-31"])
        return factory(
            choice(active_tenants),
            day,
            choice(COUNTS),
            choice(COSTS),
            choice(COUNTS),
            **kwargs,
        )

    def make_rollup_row():
        keys = {
            "state": "state",
            "use_case": "flag",
            "language": "language",
            "region": "region",
        }
        return {
            "tenant": choice(TENANTS),
            "date_label": choice(DATE_LABELS),
            "hour_label": choice(HOUR_LABELS),
            **{key: choice(CALL_TEXT[field]) for key, field in keys.items()},
            **{name: choice(COUNTER_CELLS) for name in COUNTERS},
        }

    calls = [make_call() for _ in range(900)]
    feed = [(i, choice(active_tenants), make_payload()) for i in range(400)]
    rollup_rows = [make_rollup_row() for _ in range(400)]
    row_without_counters = {
        "tenant": "zeros",
        "date_label": "21-05-2024",
        "hour_label": "noon",
    }
    return {
        "call_sessions": calls
        + [{**c, "session_id": -c["session_id"]} for c in calls[:40]],
        "session_feed": feed + feed[:60],
        "executions": [
            poll(
                choice(TENANTS),
                choice(EXECUTIONS[1:]),
                choice(INSTANTS),
                choice(INSTANTS[1:]),
            )
            for _ in range(50)
        ],
        "call_billing": [make_bill(call_bill) for _ in range(90)],
        "sms_billing": [
            make_bill(sms_bill, production_cost=choice(COSTS)) for _ in range(60)
        ],
        "tenants": [
            tenant(
                name,
                included=name != " acme",
                excluded=name == "Acme",
                display_name=choice([None, "", "12", "Société"]),
                report_order=choice([None, 1, 2]),
            )
            for name in TENANTS[:-1]
        ],
        "billing_floors": [
            (name, period, *make_bill(call_bill)["stats"].values())
            for name in TENANTS
            for period in rng.sample([*PERIODS, "Today"], 3)
        ],
        "vocabulary": [
            (k, *rule) for k, rules in DEFAULT_RULES.items() for rule in rules.items()
        ],
        "stored_rollup": [*rollup_rows, *rollup_rows[:30], row_without_counters],
        "stored_ledger": [
            (name, _maybe_corrupt(rng, make_ledger_json())) for name in TENANTS
        ],
        "call_checkpoints": [
            (
                name,
                utc(choice(INSTANTS[4:])),
                choice([None, [], ["e1", "e1", None, "e9"], EXECUTIONS]),
            )
            for name in TENANTS
            if name not in ("idle", "lost")
        ],
        "billing_checkpoints": [
            (
                name,
                utc(choice(INSTANTS[1:])),
                choice(COUNTS),
                3,
                None,
                utc("2024-05-01").date(),
            )
            for name in TENANTS[1:]
        ],
    }


def _maybe_corrupt(rng, text):
    corrupt_variants = [None, "", "null", text[:-1], f"{text} junk", f"{text}]"]
    corrupt_variants += [f"[{text}]", f"{text},{text}"]
    return rng.choice(corrupt_variants) if rng.random() < 0.15 else text
