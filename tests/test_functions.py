from contextlib import suppress
from datetime import date, datetime, timedelta
from itertools import product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dialtally.functions import calendar, clock
from dialtally.functions.ratios import round_exact
from dialtally.functions.text import WHITE_SPACE, strip, title_case, parse_integer
from tests.rows import evaluate, utc

few_examples = settings(max_examples=10, deadline=None, derandomize=True, database=None)


def assert_cases(spark, function, cases, value_type="STRING"):
    assert (
        dict(zip(cases, evaluate(spark, function, cases, value_type), strict=True))
        == cases
    )


@few_examples
@given(st.lists(st.text(WHITE_SPACE + "a\u200bह😀"), min_size=20))
def test_strip_removes_unicode_whitespace(spark, texts):
    assert evaluate(spark, strip, texts) == [text.strip() for text in texts]


@few_examples
@given(st.lists(st.text("abéßǆжह'2 *😀"), min_size=20))
def test_title_case_matches_python(spark, texts):
    assert evaluate(spark, title_case, texts) == [text.title() for text in texts]


def test_parse_integer_accepts_only_in_range_ascii_integers(spark):
    invalid_cases = dict.fromkeys(
        ["2147483648", "12.5", " 1", "1\n", "१", "", "-", None]
    )
    cases = {"+7": 7, "-2147483648": -(2**31), "0" * 30 + "12": 12, **invalid_cases}
    assert_cases(spark, lambda text: parse_integer(text, "INT"), cases)


@pytest.mark.parametrize("places", [1, 2, 4, 6])
def test_round_exact_matches_python(spark, places):
    rng = Random(places)
    values = [(i + 0.5) / 10**places for i in range(-3000, 3000)]
    values += [seconds / 3600 for seconds in range(0, 90_000, 9)]
    values += [
        count / total * 100 for total in (32, 160, 800) for count in range(total)
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-9, 20) for _ in range(5000)]
    rounded = evaluate(
        spark, lambda value: round_exact(value, places), values, "DOUBLE"
    )
    assert rounded == [round(value, places) for value in values]


def test_strict_and_lenient_start_time_parsing(spark):
    invalid = ["2024-02-30 10:00:00", "2024-01-05 24:00:00", "2024-01-05 10:00:60"]
    invalid = dict.fromkeys(
        [*invalid, "0000-01-01 00:00:00", "2024-01-05 10:00:00.5", "2024-01-05"]
    )
    valid = {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)}
    lenient_only = dict.fromkeys(
        ["2024-01-05T09:05:00", "2024-1-5 9:5:0"], datetime(2024, 1, 5, 9, 5)
    )
    assert_cases(
        spark, clock.strict_clock, {**valid, **invalid, **dict.fromkeys(lenient_only)}
    )
    assert_cases(spark, clock.lenient_clock, {**valid, **invalid, **lenient_only})


def test_hour_labels_round_trip(spark):
    labels = evaluate(spark, clock.hour_label, range(24), "INT")
    assert [labels[hour] for hour in (0, 12, 15)] == [
        "12:00:00 AM",
        "12:00:00 PM",
        "03:00:00 PM",
    ]
    assert evaluate(spark, clock.parse_hour_label, labels) == list(range(24))


def test_display_hour_shortens_only_valid_times(spark):
    invalid_labels = [
        "noon",
        "13:00:00 PM",
        "00:00:00 AM",
        "011:00:00 AM",
        "3:00:00  PM",
    ]
    cases = {"03:00:00 PM": "3:00 PM", " 10:30:59 am": "10:30 AM"}
    assert_cases(
        spark, clock.display_hour, cases | {label: label for label in invalid_labels}
    )


def test_parse_date_label_accepts_day_first_and_iso_formats(spark):
    valid_cases = dict.fromkeys(
        ["05-01-2024", "\t5-1-2024 ", "2024-01-05"], date(2024, 1, 5)
    )
    invalid_cases = dict.fromkeys(
        ["soon", "30-02-2024", "5-1-24", "05/01/2024", "01-01-0000", None]
    )
    assert_cases(spark, clock.parse_date_label, valid_cases | invalid_cases)


def test_parse_date_label_matches_strptime(spark):
    parts = [
        "",
        "0",
        "1",
        "02",
        "12",
        "29",
        "31",
        "001",
        "0000",
        "2023",
        "2024",
        "१",
        "+1",
    ]
    paddings = [("", ""), ("\xa0", "\n"), ("", " x"), ("\x1f", "")]
    labels = [
        prefix + "-".join(fields) + suffix
        for fields in product(parts, repeat=3)
        for prefix, suffix in paddings
    ]

    def parse_with_strptime(label):
        text = label.strip(WHITE_SPACE)
        for pattern in ("%d-%m-%Y", "%Y-%m-%d") if text.isascii() else ():
            with suppress(ValueError):
                return datetime.strptime(text, pattern).date()
        return None

    assert evaluate(spark, clock.parse_date_label, labels) == list(
        map(parse_with_strptime, labels)
    )


def test_business_day_rolls_over_at_7pm_ist(spark):
    cases = {
        utc("2024-04-01 13:29:59"): date(2024, 3, 31),
        utc("2024-04-01 13:30:00"): date(2024, 4, 1),
        utc("2024-04-01 20:00:00"): date(2024, 4, 1),
    }
    assert_cases(spark, calendar.business_day, cases, "TIMESTAMP")
    for timestamp, expected_date in cases.items():
        assert calendar.reference_date(timestamp.astimezone(clock.IST)) == expected_date
        assert calendar.reference_date(timestamp.replace(tzinfo=None)) == expected_date


@pytest.mark.parametrize(
    ("day", "period", "start", "end"),
    [
        ("2024-02-29", "rolling_12m", "2023-02-28", "2024-02-29"),
        ("2024-02-29", "last_month_same_date", "2024-01-01", "2024-01-29"),
        ("2024-03-31", "last_month_same_day", "2024-02-29", "2024-02-29"),
        ("2024-03-31", "this_week", "2024-03-25", "2024-03-31"),
        ("2024-03-31", "this_year", "2023-04-01", "2024-03-31"),
        ("2024-03-31", "last_year", "2022-04-01", "2023-03-31"),
        ("2024-04-01", "last_week", "2024-03-25", "2024-03-31"),
        ("2024-04-01", "last_month_total", "2024-03-01", "2024-03-31"),
        ("2024-04-01", "this_year", "2024-04-01", "2024-04-01"),
        ("2024-04-01", "last_year", "2023-04-01", "2024-03-31"),
    ],
)
def test_periods_at_calendar_boundaries(spark, day, period, start, end):
    [period_ranges] = evaluate(
        spark, calendar.periods, [date.fromisoformat(day)], "DATE"
    )
    assert (period, date.fromisoformat(start), date.fromisoformat(end)) in period_ranges


def test_try_make_date_accepts_only_valid_dates(spark):
    valid_dates = {date(2023, 1, 1) + timedelta(days=offset) for offset in range(731)}
    dates_by_ymd = {day.timetuple()[:3]: day for day in valid_dates}
    ymd_tuples = [
        (y, m, d)
        for y in (0, 2023, 2024, 10000, None)
        for m in range(14)
        for d in range(33)
    ]
    actual = evaluate(
        spark,
        lambda ymd: calendar.try_make_date(*[F.get(ymd, i) for i in range(3)]),
        ymd_tuples,
        "ARRAY<INT>",
    )
    assert actual == [dates_by_ymd.get(ymd) for ymd in ymd_tuples]
