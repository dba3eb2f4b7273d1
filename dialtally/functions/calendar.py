"""Business days, fiscal years and the ten reporting periods."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from dialtally.functions.clock import IST_OFFSET, as_utc, to_utc_ntz

# Daily charges are posted at 19:00 IST, expressed here as an offset from midnight UTC.
CHARGES_POSTED_AFTER = timedelta(hours=19) - IST_OFFSET

# Reporting periods in report order: name -> (start boundary, end boundary).
PERIODS = {
    "today": ("day", "day"),
    "this_week": ("monday", "day"),
    "last_week": ("last_monday", "last_sunday"),
    "current_month": ("month_start", "day"),
    "last_month_same_date": ("last_month_start", "month_ago"),
    "last_month_total": ("last_month_start", "last_month_end"),
    "last_month_same_day": ("month_ago", "month_ago"),
    "rolling_12m": ("year_ago", "day"),
    "this_year": ("fiscal_start", "day"),
    "last_year": ("last_fiscal_start", "last_fiscal_end"),
}


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a Gregorian date, or return null if it is invalid or outside the years 1 to 9999."""
    zero = F.lit(0)
    midnight = F.try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return F.when(year.between(1, 9999), midnight.cast("DATE"))


def business_day(moment: Column) -> Column:
    """Return the latest date whose charges had been posted as of the given timestamp."""
    return (to_utc_ntz(moment) - F.lit(CHARGES_POSTED_AFTER)).cast("DATE")


def reference_date(run_time: datetime) -> date:
    """Return the :func:`business_day` that a run at ``run_time`` reports on."""
    return (as_utc(run_time) - CHARGES_POSTED_AFTER).date()


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def fiscal_year(day: Column) -> Column:
    """Return the starting year of the April-to-March fiscal year containing ``day``."""
    return F.year(F.add_months(day, -3))


def fiscal_start(day: Column, year_offset: int = 0) -> Column:
    """Return the fiscal year start (1 April) for ``day``, shifted by ``year_offset`` years."""
    return F.make_date(fiscal_year(day) + year_offset, F.lit(4), F.lit(1))


def fiscal_label(day: Column, year_offset: int = 0) -> Column:
    """Return the fiscal year label for ``day``, such as ``Apr 2024 – Mar 2025``."""
    year = fiscal_year(day) + year_offset
    return F.format_string("Apr %d – Mar %d", year, year + 1)


def partial_months(day: date) -> list[date]:
    """Return the start dates of months that the :func:`periods` for ``day`` may partially cover."""
    this_month = day.replace(day=1)
    last_month = (this_month - timedelta(days=1)).replace(day=1)
    return [this_month, last_month, this_month.replace(year=day.year - 1)]


def periods(day: Column) -> Column:
    """Return the ten periods as of ``day`` as an array of (period_name, period_start, period_end).

    Both bounds are inclusive. Month and year offsets are clamped to the end of the target month.
    """
    monday = week_start(day)
    month_ago = F.add_months(day, -1)
    boundaries = {
        "day": day,
        "monday": monday,
        "last_monday": F.date_sub(monday, 7),
        "last_sunday": F.date_sub(monday, 1),
        "month_start": F.trunc(day, "month"),
        "month_ago": month_ago,
        "last_month_start": F.trunc(month_ago, "month"),
        "last_month_end": F.last_day(month_ago),
        "year_ago": F.add_months(day, -12),
        "fiscal_start": fiscal_start(day),
        "last_fiscal_start": fiscal_start(day, -1),
        "last_fiscal_end": F.date_sub(fiscal_start(day), 1),
    }
    period_structs = [
        F.struct(F.lit(name), boundaries[start], boundaries[end]).cast(
            "STRUCT<period_name: STRING, period_start: DATE, period_end: DATE>"
        )
        for name, (start, end) in PERIODS.items()
    ]
    return F.array(*period_structs)
