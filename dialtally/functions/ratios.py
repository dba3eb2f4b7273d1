"""Rounding and safe division helpers for report metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_exact(value: Column, places: int) -> Column:
    """Round a double half-even using its exact binary value, for up to 10 decimal places.

    ``round`` and ``bround`` use the shortest decimal representation instead, so they treat 0.15 as
    a tie although the double is slightly below it. Scaling is the only inexact step here, and its
    error matters only when the scaled value is a tie. Splitting the value into high and low parts,
    which both scale exactly, recovers the sign of that error to break the tie.
    """
    scale = float(10**places)
    scaled = value * scale
    high_part = value.cast("FLOAT").cast("DOUBLE")
    scaling_error = (high_part * scale - scaled) + (value - high_part) * scale
    is_tie = F.abs(scaled - F.rint(scaled)) == 0.5
    rounded = F.rint(
        F.when(is_tie, scaled + F.signum(scaling_error) / 2).otherwise(scaled)
    )
    # Adding zero normalizes -0.0 to 0.0.
    return F.when(F.abs(scaled) < 2.0**53, rounded / scale + 0.0).otherwise(value)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero."""
    return F.ifnull(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(
    numerator: Column | str, denominator: Column | str, places: int | None = 2
) -> Column:
    """Return a percentage, or 0 if the denominator is zero. ``places=None`` disables rounding."""
    percentage = ratio(numerator, denominator) * 100
    return percentage if places is None else round_exact(percentage, places)


def capped_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return a percentage capped at 100.

    Unconnected calls may have outcomes, so uncapped rates can exceed 100.
    """
    return F.least(percent(numerator, denominator), F.lit(100.0))


def seconds_to_hours(seconds: Column, places: int = 2) -> Column:
    """Convert seconds to hours, rounded to ``places`` decimal places."""
    return round_exact(seconds.cast("DOUBLE") / 3600, places)


def round_to_cents(amount: Column | str) -> Column:
    """Round an exact decimal amount half-even to two decimal places."""
    return F.bround(amount, 2)
