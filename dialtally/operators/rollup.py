"""The hourly call rollup: additive counters by tenant, normalized dimensions, date and hour.

Because counters are additive, partial rollups over any split of the calls merge into the full
rollup. Rates are derived last and never stored.

Each stored delta also counts the ``lines`` it adds to a key. Corrections retract rows with negative
counters and line counts, and a key is dropped once all its lines are retracted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtally.functions import clock
from dialtally.functions.dimensions import UNKNOWN, UNKNOWN_LANGUAGE
from dialtally.functions.ratios import seconds_to_hours, percent, round_exact
from dialtally.operators.scaling import (
    split_duplicate_candidates,
    spread_join,
    sum_columns,
)
from dialtally.operators.sessions import with_dimensions, with_language, with_use_case
from dialtally.vocabulary import Vocabulary

COUNTERS = (
    "total",
    "connected",
    "disposed",
    "duration_sec",
    "positive",
    "negative",
    "other",
    "listen",
)
DIMENSIONS = ("tenant", "state", "use_case", "language", "region")
RAW_DIMENSIONS = (
    "raw_state",
    "raw_region",
    "raw_language",
    "raw_use_case",
    "raw_campaign",
)
CALL_HOUR_KEYS = ("call_date", "call_hour")
LABELS = ("date_label", "hour_label")

# The stored rollup keeps its labels alongside the typed date and hour, because rows imported from
# CSV may have unparseable labels. They may also have fractional seconds, which sum exactly to twelve
# decimal places. That leaves enough precision for ten million maximum 64-bit durations.
STORED_KEYS = (*DIMENSIONS, *LABELS, *CALL_HOUR_KEYS)
STORED_SECONDS_TYPE = "DECIMAL(38,12)"

_DELTA_COLUMNS = (*COUNTERS, "lines")
_HAS_NONZERO_DELTA = " OR ".join(f"{name} <> 0" for name in _DELTA_COLUMNS)


def sum_counters(
    df: DataFrame, *keys: str, counters: Sequence[str] = COUNTERS
) -> DataFrame:
    """Sum counters by keys, with partial aggregation before the shuffle."""
    return df.groupBy(*keys).agg(*sum_columns(*counters))


def sum_deltas(df: DataFrame, *keys: str) -> DataFrame:
    """Like :func:`sum_counters`, but if ``lines`` is present, sum it too and drop all-zero groups."""
    if "lines" not in df.columns:
        return sum_counters(df, *keys)
    return sum_counters(df, *keys, counters=_DELTA_COLUMNS).where(_HAS_NONZERO_DELTA)


def with_line_counts(rollup: DataFrame) -> DataFrame:
    """Convert rows to deltas by adding ``lines`` = 1, unless the column already exists."""
    return (
        rollup if "lines" in rollup.columns else rollup.selectExpr("*", "1L AS lines")
    )


def hourly_rollup(calls: DataFrame) -> DataFrame:
    """Aggregate cleaned calls, or a campaign rollup, by dimensions, date and hour."""
    return sum_counters(calls, *DIMENSIONS, *CALL_HOUR_KEYS)


def campaign_rollup(calls: DataFrame) -> DataFrame:
    """Build the hourly rollup with campaign as an additional grouping key."""
    return sum_counters(calls, *DIMENSIONS, "campaign", *CALL_HOUR_KEYS)


def raw_hourly_counts(calls: DataFrame) -> DataFrame:
    """Aggregate measured calls by hour and raw dimensions; see :func:`clean_raw_counts`."""
    defaults = {
        "raw_state": "",
        "raw_region": "",
        "raw_language": UNKNOWN_LANGUAGE,
        "raw_use_case": UNKNOWN,
        "raw_campaign": UNKNOWN,
    }
    filled = calls.withColumn("raw_language", F.lower("raw_language")).fillna(defaults)
    counters = (
        "total",
        "duration_sec",
        "connected",
        "disposed",
        "positive",
        "negative",
    )
    return sum_counters(
        filled, "tenant", *CALL_HOUR_KEYS, *RAW_DIMENSIONS, counters=counters
    )


def clean_raw_counts(raw_counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Build the campaign rollup from raw counts, so new aliases apply without rereading calls."""
    all_counts = raw_counts.selectExpr(
        "*", "disposed - positive - negative AS other", "positive + negative AS listen"
    )
    return campaign_rollup(with_dimensions(all_counts, vocabulary))


def to_stored_schema(rollup: DataFrame) -> DataFrame:
    """Convert an hourly rollup to the stored rollup schema."""
    return rollup.withColumns(
        {
            "date_label": clock.date_label(F.col("call_date")),
            "hour_label": clock.hour_label(F.col("call_hour")),
            "duration_sec": F.col("duration_sec").cast(STORED_SECONDS_TYPE),
        }
    ).select(*STORED_KEYS, *COUNTERS)


def stored_rollup(calls: DataFrame, *, lenient: bool) -> DataFrame:
    """Aggregate cleaned calls into the stored rollup schema without truncating durations."""
    return to_stored_schema(
        hourly_rollup(with_decimal_seconds(calls) if lenient else calls)
    )


def consolidate(stored: DataFrame) -> DataFrame:
    """Merge stored rows that share a key. Such rows are deltas, so they are summed."""
    return sum_deltas(stored, *STORED_KEYS)


def consolidate_repeats(stored: DataFrame) -> DataFrame:
    """Like :func:`consolidate`, but rescan the input to avoid shuffling rows with unique keys."""
    unique_rows, duplicate_candidates = split_duplicate_candidates(
        stored, (*DIMENSIONS, *LABELS)
    )
    if "lines" in stored.columns:
        unique_rows = unique_rows.where(_HAS_NONZERO_DELTA)
    merged = consolidate(duplicate_candidates)
    return merged.union(unique_rows.select(merged.columns))


def join_tenants(stored: DataFrame, tenants: DataFrame, how: str) -> DataFrame:
    """Join the stored rollup to a table with one row per tenant, handling tenant skew."""
    return spread_join(
        stored, tenants, ["tenant"], how, spread_by=(*DIMENSIONS, *LABELS)
    )


def with_decimal_seconds(calls: DataFrame) -> DataFrame:
    """Cast ``duration_sec`` to decimal so that summing 64-bit values does not overflow."""
    return calls.withColumn(
        "duration_sec", F.expr("CAST(duration_sec AS DECIMAL(38,0))")
    )


def with_integer_seconds(rollup: DataFrame) -> DataFrame:
    """Cast sums of :func:`with_decimal_seconds` back to BIGINT, or to null on overflow."""
    return rollup.withColumn("duration_sec", F.expr("try_cast(duration_sec AS BIGINT)"))


def renormalize_dimensions(stored: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply the current language and use case rules to stored rows, without merging them."""
    return with_use_case(
        with_language(stored, vocabulary, "language"), vocabulary, "use_case"
    )


def repair_rollup(stored: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Renormalize languages, use cases and date labels, then merge rows that now share a key."""
    invalid_date_label = F.expr("if(call_date IS NULL, date_label, NULL)")
    cleaned = renormalize_dimensions(stored, vocabulary).withColumn(
        "junk_date", invalid_date_label
    )
    merged = sum_counters(cleaned, *DIMENSIONS, "call_date", "junk_date", "hour_label")
    return merged.withColumns(
        {
            "date_label": F.coalesce("junk_date", clock.date_label(F.col("call_date"))),
            "call_hour": clock.parse_hour_label(F.col("hour_label")),
        }
    ).selectExpr(*STORED_KEYS, *COUNTERS)


def with_rates(rollup: DataFrame) -> DataFrame:
    """Add the derived columns of the CSV export. Rates are not capped.

    The export's success rate counts negative outcomes too, unlike the dashboard's.
    """
    listen_count = F.col("positive") + F.col("negative")
    seconds = F.col("duration_sec").cast("DOUBLE")
    return rollup.withColumns(
        {
            "connected_rate": percent("connected", "total"),
            "duration_min": round_exact(seconds / 60, 4),
            "duration_hours": seconds_to_hours(seconds, 4),
            "success_rate": percent(listen_count, "connected"),
            "efficiency_rate": percent("disposed", "connected"),
            "listen_rate": percent(listen_count, "connected", 6),
        }
    )


def combine_daily_call_counts(
    stored_calls: DataFrame, feed_calls: DataFrame
) -> DataFrame:
    """Sum daily counters over two sets of measured calls; ``from_feed`` counts the feed calls."""
    columns = ("tenant", "call_date", *COUNTERS)
    combined = stored_calls.selectExpr(*columns, "0 AS from_feed").unionByName(
        feed_calls.selectExpr(*columns, "1 AS from_feed")
    )
    daily = sum_counters(
        with_decimal_seconds(combined),
        "tenant",
        "call_date",
        counters=(*COUNTERS, "from_feed"),
    )
    return with_integer_seconds(daily)
