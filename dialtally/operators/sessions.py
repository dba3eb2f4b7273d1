"""Flatten nested call records into rows with a call time, counters and normalized dimensions.

Every step adds columns without a shuffle, and Spark prunes the columns a caller does not use.
Expensive intermediate values get their own column so that they are computed once per row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtally.functions import dimensions
from dialtally.functions.clock import lenient_clock, strict_clock, to_utc_ntz
from dialtally.functions.dimensions import UNKNOWN
from dialtally.functions.text import is_non_empty, strip, parse_integer
from dialtally.operators.scaling import filter_without_pushdown
from dialtally.vocabulary import Vocabulary

# Maps each flattened text column to its nested field path in the call record.
TEXT_FIELDS = {
    "start_time": "call_info.StartTime",
    "duration": "call_info.Duration",
    "answer_time": "call_info.AnswerTime",
    "call_status": "call_info.CallStatus",
    "disposition_code": "model_data.disposition_code",
    "raw_language": "model_data.language_detected",
    "raw_state": "user_info.row.STATE",
    "raw_region": "user_info.row.REGION",
    "raw_campaign": "user_info.row.CAMPAIGN_NAME",
    "raw_use_case": "user_info.row.CAMPAIGN_FLAG",
}

# Composite key that identifies a call, even if its source has no IDs.
CALL_KEYS = ("session_id", "created_at")

# Fallback for calls with no usable timestamp, so that they are still counted.
DEFAULT_CALL_TIME = "TIMESTAMP_NTZ '2020-01-01 00:00:00'"

_LENIENT_TRIM_FIELDS = (
    "duration",
    "answer_time",
    "call_status",
    "disposition_code",
    "raw_campaign",
)


def flatten(sessions: DataFrame) -> DataFrame:
    """Flatten the nested structs into their ten text fields, leaving the values unchanged."""
    fields = [f"{path} AS {name}" for name, path in TEXT_FIELDS.items()]
    return sessions.selectExpr("*", *fields).drop(
        "call_info", "model_data", "user_info"
    )


def with_usage(calls: DataFrame, *, lenient: bool = False) -> DataFrame:
    """Add the call time, duration and connected flag.

    The call time is the start time, which is in IST. It falls back to ``created_at`` in UTC (not
    converted to IST), then to a fixed date in 2020; ``time_source`` records which was used.

    Strict mode parses text as is. Lenient mode trims it first, accepts more start time formats and
    allows durations beyond 32 bits.
    """
    if lenient:
        calls = calls.withColumns(
            {name: strip(F.col(name)) for name in _LENIENT_TRIM_FIELDS}
        )
    parse_timestamp, seconds_type = (
        (lenient_clock, "BIGINT") if lenient else (strict_clock, "INT")
    )
    created_at_utc = to_utc_ntz(F.col("created_at"))
    return (
        calls.withColumn("started_at", parse_timestamp(F.col("start_time")))
        .withColumn("stated_sec", parse_integer(F.col("duration"), seconds_type))
        .withColumn(
            "call_time",
            F.coalesce("started_at", created_at_utc, F.expr(DEFAULT_CALL_TIME)),
        )
        .selectExpr(
            "*",
            """CASE WHEN started_at IS NOT NULL THEN 'start_time'
                    WHEN created_at IS NOT NULL THEN 'created_at'
                    ELSE 'default' END AS time_source""",
            "CAST(call_time AS DATE) AS call_date",
            "hour(call_time) AS call_hour",
            "1 AS total",
            "ifnull(stated_sec, 0L) AS duration_sec",
            "if(answer_time <> '' AND lower(call_status) = 'completed', 1, 0) AS connected",
        )
    )


def with_outcome(calls: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Classify the disposition code and add outcome counters, whether or not the call connected."""
    code = F.col("disposition_code")
    outcome = F.ifnull(vocabulary.lookup("disposition", F.upper(code)), F.lit("other"))
    return calls.withColumn("outcome", F.when(is_non_empty(code), outcome)).selectExpr(
        "*",
        "if(outcome IS NOT NULL, 1, 0) AS disposed",
        "if(outcome = 'positive', 1, 0) AS positive",
        "if(outcome = 'negative', 1, 0) AS negative",
        "if(outcome NOT IN ('positive', 'negative'), 1, 0) AS other",
        "if(outcome IN ('positive', 'negative'), 1, 0) AS listen",
    )


def with_language(
    rows: DataFrame, vocabulary: Vocabulary, raw: str = "raw_language"
) -> DataFrame:
    """Set ``language`` to the normalized value of the ``raw`` column."""
    text, prefix = F.col("_text"), F.col("_lead")
    return (
        rows.withColumn("_text", F.lower(strip(F.col(raw))))
        .withColumn("_lead", strip(dimensions.leading_part(text)))
        .withColumn("language", dimensions.clean_language(text, prefix, vocabulary))
        .drop("_text", "_lead")
    )


def with_use_case(
    rows: DataFrame, vocabulary: Vocabulary, raw: str = "raw_use_case"
) -> DataFrame:
    """Set ``use_case`` to the normalized value of the ``raw`` column."""
    return rows.withColumn("use_case", strip(F.col(raw))).withColumn(
        "use_case", dimensions.clean_use_case(F.col("use_case"), vocabulary)
    )


def with_geography(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``state`` and ``region``, inferring unknown values from the normalized ``language``.

    ``given_state`` is the state before inference, and ``state_source`` is ``given``, ``language`` or
    ``none``; likewise for the region. The region is never inferred from the state.
    """
    normalizers = {"state": dimensions.clean_state, "region": dimensions.clean_region}
    trimmed, candidates, output_exprs = {}, {}, []
    for name, normalize in normalizers.items():
        given = f"given_{name}"
        inferred = f"assumed_{name}"
        trimmed[given] = strip(F.col(f"raw_{name}"))
        candidates[given] = normalize(F.col(given), vocabulary)
        candidates[inferred] = vocabulary.lookup(f"language_{name}", F.col("language"))
        output_exprs += [
            f"if({given} = '{UNKNOWN}', ifnull({inferred}, {given}), {given}) AS {name}",
            f"""CASE WHEN {given} <> '{UNKNOWN}' THEN 'given'
                     WHEN {inferred} IS NOT NULL THEN 'language'
                     ELSE 'none' END AS {name}_source""",
        ]
    return (
        rows.withColumns(trimmed).withColumns(candidates).selectExpr("*", *output_exprs)
    )


def with_campaign(rows: DataFrame) -> DataFrame:
    """Add ``campaign``. Tenants choose these names, so case and whitespace are preserved."""
    name = F.col("raw_campaign")
    return rows.withColumn(
        "campaign", F.when(is_non_empty(name), name).otherwise(UNKNOWN)
    )


def with_dimensions(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add normalized language, state, region, use case and campaign from the ``raw_`` columns."""
    return (
        rows.transform(with_language, vocabulary)
        .transform(with_geography, vocabulary)
        .transform(with_use_case, vocabulary)
        .transform(with_campaign)
    )


def filter_valid_start_times(calls: DataFrame) -> DataFrame:
    """Keep calls with a valid start time. Only these have a call hour in local time."""
    return filter_without_pushdown(calls, "started_at IS NOT NULL")


def parse_timed_calls(sessions: DataFrame) -> DataFrame:
    """Flatten calls and add the time, duration and connected flag. No vocabulary is needed."""
    return with_usage(flatten(sessions))


def parse_measured_calls(
    sessions: DataFrame, vocabulary: Vocabulary, *, lenient: bool = False
) -> DataFrame:
    """Flatten calls and add all counters. Lenient mode drops records without ``created_at``."""
    if lenient:
        sessions = sessions.where("created_at IS NOT NULL")
    return with_outcome(with_usage(flatten(sessions), lenient=lenient), vocabulary)


def clean_calls(
    sessions: DataFrame, vocabulary: Vocabulary, *, lenient: bool = False
) -> DataFrame:
    """Flatten calls and add all counters and normalized dimensions."""
    return with_dimensions(
        parse_measured_calls(sessions, vocabulary, lenient=lenient), vocabulary
    )
