"""Parse raw JSON call documents, handling inconsistent field types and malformed payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtally.functions.clock import parse_iso_ignoring_offset
from dialtally.functions.json_values import (
    quote_numbers,
    unwrap_extended_json,
    truncate_to_long,
)
from dialtally.functions.text import strip, parse_integer
from dialtally.operators.scaling import with_pushdown_barrier
from dialtally.operators.sessions import TEXT_FIELDS
from dialtally.sources.json_documents import with_document

CALL_DOCUMENT_SCHEMA = """STRUCT<
    execution_id: STRING, created_at: VARIANT,
    call_info: STRUCT<
        StartTime: STRING, Duration: STRING, `Duration is a number`: BOOLEAN,
        AnswerTime: STRING, CallStatus: STRING>,
    model_data: STRUCT<disposition_code: STRING, language_detected: STRING>,
    user_info: STRUCT<row: STRUCT<
        STATE: STRING, REGION: STRING, CAMPAIGN_NAME: STRING, CAMPAIGN_FLAG: STRING>>>"""

_STRING_FIELD_NAMES = [
    "execution_id",
    *(path.rpartition(".")[2] for path in TEXT_FIELDS.values()),
]
_VALID_EPOCH_MILLIS_RANGE = -62_135_596_800_000, 253_402_300_799_999


def with_call_document(df: DataFrame, payload: Column) -> DataFrame:
    """Parse the twelve call fields into ``document``, keeping numbers in string fields verbatim."""
    return with_document(
        df, quote_numbers(payload, _STRING_FIELD_NAMES), CALL_DOCUMENT_SCHEMA
    )


def parse_epoch_date(value: Column) -> Column:
    """Parse a ``{"$date": milliseconds}`` variant, as used in database exports, into a timestamp."""
    millis = F.try_variant_get(value, '$["$date"]', "BIGINT")
    return F.when(
        millis.between(*_VALID_EPOCH_MILLIS_RANGE), F.timestamp_millis(millis)
    )


def parse_messages(feed: DataFrame, *, epoch_dates: bool = False) -> DataFrame:
    """Parse a batch or streaming feed into one typed row per message, including redeliveries.

    ``status`` is ``malformed`` if the payload is not one complete JSON object, ``no_created_at``
    if ``created_at`` is not an ISO string (plain or wrapped in ``$date``), and ``ok`` otherwise.
    With ``epoch_dates``, epoch milliseconds are also accepted (see :func:`parse_epoch_date`).
    """
    duration = F.col("document.call_info.Duration")
    is_number = F.col("document.call_info.`Duration is a number`")
    duration_text = F.when(
        is_number, truncate_to_long(duration).cast("STRING")
    ).otherwise(duration)
    created_at = parse_iso_ignoring_offset(F.col("created_at"))
    if epoch_dates:
        created_at = F.ifnull(
            created_at, parse_epoch_date(F.col("document.created_at"))
        )
    return (
        with_call_document(feed, F.col("payload"))
        .withColumn(
            "created_at", unwrap_extended_json(F.col("document.created_at"), "$date")
        )
        .withColumn("created_at", with_pushdown_barrier(created_at))
        .withColumn("Duration", duration_text)
        .withColumn("seconds", parse_integer(strip(F.col("Duration"))))
        .selectExpr(
            "message_id",
            "tenant",
            """CASE WHEN document IS NULL THEN 'malformed'
                    WHEN created_at IS NULL THEN 'no_created_at'
                    ELSE 'ok' END AS status""",
            "created_at",
            "if(document IS NULL, NULL, ifnull(seconds, 0L)) AS duration_sec",
            "document.execution_id",
            """struct(document.call_info.StartTime, Duration,
                      document.call_info.AnswerTime, document.call_info.CallStatus) AS call_info""",
            "document.model_data",
            "document.user_info",
        )
    )


def select_valid_sessions(messages: DataFrame) -> DataFrame:
    """Return the messages with status ``ok``, projected to the ``call_sessions`` schema."""
    return messages.where("created_at IS NOT NULL").selectExpr(
        "message_id AS session_id",
        "tenant",
        "execution_id",
        "created_at",
        "call_info",
        "model_data",
        "user_info",
    )


def parse_feed_sessions(feed: DataFrame) -> DataFrame:
    """Parse and deduplicate a feed's sessions. Parsing first keeps payloads out of the shuffle."""
    return select_valid_sessions(parse_messages(feed)).distinct()
