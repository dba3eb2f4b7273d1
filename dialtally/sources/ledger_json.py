"""Parse ledgers stored as one nested JSON document per tenant: channel -> date -> measures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtally.functions.clock import parse_iso_date
from dialtally.functions.json_values import truncate_json_number
from dialtally.operators.ledger import (
    CHANNEL_MEASURES,
    LEDGER_KEYS,
    LEDGER_MONEY_TYPE,
    MEASURES,
)
from dialtally.sources.json_documents import with_document

_DAY_SCHEMA = f"STRUCT<{', '.join(f'{name}: VARIANT' for name in MEASURES)}>"
LEDGER_DOCUMENT_SCHEMA = f"MAP<STRING, MAP<STRING, {_DAY_SCHEMA}>>"


def parse_ledgers(stored_ledger: DataFrame) -> DataFrame:
    """Parse (tenant, ledger_json) rows into typed ledger rows.

    Anything other than one complete JSON object is treated as an empty ledger. Unknown channels,
    invalid date keys and non-object daily entries are skipped. Non-numeric measures default to 0.
    """
    # Ledgers compress so well that one file split can take minutes to parse. Repartitioning by
    # tenant also avoids another shuffle in the downstream per-tenant aggregations and joins.
    num_partitions = int(
        stored_ledger.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    ledgers = stored_ledger.repartition(num_partitions, "tenant")
    daily_df = (
        with_document(ledgers, F.col("ledger_json"), LEDGER_DOCUMENT_SCHEMA)
        .selectExpr("tenant", "explode_outer(document) AS (channel, days)")
        .where(F.col("channel").isin(*CHANNEL_MEASURES))
        .selectExpr("tenant", "channel", "explode_outer(days) AS (key, day)")
        .withColumn("bill_date", parse_iso_date(F.col("key")))
        .where("bill_date IS NOT NULL AND day IS NOT NULL")
        # Serializing to JSON keeps strings quoted, so they cannot be mistaken for numbers.
        .selectExpr(
            *LEDGER_KEYS, *[f"to_json(day.{name}) AS {name}" for name in MEASURES]
        )
    )
    return daily_df.select(
        *LEDGER_KEYS, *[_parse_measure(name).alias(name) for name in MEASURES]
    )


def _parse_measure(name: str) -> Column:
    value = F.col(name)
    channels = [
        channel for channel, measures in CHANNEL_MEASURES.items() if name in measures
    ]
    parsed_value = (
        _parse_money(value) if name == "cost" else truncate_json_number(value)
    )
    return F.ifnull(F.when(F.col("channel").isin(*channels), parsed_value), F.lit(0))


def _parse_money(value: Column) -> Column:
    """Parse a decimal and round half-even to six places; a plain cast would round half up."""
    candidates = [
        F.bround(value.try_cast(decimal_type), 6).cast(LEDGER_MONEY_TYPE)
        for decimal_type in ("DECIMAL(38,24)", "DECIMAL(38,10)")
    ]
    return F.coalesce(*candidates)
