"""Export of the ledger as nested JSON, one line per tenant."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtally.operators.ledger import CHANNEL_MEASURES
from dialtally.sinks.store import Snapshot, Store
from dialtally.sources.ledger_json import parse_ledgers

LEDGER_JSON = "ledger_json"


def nest_ledger_days(
    ledger: DataFrame, group_keys: Sequence[str] = ("tenant",), *extra_aggs: Column
) -> DataFrame:
    """Return one row per tenant, with ``days`` nested as channel -> date -> measures.

    Row size is bounded by the number of calendar days. Use ``group_keys`` to identify the tenant
    by other columns, and ``extra_aggs`` to compute more aggregates in the same pass.
    """
    list_aggs, map_cols = [], []
    for channel, measures in CHANNEL_MEASURES.items():
        day_expr = f"struct(bill_date, struct({', '.join(measures)}) AS measures)"
        channel_days_expr = (
            f"sort_array(collect_list(if(channel = '{channel}', {day_expr}, NULL)))"
        )
        dates_expr = f"CAST({channel}.bill_date AS ARRAY<STRING>)"
        list_aggs.append(F.expr(f"{channel_days_expr} AS {channel}"))
        map_cols.append(
            F.expr(f"map_from_arrays({dates_expr}, {channel}.measures) AS {channel}")
        )
    aggregated = ledger.groupBy(*group_keys).agg(*list_aggs, *extra_aggs)
    return aggregated.withColumn("days", F.struct(*map_cols)).drop(*CHANNEL_MEASURES)


def publish_ledger_json(ledger: DataFrame, store: Store) -> Snapshot:
    """Overwrite the JSON export with ``ledger``, writing costs at full precision."""
    return store.current().write(LEDGER_JSON, nest_ledger_days(ledger), "json").commit()


def read_ledger_json(snapshot: Snapshot) -> DataFrame:
    """Read the JSON export back as daily ledger rows."""
    raw_ledgers = snapshot.read(LEDGER_JSON).selectExpr(
        "tenant", "to_json(days) AS ledger_json"
    )
    return parse_ledgers(raw_ledgers)
