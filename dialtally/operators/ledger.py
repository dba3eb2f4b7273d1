"""The daily ledger: one row of exact charges per tenant, channel and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtally.functions.calendar import try_make_date
from dialtally.operators.scaling import sum_columns

ACCOUNT_KEYS = ["tenant", "channel"]
LEDGER_KEYS = (*ACCOUNT_KEYS, "bill_date")
MEASURES = ("cost", "calls", "duration_sec", "sms_count", "sms_units")
LEDGER_MONEY_TYPE = "DECIMAL(38,6)"
LEDGER_SCHEMA = f"""
    tenant STRING, channel STRING, bill_date DATE, cost {LEDGER_MONEY_TYPE},
    calls BIGINT, duration_sec BIGINT, sms_count BIGINT, sms_units BIGINT"""

# Measures that apply to each channel. All other measures are 0 on that channel's rows.
CHANNEL_MEASURES = {
    "call": ("calls", "cost", "duration_sec"),
    "sms": ("cost", "sms_count", "sms_units"),
}

# The billing month as yyyy-MM, used to partition the stored ledger.
LEDGER_MONTH = "left(string(bill_date), 7)"

# Call duration or SMS units alone do not make a day active.
IS_ACTIVE_DAY = "(calls > 0 OR sms_count > 0 OR cost > 0)"


def parse_call_charges(call_billing: DataFrame) -> DataFrame:
    """Parse each call billing document into one row. Invalid dates yield a null ``bill_date``."""
    return _parse_charges(
        call_billing,
        "call",
        cost="stats.total_cost",
        calls="stats.total_calls",
        duration_sec="stats.total_duration_seconds",
    )


def parse_sms_charges(sms_billing: DataFrame) -> DataFrame:
    """Parse SMS billing documents. A null cost falls back to the production cost; zero does not."""
    return _parse_charges(
        sms_billing,
        "sms",
        cost="ifnull(total_cost, total_production_cost)",
        sms_count="summary.total_sms_count",
        sms_units="summary.total_sms_units",
    )


def union_charges(call_billing: DataFrame, sms_billing: DataFrame) -> DataFrame:
    """Union call and SMS charges into a common schema. Supports batch and streaming inputs."""
    return parse_call_charges(call_billing).unionByName(parse_sms_charges(sms_billing))


def build_daily_ledger(charges: DataFrame, *extra_measures: str) -> DataFrame:
    """Sum charges or ledger rows with valid dates by account and day, without deduplicating."""
    valid_charges = charges.where("bill_date IS NOT NULL")
    daily_totals = valid_charges.groupBy(*LEDGER_KEYS).agg(
        *sum_columns(*MEASURES, *extra_measures)
    )
    return daily_totals.withColumn("cost", F.expr(f"CAST(cost AS {LEDGER_MONEY_TYPE})"))


def expand_to_accounts(tenants: DataFrame) -> DataFrame:
    """Return one row per tenant and channel."""
    return tenants.select(
        "tenant", F.explode(F.lit(list(CHANNEL_MEASURES))).alias("channel")
    )


def unpivot_channels(
    tenants: DataFrame, suffix: str, value_column: str, *extra_columns: str
) -> DataFrame:
    """Unpivot the ``<channel>_<suffix>`` columns into ``value_column``, with one row per account."""
    stack_args = ", ".join(
        f"'{channel}', {channel}_{suffix}" for channel in CHANNEL_MEASURES
    )
    return tenants.selectExpr(
        "tenant", f"stack(2, {stack_args}) AS (channel, {value_column})", *extra_columns
    )


def compute_ledger_coverage(ledger: DataFrame) -> DataFrame:
    """Return each tenant's latest active date and day count per channel from a condensed ledger."""
    alias_templates = {
        "max(last_active_date)": "latest_{}_date",
        "sum(days)": "{}_days_cached",
    }
    channel_aggregates = [
        f"{aggregate} FILTER (WHERE channel = '{channel}') AS {template.format(channel)}"
        for aggregate, template in alias_templates.items()
        for channel in CHANNEL_MEASURES
    ]
    return ledger.groupBy("tenant").agg(*map(F.expr, channel_aggregates))


def with_ledger_coverage(tenants: DataFrame, ledger: DataFrame) -> DataFrame:
    """Left join :func:`compute_ledger_coverage` onto ``tenants``, filling missing counts with 0."""
    count_columns = [f"{channel}_days_cached" for channel in CHANNEL_MEASURES]
    return tenants.join(compute_ledger_coverage(ledger), "tenant", "left").fillna(
        0, count_columns
    )


def _parse_charges(
    documents: DataFrame, channel: str, **source_exprs: str
) -> DataFrame:
    measure_exprs = [
        f"ifnull({source_exprs.get(name, '0L')}, 0) AS {name}" for name in MEASURES
    ]
    flattened = documents.selectExpr(
        "doc_id",
        "tenant",
        f"'{channel}' AS channel",
        "year",
        "month",
        "day",
        *measure_exprs,
    )
    bill_date = try_make_date(F.col("year"), F.col("month"), F.col("day"))
    return flattened.withColumns({"bill_date": bill_date, "documents": F.lit(1)})
