"""Builders for small input tables. All tenants, calls and charges in the tests are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dialtally import Tables
from dialtally.schemas import TABLE_SCHEMAS

_ids = count(1)


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC) if text else None


def make_arrow_table(schema, records):
    """Build an Arrow table from records; ``schema`` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(arrow_schema.names, r, strict=True))
        for r in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(spark, schema, records):
    return spark.createDataFrame(
        make_arrow_table(schema, records), TABLE_SCHEMAS.get(schema, schema)
    )


def make_source(spark, **tables):
    return Tables(
        spark, given={name: make_df(spark, name, rows) for name, rows in tables.items()}
    )


def make_stored_table(name, records):
    """Build an input table with its on-disk schema. Call files have a column no report reads."""
    extra_ddl = ", transcript STRING" if name == "call_sessions" else ""
    return make_arrow_table(TABLE_SCHEMAS[name] + extra_ddl, records)


def append(folder, **tables):
    """Append one Parquet file to each of the given tables under ``folder``."""
    for name, records in tables.items():
        (folder / f"{name}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            make_stored_table(name, records),
            folder / f"{name}.parquet" / f"{next(_ids)}.parquet",
        )


def evaluate(spark, column_fn, values, value_type="STRING"):
    """Apply a column function to each value and return the results in input order."""
    df = make_df(spark, f"place INT, value {value_type}", list(enumerate(values)))
    return [
        row[1]
        for row in sorted(df.select("place", column_fn(F.col("value"))).collect())
    ]


def sorted_tuples(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting SQL expressions first."""
    return sorted(map(tuple, df.selectExpr(*columns or "*").collect()), key=repr)


def tenant(name, included=True, excluded=False, **settings):
    return {"tenant": name, "included": included, "excluded": excluded, **settings}


def call(tenant="acme", execution=None, stored="2024-01-05 04:00", **text):
    fields = {"start", "duration", "answer", "status", "code", "language"}
    assert set(text) <= fields | {"state", "region", "campaign", "flag"}
    return {
        "session_id": next(_ids),
        "tenant": tenant,
        "execution_id": execution,
        "created_at": utc(stored),
        "call_info": {
            "StartTime": text.get("start"),
            "Duration": text.get("duration"),
            "AnswerTime": text.get("answer"),
            "CallStatus": text.get("status"),
        },
        "model_data": {
            "disposition_code": text.get("code"),
            "language_detected": text.get("language"),
        },
        "user_info": {
            "row": {
                "STATE": text.get("state"),
                "REGION": text.get("region"),
                "CAMPAIGN_NAME": text.get("campaign"),
                "CAMPAIGN_FLAG": text.get("flag"),
            }
        },
    }


def answered(*arguments, **fields):
    return call(*arguments, answer="yes", status="completed", **fields)


def poll(tenant, execution, created, polled="2024-05-22 16:00"):
    return {
        "tenant": tenant,
        "execution_id": execution,
        "created_at": utc(created),
        "polled_at": utc(polled),
    }


def call_bill(tenant, day, calls=0, cost="0", seconds=0):
    stats = {
        "total_calls": calls,
        "total_cost": _to_decimal(cost),
        "total_duration_seconds": seconds,
    }
    return {**_make_bill(tenant, day), "stats": stats}


def sms_bill(tenant, day, messages=0, cost="0", units=0, production_cost=None):
    return {
        **_make_bill(tenant, day),
        "summary": {"total_sms_count": messages, "total_sms_units": units},
        "total_cost": _to_decimal(cost),
        "total_production_cost": _to_decimal(production_cost),
    }


def _make_bill(tenant, day):
    date_parts = (
        date.fromisoformat(day).timetuple()[:3] if isinstance(day, str) else day
    )
    date_fields = dict(zip(("year", "month", "day"), date_parts, strict=True))
    return {"doc_id": next(_ids), "tenant": tenant, **date_fields}


def _to_decimal(text):
    return None if text is None else Decimal(text)
