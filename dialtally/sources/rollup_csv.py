"""Read the cumulative rollup from CSV files, handling legacy layouts and hand-edited values."""

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dialtally.functions.clock import parse_date_label, parse_hour_label
from dialtally.functions.constants import typed_literal
from dialtally.operators.rollup import (
    COUNTERS,
    DIMENSIONS,
    LABELS,
    STORED_KEYS,
    STORED_SECONDS_TYPE,
)
from dialtally.schemas import ROLLUP_CSV_HEADER, TABLE_SCHEMAS
from dialtally.sources.csv_records import read_records

# Standard CSV: quotes are escaped by doubling, fields may span lines, and whitespace is preserved.
CSV_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV_COLUMNS = (*DIMENSIONS, *LABELS, *COUNTERS)

# Matches any value. For a plain decimal with optional surrounding whitespace, captures the sign,
# integer part and fractional part.
_COUNTER_PATTERN = r"(?Us)\A(?:\s*([+-]?)([0-9]{1,12})(\.[0-9]+)?\s*\z|.*)"


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder into string columns matching the ``stored_rollup`` table.

    Columns are resolved by each file's trimmed header names, so layouts may differ between files.
    Blank fields become empty strings and missing columns become null. Fields may span lines, and
    large files are still :mod:`read in parallel <dialtally.sources.csv_records>`.
    """
    headers, records = read_records(spark, path)
    layouts = [
        _parse_header(header, file_path) for header, file_path in headers.items()
    ]
    columns = [f"cell_{i}" for i in range(max(map(len, layouts), default=1))]
    schema = ", ".join(f"{column} STRING" for column in columns)
    parsed_df = records.select(
        F.array_position(
            typed_literal(list(headers), "ARRAY<STRING>"), F.col("header")
        ).alias("layout"),
        F.from_csv("record", schema, CSV_DIALECT).alias("cells"),
    )

    def build_column_expr(name: str) -> str:
        header_name = ROLLUP_CSV_HEADER[name]
        layout_exprs = [
            f"if(layout = {layout_id}, ifnull(cells.{columns[header_names.index(header_name)]}, ''), NULL)"
            for layout_id, header_names in enumerate(layouts, start=1)
            if header_name in header_names
        ]
        return f"coalesce({', '.join([*layout_exprs, 'string(NULL)'])}) AS {name}"

    return parsed_df.selectExpr(
        *map(
            build_column_expr, StructType.fromDDL(TABLE_SCHEMAS["stored_rollup"]).names
        )
    )


def parse_rollup_rows(raw_df: DataFrame) -> DataFrame:
    """Parse string columns into typed rows of the stored rollup, without dropping or merging rows.

    Counters that are not plain decimals default to 0. Counts are truncated toward zero, while
    seconds keep their fractional part. For files without a ``disposed`` column, it is derived as
    ``positive + negative``.
    """
    return (
        raw_df.selectExpr(
            *[f"ifnull({name}, '') AS {name}" for name in CSV_COLUMNS],
            "disposed IS NULL AS older_layout",
        )
        .withColumns({name: _parse_counter(name) for name in COUNTERS})
        .withColumns(
            {
                "disposed": F.expr("if(older_layout, positive + negative, disposed)"),
                "call_date": parse_date_label(F.col("date_label")),
                "call_hour": parse_hour_label(F.col("hour_label")),
            }
        )
        .selectExpr(*STORED_KEYS, *COUNTERS)
    )


def _parse_header(header: str, file_path: str) -> list[str]:
    header_names = [
        name.strip() for name in next(csv.reader([header.lstrip("\ufeff")]))
    ]
    if ROLLUP_CSV_HEADER["tenant"] not in header_names:
        raise ValueError(f"{file_path} has no {ROLLUP_CSV_HEADER['tenant']!r} column")
    return header_names


def _parse_counter(name: str) -> Column:
    """Parse a counter column, skipping the slower regex in the common digits-only case."""
    fraction_group, data_type = (
        ("$3", STORED_SECONDS_TYPE) if name == "duration_sec" else ("", "BIGINT")
    )
    is_digits_only = (
        f"octet_length({name}) BETWEEN 1 AND 12 AND ltrim('0123456789', {name}) = ''"
    )
    # The replacement inserts a leading zero, so non-numeric values become "0".
    normalized_sql = (
        rf"regexp_replace({name}, r'{_COUNTER_PATTERN}', r'$1\0$2{fraction_group}')"
    )
    return F.expr(
        f"CAST(if({is_digits_only}, {name}, {normalized_sql}) AS {data_type})"
    )
