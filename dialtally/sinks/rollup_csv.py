"""Export the hourly rollup as a 21-column CSV for spreadsheet users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtally.operators.rollup import with_rates
from dialtally.schemas import ROLLUP_CSV_HEADER
from dialtally.sinks.store import Snapshot, Store
from dialtally.sources.rollup_csv import CSV_DIALECT

ROLLUP_CSV = "rollup_csv"
CSV_OPTIONS = {
    **CSV_DIALECT,
    "header": "true",
    "enforceSchema": "false",
    "lineSep": "\n",
}

# Write whole seconds without a decimal point, and small hour values without scientific notation.
_CSV_FORMAT_EXPRS = {
    "duration_sec": """if(duration_sec = floor(duration_sec),
                          string(floor(duration_sec)), string(double(duration_sec)))""",
    "duration_hours": "CAST(duration_hours AS DECIMAL(24,4))",
}


def format_csv_rows(rollup: DataFrame) -> DataFrame:
    """Format a consolidated rollup for export, with labels, derived rates and CSV header names."""
    formatted_df = with_rates(rollup).withColumns(
        {name: F.expr(sql) for name, sql in _CSV_FORMAT_EXPRS.items()}
    )
    return formatted_df.selectExpr(*ROLLUP_CSV_HEADER).toDF(*ROLLUP_CSV_HEADER.values())


def publish_rollup_csv(rollup: DataFrame, output_store: Store) -> Snapshot:
    """Format the rollup with :func:`format_csv_rows` and commit it as the store's new export."""
    return (
        output_store.current()
        .write(ROLLUP_CSV, format_csv_rows(rollup), "csv", **CSV_OPTIONS)
        .commit()
    )


def read_rollup_csv(snapshot: Snapshot) -> DataFrame:
    """Read the CSV export, including its rates, validating each file's header."""
    header_to_column = {header: name for name, header in ROLLUP_CSV_HEADER.items()}
    df = snapshot.read(ROLLUP_CSV).withColumnsRenamed(header_to_column).fillna("")
    return df.withColumns(
        {name: F.expr(f"double({name})") for name in _CSV_FORMAT_EXPRS}
    )
