"""Read CSV files in parallel splits, even when quoted fields span multiple lines.

A task that starts mid-file cannot know whether it starts inside a quoted field, so each split is
scanned for both initial quote states. A prefix scan over the results (one row per split) then
resolves the actual state, and only the lines of multiline records are grouped and reassembled.
The scans use two flags per line and do not shuffle the line text.

The scan tracks quote parity, except that a stray quote inside an unquoted field does not open a
quoted section. This matches the behavior of a sequential CSV parser.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from dialtally.operators.scaling import Lookup, spread_join
from dialtally.session import materialize

_QUOTED_TEXT = r'"(?:[^"]++|"")*+'
# Matches a line that starts at a field boundary and ends inside a quoted field.
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:(?:{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+{_QUOTED_TEXT}\z'

_SPLIT_KEYS = ["file", "split"]
# The possible initial states of a line or split, mapped to whether they are inside quotes.
_INITIAL_QUOTE_STATES = {"outside": False, "inside": True}


class CsvRecords(NamedTuple):
    """The distinct header lines, each mapped to an example file, and the data records."""

    headers: dict[str, str]
    # The raw text of each ``record``, and its file's ``header``.
    records: DataFrame


def read_records(spark: SparkSession, path: str) -> CsvRecords:
    """Read a UTF-8 CSV file or folder with LF or CRLF line endings, skipping blank lines."""
    raw_lines = materialize(
        _read_lines_with_quote_state(spark, path), compression="zstd"
    )
    line_positions = materialize(
        _add_line_positions(raw_lines.drop("value")), compression="zstd"
    )
    splits = materialize(_resolve_split_states(line_positions, raw_lines))
    resolved_lines = line_positions.join(splits, _SPLIT_KEYS).withColumn(
        "place", F.expr("if(quoted, inside, outside)")
    )
    numbered_lines = resolved_lines.withColumn(
        "number", F.expr("records_before + place.records")
    )
    # Header lines and lines of multiline records need separate handling.
    header_or_multiline = Lookup.of(
        numbered_lines.where("number = 0 OR NOT place.whole").select("line", "number")
    )
    raw_lines = raw_lines.join(splits.select(*_SPLIT_KEYS, "header"), _SPLIT_KEYS)
    single_line_records = raw_lines.join(
        header_or_multiline.rows, "line", "left_anti"
    ).select("header", "value")
    fragments = spread_join(
        raw_lines,
        header_or_multiline.where(F.col("number") > 0),
        ["line"],
        spread_by=["line"],
    )
    fragments = fragments.groupBy("file", "header", "number")
    sorted_lines_sql = "sort_array(collect_list(struct(split, line, value))).value"
    multiline_records = fragments.agg(
        F.expr(rf"array_join({sorted_lines_sql}, '\n') AS value")
    ).select("header", "value")
    records = single_line_records.union(multiline_records).selectExpr(
        "header", r"rtrim('\r', value) AS record"
    )
    headers = splits.groupBy("header").agg(F.min("file")).collect()
    return CsvRecords(dict(headers), records.where("record <> ''"))


def _read_lines_with_quote_state(spark: SparkSession, path: str) -> DataFrame:
    """Read lines, flagging whether each ends in quotes when it starts ``outside`` or ``inside`` them."""
    has_quote = """contains(value, '"')"""
    return spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line",
        "value",
        f"{has_quote} AND value RLIKE r'{_UNCLOSED_QUOTE_PATTERN}' AS outside",
        f"""NOT {has_quote} OR concat('"', value) RLIKE r'{_UNCLOSED_QUOTE_PATTERN}' AS inside""",
    )


def _add_line_positions(lines: DataFrame) -> DataFrame:
    """Add each line's position for both initial states of its split, ``outside`` and ``inside``.

    The position struct holds how many ``records`` in the split end before the line, whether the
    line ends inside quotes, and whether it is a ``whole`` record.
    """
    window = Window.partitionBy(*_SPLIT_KEYS).orderBy("line")
    positions = {}
    for state, starts_quoted in _INITIAL_QUOTE_STATES.items():
        ends_record = ~F.col(state)
        positions[state] = F.struct(
            (F.count_if(ends_record).over(window) - ends_record.cast("INT")).alias(
                "records"
            ),
            F.col(state).alias("ends_quoted"),
            (ends_record & ~F.lag(state, 1, starts_quoted).over(window)).alias("whole"),
        )
    return _prefix_scan(lines, window).withColumns(positions)


def _resolve_split_states(line_positions: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Resolve each split's initial ``quoted`` state, ``records_before`` offset and file header."""
    first_line_ids = (
        line_positions.groupBy(*_SPLIT_KEYS)
        .agg(F.expr("min(line) AS line"))
        .select("line")
    )
    # There is only one ID per split, so this is small enough to broadcast.
    first_lines = raw_lines.join(F.broadcast(first_line_ids), "line").selectExpr(
        *_SPLIT_KEYS, "value AS first_line"
    )
    split_summaries = line_positions.groupBy(*_SPLIT_KEYS).agg(
        *(
            F.expr(f"max_by({state}.ends_quoted, line) AS {state}")
            for state in _INITIAL_QUOTE_STATES
        ),
        *(
            F.expr(f"count_if(NOT {state}.ends_quoted) AS {state}_records")
            for state in _INITIAL_QUOTE_STATES
        ),
    )
    split_summaries = split_summaries.join(first_lines, _SPLIT_KEYS)
    window = Window.partitionBy("file").orderBy("split")
    splits = _prefix_scan(split_summaries, window).withColumn(
        "quoted", F.lag("outside", 1, False).over(window)
    )
    record_count = F.expr("if(quoted, inside_records, outside_records)")
    return splits.select(
        *_SPLIT_KEYS,
        "quoted",
        (F.sum(record_count).over(window) - record_count).alias("records_before"),
        F.first("first_line").over(window).alias("header"),
    )


def _prefix_scan(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose per-row quote state transitions into cumulative transitions over the window.

    ``outside`` and ``inside`` indicate whether parsing ends inside quotes, given that initial
    state. Each transition preserves, flips or sets the state. The result is the most recently set
    state with any later flips applied.
    """
    flipped = F.count_if(F.expr("outside AND NOT inside")).over(window) % 2 == 1
    last_set = F.last(
        F.expr("if(outside = inside, outside <> flipped, NULL)"), True
    ).over(window)
    end_states = {
        state: F.expr(f"ifnull(last_set, {starts_quoted}) <> flipped")
        for state, starts_quoted in _INITIAL_QUOTE_STATES.items()
    }
    scanned_df = transitions.withColumn("flipped", flipped).withColumn(
        "last_set", last_set
    )
    return scanned_df.withColumns(end_states).drop("flipped", "last_set")
