"""Tests that reading a large CSV file in parallel splits matches a sequential read."""

import csv
import gzip
import io
from random import Random

import pytest

from dialtally.sources.rollup_csv import read_cells
from tests.rows import sorted_tuples
from tests.work import measuring, max_task_shuffle_read_rows

HEADER = "Company name,State,Region"
COLUMNS = ("tenant", "state", "region")


@pytest.fixture
def in_small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "997")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def parse_csv_sequentially(text):
    return sorted(
        map(tuple, filter(None, list(csv.reader(io.StringIO(text, "")))[1:])), key=repr
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parses_quoted_multiline_fields_across_split_boundaries(
    in_small_splits, tmp_path, line_end
):
    rng = Random(line_end)
    buffer = io.StringIO(newline="")
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\n\n",
        " ",
        "é",
        "केरल",
        "\\",
        "a,b,c\n",
        HEADER,
    ]
    rows = [
        [
            str(row_id),
            *("".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(2)),
        ]
        for row_id in range(1200)
    ]
    # A multiline field that spans several splits and whose lines look like CSV records.
    rows[600][1] = "x,y,z\n" * 600
    csv.writer(buffer, lineterminator=line_end).writerows([HEADER.split(","), *rows])
    (tmp_path / "one.csv").write_bytes(buffer.getvalue().encode())
    with measuring(in_small_splits) as metrics:
        actual = sorted_tuples(
            read_cells(in_small_splits, str(tmp_path / "one.csv")), *COLUMNS
        )
    assert (
        actual
        == parse_csv_sequentially(buffer.getvalue())
        == sorted(map(tuple, rows), key=repr)
    )
    line_count = buffer.getvalue().count("\n")
    assert max_task_shuffle_read_rows(in_small_splits, metrics.group) < line_count / 3


@pytest.mark.parametrize("name", ["edited.csv", "edited.csv.gz"])
def test_quote_in_unquoted_field_is_treated_as_literal(in_small_splits, tmp_path, name):
    # Synthetic lines that simulate a manually edited file.
    lines = ['a,5" disk,NORTH', "", 'b,"GOA\nside",6" tape', "c,,"] * 101
    text = "\n".join([HEADER, *lines])
    (tmp_path / name).write_bytes(
        gzip.compress(text.encode()) if "gz" in name else text.encode()
    )
    assert sorted_tuples(
        read_cells(in_small_splits, str(tmp_path)), *COLUMNS
    ) == parse_csv_sequentially(text)


def test_directory_with_only_empty_file_returns_no_rows(spark, tmp_path):
    (tmp_path / "empty.csv").touch()
    assert read_cells(spark, str(tmp_path)).collect() == []
