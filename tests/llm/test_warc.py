"""All pages, addresses and damaged archives here are made up for the tests."""

import gzip
import random
from datetime import UTC, datetime
from hashlib import sha1

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import datasource as api
from pyspark.sql.types import StructType

from dialtally.llm import warc
from dialtally.llm.warc_records import compress_record
from dialtally.llm.warc_source import WarcReader
from tests.llm.samples import make_df, sorted_tuples

PAGE_COLUMNS = ("page_id", "url", "html")
CAPTURED_AT = datetime(2024, 1, 2, 3, 4, 5, tzinfo=UTC)
PLAIN_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://a.example/\r\n folded\r\n"
    b"Content-Type: application/http\r\nContent-Length: 23\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\nbody\r\n\r\n",
]


def make_reader(path, filters=(), partition_bytes=2**20, lenient=False):
    schema = StructType().add("record_type", "string").add("target_uri", "string")
    reader = WarcReader(
        str(path), schema.add("payload", "binary"), partition_bytes, lenient
    )
    assert list(reader.pushFilters(list(filters))) == []
    return reader


def read_all(reader):
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


def test_deduplicates_large_payloads(spark, tmp_path):
    large, small = "é" * 500, "x" * 999
    embedded_headers = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 40_000
    responses = [
        (9, large),
        (3, small),
        (4, small),
        (5, None),
        (6, ""),
        (7, embedded_headers),
        (None, large),
    ]
    responses.append(responses[0])
    revisits = [(1, large), (-2, large), (1, large)]
    urls = [None, "", "http://a.example/é b\r\nWARC-Type: forged"]
    rows = [
        (page_id, urls[i % 3], html)
        for i, (page_id, html) in enumerate(responses + revisits)
    ]
    warc.write_warc(make_df(spark, rows, PAGE_COLUMNS), str(tmp_path), CAPTURED_AT)

    def get_page_metadata(page_id, html):
        return (
            page_id,
            len((html or "").encode()),
            sha1((html or "").encode()).hexdigest(),
        )

    expected = [(*get_page_metadata(*page), "response", None) for page in responses]
    expected += [(*get_page_metadata(*page), "revisit", 9) for page in revisits]
    assert sorted_tuples(warc.list_pages(spark, str(tmp_path))) == sorted_tuples(
        expected
    )
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert archive_bytes.count(large.encode()) == 3

    records = warc.read_warc(spark, str(tmp_path)).collect()
    assert {(row.date, row.target_uri) for row in records} == {
        ("2024-01-02T03:04:05Z", "about:blank"),
        (
            "2024-01-02T03:04:05Z",
            "http://a.example/%C3%A9%20b%0D%0AWARC-Type:%20forged",
        ),
    }


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        warc.write_warc(
            make_df(spark, [], PAGE_COLUMNS), str(tmp_path), CAPTURED_AT
        ).collect()
        == []
    )
    assert warc.list_pages(spark, str(tmp_path)).collect() == []


def test_dataframe_can_be_reused_with_different_filters(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(PLAIN_RECORDS))
    records_df = warc.read_warc(spark, str(tmp_path))
    for condition, payloads in [
        ("record_type = 'response'", [b"body"]),
        ("true", [b"hi", b"body"]),
        ("NOT target_uri LIKE 'ftp%'", [b"body"]),
        ("target_uri IS NULL AND length(payload) = 2", [b"hi"]),
    ]:
        assert [
            row.payload for row in records_df.where(condition).collect()
        ] == payloads
    filtered_dfs = (
        records_df.where(records_df.record_type == kind)
        for kind in ("response", "warcinfo")
    )
    assert sorted_tuples(DataFrame.union(*filtered_dfs).select("payload")) == [
        (b"body",),
        (b"hi",),
    ]


@pytest.mark.parametrize(
    "content",
    [
        b"".join(PLAIN_RECORDS),
        b"".join(map(gzip.compress, PLAIN_RECORDS)),
        gzip.compress(b"".join(PLAIN_RECORDS)),
    ],
    ids=["plain", "a member per record", "one member"],
)
def test_reads_third_party_archives(tmp_path, content):
    (tmp_path / "a.warc.gz").write_bytes(content)
    info = ("warcinfo", None, b"hi")
    response = ("response", "http://a.example/ folded", b"body")
    assert read_all(make_reader(tmp_path)) == [info, response]
    type_filter = api.In(("record_type",), ("response", "revisit"))
    assert read_all(make_reader(tmp_path / "a.warc.gz", [type_filter])) == [response]


def test_filtered_out_payloads_are_not_decompressed(spark, tmp_path):
    corrupt_record = bytearray(
        compress_record({"WARC-Type": "resource"}, random.randbytes(9000), 1)
    )
    corrupt_record[5000] ^= 0xFF
    valid_record = compress_record({"WARC-Type": "metadata"}, b"note", 1)
    (tmp_path / "a.warc.gz").write_bytes(valid_record + corrupt_record + valid_record)
    is_resource = api.EqualTo(("record_type",), "resource")
    assert (
        read_all(make_reader(tmp_path, [api.Not(is_resource)]))
        == [("metadata", None, b"note")] * 2
    )
    filtered_df = warc.read_warc(
        spark, str(tmp_path), where="record_type <> 'resource'"
    )
    assert sorted_tuples(filtered_df.select("payload")) == [(b"note",)] * 2
    with pytest.raises(ValueError, match="damaged archive"):
        read_all(make_reader(tmp_path))


@pytest.mark.parametrize("record", [PLAIN_RECORDS[0], compress_record({}, b"hi", 1)])
def test_truncated_archive_raises_unless_lenient(tmp_path, record):
    (tmp_path / "a.warc").write_bytes(record + record[:-5])
    assert len(read_all(make_reader(tmp_path, lenient=True))) == 1
    with pytest.raises(ValueError, match="cut off"):
        read_all(make_reader(tmp_path))


def test_unsupported_filters_are_not_pushed_down(tmp_path):
    unsupported = [
        api.IsNotNull(("payload",)),
        api.In(("record_type",), ("response", None)),
    ]
    assert list(make_reader(tmp_path).pushFilters(unsupported)) == unsupported


def test_partitioning_splits_large_archives_and_coalesces_small_ones(spark, tmp_path):
    rng = random.Random(0)
    rows = [(page_id, None, rng.randbytes(500).hex()) for page_id in range(100)]
    pages_df = make_df(spark, rows, PAGE_COLUMNS, partitions=2)
    file_count = warc.write_warc(
        pages_df, str(tmp_path), CAPTURED_AT, split_bytes=3000
    ).count()
    split_reader = make_reader(tmp_path, partition_bytes=8000)
    coalesced_reader = make_reader(tmp_path)
    assert (
        len(coalesced_reader.partitions())
        == 1
        <= file_count
        < 10
        <= len(split_reader.partitions())
    )
    assert read_all(split_reader) == read_all(coalesced_reader)
    assert len(read_all(split_reader)) == 100
