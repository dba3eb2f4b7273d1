"""Write web pages to WARC files with payload deduplication, and read them back."""

from __future__ import annotations

import string
from base64 import b32encode
from datetime import UTC, datetime
from functools import cache
from hashlib import sha1
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtally.files import HadoopPath
from dialtally.llm.storage import create_output_folder, publishing, task_file_name
from dialtally.llm.tasks import Batches, OutputSchema, iter_blocks, pick, ship_library
from dialtally.llm.warc_records import compress_record
from dialtally.llm.warc_source import COLUMNS, SPLITS_SUFFIX, WarcSource
from dialtally.operators.scaling import salted_join
from dialtally.session import materialize

# The standard profile URI for a revisit whose payload is identical to another record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    compression_level: int = 3,
    split_bytes: int = 2**23,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``. Returns the files written.

    The payload is the html in UTF-8, or empty if the html is null. Among duplicate payloads of at
    least ``min_revisit_bytes``, the page with the largest id is the response and the others are
    revisit records. The id is stored in the WARC-Page-ID field. The folder must be empty or absent,
    and shared by all executors. Readers can split an archive about every ``split_bytes``.

    A null or empty url is written as ``about:blank``. Spaces, control and non-ASCII characters in a
    url are percent-encoded. A page with a null id is always a response. Duplicate rows produce
    duplicate records, extra columns are ignored, and empty input produces an empty folder. Payloads
    are never truncated or split across records.
    """
    spark = pages.sparkSession
    ship_library(spark)
    folder = create_output_folder(spark, folder)
    input_df = pick(pages, "page_id", "url", "html").selectExpr(
        "bigint(page_id) AS page_id",
        "binary(ifnull(string(url), '')) AS url",
        "binary(ifnull(string(html), '')) AS text",
    )
    # Deduplicate payloads by SHA-256, which, unlike the archive's SHA-1, has no known collisions.
    input_df = input_df.withColumn("content", F.expr("unhex(sha2(text, 256))"))
    joined_df = input_df.join(
        _find_revisits(input_df, min_revisit_bytes), ["page_id", "content"], "left"
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    schema = OutputSchema("file STRING, records BIGINT, bytes BIGINT")

    def write_partition(batches: Batches) -> Batches:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        name = task_file_name(".warc.gz")
        split_offsets = [0]
        n_records = 0
        size = 0
        with publishing(folder, name) as archive:
            for block in iter_blocks(chain([first_batch], batches)):
                for page in block.to_pylist():
                    if size - split_offsets[-1] >= split_bytes:
                        split_offsets.append(size)
                    size += archive.write(
                        _encode_page_record(page, date, compression_level)
                    )
                n_records += len(block)
        with publishing(folder, name + SPLITS_SUFFIX) as splits_file:
            splits_file.write(
                "".join(f"{offset}\n" for offset in split_offsets[1:]).encode()
            )
        yield schema.batch([name], [n_records], [size])

    # Sort so that every attempt of a task writes the same bytes.
    sorted_df = joined_df.sortWithinPartitions("page_id", "content").drop("content")
    return materialize(sorted_df.mapInArrow(write_partition, schema.spark))


def read_warc(
    spark: SparkSession,
    path: str,
    columns: str = COLUMNS,
    where: Column | str = "true",
    **options: str,
) -> DataFrame:
    """Read an archive or a folder of archives. See ``warc_source`` for columns and options.

    Header predicates in ``where`` are pushed down to the reader, so this enables filter pushdown
    for the session's Python data sources. Filters on the result are not pushed down: Spark keeps
    one reader per load, so one query's filters would silently apply to the next as well.
    """
    ship_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    _register_data_source(spark)
    path = HadoopPath(spark, path).resolved()
    records = spark.read.load(path, WarcSource.name(), columns, **options).where(where)
    # Pushdown barrier: Spark does not push filters past a non-deterministic one.
    return records.where(F.spark_partition_id() >= 0)


def list_pages(spark: SparkSession, folder: str) -> DataFrame:
    """List the contents of archives written by ``write_warc``, with one row per record.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1 in hex),
    ``record_type`` and ``refers_to``. For a revisit, ``refers_to`` is the page id of the referenced
    response, and the size and digest are computed from that response's stored payload.
    """

    def read_by_type(record_type: str, columns: str) -> DataFrame:
        columns = f"record_type STRING, page_id STRING, {columns}"
        records = read_warc(spark, folder, columns, F.col("record_type") == record_type)
        return records.withColumn("page_id", F.col("page_id").cast("long"))

    responses = materialize(
        read_by_type("response", "record_id STRING, payload BINARY").selectExpr(
            "* EXCEPT (payload)",
            "bigint(octet_length(payload)) AS payload_bytes",
            "sha1(payload) AS payload_digest",
        )
    )
    revisits = read_by_type("revisit", "refers_to STRING").withColumnRenamed(
        "refers_to", "record_id"
    )
    targets = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved_revisits = salted_join(
        materialize(revisits), targets, ["record_id"], "left", spread_by=["page_id"]
    )
    pages = responses.unionByName(resolved_revisits, allowMissingColumns=True)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


@cache
def _register_data_source(spark: SparkSession) -> None:
    spark.dataSource.register(WarcSource)


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the pages to write as revisits, with the canonical page's id in ``refers_to``."""
    candidates = pages.where(F.octet_length("text") >= min_bytes).where(
        "page_id IS NOT NULL"
    )
    candidates = materialize(candidates.select("page_id", "content"))
    groups = candidates.groupBy("content").agg(
        F.expr("max(page_id) AS refers_to"),
        F.expr("min(page_id) < max(page_id) AS repeats"),
    )
    duplicate_groups = groups.where("repeats").drop("repeats")
    duplicate_pages = salted_join(
        candidates, duplicate_groups, ["content"], spread_by=["page_id"]
    )
    return duplicate_pages.where("page_id < refers_to").distinct()


def _encode_page_record(page: dict, date: str, compression_level: int) -> bytes:
    payload = page["text"]
    is_revisit = page["refers_to"] is not None
    digest = "sha1:" + b32encode(sha1(payload).digest()).decode()

    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{digest}/{page_id}').urn}>"

    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], string.punctuation) or "about:blank",
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(page["refers_to"]),
        }
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    return compress_record(
        fields, http_head if is_revisit else http_head + payload, compression_level
    )
