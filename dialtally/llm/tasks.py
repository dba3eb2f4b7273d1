"""Helpers for running vectorized code over blocks of documents inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import dialtally
from dialtally.files import HadoopPath
from dialtally.llm.arrays import slice_by_budget
from dialtally.session import create_work_folder

# Approximate amount of text a task processes at a time, which bounds its memory use.
BLOCK_BYTES = 2**21

Batches = Iterator[pa.RecordBatch]


def pick(df: DataFrame, *names: str) -> DataFrame:
    """Select columns by case-sensitive name, even if other columns differ only by case."""
    renamed = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    return renamed.select(*(f"_{df.columns.index(name)}" for name in names)).toDF(
        *names
    )


def prepare_task_input(
    docs: DataFrame, keep: Sequence[str] = (), result_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, ``text`` as non-null bytes, and a ``kept`` struct of passthrough columns.

    The struct holds ``doc_id`` and the ``keep`` columns that are not replaced by ``result_cols``.
    """
    ship_library(docs.sparkSession)
    reserved_cols = {"doc_id", *result_cols}
    passthrough_cols = [
        "doc_id",
        *(name for name in keep if name.lower() not in reserved_cols),
    ]
    rows = pick(docs, "text", *passthrough_cols).toDF(
        "text", *(f"_{index}" for index in range(len(passthrough_cols)))
    )
    return rows.select(
        F.expr("bigint(_0) AS doc_id"),
        F.expr("binary(ifnull(string(text), '')) AS text"),
        F.struct(
            *(F.col(f"_{i}").alias(name) for i, name in enumerate(passthrough_cols))
        ).alias("kept"),
    )


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Batches:
    """Yield rows in blocks of about ``block_bytes`` of text, without splitting any document."""
    for batch in batches:
        for start, stop in slice_by_budget(
            pc.binary_length(batch["text"]).to_numpy(), block_bytes
        ):
            yield batch[start:stop]


class OutputSchema:
    """A task's output schema, in both Spark and Arrow representations."""

    def __init__(self, columns: str | StructType):
        self.spark = (
            StructType.fromDDL(columns) if isinstance(columns, str) else columns
        )
        self._arrow = to_arrow_schema(self.spark)

    def after_kept(self, task_input: DataFrame) -> OutputSchema:
        """Return this schema with the task input's ``kept`` struct prepended."""
        return OutputSchema(StructType([task_input.schema["kept"], *self.spark]))

    def batch(self, *columns: ArrayLike) -> pa.RecordBatch:
        return pa.record_batch(list(columns), schema=self._arrow)

    def table(self, *columns: ArrayLike) -> pa.Table:
        return pa.table(list(columns), schema=self._arrow)


def map_texts(
    docs: DataFrame,
    func: Callable[[list[bytes]], Sequence[ArrayLike]],
    columns: str,
    keep: Sequence[str] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compute ``columns`` per block with ``func``, passing through ``doc_id`` and ``keep``."""
    result_schema = OutputSchema(columns)
    task_input = prepare_task_input(docs, keep, result_schema.spark.names)
    output_schema = result_schema.after_kept(task_input)

    def process_partition(batches: Batches) -> Batches:
        for block in iter_blocks(batches, block_bytes):
            yield output_schema.batch(block["kept"], *func(block["text"].to_pylist()))

    return task_input.mapInArrow(process_partition, output_schema.spark).select(
        "kept.*", *result_schema.spark.names
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each action's shuffle files as soon as the action ends."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it without installing it."""
    package_dir = Path(dialtally.__file__).parent
    if not package_dir.is_dir():
        # The package was imported from an archive, which Spark has already distributed.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_path = HadoopPath(
        spark, f"{create_work_folder(spark)}/dialtally-{uuid4().hex}.zip"
    )
    archive_path.create(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path.resolved())
