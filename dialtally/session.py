"""Spark session setup and shared storage for intermediate tables."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Mapping
from pathlib import Path
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from dialtally.files import HadoopPath

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # When a lookup is too large to broadcast, a Bloom filter prunes rows before the shuffle.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "100m",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    # The JVM does not JIT-compile larger methods, so such a stage would run many times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A job runs hundreds of small stages, and later runs can reuse their compiled code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The next two settings reduce per-operation overhead while building query plans.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("dialtally")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session, where all tasks share one disk, may leave it unset.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="dialtally-")).as_uri())
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession) -> str:
    """Create an empty folder under the shared root that lasts until the application exits."""
    folder = f"{get_shared_root(spark)}/dialtally-{uuid4().hex}"
    HadoopPath(spark, folder).create_temporary_folder()
    return folder


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table, passing ``options`` to the writer.

    The table survives executor loss, and its accurate size lets Spark decide whether to broadcast
    it in later joins.
    """
    return _write_and_read_back(rows, create_work_folder(rows.sparkSession), **options)


def materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the table's size in bytes."""
    folder = create_work_folder(rows.sparkSession)
    return (
        _write_and_read_back(rows, folder),
        HadoopPath(rows.sparkSession, folder).total_size(),
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; a negative value means disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether ``rows`` is backed by files that fit within :func:`broadcast_limit`.

    Does not trigger a Spark job.
    """
    files = rows.inputFiles()
    remaining_bytes = broadcast_limit(rows.sparkSession)
    for file in files:
        size = HadoopPath(rows.sparkSession, unquote(file)).file_size()
        if size is None or size > remaining_bytes:
            return False
        remaining_bytes -= size
    return bool(files)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")


def _write_and_read_back(rows: DataFrame, folder: str, **options: str) -> DataFrame:
    rows.write.mode("append").options(**options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
