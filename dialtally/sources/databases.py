"""Database-per-tenant sources with per-tenant failure isolation.

Both sources wrap a plain :class:`Tables`, which supplies the settings and any existing state.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dialtally.functions.clock import parse_iso_ignoring_offset
from dialtally.functions.constants import typed_literal
from dialtally.functions.json_values import unwrap_numbers, unwrap_extended_json
from dialtally.operators.scaling import any_of, filter_without_pushdown, spread_join
from dialtally.operators.tenants import get_selected_tenants, add_discovered_tenants
from dialtally.schemas import TABLE_SCHEMAS
from dialtally.session import materialize
from dialtally.sources.json_documents import with_document
from dialtally.sources.session_feed import parse_epoch_date, parse_messages
from dialtally.sources.tables import FetchResult, Tables

# Maps each table to its collection in a tenant's database.
COLLECTIONS = {
    "call_sessions": "sessions",
    "executions": "executions",
    "call_billing": "billing",
    "sms_billing": "sms_billing",
}

# Table columns that are not present in the source documents.
_NON_DOCUMENT_COLUMNS = ("tenant", "session_id", "doc_id")
# Query plan analysis becomes slow with many more scans than this.
_DATABASES_PER_BATCH = 64

log = logging.getLogger(__name__)


class TenantDatabases(Tables):
    """A source that reads each tenant's rows with ``read_table(database, table)``.

    Databases are materialized in batches, with one Spark job per batch. If a batch fails at any
    point in the read, it is bisected and retried until only the failing tenant's rows are lost.
    Tenants not listed in ``databases`` are read from the shared tables, if present.
    """

    def __init__(
        self,
        shared_tables: Tables,
        databases: Sequence[str],
        read_table: Callable[[str, str], DataFrame],
    ):
        database_array = typed_literal(list(databases), "ARRAY<STRING>")
        self._databases = shared_tables.spark.tvf.explode(database_array).toDF("tenant")
        self._open_table = read_table
        tenants = add_discovered_tenants(
            shared_tables.optional("tenants"), self._databases
        )
        overrides = {**shared_tables.given, "tenants": tenants}
        super().__init__(
            shared_tables.spark,
            shared_tables.folder,
            shared_tables.file_format,
            overrides,
            shared_tables.archive,
        )

    def fetch(self, name: str, filters: Sequence[Column] = ()) -> FetchResult:
        """Fetch a table's matching rows, skipping the databases of unselected tenants."""
        selected_df = self._databases.join(
            get_selected_tenants(self["tenants"]), "tenant", "left_semi"
        )
        # Safe to collect: this is a subset of the database names the caller passed in.
        databases = sorted(tenant for (tenant,) in selected_df.collect())
        pending_batches = [
            databases[i : i + _DATABASES_PER_BATCH]
            for i in range(0, len(databases), _DATABASES_PER_BATCH)
        ]
        shared_df = self.optional(name).select(
            StructType.fromDDL(TABLE_SCHEMAS[name]).names
        )
        dfs = [_exclude_tenants(shared_df.where(any_of(filters)), self._databases)]
        errors: dict[str, str] = {}
        while pending_batches:
            batch = pending_batches.pop()
            try:
                dfs.append(materialize(self._read(batch, name).where(any_of(filters))))
            except (PySparkException, Py4JJavaError) as error:
                if len(batch) > 1:
                    pending_batches += [batch[::2], batch[1::2]]
                else:
                    errors[batch[0]] = str(error).partition("\n")[0]
                    log.warning(
                        "cannot read %s of %s: %s", name, batch[0], errors[batch[0]]
                    )
        failures = self.spark.tvf.explode(typed_literal(errors, "MAP<STRING, STRING>"))
        return FetchResult(
            reduce(DataFrame.unionByName, dfs), failures.toDF("tenant", "error")
        )

    def _read(self, databases: Sequence[str], name: str) -> DataFrame:
        schema = StructType.fromDDL(TABLE_SCHEMAS[name])
        dfs = (
            self._open_table(database, name).withColumn("tenant", F.lit(database))
            for database in databases
        )
        return reduce(DataFrame.union, (df.to(schema) for df in dfs))


def mongodb_databases(
    shared_tables: Tables, databases: Sequence[str] | None = None
) -> TenantDatabases:
    """Create a source that reads tenant databases through the MongoDB Spark connector.

    The server is configured by ``spark.mongodb.read.connection.uri``. If ``databases`` is omitted,
    the names are discovered from the server, which requires the ``pymongo`` package.
    """
    spark = shared_tables.spark

    def read_table(database: str, name: str) -> DataFrame:
        schema = (
            "_id STRING, created_at TIMESTAMP"
            if name == "executions"
            else _fields(name)
        )
        documents = spark.read.load(
            format="mongodb",
            schema=schema,
            database=database,
            collection=COLLECTIONS[name],
        )
        return documents.withColumnRenamed("_id", "execution_id")

    database_names = _server_databases(spark) if databases is None else databases
    return TenantDatabases(shared_tables, database_names, read_table)


class ExportedDatabases(Tables):
    """Tenant databases exported as JSON documents, in rows of (tenant, collection, payload).

    All tenants are read in a single scan, so this scales to any number of tenants. If any payload
    is not a JSON object, that tenant's export of the collection is reported as failed.
    """

    def __init__(self, settings: Tables, documents: DataFrame):
        self._documents = documents
        databases = documents.select("tenant").distinct()
        tenants = materialize(
            add_discovered_tenants(settings.optional("tenants"), databases)
        )
        overrides = {**settings.given, "tenants": tenants}
        super().__init__(
            settings.spark, settings.folder, settings.file_format, overrides
        )

    @classmethod
    def from_folder(cls, settings: Tables, root: str) -> ExportedDatabases:
        """Read JSON Lines exports from ``<root>/tenant=<database>/collection=<name>/``."""
        schema = "payload STRING, tenant STRING, collection STRING"
        lines = settings.spark.read.load(root, "text", schema)
        return cls(settings, lines.where("trim(payload) <> ''"))

    def fetch(self, name: str, filters: Sequence[Column] = ()) -> FetchResult:
        """Fetch a table's matching rows, excluding tenants whose export of it is malformed."""
        collection = COLLECTIONS[name]
        documents = self._documents.where(F.col("collection") == collection)
        malformed_or_matching = F.col("broken") | any_of(filters)
        parsed_df = materialize(
            filter_without_pushdown(
                _parse_export(name, documents), malformed_or_matching
            )
        )
        error = F.lit(f"unreadable document in {collection}").alias("error")
        failures = materialize(
            parsed_df.where("broken").select("tenant", error).distinct()
        )
        df = parsed_df.to(StructType.fromDDL(TABLE_SCHEMAS[name]))
        if failure_count := failures.count():
            log.warning(
                "the %s export of %d tenants is unreadable", collection, failure_count
            )
            df = _exclude_tenants(df, failures)
        return FetchResult(df, failures)


def _exclude_tenants(df: DataFrame, tenants: DataFrame) -> DataFrame:
    return spread_join(df, tenants, ["tenant"], "left_anti", spread_by=df.columns)


def _fields(name: str) -> StructType:
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    return StructType(
        [field for field in schema if field.name not in _NON_DOCUMENT_COLUMNS]
    )


def _parse_export(name: str, documents: DataFrame) -> DataFrame:
    documents = documents.withColumn("payload", unwrap_numbers(F.col("payload")))
    if name == "call_sessions":
        feed = documents.selectExpr("*", "bigint(NULL) AS message_id")
        messages = parse_messages(feed, epoch_dates=True)
        return messages.selectExpr("*", "status = 'malformed' AS broken")
    if name == "executions":
        schema = "STRUCT<_id: VARIANT, created_at: VARIANT>"
        raw_date = F.col("document.created_at")
        created_at = F.ifnull(
            parse_iso_ignoring_offset(unwrap_extended_json(raw_date, "$date")),
            parse_epoch_date(raw_date),
        )
        fields = [
            unwrap_extended_json(F.col("document._id"), "$oid").alias("execution_id"),
            created_at.alias("created_at"),
        ]
    else:
        schema = _fields(name).simpleString()
        fields = [F.col("document.*")]
    parsed_df = with_document(documents, F.col("payload"), schema)
    return parsed_df.select("tenant", *fields, F.isnull("document").alias("broken"))


def _server_databases(spark: SparkSession) -> list[str]:
    try:
        from pymongo import MongoClient
    except ImportError as error:
        raise RuntimeError(
            "install pymongo to discover databases, or name them"
        ) from error
    with MongoClient(spark.conf.get("spark.mongodb.read.connection.uri")) as client:
        return client.list_database_names()
