"""Pruning hints that let a source skip data that a job does not need."""

from pyspark.sql import Column, DataFrame


class Pruning:
    """Base pruning strategy. Each method returns a superset of the requested rows.

    This implementation is a no-op for tables with no known layout and returns all rows.
    """

    def having_rows(self, tenants: DataFrame) -> DataFrame:
        """Prune to the (tenant, since) pairs for which :meth:`of_tenants` would return rows."""
        return tenants

    def since(self, df: DataFrame, start_date: Column) -> DataFrame:
        """Prune to rows on or after the constant ``start_date``, plus rows with no valid date."""
        return df

    def of_tenants(self, df: DataFrame, tenants: DataFrame) -> DataFrame:
        """Prune like :meth:`since` per (tenant, since) pair. A null date selects the full history."""
        return df

    def of_executions(self, df: DataFrame, executions: DataFrame) -> DataFrame:
        """Prune to the calls for the given (tenant, execution_id) pairs, regardless of age."""
        return df


NO_PRUNING = Pruning()
