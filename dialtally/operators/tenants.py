"""Tenant selection for the call analytics and billing jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Internal databases reserved by the document database server.
SYSTEM_DATABASES = ("admin", "config", "local")


def with_selection_flags(tenants: DataFrame) -> DataFrame:
    """Return each tenant with its ``discovered`` and ``selected`` flags for call analytics.

    If an include list exists, it alone determines the selection. Otherwise, all tenants are
    selected except excluded tenants and system databases.
    """
    has_include_list = tenants.selectExpr("count_if(included) > 0").scalar()
    is_discovered = ~F.col("excluded") & ~F.col("tenant").isin(*SYSTEM_DATABASES)
    is_selected = F.when(has_include_list, F.col("included")).otherwise(is_discovered)
    return tenants.select(
        "tenant", is_discovered.alias("discovered"), is_selected.alias("selected")
    )


def get_selected_tenants(tenants: DataFrame) -> DataFrame:
    """Return the names of the tenants selected for call analytics."""
    return with_selection_flags(tenants).where("selected").select("tenant")


def get_billed_tenants(tenants: DataFrame) -> DataFrame:
    """Return the billed tenants, which are those on the include list."""
    return tenants.where("included").select("tenant", "display_name", "report_order")


def add_discovered_tenants(tenants: DataFrame, databases: DataFrame) -> DataFrame:
    """Add a row, neither included nor excluded, for each database missing from ``tenants``."""
    return tenants.join(databases, "tenant", "full").fillna(
        False, ["included", "excluded"]
    )
