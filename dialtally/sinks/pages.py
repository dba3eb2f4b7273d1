"""Helpers for building nested, paginated JSON documents.

Documents are written in pages, one JSON object per line, so that no task has to hold all tenants.
Every page has the document's schema: concatenate the lists in ``page`` order and merge the maps to
reconstruct the full document. With few tenants, a single page holds the entire document.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TENANTS_PER_PAGE = 100

# Dashboard metrics whose JSON field name differs from their column name.
_JSON_FIELD_NAMES = {
    "conn_pct": "connPct",
    "efficiency_rate": "efficiencyRate",
    "duration_h": "durationH",
}


def json_entry_expr(label_field: str, metrics: Sequence[str]) -> str:
    """Build the SQL struct for a dashboard list entry from the ``label`` column and ``metrics``."""
    fields = [f"{name} AS {_JSON_FIELD_NAMES.get(name, name)}" for name in metrics]
    return f"struct(label AS {label_field}, {', '.join(fields)})"


def ordered_list(item: str, order: str = "position") -> Column:
    """Aggregate the non-null values of the ``item`` column into a list of the same name."""
    return F.expr(f"{_sorted_list_expr(item, order)}.{item} AS {item}")


def collect_ordered_map(key: str, item: str, order: str | None = None) -> Column:
    """Aggregate the non-null values of the ``item`` column into a map of the same name."""
    entries_expr = _sorted_list_expr(item, f"{order or key} AS place, {key}")
    return F.expr(
        f"map_from_arrays({entries_expr}.{key}, {entries_expr}.{item}) AS {item}"
    )


def _sorted_list_expr(item: str, sort_fields: str) -> str:
    return f"sort_array(collect_list(if({item} IS NULL, NULL, struct({sort_fields}, {item}))))"
