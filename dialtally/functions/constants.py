"""Embed small Python collections as literals in a query plan."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a typed array or map literal, which may be empty. Spark parses it once at plan time."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)
