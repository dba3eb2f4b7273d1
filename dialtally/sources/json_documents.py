"""Strict JSON parsing that rejects incomplete documents and trailing content."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtally.operators.scaling import with_pushdown_barrier


def with_document(df: DataFrame, json_text: Column, schema: str) -> DataFrame:
    """Add a ``document`` column parsed with ``schema``, null unless the text is exactly one JSON object.

    Field names are case-sensitive, unknown fields are ignored, and fields with incompatible types
    are null. Spark's parser stops after one value and ignores trailing content. To detect this, the
    text is parsed as the first of two array elements and accepted only if the second element parses
    as the text's checksum.
    """
    parsed_pair = F.expr(
        "try_parse_json('[' || _text || ',' || xxhash64(_text) || ']')"
    )
    is_complete = F.expr("try_variant_get(_pair, '$[1]', 'BIGINT') = xxhash64(_text)")
    return (
        df.withColumn("_text", json_text)
        .withColumn("_pair", with_pushdown_barrier(parsed_pair))
        .withColumn(
            "document", F.when(is_complete, F.try_variant_get("_pair", "$[0]", schema))
        )
        .drop("_text", "_pair")
    )
