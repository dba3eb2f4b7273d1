"""Parse values from JSON documents with mixed-type fields."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"


def quote_numbers(text: Column, fields: Sequence[str]) -> Column:
    """Quote numeric values in the given fields so that parsing preserves their original text.

    Each quoted field gets a sibling field ``"<name> is a number": true``.
    """
    # Check the field name last, with a lookbehind, because few quotes are followed by a number.
    key_end_pattern = rf'"(?=\s*+:\s*+[-\d])(?<="({"|".join(fields)})")\s*+:\s*+'
    return F.regexp_replace(
        text, f"({key_end_pattern})({_JSON_NUMBER})", '$1"$3","$2 is a number":true'
    )


def truncate_to_long(number: Column) -> Column:
    """Truncate a JSON number string toward zero without rounding; null on 64-bit overflow."""
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(number, r"(-?)(\d+)\.?(\d*)[eE]?(.*)", group)
        for group in range(1, 5)
    )
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    shift = F.ifnull(exponent.try_cast("DOUBLE"), F.lit(0))
    # Cap the length at 20 digits, which already overflows a 64-bit integer.
    length = F.greatest(
        F.least(F.length(digits) - F.length(fraction) + shift, F.lit(20)), F.lit(0)
    )
    return F.concat(sign, F.lit("0"), F.rpad(digits, length.cast("INT"), "0")).try_cast(
        "BIGINT"
    )


def is_number(value: Column) -> Column:
    """Check whether a variant holds a JSON number, not a string or boolean that casts to one."""
    type_name = F.substring_index(F.schema_of_variant(value), "(", 1)
    return type_name.isin("BIGINT", "DECIMAL", "DOUBLE")


def truncate_json_number(json_text: Column) -> Column:
    """Truncate a serialized JSON number toward zero; null for non-numbers or 64-bit overflow."""
    from_scientific = json_text.try_cast("DOUBLE").try_cast("BIGINT")
    from_decimal = F.substring_index(json_text, ".", 1).try_cast("BIGINT")
    return F.when(json_text.contains("E"), from_scientific).otherwise(from_decimal)


def unwrap_numbers(text: Column) -> Column:
    """Unwrap Extended JSON numbers, e.g. ``{"$numberLong": "7"}`` becomes ``7``."""
    wrapper_pattern = r'"\$number(?:Int|Long|Double|Decimal)"'
    unwrapped = F.regexp_replace(
        text, rf'\{{\s*{wrapper_pattern}\s*:\s*"({_JSON_NUMBER})"\s*\}}', "$1"
    )
    return F.when(text.contains("$number"), unwrapped).otherwise(text)


def unwrap_extended_json(value: Column, *wrappers: str) -> Column:
    """Return a variant as a string, removing Extended JSON wrappers such as ``{"$date": ...}``."""
    candidates = [
        F.try_variant_get(value, f'$["{wrapper}"]', "STRING") for wrapper in wrappers
    ]
    return F.coalesce(*candidates, value.try_cast("STRING"))
