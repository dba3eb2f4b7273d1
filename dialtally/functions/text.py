"""Trimming, regex matching and number parsing for raw string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace; Spark's ``trim`` removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches a Java regex."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.ifnull(text, F.lit(""))


def is_non_empty(text: Column) -> Column:
    """Check whether the string is neither null nor empty."""
    return null_to_empty(text) != ""


def parse_integer(text: Column, integer_type: str = "BIGINT") -> Column:
    """Parse an optionally signed ASCII integer, returning null on invalid input or overflow."""
    return F.when(matches(text, r"[+-]?\d+"), text.try_cast(integer_type))


def title_case(text: Column) -> Column:
    """Capitalise each cased letter that does not directly follow another cased letter."""
    words = F.split(text, f"(?<!{_CASED})(?={_CASED})")
    capitalised = F.transform(
        words,
        lambda word: F.concat(
            F.initcap(F.left(word, F.lit(1))), F.substr(word, F.lit(2))
        ),
    )
    return F.array_join(capitalised, "")
