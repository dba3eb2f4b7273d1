"""Normalize call dimension values. All functions expect trimmed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dialtally.functions.text import matches
from dialtally.vocabulary import Vocabulary

UNKNOWN = "UNKNOWN"
UNKNOWN_LANGUAGE = "unknown"

# Separators in multi-language values, highest precedence first.
LANGUAGE_SEPARATORS = ("/", "-", ",", "_", " ")

_NUMBER = r"[+-]?(?:(?:\d++(?:\.\d*+)?|\.\d++)(?:e[+-]?\d++)?|nan|inf|infinity)"
_INVALID_LANGUAGE_PATTERN = rf"(?U)[?\s]*+|{_NUMBER}"


def leading_part(text: Column) -> Column:
    """Return the text before the highest-precedence separator, or null if there is none."""
    return F.coalesce(
        *[
            F.when(text.contains(separator), F.substring_index(text, separator, 1))
            for separator in LANGUAGE_SEPARATORS
        ]
    )


def clean_language(text: Column, prefix: Column, vocabulary: Vocabulary) -> Column:
    """Normalize a lowercase language value, given its trimmed :func:`leading_part` as ``prefix``.

    Unmapped single words pass through unchanged. Unmapped multi-language values resolve to their
    first part, but only if it is a language with a region or state mapping.
    """
    fallback = F.when(F.isnull(prefix), text).otherwise(
        vocabulary.placed_language(prefix)
    )
    language = F.ifnull(vocabulary.lookup("language_alias", text), fallback)
    return F.ifnull(
        F.when(~matches(text, _INVALID_LANGUAGE_PATTERN), language),
        F.lit(UNKNOWN_LANGUAGE),
    )


def clean_state(text: Column, vocabulary: Vocabulary) -> Column:
    """Map a value to its canonical state. Unmapped values are uppercased."""
    return _normalize_open_set_value(text, vocabulary, "state_junk", "state_alias")


def clean_use_case(text: Column, vocabulary: Vocabulary) -> Column:
    """Map a campaign flag to its canonical use case. Unmapped flags are uppercased."""
    return _normalize_open_set_value(
        text, vocabulary, "use_case_junk", "use_case_alias"
    )


def clean_region(text: Column, vocabulary: Vocabulary) -> Column:
    """Map a value to its canonical region. Unmapped values become ``UNKNOWN``."""
    return F.ifnull(vocabulary.lookup("region_alias", F.lower(text)), F.lit(UNKNOWN))


def _normalize_open_set_value(
    text: Column, vocabulary: Vocabulary, placeholder_key: str, alias_key: str
) -> Column:
    is_valid = ~text.isin("", *vocabulary.terms(placeholder_key))
    normalized = F.ifnull(vocabulary.lookup(alias_key, F.lower(text)), F.upper(text))
    return F.when(is_valid, normalized).otherwise(UNKNOWN)
