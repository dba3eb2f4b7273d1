"""Data cleaning rules: outcome classes, aliases, junk values and language-to-geography mappings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtally.default_rules import DEFAULT_RULES
from dialtally.functions.constants import typed_literal

MAX_RULES = 10_000


@dataclass(frozen=True)
class Vocabulary:
    """Cleaning rules, stored as a mapping of kind -> term -> canonical value.

    The rules are small, manually maintained configuration, so they are embedded in the query plan
    as map literals to avoid a join.
    """

    rules: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: DEFAULT_RULES
    )

    @classmethod
    def from_table(cls, table: DataFrame) -> Vocabulary:
        """Load (kind, term, canonical) rows, rejecting a table with more than ``MAX_RULES``."""
        rows = table.select("kind", "term", "canonical").take(MAX_RULES + 1)
        if len(rows) > MAX_RULES:
            raise ValueError(f"the vocabulary has more than {MAX_RULES} rules")
        rules: dict[str, dict[str, str]] = {}
        for kind, term, canonical in rows:
            rules.setdefault(kind, {})[term] = canonical
        return cls(rules)

    def terms(self, kind: str) -> Mapping[str, str]:
        """Return the mapping of terms to canonical values for ``kind``."""
        return self.rules.get(kind, {})

    def lookup(self, kind: str, term: Column) -> Column:
        """Return the canonical value of ``term``, or null if ``kind`` has no rule for it."""
        return _map_lookup(self.terms(kind), term)

    def lists(self, kind: str, term: Column) -> Column:
        """Return whether ``term`` has a canonical value under ``kind``."""
        return F.isnotnull(self.lookup(kind, term))

    def placed_language(self, term: Column) -> Column:
        """Resolve a name or alias to its language, or null if no region or state is mapped to it."""
        geo_by_language = {
            **self.terms("language_region"),
            **self.terms("language_state"),
        }
        aliases = {
            **{language: language for language in geo_by_language},
            **self.terms("language_alias"),
        }
        return _map_lookup(
            {
                name: aliases[name]
                for name in aliases
                if aliases[name] in geo_by_language
            },
            term,
        )


def _map_lookup(entries: Mapping[str, str], key: Column) -> Column:
    return F.try_element_at(typed_literal(dict(entries), "MAP<STRING, STRING>"), key)
