"""Profiling reports for maintaining the vocabulary: raw values and their normalized forms.

Raw values are aggregated first, so normalization runs once per distinct value rather than per call.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialtally.functions.text import strip, title_case
from dialtally.operators.components import find_component_roots
from dialtally.operators.scaling import salted_join, sum_columns
from dialtally.operators.sessions import with_geography, with_language, with_use_case
from dialtally.session import materialize
from dialtally.vocabulary import Vocabulary


def profile_language_spellings(calls: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count sessions per raw language, with its normalized name and display name."""
    normalized = with_language(_value_counts(calls, "raw_language"), vocabulary)
    return normalized.withColumn(
        "display_name", title_case(F.col("language"))
    ).selectExpr("raw_language AS raw_value", "language", "display_name", "sessions")


def profile_use_case_spellings(calls: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count sessions per raw campaign flag, with its normalized use case."""
    normalized = with_use_case(_value_counts(calls, "raw_use_case"), vocabulary)
    return normalized.selectExpr("raw_use_case AS raw_value", "use_case", "sessions")


def profile_geography_spellings(calls: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count raw states and regions by normalized language, with resolved values and their sources."""
    keys = ("raw_state", "raw_region", "language")
    counts = _value_counts(calls, "raw_state", "raw_region", "raw_language")
    by_language = (
        with_language(counts, vocabulary).groupBy(*keys).agg(*sum_columns("sessions"))
    )
    return with_geography(by_language, vocabulary).select(
        *keys, "state", "region", "state_source", "region_source", "sessions"
    )


def cluster_state_spellings(
    calls: DataFrame, vocabulary: Vocabulary, min_length: int = 5
) -> DataFrame:
    """Cluster state spellings transitively at edit distance 1 and suggest the most frequent in each.

    Spellings below ``min_length`` are excluded, as distinct abbreviations are often one edit apart.
    """
    spellings = materialize(
        _value_counts(calls, "raw_state")
        .groupBy(F.lower(strip(F.col("raw_state"))).alias("spelling"))
        .agg(*sum_columns("sessions"))
        .where(F.char_length("spelling") >= min_length)
        .withColumn("node", F.expr("unhex(sha2(spelling, 256))"))
    )
    members = spellings.join(
        find_component_roots(_build_one_edit_edges(spellings)), "node", "left"
    )
    members = members.selectExpr("spelling", "sessions", "ifnull(root, node) AS root")
    clusters = members.groupBy("root").agg(
        F.expr("min_by(spelling, struct(-sessions, spelling)) AS suggested"),
        F.expr("count(*) AS cluster_size"),
    )
    suggestions = salted_join(members, clusters, ["root"], spread_by=["spelling"]).drop(
        "root"
    )
    return suggestions.withColumn(
        "listed", vocabulary.lists("state_alias", F.col("spelling"))
    )


def _build_one_edit_edges(spellings: DataFrame) -> DataFrame:
    """Build enough edges to connect all spellings at edit distance 1, without pairwise comparison.

    Two spellings are one edit apart if and only if they share a pattern with one wildcard (``gap``)
    matching zero or one character. All spellings of a pattern are neighbours, so an edge from each
    to the smallest node is enough, and the alphabet size bounds their number.

    Patterns are shuffled as hashes. Long strings are split into blocks, and the text outside a block
    is hashed once for all wildcard positions inside it, to avoid quadratic cost in string length.
    """
    blocks = (
        spellings.selectExpr("node", "spelling", "explode(array(0, 1)) AS gap")
        .selectExpr("*", "char_length(spelling) - gap AS letters")
        .selectExpr("*", "greatest(int(sqrt(letters)), 32) AS width")
        .selectExpr("*", "explode(sequence(0, letters, width)) AS start")
        .selectExpr(
            "*",
            "sha2(left(spelling, start) || substr(spelling, start + width + gap + 1), 256) AS far",
            "substr(spelling, start + 1, width + gap) AS near",
        )
    )
    wildcards = blocks.selectExpr(
        "*", "explode(sequence(0, least(width - 1, letters - start))) AS kept"
    )
    patterns = wildcards.selectExpr(
        "node",
        "letters",
        "start + kept AS place",
        "unhex(sha2(far || left(near, kept) || substr(near, kept + gap + 1), 256)) AS digest",
    )
    min_node = F.min("node").over(Window.partitionBy("letters", "place", "digest"))
    return patterns.select(F.col("node").alias("a"), min_node.alias("b"))


def _value_counts(calls: DataFrame, *columns: str) -> DataFrame:
    return (
        calls.fillna("", columns).groupBy(*columns).agg(F.expr("count(*) AS sessions"))
    )
