"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and
``benchmark`` tables. All stages except the last preserve the input columns, regardless of their
names. Every stage accepts text of any length, treats null text as empty, and returns an empty
DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtally.llm import byte_bpe
from dialtally.llm.decontamination import find_contamination
from dialtally.llm.quality import fit_quality
from dialtally.llm.queries import (
    BYTE_BPE_FILE,
    read_table,
    resolve_tokenizer_path,
    trusted_documents,
)
from dialtally.llm.simhash import drop_near_duplicates
from dialtally.llm.substring_dedup import remove_duplicate_substrings
from dialtally.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier.

    All rows are kept if there are no trusted documents. Duplicate rows are kept or dropped together.
    """
    aliased_df = _alias_passthrough_columns(docs)
    scored_df = fit_quality(
        aliased_df, trusted_documents(spark, sf_dir), keep=aliased_df.columns
    ).scored
    return scored_df.where("accepted").select(aliased_df.columns).toDF(*docs.columns)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ID per SimHash group. Null IDs are dropped."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word passages that occur in earlier documents, and update ``n_chars``.

    No rows are dropped. Rows with the same ID are not deduplicated against each other, so
    duplicate rows produce the same output.
    """
    aliased_df = _alias_passthrough_columns(docs)
    deduped_df = remove_duplicate_substrings(
        aliased_df, window=50, keep=aliased_df.columns
    )
    result_df = deduped_df.withColumn("n_chars", F.length("text").cast("long"))
    return result_df.select(aliased_df.columns).toDF(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose word overlap with benchmark passages reaches the 5% threshold.

    Other documents are unchanged. Duplicate rows are kept or dropped together.
    """
    aliased_df = _alias_passthrough_columns(docs)
    flagged_df = find_contamination(
        aliased_df, read_table(spark, sf_dir, "benchmark"), keep=aliased_df.columns
    )
    return (
        flagged_df.where("NOT contaminated")
        .select(aliased_df.columns)
        .toDF(*docs.columns)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, byte-level BPE ``ids``, ``n_tokens`` and ``decoded_sha256`` per row.

    Duplicate rows are preserved.
    """
    tokenizer = byte_bpe.ByteBpe.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    return byte_bpe.encode(docs, tokenizer, round_trip=True).selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared directory for the next to read.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias passthrough columns by position to avoid collisions with operator output columns."""
    core_columns = ("doc_id", "text", "n_chars")
    return docs.toDF(
        *(
            name if name in core_columns else f"_{i}"
            for i, name in enumerate(docs.columns)
        )
    )
