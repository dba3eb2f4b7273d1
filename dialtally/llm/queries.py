"""Predefined queries over a folder of text tables. Each runs one operator on a whole table.

Queries report digests in place of texts or ids so that runs are easy to compare.
Vocabularies are loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtally.functions.constants import typed_literal
from dialtally.llm import byte_bpe, warc
from dialtally.llm.clustering import cluster_vectors
from dialtally.llm.decontamination import find_contamination
from dialtally.llm.embedding_dedup import find_near_duplicate_vectors
from dialtally.llm.importance import resample
from dialtally.llm.lm_scoring import fit_language_model
from dialtally.llm.quality import fit_quality
from dialtally.llm.simhash import group_near_duplicates
from dialtally.llm.substring_dedup import remove_duplicate_substrings
from dialtally.llm.token_counts import Unigram, count_tokens
from dialtally.llm.token_files import read_token_files, write_token_files
from dialtally.queries.common import SNAPSHOT_TIME
from dialtally.session import create_work_folder

BYTE_BPE_FILE = "byte_bpe_multi_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"
WORD_BPE_FILE = "word_bpe_49k.json"
END_ID = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise LookupError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a fold membership predicate on the CRC-32 of ``doc_id``. Null ids match no fold."""
    return F.expr(f"crc32(string(doc_id)) % {num_folds} <=> {fold}")


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the label rows of high-quality documents, excluding the held-out third."""
    return (
        read_table(spark, folder, "labels").where("quality = 1").where(~in_fold(1, 3))
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and report word counts and text digests."""
    normalized_text = (
        r"trim(regexp_replace(text, '[ \\x09-\\x0D]{2,}|[\\x09-\\x0D]', ' '))"
    )
    return remove_duplicate_substrings(
        read_table(spark, folder, "documents")
    ).selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalized_text}, 256) AS kept_sha256"
    )


def byte_bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    vocabulary = byte_bpe.ByteBpe.from_file(
        resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    )
    docs = read_table(spark, folder, "documents")
    return byte_bpe.encode(docs, vocabulary, round_trip=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def unigram_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes, words and tokens, using the most likely segmentation."""
    vocabulary = Unigram.from_sentencepiece(
        resolve_tokenizer_path(PIECES_FILE, tokenizer_dir)
    )
    return count_tokens(read_table(spark, folder, "documents"), vocabulary)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out a third of the labels."""
    fitted = fit_quality(
        read_table(spark, folder, "documents"), trusted_documents(spark, folder)
    )
    return fitted.scored.select(
        "doc_id",
        in_fold(1, 3).alias("held_out"),
        "score",
        F.expr("int(accepted) AS predicted"),
    )


def token_file_round_trip(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each one's position and checksum."""
    output = output or create_work_folder(spark)
    tokenizer_path = resolve_tokenizer_path(WORD_BPE_FILE, tokenizer_dir)
    write_token_files(
        read_table(spark, folder, "documents"), output, tokenizer_path, END_ID
    )
    return read_token_files(spark, output, packed=True).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark and the items it matches."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with a seventh held out."""
    docs = read_table(spark, folder, "documents")
    model = fit_language_model(docs.where(~in_fold(2, 7)))
    return model.score(docs).select(
        "doc_id",
        in_fold(2, 7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return group_near_duplicates(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def warc_round_trip(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read back each page's record."""
    output = output or create_work_folder(spark)
    warc.write_warc(read_table(spark, folder, "pages"), output, SNAPSHOT_TIME)
    return warc.list_pages(spark, output)


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's neighbor count at cosine similarity >= 0.95, and its group."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), min_cosine=0.95
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's cluster (8 clusters, 10 iterations) and a digest of its centroid."""
    embeddings = read_table(spark, folder, "embeddings")
    result = cluster_vectors(embeddings, dimensions=64, clusters=8, rounds=10, seed=3)
    centroid_strings = typed_literal(
        [",".join(map(str, row)) for row in result.centroids], "ARRAY<STRING>"
    )
    digest = F.sha2(F.get(centroid_strings, "cluster"), 256)
    return result.with_inertia().withColumn("centroid_sha256", digest)


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark importance weight, and its rank if in the 10% sample."""
    docs, target = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    resampled = resample(docs, target, percent=10, min_words=20, seed=2024)
    return resampled.select("doc_id", "n_features", "weight", "score", "rank")
