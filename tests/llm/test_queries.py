import zlib
from hashlib import sha1, sha256
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from dialtally.llm import byte_bpe, queries
from dialtally.llm.token_counts import Unigram
from tests.llm import (
    test_decontamination,
    test_simhash,
    test_substring_dedup,
    test_token_counts,
)
from tests.llm.samples import sorted_tuples
from tests.twins import assert_same_rows, run_sql, running

REFERENCE_SQL_FILES = sorted(Path(queries.__file__).parent.glob("sql/*.sql"))
QUERIES = [
    queries.repeated_passages,
    queries.byte_bpe_round_trip,
    queries.unigram_token_counts,
    queries.quality_scores,
    queries.token_file_round_trip,
    queries.benchmark_overlap,
    queries.language_model_scores,
    queries.simhash_groups,
    queries.warc_round_trip,
    queries.embedding_groups,
    queries.embedding_clusters,
    queries.benchmark_like_sample,
]


def read_stored_rows(folder, table, *columns):
    values = (
        pq.read_table(folder / f"{table}.parquet", columns=list(columns))
        .to_pydict()
        .values()
    )
    return list(zip(*values, strict=True))


@pytest.mark.parametrize("twin", REFERENCE_SQL_FILES, ids=lambda path: path.stem)
def test_query_matches_reference_sql(spark, data_dir, twin):
    folder = data_dir / "sf0.01"
    actual = getattr(queries, twin.stem)(spark, str(folder)).toArrow()
    assert_same_rows(actual, run_sql(folder, twin.read_text()))


def test_byte_bpe_digests(spark, data_dir, sample_rows):
    vocabulary = byte_bpe.ByteBpe.from_file(
        queries.resolve_tokenizer_path(queries.BYTE_BPE_FILE)
    )
    encoded = vocabulary.encode([text.encode() for _, text in sample_rows]).to_pylist()
    expected = [
        (
            doc_id,
            len(ids),
            *(sha256(s.encode()).hexdigest() for s in (",".join(map(str, ids)), text)),
        )
        for (doc_id, text), ids in zip(sample_rows, encoded, strict=True)
    ]
    assert sorted_tuples(
        queries.byte_bpe_round_trip(spark, str(data_dir / "sf0.001"))
    ) == sorted_tuples(expected)


def test_token_file_checksums(spark, data_dir, sample_rows):
    tokenizer = Tokenizer.from_file(
        str(queries.resolve_tokenizer_path(queries.WORD_BPE_FILE))
    )
    expected, offset = [], 0
    for doc_id, text in sorted(sample_rows):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    actual_df = queries.token_file_round_trip(spark, str(data_dir / "sf0.001"))
    assert sorted_tuples(actual_df) == sorted_tuples(expected)


def test_substring_dedup_digests_match_brute_force(spark, data_dir, sample_rows):
    expected = [
        (doc_id, *counts, sha256(b" ".join(retained_words)).hexdigest())
        for doc_id, retained_words, *counts in test_substring_dedup.brute_force(
            sample_rows, 50
        )
    ]
    assert sorted_tuples(
        queries.repeated_passages(spark, str(data_dir / "sf0.001"))
    ) == sorted_tuples(expected)


def test_benchmark_overlap_digests_match_brute_force(spark, data_dir, sample_rows):
    items = read_stored_rows(data_dir / "sf0.001", "benchmark", "item_id", "text")
    expected = [
        (
            *counts,
            len(matched_ids),
            sha256(",".join(matched_ids).encode()).hexdigest(),
            contaminated,
        )
        for *counts, contaminated, matched_ids in test_decontamination.brute_force(
            sample_rows, items, 13
        )
    ]
    assert sorted_tuples(
        queries.benchmark_overlap(spark, str(data_dir / "sf0.001"))
    ) == sorted_tuples(expected)


def test_unigram_token_counts_match_reference(spark, data_dir, sample_rows):
    scores = Unigram.from_sentencepiece(
        queries.resolve_tokenizer_path(queries.PIECES_FILE)
    ).scores
    expected = [
        (
            doc_id,
            sum(
                test_token_counts.reference_token_count(scores, b" " + word)
                for word in words
            ),
        )
        for doc_id, words in (
            (doc_id, text.encode().split()) for doc_id, text in sample_rows
        )
    ]
    counts_df = queries.unigram_token_counts(spark, str(data_dir / "sf0.001"))
    assert sorted_tuples(counts_df.select("doc_id", "n_tokens")) == sorted_tuples(
        expected
    )


def test_simhash_groups_match_brute_force(spark, data_dir, sample_rows):
    simhashes = {
        doc_id: test_simhash.reference_simhash(text) for doc_id, text in sample_rows
    }
    group_by_hash = test_simhash.groups(
        simhashes.values(), test_simhash.close(simhashes.values(), 2)
    )
    expected = [
        (
            doc_id,
            f"{simhash % 2**64:016x}",
            min(i for i in simhashes if simhashes[i] in group_by_hash[simhash]),
        )
        for doc_id, simhash in simhashes.items()
    ]
    assert sorted_tuples(
        queries.simhash_groups(spark, str(data_dir / "sf0.001"))
    ) == sorted_tuples(expected)


def test_warc_round_trip_matches_reference(spark, data_dir):
    pages = read_stored_rows(data_dir / "sf0.01", "pages", "page_id", "html")
    payloads = sorted((page_id, (html or "").encode()) for page_id, html in pages)
    last_id_by_payload = {
        payload: page_id for page_id, payload in payloads if len(payload) >= 1000
    }
    expected = []
    for page_id, payload in payloads:
        response_id = last_id_by_payload.get(payload, page_id)
        record = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        expected.append((page_id, len(payload), sha1(payload).hexdigest(), *record))
    assert sorted_tuples(
        queries.warc_round_trip(spark, str(data_dir / "sf0.01"))
    ) == sorted_tuples(expected)


def test_empty_tables_return_no_rows(spark, data_dir, tmp_path):
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        schema = pq.read_schema(data_dir / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    with running(
        spark, tmp_path, {query.__name__: query for query in QUERIES}
    ) as futures:
        row_counts = {
            name: future.result().num_rows for name, future in futures.items()
        }
    assert row_counts == dict.fromkeys(futures, 0)
