from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.samples import (
    CLASHING_COLUMNS,
    make_df,
    junk,
    make_edge_case_rows,
    prose,
    sorted_tuples,
)

QUESTION = prose(9000, 30)
CLEAN_DOCS = {doc_id: prose(doc_id, 80 + doc_id) for doc_id in range(300)}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    texts = {
        **CLEAN_DOCS,
        **{doc_id: junk(doc_id, 120) for doc_id in range(300, 360)},
        400: CLEAN_DOCS[7].replace("\n", " \n"),
        401: f"{prose(401, 200)}\n{CLEAN_DOCS[8]}",
        402: f"{prose(402, 120)}\n{QUESTION}",
    }
    tables = {
        "documents": {"doc_id": list(texts), "text": list(texts.values())},
        "labels": {"doc_id": list(CLEAN_DOCS), "quality": [1] * len(CLEAN_DOCS)},
        "benchmark": {"item_id": [1], "text": [QUESTION]},
    }
    folder = tmp_path_factory.mktemp("corpus")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    return str(folder)


def test_tokenized_output_reflects_every_stage(spark, folder):
    expected_docs = {**CLEAN_DOCS, 401: f"{prose(401, 200)}\n"}
    expected = [
        (doc_id, sha256(text.encode()).hexdigest())
        for doc_id, text in expected_docs.items()
    ]
    encoded_df = corpus_pipeline.run(spark, folder)
    assert sorted_tuples(
        encoded_df.select("doc_id", "decoded_sha256")
    ) == sorted_tuples(expected)


@pytest.mark.parametrize(
    "rows", [[], make_edge_case_rows()], ids=["no rows", "odd rows"]
)
@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_preserve_input_columns(spark, folder, stage, rows):
    docs_df = make_df(spark, rows)
    result_df = stage(spark, docs_df, folder)
    result_rows = result_df.collect()
    assert bool(result_rows) == bool(rows)
    if stage is not corpus_pipeline.encode_tokens:
        assert result_df.dtypes == docs_df.dtypes
        assert all(row[2:] == CLASHING_COLUMNS for row in result_rows)


def test_removing_repeated_passage_updates_n_chars(spark, folder):
    rows = [(1, CLEAN_DOCS[0], 0), (2, f"Né. {CLEAN_DOCS[0]}", 0)]
    docs_df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, n_chars BIGINT")
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, folder)
    assert sorted_tuples(deduped_df) == [
        (1, CLEAN_DOCS[0], len(CLEAN_DOCS[0])),
        (2, "Né. ", 4),
    ]
