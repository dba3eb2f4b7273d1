import random
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dialtally.llm import fingerprints
from tests.llm.samples import make_df, make_edge_case_rows, sorted_tuples

PAIR_COLUMNS = ("doc_id", "text", "new")


def hash_lines(text):
    lines = {line.strip() for line in (text or "").encode().split(b"\n")} - {b""}
    return {
        value - (value >> 63 << 64)
        for value in (xxh64_intdigest(line, 42) for line in lines)
    }


def make_paragraphs(numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


def test_peeling_recovers_exact_paragraph_diff(spark):
    rng = random.Random(0)
    edge_cases = make_edge_case_rows()
    rows = [
        (*row, next_row[1])
        for row, next_row in zip(
            edge_cases, edge_cases[1:] + edge_cases[:1], strict=True
        )
    ]
    for size in range(200):
        rows.append(
            (
                size,
                *(
                    make_paragraphs(rng.choices(range(size + 1), k=size))
                    for _ in range(2)
                ),
            )
        )
    docs_df = make_df(spark, rows, PAIR_COLUMNS)
    diff_df = fingerprints.compare_versions(
        docs_df, ["new"], keep=["a.b", "fingerprint"]
    )

    expected = []
    for doc_id, old, new in (
        (doc_id, hash_lines(old), hash_lines(new)) for doc_id, old, new in rows
    ):
        jaccard = len(old & new) / len(old | new) if old | new else 1.0
        expected.append((doc_id, "a.b", sorted(old - new), sorted(new - old), jaccard))
    actual_df = diff_df.select(
        "doc_id", "`a.b`", "new.removed", "new.added", "new.likeness"
    )
    assert sorted_tuples(actual_df) == sorted_tuples(expected)


def test_sketch_size_scales_with_diff_not_text_length(spark):
    rows = [
        (0, make_paragraphs(range(5000)), make_paragraphs(range(1, 5001))),
        (1, make_paragraphs(range(100)), None),
    ]
    diff_df = fingerprints.compare_versions(make_df(spark, rows, PAIR_COLUMNS), ["new"])
    assert sorted_tuples(diff_df.select("doc_id", "new.cells")) == [(0, 24), (1, 384)]


def test_fingerprint_depends_only_on_paragraph_set(spark):
    texts = ["a\nb", " b \r\n\n\na\na", "a\nc", None, " \n"]
    fingerprints_df = fingerprints.compare_versions(
        make_df(spark, list(enumerate(texts)))
    )
    original, reordered, different, null, blank = (
        value for _, value in sorted_tuples(fingerprints_df)
    )
    assert original == reordered != different != null == blank


def test_texts_without_line_breaks_can_be_compared_by_sentences(spark):
    docs_df = make_df(
        spark,
        [(0, "One. Pi is 3.14! 三。Four?", "One. Pi is 3.14! 三。Five?")],
        PAIR_COLUMNS,
    )
    diff_df = fingerprints.compare_versions(
        docs_df, ["new"], paragraph_end=fingerprints.SENTENCE_END
    )
    assert sorted_tuples(
        diff_df.select("new.removed", "new.added", "new.likeness")
    ) == [(list(hash_lines("Four?")), list(hash_lines("Five?")), 3 / 5)]


def test_recovers_small_diffs_from_stored_fingerprints(spark):
    old = make_paragraphs(range(300))
    rows = [(0, old, make_paragraphs(range(2, 301))), (1, old, old), (2, old, "")]
    diff_df = fingerprints.compare_versions(make_df(spark, rows, PAIR_COLUMNS), ["new"])
    stored_df = make_df(
        spark,
        sorted_tuples(diff_df.select("doc_id", "fingerprint", "new.fingerprint")),
        PAIR_COLUMNS,
    )
    stored_df = stored_df.toDF("doc_id", "old", *stored_df.columns[2:])
    changes = fingerprints.compare_fingerprints(F.col("old"), F.col("new"))
    assert sorted_tuples(stored_df.select("doc_id", changes)) == [
        (
            0,
            (
                sorted(hash_lines(make_paragraphs([0, 1]))),
                sorted(hash_lines(make_paragraphs([300]))),
            ),
        ),
        (1, ([], [])),
        (2, None),
    ]


def test_plan_has_no_python_udf_or_shuffle(spark, capsys):
    docs_df = spark.range(3).selectExpr(
        "id AS doc_id", "string(id) AS text", "'x' AS new"
    )
    fingerprints.compare_versions(docs_df, ["new"]).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_empty_input_returns_no_rows_and_invalid_cell_count_raises(spark):
    assert (
        fingerprints.compare_versions(
            make_df(spark, [], PAIR_COLUMNS), ["new"]
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="multiple"):
        fingerprints.fingerprint(F.col("digests"), cells=10)
