import base64

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from dialtally.llm import byte_bpe
from dialtally.llm.queries import BYTE_BPE_FILE, resolve_tokenizer_path
from tests.llm.samples import make_df, make_edge_case_rows, sorted_tuples, words

SINGLE_BYTES = {bytes([value]): value for value in range(256)}


def make_tiktoken_encoding(ranks):
    pattern = byte_bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.ByteBpe.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def expected_ids():
    lines = map(
        bytes.split, resolve_tokenizer_path(BYTE_BPE_FILE).read_bytes().splitlines()
    )
    return make_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    ).encode_ordinary


def test_equal_rank_pairs_merge_leftmost_first():
    vocabulary = byte_bpe.ByteBpe({**SINGLE_BYTES, b"bc": 256, b"aa": 257, b"ab": 258})
    assert vocabulary.encode([b"aaa", b"abc", b""]).to_pylist() == [
        [257, 97],
        [97, 256],
        [],
    ]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab ", max_size=70), min_size=1, max_size=5),
)
def test_arbitrary_merge_ranks_match_tiktoken(tokens, texts):
    ranks = SINGLE_BYTES | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    actual = (
        byte_bpe.ByteBpe(ranks).encode([text.encode() for text in texts]).to_pylist()
    )
    assert actual == [
        make_tiktoken_encoding(ranks).encode_ordinary(text) for text in texts
    ]


@settings(deadline=None, max_examples=40)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(
        st.text("ab", min_size=9, max_size=16), unique=True, min_size=30, max_size=40
    ),
)
def test_batch_encoding_matches_individual_encoding(tokens, texts):
    ranks = SINGLE_BYTES | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    vocabulary = byte_bpe.ByteBpe(ranks)
    pre_tokens = [text.encode() for text in texts]
    individual_ids = [vocabulary.encode([text])[0].as_py() for text in pre_tokens]
    assert vocabulary.encode(pre_tokens).to_pylist() == individual_ids
    assert individual_ids == list(
        map(make_tiktoken_encoding(ranks).encode_ordinary, texts)
    )


@pytest.mark.parametrize("unit", ["a", "=", " ", "日本語", "".join(words(0, 5))])
def test_encodes_single_very_long_pre_token(vocabulary, expected_ids, unit):
    text = unit * (40_000 // len(unit.encode()))
    assert vocabulary.encode([text.encode()]).to_pylist() == [expected_ids(text)]


def test_documents_match_tiktoken_and_round_trip(
    spark, vocabulary, expected_ids, sample_rows
):
    rows = make_edge_case_rows() + sample_rows
    encoded_df = byte_bpe.encode(make_df(spark, rows), vocabulary, round_trip=True)
    expected = [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert sorted_tuples(encoded_df) == sorted_tuples(expected)
    assert sorted_tuples(byte_bpe.decode(encoded_df, vocabulary)) == sorted_tuples(
        encoded_df.drop("ids")
    )


def test_unknown_ids_decode_to_null(spark):
    id_lists = [[104, 105], None, [], [104, None], [-1], [256]]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id INT, ids ARRAY<BIGINT>"
    )
    decoded_df = byte_bpe.decode(encoded_df, byte_bpe.ByteBpe(SINGLE_BYTES))
    assert [data for _, data in sorted_tuples(decoded_df)] == [
        b"hi",
        b"",
        b"",
        None,
        None,
        None,
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert byte_bpe.encode(make_df(spark, []), vocabulary).collect() == []


@pytest.mark.parametrize("plane", range(17))
def test_every_code_point_matches_tiktoken(vocabulary, expected_ids, plane):
    code_points = (
        point
        for point in range(plane << 16, plane + 1 << 16)
        if point >> 11 != 0xD800 >> 11
    )
    text = "".join(f"{chr(point)}'s" for point in code_points)
    assert vocabulary.encode([text.encode()]).to_pylist() == [expected_ids(text)]
