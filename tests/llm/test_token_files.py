import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dialtally.llm import elias_fano
from dialtally.llm.queries import WORD_BPE_FILE, resolve_tokenizer_path
from dialtally.llm.storage import open_file
from dialtally.llm.tasks import BLOCK_BYTES
from dialtally.llm.text_encoder import TextEncoder
from dialtally.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.samples import make_df, make_edge_case_rows, sorted_tuples


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9), min_size=1, max_size=40))
def test_elias_fano_round_trips_sorted_values(values):
    packed = elias_fano.EliasFano(elias_fano.pack(sorted(values)))
    assert list(packed) == packed.values(0, len(values)).tolist() == sorted(values)


def test_elias_fano_bits_per_value_stay_near_log_of_mean_gap():
    values = np.random.default_rng(0).integers(0, 2048, 10_000).cumsum()
    packed = elias_fano.pack(values)
    assert 8 * len(packed) / len(values) < np.log2(1024) + 2.2
    for start, stop in [
        (0, 256),
        (255, 257),
        (256, 512),
        (700, 10_000),
        (9_999, 10_000),
    ]:
        decoded = elias_fano.EliasFano(packed).values(start, stop)
        assert decoded.tolist() == values[start:stop].tolist()


@pytest.mark.parametrize("values", [[], [2, 1]])
def test_elias_fano_rejects_empty_or_unsorted_input(values):
    with pytest.raises(ValueError, match="ascending"):
        elias_fano.pack(values)


@pytest.fixture(scope="module")
def assert_encodes_like_the_library():
    tokenizer_json = resolve_tokenizer_path(WORD_BPE_FILE).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)

    def check(*texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        block = [text.encode() for text in texts]
        for encoded in (map(encoder.encode, block), encoder.encode_block(block)):
            assert [
                np.frombuffer(ids, np.uint32).tolist() for ids in encoded
            ] == expected

    return check


@settings(deadline=None, max_examples=300)
@given(st.text() | st.text("aZéÿ×ß's.,!1 \n\x1c ́Σ"))
def test_per_word_encoding_matches_reference(assert_encodes_like_the_library, text):
    assert_encodes_like_the_library(text)


FRAGMENTS = [
    *"aJ1é'!< \n\u030c\u0338\xa0Σ",
    "'RE",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join), max_size=6)
)
def test_block_encoding_matches_per_text_encoding(
    assert_encodes_like_the_library, texts
):
    assert_encodes_like_the_library(*texts)


def test_encoding_matches_reference_for_all_ascii_pairs(
    assert_encodes_like_the_library,
):
    pairs = (chr(first) + chr(second) for first in range(128) for second in range(128))
    assert_encodes_like_the_library(*(f"{pair} x{pair}e '{pair}!" for pair in pairs))


def test_encoding_matches_reference_for_latin_characters(
    assert_encodes_like_the_library,
):
    assert_encodes_like_the_library(
        " ".join(f"{c} x{c} {c}y." for c in map(chr, range(0x250)))
    )


@pytest.mark.parametrize(
    ("name", "end_id"), [(WORD_BPE_FILE, 2), ("byte_bpe_50k.json", 70_000)]
)
def test_token_files_round_trip_all_documents_in_order(
    spark, tmp_path, sample_rows, name, end_id
):
    rows = make_edge_case_rows() + sample_rows
    output_dir = str(tmp_path / "token files")
    manifest_df = write_token_files(
        make_df(spark, rows), output_dir, resolve_tokenizer_path(name), end_id, tasks=4
    )
    assert manifest_df.count() == 4

    reference = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    expected = []
    offset = 0
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        ids = [*reference.encode(text, add_special_tokens=False).ids, end_id]
        expected.append((doc_id, offset, len(ids), ids))
        offset += len(ids)
    assert sorted_tuples(read_token_files(spark, output_dir)) == sorted_tuples(expected)
    expected_packed = [
        (*row[:3], np.array(row[3], "<u4").tobytes()) for row in expected
    ]
    assert sorted_tuples(
        read_token_files(spark, output_dir, packed=True)
    ) == sorted_tuples(expected_packed)


@pytest.mark.parametrize("limit", [{"file_tokens": 2}, {"file_documents": 1}])
def test_task_starts_new_file_at_token_or_document_limit(spark, tmp_path, limit):
    # Each text fills an entire block and encodes to a single token.
    docs_df = make_df(spark, [(doc_id, "a".ljust(BLOCK_BYTES)) for doc_id in (5, 5, 6)])
    tokenizer_path = resolve_tokenizer_path(WORD_BPE_FILE)
    assert (
        write_token_files(
            docs_df, str(tmp_path), tokenizer_path, 2, tasks=1, **limit
        ).count()
        == 3
    )
    assert sorted_tuples(read_token_files(spark, str(tmp_path))) == [
        (5, 0, 2, [320, 2]),
        (5, 2, 2, [320, 2]),
        (6, 4, 2, [320, 2]),
    ]


def test_looks_up_document_by_id(spark, tmp_path):
    rows = [(-(2**63), None), (7, "a"), (2**63 - 1, "")]
    tokenizer_path = resolve_tokenizer_path(WORD_BPE_FILE)
    [entry] = write_token_files(
        make_df(spark, rows), str(tmp_path), tokenizer_path, 2, tasks=1
    ).collect()
    with open_file(str(tmp_path / entry.file)) as source:
        token_file = TokenFile(source)
        assert [token_file.document(doc_id).tolist() for doc_id, _ in rows] == [
            [2],
            [320, 2],
            [2],
        ]
        with pytest.raises(KeyError):
            token_file.document(8)


def test_empty_input_writes_no_token_files_and_overwrite_is_rejected(spark, tmp_path):
    args = make_df(spark, []), str(tmp_path), resolve_tokenizer_path(WORD_BPE_FILE), 2
    assert write_token_files(*args).collect() == []
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(*args)
