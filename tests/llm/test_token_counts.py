import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from dialtally.llm.queries import PIECES_FILE, resolve_tokenizer_path
from dialtally.llm.token_counts import Unigram, count_tokens
from tests.llm.samples import make_df, make_edge_case_rows, sorted_tuples


def reference_token_count(scores, word):
    """Count a word's tokens using a Viterbi forward pass without prefix sharing."""
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        candidates = [
            (best[start][0] + scores[word[start:end]], best[start][1] + 1)
            for start in range(max(end - 64, 0), end)
            if word[start:end] in scores
        ]
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    return best[-1][1]


def test_prefers_most_likely_segmentation_over_shortest():
    vocabulary = Unigram({"a": -1, "b": -1, "ab": -3, "abc": -2, "c": -1})
    words = pa.array([b"ab", b"abc", b"abcab", "é".encode()])
    assert vocabulary.count(words).tolist() == [2, 1, 3, 2]


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4), st.integers(-6, -1), max_size=20
    ),
    st.lists(st.text("abé", min_size=1, max_size=12).map(str.encode), max_size=20),
)
def test_prefix_sharing_preserves_token_counts(pieces, words):
    vocabulary = Unigram(pieces)
    counts = vocabulary.count(pa.array(words, pa.binary()))
    assert counts.tolist() == [
        reference_token_count(vocabulary.scores, word) for word in words
    ]


@settings(deadline=None, max_examples=40)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=4), st.integers(-6, -1), max_size=20
    ),
    st.lists(
        st.text("ab", min_size=1, max_size=12).map(str.encode), min_size=40, max_size=60
    ),
)
def test_partial_matches_carry_over_from_level_to_edge_traversal(pieces, words):
    vocabulary = Unigram(pieces)
    counts = vocabulary.count(pa.array(words, pa.binary()))
    assert counts.tolist() == [
        reference_token_count(vocabulary.scores, word) for word in words
    ]


def test_handles_words_with_very_long_common_prefixes():
    prefix = b"ab" * 100_000
    words = pa.array(
        [prefix, prefix + b"a", prefix + b"ab", prefix[:-1] + b"cc", b"b" + prefix]
    )
    counts = Unigram({"a": -2, "b": -2, "ab": -1}).count(words)
    assert counts.tolist() == [100_000, 100_001, 100_001, 100_002, 100_001]


def test_document_token_count_is_sum_of_per_word_counts(spark, sample_rows):
    vocabulary = Unigram.from_sentencepiece(resolve_tokenizer_path(PIECES_FILE))
    rows = make_edge_case_rows() + sample_rows
    expected = []
    for doc_id, text in rows:
        data = (text or "").encode()
        n_tokens = sum(
            reference_token_count(vocabulary.scores, b" " + word)
            for word in data.split()
        )
        expected.append((doc_id, len(data), len(data.split()), n_tokens))
    assert sorted_tuples(
        count_tokens(make_df(spark, rows), vocabulary)
    ) == sorted_tuples(expected)


def test_handles_empty_input_and_null_text(spark):
    assert count_tokens(make_df(spark, []), Unigram({})).collect() == []
    assert sorted_tuples(count_tokens(make_df(spark, [(1, None)]), Unigram({}))) == [
        (1, 0, 0, 0)
    ]
