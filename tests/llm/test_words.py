import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from dialtally.llm.arrays import merge_spans, slice_by_budget
from dialtally.llm.words import ALPHANUMERIC_LOWER, Words, ngram_hashes

TEXTS = st.lists(st.text("aB é\t\n-\x00 ", max_size=12).map(str.encode), max_size=5)


@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    words = Words(texts)
    vocabulary, word_ids = words.numbered()
    assert vocabulary.take(word_ids).to_pylist() == [
        word for text in texts for word in text.split()
    ]
    assert words.counts.tolist() == [len(text.split()) for text in texts]


@given(TEXTS)
def test_alphanumeric_rule_lowercases_and_drops_punctuation(texts):
    vocabulary, word_ids = Words(texts, ALPHANUMERIC_LOWER).numbered()
    expected = re.findall(rb"[0-9a-z\x80-\xff]+", b" ".join(texts).lower())
    assert vocabulary.take(word_ids).to_pylist() == expected


def test_removing_spans_preserves_surrounding_bytes():
    words = Words([b"a  b\nc d", b"", b"e f"])
    assert words.without(np.array([1, 3, 4]), np.array([2, 4, 6])) == [
        b"a  \nc ",
        b"",
        b"",
    ]


def test_ngram_hashes_depend_on_word_order_but_not_offset():
    hashes = Words([b"x a b b a y a b"]).hashes()
    first, swapped, repeated = ngram_hashes(hashes, np.array([1, 3, 6]), 2)
    assert first == repeated != swapped


def test_merges_overlapping_but_not_adjacent_spans():
    starts, ends = merge_spans(np.array([9, 0, 2, 5]), np.array([12, 5, 3, 10]))
    assert (starts.tolist(), ends.tolist()) == ([0, 5], [5, 12])


def test_slice_by_budget_covers_all_items_without_splitting_any():
    assert list(slice_by_budget([4, 4, 4, 30, 0, 1], 10)) == [(0, 3), (3, 4), (4, 6)]
    assert list(slice_by_budget([], 10)) == []
