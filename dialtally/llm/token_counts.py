"""Count tokens under a unigram vocabulary without materializing the tokens.

A word's best segmentation is derived from those of its prefixes (the Viterbi algorithm). Words
share most of their prefixes, so a block's distinct words are inserted into a trie level by level,
and each node's forward score is computed once. A word's terminal node holds its token count.
Below the depth that most words reach, traversal switches to path-compressed edges.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from dialtally.llm.arrays import get_bytes_and_offsets
from dialtally.llm.tasks import BLOCK_BYTES, map_texts
from dialtally.llm.words import Words

# An out-of-vocabulary byte scores this much below the least likely piece.
FALLBACK_PENALTY = 10.0

_DEAD, _START = 0, 1
# With fewer words than this, a vectorized step per level costs more than scalar traversal.
_SCALAR_WORD_THRESHOLD = 24

# A trie node: the (state, score, count) of each partial piece match, with its own entry last.
_Node = list[tuple[int, float, int]]


class Unigram:
    """A vocabulary of pieces and log probabilities. A leading space marks a word-initial piece.

    Any byte can be a fallback token, so every word has a segmentation. Ties are broken in favour
    of the segmentation with the longest last piece.
    """

    def __init__(self, pieces: Mapping[str, float]):
        fallback_score = min(pieces.values(), default=0.0) - FALLBACK_PENALTY
        self.scores = {bytes([value]): fallback_score for value in range(256)}
        self.scores.update({piece.encode(): score for piece, score in pieces.items()})

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> Unigram:
        """Load the vocabulary of a SentencePiece model, excluding special pieces.

        A BPE model stores integer ranks instead of probabilities. Its pieces are assigned Zipf
        probabilities in model order, so the resulting counts only estimate that model's counts.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        exclusions = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            index
            for index in range(len(model))
            if not any(test(index) for test in exclusions)
        ]
        scores = np.array(model.get_score(ids))
        if np.array_equal(scores, scores.round()):
            weights = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(weights / weights.sum())
        pieces = (
            piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
            for piece in model.id_to_piece(ids)
        )
        return cls(dict(zip(pieces, scores.tolist(), strict=True)))

    def count(self, pre_tokens: pa.BinaryArray) -> np.ndarray:
        """Return the number of pieces in the best segmentation of each non-empty pre-token."""
        data, offsets = get_bytes_and_offsets(pre_tokens)
        counts = np.zeros(len(pre_tokens), np.int64)
        active = np.arange(len(pre_tokens))
        cursors = offsets[:-1]
        nodes = np.zeros_like(active)
        level = _TrieLevel(*self._matcher)
        while len(active) >= _SCALAR_WORD_THRESHOLD:
            edges, nodes = np.unique(nodes << 8 | data[cursors], return_inverse=True)
            level.descend(parents=edges >> 8, last_bytes=edges & 255)
            cursors = cursors + 1
            finished = cursors == offsets[active + 1]
            counts[active[finished]] = level.counts[nodes[finished], -1]
            active = active[~finished]
            cursors = cursors[~finished]
            nodes = nodes[~finished]
        suffixes_by_node = defaultdict(dict)
        for word_idx, cursor, node in zip(active, cursors, nodes, strict=True):
            suffixes_by_node[node][word_idx] = data[
                cursor : offsets[word_idx + 1]
            ].tobytes()
        for node, suffixes in suffixes_by_node.items():
            for word_idx, count in self._walk(level.node(node), suffixes):
                counts[word_idx] = count
        return counts

    def _walk(
        self, root: _Node, suffixes: dict[int, bytes]
    ) -> Iterator[tuple[int, int]]:
        """Yield (word index, token count) for each word in a subtree, given its suffix."""
        stack = [(root, suffixes)]
        while stack:
            parent, suffixes = stack.pop()
            edge = commonprefix(list(suffixes.values()))
            node, branches = self._follow(parent, edge), defaultdict(dict)
            for word_idx, suffix in suffixes.items():
                if suffix := suffix[len(edge) :]:
                    branches[suffix[0]][word_idx] = suffix
                else:
                    yield word_idx, node[-1][-1]
            stack += [(node, branch) for branch in branches.values()]

    def _follow(self, node: _Node, edge: bytes) -> _Node:
        """Return the node reached by consuming the bytes of an edge."""
        transitions, piece_scores = (table.ravel().data for table in self._matcher)
        for byte in edge:
            child, best_score, best_count = [], -np.inf, 0
            for state, score, count in node:
                if (state := transitions[state << 8 | byte]) != _DEAD:
                    child.append((state, score, count))
                    if (candidate_score := score + piece_scores[state]) > best_score:
                        best_score, best_count = candidate_score, count
            node = [*child, (_START, best_score, best_count + 1)]
        return node

    @cached_property
    def _matcher(self) -> tuple[np.ndarray, np.ndarray]:
        """DFA transitions and scores, one state per piece prefix. Non-pieces score ``-inf``."""
        prefixes = sorted(
            {piece[:end] for piece in self.scores for end in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes, _START)}
        transitions = np.zeros((len(states) + 1, 256), np.min_scalar_type(len(states)))
        for prefix in prefixes[1:]:
            transitions[states[prefix[:-1]], prefix[-1]] = states[prefix]
        scores = [-np.inf, *(self.scores.get(prefix, -np.inf) for prefix in prefixes)]
        return transitions, np.array(scores)


class _TrieLevel:
    """The trie nodes at one depth, with one row per node.

    There is a column for each ancestor where a partial piece match may start, and a last one for
    the node itself. Each holds the match state and that ancestor's best score and token count.
    """

    def __init__(self, successors: np.ndarray, piece_scores: np.ndarray):
        self._successors = successors
        self._piece_scores = piece_scores
        self._states = np.full((1, 1), _START, successors.dtype)
        self._scores = np.zeros((1, 1))
        self.counts = np.zeros((1, 1), np.int32)

    def descend(self, parents: np.ndarray, last_bytes: np.ndarray) -> None:
        """Advance to the next level, given each child's parent row and edge byte."""
        states = self._successors[self._states[parents], last_bytes[:, None]]
        first_active = (states != _DEAD).any(axis=0).argmax()
        states = states[:, first_active:]
        scores = self._scores[parents, first_active:]
        counts = self.counts[parents, first_active:]
        candidate_scores = scores + self._piece_scores[states]
        best = np.arange(len(parents)), candidate_scores.argmax(axis=1)
        self._states = np.column_stack(
            [states, np.full(len(parents), _START, states.dtype)]
        )
        self._scores = np.column_stack([scores, candidate_scores[best]])
        self.counts = np.column_stack([counts, counts[best] + 1])

    def node(self, row: int) -> _Node:
        columns = (
            table[row].tolist() for table in (self._states, self._scores, self.counts)
        )
        return list(zip(*columns, strict=True))


def count_tokens(
    docs: DataFrame, vocabulary: Unigram, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, the ``keep`` columns, ``n_bytes``, ``n_words`` and ``n_tokens`` per text.

    Texts are split on ASCII whitespace, and each word is prefixed with a space to form a pre-token.
    No other normalisation is applied. A null, empty or blank text has no words and no tokens.
    """
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_block(texts: list[bytes]) -> list[Sequence[int]]:
        words = Words(texts)
        distinct_words, word_ids = words.numbered()
        counts = vocabulary_bc.value.count(
            pc.binary_join_element_wise(b" ", distinct_words, b"")
        )
        return [list(map(len, texts)), words.counts, words.totals(counts[word_ids])]

    columns = "n_bytes BIGINT, n_words BIGINT, n_tokens BIGINT"
    # Use larger blocks so that more prefixes are shared.
    return map_texts(docs, count_block, columns, keep, 2 * BLOCK_BYTES)
