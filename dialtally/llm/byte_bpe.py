"""Byte-level BPE encoding and decoding from a file of token ranks.

A regex splits text into pre-tokens. Within each, the adjacent pair of parts that forms the
lowest-ranked token is merged, leftmost first on ties, until no pair forms a token. A segment tree
over the byte positions keeps that pair at its root, and a merge updates three leaves, so a
pre-token of n bytes costs O(n log n). Merges are vectorized across a block's distinct pre-tokens.
The last few pre-tokens, including any very long ones, are finished in a scalar loop.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping, Sequence
from functools import cache, cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame

from dialtally.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
    slice_by_budget,
)
from dialtally.llm.tasks import (
    BLOCK_BYTES,
    Batches,
    OutputSchema,
    map_texts,
    pick,
    ship_library,
)

# The pre-tokenization pattern used to train the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Sentinel for an empty token slot or, as a rank, for a pair that cannot be merged.
_NO_RANK = 2**31 - 1
# Below this many pre-tokens, a vectorized step costs more than merging them one at a time.
_SCALAR_ROW_THRESHOLD = 12


@cache
def _stand_ins() -> dict[int, str]:
    """Map characters that ``regex`` classifies differently to substitutes in tiktoken's class.

    The libraries use different Unicode versions, and ``.tiktoken`` files assume tiktoken's.
    """
    characters = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    ranks = {bytes([value]): value for value in range(256)}
    substitutions = {}
    for category, substitute in ((r"\p{L}", "x"), (r"\p{N}", "0")):
        encoding = tiktoken.Encoding(
            category, pat_str=category, mergeable_ranks=ranks, special_tokens={}
        )
        tiktoken_chars = set(encoding.decode(encoding.encode_ordinary(characters)))
        regex_chars = set(regex.findall(category, characters))
        substitutions = dict.fromkeys(regex_chars - tiktoken_chars, "#") | substitutions
        substitutions |= dict.fromkeys(tiktoken_chars - regex_chars, substitute)
    return str.maketrans(substitutions)


class ByteBpe:
    """Byte-level BPE tokenizer in which a token's id is also its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each single byte"
            )
        self._pattern = regex.compile(pattern)
        self._stand_ins = _stand_ins()
        self._disputed = frozenset(map(chr, self._stand_ins))
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary())
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        merges[_NO_RANK << 32 | _NO_RANK] = _NO_RANK
        self._pairs, self._merged = np.array(sorted(merges.items())).T.copy()

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Encode UTF-8 texts as token ids, treating invalid bytes as replacement characters."""
        matches = [self._split(text.decode(errors="replace")) for text in texts]
        pre_tokens = pa.array(matches, pa.list_(pa.binary()))
        dict_encoded = pre_tokens.values.dictionary_encode()
        ids = self._encode_pre_tokens(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return to_list_array(
            ids.values, ids.offsets.take(pre_tokens.offsets).to_numpy()
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, or to null if it contains a null or unknown id."""
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0))
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        data, token_offsets = get_bytes_and_offsets(tokens)
        unknown_counts = np.diff(
            lengths_to_offsets(np.asarray(tokens.is_null()))[offsets]
        )
        return pc.if_else(
            unknown_counts == 0, to_binary_array(data, token_offsets[offsets]), None
        )

    def _split(self, text: str) -> list[str]:
        if text.isascii() or self._disputed.isdisjoint(text):
            return self._pattern.findall(text)
        matches = self._pattern.finditer(text.translate(self._stand_ins))
        return [text[slice(*match.span())] for match in matches]

    def _encode_pre_tokens(self, pre_tokens: pa.BinaryArray) -> pa.ListArray:
        data, offsets = get_bytes_and_offsets(pre_tokens)
        starts, lengths = offsets[:-1], np.diff(offsets)
        # Store each id at its token's first byte. Pre-tokens in the vocabulary need no merging.
        ids = np.full(offsets[-1], _NO_RANK, np.int32)
        ids[starts] = pc.index_in(pre_tokens, self._tokens).fill_null(_NO_RANK)
        depths = np.where(ids[starts] == _NO_RANK, np.ceil(np.log2(lengths)), 0).astype(
            int
        )
        for depth in np.unique(depths[depths > 0]).tolist():
            valid_mask = np.arange(2**depth) < lengths[depths == depth, None]
            positions = (starts[depths == depth, None] + np.arange(2**depth))[
                valid_mask
            ]
            parts = np.full(valid_mask.shape, _NO_RANK)
            parts[valid_mask] = self._byte_ids[data[positions]]
            ids[positions] = self._merge(parts)[valid_mask]
        return to_list_array(
            ids[ids != _NO_RANK], lengths_to_offsets(ids != _NO_RANK)[offsets]
        )

    def _merge(self, parts: np.ndarray) -> np.ndarray:
        """Apply all BPE merges to each row of part ids. Rows must be padded to a power of two."""
        num_rows, width = parts.shape
        # An extra sentinel column acts as the neighbour of both the first and the last part.
        parts = np.column_stack([parts, np.full(num_rows, _NO_RANK)])
        next_links = np.tile(np.arange(1, width + 2), (num_rows, 1))
        prev_links = next_links - 2
        trees = _MinSegmentTrees(self._rank(parts[:, :-1], parts[:, 1:]))
        rows, pos = trees.leftmost_minimum(np.arange(num_rows))
        while len(rows) >= _SCALAR_ROW_THRESHOLD:
            right_pos = next_links[rows, pos]
            prev_pos = prev_links[rows, pos]
            next_pos = next_links[rows, right_pos]
            merged = trees.minimum(rows)
            parts[rows, pos], parts[rows, right_pos] = merged, _NO_RANK
            next_links[rows, pos], prev_links[rows, next_pos] = next_pos, pos
            trees.update(rows, right_pos, _NO_RANK)
            # For the first part this overwrites its own leaf, which the next update corrects.
            trees.update(
                rows, np.maximum(prev_pos, 0), self._rank(parts[rows, prev_pos], merged)
            )
            trees.update(rows, pos, self._rank(merged, parts[rows, next_pos]))
            rows, pos = trees.leftmost_minimum(rows)
        for row in rows:
            self._finish(
                *(
                    table[row].data
                    for table in (trees.rows, parts, next_links, prev_links)
                )
            )
        return parts[:, :-1]

    def _finish(
        self,
        tree: memoryview,
        parts: memoryview,
        next_links: memoryview,
        prev_links: memoryview,
    ) -> None:
        """Apply the remaining merges to a single row, in place."""
        get_rank = self._rank_of_pair.get
        while (merged := tree[1] >> 32) != _NO_RANK:
            pos = tree[1] & 0xFFFFFFFF
            right_pos = next_links[pos]
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            parts[pos], parts[right_pos] = merged, _NO_RANK
            next_links[pos], prev_links[next_pos] = next_pos, pos
            _set_leaf(tree, right_pos, _NO_RANK)
            if prev_pos >= 0:
                _set_leaf(
                    tree, prev_pos, get_rank(parts[prev_pos] << 32 | merged, _NO_RANK)
                )
            _set_leaf(tree, pos, get_rank(merged << 32 | parts[next_pos], _NO_RANK))

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._merged.tolist(), strict=True))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NO_RANK)


class _MinSegmentTrees:
    """One segment tree per row. Each node stores the minimum (rank, position) of its subtree."""

    def __init__(self, ranks: np.ndarray):
        num_rows, self._width = ranks.shape
        nodes = np.empty((num_rows, 2 * self._width), np.int64)
        nodes[:, self._width :] = ranks << 32 | np.arange(self._width)
        level = self._width
        while level > 1:
            children = nodes[:, level : 2 * level]
            nodes[:, level // 2 : level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
            level //= 2
        self.rows = nodes
        self._roots = nodes[:, 1]
        self._nodes = nodes.reshape(-1)
        self._heights = np.arange(self._width.bit_length())[:, None]

    def minimum(self, rows: np.ndarray) -> np.ndarray:
        return self._roots[rows] >> 32

    def leftmost_minimum(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows with merges remaining and the position of each one's lowest rank."""
        rows = rows[self.minimum(rows) != _NO_RANK]
        return rows, self._roots[rows] & 0xFFFFFFFF

    def update(
        self, rows: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        """Set one leaf per row and recompute its ancestors as a running minimum over siblings."""
        path = 2 * self._width * rows + ((self._width + positions) >> self._heights)
        values = np.empty_like(path)
        values[0] = ranks << 32 | positions
        values[1:] = self._nodes[path[:-1] ^ 1]
        self._nodes[path] = np.minimum.accumulate(values)


def _set_leaf(tree: memoryview, position: int, rank: int) -> None:
    """Set a leaf of one tree and update its ancestors, stopping at the first unchanged node."""
    node = len(tree) // 2 + position
    min_value = rank << 32 | position
    while node and tree[node] != min_value:
        tree[node] = min_value
        if (sibling := tree[node ^ 1]) < min_value:
            min_value = sibling
        node >>= 1


def encode(
    docs: DataFrame,
    tokenizer: ByteBpe,
    keep: Sequence[str] = (),
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, the ``keep`` columns and the token ``ids``.

    Null or empty text gives an empty list. There are no special tokens. With ``round_trip``, the
    ids are also decoded into a binary ``decoded`` column in the same pass.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_texts(texts: list[bytes]) -> list[pa.Array]:
        ids = tokenizer_bc.value.encode(texts)
        return [ids, tokenizer_bc.value.decode(ids)] if round_trip else [ids]

    schema = "ids ARRAY<INT>, decoded BINARY" if round_trip else "ids ARRAY<INT>"
    return map_texts(docs, encode_texts, schema, keep)


def decode(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and the ``decoded`` bytes.

    A null list decodes to empty bytes. A list with a null or unknown id decodes to null.
    """
    ship_library(encoded_df.sparkSession)
    tokenizer_bc = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)
    schema = OutputSchema("doc_id BIGINT, decoded BINARY")

    def decode_partition(batches: Batches) -> Batches:
        for batch in batches:
            for start, stop in slice_by_budget(
                batch["ids"].value_lengths().fill_null(0), BLOCK_BYTES
            ):
                block = batch[start:stop]
                yield schema.batch(
                    block["doc_id"], tokenizer_bc.value.decode(block["ids"])
                )

    return pick(encoded_df, "doc_id", "ids").mapInArrow(decode_partition, schema.spark)
