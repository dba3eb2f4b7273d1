"""Near-duplicate detection with SimHash (Charikar, 2002; Manku et al., 2007).

If fingerprints are split into radius + 2 bit blocks, any two within the Hamming radius match on at
least two blocks. Each distinct fingerprint is therefore assigned to one bucket per pair of blocks
and compared only within those buckets, using bit slicing. Oversized buckets are split recursively
on the bits in which their members may still differ. This bounds task size without missing a pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dialtally.llm.arrays import run_starts
from dialtally.llm.bit_slices import find_hamming_pairs
from dialtally.llm.tasks import Batches, OutputSchema, map_texts, pick, ship_library
from dialtally.llm.words import BY_WHITE_SPACE_LOWER, Words
from dialtally.operators.components import find_component_roots
from dialtally.operators.scaling import salted_join
from dialtally.session import materialize

HASH_SEED = 42

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    max_bucket_size: int = 4096,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Documents are connected if their fingerprints differ in at most ``radius`` bits. The component
    id is the smallest ``doc_id`` in the connected component. Texts without words have fingerprint 0
    and so form one group. Rows with a null id are connected like any other but never supply the
    component id, so a group containing only such rows has a null ``component_id``.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    vertices = materialize(
        fingerprints.groupBy("fingerprint").agg(F.expr("min(doc_id) AS first_id"))
    )
    roots = find_component_roots(build_edges(vertices, radius, max_bucket_size)).toDF(
        "fingerprint", "root"
    )
    with_roots = vertices.join(roots, "fingerprint", "left")
    with_roots = materialize(
        with_roots.withColumn("root", F.expr("ifnull(root, fingerprint)"))
    )
    component_ids = with_roots.groupBy("root").agg(
        F.expr("min(first_id) AS component_id")
    )
    assignments = salted_join(
        with_roots, component_ids, ["root"], spread_by=["fingerprint"]
    )
    assignments = assignments.select("fingerprint", "component_id")
    return salted_join(fingerprints, assignments, ["fingerprint"], spread_by=["doc_id"])


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    If several rows share that id, the one whose text sorts first is kept. Null ids are dropped.
    """
    groups = group_near_duplicates(docs, shingle_words, radius)
    canonical_ids = groups.where("doc_id = component_id").select("component_id")
    renamed = docs.toDF(*(f"_{index}" for index in range(len(docs.columns))))
    id_col, text_col = (f"_{docs.columns.index(name)}" for name in ("doc_id", "text"))
    canonical_docs = renamed.join(
        canonical_ids, F.expr(f"{id_col} = component_id"), "left_semi"
    )
    ranked = canonical_docs.withColumn(
        "copy", F.row_number().over(Window.partitionBy(id_col).orderBy(text_col))
    )
    return ranked.where("copy = 1").drop("copy").toDF(*docs.columns)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = 3, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, the ``keep`` columns, and the ``fingerprint`` as a signed 64-bit integer.

    A shingle is ``shingle_words`` words, split on ASCII whitespace and joined by spaces, with A-Z
    lowercased. A shorter text forms a single shingle. A fingerprint bit is set if it is set in the
    XXH64 hashes of more than half of the shingles, counting duplicates.
    """

    def fingerprint_texts(texts: list[bytes]) -> list[np.ndarray]:
        words = Words(texts, BY_WHITE_SPACE_LOWER)
        normalized, space_offsets = words.spaced()
        text_indices, starts, lengths = words.phrases(shingle_words)
        spans = zip(
            (space_offsets[starts] + 1).tolist(),
            space_offsets[starts + lengths].tolist(),
            strict=True,
        )
        hashes = np.array(
            [xxh64_intdigest(normalized[start:end], HASH_SEED) for start, end in spans],
            "<u8",
        )
        bit_counts = [
            np.bincount(256 * text_indices + byte, minlength=256 * len(texts)).reshape(
                -1, 256
            )
            @ _BITS_OF_BYTE
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        majority = (
            2 * np.hstack(bit_counts)
            > np.bincount(text_indices, minlength=len(texts))[:, None]
        )
        return [np.packbits(majority, bitorder="little").view("<i8")]

    return map_texts(docs, fingerprint_texts, "fingerprint BIGINT", keep)


def build_edges(
    fingerprints: DataFrame, radius: int = 2, max_bucket_size: int = 4096
) -> DataFrame:
    """Build edges (a, b) that preserve the components of fingerprints linked within ``radius``.

    The ``fingerprint`` values must be distinct. Each bucket yields a spanning forest rather than
    all of its matching pairs.
    """
    if radius < 0 or max_bucket_size < 2 ** (radius + 1):
        raise ValueError(
            "buckets must hold 2 ** (radius + 1) fingerprints, with a radius from 0"
        )
    ship_library(fingerprints.sparkSession)
    schema = OutputSchema("a BIGINT, b BIGINT")

    def process_partition(batches: Batches) -> Batches:
        for values, bucket_ends in _iter_complete_buckets(batches):
            roots = _roots(
                len(values), *find_hamming_pairs(values, bucket_ends, radius)
            )
            non_root = roots != np.arange(len(values))
            yield schema.batch(values[non_root], values[roots[non_root]])

    members = _build_candidate_buckets(
        pick(fingerprints, "fingerprint"), radius, max_bucket_size
    )
    sorted_members = members.repartition("free", "bucket").sortWithinPartitions(
        "free", "bucket"
    )
    return sorted_members.mapInArrow(process_partition, schema.spark)


def _build_candidate_buckets(
    fingerprints: DataFrame, radius: int, max_bucket_size: int
) -> DataFrame:
    """Bucket fingerprints so that every pair within ``radius`` shares at least one bucket.

    Each bucket has 2 to ``max_bucket_size`` members. They may differ in the bits of the ``free``
    mask and equal ``bucket`` in all other bits.
    """
    keys, finalized = ["free", "bucket"], []
    oversized, masks = fingerprints.selectExpr("fingerprint", "-1L AS free"), [-1]
    while masks:
        map_entries = ", ".join(
            f"{mask}L, array({', '.join(f'{submask}L' for submask in _refine_masks(mask, radius))})"
            for mask in masks
        )
        members = oversized.selectExpr(
            "fingerprint", f"explode(map({map_entries})[free]) AS free"
        )
        if finalized:
            # Splitting different oversized buckets can produce the same sub-bucket.
            members = members.distinct()
        members = members.selectExpr("*", "fingerprint & ~free AS bucket")
        bucket_sizes = members.groupBy(*keys).count().where("count > 1")
        with_sizes = materialize(
            salted_join(members, bucket_sizes, keys, spread_by=["fingerprint"])
        )
        finalized.append(
            with_sizes.where(F.col("count") <= max_bucket_size).drop("count")
        )
        oversized = with_sizes.where(F.col("count") > max_bucket_size)
        masks = [mask for (mask,) in oversized.select("free").distinct().collect()]
    return reduce(DataFrame.union, finalized)


def _refine_masks(free_mask: int, radius: int) -> list[int]:
    """Return the signed masks left by fixing any two of the radius + 2 blocks of ``free_mask``."""
    bits = [
        bit
        for bit in (*(1 << position for position in range(63)), -(1 << 63))
        if free_mask & bit
    ]
    blocks = [sum(bits[start :: radius + 2]) for start in range(radius + 2)]
    return [sum(free_blocks) for free_blocks in combinations(blocks, radius)]


def _iter_complete_buckets(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rechunk sorted rows at bucket boundaries, yielding fingerprints and their bucket ends."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending, [batch[name] for name in ("fingerprint", "free", "bucket")]]
        )
        starts = run_starts(*rows[1:])
        yield rows[0, : starts[-1]], np.repeat(starts[1:], np.diff(starts))
        pending = rows[:, starts[-1] :]
    yield pending[0], np.full(pending.shape[1], pending.shape[1])


def _roots(num_rows: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest row index in each row's connected component, given edges (src, dst)."""
    roots = np.arange(num_rows)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
