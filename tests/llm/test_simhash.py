import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from dialtally.llm import simhash
from dialtally.llm.bit_slices import find_hamming_pairs
from tests.llm.samples import (
    CLASHING_COLUMNS,
    make_df,
    make_edge_case_rows,
    sorted_tuples,
    words,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text):
    tokens = (text or "").encode().lower().split()
    shingles = [
        b" ".join(tokens[i : i + 3])
        for i in range(max(len(tokens) - 2, 1) if tokens else 0)
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def groups(values, edges):
    """Map each value to the set of values in its connected component."""
    components = {value: frozenset([value]) for value in values}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def close(fingerprints, radius):
    return [pair for pair in combinations(fingerprints, 2) if distance(*pair) <= radius]


def make_clustered_fingerprints(seed, count):
    """Generate distinct fingerprints, each within a few bits of one of three cluster centres."""
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    noise_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        for _ in range(count)
    )
    return list({to_signed_int64(rng.choice(centres) ^ mask) for mask in noise_masks})


@pytest.mark.parametrize("radius", range(6))
def test_hamming_pairs_match_brute_force_within_each_bucket(radius):
    fingerprints = (make_clustered_fingerprints(radius, 300) * 2)[:330]
    bucket_sizes = [1, 63, 64, 2, 200]
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    expected = [
        (i, j)
        for i, j in combinations(range(330), 2)
        if j < bucket_ends[i] and distance(fingerprints[i], fingerprints[j]) <= radius
    ]
    assert (
        sorted(
            zip(
                *find_hamming_pairs(np.array(fingerprints), bucket_ends, radius),
                strict=True
            )
        )
        == expected
    )


@pytest.mark.parametrize(("radius", "max_bucket"), [(2, 8), (3, 32)])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, radius, max_bucket
):
    fingerprints = make_clustered_fingerprints(0, 900)
    fingerprints_df = make_df(
        spark, [(value,) for value in fingerprints], ["fingerprint"]
    )
    edges = simhash.build_edges(fingerprints_df, radius, max_bucket).collect()
    assert groups(fingerprints, edges) == groups(
        fingerprints, close(fingerprints, radius)
    )


def test_near_duplicate_groups_match_brute_force(spark):
    edited_words = words(0, 900)
    rows = make_edge_case_rows()
    for step in range(60):
        edited_words[step * 7] = "edit"
        rows.append((200 - step, " ".join(edited_words)))
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    fingerprints = {value for _, value in doc_fingerprints}
    components = groups(fingerprints, close(fingerprints, 2))
    assert max(map(len, components.values())) > 3

    def min_doc_id(group):
        return min(
            (i for i, value in doc_fingerprints if value in group and i is not None),
            default=None,
        )

    expected = [
        (doc_id, value, min_doc_id(components[value]))
        for doc_id, value in doc_fingerprints
    ]
    assert sorted_tuples(
        simhash.group_near_duplicates(make_df(spark, rows))
    ) == sorted_tuples(expected)


def test_dedup_keeps_one_row_per_group_with_all_columns(spark):
    rows = [
        (3, "A b c"),
        (2, "a  B c"),
        (2, "a  B c"),
        (5, None),
        (6, ""),
        (7, "z"),
        (None, "y"),
    ]
    deduped_df = simhash.drop_near_duplicates(make_df(spark, rows))
    assert sorted_tuples(deduped_df) == [
        (*row, *CLASHING_COLUMNS) for row in (rows[1], rows[3], rows[5])
    ]


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(make_df(spark, [])).collect() == []
