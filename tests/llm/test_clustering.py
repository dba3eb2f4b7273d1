import math
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from dialtally.llm import queries
from dialtally.llm.clustering import cluster_vectors
from dialtally.llm.gap_heaps import GapHeaps, compute_drift_bounds
from dialtally.llm.vectors import prepare_vector_input
from dialtally.session import materialize
from tests.llm.samples import sorted_tuples, make_vector_df
from tests.work import measuring


def reference_kmeans(rows, dimensions, clusters, rounds, seed):
    """Compute the final centroids and ``with_inertia`` rows using arbitrary-precision integers."""
    valid_rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if vector is not None
        and len(vector) == dimensions
        and all(x is not None and abs(1024 * x) < 2**63 for x in vector)
    ]

    def sampling_key(row):
        return row[0] is None, sha256(f"{seed}:{row[0]}".encode()).hexdigest(), row[1]

    def find_nearest(point):
        distances = [
            sum((a - b) ** 2 for a, b in zip(point, c, strict=True)) for c in centroids
        ]
        return distances.index(min(distances)), min(distances)

    centroids = [point for _, point in sorted(valid_rows, key=sampling_key)[:clusters]]
    for _ in range(rounds):
        labels = [find_nearest(point)[0] for _, point in valid_rows]
        for cluster in set(labels):
            members = [
                point
                for (_, point), label in zip(valid_rows, labels, strict=True)
                if label == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members, strict=True)
            ]

    assignments = [(vec_id, *find_nearest(point)) for vec_id, point in valid_rows]
    inertias = [
        sum(row[2] for row in assignments if row[1] == label)
        for label in range(len(centroids))
    ]
    results = [
        (row[:2], (row[2], inertias[row[1]], sum(inertias))) for row in assignments
    ]
    return centroids, [
        (*ids, *(n if n < 2**63 else None for n in metrics)) for ids, metrics in results
    ]


def assert_matches_reference_kmeans(spark, rows, dimensions, clusters, rounds=6):
    vectors_df = make_vector_df(spark, rows)
    result = cluster_vectors(vectors_df, dimensions, clusters, rounds, block_vectors=50)
    centroids, expected = reference_kmeans(rows, dimensions, clusters, rounds, seed=0)
    assert result.centroids.tolist() == centroids
    assert sorted_tuples(result.with_inertia()) == sorted_tuples(expected)
    return result


def test_query_matches_reference_kmeans(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.01" / "embeddings.parquet").to_pydict()
    rows = list(zip(table["vec_id"], table["embedding"], strict=True))
    centroids, expected = reference_kmeans(
        rows, dimensions=64, clusters=8, rounds=10, seed=3
    )
    digests = [
        sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids
    ]
    actual_df = queries.embedding_clusters(spark, str(data_dir / "sf0.01"))
    assert sorted_tuples(actual_df) == sorted_tuples(
        [(*row, digests[row[1]]) for row in expected]
    )


def test_most_vectors_are_not_rescanned(spark):
    points = np.random.default_rng(0).uniform(size=(1000, 2))
    result = assert_matches_reference_kmeans(
        spark, list(enumerate(points.tolist())), 2, clusters=4, rounds=8
    )
    first, *_, last = (pass_df.groupBy().sum().first()[0] for pass_df in result.passes)
    assert first == 1000
    assert 0 < last < first / 2


def test_vectors_are_shuffled_only_once(spark):
    points = np.random.default_rng(0).normal(size=(2000, 256))
    vectors_df = materialize(
        prepare_vector_input(make_vector_df(spark, list(enumerate(points))))
    )
    with measuring(spark) as metrics:
        assert len(cluster_vectors(vectors_df, dimensions=256, rounds=4).passes) == 5
    assert metrics.shuffled_bytes < 2 * points.astype(np.int16).nbytes


def test_pop_expired_returns_only_vectors_with_gap_within_drift():
    points = np.arange(101)[:, None]
    centroids = np.array([[0], [100]])
    heaps = GapHeaps()
    heaps.scan(points, np.arange(101), centroids, drift=np.zeros(2))
    drift = compute_drift_bounds(centroids, centroids + [[1], [3]])
    rows, clusters = heaps.pop_expired(drift)
    assert (rows.tolist(), clusters.tolist()) == ([50, 49, 48, 51, 52], [0, 0, 0, 1, 1])
    assert heaps.scan(points, rows, centroids + [[1], [3]], drift).tolist() == [0] * 5
    assert heaps.pop_expired(drift)[0].tolist() == [52]


def test_ties_go_to_first_centroid_and_empty_clusters_keep_their_centroid(spark):
    grid = np.random.default_rng(1).integers(-2, 2, (300, 2)) / 1024
    result = assert_matches_reference_kmeans(
        spark, list(enumerate(grid.tolist())), 2, clusters=20
    )
    assert result.assignments.select("cluster").distinct().count() < 20


@pytest.mark.parametrize(
    "largest", [1.0, 1e5, 4e15], ids=["small", "beyond doubles", "huge"]
)
def test_handles_edge_case_rows(spark, largest):
    invalid = [
        None,
        [],
        [1.0],
        [1.0] * 3,
        [None, 1.0],
        [math.nan, 1.0],
        [-math.inf, 0],
        [1e16, 0],
    ]
    valid = [
        [0.0, -0.0],
        [-1e-9, 1e-9],
        [largest, -largest],
        [largest, 0.3],
        [0.5, 0.25],
    ] * 2
    rows = list(enumerate(invalid + valid))
    rows += [
        rows[-1],
        (None, [0.1, 0.2]),
        (-(2**63), [0.3, 0.1]),
        (2**63 - 1, [0.9, 0.7]),
    ]
    assert (
        assert_matches_reference_kmeans(spark, rows, 2, clusters=2).assignments.count()
        == 14
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, [1.0]), (5, [2.0])]])
def test_cluster_count_is_capped_at_vector_count(spark, rows):
    assert_matches_reference_kmeans(spark, rows, 1, clusters=8)
