import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dialtally.llm import queries
from dialtally.llm.embedding_dedup import Settings, find_near_duplicate_vectors
from dialtally.llm.flat_graph import ALPHA, FlatGraph
from dialtally.llm.vector_cells import CellPartitioner
from tests.llm.samples import sorted_tuples, make_vector_df
from tests.work import measuring


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_unit_vectors(seed, count, dimensions=64):
    return l2_normalize(np.random.default_rng(seed).normal(size=(count, dimensions)))


def rotate_vectors(seed, points, cosine):
    """Randomly rotate each unit vector to the given cosine similarity with the original."""
    directions = random_unit_vectors(seed, *points.shape)
    directions = l2_normalize(
        directions - (directions * points).sum(axis=1, keepdims=True) * points
    )
    return cosine * points + math.sqrt(1 - cosine**2) * directions


def brute_force(points):
    """Compute (vec_id, n_links, component_id, kept) rows by comparing all pairs."""
    adjacency = (
        l2_normalize(points.astype(float)) @ l2_normalize(points.astype(float)).T
        >= 0.95
    )
    components = np.full(len(points), -1)
    for start in range(len(points)):
        frontier = [start] if components[start] < 0 else []
        while len(frontier):
            components[frontier] = start
            frontier = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (components < 0)
            )
    degrees, components = (adjacency.sum(axis=1) - 1).tolist(), components.tolist()
    return sorted_tuples(
        [(i, degrees[i], root, i == root) for i, root in enumerate(components)]
    )


def groups(spark, points, **settings):
    vectors_df = make_vector_df(spark, list(enumerate(points)))
    return find_near_duplicate_vectors(vectors_df, settings=Settings(**settings))


def test_query_finds_injected_duplicates_chains_and_clusters(spark, data_dir, tmp_path):
    sample = pq.read_table(data_dir / "sf0.01" / "embeddings.parquet")
    originals = np.array(sample["embedding"].to_pylist())
    chain = [originals[:1]]
    for seed in range(12):
        chain.append(rotate_vectors(seed, chain[-1], 0.96))
    injected = [
        originals[1:20],
        3 * originals[20:30],
        rotate_vectors(20, originals[30:90], 0.9501),
        rotate_vectors(21, originals[90:150], 0.9499),
        rotate_vectors(22, originals[[150] * 40], 0.976),
        rotate_vectors(23, originals[[151] * 400], 0.998),
    ]
    points = np.vstack([originals, *chain, *injected]).astype(np.float32)
    points = np.random.default_rng(0).permutation(points)
    table = pa.table({"vec_id": range(len(points)), "embedding": list(points)})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    result_df = queries.embedding_groups(spark, str(tmp_path))
    assert sorted_tuples(result_df.drop("audited_recall")) == brute_force(points)


def test_audit_widens_index_when_recall_is_low(spark):
    originals = random_unit_vectors(0, 1500)
    points = np.vstack([originals, rotate_vectors(1, originals, 0.951)])

    def measure_recall(**settings):
        result_df = groups(
            spark, points, shard_vectors=128, overlap=1, sample_rows=200, **settings
        )
        return result_df.selectExpr(
            "avg(n_links)", "max(audited_recall)", "max(n_links)"
        ).first()

    true_recall, audited_recall, _ = measure_recall(min_recall=0)
    assert audited_recall == pytest.approx(true_recall, abs=0.05)
    assert true_recall < 0.8
    true_recall, audited_recall, max_links = measure_recall()
    assert min(true_recall, audited_recall) > 0.93
    assert max_links == 1


def test_finds_all_links_in_loose_cluster_larger_than_shard(spark):
    points = np.vstack(
        [
            random_unit_vectors(0, 300),
            rotate_vectors(1, random_unit_vectors(2, 1).repeat(300, 0), 0.98),
        ]
    )
    result_df = groups(spark, points, shard_vectors=64)
    assert sorted_tuples(result_df.drop("audited_recall")) == brute_force(points)


def test_counts_dense_cluster_links_without_shuffling_all_pairs(spark):
    cluster = rotate_vectors(1, random_unit_vectors(2, 1, 16).repeat(20_000, 0), 0.999)
    points = np.vstack([random_unit_vectors(0, 200, 16), cluster, cluster[[0] * 5000]])
    with measuring(spark) as metrics:
        result_df = groups(spark, points, shard_vectors=256).where("vec_id >= 200")
        assert sorted_tuples(result_df.groupBy("n_links", "component_id").count()) == [
            (24_999, 200, 25_000)
        ]
    assert metrics.shuffled < 30 * len(points)


def test_handles_edge_case_rows(spark):
    invalid = [None, [], [0.0, -0.0], [None, 1.0], [math.nan, 1.0], [math.inf, 1.0]] * 2
    rows = [
        *enumerate(invalid, start=100),
        (None, [1.0, 1.0]),
        (2**63 - 1, [1e300, 1e300]),
        (-(2**63), [1e-320, 1e-320]),
        *[(1, [-1.0, -1.0])] * 2,
        (2, [1.0, 1.0, 0.0]),
        (3, [1.0, 1.0, 0.1]),
        (4, [1.0] * 5000),
    ]
    result_df = find_near_duplicate_vectors(make_vector_df(spark, rows)).drop(
        "audited_recall"
    )
    assert sorted_tuples(result_df) == sorted_tuples(
        [
            *[(vec_id, 0, vec_id, True) for vec_id in (*range(100, 112), None, 4)],
            (2**63 - 1, 1, -(2**63), False),
            (-(2**63), 1, -(2**63), True),
            *[(1, 1, 1, True)] * 2,
            (2, 1, 2, True),
            (3, 1, 2, False),
        ]
    )


@pytest.mark.parametrize("rows", [[], [(1, [0.0])]], ids=["no rows", "no usable row"])
def test_handles_input_without_valid_vectors(spark, rows):
    result_df = find_near_duplicate_vectors(make_vector_df(spark, rows))
    assert sorted_tuples(result_df) == [(1, 0, 1, True, 1)] * len(rows)


def test_robust_prune_matches_sequential_reference():
    points = random_unit_vectors(0, 60, 4)

    def distance(i, j):
        return np.linalg.norm(points[i] - points[j])

    candidates, expected = sorted(range(1, 60), key=lambda node: distance(0, node)), []
    while candidates:
        expected.append(candidates.pop(0))
        candidates = [
            node
            for node in candidates
            if ALPHA * distance(expected[-1], node) > distance(0, node)
        ]
    graph = FlatGraph(points, np.full((60, 60), 60))
    [pruned] = graph.robust_prune(np.array([0]), np.arange(61)[None], most=60)
    assert 1 < len(expected) < 30
    assert pruned[pruned < 60].tolist() == expected


def test_greedy_search_reaches_target_with_few_node_visits():
    points = random_unit_vectors(0, 2000, 16)
    visited = FlatGraph.build(points, degree=18, beam=12).greedy_search(points, beam=12)
    assert (visited == np.arange(2000)[:, None]).any(axis=1).mean() > 0.98
    assert (visited < 2000).sum(axis=1).mean() < 25


def test_small_codebooks_produce_many_distinct_cells():
    points = random_unit_vectors(0, 5000, 16)
    partitioner = CellPartitioner.fit(points, 10**6, min_cosine=0.95, hub_share=0.1)
    assert sum(map(len, partitioner.books)) == 300
    nearest_cells = partitioner.nearest(points, overlap=2)
    assert (nearest_cells[:, 0] != nearest_cells[:, 1]).all()
    assert len(np.unique(nearest_cells)) > 9000
