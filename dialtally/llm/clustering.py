"""Exact k-means over embeddings quantized to integers.

The result matches Lloyd's algorithm regardless of partitioning, since integer sums are
order-independent. Vectors are packed into blocks once and stay cached on their executors. Each
iteration joins the blocks with their :mod:`heaps <dialtally.llm.gap_heaps>`, scans the vectors
whose bounds have expired, and emits only the deltas to the cluster sums. Blocks and each
iteration's heaps are written to shared storage, so losing an executor does not recompute earlier
iterations.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtally.functions.constants import typed_literal
from dialtally.llm.gap_heaps import GapHeaps, compute_drift_bounds, squared_distances
from dialtally.llm.tasks import Batches, OutputSchema
from dialtally.llm.vectors import to_matrix, prepare_vector_input
from dialtally.session import materialize, create_empty_df

BLOCK_VECTORS = 4096
# Approximate number of vector components per task.
_TASK_COMPONENTS = 2**24

_ASSIGNMENT_SCHEMA = "vec_id BIGINT, cluster INT, distance BIGINT"
_BLOCK_SCHEMA = "vec_ids ARRAY<BIGINT>, points BINARY"
# ``sums`` holds a cluster's per-component sums, followed by its vector count.
_ITERATION_SCHEMA = """block BIGINT, heaps BINARY, scanned BIGINT,
            changes ARRAY<STRUCT<cluster: INT, sums: ARRAY<DECIMAL(38,0)>>>"""


@dataclass(frozen=True)
class Clustering:
    """The final integer centroids, and each vector's ``cluster`` and squared ``distance``."""

    centroids: np.ndarray
    assignments: DataFrame
    # One DataFrame per assignment pass, with the number of vectors ``scanned`` in each block.
    passes: tuple[DataFrame, ...] = ()

    def with_inertia(self) -> DataFrame:
        """Return the assignments with distances summed as ``cluster_inertia`` and ``inertia``.

        ``inertia`` covers all clusters. Like a distance, a sum is null if it overflows BIGINT.
        """
        decimal_distance = f"ifnull(CAST(distance AS DECIMAL(28,0)), {2**63})"
        sum_by_cluster = dict(
            self.assignments.groupBy("cluster")
            .agg(F.expr(f"sum({decimal_distance})"))
            .collect()
        )
        sums = [
            int(sum_by_cluster.get(cluster, 0))
            for cluster in range(len(self.centroids))
        ]
        cluster_inertias = typed_literal(
            list(map(_bigint_or_none, sums)), "ARRAY<BIGINT>"
        )
        return self.assignments.withColumns(
            {
                "cluster_inertia": F.get(cluster_inertias, "cluster"),
                "inertia": F.lit(_bigint_or_none(sum(sums))).cast("BIGINT"),
            }
        )


def cluster_vectors(
    vectors: DataFrame,
    dimensions: int,
    clusters: int = 8,
    rounds: int = 10,
    seed: int = 0,
    scale: int = 1024,
    block_vectors: int = BLOCK_VECTORS,
) -> Clustering:
    """Run k-means on ``vec_id`` and ``embedding``, quantizing each component x to floor(scale * x).

    Centroids are initialized to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each
    iteration assigns every vector to the nearest centroid, lowest index on ties, and updates each
    centroid to its cluster's mean, rounded down. An empty cluster keeps its centroid. A final
    assignment pass follows.

    Vectors are dropped if they are null, do not match ``dimensions``, or have a component that is
    null, non-finite, or overflows 64 bits when quantized. Duplicate rows are each counted. Rows
    with a null id are clustered, but are chosen last as initial centroids. The number of clusters
    is capped at the number of valid vectors, which may be zero. Extra columns are ignored.
    """
    if min(dimensions, clusters, scale) < 1 or rounds < 0:
        raise ValueError(
            "dimensions, clusters and scale are positive, and rounds not negative"
        )
    fits_int64 = f"forall(embedding, x -> abs({scale}D * x) < {2**63}D)"
    valid_df = prepare_vector_input(vectors).where(
        f"size(embedding) = {dimensions} AND {fits_int64}"
    )
    hash_order = F.expr(f"sha2('{seed}:' || vec_id, 256)").asc_nulls_last()
    seed_vectors = (
        valid_df.orderBy(hash_order, "embedding").limit(clusters).toArrow()["embedding"]
    )
    centroids = _quantize(seed_vectors, scale)
    if not len(centroids):
        return Clustering(
            centroids, create_empty_df(vectors.sparkSession, _ASSIGNMENT_SCHEMA)
        )

    blocks = _pack_blocks(valid_df, scale, block_vectors)
    # Use at least two partitions: Spark would not treat a single one as partitioned by block.
    num_partitions = (
        blocks.selectExpr("sum(size(vec_ids))").first()[0]
        * dimensions
        // _TASK_COMPONENTS
        + 2
    )
    blocks = blocks.repartition(num_partitions, "block").persist()

    def join_heaps(last_pass: DataFrame) -> DataFrame:
        """Join blocks with their heaps, shuffling only the heaps (about 15 bytes per vector)."""
        heaps = last_pass.select("block", "heaps").repartition(num_partitions, "block")
        return blocks.join(heaps.hint("shuffle_hash"), "block")

    try:
        totals = np.zeros((len(centroids), dimensions + 1), object)
        drift = np.zeros(len(centroids))
        passes = [
            _assign_clusters(
                blocks.selectExpr("*", "binary(NULL) AS heaps"), centroids, drift
            )
        ]
        for _ in range(rounds):
            for cluster, pos, delta in _aggregate_cluster_deltas(passes[-1]):
                totals[cluster, pos] += int(delta)
            new_centroids = _means(totals, centroids)
            if np.array_equal(new_centroids, centroids):
                break
            drift, centroids = (
                drift + compute_drift_bounds(centroids, new_centroids),
                new_centroids,
            )
            passes.append(_assign_clusters(join_heaps(passes[-1]), centroids, drift))
        assignments = _compute_centroid_distances(join_heaps(passes[-1]), centroids)
        return Clustering(
            centroids, assignments, tuple(df.select("scanned") for df in passes)
        )
    finally:
        blocks.unpersist()


def _quantize(embeddings: pa.Array, scale: int) -> np.ndarray:
    return np.floor(to_matrix(embeddings).astype(np.float64) * scale).astype(np.int64)


def _pack_blocks(valid_df: DataFrame, scale: int, block_vectors: int) -> DataFrame:
    """Pack quantized vectors into blocks with unique ids, each in the smallest dtype that fits."""
    schema = OutputSchema(_BLOCK_SCHEMA)

    def pack_partition(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), block_vectors):
                block = batch[start : start + block_vectors]
                points = _quantize(block["embedding"], scale)
                downcast_points = points.astype(
                    np.min_scalar_type(-np.abs(points).max() - 1)
                )
                yield schema.batch(
                    [block["vec_id"].to_pylist()], [pickle.dumps(downcast_points)]
                )

    packed_df = valid_df.mapInArrow(pack_partition, schema.spark)
    return materialize(packed_df.withColumn("block", F.monotonically_increasing_id()))


def _unpack_blocks(
    batches: Batches,
) -> Iterator[tuple[dict, np.ndarray, GapHeaps | None]]:
    for batch in batches:
        for i in range(len(batch)):
            [row] = batch[i : i + 1].to_pylist()
            yield row, pickle.loads(row["points"]), row["heaps"] and pickle.loads(
                row["heaps"]
            )


def _assign_clusters(
    blocks: DataFrame, centroids: np.ndarray, drift: np.ndarray
) -> DataFrame:
    """Run one assignment pass, returning each block's updated heaps and cluster deltas."""
    schema = OutputSchema(_ITERATION_SCHEMA)

    def assign_partition(batches: Batches) -> Batches:
        for row, points, heaps in _unpack_blocks(batches):
            if heaps is None:
                heaps = GapHeaps()
                rows = np.arange(len(points))
                old_labels = np.full(len(points), -1)
            else:
                rows, old_labels = heaps.pop_expired(drift)
            new_labels = heaps.scan(points, rows, centroids, drift)
            changed = new_labels != old_labels
            deltas = _compute_cluster_deltas(
                points[rows[changed]], old_labels[changed], new_labels[changed]
            )
            yield schema.batch(
                [row["block"]], [pickle.dumps(heaps)], [len(rows)], [deltas]
            )

    return materialize(
        blocks.drop("vec_ids").mapInArrow(assign_partition, schema.spark)
    )


def _compute_cluster_deltas(
    points: np.ndarray, old_labels: np.ndarray, new_labels: np.ndarray
) -> list[tuple[int, list]]:
    """Return the cluster sum deltas for reassigned vectors. An old label of -1 means unassigned."""
    sum_dtype = object if points.dtype == np.int64 else np.int64
    augmented = np.column_stack(
        [points.astype(sum_dtype), np.ones(len(points), sum_dtype)]
    )
    sum_vectors = partial(np.sum, axis=0)
    return [
        (
            cluster,
            (
                sum_vectors(augmented[new_labels == cluster])
                - sum_vectors(augmented[old_labels == cluster])
            ).tolist(),
        )
        for cluster in np.union1d(old_labels[old_labels >= 0], new_labels).tolist()
    ]


def _aggregate_cluster_deltas(last_pass: DataFrame) -> list[tuple[int, int, int]]:
    """Sum the deltas across blocks, collecting at most one row per cluster and component."""
    deltas = last_pass.selectExpr("inline(changes)").selectExpr(
        "cluster", "posexplode(sums)"
    )
    return deltas.groupBy("cluster", "pos").sum("col").collect()


def _means(totals: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    sums, sizes = totals[:, :-1], totals[:, -1:]
    return np.where(sizes > 0, sums // np.maximum(sizes, 1), centroids).astype(np.int64)


def _compute_centroid_distances(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return each vector's cluster, read from the heaps, and squared distance to its centroid."""
    schema = OutputSchema(_ASSIGNMENT_SCHEMA)

    def compute_distances(batches: Batches) -> Batches:
        for row, points, heaps in _unpack_blocks(batches):
            vec_ids, clusters, distances = [], [], []
            for cluster, rows in heaps.members().items():
                squared = (
                    squared_distances(points[rows], centroids[[cluster]])
                    .ravel()
                    .tolist()
                )
                vec_ids += [row["vec_ids"][i] for i in rows]
                clusters += [cluster] * len(rows)
                distances += [_bigint_or_none(int(value)) for value in squared]
            yield schema.batch(vec_ids, clusters, distances)

    return materialize(blocks.mapInArrow(compute_distances, schema.spark))


def _bigint_or_none(number: int) -> int | None:
    return number if number < 2**63 else None
