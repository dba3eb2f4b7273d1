"""Near-duplicate detection for embeddings, by cosine similarity search on a proximity graph.

1. Deduplicate identical vectors and assign each distinct vector to a few overlapping cells.
2. Split each cell into shards of bounded size and build a robustly pruned flat graph per shard.
3. Merge each vector's adjacency lists across its shards.
4. Range-search for every vector from the medoid of each shard in its cells, and verify the
   candidates in double precision.
5. Estimate recall on a sample by brute force. If too low, retry with a larger overlap and beam.

Matching pairs are never shuffled. For each vector, a task emits only a link count and a local
component root. A pair is counted only in the first cell that its two vectors share.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialtally.functions.constants import typed_literal
from dialtally.llm.arrays import lengths_to_offsets, to_list_array
from dialtally.llm.flat_graph import FlatGraph, build_padded_lists
from dialtally.llm.tasks import Batches, OutputSchema, freeing_shuffles
from dialtally.llm.vector_cells import NO_HUB, CellPartitioner
from dialtally.llm.vectors import l2_normalize, to_matrix, prepare_vector_input
from dialtally.operators.components import find_component_roots
from dialtally.operators.scaling import find_hot_keys, salted_join
from dialtally.session import materialize

# The search runs in float32, so its threshold is relaxed by this much. This also bridges small gaps.
_SEARCH_SLACK = 0.01
_MAX_ATTEMPTS = 4

_GROUP_KEYS = ["cell", "hub"]
_TASK_KEYS = ["cell", "searched", "asking"]
_EDGES_SCHEMA = "cell BIGINT, hub INT, tag INT, neighbours ARRAY<INT>"
# `links` includes exact duplicates of a matched vector; `pairs` counts distinct vectors only.
_MATCHES_SCHEMA = "key BINARY, node BIGINT, root BIGINT, links BIGINT, pairs BIGINT"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Settings:
    """Parameters for the index and the recall audit."""

    overlap: int = 2
    degree: int = 24
    beam: int = 12
    # Target maximum shard size. A typical cell is half this size.
    shard_vectors: int = 2048
    # Maximum sample size for fitting the cells. All rows are still indexed and queried.
    sample_rows: int = 10_000
    # Maximum sample size for the brute-force recall audit.
    audit_rows: int = 1_000
    min_recall: float = 0.95


def find_near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.95, settings: Settings | None = None
) -> DataFrame:
    """Group near-duplicate vectors, given ``vec_id`` and ``embedding`` columns.

    Returns one row per input row, with ``vec_id`` and:

    * ``n_links``: the number of other rows found with similarity of at least ``min_cosine``;
    * ``component_id``: the smallest id in the row's connected component, including its own;
    * ``kept``: whether ``component_id`` is the row's own id;
    * ``audited_recall``: the fraction of true links found in the audit, the same in all rows.

    A row has no links if its id is null, or if its vector is null, empty, zero, or contains a null
    or non-finite element. Vectors of different dimensions never match. Duplicate rows match each
    other, and rows with the same id share the components of that id. Extra columns are ignored,
    and empty input gives empty output.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("min_cosine lies strictly between 0 and 1")
    settings = settings or Settings()
    digest = (
        "unhex(lpad(hex(xxhash64(embedding)), 16, '0') || hex(xxhash64(1, embedding)))"
    )
    rows = prepare_vector_input(vectors).selectExpr(
        "*", f"if(vec_id IS NULL, NULL, {digest}) AS key"
    )
    candidates = rows.where("vec_id IS NOT NULL AND size(embedding) > 0")
    for _ in range(_MAX_ATTEMPTS):
        with freeing_shuffles(vectors.sparkSession):
            points = _assign_cells(candidates, min_cosine, settings)
            shards = _Shards(points, settings.shard_vectors)
            matches = _search_shard_pairs(
                shards, _build_merged_graph(shards, settings), min_cosine, settings.beam
            )
        recall = _estimate_recall(points, matches, min_cosine, settings.audit_rows)
        if recall >= settings.min_recall:
            break
        log.warning("recall is %.3f with %d cells a vector", recall, settings.overlap)
        settings = replace(
            settings, overlap=2 * settings.overlap, beam=2 * settings.beam
        )

    components = materialize(_assign_components(points, matches))
    joined = salted_join(
        rows.drop("embedding"), components, ["key"], "left", spread_by=["vec_id"]
    )
    return joined.select(
        "vec_id",
        F.expr("ifnull(n_links, 0) AS n_links"),
        F.expr("ifnull(component_id, vec_id) AS component_id"),
        F.expr("ifnull(component_id = vec_id, true) AS kept"),
        F.lit(recall).alias("audited_recall"),
    )


def _assign_cells(rows: DataFrame, min_cosine: float, settings: Settings) -> DataFrame:
    """Return each distinct valid vector with its ``cells``, ``hub`` and smallest id (``node``)."""
    partitioner = _fit_cells(rows, min_cosine, settings)
    distinct = rows.groupBy("key").agg(
        F.expr("first(embedding) AS embedding"),
        F.expr("min(vec_id) AS node"),
        F.expr("count(*) AS copies"),
        # Edges reference vectors by this short hash. At worst, a collision misdirects an edge.
        F.expr("hash(key) AS tag"),
    )
    schema = OutputSchema(f"{distinct.schema.toDDL()}, cells ARRAY<BIGINT>, hub INT")

    def assign_batches(batches: Batches) -> Batches:
        for batch in batches:
            for valid_rows, points in _group_valid_by_dimension(batch):
                nearest = partitioner.nearest(points, settings.overlap)
                cells = to_list_array(
                    nearest.ravel(), nearest.shape[1] * np.arange(len(nearest) + 1)
                )
                yield schema.batch(
                    *valid_rows.columns, cells, partitioner.hub_of(points)
                )

    return materialize(distinct.mapInArrow(assign_batches, schema.spark))


def _fit_cells(
    rows: DataFrame, min_cosine: float, settings: Settings
) -> CellPartitioner:
    sample, n_rows = _sample(rows, settings.sample_rows, "vec_id", "key")
    unique_indices = np.sort(np.unique(sample["key"].to_numpy(), return_index=True)[1])
    by_dimension = [
        points for _, points in _group_valid_by_dimension(sample.take(unique_indices))
    ]
    largest_group = max(by_dimension, key=len, default=np.empty((0, 0)))
    approx_distinct = max(n_rows * len(largest_group) // max(len(sample), 1), 1)
    # A single cell is enough when all vectors fit in one shard.
    n_cells = 2 * settings.overlap * (approx_distinct // settings.shard_vectors) + 1
    return CellPartitioner.fit(
        largest_group, n_cells, min_cosine, settings.shard_vectors / 8 / approx_distinct
    )


def _sample(rows: DataFrame, limit: int, *hash_cols: str) -> tuple[pa.Table, int]:
    """Return up to ``limit`` rows, sampled independently of partitioning, and the total count."""
    n_rows = rows.count()
    uniform_hash = F.pmod(F.xxhash64(*hash_cols), F.lit(2**52)) / 2**52
    return (
        rows.where(uniform_hash * n_rows < limit)
        .orderBy(uniform_hash)
        .limit(limit)
        .toArrow(),
        n_rows,
    )


def _group_valid_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> list[tuple[pa.Table, np.ndarray]]:
    """Return (rows, unit vectors) per dimension, keeping only finite, nonzero vectors."""
    dimensions = pc.list_value_length(rows["embedding"]).to_numpy()
    groups = []
    for dimension in np.unique(dimensions):
        group = rows.filter(dimensions == dimension)
        values = to_matrix(group["embedding"])
        is_valid = np.isfinite(values).all(axis=1) & values.any(axis=1)
        if is_valid.any():
            groups.append((group.filter(is_valid), l2_normalize(values[is_valid])))
    return groups


class _Shards:
    """Splits each cell into numbered shards. Hubs get dedicated shards, numbered last."""

    def __init__(self, points: DataFrame, shard_vectors: int):
        self.members = points.withColumn("cell", F.explode("cells"))
        cell_window = Window.partitionBy("cell")
        n_shards = F.expr(f"ceil(count(*) / {shard_vectors})")
        groups = self.members.groupBy(*_GROUP_KEYS).agg(n_shards.alias("own"))
        window_cols = {
            "before": F.sum("own").over(cell_window.orderBy("hub")) - F.col("own"),
            "in_cell": F.sum("own").over(cell_window),
        }
        self._groups = materialize(groups.withColumns(window_cols))
        self._hot = find_hot_keys(self.members, _GROUP_KEYS)

    def deal(self, rows: DataFrame) -> DataFrame:
        """Assign a ``shard`` to each (cell, hub, tag) row."""
        joined = salted_join(
            rows, self._groups, _GROUP_KEYS, spread_by=["tag"], hot=self._hot
        )
        return joined.withColumn("shard", F.expr("before + pmod(xxhash64(tag), own)"))

    def to_searches(self, rows: DataFrame) -> DataFrame:
        """Replicate each (cell, hub, tag) row for its (``searched``, ``asking``) shard pairs.

        Pairs within one hub need no search. Most rows are in one pair: their shard with itself.
        """
        partners_sql = f"""if(hub = {NO_HUB}, sequence(0, in_cell - 1), concat(
            if(before = 0, array(), sequence(0, before - 1)),
            if(before + own = in_cell, array(), sequence(before + own, in_cell - 1))))"""
        paired = self.deal(rows).withColumn(
            "partner", F.expr(f"explode({partners_sql})")
        )
        return paired.selectExpr(
            *rows.columns,
            "least(shard, partner) AS searched",
            "greatest(shard, partner) AS asking",
            "shard <= partner AS in_graph",
        )


def _build_merged_graph(shards: _Shards, settings: Settings) -> DataFrame:
    """Return the neighbours of each vector within each of its cells, merged across all shards."""
    schema = OutputSchema(_EDGES_SCHEMA)

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("tag")
        points = l2_normalize(to_matrix(shard["embedding"]))
        graph = FlatGraph.build(points, settings.degree, settings.beam)
        cells = to_matrix(shard["cells"])
        tags = shard["tag"].to_numpy()
        neighbours = graph.neighbours % graph.size
        tables = []
        for cell in cells.T:
            shares_cell = (cells[neighbours] == cell[:, None, None]).any(axis=2)
            is_valid = shares_cell & (graph.neighbours < graph.size)
            neighbour_tags = to_list_array(
                tags[neighbours[is_valid]], lengths_to_offsets(is_valid.sum(axis=1))
            )
            tables.append(
                schema.table(cell, shard["hub"], tags, neighbour_tags).filter(
                    is_valid.any(axis=1)
                )
            )
        return pa.concat_tables(tables)

    members = shards.deal(shards.members).select(
        *_GROUP_KEYS, "shard", "tag", "cells", "embedding"
    )
    adjacency = members.groupBy("cell", "shard").applyInArrow(
        build_shard_graph, schema.spark
    )
    merged_neighbours = F.expr(
        "array_distinct(flatten(collect_list(neighbours))) AS neighbours"
    )
    return materialize(adjacency.groupBy(*_GROUP_KEYS, "tag").agg(merged_neighbours))


def _search_shard_pairs(
    shards: _Shards, graph: DataFrame, min_cosine: float, beam: int
) -> DataFrame:
    """Return the match counts and local component root of each matched vector, per shard pair."""
    schema = OutputSchema(_MATCHES_SCHEMA)

    def search_pair(rows: pa.Table, edges: pa.Table) -> pa.Table:
        rows = rows.sort_by([("in_graph", "descending"), ("node", "ascending")])
        src, dst = _find_verified_edges(rows, edges, min_cosine, beam)
        cells = to_matrix(rows["cells"])
        is_first_shared_cell = np.ones(len(src), bool)
        for cell in cells.T:
            earlier = np.flatnonzero(cell[src] < rows["cell"][0].as_py())
            is_first_shared_cell[earlier] &= (
                cells[dst[earlier]] != cell[src[earlier], None]
            ).all(axis=1)
        ids = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        link_counts = np.bincount(
            src, copies[dst] * is_first_shared_cell, len(rows)
        ).astype(np.int64)
        pair_counts = np.bincount(src[is_first_shared_cell], minlength=len(rows))
        roots = ids[_label_components(src, dst, len(rows))]
        return schema.table(rows["key"], ids, roots, link_counts, pair_counts).take(
            np.unique(src)
        )

    members = shards.to_searches(shards.members).drop("hub")
    adjacency = (
        shards.to_searches(graph)
        .where("in_graph")
        .select(*_TASK_KEYS, "tag", "neighbours")
    )
    cogrouped = members.groupBy(*_TASK_KEYS).cogroup(adjacency.groupBy(*_TASK_KEYS))
    return materialize(cogrouped.applyInArrow(search_pair, schema.spark))


def _find_verified_edges(
    rows: pa.Table, edges: pa.Table, min_cosine: float, beam: int
) -> np.ndarray:
    """Search one shard's graph and return the verified matches as edges in both directions.

    The graph's rows come first. The queries are the remaining rows, or the graph's own rows when
    the shard is paired with itself.
    """
    graph_size = pc.sum(rows["in_graph"]).as_py()
    points = l2_normalize(to_matrix(rows["embedding"]))
    query_offset = 0 if rows["searched"].equals(rows["asking"]) else graph_size
    if not graph_size or query_offset == len(rows):
        return np.empty((2, 0), np.int64)
    graph = FlatGraph(
        points[:graph_size], _build_local_adjacency(rows["tag"][:graph_size], edges)
    )
    queries = points[query_offset:] if query_offset else None
    query_idx, is_candidate = graph.range_search(
        queries, min_cosine - _SEARCH_SLACK, beam
    )
    query_idx += query_offset

    is_match = np.zeros((len(rows), len(rows)), bool)
    is_match[query_idx, :graph_size] = is_candidate & (
        points[query_idx] @ points[:graph_size].T >= min_cosine
    )
    is_match[:, query_idx] |= is_match[query_idx].T
    np.fill_diagonal(is_match, False)
    return np.array(np.divmod(np.flatnonzero(is_match), len(rows)))


def _build_local_adjacency(tags: pa.ChunkedArray, edges: pa.Table) -> np.ndarray:
    """Map merged adjacency lists to shard-local indices, dropping neighbours in other shards."""
    adjacency = edges["neighbours"].combine_chunks()
    index_of = partial(pc.index_in, value_set=tags)
    src = (
        index_of(edges["tag"].take(adjacency.value_parent_indices()))
        .fill_null(-1)
        .to_numpy()
    )
    dst = index_of(adjacency.flatten()).fill_null(-1).to_numpy()
    in_shard = (src >= 0) & (dst >= 0)
    return build_padded_lists(src[in_shard], dst[in_shard], len(tags), len(tags))


def _label_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the smallest index in its component. Edges must be symmetric."""
    labels = np.arange(n_nodes)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    return labels


def _estimate_recall(
    points: DataFrame, matches: DataFrame, min_cosine: float, audit_rows: int
) -> float:
    """Return the lower of per-pair and mean per-vector recall on a sample, against brute force.

    Links within a hub cannot be missed, so they are excluded to avoid inflating the estimate.
    """
    probes, _ = _sample(points.select("key", "hub", "embedding"), audit_rows, "key")
    probes_by_dim = {
        vectors.shape[1]: (_vector_and_hub_keys(rows), vectors)
        for rows, vectors in _group_valid_by_dimension(probes)
    }
    schema = OutputSchema("key BINARY, true_pairs BIGINT")

    def count_true_pairs(batches: Batches) -> Batches:
        chunks = (
            batch[start : start + 1024]
            for batch in batches
            for start in range(0, len(batch), 1024)
        )
        for rows, vectors in chain.from_iterable(
            map(_group_valid_by_dimension, chunks)
        ):
            if vectors.shape[1] in probes_by_dim:
                (keys, group_keys), probe_vectors = probes_by_dim[vectors.shape[1]]
                probe_idx, row_idx = np.divmod(
                    np.flatnonzero(probe_vectors @ vectors.T >= min_cosine),
                    len(vectors),
                )
                counts = np.bincount(
                    probe_idx[
                        group_keys[probe_idx] != _vector_and_hub_keys(rows)[1][row_idx]
                    ]
                )
                yield schema.batch(keys[np.flatnonzero(counts)], counts[counts > 0])

    ground_truth = points.select(probes.column_names).mapInArrow(
        count_true_pairs, schema.spark
    )
    hex_keys = typed_literal(
        [key.hex().upper() for key in probes["key"].to_pylist()], "ARRAY<STRING>"
    )
    probe_keys = points.sparkSession.tvf.explode(hex_keys).selectExpr(
        "unhex(col) AS key"
    )
    probe_matches = matches.select("key", "pairs").join(
        F.broadcast(probe_keys), "key", "left_semi"
    )
    grouped = (
        ground_truth.unionByName(probe_matches, allowMissingColumns=True)
        .fillna(0)
        .groupBy("key")
    )
    per_vector = grouped.agg(
        F.expr("sum(pairs) AS found"), F.expr("sum(true_pairs) AS wanted")
    )
    recall_sql = "least(sum(found) / sum(wanted), avg(found / wanted), 1)"
    return per_vector.where("wanted > 0").selectExpr(recall_sql).first()[0]


def _vector_and_hub_keys(
    points: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return vector keys and group keys: the hub id for hub members, otherwise the vector key."""
    keys, hubs = (
        points[name].to_numpy(zero_copy_only=False) for name in ("key", "hub")
    )
    return keys, np.where(hubs == NO_HUB, keys, hubs)


def _assign_components(points: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for distinct vectors with duplicates or links."""
    hubs = points.where(F.col("hub") != NO_HUB).groupBy("hub")
    # Safe to broadcast: there are at most a few hundred hubs.
    hubs = F.broadcast(
        hubs.agg(F.expr("min(node) AS first"), F.expr("sum(copies) AS crowd"))
    )
    known_duplicates = points.where(f"copies > 1 OR hub <> {NO_HUB}").join(
        hubs, "hub", "left"
    )
    links = known_duplicates.selectExpr(
        "key",
        "node",
        "ifnull(first, node) AS root",
        "ifnull(crowd, copies) - 1 AS links",
    ).union(matches.drop("pairs"))
    roots = find_component_roots(links.selectExpr("node AS a", "root AS b"))
    link_counts = links.groupBy("key", "node").agg(F.expr("sum(links) AS n_links"))
    return link_counts.join(roots, "node", "left").selectExpr(
        "key", "n_links", "ifnull(root, node) AS component_id"
    )
