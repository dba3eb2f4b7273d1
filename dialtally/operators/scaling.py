"""Aggregations, filters, joins and rankings that scale to large tables and skewed keys."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from math import ceil
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtally.functions.constants import typed_literal
from dialtally.session import broadcast_limit, materialize, materialize_with_size

RANKING_SALTS = 1024
# Spark config key and default for the maximum number of groups per task.
GROUPS_SETTING = "spark.dialtally.groupsPerTask"
GROUPS_PER_TASK = 1_000_000
# Spark config key and default for the number of salt buckets per key.
SPREAD_SETTING = "spark.dialtally.spread"
SPREAD = 32

_SALT_COLUMN = "_salt"
_NUM_QUANTILES = 200
_SALTS_PER_TASK = 16
# Four keys per word gives the Bloom filter a false positive rate of about 1 in 200.
_KEYS_PER_WORD, _MOST_WORDS = 4, 2**19


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.expr(f"sum({name}) AS {name}") for name in names]


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so that later filters do not recompute it.

    Spark pushes a filter below a projection by inlining the projected expression. It cannot do so
    through a generator, even one that yields a single element.
    """
    return F.explode_outer(F.array(expr))


def filter_without_pushdown(rows: DataFrame, condition: Column | str) -> DataFrame:
    """Filter on expensive derived columns without recomputing them."""
    predicate = F.expr(condition) if isinstance(condition, str) else condition
    return (
        rows.withColumn("_keep", with_pushdown_barrier(predicate))
        .where("_keep")
        .drop("_keep")
    )


def any_of(filters: Sequence[Column]) -> Column:
    """Combine filters with OR. An empty sequence matches every row."""
    return reduce(or_, filters) if filters else F.lit(True)


def in_range(column: str, low: str, high: str) -> Column:
    """Build a literal range predicate that sources can use for statistics or dictionary pruning."""
    return F.col(column) == low if low == high else F.col(column).between(low, high)


def gathered_by(rows: DataFrame, folder: Column) -> DataFrame:
    """Rebalance rows so that a partitioned write produces a few well-sized files per directory."""
    return (
        rows.withColumn("_folder", folder).hint("rebalance", "_folder").drop("_folder")
    )


def get_salt_count(rows: DataFrame) -> int:
    """Return the configured number of salt buckets for a potentially hot key."""
    return int(rows.sparkSession.conf.get(SPREAD_SETTING, str(SPREAD)))


def get_max_groups_per_task(rows: DataFrame) -> int:
    """Return the configured maximum number of groups per task."""
    return int(rows.sparkSession.conf.get(GROUPS_SETTING, str(GROUPS_PER_TASK)))


def repartition_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key``, deriving the partition count from :func:`get_max_groups_per_task`."""
    return rows.repartition(
        _compute_partition_count(rows, get_max_groups_per_task(rows)), key
    )


def find_duplicate_hashes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicated ``xxhash64`` of the keys as ``digest``. Only hashes are shuffled."""
    digests = repartition_by_key(
        rows.select(F.xxhash64(*keys).alias("digest")), "digest"
    )
    return digests.groupBy("digest").count().where("count > 1").select("digest")


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split an input that is cheap to rescan into rows with unique keys and duplicate candidates.

    The candidates may include a few false positives, but all rows of a key stay together.
    """
    bloom, might_contain = _build_bloom_filter(
        materialize(find_duplicate_hashes(rows, keys)), ["digest"]
    )
    hashed = rows.withColumn("digest", F.xxhash64(*keys))
    unique, candidates = (
        hashed.join(bloom, might_contain, how) for how in ("left_anti", "left_semi")
    )
    return unique.drop("digest"), candidates.drop("digest")


def apply_bloom_filter(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep facts whose keys are in the lookup, plus a few false positives. Facts are not shuffled.

    The lookup may be of any size, and is read twice. Key types must match on both sides.
    """
    return facts.join(*_build_bloom_filter(lookup, keys), "left_semi")


def aggregate_in_bounded_partitions(
    rows: DataFrame,
    key: str,
    aggregate: Callable[[DataFrame], DataFrame],
    groups_per_row: int = 1,
) -> DataFrame:
    """Aggregate by ``key`` and other columns, roughly within :func:`get_max_groups_per_task`.

    The partition count scales with the row count. Rows are partitioned by key, so ``aggregate``
    needs no extra shuffle. Only oversized keys are split across partitions and merged afterwards.
    """
    rows, max_rows = materialize(rows), ceil(
        get_max_groups_per_task(rows) / groups_per_row
    )
    num_partitions = _compute_partition_count(rows, max_rows)
    # This table is small: there are fewer hot keys than partitions.
    hot_keys = materialize(rows.groupBy(key).count().where(F.col("count") > max_rows))
    if hot_keys.isEmpty():
        return aggregate(rows.repartition(num_partitions, key))
    regular_rows = rows.join(hot_keys, key, "left_anti").repartition(
        num_partitions, key
    )
    skewed_rows = rows.join(hot_keys, key, "left_semi").repartition(
        num_partitions, *rows.columns
    )
    return aggregate(regular_rows).unionByName(aggregate(skewed_rows))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map the hash of each key with more than about 1% of the rows to its estimated share.

    A hot key is detected by its hash repeating among evenly spaced quantiles of all key hashes.
    """
    quantiles = ", ".join(
        f"{step / (_NUM_QUANTILES + 1)}D" for step in range(1, _NUM_QUANTILES + 1)
    )
    sketch = f"percentile_approx({_key_hash(keys)}, array({quantiles}), {10 * _NUM_QUANTILES})"
    hash_counts = Counter(rows.selectExpr(sketch).collect()[0][0])
    return {
        key: count / _NUM_QUANTILES for key, count in hash_counts.items() if count > 1
    }


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    condition: str = "true",
    hot: Mapping[int, float] | None = None,
) -> DataFrame:
    """Join potentially skewed ``facts`` to a lookup of any size with few rows per key.

    Unless ``hot`` is given, :func:`find_hot_keys` scans the facts once. Hot keys are salted with a
    hash of the ``spread_by`` columns, which is deterministic across task retries. Only their lookup
    rows are replicated, in proportion to each key's share. Milder skew is left to adaptive execution.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    key_shares = find_hot_keys(facts, keys) if hot is None else hot
    total_salts = _SALTS_PER_TASK * int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    map_entries = ", ".join(
        f"{key}L, {ceil(share * total_salts)}L" for key, share in key_shares.items()
    )
    num_salts = F.expr(
        f"ifnull(map({map_entries})[{_key_hash(keys)}], 1L)" if key_shares else "1L"
    )
    # Keep the salt non-nullable, or Spark would push a null check down to the scan.
    facts = facts.withColumn(
        _SALT_COLUMN, F.ifnull(F.pmod(F.xxhash64(*spread_by), num_salts), F.lit(0))
    )
    lookup = lookup.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return _join_with_salt(facts, lookup, keys, how, condition)


class Lookup(NamedTuple):
    """The materialized lookup side of a :func:`spread_join`; ``small`` if it can be broadcast."""

    rows: DataFrame
    small: bool

    @classmethod
    def of(cls, rows: DataFrame) -> Lookup:
        """Materialize the rows and compare their actual size to the broadcast threshold."""
        materialized, size = materialize_with_size(rows)
        return cls(materialized, size <= broadcast_limit(rows.sparkSession))

    def where(self, condition: Column) -> Lookup:
        """Filter the lookup, so that several joins can share one materialized table.

        A subset of a large lookup is measured again, as it may be small enough to broadcast.
        """
        filtered = self.rows.where(condition)
        return self._replace(rows=filtered) if self.small else Lookup.of(filtered)


def spread_join(
    facts: DataFrame,
    lookup: DataFrame | Lookup,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    condition: str = "true",
) -> DataFrame:
    """Like :func:`salted_join`, for facts too expensive to scan twice and a much smaller lookup.

    A small lookup is broadcast. Otherwise every key is salted into :func:`get_salt_count` buckets,
    so no hot key detection is needed. For inner and semi joins, a Bloom filter drops nearly all
    unmatched facts before the shuffle.
    """
    rows, can_broadcast = lookup if isinstance(lookup, Lookup) else Lookup.of(lookup)
    if can_broadcast:
        return _join(facts, F.broadcast(rows), keys, how, condition)
    if how in ("inner", "left_semi"):
        facts = apply_bloom_filter(facts, rows, keys)
    num_salts = get_salt_count(facts)
    # Keep the salt non-nullable, or Spark would push a null check down to the scan.
    facts = facts.withColumn(
        _SALT_COLUMN, F.ifnull(F.pmod(F.xxhash64(*spread_by), num_salts), F.lit(0))
    )
    replicated = rows.withColumn(
        _SALT_COLUMN, F.expr(f"explode(sequence(0L, {num_salts - 1}L))")
    )
    # Force a sort-merge join: Spark's size estimate ignores replication and could trigger a broadcast.
    return _join_with_salt(facts, replicated.hint("merge"), keys, how, condition)


def semi_join_by_keys(
    facts: DataFrame, lookup: Lookup, keys: Sequence[str], *, spread_by: Sequence[str]
) -> DataFrame:
    """Run a ``left_semi`` :func:`spread_join` that avoids shuffling facts even for a large lookup.

    Only the distinct keys that pass the Bloom filter are shuffled, to find and remove its false
    positives. The facts are read twice and must be deterministic. Falls back to shuffling them if
    the false positives are also too large to broadcast.
    """
    if not lookup.small:
        candidates = apply_bloom_filter(facts.dropna(subset=keys), lookup.rows, keys)
        false_positives = Lookup.of(
            candidates.select(*keys).distinct().join(lookup.rows, [*keys], "left_anti")
        )
        if false_positives.small:
            return spread_join(
                candidates, false_positives, keys, "left_anti", spread_by=spread_by
            )
    return spread_join(facts, lookup, keys, "left_semi", spread_by=spread_by)


def numbered(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    section: str = "''",
    number_type: str = "INT",
) -> DataFrame:
    """Add ``position``, a 1-based row number in the given order, without a single-partition sort.

    Rows are range-partitioned, sorted and numbered per partition. Only partition sizes are collected,
    to compute offsets. Numbering restarts for each value of ``section``, which must be low-cardinality.
    """
    ordered = materialize(
        rows.withColumn("_section", F.expr(section))
        .orderBy("_section", *order_by)
        .selectExpr(
            "*", "spark_partition_id() AS _part", "monotonically_increasing_id() AS _id"
        )
    )
    stats = ordered.groupBy("_section", "_part").agg(
        F.expr("min(_id)"), F.expr("count(*)")
    )
    total_rows = 0
    partition_offsets = []
    section_starts = {}
    for section_name, partition_id, first_id, size in sorted(
        stats.collect(), key=lambda row: row[2]
    ):
        partition_offsets += [total_rows - first_id] * (
            partition_id + 1 - len(partition_offsets)
        )
        section_starts.setdefault(section_name, total_rows)
        total_rows += size
    global_index = F.col("_id") + F.get(
        typed_literal(partition_offsets, "ARRAY<BIGINT>"), "_part"
    )
    position = (
        global_index
        - typed_literal(section_starts, "MAP<STRING, BIGINT>")[F.col("_section")]
        + 1
    )
    numbered_rows = ordered.withColumn("position", position.cast(number_type))
    return numbered_rows.drop("_section", "_part", "_id")


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    spread_by: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their ``position`` and the ``group_size``.

    Spark applies a group limit before the shuffle only for small limits. Ranking within salt buckets
    first bounds the input to the final ranking, regardless of group size.
    """
    salt = F.pmod(F.xxhash64(spread_by), F.lit(RANKING_SALTS))
    ranked = rows.withColumn("_salt", salt)
    weight = F.lit(1)
    for window in (Window.partitionBy(*keys, "_salt"), Window.partitionBy(*keys)):
        position = F.row_number().over(window.orderBy(*order_by))
        size = F.sum(weight).over(window)
        ranked = ranked.withColumns({"position": position, "group_size": size})
        ranked = ranked.where(F.col("position") <= limit)
        # Each salt bucket's first row carries the bucket's full count, including filtered rows.
        weight = F.expr("if(position = 1, group_size, 0)")
    return ranked.drop("_salt")


def _compute_partition_count(rows: DataFrame, rows_per_task: int) -> int:
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return max(ceil(rows.count() / rows_per_task), parallelism)


def _key_hash(keys: Sequence[str]) -> str:
    """Return SQL for a 52-bit key hash, which a quantile sketch can store exactly as a double."""
    return f"shiftright(xxhash64({', '.join(keys)}), 12)"


def _build_bloom_filter(
    lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return a Bloom filter of the lookup's keys and the join condition that tests membership.

    The filter is a broadcast table in which each key sets four bits of one 64-bit word. Its size
    is capped, so an oversized lookup only raises the false positive rate.
    """
    num_words = min(lookup.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)
    digest = f"xxhash64({', '.join(keys)})"
    word_index = f"shiftrightunsigned({digest}, 24) % {num_words}"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({digest}, {6 * i}) & 63))" for i in range(4)
    )
    bloom = lookup.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    return F.broadcast(bloom), F.expr(
        f"{word_index} = _word AND (_bits | {mask}) = _bits"
    )


def _join_with_salt(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, condition: str
) -> DataFrame:
    return _join(facts, lookup, (*keys, _SALT_COLUMN), how, condition).drop(
        _SALT_COLUMN
    )


def _join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, condition: str
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    on = " AND ".join(
        [*(f"{key} = {alias}" for key, alias in aliases.items()), f"({condition})"]
    )
    return facts.join(lookup.withColumnsRenamed(aliases), F.expr(on), how).drop(
        *aliases.values()
    )
