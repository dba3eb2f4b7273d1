"""Document fingerprints that identify which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011) of a text's
paragraph digests. Each digest is inserted into three *cells*. Subtracting one version's sketch from
another's cancels their shared digests. A digest can be recovered from a *pure* cell, which holds
no others, and *peeling* it from its other cells may make those pure in turn. If decoding stalls,
both sketches are rebuilt with more cells.

Everything uses built-in, per-row array expressions, with no shuffles or Python UDFs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtally.llm.tasks import pick

# Number of equal-sized hash tables per sketch. Each digest maps to one cell in each table.
TABLES = 3
FINGERPRINT_CELLS = 24
GROWTH = 4

# Paragraph delimiter patterns. Use SENTENCE_END for text whose line breaks have been stripped.
LINE_END = "\n"
SENTENCE_END = r"\n|(?<=[.!?])\s|(?<=[。！？।])"

# The last attempt uses 400 million cells, more than the paragraphs in one Spark row could need.
_MAX_ATTEMPTS = 13
_MAX_PEELING_ROUNDS = 32
_EMPTY_DIGESTS = "CAST(array() AS ARRAY<BIGINT>)"
_INDEX_MASK = 2**32 - 1


def compare_versions(
    docs: DataFrame,
    versions: Sequence[str] = (),
    keep: Sequence[str] = (),
    paragraph_end: str = LINE_END,
) -> DataFrame:
    """Fingerprint each ``text`` and compare it with the texts in the ``versions`` columns.

    Returns ``doc_id``, the ``keep`` columns, the text's ``fingerprint``, and one struct per version,
    named after its column, with:

    * ``fingerprint``: that version's fingerprint;
    * ``removed`` and ``added``: digests of the paragraphs removed and added in that version;
    * ``likeness``: the Jaccard similarity of the two paragraph sets, or 1 if both are empty;
    * ``cells``: the sketch size at which decoding succeeded.

    Text is split into paragraphs on the ``paragraph_end`` regex. Paragraph order and duplicates
    are ignored. A null text has no paragraphs.
    """
    reserved_names = {"doc_id", "fingerprint", *(name.lower() for name in versions)}
    passthrough_cols = [
        "doc_id",
        *(name for name in keep if name.lower() not in reserved_names),
    ]
    passthrough_aliases = [f"kept_{i}" for i in range(len(passthrough_cols))]
    base_col, *version_cols = text_cols = [
        f"text_{i}" for i in range(len(versions) + 1)
    ]
    rows = pick(docs, *passthrough_cols, "text", *versions).toDF(
        *passthrough_aliases, *text_cols
    )
    digests = rows.withColumns(
        {name: paragraph_digests(F.col(name), paragraph_end) for name in text_cols}
    )
    diffs = (_diff_digest_sets(F.col(base_col), F.col(name)) for name in version_cols)
    results = digests.select(*passthrough_aliases, fingerprint(F.col(base_col)), *diffs)
    return results.toDF(*passthrough_cols, "fingerprint", *versions)


def paragraph_digests(text: Column, paragraph_end: str = LINE_END) -> Column:
    """Return the distinct XXH64 digests of a text's trimmed, non-blank paragraphs."""
    lines = F.split(F.ifnull(text.cast("string"), F.lit("")), paragraph_end)
    trimmed = F.transform(lines, lambda line: F.btrim(line, F.lit(" \t\r\v\f")))
    return F.array_distinct(
        F.transform(F.array_remove(trimmed, ""), lambda line: F.xxhash64(line))
    )


def fingerprint(digests: Column, cells: int = FINGERPRINT_CELLS) -> Column:
    """Build a sketch and serialize each cell as hex ``count:digests:checks``, or blank if empty."""
    if cells < TABLES or cells % TABLES:
        raise ValueError(f"the number of cells must be a positive multiple of {TABLES}")

    def serialize_cell(cell: Column) -> Column:
        fields = (F.hex(cell[name]) for name in ("count", "digests", "checks"))
        return F.when(cell["count"] > 0, F.concat_ws(":", *fields)).otherwise("")

    return F.lower(
        F.array_join(
            F.transform(_build_sketch(digests, F.lit(cells)), serialize_cell), ","
        )
    )


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Recover the ``removed`` and ``added`` digests from two stored fingerprints of equal size.

    Returns null if too many paragraphs differ for that size, or if either fingerprint is null.
    """

    def parse_cell(serialized: Column) -> Column:
        fields = (
            F.nullif(F.get(F.split(serialized, ":"), i), F.lit("")) for i in range(3)
        )
        return _make_cell(
            *(
                F.ifnull(F.conv(field, 16, -10).cast("long"), F.lit(0))
                for field in fields
            )
        )

    sketches = (F.transform(F.split(stored, ","), parse_cell) for stored in (old, new))
    return F.when(
        old.isNotNull() & new.isNotNull(), _peel(_subtract_sketches(*sketches))
    )


def _diff_digest_sets(old: Column, new: Column) -> Column:
    """Diff two digest sets, growing the sketch from ``FINGERPRINT_CELLS`` until it decodes."""

    def try_decode(state: Column, _: Column) -> Column:
        n_cells = F.greatest(state["cells"] * GROWTH, F.lit(FINGERPRINT_CELLS))
        changes = _peel(
            _subtract_sketches(_build_sketch(old, n_cells), _build_sketch(new, n_cells))
        )
        next_state = F.struct(n_cells.alias("cells"), changes.alias("changes"))
        return F.when(state["changes"].isNull(), next_state).otherwise(state)

    def build_result(state: Column) -> Column:
        removed = state["changes"]["removed"]
        added = state["changes"]["added"]
        jaccard = F.try_divide(
            F.size(old) - F.size(removed), F.size(old) + F.size(added)
        )
        return F.struct(
            fingerprint(new).alias("fingerprint"),
            removed.alias("removed"),
            added.alias("added"),
            F.ifnull(jaccard, F.lit(1.0)).alias("likeness"),
            state["cells"].alias("cells"),
        )

    null_changes = F.lit(None).cast(
        "STRUCT<removed: ARRAY<BIGINT>, added: ARRAY<BIGINT>>"
    )
    initial_state = F.struct(F.lit(0).alias("cells"), null_changes.alias("changes"))
    return F.aggregate(
        F.array_repeat(F.lit(0), _MAX_ATTEMPTS), initial_state, try_decode, build_result
    )


def _peel(difference: Column) -> Column:
    """Decode a sketch difference into removed and added digests, or null if decoding fails."""

    def make_state(
        cells: Column, removed: Column, added: Column, active: bool
    ) -> Column:
        fields = {
            "cells": cells,
            "removed": removed,
            "added": added,
            "moving": F.lit(active),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def find_pure_digests(cells: Column, count: int) -> Column:
        def is_pure(cell: Column) -> Column:
            return (cell["count"] == count) & (
                cell["checks"] == _checksum(cell["digests"])
            )

        return F.array_distinct(F.filter(cells, is_pure)["digests"])

    def peel_round(state: Column, _: Column) -> Column:
        def peel_digests(removed: Column, added: Column) -> Column:
            residual = _update_sketch(state["cells"], plus=added, minus=removed)
            decoded = F.concat(state["removed"], removed), F.concat(
                state["added"], added
            )
            halted = make_state(state["cells"], state["removed"], state["added"], False)
            return F.when(F.size(removed) + F.size(added) == 0, halted).otherwise(
                make_state(residual, *decoded, True)
            )

        next_state = _let(
            F.array(
                find_pure_digests(state["cells"], 1),
                find_pure_digests(state["cells"], -1),
            ),
            lambda sides: peel_digests(sides[0], sides[1]),
        )
        return F.when(state["moving"], next_state).otherwise(state)

    def build_result(state: Column) -> Column:
        is_decoded = F.forall(state["cells"], lambda cell: cell == _empty_cell())
        sides = (F.sort_array(state[name]).alias(name) for name in ("removed", "added"))
        return F.when(is_decoded, F.struct(*sides))

    initial_state = make_state(
        difference, F.expr(_EMPTY_DIGESTS), F.expr(_EMPTY_DIGESTS), True
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), _MAX_PEELING_ROUNDS),
        initial_state,
        peel_round,
        build_result,
    )


def _build_sketch(digests: Column, cells: Column) -> Column:
    empty_sketch = F.array_repeat(_empty_cell(), cells)
    return _let(
        empty_sketch,
        lambda sketch: _update_sketch(
            sketch, plus=digests, minus=F.expr(_EMPTY_DIGESTS)
        ),
    )


def _subtract_sketches(old: Column, new: Column) -> Column:
    def subtract_cells(left: Column, right: Column) -> Column:
        return _update_cell(left, -right["count"], right["digests"], right["checks"])

    return F.zip_with(old, new, subtract_cells)


def _update_sketch(cells: Column, plus: Column, minus: Column) -> Column:
    """Return the sketch with the ``plus`` digests inserted and the ``minus`` digests deleted.

    Spark arrays cannot be updated by index. Instead, each (cell, digest) index pair is packed into
    an integer *slot*, and each cell gets a marker slot. Sorting the slots groups every cell's
    digests after its marker.
    """
    table_size = (F.size(cells) / TABLES).cast("long")
    markers = F.sequence(
        F.lit(0), F.shiftleft(F.size(cells).cast("long"), 32), F.lit(2**32)
    )

    def build_slots(table: int, digests: Column) -> Column:
        def encode_slot(digest: Column, index: Column) -> Column:
            cell_idx = table * table_size + F.pmod(
                F.xxhash64(digest, F.lit(table)), table_size
            )
            return F.shiftleft(cell_idx, 32) + index + 1

        return F.transform(digests, encode_slot)

    def apply_updates(digests: Column, slots: Column, offsets: Column) -> Column:
        def apply_slot(cell: Column, slot: Column) -> Column:
            position = slot.bitwiseAND(_INDEX_MASK).cast("int")
            digest = F.element_at(digests, position)
            sign = F.when(position > F.size(plus), -1)
            return _update_cell(cell, sign.otherwise(1), digest, _checksum(digest))

        def apply_cell_slots(cell: Column, index: Column) -> Column:
            length = offsets[index + 1] - offsets[index] - 1
            updated = F.aggregate(
                F.slice(slots, offsets[index] + 2, length), cell, apply_slot
            )
            return F.when(length == 0, cell).otherwise(updated)

        return F.transform(cells, apply_cell_slots)

    def find_marker_offsets(slots: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(slots) - 1)
        return F.filter(indices, lambda i: slots[i].bitwiseAND(_INDEX_MASK) == 0)

    def apply_digests(digests: Column) -> Column:
        unsorted = F.concat(
            markers, *(build_slots(table, digests) for table in range(TABLES))
        )
        return _let(
            F.sort_array(unsorted),
            lambda slots: _let(
                find_marker_offsets(slots),
                lambda offsets: apply_updates(digests, slots, offsets),
            ),
        )

    return _let(F.concat(plus, minus), apply_digests)


def _update_cell(
    cell: Column, count: Column, digests: Column, checksums: Column
) -> Column:
    return _make_cell(
        cell["count"] + count,
        cell["digests"].bitwiseXOR(digests),
        cell["checks"].bitwiseXOR(checksums),
    )


def _make_cell(count: Column, digests: Column, checksums: Column) -> Column:
    return F.struct(
        count.alias("count"), digests.alias("digests"), checksums.alias("checks")
    )


def _empty_cell() -> Column:
    return _make_cell(*[F.lit(0).cast("long")] * 3)


def _checksum(digest: Column) -> Column:
    return F.xxhash64(digest)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
