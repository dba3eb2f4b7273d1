"""Small test corpora for the text operators. All texts, including malformed ones, are synthetic."""

import random

import pyarrow as pa

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "word",
    "Twice the same.",
    "Twice the same.",
    "  ÀÉ Straße İstanbul ΟΔΟΣ é J̌ no break space\x1c\x85end  \n\n",
    "日本語のテキスト 🙂🙂 हिन्दी ١٢٣ 2024",
    "It's we'll they'RE <|endoftext|> a<|startoftext|>b \x00\x7f ...?! x.\ty,",
    "a" * 3000,
    "ab " * 400,
]

# Names that collide with the operators' own columns, plus some that need quoting.
CLASHING_COLUMNS = (
    *(
        "kept",
        "shard",
        "score",
        "accepted",
        "n_words",
        "fingerprint",
        "component_id",
        "copy",
    ),
    *(
        "content",
        "refers_to",
        "contaminated",
        "ids",
        "row",
        "_0",
        "_salt",
        "TEXT",
        "a.b",
        "c`d",
    ),
    *("key", "cell", "cluster", "distance", "weight", "rank", "position", "EMBEDDING"),
)

_SYLLABLES = ["ka", "lo", "mi", "ne", "sur", "tan", "pé", "ri", "vo", "sha", "dun", "e"]


def words(seed, count):
    """Generate synthetic words deterministically from a seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed, count):
    """Generate synthetic text with eight words per sentence and three sentences per line."""
    tokens = words(seed, count)
    sentences = [
        " ".join(tokens[i : i + 8]).capitalize() + "." for i in range(0, count, 8)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def junk(seed, count):
    """Generate low-quality text that is all uppercase, symbol-heavy or repetitive."""
    tokens = words(seed, count)
    variants = [
        "!! ".join(tokens).upper(),
        "*** ".join(tokens),
        " ".join(sorted(tokens[:4] * (count // 4))),
    ]
    return variants[seed % len(variants)]


def make_edge_case_rows():
    """Build (doc_id, text) rows: edge-case and very long texts, a duplicate, extreme and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose(1, 60_000)]))
    edge_id_rows = [(-(2**63), "least"), (2**63 - 1, "greatest"), (None, "nameless")]
    return [*rows, rows[4], *edge_id_rows]


def make_df(spark, rows, names=("doc_id", "text"), partitions=3):
    """Build a DataFrame with an ID column, string columns and ``CLASHING_COLUMNS``."""
    columns = [[row[i] for row in rows] for i in range(len(names))]
    arrays = [
        pa.array(columns[0], pa.int64()),
        *(pa.array(c, pa.string()) for c in columns[1:]),
    ]
    return _make_df_with_clashing_columns(spark, arrays, names, partitions)


def make_vector_df(spark, rows, partitions=3, element_type=None):
    """Build a DataFrame with ``vec_id``, ``embedding`` and ``CLASHING_COLUMNS``."""
    ids = pa.array([vec_id for vec_id, _ in rows], pa.int64())
    vectors = [None if vector is None else list(vector) for _, vector in rows]
    arrays = [ids, pa.array(vectors, pa.list_(element_type or pa.float64()))]
    return _make_df_with_clashing_columns(
        spark, arrays, ("vec_id", "embedding"), partitions
    )


def _make_df_with_clashing_columns(spark, arrays, names, partitions):
    extra_arrays = [
        pa.array([name] * len(arrays[0]), pa.string()) for name in CLASHING_COLUMNS
    ]
    table = pa.table(
        [*arrays, *extra_arrays],
        [f"c{i}" for i in range(len(arrays) + len(extra_arrays))],
    )
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .toDF(*names, *CLASHING_COLUMNS)
    )


def sorted_tuples(rows):
    """Return the rows of a DataFrame or list as tuples in a deterministic order."""
    collected_rows = rows if isinstance(rows, list) else rows.collect()
    return sorted(map(tuple, collected_rows), key=repr)
