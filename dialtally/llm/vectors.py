"""Convert embedding vectors from Spark columns to NumPy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dialtally.llm.tasks import pick, ship_library


def prepare_vector_input(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding``, keeping float arrays and casting others to double."""
    ship_library(vectors.sparkSession)
    input_df = pick(vectors, "vec_id", "embedding")
    element_type = (
        "FLOAT" if dict(input_df.dtypes)["embedding"] == "array<float>" else "DOUBLE"
    )
    return input_df.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"CAST(embedding AS ARRAY<{element_type}>) AS embedding",
    )


def to_matrix(lists: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to the rows of a matrix. Null elements become NaN."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def l2_normalize(rows: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit norm in float64, avoiding overflow and underflow."""
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True, initial=0).astype(
        np.float64
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
