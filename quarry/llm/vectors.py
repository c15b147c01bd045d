"""Vectors that can be compared, and their arrays inside tasks."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comparable(vectors: DataFrame) -> DataFrame:
    """``(id, vector)``: one row for each id of ``vectors(vec_id, embedding)`` that takes part.

    Left out are null ids and vectors that are null, empty, zero, or hold a null or
    non-finite number. If an id repeats with different vectors, the smallest counts.
    Only vectors of one length can be compared with each other (see ``lengths``).
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    return usable.groupBy(F.col("vec_id").cast("long").alias("id")).agg(F.min("embedding").alias("vector"))


def lengths(points: DataFrame) -> list[int]:
    """Lengths of ``points(vector)``; most tables have one, and each is searched by itself."""
    return sorted(r[0] for r in points.select(F.size("vector")).distinct().collect())


def matrix(column: pd.Series) -> np.ndarray:
    """Vectors of a column as rows, in double precision."""
    return np.array(column.tolist(), np.float64)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with each row of ``b``.

    Every pair is summed in the same order, so equal vectors get equal results
    wherever they stand, and ties stay ties.
    """
    norm = lambda x: np.sqrt(np.einsum("ij,ij->i", x, x))
    return np.einsum("id,jd->ij", a, b) / (norm(a)[:, None] * norm(b)[None, :])
