"""Helpers for columns of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not null or zero, all components finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a column as rows; all have the same length and no nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cosine of each row of a with the same row of b, in double precision."""
    return np.einsum("ij,ij->i", a, b) / np.sqrt(np.einsum("ij,ij->i", a, a) * np.einsum("ij,ij->i", b, b))


def usual_length(vectors: DataFrame, vector: str) -> int:
    """The most common number of components, 0 without vectors."""
    found = vectors.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found.n if found else 0


def one_per_id(rows: DataFrame) -> DataFrame:
    """One row for each ``id``: of those that share one, the smallest by value,
    so that every run uses the same."""
    others = [c for c in rows.columns if c != "id"]
    return rows.where("id is not null").groupBy("id").agg(F.min(F.struct(*others)).alias("least")).select("id", "least.*")
