"""Seeded train/test assignment that does not depend on partitioning.

Each row's draw is a function of (seed, id) only: the first 52 bits of
``md5("<seed>:<id>")`` read as a fraction in [0, 1). A row goes to the first
split whose cumulative weight exceeds its draw, so the same seed and ids give
the same assignment however the data is ordered or partitioned, and the
assignment never looks at labels or text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uniform_draw(seed: int, id_col: Column) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), id_col.cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("double") / F.lit(float(1 << 52))


def train_test_split(df: DataFrame, id_col: str = "line_id", weights: Sequence[float] = (0.7, 0.3),
                     seed: int = 0, names: Sequence[str] = ("train", "test")) -> DataFrame:
    """Add a ``split`` column naming each row's part."""
    total = float(sum(weights))
    u = uniform_draw(seed, F.col(id_col))
    expr = None
    acc = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        acc += w / total
        expr = F.when(u < acc, F.lit(name)) if expr is None else expr.when(u < acc, F.lit(name))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn("split", expr)
