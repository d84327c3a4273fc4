"""Choose a rating model's settings by cross-validation, without fitting one model
for each setting and fold.

Word counts are summed once per fold. What the other folds hold of a word is the
total less the fold's own part, so the likelihoods of all folds and settings
come from one small table, and one pass over the features scores every example
under every setting.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.operators.features import NUM_FEATURES
from wordloom.operators.split import uniform_draw


@dataclass(frozen=True)
class Setting:
    smoothing: float
    min_df: int
    n: int
    correct: int

    @property
    def accuracy(self) -> float | None:
        return self.correct / self.n if self.n else None


def fold_of(id_col: str, folds: int, seed: int = 0):
    """A fold from 0 for each row, by its id alone."""
    return F.floor(uniform_draw(seed, F.col(id_col)) * folds).cast("int")


def cross_validate(examples: DataFrame, tf: DataFrame, idf: DataFrame, folder: str, smoothings: Sequence[float] = (0.01, 0.1, 1.0, 10.0),
                   min_dfs: Sequence[int] = (0, 2, 5), folds: int = 5, num_features: int = NUM_FEATURES, id_col: str = "line_id") -> list[Setting]:
    """How many examples each setting predicts right from the other folds.

    ``examples`` has (id, label), ``tf`` (id, label, bucket, count) and ``idf``
    (bucket, df, idf), fitted on all examples. A bucket that fewer than ``min_df``
    examples hold has IDF 0. The sums of each fold are written below ``folder``.
    """
    spark, fold = examples.sparkSession, fold_of(id_col, folds)
    sizes = {(r.fold, r.label): r["count"] for r in examples.groupBy(fold.alias("fold"), "label").count().collect()}
    labels, n = sorted({label for _, label in sizes}), sum(sizes.values())
    if not n:
        return [Setting(lam, m, 0, 0) for m in min_dfs for lam in smoothings]
    rows = tf.join(idf.select("bucket", "df", "idf"), "bucket").withColumn("fold", fold)
    rows.groupBy("bucket", "df", "idf", "fold").agg(
        *(F.sum(F.when(F.col("label") == x, F.col("count")).otherwise(0)).alias(f"n{i}") for i, x in enumerate(labels))).write.parquet(f"{folder}/folds")
    own = spark.read.parquet(f"{folder}/folds")

    # The weight of each label in the other folds: by fold for each minimum, and by bucket.
    part = {r.fold: r for r in own.groupBy("fold").agg(*(
        F.sum(F.when(F.col("df") >= m, F.col(f"n{i}") * F.col("idf")).otherwise(0.0)).alias(f"w{m}_{i}")
        for m in min_dfs for i in range(len(labels)))).collect()}
    total = own.groupBy("bucket").agg(*(F.sum(f"n{i}").alias(f"t{i}") for i in range(len(labels))))
    likely = own.join(total, "bucket").select("fold", "bucket", *(
        F.log((F.col(f"t{i}") - F.col(f"n{i}")) * F.col("idf") + lam).alias(f"log{k}_{i}")
        for k, lam in enumerate(smoothings) for i in range(len(labels))))

    x = F.col("count") * F.col("idf")
    sums = rows.join(likely, ["fold", "bucket"]).groupBy(id_col).agg(
        *(F.sum(F.when(F.col("df") >= m, x).otherwise(0.0)).alias(f"x{m}") for m in min_dfs),
        *(F.sum(F.when(F.col("df") >= m, x * F.col(f"log{k}_{i}")).otherwise(0.0)).alias(f"s{m}_{k}_{i}")
          for m in min_dfs for k in range(len(smoothings)) for i in range(len(labels))))

    def by_fold(value) -> F.Column:
        return F.element_at(F.array(*(F.lit(float(value(f))) for f in range(folds))), F.col("fold") + 1)

    def others(f: int, label: float) -> int:
        return sum(n for (g, x), n in sizes.items() if g != f and x == label)

    def prior(f: int, label: float, lam: float) -> float:
        counts = [others(f, x) for x in labels]
        # A label that only this fold has can't be learned from the others.
        return math.log((others(f, label) + lam) / (sum(counts) + lam * sum(n > 0 for n in counts))) if others(f, label) else -math.inf

    def weight(f: int, m: int, i: int) -> float:
        return sum(r[f"w{m}_{i}"] for g, r in part.items() if g != f)

    right = []
    for m in min_dfs:
        for k, lam in enumerate(smoothings):
            scores = [by_fold(lambda f: prior(f, label, lam)) + F.coalesce(F.col(f"s{m}_{k}_{i}"), F.lit(0.0))
                      - F.coalesce(F.col(f"x{m}"), F.lit(0.0)) * by_fold(lambda f: math.log(weight(f, m, i) + num_features * lam))
                      for i, label in enumerate(labels)]
            # The highest score, ties to the smaller label.
            best = F.array_max(F.array(*(F.struct(s.alias("score"), F.lit(-label).alias("label")) for s, label in zip(scores, labels))))
            right.append((lam, m, F.count_if(-best["label"] == F.col("label"))))
    found = examples.withColumn("fold", fold).join(sums, id_col, "left").agg(*(c.alias(f"c{j}") for j, (*_, c) in enumerate(right))).first()
    return [Setting(lam, m, n, found[j]) for j, (lam, m, _) in enumerate(right)]


def best_setting(settings: Sequence[Setting]) -> Setting | None:
    """The one with the highest accuracy, ties to less smoothing, then to the
    smaller minimum; none without examples."""
    return min((s for s in settings if s.n), key=lambda s: (-s.correct, s.smoothing, s.min_df), default=None)
