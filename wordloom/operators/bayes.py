"""Multinomial Naive Bayes over long-form features, with real labels.

The model is two small tables:

* ``(label, log_prior, log_unseen)``: one row per class, where
  ``log_unseen = ln(λ / (W_c + D·λ))`` is the likelihood of a feature the class
  never saw (D counts empty features too);
* ``(label, bucket, log_theta)``: one row per class and seen feature.

Scoring rewrites ``Σ_t x_t·θ_ct`` as ``log_unseen_c·Σ_t x_t + Σ_seen x_t·(θ_ct −
log_unseen_c)``, so each feature row joins one row holding an array of
per-class deltas, and the per-class sums are plain ``sum`` aggregates with
map-side combine. The class count is bounded and known after training.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.operators.features import NUM_FEATURES, smoothed_idf


@dataclass
class NaiveBayesModel:
    classes: DataFrame  # label, n_c, log_prior, w_c, log_unseen
    theta: DataFrame  # label, bucket, w_ct, log_theta
    labels: list[float]  # sorted class labels (bounded by the class count)
    num_features: int = NUM_FEATURES

    def model_rows(self) -> DataFrame:
        """The model as one table: a row per label and seen bucket, plus a row
        per label with a null bucket holding the unseen likelihood."""
        seen = self.theta.join(self.classes.select("label", "log_prior"), "label").select(
            "label", "bucket", "log_prior", "log_theta"
        )
        unseen = self.classes.select(
            "label", F.lit(None).cast("int").alias("bucket"), "log_prior",
            F.col("log_unseen").alias("log_theta"),
        )
        return seen.unionByName(unseen)


def nb_train(examples: DataFrame, features: DataFrame, smoothing: float = 1.0,
             num_features: int = NUM_FEATURES, id_col: str = "line_id") -> NaiveBayesModel:
    """Fit the model.

    ``examples`` has one row per labelled example (``id_col``, ``label``),
    including those without features; ``features`` has
    (``id_col``, ``label``, ``bucket``, ``weight``).
    """
    return nb_fit(examples.groupBy("label").agg(F.count(F.lit(1)).alias("n_c")),
                  features.groupBy("label", "bucket").agg(F.sum("weight").alias("w_ct")), smoothing, num_features)


def nb_fit(counts: DataFrame, w_ct: DataFrame, smoothing: float = 1.0, num_features: int = NUM_FEATURES) -> NaiveBayesModel:
    """The model from sums alone: examples per label (label, n_c), and weights per
    label and bucket (label, bucket, w_ct)."""
    lam = float(smoothing)
    labels = sorted(r.label for r in counts.select("label").collect())
    n_classes = len(labels)
    w_c = w_ct.groupBy("label").agg(F.sum("w_ct").alias("w_c"))
    n_total = counts.select(F.sum("n_c")).scalar()
    classes = (
        counts.join(w_c, "label", "left")
        .withColumn("w_c", F.coalesce(F.col("w_c"), F.lit(0.0)))
        .withColumn("log_prior", F.log((F.col("n_c") + lam) / (n_total + F.lit(n_classes * lam))))
        .withColumn("log_unseen", F.log(F.lit(lam) / (F.col("w_c") + F.lit(num_features * lam))))
    )
    theta = (
        w_ct.where(F.col("w_ct") > 0)
        .join(F.broadcast(classes.select("label", "w_c")), "label")
        .withColumn("log_theta", F.log((F.col("w_ct") + lam) / (F.col("w_c") + F.lit(num_features * lam))))
        .select("label", "bucket", "w_ct", "log_theta")
    )
    return NaiveBayesModel(classes=classes, theta=theta, labels=labels, num_features=num_features)


def _argmax_label(scores: list[Column], labels: list[float]) -> Column:
    """Label with the highest score; ties go to the smaller label."""
    best_s, best_l = scores[0], F.lit(labels[0])
    for s, lab in zip(scores[1:], labels[1:]):
        better = s > best_s
        best_l = F.when(better, F.lit(lab)).otherwise(best_l)
        best_s = F.when(better, s).otherwise(best_s)
    return best_l.cast("double")


def nb_predict(model: NaiveBayesModel, examples: DataFrame, features: DataFrame,
               id_col: str = "line_id", value_col: str = "weight",
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Predict every example; one row per example with ``prediction``.

    An example without features gets the label with the largest prior. Rows
    of ``examples`` whose prediction should be null (such as a null text) can
    be marked by a null ``has_input`` column.
    """
    labels = model.labels
    if not labels:
        return examples.select(id_col, *keep, F.lit(None).cast("double").alias("prediction"))
    deltas = model.theta.join(F.broadcast(model.classes.select("label", "log_unseen")), "label").select(
        "bucket", "label", (F.col("log_theta") - F.col("log_unseen")).alias("delta")
    )
    pivot = deltas.groupBy("bucket").agg(
        *[F.max(F.when(F.col("label") == lab, F.col("delta"))).alias(f"d{i}") for i, lab in enumerate(labels)]
    )
    per_feature = features.select(id_col, "bucket", F.col(value_col).alias("x")).join(pivot, "bucket", "left")
    sums = per_feature.groupBy(id_col).agg(
        F.sum("x").alias("x_total"),
        *[F.sum(F.col("x") * F.coalesce(F.col(f"d{i}"), F.lit(0.0))).alias(f"s{i}") for i in range(len(labels))],
    )
    cls = {r.label: r for r in model.classes.select("label", "log_prior", "log_unseen").collect()}
    scored = examples.join(sums, id_col, "left")
    scores = [
        F.lit(cls[lab].log_prior)
        + F.coalesce(F.col("x_total"), F.lit(0.0)) * F.lit(cls[lab].log_unseen)
        + F.coalesce(F.col(f"s{i}"), F.lit(0.0))
        for i, lab in enumerate(labels)
    ]
    pred = _argmax_label(scores, labels)
    if "has_input" in examples.columns:
        pred = F.when(F.col("has_input"), pred)
    return scored.select(id_col, *keep, pred.alias("prediction"))


# ---------------------------------------------------------------- models that grow


def example_totals(examples: DataFrame, tf: DataFrame) -> DataFrame:
    """What a model needs to know of some examples, in a form that can be added
    up: per label and bucket, in how many examples the bucket occurs (``n``) and
    how often in all (``total``). A null bucket counts the examples themselves.

    Weights aren't part of it, as the IDF of a bucket changes with every example.
    """
    own = tf.groupBy("label", "bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("count").alias("total"))
    return own.unionByName(examples.groupBy("label").agg(F.count(F.lit(1)).alias("n")).select(
        "label", F.lit(None).cast("int").alias("bucket"), "n", F.lit(0).cast("long").alias("total")))


def add_totals(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b).groupBy("label", "bucket").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def nb_from_totals(totals: DataFrame, smoothing: float = 1.0, num_features: int = NUM_FEATURES) -> NaiveBayesModel:
    """The model that :func:`nb_train` fits on the TF-IDF weights of all examples
    in ``totals``, each weighted by the IDF of them all."""
    counts = totals.where("bucket is null").select("label", F.col("n").alias("n_c"))
    n_docs = counts.agg(F.sum("n_c")).first()[0] or 0
    seen = totals.where("bucket is not null")
    idf = seen.groupBy("bucket").agg(F.sum("n").alias("df")).select("bucket", smoothed_idf(F.lit(n_docs), F.col("df")).alias("idf"))
    return nb_fit(counts, seen.join(idf, "bucket").select("label", "bucket", (F.col("total") * F.col("idf")).alias("w_ct")), smoothing, num_features)


def nb_accuracy(predictions: DataFrame) -> DataFrame:
    """One row: n, correct and correct / n (null when n is 0)."""
    return predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("n").cast("double")))


def nb_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Counts per (label, prediction) pair that occurs."""
    return predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))


def per_label_report(split: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per label: training rows, test rows, correct test rows, and the overall
    test accuracy repeated on every row (null without test rows)."""
    sizes = split.groupBy("label").agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
    )
    correct = predictions.groupBy("label").agg(
        F.count_if(F.col("prediction") == F.col("label")).alias("correct")
    )
    overall = predictions.select(
        F.try_divide(
            F.count_if(F.col("prediction") == F.col("label")).cast("double"),
            F.count(F.lit(1)).cast("double"),
        )
    ).scalar()
    return sizes.join(correct, "label", "left").select(
        "label", "n_train", "n_test",
        F.coalesce(F.col("correct"), F.lit(0)).cast("long").alias("correct"),
        overall.alias("accuracy"),
    )
