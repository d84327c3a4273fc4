"""Review jobs: ingest raw review lines into a clean table, featurise,
train and evaluate the rating classifier, and score new texts.

Every function here takes a Spark session and the folder holding the input
tables (``review_lines``, ``seg_dictionary``, ``score_requests``), and
returns a DataFrame. Jobs that persist tables write below ``out_dir``
(by default a fresh folder under ``spark.checkpoint.dir``) and return what
they wrote, read back, so that later stages start from the written table
instead of recomputing its lineage.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import bayes, features, reviews, segment, split, tuning
from wordloom.session import new_output_dir
from wordloom.sources.files import read_review_files
from wordloom.sources.tables import read_table

SEED = 0
WEIGHTS = (0.7, 0.3)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_lines")


# ------------------------------------------------------------------ ingest


@dataclass
class IngestResult:
    clean: DataFrame
    rejects: DataFrame
    counts: DataFrame
    out_dir: str


def ingest_review_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> IngestResult:
    """Dedup, parse and filter raw lines; write the clean table, the rejected
    distinct lines with their reason, and a one-row count report."""
    classified = reviews.classify_distinct_lines(lines)
    classified.select("line_id", "value", "rating_raw", "text", "reason").write.mode("overwrite").parquet(
        f"{out_dir}/_classified"
    )
    staged = spark.read.parquet(f"{out_dir}/_classified")
    reviews.clean_reviews(staged).write.mode("overwrite").parquet(f"{out_dir}/clean_reviews")
    reviews.review_rejects(staged).write.mode("overwrite").parquet(f"{out_dir}/review_rejects")
    n_read = lines.select(F.count(F.lit(1))).scalar()
    staged.agg(
        F.count(F.lit(1)).alias("lines_distinct"), F.count_if(F.col("reason").isNull()).alias("lines_kept")
    ).select(n_read.alias("lines_read"), "lines_distinct", "lines_kept").write.mode("overwrite").parquet(
        f"{out_dir}/ingest_counts"
    )
    return IngestResult(
        clean=spark.read.parquet(f"{out_dir}/clean_reviews"),
        rejects=spark.read.parquet(f"{out_dir}/review_rejects"),
        counts=spark.read.parquet(f"{out_dir}/ingest_counts"),
        out_dir=out_dir,
    )


def review_lines_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean review table: one row per kept distinct line."""
    out_dir = out_dir or new_output_dir(spark, "review-ingest")
    return ingest_review_lines(spark, _lines(spark, data_dir), out_dir).clean


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean reviews as a lazy plan (not persisted)."""
    return reviews.clean_reviews(reviews.classify_distinct_lines(_lines(spark, data_dir)))


def review_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.review_scan(_lines(spark, data_dir))


def review_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.review_dedup(_lines(spark, data_dir))


def review_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.review_parse(_lines(spark, data_dir))


def review_rating_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviews rated exactly '5' (the positive set)."""
    return reviews.review_rating_filter(_lines(spark, data_dir), reviews.POSITIVE_RATINGS)


def review_polarity_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.review_polarity_union(_lines(spark, data_dir))


def review_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.review_rejects(reviews.classify_distinct_lines(_lines(spark, data_dir)))


def review_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.review_rating_profile(_lines(spark, data_dir))


def review_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.review_duplicate_lines(_lines(spark, data_dir))


def corpus_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.corpus_preview(clean_reviews(spark, data_dir))


# ------------------------------------------------------------------ features


@dataclass
class ReviewFeatures:
    examples: DataFrame  # line_id, label
    tf: DataFrame  # line_id, label, bucket, count
    idf: DataFrame  # bucket, df, n_docs, idf
    weights: DataFrame  # line_id, label, bucket, weight (non-zero)
    dictionary: segment.SegDictionary
    n_docs: int


def review_features(spark: SparkSession, clean: DataFrame, seg_dictionary: DataFrame,
                    label_col: str = "rating", num_features: int = features.NUM_FEATURES,
                    out_dir: str | None = None) -> ReviewFeatures:
    """Segment, hash and IDF-weight the clean reviews.

    IDF is fitted over all kept reviews. N counts every review, including
    those without words. The bucket counts are written once below ``out_dir``
    and every later stage (IDF, training, evaluation) reads them back.
    """
    out_dir = out_dir or new_output_dir(spark, "review-features")
    d = segment.load_dictionary(seg_dictionary)
    examples = clean.select("line_id", F.col(label_col).cast("double").alias("label"), "text")
    words = segment.segment_words(examples, d, keep=("label",))
    features.hashing_tf(words, keep=("label",), num_features=num_features).write.mode("overwrite").parquet(
        f"{out_dir}/tf")
    tf = spark.read.parquet(f"{out_dir}/tf")
    examples.select("line_id", "label").write.mode("overwrite").parquet(f"{out_dir}/examples")
    examples = spark.read.parquet(f"{out_dir}/examples")
    n_docs = examples.count()
    idf = features.bucket_idf(tf, F.lit(n_docs))
    weights = features.tfidf_weights(tf, idf).where(F.col("weight") != 0)
    return ReviewFeatures(
        examples=examples, tf=tf, idf=idf,
        weights=weights.select("line_id", "label", "bucket", "weight"), dictionary=d, n_docs=n_docs,
    )


def _features(spark: SparkSession, data_dir: str, label_col: str = "rating") -> ReviewFeatures:
    return review_features(spark, clean_reviews(spark, data_dir), read_table(spark, data_dir, "seg_dictionary"),
                           label_col=label_col)


def segment_words(spark: SparkSession, data_dir: str) -> DataFrame:
    d = segment.load_dictionary(read_table(spark, data_dir, "seg_dictionary"))
    return segment.segment_words(clean_reviews(spark, data_dir), d)


def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir).tf.select("line_id", "bucket", "count")


def review_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir).idf


def labeled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _features(spark, data_dir).weights


def train_test_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.train_test_split(clean_reviews(spark, data_dir).select("line_id"), weights=WEIGHTS, seed=SEED)


# ------------------------------------------------------------------ model


def nb_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model fitted on every labelled review, as one table."""
    f = _features(spark, data_dir)
    return bayes.nb_train(f.examples, f.weights).model_rows()


def nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for every labelled review from the model fitted on all."""
    f = _features(spark, data_dir)
    model = bayes.nb_train(f.examples, f.weights)
    return bayes.nb_predict(model, f.examples, f.weights, keep=("label",))


def nb_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return bayes.nb_accuracy(nb_predict(spark, data_dir))


@dataclass
class TrainingResult:
    report: DataFrame
    predictions: DataFrame
    out_dir: str


def evaluate_split(spark: SparkSession, f: ReviewFeatures, out_dir: str) -> TrainingResult:
    """Fit on the seeded 70% split and evaluate on the rest.

    A row's split follows from its line id alone, so feature rows are told apart
    without a join. Writes the model (class priors and per-bucket likelihoods),
    the IDF weights and the held-out predictions.
    """
    examples, weights = (split.train_test_split(rows, weights=WEIGHTS, seed=SEED) for rows in (f.examples, f.weights))
    train, test = F.col("split") == "train", F.col("split") == "test"
    model = bayes.nb_train(examples.where(train).drop("split"), weights.where(train).drop("split"))
    model.classes.write.mode("overwrite").parquet(f"{out_dir}/model_classes")
    model.theta.write.mode("overwrite").parquet(f"{out_dir}/model_theta")
    f.idf.write.mode("overwrite").parquet(f"{out_dir}/idf")
    model = bayes.NaiveBayesModel(
        classes=spark.read.parquet(f"{out_dir}/model_classes"),
        theta=spark.read.parquet(f"{out_dir}/model_theta"),
        labels=model.labels, num_features=model.num_features,
    )
    preds = bayes.nb_predict(model, examples.where(test).drop("split"), weights.where(test).drop("split"), keep=("label",))
    preds.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    preds = spark.read.parquet(f"{out_dir}/predictions")
    return TrainingResult(report=bayes.per_label_report(examples, preds), predictions=preds, out_dir=out_dir)


def train_and_evaluate(spark: SparkSession, data_dir: str, label_col: str = "rating",
                       out_dir: str | None = None) -> TrainingResult:
    """Fit and evaluate on the clean reviews. IDF is fitted on all of them."""
    return evaluate_split(spark, _features(spark, data_dir, label_col), out_dir or new_output_dir(spark, f"review-model-{label_col}"))


def review_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-label training and held-out counts with overall accuracy."""
    return train_and_evaluate(spark, data_dir, "rating").report


def polarity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`review_model_training` with label 0.0 negative / 1.0 positive."""
    clean = clean_reviews(spark, data_dir).withColumn(
        "polarity_label", F.when(F.col("polarity") == "positive", 1.0).otherwise(0.0)
    )
    f = review_features(spark, clean, read_table(spark, data_dir, "seg_dictionary"), label_col="polarity_label")
    return evaluate_split(spark, f, new_output_dir(spark, "review-model-polarity")).report


def nb_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return bayes.nb_confusion_matrix(train_and_evaluate(spark, data_dir, "rating").predictions)


def rating_model_tuning(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare settings of the rating model by five-fold cross-validation: one row
    per smoothing and minimum document frequency. The model with the best setting
    is fitted on all reviews and written."""
    out_dir = out_dir or new_output_dir(spark, "review-tuning")
    f = _features(spark, data_dir)
    return tune_rating_model(spark, f, out_dir)


def tune_rating_model(spark: SparkSession, f: ReviewFeatures, out_dir: str, **options) -> DataFrame:
    """As :func:`rating_model_tuning`, from features. Writes ``model_classes``,
    ``model_theta`` and ``idf`` below ``out_dir``; ``options`` go to
    :func:`wordloom.operators.tuning.cross_validate`."""
    found = tuning.cross_validate(f.examples, f.tf, f.idf, out_dir, **options)
    best = tuning.best_setting(found)
    if best:
        idf = f.idf.withColumn("idf", F.when(F.col("df") >= best.min_df, F.col("idf")).otherwise(0.0))
        model = bayes.nb_train(f.examples, features.tfidf_weights(f.tf, idf).where("weight != 0"), smoothing=best.smoothing)
        for name, table in (("model_classes", model.classes), ("model_theta", model.theta), ("idf", idf)):
            table.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return spark.createDataFrame([(s.smoothing, s.min_df, s.n, s.correct, s.accuracy, s is best) for s in found],
                                 "smoothing double, min_df int, n long, correct long, accuracy double, best boolean")


# ------------------------------------------------------------------ scoring new text


def score_texts(requests: DataFrame, f: ReviewFeatures, model: bayes.NaiveBayesModel,
                apply_idf: bool = True) -> DataFrame:
    """Predict a rating for each request text.

    With ``apply_idf`` the counts are weighted by the training IDF (a bucket
    no review used weighs ``ln(N + 1)``), as in training; without it the raw
    counts are scored. A text without words gets the largest prior and a
    null text a null prediction.
    """
    texts = requests.select("request_id", "text", F.col("text").isNotNull().alias("has_input"))
    words = segment.segment_words(texts, f.dictionary, id_col="request_id")
    tf = features.hashing_tf(words, id_col="request_id")
    if apply_idf:
        vals = features.tfidf_weights(tf, f.idf, default_idf=F.lit(math.log(f.n_docs + 1.0)))
    else:
        vals = tf.withColumn("weight", F.col("count").cast("double"))
    return bayes.nb_predict(model, texts.select("request_id", "has_input"), vals, id_col="request_id")


def fit_full_model(spark: SparkSession, data_dir: str) -> tuple[ReviewFeatures, bayes.NaiveBayesModel]:
    f = _features(spark, data_dir)
    return f, bayes.nb_train(f.examples, f.weights)


def classify_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score score_requests with IDF applied, consistent with training."""
    f, model = fit_full_model(spark, data_dir)
    return score_texts(read_table(spark, data_dir, "score_requests"), f, model, apply_idf=True)


def review_text_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score score_requests on raw counts, as new text is scored in the
    original application; writes and returns the predictions."""
    out_dir = out_dir or new_output_dir(spark, "review-scoring")
    f, model = fit_full_model(spark, data_dir)
    preds = score_texts(read_table(spark, data_dir, "score_requests"), f, model, apply_idf=False)
    preds.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    return spark.read.parquet(f"{out_dir}/predictions")


# ------------------------------------------------------------------ persisted scoring model


def save_scoring_model(spark: SparkSession, data_dir: str, model_dir: str) -> None:
    """Fit on all clean reviews and persist what scoring needs: the
    dictionary, the IDF table with N, and the model tables."""
    f, model = fit_full_model(spark, data_dir)
    write_scoring_model(f, model, read_table(spark, data_dir, "seg_dictionary"), model_dir)


def write_scoring_model(f: ReviewFeatures, model: bayes.NaiveBayesModel, seg_dictionary: DataFrame, model_dir: str) -> None:
    """Write a fitted model in the form that :func:`load_scoring_model` opens."""
    segment.dictionary_words(seg_dictionary).write.mode("overwrite").parquet(f"{model_dir}/dictionary")
    f.idf.write.mode("overwrite").parquet(f"{model_dir}/idf")
    model.classes.write.mode("overwrite").parquet(f"{model_dir}/classes")
    model.theta.write.mode("overwrite").parquet(f"{model_dir}/theta")


def load_scoring_model(spark: SparkSession, model_dir: str) -> tuple[ReviewFeatures, bayes.NaiveBayesModel]:
    d = segment.load_dictionary(spark.read.parquet(f"{model_dir}/dictionary"))
    idf = spark.read.parquet(f"{model_dir}/idf")
    classes = spark.read.parquet(f"{model_dir}/classes")
    n_docs = int(classes.select(F.sum("n_c")).first()[0] or 0)
    labels = sorted(r.label for r in classes.select("label").collect())
    model = bayes.NaiveBayesModel(classes=classes, theta=spark.read.parquet(f"{model_dir}/theta"), labels=labels)
    empty = spark.createDataFrame([], "line_id long, label double")
    f = ReviewFeatures(examples=empty, tf=empty, idf=idf, weights=empty, dictionary=d, n_docs=n_docs)
    return f, model


# ------------------------------------------------------------------ from files to predictions


def rate_review_files(spark: SparkSession, path: str, seg_dictionary: DataFrame, out_dir: str) -> DataFrame:
    """Train the rating model on the review files below a folder, and predict the
    rating of each review: source_file, line_no, label and prediction.

    A line that repeats counts once, where it stands first in the order of file
    names. Writes below ``out_dir``: ``lines`` as found in the files, the tables of
    :func:`ingest_review_lines`, ``model`` (which :func:`load_scoring_model` opens)
    and ``predictions``.
    """
    read_review_files(spark, path).write.mode("overwrite").parquet(f"{out_dir}/lines")
    lines = spark.read.parquet(f"{out_dir}/lines")
    f = review_features(spark, ingest_review_lines(spark, lines, out_dir).clean, seg_dictionary, out_dir=f"{out_dir}/features")
    write_scoring_model(f, bayes.nb_train(f.examples, f.weights), seg_dictionary, f"{out_dir}/model")
    _, model = load_scoring_model(spark, f"{out_dir}/model")
    found = bayes.nb_predict(model, f.examples, f.weights, keep=("label",))
    lines.select("line_id", "source_file", "line_no").join(found, "line_id").drop("line_id").write.mode("overwrite").parquet(
        f"{out_dir}/predictions")
    return spark.read.parquet(f"{out_dir}/predictions")


# ------------------------------------------------------------------ SQL statements of the review rules
# DuckDB statements over a view named review_lines; tests compare the jobs
# above with them.

_SPLIT_SQL = """
    d AS (SELECT value, min(line_id) AS line_id, count(*) AS copies FROM review_lines GROUP BY value),
    p AS (SELECT line_id, value, copies, regexp_split_to_array(value, '[ \\t\\n\\x0B\\f\\r]+') AS parts FROM d),
    f AS (SELECT line_id, value, copies, parts,
                 CASE WHEN value = '' THEN 1
                      WHEN regexp_full_match(value, '[ \\t\\n\\x0B\\f\\r]+') THEN 0
                      WHEN regexp_matches(value, '[ \\t\\n\\x0B\\f\\r]$') THEN len(parts) - 1
                      ELSE len(parts) END AS n
          FROM p)"""

REVIEW_SCAN_SQL = "SELECT line_id, source_file, line_no, value FROM review_lines"

DISTINCT_LINES_SQL = "SELECT value, min(line_id) AS line_id, count(*) AS copies FROM review_lines GROUP BY value"

DUPLICATE_LINES_SQL = """
SELECT value, count(*) AS copies, min(line_id) AS first_line_id, max(line_id) AS last_line_id,
       count(DISTINCT source_file) AS n_files
FROM review_lines GROUP BY value HAVING count(*) >= 2"""

CLEAN_REVIEWS_SQL = f"""
WITH {_SPLIT_SQL}
SELECT line_id, parts[1] AS rating_raw, CAST(parts[1] AS DOUBLE) AS rating,
       CASE WHEN parts[1] = '5' THEN 'positive' ELSE 'negative' END AS polarity, parts[2] AS text
FROM f WHERE n = 2 AND parts[1] IN ('1', '2', '3', '5')"""

POSITIVE_REVIEWS_SQL = f"""
WITH {_SPLIT_SQL}
SELECT line_id, parts[1] AS rating_raw, parts[2] AS text FROM f WHERE n = 2 AND parts[1] = '5'"""

POLARITY_UNION_SQL = f"""
WITH {_SPLIT_SQL}
SELECT line_id, parts[1] AS rating_raw,
       CASE WHEN parts[1] = '5' THEN 'positive' ELSE 'negative' END AS polarity, parts[2] AS text
FROM f WHERE n = 2 AND parts[1] IN ('1', '2', '3', '5')"""

REJECTED_LINES_SQL = f"""
WITH {_SPLIT_SQL}
SELECT line_id, value,
       CASE WHEN regexp_full_match(value, '[ \\t\\n\\x0B\\f\\r]*') THEN 'empty'
            WHEN n <> 2 THEN 'field_count' ELSE 'rating' END AS reason
FROM f WHERE NOT (n = 2 AND parts[1] IN ('1', '2', '3', '5'))"""

PREVIEW_SQL = f"""
WITH {_SPLIT_SQL}, c AS (SELECT line_id, parts[1] AS rating_raw, parts[2] AS text
                          FROM f WHERE n = 2 AND parts[1] IN ('1', '2', '3', '5'))
SELECT line_id, rating_raw, text, (SELECT count(*) FROM c) AS n_rows FROM c ORDER BY line_id LIMIT 10"""

PARSED_LINES_SQL = """
WITH p AS (SELECT line_id, value, regexp_split_to_array(value, '[ \\t\\n\\x0B\\f\\r]+') AS parts FROM review_lines),
f AS (SELECT line_id, value, parts,
             CASE WHEN value = '' THEN 1
                  WHEN regexp_full_match(value, '[ \\t\\n\\x0B\\f\\r]+') THEN 0
                  WHEN regexp_matches(value, '[ \\t\\n\\x0B\\f\\r]$') THEN len(parts) - 1
                  ELSE len(parts) END AS n
      FROM p)
SELECT line_id, n AS n_fields,
       CASE WHEN n = 2 THEN parts[1] END AS rating_raw,
       CASE WHEN n = 2 AND regexp_full_match(parts[1], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
            THEN CAST(parts[1] AS DOUBLE) END AS rating,
       CASE WHEN n = 2 THEN parts[2] END AS text,
       n = 2 AS ok
FROM f"""

RATING_PROFILE_SQL = f"""
WITH {_SPLIT_SQL}
SELECT CASE WHEN parts[1] <> '' THEN parts[1] END AS token,
       CAST(sum(CASE WHEN n = 2 THEN copies ELSE 0 END) AS BIGINT) AS n_fields_2,
       CAST(sum(copies) AS BIGINT) AS n_lines,
       count(*) AS n_distinct,
       count(*) FILTER (WHERE n = 2 AND parts[1] IN ('1', '2', '3', '5')) AS n_kept
FROM f GROUP BY 1"""

TRAIN_TEST_SPLIT_SQL = f"""
WITH {_SPLIT_SQL}
SELECT line_id,
       CASE WHEN CAST(('0x' || substr(md5('{SEED}:' || CAST(line_id AS VARCHAR)), 1, 13)) AS BIGINT) / 4503599627370496.0
                 < {WEIGHTS[0] / sum(WEIGHTS)} THEN 'train' ELSE 'test' END AS split
FROM f WHERE n = 2 AND parts[1] IN ('1', '2', '3', '5')"""
