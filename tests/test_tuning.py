import uuid

import pytest
from pyspark.sql import functions as F

from wordloom.operators import bayes, features, tuning
from wordloom.plans import reviews
from wordloom.session import shared_dir


def folder(spark):
    return f"{shared_dir(spark)}/test-tuning-{uuid.uuid4().hex[:8]}"


@pytest.fixture(scope="module")
def reviewed(spark, tiny):
    """Features of real reviews, one without words and one label that a single review has."""
    f = reviews._features(spark, tiny)
    some = f.examples.where("line_id % 3 = 0 or label = 1")
    one = some.agg(F.min("line_id")).first()[0]
    label = F.when(F.col("line_id") == one, 4.0).otherwise(F.col("label"))
    examples = some.withColumn("label", label).union(spark.createDataFrame([(-5, 5.0)], "line_id long, label double"))
    tf = f.tf.join(some.select("line_id"), "line_id", "left_semi").withColumn("label", label).select(f.tf.columns)
    out = folder(spark)
    examples.write.parquet(f"{out}/examples")
    tf.write.parquet(f"{out}/tf")
    examples, tf = spark.read.parquet(f"{out}/examples"), spark.read.parquet(f"{out}/tf")
    idf = features.bucket_idf(tf, F.lit(examples.count()))
    return reviews.ReviewFeatures(examples, tf, idf, features.tfidf_weights(tf, idf), f.dictionary, examples.count())


def test_equals_fitting_each_fold(spark, reviewed):
    f = reviewed
    settings = tuning.cross_validate(f.examples, f.tf, f.idf, folder(spark), smoothings=(0.1, 10.0), min_dfs=(0, 5), folds=2)
    assert len(settings) == 4 and {s.n for s in settings} == {f.n_docs}
    fold = tuning.fold_of("line_id", 2)
    for s in settings:
        idf = f.idf.withColumn("idf", F.when(F.col("df") >= s.min_df, F.col("idf")).otherwise(0.0))
        weights = features.tfidf_weights(f.tf, idf)
        correct = 0
        for k in range(2):
            model = bayes.nb_train(f.examples.where(fold != k), weights.where(fold != k), smoothing=s.smoothing)
            found = bayes.nb_predict(model, f.examples.where(fold == k), weights.where(fold == k), keep=("label",))
            correct += found.where("prediction = label").count()
        assert s.correct == correct, s


def test_best_setting_is_marked_and_written(spark, reviewed):
    out = folder(spark)
    rows = reviews.tune_rating_model(spark, reviewed, out, smoothings=(1.0, 0.1), min_dfs=(2, 0)).collect()
    best = [r for r in rows if r.best]
    assert len(rows) == 4 and len(best) == 1 and best[0].accuracy == max(r.accuracy for r in rows)
    ties = [(r.smoothing, r.min_df) for r in rows if r.correct == best[0].correct]
    assert (best[0].smoothing, best[0].min_df) == min(ties)
    classes = spark.read.parquet(f"{out}/model_classes")
    assert classes.agg(F.sum("n_c")).first()[0] == reviewed.n_docs


def test_no_reviews(spark, reviewed):
    f = reviewed
    settings = tuning.cross_validate(f.examples.limit(0), f.tf.limit(0), f.idf.limit(0), folder(spark))
    assert len(settings) == 12 and tuning.best_setting(settings) is None and settings[0].accuracy is None
