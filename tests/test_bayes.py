import math

import numpy as np
import pytest

from wordloom.operators import bayes, split


def test_naive_bayes_small_case(spark):
    # Labels 1, 2, 3, 5 over D = 4 features; counts as weights.
    rows = [(1, 1.0, [2, 0, 0, 0]), (2, 2.0, [0, 2, 0, 0]), (3, 3.0, [0, 0, 2, 0]),
            (4, 5.0, [0, 0, 0, 2]), (5, 5.0, [0, 0, 1, 2])]
    examples = spark.createDataFrame([(i, lab) for i, lab, _ in rows], "line_id long, label double")
    feats = spark.createDataFrame(
        [(i, lab, b, float(v)) for i, lab, vec in rows for b, v in enumerate(vec) if v],
        "line_id long, label double, bucket int, weight double",
    )
    model = bayes.nb_train(examples, feats, num_features=4)
    cls = {r.label: r for r in model.classes.collect()}
    assert math.isclose(math.exp(cls[1.0].log_prior), 2 / 9)
    assert math.isclose(math.exp(cls[5.0].log_prior), 3 / 9)
    theta5 = {r.bucket: math.exp(r.log_theta) for r in model.theta.where("label = 5").collect()}
    assert math.isclose(theta5[2], 2 / 9) and math.isclose(theta5[3], 5 / 9)
    assert math.isclose(math.exp(cls[5.0].log_unseen), 1 / 9)
    preds = {r.line_id: r.prediction for r in bayes.nb_predict(model, examples, feats).collect()}
    assert [preds[i] for i in range(1, 6)] == [1.0, 2.0, 3.0, 5.0, 5.0]
    rows_all = model.model_rows().collect()
    assert sum(1 for r in rows_all if r.bucket is None) == 4


def test_predict_matches_numpy(spark):
    rng = np.random.default_rng(3)
    d, n = 16, 120
    labels = rng.choice([1.0, 2.0, 3.0, 5.0], size=n)
    x = rng.poisson(0.6, size=(n, d)).astype(float) * rng.random((n, d))
    examples = spark.createDataFrame([(i, float(labels[i])) for i in range(n)], "line_id long, label double")
    feats = spark.createDataFrame(
        [(i, float(labels[i]), j, float(x[i, j])) for i in range(n) for j in range(d) if x[i, j] > 0],
        "line_id long, label double, bucket int, weight double",
    )
    model = bayes.nb_train(examples, feats, num_features=d)
    classes = sorted(set(labels))
    prior = np.array([np.log((np.sum(labels == c) + 1) / (n + len(classes))) for c in classes])
    w = np.array([x[labels == c].sum(axis=0) for c in classes])
    theta = np.log((w + 1) / (w.sum(axis=1, keepdims=True) + d))
    scores = prior + x @ theta.T
    expect = np.array(classes)[np.argmax(scores, axis=1)]
    got = {r.line_id: r.prediction for r in bayes.nb_predict(model, examples, feats).collect()}
    assert all(got[i] == expect[i] for i in range(n))
    acc = bayes.nb_accuracy(bayes.nb_predict(model, examples, feats, keep=("label",))).first()
    assert acc.n == n and acc.accuracy == pytest.approx(np.mean(expect == labels))


def test_empty_predictions_accuracy_is_null(spark):
    empty = spark.createDataFrame([], "line_id long, label double, prediction double")
    r = bayes.nb_accuracy(empty).first()
    assert r.n == 0 and r.accuracy is None


def test_split_is_seeded_and_partition_free(spark):
    n = 5000
    df = spark.range(n).withColumnRenamed("id", "line_id")
    a = {r.line_id: r.split for r in split.train_test_split(df.repartition(7)).collect()}
    b = {r.line_id: r.split for r in split.train_test_split(df.repartition(2).orderBy("line_id")).collect()}
    assert a == b and len(a) == n
    share = sum(1 for v in a.values() if v == "train") / n
    assert abs(share - 0.7) <= 3 * math.sqrt(0.21 / n)
    c = {r.line_id: r.split for r in split.train_test_split(df, seed=1).collect()}
    assert c != a


def test_scoring_new_texts(spark):
    from wordloom.plans.reviews import review_features, score_texts

    # Made-up clean reviews and requests.
    clean = spark.createDataFrame(
        [(1, "5", 5.0, "positive", "好看好看"), (2, "5", 5.0, "positive", "很好看"), (3, "5", 5.0, "positive", "好看"),
         (4, "1", 1.0, "negative", "难看"), (5, "1", 1.0, "negative", "太难看")],
        "line_id long, rating_raw string, rating double, polarity string, text string")
    words = spark.createDataFrame([("好看",), ("难看",)], "word string")
    f = review_features(spark, clean, words)
    model = bayes.nb_train(f.examples, f.weights)
    reqs = spark.createDataFrame(
        [(1, None), (2, ""), (3, "   "), (4, "难看难看"), (5, " 难看难看 "), (6, "好看"), (7, "OK!")],
        "request_id long, text string")
    for apply_idf in (True, False):
        got = {r.request_id: r.prediction for r in score_texts(reqs, f, model, apply_idf=apply_idf).collect()}
        assert got[1] is None
        assert got[2] == got[3] == 5.0  # no words: the largest prior
        assert got[4] == got[5] == 1.0
        assert got[6] == 5.0
        assert got[7] in (1.0, 5.0)


def test_evaluation_holds_out_the_other_part_of_the_split(spark):
    from wordloom.plans.reviews import evaluate_split, review_features
    from wordloom.session import new_output_dir

    # Made-up reviews whose words tell their rating.
    clean = spark.createDataFrame([(i, 5.0, "好看") if i % 2 else (i, 1.0, "难看") for i in range(60)],
                                  "line_id long, rating double, text string")
    f = review_features(spark, clean, spark.createDataFrame([("好看",), ("难看",)], "word string"))
    assert all(r.df == 30 and r.idf == pytest.approx(math.log(61 / 31)) for r in f.idf.collect())
    assert all(r.weight == pytest.approx(math.log(61 / 31)) for r in f.weights.collect())
    found = evaluate_split(spark, f, new_output_dir(spark, "test-evaluation")).predictions.collect()
    held_out = split.train_test_split(clean, weights=(0.7, 0.3), seed=0).where("split = 'test'").collect()
    assert {r.line_id for r in found} == {r.line_id for r in held_out}
    assert all(r.prediction == r.label for r in found)
