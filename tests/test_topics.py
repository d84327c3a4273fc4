import uuid

import numpy as np
import pytest

from wordloom.operators import topics
from wordloom.session import shared_dir


def written(spark, vectors):
    path = f"{shared_dir(spark)}/test-topics-{uuid.uuid4().hex[:8]}"
    rows = [(i * 3, (v / np.linalg.norm(v)).tolist()) for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "doc_id long, unit array<double>").repartition(3).write.parquet(path)
    return spark.read.parquet(path), np.array([u for _, u in rows])


def checked(found, units, k):
    """Every vector has one topic, none is empty, and similarities are those with
    the centres. Returns the share that lies nearer to another centre."""
    found = sorted((r.doc_id, r.topic, r.similarity) for r in found.collect())
    assert [i for i, *_ in found] == [3 * i for i in range(len(units))]
    topic = np.array([t for _, t, _ in found])
    assert set(topic) == set(range(k))
    centres = np.array([units[topic == t].sum(axis=0) for t in range(k)])
    near = units @ (centres / np.linalg.norm(centres, axis=1, keepdims=True)).T
    own = near[np.arange(len(units)), topic]
    assert own == pytest.approx([s for *_, s in found], abs=1e-9)
    return (near.max(axis=1) - own > 0.001).mean()


def test_members_sit_with_the_nearest_centre(spark):
    rng = np.random.default_rng(1)
    middle = rng.standard_normal((9, 12))
    units, x = written(spark, middle[rng.integers(9, size=1200)] + 0.6 * rng.standard_normal((1200, 12)))
    found = topics.group_by_direction(spark, units, 9)
    assert checked(found, x, 9) <= 0.01
    assert sorted(found.collect()) == sorted(topics.group_by_direction(spark, units, 9).collect())


def test_equal_vectors_fill_all_topics(spark):
    units, x = written(spark, np.array([[1.0, 2.0]] * 8 + [[2.0, -1.0]] * 2))
    checked(topics.group_by_direction(spark, units, 5), x, 5)


def test_few_and_no_vectors(spark):
    units, x = written(spark, np.eye(3))
    assert checked(topics.group_by_direction(spark, units, 20), x, 3) == 0
    assert topics.group_by_direction(spark, units.limit(0), 20).count() == 0
