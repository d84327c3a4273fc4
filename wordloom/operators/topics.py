"""Group unit vectors by their direction (spherical k-means).

A topic's centre is the direction of the sum of its members. Each pass over the
vectors moves every one to the nearest centre and sums the new members inside
its tasks; only the centres reach the driver. The same pass checks the grouping
before it, so the result is one whose members were seen to sit with the nearest
of its own centres.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Grouping:
    """Vectors belong to the nearest of ``points``; those in ``placed`` (id to
    topic) were moved to a topic that would be empty."""

    def __init__(self, points: np.ndarray, placed: dict[int, int] | None = None) -> None:
        self.points, self.placed = points, placed or {}

    def topics(self, ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        found = (vectors @ self.points.T).argmax(axis=1)
        for i in np.flatnonzero(np.isin(ids, list(self.placed))).tolist() if self.placed else ():
            found[i] = self.placed[int(ids[i])]
        return found


def _parts(batches, size: int):
    for batch in batches:
        if batch.num_rows:
            yield batch.column(0), batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _directions(sums: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(sums, axis=1, keepdims=True)
    return sums / np.where(length > 0, length, 1)


def _summed(units: DataFrame, grouping: Grouping, before: Grouping | None, centres: np.ndarray | None, slack: float):
    """Size and sum of each topic, and how many vectors lay more than ``slack``
    nearer to another of the ``centres`` of the grouping before."""
    k, size = grouping.points.shape

    def run(batches):
        count, total, astray = np.zeros(k, np.int64), np.zeros((k, size)), 0
        for ids, x in _parts(batches, size):
            ids = ids.to_numpy(zero_copy_only=False)
            topic = grouping.topics(ids, x)
            count += np.bincount(topic, minlength=k)
            np.add.at(total, topic, x)
            if before:
                near = x @ centres.T
                astray += int((near.max(axis=1) - near[np.arange(len(x)), before.topics(ids, x)] > slack).sum())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k)), pa.array(count), pa.array(np.full(k, astray)), pa.array(list(total), pa.list_(pa.float64()))],
                                         ["topic", "n", "astray", "total"])

    def add(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")  # always in the same order, so that every run gives the same sums
        total = np.array(table.column("total").to_pylist()).sum(axis=0)
        return pa.table({"topic": table.column("topic")[:1], "n": [sum(table.column("n").to_pylist())],
                         "astray": [sum(table.column("astray").to_pylist())], "total": pa.array([total], pa.list_(pa.float64()))})

    kind = "topic long, n long, astray long, total array<double>"
    rows = units.select("doc_id", "unit").mapInArrow(run, kind).withColumn("part", F.spark_partition_id()).groupBy("topic").applyInArrow(
        add, kind).orderBy("topic").collect()
    return np.array([r.n for r in rows]), np.array([r.total for r in rows]), rows[0].astray


def _fill(units: DataFrame, grouping: Grouping, count: np.ndarray, sums: np.ndarray) -> None:
    """Give each empty topic the vector that is farthest from its own centre, out of
    topics that hold others too."""
    centres, size = _directions(sums), sums.shape[1]

    def run(batches):
        for ids, x in _parts(batches, size):
            topic = grouping.topics(ids.to_numpy(zero_copy_only=False), x)
            near = np.einsum("ij,ij->i", x, centres[topic])
            yield pa.RecordBatch.from_arrays([ids, pa.array(topic), pa.array(near), pa.array(list(x), pa.list_(pa.float64()))], ["doc_id", "topic", "near", "unit"])

    for empty in np.flatnonzero(count == 0).tolist():
        shared = F.array(*(F.lit(i) for i in np.flatnonzero(count > 1).tolist()))
        row = units.select("doc_id", "unit").mapInArrow(run, "doc_id long, topic long, near double, unit array<double>").where(
            F.array_contains(shared, F.col("topic").cast("int")) & ~F.col("doc_id").isin(list(grouping.placed))).orderBy("near", "doc_id").first()
        grouping.placed[row.doc_id] = empty
        for topic, sign in ((row.topic, -1), (empty, 1)):
            count[topic] += sign
            sums[topic] += sign * np.array(row.unit)


def group_by_direction(spark: SparkSession, units: DataFrame, num_topics: int = 20, seed: int = 0, slack: float = 0.001,
                       max_astray: float = 0.002, rounds: int = 200) -> DataFrame:
    """Put every unit vector (doc_id, unit) into one of ``num_topics`` topics, or
    into as many as there are vectors if those are fewer: rows (doc_id, topic,
    similarity), the cosine with the centre of its topic.

    No topic is empty. Ends when at most ``max_astray`` of the vectors are more
    than ``slack`` nearer to the centre of another topic. ``units`` is read in
    every round: pass a written table. The same table and seed give the same
    topics; no vectors give no rows.
    """
    n = units.count()
    start = units.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(num_topics).collect()
    if not start:
        return spark.createDataFrame([], "doc_id long, topic int, similarity double")
    before, centres, grouping = None, None, Grouping(np.array([r.unit for r in start]))
    for _ in range(rounds):
        count, sums, astray = _summed(units, grouping, before, centres, slack)
        if before and astray <= max_astray * n:
            break
        _fill(units, grouping, count, sums)
        before, centres = grouping, _directions(sums)
        grouping = Grouping(centres)
    size = centres.shape[1]

    def run(batches):
        for ids, x in _parts(batches, size):
            topic = before.topics(ids.to_numpy(zero_copy_only=False), x)
            yield pa.RecordBatch.from_arrays([ids, pa.array(topic.astype(np.int32)), pa.array(np.einsum("ij,ij->i", x, centres[topic]))], ["doc_id", "topic", "similarity"])

    return units.select("doc_id", "unit").mapInArrow(run, "doc_id long, topic int, similarity double")
