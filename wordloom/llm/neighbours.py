"""Nearest neighbours by randomly rotated one-bit codes.

Each vector is turned by one random rotation and keeps only the signs of its
components, packed into bits, and one correction scalar. These give an unbiased
estimate of an inner product with a known error bound. The bounds decide which
vectors are compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.llm.vectors import cosine, matrix, one_per_id, usable, usual_length
from wordloom.sources.tables import read_table


def rotation(size: int, seed: int = 11) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, and each code's inner product with
    its own vector (both of length one)."""
    turned = vectors @ turn
    turned /= np.linalg.norm(turned, axis=1, keepdims=True)
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


def estimate(queries: np.ndarray, codes: np.ndarray, own: np.ndarray, bound: float) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines of rotated unit queries with coded vectors, and the
    error of each code, which is exceeded with a chance that ``bound`` sets."""
    size = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    product = queries.astype(np.float32) @ signs.T
    product *= (1 / (np.sqrt(size) * own)).astype(np.float32)
    return product, (bound * np.sqrt(np.maximum(1 - own**2, 0) / (own**2 * max(size - 1, 1)))).astype(np.float32)


def _search(query_ids, queries, ids, vectors, codes, own, turn, k, bound, step: int = 256):
    """(query, id, score) of each query's k nearest in one block of vectors."""
    turned = queries @ turn
    turned /= np.linalg.norm(turned, axis=1, keepdims=True)
    for a in range(0, len(queries), step):
        near, error = estimate(turned[a : a + step], codes, own, bound)
        near[query_ids[a : a + step, None] == ids[None, :]] = -np.inf
        # The likeliest ones are compared first; no other can enter below the k-th of them.
        some = min(4 * k, len(ids))
        first = np.argpartition(-near, some - 1, axis=1)[:, :some]
        row = np.repeat(np.arange(len(first)), some)
        exact = cosine(queries[a + row], vectors[first.ravel()]).reshape(first.shape)
        exact[np.isneginf(np.take_along_axis(near, first, axis=1))] = -np.inf
        least = -np.sort(-exact, axis=1)[:, min(k, some) - 1]
        row, column = np.nonzero((near + error >= least[:, None]) & ~np.isneginf(near))
        missing = np.zeros(near.shape, bool)
        missing[row, column] = True
        np.put_along_axis(missing, first, exact > -np.inf, axis=1)
        row, column = np.nonzero(missing)
        score = np.concatenate([cosine(queries[a + row[i : i + 65536]], vectors[column[i : i + 65536]])
                                for i in range(0, len(row), 65536)] or [np.empty(0)])
        order = np.lexsort((ids[column], -score, row))
        row, column, score = row[order], column[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        best = place < k
        yield query_ids[a + row[best]], ids[column[best]], score[best]


def nearest(vectors: DataFrame, queries: str, k: int = 5, bound: float = 2.5, block: int = 8192,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors, by cosine, to each row for which the SQL
    condition ``queries`` holds: rows (query_id, rank, id, score).

    All rows but the query's own are candidates; equal scores go by id. Vectors
    that are null, zero, hold a null or a component that isn't finite, or have
    another length than most, take no part; of rows that share an id, the one with
    the smallest vector does. All codes are searched; a neighbour
    is missed only if its estimate is off by more than ``bound`` standard
    errors. Queries are searched in blocks against blocks of vectors, so the
    work grows with the number of queries times that of vectors. Other columns
    are ignored; an empty table gives no rows.
    """
    rows = one_per_id(vectors.where(usable(vector_col)).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.expr(queries).alias("asked")))
    size = usual_length(rows, "vector")
    rows = rows.where(F.size("vector") == size)
    turn = rotation(max(size, 1))

    def index(batches):
        for batch in batches:
            for a in range(0, batch.num_rows, block):
                part = batch.slice(a, block)
                x = matrix(part.column("vector"))
                codes, own = encode(x, turn)
                yield pa.RecordBatch.from_arrays([pa.array([v.tobytes()], pa.binary()) for v in (
                    part.column("id").to_numpy(zero_copy_only=False), x.astype(np.float64), codes, own)], ["ids", "vectors", "codes", "own"])

    def pack(batches):
        table = pa.Table.from_batches(batches)
        for a in range(0, table.num_rows, block):
            part = table.slice(a, block)
            yield pa.RecordBatch.from_arrays([pa.array([v.tobytes()], pa.binary()) for v in (
                part.column("id").to_numpy(), matrix(part.column("vector")))], ["query_ids", "queries"])

    def search(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                own, codes, x, ids, q, query_ids = (
                    np.frombuffer(batch.column(c)[i].as_buffer(), t)
                    for c, t in (("own", float), ("codes", np.uint8), ("vectors", float), ("ids", np.int64), ("queries", float), ("query_ids", np.int64)))
                for found in _search(query_ids, q.reshape(-1, size), ids, x.reshape(-1, size), codes.reshape(len(ids), -1), own, turn, k, bound):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "id", "score"])

    asked = rows.where("asked").select("id", "vector")
    blocks = asked.count() // block + 1
    # a given set of queries against all rows, one row for each block of either
    pairs = rows.select("id", "vector").mapInArrow(index, "ids binary, vectors binary, codes binary, own binary").crossJoin(
        asked.repartition(blocks).mapInArrow(pack, "query_ids binary, queries binary"))
    found = pairs.mapInArrow(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest ``embeddings`` of each whose id is divisible by 50."""
    return nearest(read_table(spark, data_dir, "embeddings"), "vec_id % 50 = 0").withColumnRenamed("id", "vec_id")
