"""Near-duplicate embeddings by products of int8 tiles.

Vectors of one label are compared in tiles. Their components are rounded to
eight bits, and the length of each vector's rounding error is kept, which
bounds the error of every product. Only pairs that the bound leaves open are
computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.components import connected_components
from wordloom.llm.vectors import cosine, matrix, one_per_id, usable
from wordloom.session import new_output_dir
from wordloom.sources.tables import read_table


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 components, the scale of each vector, and its error: the distance
    between the unit vector and what its components stand for."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.abs(unit).max(axis=1) / 127
    small = np.rint(unit / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(unit - small * scale[:, None], axis=1)


def linked(a: np.ndarray, b: np.ndarray, threshold: float, step: int = 1024):
    """Positions (i, j) of all rows of a and b with a cosine of ``threshold`` or more."""
    (qa, sa, ea), (qb, sb, eb) = quantised(a), quantised(b)
    qb = qb.astype(np.float32).T  # sums of products of int8 are exact in single precision up to 1,040 components
    for at in range(0, len(a), step):
        product = (qa[at : at + step].astype(np.float32) @ qb) * sa[at : at + step, None] * sb
        error = ea[at : at + step, None] * (1 + eb) + eb + 1e-6
        i, j = np.nonzero(product + error >= threshold)
        sure = product[i, j] - error[i, j] >= threshold
        for c in range(0, len(i), 1 << 16):
            part = slice(c, c + (1 << 16))
            open_ = np.flatnonzero(~sure[part]) + c
            sure[open_] = cosine(a[at + i[open_]], b[j[open_]]) >= threshold
        yield at + i[sure], j[sure]


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, tile: int = 2048,
                           id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is ``threshold`` or more: rows
    (id, n_links, component_id, kept) for all vectors.

    ``component_id`` is the smallest id that links lead to, and ``kept`` marks
    that vector. Vectors that are null, zero, or hold a null or a component that
    isn't finite link with nothing, nor do those without a label or of different
    lengths. Of rows that share an id, the one with the smallest label and vector is used; rows with a null id are left
    out. All pairs of a label are compared, ``tile`` vectors with as many others
    in each task, however large the label.
    """
    rows = one_per_id(vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")))
    sound = rows.where(usable("vector") & F.col("label").isNotNull()).withColumn("size", F.size("vector"))
    parts = sound.groupBy("label", "size").agg(F.ceil(F.count("id") / tile).cast("int").alias("parts"))
    tiles = (sound.join(parts, ["label", "size"])
             .withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
             .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
             .select("id", "vector", "label", "size", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")))

    def link(table: pa.Table) -> pa.Table:
        ids, part = table.column("id").to_numpy(), table.column("part").to_numpy()
        x = matrix(table.column("vector"))
        first, second = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        low, high = np.flatnonzero(part == first), np.flatnonzero(part == second)
        links, root, ends = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
        for i, j in linked(x[low], x[high], threshold):
            i, j = low[i], high[j]
            i, j = i[i != j], j[i != j]
            links += np.bincount(i, minlength=len(ids))
            if first != second:
                links += np.bincount(j, minlength=len(ids))
            ends.append((i, j))
        if ends:
            i, j = (np.concatenate(e) for e in zip(*ends))
            while (root[i] != root[j]).any():  # the smallest position spreads along the links
                np.minimum.at(root, i, root[j])
                np.minimum.at(root, j, root[i])
                root = root[root]
        some = np.flatnonzero(links)
        return pa.table({"id": pa.array(ids[some]), "n": pa.array(links[some]), "other": pa.array(ids[root[some]])})

    folder = new_output_dir(vectors.sparkSession, "near-vectors")
    tiles.groupBy("label", "size", "low", "high").applyInArrow(link, "id long, n long, other long").write.parquet(folder)
    found = vectors.sparkSession.read.parquet(folder)
    components = connected_components(found.where("id != other").select(F.col("id").alias("a"), F.col("other").alias("b")))
    return rows.select("id").join(found.groupBy("id").agg(F.sum("n").alias("n")), "id", "left").join(components, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all ``embeddings`` with a cosine of 0.93 or more
    to another of their label."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
