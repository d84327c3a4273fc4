"""Near-duplicate documents by order-sensitive MinHash.

A text is its runs of five words, each labelled with how often it has occurred
before, so that no two are equal. A sketch takes the runs with the smallest
hashes and keeps them in text order; texts that share a sketch are candidates.
Candidates are compared in full: the words that lie in common runs give their
similarity, and an alignment within a band shows whether these stand in order.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import chunks
from wordloom.llm.components import connected_components
from wordloom.session import new_output_dir
from wordloom.sources.tables import read_table

SKETCHES, SAMPLE, TILE = 16, 3, 512
_FACTORS = chunks.mix(np.arange(101, 101 + SKETCHES, dtype=np.uint64)) | np.uint64(1)
_PLACE = np.uint64(28)


def _runs(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and their bounds by text; labelled runs of words and theirs.
    A shorter text is one run."""
    data, offsets = chunks.buffers(column)
    starts = chunks.word_starts(data, offsets)
    words = chunks.hashes(data, starts, chunks.byte_table(fold=True))
    bounds = np.searchsorted(starts, offsets)
    count = np.diff(bounds)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    at = np.repeat(bounds[:-1], np.where(count, np.maximum(count - width + 1, 1), 0))
    ends = np.concatenate([[0], np.cumsum(np.where(count, np.maximum(count - width + 1, 1), 0))])
    at += np.arange(len(at)) - np.repeat(ends[:-1], np.diff(ends))
    text = np.repeat(np.arange(len(count)), np.diff(ends))
    runs = np.zeros(len(at), np.uint64)
    for j in range(width):  # words of the next text don't count
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + np.where(at + j < bounds[text + 1], padded[at + j], np.uint64(j))
    runs = chunks.mix(runs)
    order, new = chunks.groups(chunks.mix(runs + text.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)))
    earlier = np.empty(len(runs), np.uint64)
    earlier[order] = np.arange(len(runs)) - np.repeat(new, np.diff(np.append(new, len(runs))))
    return words, bounds, np.where(earlier > 0, chunks.mix(runs + earlier), runs), ends


def _sketches(runs: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """SKETCHES hashes for each text that has runs."""
    starts = ends[:-1][np.diff(ends) > 0]
    out = np.empty((len(starts), SKETCHES), np.uint64)
    place, most = np.arange(len(runs), dtype=np.uint64), np.uint64(2**64 - 1)
    for s, factor in enumerate(_FACTORS):
        value = (runs * factor) >> _PLACE << _PLACE | place
        taken = np.empty((SAMPLE, len(starts)), np.int64)
        for i in range(SAMPLE):
            least = np.minimum.reduceat(value, starts)
            taken[i] = np.where(least == most, len(runs), least & np.uint64((1 << 28) - 1))
            value[taken[i][taken[i] < len(runs)]] = most
        taken.sort(axis=0)  # text order
        picked = np.append(runs, np.uint64(0))[taken]
        key = np.full(len(starts), s, np.uint64)
        for row in picked:
            key = key * np.uint64(0x9E3779B97F4A7C15) + row
        out[:, s] = chunks.mix(key)
    return out


def _covered(at: np.ndarray, width: int) -> int:
    """How many words lie in the runs that start at these sorted places."""
    return width + int(np.minimum(np.diff(at), width).sum()) if len(at) else 0


def aligned(a: np.ndarray, b: np.ndarray, similarity: float, width: int) -> bool:
    """Whether the runs that a and b share cover at least ``similarity`` of all
    their words, and at least as many of those runs stand in the same order. Each
    run occurs once in each."""
    _, at, to = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    words = len(a) + len(b) + 2 * (width - 1)
    need = similarity / (1 + similarity) * words - 1e-9
    near = np.abs(at - to) <= words - 2 * need  # farther off, too much would be left out
    at, to = at[near], to[near]
    order = np.argsort(at)
    if min(_covered(at[order], width), _covered(np.sort(to), width)) < need:
        return False
    to = to[order]
    if (np.diff(to) > 0).all():
        return True
    tails: list[int] = []  # longest increasing subsequence
    for x in to.tolist():
        i = bisect_left(tails, x)
        tails[i : i + 1] = [x]
    return len(tails) >= similarity * len(to)


def _links(ids: list, part: np.ndarray, sketch: np.ndarray, own: int, runs: list[np.ndarray], similarity: float, width: int):
    """Links that connect all similar texts of a tile; pairs that share an
    earlier sketch are left to that one."""
    if len(ids) == 2 and (sketch[0] == sketch[1]).argmax() != own:
        return
    n, size = len(ids), np.array([len(r) for r in runs])
    common = np.zeros((n, n), np.float32)
    value, column, count = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(count > 1)
    number = np.full(len(value), -1)
    number[shared] = np.arange(len(shared))
    column, row = number[column], np.repeat(np.arange(n), size)
    row, column = row[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    step = 4096
    for a in range(0, len(shared), step):
        here = slice(*np.searchsorted(column, [a, a + step]))
        has = np.zeros((n, min(step, len(shared) - a)), np.float32)
        has[row[here], column[here] - a] = 1
        common += has @ has.T
    words = size + (width - 1)
    most = np.minimum(common * width, np.minimum(words[:, None], words))  # no more words can lie in common runs
    i, j = np.nonzero(np.triu(most * (1 + similarity) >= similarity * (words[:, None] + words) - 1e-3, 1))
    alike = common / (size[:, None] + size - common)
    if part.any():  # of a split group, this tile compares two parts
        i, j = i[part[i] != part[j]], j[part[i] != part[j]]
    first = (sketch[i] == sketch[j]).argmax(axis=1) == own
    i, j = i[first], j[first]
    root = list(range(n))

    def find(x):
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    order = np.argsort(-alike[i, j], kind="stable")
    for x, y in zip(i[order].tolist(), j[order].tolist()):
        if (a := find(x)) != (b := find(y)) and aligned(runs[x], runs[y], similarity, width):
            root[a] = b
            yield ids[x], ids[y]


def near_duplicates(docs: DataFrame, similarity: float = 0.8, width: int = 5,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are near copies: one row (id, group_id, kept)
    for each row, where ``group_id`` is the smallest id of the group and
    ``kept`` marks that document.

    Two texts are linked if the words in runs of ``width`` words that both hold
    are at least ``similarity`` of all their words, so one changed word in 14 is no
    hindrance, and as many of those runs stand in the same order; a group is what
    links connect. ASCII letter case and white space don't count. A text without
    words, or null, is a group of its own. Rows that share an id are one
    document; rows with a null id are kept and have no group. Other columns are
    ignored. A pair at the threshold is missed with a chance of about 7%,
    one with one changed word in 20 with 1%.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def sketch(batches):
        for part in chunks.slices(batches, "text"):
            words, bounds, runs, ends = _runs(part.column("text"), width)
            some = np.diff(ends) > 0
            keys = [int.from_bytes(hashlib.blake2b(words[a:b], digest_size=16).digest()[:8], "little", signed=True) if b > a else None
                    for a, b in zip(bounds.tolist(), bounds[1:].tolist())]
            sketches = _sketches(runs, ends).astype(np.int64) if some.any() else np.empty((0, SKETCHES), np.int64)
            offsets = np.concatenate([[0], np.cumsum(some)]) * SKETCHES
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(keys, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(sketches.ravel()))],
                ["id", "key", "sketches"])

    folder = new_output_dir(spark, "near-text")
    docs.mapInArrow(sketch, "id long, key long, sketches array<long>").write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")

    # Copies share all sketches, so one of each key stands for them.
    sketches.where("key is not null and id is not null").groupBy("key").agg(F.min("id").alias("first")).write.parquet(f"{folder}/firsts")
    firsts = spark.read.parquet(f"{folder}/firsts")  # read back, so that joins can split a text with many copies
    members = sketches.join(firsts.select(F.col("first").alias("id"), "key"), ["id", "key"]).select(
        "id", F.posexplode("sketches").alias("own", "sketch"))
    groups = members.groupBy("own", "sketch").count().where("count > 1")
    # A large group is split into parts, and each pair of parts is a tile.
    parts = F.ceil(F.col("count") / TILE).cast("int")
    mine = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    tiles = (members.join(groups, ["own", "sketch"]).withColumn("parts", parts).withColumn("part", mine)
             .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
             .groupBy("id").agg(F.collect_list(F.struct(
                 "own", "sketch", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))).alias("tiles")))

    def runs_of(batches):
        for part in chunks.slices(batches, "text"):
            _, _, runs, ends = _runs(part.column("text"), width)
            packed = [(runs[a:b] >> np.uint64(32)).astype("<u4").tobytes() for a, b in zip(ends.tolist(), ends[1:].tolist())]
            own = np.zeros((len(packed), SKETCHES), np.uint64)
            own[np.diff(ends) > 0] = _sketches(runs, ends)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array([x.tobytes() for x in own], pa.binary()), part.column("tiles"),
                                              pa.array(packed, pa.binary())], ["id", "sketches", "tiles", "runs"])

    kind = tiles.schema["tiles"].dataType.simpleString()
    tiled = docs.join(tiles, "id").mapInArrow(runs_of, f"id long, sketches binary, tiles {kind}, runs binary").select(
        "id", "sketches", "runs", F.explode("tiles").alias("t")).select("id", "sketches", "runs", "t.*")

    def link(batches):
        tile, rows = None, []

        def close():
            if len(rows) > 1:
                part = np.array([r["part"] if r["low"] != r["high"] else 0 for r in rows])
                yield from _links([r["id"] for r in rows], part, np.frombuffer(b"".join(r["sketches"] for r in rows), np.uint64).reshape(len(rows), -1), rows[0]["own"],
                                  [np.frombuffer(r["runs"], "<u4") for r in rows], similarity, width)

        for batch in batches:
            found = []
            for row in batch.to_pylist():
                key = row["own"], row["sketch"], row["low"], row["high"]
                if key != tile:
                    found += close()
                    tile, rows = key, []
                rows.append(row)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])
        if found := list(close()):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])

    key = ["own", "sketch", "low", "high"]
    links = tiled.repartition(*key).sortWithinPartitions(*key, "id").mapInArrow(link, "a long, b long")
    groups = connected_components(links)
    return sketches.select("id", "key").join(firsts, "key", "left").join(
        groups.select(F.col("id").alias("first"), "component"), "first", "left").select(
        F.col("id").alias(id_col), F.expr("if(id is null, null, coalesce(component, first, id))").alias("group_id")).withColumn(
        "kept", F.col(id_col).eqNullSafe(F.col("group_id")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each of the ``documents`` belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
