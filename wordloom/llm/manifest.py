"""A Merkle tree over the rows of a dataset, with a proof for every row.

Each row is a leaf. The leaves of a source form a tree, and the roots of the
sources form another above them, whose root stands for the whole dataset. A
row's proof holds the digests beside its path, so anyone who knows the root can
check the row without the others.

The leaves of a source are cut into aligned blocks, and each block hashes its
own subtree. Then blocks swap roots as in a butterfly: in every round, a block
gets the roots of the subtrees beside its own from one block of each, and hashes
their common ancestor itself. After the last round every block knows all digests
above it, so nothing has to travel down the tree again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.session import new_output_dir

FANOUT = 3
#: Levels of the tree within a block, which then holds up to FANOUT**LEVELS leaves.
LEVELS = 8
PROOF = "array<struct<before:string,after:string>>"


def row_digest(fields: Sequence[str | Column]) -> Column:
    """The SHA-256 of a row's fields, in hexadecimal. A field counts as its length
    in UTF-8 bytes, a colon and its value, or as a hyphen if it is null, so that
    no two rows with different fields look alike."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, x: F.sha2(F.concat(x["before"], node, x["after"]), 256))


def _subtree(leaves: list[str], height: int) -> list[list[str]]:
    """The digests of each level, from the leaves up."""
    levels = [leaves]
    for _ in range(height):
        below = levels[-1]
        levels.append([hashlib.sha256("".join(below[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)])
    return levels


def _height(leaves: int, most: int) -> int:
    """Levels above so many leaves until one node remains, at most ``most``."""
    height = 0
    while height < most and FANOUT**height < leaves:
        height += 1
    return height


def _numbered(leaves: DataFrame, folder: str, levels: int) -> DataFrame:
    """Give each leaf its place in its tree (``place``), its block and the number
    of leaves of the tree (``total``)."""
    spark = leaves.sparkSession
    order = ["tree", "key", "leaf"]
    leaves.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")).write.parquet(f"{folder}/sorted")
    rows = spark.read.parquet(f"{folder}/sorted")
    parts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("at").alias("n"))
    tree = Window.partitionBy("tree")
    parts = parts.select("tree", "part", F.sum("n").over(tree).alias("total"), (
        F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n") - F.col("first")).alias("shift"))
    return rows.join(parts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).withColumn(
        "block", F.expr(f"place div {FANOUT**levels}")).drop("part", "at", "shift")


def _swap_roots(blocks: DataFrame, step: int) -> DataFrame:
    """One round of the butterfly. ``node`` is the root of the ``step`` blocks
    around each block; afterwards it is that of FANOUT times as many."""
    own = f"(block div {step})"
    first = f"({own} - {own} % {FANOUT})"
    beside = f"filter(sequence({first}, {first} + {FANOUT - 1}), t -> t != {own} and t * {step} < blocks)"
    # Of the blocks below another subtree, the one in the same place answers. The last subtree may have fewer.
    asked = blocks.where(f"blocks > {step}").select("tree", "block", "blocks", F.explode(F.expr(beside)).alias("other")).select(
        "tree", "block", "other", F.expr(f"other * {step} + block % {step} % least({step}, blocks - other * {step})").alias("sender"))
    sent = blocks.select("tree", F.col("block").alias("sender"), F.col("node").alias("sent"))
    got = asked.join(sent, ["tree", "sender"]).groupBy("tree", "block").agg(F.sort_array(F.collect_list(F.struct("other", "sent"))).alias("got"))

    def joined(condition: str) -> Column:
        return F.expr(f"array_join(transform(filter(coalesce(got, array()), x -> x.other {condition} {own}), x -> x.sent), '')")

    level = F.struct(joined("<").alias("before"), joined(">").alias("after"))
    more = F.col("blocks") > step
    return blocks.join(got, ["tree", "block"], "left").withColumn("level", level).select(
        "tree", "block", "blocks",
        F.when(more, F.sha2(F.concat("level.before", "node", "level.after"), 256)).otherwise(F.col("node")).alias("node"),
        F.when(more, F.concat("proof", F.array("level"))).otherwise(F.col("proof")).alias("proof"))


def _trees(leaves: DataFrame, folder: str, levels: int, joined: bool) -> DataFrame:
    """Build a tree for each value of ``tree`` over its leaves (key, leaf), and
    with ``joined`` another over the roots. Adds subroot, root and proof."""
    spark = leaves.sparkSession
    rows = _numbered(leaves, folder, levels)

    def root(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        total = table.column("total")[0].as_py()
        top = _subtree(table.column("leaf").to_pylist(), _height(total, levels))[-1]
        return pa.table({"tree": table.column("tree")[:1], "block": table.column("block")[:1],
                         "blocks": pa.array([-(-total // FANOUT**levels)], pa.int64()), "node": pa.array(top, pa.string())})

    blocks = rows.select("tree", "block", "place", "total", "leaf").groupBy("tree", "block").applyInArrow(
        root, "tree string, block long, blocks long, node string").withColumn("proof", F.array().cast(PROOF))
    blocks.write.parquet(f"{folder}/blocks")
    blocks, step = spark.read.parquet(f"{folder}/blocks"), 1
    most = blocks.agg(F.max("blocks")).first()[0] or 0
    while step < most:
        _swap_roots(blocks, step).write.parquet(f"{folder}/blocks-{step}")
        blocks, step = spark.read.parquet(f"{folder}/blocks-{step}"), step * FANOUT
    blocks = blocks.select("tree", "block", F.col("node").alias("subroot"), F.col("node").alias("root"), "proof")
    if joined:
        above = _trees(blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("leaf")),
                       f"{folder}/above", levels, False)
        blocks = blocks.drop("root").join(above.select(F.col("key").alias("tree"), "root", F.col("proof").alias("more")), "tree").select(
            "tree", "block", "subroot", "root", F.concat("proof", "more").alias("proof"))

    names = leaves.columns

    def prove(table: pa.Table, own: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        upper = own.column("proof")[0].as_py()
        below = _subtree(table.column("leaf").to_pylist(), _height(table.column("total")[0].as_py(), levels))[:-1]
        before, after, index, leaf = [], [], [], np.arange(len(table))
        for height, nodes in enumerate(below):
            index.append(len(before) + leaf // FANOUT**height)
            for i in range(len(nodes)):
                start = i - i % FANOUT
                before.append("".join(nodes[start:i]))
                after.append("".join(nodes[i + 1 : start + FANOUT]))
        for x in upper:
            index.append(np.full(len(leaf), len(before)))
            before.append(x["before"])
            after.append(x["after"])
        at = pa.array(np.stack(index, axis=1).ravel() if index else np.empty(0, np.int64))
        path = pa.StructArray.from_arrays([pa.array(before, pa.string()).take(at), pa.array(after, pa.string()).take(at)], ["before", "after"])
        proof = pa.ListArray.from_arrays(pa.array(np.arange(len(leaf) + 1) * len(index), pa.int32()), path)
        same = [pa.array([own.column(c)[0].as_py()] * len(leaf), pa.string()) for c in ("subroot", "root")]
        out = table.select(names)
        for name, column in zip(("subroot", "root", "proof"), (*same, proof)):
            out = out.append_column(name, column)
        return out

    schema = leaves.withColumns({"subroot": F.lit("x"), "root": F.lit("x"), "proof": F.lit(None).cast(PROOF)}).schema
    return rows.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(prove, schema)


def merkle_manifest(docs: DataFrame, fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), id_col: str = "doc_id",
                    source_col: str = "source", keep: Sequence[str] = (), levels: int = LEVELS) -> DataFrame:
    """One row for each row of ``docs``: its id, source and the columns in
    ``keep``, then leaf (:func:`row_digest` of ``fields``), subroot (of its
    source), root (of the dataset) and proof.

    Within a source, leaves are ordered by id; sources are ordered by name, in
    bytes. Up to three consecutive nodes have a common parent, the digest of
    theirs in a row, until one node remains. ``proof`` holds the digests before and
    after the node on each level, from the leaf up; :func:`folded_root` folds it.

    A null id or source comes first. Rows that share an id are ordered by their
    leaves, so the order of the input changes nothing, and repeated rows are
    leaves of their own. An empty table gives no rows. Columns that aren't named
    are left out.
    """
    folder = new_output_dir(docs.sparkSession, "manifest")
    # An equals sign before each name keeps null apart from all of them, and first.
    source = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    docs.select(F.struct(id_col, source_col, *keep).alias("row"), source.alias("tree"), F.col(id_col).alias("key"),
                row_digest(fields).alias("leaf")).write.parquet(f"{folder}/leaves")
    leaves = docs.sparkSession.read.parquet(f"{folder}/leaves")
    return _trees(leaves, folder, levels, True).select("row.*", "leaf", "subroot", "root", "proof")
