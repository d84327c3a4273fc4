"""Blocks of documents, and messages between blocks and the shards of a key space.

A document can hold more keys (windows, n-grams, words) than fit one row each
in a shuffle. So documents are grouped into blocks of a few megabytes; a block
sends each shard one packed array of its distinct keys and gets one packed
answer back. The number of blocks and shards grows with the corpus, which
keeps every group small.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = "_block"


def with_blocks(docs: DataFrame, text_col: str, size: int = 6 << 20) -> tuple[DataFrame, int]:
    """Give every row a block by the hash of its text, so that blocks hold about
    ``size`` bytes of text and there is one for each shuffle partition at least.
    Also returns the number of bits that split keys into as many shards."""
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = max(total // size + 1, least)
    others = [F.col(c) for c, kind in docs.dtypes if c != text_col and kind in ("bigint", "int")]
    return docs.withColumn(BLOCK, F.pmod(F.xxhash64(text_col, *others), F.lit(n))), (n - 1).bit_length()


def pack(values: np.ndarray) -> bytes:
    """Sorted or small integers, byte plane by byte plane, which compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def unpack(data, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(data, np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def shard_bounds(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each shard (the highest ``bits`` bits) begins in sorted 64-bit keys."""
    shards = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.empty(0, np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, shards), [len(keys)]])


def look_up(rows: DataFrame, bits: int, keys_of, table: DataFrame, copies: int = 1, kind: str = "float32") -> DataFrame:
    """Fetch the values of each block's keys from a table of any size.

    ``keys_of(block)`` gives a block's distinct keys, sorted as unsigned 64-bit
    integers. ``table`` has a row (key long, value double) for each known key.
    The answer has one row for each block and shard; ``values_of`` joins those
    of a block, NaN for unknown keys. ``copies`` of each shard share its blocks.
    ``kind`` is the type that values are sent in.
    """
    import pyarrow as pa

    def ask(block: pa.Table) -> pa.Table:
        keys = keys_of(block)
        cuts = shard_bounds(keys, bits).tolist()
        parts = [(s, a, b) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        number = block.column(BLOCK)[0].as_py()
        return pa.table({"shard": pa.array([s * copies + number % copies for s, _, _ in parts], pa.int64()),
                         "block": pa.array([number] * len(parts), pa.int64()),
                         "keys": pa.array([pack(keys[a:b]) for _, a, b in parts], pa.binary())})

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        key = known.column("key").to_numpy().view(np.uint64)
        order = np.argsort(key)
        key = np.append(key[order], np.uint64(2**64 - 1))
        value = np.append(known.column("value").to_numpy()[order], np.nan)
        out = []
        for x in asked.column("keys"):
            keys = unpack(x.as_buffer(), np.uint64)
            at = np.searchsorted(key, keys)
            out.append(np.where(key[at] == keys, value[at], np.nan).astype(kind).tobytes())
        return pa.table({"shard": asked.column("shard"), "block": asked.column("block"), "values": pa.array(out, pa.binary())})

    asked = rows.groupBy(BLOCK).applyInArrow(ask, "shard long, block long, keys binary")
    shard = F.shiftrightunsigned("key", 64 - bits) if bits else F.lit(0)
    known = table.select(F.explode(F.sequence(shard.cast("long") * copies, shard.cast("long") * copies + (copies - 1))).alias("shard"),
                         "key", F.col("value").cast("double"))
    return asked.groupBy("shard").cogroup(known.groupBy("shard")).applyInArrow(
        answer, "shard long, block long, values binary")


def values_of(answers, kind: str = "float32") -> np.ndarray:
    """The values for a block's sorted keys, from its answers."""
    return np.frombuffer(b"".join(answers.sort_by("shard").column("values").to_pylist()), kind).astype(np.float64)


def shards_for(table_rows: int, blocks: int, size: int = 1 << 18, most: int = 128) -> tuple[int, int]:
    """Bits and copies for :func:`look_up`: shards of up to ``size`` keys, each
    copy answering about ``most`` blocks. So the number of messages grows with
    that of blocks alone."""
    return max(table_rows // size, 0).bit_length(), -(-blocks // most) or 1
