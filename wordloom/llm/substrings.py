"""Remove passages that repeat an earlier passage of the corpus.

Every window of a fixed number of words is hashed (Rabin-Karp). Shards of the
hash space find the first place of each window in the whole corpus; all later
windows are marked, and overlapping marks merge into maximal intervals.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import chunks
from wordloom.llm.blocks import BLOCK, pack, shard_bounds, unpack, with_blocks
from wordloom.sources.tables import read_table


class _Windows:
    """The hashed windows of a block's documents, in the order of their ids."""

    def __init__(self, table: pa.Table, id_col: str, text_col: str, width: int) -> None:
        self.table = table.take(pc.sort_indices(table, [(id_col, "ascending"), (text_col, "ascending")]))
        data, offsets = chunks.buffers(self.table.column(text_col))
        starts = chunks.word_starts(data, offsets)
        self.words = np.searchsorted(starts, offsets)  # where each document's words begin
        hashed = chunks.windows(chunks.hashes(data, starts, chunks.byte_table()), width)
        last = np.repeat(self.words[1:], np.diff(self.words))[: len(hashed)]
        self.at = np.flatnonzero(np.arange(len(hashed)) + width <= last)  # windows within one document
        self.order, self.new = chunks.groups(hashed[self.at])
        first = self.at[self.order[self.new]]
        self.hashes = hashed[first]
        ids = pc.fill_null(self.table.column(id_col).cast(pa.int64()), np.iinfo(np.int64).max).to_numpy()
        self.ids = ids[np.searchsorted(self.words, first, side="right") - 1]


def _later(hashed: np.ndarray, ids: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Which of the windows also start in a document with a smaller id."""
    ordered = np.sort(hashed)
    repeated = np.append(np.unique(ordered[1:][ordered[1:] == ordered[:-1]]), np.uint64(2**64 - 1))
    some = np.flatnonzero(repeated[np.searchsorted(repeated, hashed)] == hashed)
    some = some[np.lexsort((block[some], ids[some], hashed[some]))]
    out = np.zeros(len(hashed), bool)
    out[some[1:][hashed[some[1:]] == hashed[some[:-1]]]] = True
    return out


def remove_repeats(docs: DataFrame, width: int = 20, id_col: str = "doc_id", text_col: str = "text", tidy: bool = True) -> DataFrame:
    """Remove each word covered by a window of ``width`` words that also starts
    earlier: in a document with a smaller id, or earlier in the same document.

    Words are runs without ASCII white space. The text becomes its kept words
    joined by one blank; with ``tidy`` off, a text that loses no word stays as it
    is. New columns: ``n_words`` before removal, and
    ``removed``, the maximal intervals (start, end) of removed words; they
    replace columns of these names. Other columns stay. Null texts stay null and
    have no words; null ids come last. Of rows with one id, the order of their
    blocks or texts decides. An empty table gives an empty table.
    """
    docs = docs.drop("n_words", "removed", BLOCK)
    rows, bits = with_blocks(docs, text_col)

    def ask(table: pa.Table) -> pa.Table:
        block = table.column(BLOCK)[0].as_py()
        w = _Windows(table, id_col, text_col, width)
        cuts = shard_bounds(w.hashes, bits).tolist()
        parts = [(s, a, b) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return pa.table({
            "shard": pa.array([s for s, _, _ in parts], pa.int64()), "block": pa.array([block] * len(parts), pa.int64()),
            "hashes": pa.array([pack(w.hashes[a:b]) for _, a, b in parts], pa.binary()),
            "ids": pa.array([pack(w.ids[a:b]) for _, a, b in parts], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        hashed = [unpack(x.as_buffer(), np.uint64) for x in table.column("hashes")]
        ids = np.concatenate([unpack(x.as_buffer(), np.int64) for x in table.column("ids")])
        size = np.array([len(x) for x in hashed])
        later = _later(np.concatenate(hashed), ids, np.repeat(table.column("block").to_numpy(), size))
        parts = np.split(later, np.cumsum(size)[:-1])
        return pa.table({"shard": table.column("shard"), "block": table.column("block"), "size": pa.array(size, pa.int64()),
                         "later": pa.array([np.packbits(x).tobytes() for x in parts], pa.binary())})

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        w = _Windows(table, id_col, text_col, width)
        answers = answers.sort_by("shard")
        later = [np.unpackbits(np.frombuffer(x.as_buffer(), np.uint8), count=n)
                 for x, n in zip(answers.column("later"), answers.column("size").to_pylist())]
        again = np.ones(len(w.at), bool)
        again[w.new] = np.concatenate(later) if later else False  # the first of a group, unless it's elsewhere
        change = np.zeros(w.words[-1] + width + 1, np.int32)
        repeated = w.at[w.order[again]]
        change[repeated] += 1
        change[repeated + width] -= 1
        gone = np.cumsum(change)[: w.words[-1]] > 0
        texts, spans, ends = [], [], [0]
        for text, a, b in zip(w.table.column(text_col), w.words.tolist(), w.words[1:].tolist()):
            text, own = text.as_buffer().to_pybytes() if text.is_valid else None, gone[a:b]
            if own.any():
                text = b" ".join(compress(text.split(), (~own).tolist()))
                spans.append(np.flatnonzero(np.diff(own, prepend=False, append=False)).reshape(-1, 2))
            elif tidy and text:
                text = b" ".join(text.split())
            ends.append(ends[-1] + (len(spans[-1]) if own.any() else 0))
            texts.append(text)
        edge = np.concatenate(spans).astype(np.int64) if spans else np.empty((0, 2), np.int64)
        removed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
            [pa.array(np.ascontiguousarray(edge[:, 0])), pa.array(np.ascontiguousarray(edge[:, 1]))], ["start", "end"]))
        out = w.table.set_column(w.table.column_names.index(text_col), text_col, pa.array(texts, pa.binary()).cast(pa.string()))
        return out.drop_columns([BLOCK]).append_column("n_words", pa.array(np.diff(w.words), pa.int64())).append_column("removed", removed)

    asked = rows.groupBy(BLOCK).applyInArrow(ask, "shard long, block long, hashes binary, ids binary")
    answers = asked.groupBy("shard").applyInArrow(answer, "shard long, block long, size long, later binary")
    schema = docs.withColumns({"n_words": F.lit(0).cast("long"),
                               "removed": F.lit(None).cast("array<struct<start:bigint,end:bigint>>")}).schema
    return rows.groupBy(BLOCK).cogroup(answers.groupBy("block")).applyInArrow(remove, schema)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each of the ``documents`` repeats earlier text of 20 words or
    more, and a digest of what is left."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", removed.alias("n_removed"),
        F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256).alias("kept_sha256"))
