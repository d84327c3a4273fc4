"""Align the tokens of two tokenizers on the same texts.

Both tokenizers cut a text into consecutive byte ranges. Where a token of each
ends at the same byte, a group of tokens ends, and the two are linked. To find
these places, the sorted ends of both are merged. Diagonals through the merge
path, found by binary search, divide it into pieces of equal work that don't
depend on each other, whatever the lengths of the texts; a group that runs over
the edge of a piece is put together from both sides.

How often the corpus links two token ids tells which is the usual partner of
each, for example to carry embeddings from one vocabulary to another.
"""

from __future__ import annotations

import os
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.llm import bpe, chunks
from wordloom.llm.blocks import BLOCK, look_up, pack, shards_for, unpack, values_of, with_blocks
from wordloom.session import new_output_dir
from wordloom.sources.tables import read_table

#: Bytes of text aligned at once, merge steps in a piece, and distinct chunks that a task remembers.
PART, WORK, MEMORY = 1 << 18, 1 << 16, 1 << 18


def byte_level(definition: str):
    """The bytes of each token of a byte-level tokenizer (JSON text), where texts
    can be cut without changing a token, and a function that encodes chunks."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    full = Tokenizer.from_str(definition)
    full.no_truncation()
    full.no_padding()
    full.encode_special_tokens = True  # their strings are ordinary text
    return bpe.Vocabulary(definition).bytes, bpe.chunk_starts, lambda texts: [
        x.ids for x in full.encode_batch_fast(texts, add_special_tokens=False)]


def pieces(definition: bytes):
    """The same for a sentencepiece model. It puts a blank before each text, so
    chunks are encoded without the one that they start with."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=definition)
    words = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
             for i, p in enumerate(model.id_to_piece(list(range(len(model)))))]

    def cut(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        start = np.zeros(len(data), bool)
        start[1:] = (data[1:] == 32) & (data[:-1] != 32)
        blank = offsets[1:][np.diff(offsets) > 0]
        blank = blank[data[blank - 1] == 32]  # these texts end in blanks, which stay with what is before them
        places = np.flatnonzero(start)
        start[places[np.searchsorted(places, blank) - 1]] = False
        start[offsets[:-1][offsets[:-1] < len(data)]] = True
        return np.flatnonzero(start)

    return words, cut, lambda texts: model.encode([x[1:] for x in texts], num_threads=1)


class _Encoder:
    """Encodes each distinct chunk of a task's texts once."""

    def __init__(self, words: list[bytes], cut, encode) -> None:
        self.words, self.cut, self.encode = words, cut, encode
        self.length = np.array([len(w) for w in words])
        self.table = chunks.byte_table(blank=False)
        self.forget()

    def forget(self) -> None:
        self.number, self.ids, self.bounds, self.sound = chunks.Interner(), np.empty(0, np.int64), np.zeros(1, np.int64), np.empty(0, bool)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All token ids, their bounds by text, and which texts their bytes restore."""
        if len(self.sound) > MEMORY:
            self.forget()
        starts = self.cut(data, offsets)
        index = self.number(data, starts, self.table, strip=False)
        new = list(islice(self.number.number, len(self.sound), None))
        found = [x for i in range(0, len(new), 2048) for x in self.encode(new[i : i + 2048])]
        self.sound = np.append(self.sound, np.array([b"".join([self.words[i] for i in x]) == t.encode() for x, t in zip(found, new)], bool))
        self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum([len(x) for x in found], dtype=np.int64))
        self.ids = np.append(self.ids, np.array([i for x in found for i in x], np.int64))
        ids, ends = chunks.expand(self.ids, self.bounds, index)
        text = np.searchsorted(starts, offsets)
        wrong = np.concatenate([[0], np.cumsum(~self.sound[index])])
        return ids, ends[text], wrong[text[1:]] == wrong[text[:-1]]


def diagonals(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut the sorted a and b so that each piece takes ``work`` steps of
    merging them. Equal values are never parted."""
    step = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(step - len(b), 0), np.minimum(step, len(a))
    while (low < high).any():  # all binary searches at once
        middle = (low + high) // 2
        open_ = low < high
        first = np.zeros(len(step), bool)
        first[open_] = a[middle[open_]] <= b[(step - 1 - middle)[open_]]
        low, high = np.where(open_ & first, middle + 1, low), np.where(open_ & ~first, middle, high)
    i, j = low, step - low
    inside = np.flatnonzero((i > 0) & (j < len(b)))
    j[inside] += a[i[inside] - 1] == b[j[inside]]
    return i, j


def meetings(a: np.ndarray, b: np.ndarray, work: int = WORK) -> tuple[np.ndarray, np.ndarray]:
    """The places (in a, in b) of all values that both hold. A group of tokens
    runs from one of them to the next, over the edges of pieces too."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    i, j = diagonals(a, b, work)
    for i0, i1, j0, j1 in zip(i.tolist(), i[1:].tolist(), j.tolist(), j[1:].tolist()):
        own, other = a[i0:i1], b[j0:j1]
        at = np.searchsorted(other, own)
        met = np.flatnonzero(at < len(other))
        met = met[other[at[met]] == own[met]]
        found.append((i0 + met, j0 + at[met]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _texts_of_ids(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every id below ``size`` in decimal, followed by each separator in turn."""
    texts = [f"{i}{mark}".encode() for mark in (",", "|", ";", "") for i in range(size)]
    return np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts])])


def _written(letters: np.ndarray, spots: np.ndarray, index: np.ndarray, step: int = 1 << 17) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`chunks.expand`, a step at a time to save memory."""
    out = [chunks.expand(letters, spots, index[i : i + step])[0] for i in range(0, len(index), step)]
    return np.concatenate([letters[:0], *out]), np.concatenate([[0], np.cumsum(spots[index + 1] - spots[index])])


def _aligned(batches, first: _Encoder, second: _Encoder):
    size = max(len(first.words), len(second.words))
    letters, spots = _texts_of_ids(size)
    for part in chunks.slices(batches, "text", PART):
        data, offsets = chunks.buffers(part.column("text"))  # each starts with a blank
        (a, a_text, a_sound), (b, b_text, b_sound) = first(data, offsets), second(data, offsets)
        sound = a_sound & b_sound & (np.diff(offsets) > 1)
        a, b = a[np.repeat(sound, np.diff(a_text))], b[np.repeat(sound, np.diff(b_text))]
        n_a, n_b = np.diff(a_text) * sound, np.diff(b_text) * sound
        i, j = meetings(np.cumsum(first.length[a]), np.cumsum(second.length[b]))

        # The ids of each group in a row, those of the first tokenizer before those of the second.
        group_a, group_b = np.searchsorted(i, np.arange(len(a))), np.searchsorted(j, np.arange(len(b)))
        mark = np.zeros(len(a) + len(b), np.int64)
        order = np.empty(len(mark), np.int64)
        place_a, place_b = np.arange(len(a)) + np.append(0, j + 1)[group_a], np.arange(len(b)) + (i + 1)[group_b]
        order[place_a], order[place_b] = a, b
        mark[place_a[i]], mark[place_b[j]] = 1, 2
        ends = np.concatenate([[0], np.cumsum(n_a + n_b)])
        mark[ends[1:][sound] - 1] = 3
        written, at = _written(letters, spots, order + size * mark)
        groups = pa.Array.from_buffers(pa.large_string(), len(part), [None, pa.py_buffer(at[ends]), pa.py_buffer(written)])

        links = np.stack([a[i], b[j]], axis=1).astype("<u4")
        upto = np.searchsorted(i, np.concatenate([[0], np.cumsum(n_a)]))
        packed = [pack(links[x:y].ravel()) for x, y in zip(upto.tolist(), upto[1:].tolist())]
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array(n_a), pa.array(n_b), pa.array(np.diff(upto)), groups.cast(pa.string()), pa.array(packed, pa.binary())],
            ["id", "n_a", "n_b", "n_groups", "groups", "links"])


def align(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of a byte-level tokenizer (A) and a sentencepiece model
    (B) on every whole text: rows (id, n_a, n_b, n_groups, groups, links).

    A blank is put before each text, as the second does anyway. ``groups`` lists
    the ids of each group, as in ``a1,a2|b1;a3|b2,b3``; ``links`` holds the pair of
    ids that ends each group, as 32-bit integers that ``blocks.unpack`` reads. Special
    tokens count as ordinary text. Texts that are null or empty, or that either
    tokenizer doesn't restore byte by byte, have no tokens. Each row is aligned by
    itself, repeated ones and null ids too; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_tokenizer, piece_tokenizer))

    def run(batches):
        a, b = shared.value
        yield from _aligned(batches, _Encoder(*byte_level(a)), _Encoder(*pieces(b)))

    kind = dict(docs.dtypes)[id_col]
    return docs.select(F.col(id_col).alias("id"), F.concat(F.lit(" "), text_col).alias("text")).mapInArrow(
        run, f"id {kind}, n_a long, n_b long, n_groups long, groups string, links binary").withColumnRenamed("id", id_col)


def _pairs(column) -> np.ndarray:
    """The links of all rows in a row, each as one number."""
    ids = np.concatenate([np.empty(0, np.uint32), *(unpack(x.as_buffer(), np.uint32) for x in column if len(x.as_buffer()))]).astype(np.uint64)
    return ids[::2] << np.uint64(32) | ids[1::2]


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often all rows together link two ids (a, b, n), and whether no other
    id is linked to b more often (``best``)."""
    def count(batches):
        for part in chunks.slices(batches, "links"):
            pair, n = np.unique(_pairs(part.column("links")), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (pair >> np.uint64(32), pair & np.uint64(2**32 - 1), n)], ["a", "b", "n"])

    counts = aligned.select("links").mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    # At most one row for each id of A meets in a window.
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("b")))


def count_links(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by n_links, by n_best, the links whose pair is the most
    frequent one of its B id in all rows (ties included), and by count_sum, the
    sum of the frequencies of all links. ``aligned`` is read twice: pass a written
    table."""
    spark, folder = aligned.sparkSession, new_output_dir(aligned.sparkSession, "links")
    link_counts(aligned).write.parquet(folder)
    counts = spark.read.parquet(folder)

    def keyed(batches):
        for batch in batches:
            a, b, n = (batch.column(c).to_numpy() for c in ("a", "b", "n"))
            key = chunks.mix(a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64))
            value = np.where(batch.column("best").to_numpy(zero_copy_only=False), -n, n)  # the best ones are negative
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(value.astype(float))], ["key", "value"])

    rows, bits = with_blocks(aligned, "links")
    bits, copies = shards_for(counts.count(), 1 << bits)
    answers = look_up(rows, bits, lambda t: np.unique(chunks.mix(_pairs(t.column("links")))),
                      counts.mapInArrow(keyed, "key long, value double"), copies, "float64")
    others = [c for c in aligned.columns if c != "links"]

    def add(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, index = np.unique(chunks.mix(_pairs(table.column("links"))), return_inverse=True)
        value = values_of(answers, "float64")[index].astype(np.int64) if len(keys) else np.empty(0, np.int64)
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(table.column("links")).to_numpy() // 8)])
        out = table.select(others).append_column("n_links", pa.array(np.diff(ends)))
        for name, x in (("n_best", value < 0), ("count_sum", np.abs(value))):
            out = out.append_column(name, pa.array(np.diff(np.concatenate([[0], np.cumsum(x, dtype=np.int64)])[ends])))
        return out

    schema = aligned.select(*others, *(F.lit(0).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum"))).schema
    return rows.groupBy(BLOCK).cogroup(answers.groupBy("block")).applyInArrow(add, schema)


def piece_model(path: str | None = None) -> bytes:
    """A sentencepiece model, from a file. Without a path: piece_bpe_32k.model in
    the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def aligned_documents(spark: SparkSession, data_dir: str, byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """Align both tokenizers on all ``documents``: tokens, groups and links of
    each, how usual its links are, and a digest of its groups."""
    folder = new_output_dir(spark, "aligned")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    align(read_table(spark, data_dir, "documents"), bpe.byte_tokenizer(byte_path), piece_model(piece_path)).withColumn(
        "groups_sha256", digest).drop("groups").write.parquet(folder)
    return count_links(spark.read.parquet(folder)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
