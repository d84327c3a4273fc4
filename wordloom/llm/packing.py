"""Pack documents into training sequences of fixed length.

Harmonic packing: the capacity C is divided into the classes C/1, C/2, C/3, …;
a piece longer than C/(j+1) and no longer than C/j belongs to class j, and a
sequence of class j holds exactly j such pieces. Every task fills its own
sequences, so nothing is shuffled. Documents are cut so that pieces nearly
fill their share.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import chunks
from wordloom.sources.tables import read_table

SCHEMA = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"

#: For chunks of PLAIN characters, WORDS splits as a lower-casing tokenizer with word ends does.
PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+|\n")

#: Bytes of text hashed at once; hashing takes several times as much memory.
PART = 2 << 20

#: The printable characters by which byte-level tokenizers write the other bytes.
BYTES = {b: 256 + n for n, b in enumerate([*range(33), *range(127, 161), 173])}


class WordTokenizer:
    """Token ids of white-space separated chunks. Words are remembered, up to
    ``memory`` of them."""

    def __init__(self, definition: str, memory: int = 400_000) -> None:
        from tokenizers import Tokenizer

        self.full = Tokenizer.from_str(definition)
        self.full.no_truncation()
        self.full.no_padding()
        self.special = [t.content for t in self.full.get_added_tokens_decoder().values()]
        self.model, self.memory = self.full.model, memory
        self.seen: dict[str, list[int]] = {"\n": []}
        probe = "Don't wAit_4 ÉTÉ 27%"
        self.known_split = self.full.encode(probe, add_special_tokens=False).ids == [
            i for w in WORDS.findall(probe.lower()) for i in self._word(w)]

    def _word(self, word: str) -> list[int]:
        if not word.isascii():  # the model reads bytes
            word = word.encode().decode("latin-1").translate(BYTES)
        return [t.id for t in self.model.tokenize(word)]

    def __call__(self, texts: list[str]) -> tuple[list[int], list[int]]:
        """The ids of all chunks in a row, and where each chunk ends."""
        special = [x for x in self.special if x in "\n".join(texts)]
        plain = [bool(self.known_split and PLAIN.fullmatch(x)) and not any(s in x for s in special) for x in texts]
        if len(self.seen) > self.memory:
            self.seen = {"\n": []}
        seen, flat, ends = self.seen, [], []
        words = iter(WORDS.findall("".join([f"{x}\n" for x, p in zip(texts, plain) if p]).lower()))
        for text, p in zip(texts, plain):
            if p:
                for word in words:
                    if word == "\n":
                        break
                    ids = seen.get(word)
                    if ids is None:
                        ids = seen[word] = self._word(word)
                    flat += ids
            else:
                flat += self.full.encode(text, add_special_tokens=False).ids
            ends.append(len(flat))
        return flat, ends


def tokenized(batches, id_col: str, text_col: str, definition: str, end_id: int, block: int = 16 << 20):
    """(id, token ids with ``end_id`` last) of every document. Distinct chunks
    are tokenized once for each block of about 16 MB of text."""
    encode, table = WordTokenizer(definition), chunks.byte_table()

    def block_ids(number, held):
        flat, ends = encode(list(number.number))
        values = np.array([*flat, end_id], np.uint32)
        bounds = np.array([0, *ends, len(values)], np.int64)
        for names, index, last in held:
            # the end token follows the last chunk of each document
            tokens, at = chunks.expand(values, bounds, np.insert(index, last, len(ends)))
            stop = at[last + np.arange(1, len(last) + 1)].tolist()
            for name, a, b in zip(names, [0, *stop], stop):
                yield name, tokens[a:b]

    number, held, size = chunks.Interner(), [], 0
    for part in chunks.slices(batches, text_col, PART):
        data, offsets = chunks.buffers(part.column(text_col))
        starts = chunks.word_starts(data, offsets)
        held.append((part.column(id_col).to_pylist(), number(data, starts, table, strip=True), np.searchsorted(starts, offsets[1:])))
        size += len(data)
        if size >= block:
            yield from block_ids(number, held)
            number, held, size = chunks.Interner(), [], 0
    yield from block_ids(number, held)


def piece_lengths(n: int, capacity: int) -> list[int]:
    """Cut n tokens into whole sequences and then into pieces of exactly one
    capacity share each; a rest below a 32nd of the capacity stays whole."""
    out = [capacity] * (n // capacity)
    n %= capacity
    while n > capacity // 32:
        out.append(capacity // -(-capacity // n))
        n -= out[-1]
    return out + [n] * (n > 0)


def _sequences(documents, capacity: int):
    """Lists of (id, start, tokens, document length), each one sequence."""
    unfilled = defaultdict(list)
    for name, tokens in documents:
        start = 0
        for n in piece_lengths(len(tokens), capacity):
            group = unfilled[capacity // n]
            # a copy, as a piece that waits would keep the tokens of a whole part of the text
            group.append((name, start, tokens[start : start + n].copy(), len(tokens)))
            start += n
            if len(group) == capacity // n:
                yield group
                unfilled[capacity // n] = []
    # What is left of all classes runs together, cut again at the capacity
    # and at the end at powers of two, which need no padding.
    rest = [piece for k in sorted(unfilled) for piece in unfilled[k]]
    left = sum(len(p[2]) for p in rest)
    while left:
        room = capacity if left >= capacity else 1 << (left.bit_length() - 1)
        left -= room
        group = []
        while room:
            name, start, tokens, total = rest.pop()
            if len(tokens) > room:
                rest.append((name, start + room, tokens[room:], total))
                tokens = tokens[:room]
            group.append((name, start, tokens, total))
            room -= len(tokens)
        yield group


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the JSON definition of a tokenizer that drops white space
    between words. Each document is its tokens and then ``end_id``. One row per
    piece: ``start`` counts the document's tokens before it, ``tokens`` holds
    its ids as little-endian unsigned 32-bit integers, ``doc_tokens`` the
    document's length, and ``sequence_id`` and ``offset`` its place. Sequences
    are meant to be padded to the capacity, except those whose length is a
    power of two.

    Null and empty texts are the end token alone. Repeated rows are packed each;
    null ids stay null. An empty table gives no rows. Other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)
    kind = docs.schema[id_col].dataType
    schema = SCHEMA.replace("doc_id long", f"doc_id {kind.simpleString()}")

    def run(batches):
        sequence = TaskContext.get().partitionId() << 36
        rows, size = [], 0

        def batch():
            columns = list(zip(*rows))
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:3]), pa.array(columns[3], pa.binary()),
                 *(pa.array(c, pa.int64()) for c in columns[4:])],
                ["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"])

        from pyspark.sql.pandas.types import to_arrow_type

        id_type = to_arrow_type(kind)
        for group in _sequences(tokenized(batches, "doc_id", "text", definition.value, end_id), capacity):
            offset = 0
            for name, start, tokens, total in group:
                rows.append((name, start, len(tokens), tokens.tobytes(), total, sequence, offset))
                offset += len(tokens)
            sequence += 1
            size += offset
            if size > 1 << 21:
                yield batch()
                rows, size = [], 0
        if rows:
            yield batch()

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def word_tokenizer(path: str | None = None) -> str:
    """The definition of the word tokenizer, from a file. Without a path:
    word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack all ``documents`` into sequences of 2048 tokens and return each
    piece's place, with a checksum of its token ids."""
    return pack(read_table(spark, data_dir, "documents"), word_tokenizer(tokenizer_path)).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
