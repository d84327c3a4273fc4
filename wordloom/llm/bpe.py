"""Byte-level BPE encoding and decoding of whole texts.

Each task gathers the distinct words of a block of text and merges them all
together. An index maps each pair of symbols to its positions; the pairs that
occur are merged in rank order, and a merge updates only the index entries of
the pairs beside it.
"""

from __future__ import annotations

import heapq
import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import chunks
from wordloom.sources.tables import read_table

#: How the vocabulary splits text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

#: White space outside ASCII, as its UTF-8 bytes read as one number.
WIDE_SPACE = np.array([int.from_bytes(chr(c).encode()) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)])

#: Bytes of text or token ids worked on at once; hashing takes several times as much memory.
PART = 2 << 20


def byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary: printable
    ones for themselves, the others from U+0100 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(other)) for b in range(256)]


class Vocabulary:
    """Symbols and ranked merges of a byte-level BPE definition (JSON text)."""

    def __init__(self, definition: str) -> None:
        model = json.loads(definition)
        ids = model["model"]["vocab"]
        letters = byte_characters()
        byte_of = {c: b for b, c in enumerate(letters)}
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.size = max([*ids.values(), *self.special.values()]) + 1
        self.bytes = [b""] * self.size
        for text, i in [*ids.items(), *self.special.items()]:
            self.bytes[i] = bytes(byte_of[c] for c in text) if all(c in byte_of for c in text) else text.encode()
        self.first = np.array([ids[c] for c in letters], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        self.left = np.array([ids[a] for a, _ in pairs], np.int64)
        self.right = np.array([ids[b] for _, b in pairs], np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        key = self.left * self.size + self.right
        self._rank = np.argsort(key, kind="stable")
        self._key = np.append(key[self._rank], np.iinfo(np.int64).max)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, -1 if it never merges. Symbol -1 ends a word."""
        key = left * self.size + right
        at = np.searchsorted(self._key, key)
        found = (self._key[at] == key) & (left >= 0) & (right >= 0)
        return np.where(found, self._rank[np.where(found, at, 0)], -1)


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all words in a row, and the offsets of the words."""
    # One symbol for each byte, and -1 after each word, so that no pair spans words.
    length = np.fromiter(map(len, words), np.int64, len(words))
    data = np.frombuffer(b"\0".join([b"", *words, b""]), np.uint8)
    symbol = vocabulary.first[data]
    stops = np.concatenate([[0], np.cumsum(length + 1)])
    symbol[stops] = -1
    after = np.arange(1, len(symbol) + 1)
    before = np.arange(-1, len(symbol) - 1)

    positions: dict[int, list] = {}  # rank -> arrays or lists of where the pair's left symbol is
    rank = vocabulary.ranks(symbol[:-1], symbol[1:])
    order = np.argsort(rank, kind="stable")
    order = order[np.searchsorted(rank[order], 0) :]
    new = np.flatnonzero(np.diff(rank[order], prepend=-1))
    for r, at in zip(rank[order[new]].tolist(), np.split(order, new[1:])):
        positions[r] = [at]
    active = list(positions)
    heapq.heapify(active)

    while active:
        r = heapq.heappop(active)
        parts = positions.pop(r)
        at = np.concatenate(parts) if len(parts) > 1 else parts[0]
        left, right = vocabulary.left[r], vocabulary.right[r]
        at = at[(symbol[at] == left) & (symbol[after[at]] == right)]  # others have merged meanwhile
        if len(parts) > 1:
            at = np.unique(at)
        if left == right and len(at) > 1:  # in a run, every second pair from its start
            chained = np.concatenate([[False], after[at[:-1]] == at[1:]])
            index = np.arange(len(at))
            start = np.maximum.accumulate(np.where(chained, 0, index))
            at = at[(index - start) % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        follow = after[gone]
        symbol[at] = vocabulary.merged[r]
        symbol[gone] = -2
        after[at] = follow
        before[follow] = at
        beside = np.concatenate([before[at], at])
        rank = vocabulary.ranks(symbol[beside], symbol[after[beside]])
        keep = rank >= 0
        rank, beside = rank[keep], beside[keep]
        if len(rank) > 64:
            order = np.argsort(rank, kind="stable")
            rank, beside = rank[order], beside[order]
            new = np.flatnonzero(np.diff(rank, prepend=-1))
            found = zip(rank[new].tolist(), np.split(beside, new[1:]))
        else:
            found = ((q, beside[i : i + 1]) for i, q in enumerate(rank.tolist()))
        for q, where in found:
            if q in positions:
                positions[q].append(where)
            else:
                positions[q] = [where]
                heapq.heappush(active, q)

    kept = symbol >= 0
    return symbol[kept].astype(np.uint32), np.concatenate([[0], np.cumsum(kept)])[stops]


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts start, and each blank that the word after it takes along.
    Runs of white space of any kind stay whole, as merges can span them."""
    if not len(data):
        return np.empty(0, np.int64)
    start = np.zeros(len(data), bool)
    start[:-1] = (data[:-1] == 32) & ~chunks.SPACE[data[1:]]
    wide = np.flatnonzero(start[:-1] & (data[1:] >= 0xC2))
    code = np.zeros(len(wide), np.int64)
    for length in (1, 2, 3):
        code = code << 8 | data[np.minimum(wide + length, len(data) - 1)]
        start[wide[np.isin(code, WIDE_SPACE)]] = False
    start[offsets[1:][offsets[1:] > 0] - 1] = False  # a text's last blank stays with those before it
    start[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(start)


def _encoded(batches, definition: str, block: int = 16 << 20):
    """(ids of rows, token ids in a row, offsets) for parts of the input; the
    words of about 16 MB of text are merged at once."""
    import regex

    vocabulary, split, table = Vocabulary(definition), regex.compile(SPLIT), chunks.byte_table(blank=False)
    special = regex.compile("|".join(f"({regex.escape(s)})" for s in vocabulary.special) or "(?!)")

    def block_ids(number, held):
        seen: dict[str, int] = {}
        index, ends = [], []
        for chunk in number.number:  # split into words, and number the distinct words
            words = [chunk] if chunk in vocabulary.special else split.findall(chunk)
            index += [seen.setdefault(w, len(seen)) for w in words]
            ends.append(len(index))
        fixed = {seen[s]: i for s, i in vocabulary.special.items() if s in seen}
        values, bounds = merge_words([b"" if n in fixed else w.encode() for w, n in seen.items()], vocabulary)
        for n, i in sorted(fixed.items(), reverse=True):
            values = np.insert(values, bounds[n], i)
            bounds[n + 1 :] += 1
        values, at = chunks.expand(values, bounds, np.array(index, np.int64))
        bounds = at[np.array([0, *ends], np.int64)]
        for names, index, last in held:
            tokens, at = chunks.expand(values, bounds, index)
            yield names, tokens, at[last]

    number, held, size = chunks.Interner(), [], 0
    for part in chunks.slices(batches, "text", PART):
        text = part.column("text")
        marked = np.zeros(len(text), bool)
        for s in vocabulary.special:
            marked |= pc.fill_null(pc.match_substring(text, s), False).to_numpy(zero_copy_only=False)
        data, offsets = chunks.buffers(pc.if_else(pa.array(marked), "", text) if marked.any() else text)
        starts = chunk_starts(data, offsets)
        index = number(data, starts, table, strip=False)
        last = np.searchsorted(starts, offsets)
        for i in np.flatnonzero(marked)[::-1].tolist():  # these texts are split at the special tokens first
            pieces = [number.number.setdefault(x, len(number.number)) for x in special.split(text[i].as_py()) if x]
            index = np.insert(index, last[i], pieces)
            last[i + 1 :] += len(pieces)
        held.append((part.column("doc_id"), index, last))
        size += len(data)
        if size >= block:
            yield from block_ids(number, held)
            number, held, size = chunks.Interner(), [], 0
    yield from block_ids(number, held)


def encode(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, as little-endian unsigned 32-bit integers
    in ``tokens``, with their number in ``n_tokens``.

    ``definition`` is the JSON text of a byte-level BPE tokenizer. Strings of
    its special tokens in a text become those tokens. Null and empty texts have
    no tokens. Repeated rows give repeated results, and null ids stay null.
    Other columns are left out; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches):
        for names, tokens, at in _encoded(batches, shared.value):
            values = pa.py_buffer(tokens.astype("<u4", copy=False).tobytes())
            column = pa.Array.from_buffers(pa.large_binary(), len(names), [None, pa.py_buffer(at.astype(np.int64) * 4), values])
            yield pa.RecordBatch.from_arrays([names, column.cast(pa.binary()), pa.array(np.diff(at), pa.int64())],
                                             ["doc_id", "tokens", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"doc_id {kind}, tokens binary, n_tokens long")


def decode(encoded: DataFrame, definition: str) -> DataFrame:
    """The text of each row's ``tokens``, in ``text`` after the other columns.
    Bytes that aren't valid UTF-8 become U+FFFD. Null tokens give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)
    kept = [c for c in encoded.columns if c != "text"]

    def run(batches):
        words = Vocabulary(shared.value).bytes
        bounds = np.concatenate([[0], np.cumsum([len(w) for w in words])])
        values = np.frombuffer(b"".join(words), np.uint8)
        for part in chunks.slices(batches, "tokens", PART):
            column = part.column("tokens")
            texts = []
            for tokens in column:
                if not tokens.is_valid:
                    texts.append(None)
                    continue
                data, _ = chunks.expand(values, bounds, np.frombuffer(tokens.as_buffer(), "<u4").astype(np.int64))
                texts.append(data.tobytes().decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, "text"])

    schema = encoded.select(*kept, F.lit(None).cast("string").alias("text")).schema
    return encoded.select(*kept).mapInArrow(run, schema)


def byte_tokenizer(path: str | None = None) -> str:
    """The definition of the byte-level tokenizer, from a file. Without a path:
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode all ``documents`` and decode the result again: the number of
    tokens and digests of the ids and of the decoded text."""
    definition = byte_tokenizer(tokenizer_path)
    return decode(encode(read_table(spark, data_dir, "documents"), definition), definition).select(
        "doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))
