"""Dictionary word segmentation of unspaced Han text.

A text is cut into maximal runs of Han characters and of ASCII letters and
digits; everything else separates and is dropped. A Latin or digit run is one
lower-cased word. A Han run is scanned from the left, taking at each position
the longest dictionary word that starts there, or the single character when
none does (forward maximum matching).

The dictionary, of any size, is one trie in arrays, sent to the executors once.
All positions of a batch of texts walk down it together, a character at a time,
which gives the longest word at each. Then all runs are walked from word to word,
also together. So there is no shuffle and no work per row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import ASCII_WS, HAN_OR_LATIN_RUN

#: Characters of text segmented at once.
PART = 1 << 20


@dataclass(frozen=True)
class SegDictionary:
    """A trie of Han words. Node 0 is its root; the edge from a node by a character
    has the key node * 2**21 + character, and leads to the node one after its place
    in ``edges``."""

    edges: np.ndarray
    is_word: np.ndarray

    @classmethod
    def of(cls, words: list[str]) -> SegDictionary:
        """Built level by level, so the work is that of sorting the words' prefixes."""
        data = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        length = np.array([len(w) for w in words], np.int64)
        start = np.cumsum(length) - length
        nodes, keys, ends, depth, first = np.zeros(len(words), np.int64), [], [], 0, 1
        while len(nodes):
            key, index = np.unique(nodes << 21 | data[start + depth], return_inverse=True)
            depth += 1
            nodes = first + index
            end = np.zeros(len(key), bool)
            end[index[length == depth]] = True
            keys.append(key)
            ends.append(end)
            first += len(key)
            more = length > depth
            nodes, start, length = nodes[more], start[more], length[more]
        # Nodes are numbered level by level and by key, so the keys are sorted as they are.
        return cls(np.concatenate([np.empty(0, np.int64), *keys]), np.concatenate([[False], *ends]))

    def longest(self, text: np.ndarray, run_end: np.ndarray) -> np.ndarray:
        """The length of the longest word at each place of a text, 1 if none starts there."""
        out = np.ones(len(text), np.int64)
        at, node, depth = np.arange(len(text)), np.zeros(len(text), np.int64), 0
        while len(at):
            inside = at + depth < run_end[at]
            at, node = at[inside], node[inside]
            key = node << 21 | text[at + depth]
            place = np.searchsorted(self.edges, key)
            found = np.append(self.edges, -1)[place] == key
            at, node, depth = at[found], place[found] + 1, depth + 1
            words = at[self.is_word[node]]
            out[words] = depth
        return out


def dictionary_words(seg_dictionary: DataFrame) -> DataFrame:
    """Trimmed, distinct dictionary words made wholly of Han characters."""
    w = F.regexp_replace(F.col("word"), "^" + ASCII_WS + "+|" + ASCII_WS + "+$", "")
    return seg_dictionary.select(w.alias("word")).where(F.col("word").rlike("^\\p{IsHan}+$")).distinct()


def load_dictionary(seg_dictionary: DataFrame) -> SegDictionary:
    """The dictionary as a trie: 9 bytes for each distinct prefix of its words."""
    return SegDictionary.of(dictionary_words(seg_dictionary).toArrow().column("word").to_pylist())


def _words(runs: pa.Array, d: SegDictionary) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The row, the place in it and the text of each word, from lists of runs."""
    flat = runs.flatten()
    blob = "".join(flat.to_pylist())
    text = np.frombuffer(blob.encode("utf-32-le"), np.uint32).astype(np.int64)
    length = pc.utf8_length(flat).to_numpy(zero_copy_only=False).astype(np.int64)
    end = np.cumsum(length)
    start, run_end = end - length, np.repeat(end, length)
    step = d.longest(text, run_end)
    latin = text[start] < 128
    step[start[latin]] = length[latin]

    begins, at = np.zeros(len(text), bool), start
    while len(at):
        begins[at] = True
        following = at + step[at]
        at = following[following < run_end[at]]
    begins = np.flatnonzero(begins)

    # Words follow each other without gaps, so the bytes of all runs are those of all words.
    data = np.frombuffer(blob.encode(), np.uint8)
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    width = 1 + (text >= 0x80) + (text >= 0x800) + (text >= 0x10000)
    offsets = np.append((np.cumsum(width) - width)[begins], len(data)).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    bounds = np.append(0, end)[np.append(0, np.cumsum(pc.list_value_length(runs).to_numpy(zero_copy_only=False)))]
    row = np.searchsorted(bounds, begins, side="right") - 1
    return row, np.arange(len(begins)) - np.searchsorted(begins, bounds)[row], words


def segment_words(texts: DataFrame, d: SegDictionary, id_col: str = "line_id", text_col: str = "text",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word: id, 0-based position within the text and word. Null texts
    and those without words give no rows."""
    shared, names = texts.sparkSession.sparkContext.broadcast(d), [id_col, *keep]

    def run(batches):
        for batch in batches:
            part = np.cumsum(batch.column("_size").to_numpy(), dtype=np.int64) // PART
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
            for a, b in zip(cuts, cuts[1:]):
                some = batch.slice(a, b - a)
                row, pos, words = _words(some.column("_runs"), shared.value)
                yield pa.RecordBatch.from_arrays([*(some.column(c).take(pa.array(row)) for c in names), pa.array(pos, pa.int32()), words], [*names, "pos", "word"])

    schema = texts.select(*names, F.lit(0).alias("pos"), F.lit("").alias("word")).schema
    runs = F.regexp_extract_all(F.col(text_col), F.lit(HAN_OR_LATIN_RUN), 1)
    return texts.where(F.col(text_col).isNotNull()).select(*names, F.length(text_col).alias("_size"), runs.alias("_runs")).mapInArrow(run, schema)
