"""Judge documents by how much they repeat within themselves.

All suffixes of a text, as sequences of words, are put in order. Neighbours in
that order that share their first words form an interval, and the deepest
interval that a suffix lies in gives the longest repeated passage that starts
there. Passages that can't be extended to either side are the maximal repeats.
The words that they cover, and the longest of them, decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import chunks
from wordloom.sources.tables import read_table

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Spreads the numbers of texts over 64 bits.
APART = np.uint64(0xD6E8FEB86659FD93)
#: Bytes of text whose suffixes are ordered together; this takes about 25 times as much memory.
PART = 4 << 20


def suffix_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """The place of each suffix among all, by its first 1, 2, 4, 8, … symbols.
    Suffixes that agree so far share a place; in the last array none do.

    Symbols are compared by value. One more place, 0, stands for the end."""
    order, new = chunks.groups(symbols)
    size = np.diff(np.append(new, len(order)))
    rank = np.zeros(len(symbols) + 1, np.int32)
    rank[order] = np.repeat(new + 1, size)  # the first place of its group
    ranks, open_, width = [rank], order[np.repeat(size > 1, size)], 1
    while len(open_):
        own = rank[open_]
        key = own.astype(np.int64) << 32 | rank[np.minimum(open_ + width, len(symbols))]
        order = np.argsort(key, kind="stable")
        open_, key, own = open_[order], key[order], own[order]
        index = np.arange(len(open_))
        new = np.diff(key, prepend=-1) != 0
        start = np.maximum.accumulate(np.where(new, index, 0))  # of those that still agree
        before = np.maximum.accumulate(np.where(np.diff(own, prepend=-1) != 0, index, 0))  # of those that did
        rank = rank.copy()
        rank[open_] = own + (start - before)
        ranks.append(rank)
        alone = new & np.append(new[1:], True)
        open_, width = open_[~alone], 2 * width
    return ranks


def repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """For each place, the length of the longest passage from there on that also
    starts elsewhere."""
    ranks = suffix_ranks(symbols)
    order = np.empty(len(symbols), np.int64)
    order[ranks[-1][:-1] - 1] = np.arange(len(symbols))
    near = np.flatnonzero(ranks[0][order[1:]] == ranks[0][order[:-1]])  # neighbours that share a word at least
    a, b = order[near], order[near + 1]
    for level in range(len(ranks) - 1, -1, -1):
        same = ranks[level][a] == ranks[level][b]
        a, b = a + (same << level), b + (same << level)
    common = np.zeros(len(symbols) + 1, np.int64)
    common[near + 1] = a - order[near]
    out = np.empty(len(symbols), np.int64)
    out[order] = np.maximum(common[:-1], common[1:])
    return out


def covered(length: np.ndarray, least: int) -> np.ndarray:
    """Which places lie in a maximal repeat of ``least`` symbols or more."""
    longer = np.diff(length, prepend=0) == -1  # the passage also repeats with the symbol before it
    start = np.flatnonzero((length >= least) & ~longer)
    change = np.bincount(start, minlength=len(length) + 1) - np.bincount(start + length[start], minlength=len(length) + 1)
    return np.cumsum(change)[:-1] > 0


def _per_text(places: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """How many of the places (in order) lie in each text."""
    return pa.array(np.diff(np.searchsorted(places, offsets)), pa.int64())


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, words: np.ndarray) -> pa.Array:
    """How many lines of each text hold a word and equal an earlier one."""
    after = np.flatnonzero(data == 10) + 1
    lines = np.union1d(offsets[:-1][np.diff(offsets) > 0], after[after < len(data)]).astype(np.int64)
    table = chunks.byte_table(blank=False)
    table[10] = 0  # the end of a line isn't part of it
    hashed = chunks.hashes(data, lines, table)
    some = np.diff(np.searchsorted(words, np.append(lines, len(data)))) > 0
    text = np.searchsorted(offsets, lines[some], side="right") - 1
    _, first = np.unique(chunks.mix(hashed[some] + text.astype(np.uint64) * APART), return_index=True)
    n = len(offsets) - 1
    return pa.array(np.bincount(text, minlength=n) - np.bincount(text[first], minlength=n), pa.int64())


def _measured(batches, window: int, least: int):
    for part in chunks.slices(batches, "text", PART):
        n, (data, offsets) = len(part), chunks.buffers(part.column("text"))
        starts = chunks.word_starts(data, offsets)
        bounds = np.searchsorted(starts, offsets)
        text = np.repeat(np.arange(n), np.diff(bounds))
        words = chunks.hashes(data, starts, chunks.byte_table())
        # Words of different texts count as different, so that no passage spans two.
        length = repeat_lengths(chunks.mix(words + text.astype(np.uint64) * APART))
        longest = np.zeros(n, np.int64)
        np.maximum.at(longest, text, length)

        repeated, edge = covered(length, least), np.zeros(len(text) + 1, bool)
        edge[bounds] = True
        begin = np.flatnonzero(repeated & (edge[:-1] | ~np.append(False, repeated[:-1])))
        stop = np.flatnonzero(repeated & (edge[1:] | ~np.append(repeated[1:], False))) + 1
        spans = pa.StructArray.from_arrays([pa.array(x - bounds[text[begin]], pa.int64()) for x in (begin, stop)], ["start", "end"])
        characters = np.flatnonzero(~chunks.SPACE[data] & (data & 0xC0 != 0x80))
        yield pa.RecordBatch.from_arrays([
            part.column("id"), pa.array(np.diff(bounds), pa.int64()), _per_text(characters, offsets),
            _per_text(np.flatnonzero(SYMBOLS[data]), offsets), _repeated_lines(data, offsets, starts),
            _per_text(np.flatnonzero(covered(length, window)), bounds), pa.array(longest),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(begin, bounds), pa.int32()), spans)],
            ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat", "repeats"])


def judge_repetition(docs: DataFrame, min_words: int = 10, window: int = 5, max_repeated: float = 0.2, least: int = 10,
                     max_covered: float = 0.1, max_longest: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure every text and say whether it is ``kept``.

    Words are runs without ASCII white space, compared as they stand. Columns:
    the id; ``n_words``; ``word_chars``, the characters in words; ``n_symbols``,
    how many of them are one of #*$%&|<>; ``n_dup_lines``, lines with a word that
    equal an earlier one; ``n_repeat_words``, words in passages of ``window``
    words that occur twice or more; ``longest_repeat``, in words; ``repeats``, the
    spans (start, end) covered by maximal repeats of ``least`` words or more.

    ``base_failed`` marks texts with fewer than ``min_words`` words, or more than
    ``max_repeated`` of them in ``n_repeat_words``. A text is kept if it passes
    that, its repeats cover at most ``max_covered`` of it, and the longest has at
    most ``max_longest`` words. Null and empty texts have no words and fail. Every
    row is judged by itself, repeated rows and null ids too; other columns are
    left out.
    """
    kind = dict(docs.dtypes)[id_col]
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        lambda batches: _measured(batches, window, least),
        f"id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "longest_repeat long, repeats array<struct<start:long,end:long>>")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 100 * max_repeated * F.col("n_words"))
    in_repeats = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.withColumnRenamed("id", id_col).withColumn("base_failed", failed).withColumn(
        "kept", ~failed & (in_repeats <= max_covered * F.col("n_words")) & (F.col("longest_repeat") <= max_longest))


def repetitive_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all ``documents`` by their repetition."""
    return judge_repetition(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "longest_repeat", "repeats")
