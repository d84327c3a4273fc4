"""A hidden Markov language model of words, trained on the corpus it scores.

Latent states emit symbols: the most frequent words, the end of the text, and
classes of all other words by their first letters. Within a class, a word's
probability follows its count. So the model gives every text a probability,
while its tables stay small however many words the corpus has.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import chunks
from wordloom.llm.blocks import BLOCK, look_up, values_of, with_blocks
from wordloom.session import new_output_dir
from wordloom.sources.tables import read_table

CLASSES = 1024
END = 0  # the key of the end of a text


class _Words:
    """The distinct words of some texts, each text closed by the end token."""

    def __init__(self, column: pa.Array) -> None:
        data, offsets = chunks.buffers(column)
        starts = chunks.word_starts(data, offsets)
        hashed = chunks.hashes(data, starts, chunks.byte_table(fold=True))
        order, new = chunks.groups(hashed)
        first = starts[order[new]]
        letter = np.append(data, np.zeros(2, np.uint8))
        letter = np.where((letter >= 65) & (letter <= 90), letter + 32, letter).astype(np.int64)
        second = np.where(chunks.SPACE[letter[first + 1]], 32, letter[first + 1])
        at_end = np.isin(first + 1, offsets)  # a one-letter word at a text's end
        self.kinds = np.append((letter[first] * 257 + np.where(at_end, 32, second)) % CLASSES, 0)
        self.keys = np.append(hashed[order[new]], np.uint64(END))
        self.counts = np.append(np.diff(np.append(new, len(order))), len(column))
        index = np.empty(len(starts), np.int64)
        index[order] = np.repeat(np.arange(len(new)), self.counts[:-1])
        last = np.searchsorted(starts, offsets[1:])
        self.index = np.insert(index, last, len(new))
        self.lengths = np.diff(np.concatenate([[0], last + np.arange(1, len(last) + 1)]))


@dataclass
class Model:
    """start[k], move[k, k'], emit[symbol, k]; symbols: the words of ``keys``
    (sorted), then the classes. weight: each class's total count of its words."""

    keys: np.ndarray
    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def symbols(self, words: _Words) -> np.ndarray:
        """The symbol of each distinct word."""
        at = np.minimum(np.searchsorted(self.keys, words.keys), len(self.keys) - 1)
        return np.where(self.keys[at] == words.keys, at, len(self.keys) + words.kinds)


class _Steps:
    """Sequences laid out step by step, the longest first, so that one matrix
    product advances all of them."""

    def __init__(self, index: np.ndarray, lengths: np.ndarray) -> None:
        self.order = np.argsort(-lengths, kind="stable")
        size = lengths[self.order]
        active = len(size) - np.searchsorted(size[::-1], np.arange(size[0]), side="right")
        self.bounds = np.concatenate([[0], np.cumsum(active)])
        begin = np.concatenate([[0], np.cumsum(lengths)])[self.order]
        row = np.repeat(np.arange(len(size)), size)
        step = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
        self.rank = np.empty(len(row), np.int64)
        self.rank[self.bounds[step] + row] = row
        self.index = np.empty(len(row), np.int64)
        self.index[self.bounds[step] + row] = index[np.repeat(begin, size) + step]

    def forward(self, model: Model, emitted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scaled forward probabilities, in place of ``emitted``, and scales."""
        scale = np.empty(len(emitted), emitted.dtype)
        bounds = self.bounds.tolist()
        ones = np.ones(emitted.shape[1], emitted.dtype)
        now = None
        for a, b in zip(bounds, bounds[1:]):
            here = emitted[a:b]
            here *= model.start if now is None else now[: b - a] @ model.move
            total = np.dot(here, ones, out=scale[a:b])
            here /= total[:, None]
            now = here
        return emitted, scale

    def log10(self, scale: np.ndarray) -> np.ndarray:
        """The log probability of each sequence, in the order given."""
        out = np.empty(len(self.order))
        out[self.order] = np.bincount(self.rank, np.log10(scale, dtype=np.float64), len(self.order))
        return out


def expected_counts(model: Model, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One Baum-Welch expectation: how often each state starts, follows another
    and emits each symbol."""
    steps = _Steps(symbols, lengths)
    emitted = model.emit[steps.index]
    state, scale = steps.forward(model, emitted.copy())
    emitted /= scale[:, None]
    k = emitted.shape[1]
    moves = np.zeros((k, k))
    bounds = steps.bounds.tolist()
    later = np.ones((bounds[-1] - bounds[-2], k), emitted.dtype)
    for a, b, c in zip(bounds[-3::-1], bounds[-2::-1], bounds[:0:-1]):
        ahead = later * emitted[b:c]
        moves += state[a : a + c - b].T @ ahead
        state[b:c] *= later
        later = np.ones((b - a, k), emitted.dtype)
        later[: c - b] = ahead @ model.move.T
    state[: bounds[1]] *= later
    emits = np.stack([np.bincount(steps.index, state[:, i], len(model.emit)) for i in range(k)], axis=1)
    return state[: bounds[1]].sum(axis=0, dtype=np.float64), moves * model.move, emits


def _updated(model: Model, start: np.ndarray, moves: np.ndarray, emits: np.ndarray) -> Model:
    """The maximisation step, with a little of the overall shares in every state."""
    share = (emits.sum(axis=1) + 0.01) / (emits.sum() + 0.01 * len(emits))
    emits = emits + 5.0 * share[:, None]
    kind = model.emit.dtype
    return Model(model.keys, ((start + 0.1) / (start + 0.1).sum()).astype(kind),
                 ((moves + 0.1) / (moves + 0.1).sum(axis=1, keepdims=True)).astype(kind), (emits / emits.sum(axis=0)).astype(kind))


def train(learned: DataFrame, counts: DataFrame, states: int, words: int, passes: int, sample: int, seed: int = 7) -> Model:
    """Fit the states on every text of ``learned``. They start from a fit on at
    most ``sample`` texts under 20,000 characters, made on the driver."""
    frequent = counts.orderBy(F.desc("value"), "key").limit(words).select("key").toArrow().column("key").to_numpy()
    keys = np.unique(np.append(frequent.view(np.uint64), np.uint64(END)))
    rng = np.random.default_rng(seed)
    emit = rng.uniform(0.5, 1.5, (len(keys) + CLASSES, states)).astype(np.float32)
    model = Model(keys, np.full(states, 1 / states, np.float32),
                  np.full((states, states), 0.1 / states, np.float32) + np.eye(states, dtype=np.float32) * np.float32(0.9), emit / emit.sum(axis=0))
    few = learned.where(F.length("text") < 20_000).orderBy(F.xxhash64("text"), "text").limit(sample).select("text").toArrow()
    if few.num_rows:
        some = _Words(few.column("text"))
        for _ in range(15):
            model = _updated(model, *expected_counts(model, model.symbols(some)[some.index], some.lengths))

    names = [f"s{i}" for i in range(states)]
    for _ in range(passes):
        shared = learned.sparkSession.sparkContext.broadcast(model)

        def expect(batches):
            model, total = shared.value, 0
            for part in chunks.slices(batches, "text", 16 << 20):
                own = _Words(part.column("text"))
                # starts and moves are rows before those of the symbols
                start, moves, emits = expected_counts(model, model.symbols(own)[own.index], own.lengths)
                total = total + np.vstack([start, moves, emits])
            if not isinstance(total, int):
                some = np.flatnonzero(total.any(axis=1))
                yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(np.ascontiguousarray(c)) for c in total[some].T)], ["row", *names])

        rows = learned.select("text").mapInArrow(expect, "row long, " + ", ".join(f"{n} double" for n in names)).groupBy("row").agg(
            *(F.sum(n).alias(n) for n in names)).toArrow()
        total = np.zeros((1 + states + len(model.emit), states))
        total[rows.column("row").to_numpy()] = np.stack([rows.column(n).to_numpy() for n in names], axis=1)
        model = _updated(model, total[0], total[1 : 1 + states], total[1 + states :])
    return model


def score(docs: DataFrame, learn: str, states: int = 8, words: int = 1 << 14, passes: int = 2, sample: int = 1000,
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a hidden Markov model learned from the texts for
    which the SQL condition ``learn`` holds.

    Words are runs without ASCII white space, A-Z as a-z, and each text ends
    with one more token. One row for each text: its id; ``n_tokens``;
    ``n_known``, tokens that the learned texts hold; ``train_tokens``;
    ``base_score``, log10 of its probability by smoothed word counts alone; and
    ``score``, log10 of its probability by the model. Null and empty texts are
    the end token alone. Repeated rows are scored each. Other columns are left
    out; an empty table gives no rows.
    """
    learned = docs.where(learn).select(F.col(text_col).alias("text"))
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def count(batches):
        for part in chunks.slices(batches, "text", 16 << 20):
            own = _Words(part.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(own.keys.view(np.int64)), pa.array(own.kinds), pa.array(own.counts)], ["key", "kind", "n"])

    folder = new_output_dir(docs.sparkSession, "word-counts")
    learned.mapInArrow(count, "key long, kind long, n long").groupBy("key", "kind").agg(F.sum("n").alias("value")).write.parquet(folder)
    counts = docs.sparkSession.read.parquet(folder)
    total, distinct = counts.agg(F.coalesce(F.sum("value"), F.lit(0)), F.count("key")).first()
    model = train(learned, counts, states, words, passes, sample)
    frequent = counts.sparkSession.createDataFrame(pa.table({"key": model.keys.view(np.int64)}))
    weight = np.full(CLASSES, 0.5)
    for kind, value, n in counts.join(F.broadcast(frequent), "key", "left_anti").groupBy("kind").agg(
            F.sum("value"), F.count("key")).collect():
        weight[kind] = value + 0.5 * (n + 1)
    exact = Model(model.keys, *(x.astype(np.float64) / x.sum(axis=a, dtype=np.float64, keepdims=True)
                                for x, a in ((model.start, 0), (model.move, 1), (model.emit, 0))))
    shared = docs.sparkSession.sparkContext.broadcast(exact)
    rows, bits = with_blocks(docs, "text")

    def sorted_keys(table: pa.Table) -> np.ndarray:
        return np.sort(_Words(table.column("text")).keys)

    def scores(table: pa.Table, answers: pa.Table) -> pa.Table:
        model, own = shared.value, _Words(table.column("text"))
        found = np.empty(len(own.keys))
        found[np.argsort(own.keys)] = np.nan_to_num(values_of(answers))
        symbols = model.symbols(own)
        rare = symbols >= len(model.keys)
        inside = np.where(rare, np.log10((found + 0.5) / weight[own.kinds]), 0)
        base = np.log10((found + 0.5) / (total + 0.5 * (distinct + 1)))
        steps = _Steps(symbols[own.index], own.lengths)
        _, scale = steps.forward(model, model.emit[steps.index])
        starts = np.cumsum(own.lengths) - own.lengths

        def by_text(values):
            return np.add.reduceat(values[own.index], starts)

        return pa.table({
            "doc_id": table.column("doc_id"), "n_tokens": pa.array(own.lengths), "n_known": pa.array(by_text((found > 0).astype(np.int64))),
            "train_tokens": pa.array([total] * len(own.lengths), pa.int64()), "base_score": pa.array(by_text(base)),
            "score": pa.array(steps.log10(scale) + by_text(inside))})

    answers = look_up(rows, bits, sorted_keys, counts)
    return rows.groupBy(BLOCK).cogroup(answers.groupBy("block")).applyInArrow(
        scores, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ``documents`` with a model of four fifths of them; ``held_out``
    marks the others."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    docs = read_table(spark, data_dir, "documents")
    scored = score(docs, "coalesce(crc32(cast(doc_id as string)) % 5 != 1, true)")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
