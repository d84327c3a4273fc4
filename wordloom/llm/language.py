"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams. The weights are
trained with follow-the-regularised-leader under an elastic-net penalty, and a
temperature fitted on other documents makes the scores probabilities.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import chunks
from wordloom.sources.tables import read_table

BITS = 15
UNKNOWN = "und"
_PLAIN = np.array([c if 97 <= c <= 122 or c > 127 else 32 for c in range(256)], np.uint64)


def _counts(texts: list[str | None], group: int = 64):
    """Counts of hashed character pairs and triples, for ``group`` texts at a
    time. ASCII characters that aren't letters count as blanks."""
    for at in range(0, len(texts), group):
        some = [(x or "").lower() for x in texts[at : at + group]]
        size = np.array([len(x) for x in some])
        code = np.frombuffer("".join([f"{x}  " for x in some]).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        code = np.where(code < 256, _PLAIN[np.minimum(code, 255)], code)
        pairs = code[:-1] * np.uint64(0x9E3779B97F4A7C15) + code[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
        triples = pairs[:-1] + code[2:] * np.uint64(0x165667B19E3779F9)
        row = np.repeat(np.arange(len(some)), size + 2)[:-2]
        inside = np.arange(len(row)) - np.repeat(np.cumsum(size + 2) - size - 2, size + 2)[:-2] < size[row]
        row = row[inside] << BITS
        counts = np.zeros(len(some) << BITS)
        for grams in (pairs[:-1], triples):
            grams = grams[inside]
            grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            counts += np.bincount(row + (grams >> np.uint64(64 - BITS)).astype(np.int64), minlength=len(counts))
        yield counts.reshape(len(some), -1)


def _features(texts: list[str | None], idf: np.ndarray):
    """TF-IDF rows of length one."""
    for counts in _counts(texts):
        x = np.log1p(counts) * idf
        yield x / np.maximum(np.sqrt((x * x).sum(axis=1, keepdims=True)), 1e-12)


def _follow_the_leader(rows, labels: int, epochs: int, alpha: float = 2.0, beta: float = 1.0, l1: float = 1e-3, l2: float = 1e-3) -> np.ndarray:
    """FTRL-Proximal over (feature numbers, values, label) rows."""
    z, n = np.zeros((1 << BITS, labels)), np.zeros((1 << BITS, labels))

    def weights(z, n):
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0)

    for _ in range(epochs):
        for at, x, label in rows:
            w = weights(z[at], n[at])
            p = np.exp(x @ w - (x @ w).max())
            p /= p.sum()
            p[label] -= 1
            g = x[:, None] * p
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weights(z, n)


def identify(docs: DataFrame, learn: str, per_language: int = 1500, epochs: int = 3, trainers: int = 4,
             id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Rows (id, lang_pred, score): the language of every text, and how likely
    it is to be right.

    Only texts for which the SQL condition ``learn`` holds and whose language is
    known are learned from: document frequencies come from all of them, the
    weights from about ``per_language`` different texts of each language, and the
    temperature from about a third as many others. A prediction sees the text
    alone. ``lang_pred`` is 'und' with score 0 for null and for texts without a
    letter, or if there is nothing to learn from. Repeated rows are judged each;
    null ids stay null; other columns are left out.
    """
    spark = docs.sparkSession
    learned = docs.where(learn).where(F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("text is not null")
    sizes = learned.groupBy("lang", F.xxhash64("text").alias("text")).agg(F.count("*").alias("copies")).groupBy("lang").agg(
        F.count("*").alias("texts"), F.sum("copies").alias("copies")).collect()
    texts = {r.lang: r.texts for r in sizes}
    languages = sorted(texts)
    total = sum(r.copies for r in sizes)

    def frequencies(batches):
        seen = np.zeros(1 << BITS, np.int64)
        for part in chunks.slices(batches, "text"):
            for counts in _counts(part.column("text").to_pylist()):
                seen += np.count_nonzero(counts, axis=0)
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["feature", "n"])

    found = learned.select("text").mapInArrow(frequencies, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    idf = np.full(1 << BITS, np.log(1.0 + total) + 1)
    idf[found.column("feature").to_numpy()] = np.log((1 + total) / (1 + found.column("n").to_numpy())) + 1

    # Texts are drawn by their hash: the first part trains, the next calibrates. All
    # copies of a text are drawn together, and then count once.
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    share = F.lit(0.0)
    for name in languages:
        share = F.when(F.col("lang") == name, min(0.75, per_language / texts[name])).otherwise(share)

    def fit(batches):
        rows = []
        for part in chunks.slices(batches, "text"):
            names = part.column("lang").to_pylist()
            for i, x in enumerate(x for group in _features(part.column("text").to_pylist(), idf) for x in group):
                at = np.flatnonzero(x)
                rows.append((at, x[at], languages.index(names[i])))
        if rows:
            w = _follow_the_leader(rows, len(languages), epochs).ravel() * len(rows)
            at = np.flatnonzero(w)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(w[at], len(rows)))], ["at", "value"])

    # The trainers' weights are averaged by their numbers of texts, which stand at -1.
    found = learned.where(draw < share).distinct().repartition(trainers, F.xxhash64("text")).mapInArrow(fit, "at long, value double").groupBy("at").agg(
        F.sum("value").alias("value")).toArrow()
    at, value = found.column("at").to_numpy(), found.column("value").to_numpy()
    weights = np.zeros((1 << BITS, max(len(languages), 1)))
    weights.ravel()[at[at >= 0]] = value[at >= 0] / value[at < 0].sum() if len(at) else 0
    model = spark.sparkContext.broadcast((idf, weights))

    def margins(batches):
        idf, weights = model.value
        for part in chunks.slices(batches, "text"):
            rows = [x @ weights for x in _features(part.column("text").to_pylist(), idf)]
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(np.concatenate(rows).tolist(), pa.list_(pa.float64()))], ["lang", "margins"])

    other = learned.where((draw >= share) & (draw < share * F.lit(4 / 3))).distinct().mapInArrow(margins, "lang string, margins array<double>").toArrow()
    heat = 1.0
    if other.num_rows:
        m, label = np.array(other.column("margins").to_pylist()), np.array([languages.index(x) for x in other.column("lang").to_pylist()])

        def loss(t):
            s = m / t
            return (np.log(np.exp(s - s.max(axis=1, keepdims=True)).sum(axis=1)) + s.max(axis=1) - s[np.arange(len(s)), label]).mean()

        heat = float(min(np.geomspace(0.05, 20, 200), key=loss))

    def predict(batches):
        idf, weights = model.value
        for part in chunks.slices(batches, "text"):
            texts = part.column("text").to_pylist()
            s = np.concatenate([x @ weights for x in _features(texts, idf)]) / heat
            p = np.exp(s - s.max(axis=1, keepdims=True))
            score = p.max(axis=1) / p.sum(axis=1)
            known = np.array([bool(languages and x and any(map(str.isalpha, x))) for x in texts])
            names = [languages[i] if k else UNKNOWN for i, k in zip(s.argmax(axis=1).tolist(), known.tolist())]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(names), pa.array(np.where(known, score, 0.0))], ["id", "lang_pred", "score"])

    asked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return asked.mapInArrow(predict, f"id {asked.schema['id'].dataType.simpleString()}, lang_pred string, score double").withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all ``documents``, learned from two thirds of them;
    ``held_out`` marks the others."""
    third = "coalesce(crc32(cast(doc_id as string)) % 3 = 1, false)"
    found = identify(read_table(spark, data_dir, "documents"), f"not {third}")
    return found.select("doc_id", F.expr(third).alias("held_out"), "lang_pred", "score")
