"""Judge documents by how well a language model of trusted text predicts them.

The model is an interpolated n-gram model of bytes with modified Kneser-Ney
smoothing. Its counts, discounts and probabilities are joins over the n-grams
of trusted documents. Every document's n-grams are then looked up in shards of
that table, which gives its perplexity, and documents above a quantile of the
trusted documents of their language are rejected. Texts that say the same words
over and over can be as predictable as prose, so documents that repeat
themselves more than trusted ones do are rejected too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm import chunks
from wordloom.llm.blocks import BLOCK, look_up, shards_for, values_of, with_blocks
from wordloom.session import new_output_dir
from wordloom.sources.tables import read_table

ORDER = 4
#: An n-gram is a number: its length above bit 40, its bytes below. Contexts count 8 more.
LENGTH, CONTEXT = 1 << 40, 8 << 40
#: An n-gram is repeated if it also starts at most so many bytes before.
NEAR = 64
#: Bytes of text scored at once; this takes about 65 times as much memory.
PART = 1 << 20
#: From so many documents on, a language sets thresholds of its own; with fewer, a high quantile is just the largest value.
ENOUGH = 100


def _ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte of the texts, and the texts' offsets.
    Each text is read as if line ends stood before it."""
    before, nothing = (pa.scalar(x, pa.large_string()) for x in ("\n" * (ORDER - 1), ""))
    padded = pc.binary_join_element_wise(before, pc.fill_null(column.cast(pa.large_string()), ""), nothing)
    data, offsets = chunks.buffers(padded)
    out = np.full(max(len(data) - ORDER + 1, 0), ORDER * LENGTH)
    for j in range(ORDER):
        out += data[j : j + len(out)].astype(np.int64) << (8 * (ORDER - 1 - j))
    length = np.diff(offsets) - ORDER + 1
    ends = np.concatenate([[0], np.cumsum(length)])
    at = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], length)
    return out[at], ends


def _shorter(gram: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """An n-gram without its first byte, and its context: without its last."""
    value = gram - order * LENGTH
    return (value & ((1 << 8 * (order - 1)) - 1)) + (order - 1) * LENGTH, (value >> 8) + (order - 1) * LENGTH + CONTEXT


def _key(gram: np.ndarray) -> np.ndarray:
    return chunks.mix(gram.astype(np.uint64))


def kneser_ney(counts: DataFrame, folder: str) -> DataFrame:
    """log10 probabilities (gram, value) from the counts (gram, n) of n-grams of
    length ORDER; for a context, the log10 weight of its shorter n-grams. The
    tables of each length are written below ``folder`` and joined from there."""
    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return df.sparkSession.read.parquet(f"{folder}/{name}")

    parts, tables = {ORDER: counts}, []
    suffix = {k: F.expr(f"(gram & {(1 << 8 * (k - 1)) - 1}L) + {(k - 1) * LENGTH}L") for k in range(1, ORDER + 1)}
    prefix = {k: F.expr(f"shiftright(gram - {k * LENGTH}L, 8) + {(k - 1) * LENGTH + CONTEXT}L") for k in range(1, ORDER + 1)}
    for k in range(ORDER - 1, 0, -1):  # shorter ones count the different bytes before them
        parts[k] = stored(parts[k + 1].groupBy(suffix[k + 1].alias("gram")).agg(F.count("n").alias("n")), f"counts{k}")
    lower = None
    for k in range(1, ORDER + 1):
        seen = {r.n: r["count"] for r in parts[k].where("n <= 4").groupBy("n").count().collect()}
        n1, n2, n3, n4 = (seen.get(i, 0) for i in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2) if n1 else 0.5
        cut = [i + 1 - (i + 2) * y * b / a if a and b else 0.5 for i, (a, b) in enumerate([(n1, n2), (n2, n3), (n3, n4)])]
        cut = [min(max(c, 0.1), i + 0.9) for i, c in enumerate(cut)]
        discount = F.when(F.col("n") == 1, cut[0]).when(F.col("n") == 2, cut[1]).otherwise(cut[2])
        grams = parts[k].withColumns({"context": prefix[k], "less": discount})
        contexts = stored(grams.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("less") / F.sum("n")).alias("rest")), f"contexts{k}")
        p = (F.col("n") - F.col("less")) / F.col("total")
        grams = grams.join(contexts, "context")
        if k == 1:
            grams = grams.select("gram", (p + F.col("rest") / 256).alias("p"))
            tables.append(contexts.select(F.col("context").alias("gram"), (F.col("rest") / 256).alias("p")))
        else:
            grams = grams.withColumn("suffix", suffix[k]).join(lower.select(F.col("gram").alias("suffix"), F.col("p").alias("q")), "suffix").select(
                "gram", (p + F.col("rest") * F.col("q")).alias("p"))
            tables.append(contexts.select(F.col("context").alias("gram"), F.col("rest").alias("p")))
        lower = stored(grams, f"grams{k}")
        tables.append(lower)
    out = tables[0]
    for t in tables[1:]:
        out = out.union(t)
    return out.select("gram", F.log10("p").alias("value"))


def _distinct(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of length ORDER, which of them each one is, and how far
    before it the same one stands (0 if nowhere)."""
    place = np.uint64(32)
    key = (grams - ORDER * LENGTH).astype(np.uint64) << place | np.arange(len(grams), dtype=np.uint64)
    key.sort()  # one plain sort: the position fills the low bits
    value, at = (key >> place).astype(np.int64), (key & np.uint64(2**32 - 1)).astype(np.int64)
    new = np.diff(value, prepend=-1) > 0
    index, back = np.empty(len(grams), np.int64), np.empty(len(grams), np.int64)
    index[at] = np.cumsum(new) - 1
    back[at] = np.where(new, 0, np.diff(at, prepend=0))
    return value[new] + ORDER * LENGTH, index, back


def _levels(grams: np.ndarray) -> list[np.ndarray]:
    """Distinct n-grams of each length, the longest first."""
    out = [grams]
    for k in range(ORDER, 1, -1):
        out.append(np.unique(_shorter(out[-1], k)[0]))
    return out


def perplexities(docs: DataFrame, trusted: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """Rows (id, lang, perplexity, repeated): how well each text is predicted
    from the texts of ``trusted``, and the share of its n-grams that also stand
    shortly before. Texts without a character have null."""
    spark = docs.sparkSession

    def count(batches):
        for part in chunks.slices(batches, "text"):
            gram, n = np.unique(_ngrams(part.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(n)], ["gram", "n"])

    def keyed(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_key(batch.column("gram").to_numpy()).view(np.int64)), batch.column("value")], ["key", "value"])

    folder = new_output_dir(spark, "ngrams")
    trusted.select(F.col(text_col).alias("text")).mapInArrow(count, "gram long, n long").groupBy("gram").agg(
        F.sum("n").alias("n")).write.parquet(f"{folder}/counts")
    kneser_ney(spark.read.parquet(f"{folder}/counts"), folder).mapInArrow(keyed, "key long, value double").write.parquet(f"{folder}/model")

    rows, bits = with_blocks(docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")), "text")

    def keys_of(levels: list[np.ndarray]) -> np.ndarray:
        keys = []
        for k, grams in zip(range(ORDER, 0, -1), levels):
            keys += [_key(grams), _key(np.unique(_shorter(grams, k)[1]))]
        return np.sort(np.concatenate(keys))

    def parts(table: pa.Table):
        return chunks.slices(table.combine_chunks().to_batches(), "text", PART)

    def asked(table: pa.Table) -> np.ndarray:
        return np.unique(np.concatenate([keys_of(_levels(np.unique(_ngrams(part.column("text"))[0]))) for part in parts(table)]))

    def judge(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, values = asked(table), values_of(answers)
        return pa.concat_tables([scored(part, keys, values) for part in parts(table)])

    def scored(part: pa.RecordBatch, keys: np.ndarray, values: np.ndarray) -> pa.Table:
        grams, ends = _ngrams(part.column("text"))
        distinct, index, back = _distinct(grams)
        levels, p, longer = _levels(distinct), None, None
        for k in range(1, ORDER + 1):
            grams = levels[ORDER - k]
            suffix, context = _shorter(grams, k)
            own = values[np.searchsorted(keys, _key(grams))]
            weight = np.nan_to_num(values[np.searchsorted(keys, _key(context))])
            p = np.where(np.isnan(own), weight + (0 if k == 1 else p[np.searchsorted(longer, suffix)]), own)
            longer = grams
        length = np.diff(ends)
        row = np.repeat(np.arange(len(length)), length)
        total = np.bincount(row, p[index], len(length))
        near = (back > 0) & (back <= NEAR) & (back <= np.arange(len(row)) - ends[row])  # and in the same text
        with np.errstate(invalid="ignore", divide="ignore"):
            result, repeated = 10 ** (-total / length), np.bincount(row[near], minlength=len(length)) / length
        return pa.table({"id": part.column("id"), "lang": part.column("lang"), "perplexity": pa.array(result, mask=length == 0),
                         "repeated": pa.array(repeated, mask=length == 0)})

    model = spark.read.parquet(f"{folder}/model")
    bits, copies = shards_for(model.count(), 1 << bits)
    answers = look_up(rows, bits, asked, model, copies)
    kinds = dict(rows.dtypes)
    return rows.groupBy(BLOCK).cogroup(answers.groupBy("block")).applyInArrow(
        judge, f"id {kinds['id']}, lang {kinds['lang']}, perplexity double, repeated double")


def learned_from(trusted_ids: DataFrame, fit_documents: int | None = None) -> DataFrame:
    """The ids that the language model learns from, out of distinct ones: four
    fifths by their hash, as the others set the thresholds. Fewer only if
    ``fit_documents`` limits them."""
    id_col = trusted_ids.columns[0]
    place = -F.shiftright(F.xxhash64(id_col), 12)  # short enough for an exact quantile
    last = trusted_ids.agg(F.percentile_approx(place, 0.2, 10_000)).first()[0]
    learned = trusted_ids.where(place > F.lit(last))
    return learned if fit_documents is None else learned.orderBy(F.xxhash64(id_col), id_col).limit(fit_documents)


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, quantile: float = 0.99, margin: float = 1.1, fit_documents: int | None = None,
                  id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Rows (id, lang, perplexity, threshold, repeated, repeated_threshold,
    kept) for all documents; those above a threshold aren't kept.

    ``trusted_ids`` holds ids of documents of known quality. The language model
    learns from four fifths of them (``fit_documents`` at most, if given). They
    set each language's thresholds, ``margin`` times the ``quantile`` of their
    perplexities and of their shares of repeated n-grams. Only documents left out
    of the model count for perplexity: a text that was learned from is predicted better than any
    new one. Languages with few of them take the thresholds of all where those
    are higher; languages without any, and null, always do. Null and empty texts
    have no perplexity and aren't kept. Without any trusted
    document every other text is kept. Repeated rows are judged each; null ids
    stay null.
    """
    trusted_ids = trusted_ids.select(F.col(trusted_ids.columns[0]).alias(id_col)).where(F.col(id_col).isNotNull()).distinct()
    spark, folder = docs.sparkSession, new_output_dir(docs.sparkSession, "perplexity")
    learned_from(trusted_ids, fit_documents).write.parquet(f"{folder}/learned")
    fit = spark.read.parquet(f"{folder}/learned")
    # The ids are too many to broadcast, and this join needn't sort the texts.
    learned_texts = docs.select(id_col, text_col).join(fit.hint("shuffle_hash"), id_col, "left_semi")
    perplexities(docs, learned_texts, id_col, text_col, lang_col).write.parquet(f"{folder}/texts")
    found = spark.read.parquet(f"{folder}/texts")
    measures = {"perplexity": "threshold", "repeated": "repeated_threshold"}
    limits = [x for m, t in measures.items() for x in ((F.percentile_approx(m, quantile, 10_000) * margin).alias(t), F.count(m).alias(f"n_{m}"))]
    learned = trusted_ids.join(fit.withColumn("learned", F.lit(True)), id_col, "left").withColumnRenamed(id_col, "id")
    known = found.join(learned, "id").withColumn("perplexity", F.when(F.col("learned").isNull(), F.col("perplexity")))
    overall = known.agg(*limits).first()
    own = [F.when(F.col(f"n_{m}") >= ENOUGH, F.col(t)).otherwise(F.greatest(t, F.lit(overall[t]).cast("double"))).alias(t) for m, t in measures.items()]
    known.where("lang is not null").groupBy("lang").agg(*limits).select("lang", *own).write.parquet(f"{folder}/levels")
    levels = spark.read.parquet(f"{folder}/levels")  # of known size now, so that a common language needn't go to one task
    judged = found.join(levels, "lang", "left").withColumns({t: F.coalesce(t, F.lit(overall[t]).cast("double")) for t in measures.values()})
    kept = F.col("perplexity").isNotNull()
    for m, t in measures.items():
        kept &= F.coalesce(F.col(m) <= F.col(t), F.lit(True))
    return judged.select(F.col("id").alias(id_col), "lang", "perplexity", "threshold", "repeated", "repeated_threshold", kept.alias("kept"))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents labelled as good and not toxic."""
    return read_table(spark, data_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all ``documents`` by the labelled ones."""
    return judge_quality(read_table(spark, data_dir, "documents"), trusted_documents(spark, data_dir))
