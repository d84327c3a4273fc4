"""Term statistics and TF-IDF features in long form.

Sparse vectors are rows: ``(doc, feature, value)``. Both pipelines use the
same formulas: raw counts, document frequency, smoothed IDF
``ln((N + 1) / (df + 1))`` and TF-IDF = count x IDF with no length
normalisation. N is always passed in from the corpus table, never derived
from the long-form rows, because documents without features still count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordloom.functions.text import bucket_of

NUM_FEATURES = 1 << 20


def smoothed_idf(n_docs: Column, df: Column) -> Column:
    return F.log((n_docs + F.lit(1)) / (df + F.lit(1)))


# ---------------------------------------------------------------- hashed features


def hashing_tf(words: DataFrame, id_col: str = "line_id", num_features: int = NUM_FEATURES,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Count words per document in hash buckets; colliding words add up."""
    return (
        words.select(id_col, *keep, bucket_of(F.col("word"), num_features).alias("bucket"))
        .groupBy(id_col, *keep, "bucket")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def bucket_idf(tf: DataFrame, n_docs: Column, id_col: str = "line_id") -> DataFrame:
    """Document frequency and smoothed IDF per used bucket.

    ``tf`` has one row per (document, bucket), so df is a plain count.
    ``n_docs`` is a scalar column (usually a scalar subquery).
    """
    return (
        tf.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("df"))
        .select("bucket", "df", n_docs.cast("long").alias("n_docs"))
        .withColumn("idf", smoothed_idf(F.col("n_docs"), F.col("df")))
    )


def tfidf_weights(tf: DataFrame, idf: DataFrame, default_idf: Column | None = None,
                  key: str = "bucket") -> DataFrame:
    """Multiply counts by IDF. A feature without an IDF row uses ``default_idf``
    (``ln(N + 1)`` for a bucket no training document used)."""
    joined = tf.join(idf.select(key, "idf"), key, "left")
    idf_col = F.col("idf") if default_idf is None else F.coalesce(F.col("idf"), default_idf)
    return joined.withColumn("weight", F.col("count") * idf_col).drop("idf")


# ---------------------------------------------------------------- vocabulary features


def vocabulary(stats: DataFrame, num_terms: int = 20_000) -> DataFrame:
    """The ``num_terms`` terms with the highest cf, ranked by cf descending
    then term ascending (code point order); term_id is the 0-based rank.

    ``orderBy().limit()`` runs as a distributed top-k (per-task heaps), so the
    single-partition window below only ever sees ``num_terms`` rows.
    """
    top = stats.orderBy(F.col("cf").desc(), F.col("term").asc()).limit(num_terms)
    w = Window.orderBy(F.col("cf").desc(), F.col("term").asc())
    return top.select(
        (F.row_number().over(w) - 1).cast("int").alias("term_id"), "term", "cf", "df"
    )


def term_counts(doc_term_counts: DataFrame, vocab: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per-document counts of vocabulary terms; other terms are ignored."""
    return doc_term_counts.join(vocab.select("term", "term_id"), "term").select(id_col, "term_id", "count")


def term_idf(vocab: DataFrame, n_docs: Column) -> DataFrame:
    """Smoothed IDF of each vocabulary term (df comes with the vocabulary)."""
    return vocab.select(
        "term_id", "term", "df", n_docs.cast("long").alias("n_docs")
    ).withColumn("idf", smoothed_idf(F.col("n_docs"), F.col("df")))


def term_tfidf(counts: DataFrame, idf: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """count x idf per (document, vocabulary term); zero weights are kept."""
    return counts.join(idf.select("term_id", "idf"), "term_id").select(
        id_col, "term_id", (F.col("count") * F.col("idf")).alias("weight")
    )


def pack_rows(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One packed sparse row per document: term_ids ascending and weights in
    the same order. Documents without terms get empty arrays."""
    packed = weights.groupBy(id_col).agg(
        F.sort_array(F.collect_list(F.struct("term_id", "weight"))).alias("entries")
    )
    return docs.join(packed, id_col, "left").select(
        "*",
        F.coalesce(F.transform("entries", lambda e: e["term_id"]), F.array().cast("array<int>")).alias("term_ids"),
        F.coalesce(F.transform("entries", lambda e: e["weight"]), F.array().cast("array<double>")).alias("weights"),
    ).drop("entries")
