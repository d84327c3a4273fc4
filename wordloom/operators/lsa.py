"""Views of a fitted LSA model: latent vectors, unit rows, concept rankings
and explained variance.

Factors are tables: ``sigma (concept, sigma)``, ``v (term_id, v)`` and
``u (doc_id, u)``, with vectors as ``array<double>`` of length k'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _scale(vec: Column, sigma: list[float]) -> Column:
    sig = F.array(*[F.lit(float(s)) for s in sigma]) if sigma else F.array().cast("array<double>")
    return F.zip_with(vec, sig, lambda a, s: a * s)


def _norm(vec: Column) -> Column:
    return F.sqrt(F.aggregate(vec, F.lit(0.0), lambda acc, x: acc + x * x))


def latent_vectors(u: DataFrame, v: DataFrame, sigma: list[float]) -> DataFrame:
    """Term vectors V·S and document vectors U·S with their L2 norms."""
    terms = v.select(F.lit("term").alias("kind"), F.col("term_id").cast("long").alias("id"), _scale(F.col("v"), sigma).alias("vec"))
    docs = u.select(F.lit("doc").alias("kind"), F.col("doc_id").alias("id"), _scale(F.col("u"), sigma).alias("vec"))
    return terms.unionByName(docs).withColumn("norm", _norm(F.col("vec")))


def normalize_rows(latent: DataFrame, rel_tol: float = 1e-12) -> DataFrame:
    """Unit rows, leaving out rows whose norm is at most ``rel_tol`` times the
    largest norm of their kind (zero rows would otherwise give NaN)."""
    biggest = latent.groupBy("kind").agg(F.max("norm").alias("_max"))
    return (
        latent.join(F.broadcast(biggest), "kind")
        .where(F.col("norm") > F.col("_max") * F.lit(rel_tol))
        .select("kind", "id", F.transform("vec", lambda x: x / F.col("norm")).alias("unit"))
    )


def _exploded(factor: DataFrame, id_col: str, vec_col: str, num_concepts: int) -> DataFrame:
    return factor.select(id_col, F.posexplode(F.slice(F.col(vec_col), 1, num_concepts)).alias("concept", "weight"))


def concept_top(factor: DataFrame, id_col: str, vec_col: str, num_concepts: int, num_items: int) -> DataFrame:
    """Per concept, the items with the largest signed weight (ties to the
    smaller id): concept, rank (from 1), id and weight.

    ``row_number() <= n`` lets Spark keep only the top n per concept inside
    each task before the shuffle, so a concept's window never holds more than
    tasks x n rows.
    """
    w = Window.partitionBy("concept").orderBy(F.col("weight").desc(), F.col(id_col).asc())
    return (
        _exploded(factor, id_col, vec_col, num_concepts)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= num_items)
        .select(F.col("concept").cast("int").alias("concept"), F.col("rank").cast("int").alias("rank"), id_col, "weight")
    )


def concept_top_terms(v: DataFrame, vocab: DataFrame, num_concepts: int = 10, num_terms: int = 10) -> DataFrame:
    top = concept_top(v, "term_id", "v", num_concepts, num_terms)
    return top.join(vocab.select("term_id", "term"), "term_id").select(
        "concept", "rank", "term_id", "term", "weight"
    )


def concept_top_docs(u: DataFrame, doc_titles: DataFrame, num_concepts: int = 10, num_docs: int = 10) -> DataFrame:
    top = concept_top(u, "doc_id", "u", num_concepts, num_docs)
    return top.join(doc_titles.select("doc_id", "title"), "doc_id").select("concept", "rank", "doc_id", "title", "weight")


def concept_summary(top_terms: DataFrame, top_docs: DataFrame) -> DataFrame:
    """Per concept, its terms and its document titles in rank order, each
    joined by ', '."""
    t = top_terms.groupBy("concept").agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("t"))
    d = top_docs.groupBy("concept").agg(F.array_sort(F.collect_list(F.struct("rank", "title"))).alias("d"))
    return t.join(d, "concept", "full").select(
        "concept",
        F.array_join(F.transform(F.coalesce("t", F.array()), lambda x: x["term"]), ", ").alias("terms"),
        F.array_join(F.transform(F.coalesce("d", F.array()), lambda x: x["title"]), ", ").alias("docs"),
    )


def concept_report(sigma: DataFrame, top_terms: DataFrame, top_docs: DataFrame, num_concepts: int = 10) -> DataFrame:
    """Leading concepts with sigma and their top term and title arrays."""
    t = top_terms.groupBy("concept").agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("t"))
    d = top_docs.groupBy("concept").agg(F.array_sort(F.collect_list(F.struct("rank", "title"))).alias("d"))
    return (
        sigma.where(F.col("concept") < num_concepts)
        .join(t, "concept", "left").join(d, "concept", "left")
        .select(
            "concept", "sigma",
            F.coalesce(F.transform("t", lambda x: x["term"]), F.array().cast("array<string>")).alias("top_terms"),
            F.coalesce(F.transform("d", lambda x: x["title"]), F.array().cast("array<string>")).alias("top_docs"),
        )
    )


def explained_variance(sigma: DataFrame, total_sq: Column) -> DataFrame:
    """Share of the squared Frobenius norm captured per concept, and the
    running total. The window runs over k' rows only."""
    w = Window.orderBy("concept").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = (F.col("sigma") * F.col("sigma")) / total_sq
    return sigma.select("concept", "sigma", share.alias("share")).withColumn(
        "cumulative", F.least(F.sum("share").over(w), F.lit(1.0))
    )
