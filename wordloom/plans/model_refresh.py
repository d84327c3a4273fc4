"""Keep an LSA model in step with the dumps, rebuilding it only when needed.

Models are tables in folders of their own, one for each build, and never change
once written. The log of decisions says which of them is in force after each
dump, so searches that have loaded one are not disturbed by the next build.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import features, wiki
from wordloom.plans.wiki import K, NUM_TERMS, TermTables, article_terms, build_matrix, fit_lsa
from wordloom.session import new_output_dir
from wordloom.sources.tables import read_batches, read_table

DECISION_SCHEMA = "dump_date date, n_docs long, n_terms long, drift double, rebuilt boolean, model_date date"


def decisions(spark: SparkSession, store: str) -> DataFrame:
    """One row for each dump so far."""
    return read_batches(spark, f"{store}/decisions", DECISION_SCHEMA)


def model_dir(store: str, date: datetime.date) -> str:
    return f"{store}/models/{date:%Y%m%d}"


def model_in_force(spark: SparkSession, store: str) -> str | None:
    """The folder of the model that the last decision left in force, for
    :func:`wordloom.plans.wiki.load_search_model`."""
    last = decisions(spark, store).orderBy(F.desc("dump_date")).first()
    return model_dir(store, last.model_date) if last and last.model_date else None


def refresh_model(spark: SparkSession, store: str, date: datetime.date, current: TermTables, threshold: float = 0.1,
                  num_terms: int = NUM_TERMS, k: int = K) -> None:
    """Decide after a dump whether the model still fits the current articles, build
    another if not, and log the decision below ``store``.

    The drift is the share of today's vocabulary that the model in force lacks. A
    model is built if it exceeds ``threshold``, or if there is none yet.
    """
    out, model = model_dir(store, date), model_in_force(spark, store)
    stats = current.doc_term_counts.groupBy("term").agg(F.sum("count").cast("long").alias("cf"), F.count(F.lit(1)).alias("df"))
    features.vocabulary(stats, num_terms).write.mode("overwrite").parquet(f"{store}/vocabularies/{date:%Y%m%d}")
    vocabulary = spark.read.parquet(f"{store}/vocabularies/{date:%Y%m%d}")
    n_terms, drift = vocabulary.count(), None
    if model:
        unknown = vocabulary.join(spark.read.parquet(f"{model}/vocabulary").select("term"), "term", "left_anti").count()
        drift = unknown / n_terms if n_terms else 0.0
    rebuild = drift > threshold if model else n_terms > 0
    if rebuild:
        fit_lsa(spark, build_matrix(spark, current, out, num_terms), k)
    in_force = date if rebuild else datetime.datetime.strptime(model.rsplit("/", 1)[1], "%Y%m%d").date() if model else None
    # Written last: a run that stops before this decides again.
    spark.createDataFrame([(date, current.n_docs, n_terms, drift, rebuild, in_force)], DECISION_SCHEMA).write.mode("overwrite").parquet(
        f"{store}/decisions/date={date:%Y%m%d}")


def current_revisions(pages: DataFrame, until: str) -> DataFrame:
    """The record that holds each page's current revision (page_id, record_id)
    after all dumps up to a date (yyyymmdd)."""
    revisions = pages.where(wiki.dump_date(F.col("dump_name")) <= until).groupBy("page_id", "revision_id").agg(
        F.max("rev_ts").alias("rev_ts"), F.min("record_id").alias("record_id"))
    return revisions.groupBy("page_id").agg(F.max(F.struct("rev_ts", "revision_id", "record_id"))["record_id"].alias("record_id"))


def lsa_model_refresh(spark: SparkSession, data_dir: str, store: str | None = None, threshold: float = 0.1) -> DataFrame:
    """Apply the dumps in order of their dates, and decide after each whether the
    model has to be built again: one row for each date.

    Records are parsed and their terms counted once, for all revisions that are
    current after any dump; each dump then only picks its own.
    """
    store = store or new_output_dir(spark, "wiki-models")
    wiki.valid_pages(wiki.parse_records(read_table(spark, data_dir, "dump_pages"))).write.mode("overwrite").parquet(f"{store}/valid_pages")
    pages = spark.read.parquet(f"{store}/valid_pages")
    dates = [r.d for r in read_table(spark, data_dir, "dump_pages").select(wiki.dump_date(F.col("dump_name")).alias("d")).distinct().orderBy("d").collect()]
    for d in dates:
        current_revisions(pages, d).write.mode("overwrite").parquet(f"{store}/current/date={d}")
    current = read_batches(spark, f"{store}/current", "page_id long, record_id long, date int")
    used = pages.join(current.select("record_id").distinct(), "record_id", "left_semi").dropDuplicates(["record_id"])
    articles = wiki.with_article_reason(used).where("article_reason is null")
    # Terms are counted by record here, as a page has several revisions.
    terms = article_terms(
        spark, articles.select(F.col("record_id").alias("page_id"), "title", wiki.plain_text(F.col("title"), F.col("body")).alias("text")),
        read_table(spark, data_dir, "stop_words"), read_table(spark, data_dir, "lemma_lexicon"), f"{store}/terms")
    for d in dates:
        own = current.where(F.col("date") == int(d)).select(F.col("record_id").alias("doc_id"), "page_id")

        def of_pages(rows: DataFrame) -> DataFrame:
            return rows.join(own, "doc_id").drop("doc_id").withColumnRenamed("page_id", "doc_id")

        corpus = of_pages(terms.corpus)
        refresh_model(spark, store, datetime.datetime.strptime(d, "%Y%m%d").date(), TermTables(
            articles=None, term_rows=None, doc_term_counts=of_pages(terms.doc_term_counts), corpus=corpus, n_docs=corpus.count()), threshold)
    return decisions(spark, store)
