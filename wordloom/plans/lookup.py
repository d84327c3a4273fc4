"""Helps to find articles: keywords per article, other names that lead to an
article, and suggestions for search terms that the model doesn't know."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordloom.operators import terms, wiki
from wordloom.plans import wiki as plans
from wordloom.session import new_output_dir
from wordloom.sources.tables import read_table


def article_keywords(spark: SparkSession, data_dir: str, num_terms: int = 10) -> DataFrame:
    """The ``num_terms`` terms with the largest TF-IDF weight of each article."""
    m = plans.build_default_matrix(spark, data_dir)
    w = Window.partitionBy("doc_id").orderBy(F.round("weight", 6).desc(), F.col("term_id"))
    top = m.tfidf.where("weight > 0").withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= num_terms)
    return top.join(m.vocab.select("term_id", "term"), "term_id").join(m.terms.corpus.select("doc_id", "title"), "doc_id").select(
        "doc_id", "title", "rank", "term", "weight")


# ------------------------------------------------------------------ redirects


def follow_redirects(pages: DataFrame, out_dir: str) -> DataFrame:
    """The article that each redirect page leads to, over any number of steps.

    ``pages``: current pages with their ``article_reason``. Titles match exactly;
    of several pages with one title, articles come before redirects, then the
    smaller page id. Each pass doubles the steps looked ahead, so chains of n
    redirects take about log2(n) passes; what is open then runs in a circle.
    """
    spark = pages.sparkSession
    is_redirect = F.col("article_reason") == "redirect"
    named = pages.where(F.col("article_reason").isNull() | is_redirect)
    link = F.coalesce("redirect_title", F.nullif(F.regexp_extract("body", "\\[\\[([^\\[\\]|]*)(?:\\|[^\\[\\]]*)?\\]\\]", 1), F.lit("")))
    target = F.regexp_replace(F.regexp_replace(link, "(?s)#.*", ""), "^\\s+|\\s+$", "")
    goals = named.groupBy(F.col("title").alias("target")).agg(
        F.min(F.struct(F.coalesce(is_redirect, F.lit(False)).alias("is_redirect"), "page_id")).alias("goal"))
    # ``ahead`` is the page reached after ``hops`` redirects; ``open`` if it is one itself.
    named.where(is_redirect).select("page_id", "title", F.nullif(target, F.lit("")).alias("target")).join(
        goals, "target", "left"
    ).select("page_id", "title", "target", F.col("goal.page_id").alias("ahead"), F.lit(1).alias("hops"),
             F.coalesce("goal.is_redirect", F.lit(False)).alias("open")).write.parquet(f"{out_dir}/0")
    steps = spark.read.parquet(f"{out_dir}/0")
    n_redirects, looked, number = steps.count(), 1, 0
    while looked <= n_redirects and not steps.where("open").isEmpty():
        later = steps.select(F.col("page_id").alias("ahead"), F.col("ahead").alias("next"), F.col("hops").alias("more"),
                             F.col("open").alias("still_open"))
        moved = steps.where("open").join(later, "ahead").select(
            "page_id", "title", "target", F.col("next").alias("ahead"), (F.col("hops") + F.col("more")).alias("hops"),
            F.col("still_open").alias("open"))
        number += 1
        looked *= 2
        steps.where("not open").unionByName(moved).write.parquet(f"{out_dir}/{number}")
        steps = spark.read.parquet(f"{out_dir}/{number}")
    reached = ~F.col("open") & F.col("ahead").isNotNull()
    return steps.select("page_id", "title", "target", F.when(reached, F.col("ahead")).alias("article_id"),
                        F.when(reached, F.col("hops")).alias("hops"))


def redirect_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article behind every current redirect page."""
    out_dir = new_output_dir(spark, "redirects")
    records = wiki.valid_pages(wiki.parse_records(read_table(spark, data_dir, "dump_pages")))
    pages = plans.apply_dump(spark, None, records, f"{out_dir}/pages")
    return follow_redirects(wiki.with_article_reason(pages), f"{out_dir}/steps")


# ------------------------------------------------------------------ suggestions


def _shortened(word: Column) -> Column:
    """All strings that differ from ``word`` by one deleted character."""
    cut = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(
        F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
    return F.when(F.length(word) > 0, cut).otherwise(F.array().cast("array<string>"))


def _variants(word: str) -> Column:
    """The word and all strings with one or two of its characters deleted. Two
    words within two edits of each other share at least one of these."""
    one = F.array_distinct(_shortened(F.col(word)))
    return F.array_distinct(F.concat(F.array(word), one, F.flatten(F.transform(one, _shortened))))


def suggest_terms(requests: DataFrame, vocab: DataFrame, lexicon: DataFrame) -> DataFrame:
    """For each requested term outside the vocabulary: the vocabulary term that
    equals it in lower case, else its lemma, else the nearest within two edits."""
    named = requests.select("request_id", F.explode(F.array_distinct(F.concat(
        F.array("term"), F.coalesce("terms", F.array().cast("array<string>"))))).alias("asked")).dropna(subset=["asked"])
    unknown = named.groupBy("asked").agg(F.count_distinct("request_id").alias("n_requests")).join(
        vocab.select(F.col("term").alias("asked")), "asked", "left_anti")
    trimmed = unknown.withColumn("trimmed", F.regexp_replace("asked", "^\\s+|\\s+$", ""))
    lemmas = terms.lexicon_map(lexicon)
    forms = (
        trimmed.withColumn("lowered", F.lower("trimmed"))
        .join(lemmas.select(F.col("form").alias("trimmed"), F.col("lemma").alias("exact")), "trimmed", "left")
        .join(lemmas.select(F.col("form").alias("lowered"), F.col("lemma").alias("loose")), "lowered", "left")
        .withColumn("lemma", F.lower(F.coalesce("exact", "loose", "lowered")))
        .join(vocab.select(F.col("term").alias("lowered"), F.col("term").alias("same")), "lowered", "left")
        .join(vocab.select(F.col("term").alias("lemma"), F.col("term").alias("base")), "lemma", "left")
        .select("asked", "n_requests", "lowered", F.coalesce("same", "base").alias("direct"))
    )
    longest = vocab.agg(F.max(F.length("term"))).first()[0] or 0
    open_ = forms.where(F.col("direct").isNull() & (F.length("lowered") <= longest + 2)).select("lowered").distinct()
    near = (
        open_.select("lowered", F.explode(_variants("lowered")).alias("variant"))
        .join(vocab.select("term_id", "term", F.explode(_variants("term")).alias("variant")), "variant")
        .select("lowered", "term_id", "term").distinct()
        .withColumn("edits", F.levenshtein("lowered", "term")).where("edits <= 2")
        .groupBy("lowered").agg(F.min(F.struct("edits", "term_id", "term"))["term"].alias("near"))
    )
    return forms.join(near, "lowered", "left").select("asked", "n_requests", F.coalesce("direct", "near").alias("suggestion"))


def search_term_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary terms to offer for requested terms that the model doesn't know."""
    vocab = plans.vocabulary(spark, data_dir)
    return suggest_terms(read_table(spark, data_dir, "search_requests"), vocab, read_table(spark, data_dir, "lemma_lexicon"))
