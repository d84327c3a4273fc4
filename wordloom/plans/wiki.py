"""Wiki dump jobs: validate and parse dump records, merge them into a
current-articles table, turn articles into terms, build the TF-IDF
document-term matrix and its truncated SVD, and answer relevance searches.

Functions taking ``(spark, data_dir)`` read ``dump_pages``, ``stop_words``,
``lemma_lexicon`` and ``search_requests`` from ``data_dir``. Stages that
later stages reuse (articles, per-document term counts, the matrix and the
factors) are written below ``out_dir``, by default a fresh folder under
``spark.checkpoint.dir``, and read back, so each is computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordloom.operators import features, lsa, search, svd, terms, topics, wiki
from wordloom.session import even_tasks, new_output_dir
from wordloom.sources.files import read_dump_files
from wordloom.sources.tables import read_table

NUM_TERMS = 20_000
K = 100
NUM_CONCEPTS = 10
TOP_ITEMS = 10
# The fewest and the most articles whose terms a task counts, and rows of the matrix it multiplies.
TEXTS = (250, 4_000)
MATRIX_ROWS = (500, 40_000)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dump_pages")


# ------------------------------------------------------------------ records and pages


def dump_record_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Verdict per record; invalid records are written to a quarantine table."""
    out_dir = out_dir or new_output_dir(spark, "dump-validation")
    parsed = wiki.parse_records(_records(spark, data_dir))
    parsed.select("record_id", "reason").write.mode("overwrite").parquet(f"{out_dir}/_verdicts")
    verdicts = spark.read.parquet(f"{out_dir}/_verdicts")
    quarantine(verdicts, _records(spark, data_dir), out_dir)
    return wiki.record_validation(verdicts)


def quarantine(parsed: DataFrame, records: DataFrame, out_dir: str) -> None:
    """Write the invalid records, each with its reason, to ``<out_dir>/quarantine``."""
    bad = parsed.where(F.col("reason").isNotNull()).select("record_id", "reason")
    records.join(bad, "record_id").write.mode("overwrite").parquet(f"{out_dir}/quarantine")


def wiki_page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return wiki.valid_pages(wiki.parse_records(_records(spark, data_dir))).select(*wiki.PAGE_COLUMNS)


def wiki_article_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = wiki.with_article_reason(wiki_page_scan(spark, data_dir))
    return pages.select("record_id", F.col("article_reason").isNull().alias("is_article"), F.col("article_reason").alias("reason"))


def _article_records(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = wiki.with_article_reason(wiki.valid_pages(wiki.parse_records(_records(spark, data_dir))))
    return pages.where(F.col("article_reason").isNull())


def wiki_plain_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _article_records(spark, data_dir).select(
        "record_id", "title", wiki.plain_text(F.col("title"), F.col("body")).alias("text")
    )


def wiki_article_extract(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Article records with page and revision identity and plain text; written
    as the article table."""
    out_dir = out_dir or new_output_dir(spark, "wiki-extract")
    arts = _article_records(spark, data_dir).select(
        "record_id", "dump_name", "page_id", "revision_id", "rev_ts", "title",
        wiki.plain_text(F.col("title"), F.col("body")).alias("text"),
    )
    arts.write.mode("overwrite").parquet(f"{out_dir}/articles")
    return spark.read.parquet(f"{out_dir}/articles")


# ------------------------------------------------------------------ current articles


STATE_COLUMNS = ("page_id", "revision_id", "rev_ts", "first_seen_dump", "record_id", "ns", "title", "redirect_title", "body")


def apply_dump(spark: SparkSession, state_dir: str | None, pages: DataFrame, new_state_dir: str) -> DataFrame:
    """Merge valid page records into the page state and write the new state.

    The state keeps each page's current record of any kind, so an older
    article revision arriving later cannot bring back a page whose newer
    revision is not an article. Applying the same records again gives the
    same state.
    """
    incoming = pages.select(
        "page_id", "revision_id", "rev_ts", F.col("dump_name").alias("first_seen_dump"), "record_id", "ns",
        "title", "redirect_title", "body",
    )
    if state_dir is not None:
        incoming = spark.read.parquet(state_dir).select(*STATE_COLUMNS).unionByName(incoming)
    wiki.merge_current(incoming).select(*STATE_COLUMNS).write.mode("overwrite").parquet(new_state_dir)
    return spark.read.parquet(new_state_dir)


def upsert_dumps(spark: SparkSession, records: DataFrame, out_dir: str, one_by_one: bool = False) -> DataFrame:
    """Merge dump records into the current-articles table.

    With ``one_by_one`` the dumps are applied in order of their date, all files
    of a date together, each date producing a new state version; otherwise all
    records are merged at once (the merge is order-independent, so both give the
    same table). Records are parsed once, into ``<out_dir>/parsed``; the reason why
    one is invalid stands there too.
    """
    wiki.parse_records(records).write.mode("overwrite").parquet(f"{out_dir}/parsed")
    pages = wiki.valid_pages(spark.read.parquet(f"{out_dir}/parsed"))
    if one_by_one:
        date = wiki.dump_date(F.col("dump_name"))
        parts = [pages.where(date == r.d) for r in pages.select(date.alias("d")).distinct().orderBy("d").collect()]
    else:
        parts = [pages]
    state = None
    for i, part in enumerate(parts or [pages]):
        following = f"{out_dir}/state/v{i:05d}"
        apply_dump(spark, state, part, following)
        state = following
    wiki.current_articles(spark.read.parquet(state)).write.mode("overwrite").parquet(f"{out_dir}/current_articles")
    return spark.read.parquet(f"{out_dir}/current_articles")


def wiki_article_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current articles, applying the dumps one by one in date order."""
    out_dir = out_dir or new_output_dir(spark, "wiki-upsert")
    return upsert_dumps(spark, _records(spark, data_dir), out_dir, one_by_one=True)


# ------------------------------------------------------------------ terms


@dataclass
class TermTables:
    articles: DataFrame  # doc_id, title, ...
    term_rows: DataFrame  # doc_id, token_no, term
    doc_term_counts: DataFrame  # doc_id, term, count (corpus documents only)
    corpus: DataFrame  # doc_id, title, n_terms
    n_docs: int


def article_terms(spark: SparkSession, articles: DataFrame, stop_words: DataFrame, lexicon: DataFrame,
                  out_dir: str, min_terms: int = 2) -> TermTables:
    """Tokens -> lemmas -> filtered terms for every article, then the corpus of
    documents with at least ``min_terms`` terms. Per-document term counts and
    the corpus table are written once and reused."""
    docs = articles.select(F.col("page_id").alias("doc_id"), "title", "text")
    # Texts are dealt out by document, so that its terms are counted without a shuffle of theirs.
    dealt = docs.repartition(even_tasks(spark, docs.count(), *TEXTS), "doc_id")
    stops = terms.stopword_table(stop_words)
    term_rows = terms.term_filter(terms.lemmatize(terms.sentence_tokens(dealt), lexicon), stops)
    # Each distinct token of a document is looked up once.
    lemmas = terms.lemmatize(terms.token_counts(dealt), lexicon, keep="count")
    counts = terms.term_filter(lemmas, stops, keep="count").groupBy("doc_id", "term").agg(F.sum("count").alias("count"))
    counts.write.mode("overwrite").parquet(f"{out_dir}/_doc_term_counts_all")
    counts = spark.read.parquet(f"{out_dir}/_doc_term_counts_all")
    sizes = counts.groupBy("doc_id").agg(F.sum("count").cast("int").alias("n_terms"))
    corpus = docs.select("doc_id", "title").join(sizes, "doc_id").where(F.col("n_terms") >= min_terms)
    corpus.write.mode("overwrite").parquet(f"{out_dir}/corpus")
    corpus = spark.read.parquet(f"{out_dir}/corpus")
    n_docs = corpus.count()
    corpus_counts = counts.join(corpus.select("doc_id"), "doc_id", "left_semi")
    return TermTables(articles=docs, term_rows=term_rows, doc_term_counts=corpus_counts, corpus=corpus, n_docs=n_docs)


def _current(spark, data_dir, out_dir):
    return upsert_dumps(spark, _records(spark, data_dir), out_dir, one_by_one=False)


def _side(spark, data_dir):
    return read_table(spark, data_dir, "stop_words"), read_table(spark, data_dir, "lemma_lexicon")


def _tokens(spark, data_dir, out_dir=None):
    out_dir = out_dir or new_output_dir(spark, "wiki-terms")
    arts = _current(spark, data_dir, out_dir)
    return terms.sentence_tokens(arts.select(F.col("page_id").alias("doc_id"), "text"))


def stopword_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.stopword_table(read_table(spark, data_dir, "stop_words"))


def sentence_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tokens(spark, data_dir)


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    lexicon = read_table(spark, data_dir, "lemma_lexicon")
    return terms.lemmatize(_tokens(spark, data_dir), lexicon)


def term_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    stop_words, lexicon = _side(spark, data_dir)
    lem = terms.lemmatize(_tokens(spark, data_dir), lexicon)
    return terms.term_filter(lem, terms.stopword_table(stop_words))


def contents_to_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = new_output_dir(spark, "wiki-terms")
    arts = _current(spark, data_dir, out_dir)
    stop_words, lexicon = _side(spark, data_dir)
    docs = arts.select(F.col("page_id").alias("doc_id"), "title", "text")
    lem = terms.lemmatize(terms.sentence_tokens(docs), lexicon)
    rows = terms.term_filter(lem, terms.stopword_table(stop_words))
    return terms.contents_to_terms(docs.select("doc_id", "title"), rows)


def _term_tables(spark, data_dir, out_dir=None) -> TermTables:
    out_dir = out_dir or new_output_dir(spark, "wiki-corpus")
    stop_words, lexicon = _side(spark, data_dir)
    return article_terms(spark, _current(spark, data_dir, out_dir), stop_words, lexicon, out_dir)


def min_terms_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return _term_tables(spark, data_dir).corpus


def doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _term_tables(spark, data_dir).corpus.select("doc_id", "title")


def corpus_term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _term_tables(spark, data_dir)
    return t.doc_term_counts.groupBy("term").agg(F.sum("count").cast("long").alias("cf"), F.count(F.lit(1)).alias("df"))


# ------------------------------------------------------------------ matrix


@dataclass
class Matrix:
    terms: TermTables
    vocab: DataFrame  # term_id, term, cf, df
    idf: DataFrame  # term_id, term, df, n_docs, idf
    counts: DataFrame  # doc_id, term_id, count
    tfidf: DataFrame  # doc_id, term_id, weight
    packed: DataFrame  # doc_id, title, term_ids, weights
    n_terms: int
    out_dir: str


def build_matrix(spark: SparkSession, t: TermTables, out_dir: str, num_terms: int = NUM_TERMS) -> Matrix:
    """Vocabulary, counts, IDF and the packed TF-IDF matrix; the vocabulary,
    IDF, document ids and matrix are written."""
    stats = t.doc_term_counts.groupBy("term").agg(F.sum("count").cast("long").alias("cf"), F.count(F.lit(1)).alias("df"))
    features.vocabulary(stats, num_terms).write.mode("overwrite").parquet(f"{out_dir}/vocabulary")
    vocab = spark.read.parquet(f"{out_dir}/vocabulary")
    n_vocab = vocab.count()
    idf = features.term_idf(vocab, F.lit(t.n_docs))
    idf.write.mode("overwrite").parquet(f"{out_dir}/idf")
    idf = spark.read.parquet(f"{out_dir}/idf")
    t.corpus.select("doc_id", "title").write.mode("overwrite").parquet(f"{out_dir}/doc_ids")
    counts = features.term_counts(t.doc_term_counts, vocab)
    tfidf = features.term_tfidf(counts, idf)
    packed = features.pack_rows(t.corpus.select("doc_id", "title"), tfidf)
    # Every pass of the decomposition reads these parts.
    packed.repartition(even_tasks(spark, t.n_docs, *MATRIX_ROWS)).write.mode("overwrite").parquet(f"{out_dir}/matrix")
    packed = spark.read.parquet(f"{out_dir}/matrix")
    return Matrix(t, vocab, idf, counts, tfidf, packed, n_vocab, out_dir)


def build_default_matrix(spark: SparkSession, data_dir: str, num_terms: int = NUM_TERMS) -> Matrix:
    """The matrix of the current articles of ``dump_pages``."""
    out_dir = new_output_dir(spark, "wiki-matrix")
    return build_matrix(spark, _term_tables(spark, data_dir, out_dir), out_dir, num_terms)


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_default_matrix(spark, data_dir).vocab


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_default_matrix(spark, data_dir).counts


def idf(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_default_matrix(spark, data_dir).idf


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_default_matrix(spark, data_dir).tfidf


def document_term_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_default_matrix(spark, data_dir).packed


def empty_vector_documents(spark: SparkSession, data_dir: str, num_terms: int = NUM_TERMS) -> DataFrame:
    """Corpus documents without any of the ``num_terms`` vocabulary terms."""
    m = build_default_matrix(spark, data_dir, num_terms)
    return m.packed.where(F.size("term_ids") == 0).join(m.terms.corpus.select("doc_id", "n_terms"), "doc_id").select(
        "doc_id", "title", "n_terms"
    )


# ------------------------------------------------------------------ model


@dataclass
class LsaModel:
    matrix: Matrix
    sigma: list[float]
    sigma_df: DataFrame
    v: DataFrame  # term_id, v
    u: DataFrame  # doc_id, u
    k: int
    passes: int

    @property
    def titles(self) -> DataFrame:
        return self.matrix.terms.corpus.select("doc_id", "title")


def fit_lsa(spark: SparkSession, m: Matrix, k: int = K, method: str = "exact") -> LsaModel:
    """Truncated SVD of the matrix; writes sigma, V, U, V·S and U·S,
    and the unit vectors that searches compare."""
    if method == "exact":
        res = svd.block_lanczos(spark, m.packed, m.n_terms, k)
    else:
        res = svd.randomized_svd(spark, m.packed, m.n_terms, k)
    out = m.out_dir + ("/svd" if method == "exact" else "/rsvd")
    svd.sigma_table(spark, res).write.mode("overwrite").parquet(f"{out}/sigma")
    svd.v_factor(spark, res).write.mode("overwrite").parquet(f"{out}/v")
    svd.u_factor(spark, m.packed, res).write.mode("overwrite").parquet(f"{out}/u")
    sigma = [float(s) for s in res.sigma]
    u = spark.read.parquet(f"{out}/u")
    v = spark.read.parquet(f"{out}/v")
    lat = lsa.latent_vectors(u, v, sigma)
    lat.write.mode("overwrite").parquet(f"{out}/latent")
    lsa.normalize_rows(spark.read.parquet(f"{out}/latent")).write.mode("overwrite").parquet(f"{out}/units")
    return LsaModel(m, sigma, spark.read.parquet(f"{out}/sigma"), v, u, len(sigma), res.passes)


def latent(model: LsaModel, spark: SparkSession) -> DataFrame:
    return spark.read.parquet(f"{model.matrix.out_dir}/svd/latent")


def build_model(spark: SparkSession, data_dir: str, k: int = K, num_terms: int = NUM_TERMS) -> LsaModel:
    return fit_lsa(spark, build_default_matrix(spark, data_dir, num_terms), k)


def lsa_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_model(spark, data_dir).sigma_df


def randomized_lsa_svd(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_lsa(spark, build_default_matrix(spark, data_dir), K, method="randomized").sigma_df


def latent_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return latent(build_model(spark, data_dir), spark)


def normalize_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{build_model(spark, data_dir).matrix.out_dir}/svd/units")


def _top_terms(model: LsaModel) -> DataFrame:
    return lsa.concept_top_terms(model.v, model.matrix.vocab, min(NUM_CONCEPTS, model.k), TOP_ITEMS)


def _top_docs(model: LsaModel) -> DataFrame:
    return lsa.concept_top_docs(model.u, model.titles, min(NUM_CONCEPTS, model.k), TOP_ITEMS)


def concept_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return _top_terms(build_model(spark, data_dir))


def concept_top_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _top_docs(build_model(spark, data_dir))


def concept_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    m = build_model(spark, data_dir)
    return lsa.concept_summary(_top_terms(m), _top_docs(m))


def wiki_lsa_build_from(spark: SparkSession, records: DataFrame, stop_words: DataFrame, lexicon: DataFrame,
                        out_dir: str, k: int = K, num_terms: int = NUM_TERMS) -> tuple[LsaModel, DataFrame]:
    """The whole build from dump records; returns the model and its concept
    report (also written)."""
    arts = upsert_dumps(spark, records, out_dir, one_by_one=False)
    t = article_terms(spark, arts, stop_words, lexicon, out_dir)
    model = fit_lsa(spark, build_matrix(spark, t, out_dir, num_terms), k)
    report = lsa.concept_report(model.sigma_df, _top_terms(model), _top_docs(model), NUM_CONCEPTS)
    report.write.mode("overwrite").parquet(f"{out_dir}/concepts")
    return model, spark.read.parquet(f"{out_dir}/concepts")


def wiki_lsa_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_output_dir(spark, "wiki-lsa")
    stop_words, lexicon = _side(spark, data_dir)
    return wiki_lsa_build_from(spark, _records(spark, data_dir), stop_words, lexicon, out_dir)[1]


def lsa_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    m = build_model(spark, data_dir)
    total = m.matrix.tfidf.select(F.sum(F.col("weight") * F.col("weight"))).scalar()
    return lsa.explained_variance(m.sigma_df, total)


# ------------------------------------------------------------------ search


@dataclass
class SearchModel:
    """The written model tables in the shapes the searches use."""

    vocab: DataFrame  # term_id, term, cf, df
    idf: DataFrame  # term_id, term, idf
    titles: DataFrame  # doc_id, title
    v: DataFrame  # term_id, v
    term_units: DataFrame  # term_id, unit
    doc_vectors: DataFrame  # doc_id, vec (U·S)
    doc_units: DataFrame  # doc_id, unit
    dim: int


def load_search_model(spark: SparkSession, model_dir: str) -> SearchModel:
    """Open a model that an earlier run wrote (the ``out_dir`` of
    :func:`wiki_lsa_build`), without reading dumps or fitting again."""
    units = spark.read.parquet(f"{model_dir}/svd/units")
    vectors = spark.read.parquet(f"{model_dir}/svd/latent")
    return SearchModel(
        vocab=spark.read.parquet(f"{model_dir}/vocabulary"),
        idf=spark.read.parquet(f"{model_dir}/idf"),
        titles=spark.read.parquet(f"{model_dir}/doc_ids"),
        v=spark.read.parquet(f"{model_dir}/svd/v"),
        term_units=units.where(F.col("kind") == "term").select(F.col("id").cast("int").alias("term_id"), "unit"),
        doc_vectors=vectors.where(F.col("kind") == "doc").select(F.col("id").alias("doc_id"), "vec"),
        doc_units=units.where(F.col("kind") == "doc").select(F.col("id").alias("doc_id"), "unit"),
        dim=spark.read.parquet(f"{model_dir}/svd/sigma").count(),
    )


def search_model(spark: SparkSession, model: LsaModel) -> SearchModel:
    return load_search_model(spark, model.matrix.out_dir)


def _search_setup(spark, data_dir):
    model = build_model(spark, data_dir)
    return search_model(spark, model), read_table(spark, data_dir, "search_requests")


def search_request_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    m = build_default_matrix(spark, data_dir)
    return search.request_resolution(read_table(spark, data_dir, "search_requests"), m.vocab, m.terms.corpus)


def query_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    m = build_default_matrix(spark, data_dir)
    return search.query_vector(read_table(spark, data_dir, "search_requests"), m.idf)


def top_terms_for_term(spark: SparkSession, data_dir: str) -> DataFrame:
    sm, reqs = _search_setup(spark, data_dir)
    return search.top_terms_for_term(spark, reqs, sm.term_units, sm.vocab, sm.dim)


def top_docs_for_term(spark: SparkSession, data_dir: str) -> DataFrame:
    sm, reqs = _search_setup(spark, data_dir)
    return search.top_docs_for_term(spark, reqs, sm.v, sm.doc_vectors, sm.vocab, sm.titles, sm.dim)


def top_docs_for_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    sm, reqs = _search_setup(spark, data_dir)
    return search.top_docs_for_doc(spark, reqs, sm.doc_units, sm.titles, sm.dim)


def top_docs_for_query(spark: SparkSession, data_dir: str) -> DataFrame:
    sm, reqs = _search_setup(spark, data_dir)
    qv = search.query_vector(reqs, sm.idf)
    return search.top_docs_for_query(spark, reqs, qv, sm.v, sm.doc_vectors, sm.titles, sm.dim)


def check_known(sm: SearchModel, reqs: DataFrame) -> None:
    """Raise a ValueError that names a term or title the model doesn't know, if
    a request asks for one."""
    asked = search.normalize_requests(reqs)
    words = asked.where(F.col("kind").isin("term_terms", "term_docs")).select("term").unionByName(
        asked.where(F.col("kind") == "terms_docs").select(F.explode("terms").alias("term")))
    titles = asked.where(F.col("kind") == "doc_docs").select("title")
    for what, names, known in (("term", words, sm.vocab), ("title", titles, sm.titles)):
        missing = names.dropna().join(known.select(what), what, "left_anti").first()
        if missing:
            raise ValueError(f"unknown {what}: {missing[0]!r}")


def _without_queried(found: DataFrame, reqs: DataFrame, name: str) -> DataFrame:
    """Drop results that carry the requested name; the next best move up."""
    w = Window.partitionBy("request_id").orderBy("rank")
    asked = search.normalize_requests(reqs).select("request_id", F.col(name).alias("asked"), "top_n")
    return (
        found.join(asked, "request_id").where(F.col("result_name") != F.col("asked"))
        .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.col("top_n"))
        .select(*found.columns)
    )


def answer_requests(spark: SparkSession, sm: SearchModel, reqs: DataFrame, include_self: bool = True,
                    on_unknown: str = "skip") -> DataFrame:
    """All four kinds in one result table: request_id, kind, rank,
    result_id, result_name, score.

    Without ``include_self``, a term is no result of its own search, nor is any
    document with the requested title. Unknown terms and titles give no rows,
    or an error with ``on_unknown="error"``.
    """
    if on_unknown == "error":
        check_known(sm, reqs)
    if not include_self:
        # Ask for as many more results as can be left out afterwards.
        same = sm.titles.groupBy("title").agg(F.count(F.lit(1)).cast("int").alias("same"))
        asked = search.normalize_requests(reqs)
        by_term = asked.where(F.col("kind") == "term_terms").withColumn("top_n", F.col("top_n") + 1)
        by_title = asked.where(F.col("kind") == "doc_docs").join(same, "title").withColumn("top_n", F.col("top_n") + F.col("same"))
        tt, dd = _similar_terms(spark, sm, by_term), _similar_documents(spark, sm, by_title)
        tt, dd = _without_queried(tt, reqs, "term"), _without_queried(dd, reqs, "title")
    else:
        tt, dd = _similar_terms(spark, sm, reqs), _similar_documents(spark, sm, reqs)
    td = search.top_docs_for_term(spark, reqs, sm.v, sm.doc_vectors, sm.vocab, sm.titles, sm.dim).select(
        "request_id", F.lit("term_docs").alias("kind"), "rank", F.col("doc_id").alias("result_id"),
        F.col("title").alias("result_name"), "score")
    tq = search.top_docs_for_query(
        spark, reqs, search.query_vector(reqs, sm.idf), sm.v, sm.doc_vectors, sm.titles, sm.dim
    ).select("request_id", F.lit("terms_docs").alias("kind"), "rank", F.col("doc_id").alias("result_id"),
             F.col("title").alias("result_name"), "score")
    return tt.unionByName(td).unionByName(dd).unionByName(tq)


def _similar_terms(spark: SparkSession, sm: SearchModel, reqs: DataFrame) -> DataFrame:
    return search.top_terms_for_term(spark, reqs, sm.term_units, sm.vocab, sm.dim).select(
        "request_id", F.lit("term_terms").alias("kind"), "rank", F.col("term_id").cast("long").alias("result_id"),
        F.col("term").alias("result_name"), "score")


def _similar_documents(spark: SparkSession, sm: SearchModel, reqs: DataFrame) -> DataFrame:
    """A title shared by several documents is one request: its queries' result
    lists are merged, each document keeping its best score, and re-ranked. The
    union of per-query top lists holds the top of the merged ranking."""
    w = Window.partitionBy("request_id").orderBy(F.round("score", 6).desc(), F.col("doc_id").asc())
    top_n = search.normalize_requests(reqs).select("request_id", "top_n")
    return (
        search.top_docs_for_doc(spark, reqs, sm.doc_units, sm.titles, sm.dim)
        .groupBy("request_id", "doc_id", "title").agg(F.max("score").alias("score"))
        .join(top_n, "request_id")
        .withColumn("r", F.row_number().over(w)).where(F.col("r") <= F.col("top_n"))
        .select("request_id", F.lit("doc_docs").alias("kind"), F.col("r").cast("int").alias("rank"),
                F.col("doc_id").alias("result_id"), F.col("title").alias("result_name"), "score")
    )


def lsa_search_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer every search request against the model built from all dumps;
    results are written per request."""
    sm, reqs = _search_setup(spark, data_dir)
    out_dir = out_dir or new_output_dir(spark, "wiki-search")
    answer_requests(spark, sm, reqs).write.mode("overwrite").parquet(f"{out_dir}/results")
    return spark.read.parquet(f"{out_dir}/results")


def search_dump_files(spark: SparkSession, path: str, stop_words: DataFrame, lexicon: DataFrame, requests: DataFrame,
                      out_dir: str, k: int = K, num_terms: int = NUM_TERMS) -> DataFrame:
    """Build a model from the XML dump files below a folder, and answer all requests
    with it (see :func:`answer_requests`).

    Writes below ``out_dir``: ``records`` as found in the files, ``quarantine`` with
    the invalid ones, the model (which :func:`load_search_model` opens) and
    ``results``.
    """
    read_dump_files(spark, path).write.mode("overwrite").parquet(f"{out_dir}/records")
    records = spark.read.parquet(f"{out_dir}/records")
    wiki_lsa_build_from(spark, records, stop_words, lexicon, out_dir, k, num_terms)
    quarantine(spark.read.parquet(f"{out_dir}/parsed"), records, out_dir)
    answer_requests(spark, load_search_model(spark, out_dir), requests).write.mode("overwrite").parquet(f"{out_dir}/results")
    return spark.read.parquet(f"{out_dir}/results")


def saved_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a model, then answer every request from its tables alone in a new
    session, leaving the queried terms and titles out of their own results."""
    model_dir = build_model(spark, data_dir).matrix.out_dir
    later = spark.newSession()
    requests = read_table(later, data_dir, "search_requests")
    return answer_requests(later, load_search_model(later, model_dir), requests, include_self=False)


# ------------------------------------------------------------------ fold-in


def lsa_fold_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the articles that the daily dump brings (``daily_pages``) into the
    concept space of the model built from all full dumps."""
    stop_words, lexicon = _side(spark, data_dir)
    out_dir = new_output_dir(spark, "wiki-foldin")
    model, _ = wiki_lsa_build_from(spark, _records(spark, data_dir), stop_words, lexicon, f"{out_dir}/model")
    new = new_articles(spark, f"{out_dir}/model", read_table(spark, data_dir, "daily_pages"), f"{out_dir}/daily")
    new = new.join(model.titles.select(F.col("doc_id").alias("page_id")), "page_id", "left_anti")
    folded = fold_in(spark, model, new.select(F.col("page_id").alias("doc_id"), "text"), stop_words, lexicon)
    return folded.select("doc_id", F.posexplode("vec").alias("concept", "weight")).select(
        "doc_id", F.col("concept").cast("int").alias("concept"), "weight")


def new_articles(spark: SparkSession, base_dir: str, records: DataFrame, out_dir: str) -> DataFrame:
    """Merge later dump records into the page state that :func:`upsert_dumps`
    wrote below ``base_dir``, and return the current articles whose revision none
    of the earlier records had."""
    wiki.valid_pages(wiki.parse_records(records)).write.mode("overwrite").parquet(f"{out_dir}/valid_pages")
    state = apply_dump(spark, f"{base_dir}/state/v00000", spark.read.parquet(f"{out_dir}/valid_pages"), f"{out_dir}/state")
    key = ["page_id", "revision_id"]
    earlier = wiki.valid_pages(spark.read.parquet(f"{base_dir}/parsed"))
    return wiki.current_articles(state).join(earlier.select(*key), key, "left_anti")


def fold_in(spark: SparkSession, model: LsaModel, docs: DataFrame, stop_words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Vectors (doc_id, vec) of new documents (doc_id, text) in the concept space
    of a fitted model: their TF-IDF weights times V, which for a document of the
    model is its row of U·S. One without known terms gets zeros."""
    lem = terms.lemmatize(terms.sentence_tokens(docs), lexicon)
    rows = terms.term_filter(lem, terms.stopword_table(stop_words))
    counts = rows.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("count"))
    weights = features.term_tfidf(features.term_counts(counts, model.matrix.vocab), model.matrix.idf)
    packed = features.pack_rows(docs.select("doc_id"), weights)
    return svd.u_factor(spark, packed, svd.SvdResult(np.ones(model.k), _v_array(model), 0, True)).withColumnRenamed("u", "vec")


# ------------------------------------------------------------------ topics


def article_topics(spark: SparkSession, data_dir: str, num_topics: int = 20) -> DataFrame:
    """Group all corpus articles by their direction in concept space. The size and
    the leading terms of each topic are written beside the result."""
    model = build_model(spark, data_dir)
    return model_topics(spark, model, f"{model.matrix.out_dir}/topics", num_topics)


def model_topics(spark: SparkSession, model: LsaModel, out_dir: str, num_topics: int = 20, num_terms: int = TOP_ITEMS) -> DataFrame:
    """doc_id, title, topic and similarity of each document of a model. Writes
    ``topics`` (topic, n_docs, terms): the terms with most TF-IDF weight in it."""
    topics.group_by_direction(spark, search_model(spark, model).doc_units, num_topics).write.mode("overwrite").parquet(f"{out_dir}/documents")
    found = spark.read.parquet(f"{out_dir}/documents")
    heaviest = Window.partitionBy("topic").orderBy(F.desc("weight"), "term_id")
    leading = (
        model.matrix.tfidf.join(found.select("doc_id", "topic"), "doc_id").groupBy("topic", "term_id").agg(F.sum("weight").alias("weight"))
        .withColumn("rank", F.row_number().over(heaviest)).where(F.col("rank") <= num_terms)
        .join(model.matrix.vocab.select("term_id", "term"), "term_id")
        .groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("terms")))
    found.groupBy("topic").agg(F.count("doc_id").alias("n_docs")).join(leading, "topic", "left").withColumn(
        "terms", F.transform("terms", lambda x: x["term"])).write.mode("overwrite").parquet(f"{out_dir}/topics")
    return found.join(model.titles, "doc_id").select("doc_id", "title", "topic", "similarity")


def _v_array(model: LsaModel) -> np.ndarray:
    """V as a dense n x k' array (bounded by the vocabulary size)."""
    n = model.matrix.n_terms
    out = np.zeros((n, model.k))
    for r in model.v.collect():
        out[r.term_id] = r.v
    return out


# ------------------------------------------------------------------ approximate statistics


def _corpus_term_rows(spark: SparkSession, data_dir: str, min_terms: int = 2) -> DataFrame:
    """Every term occurrence of the corpus, from one pass over the texts."""
    docs = contents_to_terms(spark, data_dir).where(F.size("terms") >= min_terms)
    return docs.select("doc_id", F.explode("terms").alias("term"))


def approx_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    from wordloom.operators import approx

    return approx.approx_document_frequency(_corpus_term_rows(spark, data_dir))


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    from wordloom.operators import approx

    return approx.approx_top_terms(_corpus_term_rows(spark, data_dir), NUM_TERMS)


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct-term estimates over every article record (not only current
    revisions), per dump and overall. A record repeated word for word in a
    later dump counts once, in the dump that first carried it."""
    from wordloom.operators import approx

    folder = new_output_dir(spark, "article-records")
    _article_records(spark, data_dir).select("page_id", "revision_id", "record_id", "dump_name", "title", "body").write.parquet(folder)
    arts = spark.read.parquet(folder)
    first = arts.groupBy("page_id", "revision_id").agg(F.min("record_id").alias("record_id"))
    arts = arts.join(first, ["page_id", "revision_id", "record_id"], "left_semi")
    stop_words, lexicon = _side(spark, data_dir)
    record = ["dump_name", F.col("record_id").alias("record_key")]
    docs = arts.select(F.struct(*record).alias("doc_id"), wiki.plain_text(F.col("title"), F.col("body")).alias("text"))
    lem = terms.lemmatize(terms.sentence_tokens(docs), lexicon)
    rows = terms.term_filter(lem, terms.stopword_table(stop_words))
    with_empty = arts.select(*record, F.lit(None).cast("string").alias("term"))
    return approx.approx_distinct_terms(rows.select("doc_id.*", "term").unionByName(with_empty))


# DuckDB statement over a view named stop_words; tests compare
# :func:`stopword_table` with it.
STOPWORD_TABLE_SQL = """
SELECT DISTINCT regexp_replace(word, '^\\s+|\\s+$', '', 'g') AS word FROM stop_words
WHERE regexp_replace(word, '^\\s+|\\s+$', '', 'g') <> ''"""


def approx_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """About ten nearest documents per corpus document in concept space."""
    from wordloom.operators import approx

    model = build_model(spark, data_dir)
    units = search_model(spark, model).doc_units
    return approx.similar_documents(spark, units, m=10)
