import math
import uuid

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wordloom.operators import svd
from wordloom.plans import wiki as W
from wordloom.session import even_tasks, shared_dir

DOCS = {1: "cat cat dog", 2: "cat dog pet", 3: "dog pet pet pet", 4: "car road road",
        5: "car engine road pet", 6: "engine engine car", 7: "cat"}


def matrix(spark):
    counts = {}
    for d, text in DOCS.items():
        for t in text.split():
            counts[(d, t)] = counts.get((d, t), 0) + 1
    dtc = spark.createDataFrame([(d, t, c) for (d, t), c in counts.items()], "doc_id long, term string, count long")
    sizes = {d: len(t.split()) for d, t in DOCS.items()}
    corpus = spark.createDataFrame([(d, f"doc-{d}", n) for d, n in sizes.items() if n >= 2],
                                   "doc_id long, title string, n_terms int")
    t = W.TermTables(articles=None, term_rows=None,
                     doc_term_counts=dtc.join(corpus.select("doc_id"), "doc_id", "left_semi"),
                     corpus=corpus, n_docs=corpus.count())
    return W.build_matrix(spark, t, f"{shared_dir(spark)}/test-lsa-{uuid.uuid4().hex[:8]}")


def test_vocabulary_and_idf(spark):
    m = matrix(spark)
    voc = [(r.term_id, r.term, r.cf, r.df) for r in m.vocab.orderBy("term_id").collect()]
    assert [v[1] for v in voc] == ["pet", "car", "cat", "dog", "engine", "road"]
    idf = {r.term: r.idf for r in m.idf.collect()}
    assert idf["pet"] == pytest.approx(0.559616, abs=1e-6)
    assert idf["cat"] == pytest.approx(0.847298, abs=1e-6)
    assert all(r.n_docs == 6 for r in m.idf.collect())
    assert m.packed.count() == 6


def test_full_rank_svd(spark):
    m = matrix(spark)
    model = W.fit_lsa(spark, m, 6)
    assert model.sigma == pytest.approx([2.374109, 2.158660, 1.703081, 1.694596, 0.155717], abs=1e-6)
    v0 = {r.term_id: r.v[0] for r in model.v.collect()}
    assert [v0[i] for i in range(6)] == pytest.approx([0.443973, 0.357059, 0.234497, 0.189429, 0.540613, 0.540613], abs=1e-6)
    total = sum(r.weight ** 2 for r in m.tfidf.collect())
    assert sum(s * s for s in model.sigma) == pytest.approx(total, rel=1e-9)


def test_truncated_searches(spark):
    m = matrix(spark)
    model = W.fit_lsa(spark, m, 2)
    sm = W.search_model(spark, model)
    # Made-up search requests.
    reqs = spark.createDataFrame(
        [(1, "term_terms", "cat", None, None, 10), (2, " TERM_DOCS", "cat", None, None, None),
         (3, "doc_docs", None, "doc-1", None, 10), (4, "terms_docs", None, None, ["cat", "engine", "cat", "zzz"], 10),
         (5, "term_terms", "zzz", None, None, 10), (6, "other", "cat", None, None, 10)],
        "request_id long, kind string, term string, title string, terms array<string>, top_n int",
    )
    res = W.answer_requests(spark, sm, reqs).collect()
    by = {}
    for r in res:
        by.setdefault(r.request_id, {})[r.result_id] = r.score
    assert set(by) == {1, 2, 3, 4}
    assert [by[1][i] for i in range(6)] == pytest.approx([0.852054, -0.117500, 1, 0.991442, -0.117500, -0.117500], abs=1e-6)
    assert [by[2][i] for i in range(1, 7)] == pytest.approx([1.070813, 0.827671, 0.789089, -0.174082, 0.030476, -0.174082], abs=1e-6)
    assert [by[3][i] for i in range(1, 7)] == pytest.approx([1, 0.988688, 0.907455, -0.166766, 0.049541, -0.166766], abs=1e-6)
    assert [by[4][i] for i in range(1, 7)] == pytest.approx([0.777880, 0.690942, 0.835855, 0.528317, 0.760169, 0.528317], abs=1e-6)
    ranks = sorted((r.rank, r.result_id) for r in res if r.request_id == 2)
    assert [i for _, i in ranks] == [1, 2, 3, 5, 4, 6]


def test_written_model_answers_without_refitting(spark):
    model = W.fit_lsa(spark, matrix(spark), 2)
    later = spark.newSession()
    sm = W.load_search_model(later, model.matrix.out_dir)
    # Made-up search requests.
    reqs = later.createDataFrame(
        [(1, "term_terms", "cat", None, None, 2), (2, "doc_docs", None, "doc-1", None, 2), (3, "term_docs", "cat", None, None, 1)],
        "request_id long, kind string, term string, title string, terms array<string>, top_n int")
    with_self = W.answer_requests(later, sm, reqs).collect()
    assert sorted((r.request_id, r.rank, r.result_name) for r in with_self) == [
        (1, 1, "cat"), (1, 2, "dog"), (2, 1, "doc-1"), (2, 2, "doc-2"), (3, 1, "doc-1")]
    without = W.answer_requests(later, sm, reqs, include_self=False).collect()
    assert sorted((r.request_id, r.rank, r.result_name) for r in without) == [
        (1, 1, "dog"), (1, 2, "pet"), (2, 1, "doc-2"), (2, 2, "doc-3"), (3, 1, "doc-1")]
    unknown = later.createDataFrame([(1, "terms_docs", None, None, ["cat", "zzz"], 2)], reqs.schema)
    with pytest.raises(ValueError, match="zzz"):
        W.answer_requests(later, sm, unknown, on_unknown="error")


def test_rare_and_frequent_terms_are_multiplied_alike(monkeypatch):
    for name, value in (("HEAD_TERMS", 6), ("HEAD_ROWS", 10), ("STEP_ROWS", 4)):
        monkeypatch.setattr(svd, name, value)
    rng = np.random.default_rng(4)
    a = rng.standard_normal((33, 40)) * (rng.random((33, 40)) < 0.2)
    a[7] = 0
    x, z = rng.standard_normal((40, 3)), np.zeros((40, 3))
    rows = [(i, [int(c) for c in np.flatnonzero(r)], r[r != 0].tolist()) for i, r in enumerate(a)]
    ids, cols, weights = zip(*rows)
    svd._add_gram(z, pa.RecordBatch.from_pydict({"doc_id": ids, "term_ids": pa.array(cols, pa.list_(pa.int32())), "weights": weights}), x)
    assert np.allclose(z, a.T @ (a @ x), atol=1e-12)


def test_randomized_close_to_exact(spark):
    m = matrix(spark)
    exact = W.fit_lsa(spark, m, 4)
    approx = W.fit_lsa(spark, m, 4, method="randomized")
    assert approx.sigma == pytest.approx(exact.sigma, rel=1e-6)


def test_svd_matches_numpy_truncated(spark):
    rng = np.random.default_rng(5)
    n_docs, n_terms = 80, 40
    a = (rng.random((n_docs, n_terms)) < 0.2) * rng.random((n_docs, n_terms))
    rows = [(i, [int(j) for j in np.flatnonzero(a[i])], [float(v) for v in a[i][a[i] > 0]]) for i in range(n_docs)]
    packed = spark.createDataFrame(rows, "doc_id long, term_ids array<int>, weights array<double>")
    from wordloom.operators import svd

    res = svd.block_lanczos(spark, packed, n_terms, 7, block=4)
    s = np.linalg.svd(a, compute_uv=False)
    assert np.allclose(res.sigma, s[:7], rtol=1e-8)
    assert np.allclose(res.v.T @ res.v, np.eye(7), atol=1e-8)
    u = {r.doc_id: np.array(r.u) for r in svd.u_factor(spark, packed, res).collect()}
    um = np.array([u[i] for i in range(n_docs)])
    assert np.allclose(um.T @ um, np.eye(7), atol=1e-8)
    idx = np.argmax(np.abs(res.v), axis=0)
    assert np.all(res.v[idx, np.arange(7)] > 0)


def test_svd_converges_with_a_small_basis(spark):
    from wordloom.operators import svd

    rng = np.random.default_rng(3)
    a = (rng.random((90, 70)) < 0.3) * rng.random((90, 70))
    rows = [(i, [int(j) for j in np.flatnonzero(a[i])], [float(v) for v in a[i][a[i] > 0]]) for i in range(90)]
    packed = spark.createDataFrame(rows, "doc_id long, term_ids array<int>, weights array<double>").coalesce(2)
    res = svd.block_lanczos(spark, packed, 70, 3, block=6, basis_blocks=4)
    assert res.converged
    assert np.allclose(res.sigma, np.linalg.svd(a, compute_uv=False)[:3], rtol=1e-8)


def test_svd_rank_deficient_wide_block(spark):
    from wordloom.operators import svd

    rng = np.random.default_rng(9)
    base = (rng.random((12, 60)) < 0.3) * rng.random((12, 60))
    a = np.vstack([base, base[:6] * 2.0, np.zeros((3, 60))])  # rank 12, with zero rows
    rows = [(i, [int(j) for j in np.flatnonzero(a[i])], [float(v) for v in a[i][a[i] > 0]]) for i in range(len(a))]
    packed = spark.createDataFrame(rows, "doc_id long, term_ids array<int>, weights array<double>").repartition(3)
    res = svd.block_lanczos(spark, packed, 60, 20, block=9)
    s = np.linalg.svd(a, compute_uv=False)
    assert len(res.sigma) == 12
    assert np.allclose(res.sigma, s[:12], rtol=1e-9)
    assert res.converged


def test_vocabulary_cut_leaves_empty_rows(spark):
    base = matrix(spark)
    m = W.build_matrix(spark, base.terms, f"{shared_dir(spark)}/test-cut-{uuid.uuid4().hex[:8]}", num_terms=2)
    assert [r.term for r in m.vocab.orderBy("term_id").collect()] == ["pet", "car"]
    rows = {r.doc_id: (list(r.term_ids), list(r.weights)) for r in m.packed.collect()}
    assert len(rows) == 6 and rows[1] == ([], [])
    assert rows[5][0] == [0, 1]
    assert all(r.n_docs == 6 for r in m.idf.collect())


def test_concept_views_rank_the_factors(spark):
    from wordloom.operators import lsa

    m = matrix(spark)
    model = W.fit_lsa(spark, m, 3)

    def ranked(rows, column, names):  # largest weight first, ties by id
        weights = {r[0]: r[column] for r in rows}
        return {c: [names[i] for i in sorted(weights, key=lambda i: (-weights[i][c], i))[:2]] for c in range(2)}

    terms = lsa.concept_top_terms(model.v, m.vocab, 2, 2)
    docs = lsa.concept_top_docs(model.u, model.titles, 2, 2)
    best_terms = ranked(model.v.select("term_id", "v").collect(), "v", {r.term_id: r.term for r in m.vocab.collect()})
    best_docs = ranked(model.u.select("doc_id", "u").collect(), "u", {d: f"doc-{d}" for d in DOCS})
    assert {(r.concept, r.rank): r.term for r in terms.collect()} == {(c, i + 1): t for c, ts in best_terms.items() for i, t in enumerate(ts)}
    assert {(r.concept, r.rank): r.title for r in docs.collect()} == {(c, i + 1): t for c, ts in best_docs.items() for i, t in enumerate(ts)}
    summary = {r.concept: (r.terms, r.docs) for r in lsa.concept_summary(terms, docs).collect()}
    assert summary == {c: (", ".join(best_terms[c]), ", ".join(best_docs[c])) for c in range(2)}


def test_explained_variance_sums_to_one_at_full_rank(spark):
    from pyspark.sql import functions as F

    from wordloom.operators import lsa

    m = matrix(spark)
    model = W.fit_lsa(spark, m, 6)
    total = sum(r.weight ** 2 for r in m.tfidf.collect())
    rows = lsa.explained_variance(model.sigma_df, F.lit(total)).orderBy("concept").collect()
    assert [r.share for r in rows] == pytest.approx([s * s / total for s in model.sigma])
    assert rows[-1].cumulative == pytest.approx(1.0)


def test_corpus_keeps_documents_with_two_terms(spark):
    # Made-up articles; 'the' is a stop word and 'cats' has a lemma.
    articles = spark.createDataFrame(
        [(1, "A", "Cats chase cats."), (2, "B", "Cat"), (3, "C", "The dog."), (4, "D", "Dog chase")],
        "page_id long, title string, text string")
    stops = spark.createDataFrame([("the",)], "word string")
    lexicon = spark.createDataFrame([("cats", "cat")], "form string, lemma string")
    out = f"{shared_dir(spark)}/test-corpus-{uuid.uuid4().hex[:8]}"
    t = W.article_terms(spark, articles, stops, lexicon, out)
    assert sorted(tuple(r) for r in t.corpus.select("doc_id", "title", "n_terms").collect()) == [(1, "A", 3), (4, "D", 2)]
    m = W.build_matrix(spark, t, out, num_terms=1)  # 'cat' and 'chase' occur twice: the first by name stays
    assert [(r.term, r.cf, r.df) for r in m.vocab.collect()] == [("cat", 2, 1)]
    assert {r.doc_id: list(r.term_ids) for r in m.packed.collect()} == {1: [0], 4: []}


def page(record_id, dump, page_id, revision_id, title, text):
    """A made-up page record."""
    return (record_id, dump, record_id * 100, f"<page><title>{title}</title><ns>0</ns><id>{page_id}</id><revision><id>{revision_id}</id>"
            f"<timestamp>2026-01-{revision_id % 28 + 1:02d}T00:00:00Z</timestamp><text>{text}</text></revision></page>")


RECORD = "record_id long, dump_name string, byte_offset long, page_xml string"


def test_new_articles_fold_into_the_model(spark):
    old = [page(i, "x-20260101-p.xml", i, i, "the", text) for i, text in DOCS.items()]
    # A new page, one without known words, a new revision of a known page, one that was in the corpus of no model, and a known revision.
    daily = [page(21, "x-20260102-p.xml", 21, 20, "the", "cat cat road zebra"), page(22, "x-20260102-p.xml", 22, 20, "the", "zebra"),
             page(23, "x-20260102-p.xml", 1, 20, "the", "dog"), page(24, "x-20260102-p.xml", 7, 20, "the", "dog dog"), page(25, "x-20260102-p.xml", 7, 7, "the", "cat")]
    stop_words = spark.createDataFrame([("the",)], "word string")
    lexicon = spark.createDataFrame([], "form string, lemma string, pos string")
    out = f"{shared_dir(spark)}/test-fold-{uuid.uuid4().hex[:8]}"
    model, _ = W.wiki_lsa_build_from(spark, spark.createDataFrame(old, RECORD), stop_words, lexicon, f"{out}/model", k=2)
    new = W.new_articles(spark, f"{out}/model", spark.createDataFrame(daily, RECORD), f"{out}/daily")
    assert sorted((r.page_id, r.revision_id) for r in new.collect()) == [(1, 20), (7, 20), (21, 20), (22, 20)]
    folded = {r.doc_id: r.vec for r in W.fold_in(spark, model, new.selectExpr("page_id as doc_id", "text"), stop_words, lexicon).collect()}
    # Weights from the table of terms above: two cats and a road, nothing, one dog, two dogs.
    v = {"cat": [0.234497, 0.688038], "road": [0.540613, -0.306823], "dog": [0.189429, 0.391013]}
    want = {21: [0.847298 * (2 * c + r) for c, r in zip(v["cat"], v["road"])], 22: [0, 0],
            1: [0.559616 * x for x in v["dog"]], 7: [2 * 0.559616 * x for x in v["dog"]]}
    assert set(folded) == set(want)
    for doc, vec in want.items():
        assert folded[doc] == pytest.approx(vec, abs=1e-5)


def test_topics_of_a_model(spark):
    model = W.fit_lsa(spark, matrix(spark), 3)
    out = f"{shared_dir(spark)}/test-topics-{uuid.uuid4().hex[:8]}"
    found = {r.title: r.topic for r in W.model_topics(spark, model, out, num_topics=2).collect()}
    assert len(found) == 6 and found["doc-4"] == found["doc-6"] != found["doc-1"] == found["doc-2"]
    written = {r.topic: (r.n_docs, r.terms) for r in spark.read.parquet(f"{out}/topics").collect()}
    assert sum(n for n, _ in written.values()) == 6
    assert written[found["doc-6"]][1][0] in ("road", "engine") and written[found["doc-1"]][1][0] in ("cat", "pet")


def test_matrix_rows_are_dealt_out_evenly(spark):
    """All cores get about as many rows of the matrix, which each pass over it reads."""
    # Made-up articles of three words.
    articles = spark.range(2100).select(
        F.col("id").alias("page_id"), F.concat(F.lit("T"), "id").alias("title"), F.lit("cat dog bird").alias("text"))
    stops, lexicon = spark.createDataFrame([], "word string"), spark.createDataFrame([], "form string, lemma string")
    out = f"{shared_dir(spark)}/test-even-{uuid.uuid4().hex[:8]}"
    m = W.build_matrix(spark, W.article_terms(spark, articles, stops, lexicon, out), out)
    sizes = [r["count"] for r in m.packed.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 2100 and len(sizes) == spark.sparkContext.defaultParallelism
    assert max(sizes) < 1.2 * min(sizes)


def test_number_of_even_tasks(spark):
    cores = spark.sparkContext.defaultParallelism
    found = [even_tasks(spark, rows, 10, 1000) for rows in (0, 5, 11, 900 * cores, 1001 * cores)]
    assert found == [1, 1, 2, cores, 2 * cores]
