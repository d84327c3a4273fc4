"""Whole jobs over small folders of made-up tables, against plain Python and NumPy."""

import math
import random
import uuid
from collections import Counter

import numpy as np
import pytest

from wordloom.operators import split
from wordloom.plans import lookup, reviews, wiki
from wordloom.session import shared_dir
from wordloom.streaming import wiki as streams

WORDS = ["好看", "难看", "一般", "无聊", "喜欢"]
#: Titles hold no terms, so that only the texts count. Page 7 has too few terms for the corpus.
TEXTS = {1: "cat cat dog", 2: "The cat dog pets", 3: "dog pet pet pet", 4: "car road road", 5: "car engine road pet",
         6: "engine engine car", 7: "cat", 8: "zebra yak"}


def folder_of(spark, **tables):
    folder = f"{shared_dir(spark)}/test-jobs-{uuid.uuid4().hex[:8]}"
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


# ------------------------------------------------------------------ ratings


@pytest.fixture(scope="module")
def rated():
    """Made-up reviews (line id -> rating, words) whose words hint at the rating."""
    draw, found = random.Random(4), {}
    for i in range(240):
        rating = draw.choice([1, 2, 3, 5, 5])
        liked = [4, 1, 1, 1, 4] if rating == 5 else [1, 4, 2, 3, 1]
        found[i] = rating, tuple(draw.choices(WORDS, liked, k=draw.randint(4, 9)))
    return {i: review for i, review in found.items() if review not in [found[j] for j in range(i)]}


@pytest.fixture(scope="module")
def review_folder(spark, rated):
    lines = [(i, "f", i, f"{rating} {''.join(words)}") for i, (rating, words) in rated.items()]
    lines += [(1000, "f", 1000, lines[0][3]), (1001, "f", 1001, "4 好看")]  # a repeated line, and a rating that isn't used
    return folder_of(spark, review_lines=(lines, "line_id long, source_file string, line_no long, value string"),
                     seg_dictionary=([(w, 1) for w in WORDS], "word string, freq long"))


def held_out_predictions(spark, labels, texts):
    """Multinomial Naive Bayes by hand: (label, prediction) for each held-out
    review, and the number of training reviews of each label."""
    ids = spark.createDataFrame([(i,) for i in labels], "line_id long")
    part = {r.line_id: r.split for r in split.train_test_split(ids, weights=(0.7, 0.3), seed=0).collect()}
    df = Counter(w for words in texts.values() for w in set(words))
    weight = lambda w, words: words.count(w) * math.log((len(texts) + 1) / (df[w] + 1))
    train = [i for i in labels if part[i] == "train"]
    scores = {}
    for label in sorted(set(labels.values())):
        own = [i for i in train if labels[i] == label]
        total = {w: sum(weight(w, texts[i]) for i in own) for w in WORDS}
        prior = math.log((len(own) + 1) / (len(train) + len(set(labels.values()))))
        scores[label] = prior, {w: math.log((total[w] + 1) / (sum(total.values()) + 2**20)) for w in WORDS}
    best = lambda words: max(scores, key=lambda c: scores[c][0] + sum(weight(w, words) * scores[c][1][w] for w in WORDS))
    return [(labels[i], best(texts[i])) for i in labels if part[i] == "test"], Counter(labels[i] for i in train)


def expected_report(pairs, trained):
    share = sum(a == b for a, b in pairs) / len(pairs)
    return {label: (trained[label], sum(a == label for a, _ in pairs), sum(a == b == label for a, b in pairs), pytest.approx(share))
            for label in trained}


def report(df):
    return {r.label: (r.n_train, r.n_test, r.correct, r.accuracy) for r in df.collect()}


def test_rating_report_and_confusions(spark, rated, review_folder):
    pairs, trained = held_out_predictions(spark, {i: float(r) for i, (r, _) in rated.items()}, {i: w for i, (_, w) in rated.items()})
    assert report(reviews.review_model_training(spark, review_folder)) == expected_report(pairs, trained)
    confusions = {(r.label, r.prediction): r.n for r in reviews.nb_confusion_matrix(spark, review_folder).collect()}
    assert confusions == Counter(pairs) and len(confusions) > 4


def test_polarity_report(spark, rated, review_folder):
    pairs, trained = held_out_predictions(spark, {i: float(r == 5) for i, (r, _) in rated.items()}, {i: w for i, (_, w) in rated.items()})
    assert report(reviews.polarity_classifier(spark, review_folder)) == expected_report(pairs, trained)


# ------------------------------------------------------------------ articles


@pytest.fixture(scope="module")
def dump_folder(spark):
    page = ("<page><title>T{0}</title><ns>0</ns><id>{0}</id><revision><id>{0}</id>"
            "<timestamp>2026-01-01T00:00:00Z</timestamp><text>{1}</text></revision></page>")
    records = [(i, "x-20260101-p.xml", i * 100, page.format(i, text)) for i, text in TEXTS.items()]
    return folder_of(spark, dump_pages=(records, "record_id long, dump_name string, byte_offset long, page_xml string"),
                     stop_words=([("the",), ("The",)], "word string"),
                     lemma_lexicon=([("pets", "pet", "NOUN")], "form string, lemma string, pos string"))


def term_counts():
    counts = {i: Counter(text.replace("The ", "").replace("pets", "pet").split()) for i, text in TEXTS.items()}
    return {i: c for i, c in counts.items() if c.total() >= 2}


def weights():
    """TF-IDF rows by document, and the terms in the order of their ids."""
    docs = term_counts()
    total = sum(docs.values(), Counter())
    terms = sorted(total, key=lambda t: (-total[t], t))
    idf = [math.log((len(docs) + 1) / (sum(t in c for c in docs.values()) + 1)) for t in terms]
    return {i: np.array([c[t] for t in terms]) * idf for i, c in docs.items()}, terms


def test_term_statistics(spark, dump_folder):
    docs = term_counts()
    want = {t: (n, sum(t in c for c in docs.values())) for t, n in sum(docs.values(), Counter()).items()}
    assert {r.term: (r.cf, r.df) for r in wiki.corpus_term_stats(spark, dump_folder).collect()} == want
    assert {r.doc_id: r.n_terms for r in wiki.min_terms_filter(spark, dump_folder).collect()} == {i: c.total() for i, c in docs.items()}
    assert {r.term: r.est_df for r in wiki.approx_document_frequency(spark, dump_folder).collect()} == {t: df for t, (_, df) in want.items()}
    assert {r.term: r.est_cf for r in wiki.approx_top_terms(spark, dump_folder).collect()} == {t: n for t, (n, _) in want.items()}


def test_documents_without_vocabulary_terms(spark, dump_folder):
    assert wiki.empty_vector_documents(spark, dump_folder).count() == 0
    found = wiki.empty_vector_documents(spark, dump_folder, num_terms=6).collect()
    assert [tuple(r) for r in found] == [(8, "T8", 2)]


def test_keywords_have_the_largest_weights(spark, dump_folder):
    rows, terms = weights()
    found = {}
    for r in lookup.article_keywords(spark, dump_folder, num_terms=2).orderBy("doc_id", "rank").collect():
        found.setdefault(r.doc_id, []).append((r.term, pytest.approx(r.weight)))
    for i, row in rows.items():
        order = sorted(np.flatnonzero(row), key=lambda t: (-round(row[t], 6), t))[:2]
        assert [(terms[t], row[t]) for t in order] == found.pop(i)
    assert not found


def test_concepts_and_streamed_searches(spark, dump_folder):
    rows, terms = weights()
    u, sigma, v = np.linalg.svd(np.array(list(rows.values())), full_matrices=False)
    out = f"{dump_folder}/model"
    concepts = wiki.wiki_lsa_build(spark, dump_folder, out).orderBy("concept").collect()
    assert [r.sigma for r in concepts] == pytest.approx([s for s in sigma if s > 1e-9])
    titles = [f"T{i}" for i in rows]
    for r in concepts:
        by_term, by_doc = dict(zip(terms, v[r.concept])), dict(zip(titles, u[:, r.concept]))
        assert set(r.top_terms) == set(terms) and set(r.top_docs) == set(titles)
        falls = [all(np.diff([sign * by[x] for x in top]) <= 1e-9) for sign in (1, -1) for by, top in ((by_term, r.top_terms), (by_doc, r.top_docs))]
        assert all(falls[:2]) or all(falls[2:])  # NumPy may turn a concept round, both sides together

    # Made-up search requests, which arrive in two files.
    asked = [(1, "term_docs", "cat", None, None, 3), (2, "doc_docs", None, "T4", None, 3), (3, "terms_docs", None, None, ["dog", "pets"], 3),
             (4, "term_terms", "unknown", None, None, 3)]
    schema = "request_id long, kind string, term string, title string, terms array<string>, top_n int"
    want = wiki.answer_requests(spark, wiki.load_search_model(spark, out), spark.createDataFrame(asked, schema))
    for part in (asked[:2], asked[2:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{dump_folder}/requests")
        found = streams.search_request_stream(spark, f"{dump_folder}/requests", out, f"{dump_folder}/answers", f"{dump_folder}/checkpoint")
    key = lambda df: sorted((r.request_id, r["rank"] or 0, r.result_name or "", round(r.score or 0, 9)) for r in df.collect())
    assert key(found) == key(want)
    assert {r.result_name for r in found.where("request_id = 1 and rank = 1").collect()} <= {"T1", "T2"}
