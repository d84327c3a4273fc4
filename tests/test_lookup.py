import math
import uuid

import pytest

from wordloom.operators import segment
from wordloom.plans import lookup, words
from wordloom.session import shared_dir


def fresh(spark):
    return f"{shared_dir(spark)}/test-lookup-{uuid.uuid4().hex[:8]}"


def test_redirects_are_followed_to_articles(spark):
    # Made-up pages: a chain, a circle, a missing target and a link with a section.
    rows = [(1, "Lake", None, "text", None), (2, "Pond", "Lake", "", "redirect"), (3, "Pool", None, "#REDIRECT [[ Pond#Depth |x]]", "redirect"),
            (4, "Puddle", "Pool", "", "redirect"), (5, "A", "B", "", "redirect"), (6, "B", "A", "", "redirect"),
            (7, "C", "Nowhere", "", "redirect"), (8, "D", None, "#REDIRECT", "redirect"), (9, "Into circle", "A", "", "redirect"),
            (10, "Lake", None, "", "empty"), (11, "Rill", "Puddle", "", "redirect"), (12, "Self", "Self", "", "redirect")]
    pages = spark.createDataFrame(rows, "page_id long, title string, redirect_title string, body string, article_reason string")
    got = {r.page_id: (r.target, r.article_id, r.hops) for r in lookup.follow_redirects(pages, fresh(spark)).collect()}
    assert got == {2: ("Lake", 1, 1), 3: ("Pond", 1, 2), 4: ("Pool", 1, 3), 5: ("B", None, None), 6: ("A", None, None),
                   7: ("Nowhere", None, None), 8: (None, None, None), 9: ("A", None, None), 11: ("Puddle", 1, 4),
                   12: ("Self", None, None)}


def test_suggestions(spark):
    vocab = spark.createDataFrame([(0, "river"), (1, "lake"), (2, "like"), (3, "mountain")], "term_id int, term string")
    lexicon = spark.createDataFrame([("Lakes", "lake"), ("rivers", "River")], "form string, lemma string")
    # Made-up search requests.
    reqs = spark.createDataFrame(
        [(1, "River", None), (2, "lake", ["Lakes", " RIVERS ", None]), (3, "lke", ["lke", ""]), (4, "muontain", None),
         (5, "lke", None), (6, "zzzzzz", None), (7, None, None)], "request_id long, term string, terms array<string>")
    got = {r.asked: (r.n_requests, r.suggestion) for r in lookup.suggest_terms(reqs, vocab, lexicon).collect()}
    assert got == {"River": (1, "river"), "Lakes": (1, "lake"), " RIVERS ": (1, "river"), "lke": (2, "lake"), "": (1, None),
                   "muontain": (1, "mountain"), "zzzzzz": (1, None)}


def test_word_polarity(spark):
    # Made-up reviews.
    reviews = spark.createDataFrame([(1, "好好吃", "positive"), (2, "好", "positive"), (3, "坏", "negative"), (4, "!", "negative")],
                                    "line_id long, text string, polarity string")
    got = {r.word: (r.n_positive, r.n_negative, r.score) for r in words.word_polarity(reviews, segment.SegDictionary.of(["好吃"])).collect()}
    assert set(got) == {"好", "好吃", "坏"}
    assert got["好"] == (2, 0, pytest.approx(math.log(3 / 4) - math.log(1 / 4)))
    assert got["坏"] == (0, 1, pytest.approx(math.log(1 / 4) - math.log(2 / 4)))


def test_new_words_match_counting_by_hand(spark):
    texts = ["山水好山水", "山水x山水大", "大山水", "𠀀山好", None, "好好好好好好"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    known = spark.createDataFrame([("好好好",)], "word string")
    got = {r.word: r for r in words.new_words(df, known, fresh(spark)).collect()}
    runs = ["山水好山水", "山水", "山水大", "大山水", "𠀀山好", "好好好好好好"]
    n = lambda x: sum(r.startswith(x, i) for r in runs for i in range(len(r)))
    assert set(got) == {"山水", "好好"}
    row = got["山水"]
    assert row.n == n("山水") == 5
    assert row.cohesion == pytest.approx(math.log(5 * sum(map(len, runs)) / (n("山") * n("水"))))
    spread = lambda *c: -sum(x / sum(c) * math.log(x / sum(c)) for x in c)
    assert row.left_entropy == pytest.approx(spread(3, 1, 1)) and row.right_entropy == pytest.approx(spread(3, 1, 1))
