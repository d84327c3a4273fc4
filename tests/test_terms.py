import re

from pyspark.sql import functions as F

from wordloom.operators import terms


def test_tokens_and_sentences(spark):
    # Made-up article text.
    docs = spark.createDataFrame([(1, "The cat's well-known toy. Isn't it?\n\nNew para 3.5 x! end")],
                                 "doc_id long, text string")
    rows = terms.sentence_tokens(docs).orderBy("token_no").collect()
    assert [r.token for r in rows] == ["The", "cat", "'s", "well-known", "toy", "Isn't", "it", "New", "para", "3", "5",
                                       "x", "end"]
    assert [r.sentence_no for r in rows] == [0, 0, 0, 0, 0, 1, 1, 2, 2, 2, 2, 2, 3]


def test_lemmatize_rules(spark):
    toks = spark.createDataFrame([(1, 0, "Cats"), (1, 1, "ran"), (1, 2, "Paris"), (1, 3, "Dogs")],
                                 "doc_id long, token_no int, token string")
    lex = spark.createDataFrame(
        [("cats", "cat", "NNS"), ("ran", "run", "VBD"), ("ran", "ran", "NN"), ("Paris", "Paris", "NNP"),
         ("dogs", "dog", "NNS"), ("dogs", "dog", "NNS")], "form string, lemma string, pos string")
    got = {r.token_no: r.lemma for r in terms.lemmatize(toks, lex).collect()}
    assert got == {0: "cat", 1: "ran", 2: "Paris", 3: "dog"}


def test_term_filter_order(spark):
    lem = spark.createDataFrame(
        [(1, i, w) for i, w in enumerate(["the", "The", "ox", "Cats", "cats", "mp3", "well-known", "café", "𝒜𝒷𝒸"])],
        "doc_id long, token_no int, lemma string")
    stops = terms.stopword_table(spark.createDataFrame([("the",), (" the ",), ("",)], "word string"))
    got = [r.term for r in terms.term_filter(lem, stops).orderBy("token_no").collect()]
    assert got == ["the", "cats", "cats", "café", "𝒜𝒷𝒸".lower()]


def test_token_counts_are_those_of_the_tokens(spark):
    texts = ["The cat's hat. The cat's 3rd hat!\n \nIt’s it's a well-known rock 'n' roll.Then s's", "", None, "Cats cats Cats. 's"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = terms.token_counts(docs).groupBy("doc_id", "token").agg(F.sum("count").alias("count"))
    expected = terms.sentence_tokens(docs).groupBy("doc_id", "token").count()
    assert sorted(rows.collect()) == sorted(expected.collect()) and rows.where("token = 'cat' and count = 2").count() == 1


def test_contents_to_terms(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "doc_id long, title string")
    rows = spark.createDataFrame([(1, 5, "y"), (1, 2, "x"), (2, 0, "z"), (2, 1, "z")], "doc_id long, token_no int, term string")
    ct = {r.doc_id: r.terms for r in terms.contents_to_terms(docs, rows).collect()}
    assert ct == {1: ["x", "y"], 2: ["z", "z"], 3: []}
