from pyspark.sql import functions as F

from wordloom.llm import language


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = language.document_languages(spark, f"{data_root}/sf0.01").join(docs, "doc_id").where("held_out").select(
        "lang", "lang_pred", "score").collect()
    right = [r.lang == r.lang_pred for r in rows]
    assert len(rows) > 250 and sum(right) / len(right) > 0.97
    # calibrated: the mean score is near the share that is right
    assert abs(sum(r.score for r in rows) / len(rows) - sum(right) / len(right)) < 0.05


def test_odd_texts(spark):
    rows = [(i, f"{'the of and' if i % 2 else 'der die und'} {i}", "en" if i % 2 else "de", 0.5) for i in range(60)]
    rows += [(100, None, "en", 0.5), (101, "", None, 0.5), (102, "12 _ %", "de", 0.5), (103, "И", None, 0.5), (104, "½ ²", "de", 0.5), (105, "Ⅷ", "de", 0.5), (None, "THE OF", None, 0.5), (1, rows[1][1], "en", 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    got = [(r.doc_id, r.lang_pred, r.score) for r in language.identify(docs, "true").collect()]
    assert len(got) == len(rows)
    found = {i: (p, s) for i, p, s in got}
    assert all(found[i] == ("und", 0.0) for i in (100, 101, 102, 104, 105))
    assert found[103][0] in ("en", "de") and found[None][0] == "en" and found[4][0] == "de"
    assert language.identify(docs.limit(0), "true").count() == 0
    assert {r.lang_pred for r in language.identify(docs.withColumn("lang", F.lit(None).cast("string")), "true").collect()} == {"und"}


def test_copies_count_once(spark):
    rows = [(f"{'the of and with' if i % 2 else 'der die und mit'} {'abcdefghij'[i // 2 % 10] * 3} {'klmnopqrst'[i // 20] * 3}", "en" if i % 2 else "de") for i in range(200)]
    rows += [("the of and with", "en")] * 5000  # must not take the place of the other English texts
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.identify(docs, "true", per_language=30).collect()}
    assert sum(got[i] == rows[i][1] for i in range(200)) >= 190
