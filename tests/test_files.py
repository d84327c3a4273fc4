import os
import uuid

import pytest
from wordloom.plans import reviews as review_plans
from wordloom.plans import wiki as wiki_plans
from wordloom.session import shared_dir


def local_root(spark, label):
    """A fresh folder under the session's shared folder, as a local path."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return f"{base}/{label}-{uuid.uuid4().hex[:8]}"


@pytest.fixture(params=["37", "101", "100000"])
def block_size(spark, request):
    """Files are divided among tasks every so many bytes."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield request.param
    spark.conf.set(name, before)


def write(root, name, text):
    os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
    with open(f"{root}/{name}", "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_from_review_files_to_predictions(spark):
    root = local_root(spark, "test-program")
    # Made-up reviews; the first line of b.txt repeats one of a.txt, and a rating of 4 is left out.
    write(root, "source/b.txt", "5 好看\r\n5 好看好看\n")
    write(root, "source/a.txt", "1 难看\r5 好看\n4 还行\n1 难看难看\n\n")
    words = spark.createDataFrame([("好看",), ("难看",)], "word string")
    found = review_plans.rate_review_files(spark, f"{root}/source", words, f"{root}/out")
    assert sorted(map(tuple, found.select("source_file", "line_no", "label", "prediction").collect())) == [
        ("a.txt", 1, 1.0, 1.0), ("a.txt", 2, 5.0, 5.0), ("a.txt", 4, 1.0, 1.0), ("b.txt", 2, 5.0, 5.0)]
    assert spark.read.parquet(f"{root}/out/review_rejects").count() == 2
    known, model = review_plans.load_scoring_model(spark, f"{root}/out/model")
    new = spark.createDataFrame([(1, "难看")], "request_id long, text string")
    assert review_plans.score_texts(new, known, model).first().prediction == 1.0


def test_from_dump_files_to_searches(spark):
    root = local_root(spark, "test-search")
    page = ("<page><title>{0}</title><ns>0</ns><id>{1}</id><revision><id>{1}</id>"
            "<timestamp>2026-01-01T00:00:00Z</timestamp><text>{2}</text></revision></page>\n")
    # Made-up articles; the third one lacks its end and so spoils the fourth.
    texts = ["apple pear apple apple", "apple pear plum", "apple", "apple grape", "stone rock", "stone rock sand"]
    pages = [page.format(f"T{i}", i, text) for i, text in enumerate(texts)]
    pages[2] = pages[2][:60]
    write(root, "source/zzwiki-20260101-pages.xml", "<mediawiki>\n" + "".join(pages) + "</mediawiki>\n")
    requests = spark.createDataFrame(
        [(1, "term_docs", "apple", None, None, 2), (2, "doc_docs", None, "T4", None, 2), (3, "doc_docs", None, "T3", None, 2)],
        "request_id long, kind string, term string, title string, terms array<string>, top_n int")
    found = wiki_plans.search_dump_files(
        spark, f"{root}/source", spark.createDataFrame([("the",)], "word string"),
        spark.createDataFrame([], "form string, lemma string, pos string"), requests, f"{root}/out", k=2)
    assert sorted((r.request_id, r["rank"], r.result_name) for r in found.collect()) == [(1, 1, "T0"), (1, 2, "T1"), (2, 1, "T4"), (2, 2, "T5")]
    bad = spark.read.parquet(f"{root}/out/quarantine").collect()
    assert [r.reason for r in bad] == ["not_well_formed"] and "T2" in bad[0].page_xml and "T3" in bad[0].page_xml
