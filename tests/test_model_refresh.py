import datetime
import uuid

from pyspark.sql import functions as F

from wordloom.plans import model_refresh, wiki
from wordloom.session import shared_dir


def terms_of(spark, texts):
    counts = {}
    for doc, text in enumerate(texts):
        for term in text.split():
            counts[doc, term] = counts.get((doc, term), 0) + 1
    table = spark.createDataFrame([(d, t, n) for (d, t), n in counts.items()], "doc_id long, term string, count long")
    corpus = spark.createDataFrame([(d, f"doc-{d}", len(t.split())) for d, t in enumerate(texts)], "doc_id long, title string, n_terms int")
    return wiki.TermTables(None, None, table, corpus, len(texts))


def test_rebuilds_only_beyond_the_threshold(spark):
    store = f"{shared_dir(spark)}/test-refresh-{uuid.uuid4().hex[:8]}"
    days = [datetime.date(2026, 1, d) for d in range(1, 7)]
    base = ["cat dog pet", "dog pet pet car", "car road road cat"]
    dumps = [[], base, base[::-1] + ["cat cat"], base + ["engine"], base + ["engine wheel"], []]
    in_force = []
    for day, texts in zip(days, dumps):
        model_refresh.refresh_model(spark, store, day, terms_of(spark, texts), threshold=0.2, k=2)
        in_force.append(model_refresh.model_in_force(spark, store))
    got = [tuple(r) for r in model_refresh.decisions(spark, store).orderBy("dump_date").collect()]
    assert got == [
        (days[0], 0, 0, None, False, None),
        (days[1], 3, 5, None, True, days[1]),
        (days[2], 4, 5, 0.0, False, days[1]),
        (days[3], 4, 6, 1 / 6, False, days[1]),  # still measured against the first model
        (days[4], 4, 7, 2 / 7, True, days[4]),
        (days[5], 0, 0, 0.0, False, days[4]),
    ]
    assert in_force[0] is None and in_force[1] == in_force[3] != in_force[4] == in_force[5]
    assert wiki.load_search_model(spark, in_force[3]).vocab.count() == 5  # the old model is still there
    assert wiki.load_search_model(spark, in_force[5]).vocab.count() == 7


def test_current_revisions_equal_the_article_merge(spark, tiny):
    from wordloom.operators import wiki as records

    store = f"{shared_dir(spark)}/test-current-{uuid.uuid4().hex[:8]}"
    records.valid_pages(records.parse_records(spark.read.parquet(f"{tiny}/dump_pages.parquet"))).write.parquet(store)
    pages = spark.read.parquet(store)
    dates = [r.d for r in pages.select(records.dump_date(F.col("dump_name")).alias("d")).distinct().orderBy("d").collect()]
    assert len(dates) > 1
    for date in (dates[0], dates[-1]):
        merged = records.merge_current(pages.where(records.dump_date(F.col("dump_name")) <= date)).select("page_id", "record_id")
        assert sorted(model_refresh.current_revisions(pages, date).collect()) == sorted(merged.collect())
