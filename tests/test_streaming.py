import pathlib
import urllib.parse
import uuid

from pyspark.sql import functions as F

from wordloom.operators import bayes, reviews
from wordloom.plans import reviews as plans
from wordloom.session import shared_dir
from wordloom.streaming import reviews as streams

# Made-up review lines; values repeat across drops and inside one drop.
DROPS = [
    [(1, "5 好看", "2026-01-01 01:10:00"), (2, "1 难看", "2026-01-01 01:20:00"), (3, "5 好看", "2026-01-01 02:00:00")],
    [(4, "2 一般 ", "2026-01-01 00:59:00"), (5, "1 难看", "2026-01-01 03:00:00"), (6, "4 还行", None)],
    [(7, "3 无聊", None), (8, "5 好看", "2026-01-02 00:00:00"), (9, "3 无聊", "2026-01-01 01:30:00")],
]


def land(spark, root, i):
    rows = [(lid, "f", lid, v, ts) for lid, v, ts in DROPS[i]]
    spark.createDataFrame(rows, "line_id long, source_file string, line_no long, value string, collected_at string") \
        .withColumn("collected_at", F.to_timestamp("collected_at")).coalesce(1) \
        .write.mode("overwrite").parquet(f"{root}/source/drop-{i}")


def test_ingest_survives_restarts(spark):
    root = f"{shared_dir(spark)}/test-stream-{uuid.uuid4().hex[:8]}"
    land(spark, root, 0)
    first = streams.review_stream_ingest(spark, f"{root}/source", f"{root}/out", f"{root}/ck", max_files_per_trigger=1)
    assert sorted(r.line_id for r in first.collect()) == [1, 2]
    land(spark, root, 1)
    land(spark, root, 2)
    final = streams.review_stream_ingest(spark, f"{root}/source", f"{root}/out", f"{root}/ck", max_files_per_trigger=1)
    again = streams.review_stream_ingest(spark, f"{root}/source", f"{root}/out", f"{root}/ck", max_files_per_trigger=1)
    all_lines = spark.createDataFrame(
        [(lid, "f", lid, v) for d in DROPS for lid, v, _ in d], "line_id long, source_file string, line_no long, value string")
    batch = sorted((r.line_id, r.rating_raw, r.text) for r in reviews.clean_reviews(reviews.classify_distinct_lines(all_lines)).collect())
    assert sorted((r.line_id, r.rating_raw, r.text) for r in final.collect()) == batch
    assert again.count() == final.count()


def test_hourly_counts_include_late_lines(spark):
    root = f"{shared_dir(spark)}/test-counts-{uuid.uuid4().hex[:8]}"
    for i in range(3):
        land(spark, root, i)
        out = streams.review_stream_rating_counts(spark, f"{root}/source", f"{root}/out", f"{root}/ck", max_files_per_trigger=1)
    got = {(str(r.window_start), r.rating_raw): r.n for r in out.collect()}
    # Line 7 is kept without a collection time, so it is not counted; line 9
    # repeats it and is dropped; line 4 is late and lands in its own hour.
    assert got == {("2026-01-01 01:00:00", "5"): 1, ("2026-01-01 01:00:00", "1"): 1, ("2026-01-01 00:00:00", "2"): 1}


def test_replayed_batch_gives_the_same_rows(spark):
    """The last batch is run again, as after a stop between its output and its commit."""
    root = f"{shared_dir(spark)}/test-replay-{uuid.uuid4().hex[:8]}"
    local = pathlib.Path(urllib.parse.urlparse(root).path)
    for i in range(3):
        land(spark, root, i)
        before = streams.review_stream_ingest(spark, f"{root}/source", f"{root}/out", f"{root}/ck", max_files_per_trigger=1)
    rows = sorted(before.collect())
    last = max(int(x.name) for x in (local / "ck/ingest/commits").iterdir() if x.name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        (local / "ck/ingest/commits" / name).unlink(missing_ok=True)
    again = streams.review_stream_ingest(spark, f"{root}/source", f"{root}/out", f"{root}/ck", max_files_per_trigger=1)
    assert sorted(again.collect()) == rows


def test_state_has_no_more_parts_than_asked_for(spark):
    root = f"{shared_dir(spark)}/test-parts-{uuid.uuid4().hex[:8]}"
    local = pathlib.Path(urllib.parse.urlparse(root).path)
    land(spark, root, 0)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        streams.review_stream_ingest(spark, f"{root}/source", f"{root}/out", f"{root}/ck")
        streams.review_stream_rating_counts(spark, f"{root}/source", f"{root}/out", f"{root}/ck", num_parts=3)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = {job: sum(x.name.isdigit() for x in (local / f"ck/{job}/state/0").iterdir()) for job in ("ingest", "rating_counts")}
    assert parts == {"ingest": 32, "rating_counts": 3}


def test_state_of_counts_has_a_part_for_each_core(spark):
    root = f"{shared_dir(spark)}/test-cores-{uuid.uuid4().hex[:8]}"
    local = pathlib.Path(urllib.parse.urlparse(root).path)
    land(spark, root, 0)
    words = spark.createDataFrame([("好看",)], "word string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        streams.review_stream_rating_counts(spark, f"{root}/source", f"{root}/counts", f"{root}/ck")
        streams.review_stream_model_update(spark, f"{root}/source", words, f"{root}/model", f"{root}/ck")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = {sum(x.name.isdigit() for x in (local / f"ck/{job}/state/0").iterdir()) for job in ("rating_counts", "model")}
    assert parts == {spark.sparkContext.defaultParallelism}


def test_model_follows_the_stream(spark):
    """After any number of batches and restarts, the model is that of all reviews at once."""
    root = f"{shared_dir(spark)}/test-model-{uuid.uuid4().hex[:8]}"
    words = spark.createDataFrame([("好看",), ("难看",), ("无聊",)], "word string")

    def fitted(drops):
        lines = spark.createDataFrame([(lid, v) for d in drops for lid, v, _ in d], "line_id long, value string")
        f = plans.review_features(spark, reviews.clean_reviews(reviews.classify_distinct_lines(lines)), words)
        return rows(bayes.nb_train(f.examples, f.weights).model_rows())

    def rows(model):
        return {(r.label, r.bucket): (round(r.log_prior, 9), round(r.log_theta, 9)) for r in model.collect()}

    for i in range(3):
        land(spark, root, i)
        if i != 1:  # two drops arrive before the second start
            model = streams.review_stream_model_update(spark, f"{root}/source", words, f"{root}/out", f"{root}/ck", max_files_per_trigger=1)
            assert rows(model) == fitted(DROPS[: i + 1])
    model = streams.review_stream_model_update(spark, f"{root}/source", words, f"{root}/out", f"{root}/ck")
    assert rows(model) == fitted(DROPS) and len({label for label, _ in rows(model)}) == 4
