"""Streaming review jobs: ingest, hourly rating counts and request scoring.

Sources are folders of parquet files that grow as files land (one file per
crawl drop, say). Every job keeps its progress in a checkpoint folder and
writes each micro-batch's output under ``batch_id=<n>``, overwriting that
folder if the batch is replayed after a failure, so restarts neither lose
nor duplicate rows.

Of each value only its first arrival passes: the one with the smallest line id
of the first batch that holds it. Spark's state store remembers the values, split
by their hash, so a batch costs the same however many lines came before. A copy
is reduced inside its task. Every part of the state adds files to each batch, and a
task mostly waits for these. So jobs take ``num_parts``, the most parts it may have, and
without it those that count have one for each core. Choose it before the first run if
the cluster is to grow: the state keeps its number of parts. For histories that don't fit the
executors' memory, choose the RocksDB state store (spark.sql.streaming.stateStore.providerClass).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordloom.operators import bayes, features, reviews, segment
from wordloom.sources.tables import read_batches

# Parts of the state of an ingest, which is split by value.
STATE_PARTS = 32
LINE_SCHEMA = "line_id long, source_file string, line_no long, value string, collected_at timestamp"


def with_first_arrivals(lines: DataFrame) -> DataFrame:
    """A stream of all values that occur in a batch, each with its first line.

    The time of a batch is the same for all its lines, also when it is run again
    after a failure. So a value is new if no line of another time had it.
    """
    return lines.withColumn("at", F.current_timestamp()).groupBy("value").agg(
        F.min(F.struct("line_id", "collected_at")).alias("first"), (F.min("at") == F.max("at")).alias("new"))


def first_arrivals(spark: SparkSession, values: DataFrame, batch_id: int, new_dir: str) -> DataFrame:
    """The new values (value, line_id, collected_at) of one micro-batch of
    :func:`with_first_arrivals`, written to ``<new_dir>/batch_id=<n>`` and read back.

    They are read in the caller's session, as Spark doesn't fit the number of tasks to
    the data in a stream's own."""
    path = f"{new_dir}/batch_id={batch_id}"
    values.where("new").select("value", "first.*").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def utc_hour(ts):
    """Start of the UTC hour holding ``ts``, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def read_lines(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def _run_on_first_arrivals(spark: SparkSession, lines: DataFrame, sink, checkpoint: str, num_parts: int | None) -> None:
    """Give ``sink`` the batches of :func:`with_first_arrivals` of all lines available now."""
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    writer = with_first_arrivals(lines).writeStream.outputMode("update").foreachBatch(sink).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True)
    # The stream takes over the settings that hold when it starts.
    spark.conf.set(setting, str(min(int(before), num_parts or spark.sparkContext.defaultParallelism)))
    try:
        query = writer.start()
    finally:
        spark.conf.set(setting, before)
    _run(query)


def review_stream_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None, num_parts: int = STATE_PARTS) -> DataFrame:
    """Consume all lines available now; append first arrivals that pass the
    ingest rules to ``<out_dir>/clean`` and the rejected ones to
    ``<out_dir>/quarantine``. Returns the clean table so far."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        c = reviews.classify_values(first_arrivals(spark, batch, batch_id, f"{out_dir}/new"))
        reviews.clean_reviews(c, extra=("collected_at",)).write.mode("overwrite").parquet(
            f"{out_dir}/clean/batch_id={batch_id}")
        reviews.review_rejects(c).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")

    _run_on_first_arrivals(
        spark, read_lines(spark, source_dir, max_files_per_trigger), sink, f"{checkpoint_dir}/ingest", num_parts)
    return read_batches(spark, f"{out_dir}/clean",
                        "line_id long, rating_raw string, rating double, polarity string, text string, collected_at timestamp")


def review_stream_rating_counts(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                                max_files_per_trigger: int | None = None, num_parts: int | None = None) -> DataFrame:
    """Hourly counts of kept reviews per rating by collection time.

    Each micro-batch writes its own partial counts as ``batch_id=<n>`` (a
    replayed batch overwrites its partial, so nothing is counted twice); the
    window table is the sum of the partials. Late lines fall into their own
    (old) hour whatever their delay, so no window is ever closed early.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        kept = reviews.clean_reviews(
            reviews.classify_values(first_arrivals(spark, batch, batch_id, f"{out_dir}/new")), extra=("collected_at",))
        kept.where(F.col("collected_at").isNotNull()).groupBy(
            utc_hour(F.col("collected_at")).alias("window_start"), "rating_raw"
        ).agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{out_dir}/counts/batch_id={batch_id}")

    _run_on_first_arrivals(
        spark, read_lines(spark, source_dir, max_files_per_trigger), sink, f"{checkpoint_dir}/rating_counts", num_parts)
    partials = read_batches(spark, f"{out_dir}/counts", "window_start timestamp, rating_raw string, n long")
    return partials.groupBy("window_start", "rating_raw").agg(F.sum("n").cast("long").alias("n"))


def latest_batch(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The rows that the last batch (before a given one) wrote."""
    batches = read_batches(spark, path, f"{schema}, batch_id int")
    if before is not None:
        batches = batches.where(F.col("batch_id") < before)
    last = batches.agg(F.max("batch_id")).first()[0]
    return batches.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


TOTALS_SCHEMA = "label double, bucket int, n long, total long"
MODEL_SCHEMA = "label double, bucket int, log_prior double, log_theta double"


def review_stream_model_update(spark: SparkSession, source_dir: str, seg_dictionary: DataFrame, out_dir: str, checkpoint_dir: str,
                               max_files_per_trigger: int | None = None, num_parts: int | None = None) -> DataFrame:
    """Keep the rating model up to date with the reviews that arrive.

    A batch adds its word counts to the totals of all earlier reviews, and the
    model is published anew from these, so early reviews get today's IDF weights
    too. Totals have one row per label and bucket, however many reviews there
    are. They and the model are kept as ``<out_dir>/totals/batch_id=<n>`` and
    ``<out_dir>/model/batch_id=<n>``. A batch that is run again starts from the
    totals before it, so no review counts twice. Returns the latest model.
    """
    dictionary = segment.load_dictionary(seg_dictionary)

    def sink(batch: DataFrame, batch_id: int) -> None:
        kept = reviews.clean_reviews(reviews.classify_values(first_arrivals(spark, batch, batch_id, f"{out_dir}/new"))).select(
            "line_id", F.col("rating").alias("label"), "text")
        tf = features.hashing_tf(segment.segment_words(kept, dictionary, keep=("label",)), keep=("label",))
        before = latest_batch(spark, f"{out_dir}/totals", TOTALS_SCHEMA, batch_id)
        path = f"{out_dir}/totals/batch_id={batch_id}"
        bayes.add_totals(before, bayes.example_totals(kept, tf)).write.mode("overwrite").parquet(path)
        bayes.nb_from_totals(spark.read.parquet(path)).model_rows().write.mode("overwrite").parquet(f"{out_dir}/model/batch_id={batch_id}")

    _run_on_first_arrivals(
        spark, read_lines(spark, source_dir, max_files_per_trigger), sink, f"{checkpoint_dir}/model", num_parts)
    return latest_batch(spark, f"{out_dir}/model", MODEL_SCHEMA)


REQUEST_SCHEMA = "request_id long, text string, channel string, submitted_at timestamp"


def review_stream_scoring(spark: SparkSession, source_dir: str, model_dir: str, out_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Score requests as they arrive with a persisted model (see
    :func:`wordloom.plans.reviews.save_scoring_model`), loaded once."""
    from wordloom.plans.reviews import load_scoring_model, score_texts

    known, model = load_scoring_model(spark, model_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        score_texts(batch, known, model, apply_idf=True).write.mode("overwrite").parquet(
            f"{out_dir}/predictions/batch_id={batch_id}")

    reader = spark.readStream.schema(REQUEST_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    q = (
        reader.parquet(source_dir).writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{checkpoint_dir}/scoring")
        .trigger(availableNow=True).start()
    )
    _run(q)
    return read_batches(spark, f"{out_dir}/predictions", "request_id long, prediction double")
