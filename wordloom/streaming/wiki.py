"""Streaming wiki jobs: merge dump records into the current-articles table
as they arrive, and answer search requests against a persisted LSA model.

Each micro-batch writes its output under ``batch_id=<n>`` (overwritten if
the batch is replayed), and the stream's progress lives in its checkpoint
folder, so a stopped job resumes where it left off.

The article merge is a commutative, idempotent reduction (newest revision
per page, earliest dump per revision): records may arrive in any order or
twice and the result is the same. Texts are written once, by the batch that
brings them. The page state only names each page's current record; it is split
into parts by page id, and a batch rewrites only those that its pages belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import wiki
from wordloom.sources.tables import read_batches
from wordloom.streaming.reviews import _run, latest_batch

DUMP_SCHEMA = "record_id long, dump_name string, byte_offset long, page_xml string"
SEARCH_SCHEMA = ("request_id long, kind string, term string, title string, terms array<string>, "
                 "top_n int, submitted_at timestamp")
STATE_SCHEMA = ("page_id long, revision_id long, rev_ts timestamp, first_seen_dump string, record_id long, "
                "ns int, title string, redirect_title string, body string")
RECORD_SCHEMA = f"{STATE_SCHEMA}, reason string"
CURRENT_SCHEMA = "page_id long, revision_id long, rev_ts timestamp, first_seen_dump string, record_id long"
PART_SCHEMA = "part int, version int"


def state_parts(spark: SparkSession, out_dir: str, before: int | None = None) -> dict[int, int]:
    """Which batch last wrote each part of the page state (before a given batch)."""
    return {r.part: r.version for r in latest_batch(spark, f"{out_dir}/parts", PART_SCHEMA, before).collect()}


def read_state(spark: SparkSession, out_dir: str, parts: dict[int, int]) -> DataFrame:
    """The current records, without texts, of some parts, as :func:`state_parts` lists them."""
    paths = [f"{out_dir}/pages/batch_id={version}/part={part}" for part, version in sorted(parts.items())]
    return spark.read.schema(CURRENT_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], CURRENT_SCHEMA)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Parsed records as batches wrote them, with the reason why one is invalid."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def merge_batch(spark: SparkSession, out_dir: str, batch_id: int, pages: DataFrame, num_parts: int) -> None:
    """Write parsed records, and merge the valid ones (without a ``reason``) into
    the parts of the state that hold their pages.

    The batch writes its records, new versions of these parts, then the list of all parts in
    force. Earlier versions stay, so a batch that is run again starts from the
    same state; those that the last list doesn't name can be deleted.
    """
    written = f"{out_dir}/records/batch_id={batch_id}"
    pages.write.mode("overwrite").parquet(written)
    pages = wiki.valid_pages(read_records(spark, written)).select(
        "page_id", "revision_id", "rev_ts", "first_seen_dump", "record_id")
    part = F.pmod(F.xxhash64("page_id"), F.lit(num_parts)).cast("int").alias("part")
    known = state_parts(spark, out_dir, batch_id)
    touched = [r.part for r in pages.select(part).distinct().collect()]
    if touched:
        before = read_state(spark, out_dir, {p: known[p] for p in touched if p in known})
        merged = wiki.current_records(before.unionByName(pages)).select("*", part)
        merged.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(f"{out_dir}/pages/batch_id={batch_id}")
    spark.createDataFrame(sorted((known | dict.fromkeys(touched, batch_id)).items()), PART_SCHEMA).coalesce(1).write.mode(
        "overwrite").parquet(f"{out_dir}/parts/batch_id={batch_id}")


def dump_stream_upsert(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None, num_parts: int = 64) -> DataFrame:
    """Consume dump records available now and return the current articles.

    Invalid records go to ``<out_dir>/quarantine`` with their reason. Choose
    ``num_parts`` before the first run, and the same for all later ones: more parts
    make small batches cheaper.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, out_dir, batch_id, wiki.parse_records(batch).select(
            "page_id", "revision_id", "rev_ts", F.col("dump_name").alias("first_seen_dump"), "record_id", "ns",
            "title", "redirect_title", "body", "reason",
        ), num_parts)
        read_records(spark, f"{out_dir}/records/batch_id={batch_id}").where(F.col("reason").isNotNull()).select(
            "record_id", F.col("first_seen_dump").alias("dump_name"), "reason").write.mode(
            "overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")

    reader = spark.readStream.schema(DUMP_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    q = (
        reader.parquet(source_dir).writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{checkpoint_dir}/dump_upsert")
        .trigger(availableNow=True).start()
    )
    _run(q)
    return current_table(spark, out_dir)


def current_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current articles, from the parts of the page state in force."""
    parts = state_parts(spark, out_dir)
    if not parts:
        return wiki.current_articles(spark.createDataFrame([], STATE_SCHEMA))
    pages = wiki.valid_pages(read_records(spark, f"{out_dir}/records"))
    return wiki.current_articles(wiki.with_texts(read_state(spark, out_dir, parts), pages))


def search_request_stream(spark: SparkSession, source_dir: str, model_dir: str, out_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Answer requests as they arrive from the model tables in ``model_dir``, so
    that a restarted stream need not fit the model again."""
    from wordloom.plans.wiki import answer_requests, load_search_model

    model = load_search_model(spark, model_dir)

    def sink(batch: DataFrame, batch_id: int) -> None:
        answer_requests(spark, model, batch).write.mode("overwrite").parquet(
            f"{out_dir}/results/batch_id={batch_id}")

    reader = spark.readStream.schema(SEARCH_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    q = (
        reader.parquet(source_dir).writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{checkpoint_dir}/search")
        .trigger(availableNow=True).start()
    )
    _run(q)
    return read_batches(spark, f"{out_dir}/results",
                        "request_id long, kind string, rank int, result_id long, result_name string, score double")
