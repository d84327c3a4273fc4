"""What each dump changes in the current-articles table, so that a search index or
another copy can follow without reading whole dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wordloom.operators import wiki
from wordloom.session import new_output_dir
from wordloom.sources.tables import read_table


def changes_by_dump(pages: DataFrame) -> DataFrame:
    """One row for each dump date and page that the dumps of this date change:
    dump_date, page_id, change ('added', 'removed' or 'changed'), old_revision_id,
    new_revision_id, and the record_id that holds the new revision.

    ``pages`` are valid page records of all dumps. They are reduced to one row per
    page and date inside the tasks that read them, so a page with very many records
    is no burden, and no state of the whole table is built for a date.
    """
    date = F.try_to_timestamp(wiki.dump_date(F.col("dump_name")), F.lit("yyyyMMdd")).cast("date")
    # The largest is the current one: latest, then larger revision id, then smaller record id.
    record = F.struct("rev_ts", "revision_id", (-F.col("record_id")).alias("order"), F.col("article_reason").isNull().alias("article"))
    by_date = Window.partitionBy("page_id").orderBy("dump_date")
    latest = wiki.with_article_reason(pages).groupBy("page_id", date.alias("dump_date")).agg(F.max(record).alias("latest"))
    states = latest.withColumn("new", F.max("latest").over(by_date)).withColumn("old", F.lag("new").over(by_date))
    old, new = (F.when(F.col(f"{x}.article"), F.col(f"{x}.revision_id")) for x in ("old", "new"))
    change = F.when(old.isNull() & new.isNotNull(), "added").when(old.isNotNull() & new.isNull(), "removed").when(old != new, "changed")
    return states.select("dump_date", "page_id", change.alias("change"), old.alias("old_revision_id"), new.alias("new_revision_id"),
                         F.when(new.isNotNull(), -F.col("new.order")).alias("record_id")).where("change is not null")


def follow_dumps(spark: SparkSession, records: DataFrame, out_dir: str) -> DataFrame:
    """The changes of all dumps in ``records``. Written to ``<out_dir>/changes`` with
    the new title and text of each article that was added or changed."""
    wiki.parse_records(records).write.mode("overwrite").parquet(f"{out_dir}/parsed")
    pages = wiki.valid_pages(spark.read.parquet(f"{out_dir}/parsed"))
    texts = pages.select("page_id", F.col("revision_id").alias("new_revision_id"), "record_id", "title", "body").dropDuplicates(
        ["page_id", "new_revision_id", "record_id"])
    changes_by_dump(pages).join(texts, ["page_id", "new_revision_id", "record_id"], "left").select(
        "dump_date", "page_id", "change", "old_revision_id", "new_revision_id", "title",
        wiki.plain_text(F.col("title"), F.col("body")).alias("text")).write.mode("overwrite").parquet(f"{out_dir}/changes")
    return spark.read.parquet(f"{out_dir}/changes")


def article_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The changes that the full dumps and the daily dump make, in any order."""
    columns = ["record_id", "dump_name", "page_xml"]
    records = read_table(spark, data_dir, "dump_pages").select(columns).unionByName(read_table(spark, data_dir, "daily_pages").select(columns))
    return follow_dumps(spark, records, out_dir or new_output_dir(spark, "wiki-changes")).drop("title", "text")
