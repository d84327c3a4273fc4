"""Connected components of a graph of links, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.session import new_output_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id that occurs in ``links`` (a, b):
    rows (id, component).

    Alternates two steps until nothing changes: larger neighbours move to the
    smallest neighbour, then smaller ones do. Both only take minima and join,
    so an id with many links needs no task of its own. Each round is written to
    the shared folder, which cuts the lineage.
    """
    spark = links.sparkSession
    folder = new_output_dir(spark, "components")

    def written(df: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        df.where("a > b").distinct().write.parquet(f"{folder}/{name}")
        df = spark.read.parquet(f"{folder}/{name}")
        # the same number of links with the same checksum: nothing has moved
        return df, tuple(df.agg(F.count("a"), F.expr("bit_xor(xxhash64(a, b))")).first())

    tree, state = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    step = 0
    while True:
        both = tree.union(tree.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a > b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        before, step = state, step + 1
        tree, state = written(small, str(step))
        if state == before:
            break
    return tree.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        tree.select("b", "b").distinct())
