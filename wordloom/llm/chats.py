"""Render logged conversations for chat training, without repeated snapshots.

A chat service often logs the whole conversation again after each turn, so most
logged conversations are the beginning of a longer one. A rolling hash of the
turns so far finds them: a conversation whose last hash occurs inside another
one is dropped. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.session import new_output_dir
from wordloom.sources.tables import read_table

#: Turns whose hashes one task adds up at a time.
STRETCH = 256


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn's position in its conversation, counted from 1, and two hashes
    of all turns up to it.

    The hash of a prefix is the XOR of the hashes of its turns, each taken with
    its position. A long conversation is split into stretches of turn numbers,
    whose totals are added up first, so that no task needs all of it.
    """
    turns = turns.withColumn("stretch", F.floor(F.coalesce("turn", F.lit(0)) / STRETCH))
    own = Window.partitionBy("conv_id", "stretch").orderBy("turn", "role", "text")
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)

    def carried(rows: DataFrame, totals: list[Column], names: list[str], start: list[Column]) -> DataFrame:
        sums = rows.groupBy("conv_id", "stretch").agg(*(t.alias(n) for t, n in zip(totals, names)))
        return rows.join(sums.select("conv_id", "stretch", *(F.coalesce(s, F.lit(0)).alias(n) for s, n in zip(start, names))),
                         ["conv_id", "stretch"])

    rows = carried(turns, [F.count(F.lit(1))], ["earlier"], [F.sum("earlier").over(before)])
    rows = rows.withColumn("position", F.col("earlier") + F.row_number().over(own)).drop("earlier")
    for i in (1, 2):
        # "role is null" and "text is null" differ from every value
        rows = rows.withColumn(f"h{i}", F.xxhash64(F.lit(i), "position", F.col("role").isNull(), "role", F.col("text").isNull(), "text"))
    rows = carried(rows, [F.bit_xor("h1"), F.bit_xor("h2")], ["e1", "e2"], [F.bit_xor("e1").over(before), F.bit_xor("e2").over(before)])
    so_far = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select("conv_id", "position", "role", "text", *(
        F.bit_xor(f"h{i}").over(so_far).bitwiseXOR(F.col(f"e{i}")).alias(f"prefix{i}") for i in (1, 2)))


def render(turns: DataFrame) -> DataFrame:
    """One row (conv_id, n_turns, text) for each conversation that isn't the
    beginning of another one; of equal conversations, the one with the smallest
    id.

    ``turns`` has the columns conv_id, turn, role and text. A conversation is
    its turns in the order of ``turn`` (equal ones by role and text, null
    first). Each is written as ``<|im_start|>role``, a new line, its text and
    ``<|im_end|>``; a null role is written as 'user' and a null text as nothing.
    Turns with a null conv_id belong to no conversation and are left out.
    Repeated rows are repeated turns. Other columns are ignored; an empty table
    gives no rows.
    """
    spark, folder = turns.sparkSession, new_output_dir(turns.sparkSession, "chats")
    _prefixes(turns.select("conv_id", "turn", "role", "text").where("conv_id is not null")).write.parquet(folder)
    turns = spark.read.parquet(folder)
    last = turns.groupBy("conv_id").agg(F.max(F.struct("position", "prefix1", "prefix2")).alias("last")).select("conv_id", "last.*")
    # Equal conversations first become one row, and equal beginnings too: a
    # popular one is then no hot key in the joins.
    whole = last.groupBy("position", "prefix1", "prefix2").agg(F.min("conv_id").alias("conv_id"))
    key = ["position", "prefix1", "prefix2"]
    inner = turns.join(last.select("conv_id", F.col("position").alias("n")), "conv_id").where("position < n").select(*key).distinct()
    kept = whole.join(inner, key, "left_anti").select("conv_id")
    turn = F.concat(F.lit("<|im_start|>"), F.coalesce("role", F.lit("user")), F.lit("\n"), F.coalesce("text", F.lit("")), F.lit("<|im_end|>\n"))
    return turns.join(kept, "conv_id", "left_semi").select("conv_id", "position", turn.alias("turn")).groupBy("conv_id").agg(
        F.count("turn").alias("n_turns"), F.array_sort(F.collect_list(F.struct("position", "turn"))).alias("turns")).select(
        "conv_id", "n_turns", F.array_join("turns.turn", "").alias("text"))


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """All maximal ``conversations``, rendered."""
    return render(read_table(spark, data_dir, "conversations"))
