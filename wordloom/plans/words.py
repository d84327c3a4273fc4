"""What the reviews' words tell: words that mark praise or complaint, and
frequent strings that the segmentation dictionary lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators import segment
from wordloom.plans.reviews import clean_reviews
from wordloom.session import new_output_dir
from wordloom.sources.tables import read_table


def word_polarity(reviews: DataFrame, dictionary: segment.SegDictionary) -> DataFrame:
    """Per word, the reviews of each polarity that use it and the difference of
    their smoothed log shares: above zero for praise, below for complaint.

    ``reviews``: (line_id, text, polarity). A review counts once for a word;
    reviews without words count in the totals.
    """
    positive = F.col("polarity") == "positive"
    p, n = reviews.agg(F.count_if(positive), F.count_if(~positive)).first()
    used = segment.segment_words(reviews, dictionary, keep=("polarity",)).select("line_id", "polarity", "word").distinct()
    return used.groupBy("word").agg(
        F.count_if(positive).alias("n_positive"), F.count_if(~positive).alias("n_negative")
    ).withColumn("score", F.log((F.col("n_positive") + 1) / (p + 2)) - F.log((F.col("n_negative") + 1) / (n + 2)))


def polarity_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that set positive reviews apart from negative ones."""
    d = segment.load_dictionary(read_table(spark, data_dir, "seg_dictionary"))
    return word_polarity(clean_reviews(spark, data_dir), d)


def _entropy(strings: DataFrame, side: str) -> DataFrame:
    """Entropy (in nats) of the characters on one side of each string."""
    share = F.col("c") / F.col("n")
    return (
        strings.groupBy("word", "n", side).agg(F.sum("times").alias("c"))
        .groupBy("word").agg((F.lit(0.0) - F.sum(share * F.log(share))).alias(f"{side}_entropy"))
    )


def new_words(texts: DataFrame, known: DataFrame, out_dir: str, min_count: int = 5, longest: int = 4) -> DataFrame:
    """Han strings of 2 to ``longest`` characters that occur ``min_count`` times
    or more and aren't among the ``known`` words.

    ``cohesion`` is the smallest pointwise mutual information over all ways to
    cut the string in two, and the entropies tell how freely its neighbours
    vary: real words score high in all three. The end of a run of Han characters
    counts as a neighbour of its own.
    """
    runs = texts.select(F.explode(F.regexp_extract_all("text", F.lit("(\\p{IsHan}+)"), 1)).alias("run"))
    chars = runs.select(F.regexp_extract_all("run", F.lit("(.)"), 1).alias("chars"))
    size = F.size("chars")
    at = chars.select("chars", F.explode(F.sequence(F.lit(1), size)).alias("i"))
    # Only the neighbourhood of each position travels on.
    near = at.select(
        F.when(F.col("i") > 1, F.element_at("chars", F.col("i") - 1)).otherwise("").alias("left"),
        F.slice("chars", F.col("i"), F.lit(longest + 1)).alias("ahead"),
    )
    room = F.least(F.size("ahead"), F.lit(longest))
    strings = near.select("left", "ahead", F.explode(F.sequence(F.lit(1), room)).alias("length")).select(
        F.array_join(F.slice("ahead", F.lit(1), F.col("length")), "").alias("word"), "length", "left",
        F.coalesce(F.get("ahead", F.col("length")), F.lit("")).alias("right"))
    strings.groupBy("word", "length", "left", "right").agg(F.count(F.lit(1)).alias("times")).write.parquet(f"{out_dir}/strings")
    strings = texts.sparkSession.read.parquet(f"{out_dir}/strings")
    strings.groupBy("word", "length").agg(F.sum("times").alias("n")).where(F.col("n") >= min_count).write.parquet(f"{out_dir}/counts")
    counts = texts.sparkSession.read.parquet(f"{out_dir}/counts")
    total = strings.where("length = 1").agg(F.sum("times")).first()[0] or 0

    found = counts.where("length > 1").join(known, "word", "left_anti").select("word", "length", "n")
    # Every part of a string occurs at least as often as the string itself.
    cuts = found.select("word", "n", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("cut"), "length").select(
        "word", "n", F.expr("substring(word, 1, cut)").alias("a"), F.expr("substring(word, cut + 1, length - cut)").alias("b"))
    parts = counts.where(F.col("length") < longest)
    cohesion = (
        cuts.join(parts.select(F.col("word").alias("a"), F.col("n").alias("n_a")), "a")
        .join(parts.select(F.col("word").alias("b"), F.col("n").alias("n_b")), "b")
        .groupBy("word", "n").agg(F.min(F.log(F.col("n") * F.lit(float(total)) / (F.col("n_a").cast("double") * F.col("n_b")))).alias("cohesion"))
    )
    around = strings.join(found.select("word", "n"), "word")
    return cohesion.join(_entropy(around, "left"), "word").join(_entropy(around, "right"), "word").select(
        "word", "n", "cohesion", "left_entropy", "right_entropy")


def new_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent strings of the clean reviews that may be missing dictionary words."""
    known = segment.dictionary_words(read_table(spark, data_dir, "seg_dictionary"))
    return new_words(clean_reviews(spark, data_dir), known, new_output_dir(spark, "new-words"))
