"""Operators over raw review lines: scan, dedup, parse, rating selection,
the polarity union, rejects and validation reports.

A raw line is a rating, ASCII white space, then unspaced review text. Lines
are compared code point by code point; nothing is trimmed or normalised
before the dedup.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.text import ascii_decimal, is_blank, ws_field_count, ws_fields

NEGATIVE_RATINGS = ("1", "2", "3")
POSITIVE_RATINGS = ("5",)
KEPT_RATINGS = NEGATIVE_RATINGS + POSITIVE_RATINGS


def review_scan(lines: DataFrame) -> DataFrame:
    """One row per raw line with its source position and untouched value."""
    return lines.select("line_id", "source_file", "line_no", "value")


def review_dedup(lines: DataFrame) -> DataFrame:
    """One row per distinct value: the smallest line_id carrying it and the
    number of copies. Partial aggregation collapses hot values map-side."""
    return lines.groupBy("value").agg(
        F.min("line_id").alias("line_id"), F.count(F.lit(1)).alias("copies")
    ).select("value", "line_id", "copies")


def with_fields(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add n_fields, rating_raw, rating, text and ok for a raw value column."""
    v = F.col(value_col)
    parts = ws_fields(v)
    n = ws_field_count(v)
    ok = n == 2
    rating_raw = F.when(ok, parts.getItem(0))
    return (
        df.withColumn("n_fields", n)
        .withColumn("rating_raw", rating_raw)
        .withColumn("rating", ascii_decimal(F.col("rating_raw")))
        .withColumn("text", F.when(ok, parts.getItem(1)))
        .withColumn("ok", F.coalesce(ok, F.lit(False)))
    )


def review_parse(lines: DataFrame) -> DataFrame:
    """Split every line (no dedup) into rating and text by ASCII white space."""
    return with_fields(lines.select("line_id", "value")).select(
        "line_id", "n_fields", "rating_raw", "rating", "text", "ok"
    )


def review_rating_filter(lines: DataFrame, ratings: Iterable[str] = POSITIVE_RATINGS) -> DataFrame:
    """Distinct, well-formed reviews whose rating string is one of ``ratings``.

    Ratings are compared as strings, so '5.0' and '５' do not match '5'.
    """
    parsed = with_fields(review_dedup(lines))
    return parsed.where(F.col("ok") & F.col("rating_raw").isin(list(ratings))).select(
        "line_id", "rating_raw", "text"
    )


def polarity_of(rating_raw) -> F.Column:
    return (
        F.when(rating_raw.isin(list(NEGATIVE_RATINGS)), F.lit("negative"))
        .when(rating_raw.isin(list(POSITIVE_RATINGS)), F.lit("positive"))
    )


def review_polarity_union(lines: DataFrame) -> DataFrame:
    """Negative (1, 2, 3) and positive (5) reviews with their polarity.

    The two sets are disjoint, so one filter over one scan gives the same
    rows as a union of two filtered scans.
    """
    parsed = with_fields(review_dedup(lines))
    return parsed.where(F.col("ok") & F.col("rating_raw").isin(list(KEPT_RATINGS))).select(
        "line_id", "rating_raw", polarity_of(F.col("rating_raw")).alias("polarity"), "text"
    )


def classify_distinct_lines(lines: DataFrame) -> DataFrame:
    """Distinct values with their parse and the first reason the ingest
    rejects them ('empty', 'field_count', 'rating'), or a null reason."""
    return classify_values(review_dedup(lines))


def classify_values(distinct: DataFrame) -> DataFrame:
    """Parse already-distinct values (``value``, ``line_id``, ...) and add the
    first reason the ingest rejects each, or a null reason."""
    parsed = with_fields(distinct)
    reason = (
        F.when(is_blank(F.col("value")), F.lit("empty"))
        .when(F.col("n_fields") != 2, F.lit("field_count"))
        .when(~F.col("rating_raw").isin(list(KEPT_RATINGS)), F.lit("rating"))
    )
    return parsed.withColumn("reason", reason)


def clean_reviews(classified: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Kept rows of :func:`classify_distinct_lines` in the clean review schema."""
    return classified.where(F.col("reason").isNull()).select(
        "line_id",
        "rating_raw",
        F.col("rating_raw").cast("double").alias("rating"),
        polarity_of(F.col("rating_raw")).alias("polarity"),
        "text",
        *extra,
    )


def review_rejects(classified: DataFrame) -> DataFrame:
    """Rejected distinct values with the first reason they fail."""
    return classified.where(F.col("reason").isNotNull()).select("line_id", "value", "reason")


def review_rating_profile(lines: DataFrame) -> DataFrame:
    """Per raw rating token: rows with two fields, all rows, distinct values
    and kept distinct values.

    The token is the first field of a value whatever the field count, null for
    an empty line or one that starts with white space. Token and field count
    depend only on the value, so the rows are first reduced to distinct values
    (one shuffle with map-side combine), then summed per token.
    """
    per_value = with_fields(review_dedup(lines))
    first = ws_fields(F.col("value")).getItem(0)
    per_value = per_value.withColumn(
        "token", F.when(first != "", first)
    ).withColumn(
        "kept", F.col("ok") & F.col("rating_raw").isin(list(KEPT_RATINGS))
    )
    return per_value.groupBy("token").agg(
        F.sum(F.when(F.col("n_fields") == 2, F.col("copies")).otherwise(0)).cast("long").alias("n_fields_2"),
        F.sum("copies").cast("long").alias("n_lines"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_if(F.col("kept")).alias("n_kept"),
    )


def review_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Values carried by two or more rows, with copy count, first and last
    line ids and the number of distinct source files."""
    return (
        lines.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
            F.count_distinct("source_file").alias("n_files"),
        )
        .where(F.col("copies") >= 2)
    )


def corpus_preview(stage: DataFrame, id_col: str = "line_id", n: int = 10, columns=("line_id", "rating_raw", "text")) -> DataFrame:
    """The ``n`` rows with the smallest id beside the stage's row count.

    The count is a scalar subquery, so it is computed once and joined as a
    constant instead of through a single-partition window.
    """
    n_rows = stage.select(F.count(F.lit(1))).scalar()
    return (
        stage.orderBy(F.col(id_col)).limit(n)
        .select(*columns, n_rows.cast("long").alias("n_rows"))
    )
