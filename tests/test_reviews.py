from pyspark.sql import functions as F

from wordloom.operators import reviews

# Made-up review lines covering the parse and filter rules.
LINES = [
    (1, "5 故事很好"),
    (2, "5 故事很好"),
    (3, "1\t演员很差"),
    (4, "2 节奏很慢 "),
    (5, "3 一般"),
    (6, "4 还不错"),
    (7, "5.0 很好"),
    (8, " 5 很好"),
    (9, "5 很好 推荐"),
    (10, "5"),
    (11, ""),
    (12, "5　很好"),
    (13, "   "),
    (14, "５ 很好"),
    (15, "2 节奏很慢\r"),
]


def lines_df(spark):
    return spark.createDataFrame(
        [(i, f"f{i % 2}", i, v) for i, v in LINES], "line_id long, source_file string, line_no long, value string"
    )


def test_parse_fields(spark):
    got = {r.line_id: r for r in reviews.review_parse(lines_df(spark)).collect()}
    assert got[1].n_fields == 2 and got[1].rating_raw == "5" and got[1].text == "故事很好"
    assert got[4].n_fields == 2 and got[4].text == "节奏很慢"
    assert got[7].rating == 5.0 and got[7].ok
    assert got[8].n_fields == 3 and got[8].rating_raw is None
    assert got[9].n_fields == 3
    assert got[10].n_fields == 1
    assert got[11].n_fields == 1
    assert got[12].n_fields == 1
    assert got[13].n_fields == 0
    assert got[14].ok and got[14].rating is None
    assert got[15].n_fields == 2 and got[15].text == "节奏很慢"


def test_dedup_and_ingest(spark):
    df = lines_df(spark)
    d = reviews.review_dedup(df)
    assert d.count() == len(LINES) - 1
    assert d.agg(F.sum("copies")).first()[0] == len(LINES)
    classified = reviews.classify_distinct_lines(df)
    clean = {r.line_id: r for r in reviews.clean_reviews(classified).collect()}
    assert sorted(clean) == [1, 3, 4, 5, 15]
    assert clean[1].polarity == "positive" and clean[3].polarity == "negative"
    rejects = {r.line_id: r.reason for r in reviews.review_rejects(classified).collect()}
    assert rejects[11] == "empty" and rejects[13] == "empty"
    assert rejects[8] == "field_count" and rejects[10] == "field_count" and rejects[12] == "field_count"
    assert rejects[6] == "rating" and rejects[7] == "rating" and rejects[14] == "rating"
    assert set(rejects) | set(clean) == {r.line_id for r in d.collect()}
    union = {r.line_id for r in reviews.review_polarity_union(df).collect()}
    assert union == set(clean)


def test_rating_filter_compares_strings(spark):
    pos = {r.line_id for r in reviews.review_rating_filter(lines_df(spark), ["5"]).collect()}
    assert pos == {1}
    neg = {r.line_id for r in reviews.review_rating_filter(lines_df(spark), ["1", "2", "3"]).collect()}
    assert neg == {3, 4, 5, 15}


def test_profile_and_duplicates(spark):
    prof = {r.token: r for r in reviews.review_rating_profile(lines_df(spark)).collect()}
    assert prof["5"].n_lines == 4 and prof["5"].n_distinct == 3 and prof["5"].n_kept == 1
    assert prof["5"].n_fields_2 == 2
    assert prof[None].n_lines == 3  # empty, leading blank, blanks only
    dup = reviews.review_duplicate_lines(lines_df(spark)).collect()
    assert len(dup) == 1 and dup[0].copies == 2 and dup[0].first_line_id == 1 and dup[0].last_line_id == 2
    assert dup[0].n_files == 2


def test_preview_counts_whole_stage(spark):
    clean = reviews.clean_reviews(reviews.classify_distinct_lines(lines_df(spark)))
    rows = reviews.corpus_preview(clean, n=3).collect()
    assert [r.line_id for r in rows] == [1, 3, 4]
    assert all(r.n_rows == 5 for r in rows)
