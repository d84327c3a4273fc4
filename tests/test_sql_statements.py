import os

import duckdb
import pytest

from wordloom.plans import reviews as R
from wordloom.plans import wiki as W

CASES = [
    (R.review_scan, R.REVIEW_SCAN_SQL),
    (R.review_dedup, R.DISTINCT_LINES_SQL),
    (R.review_duplicate_lines, R.DUPLICATE_LINES_SQL),
    (R.review_lines_ingest, R.CLEAN_REVIEWS_SQL),
    (R.review_rating_filter, R.POSITIVE_REVIEWS_SQL),
    (R.review_polarity_union, R.POLARITY_UNION_SQL),
    (R.review_rejects, R.REJECTED_LINES_SQL),
    (R.corpus_preview, R.PREVIEW_SQL),
    (W.stopword_table, W.STOPWORD_TABLE_SQL),
    (R.review_parse, R.PARSED_LINES_SQL),
    (R.review_rating_profile, R.RATING_PROFILE_SQL),
    (R.train_test_assignment, R.TRAIN_TEST_SPLIT_SQL),
]


def _norm(rows):
    return sorted(tuple("" if v is None else v for v in r) for r in rows)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, fn, sql, folder):
    data_dir = os.path.join(data_root, folder)
    con = duckdb.connect()
    for t in ("review_lines", "stop_words"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    expect = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    got = [tuple(r[c] for c in cols) for r in fn(spark, data_dir).collect()]
    assert _norm(got) == _norm(expect)
