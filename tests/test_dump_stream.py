import uuid

from wordloom.plans import wiki as plans
from wordloom.session import shared_dir
from wordloom.streaming import wiki as streams

PAGE = ("<page><title>P{page}</title><ns>0</ns><id>{page}</id><revision><id>{rev}</id>"
        "<timestamp>2026-01-{rev:02}T00:00:00Z</timestamp><text>{text}</text></revision></page>")
# Made-up records (page, revision, text): late and repeated revisions, and a page that becomes a redirect.
DROPS = [[(1, 2, "b"), (2, 1, "a"), (3, 1, "a")], [(1, 1, "late"), (3, 4, "#REDIRECT [[P1]]")], [(2, 3, "c"), (3, 2, "late"), (2, 3, "c")], [(4, 1, "a")]]


def records(spark, *drops):
    rows = [(10 * i + j, f"zzwiki-2026010{i + 1}-pages.xml", 0, PAGE.format(page=p, rev=r, text=t))
            for i in drops for j, (p, r, t) in enumerate(DROPS[i])]
    rows += [(10 * i + 9, f"zzwiki-2026010{i + 1}-pages.xml", 0, "<page>cut") for i in drops]
    return spark.createDataFrame(rows, streams.DUMP_SCHEMA).coalesce(1)


def test_parts_follow_the_stream(spark):
    """After each restart the table is that of all records at once, and a batch
    leaves the parts alone that its pages don't belong to."""
    root = f"{shared_dir(spark)}/test-dumps-{uuid.uuid4().hex[:8]}"
    before = {}
    for i in range(len(DROPS)):
        records(spark, i).write.parquet(f"{root}/source/drop-{i}")
        found = streams.dump_stream_upsert(spark, f"{root}/source", f"{root}/out", f"{root}/ck", num_parts=1000)
        expected = plans.upsert_dumps(spark, records(spark, *range(i + 1)), f"{root}/all-{i}")
        assert sorted(found.collect()) == sorted(expected.select(*found.columns).collect())
        parts = streams.state_parts(spark, f"{root}/out")
        assert sum(parts[p] != before.get(p) for p in parts) == len({page for page, *_ in DROPS[i]})
        before = parts
    assert spark.read.parquet(f"{root}/out/quarantine").count() == len(DROPS)


def test_batch_run_again_changes_nothing(spark):
    root = f"{shared_dir(spark)}/test-again-{uuid.uuid4().hex[:8]}"
    pages = [spark.createDataFrame([(1, rev, None, f"d2026010{rev}", rev, 0, "P1", None, text)], streams.STATE_SCHEMA)
             for rev, text in ((1, "a"), (2, "b"))]
    for batch, rows in ((0, pages[0]), (1, pages[1]), (1, pages[1]), (2, pages[0].limit(0))):
        streams.merge_batch(spark, root, batch, rows, num_parts=4)
    assert list(streams.state_parts(spark, root).values()) == [1]
    assert [r.text for r in streams.current_table(spark, root).collect()] == ["P1\nb"]


def test_texts_are_written_once(spark):
    """Later batches rewrite the ids of pages, not their texts."""
    root = f"{shared_dir(spark)}/test-once-{uuid.uuid4().hex[:8]}"
    for batch in range(3):
        page = spark.createDataFrame([(batch, 1, None, "d20260101", batch, 0, f"P{batch}", None, "made-up text")], streams.STATE_SCHEMA)
        streams.merge_batch(spark, root, batch, page, num_parts=1)
    bodies = [f for f in spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.parquet").collect() if "made-up" in f.value]
    assert len(bodies) == 3 == streams.current_table(spark, root).count()
