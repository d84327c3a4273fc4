import datetime
import uuid

from wordloom.plans import changes, wiki
from wordloom.session import shared_dir
from wordloom.sources.tables import read_table

PAGE = ("<page><title>P{page}</title><ns>0</ns><id>{page}</id><revision><id>{rev}</id>"
        "<timestamp>2026-01-{rev:02}T00:00:00Z</timestamp><text>{text}</text></revision></page>")


def test_changes_worked_out_by_hand(spark):
    # Made-up records: date, page, revision, text. Page 1 leaves and returns; page 2 gets a late revision.
    rows = [(1, 1, 1, "a"), (1, 2, 5, "b"), (2, 1, 2, "#REDIRECT [[P2]]"), (2, 2, 4, "late"), (2, 2, 5, "b"), (3, 1, 3, "c"), (3, 2, 6, "d"), (3, 2, 7, "e")]
    records = spark.createDataFrame(
        [(i, f"zzwiki-2026020{d}-pages.xml", PAGE.format(page=p, rev=r, text=t)) for i, (d, p, r, t) in enumerate(rows)],
        "record_id long, dump_name string, page_xml string")
    found = changes.follow_dumps(spark, records, f"{shared_dir(spark)}/test-changes-{uuid.uuid4().hex[:8]}")
    day = lambda d: datetime.date(2026, 2, d)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == [
        (day(1), 1, "added", None, 1, "P1", "P1\na"), (day(1), 2, "added", None, 5, "P2", "P2\nb"),
        (day(2), 1, "removed", 1, None, None, None),
        (day(3), 1, "added", None, 3, "P1", "P1\nc"), (day(3), 2, "changed", 5, 7, "P2", "P2\ne")]


def test_changes_lead_to_the_current_table(spark, tiny):
    state = {}
    for r in sorted(changes.article_changes(spark, tiny).collect(), key=lambda r: r.dump_date):
        assert state.get(r.page_id) == r.old_revision_id and r.old_revision_id != r.new_revision_id
        state[r.page_id] = r.new_revision_id
    columns = ["record_id", "dump_name", "page_xml"]
    records = read_table(spark, tiny, "dump_pages").select(columns).unionByName(read_table(spark, tiny, "daily_pages").select(columns))
    current = wiki.upsert_dumps(spark, records, f"{shared_dir(spark)}/test-current-{uuid.uuid4().hex[:8]}")
    assert {p: r for p, r in state.items() if r} == {r.page_id: r.revision_id for r in current.collect()}
