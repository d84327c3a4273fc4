import uuid
import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from wordloom.operators import wiki
from wordloom.plans import wiki as W
from wordloom.session import shared_dir
from wordloom.sources.tables import read_table


def page(title="Lake", ns="0", pid="7", rev="70", ts="2026-01-02T03:04:05Z", body="x", extra="", text_attrs=' xml:space="preserve"'):
    return (f"<page><title>{title}</title><ns>{ns}</ns><id>{pid}</id>{extra}<revision><id>{rev}</id>"
            f"<timestamp>{ts}</timestamp><contributor><ip>10.0.0.1</ip></contributor>"
            f"<text{text_attrs}>{body}</text></revision></page>")


def records(spark, xmls):
    return spark.createDataFrame([(i, "zzwiki-20260131-x.xml", i * 10, x) for i, x in enumerate(xmls)],
                                 "record_id long, dump_name string, byte_offset long, page_xml string")


def test_validation_reasons(spark):
    xmls = [
        page(),
        page(body="x &nbsp; y"),
        page()[:-30],
        page().replace("</title>", "</titl>"),
        page().replace("<ns>0</ns>", ""),
        page(ns="zero"),
        "  \n" + page() + "\n",
        page() + "<page/>",
    ]
    got = {r.record_id: r.reason for r in wiki.record_validation(wiki.parse_records(records(spark, xmls))).collect()}
    assert got == {0: None, 1: "not_well_formed", 2: "not_well_formed", 3: "not_well_formed",
                   4: "missing_field", 5: "bad_number", 6: None, 7: "not_well_formed"}


def test_validation_agrees_with_xml_parser(spark, tiny):
    recs = read_table(spark, tiny, "dump_pages")
    got = {r.record_id: r.reason for r in wiki.record_validation(wiki.parse_records(recs)).collect()}
    for r in recs.collect():
        try:
            ok = ET.fromstring(r.page_xml.strip()).tag == "page"
        except ET.ParseError:
            ok = False
        assert ok == (got[r.record_id] != "not_well_formed"), r.record_id


def test_page_fields_and_article_filter(spark):
    body = "&apos;&apos;&apos;Deep&apos;&apos;&apos; [[water|pool]]{{cite}}&lt;ref&gt;x&lt;/ref&gt;"
    xmls = [
        page(body=body, text_attrs=' bytes="12" xml:space="preserve"'),
        page(body=body, text_attrs=' xml:space="preserve" bytes="12"'),
        page().replace('<text xml:space="preserve">x</text>', '<text bytes="0" />'),
        page(ns="1"),
        page(extra='<redirect title="Sea" />'),
        page(body="  #REDIRECT [[Sea]]"),
        page(body="{{ Disambig}} list"),
        page(title="Lake (disambiguation)"),
    ]
    pages = wiki.with_article_reason(wiki.valid_pages(wiki.parse_records(records(spark, xmls))))
    got = {r.record_id: r for r in pages.collect()}
    assert got[0].text_bytes == 12 and got[1].text_bytes == 12 and got[0].body == got[1].body
    assert got[2].body == ""
    assert [got[i].article_reason for i in range(8)] == [
        None, None, "empty", "not_article_ns", "redirect", "redirect", "disambiguation", "disambiguation"]
    assert got[4].redirect_title == "Sea"
    text = pages.where("record_id = 0").select(wiki.plain_text(F.col("title"), F.col("body")).alias("t")).first().t
    assert text == "Lake\nDeep pool"


def test_markup_rules(spark):
    body = ("<!-- hidden -->A {{outer|{{inner}}}}B<ref name=x/>C [[Category:Z]][[zz:Q]][[File:p.png|pic]]"
            "[[a|b]] [[c]] [https://e.example/x label] https://bare.example/y\n== Head ==\n"
            "<div class=\"k\">in</div> &amp; &nbsp;&#65;&#x42;")
    df = spark.createDataFrame([(body,)], "b string")
    out = df.select(wiki.render_markup(F.col("b")).alias("t")).first().t
    assert out == "A BC b c label \nHead\nin &  AB"


def test_markup_edge_cases(spark):
    cases = {
        "a[[File:a.png|thumb|A [[lake]] view]]b": "ab",
        "a{{code|a{b}c}}b": "ab",
        "a{{t|{{{1}}}}}b": "ab",
        "a{{open {{x}} b": "a{{open  b",
        "&eacute;&hellip;&copy;&nosuch;&#38;amp;&amp;lt;&apos;&#xD800;": "é…©&nosuch;&amp;&lt;'&#xD800;",
    }
    df = spark.createDataFrame([(k,) for k in cases], "b string")
    assert {r.b: r.t for r in df.select("b", wiki.render_markup(F.col("b")).alias("t")).collect()} == cases


def test_records_with_unusual_xml(spark):
    xmls = ["<page/>", page(extra="<page_props>x</page_props>"), page(body="<![CDATA[see <page> tags]]>"),
            page(body="a<!-- c -->b"), page(body="  \n "), page() + page()]
    got = {r.record_id: (r.reason, r.body) for r in wiki.parse_records(records(spark, xmls)).collect()}
    assert got[0][0] == "missing_field" and got[5][0] == "not_well_formed"
    assert [got[i] for i in (1, 2, 3, 4)] == [(None, "x"), (None, "see <page> tags"), (None, "ab"), (None, "  \n ")]


def test_incremental_upsert_equals_all_at_once(spark, tiny):
    recs = read_table(spark, tiny, "dump_pages")
    root = f"{shared_dir(spark)}/test-upsert-{uuid.uuid4().hex[:8]}"
    one = W.upsert_dumps(spark, recs, root + "/a", one_by_one=True)
    once = W.upsert_dumps(spark, recs, root + "/b", one_by_one=False)
    twice = W.upsert_dumps(spark, recs.unionByName(recs), root + "/c", one_by_one=False)
    cols = ["page_id", "revision_id", "rev_ts", "title", "text", "first_seen_dump"]
    a = sorted(one.select(*cols).collect())
    assert a == sorted(once.select(*cols).collect()) == sorted(twice.select(*cols).collect())
    assert one.select("page_id").distinct().count() == one.count()


def test_upsert_rules(spark):
    # Made-up dump records: page 1 gets a newer revision, then its old one
    # reappears later; page 2 becomes a redirect; page 3 repeats word for word.
    recs = [
        ("zzwiki-20260101-a.xml", page(pid="1", rev="10", ts="2026-01-01T00:00:00Z", body="old text")),
        ("zzwiki-20260201-a.xml", page(pid="1", rev="11", ts="2026-01-20T00:00:00Z", body="new text")),
        ("zzwiki-20260301-a.xml", page(pid="1", rev="10", ts="2026-01-01T00:00:00Z", body="old text")),
        ("zzwiki-20260101-a.xml", page(title="Two", pid="2", rev="20", body="two")),
        ("zzwiki-20260201-a.xml", page(title="Two", pid="2", rev="21", ts="2026-02-01T00:00:00Z", body="#REDIRECT [[X]]")),
        ("zzwiki-20260101-a.xml", page(title="Three", pid="3", rev="30", body="three")),
        ("zzwiki-20260201-a.xml", page(title="Three", pid="3", rev="30", body="three")),
    ]
    df = spark.createDataFrame([(i, d, i, x) for i, (d, x) in enumerate(recs)],
                               "record_id long, dump_name string, byte_offset long, page_xml string")
    root = f"{shared_dir(spark)}/test-rules-{uuid.uuid4().hex[:8]}"
    got = {r.page_id: r for r in W.upsert_dumps(spark, df, root, one_by_one=True).collect()}
    assert set(got) == {1, 3}
    assert got[1].revision_id == 11 and got[1].text == "Lake\nnew text"
    assert got[1].first_seen_dump == "zzwiki-20260201-a.xml"
    assert got[3].first_seen_dump == "zzwiki-20260101-a.xml"


def test_each_markup_rule_runs_once(spark):
    assert str(wiki.render_markup(F.col("body"))).count("<!--") == 1
