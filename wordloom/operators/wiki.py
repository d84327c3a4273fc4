"""Wiki XML dump records: validation, parsing, article classification, markup
rendering and the current-article merge.

A record is the raw ``<page>…</page>`` text of one page revision. Spark's
``from_xml`` parses it against an explicit schema (numbers as strings, so
that malformed numbers can be reported instead of silently nulled), and its
corrupt-record column flags text that is not well-formed XML: cut-off
records, mismatched tags and undeclared entities such as a bare ``&nbsp;``.
"""

from __future__ import annotations

import json
from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_SCHEMA = (
    "title string, ns string, id string, redirect struct<_title: string>, "
    "revision struct<id: string, parentid: string, timestamp: string, "
    "contributor struct<username: string, ip: string>, "
    "text struct<_VALUE: string, _bytes: string>>, "
    "_corrupt_record string"
)

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
    "attributePrefix": "_",
    "valueTag": "_VALUE",
}

INTEGER = "^[+-]?[0-9]+$"
BLANK_BODY = "<text(?:\\s[^<>]*)?>([ \\t\\n\\r]+)</text>"


def _trim_ws(c: Column) -> Column:
    return F.trim(c, F.lit(" \t\n\r"))


def _int_field(c: Column) -> Column:
    t = _trim_ws(c)
    return F.when(t.rlike(INTEGER), t.try_cast("long"))


def _single_page_element(xml: Column) -> Column:
    """The trimmed text is one element named page: nothing but its own tags is
    named so, and they stand at both ends. Tags in comments and CDATA sections
    are text."""
    t = _trim_ws(xml)
    t = F.when(t.contains("<!"), F.regexp_replace(t, "(?s)<!--.*?-->|<!\\[CDATA\\[.*?\\]\\]>", "")).otherwise(t)
    tags = F.regexp_count(t, F.lit("</?page(?=[\\s/>])"))
    pair = t.rlike("^<page[\\s>]") & t.rlike("</page\\s*>\\z") & (tags == 2)
    return pair | t.rlike("^<page(?:\\s[^<>]*)?/>\\z")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse every record and judge it.

    Adds the page fields and ``reason``: 'not_well_formed', 'missing_field'
    or 'bad_number' (the first that applies), else null. Identical records
    get identical verdicts, since the verdict depends on the text alone.
    """
    # The parse is produced by a one-element generator so that filters on its
    # fields are not pushed below it, which would repeat the parse per field.
    # Comments inside the body would otherwise cut it.
    xml = F.when(F.col("page_xml").contains("<!--"), F.regexp_replace(
        "page_xml", "(?s)(<!\\[CDATA\\[.*?\\]\\]>)|<!--.*?-->", "$1")).otherwise(F.col("page_xml"))
    p = F.from_xml(xml, PAGE_SCHEMA, XML_OPTIONS)
    df = records.select("*", F.explode(F.array(p)).alias("p"))
    rev = F.col("p.revision")
    well_formed = (
        F.col("p").isNotNull() & F.col("p._corrupt_record").isNull() & _single_page_element(F.col("page_xml"))
    )
    missing = (
        F.col("p.title").isNull() | F.col("p.ns").isNull() | F.col("p.id").isNull() | rev.isNull()
        | rev["id"].isNull() | rev["timestamp"].isNull()
    )
    page_id = _int_field(F.col("p.id"))
    ns = _int_field(F.col("p.ns"))
    revision_id = _int_field(rev["id"])
    bad_number = page_id.isNull() | ns.isNull() | revision_id.isNull() | ns.try_cast("int").isNull()
    reason = (
        F.when(~F.coalesce(well_formed, F.lit(False)), F.lit("not_well_formed"))
        .when(missing, F.lit("missing_field"))
        .when(bad_number, F.lit("bad_number"))
    )
    contributor = F.coalesce(rev["contributor"]["username"], rev["contributor"]["ip"])
    return df.select(
        *[c for c in records.columns if c != "page_xml"],
        reason.alias("reason"),
        page_id.alias("page_id"),
        ns.try_cast("int").alias("ns"),
        F.col("p.title").alias("title"),
        F.col("p.redirect._title").alias("redirect_title"),
        revision_id.alias("revision_id"),
        _int_field(rev["parentid"]).alias("parent_id"),
        rev["timestamp"].try_cast("timestamp").alias("rev_ts"),
        contributor.alias("contributor"),
        # The parser drops a body of white space only.
        F.coalesce(F.nullif(rev["text"]["_VALUE"], F.lit("")), F.regexp_extract("page_xml", BLANK_BODY, 1)).alias("body"),
        _int_field(rev["text"]["_bytes"]).alias("text_bytes"),
    )


PAGE_COLUMNS = (
    "record_id", "page_id", "ns", "title", "redirect_title", "revision_id", "parent_id",
    "rev_ts", "contributor", "body", "text_bytes",
)


def record_validation(parsed: DataFrame) -> DataFrame:
    """record_id, valid and the first failing reason."""
    return parsed.select("record_id", F.col("reason").isNull().alias("valid"), "reason")


def valid_pages(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).drop("reason")


def article_reason(ns: Column, body: Column, redirect_title: Column, title: Column) -> Column:
    """Why a page is not an article ('not_article_ns', 'empty', 'redirect',
    'disambiguation'), or null for an article."""
    return (
        F.when(ns != 0, F.lit("not_article_ns"))
        .when(body.rlike("^\\s*$"), F.lit("empty"))
        .when(redirect_title.isNotNull() | body.rlike("^\\s*(?i:#redirect)"), F.lit("redirect"))
        .when(body.rlike("\\{\\{\\s*(?i:disambig)") | title.contains("(disambiguation)"), F.lit("disambiguation"))
    )


def with_article_reason(pages: DataFrame) -> DataFrame:
    return pages.withColumn(
        "article_reason", article_reason(F.col("ns"), F.col("body"), F.col("redirect_title"), F.col("title"))
    )


# ---------------------------------------------------------------- markup rendering

# A numeric character reference or a named one (HTML's list, from the standard library).
ENTITY = "&(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]{1,7});"
# A template without others inside, single braces allowed, or a template parameter.
INNERMOST_TEMPLATE = "\\{\\{\\{[^{}]*+\\}\\}\\}|\\{\\{(?:[^{}]++|\\{(?!\\{)|\\}(?!\\}))*+\\}\\}"
# What a file link's caption may hold: text and links.
CAPTION = "(?:[^\\[\\]]++|\\[\\[[^\\[\\]]*+\\]\\]|\\[[^\\[\\]]*+\\])*+"


def _once(value: Column, f) -> Column:
    """``f(value)``, where the value is computed once however often ``f`` uses it."""
    return F.transform(F.array(value), f)[0]


def _strip_templates(s: Column) -> Column:
    """Remove ``{{…}}`` templates, nested ones included: each pass removes the
    innermost templates. There are never more passes than ``{{`` openers, and
    once a pass changes nothing the rest leave the text alone."""
    n_open = F.size(F.split(s, "\\{\\{")) - 1
    again = lambda acc: F.octet_length(acc["s"]) != acc["before"]
    return F.when(n_open > 0, F.aggregate(
        F.sequence(F.lit(1), F.greatest(n_open, F.lit(1))),
        F.struct(s.alias("s"), F.lit(-1).alias("before")),
        lambda acc, _: F.struct(
            F.when(again(acc), F.regexp_replace(acc["s"], INNERMOST_TEMPLATE, "")).otherwise(acc["s"]).alias("s"),
            F.octet_length(acc["s"]).alias("before")),
        lambda acc: acc["s"],
    )).otherwise(s)


def _unescape(s: Column) -> Column:
    """Replace character references by their characters, once: what they spell
    is not unescaped again. Unknown ones stay; ``&nbsp;`` becomes a space."""
    names = {**name2codepoint, "apos": ord("'"), "nbsp": ord(" ")}
    named = F.from_json(F.lit(json.dumps({name: chr(code) for name, code in names.items()})), "map<string, string>")

    def char(c: Column) -> Column:
        code = F.when(c.rlike("^#[xX]"), F.conv(F.substring(c, 3, 10), 16, 10).cast("long")).when(
            c.startswith("#"), F.substring(c, 2, 10).cast("long"))
        valid = (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        found = F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")).when(
            ~c.startswith("#"), F.try_element_at(named, c))
        return F.coalesce(found, F.concat(F.lit("&"), c, F.lit(";")))

    chars = F.transform(F.regexp_extract_all(s, F.lit(ENTITY), 1), char)
    pieces = F.zip_with(F.split(s, ENTITY, -1), F.concat(chars, F.array(F.lit(""))), lambda p, c: F.concat(p, c))
    return F.when(s.contains("&"), F.array_join(pieces, "")).otherwise(s)


def render_markup(body: Column) -> Column:
    """Wiki markup to plain text, by these rules in order: comments, refs,
    templates, category/file/interlanguage links, internal links, external
    links and bare URLs, bold/italic quotes, headings, remaining HTML tags,
    then character entities (``&nbsp;`` becomes a space). Other white space
    is left alone."""
    s = F.regexp_replace(body, "(?s)<!--.*?-->", "")
    s = F.regexp_replace(s, "(?s)<ref(\\s[^<>]*)?/>", "")
    s = F.regexp_replace(s, "(?s)<ref(\\s[^<>]*)?>.*?</ref\\s*>", "")
    s = _once(s, _strip_templates)
    s = F.regexp_replace(s, "\\[\\[\\s*(?:Category|File|[a-z]{2,3})\\s*:" + CAPTION + "\\]\\]", "")
    s = F.regexp_replace(s, "\\[\\[[^\\[\\]|]*\\|([^\\[\\]]*)\\]\\]", "$1")
    s = F.regexp_replace(s, "\\[\\[([^\\[\\]|]*)\\]\\]", "$1")
    s = F.regexp_replace(s, "\\[https?://[^\\s\\]]*[ \\t]+([^\\]]*)\\]", "$1")
    s = F.regexp_replace(s, "\\[https?://[^\\s\\]]*\\]", "")
    s = F.regexp_replace(s, "https?://[^\\s<>\\[\\]]+", "")
    s = F.regexp_replace(s, "'''|''", "")
    s = F.regexp_replace(s, "(?m)^(=+)[ \\t]*(.*?)[ \\t]*\\1[ \\t]*$", "$2")
    s = F.regexp_replace(s, "</?[A-Za-z][^<>]*>", "")
    return _once(s, _unescape)


def plain_text(title: Column, body: Column) -> Column:
    """The title, a newline, then the rendered body."""
    return F.concat(title, F.lit("\n"), render_markup(body))


# ---------------------------------------------------------------- current articles


def dump_date(dump_name: Column) -> Column:
    """The dump date (yyyymmdd) in a dump file name."""
    return F.regexp_extract(dump_name, "(\\d{8})", 1)


def current_records(pages: DataFrame) -> DataFrame:
    """Find the current record of each page, without its text, among valid page
    records (of any kind).

    The current record has the latest revision timestamp, ties to the larger
    revision id; ``first_seen_dump`` is the earliest dump that carried that
    revision. The result does not depend on the order records arrive in,
    and applying the same records again changes nothing.

    The winners are found on ids and times alone, by two aggregations with
    map-side combine, so a page holding a large share of all records is reduced
    to one row per task before its shuffle.
    """
    first = F.col("first_seen_dump" if "first_seen_dump" in pages.columns else "dump_name")
    per_revision = pages.groupBy("page_id", "revision_id").agg(
        F.max("rev_ts").alias("rev_ts"),
        F.min(F.struct(dump_date(first).alias("d"), first.alias("name")))["name"].alias("first_seen_dump"),
        F.min("record_id").alias("record_id"),
    )
    return per_revision.groupBy("page_id").agg(
        F.max(F.struct("rev_ts", "revision_id", "first_seen_dump", "record_id")).alias("cur")).select("page_id", "cur.*")


def with_texts(current: DataFrame, pages: DataFrame) -> DataFrame:
    """Fetch the page fields of :func:`current_records` from ``pages``, by record,
    which spreads a page with many records too."""
    key = ["page_id", "revision_id", "record_id"]
    texts = pages.select(*key, "ns", "title", "redirect_title", "body")
    # a record that was applied twice is there twice
    return current.join(texts, key).dropDuplicates(key).select(
        "page_id", "revision_id", "rev_ts", "first_seen_dump", "record_id", "ns", "title", "redirect_title", "body")


def merge_current(pages: DataFrame) -> DataFrame:
    """Reduce valid page records to the current record per page, text included.
    ``pages`` is read twice: pass a written table."""
    return with_texts(current_records(pages), pages)


def current_articles(state: DataFrame) -> DataFrame:
    """Pages whose current record is an article, with rendered text."""
    return (
        with_article_reason(state)
        .where(F.col("article_reason").isNull())
        .select(
            "page_id", "revision_id", "rev_ts", "title",
            plain_text(F.col("title"), F.col("body")).alias("text"), "first_seen_dump",
        )
    )
