"""From article text to terms: sentences and tokens, lemmas, the term filter
and per-document term lists.

Tokenising is a column expression per document (no shuffle): sentences are
split with a regex, tokens are extracted per sentence and numbered by their
position in the flattened array. Lemmas come from joins with the lemma lexicon.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A token is a maximal run of letters, marks and decimal digits; a single
# apostrophe (' or ’) or hyphen between two such characters stays inside.
WORD_CHAR = "[\\p{L}\\p{M}\\p{Nd}]"
TOKEN = WORD_CHAR + "+(?:['’-]" + WORD_CHAR + "+)*"
# Sentences end at . ! or ? before white space or the end, and at a blank line.
SENTENCE_BREAK = "(?<=[.!?])(?=\\s|$)|\\n[ \\t\\r]*\\n"


def possessive_parts(token: Column) -> Column:
    """A token as an array: a final apostrophe + s stands by itself."""
    possessive = token.endswith("'s") | token.endswith("’s")
    return F.when(possessive, F.array(F.left(token, F.length(token) - 2), F.right(token, F.lit(2)))).otherwise(F.array(token))


def token_array(text: Column) -> Column:
    """Array of struct(sentence_no, token) in text order.

    Sentences without tokens are skipped, so sentence numbers are dense. A final
    apostrophe + s is its own token.
    """
    sentences = F.transform(F.split(text, SENTENCE_BREAK, -1), lambda s: F.regexp_extract_all(s, F.lit(TOKEN), 0))
    non_empty = F.filter(sentences, lambda toks: F.size(toks) > 0)

    return F.flatten(F.transform(non_empty, lambda toks, k: F.transform(
        F.flatten(F.transform(toks, possessive_parts)), lambda t: F.struct(k.alias("sentence_no"), t.alias("token")))))


def sentence_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per token: doc id, sentence_no, token_no and token."""
    return docs.select(id_col, F.posexplode(token_array(F.col(text_col))).alias("token_no", "t")).select(
        id_col,
        F.col("t.sentence_no").cast("int").alias("sentence_no"),
        F.col("token_no").cast("int").alias("token_no"),
        F.col("t.token").alias("token"),
    )


def token_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How often each document has each token of :func:`sentence_tokens`: doc id,
    token and count (which can hold a token twice).

    No sentence break lies inside a token, so whole texts are searched. Equal tokens
    are added up before anything else is done with them.
    """
    found = docs.select(id_col, F.explode(F.regexp_extract_all(F.col(text_col), F.lit(TOKEN), 0)).alias("token"))
    counts = found.groupBy(id_col, "token").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(id_col, F.explode(possessive_parts(F.col("token"))).alias("token"), "count")


def lexicon_map(lexicon: DataFrame) -> DataFrame:
    """One lemma per form: the smallest in code point order."""
    return lexicon.groupBy("form").agg(F.min("lemma").alias("lemma"))


def lemmatize(tokens: DataFrame, lexicon: DataFrame, id_col: str = "doc_id", keep: str = "token_no") -> DataFrame:
    """Replace each token by the lexicon lemma of the exact form, else of the
    lower-cased form, else by the lower-cased token. ``keep`` names the column
    that stays beside it."""
    lex = lexicon_map(lexicon)
    exact, lowered = lex.alias("exact"), lex.alias("lowered")
    t = tokens.withColumn("_lower", F.lower(F.col("token"))).alias("t")
    joined = t.join(exact, F.col("t.token") == F.col("exact.form"), "left").join(
        lowered, F.col("t._lower") == F.col("lowered.form"), "left")
    return joined.select(
        F.col(f"t.{id_col}").alias(id_col), F.col(f"t.{keep}").alias(keep),
        F.coalesce(F.col("exact.lemma"), F.col("lowered.lemma"), F.col("t._lower")).alias("lemma"),
    )


def stopword_table(stop_words: DataFrame) -> DataFrame:
    """Trimmed, distinct, non-empty stop words; case is kept."""
    w = F.regexp_replace(F.col("word"), "^\\s+|\\s+$", "")
    return stop_words.select(w.alias("word")).where(F.col("word") != "").distinct()


def term_filter(lemmas: DataFrame, stop_table: DataFrame, id_col: str = "doc_id", keep: str = "token_no") -> DataFrame:
    """Keep lemmas of more than two code points, all letters, that are not
    (case-sensitively) stop words; then lower-case them."""
    kept = lemmas.where((F.length("lemma") > 2) & F.col("lemma").rlike("^\\p{L}+$"))
    stops = stop_table.select(F.col("word").alias("lemma"))
    return kept.join(stops, "lemma", "left_anti").select(id_col, keep, F.lower(F.col("lemma")).alias("term"))


def contents_to_terms(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per document with its terms in token order (repeats kept);
    documents without terms get an empty array."""
    packed = terms.groupBy(id_col).agg(F.array_sort(F.collect_list(F.struct("token_no", "term"))).alias("_t"))
    return docs.join(packed, id_col, "left").select(
        id_col, "title",
        F.coalesce(F.transform("_t", lambda x: x["term"]), F.array().cast("array<string>")).alias("terms"),
    )
