"""Column expressions for splitting and normalising text.

All of these are built-in Spark SQL expressions, so they run inside the JVM
and, where Spark allows it, inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space as a Java regex class: space, tab, LF, VT, FF and CR.
# Other blanks (such as U+3000) are ordinary characters.
ASCII_WS = "[ \\t\\n\\x0B\\f\\r]"

# A rating written as a plain ASCII decimal number, optionally signed.
ASCII_DECIMAL = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Maximal runs of Han characters, or of ASCII letters and digits.
HAN_OR_LATIN_RUN = "(\\p{IsHan}+|[A-Za-z0-9]+)"


def ws_fields(value: Column) -> Column:
    """Split at runs of ASCII white space, keeping an empty first field.

    Spark's ``split`` keeps a trailing empty field; the count returned by
    :func:`ws_field_count` drops it, so a trailing blank does not add a field.
    """
    return F.split(value, ASCII_WS + "+", -1)


def ws_field_count(value: Column) -> Column:
    """Number of fields with trailing empty fields dropped.

    An empty string has one (empty) field; a value of only white space has
    none, since all its fields are empty and trailing.
    """
    parts = ws_fields(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("int"))
        .when(value == "", F.lit(1))
        .when(value.rlike("^" + ASCII_WS + "+$"), F.lit(0))
        .when(value.rlike(ASCII_WS + "$"), F.size(parts) - 1)
        .otherwise(F.size(parts))
        .cast("int")
    )


def ascii_decimal(s: Column) -> Column:
    """``s`` read as an ASCII decimal number, else null (so '５' and '五' give null)."""
    return F.when(s.rlike(ASCII_DECIMAL), s.cast("double"))


def trim_ws(s: Column) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.regexp_replace(s, "^" + ASCII_WS + "+|" + ASCII_WS + "+$", "")


def is_blank(s: Column) -> Column:
    """True when ``s`` is empty or holds only ASCII white space."""
    return s.rlike("^" + ASCII_WS + "*$")


def bucket_of(word: Column, num_features: int) -> Column:
    """Hash bucket of a word: 32-bit MurmurHash3 (seed 42) of its UTF-8 bytes,
    taken modulo ``num_features`` with a non-negative result.

    Spark's ``hash`` is exactly that hash, so this stays in the JVM.
    """
    return F.pmod(F.hash(word), F.lit(num_features)).cast("int")
