"""Text expressions: HTML to plain text, corpus cleaning and text length.

Everything but character-reference decoding runs as JVM expressions inside
whole-stage code generation. Spark has no HTML5 entity decoder, so decoding is
one Arrow-batched pandas UDF over the standard library's ``html.unescape``, and
it only sees rows that contain an ``&``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.executor import unescape_html

# The characters Python's str.strip() removes: str.isspace() is true for them.
# Unicode white space plus the four separators U+001C..U+001F.
PYTHON_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A lower-case line break tag: '<br', optional white space, optional '/', '>'.
# (?U) makes \s Unicode-aware; U+001C..U+001F are white space to Python too.
BR_TAG = r"(?U)<br[\s\x{1c}-\x{1f}]*/?>"

# Any other tag: '<' up to the nearest '>' on the same line.
ANY_TAG = r"<[^>\n]*>"

# Corpus cleaning: links first, then mentions and hashtags. \S is "not ASCII
# space, tab, newline, vertical tab, form feed or carriage return".
LINK = r"http\S+"
MENTION_OR_TAG = r"[@#]\S+"


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing white space as Python's str.strip() does."""
    return F.btrim(col, F.lit(PYTHON_WHITESPACE))


def strip_markup(col: Column) -> Column:
    """Null or empty gives ''; line break tags become newlines; other tags vanish."""
    text = F.coalesce(col, F.lit(""))
    text = F.regexp_replace(text, BR_TAG, "\n")
    return F.regexp_replace(text, ANY_TAG, "")


def decode_entities(col: Column) -> Column:
    """Decode character references once; only text containing '&' is sent to Python."""
    return F.coalesce(unescape_html(F.when(F.instr(col, "&") > 0, col)), col)


def html_to_text_col(col: Column) -> Column:
    """Plain text of an HTML body, as one expression.

    Null or empty gives ''. Line break tags become newlines, other tags vanish
    without a separator, character references are decoded once, and outer white
    space is stripped. Script and style bodies stay as text. Prefer
    ``with_html_text`` on a DataFrame: it evaluates the tag removal once.
    """
    return strip_whitespace(decode_entities(strip_markup(col)))


def with_html_text(df: DataFrame, src: str, out: str) -> DataFrame:
    """Add column ``out``, the plain text of HTML column ``src``.

    Tag removal is materialised in its own projection, so the regular
    expressions run once per row even though decoding references the result
    twice (the Python decoder's input and the fallback for text without '&').
    """
    stripped = f"__{out}_markup_free"
    return (df.withColumn(stripped, strip_markup(F.col(src)))
              .withColumn(out, strip_whitespace(decode_entities(F.col(stripped))))
              .drop(stripped))


def code_point_length(col: Column) -> Column:
    """Number of Unicode code points, 0 for null."""
    return F.length(F.coalesce(col, F.lit("")))


def clean_text_col(col: Column) -> Column:
    """Replace links, then mentions and hashtags, with one space; lower-case."""
    text = F.regexp_replace(col, LINK, " ")
    text = F.regexp_replace(text, MENTION_OR_TAG, " ")
    return F.lower(text)
