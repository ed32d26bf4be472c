"""Text cleaning column functions.

Everything except character-reference decoding runs as JVM expressions; decoding
uses Python's HTML5 table in an Arrow-batched UDF that only receives the references
themselves, never the texts around them.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Unicode white space as Python's str.isspace defines it, as a regex class body.
WHITESPACE_CLASS = (
    r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
# The same characters themselves; all are below U+3001.
_WHITESPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c: Column | str) -> Column:
    """Trim Unicode white space, no-break space included, at both ends.

    Only the ends are looked at; a regex would try each character of a long text.
    """
    return F.btrim(_col(c), F.lit(_WHITESPACE))


# What HTML5 reads as a character reference; one that stands for nothing is left as it is.
_REFERENCE = r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[^\t\n\f <&#;]{1,32};?)"


@F.pandas_udf(ArrayType(StringType()))
def _unescape_html(s: pd.Series) -> pd.Series:
    return s.map(lambda found: None if found is None else [html.unescape(v) for v in found])


def decode_html_entities(c: Column | str) -> Column:
    """Decode HTML5 character references (named, decimal, hex).

    Texts stay in the JVM, however long they are: they are cut at their references, and only
    these cross to Python.
    """
    c = _col(c)
    decoded = _unescape_html(F.when(c.contains("&"), F.regexp_extract_all(c, F.lit(_REFERENCE), F.lit(0))))
    # One piece more than references, so the last piece has none after it.
    pieces = F.zip_with(F.split(c, _REFERENCE), decoded, lambda text, ref: F.concat(text, F.coalesce(ref, F.lit(""))))
    return F.coalesce(F.array_join(pieces, ""), c)


def strip_markup(c: Column | str) -> Column:
    """Clean HTML the way the daily extract does.

    Decode character references; delete each '<'...'>' span without a line feed
    inside (so tags split over lines stay); replace CR/LF runs with one space; trim
    Unicode white space. NULL and '' pass unchanged.
    """
    c = _col(c)
    decoded = decode_html_entities(c)
    no_tags = F.regexp_replace(decoded, r"<[^>\n]*>", "")
    one_line = F.regexp_replace(no_tags, r"[\n\r]+", " ")
    return F.when(c.isNull() | (c == ""), c).otherwise(unicode_trim(one_line))


def normalize_text(c: Column | str) -> Column:
    """Normalized text for matching and grouping.

    NULL becomes ''; each '<' + one or more non-'>' + '>' becomes a space; every
    character that is not a Unicode letter, digit or '_' becomes a space; runs of
    spaces collapse; the result is trimmed and lower-cased. 'C++' and 'C#' give 'c'.
    """
    c = F.coalesce(_col(c), F.lit(""))
    no_tags = F.regexp_replace(c, r"<[^>]+>", " ")
    # A single space between words stays as it is, which spares most replacements.
    words = F.regexp_replace(no_tags, r"(?! [\p{L}\p{N}_])[^\p{L}\p{N}_]+", " ")
    return F.lower(F.trim(words))


def one_line_value(c: Column | str) -> Column:
    """NULL read as '', each CR/LF run to one space, trimmed of white space."""
    c = F.coalesce(_col(c), F.lit(""))
    return unicode_trim(F.regexp_replace(c, r"[\r\n]+", " "))
