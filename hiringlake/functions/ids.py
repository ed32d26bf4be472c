"""Column functions that read identifiers from loosely typed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hiringlake.functions.text import WHITESPACE_CLASS

# An integer value: optional sign and ASCII digits, white space allowed around it.
_INTEGER_TEXT = rf"^[{WHITESPACE_CLASS}]*[+-]?[0-9]+[{WHITESPACE_CLASS}]*$"
# An integer or an integral decimal such as '9.0' or '9.'.
_INTEGRAL_TEXT = rf"^[{WHITESPACE_CLASS}]*([+-]?[0-9]+)(\.0*)?[{WHITESPACE_CLASS}]*$"


def integer_value(c: Column | str) -> Column:
    """The bigint an integer value stands for, else NULL.

    Accepts text of an optional sign and ASCII digits with white space around it
    (JSON integers arrive as their literal text). '12.0', '', 'abc' and values
    outside the bigint range give NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_extract(c, r"([+-]?[0-9]+)", 1)
    return F.when(c.rlike(_INTEGER_TEXT), digits.try_cast("bigint"))


def integral_value(c: Column | str) -> Column:
    """Like ``integer_value`` but also accepts an integral decimal ('9.0' is 9)."""
    c = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_extract(c, _INTEGRAL_TEXT, 1)
    return F.when(c.rlike(_INTEGRAL_TEXT), digits.try_cast("bigint"))


def is_missing_id(c: Column | str) -> Column:
    """True when an optional id is absent: NULL, '', or zero ('0', '00', '-0')."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | (c == "") | (integer_value(c) == 0)
