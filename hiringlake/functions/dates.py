"""Date key conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(iso_text: Column | str) -> Column:
    """Integer yyyyMMdd of an ISO-8601 text, cut at the first 'T'.

    The time and offset are ignored so the local date counts. The part before 'T'
    must be a valid four-digit-year date with one- or two-digit month and day;
    anything else, NULL and '' give NULL.
    """
    c = F.col(iso_text) if isinstance(iso_text, str) else iso_text
    day = F.substring_index(c, "T", 1)
    parsed = F.try_to_date(day, "yyyy-M-d")
    valid = day.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")
    return F.when(valid, F.date_format(parsed, "yyyyMMdd").cast("int"))


def from_date_key(key: Column | str) -> Column:
    """Date of a yyyyMMdd key; NULL or invalid keys give NULL."""
    c = F.col(key) if isinstance(key, str) else key
    text = c.cast("string")
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def to_date_key(d: Column | str) -> Column:
    """yyyyMMdd integer key of a date."""
    c = F.col(d) if isinstance(d, str) else d
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")
