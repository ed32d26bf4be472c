"""Column functions on boundary values.

All titles, salaries and texts below are made up for the tests.
"""

import datetime as dt
import html
import re
import time

from pyspark.sql import functions as F

from hiringlake.config import LEVEL_NAMES, whole_word_rules
from hiringlake.functions import (
    date_key, decode_html_entities, from_date_key, integer_value, integral_value, job_level, normalize_text, strip_markup,
    unicode_trim, usd_salaries,
)


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_integer_value(spark):
    vals = ["12", " 12 ", "+7", "-3", "0123", "12.0", "", "abc", "N/A", None, "1_000", "99999999999999999999",
            " 12　"]
    assert one_col(spark, vals, integer_value) == [12, 12, 7, -3, 123, None, None, None, None, None, None,
                                                   None, 12]


def test_integral_value(spark):
    assert one_col(spark, ["9", "9.0", "9.00", " 15.0 ", "9.5", "", None, "x"], integral_value) == \
        [9, 9, 9, 15, None, None, None, None]


def test_date_key(spark):
    vals = ["2025-10-20T00:30:00+07:00", "2025-02-30T00:00:00", "2025-10-20 10:00", None, "",
            "2025-1-5T10:00:00Z", "20251020", "12345-01-01T00:00"]
    assert one_col(spark, vals, date_key) == [20251020, None, None, None, None, 20250105, None, None]


def test_from_date_key(spark):
    assert one_col(spark, ["20250907", "20250230", None, "abc"], from_date_key) == \
        [dt.date(2025, 9, 7), None, None, None]


def test_strip_markup(spark):
    vals = ["<li>Java</li><li>SQL</li>", "R&amp;D", "a &lt;b&gt; c", None, "", "<p\n>keep</p>",
            "x\r\n\r\ny", "  pad 　", "&#39;q&#x27;", "&notit; &amp"]
    assert one_col(spark, vals, strip_markup) == [
        "JavaSQL", "R&D", "a  c", None, "", "<p >keep", "x y", "pad", "'q'", "¬it; &"]


def test_only_references_reach_python(spark):
    vals = ["&", "&&amp;&lt", "a&b&#1234567890;&#xD83D;&#128;", "&amp;amp; &NotEqualTilde;x&no such;", "&Newline;&NewLine;<&#10;", "Kỹ&nbsp;sư&"]
    assert one_col(spark, vals, decode_html_entities) == [html.unescape(v) for v in vals]
    df = spark.createDataFrame([("a",)], "v string").select(strip_markup("v"))
    # Long texts would fill a worker's memory.
    assert re.search(r"_unescape_html\(CASE WHEN Contains\([^)]*\) THEN regexp_extract_all\(", df._jdf.queryExecution().optimizedPlan().toString())


def test_normalize_text(spark):
    vals = ["<p>Kỹ sư C++/C#</p>", "C++", None, "  Hello,   World_1²  ", "é"]
    assert one_col(spark, vals, normalize_text) == ["kỹ sư c c", "c", "", "hello world_1²", "e"]


def test_trimming_does_not_slow_down_on_white_space_within_a_text(spark):
    text = "a" + " " * 400_000 + "b"
    started = time.monotonic()
    assert one_col(spark, [f"\u3000{text}\r\n"], unicode_trim) == [text]
    assert time.monotonic() - started < 20


def test_unicode_trim(spark):
    assert one_col(spark, ["  Huế  ", "x"], unicode_trim) == ["Huế", "x"]


def test_usd_salaries(spark):
    rows = [("50000000", "vnd"), ("50000000", None), ("1000000", "USD"), ("abc", "USD"), ("1,500", None),
            ("", None), (None, None), ("2000", "Vnd"), ("11000000.5", "USD")]
    df = spark.createDataFrame(rows, "hi string, cur string")
    hi, lo, cur = usd_salaries(F.col("hi"), F.col("hi"), F.col("cur"))
    got = [(r[0], r[1]) for r in df.select(hi, cur).collect()]
    assert got == [(2000.0, "USD"), (2000.0, None), (1000000.0, "USD"), (0.0, "USD"), (0.0, None),
                   (0.0, None), (0.0, None), (0.08, "USD"), (11000000.5 / 25000, "USD")]


def test_job_level_substrings(spark):
    titles = ["Sales Director", "Vice President", "Giám đốc kinh doanh", "Senior Manager", "International Sales",
              None, "Factory Worker", "Kỹ sư phần mềm", "Thực tập sinh", "Team Leader"]
    assert one_col(spark, titles, job_level) == [
        "C-Level", "President", "Director", "Manager", "Intern", "Staff", "C-Level", "Professional", "Intern",
        "Lead"]


def test_job_level_whole_words(spark):
    titles = ["Sales Director", "Vice President", "Factory Worker", "International Sales", "CTO", "Head of Sales",
              None]
    got = one_col(spark, titles, lambda c: job_level(c, whole_word_rules(), whole_words=True))
    assert got == ["Director", "Vice President", "Staff", "Staff", "C-Level", "Manager", "Staff"]


def test_level_names():
    assert LEVEL_NAMES[0] == "C-Level" and LEVEL_NAMES[-1] == "Staff" and len(LEVEL_NAMES) == 15
