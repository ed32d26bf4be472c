"""Parsing of single pages, and the reports on crawls, salaries and lifespans, on small made-up rows."""

import datetime as dt

import pytest

from hiringlake.plans import insights
from hiringlake.sources.pages import is_data_array, parse_pages

DAY = dt.date(2025, 9, 1)
PAGE = "load_date date, page_seq bigint, group_id bigint, body string"


@pytest.mark.parametrize("body, expected", [
    ('{"data":[{"jobId":1}]}', ["1"]),
    ('{"data":["x",{"jobId":2},null,[3]]}', [None, "2", None, None]),
    ('{"data":[{"jobId":1.50},{"jobId":-0},{"jobId":11000000.5}]}', ["1.50", "-0", "11000000.5"]),
    ('{"data":[{"jobId":12345678901234567890123}]}', ["12345678901234567890123"]),
    ('{"data":[{"jobId":"a \\"1.5\\" b"}]}', ['a "1.5" b']),
    ('{"data":[]}', []),
    (' {"meta":{"n":1.5},"data":[{"jobId":7}]}\n', ["7"]),
    ('{"data":[{"jobId":1}]} and more', None),
    ('{"data":[{"jobId":1}]},{"data":[]}', None),
    ("{'data':[{'jobId':1}]}", None),
    ('[{"data":[{"jobId":1}]}]', None),
    ('{"data":[{"jobId":1}', None),
    ('{"data":"[x"}', None),
    ('{"data":null}', None),
    ("null", None),
    ("", None),
    (None, None),
])
def test_a_page_gives_one_row_per_element_or_is_unreadable(spark, body, expected):
    pages = spark.createDataFrame([(DAY, 1, 9, body)], PAGE)
    rows = parse_pages(pages).orderBy("hit_pos").select("hit_pos", "p.jobId").collect()
    assert [r.jobId for r in rows] == (expected or [])
    assert [r.hit_pos for r in rows] == list(range(len(rows)))
    assert pages.select(is_data_array(pages.body)).first()[0] == (expected is not None)


def test_crawl_gaps(spark):
    full, short = '{"data":[%s]}' % ",".join(["{}"] * 3), '{"data":[{}]}'
    pages = spark.createDataFrame([
        (DAY, 1, 1, full), (DAY, 2, 1, short), (DAY, 2, 1, short),
        (DAY, 3, 2, short), (DAY, 4, 2, full), (DAY, 5, 3, "oops"), (DAY, 6, 8, '{"data":[]}')], PAGE)
    groups = spark.createDataFrame([(g,) for g in (1, 2, 3, 4)], "group_id bigint")
    got = {tuple(r)[1:] for r in insights.crawl_gaps(pages, groups, page_size=3).collect()}
    assert got == {(1, 2, 0, 4, "complete"), (2, 2, 0, 4, "unfinished"), (3, 1, 1, 0, "broken"),
                   (4, 0, 0, 0, "missing"), (8, 1, 0, 0, "complete")}


def test_skill_salary_premium(spark):
    gold = {
        "fct_job_postings": spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 60.0), (4, None), (5, 5.0)], "job_id long, salary_max double"),
        "job_levels": spark.createDataFrame([(1, "a"), (2, "a"), (3, "a"), (4, "a"), (5, "b")], "job_id long, job_level string"),
        # Two ids share the name x; posting 1 has both.
        "fct_job_skills": spark.createDataFrame([(1, 1), (1, 2), (2, 2), (4, 1), (5, 1)], "job_id long, skill_id long"),
        "dim_skills": spark.createDataFrame([(1, "x"), (2, "x")], "skill_id long, skill_name string"),
    }
    assert {tuple(r) for r in insights.skill_salary_premium(gold).collect()} == {
        ("x", "a", 2, 15.0, 1, 60.0, -45.0), ("x", "b", 1, 5.0, 0, None, None)}


def test_posting_lifespan_distribution(spark):
    spans = [-2, 1, 1, 4, None]
    rows = [(20250901, 1 + i % 2, d) for i, d in enumerate(spans)] + [(20251001, 3, None), (20251001, 9, 5), (None, 1, 5)]
    gold = {
        "fct_job_postings": spark.createDataFrame(rows, "posted_date_key int, group_job_function_id long, job_lifespan_days int"),
        "dim_group_job_functions": spark.createDataFrame(
            [(1, "g"), (2, "g"), (3, None)], "group_job_function_id long, group_job_function_name string"),
    }
    got = {tuple(r) for r in insights.posting_lifespan_distribution(spark, gold).collect()}
    assert got == {(2025, 9, "g", 5, 4, 1.0, -2, -2, 1, 1, 4, 4), (2025, 10, None, 1, 0, *[None] * 7)}
