"""Fields of saved responses. All pages here are made up for the test."""

import datetime as dt

from hiringlake.plans import response_fields
from hiringlake.plans.response_fields import response_field_profile

D1, D2, D3 = (dt.date(2024, 1, n) for n in (1, 2, 3))


def test_fields_and_types_by_date(spark):
    page = '{"data": [{"id": 1, "skills": [{"a": "x"}, {"a": null}]}, {"id": 2.5, "ok": true, "ok": false}], "other": 1}'
    rows = [(D1, 1, 7, page), (D1, 1, 7, page), (D2, 2, 7, '{"data": [{"id": "3"}, 5]}'),
            (D3, 3, 7, '{"data": []}'), (D3, 4, None, "[1]"), (D3, 5, 7, None), (D3, 6, 7, '{"data": [NaN]}'), (D3, 7, 7, "{")]
    got = response_field_profile(spark.createDataFrame(rows, "load_date date, page_seq int, group_id int, body string"))
    assert {tuple(r) for r in got.collect()} == {
        (D1, "$", "object", 2, 2, 1.0, D1), (D1, "$.id", "number", 2, 2, 1.0, D1), (D1, "$.skills", "array", 1, 1, 0.5, D1),
        (D1, "$.skills[]", "object", 2, 1, 0.5, D1), (D1, "$.skills[].a", "string", 1, 1, 0.5, D1),
        (D1, "$.skills[].a", "null", 1, 1, 0.5, D1), (D1, "$.ok", "boolean", 2, 1, 0.5, D1),
        (D2, "$", "object", 1, 1, 0.5, D1), (D2, "$", "number", 1, 1, 0.5, D2), (D2, "$.id", "string", 1, 1, 0.5, D2),
        *{(D2, path, kind, 0, 0, 0.0, D1) for path, kind in [
            ("$.id", "number"), ("$.skills", "array"), ("$.skills[]", "object"), ("$.skills[].a", "string"),
            ("$.skills[].a", "null"), ("$.ok", "boolean")]}}


def test_no_pages(spark):
    assert response_field_profile(spark.createDataFrame([], "load_date date, page_seq int, group_id int, body string")).count() == 0


def test_few_pages_at_a_time(spark, monkeypatch):
    """Pages are large, so a worker holds few of them."""
    profile = response_fields._profile

    def checked(batches):
        for pages in batches:
            assert len(pages) <= 32
            yield from profile(iter([pages]))

    monkeypatch.setattr(response_fields, "_profile", checked)
    pages = spark.range(100).coalesce(1).selectExpr("date'2024-01-01' AS load_date", "id AS page_seq", "7 AS group_id", """'{"data": [1]}' AS body""")
    assert [r.occurrences for r in response_field_profile(pages).collect()] == [100]
