"""Parsed sightings, daily extracts and silver postings against the brute-force model."""

import math

import pytest

import model
from hiringlake import catalog
from hiringlake.plans.jobs import EXTRACT_COLUMNS

SETS = ["odd", "sf0.001"]


def rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.mark.parametrize("which", SETS)
def test_function_groups(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    got = {r.group_id: (r.group_name, r.crawl_order) for r in catalog.read_function_groups(spark, folder).collect()}
    assert got == model.groups(folder)


@pytest.mark.parametrize("which", SETS)
def test_parse_search_pages(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    expected = model.sightings(folder)
    df = catalog.parse_search_pages(spark, folder)
    assert df.columns == catalog.PARSED_COLUMNS
    got = {(r.page_seq, r.hit_pos): r.asDict(recursive=True) for r in df.collect()}
    assert len(got) == len(expected)
    for e in expected:
        g = got[(e["page_seq"], e["hit_pos"])]
        for k in ["load_date", "group_id", "group_name", "job_id", "title", "job_description", "created_on",
                  "salary_max", "salary_min", "salary_currency", "company_id", "company_name", "skills",
                  "benefits", "working_locations", "industries", "job_function"]:
            assert g[k] == e[k], (k, e["page_seq"], e["hit_pos"])


@pytest.mark.parametrize("which", SETS)
@pytest.mark.parametrize("name", list(EXTRACT_COLUMNS))
def test_extract(spark, data_dir, which, name):
    folder = f"{data_dir}/{which}"
    lay = catalog.Layers(spark, folder)
    got = rows(lay.extract(name).select("load_date", *EXTRACT_COLUMNS[name]))
    expected = model.extracts(folder)[name]
    assert got == expected


@pytest.mark.parametrize("which", SETS)
def test_silver_job_postings(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    expected = model.silver_postings(model.extracts(folder))
    got = {r.job_id: r for r in catalog.silver_job_postings(spark, folder).collect()}
    assert set(got) == set(expected)
    for jid, e in expected.items():
        g = got[jid]
        (title, desc, req, hi, lo, cur, cid, url, d, fid, gid, iid) = e
        assert (g.title, g.job_description, g.job_requirement, g.salary_currency, g.company_id, g.job_url,
                g.last_updated_date, g.job_function_id, g.group_job_function_id, g.industry_id) == \
            (title, desc, req, cur, cid, url, d, fid, gid, iid), jid
        assert math.isclose(g.salary_max, hi, rel_tol=1e-12) and math.isclose(g.salary_min, lo, rel_tol=1e-12)
