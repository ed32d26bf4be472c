"""Vacancies, skill mentions and mart coverage against plain Python over the stored rows."""

import itertools
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from hiringlake.operators.phrases import find_phrases
from hiringlake.plans import insights, marts
from hiringlake.plans.coverage import mart_coverage
from hiringlake.plans.layers import Layers
from hiringlake.plans.vacancies import vacancy_clusters


def triples(text):
    words = (text or "").split(" ")
    return {tuple(words[i:i + 3]) for i in range(len(words) - 2)}


def connected(ids, pairs):
    group = {i: i for i in ids}

    def top(x):
        while group[x] != x:
            x = group[x]
        return x

    for a, b in pairs:
        a, b = sorted((top(a), top(b)))
        group[b] = a
    return {i: top(i) for i in ids}


def check_vacancies(postings, dates, got):
    """postings: job_id -> (company, title, description), as stored."""
    def norm(title):
        return re.sub(r"[^\w]+", " ", re.sub(r"<[^>]+>", " ", title or "")).strip().lower()

    blocks, matches = defaultdict(list), {0.8: [], 0.7: []}
    for i, (company, title, text) in postings.items():
        if company is not None and norm(title) and triples(text):
            blocks[company, norm(title)].append((i, triples(text)))
    for block in blocks.values():
        for (a, x), (b, y) in itertools.combinations(block, 2):
            for s in matches:
                if len(x & y) >= s * len(x | y):
                    matches[s].append((a, b))
    found = {r.job_id: r for r in got}
    assert set(found) == set(postings) and len(got) == len(postings)
    loose = connected(postings, matches[0.7])
    members = defaultdict(list)
    for r in got:
        assert loose[r.job_id] == loose[r.vacancy_id]
        members[r.vacancy_id].append(r.job_id)
    together = sum(found[a].vacancy_id == found[b].vacancy_id for a, b in matches[0.8])
    assert together >= 0.95 * len(matches[0.8])
    for vacancy, ids in members.items():
        posted = [dates[i][0] for i in ids if i in dates and dates[i][0]]
        expiry = [dates[i][1] for i in ids if i in dates and dates[i][1]]
        expected = (min(ids), len(ids), min(posted, default=None), max(expiry, default=None))
        assert all(tuple(found[i])[1:] == expected for i in ids)
    return matches[0.8]


def test_vacancies_and_skill_mentions(spark, data_dir):
    silver = Layers(spark, f"{data_dir}/sf0.01").silver
    postings = silver["silver_job_postings"].checkpoint()
    timelife = silver["silver_job_timelife"].checkpoint()
    rows = {r.job_id: r for r in postings.collect()}
    dates = {r.job_id: (r.posted_date, r.expiry_date) for r in timelife.collect()}
    matching = check_vacancies({i: (r.company_id, r.title, r.job_description) for i, r in rows.items()}, dates,
                               vacancy_clusters(postings, timelife).collect())
    assert matching

    stored = {"silver_job_postings": postings, "silver_skills": silver["silver_skills"].checkpoint(),
              "silver_job_skills": silver["silver_job_skills"].checkpoint()}
    names = {r.skill_id: r.skill_name for r in stored["silver_skills"].collect()}
    linked = {(r.job_id, names.get(r.skill_id)) for r in stored["silver_job_skills"].collect()}
    expected = set()
    for i, r in rows.items():
        title = re.sub(r"[^\w]+", " ", re.sub(r"<[^>]+>", " ", r.title or "")).strip().lower()
        fields = [f" {text} " for text in (title, r.job_description, r.job_requirement)]
        for name in set(names.values()) - {""}:
            hits = [f" {name} " in text for text in fields]
            if any(hits) and (i, name) not in linked:
                expected.add((i, name, *hits))
    assert set(map(tuple, insights.untagged_skill_mentions(stored).collect())) == expected and expected


def test_large_group_of_one_company(spark):
    """Made-up postings: hundreds of variants of two texts under one title, which no task may pair up."""
    texts = [" ".join(f"{kind}{i}" for i in range(80)) for kind in "ab"]
    rows = [(i, 1, "Cook", texts[i % 2].replace(f"{'ab'[i % 2]}{i % 70} ", f"x{i} ")) for i in range(400)]
    rows += [(1000, None, "Cook", texts[0]), (1001, 1, "", texts[0]), (1002, 1, "Cook", "two words"), (1003, 1, "cook!", None)]
    frame = spark.createDataFrame(rows, "job_id long, company_id long, title string, job_description string")
    dates = spark.createDataFrame([], "job_id long, posted_date date, expiry_date date")
    got = {r.job_id: r for r in vacancy_clusters(frame, dates).collect()}
    assert Counter(r.vacancy_id for r in got.values()) == {0: 200, 1: 200, 1000: 1, 1001: 1, 1002: 1, 1003: 1}


def test_phrases_are_whole_words(spark):
    texts = spark.createDataFrame([(1, "excel power bi", None), (2, "javascript", "java api java"), (3, "", "power")], "i int, a string, b string")
    names = spark.createDataFrame([("java",), ("java api",), ("bi",), ("power bi",), ("",), (None,)], "n string")
    got = {(r.i, r.phrase, r.a, r.b) for r in find_phrases(texts, "i", ["a", "b"], names, "n").collect()}
    assert got == {(1, "bi", True, False), (1, "power bi", True, False), (2, "java", False, True), (2, "java api", False, True)}
    assert find_phrases(texts, "i", ["a", "b"], names.where("n = ''"), "n").collect() == []


def test_coverage_agrees_with_the_marts(spark, data_dir):
    lazy = Layers(spark, f"{data_dir}/odd").gold
    gold = {name: lazy[name].checkpoint() for name in lazy if name != "dim_date"}
    got = defaultdict(dict)
    for r in mart_coverage(gold).collect():
        got[r.mart_name][r.outcome] = r.postings
    total = gold["fct_job_postings"].count()
    assert all(sum(outcomes.values()) == total for outcomes in got.values()) and len(got) == 7
    assert got["kpis_over_time"]["counted"] == marts.kpis_over_time(spark, gold).agg(F.sum("job_postings_count")).first()[0]
    assert got["ml_training_dataset"]["counted"] == marts.ml_training_dataset(spark, gold).count()
    for name in ("industries_analysis", "job_functions_analysis"):
        counted = getattr(marts, name)(spark, gold).agg(F.sum("job_postings_count")).first()[0]
        assert got[name]["counted"] == counted
    assert got["locations_analysis"]["counted"] == gold["fct_job_cities"].join(gold["fct_job_postings"], "job_id").select("job_id").distinct().count()
