"""Silver lookups, the fact and the marts against the brute-force model."""

import math
from collections import defaultdict

import pytest

import model
from hiringlake.config import SENIORITY_RULES
from hiringlake.plans.layers import Layers
from hiringlake.plans import marts, insights

SETS = ["odd", "sf0.001"]


@pytest.fixture(scope="module", params=SETS)
def case(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}"
    sv = model.silver(folder)
    return Layers(spark, folder), sv, model.fact(sv)


def test_silver_lookups_and_bridges(case):
    lay, sv, _ = case
    s = lay.silver
    assert {r[0]: (r[1], r[2]) for r in s["silver_companies"].collect()} == sv["companies"]
    assert {r[0]: (r[1], r[2]) for r in s["silver_skills"].collect()} == sv["skills"]
    assert {r[0]: (r[1], r[2], r[3]) for r in s["silver_benefits"].collect()} == sv["benefits"]
    assert {r[0]: (r[1], r[2]) for r in s["silver_cities"].collect()} == sv["cities"]
    assert {r[0]: (r[1], r[2], r[3]) for r in s["silver_job_timelife"].collect()} == sv["timelife"]
    for name in ["job_skills", "job_cities", "job_benefits"]:
        assert {(r[0], r[1]) for r in s[f"silver_{name}"].collect()} == sv[name]


def test_fact_and_levels(case):
    lay, sv, fct = case
    got = {r.job_id: r.asDict() for r in lay.gold["fct_job_postings"].collect()}
    assert set(got) == set(fct)
    for jid, e in fct.items():
        g = got[jid]
        for k, v in e.items():
            assert g[k] == v or (isinstance(v, float) and math.isclose(g[k], v)), (jid, k)
    levels = {r.job_id: r.job_level for r in lay.gold["dim_job"].collect()}
    assert levels == {jid: model.level(p[0], SENIORITY_RULES) for jid, p in sv["postings"].items()}


def test_kpis_over_time(spark, case):
    lay, _, fct = case
    expected = defaultdict(int)
    for e in fct.values():
        k = e["posted_date_key"]
        if k is not None and k >= 20250901:
            expected[(k // 10000, k // 100 % 100)] += 1
    got = {(r[0], r[1]): r[2] for r in marts.kpis_over_time(spark, lay.gold).collect()}
    assert got == dict(expected)


def test_benefits_analysis(spark, case):
    lay, sv, _ = case
    expected = defaultdict(set)
    for jid, bid in sv["job_benefits"]:
        if bid in sv["benefits"]:
            expected[sv["benefits"][bid][0]].add(jid)
    rows = marts.benefits_analysis(spark, lay.gold).collect()
    assert {r[0]: r[1] for r in rows} == {k: len(v) for k, v in expected.items()}
    counts = [(-r[1], r[0]) for r in rows]
    assert counts == sorted(counts, key=lambda t: (t[0], t[1] is not None, t[1] or ""))


def test_industries_analysis(spark, case):
    lay, sv, fct = case
    groups = defaultdict(list)
    for jid, e in fct.items():
        k, ind = e["posted_date_key"], e["industry_id"]
        if k is None or k < 20250901 or ind not in sv["industries"]:
            continue
        name = sv["industries"][ind][0]
        groups[(k // 10000, k // 100 % 100, name, model.level(sv["postings"][jid][0], SENIORITY_RULES))].append(e)
    got = {tuple(r[:4]): r for r in marts.industries_analysis(spark, lay.gold).collect()}
    assert set(got) == set(groups)
    for key, es in groups.items():
        sal = [e["salary_max"] for e in es if e["salary_max"] is not None]
        life = [e["job_lifespan_days"] for e in es if e["job_lifespan_days"] is not None]
        r = got[key]
        assert r[4] == len(es)
        assert (r[5] is None and not sal) or math.isclose(r[5], sum(sal) / len(sal))
        assert (r[6] is None and not life) or math.isclose(r[6], sum(life) / len(life))


def test_ml_training_dataset(spark, case):
    lay, sv, fct = case
    got = {r.job_id: r for r in marts.ml_training_dataset(spark, lay.gold).collect()}

    def names(pairs, table, idx=0):
        out = defaultdict(list)
        for jid, other in pairs:
            if other in sv[table] and sv[table][other][idx] is not None:
                out[jid].append(sv[table][other][idx])
        return {k: ", ".join(sorted(v)) for k, v in out.items()}

    skills, cities, benefits = (names(sv["job_skills"], "skills"), names(sv["job_cities"], "cities"),
                                names(sv["job_benefits"], "benefits"))
    expected = set()
    for jid, e in fct.items():
        grp = sv["group_job_functions"].get(e["group_job_function_id"], (None,))[0]
        ind = sv["industries"].get(e["industry_id"], (None,))[0]
        if jid in skills and jid in cities and grp is not None and ind is not None:
            expected.add(jid)
            assert got[jid].all_skills == skills[jid] and got[jid].all_cities == cities[jid]
            assert got[jid].all_benefits == benefits.get(jid)
    assert set(got) == expected


def test_active_postings_daily(spark, case):
    lay, sv, _ = case
    import datetime as dt
    live, new = defaultdict(int), defaultdict(int)
    for posted, expiry, _ in sv["timelife"].values():
        if posted is None or expiry is None:
            continue
        new[posted] += 1
        d = posted
        while d < expiry:
            live[d] += 1
            d += dt.timedelta(days=1)
    start, end = dt.date(2025, 1, 1), dt.date(2027, 12, 31)
    days = {d for d in set(live) | set(new) if start <= d < end and (live[d] or new[d])}
    got = {r[0]: (r[1], r[2]) for r in insights.active_postings_daily(spark, lay.silver).collect()}
    assert got == {d: (live[d], new[d]) for d in days}


def test_city_demand_trend(spark, case):
    lay, sv, fct = case
    per = defaultdict(set)
    for jid, cid in sv["job_cities"]:
        k = fct[jid]["posted_date_key"] if jid in fct else None
        if k is None or cid not in sv["cities"]:
            continue
        per[(sv["cities"][cid][0], k // 10000, k // 100 % 100)].add(jid)
    counts = {key: len(v) for key, v in per.items()}

    def prev(name, y, m):
        y, m = (y - 1, 12) if m == 1 else (y, m - 1)
        return counts.get((name, y, m), 0)

    got = {(r[0], r[1], r[2]): (r[3], r[4], r[5]) for r in insights.city_demand_trend(spark, lay.gold).collect()}
    assert got == {k: (n, prev(*k), n - prev(*k)) for k, n in counts.items()}


def _skill_names(sv):
    names = defaultdict(set)
    for jid, sid in sv["job_skills"]:
        if sid in sv["skills"]:
            names[jid].add(sv["skills"][sid][0])
    return names


def test_skill_cooccurrence(spark, case):
    lay, sv, _ = case
    names = _skill_names(sv)
    together, single = defaultdict(int), defaultdict(int)
    for ns in names.values():
        for n in ns:
            single[n] += 1
        for a in ns:
            for b in ns:
                if a < b:
                    together[(a, b)] += 1
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in insights.skill_cooccurrence(lay.silver).collect()}
    assert got == {k: (v, single[k[0]], single[k[1]]) for k, v in together.items()}


def test_top_skills_per_group(spark, case):
    lay, sv, fct = case
    names = _skill_names(sv)
    per = defaultdict(lambda: defaultdict(set))
    for jid, e in fct.items():
        g = sv["group_job_functions"].get(e["group_job_function_id"])
        if g is None:
            continue
        for n in names.get(jid, ()):
            per[g[0]][n].add(jid)
    expected = set()
    for g, skills in per.items():
        ranked = sorted(skills.items(), key=lambda kv: (-len(kv[1]), kv[0]))[:10]
        expected |= {(g, i + 1, n, len(j)) for i, (n, j) in enumerate(ranked)}
    assert {tuple(r) for r in insights.top_skills_per_group(lay.gold).collect()} == expected


def test_company_hiring_leaderboard(spark, case):
    lay, sv, fct = case
    per = defaultdict(lambda: defaultdict(list))
    for jid, e in fct.items():
        k = e["posted_date_key"]
        if k is not None and e["company_id"] is not None:
            per[(k // 10000, k // 100 % 100)][e["company_id"]].append(e["salary_max"])
    expected = {}
    for month, comps in per.items():
        ranked = sorted(comps.items(), key=lambda kv: (-len(kv[1]), kv[0]))[:20]
        for i, (cid, sal) in enumerate(ranked):
            s = [x for x in sal if x is not None]
            expected[(*month, i + 1)] = (cid, sv["companies"].get(cid, (None,))[0], len(sal),
                                         sum(s) / len(s) if s else None)
    got = {(r[0], r[1], r[2]): (r[3], r[4], r[5], r[6])
           for r in insights.company_hiring_leaderboard(spark, lay.gold).collect()}
    assert set(got) == set(expected)
    for k, e in expected.items():
        assert got[k][:3] == e[:3] and (e[3] is None and got[k][3] is None or math.isclose(got[k][3], e[3]))


def test_daily_posting_churn(spark, case, data_dir):
    lay, _, _ = case
    by_date = defaultdict(set)
    for r in lay.extract("job_postings_core").select("load_date", "job_id").collect():
        by_date[r[0]].add(r[1])
    seen_before, expected, prev = set(), {}, None
    for d in sorted(by_date):
        jobs = by_date[d]
        new = jobs - seen_before
        expected[d] = (len(jobs), len(new), len(jobs) - len(new), len(by_date[prev] - jobs) if prev else 0)
        seen_before |= jobs
        prev = d
    got = {r[0]: tuple(r[1:]) for r in insights.daily_posting_churn(lay.extract("job_postings_core")).collect()}
    assert got == expected


def test_locations_analysis(spark, case):
    lay, sv, fct = case
    per = defaultdict(set)
    for jid, cid in sv["job_cities"]:
        if jid not in fct:
            continue
        k = fct[jid]["posted_date_key"]
        month = (k // 10000, k // 100 % 100) if k is not None else (None, None)
        per[(*month, sv["cities"].get(cid, (None,))[0])].add(jid)
    got = {(r[0], r[1], r[2]): r[3] for r in marts.locations_analysis(spark, lay.gold).collect()}
    assert got == {k: len(v) for k, v in per.items()}


def _levels(sv):
    return {jid: model.level(p[0], SENIORITY_RULES) for jid, p in sv["postings"].items()}


def test_kpis_by_skill(spark, case):
    lay, sv, fct = case
    lv = _levels(sv)
    rows = defaultdict(list)
    for jid, sid in sv["job_skills"]:
        e = fct.get(jid)
        if e is None or sid not in sv["skills"] or e["posted_date_key"] is None or e["posted_date_key"] < 20250901:
            continue
        k = e["posted_date_key"]
        rows[(k // 10000, k // 100 % 100, sv["skills"][sid][0], lv[jid])].append((jid, e))
    got = {tuple(r[:4]): r for r in marts.kpis_by_skill(spark, lay.gold).collect()}
    assert set(got) == set(rows)
    for key, items in rows.items():
        sal = [e["salary_max"] for _, e in items if e["salary_max"] is not None]
        r = got[key]
        assert r[4] == len({j for j, _ in items})
        assert (r[5] is None and not sal) or math.isclose(r[5], sum(sal) / len(sal))


def test_skills_deep_dive(spark, case):
    lay, sv, fct = case
    lv = _levels(sv)
    groups = defaultdict(set)
    for jid, sid in sv["job_skills"]:
        e = fct.get(jid)
        if e is None or sid not in sv["skills"] or e["posted_date_key"] is None or e["posted_date_key"] < 20250901:
            continue
        fn = sv["job_functions"].get(e["job_function_id"])
        grp = sv["group_job_functions"].get(e["group_job_function_id"])
        if fn is None or grp is None:
            continue
        k = e["posted_date_key"]
        groups[(k // 10000, k // 100 % 100, grp[0], fn[0], sv["skills"][sid][0], lv[jid])].add(jid)
    got = {tuple(r[:6]): r[6] for r in marts.skills_deep_dive(spark, lay.gold).collect()}
    assert got == {k: len(v) for k, v in groups.items()}


def test_approx_distinct_per_month(spark, case):
    lay, sv, fct = case
    names = _skill_names(sv)
    comps, skills, posts = defaultdict(set), defaultdict(set), defaultdict(int)
    for jid, e in fct.items():
        k = e["posted_date_key"]
        if k is None:
            continue
        m = (k // 10000, k // 100 % 100)
        posts[m] += 1
        if e["company_id"] is not None:
            comps[m].add(e["company_id"])
        skills[m] |= names.get(jid, set())
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in insights.approx_distinct_per_month(spark, lay.gold).collect()}
    assert set(got) == set(posts)

    def close(est, exact):
        return est == exact if exact < 100 else abs(est - exact) <= 0.05 * exact

    for m, (p, c, s) in got.items():
        assert p == posts[m] and close(c, len(comps[m])) and close(s, len(skills[m]))


def test_salary_quantiles_by_industry(spark, case):
    lay, sv, fct = case
    vals = defaultdict(list)
    for e in fct.values():
        if e["salary_max"] is not None and e["industry_id"] in sv["industries"]:
            vals[sv["industries"][e["industry_id"]][0]].append(e["salary_max"])
    got = {r[0]: r for r in insights.salary_quantiles_by_industry(lay.gold).collect()}
    assert set(got) == set(vals)
    for name, v in vals.items():
        v.sort()
        n = len(v)
        r = got[name]
        assert r[1] == n
        for q, est in zip([0.25, 0.5, 0.75, 0.9], r[2:]):
            exact_rank = next(i + 1 for i, x in enumerate(v) if (i + 1) >= q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= math.ceil(0.01 * n)


def test_repost_candidates(spark, case):
    lay, sv, _ = case
    groups = defaultdict(list)
    for jid, p in sv["postings"].items():
        norm = model.normalize_text(p[0])
        if p[6] is not None and norm:
            groups[(p[6], norm)].append(jid)
    expected = {}
    for key, jids in groups.items():
        if len(jids) >= 2:
            dates = [sv["timelife"][j][0] for j in jids if j in sv["timelife"] and sv["timelife"][j][0] is not None]
            expected[key] = (len(jids), sorted(jids), min(dates, default=None), max(dates, default=None))
    got = {(r[0], r[1]): (r[2], list(r[3]), r[4], r[5]) for r in insights.repost_candidates(lay.silver).collect()}
    assert got == expected


def test_company_name_variants(spark, case, data_dir):
    lay, _, _ = case
    rows = lay.extract("companies").select("company_id", "company_name").collect()
    names, dates, nulls = defaultdict(set), defaultdict(int), defaultdict(int)
    for cid, name in rows:
        dates[cid] += 1
        if name is None:
            nulls[cid] += 1
        else:
            names[cid].add(name)
    expected = {c: (sorted(n), dates[c], nulls[c]) for c, n in names.items() if len(n) >= 2}
    got = {r[0]: (list(r[1]), r[2], r[3]) for r in insights.company_name_variants(lay.extract("companies")).collect()}
    assert got == expected


def test_salary_bands_by_level(spark, case):
    lay, sv, fct = case
    lv = _levels(sv)

    def band(x):
        if x is None:
            return "undisclosed"
        for label, lo, hi in insights.SALARY_BANDS:
            if x >= lo and (hi is None or x < hi):
                return label

    counts, totals = defaultdict(int), defaultdict(int)
    for jid, e in fct.items():
        counts[(lv[jid], band(e["salary_max"]))] += 1
        totals[lv[jid]] += 1
    got = {(r[0], r[1]): (r[2], r[3]) for r in insights.salary_bands_by_level(lay.gold).collect()}
    assert set(got) == set(counts)
    for k, n in counts.items():
        assert got[k][0] == n and math.isclose(got[k][1], n / totals[k[0]])
