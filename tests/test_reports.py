"""Reports without a closed-form statement, checked by brute force or held-out quality."""

import itertools
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import model
from hiringlake.operators.similarity import near_duplicate_pairs
from hiringlake.plans import insights
from hiringlake.plans.layers import Layers


def shingle_sets(texts):
    out = {}
    for jid, t in texts.items():
        w = t.split(" ")
        if len(w) >= 3:
            out[jid] = {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}
    return out


def test_near_duplicates_small_cases(spark):
    base = " ".join(f"w{i}" for i in range(60))
    texts = {
        1: base, 2: base, 3: base + " extra words here", 4: base.replace("w30", "zz"),
        5: " ".join(f"v{i}" for i in range(60)), 6: "a b", 7: "", 8: base,
    }
    df = spark.createDataFrame(list(texts.items()), "job_id bigint, job_description string")
    got = {(r.job_id_a, r.job_id_b): r.jaccard for r in near_duplicate_pairs(df, "job_id", "job_description").collect()}
    sets = shingle_sets(texts)
    expected = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            expected[(a, b)] = j
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) < 1e-12 for k in expected)


@pytest.mark.parametrize("which", ["sf0.01"])
def test_near_duplicate_recall(spark, data_dir, which):
    folder = f"{data_dir}/{which}"
    lay = Layers(spark, folder)
    postings = lay.silver["silver_job_postings"]
    texts = {r.job_id: r.job_description for r in postings.select("job_id", "job_description").collect()}
    sets = shingle_sets(texts)
    by_shingle = defaultdict(set)
    for jid, s in sets.items():
        for sh in s:
            by_shingle[sh].add(jid)
    target = set()
    for a, b in {(a, b) for ids in by_shingle.values() for a, b in itertools.combinations(sorted(ids), 2)}:
        if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8:
            target.add((a, b))
    pairs = near_duplicate_pairs(postings.select("job_id", "job_description"), "job_id", "job_description")
    got = {(r.job_id_a, r.job_id_b): r.jaccard for r in pairs.collect()}
    assert all(v >= 0.7 for v in got.values())
    assert len(target & set(got)) >= 0.95 * len(target)


def test_salary_anomaly_reasons(spark, data_dir):
    lay = Layers(spark, f"{data_dir}/odd")
    got = insights.salary_anomalies(lay.silver, lay.extract("job_postings"))
    sv = model.silver(f"{data_dir}/odd")["postings"]
    by_job = defaultdict(set)
    for r in got.collect():
        by_job[r.job_id].add(r.reason)
    for jid, p in sv.items():
        hi, lo, cur = p[3], p[4], p[5]
        expected = set()
        if lo > hi > 0:
            expected.add("min_above_max")
        if 0 < hi < 250 or 0 < lo < 250:
            expected.add("below_floor")
        if cur is None and hi > 0:
            expected.add("no_currency")
        assert expected <= by_job.get(jid, set()), jid


def test_version_history_last_rows_are_silver_input(spark, data_dir):
    lay = Layers(spark, f"{data_dir}/odd")
    hist = insights.posting_version_history(lay.extract("job_postings"))
    current = hist.where("is_current").select("job_id", F.col("valid_from").alias("load_date"))
    latest = lay.extract("job_postings").groupBy("job_id").agg(F.max("load_date").alias("last"))
    joined = current.join(latest, "job_id")
    assert joined.where(F.col("load_date") > F.col("last")).count() == 0
    assert current.count() == latest.count()
    versions = hist.groupBy("job_id").agg(F.max("version_no").alias("n"), F.count(F.lit(1)).alias("c"))
    assert versions.where("n != c").count() == 0


@pytest.mark.parametrize("which", ["sf0.1"])
def test_models_meet_their_bar(spark, data_dir, which):
    from hiringlake.plans import marts, models

    lay = Layers(spark, f"{data_dir}/{which}")
    training = marts.ml_training_dataset(spark, lay.gold).cache()
    fitted = models.fit_job_level(training)
    _, held_out = models.split(training)
    acc = models.accuracy(models.predict_job_level(fitted, held_out)).first()
    if acc.rows >= 200:
        assert acc.accuracy >= 0.85
    salary = training.join(lay.gold["fct_job_postings"].select("job_id", "salary_max"), "job_id") \
        .where(F.col("salary_max").isNotNull())
    learn, held = models.split(salary)
    errors = models.mean_absolute_errors(models.predict_salary(models.fit_salary_medians(learn), held), learn).first()
    assert errors.model_mae <= errors.median_mae


def test_city_name_conflicts(spark, data_dir):
    from hiringlake import catalog

    folder = f"{data_dir}/odd"
    names, counts = defaultdict(set), defaultdict(int)
    for r in model.sightings(folder):
        if model.integer_value(r["job_id"]) is None:
            continue
        for e in r["working_locations"] or []:
            e = e or {}
            aid = model.integer_value(e.get("workingLocationId"))
            name = (e.get("cityName") or "").strip(model.WS)
            if aid not in (None, 0) and name:
                names[aid].add(name)
                counts[aid] += 1
    expected = {aid: (sorted(n), counts[aid]) for aid, n in names.items() if len(n) >= 2}
    got = {r.api_city_id: (r.names, r.occurrences) for r in catalog.city_name_conflicts(spark, folder).collect()}
    assert got == expected


def test_ingest_quarantine(spark, data_dir):
    from hiringlake import catalog

    folder = f"{data_dir}/odd"
    expected = set()
    seen = set()
    for page in model.load(folder, "search_pages"):
        if page["page_seq"] in seen:
            continue
        seen.add(page["page_seq"])
        try:
            body = json.loads(page["body"])
            ok = isinstance(body, dict) and isinstance(body.get("data"), list)
        except (ValueError, TypeError):
            ok = False
        if not ok:
            expected.add((page["load_date"], page["page_seq"], None, "invalid_body", page["body"]))
    for r in model.sightings(folder):
        if model.integer_value(r["job_id"]) is None:
            expected.add((r["load_date"], r["page_seq"], r["hit_pos"], "bad_job_id", r["job_id"]))
            continue
        ok, _ = model.posting_ids(r)
        if not ok:
            texts = [(r["job_function"] or {}).get("jobFunctionV3Id"), str(r["group_id"]),
                     ((r["industries"] or [None])[0] or {}).get("industryV3Id") if r["industries"] else None]
            bad = next(t for t in texts if t not in (None, "", "0") and model.integer_value(t) is None)
            expected.add((r["load_date"], r["page_seq"], r["hit_pos"], "bad_dimension_id", bad))
    got = {tuple(r) for r in catalog.ingest_quarantine(spark, folder).collect()}
    assert got == expected


def test_posting_version_history(spark, data_dir):
    folder = f"{data_dir}/odd"
    by_job = defaultdict(list)
    for row in model.extracts(folder)["job_postings"]:
        by_job[row[1]].append(row)
    expected = set()
    for jid, rows in by_job.items():
        rows.sort(key=lambda r: r[0])
        starts = [rows[0]] + [b for a, b in zip(rows, rows[1:]) if a[2:] != b[2:]]
        for i, r in enumerate(starts):
            nxt = starts[i + 1][0] if i + 1 < len(starts) else None
            expected.add((jid, i + 1, r[0], nxt, nxt is None, *r[2:]))
    lay = Layers(spark, folder)
    got = {tuple(r) for r in insights.posting_version_history(lay.extract("job_postings")).collect()}
    assert got == expected


def test_silver_as_of_boundaries(spark, data_dir):
    import datetime as dt

    lay = Layers(spark, f"{data_dir}/odd")
    history = lay.extract("job_postings")
    dates = lay.load_dates()
    current = {tuple(r) for r in lay.silver["silver_job_postings"].collect()}
    assert {tuple(r) for r in insights.silver_as_of(history, dates[-1]).collect()} == current
    assert insights.silver_as_of(history, dates[0] - dt.timedelta(days=1)).count() == 0
    middle = insights.silver_as_of(history, dates[len(dates) // 2])
    assert middle.where(F.col("last_updated_date") > F.lit(dates[len(dates) // 2])).count() == 0
