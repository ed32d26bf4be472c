"""Warehouse jobs: idempotent reruns, resume after a stop, incremental merge, round trip, streaming."""

import pytest
from pyspark.sql import functions as F

from hiringlake.plans import jobs
from hiringlake.plans.layers import Layers, read_inputs
from hiringlake.plans.marts import kpis_over_time
from hiringlake.sources.storage import Warehouse
from hiringlake.streaming.monthly_kpis import run_monthly_kpis_stream

SET = "odd"


def table_rows(df):
    """Rows as a sorted list (NULLs sort first), so repeated rows count."""
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(v is not None, str(v)) for v in t])


def bronze_state(wh):
    out = {t: table_rows(wh.bronze(t)) for t in jobs.BRONZE_TABLES}
    out["register"] = table_rows(wh.read("city_register"))
    return out


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    return read_inputs(spark, f"{data_dir}/{SET}")


@pytest.fixture(scope="module")
def full_run(spark, inputs, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("full")))
    summary = jobs.ingest(spark, inputs, wh)
    return wh, summary


def test_backfill_matches_extracts(spark, data_dir, inputs, full_run):
    wh, summary = full_run
    lay = Layers(spark, inputs=inputs)
    for t in jobs.BRONZE_TABLES:
        expected = lay.extract(t).select("load_date", *[F.col(c).cast("string") for c in jobs.EXTRACT_COLUMNS[t]])
        assert table_rows(wh.bronze(t).select("load_date", *jobs.EXTRACT_COLUMNS[t])) == table_rows(expected), t
    counts = {(r.load_date, r.table_name): r.row_count for r in summary.collect()}
    dates = lay.load_dates()
    assert set(counts) == {(d, t) for d in dates for t in jobs.EXTRACT_COLUMNS}


def test_rerun_of_a_date_changes_nothing(spark, inputs, full_run, tmp_path):
    wh, _ = full_run
    before = bronze_state(wh)
    last = max(r[0] for r in inputs["search_pages"].select("load_date").distinct().collect())
    jobs.ingest(spark, inputs, wh, upto=last, rerun=last)
    assert bronze_state(wh) == before


def test_resume_after_stop_equals_one_run(spark, inputs, full_run, tmp_path):
    wh_full, _ = full_run
    dates = sorted(r[0] for r in inputs["search_pages"].select("load_date").distinct().collect())
    wh = Warehouse(spark, str(tmp_path / "resumed"))
    jobs.ingest(spark, inputs, wh, upto=dates[len(dates) // 2])
    assert jobs.done_dates(wh) == set(dates[: len(dates) // 2 + 1])
    jobs.ingest(spark, inputs, wh)
    assert bronze_state(wh) == bronze_state(wh_full)


def test_silver_and_gold_reports(spark, inputs, full_run):
    wh, _ = full_run
    silver = jobs.silver_rebuild(spark, wh)
    rows = {r.table_name: r for r in silver.summary.collect()}
    assert len(rows) == 12 and all(r.pk_violations == 0 for r in rows.values())
    assert silver.failed == any(r.fk_violations > 0 for r in rows.values())
    gold = jobs.gold_build(spark, wh)
    grows = {r.table_name: r for r in gold.summary.collect()}
    assert len(grows) == 13 and grows["dim_date"].row_count == 1094
    published = {r.mart_name: r.row_count for r in jobs.marts_publish(spark, wh).collect()}
    assert set(published) == {"kpis_over_time", "industries_analysis", "job_functions_analysis",
                              "locations_analysis", "benefits_analysis", "skills_deep_dive"}


def test_a_failed_key_test_holds_back_what_refers_to_the_dimension(spark, tmp_path, monkeypatch):
    """Made-up silver rows: one company twice, so the fact isn't built, but the bridges are."""
    columns = {
        "silver_companies": "company_id long, company_name string", "silver_cities": "city_id long",
        "silver_skills": "skill_id long", "silver_benefits": "benefit_id long", "silver_industries": "industry_id long",
        "silver_job_functions": "job_function_id long", "silver_group_job_functions": "group_job_function_id long",
        "silver_job_skills": "job_id long, skill_id long", "silver_job_cities": "job_id long, city_id long",
        "silver_job_benefits": "job_id long, benefit_id long",
        "silver_job_timelife": "job_id long, posted_date date, expiry_date date",
        "silver_job_postings": "job_id long, title string, job_description string, job_requirement string, job_url string, "
                               "last_updated_date date, company_id long, job_function_id long, group_job_function_id long, "
                               "industry_id long, salary_max double, salary_min double"}
    silver = {name: spark.createDataFrame([], schema) for name, schema in columns.items()}
    monkeypatch.setattr(jobs, "stored_silver", lambda wh: silver)
    wh = Warehouse(spark, str(tmp_path / "gold"))

    def build(companies):
        silver["silver_companies"] = spark.createDataFrame(companies, columns["silver_companies"])
        result = jobs.gold_build(spark, wh)
        return result.failed, {r.table_name: (r.row_count, r.violations) for r in result.summary.collect()}

    failed, report = build([(1, "a"), (1, "b")])
    assert failed and len(report) == 13
    assert report["dim_companies"] == (2, 1) and report["fct_job_postings"] == (None, 0) and report["fct_job_skills"] == (0, 0)
    assert wh.gold("fct_job_postings") is None
    failed, report = build([(1, "a")])
    assert not failed and report["fct_job_postings"] == (0, 0) and wh.gold("fct_job_postings").count() == 0


def test_csv_files_change_together_or_not_at_all(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "files"))
    odd = [("1", 'say "a, b"\r\nnext'), ("2", None), ("3", " NA "), ("4", "phở")]
    wh.write_csv_files({"a": spark.createDataFrame(odd, "k string, v string"), "b": spark.createDataFrame([], "k string")}, "day")
    assert (tmp_path / "files/day/b.csv").read_text() == "k\n"
    before = (tmp_path / "files/day/a.csv").read_bytes()
    assert table_rows(wh.read_csv_text(["k", "v"], "day", "a.csv")) == odd
    broken = spark.range(1).select(F.raise_error(F.lit("made to fail")).cast("string").alias("k"))
    with pytest.raises(Exception, match="made to fail"):
        wh.write_csv_files({"a": spark.createDataFrame([("9", "new")], "k string, v string"), "b": broken}, "day")
    assert (tmp_path / "files/day/a.csv").read_bytes() == before
    assert [p.name for p in (tmp_path / "files").iterdir()] == ["day"]
    wh.write_csv_files({"a": spark.createDataFrame([("9", "new")], "k string, v string")}, "day")
    assert (tmp_path / "files/day/a.csv").read_text() == "k,v\n9,new\n"


def test_missing_extract_file_fails(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "none"))
    with pytest.raises(FileNotFoundError):
        wh.read_csv_text(["a"], "daily", "01-01-2025", "companies.csv")


def test_streaming_monthly_counts(spark, data_dir, inputs, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "stream_kpis"))
    got = run_monthly_kpis_stream(spark, f"{data_dir}/{SET}/search_pages.parquet", inputs["group_feed"], wh)
    expected = kpis_over_time(spark, Layers(spark, inputs=inputs).gold)
    assert table_rows(got) == table_rows(expected)


def test_nightly_rerun_is_idempotent(spark, inputs, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "nightly"))
    first = {r.stage: (r.status, r.rows_written) for r in jobs.nightly_refresh(spark, inputs, wh).collect()}
    state = bronze_state(wh)
    second = {r.stage: (r.status, r.rows_written) for r in jobs.nightly_refresh(spark, inputs, wh).collect()}
    assert first == second and set(first) == {"ingest", "silver", "gold", "marts"}
    assert bronze_state(wh) == state
    if first["silver"][0] == "failed":
        assert first["gold"] == ("skipped", 0) and first["marts"] == ("skipped", 0)


def made_up_page(date, seq, job, city, benefits="[]"):
    body = (f'{{"data": [{{"jobId": {job}, "jobTitle": "t", "benefits": {benefits}, '
            f'"workingLocations": [{{"workingLocationId": {seq}, "cityName": "{city}"}}]}}]}}')
    return date, seq, 1, body


def test_late_pages_reruns_and_city_ids(spark, inputs, tmp_path):
    """Invented pages: late ones reopen their date, and city ids never repeat."""
    import datetime as dt

    wh = Warehouse(spark, str(tmp_path / "late"))
    one, two = dt.date(2025, 7, 1), dt.date(2025, 7, 2)
    benefit = '[{"benefitId": 5, "benefitName": "b", "benefitValue": "v"}]'

    def run(pages, rerun=None):
        frame = spark.createDataFrame(pages, "load_date date, page_seq long, group_id long, body string")
        done = jobs.ingest(spark, {**inputs, "search_pages": frame}, wh, rerun=rerun)
        cities = wh.read("city_register").collect()
        assert len({r.city_id for r in cities}) == len({r.city_name for r in cities}) == len(cities)
        return {r.load_date for r in done.collect()}

    pages = [made_up_page(one, 1, 11, "Newtown A", benefit), made_up_page(two, 2, 12, "Newtown B")]
    assert run(pages) == {one, two}
    assert wh.bronze("job_benefits").count() == 1
    assert run(pages) == set()
    assert run([*pages, made_up_page(one, 3, 13, "Newtown C")]) == {one}
    assert {r.job_id for r in wh.bronze("job_postings").collect()} == {"11", "12", "13"}
    # The date comes again without its benefits.
    assert run([made_up_page(one, 1, 11, "Newtown A"), *pages[1:]], rerun=one) == {one}
    assert wh.bronze("job_benefits").count() == 0


def test_numbers_are_consecutive_and_distinct(spark):
    from hiringlake.operators.numbering import sequence_numbers

    rows = spark.range(100_000).select(F.xxhash64("id").alias("k"), F.concat(F.lit("name "), "id").alias("name"))
    numbered = sequence_numbers(rows, ["k"], start=5, num_partitions=7).select("name", "seq_no")
    found = numbered.agg(F.count_distinct("seq_no"), F.min("seq_no"), F.max("seq_no"), F.count_distinct("name")).first()
    assert tuple(found) == (100_000, 5, 100_004, 100_000)
