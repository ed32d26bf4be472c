"""Listing survival against a plain version over made-up sightings and crawls."""

import datetime as dt
import random

import pytest

from hiringlake.plans.survival import listing_survival

POSTINGS = "load_date date, job_id long, group_job_function_id long"
CRAWLS = "load_date date, group_id long, status string"


def expected_survival(sightings, crawls):
    jobs = {}
    for day, job, group in sorted(sightings, key=lambda s: s[0]):
        first = jobs[job][0] if job in jobs else day
        jobs[job] = first, day, group
    durations = {}
    for first, last, group in jobs.values():
        if group is not None:
            closing = [day for day, g, status in crawls if g == group and day > last and status == "complete"]
            durations.setdefault(group, []).append(((min(closing, default=last) - first).days, bool(closing)))
    out = {}
    for group, found in durations.items():
        share = 1.0
        for days in sorted({0} | {d for d, closed in found if closed}):
            at_risk, closed = sum(d >= days for d, _ in found), sum(c and d == days for d, c in found)
            share *= 1 - closed / at_risk
            out[group, days] = at_risk, closed, pytest.approx(share)
    return out


def test_survival_matches_a_plain_count(spark):
    rng = random.Random(5)
    dates = [dt.date(2025, 3, 1) + dt.timedelta(days=d) for d in (0, 1, 2, 5, 6, 9, 14)]
    crawls = [(day, group, rng.choice(["complete", "complete", "unfinished", "missing"])) for day in dates for group in (1, 2, 3)]
    crawls += [(dates[0], 4, "complete")]
    sightings = []
    for job in range(300):
        start, group = rng.randrange(len(dates)), rng.choice([1, 2, 3, 3, None])
        for day in dates[start:start + rng.randint(1, 4)]:
            if rng.random() < 0.8:
                sightings.append((day, job, group if rng.random() < 0.9 else 2))
    sightings += [(dates[0], 1000, 4)]
    rows = listing_survival(spark.createDataFrame(sightings, POSTINGS), spark.createDataFrame(crawls, CRAWLS)).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in rows} == expected_survival(sightings, crawls)
    assert len({(r[0], r[1]) for r in rows}) == len(rows) > 10


def test_no_postings_give_no_rows(spark):
    assert listing_survival(spark.createDataFrame([], POSTINGS), spark.createDataFrame([], CRAWLS)).count() == 0
