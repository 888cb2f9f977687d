"""Joins by time and the reports made with them: SQL over whole tables, and small made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from loomix.operators.access import visitors_between
from loomix.operators.as_of import count_within, with_last_before
from loomix.plans import access_jobs, link_jobs
from tests.oracle import assert_same, duck, rows

CASES = [
    (access_jobs.access_rollup, access_jobs.ACCESS_ROLLUP_SQL),
    (access_jobs.visit_timeouts, access_jobs.VISIT_TIMEOUTS_SQL),
    (link_jobs.timeout_log_context, link_jobs.TIMEOUT_LOG_CONTEXT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_match_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_same(rows(job(spark, folder)), duck(folder, sql))


def test_last_row_before_each_event(spark):
    rng = random.Random(4)
    log = [(rng.randrange(40) * 10, rng.randrange(3), rng.choice([None, "", "x"])) for _ in range(60)]
    events = [(rng.choice([None, *range(-20, 500)]), i // 2) for i in range(300)]
    found = with_last_before(spark.createDataFrame(events, "at long, id int"), spark.createDataFrame(log, "moment long, tie int, text string"),
                             "at", "moment", ["tie"], "last")
    for at, _, last in found.collect():
        before = [r for r in log if at is not None and r[0] <= at]
        assert (last is None) == (not before) and (last is None or tuple(last)[:2] == max(r[:2] for r in before))
    assert sorted(map(str, (r[:2] for r in found.collect()))) == sorted(map(str, events))
    none = with_last_before(spark.createDataFrame(events, "at long, id int"), spark.createDataFrame([], "moment long, tie int"), "at", "moment", ["tie"], "last")
    assert none.where("last IS NOT NULL").isEmpty() and none.count() == 300


def test_moments_within_intervals(spark):
    rng = random.Random(5)
    intervals = list({(a, a + rng.choice([0, 3, 700]), i % 7) for i, a in enumerate(rng.randrange(-50, 2000) for _ in range(100))})
    moments = [(rng.randrange(-50, 2500), rng.choice("abc")) for _ in range(200)]
    found = count_within(spark.createDataFrame(intervals, "start long, end long, who int"), spark.createDataFrame(moments, "at long, name string"),
                         "start", "end", "at", "name", slice_length=60)
    within = lambda a, b: [name for at, name in moments if a <= at <= b]
    assert sorted(map(tuple, found.collect())) == sorted((a, b, i, len(within(a, b)), len(set(within(a, b)))) for a, b, i in intervals)


def test_reach_is_close_and_needs_no_log_for_other_ranges(spark, sf001, tmp_path):
    store = str(tmp_path / "visitors")
    got = {r.day: r for r in access_jobs.visitor_reach(spark, sf001, store).collect()}
    seen = duck(sf001, f"""SELECT DISTINCT CAST(to_timestamp(CAST(line->>'$.timestamp' AS DOUBLE)) AT TIME ZONE 'UTC' AS DATE), line->>'$.source_ip'
                           FROM access_raw WHERE {access_jobs.VALID} AND line->>'$.source_ip' IS NOT NULL AND line->>'$.timestamp' IS NOT NULL""")
    assert set(got) == {day for day, _ in seen}
    for day, r in got.items():
        for n in (1, 7, 30):
            exact = len({ip for d, ip in seen if 0 <= (day - d).days < n})
            assert abs(r[f"visitors_{n}"] - exact) <= max(1, 0.05 * exact)
    kept = spark.read.parquet(store)
    days = sorted(got)[3:8]
    exact = len({ip for d, ip in seen if days[0] <= d <= days[-1]})
    assert visitors_between(kept, str(days[0]), str(days[-1])).first()[0] == pytest.approx(exact, rel=0.05)
    access_jobs.visitor_reach(spark, sf001, store)  # adds nothing: all days are there
    assert kept.count() == len(got) == spark.read.parquet(store).select(F.count_distinct("day")).first()[0]
    assert spark.read.parquet(store).count() == len(got)
