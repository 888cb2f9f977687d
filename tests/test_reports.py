"""Visits, latencies, dependencies and profile histories: small made-up rows with known results, and SQL over whole tables."""

import datetime
import json

import pytest

from loomix.plans import access_jobs, cell_jobs, link_jobs
from tests.oracle import assert_same, duck, rows

CASES = [
    (access_jobs.visitor_sessions, access_jobs.VISITOR_SESSIONS_SQL),
    (link_jobs.service_dependency_report, link_jobs.SERVICE_DEPENDENCY_REPORT_SQL),
    (cell_jobs.profile_history, cell_jobs.PROFILE_HISTORY_SQL),
]
MIDNIGHT = 1772323200  # 2026-03-01 00:00 UTC


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_match_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_same(rows(job(spark, folder)), duck(folder, sql))


def log(spark, folder, records):
    lines = [(r if isinstance(r, str) else json.dumps(r),) for r in records]
    spark.createDataFrame(lines, "line string").selectExpr("timestamp'2026-03-01' AS received", "line").write.parquet(str(folder / "access_raw.parquet"))


def test_visits_end_after_the_gap_and_cross_midnight(spark, tmp_path):
    at = lambda s, b="1", ip="a": {"source_ip": ip, "timestamp": MIDNIGHT + s, "body_bytes_sent": b}
    log(spark, tmp_path, [at(-900.5), at(899), at(899, "-"), at(2700), at(2699), at(0, ip=None), at(5, ip="b"), "{}", '{"x": 1} y'])
    found = {(r.source_ip, int(r.session_start.timestamp()) - MIDNIGHT, int(r.session_end.timestamp()) - MIDNIGHT, r.requests, r.bytes)
             for r in access_jobs.visitor_sessions(spark, str(tmp_path)).collect()}
    assert found == {("a", -901, 2700, 5, 4), ("b", 5, 5, 1, 1)}
    apart = access_jobs.visitor_sessions(spark, str(tmp_path), gap=1799).where("source_ip = 'a'").count()
    assert apart == 3


def test_latency_by_path(spark, tmp_path):
    get = lambda t, status="200", path="/a?x=1": {"timestamp": MIDNIGHT, "request": f"GET {path} HTTP/1.1", "status": status, "time_total": t}
    log(spark, tmp_path, [get(i / 2, "503" if i < 3 else "50") for i in range(1, 101)] + [get("NaN", path="/b"), {"timestamp": MIDNIGHT, "request": "GET"}])
    found = {r.path: r for r in access_jobs.path_latency_report(spark, str(tmp_path)).collect()}
    assert set(found) == {"/a", "/b"}
    assert tuple(found["/a"]) == (datetime.date(2026, 3, 1), "/a", 100, 2, 25.0, 47.5, 49.5)
    assert tuple(found["/b"])[2:] == (1, 0, None, None, None)


def test_history_keeps_only_changes(spark, tmp_path):
    puts = [("r", "base_info", "name", 1, "A", 0), ("r", "base_info", "age", 2, " 5", 0), ("r", "base_info", "age", 3, "5", 0),
            ("r", "base_info", "name", 4, "A", 0), ("r", "base_info", "name", 4, "B", 1), ("r", "info", "gender", 5, "x", 0)]
    spark.createDataFrame(puts, "row_key string, family string, qualifier string, version long, value string, batch_no int") \
        .write.parquet(str(tmp_path / "cell_puts.parquet"))
    assert sorted(map(tuple, cell_jobs.profile_history(spark, str(tmp_path)).collect())) == [
        ("r", 1, 2, "A", None, None), ("r", 2, 4, "A", 5, None), ("r", 4, None, "B", 5, None)]


def test_a_day_that_no_calendar_has_is_left_out(spark, tmp_path):
    ask = lambda t: {"timestamp": t, "request": "GET /a HTTP/1.1", "source_ip": "a"}
    log(spark, tmp_path, [ask(MIDNIGHT), ask(MIDNIGHT * 1_000_000), ask("NaN"), ask("Infinity"), ask(-1e300), ask(None)])
    assert [r.requests for r in access_jobs.daily_access_report(spark, str(tmp_path)).collect()] == [1]
    assert [r.requests for r in access_jobs.daily_top_paths(spark, str(tmp_path)).collect()] == [1]
