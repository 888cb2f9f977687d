import pytest

from loomix.plans import access_jobs as aj
from loomix.plans import link_jobs as lj
from loomix.plans import record_jobs as rj
from tests.oracle import assert_same, duck, rows

CASES = [
    ("host_call_chain", lj.host_call_chain, lj.HOST_CALL_CHAIN_SQL, False),
    ("host_call_chain_with_targets", lj.host_call_chain_with_targets, lj.HOST_CALL_CHAIN_WITH_TARGETS_SQL, False),
    ("first_seen_node_per_host", lj.first_seen_node_per_host, lj.FIRST_SEEN_NODE_PER_HOST_SQL, False),
    ("link_ends_union", lj.link_ends_union, lj.LINK_ENDS_UNION_SQL, False),
    ("traces_with_timeout", lj.traces_with_timeout, lj.TRACES_WITH_TIMEOUT_SQL, False),
    ("topic_key_counts", rj.topic_key_counts, rj.TOPIC_KEY_COUNTS_SQL, False),
    ("stream_offset_bounds", rj.stream_offset_bounds, rj.STREAM_OFFSET_BOUNDS_SQL, False),
    ("offset_start_positions", rj.offset_start_positions, rj.OFFSET_START_POSITIONS_SQL, False),
    ("latest_records_page", rj.latest_records_page, rj.LATEST_RECORDS_PAGE_SQL, False),
    ("records_even_offsets", rj.records_even_offsets, rj.RECORDS_EVEN_OFFSETS_SQL, False),
    ("redelivered_records", rj.redelivered_records, rj.REDELIVERED_RECORDS_SQL, False),
    ("hourly_level_counts", rj.hourly_level_counts, rj.HOURLY_LEVEL_COUNTS_SQL, False),
    ("consumer_lag", rj.consumer_lag, rj.CONSUMER_LAG_SQL, False),
    ("daily_top_paths", aj.daily_top_paths, aj.DAILY_TOP_PATHS_SQL, False),
    ("access_host_count", aj.access_host_count, aj.ACCESS_HOST_COUNT_SQL, False),
    ("access_json_schema", aj.access_json_schema, aj.ACCESS_JSON_SCHEMA_SQL, False),
    ("daily_access_report", aj.daily_access_report, aj.DAILY_ACCESS_REPORT_SQL, False),
    ("status_code_lookup", aj.status_code_lookup, aj.STATUS_CODE_LOOKUP_SQL, False),
    ("access_request_split", aj.access_request_split, aj.ACCESS_REQUEST_SPLIT_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_log_jobs_match_sql(spark, sf001, odd, name, job, sql, ordered):
    for folder in (sf001, odd):
        assert_same(rows(job(spark, folder)), duck(folder, sql), ordered=ordered)


def test_call_chain_hand_made(spark):
    from loomix.operators.links import call_chain, call_chain_with_targets
    df = spark.createDataFrame(
        [("t", "A", "B", "call", "n1", 9), ("t", "B", "C", "call", "n2", 10), ("t", "A", "C", "call", "n3", 11),
         ("t", "A", "C", "call", None, 9), ("t", "D", "A", "call", "n9", None)],
        "trace_id string, src_host string, dst_host string, kind string, node string, time bigint")
    assert call_chain(df).collect()[0]["chain"] == ["A:n1", "B:n2"]
    assert call_chain_with_targets(df).collect()[0]["chain"] == ["C:", "B:n2", "A:n3"]  # "11" < "9" as text


def test_daily_report_ignores_session_time_zone(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = rows(aj.daily_access_report(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same(got, duck(sf001, aj.DAILY_ACCESS_REPORT_SQL))


def test_status_is_bound_as_a_value(spark, sf001):
    assert aj.status_code_lookup(spark, sf001, "404' OR '1'='1").count() == 0
    assert aj.status_code_lookup(spark, sf001, "200").count() > 0
