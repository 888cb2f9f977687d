import datetime as dt
import os

import pytest

from loomix.plans import stream_jobs as sj
from loomix.streaming.jobs import _state
from tests.oracle import assert_same, duck, rows

T0 = dt.datetime(2026, 3, 1)
SCHEMA = "topic string, partition int, offset bigint, key string, value string, ts timestamp"


@pytest.mark.parametrize("job,sql", [(sj.stream_producer_sessions, sj.STREAM_PRODUCER_SESSIONS_SQL),
                                     (sj.stream_silent_producers, sj.STREAM_SILENT_PRODUCERS_SQL)], ids=["sessions", "silent"])
def test_streams_match_sql(spark, sf001, odd, job, sql):
    for folder in (odd, sf001):
        assert_same(rows(job(spark, folder)), duck(folder, sql))


def deliver(spark, folder, records):
    """Records as (topic, offset, key, seconds)."""
    made = [(topic, 0, offset, key, "v", T0 + dt.timedelta(seconds=s)) for topic, offset, key, s in records]
    spark.createDataFrame(made, SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(folder, "stream_records.parquet"))


def test_late_records_join_bursts_and_closed_ones_are_forgotten(spark, tmp_path):
    folder, root = str(tmp_path), str(tmp_path / "job")

    def bursts():
        found = sj.stream_producer_sessions(spark, folder, lateness="1 hour", root=root)
        return sorted((r.key, (r.burst_start - T0).total_seconds(), (r.burst_end - T0).total_seconds(), r.records) for r in found.collect())

    deliver(spark, folder, [("a", 1, "k", 0), ("b", 1, "k", 60), ("a", 2, "k", 180), ("a", 2, "k", 180), ("a", 3, None, 90), ("a", 4, "", 5)])
    assert bursts() == [("", 5, 5, 1), ("k", 0, 60, 2), ("k", 180, 180, 1)]
    deliver(spark, folder, [("a", 5, "k", 120), ("a", 2, "k", 180)])
    assert bursts() == [("", 5, 5, 1), ("k", 0, 180, 4)]
    deliver(spark, folder, [("a", 6, "z", 90_000)])
    assert bursts() == [("", 5, 5, 1), ("k", 0, 180, 4), ("z", 90_000, 90_000, 1)]
    assert _state(spark, os.path.join(root, "checkpoint"), "sessionWindow").count() == 1


def test_a_late_answer_counts_and_old_records_are_forgotten(spark, tmp_path):
    folder, root = str(tmp_path), str(tmp_path / "job")

    def silent():
        return sorted(r.offset for r in sj.stream_silent_producers(spark, folder, lateness="1 hour", root=root).collect())

    deliver(spark, folder, [("app-log", 1, "k", 30), ("app-log", 2, "k", 90), ("app-log", 3, "j", 30), ("app-log", 4, None, 30), ("app-log", 1, "k", 30)])
    assert silent() == [1, 2, 3]
    deliver(spark, folder, [("word-feed", 1, "k", 90), ("word-feed", 2, "j", 29)])
    assert silent() == [3]
    deliver(spark, folder, [("app-log", 9, "k", 90_000)])
    assert silent() == [3, 9]
    assert _state(spark, os.path.join(root, "checkpoint"), "symmetricHashJoin", "left-keyWithIndexToValue").count() == 1
