import datetime as dt
import os
import tempfile

from loomix.plans import stream_jobs as sj
from tests.oracle import assert_same, duck, rows

T0 = dt.datetime(2026, 3, 1)
SCHEMA = "topic string, partition int, offset bigint, key string, value string, ts timestamp"


def _deliver(spark, folder, records):
    spark.createDataFrame(records, SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(folder, "stream_records.parquet"))


def test_landing_and_producer_store_match_sql(spark, odd):
    assert_same(rows(sj.record_log_landing(spark, odd)), duck(odd, sj.RECORD_LOG_LANDING_SQL))
    assert_same(rows(sj.producer_latest_store(spark, odd)), duck(odd, sj.PRODUCER_LATEST_STORE_SQL))


def test_stores_resume_and_ignore_repeats_and_late_records(spark):
    folder = tempfile.mkdtemp(prefix="stores-")
    roots = [os.path.join(folder, n) for n in ("landed", "producers", "feed")]
    first = ("t", 0, 5, "k", "a b", T0 + dt.timedelta(seconds=60))
    late = ("t", 0, 2_000_000, "k", None, T0)
    nameless = ("t", 1, 5, None, "", T0 + dt.timedelta(seconds=61))

    def run():
        return [rows(job(spark, folder, root=root)) for job, root in
                zip((sj.record_log_landing, sj.producer_latest_store, sj.stream_window_top5_changes), roots)]

    _deliver(spark, folder, [first, first])
    landed, store, feed = run()
    assert landed == [first + (T0.date(),)] and store == [("t", "k", first[5], first[5], 0, 5, "a b")]
    _deliver(spark, folder, [first, late, nameless])
    landed, store, later = run()
    assert sorted(landed, key=str) == sorted([r + (T0.date(),) for r in (first, late, nameless)], key=str)
    assert store == [("t", "k", T0, first[5], 0, 5, "a b")]
    window = (first[5], first[5] + dt.timedelta(seconds=5))
    # a record delivered again counts as a new one in the word counts
    assert feed == [(0, *window, 1, "a", 2), (0, *window, 2, "b", 2)]
    assert sorted(later) == feed + [(1, *window, 1, "a", 3), (1, *window, 2, "b", 3)]
