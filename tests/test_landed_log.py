import datetime as dt

import pytest

from loomix.streaming import landed_log
from loomix.streaming.jobs import LANDED, RECORD_KEY
from loomix.streaming.landed_log import append_batch, live_files, read_log

T0 = dt.datetime(2026, 3, 1, 23, 0)


def record(offset, hours=0):
    ts = T0 + dt.timedelta(hours=hours)
    return "t", 0, offset, None, f"v{offset}", ts, ts.date()


def add(spark, root, batch_id, records):
    append_batch(spark.createDataFrame(records, LANDED), root, batch_id, LANDED, RECORD_KEY)


def landed(spark, root):
    return sorted(tuple(r) for r in read_log(spark, root, LANDED).collect())


def test_small_files_are_merged_and_each_record_stays_once(spark, tmp_path):
    root, want = str(tmp_path), []
    assert landed(spark, root) == []
    for i in range(11):
        new = [record(2 * i), record(2 * i + 1, hours=2)]
        add(spark, root, i, new + want[-3:] + new[:1])  # some come again
        want += new
        assert landed(spark, root) == sorted(want)
        files = live_files(spark, root)
        assert sum(f["records"] for f in files) == len(want) and max(sum(f["day"] == d for f in files) for d in {r[6] for r in want}) <= 8
    add(spark, root, 10, [record(1000)])  # a batch that comes again is the one that it was
    add(spark, root, 11, [])
    assert landed(spark, root) == sorted(want)


def test_a_stop_in_the_middle_of_a_merge_loses_nothing(spark, tmp_path, monkeypatch):
    root, write = str(tmp_path), landed_log._write
    for i in range(8):
        add(spark, root, i, [record(i)])

    def stops(rows, root, kind, parts):
        files = write(rows, root, kind, parts)
        if kind == "merged":
            raise RuntimeError("stopped")
        return files

    monkeypatch.setattr(landed_log, "_write", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        add(spark, root, 8, [record(8)])
    assert landed(spark, root) == [record(i) for i in range(8)]
    monkeypatch.undo()
    add(spark, root, 8, [record(8)])
    assert landed(spark, root) == [record(i) for i in range(9)] and len(live_files(spark, root)) == 1


def test_full_files_stay_as_they_are(spark, tmp_path):
    root = str(tmp_path)
    for i in range(12):
        append_batch(spark.createDataFrame([record(i)], LANDED), root, i, LANDED, full=10)
    assert len(live_files(spark, root)) == 12 and len(landed(spark, root)) == 12
