import os
import tempfile

import pytest
from pyspark.sql import functions as F

from loomix.plans import stream_jobs as sj
from loomix.streaming import jobs
from loomix.streaming.landed_log import read_log
from loomix.streaming.sinks import compact_changelog, read_batches, read_last_batch
from tests.oracle import assert_same, duck, rows


@pytest.mark.parametrize("job", [sj.stream_running_word_count, sj.stream_snapshots_to_files])
def test_running_totals_equal_batch_counts(spark, odd, job):
    assert_same(rows(job(spark, odd)), duck(odd, sj.STREAM_WORDS_SQL))


@pytest.mark.parametrize("job,sql", [
    (sj.stream_tumbling_word_count, sj.STREAM_TUMBLING_WORD_COUNT_SQL),
    (sj.stream_sliding_word_count, sj.STREAM_SLIDING_WORD_COUNT_SQL),
    (sj.stream_window_top5, sj.STREAM_WINDOW_TOP5_SQL),
    (sj.stream_window_records, sj.STREAM_WINDOW_RECORDS_SQL),
    (sj.log_consumer_with_offsets, sj.LOG_CONSUMER_WITH_OFFSETS_SQL),
], ids=["tumbling", "sliding", "top5", "window_records", "consumer"])
def test_windowed_streams_match_sql(spark, sf001, job, sql):
    assert_same(rows(job(spark, sf001)), duck(sf001, sql))


def test_json_messages_hold_every_window_count(spark, sf001):
    got = sj.stream_window_json_messages(spark, sf001)
    assert got.where(F.col("key").isNotNull()).count() == 0
    pairs = got.select("window_start", F.explode(F.from_json("payload", "array<map<string,bigint>>")).alias("m")) \
               .select("window_start", F.explode("m").alias("word", "cnt"))
    want = duck(sf001, sj.STREAM_WORDS_SQL.replace("SELECT word,", "SELECT ws, word,")
                .replace("SELECT unnest(string_split(value, ' ')) AS word FROM stream_records",
                         "SELECT date_trunc('second', ts) AS ws, unnest(string_split(value, ' ')) AS word FROM stream_records")
                .replace("GROUP BY word", "GROUP BY ws, word"))
    assert_same(rows(pairs), want)


def test_ledger_covers_every_offset_once(spark, sf001):
    ledger = rows(sj.stream_offset_ledger(spark, sf001))
    bounds = {(t, p): (a, b) for t, p, a, b in duck(sf001, sj.STREAM_OFFSET_BOUNDS_OF_LEDGER_SQL)}
    got: dict = {}
    for _, t, p, a, b in sorted(ledger):
        got.setdefault((t, p), []).append((a, b))
    for key, ranges in got.items():
        assert all(x[1] <= y[0] for x, y in zip(ranges, ranges[1:]))
        assert (ranges[0][0], ranges[-1][1]) == bounds[key]
    assert set(got) == set(bounds)


@pytest.mark.parametrize("job", [sj.stream_batch_word_count, sj.stream_batch_event_count,
                                 sj.stream_bucket_count, sj.stream_preview])
def test_per_batch_outputs_add_up(spark, sf001, job):
    out = job(spark, sf001)
    total = spark.read.parquet(f"{sf001}/stream_records.parquet").count()
    if job is sj.stream_batch_event_count:
        assert out.agg(F.sum("n")).first()[0] == total
    elif job is sj.stream_bucket_count:
        assert out.agg(F.sum("n")).first()[0] == total and out.where("bucket < 0 or bucket > 9").count() == 0
    elif job is sj.stream_preview:
        assert 0 < out.groupBy("batch_id").count().agg(F.max("count")).first()[0] <= 10
    else:
        assert out.count() > 0


SCHEMA = "topic string, partition int, offset bigint, key string, value string, ts timestamp"


def _drop(spark, src, rows_, name):
    spark.createDataFrame(rows_, SCHEMA).coalesce(1).write.parquet(os.path.join(src, name))


def test_running_count_resumes_from_checkpoint(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 3, 1)
    work = tempfile.mkdtemp(prefix="resume-")
    src, out, ck = (os.path.join(work, n) for n in ("src", "out", "ck"))
    os.makedirs(src)
    _drop(spark, src, [("t", 0, 1, None, "a b a", t0)], "f1")
    schema = spark.read.parquet(os.path.join(src, "f1")).schema
    stream = lambda: spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
    jobs.run(jobs.running_word_count(stream(), out, ck))
    assert dict(rows(read_last_batch(spark, out))) == {"a": 2, "b": 1}
    _drop(spark, src, [("t", 0, 2, None, "b c", t0), ("t", 0, 2, None, "b c", t0)], "f2")
    jobs.run(jobs.running_word_count(stream(), out, ck))
    assert dict(rows(read_last_batch(spark, out))) == {"a": 2, "b": 3, "c": 2}


def test_late_record_updates_its_window(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 3, 1, 0, 0, 0)
    work = tempfile.mkdtemp(prefix="late-")
    src, changes, ck = (os.path.join(work, n) for n in ("src", "changes", "ck"))
    os.makedirs(src)
    _drop(spark, src, [("t", 0, 1, None, "a-b", t0), ("t", 0, 2, None, "a", t0 + dt.timedelta(days=2))], "f1")
    schema = spark.read.parquet(os.path.join(src, "f1")).schema
    stream = lambda: spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
    from loomix.functions.text import space_hyphen_tokens
    jobs.run(jobs.windowed_word_count(stream(), changes, ck, "5 seconds", tokenizer=space_hyphen_tokens))
    _drop(spark, src, [("t", 0, 3, None, "a", t0 + dt.timedelta(seconds=1))], "f2")  # two days late
    jobs.run(jobs.windowed_word_count(stream(), changes, ck, "5 seconds", tokenizer=space_hyphen_tokens))
    got = {(r.window_start, r.word): r.cnt for r in compact_changelog(read_batches(spark, changes), jobs.WINDOW_KEY).collect()}
    assert got == {(t0, "a"): 2, (t0, "b"): 1, (t0 + dt.timedelta(days=2), "a"): 1}


def test_top_k_and_messages_stay_exact_across_batches(spark):
    """A later batch lifts a word into a window's top 2 and changes its message; both match a recount."""
    import datetime as dt
    import json
    t0 = dt.datetime(2026, 3, 1, 0, 0, 0)
    work = tempfile.mkdtemp(prefix="board-")
    src, top, msg, ck1, ck2 = (os.path.join(work, n) for n in ("src", "top", "msg", "ck1", "ck2"))
    os.makedirs(src)
    first = [("t", 0, 1, None, "a a a b b c", t0), ("t", 0, 2, None, "d", t0 + dt.timedelta(seconds=7))]
    second = [("t", 0, 3, None, "c c c", t0 + dt.timedelta(seconds=1)), ("t", 0, 4, None, "e", t0)]
    _drop(spark, src, first, "f1")
    schema = spark.read.parquet(os.path.join(src, "f1")).schema
    stream = lambda: spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)

    def run_both():
        jobs.run(jobs.windowed_word_count(stream(), None, ck1, "5 seconds", top_root=top, top_k=2))
        jobs.run(jobs.windowed_word_count(stream(), None, ck2, "5 seconds", message_root=msg))

    run_both()
    _drop(spark, src, second, "f2")
    run_both()
    board = jobs.latest_per_window(read_log(spark, top, jobs.TOP)).drop("day")
    got = sorted((r.window_start, r.rank, r.word, r.cnt) for r in board.collect())
    assert got == [(t0, 1, "c", 4), (t0, 2, "a", 3), (t0 + dt.timedelta(seconds=5), 1, "d", 1)]
    messages = jobs.latest_per_window(read_log(spark, msg, jobs.MESSAGES)).drop("day").collect()
    by_window = {r.window_start: {k: v for m in json.loads(r.payload) for k, v in m.items()} for r in messages}
    assert by_window == {t0: {"a": 3, "b": 2, "c": 4, "e": 1}, t0 + dt.timedelta(seconds=5): {"d": 1}}
    assert all(r.key is None for r in messages)


def test_consumer_resumes_without_gaps_and_saves_next_offsets(spark):
    import datetime as dt
    from loomix.operators.offsets import start_positions
    t0 = dt.datetime(2026, 3, 1)
    work = tempfile.mkdtemp(prefix="consumer-")
    src, out, ck = (os.path.join(work, n) for n in ("src", "out", "ck"))
    os.makedirs(src)
    # partition 0 has a saved offset (5); partition 1 has none, so it starts at the end of the log
    first = [("t", p, o, None, f"v{o}", t0 + dt.timedelta(seconds=o)) for p in (0, 1) for o in range(0, 10)]
    second = [("t", p, o, None, f"v{o}", t0 + dt.timedelta(seconds=o)) for p in (0, 1) for o in range(10, 20)]
    _drop(spark, src, first, "f1")
    saved = spark.createDataFrame([("t", 0, 5)], "topic string, partition int, offset bigint")
    # start positions come from the records present at the first start
    starts = start_positions(spark.read.option("recursiveFileLookup", "true").parquet(src), saved)
    schema = spark.read.parquet(os.path.join(src, "f1")).schema
    stream = lambda: spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
    jobs.run(jobs.resumed_consumer(stream(), starts, out, ck))
    _drop(spark, src, second, "f2")
    jobs.run(jobs.resumed_consumer(stream(), starts, out, ck))
    got = read_batches(spark, os.path.join(out, "records")).collect()
    consumed = sorted(r.offset for r in got if r.partition == 0)
    assert consumed == list(range(5, 20))
    assert sorted(r.offset for r in got if r.partition == 1) == list(range(10, 20))
    saved_now = sorted(tuple(r) for r in jobs.saved_offsets(spark, os.path.join(out, "saved_offsets")).collect())
    assert saved_now == [("t", 0, 20), ("t", 1, 20)]
    consumed = [r for r in got]
    windows = read_batches(spark, os.path.join(out, "windows"))
    assert windows.count() == 2 * len(consumed)


def test_ledger_ranges_rise_without_overlap_over_batches(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 3, 1)
    work = tempfile.mkdtemp(prefix="ledger-")
    src, out, ck = (os.path.join(work, n) for n in ("src", "out", "ck"))
    os.makedirs(src)
    for i in range(3):  # three files of increasing offsets in two partitions, one file per batch
        _drop(spark, src, [("t", p, o, None, "x", t0) for p in (0, 1) for o in range(10 * i, 10 * i + 10) if o % 3],
              f"f{i}")
    schema = spark.read.parquet(os.path.join(src, "f0")).schema
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true") \
                  .option("maxFilesPerTrigger", "1").parquet(src)
    jobs.run(jobs.offset_ledger(stream, out, ck))
    ledger = sorted(tuple(r) for r in read_batches(spark, out).select(
        "topic", "partition", "batch_id", "from_offset", "until_offset").collect())
    assert len({r[2] for r in ledger}) == 3
    for p in (0, 1):
        ranges = [(a, b) for t, q, _, a, b in ledger if q == p]
        assert all(x[1] <= y[0] for x, y in zip(ranges, ranges[1:]))
        offsets = [o for o in range(30) if o % 3]
        assert all(sum(a <= o < b for a, b in ranges) == 1 for o in offsets)
        assert (ranges[0][0], ranges[-1][1]) == (min(offsets), max(offsets) + 1)


def test_running_totals_as_changes_compact_to_the_same_totals(spark):
    import datetime as dt
    from loomix.streaming.sinks import compact_changelog
    t0 = dt.datetime(2026, 3, 1)
    work = tempfile.mkdtemp(prefix="changes-")
    src, out, ck = (os.path.join(work, n) for n in ("src", "out", "ck"))
    os.makedirs(src)
    _drop(spark, src, [("t", 0, 1, None, "a b a", t0)], "f1")
    schema = spark.read.parquet(os.path.join(src, "f1")).schema
    stream = lambda: spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
    jobs.run(jobs.running_word_count(stream(), out, ck, changes_only=True))
    _drop(spark, src, [("t", 0, 2, None, "b c", t0)], "f2")
    jobs.run(jobs.running_word_count(stream(), out, ck, changes_only=True))
    assert dict(rows(compact_changelog(read_batches(spark, out), ["word"]))) == {"a": 2, "b": 2, "c": 1}
    assert read_batches(spark, out).where("batch_id = 1").count() == 2  # only b and c changed


def test_registered_consumer_goes_on_from_where_it_stopped(spark, tmp_path):
    import datetime as dt
    folder, root, t0 = str(tmp_path), str(tmp_path / "job"), dt.datetime(2026, 3, 1)
    table = os.path.join(folder, "stream_records.parquet")
    spark.createDataFrame([("t", 0, 5, t0)], "topic string, partition int, offset bigint, saved_at timestamp") \
        .write.parquet(os.path.join(folder, "saved_offsets.parquet"))
    deliver = lambda offsets: spark.createDataFrame([("t", p, o, None, "v", t0) for p in (0, 1) for o in offsets], SCHEMA) \
        .coalesce(1).write.mode("append").parquet(table)
    consumed = lambda: sorted((r.partition, r.offset) for r in sj.log_consumer_with_offsets(spark, folder, root=root).collect())
    deliver(range(10))
    assert consumed() == [(0, o) for o in range(5, 10)]
    deliver(range(10, 13))
    assert consumed() == [(0, o) for o in range(5, 13)] + [(1, o) for o in range(10, 13)]


def shuffled_rows(plan):
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return shuffled_rows(plan.executedPlan())
    if name.endswith("QueryStage"):
        return shuffled_rows(plan.plan())
    children = plan.children()
    own = plan.metrics().apply("shuffleRecordsWritten").value() if name == "Exchange" else 0
    return own + sum(shuffled_rows(children.apply(i)) for i in range(children.size()))


def test_panes_are_not_shuffled_once_for_each_window(spark):
    from loomix.streaming.transforms import panes_to_windows

    panes = spark.range(-50, 50).selectExpr("timestamp_seconds(id * 2000) AS window_start", "'w' AS word", "id + 60 AS cnt")
    windows = panes_to_windows(panes, "120 seconds", "10 seconds")
    got = sorted((int(r.window_start.timestamp()), int(r.window_end.timestamp()), r.word, r.cnt) for r in windows.collect())
    assert got == [(i * 2000 - 10 * k, i * 2000 - 10 * k + 120, "w", i + 60) for i in range(-50, 50) for k in range(11, -1, -1)]
    assert 0 < shuffled_rows(windows._jdf.queryExecution().executedPlan()) <= 200


def test_panes_are_sorted_once_and_shared_by_tasks(spark):
    """Nulls are left out of sums, repeated panes are added, and a word without a text is a word of its own."""
    from loomix.streaming.transforms import panes_to_windows

    panes = [(at, word, n) for word in ("a", "b", None) for at, n in ((-7, 4), (0, 1), (0, 2), (1, None), (3, 5), (31, 7), (33, None), (50, 0))]
    table = spark.createDataFrame(panes, "at bigint, word string, cnt bigint").selectExpr("timestamp_seconds(at * 10) AS window_start", "word", "cnt")
    windows = panes_to_windows(table, "30 seconds", "10 seconds", tasks=5)
    want = {}
    for at, word, n in panes:
        for start in range(at - 2, at + 1):
            want.setdefault((start * 10, start * 10 + 30, word), []).append(n)
    want = {key: sum(n for n in ns if n is not None) if any(n is not None for n in ns) else None for key, ns in want.items()}
    got = windows.collect()
    assert {(int(r.window_start.timestamp()), int(r.window_end.timestamp()), r.word): r.cnt for r in got} == want and len(got) == len(want)
    plan = windows._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" not in plan and windows.rdd.getNumPartitions() == 5


def test_top_words_are_ranked_once_for_each_batch(spark, tmp_path, monkeypatch):
    import datetime as dt
    made, rank, t0 = spark.sparkContext.accumulator(0), jobs.window_top_k, dt.datetime(2026, 3, 1)
    table, top, ck = (str(tmp_path / name) for name in ("records", "top", "checkpoint"))

    def counted(ts):
        made.add(1)
        return ts

    seen = F.udf(counted, "timestamp").asNondeterministic()
    monkeypatch.setattr(jobs, "window_top_k", lambda counts, k: rank(counts, k).withColumn("window_start", seen("window_start")))
    for offset, value in enumerate(["a b a", "b b c", None]):
        spark.createDataFrame([("t", 0, offset, None, value, t0)], SCHEMA).coalesce(1).write.mode("append").parquet(table)
        jobs.run(jobs.windowed_word_count(spark.readStream.schema(SCHEMA).parquet(table), None, ck, "5 seconds", top_root=top))
    published = sorted((r.batch_id, r.rank, r.word, r.cnt) for r in read_log(spark, top, jobs.TOP).collect())
    assert published == [(0, 1, "a", 2), (0, 2, "b", 1), (1, 1, "b", 3), (1, 2, "a", 2), (1, 3, "c", 1)]
    assert made.value == len(published)


def test_messages_are_kept_up_without_state(spark, tmp_path):
    import datetime as dt
    import json
    table, msg, ck, t0 = str(tmp_path / "records"), str(tmp_path / "messages"), str(tmp_path / "checkpoint"), dt.datetime(2026, 3, 1)
    for offset, value in enumerate(["a b a", "b c", ""]):
        spark.createDataFrame([("t", 0, offset, None, value, t0)], SCHEMA).coalesce(1).write.mode("append").parquet(table)
        jobs.run(jobs.windowed_word_count(spark.readStream.schema(SCHEMA).parquet(table), None, ck, "1 second", message_root=msg))
    published = {r.batch_id: {k: n for m in json.loads(r.payload) for k, n in m.items()} for r in read_log(spark, msg, jobs.MESSAGES).collect()}
    assert published == {0: {"a": 2, "b": 1}, 1: {"a": 2, "b": 2, "c": 1}}
    assert not os.path.exists(os.path.join(ck, "state"))


@pytest.mark.parametrize("job", [sj.stream_tumbling_word_count, sj.stream_window_top5, sj.stream_window_top5_changes])
def test_tasks_of_window_counts_dont_grow_with_the_table(spark, tmp_path, monkeypatch, job):
    import datetime as dt
    t0, root = dt.datetime(2026, 3, 1), str(tmp_path / "job")
    table = str(tmp_path / "stream_records.parquet")
    spark.createDataFrame([("t", 0, i, None, "a b", t0 + dt.timedelta(seconds=i)) for i in range(100)], SCHEMA).coalesce(1).write.parquet(table)
    size = sum(f.stat().st_size for f in os.scandir(table) if f.name.startswith("part-"))
    monkeypatch.setattr("loomix.session.TASK_BYTES", size // 12 + 1)
    monkeypatch.setattr(sj, "new_folder", lambda *_: root)
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.files.maxPartitionBytes")
    assert job(spark, str(tmp_path)).agg(F.sum("cnt")).first()[0] == 200
    assert sum(name.isdigit() for name in os.listdir(os.path.join(root, "checkpoint", "state", "0"))) == 12
    assert (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.files.maxPartitionBytes")) == before


@pytest.mark.parametrize("job", [sj.stream_tumbling_word_count, sj.stream_window_top5])
def test_words_of_one_row_group_are_counted_by_many_tasks(spark, tmp_path, monkeypatch, job):
    import datetime as dt
    t0, table = dt.datetime(2026, 3, 1), str(tmp_path / "stream_records.parquet")
    spark.createDataFrame([("t", 0, i, None, "a b", t0 + dt.timedelta(seconds=i)) for i in range(400)], SCHEMA).coalesce(1).write.parquet(table)
    # each record has one word, the number of the task that splits it
    monkeypatch.setattr(sj, "space_hyphen_tokens", lambda _: F.array(F.spark_partition_id().cast("string")))
    records = {r["word"]: r["n"] for r in job(spark, str(tmp_path)).groupBy("word").agg(F.sum("cnt").alias("n")).collect()}
    assert sum(records.values()) == 400
    assert len(records) == int(spark.conf.get("spark.sql.shuffle.partitions")) and max(records.values()) < 100
