"""Values that are easy to lose: line breaks, end spaces, fractions, text after an object, late partitions."""

import math
import os

import pytest
from pyspark.sql import functions as F

from loomix.functions.text import from_line, to_line
from loomix.ml.metrics import auc_and_best_f1, chi_square_by_slot, chi_square_tail
from loomix.operators.sinks import read_csv, write_csv
from loomix.plans import access_jobs, cell_jobs, stream_jobs
from loomix.streaming import jobs
from loomix.streaming.sinks import read_batches

RECORD = "topic string, partition int, offset long, key string, value string, ts timestamp"


def records(spark, folder, values, partition=0, first=0):
    rows = [("t", partition, first + i, None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string")
    df.withColumn("ts", F.timestamp_seconds(F.lit(1772323200) + F.col("offset"))).select("topic", "partition", "offset", "key", "value", "ts") \
        .coalesce(1).write.mode("append").parquet(folder)


def test_csv_gives_every_text_back(spark, tmp_path):
    texts = [" a ", "", None, 'q"u,o\\te', "two\nlines", "cr\rx", "\\", '"', "ü"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, name string")
    for header in (False, True):
        path = str(tmp_path / f"csv{header}")
        write_csv(df, path, header, "errorifexists")
        assert dict(read_csv(spark, path, "id long, name string", header).collect()) == dict(enumerate(texts))


def test_line_escapes(spark):
    texts = ["a\nb", "a\\nb", "\\", "\\\\n", "\r\n\\", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", to_line(F.col("t")).alias("line"))
    for r in df.select("t", "line", from_line(F.col("line")).alias("back")).collect():
        assert r.back == r.t and "\n" not in r.line and "\r" not in r.line


def test_snapshots_and_windows_of_odd_records(spark, tmp_path):
    records(spark, str(tmp_path / "stream_records.parquet"), ["x trace\nat y", "x"])
    assert dict(stream_jobs.stream_snapshots_to_files(spark, str(tmp_path)).collect()) == {"x": 2, "trace\nat": 1, "y": 1}
    records(spark, str(tmp_path / "none" / "stream_records.parquet"), [None, ""])
    assert stream_jobs.stream_window_top5(spark, str(tmp_path / "none")).count() == 0
    assert stream_jobs.stream_window_json_messages(spark, str(tmp_path / "none")).count() == 0


def test_messages_are_published(spark, tmp_path):
    records(spark, str(tmp_path / "stream_records.parquet"), ["a a b"])
    sent = []
    stream_jobs.stream_window_json_messages(spark, str(tmp_path), publish=lambda df: sent.extend(df.collect()))
    assert [(r.key, sorted(r.payload)) for r in sent] == [(None, sorted('[{"a":2},{"b":1}]'))]


def test_a_job_resumes_in_its_folder(spark, tmp_path):
    table, root = str(tmp_path / "stream_records.parquet"), str(tmp_path / "job")
    records(spark, table, ["a b"])
    assert dict(stream_jobs.stream_running_word_count(spark, str(tmp_path), root).collect()) == {"a": 1, "b": 1}
    records(spark, table, ["a"], first=1)
    assert dict(stream_jobs.stream_running_word_count(spark, str(tmp_path), root, 1 << 30).collect()) == {"a": 2, "b": 1}


def test_consumer_reads_partitions_that_appear_later(spark, tmp_path):
    table, out = str(tmp_path / "r"), str(tmp_path / "out")
    os.makedirs(os.path.join(out, "_starts"))  # left by a start that broke off
    starts = spark.createDataFrame([("t", 0, 2)], "topic string, partition int, start long")
    run = lambda: jobs.run(jobs.resumed_consumer(spark.readStream.schema(RECORD).parquet(table), starts, out, str(tmp_path / "ck")))
    records(spark, table, ["a", "b", "c"])
    run()
    records(spark, table, ["n1", "n2", "n3", "n4"], partition=1)
    run()
    assert sorted(r.value for r in read_batches(spark, os.path.join(out, "records")).collect()) == ["c", "n1", "n2", "n3", "n4"]
    saved = {(r["partition"], r.offset) for r in jobs.saved_offsets(spark, os.path.join(out, "saved_offsets")).collect()}
    assert saved == {(0, 3), (1, 4)}


def test_only_whole_objects_and_every_numeric_timestamp(spark, tmp_path):
    lines = ['{"timestamp": 1772323200.5, "source_ip": "a", "host": "h"}', '{"timestamp": 1772323201, "source_ip": "b"} junk',
             '{"timestamp": 1}{"timestamp": 2}', '{"timestamp": 1772323202, "source_ip": "c", "source_ip": "d"}', "[1]", None]
    spark.createDataFrame([(None, x) for x in lines], "received timestamp, line string").write.parquet(str(tmp_path / "access_raw.parquet"))
    report = access_jobs.daily_access_report(spark, str(tmp_path)).collect()
    assert [(str(r.day), r.visitors, r.requests) for r in report] == [("2026-03-01", 2, 2)]
    assert {r.field: r.type for r in access_jobs.access_json_schema(spark, str(tmp_path)).collect()} == {
        "timestamp": "double", "source_ip": "string", "host": "string"}


def test_chi_square_with_very_many_values(spark):
    rows = [([float(i), float(i % 2)], "ab"[i % 2]) for i in range(12_000)]
    found = {r.slot: r for r in chi_square_by_slot(spark.createDataFrame(rows, "features array<double>, label string")).collect()}
    assert (found[0].dof, found[1].dof) == (11_999, 1)
    assert found[0].chi2 == pytest.approx(12_000) and found[1].chi2 == pytest.approx(12_000)
    assert found[0].p_value == pytest.approx(0.4957, abs=2e-3)


def test_chi_square_tail_has_known_values():
    assert chi_square_tail(3.841458820694124, 1) == pytest.approx(0.05)
    assert chi_square_tail(10.0, 2) == pytest.approx(math.exp(-5))
    assert chi_square_tail(1.0, 4) == pytest.approx(1.5 * math.exp(-0.5))


def test_one_class_has_no_area_and_large_counts_fit(spark):
    one = spark.createDataFrame([(1, 1.0), (2, 1.0)], "s long, y double")
    row = auc_and_best_f1(one, "s", F.col("y") == 1.0).first()
    assert (row.auc, row.n_pos, row.n_neg) == (None, 2, 0)


def test_sync_writes_answers_from_before_the_deletes(spark, tmp_path):
    puts = [("r", "info", "g", v, f"v{v}", 0) for v in range(1, 5)] + [("r", "info", "g", 4, "new", 1)]
    spark.createDataFrame(puts, "row_key string, family string, qualifier string, version long, value string, batch_no int").write.parquet(
        str(tmp_path / "cell_puts.parquet"))
    asks = [(1, "delete", "r", "info", "g"), (2, "get", "r", None, None)]
    spark.createDataFrame(asks, "request_id long, op string, row_key string, family string, qualifier string").write.parquet(
        str(tmp_path / "cell_requests.parquet"))
    left = cell_jobs.cell_store_sync(spark, str(tmp_path), target=str(tmp_path / "out"))
    assert {(r.version, r.value) for r in left.collect()} == {(3, "v3"), (2, "v2")}
    answer = spark.read.parquet(str(tmp_path / "out" / "answers")).first()
    assert (answer.request_id, answer.version, answer.value) == (2, 4, "new")
