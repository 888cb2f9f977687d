import glob
import os
import tempfile

import pytest

from loomix.plans import access_jobs
from loomix.plans import output_jobs as oj
from tests.oracle import assert_same, duck, rows

CASES = [
    ("text_lines_compact", oj.text_lines_compact, oj.TEXT_LINES_COMPACT_SQL),
    ("person_csv_export", oj.person_csv_export, oj.PEOPLE_SQL),
    ("person_csv_append", oj.person_csv_append, oj.PERSON_CSV_APPEND_SQL),
    ("link_table_refresh", oj.link_table_refresh, oj.LINK_TABLE_REFRESH_SQL),
    ("score_top4_table", oj.score_top4_table, oj.SCORE_TOP4_TABLE_SQL),
    ("word_length_count", oj.word_length_count, oj.WORD_LENGTH_COUNT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_output_jobs_match_sql(spark, odd, name, job, sql):
    assert_same(rows(job(spark, odd)), duck(odd, sql))


def test_compact_writes_exactly_n_files(spark, odd):
    target = os.path.join(tempfile.mkdtemp(prefix="compact-"), "out")
    oj.text_lines_compact(spark, odd, n_files=3, target=target)
    assert len(glob.glob(os.path.join(target, "part-*.parquet"))) == 3


def test_csv_export_refuses_an_existing_folder(spark, odd):
    target = tempfile.mkdtemp(prefix="exists-")
    with pytest.raises(Exception):
        oj.person_csv_export(spark, odd, target=target)
    assert os.listdir(target) == []


def test_csv_append_files_each_have_a_header(spark, odd):
    target = os.path.join(tempfile.mkdtemp(prefix="append-"), "out")
    oj.person_csv_append(spark, odd, target=target)
    files = glob.glob(os.path.join(target, "part-*.csv"))
    assert files and all(open(p).readline().strip() == "id,name,age,city" for p in files)


def test_parquet_ingest_appends_each_run(spark, odd):
    target = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "out")
    once = oj.access_log_parquet_ingest(spark, odd, target=target).count()
    twice = oj.access_log_parquet_ingest(spark, odd, target=target).count()
    assert twice == 2 * once == 2 * rows(access_jobs.access_host_count(spark, odd))[0][0]


def test_table_ingest_by_name_and_append(spark, odd):
    from loomix.operators.catalog import ensure_database
    ensure_database(spark, "ingest_check", tempfile.mkdtemp(prefix="db-"))
    first = oj.access_log_table_ingest(spark, odd, table="ingest_check.access_log")
    assert first.columns == oj.ACCESS_TABLE_COLUMNS and "host_ip_type" not in first.columns
    n = first.count()
    assert oj.access_log_table_ingest(spark, odd, table="ingest_check.access_log").count() == 2 * n


def test_link_refresh_twice_keeps_one_copy(spark, odd):
    from loomix.operators.catalog import ensure_database
    ensure_database(spark, "refresh_check", tempfile.mkdtemp(prefix="db-"))
    a = oj.link_table_refresh(spark, odd, db="refresh_check").count()
    b = oj.link_table_refresh(spark, odd, db="refresh_check").count()
    assert a == b == spark.read.parquet(f"{odd}/link_log.parquet").count()


def test_one_file_is_written_without_a_shuffle(spark, tmp_path):
    lines = spark.range(1000).selectExpr("'f' AS path", "id AS line_no", "concat('line ', id) AS line")
    lines.repartition(5).write.parquet(str(tmp_path / "text_lines.parquet"))
    spark.sparkContext.setJobGroup("compact", "one file")
    try:
        written = oj.text_lines_compact(spark, str(tmp_path), target=str(tmp_path / "out"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    assert {len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup("compact")} == {1}
    assert len(written.inputFiles()) == 1
    assert sorted(written.collect()) == sorted(lines.collect())
