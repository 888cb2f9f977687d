import os

from loomix.operators.cells import CELL_COLUMNS, apply_puts, retain_versions
from loomix.operators.stored_cells import add_batch, last_batch, merged_cells, read_store
from loomix.plans import cell_jobs
from tests.oracle import assert_same, duck, rows

PUT = "row_key string, family string, qualifier string, version long, value string"


def put(spark, root, batch_no, cells, buckets=8):
    add_batch(spark, root, spark.createDataFrame(cells, PUT), batch_no, versions=2, buckets=buckets)
    return sorted(rows(read_store(spark, root)))


def test_whole_tables_match_sql_and_a_rerun_adds_nothing(spark, sf001, odd, tmp_path):
    for folder in (sf001, odd):
        root = str(tmp_path / os.path.basename(folder))
        want = duck(folder, cell_jobs.CELL_STORE_MERGE_SQL)
        assert_same(rows(cell_jobs.cell_store_merge(spark, folder, root=root)), want)
        lists = os.listdir(os.path.join(root, "lists"))
        assert_same(rows(cell_jobs.cell_store_merge(spark, folder, root=root)), want)
        assert os.listdir(os.path.join(root, "lists")) == lists


def test_batches_replace_add_and_drop_versions(spark, tmp_path):
    root = str(tmp_path)
    assert last_batch(spark, root) is None and rows(read_store(spark, root)) == []
    first = put(spark, root, 0, [("r", "f", "q", 1, "a"), ("r", "f", "q", 2, "b"), ("s", "f", "q", 1, "z"), ("s", "f", "q", 1, "y")])
    assert first == [("r", "f", "q", 1, "a"), ("r", "f", "q", 2, "b"), ("s", "f", "q", 1, "z")]
    batch = [("r", "f", "q", 2, "B"), ("r", "f", "q", 3, "c"), ("r", "f", "p", 1, "")]
    want = [("r", "f", "p", 1, ""), ("r", "f", "q", 2, "B"), ("r", "f", "q", 3, "c"), ("s", "f", "q", 1, "z")]
    assert put(spark, root, 1, batch) == want == put(spark, root, 1, batch)
    assert put(spark, root, 2, []) == want and last_batch(spark, root) == 2


def test_only_touched_buckets_are_written_and_a_broken_batch_is_ignored(spark, tmp_path):
    root, cells = str(tmp_path), [(f"r{i}", "f", "q", 1, "a") for i in range(200)]
    put(spark, root, 0, cells)
    # made up: a batch that stopped after writing its cells, before its list
    spark.createDataFrame([("r1", "f", "q", 9, "lost")], PUT).write.parquet(os.path.join(root, "cells", "1-broken", "bucket=0"))
    assert len(put(spark, root, 1, [("r5", "f", "q", 2, "b")])) == 201
    written = [d for d in os.listdir(os.path.join(root, "cells")) if d.startswith("1-") and d != "1-broken"]
    assert len([d for d in os.listdir(os.path.join(root, "cells", written[0])) if d.startswith("bucket=")]) == 1


def test_cells_that_a_small_batch_does_not_name_are_not_shuffled(spark, tmp_path):
    root, batch = str(tmp_path / "store"), str(tmp_path / "batch")
    put(spark, root, 0, [(f"r{i}", "f", "q", 1, "a") for i in range(200)])
    spark.createDataFrame([("r5", "f", "q", 2, "b")], PUT).write.parquet(batch)
    merged = merged_cells(read_store(spark, root), spark.read.parquet(batch), 3)
    passed_on = merged._jdf.queryExecution().optimizedPlan().children().apply(0)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in passed_on.toString() and "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_many_small_batches_give_the_same_as_all_at_once(spark, tmp_path):
    root = str(tmp_path)
    puts = [(i, (f"r{i * 7 % 5}", "f", f"q{i % 2}", i * 3 % 11, f"v{i}")) for i in range(24)]
    for batch_no in range(8):
        put(spark, root, batch_no, [cell for i, cell in puts if i // 3 == batch_no], buckets=3)
    table = spark.createDataFrame([(*cell, i // 3) for i, cell in puts], PUT + ", batch_no int")
    assert sorted(rows(read_store(spark, root))) == sorted(rows(retain_versions(apply_puts(table), 2).select(*CELL_COLUMNS)))
