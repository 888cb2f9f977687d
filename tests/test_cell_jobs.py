import pytest

from loomix.operators.cells import apply_deletes, apply_puts, latest_cells, lookup, retain_versions
from loomix.plans import cell_jobs as cj
from tests.oracle import assert_same, duck, rows

CASES = [
    ("cells_from_people", cj.cells_from_people, cj.CELLS_FROM_PEOPLE_SQL),
    ("cell_store_sync", cj.cell_store_sync, cj.CELL_STORE_SYNC_SQL),
    ("cells_lookup", cj.cells_lookup, cj.CELLS_LOOKUP_SQL),
    ("cells_latest_rows", cj.cells_latest_rows, cj.CELLS_LATEST_ROWS_SQL),
    ("city_index_skip_unseen", cj.city_index_skip_unseen, cj.CITY_INDEX_SKIP_UNSEEN_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_cell_jobs_match_sql(spark, sf001, odd, name, job, sql):
    for folder in (sf001, odd):
        assert_same(rows(job(spark, folder)), duck(folder, sql))


PUTS = "row_key string, family string, qualifier string, version bigint, value string, batch_no int"
REQS = "request_id bigint, op string, row_key string, family string, qualifier string"


def test_versions_retention_replacement_and_column_delete(spark):
    puts = spark.createDataFrame(
        [("r", "f", "q", v, f"v{v}", 0) for v in (1, 2, 3, 4)]
        + [("r", "f", "q", 3, "late", 2), ("r", "f", "q", 3, "a", 1), ("r", "f", "q", 2, "x", 1),
           ("r", "f", "q", 2, "y", 1)], PUTS)
    store = retain_versions(apply_puts(puts), 3)
    assert sorted((r.version, r.value) for r in store.collect()) == [(2, "y"), (3, "late"), (4, "v4")]
    reqs = spark.createDataFrame([(1, "delete", "r", "f", "q"), (2, "get", "r", "f", "q")], REQS)
    left = apply_deletes(store, reqs)
    assert sorted(r.version for r in left.collect()) == [2, 3]
    got = lookup(latest_cells(left), reqs).collect()
    assert [(g.request_id, g.version, g.value) for g in got] == [(2, 3, "late")]


def test_row_and_family_deletes(spark):
    puts = spark.createDataFrame(
        [("r1", "a", "x", 1, "1", 0), ("r1", "b", "y", 1, "2", 0), ("r2", "a", "x", 1, "3", 0)], PUTS)
    reqs = spark.createDataFrame(
        [(1, "delete", "r1", "a", None), (2, "delete", "r2", None, "x"), (3, "delete", "nope", None, None)], REQS)
    left = apply_deletes(retain_versions(apply_puts(puts)), reqs).collect()
    assert [(r.row_key, r.family) for r in left] == [("r1", "b")]


def test_upsert_replaces_existing_versions_and_adds_new_ones(spark):
    from loomix.operators.cells import upsert
    store = spark.createDataFrame([("r", "f", "q", 1, "old"), ("r", "f", "q", 2, "keep")],
                                  "row_key string, family string, qualifier string, version bigint, value string")
    puts = spark.createDataFrame([("r", "f", "q", 1, "new", 1), ("r", "f", "q", 3, "a", 1), ("r", "f", "q", 3, "b", 1)], PUTS)
    got = sorted((r.version, r.value) for r in upsert(store, puts).collect())
    assert got == [(1, "new"), (2, "keep"), (3, "b")]


def test_number_range_is_inclusive(spark):
    from loomix.sources.collections import number_range
    got = number_range(spark, 1, 100).agg({"n": "sum"}).first()[0]
    assert got == 5050


def test_cells_from_records_collapse_copies_and_keep_greatest_value(spark):
    from loomix.operators.cells import cells_from_records
    people = spark.createDataFrame([(1, "ann", 30, None), (1, "ann", 30, None), (1, "bea", None, "Oslo"), (None, "x", 1, "y")],
                                   "id bigint, name string, age bigint, city string")
    got = sorted(tuple(r) for r in cells_from_records(people, "id", "base_info", ["name", "age", "city"], 1).collect())
    assert got == [("1", "base_info", "age", 1, "30"), ("1", "base_info", "city", 1, "Oslo"),
                   ("1", "base_info", "name", 1, "bea")]
