"""Physical-plan checks: the operators the jobs rely on for scale are the ones Spark runs."""

import contextlib
import io

import pytest

from loomix.plans import (
    access_jobs, cell_jobs, doc_jobs, link_jobs, people_jobs, point_jobs, rating_jobs, record_jobs, text_jobs,
)

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "AggregateInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


PURE_JOBS = [
    text_jobs.ranked_word_count, text_jobs.line_frequency, text_jobs.top_words, text_jobs.token_rows,
    people_jobs.person_projection, people_jobs.name_cogroup, people_jobs.group_top10_scores,
    people_jobs.high_score_with_age, people_jobs.high_scorers_semi, link_jobs.host_call_chain,
    link_jobs.host_call_chain_with_targets, link_jobs.traces_with_timeout, record_jobs.offset_start_positions,
    record_jobs.hourly_level_counts, access_jobs.daily_access_report, access_jobs.access_json_schema,
    cell_jobs.cell_store_sync, cell_jobs.cells_lookup, cell_jobs.cells_latest_rows, rating_jobs.user_rated_movies,
    rating_jobs.movie_mean_baseline_rmse, rating_jobs.secondary_sort_ratings, point_jobs.vector_category_maps,
    point_jobs.kmeans_cost_fixed, doc_jobs.hashing_tf, doc_jobs.tfidf_terms, doc_jobs.length_score_auc,
]


@pytest.mark.parametrize("job", PURE_JOBS, ids=[j.__name__ for j in PURE_JOBS])
def test_no_python_in_the_plan(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_counts_are_partial_aggregates(spark, sf001):
    assert "partial_count" in plan(text_jobs.ranked_word_count(spark, sf001))
    assert "partial_min" in plan(link_jobs.first_seen_node_per_host(spark, sf001))
    assert "partial_collect_list" in plan(rating_jobs.user_rated_movies(spark, sf001))


def test_per_group_top_k_is_limited_before_the_shuffle(spark, sf001):
    text = plan(people_jobs.group_top10_scores(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "WindowGroupLimit" in plan(cell_jobs.cell_store(spark, sf001))


def test_global_top_k_is_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan(record_jobs.latest_records_page(spark, sf001))
    assert "TakeOrderedAndProject" in plan(text_jobs.top_words(spark, sf001))


def test_hashed_term_counts_need_no_shuffle(spark, sf001):
    assert "Exchange" not in plan(doc_jobs.hashing_tf(spark, sf001))


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan(link_jobs.traces_with_timeout(spark, sf001))
    assert "EqualTo(kind,timeout)" in text and "ReadSchema: struct<trace_id:string,kind:string>" in text
    assert "ReadSchema: struct<line:string>" in plan(text_jobs.ranked_word_count(spark, sf001))


def test_registered_functions_are_vectorised(spark, sf001):
    from loomix.plans import output_jobs
    text = plan(output_jobs.word_length_count(spark, sf001))
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text


def test_global_row_number_matches_a_single_task_numbering(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from loomix.operators.ranking import global_row_number
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"), (F.col("id") % 13).alias("g"))
    order = [F.col("g").desc(), F.col("v").asc()]
    got = {(r.g, r.v): r.rn for r in global_row_number(df, order, "rn", partitions=7).collect()}
    want = {(r.g, r.v): r.rn for r in df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_indexing_empty_and_all_null_columns(spark):
    from loomix.operators.ranking import index_by_frequency
    empty = spark.createDataFrame([], "label string")
    nulls = spark.createDataFrame([(None,), (None,)], "label string")
    assert index_by_frequency(empty, "label").count() == 0
    assert index_by_frequency(nulls, "label").count() == 0
    ties = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "label string")
    assert [(r.label, r.idx) for r in index_by_frequency(ties, "label").orderBy("idx").collect()] == \
        [("c", 0.0), ("a", 1.0), ("b", 2.0)]
