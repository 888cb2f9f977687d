import pytest

from loomix.plans import people_jobs as pj
from tests.oracle import assert_same, duck, rows

CASES = [
    ("person_age_filter", pj.person_age_filter, pj.PERSON_AGE_FILTER_SQL, False),
    ("person_age_counts", pj.person_age_counts, pj.PERSON_AGE_COUNTS_SQL, False),
    ("person_projection", pj.person_projection, pj.PERSON_PROJECTION_SQL, True),
    ("scores_for_names", pj.scores_for_names, pj.SCORES_FOR_NAMES_SQL, False),
    ("score_lines_typed_load", pj.score_lines_typed_load, pj.SCORE_LINES_TYPED_LOAD_SQL, False),
    ("score_text_over_threshold", pj.score_text_over_threshold, pj.SCORE_TEXT_OVER_THRESHOLD_SQL, False),
    ("high_score_with_age", pj.high_score_with_age, pj.HIGH_SCORE_WITH_AGE_SQL, False),
    ("person_score_join", pj.person_score_join, pj.PERSON_SCORE_JOIN_SQL, False),
    ("name_cogroup", pj.name_cogroup, pj.NAME_COGROUP_SQL, False),
    ("high_scorers_semi", pj.high_scorers_semi, pj.HIGH_SCORERS_SEMI_SQL, False),
    ("group_top10_scores", pj.group_top10_scores, pj.GROUP_TOP10_SCORES_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_people_jobs_match_sql(spark, sf001, odd, name, job, sql, ordered):
    for folder in (sf001, odd):
        assert_same(rows(job(spark, folder)), duck(folder, sql), ordered=ordered)


def test_rejected_score_lines_keep_their_text(spark, odd):
    bad = {r[0] for r in pj.score_lines_rejected(spark, odd).collect()}
    good = pj.score_lines_typed_load(spark, odd).count()
    total = spark.read.parquet(f"{odd}/score_lines.parquet").count()
    assert good + pj.score_lines_rejected(spark, odd).count() == total
    assert all(len(b.split()) != 2 or not b.split()[1].lstrip("-").isdigit() for b in bad)


def test_strict_score_load_fails_on_a_bad_line(spark, odd):
    with pytest.raises(Exception):
        pj.score_lines_typed_load(spark, odd, strict=True).collect()


def test_names_with_quotes_and_empty_list(spark, sf001):
    assert pj.scores_for_names(spark, sf001, []).count() == 0
    assert pj.scores_for_names(spark, sf001, ["x' OR '1'='1"]).count() == 0
