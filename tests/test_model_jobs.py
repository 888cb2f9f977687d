import math

import pytest

from loomix.plans import doc_jobs as dj
from loomix.plans import point_jobs as ptj
from loomix.plans import rating_jobs as rtj
from tests.oracle import assert_same, duck, rows

CASES = [
    ("rating_lines_parse", rtj.rating_lines_parse, rtj.RATING_LINES_PARSE_SQL, False),
    ("delimited_dynamic_load", rtj.delimited_dynamic_load, rtj.DELIMITED_DYNAMIC_LOAD_SQL, False),
    ("user_rated_movies", rtj.user_rated_movies, rtj.USER_RATED_MOVIES_SQL, False),
    ("movie_mean_baseline_rmse", rtj.movie_mean_baseline_rmse, rtj.MOVIE_MEAN_BASELINE_RMSE_SQL, False),
    ("point_lines_parse", ptj.point_lines_parse, ptj.POINT_LINES_PARSE_SQL, False),
    ("numeric_field_vectors", ptj.numeric_field_vectors, ptj.NUMERIC_FIELD_VECTORS_SQL, False),
    ("point_label_index", ptj.point_label_index, ptj.POINT_LABEL_INDEX_SQL, False),
    ("one_hot_point_labels", ptj.one_hot_point_labels, ptj.ONE_HOT_POINT_LABELS_SQL, False),
    ("vector_category_maps", ptj.vector_category_maps, ptj.VECTOR_CATEGORY_MAPS_SQL, False),
    ("kmeans_cost_fixed", ptj.kmeans_cost_fixed, ptj.KMEANS_COST_FIXED_SQL, False),
    ("text_tokenize", dj.text_tokenize, dj.TEXT_TOKENIZE_SQL, False),
    ("tfidf_terms", dj.tfidf_terms, dj.TFIDF_TERMS_SQL, False),
    ("count_vectorizer_top3", dj.count_vectorizer_top3, dj.COUNT_VECTORIZER_TOP3_SQL, False),
    ("count_vectorizer_fixed", dj.count_vectorizer_fixed, dj.COUNT_VECTORIZER_FIXED_SQL, False),
    ("length_score_auc", dj.length_score_auc, dj.LENGTH_SCORE_AUC_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_model_input_jobs_match_sql(spark, sf001, odd, name, job, sql, ordered):
    for folder in (sf001, odd):
        assert_same(rows(job(spark, folder)), duck(folder, sql), ordered=ordered)


def test_secondary_sort_order(spark, odd):
    got = rows(rtj.secondary_sort_ratings(spark, odd))
    want = duck(odd, rtj.SECONDARY_SORT_RATINGS_SQL)
    assert [(r[1], r[2]) for r in got] == [(r[1], r[2]) for r in want]
    assert sorted(got) == sorted(want)


def _murmur3_32(data: bytes, seed: int = 42) -> int:
    """Plain MurmurHash3 x86 32-bit, written out in Python for the test."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    k = 0
    tail = data[n:]
    for j, b in enumerate(tail):
        k |= b << (8 * j)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_hashing_tf_against_brute_force(spark, odd):
    got = {(r.doc_id, r.bucket): r.tf for r in dj.hashing_tf(spark, odd).collect()}
    want: dict = {}
    for r in dj.text_tokenize(spark, odd).collect():
        for t in r.tokens:
            key = (r.doc_id, _murmur3_32(t.encode("utf-8")) % 2000)
            want[key] = want.get(key, 0) + 1
    assert got == want


def test_split_is_disjoint_repeatable_and_near_share(spark, data_root):
    folder = f"{data_root}/sf0.1"
    a = rtj.ratings_train_test_split(spark, folder)
    n = a.count()
    assert n == rtj.ratings(spark, folder).count() and n >= 10000
    share = a.where("split = 'test'").count() / n
    assert abs(share - 0.2) <= 0.01
    b = rtj.ratings_train_test_split(spark, folder)
    assert a.exceptAll(b).count() == 0


def test_als_models(spark, sf001):
    got = {r.model: r for r in rtj.movie_ratings_als(spark, sf001).collect()}
    assert set(got) == {"explicit", "implicit"}
    for r in got.values():
        assert math.isfinite(r.rmse) and r.rmse >= 0 and r.n_test > 0
    assert got["explicit"].rmse < 5.0


def test_kmeans_laws(spark, sf001):
    res = ptj.kmeans_points(spark, sf001).collect()
    pts = [r.features for r in ptj.points(spark, sf001).collect()]
    assert sorted(r.cluster for r in res) == [0, 1, 2] and sum(r.size for r in res) == len(pts)
    centres = [r.center for r in sorted(res, key=lambda r: r.cluster)]
    nearest = [min(range(3), key=lambda c: sum((p[j] - centres[c][j]) ** 2 for j in range(4))) for p in pts]
    cost = sum(sum((p[j] - centres[c][j]) ** 2 for j in range(4)) for p, c in zip(pts, nearest))
    for c in range(3):
        mine = [p for p, m in zip(pts, nearest) if m == c]
        mean = [sum(p[j] for p in mine) / len(mine) for j in range(4)]
        assert all(abs(mean[j] - centres[c][j]) <= 1e-3 * max(1.0, abs(mean[j])) for j in range(4))
    fixed = ptj.kmeans_cost_fixed(spark, sf001).first().cost
    assert cost <= fixed * 1.01


def test_gaussian_mixture_laws(spark, sf001):
    res = ptj.gaussian_mixture_points(spark, sf001).collect()
    assert abs(sum(r.weight for r in res) - 1) < 1e-9 and all(r.weight > 0 for r in res)
    for r in res:
        cov = r.cov
        assert all(abs(cov[i * 4 + j] - cov[j * 4 + i]) < 1e-9 for i in range(4) for j in range(4))
        assert all(cov[i * 5] > 0 for i in range(4))


def test_decision_tree_and_metrics(spark, sf001):
    preds = ptj.decision_tree_points(spark, sf001)
    labels = {r.label for r in ptj.points(spark, sf001).select("label").distinct().collect()}
    got = preds.collect()
    assert got and all(r.predicted_label in labels for r in got)
    acc = sum(r.label == r.predicted_label for r in got) / len(got)
    m = ptj.point_classifier_metrics(spark, sf001).first()
    assert acc >= 0.85 and abs(m.accuracy - acc) < 1e-12 and abs(m.error - (1 - acc)) < 1e-12
    assert 0 <= m.weighted_f1 <= 1


def test_logistic_regression_and_history(spark, sf001):
    got = ptj.point_logistic_regression(spark, sf001).collect()
    assert got and all(r.predicted_label in ("kind-b", "kind-c") and 0.5 <= r.probability <= 1 for r in got)
    hist = [r.loss for r in ptj.training_loss_history(spark, sf001).orderBy("iteration").collect()]
    assert 1 <= len(hist) <= 11 and all(math.isfinite(x) and x > 0 for x in hist)
    assert all(b <= a * (1 + 1e-9) for a, b in zip(hist, hist[1:]))


def test_text_classifier_scores_unlabelled(spark, sf001):
    got = dj.text_classifier(spark, sf001).collect()
    n_unlabelled = spark.read.parquet(f"{sf001}/labelled_docs.parquet").where("label is null").count()
    assert len(got) == n_unlabelled
    assert all(0 <= r.probability <= 1 and r.prediction == (1.0 if r.probability > 0.5 else 0.0) for r in got)


def test_word2vec_laws(spark, odd):
    a = dj.word2vec_doc_vectors(spark, odd)
    got = {r.doc_id: r.vector for r in a.collect()}
    again = {r.doc_id: r.vector for r in dj.word2vec_doc_vectors(spark, odd).collect()}
    assert got == again
    assert all(len(v) == 3 and all(math.isfinite(x) for x in v) for v in got.values())
    toks = {r.doc_id: tuple(sorted(r.tokens)) for r in dj.text_tokenize(spark, odd).collect()}
    by_bag: dict = {}
    for d, bag in toks.items():
        by_bag.setdefault(bag, set()).add(tuple(got[d]))
    assert all(len(v) == 1 for v in by_bag.values())


def test_chi_square_selects_one_slot(spark, sf001):
    res = ptj.chi_square_top_feature(spark, sf001).collect()
    assert sorted(r.slot for r in res) == [0, 1, 2, 3]
    sel = [r for r in res if r.selected]
    assert len(sel) == 1 and sel[0].p_value == min(r.p_value for r in res)


def _chi2_survival(x: float, dof: int) -> float:
    """Upper tail of the chi-square distribution for integer dof, from its closed forms."""
    if dof % 2 == 0:
        term, total = 1.0, 1.0
        for i in range(1, dof // 2):
            term *= (x / 2) / i
            total += term
        return math.exp(-x / 2) * total
    total = math.erfc(math.sqrt(x / 2))
    term = math.sqrt(2 * x / math.pi) * math.exp(-x / 2)
    for i in range(1, (dof + 1) // 2):
        total += term
        term *= x / (2 * i + 1)
    return total


def test_chi_square_against_brute_force(spark, sf001):
    pts = [(tuple(r.features), r.label) for r in ptj.points(spark, sf001).collect()]
    labels = sorted({lab for _, lab in pts})
    got = {r.slot: r for r in ptj.chi_square_top_feature(spark, sf001).collect()}
    for slot in range(4):
        values = sorted({f[slot] for f, _ in pts})
        table = {(v, lab): 0 for v in values for lab in labels}
        for f, lab in pts:
            table[(f[slot], lab)] += 1
        n = len(pts)
        row = {v: sum(table[(v, lab)] for lab in labels) for v in values}
        col = {lab: sum(table[(v, lab)] for v in values) for lab in labels}
        chi2 = sum((table[(v, lab)] - row[v] * col[lab] / n) ** 2 / (row[v] * col[lab] / n)
                   for v in values for lab in labels)
        dof = (len(values) - 1) * (len(labels) - 1)
        assert got[slot].dof == dof
        assert abs(got[slot].chi2 - chi2) <= 1e-6 * max(1.0, chi2)
        assert abs(got[slot].p_value - _chi2_survival(chi2, dof)) <= 1e-9 + 1e-6 * _chi2_survival(chi2, dof)
