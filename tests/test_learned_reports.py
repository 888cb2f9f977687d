import math
import random

from pyspark.ml import PipelineModel
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from loomix.ml.metrics import f_measure_by_threshold
from loomix.ml.models import recommend_unrated, recommender
from loomix.ml.word_vectors import deal_texts, word_vectors
from loomix.plans import doc_jobs, point_jobs, rating_jobs


def test_recommendations_equal_scoring_every_unrated_movie(spark):
    # movies 100 to 139 have equal ratings by one user, so their scores tie; user 1 rated nearly all movies
    ratings = [(u, m, float(1 + (u * m) % 5)) for u in range(2, 12) for m in range(30) if (u + m) % 3]
    ratings += [(1, m, 3.0) for m in range(28)] + [(99, m, 5.0) for m in range(100, 140)]
    ratings = spark.createDataFrame(ratings, "user_id int, movie_id int, rating float")
    model = recommender(spark).fit(ratings)
    got = {}
    for r in recommend_unrated(model, ratings, 3).orderBy("user_id", "rank").collect():
        got.setdefault(r.user_id, []).append((r.rank, r.movie_id))
    pairs = ratings.select("user_id").distinct().crossJoin(ratings.select("movie_id").distinct())
    unrated = model.transform(pairs.join(ratings, ["user_id", "movie_id"], "left_anti"))
    want = {}
    for r in sorted(unrated.collect(), key=lambda r: (r.user_id, -round(r.prediction, 5), r.movie_id)):
        want.setdefault(r.user_id, []).append((len(want.get(r.user_id, [])) + 1, r.movie_id))
    assert got == {u: movies[:3] for u, movies in want.items()}


def test_recommender_is_kept(spark, sf001, tmp_path):
    keep = str(tmp_path / "model")
    out = rating_jobs.movie_recommendations(spark, sf001, keep=keep)
    assert out.groupBy("user_id").count().where("count != 10").isEmpty()
    assert ALSModel.load(keep).rank == 10


def test_f_measure_of_each_threshold(spark):
    rows = [(0.9, True), (0.9, False), (0.5, True), (0.50001, True), (0.1, False)]
    got = f_measure_by_threshold(spark.createDataFrame(rows, "s double, y boolean"), "s", F.col("y"))
    assert [tuple(r) for r in got.orderBy(F.desc("threshold")).collect()] == [
        (0.9, 1, 1, 2, 0.4, False), (0.50001, 2, 1, 1, 4 / 6, False), (0.5, 3, 1, 0, 6 / 7, True), (0.1, 3, 2, 0, 0.75, False)]


def test_threshold_report_of_the_model(spark, sf001):
    best = point_jobs.logistic_threshold_report(spark, sf001).where("best").collect()
    assert len(best) == 1 and best[0].f_measure >= 0.8


def test_tuned_classifier_is_kept(spark, sf001, tmp_path):
    keep = str(tmp_path / "model")
    rows = doc_jobs.text_classifier_tuning(spark, sf001, keep=keep).collect()
    chosen = [r for r in rows if r.selected]
    assert len(rows) == 4 and len(chosen) == 1 and chosen[0].mean_auc == max(r.mean_auc for r in rows) <= 1
    assert PipelineModel.load(keep).stages[0].getNumFeatures() == chosen[0].buckets


def test_words_in_the_same_company_end_up_close(spark):
    rng = random.Random(7)
    topics = [[f"{t}{i}" for i in range(8)] for t in "abcd"]  # words of a topic only stand together
    texts = [[rng.choice(topics[i % 4]) for _ in range(12)] for i in range(600)] + [["alone"], [], ["a0"] * 25_000]
    texts += [texts[0]] * 50
    docs = spark.createDataFrame([(t,) for t in texts], "tokens array<string>")
    vectors = {r.word: r[1:] for r in word_vectors(docs, "tokens", 3, 42, share=5000).collect()}
    assert len(vectors) == 33
    assert vectors == {r.word: r[1:] for r in word_vectors(docs.repartition(7), "tokens", 3, 42, share=5000).collect()}
    unit = {w: [x / math.hypot(*v) for x in v] for w, v in vectors.items()}
    like = lambda a, b: sum(x * y for x, y in zip(unit[a], unit[b], strict=True))
    inside = [like(a, b) for t in topics for a in t for b in t if a < b]
    across = [like(a, b) for t in topics for u in topics if t is not u for a in t for b in u]
    assert sum(inside) / len(inside) > 0.9 and sum(across) / len(across) < 0.6


def test_shares_hold_every_copy_once(spark):
    docs = spark.createDataFrame([(["x", "y"],)] * 100 + [([str(i)],) for i in range(60)] + [(["z"] * 25_000,), ([],)], "tokens array<string>")
    dealt = deal_texts(docs, "tokens", 1000).collect()
    assert sum(r.copies * len(r.tokens) for r in dealt) == 25_260 and max(len(r.tokens) for r in dealt) == 10_000
    assert len({r.share for r in dealt if r.tokens == ["x", "y"]}) == 26
