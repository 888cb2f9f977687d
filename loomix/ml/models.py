"""Model fitting on ``pyspark.ml``.

Fitting is Spark's own distributed optimisation; what comes back to the
driver is only the fitted parameters, whose size is set by the model
(k centres, a few coefficients, a tree), never by the data.
"""

from __future__ import annotations

import os
import sys

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorIndexer
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomix.functions.vectors import to_array, to_vector
from loomix.ml.metrics import rmse
from loomix.operators.ranking import top_k_per_group
from loomix.session import new_folder, work_dir


def report(text: str) -> None:
    """Show a line about a fitted model without touching standard output."""
    sys.stderr.write(text.rstrip() + "\n")


def recommender(spark: SparkSession, implicit: bool = False, seed: int = 42, max_iter: int = 5, reg: float = 0.01) -> ALS:
    """A matrix factorisation of (user_id, movie_id, rating), to be fitted.

    ALS cuts its lineage by checkpointing into the shared work folder.  Rows whose user or
    movie is unseen in training get no prediction and are dropped.
    """
    work_dir(spark)
    # Spark's default is 10 user and 10 item blocks whatever the cluster size; one block per
    # available core keeps every executor busy in each iteration.
    blocks = max(2, spark.sparkContext.defaultParallelism)
    return ALS(userCol="user_id", itemCol="movie_id", ratingCol="rating", maxIter=max_iter, regParam=reg,
               implicitPrefs=implicit, coldStartStrategy="drop", seed=seed, numUserBlocks=blocks, numItemBlocks=blocks)


def als_test_rmse(spark: SparkSession, train: DataFrame, test: DataFrame, keep: str, seed: int = 42) -> DataFrame:
    """(model, rmse, n_test) for an explicit and an implicit factorisation model, each saved as ``keep``/name."""
    out = None
    for name, implicit in (("explicit", False), ("implicit", True)):
        model = recommender(spark, implicit, seed).fit(train)
        model.save(os.path.join(keep, name))
        scored = rmse(model.transform(test), "rating", "prediction")
        row = scored.select(F.lit(name).alias("model"), "rmse", F.col("n").alias("n_test"))
        out = row if out is None else out.unionByName(row)
    return out


def recommend_unrated(model: ALSModel, ratings: DataFrame, k: int) -> DataFrame:
    """(user_id, rank, movie_id, score): each user's k best movies among those they have not rated, ties by movie.

    Spark ranks all movies of a user, rated ones too.  Each pass asks for the n best and keeps
    the users for whom they settle the answer: k unrated movies, the last of them scored above
    the lowest of the n.  The others, who rated many movies or have ties at the end, go on to
    the next pass with four times as many, up to all movies.
    """
    spark = ratings.sparkSession
    path = new_folder(spark, "recommendations")
    seen = ratings.select("user_id", "movie_id").distinct().checkpoint()
    waiting = seen.groupBy("user_id").agg((F.count(F.lit(1)) + k + 1).alias("need"))
    movies = model.itemFactors.count()
    user = Window.partitionBy("user_id")
    schema = "user_id int, rank int, movie_id int, score float"
    n = 4 * k
    while True:
        n = min(n, movies)
        asked = waiting.where(F.col("need") <= n) if n < movies else waiting
        best = model.recommendForUserSubset(asked, n)
        scored = best.select("user_id", F.array_min("recommendations.rating").alias("lowest"), F.inline("recommendations"))
        unseen = scored.join(seen, ["user_id", "movie_id"], "left_anti").withColumnRenamed("rating", "score")
        top = top_k_per_group(unseen, ["user_id"], k, [F.col("score").desc(), F.col("movie_id").asc()])
        if n < movies:
            top = (top.withColumn("found", F.count(F.lit(1)).over(user)).withColumn("last", F.min("score").over(user))
                      .where((F.col("found") == k) & (F.col("last") > F.col("lowest"))))
        top.select("user_id", "rank", "movie_id", "score").write.parquet(os.path.join(path, f"n={n}"))
        if n == movies:
            return spark.read.schema(schema + ", n int").parquet(path).drop("n")
        settled = spark.read.schema(schema).parquet(os.path.join(path, f"n={n}")).where("rank = 1")
        waiting = waiting.join(settled, "user_id", "left_anti")
        n *= 4


def kmeans_centres(points: DataFrame, k: int = 3, seed: int = 42, max_iter: int = 20, tol: float = 1e-4) -> DataFrame:
    """(cluster, center, size): fitted centres and the number of points nearest each."""
    data = points.select(to_vector("features").alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol).fit(data)
    spark = points.sparkSession
    centres = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
                                    "cluster int, center array<double>")
    sizes = model.transform(data).groupBy(F.col("prediction").alias("cluster")).agg(F.count(F.lit(1)).alias("size"))
    return centres.join(sizes, "cluster", "left").fillna(0, ["size"])


def gaussian_mixture(points: DataFrame, k: int = 3, seed: int = 42, max_iter: int = 100, tol: float = 0.01) -> DataFrame:
    """(component, weight, mean, cov) with the covariance matrix flattened row by row."""
    data = points.select(to_vector("features").alias("features"))
    model = GaussianMixture(k=k, seed=seed, maxIter=max_iter, tol=tol).fit(data)
    gauss = model.gaussiansDF.collect()  # k rows
    rows = [(i, float(w), [float(x) for x in g["mean"]], [float(x) for x in g["cov"].toArray().ravel()])
            for i, (w, g) in enumerate(zip(model.weights, gauss))]
    return points.sparkSession.createDataFrame(rows, "component int, weight double, mean array<double>, cov array<double>")


def decision_tree(train: DataFrame, test: DataFrame, max_categories: int = 4, seed: int = 42) -> DataFrame:
    """Fit label indexing, slot categorisation and a classification tree on ``train``;
    return test rows with (features, label, predicted_label)."""
    indexer = StringIndexer(inputCol="label", outputCol="_y").fit(train)
    stages = [
        indexer,
        VectorIndexer(inputCol="_x", outputCol="_xi", maxCategories=max_categories, handleInvalid="keep"),
        DecisionTreeClassifier(featuresCol="_xi", labelCol="_y", seed=seed),
        IndexToString(inputCol="prediction", outputCol="predicted_label", labels=indexer.labels),
    ]
    model = Pipeline(stages=stages).fit(train.withColumn("_x", to_vector("features")))
    report(model.stages[2].toDebugString)
    scored = model.transform(test.withColumn("_x", to_vector("features")))
    return scored.select("features", "label", "predicted_label")


def logistic_regression(train: DataFrame, max_iter: int = 10, reg: float = 0.3, elastic_net: float = 0.8):
    """Fit a binary elastic-net logistic regression on string labels; returns the pipeline model."""
    indexer = StringIndexer(inputCol="label", outputCol="_y").fit(train)
    lr = LogisticRegression(featuresCol="_x", labelCol="_y", maxIter=max_iter, regParam=reg, elasticNetParam=elastic_net)
    stages = [indexer, lr, IndexToString(inputCol="prediction", outputCol="predicted_label", labels=indexer.labels)]
    model = Pipeline(stages=stages).fit(train.withColumn("_x", to_vector("features")))
    fitted = model.stages[1]
    summary = fitted.summary
    best = summary.fMeasureByThreshold.orderBy(F.desc("F-Measure"), F.desc("threshold")).first()
    report(f"coefficients {fitted.coefficients} intercept {fitted.intercept} training area under ROC {summary.areaUnderROC:.4f}")
    report(f"best training F-measure {best['F-Measure']:.4f} at threshold {best['threshold']:.4f}")
    return model


def score_logistic(model, rows: DataFrame) -> DataFrame:
    """(features, label, predicted_label, probability of the predicted label)."""
    scored = model.transform(rows.withColumn("_x", to_vector("features")))
    return scored.select("features", "label", "predicted_label", F.array_max(to_array("probability")).alias("probability"))


def text_pipeline(tokens_col: str, n_features: int = 1000, max_iter: int = 10, reg: float = 0.01) -> Pipeline:
    """Hashed term counts and logistic regression, to be fitted."""
    return Pipeline(stages=[HashingTF(inputCol=tokens_col, outputCol="_x", numFeatures=n_features),
                            LogisticRegression(featuresCol="_x", labelCol="label", maxIter=max_iter, regParam=reg)])


def text_classifier(train: DataFrame, score: DataFrame, tokens_col: str) -> DataFrame:
    """(doc_id, probability of 1.0, prediction) for ``score``, by a text pipeline fitted on ``train``."""
    scored = text_pipeline(tokens_col).fit(train).transform(score)
    p1 = F.get(to_array("probability"), 1)
    return scored.select("doc_id", p1.alias("probability"), F.when(p1 > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def tune_text_classifier(docs: DataFrame, tokens_col: str, keep: str, buckets: tuple[int, ...] = (1000, 2000),
                         regs: tuple[float, ...] = (0.01, 0.3), folds: int = 3, seed: int = 42) -> DataFrame:
    """(buckets, regularisation, mean_auc, selected) by cross-validation over ``docs`` (doc_id, tokens, label).

    A document's fold is a seeded hash of its id, so all candidates share the folds.  Folds
    with one label have no ROC curve and are left out; without any, ``mean_auc`` is null.  The
    selected candidate is fitted on all documents and saved as ``keep``; no documents, no model.
    """
    spark = docs.sparkSession
    fold = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(folds)).cast("int")
    docs = docs.select(tokens_col, "label", fold.alias("fold")).persist()
    try:
        labels = docs.groupBy("fold").agg(F.count_distinct("label").alias("labels")).collect()  # one row a fold
        scored = [r["fold"] for r in labels if r["labels"] == 2] if len(labels) > 1 else []
        area = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC", numBins=0)  # 0: every score counts
        found = []
        for n in buckets:
            for reg in regs:
                aucs = [area.evaluate(text_pipeline(tokens_col, n, reg=reg).fit(docs.where(F.col("fold") != f))
                                      .transform(docs.where(F.col("fold") == f))) for f in scored]
                found.append((n, reg, sum(aucs) / len(aucs) if aucs else None))
        best = max(found, key=lambda c: (c[2] or 0.0, -c[0], c[1]))
        if labels:
            text_pipeline(tokens_col, best[0], reg=best[1]).fit(docs).save(keep)
    finally:
        docs.unpersist()
    return spark.createDataFrame([(*c, c is best) for c in found],
                                 "buckets int, regularisation double, mean_auc double, selected boolean")
