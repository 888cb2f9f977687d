"""Measurement lines ``f1,f2,f3,f4,label`` (``point_lines``): parsing, label and slot
encodings, chi-square selection, clustering and classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomix.functions.vectors import to_array, to_vector
from loomix.ml.features import category_maps
from loomix.ml.metrics import chi_square_by_slot, f_measure_by_threshold, multiclass_summary
from loomix.ml.models import decision_tree, gaussian_mixture, kmeans_centres, logistic_regression, report, score_logistic
from loomix.operators.ranking import index_by_frequency
from loomix.plans.rating_jobs import with_split
from loomix.sources.lines import numeric_fields, parse_points
from loomix.sources.tables import read_table

POINTS_CTE = """
pf AS (SELECT line, list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')) AS p
       FROM point_lines),
points AS (
  SELECT [p[1]::DOUBLE, p[2]::DOUBLE, p[3]::DOUBLE, p[4]::DOUBLE] AS features, p[5] AS label FROM pf
  WHERE len(p) = 5 AND p[5] <> ''
    AND list_bool_and(list_transform(p[1:4], lambda x: regexp_full_match(x, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')))
)"""

DEFAULT_CENTRES = [(5.0, 3.4, 1.5, 0.2), (5.9, 2.8, 4.3, 1.3), (6.6, 3.0, 5.6, 2.0)]


def points(spark: SparkSession, folder: str) -> DataFrame:
    return parse_points(read_table(spark, folder, "point_lines").select("line"))[0]


def point_lines_parse(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """(features, label) of well-formed lines; see ``point_lines_rejected`` for the rest."""
    return parse_points(read_table(spark, folder, "point_lines").select("line"), strict=strict)[0]


def point_lines_rejected(spark: SparkSession, folder: str) -> DataFrame:
    return parse_points(read_table(spark, folder, "point_lines").select("line"))[1]


POINT_LINES_PARSE_SQL = "WITH" + POINTS_CTE + "\nSELECT features, label FROM points"


def numeric_field_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each line with its numeric-looking comma fields as a vector; nothing fails the job."""
    lines = read_table(spark, folder, "point_lines").select("line")
    return lines.select("line", numeric_fields(F.col("line")).alias("features"))


NUMERIC_FIELD_VECTORS_SQL = """
SELECT line, list_transform(list_filter(list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')),
                                        lambda x: regexp_full_match(x, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')), lambda x: x::DOUBLE) AS features
FROM point_lines
"""


def point_label_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each label with its count and index, most frequent first (ties by label)."""
    return index_by_frequency(points(spark, folder).select("label"), "label").select("label", "n", "idx")


POINT_LABEL_INDEX_SQL = "WITH" + POINTS_CTE + """
SELECT label, count(*)::BIGINT AS n, (row_number() OVER (ORDER BY count(*) DESC, label) - 1)::DOUBLE AS idx
FROM points GROUP BY label"""


def one_hot_point_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid line's label index as an indicator list of k-1 values; the last index is all zeros."""
    p = points(spark, folder).select("label")
    index = index_by_frequency(p, "label")
    k = index.select(F.count(F.lit(1)).cast("int")).scalar()  # number of labels, as a scalar subquery
    idx = F.col("idx").cast("int")
    onehot = F.when(idx < k - 1, F.concat(F.array_repeat(F.lit(0.0), idx), F.array(F.lit(1.0)),
                                          F.array_repeat(F.lit(0.0), k - 2 - idx)))
    onehot = onehot.otherwise(F.array_repeat(F.lit(0.0), F.greatest(k - 1, F.lit(0))))
    return p.join(index.select("label", "idx"), "label").select("label", "idx", onehot.alias("onehot"))


ONE_HOT_POINT_LABELS_SQL = "WITH" + POINTS_CTE + """,
idx AS (SELECT label, (row_number() OVER (ORDER BY count(*) DESC, label) - 1)::DOUBLE AS idx FROM points GROUP BY label),
k AS (SELECT count(*) AS k FROM idx)
SELECT p.label, i.idx, list_transform(range(0, (SELECT k FROM k) - 1), lambda j: CASE WHEN j = i.idx THEN 1.0 ELSE 0.0 END::DOUBLE) AS onehot
FROM points p JOIN idx i ON p.label = i.label"""


def vector_category_maps(spark: SparkSession, folder: str, max_categories: int = 4) -> DataFrame:
    """Slots with at most ``max_categories`` distinct values, with each value's category index."""
    return category_maps(points(spark, folder), "features", max_categories)


VECTOR_CATEGORY_MAPS_SQL = "WITH" + POINTS_CTE + """,
sv AS (SELECT DISTINCT (i - 1)::INTEGER AS slot, features[i] AS value FROM points, range(1, 5) r(i)),
small AS (SELECT slot FROM sv GROUP BY slot HAVING count(*) <= 4)
SELECT slot, value, (row_number() OVER (PARTITION BY slot ORDER BY value <> 0.0, value) - 1)::INTEGER AS idx
FROM sv WHERE slot IN (SELECT slot FROM small)"""


def chi_square_top_feature(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson chi-square test of each slot (as categories) against the label; the most dependent slot is selected."""
    tests = chi_square_by_slot(points(spark, folder))
    best = tests.select(F.min(F.struct("p_value", "slot"))["slot"]).scalar()
    return tests.withColumn("selected", F.col("slot") == best)


def kmeans_cost_fixed(spark: SparkSession, folder: str, centres: list[tuple] | None = None) -> DataFrame:
    """Sum of squared distances from each point to its nearest given centre, and the number of points."""
    centres = centres or DEFAULT_CENTRES
    f = F.col("features")
    dists = [sum(F.pow(F.get(f, j) - F.lit(float(x)), 2) for j, x in enumerate(c)) for c in centres]
    nearest = F.least(*dists) if len(dists) > 1 else dists[0]
    return points(spark, folder).agg(F.sum(nearest).alias("cost"), F.count(F.lit(1)).alias("n_points"))


KMEANS_COST_FIXED_SQL = "WITH" + POINTS_CTE + """
SELECT sum(least(
  list_sum(list_transform(range(1, 5), lambda i: power(features[i] - [5.0, 3.4, 1.5, 0.2][i], 2))),
  list_sum(list_transform(range(1, 5), lambda i: power(features[i] - [5.9, 2.8, 4.3, 1.3][i], 2))),
  list_sum(list_transform(range(1, 5), lambda i: power(features[i] - [6.6, 3.0, 5.6, 2.0][i], 2)))))::DOUBLE AS cost,
  count(*)::BIGINT AS n_points
FROM points"""


def kmeans_points(spark: SparkSession, folder: str, k: int = 3, seed: int = 42) -> DataFrame:
    """Three clusters of the measurements: centre and size of each."""
    return kmeans_centres(points(spark, folder), k=k, seed=seed)


def gaussian_mixture_points(spark: SparkSession, folder: str, k: int = 3, seed: int = 42) -> DataFrame:
    """A three-component Gaussian mixture: weight, mean and covariance of each component."""
    return gaussian_mixture(points(spark, folder), k=k, seed=seed)


def _split(spark: SparkSession, folder: str, test_share: float, seed: int, exclude: list[str] | None = None):
    p = points(spark, folder)
    if exclude:
        p = p.where(~F.col("label").isin(exclude))
    s = with_split(p, test_share, seed)
    return s.where(F.col("split") == "train").drop("split"), s.where(F.col("split") == "test").drop("split")


def decision_tree_points(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Whole job: 70/30 split, multiclass tree on string labels, test predictions as label text."""
    train, test = _split(spark, folder, 0.3, seed)
    preds = decision_tree(train, test, max_categories=4, seed=seed)
    summary = multiclass_summary(preds, "label", "predicted_label").first()
    report(f"decision tree test error {summary['error']:.4f}")
    return preds


def point_classifier_metrics(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Accuracy, error and support-weighted F1 of the tree's test predictions."""
    train, test = _split(spark, folder, 0.3, seed)
    return multiclass_summary(decision_tree(train, test, max_categories=4, seed=seed), "label", "predicted_label")


# The two-class model tells the other two classes apart, which are harder to separate.
DROPPED_CLASS = "kind-a"


def point_logistic_regression(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Whole job: two-class elastic-net logistic regression on a 70/30 split; test rows with predicted label text."""
    train, test = _split(spark, folder, 0.3, seed, exclude=[DROPPED_CLASS])
    return score_logistic(logistic_regression(train), test)


def training_loss_history(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Regularised loss at each iteration of the two-class logistic regression."""
    train, _ = _split(spark, folder, 0.3, seed, exclude=[DROPPED_CLASS])
    history = logistic_regression(train).stages[1].summary.objectiveHistory
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)], "iteration int, loss double")


def logistic_threshold_report(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """F-measure of the two-class logistic regression on its training rows at every threshold, the best one marked."""
    train, _ = _split(spark, folder, 0.3, seed, exclude=[DROPPED_CLASS])
    scored = logistic_regression(train).transform(train.withColumn("_x", to_vector("features")))
    return f_measure_by_threshold(scored.select(F.get(to_array("probability"), 1).alias("score"), "_y"), "score", F.col("_y") == 1.0)
