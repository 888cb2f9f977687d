"""Exact evaluation metrics as DataFrame aggregates (no driver-side loops over predictions)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomix.session import work_dir


def rmse(predictions: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: (rmse, n) over rows with a finite prediction."""
    err = (F.col(label).cast("double") - F.col(prediction).cast("double"))
    ok = predictions.where(~F.isnan(F.col(prediction).cast("double")) & F.col(prediction).isNotNull())
    return ok.agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.lit(1)).alias("n"))


def multiclass_summary(predictions: DataFrame, label: str, predicted: str) -> DataFrame:
    """One row: accuracy, error and support-weighted F1 over all labels.

    Each prediction contributes to its true label (support, hit) and to its
    predicted label (predicted count); one grouped sum over the union gives
    every per-label figure without a join, and a global aggregate the means.
    """
    p = predictions.select(F.col(label).alias("y"), F.col(predicted).alias("p"))
    hit = (F.col("y") == F.col("p")).cast("long")
    as_true = p.select(F.col("y").alias("c"), F.lit(1).alias("support"), hit.alias("tp"), F.lit(0).alias("npred"))
    as_pred = p.select(F.col("p").alias("c"), F.lit(0).alias("support"), F.lit(0).cast("long").alias("tp"),
                       F.lit(1).alias("npred"))
    per = as_true.unionByName(as_pred).groupBy("c").agg(
        F.sum("support").alias("support"), F.sum("tp").alias("tp"), F.sum("npred").alias("npred"))
    f1 = F.when(F.col("support") + F.col("npred") > 0, 2 * F.col("tp") / (F.col("support") + F.col("npred"))).otherwise(0.0)
    total = F.sum("support")
    acc = F.sum("tp") / total
    return per.agg(acc.alias("accuracy"), (1 - acc).alias("error"),
                   (F.sum(f1 * F.col("support")) / total).alias("weighted_f1"))


def _tail_sums(per_score: DataFrame, score: str, width: float) -> DataFrame:
    """Add pos_ge and neg_ge: positives and negatives with score >= this score.

    Two-level suffix sums: exact totals per coarse score bucket (a table of
    (range / width) rows), then running sums inside each bucket, so no task
    ever sees more than one bucket of distinct scores.
    """
    b = per_score.withColumn("_b", F.floor(F.col(score) / F.lit(width)))
    per_bucket = b.groupBy("_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    above = Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("_b", F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_cp"),
                                F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_cn"))
    inside = Window.partitionBy("_b").orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, 0)
    return (b.join(carried, "_b")
             .withColumn("pos_ge", F.col("_cp") + F.sum("pos").over(inside))
             .withColumn("neg_ge", F.col("_cn") + F.sum("neg").over(inside))
             .drop("_b", "_cp", "_cn"))


def auc_and_best_f1(df: DataFrame, score: str, positive, bucket_width: float = 1024.0) -> DataFrame:
    """One row: exact ROC AUC (ties count one half; null if all rows are of one class), best F1 over thresholds and the counts.

    Predicting positive when ``score >= t`` for each distinct score t; best
    F1 ties go to the largest threshold.  ``positive`` is a boolean column.
    """
    per_score = df.groupBy(F.col(score).alias("s")).agg(
        F.sum(positive.cast("long")).alias("pos"), F.sum((~positive).cast("long")).alias("neg"))
    # one row per distinct score, read by several branches below: checkpoint it once into the
    # shared folder instead of rescanning the input for each branch
    work_dir(df.sparkSession)
    per_score = per_score.checkpoint(eager=True)
    t = _tail_sums(per_score, "s", bucket_width)
    # totals enter as scalar subqueries: one value each, no join
    j = t.withColumn("P", per_score.select(F.sum("pos")).scalar()).withColumn("N", per_score.select(F.sum("neg")).scalar())
    neg_below = F.col("N") - F.col("neg_ge")
    f1 = F.when(F.col("pos_ge") + F.col("neg_ge") > 0,
                2 * F.col("pos_ge") / (F.col("pos_ge") + F.col("neg_ge") + F.col("P"))).otherwise(0.0)
    agg = j.agg(
        (F.sum(F.col("pos").cast("double") * (neg_below + 0.5 * F.col("neg"))) 
         / F.nullif(F.first("P").cast("double") * F.first("N"), F.lit(0.0))).alias("auc"),
        F.max(F.struct(f1.alias("f1"), F.col("s").cast("double").alias("t"))).alias("_best"),
        F.first("P").alias("n_pos"), F.first("N").alias("n_neg"))
    return agg.select("auc", F.col("_best.t").alias("best_threshold"), F.col("_best.f1").alias("best_f1"),
                      F.col("n_pos").cast("bigint"), F.col("n_neg").cast("bigint"))


def f_measure_by_threshold(df: DataFrame, score: str, positive, bucket_width: float = 1e-4) -> DataFrame:
    """(threshold, tp, fp, fn, f_measure, best): a row for each distinct score, at and above which rows count as positive.

    ``best`` marks the largest F-measure, on ties the highest threshold.
    """
    work_dir(df.sparkSession)
    per_score = df.groupBy(F.col(score).alias("threshold")).agg(
        F.sum(positive.cast("long")).alias("pos"), F.sum((~positive).cast("long")).alias("neg")).checkpoint()
    tp, fp, fn = F.col("pos_ge"), F.col("neg_ge"), per_score.select(F.sum("pos")).scalar() - F.col("pos_ge")
    curve = _tail_sums(per_score, "threshold", bucket_width).select(
        "threshold", tp.alias("tp"), fp.alias("fp"), fn.alias("fn"))
    curve = curve.withColumn("f_measure", 2 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + F.col("fn"))).checkpoint()
    best = curve.select(F.max(F.struct("f_measure", "threshold"))["threshold"]).scalar()
    return curve.withColumn("best", F.col("threshold") == best)


def chi_square_tail(x: float, dof: int) -> float:
    """The chance that a chi-square variable with ``dof`` degrees of freedom is above ``x``.

    The regularised upper incomplete gamma function, by its series below the mean
    and by its continued fraction above.
    """
    a, x = dof / 2, x / 2
    if dof == 0 or x <= 0:
        return 1.0
    scale = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x < a + 1:
        term = total = 1 / a
        n = a
        while term > total * 1e-16:
            n += 1
            term *= x / n
            total += term
        return max(0.0, 1 - total * scale)
    tiny = 1e-300
    b = x + 1 - a
    c, d = 1 / tiny, 1 / b
    out, i = d, 0
    while True:
        i += 1
        step = -i * (i - a)
        b += 2
        d = 1 / (step * d + b or tiny)
        c = b + step / c or tiny
        out *= c * d
        if abs(c * d - 1) < 1e-15:
            return out * scale


def chi_square_by_slot(points: DataFrame) -> DataFrame:
    """Pearson's chi-square of each slot of ``features``, its values as categories, against ``label``.

    (slot, chi2, dof, p_value).  The counts are partial aggregates, so a slot may have
    any number of values; one row a slot reaches the driver for its p-value.
    """
    cells = (points.select("label", F.posexplode("features").alias("slot", "value"))
                   .groupBy("slot", "value", "label").agg(F.count(F.lit(1)).cast("double").alias("n")))
    work_dir(points.sparkSession)
    cells = cells.checkpoint()
    values = cells.groupBy("slot", "value").agg(F.sum("n").alias("of_value"))
    labels = cells.groupBy("slot", "label").agg(F.sum("n").alias("of_label"))
    share = F.sum(F.col("n") * F.col("n") / (F.col("of_value") * F.col("of_label")))
    sums = (cells.join(values, ["slot", "value"]).join(labels, ["slot", "label"])
                 .groupBy("slot").agg(share.alias("share"), F.sum("n").alias("n")))
    sizes = values.groupBy("slot").agg(F.count(F.lit(1)).alias("values")).join(
        labels.groupBy("slot").agg(F.count(F.lit(1)).alias("labels")), "slot")
    found = []
    for r in sums.join(sizes, "slot").collect():
        chi2, dof = r["n"] * (r["share"] - 1), (r["values"] - 1) * (r["labels"] - 1)
        found.append((r["slot"], max(0.0, chi2), dof, chi_square_tail(chi2, dof)))
    return points.sparkSession.createDataFrame(found, "slot int, chi2 double, dof int, p_value double")
