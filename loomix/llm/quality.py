"""Scores of text quality from a classifier over subword embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomix.llm.subword_classifier import apply_model, fit, fold_of


def _chance_of_good(model, chances: np.ndarray) -> dict[str, pa.Array]:
    at = model.labels.index("1") if "1" in model.labels else None
    return {"score": pa.array(chances[:, at] if at is not None else np.zeros(len(chances)), pa.float64())}


def score_quality(docs: DataFrame, labels: DataFrame, per_label: int = 1000, threshold: float = 0.7) -> DataFrame:
    """The chance that a text is of good quality, as ``labels`` (doc_id, quality 0 or 1) marks it.

    Trains on labelled documents outside the held-out fold, ``per_label`` of each
    mark at most, and reads nothing but the text.  ``docs`` needs doc_id and text;
    other columns are ignored.

    Returns one row per input row: doc_id, held_out, score (0 to 1) and predicted
    (1 from ``threshold`` on).  Null and empty texts get the score of a text
    without features.  Without any labelled text, every score is 0.5.
    """
    marks = labels.select("doc_id", F.col("quality").cast("string").alias("label"))
    model = fit(docs, marks, per_label)
    scored = (docs.select("doc_id", F.lit(0.5).alias("score")) if model is None
              else apply_model(docs, model, ["doc_id"], _chance_of_good, "score double"))
    return scored.select("doc_id", (fold_of("doc_id") == 2).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
