"""Language identification from a classifier over subword embeddings, with calibrated rejection."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomix.llm.subword_classifier import apply_model, fit, fold_of


def _likeliest(model, chances: np.ndarray) -> dict[str, pa.Array]:
    best, score = chances.argmax(axis=1), chances.max(axis=1)
    return {"lang_pred": pa.array(model.labels).take(pa.array(best)), "score": pa.array(score),
            "unsure": pa.array(score < model.least)}


def identify_language(docs: DataFrame, per_label: int = 500, carry: bool = False) -> DataFrame:
    """Predict each text's language among those that ``lang`` names.

    Trains on documents with a non-null lang outside the held-out fold,
    ``per_label`` of each language at most, and reads nothing but the text.
    ``docs`` needs doc_id, text and lang; other columns are ignored.

    Returns one row per input row: doc_id, held_out, lang_pred, score (0 to 1)
    and rejected, with ``carry`` also row, a struct of all columns of ``docs``.  A text
    that is null or has no letter is ``und`` with score 0 and rejected.  Other texts
    are rejected where the score is below the confidence that calibration found for
    right predictions.  If no document has a language, every text is ``und``.
    """
    model = fit(docs, docs.select("doc_id", F.col("lang").alias("label")), per_label)
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    # carried columns travel side by side, so that the text goes to Python once
    own = {name: name if name in ("doc_id", "text") else f"carried_{name}" for name in docs.columns} if carry else {}
    kept = list(dict.fromkeys(["doc_id", "readable", *own.values()]))
    rows = docs.select("doc_id", "text", readable.alias("readable"), *(F.col(name).alias(new) for name, new in own.items() if new != name))
    if model is None:
        scored = rows.select(F.lit(False).alias("readable"), *(c for c in kept if c != "readable"),
                             F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("unsure"))
    else:
        scored = apply_model(rows, model, kept, _likeliest, "lang_pred string, score double, unsure boolean")
    return scored.select("doc_id", (fold_of("doc_id") == 2).alias("held_out"),
                         F.when(F.col("readable"), F.col("lang_pred")).otherwise(F.lit("und")).alias("lang_pred"),
                         F.when(F.col("readable"), F.col("score")).otherwise(F.lit(0.0)).alias("score"),
                         (~F.col("readable") | F.col("unsure")).alias("rejected"),
                         *([F.struct(*(F.col(new).alias(name) for name, new in own.items())).alias("row")] if carry else []))
