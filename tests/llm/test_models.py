import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loomix.llm import jobs
from loomix.llm.language import identify_language
from loomix.llm.quality import score_quality
from loomix.llm.subword_classifier import SubwordModel, _features, apply_model
from tests.llm.rows import frame


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    marks = spark.read.parquet(os.path.join(folder, "labels.parquet")).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    held = jobs.quality_scores(spark, folder).where("held_out").join(marks, "doc_id").toPandas()
    assert (held.predicted == held.quality).mean() > 0.94
    assert held.score.between(0, 1).all()


def test_language_on_held_out_documents(spark, sf001):
    truth = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    held = jobs.document_languages(spark, sf001).where("held_out").join(truth, "doc_id").toPandas()
    assert (held.lang_pred == held.lang).mean() > 0.97
    assert held.rejected.mean() < 0.02


def test_odd_texts_are_undetermined(spark):
    rows = [(i, "the cat and the dog are here " * 3) for i in range(20)] + [(90, None), (91, ""), (92, "12 %& 3"), (None, "the dog")]
    found = {r.doc_id: r for r in identify_language(frame(spark, rows), carry=True).collect()}
    assert {i: found[i].lang_pred for i in (1, 90, 91, 92, None)} == {1: "en", 90: "und", 91: "und", 92: "und", None: "en"}
    assert found[90].rejected and found[91].score == 0 and found[3].row.text == rows[3][1]


@pytest.mark.parametrize("rows", [[], [(1, "a"), (2, None)]])
def test_without_labels(spark, rows):
    docs = frame(spark, [(1, "x"), *rows], lang=None).where(F.lit(bool(rows)))
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {(r.score, r.predicted) for r in score_quality(docs, none).collect()} == ({(0.5, 0)} if rows else set())
    assert {r.lang_pred for r in identify_language(docs).collect()} == ({"und"} if rows else set())


def test_ngrams_are_of_characters_not_bytes():
    sizes = [at.tolist() for _, at in _features(pa.array(["абвг", "日本", "abc"]))]
    assert sizes == [[0, 1, 2, 3], [0, 3, 4, 6], [0, 2, 2, 3], [0, 1, 1, 1]]


def test_few_texts_are_scored_at_a_time(spark):
    """Features take many times the memory of the texts they come from."""
    texts = spark.range(0, 400, 1, 1).selectExpr("id AS doc_id", "repeat('ab cd ', 2000) AS text")  # 12 kB each
    model = SubwordModel(["x", "y"], np.zeros((2, 1 << 16), np.float32), np.zeros(2))
    scored = apply_model(texts, model, ["doc_id"], lambda _, chances: {"together": pa.array([len(chances)] * len(chances))}, "together long")
    assert scored.selectExpr("count(*)", "max(together) * 12000 <= 1024 * 1024").first() == (400, True)
