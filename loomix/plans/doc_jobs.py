"""Labelled short texts (``labelled_docs``: doc_id, text, label): tokens, hashed and
vocabulary term counts, TF-IDF, word vectors, a text classifier and a length-score ROC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomix.functions.text import lower_ws_tokens
from loomix.ml.features import frequent_vocabulary, hashed_term_counts, term_counts, tfidf, vocabulary_counts
from loomix.ml.metrics import auc_and_best_f1
from loomix.ml.models import text_classifier as fit_text_classifier
from loomix.ml.models import tune_text_classifier
from loomix.ml.word_vectors import mean_vectors, word_vectors
from loomix.session import new_folder
from loomix.sources.tables import read_table

TOKENS_CTE = """
tok AS (
  SELECT doc_id, label, text,
         list_filter(regexp_split_to_array(lower(text), '\\s+'), lambda x: x <> '') AS tokens
  FROM labelled_docs
),
tf AS (SELECT doc_id, t AS term, count(*)::BIGINT AS tf FROM (SELECT doc_id, unnest(tokens) AS t FROM tok) GROUP BY ALL)"""

DEFAULT_VOCABULARY = ["ulfenvel", "nex", "velel", "orholsa", "casku"]


def tokenized(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "labelled_docs")
    return docs.select("doc_id", "label", lower_ws_tokens(F.col("text")).alias("tokens"), "text")


def text_tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Each text lower-cased and split into runs of non-white-space characters."""
    return tokenized(spark, folder).select("doc_id", "tokens")


TEXT_TOKENIZE_SQL = "WITH" + TOKENS_CTE + "\nSELECT doc_id, tokens FROM tok"


def hashing_tf(spark: SparkSession, folder: str, n: int = 2000) -> DataFrame:
    """Per document, token counts hashed into n buckets (non-empty buckets only)."""
    return hashed_term_counts(tokenized(spark, folder), "doc_id", "tokens", n)


def tfidf_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Whole TF-IDF job: per document and term, tf, idf = ln((N+1)/(df+1)) and tf * idf."""
    return tfidf(tokenized(spark, folder), "doc_id", "tokens")


TFIDF_TERMS_SQL = "WITH" + TOKENS_CTE + """,
n AS (SELECT count(*) AS n FROM labelled_docs),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT doc_id, tf.term, tf, ln(((SELECT n FROM n) + 1) / (df + 1)) AS idf,
       tf * ln(((SELECT n FROM n) + 1) / (df + 1)) AS tfidf
FROM tf JOIN df ON tf.term = df.term"""


def word2vec_doc_vectors(spark: SparkSession, folder: str, size: int = 3, seed: int = 42) -> DataFrame:
    """Learn word vectors of ``size`` from which words stand together, and average them per document.

    Documents with the same multiset of tokens get equal vectors, and so do reruns.
    """
    docs = tokenized(spark, folder).select("doc_id", "tokens")
    return mean_vectors(docs, "doc_id", "tokens", word_vectors(docs, "tokens", size, seed))


def count_vectorizer_top3(spark: SparkSession, folder: str, size: int = 3, min_docs: int = 2) -> DataFrame:
    """Learn the ``size`` most frequent terms found in at least ``min_docs`` texts; count them per text."""
    tf = term_counts(tokenized(spark, folder), "doc_id", "tokens")
    vocab = frequent_vocabulary(tf, size, min_docs)
    return vocabulary_counts(tf, vocab, "doc_id").select("doc_id", "term", "cnt")


COUNT_VECTORIZER_TOP3_SQL = "WITH" + TOKENS_CTE + """,
v AS (SELECT term FROM tf GROUP BY term HAVING count(*) >= 2 ORDER BY sum(tf) DESC, term LIMIT 3)
SELECT doc_id, term, tf AS cnt FROM tf WHERE term IN (SELECT term FROM v)"""


def count_vectorizer_fixed(spark: SparkSession, folder: str, vocabulary: list[str] | None = None) -> DataFrame:
    """Count the terms of a given vocabulary in each text; position is the term's place in the list."""
    vocabulary = vocabulary or DEFAULT_VOCABULARY
    vocab = spark.createDataFrame(list(enumerate(vocabulary)), "position int, term string")
    tf = term_counts(tokenized(spark, folder), "doc_id", "tokens")
    return vocabulary_counts(tf, vocab, "doc_id")


COUNT_VECTORIZER_FIXED_SQL = "WITH" + TOKENS_CTE + """
SELECT doc_id, term, (list_position(['ulfenvel', 'nex', 'velel', 'orholsa', 'casku'], term) - 1)::INTEGER AS position,
       tf AS cnt
FROM tf WHERE term IN ('ulfenvel', 'nex', 'velel', 'orholsa', 'casku')"""


def text_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Whole job: train on labelled texts (hashed term counts, logistic regression); score unlabelled ones."""
    t = tokenized(spark, folder)
    return fit_text_classifier(t.where(F.col("label").isNotNull()), t.where(F.col("label").isNull()), "tokens")


def text_classifier_tuning(spark: SparkSession, folder: str, keep: str | None = None) -> DataFrame:
    """Whole job: choose the text classifier's buckets and regularisation by three-fold cross-validation.

    The chosen one is fitted on all labelled texts and saved as ``keep``, a new folder under
    the shared work folder by default.
    """
    labelled = tokenized(spark, folder).where(F.col("label").isin(0.0, 1.0))
    return tune_text_classifier(labelled, "tokens", keep or new_folder(spark, "text-classifier"))


def length_score_auc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC and best F1 when text length (code points) scores the label."""
    docs = read_table(spark, folder, "labelled_docs").where(F.col("label").isNotNull())
    scored = docs.select(F.length("text").cast("double").alias("score"), (F.col("label") == 1.0).alias("y"))
    return auc_and_best_f1(scored, "score", F.col("y"))


LENGTH_SCORE_AUC_SQL = """
WITH d AS (SELECT length(text)::DOUBLE AS s, label = 1.0 AS y FROM labelled_docs WHERE label IS NOT NULL),
per AS (SELECT s, sum(y::INT) AS pos, sum((NOT y)::INT) AS neg FROM d GROUP BY s),
t AS (SELECT s, pos, neg, sum(pos) OVER (ORDER BY s DESC) AS pos_ge, sum(neg) OVER (ORDER BY s DESC) AS neg_ge FROM per),
tot AS (SELECT sum(pos) AS p, sum(neg) AS n FROM per)
SELECT (SELECT sum(pos * ((tot.n - neg_ge) + 0.5 * neg)) FROM t) / (tot.p * tot.n) AS auc,
       (SELECT s FROM t ORDER BY 2 * pos_ge / (pos_ge + neg_ge + tot.p) DESC, s DESC LIMIT 1) AS best_threshold,
       (SELECT max(2 * pos_ge / (pos_ge + neg_ge + tot.p)) FROM t) AS best_f1,
       tot.p::BIGINT AS n_pos, tot.n::BIGINT AS n_neg
FROM tot"""
