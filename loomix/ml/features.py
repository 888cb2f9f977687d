"""Text and categorical features as long tables (one row per document and term or bucket)."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomix.functions.vectors import sparse_entries
from loomix.operators.ranking import top_k


def term_counts(docs: DataFrame, id_col: str, tokens_col: str) -> DataFrame:
    """(id, term, tf): occurrences of each term per document."""
    return (docs.select(id_col, F.explode(tokens_col).alias("term"))
                .groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf")))


def hashed_term_counts(docs: DataFrame, id_col: str, tokens_col: str, n: int) -> DataFrame:
    """(id, bucket, tf): term counts hashed into n buckets (MurmurHash3 of the UTF-8 term, seed 42).

    Hashing runs per document in the JVM (``HashingTF``) and only the non-zero
    buckets are exploded: a map-only job with no shuffle.
    """
    hashed = HashingTF(numFeatures=n, inputCol=tokens_col, outputCol="_v").transform(docs.select(id_col, tokens_col))
    return (hashed.select(id_col, F.explode(sparse_entries("_v")).alias("_e"))
                  .select(id_col, F.col("_e.index").alias("bucket"), F.col("_e.value").cast("bigint").alias("tf")))


def tfidf(docs: DataFrame, id_col: str, tokens_col: str) -> DataFrame:
    """(id, term, tf, idf, tfidf) with idf = ln((N + 1) / (df + 1)) over all N documents."""
    tf = term_counts(docs, id_col, tokens_col)
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    idf = F.log((n_docs + 1) / (F.col("_df") + 1))
    return (tf.join(df, "term").select(id_col, "term", "tf", idf.alias("idf"))
              .withColumn("tfidf", F.col("tf") * F.col("idf")))


def frequent_vocabulary(tf: DataFrame, size: int, min_docs: int) -> DataFrame:
    """(term, position): the ``size`` terms of largest total count among those in at least ``min_docs`` documents."""
    stats = tf.groupBy("term").agg(F.count(F.lit(1)).alias("_d"), F.sum("tf").alias("_t"))
    return (top_k(stats.where(F.col("_d") >= min_docs), size, [F.col("_t").desc(), F.col("term").asc()], "position")
            .select("term", (F.col("position") - 1).cast("int").alias("position")))


def vocabulary_counts(tf: DataFrame, vocabulary: DataFrame, id_col: str) -> DataFrame:
    """(id, term, position, cnt) for the vocabulary terms that occur in each document.

    The vocabulary is a parameter-sized table, so it is broadcast.
    """
    return (tf.join(F.broadcast(vocabulary), "term")
              .select(id_col, "term", "position", F.col("tf").alias("cnt")))


def category_maps(vectors: DataFrame, features_col: str, max_categories: int) -> DataFrame:
    """(slot, value, idx) for slots with at most ``max_categories`` distinct values.

    idx numbers a slot's values in ascending order, except that 0.0 always
    gets idx 0.  Distinct (slot, value) pairs are found by a partial
    aggregate; each slot's list is then at most ``max_categories + 1`` long.
    """
    pairs = vectors.select(F.posexplode(features_col).alias("slot", "value")).distinct()
    small = pairs.groupBy("slot").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") <= max_categories)
    kept = pairs.join(small.select("slot"), "slot")
    per_slot = kept.groupBy("slot").agg(
        F.sort_array(F.collect_list(F.struct((F.col("value") != 0.0).alias("_nz"), "value"))).alias("_l"))
    return (per_slot.select("slot", F.posexplode("_l").alias("idx", "_s"))
                    .select(F.col("slot").cast("int"), F.col("_s.value").alias("value"), F.col("idx").cast("int")))
