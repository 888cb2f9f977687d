"""Jobs over the tables of a folder: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomix.llm import (
    exact_copies, hard_negatives, language, mixture, neighbours, phrases, quality, repeated_lines, repeated_passages, seating, shingle_links,
    unigram_pieces,
)
from loomix.sources.tables import read_table

MIX_WEIGHTS = [3.0, 1.0, 2.0]


def tokenizer_model(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of 1.5 times all words, in which sources weigh 3, 1, 2 in turn and are read twice at most."""
    return mixture.mix_sources(read_table(spark, folder, "documents"), MIX_WEIGHTS, share=1.5, epochs=2)


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 20-word runs that start earlier in the corpus, as counts and a digest."""
    kept = repeated_passages.remove_repeated_passages(read_table(spark, folder, "documents"), length=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of good quality, learned from the labels table."""
    return quality.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def exact_copies_index(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, which of its exact copies stays."""
    return exact_copies.index_texts(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document."""
    return language.identify_language(read_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of each document."""
    return unigram_pieces.count_tokens(read_table(spark, folder, "documents"), tokenizer_model())


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of each document and the text that they decode to."""
    return unigram_pieces.decode_ids(unigram_pieces.encode_texts(read_table(spark, folder, "documents"), tokenizer_model()), tokenizer_model())


def repeated_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines of three-line windows that start earlier in the corpus."""
    return repeated_lines.remove_repeated_lines(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), every=100, k=10)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word n-grams."""
    return shingle_links.link_documents(read_table(spark, folder, "documents"), words=3, least=0.9)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of two or three words of each language that occur together most beyond their parts."""
    return phrases.mine_phrases(read_table(spark, folder, "documents"), least=10, within=50, top=2000)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of each document under a language model learned from four fifths of them."""
    return seating.score_texts(read_table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 1)


def negatives_of_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Ten hard negatives for each of the five positives of every hundredth vector.

    The label of every seventh vector is moved on by one first, as if wrongly labelled.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, folder, "embeddings").withColumn("label", label)
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0, positives=5, k=10, low=30, high=90)
