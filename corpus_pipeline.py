"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage is (name, function).  A function takes (spark, docs, folder), where
``docs`` is what the stage before left, and returns the documents that go on, with the
columns they came with.  The last one returns token ids.  ``run`` applies all of them and
keeps each stage's result as Parquet in the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomix.llm import language, mixture, repeated_lines, shingle_links, unigram_pieces
from loomix.llm.jobs import MIX_WEIGHTS, tokenizer_model
from loomix.session import new_folder
from loomix.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that language identification rejects."""
    return language.identify_language(docs, carry=True).where("NOT rejected").select("row.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines of three-line windows that start earlier in the corpus; documents of which nothing is left go."""
    kept = repeated_lines.remove_repeated_lines(docs, carry=True).where("n_removed = 0 OR n_removed < n_lines")
    new = {"text": F.when(F.col("n_removed") > 0, F.col("text")).otherwise(F.col("row.text")), "n_chars": F.char_length("text").cast("long")}
    return kept.select(*[new.get(name, F.col("row").getField(name)).alias(name) for name in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares four fifths of its five-word n-grams."""
    return shingle_links.keep_one_of_each_group(docs, words=5, least=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take sources by weight, 1.5 times the words in all, no source more than twice."""
    return mixture.take_mix(docs, MIX_WEIGHTS, share=1.5, epochs=2)


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    return unigram_pieces.encode_texts(docs, tokenizer_model())


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", cut_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("mix", mix_to_weights),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of the corpus made of the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
