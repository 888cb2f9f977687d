"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

All rows are dealt out to cover trees of a few thousand vectors each, near ones to the same tree.  Anchors go to
the trees in batches of bounded size.  A first search finds each anchor's positives, whose scores set
the windows in which a second one looks for negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomix.llm.cover_tree import HIGHEST, LOWEST, CoverTree, Windows
from loomix.session import new_folder, work_dir

_TREE = 4096  # vectors of a tree
_PIVOTS = 1024
_BATCH_BYTES = 16 << 20  # of anchors searched at a time
_FIRST = 32  # one tree of so many is searched first, to learn which scores can still matter
_VECTOR = "vec_id long, label long, parts binary"


def _matrix(parts: list[bytes]) -> np.ndarray:
    """Vectors as rows, with zeros after the shorter ones."""
    rows = [np.frombuffer(x, np.int64) for x in parts]
    out = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for row, x in zip(out, rows, strict=True):
        row[:len(x)] = x
    return out


def _whole_numbers(scale: float):
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("embedding")
            with np.errstate(over="ignore"):
                parts = np.clip(np.floor(vectors.flatten().to_numpy() * scale), -2.0 ** 53, 2.0 ** 53).astype(np.int64)
            ends = np.cumsum(vectors.value_lengths().to_numpy())
            packed = [parts[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends, strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(packed, pa.binary())], names=["vec_id", "label", "parts"])
    return convert


def _nearest_pivot(pivots: np.ndarray):
    squares = (pivots.astype(np.float64) ** 2).sum(axis=1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("parts").to_pylist()).astype(np.float64)
            width = min(vectors.shape[1], pivots.shape[1])
            near = (squares - 2 * vectors[:, :width] @ pivots[:, :width].T).argmin(axis=1) if len(vectors) else []
            yield batch.append_column("pivot", pa.array(near, pa.int32()))
    return place


def _plant(table: pa.Table) -> pa.Table:
    """The tree of a group's vectors; rows that are equal in everything count once."""
    rows = sorted(set(zip(*(table.column(c).to_pylist() for c in ("vec_id", "label", "parts")), strict=True)))
    ids, labels, parts = zip(*rows, strict=True)
    tree = CoverTree.build(np.array(ids), np.array(labels), _matrix(list(parts)))
    small = tree.parts.astype(np.promote_types(np.min_scalar_type(min(tree.parts.min(initial=0), -1)), np.min_scalar_type(-1 - tree.parts.max(initial=0))))
    return pa.table({"ids": [tree.ids.tobytes()], "labels": [tree.labels.tobytes()], "parts": [small.tobytes()], "kind": [small.dtype.str],
                     "nodes": [tree.nodes.tobytes()], "norm": [tree.norm]})


_TREE_ROW = "ids binary, labels binary, parts binary, kind string, nodes binary, norm double"


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[CoverTree]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in ("ids", "labels", "parts", "kind", "nodes", "norm")}
            ids = np.frombuffer(row["ids"], np.int64)
            yield CoverTree(ids, np.frombuffer(row["labels"], np.int64), np.frombuffer(row["parts"], row["kind"]).reshape(len(ids), -1),
                            np.frombuffer(row["nodes"], CoverTree.NODE), row["norm"])


def plant_trees(spark: SparkSession, vectors: DataFrame, total: int) -> DataFrame:
    """Cover trees of all ``total`` ``vectors`` (vec_id, label, parts: whole numbers as bytes), one a row.

    A vector goes to the nearest of some pivots, and the vectors of a pivot to as many trees as they need.
    """
    pivots = min(_PIVOTS, math.ceil(total / _TREE))
    chosen = _matrix([r["parts"] for r in vectors.select("vec_id", "parts").orderBy(F.xxhash64("vec_id"), "parts").limit(pivots).collect()])
    placed = vectors.mapInArrow(_nearest_pivot(chosen), f"{_VECTOR}, pivot int").checkpoint()
    trees = placed.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / _TREE).alias("trees"))
    path = new_folder(spark, "cover-trees")
    (placed.join(F.broadcast(trees), "pivot").withColumn("share", F.pmod(F.xxhash64("vec_id"), "trees"))  # a row for each pivot
           .groupBy("pivot", "share").applyInArrow(_plant, _TREE_ROW).withColumn("first", F.rand(5) * _FIRST < 1).write.parquet(path))
    return spark.read.parquet(path)


def _search(trees: DataFrame, asked: Windows) -> DataFrame:
    """The best that each task's trees hold for each window: query and window (their numbers), score, id."""
    shared = trees.sparkSession.sparkContext.broadcast(asked)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = replace(shared.value)
        for tree in _trees(batches):
            best.search(tree)
        query, window, place = np.nonzero(best.scores > LOWEST)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(window), pa.array(best.scores[query, window, place]), pa.array(best.found[query, window, place])],
            names=["query", "window", "score", "id"])

    found = trees.drop("first").mapInArrow(search, "query long, window long, score long, id long")
    order = Window.partitionBy("query", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= asked.k)


def _search_all(trees: DataFrame, asked: Windows) -> DataFrame:
    """``_search``, after a look into a few trees if there are many."""
    few = trees.where("first")
    if trees.count() > 2 * _FIRST:
        worst = _search(few, asked).where(F.col("rank") == asked.k).select("query", "window", "score").toArrow()
        floor = asked.floor.copy()
        floor[worst["query"].to_numpy(), worst["window"].to_numpy()] = worst["score"].to_numpy()
        asked = replace(asked, floor=floor)
    return _search(trees, asked)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, k: int = 10, low: int = 30, high: int = 90, scale: float = 256.0) -> DataFrame:
    """For the rows where ``anchors`` holds: their ``positives`` best rows of the same label, and ``k`` negatives for each.

    Components are multiplied by ``scale`` and rounded down; a row's score is its inner product with the anchor.
    Higher scores come first, then smaller ids.  The negatives of a positive are the first rows of other labels
    that score ``low`` to ``high`` per cent of its score.

    ``vectors`` needs vec_id, label (both whole numbers) and embedding; other columns are ignored.  Rows with a null
    in one of them, or a null or non-finite component, take no part.  Rows that repeat count once; an
    anchor is never its own positive or negative, nor is another row with its id.  Shorter vectors are
    read as if zeros followed.  Scores beyond 64 bits stay at the limit.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    """
    spark = vectors.sparkSession
    work_dir(spark)
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    sound = F.expr("""vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL
                      AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))""")
    columns = F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding")
    convert = _whole_numbers(scale)
    rows = vectors.where(sound)
    trees = plant_trees(spark, rows.select(*columns).mapInArrow(convert, _VECTOR), rows.count())
    asking = rows.where(anchors).select(*columns).mapInArrow(convert, _VECTOR).distinct().checkpoint()
    batches = math.ceil((asking.agg(F.sum(F.length("parts") + 200 * positives * k)).first()[0] or 0) / _BATCH_BYTES)
    path = new_folder(spark, "hard-negatives")
    spark.createDataFrame([], result).write.parquet(path)
    for turn in range(batches):
        some = asking.where(F.pmod(F.xxhash64("vec_id", "parts"), F.lit(batches)) == turn).toArrow()
        ids, labels, parts = some["vec_id"].to_numpy(), some["label"].to_numpy(), _matrix(some["parts"].to_pylist())
        everything = np.full((len(ids), 1), LOWEST), np.full((len(ids), 1), HIGHEST)
        best = _search_all(trees, Windows(ids, labels, parts, *everything, alike=True, k=positives)).toArrow()
        at = best["query"].to_numpy(), best["rank"].to_numpy() - 1
        positive, score = np.zeros((2, len(ids), positives), np.int64)
        positive[at], score[at] = best["id"].to_numpy(), best["score"].to_numpy()
        least, most = np.full(score.shape, HIGHEST), np.full(score.shape, LOWEST)  # nothing lies in these windows
        least[at], most[at] = [[f(int(x)) for x in score[at]] for f in (lambda x: -(-low * x // 100), lambda x: high * x // 100)]
        names = spark.createDataFrame(pa.table({
            "query": at[0], "window": at[1].astype(np.int64), "anchor_id": ids[at[0]], "positive_id": positive[at], "positive_score": score[at]}))
        (_search_all(trees, Windows(ids, labels, parts, least, most, alike=False, k=k)).join(names, ["query", "window"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
            .write.mode("append").parquet(path))
    return spark.read.schema(result).parquet(path)
