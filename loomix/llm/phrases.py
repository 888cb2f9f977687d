"""Collocations: word pairs and triples that occur together more than their parts suggest.

The phrases of a language are a weighted de Bruijn graph.  Its nodes are pairs of
words, and each run of three words is an edge from its first pair to its last.  An
edge with an end mark stands for a pair that ends a piece of text.  Only edges are
counted: what flows out of a node, end marks included, is how often its pair occurs.

Where all that enters a node comes by one edge and all leaves by one, the pair never
stands apart from its neighbours.  Such nodes are joined into paths, whose phrases
all occur equally often, and need no score of their own.

A word's id is a 64-bit hash of the word and its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomix.llm.word_hash import hash_words, longs, mix, text_blocks, text_buffers, word_starts
from loomix.session import work_dir

_BREAK = 10
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK
_END = 0  # in place of a third word, where a piece ends
_ROUNDS = 5  # of joining paths; what is still apart afterwards gives the same phrases


class _Words:
    """The words of a block of texts: ids, and which stand in one piece."""

    def __init__(self, block: pa.RecordBatch) -> None:
        data, bounds = text_buffers(block.column("text"))
        self.data = _PLAIN[data]
        texts = pa.Array.from_buffers(pa.large_binary(), block.num_rows, [None, pa.py_buffer(np.ascontiguousarray(bounds)), pa.py_buffer(self.data)])
        hashes, before = hash_words(texts)
        self.text = np.repeat(np.arange(block.num_rows), np.diff(before))
        self.ids = mix(hashes ^ block.column("tongue").to_numpy().view(np.uint64)[self.text])
        self.at, _ = word_starts(self.data, bounds)
        self.piece = np.cumsum(self.data == _BREAK)[self.at] + self.text

    def edges(self) -> np.ndarray:
        """Three rows of ids: every pair within a piece, and the word after it or an end mark."""
        ids, piece = np.append(self.ids, np.uint64(_END)), np.append(self.piece, -1)
        pairs = np.flatnonzero(piece[:-1] == piece[1:])
        third = np.where(piece[pairs] == piece[np.minimum(pairs + 2, len(self.ids))], ids[np.minimum(pairs + 2, len(self.ids))], np.uint64(_END))
        return np.stack([ids[pairs], ids[pairs + 1], third])


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where a row of sorted ``keys`` differs from the one before."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.flatnonzero(new)


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, first) if len(first) else values[:0]


def _dealt_edges(groups: int):
    """The distinct edges of each block with their counts, dealt out by their first pair."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            one, two, three = _Words(block).edges()
            group = (mix(one ^ mix(two)) % np.uint64(groups)).astype(np.int32)
            order = np.lexsort((three, two, one, group))
            one, two, three, group = one[order], two[order], three[order], group[order]
            first = _starts(one, two, three)
            n = np.diff(np.append(first, len(one))).astype(np.uint32)
            one, two, three, group = one[first], two[first], three[first], group[first]
            cuts = np.append(_starts(group), len(group))
            parts = [pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()) for x in (one, two, three, n)]
            yield pa.RecordBatch.from_arrays([pa.array(group[cuts[:-1]], pa.int32()), *parts], names=["group", "one", "two", "three", "n"])
    return emit


def _frequent(least: int):
    """Nodes and edges that occur ``least`` times: a node has no ``three``; ``onward`` is its heaviest such edge."""

    def find(table: pa.Table) -> pa.Table:
        one, two, three = (np.frombuffer(b"".join(table.column(c).to_pylist()), np.uint64) for c in ("one", "two", "three"))
        n = np.frombuffer(b"".join(table.column("n").to_pylist()), np.uint32).astype(np.int64)
        order = np.lexsort((three, two, one))
        one, two, three, n = one[order], two[order], three[order], n[order]
        first = _starts(one, two, three)
        one, two, three, n = one[first], two[first], three[first], _sums(n, first)
        node = _starts(one, two)
        flow = _sums(n, node)
        edge = (three != _END) & (n >= least)
        onward = np.maximum.reduceat(np.where(edge, n, 0), node) if len(node) else flow
        often = flow >= least
        node, none = node[often], pa.nulls(int(often.sum()), pa.int64())
        return pa.table({
            "one": pa.concat_arrays([longs(one[node]), longs(one[edge])]), "two": pa.concat_arrays([longs(two[node]), longs(two[edge])]),
            "three": pa.concat_arrays([none, longs(three[edge])]), "n": np.concatenate([flow[often], n[edge]]),
            "onward": np.concatenate([onward[often], np.zeros(int(edge.sum()), np.int64)])})
    return find


def _spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct word of a block with its count: every occurrence leaves it by an edge or ends a piece."""
    for block in text_blocks(batches):
        words = _Words(block)
        ids, first, n = np.unique(words.ids, return_index=True, return_counts=True)
        apart = np.append(np.flatnonzero(np.isin(words.data, list(b" \t\n"))), len(words.data))
        start = words.at[first]
        stop = np.minimum(apart[np.searchsorted(apart, start)], np.append(text_buffers(block.column("text"))[1], 0)[words.text[first] + 1])
        data = words.data.tobytes()
        yield pa.RecordBatch.from_arrays(
            [longs(ids), block.column("lang").take(pa.array(words.text[first])), pa.array([data[a:b] for a, b in zip(start, stop, strict=True)], pa.binary()).cast(pa.string()),
             pa.array(n.astype(np.int64))], names=["id", "lang", "word", "n"])


def join_paths(paths: DataFrame, rounds: int = _ROUNDS) -> DataFrame:
    """Join paths that meet at a node with no other way in or out.

    ``paths`` has words (ids, three or more), n, first and last (how often the first and the last pair
    occur), and joined_before and joined_after: whether the path shares its first or last pair with just
    one other.  In each round, a coin is tossed for each such pair, and a path whose first pair shows heads and whose last
    doesn't is added to the one before it.  A ring of paths ends as one that leads to itself.
    """
    for turn in range(rounds):
        heads = lambda a, b, turn=turn: F.xxhash64(F.lit(turn), a, b) % 2 == 0
        moves = (F.col("joined_before") & heads(F.col("words")[0], F.col("words")[1])
                 & ~(F.col("joined_after") & heads(F.element_at("words", -2), F.element_at("words", -1))))
        added = paths.where(moves).select(F.lit(True).alias("joined_after"), F.col("words")[0].alias("_one"), F.col("words")[1].alias("_two"),
                                          F.expr("slice(words, 3, size(words))").alias("_more"), F.col("last").alias("_last"),
                                          F.col("joined_after").alias("_after"))
        kept = paths.where(~moves).withColumns({"_one": F.element_at("words", -2), "_two": F.element_at("words", -1)})
        more = F.col("_more").isNotNull()
        paths = kept.join(added, ["joined_after", "_one", "_two"], "left").select(
            F.when(more, F.concat("words", "_more")).otherwise(F.col("words")).alias("words"), "n", "first",
            F.when(more, F.col("_last")).otherwise(F.col("last")).alias("last"), "joined_before",
            F.when(more, F.col("_after")).otherwise(F.col("joined_after")).alias("joined_after")).checkpoint()
    return paths


def _phrase_graph(rows: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Frequent nodes (one, two, n, longest: the heaviest edge in or out, alone: whether it lies within a path) and paths."""
    groups = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    graph = (rows.select("text", "tongue").mapInArrow(_dealt_edges(groups), "group int, one binary, two binary, three binary, n binary")
                 .groupBy("group").applyInArrow(_frequent(least), "one long, two long, three long, n long, onward long").checkpoint())
    edges = graph.where("three IS NOT NULL").select("one", "two", "three", "n")
    inward = edges.groupBy(F.col("two").alias("one"), F.col("three").alias("two")).agg(F.max("n").alias("inward"))
    nodes = (graph.where("three IS NULL").join(inward, ["one", "two"], "left")
                  .select("one", "two", "n", F.greatest("onward", F.coalesce("inward", F.lit(0))).alias("longest"),
                          F.coalesce((F.col("onward") == F.col("n")) & (F.col("inward") == F.col("n")), F.lit(False)).alias("alone")).checkpoint())
    tail = nodes.select("one", "two", F.col("n").alias("first"), F.col("alone").alias("joined_before"))
    head = nodes.select(F.col("one").alias("two"), F.col("two").alias("three"), F.col("n").alias("last"), F.col("alone").alias("joined_after"))
    paths = edges.join(tail, ["one", "two"]).join(head, ["two", "three"]).select(
        F.array("one", "two", "three").alias("words"), "n", "first", "last", "joined_before", "joined_after").checkpoint()
    return nodes, join_paths(paths)


def mine_phrases(docs: DataFrame, least: int = 10, within: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of each language, by how much more often they occur than their parts.

    A-Z are lower-cased.  Texts are cut into pieces at ``. , ; : ! ?`` and line breaks, and pieces into words
    at spaces and tabs.  A phrase is a candidate if it occurs ``least`` times within pieces.  Cut into two parts that
    occur l and r times, a phrase that occurs a times scores floor(1,000,000 * a * a / (l * r)); its lowest cut
    counts, the earlier one on ties.  A pair is left out if a candidate of three words that holds
    it occurs at least ``within`` per cent as often.

    ``docs`` needs text and lang; other columns are ignored.  A null lang is read as ``und``; null and empty texts
    have no words.  Rows that repeat count each time.  An empty table gives no rows.

    Returns lang, rank (from 1: score, then a, both descending, then phrase), phrase, a, l, r, n (all words of the
    language) and score.
    """
    work_dir(docs.sparkSession)
    rows = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")).withColumn("tongue", F.xxhash64("lang"))
    nodes, paths = _phrase_graph(rows, least)
    words = (rows.mapInArrow(_spelled, "id long, lang string, word string, n long")
                 .groupBy("id", "lang", "word").agg(F.sum("n").alias("n")).checkpoint())
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))

    pairs = (nodes.where(~F.col("alone") & (100 * F.col("longest") < within * F.col("n")))
                  .select(F.array("one", "two").alias("ids"), F.col("n").alias("a"), F.lit(None).cast("long").alias("left"), F.lit(None).cast("long").alias("right")))
    at = F.col("at")
    triples = (paths.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 2)).alias("at"))
                    .select(F.slice("words", at, F.lit(3)).alias("ids"), F.col("n").alias("a"),
                            F.when(at == 1, F.col("first")).otherwise(F.col("n")).alias("left"),
                            F.when(at == F.size("words") - 2, F.col("last")).otherwise(F.col("n")).alias("right")))
    count = words.where(F.col("n") >= least)
    scored = (pairs.unionByName(triples)
                   .withColumns({"_first": F.col("ids")[0], "_last": F.element_at("ids", -1)})
                   .join(count.select(F.col("id").alias("_first"), "lang", F.col("n").alias("one")), "_first")
                   .join(count.select(F.col("id").alias("_last"), F.col("n").alias("end")), "_last"))
    cut = "CAST(1000000 * CAST(a AS DECIMAL(16, 0)) * CAST(a AS DECIMAL(16, 0)) AS DECIMAL(38, 0)) div (CAST({0} AS DECIMAL(19, 0)) * CAST({1} AS DECIMAL(19, 0)))"
    early = F.struct(F.expr(cut.format("one", "coalesce(right, end)")).alias("score"), F.col("one").alias("l"), F.coalesce("right", "end").alias("r"))
    late = F.struct(F.expr(cut.format("left", "end")).alias("score"), F.col("left").alias("l"), F.col("end").alias("r"))
    scored = (scored.withColumns({"early": early, "late": late})
                    .withColumn("cut", F.when(F.col("late.score") < F.col("early.score"), F.col("late")).otherwise(F.col("early")))
                    .select("lang", "ids", "a", "cut.*"))
    by_value = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = scored.withColumn("_place", F.rank().over(by_value)).where(F.col("_place") <= top).drop("_place")
    spelled = (best.withColumn("_row", F.struct("ids", "a", "l", "r", "score")).select("lang", "_row", F.posexplode("ids").alias("at", "id"))
                   .join(words.select("id", "word"), "id").groupBy("lang", "_row")
                   .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("_row.score"), F.desc("_row.a"), "phrase")
    return (spelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
                   .join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "_row.a", "_row.l", "_row.r", "n", "_row.score"))
