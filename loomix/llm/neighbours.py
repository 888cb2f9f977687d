"""Approximate nearest neighbours: a neighbour graph built by NN-descent, searched greedily.

Distinct vectors are the graph's points.  Each starts with the neighbours found in a
few random partitionings: points are cut into ranges of a few thousand along a random
direction, and each range is searched in full.
NN-descent then improves the lists until few still change: at each point, its
neighbours and those that name it are compared with one another, and each keeps the
nearest it has seen.
A query walks the graph from its start, always on to the unvisited nearest points, until
it has visited all on its list of the nearest.  How long that list has to be grows with the table, so the answers to some
queries are compared with a full scan, and the search goes on with longer lists until nearly all of those are found.

Vectors travel in single precision, each with a scale of its own, so a very large one
takes nothing from the others; the scores returned come from the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomix.session import stored, work_dir

_RANGE = 4000  # points searched in full for the first neighbours


def _packed(exact: np.ndarray) -> list[bytes]:
    """Each vector as its scale, a power of two, and its components in single precision."""
    power = np.frexp(np.abs(exact).max(axis=1, initial=0))[1] - 1
    out = np.zeros(len(exact), [("scale", np.float64), ("parts", np.float32, (exact.shape[1],))])
    out["scale"], out["parts"] = np.ldexp(1.0, power), np.ldexp(exact, -power[:, None])
    return [x.tobytes() for x in out]


def _matrix(vectors: list[bytes]) -> np.ndarray:
    if not vectors:
        return np.zeros((0, 1))
    data = np.frombuffer(b"".join(vectors), [("scale", np.float64), ("parts", np.float32, ((len(vectors[0]) - 8) // 4,))])
    return data["parts"] * data["scale"][:, None]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances of all rows of ``a`` and ``b``."""
    with np.errstate(over="ignore", invalid="ignore"):
        return np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0)


def _nearest(ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of these points, the k nearest of the others and how far they are."""
    k, near, far = min(k, len(ids) - 1), [], []
    for at in range(0, len(ids), 500):
        gaps = _distances(vectors[at:at + 500], vectors)
        gaps[np.arange(len(gaps)), np.arange(at, at + len(gaps))] = np.inf
        best = np.argpartition(gaps, k - 1, axis=1)[:, :k]
        near.append(ids[best])
        far.append(np.take_along_axis(gaps, best, axis=1))
    return np.concatenate(near), np.concatenate(far)


def _lists(ids: list, near: list[np.ndarray], far: list[np.ndarray], fresh: list | None = None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array([x.astype(np.int64).tobytes() for x in near], pa.binary()),
         pa.array([x.astype(np.float64).tobytes() for x in far], pa.binary()), pa.array(fresh or [None] * len(ids), pa.int32())],
        names=["id", "near", "far", "fresh"])


def _ranges(cuts: np.ndarray):
    """Each point once for each direction, with the range it falls into."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("place").flatten().to_numpy().reshape(batch.num_rows, -1)
            for i in range(len(cuts)):
                part = np.searchsorted(cuts[i], places[:, i]) + i * (cuts.shape[1] + 1)
                yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), batch.column("id"), batch.column("vector")],
                                                 names=["part", "id", "vector"])
    return place


def _neighbours_in_range(k: int):
    def find(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        found = _nearest(ids, _matrix(table.column("vector").to_pylist()), k) if len(ids) > 1 else ([], [])
        return pa.Table.from_batches([_lists(ids.tolist() if len(ids) > 1 else [], *map(list, found))])
    return find


def _merge(k: int):
    """One list per point with its k nearest, and how many of them its list didn't have before; rows of a point lie together."""

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, near, far, before = None, [], [], np.zeros(0, np.int64)

        def best() -> tuple[np.ndarray, np.ndarray, int]:
            ids, first = np.unique(np.concatenate(near), return_index=True)
            gaps = np.concatenate(far)[first]
            order = np.lexsort((ids, gaps))[:k]
            return ids[order], gaps[order], len(order) - int(np.isin(ids[order], before).sum())

        for batch in batches:
            out = []
            for point, a, b, fresh in zip(*(batch.column(c).to_pylist() for c in ("id", "near", "far", "fresh")), strict=True):
                if point != now:
                    if now is not None:
                        out.append((now, *best()))
                    now, near, far, before = point, [], [], np.zeros(0, np.int64)
                near.append(np.frombuffer(a, np.int64))
                far.append(np.frombuffer(b, np.float64))
                if fresh is not None:
                    before = near[-1]
            if out:
                yield _lists(*map(list, zip(*out, strict=True)))
        if now is not None:
            yield _lists([now], *([x] for x in best()))
    return merged


def _local_join(keep: int):
    """At each centre, compare its neighbours with one another; rows of a centre lie together."""

    def compare(members: list, vectors: list) -> Iterator[pa.RecordBatch]:
        ids, first = np.unique(np.array(members, np.int64), return_index=True)
        if len(ids) > 1:
            found = _nearest(ids, _matrix([vectors[i] for i in first]), keep)
            yield _lists(ids.tolist(), *map(list, found))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, members, vectors = None, [], []
        for batch in batches:
            for centre, member, vector in zip(*(batch.column(c).to_pylist() for c in ("centre", "id", "vector")), strict=True):
                if centre != now:
                    yield from compare(members, vectors)
                    now, members, vectors = centre, [], []
                members.append(member)
                vectors.append(vector)
        yield from compare(members, vectors)
    return joined


def _unpack(lists: DataFrame) -> DataFrame:
    """(id, other): a row for each neighbour."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [np.frombuffer(x, np.int64) for x in batch.column("near").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column("id").to_numpy(), [len(x) for x in near])),
                                              pa.array(np.concatenate([np.zeros(0, np.int64), *near]))], names=["id", "other"])

    return lists.select("id", "near").mapInArrow(rows, "id long, other long")


def _both_ways(graph: DataFrame, k: int, turn: int) -> DataFrame:
    """(centre, id): each point's neighbours and up to ``k`` of those that name it, others in each turn."""
    links = _unpack(graph)
    by_chance = Window.partitionBy("other").orderBy(F.xxhash64(F.lit(turn), "id"), "id")
    named = links.withColumn("_turn", F.row_number().over(by_chance)).where(F.col("_turn") <= k)
    return (links.select(F.col("id").alias("centre"), F.col("other").alias("id"))
                 .unionByName(named.select(F.col("other").alias("centre"), "id")))


_LIST = "id long, near binary, far binary, fresh int"


def _together(df: DataFrame, key: str) -> DataFrame:
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, key).sortWithinPartitions(key)


def build_graph(points: DataFrame, k: int = 24, settled: float = 0.05) -> DataFrame:
    """The neighbour graph of ``points`` (id, vector, place: the position along each of some random directions): id, near, far, fresh.

    ``near`` has up to ``k`` neighbour ids, nearest first, and ``far`` their squared
    distances.  In a round, a point named by many others hears from ``k`` of them;
    the others still hear from it.  Rounds go on until one replaces at most the share
    ``settled`` of all neighbours; ``fresh`` counts those of the last round.
    """
    ranges = math.ceil(points.count() / _RANGE)
    steps = [i / ranges for i in range(1, ranges)]
    directions = points.select(F.size("place")).first()
    cuts = np.zeros((directions[0] if directions else 0, 0))
    if steps and directions:
        cuts = np.array(points.agg(*[F.percentile_approx(F.col("place")[i], steps, max(10_000, 20 * ranges)) for i in range(directions[0])]).first())
    found = (points.select("place", "id", "vector").mapInArrow(_ranges(cuts), "part int, id long, vector binary")
                   .groupBy("part").applyInArrow(_neighbours_in_range(k // 2), _LIST))
    graph = _together(found, "id").mapInArrow(_merge(k), _LIST).checkpoint()
    vectors = points.select("id", "vector")
    turn, moving = 0, True
    while moving:
        around = _both_ways(graph, k, turn)
        offers = _together(around.join(vectors, "id").select("centre", "id", "vector"), "centre").mapInArrow(_local_join(k // 4), _LIST)
        graph = stored(_together(graph.unionByName(offers), "id").mapInArrow(_merge(k), _LIST), "graph")
        fresh, total = graph.agg(F.sum("fresh"), F.sum(F.length("near") / 8)).first()
        turn, moving = turn + 1, (fresh or 0) > settled * (total or 0)
    return graph


_BEAM = "query long, target binary, near binary, far binary, visited binary"


def _next_steps(expand: int):
    """The nearest points on each query's list that it hasn't visited."""

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ahead = [np.frombuffer(near, np.int64)[~np.frombuffer(visited, bool)][:expand]
                     for near, visited in zip(batch.column("near").to_pylist(), batch.column("visited").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column("query").to_numpy(), [len(x) for x in ahead])),
                                              pa.array(np.concatenate([np.zeros(0, np.int64), *ahead]))], names=["query", "id"])
    return steps


def _visit(expand: int, width: int):
    """Put the points next to those just visited on a query's list, which keeps the ``width`` nearest."""

    def visit(beam: pa.Table, offered: pa.Table) -> pa.Table:
        if not beam.num_rows:
            return beam
        row = beam.slice(0, 1).to_pylist()[0]
        near, far, visited = np.frombuffer(row["near"], np.int64), np.frombuffer(row["far"], np.float64), np.frombuffer(row["visited"], bool).copy()
        visited[np.flatnonzero(~visited)[:expand]] = True
        ids = offered.column("id").to_numpy()
        new = ~np.isin(ids, near)
        gaps = _distances(_matrix([row["target"]]), _matrix(offered.column("vector").filter(pa.array(new)).to_pylist()))[0] if new.any() else far[:0]
        ids, far, visited = np.append(near, ids[new]), np.append(far, gaps), np.append(visited, np.zeros(len(gaps), bool))
        order = np.lexsort((ids, far))[:width]
        return pa.table({"query": [row["query"]], "target": [row["target"]], "near": [ids[order].tobytes()], "far": [far[order].tobytes()],
                         "visited": [visited[order].tobytes()]})
    return visit


def _scan(points: DataFrame, starts: DataFrame, k: int, probes: int) -> DataFrame:
    """(query, id): the k nearest points of some queries, found by a scan of all points."""
    some = starts.orderBy(F.xxhash64("query"), "query").select("query", "id", "target").limit(probes).collect()
    queries, own = np.array([r["query"] for r in some], np.int64), np.array([r["id"] for r in some], np.int64)
    targets = [bytes(r["target"]) for r in some]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not targets:
                continue
            ids = batch.column("id").to_numpy()
            gaps = _distances(_matrix(targets), _matrix(batch.column("vector").to_pylist()))
            gaps[own[:, None] == ids] = np.inf
            best = np.argsort(gaps, axis=1, kind="stable")[:, :k]
            far = np.take_along_axis(gaps, best, axis=1).ravel()
            rows = pa.RecordBatch.from_arrays([pa.array(np.repeat(queries, best.shape[1])), pa.array(ids[best].ravel()), pa.array(far)],
                                              names=["query", "id", "gap"])
            yield rows.filter(pa.array(np.isfinite(far)))

    nearest = Window.partitionBy("query").orderBy("gap", "id")
    return (points.select("id", "vector").mapInArrow(measure, "query long, id long, gap double")
                  .withColumn("_place", F.row_number().over(nearest)).where(F.col("_place") <= k).select("query", "id"))


def search_graph(graph: DataFrame, points: DataFrame, starts: DataFrame, k: int = 10, expand: int = 64, width: int = 128, recall: float = 0.95,
                 probes: int = 200) -> DataFrame:
    """Greedy search: (query, id) with the nearest points found for each query, four times ``k`` at most.

    ``starts`` has query, target (the query's vector, packed like those of ``points``)
    and id (the point to start from).  Each query keeps a list of the ``width`` nearest points seen.  A round visits up to
    ``expand`` of them that it hasn't visited and measures their neighbours; a query is done when it has visited its whole list.
    If the share ``recall`` of the ``k`` nearest points of ``probes`` queries isn't found by then, all lists get
    twice as long and are visited again.
    """
    vectors = points.select("id", "vector")
    links = _both_ways(graph, 24, 0).groupBy("centre").agg(F.collect_set("id").alias("others")).checkpoint()
    right = _scan(points, starts, k, probes).checkpoint()
    wanted, total = right.count(), points.count()

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column("query"), batch.column("target"), pa.array([np.int64(x).tobytes() for x in batch.column("id").to_pylist()], pa.binary()),
                 pa.array([np.float64(0).tobytes()] * n, pa.binary()), pa.array([b"\0"] * n, pa.binary())], names=["query", "target", "near", "far", "visited"])

    beams = stored(starts.select("query", "target", "id").mapInArrow(start, _BEAM), "beams")
    while True:
        ahead = beams.select("query", "near", "visited").mapInArrow(_next_steps(expand), "query long, id long").checkpoint()
        if ahead.isEmpty():
            best = _unpack(beams.select(F.col("query").alias("id"), F.expr(f"substring(near, 1, {8 * 4 * k})").alias("near"))).toDF("query", "id")
            if width >= total or best.join(right, ["query", "id"]).count() >= recall * wanted:
                return best
            width *= 2
            beams = beams.withColumn("visited", F.expr("cast(repeat('\\0', int(length(near) / 8)) as binary)"))
            continue
        offered = (ahead.join(links, F.col("id") == F.col("centre")).select("query", F.explode("others").alias("id")).distinct()
                        .join(vectors, "id").select(F.col("query").alias("asked"), "id", "vector"))
        beams = stored(beams.groupBy("query").cogroup(offered.groupBy("asked")).applyInArrow(_visit(expand, width), _BEAM), "beams")


def nearest_neighbours(vectors: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """The k nearest other rows of each row whose vec_id is divisible by ``every``.

    ``vectors`` needs vec_id and embedding; other columns are ignored.  Vectors that
    are null, zero, of another length than most, or hold a null or non-finite
    component take no part.  Equal vectors are one point of the graph, and each of their
    rows can be a result.  Repeated rows count once.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in
    double precision.  Ties go to the smaller vec_id; a query with fewer than k
    other rows gets all of them.
    """
    work_dir(vectors.sparkSession)
    sound = F.expr("""vec_id IS NOT NULL AND size(embedding) > 0 AND exists(embedding, x -> x != 0)
                      AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))""")
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(F.coalesce(sound, F.lit(False)))
    length = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = length["n"] if length else 1
    rows = rows.where(F.size("embedding") == length).distinct()
    # of equal vectors, a query can need k rows besides its own
    first = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    copies = rows.withColumn("_turn", first).where(F.col("_turn") <= k + 1)
    directions = 10

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        way = np.random.default_rng(11).normal(size=(directions, length))
        for batch in batches:
            exact = batch.column("original").flatten().to_numpy().reshape(-1, length)
            with np.errstate(over="ignore", invalid="ignore"):
                place = np.nan_to_num(exact @ way.T)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("copies"), batch.column("original"), pa.array(_packed(exact), pa.binary()),
                 pa.array(list(place), pa.list_(pa.float64()))], names=["id", "copies", "original", "vector", "place"])

    points = (copies.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.collect_list("vec_id").alias("copies"))
                    .select("id", "copies", F.col("embedding").alias("original"))
                    .mapInArrow(pack, "id long, copies array<long>, original array<double>, vector binary, place array<double>").checkpoint())
    graph = build_graph(points)
    starts = (rows.where(F.col("vec_id") % every == 0)
                  .join(points.select("id", "original", F.col("vector").alias("target")), F.col("embedding") == F.col("original"))
                  .select(F.col("vec_id").alias("query"), "target", "original", "id"))
    found = search_graph(graph, points, starts, k)
    gap = F.sqrt(F.aggregate(F.zip_with("from", "original", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda a, b: a + b))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.join(points.select("id", "original", "copies"), "id").join(starts.select("query", F.col("original").alias("from")), "query")
                 .select(F.col("query").alias("query_id"), F.explode("copies").alias("vec_id"), gap.alias("score"))
                 .where("vec_id != query_id")
                 .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                 .select("query_id", "rank", "vec_id", "score"))
