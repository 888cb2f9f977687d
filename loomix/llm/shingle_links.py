"""Linking documents whose sets of word n-grams overlap (Jaccard), with R-trees over count vectors.

Each distinct set is a point: its n-grams are hashed into groups, and the
counts per group are its coordinates.  The sum of the smaller coordinates of two points
is at least the overlap of their sets, so an R-tree over the points finds, for
each set, the few others that may overlap enough; those are compared exactly.

Most sets can be left out beforehand: one with too many n-grams that no other set has
can't be alike enough to any.

To place sets that can link in one task, each set names its rarest n-grams, one more
than it can have apart from a set that is alike enough.  With one order of n-grams for all
sets, two such sets name at least one n-gram in common.  Sets that do, and whose counts
per group don't tell them apart, form a cluster, and each cluster has its own R-tree.  Phrases
that many texts have seldom connect anything, nor do long texts with one rare phrase in common,
so clusters don't grow together in a large corpus.  Large clusters are cut into
blocks with a tree each.  What is linked within a block is then stood for by one set, until
those sets fit a block.  Only sets that are still apart from their cluster's largest group
are compared with the other blocks, so no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomix.llm.components import connected_components
from loomix.llm.word_hash import hash_words, mix, runs, text_blocks
from loomix.session import work_dir

_AXES = 32
_LEAF = 32
_SLOT_BITS = 21  # of the table that tells rare n-grams from common ones
_FILTER = 1 << 18  # 64-bit words of a row filter
_TEXT_BYTES = 2 << 20  # of text that is hashed at a time
_GROUP = 1 << 20  # n-grams that are sorted at a time
_FEW = 8  # sets with an n-gram in common, of which all pairs are compared at once
_CROWD = 10_000  # and so many that they are put in one cluster without comparing them
_MARK = np.dtype([("gram", "<u4"), ("set", "<i8"), ("size", "<u4"), ("counts", "u1", _AXES)])


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text, sorted, and the bounds of the texts among them.

    A text with fewer words has one n-gram, all its words; one without words has none.
    """
    words, before = hash_words(texts, lower=True)
    grams = runs(words, n)
    text_of_word = np.repeat(np.arange(len(texts)), np.diff(before))
    inside = text_of_word[:len(grams)] == text_of_word[n - 1:n - 1 + len(grams)]
    values, owner = grams[inside], text_of_word[:len(grams)][inside]
    short = np.flatnonzero((np.diff(before) > 0) & (np.diff(before) < n))
    whole = np.array([runs(words[before[i]:before[i + 1]], before[i + 1] - before[i])[0] for i in short], np.uint64)
    values, owner = np.concatenate([values, whole]), np.concatenate([owner, short])
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[new], owner[new]
    return values, np.searchsorted(owner, np.arange(len(texts) + 1))


def set_ids(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """An id of each set from its n-grams in any order; -1 for empty sets."""
    out = np.full(len(at) - 1, -1, np.int64)
    full = np.flatnonzero(np.diff(at))
    if len(full):
        out[full] = (mix(np.add.reduceat(mix(values), at[full])) >> np.uint64(1)).astype(np.int64)
    return out


def _counted(values: np.ndarray, least: float) -> np.ndarray:
    """Which n-grams are counted: a fixed share of all hashes, three times what alike sets can differ in."""
    return (values >> np.uint64(16) & np.uint64(0xFFFF)) < min(1.0, 3 * (1 - least)) * 0x10000


def _sets(n: int, least: float):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, size=_TEXT_BYTES):
            values, at = shingle_sets(block.column("text"), n)
            before = np.concatenate([[0], np.cumsum(_counted(values, least))])
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), block.column("uid"), pa.array(np.diff(at)), pa.array(np.diff(before[at])), pa.array(set_ids(values, at))],
                names=["doc_id", "uid", "n_shingles", "n_counted", "set_id"])
    return make


def _dealt_grams(n: int, least: float, groups: int):
    """Each set's counted n-grams, dealt out by their hash.

    N-grams that several sets of a block have are counted here, and go out once, without a
    set; so a very common one comes from each block once.  The counts are dealt out by set.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, size=_TEXT_BYTES):
            values, at = shingle_sets(block.column("text"), n)
            ids, sizes = set_ids(values, at), np.diff(at)
            one_text = np.zeros(len(ids), bool)
            one_text[np.unique(ids, return_index=True)[1]] = True
            inside = np.repeat(one_text, sizes) & _counted(values, least)
            gram, owner = values[inside], np.repeat(ids, sizes)[inside]
            order = np.argsort(gram)
            gram, owner = gram[order], owner[order]
            new = np.diff(gram, prepend=~gram[:1]) != 0
            alone = new & np.append(new[1:], True)[:len(new)]
            common, counts = np.unique(owner[~alone], return_counts=True)
            owner = np.where(alone, owner, -1)[new]
            gram = gram[new]
            group = (gram % np.uint64(groups)).astype(np.int32)
            order = np.argsort(group, kind="stable")
            group, short, owner = group[order], (gram[order] >> np.uint64(32)).astype(np.uint32), owner[order]
            place = (common % groups).astype(np.int32)
            order = np.argsort(place, kind="stable")
            place, counted = place[order], np.stack([common, counts], axis=1).astype(np.int64)[order]
            filled = np.union1d(group, place)

            def dealt(values: np.ndarray, groups_of_values: np.ndarray, filled: np.ndarray = filled) -> pa.Array:
                ends = np.searchsorted(groups_of_values, filled, "right")
                return pa.array([values[a:b].tobytes() for a, b in zip([0, *ends], ends, strict=False)], pa.binary())

            yield pa.RecordBatch.from_arrays(
                [pa.array(filled, pa.int32()), dealt(short, group), dealt(owner, group), dealt(counted, place)],
                names=["group", "grams", "sets", "counted"])
    return emit


def _shared_grams(groups: int):
    """How many counted n-grams of each set other sets have, too; never too few.  Packed, and dealt out by set."""

    def count(table: pa.Table) -> pa.Table:
        gram = np.frombuffer(b"".join(table.column("grams").to_pylist()), np.uint32)
        owner = np.frombuffer(b"".join(table.column("sets").to_pylist()), np.int64)
        counted = np.frombuffer(b"".join(table.column("counted").to_pylist()), np.int64).reshape(-1, 2)
        order = np.lexsort((owner, gram))
        gram, owner = gram[order], owner[order]
        first = np.flatnonzero(np.diff(gram.astype(np.int64), prepend=-1))
        last = np.append(first, len(gram))[1:] - 1
        shared = np.repeat((owner[first] != owner[last]) | (owner[first] == -1), last - first + 1) & (owner != -1)
        found = np.concatenate([np.stack(np.unique(owner[shared], return_counts=True), axis=1), counted])
        place = found[:, 0] % groups
        order = np.argsort(place, kind="stable")
        place, found = place[order], found[order]
        cuts = np.flatnonzero(np.diff(place, prepend=-1, append=-1)) if len(place) else np.zeros(1, np.int64)
        return pa.table({"place": pa.array(place[cuts[:-1]], pa.int64()),
                         "counted": pa.array([found[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())})
    return count


def _counts_of_sets(table: pa.Table) -> pa.Table:
    """The sum of each set's counts."""
    counted = np.frombuffer(b"".join(table.column("counted").to_pylist()), np.int64).reshape(-1, 2)
    counted = counted[np.argsort(counted[:, 0], kind="stable")]
    first = np.flatnonzero(np.concatenate([[True], np.diff(counted[:, 0]) != 0]))
    return pa.table({"set_id": counted[first, 0], "shared": np.add.reduceat(counted[:, 1], first)})


def _axis(values: np.ndarray) -> np.ndarray:
    """The coordinate that counts each n-gram."""
    return (values >> np.uint64(59)).astype(np.int64)


def _slots(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def _gram_counts(texts: DataFrame, n: int) -> np.ndarray:
    """About how common n-grams are: occurrences in ``texts`` by slot, a table of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _SLOT_BITS, np.int64)
        for block in text_blocks(batches, size=_TEXT_BYTES):
            total += np.bincount(_slots(shingle_sets(block.column("text"), n)[0]), minlength=len(total))
        pieces = total.astype(np.uint32).reshape(64, -1)
        filled = np.flatnonzero(pieces.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), pa.array([pieces[i].tobytes() for i in filled], pa.binary())],
                                         names=["piece", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.uint32).astype(np.int64) for x in table.column("counts").to_pylist())
        return pa.table({"piece": table.column("piece")[:1], "counts": [np.minimum(total, 0xFFFFFFFF).astype(np.uint32).tobytes()]})

    found = (texts.select("text").mapInArrow(count, "piece int, counts binary").groupBy("piece").applyInArrow(add, "piece int, counts binary"))
    out = np.zeros((64, (1 << _SLOT_BITS) // 64), np.uint32)
    for row in found.collect():  # 64 rows at most
        out[row["piece"]] = np.frombuffer(row["counts"], np.uint32)
    return out.ravel()


def _rare_grams(n: int, least: float, groups: int, common: np.ndarray):
    """Each set's rarest n-grams, one more than it can have apart from an alike set, dealt out by their hash.

    Each comes with the set's size and its counts per axis, modulo 256.
    """

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, size=_TEXT_BYTES):
            values, at = shingle_sets(block.column("text"), n)
            ids, sizes = set_ids(values, at), np.diff(at)
            owner = np.repeat(np.arange(len(ids)), sizes)
            counts = np.bincount(owner * _AXES + _axis(values), minlength=len(ids) * _AXES).reshape(-1, _AXES).astype(np.uint8)
            order = np.lexsort((values, common[_slots(values)], owner))  # one order of all n-grams for all sets
            place = np.arange(len(values)) - np.repeat(at[:-1], sizes)
            first = place < np.repeat(sizes - np.ceil(sizes * least - 1e-9) + 1, sizes)
            gram, owner = values[order][first], owner[first]
            group = (gram % np.uint64(groups)).astype(np.int32)
            order = np.argsort(group, kind="stable")
            group, gram, owner = group[order], gram[order], owner[order]
            marks = np.empty(len(gram), _MARK)
            marks["gram"], marks["set"], marks["size"], marks["counts"] = gram >> np.uint64(32), ids[owner], sizes[owner], counts[owner]
            cuts = np.flatnonzero(np.diff(group, prepend=-1, append=-1)) if len(group) else np.zeros(1, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(group[cuts[:-1]], pa.int32()), pa.array([marks[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())],
                names=["group", "marks"])
    return emit


def _neighbours_by_gram(least: float):
    """Links that connect all sets that have a rare n-gram in common and may be alike by their counts."""

    def may_be_alike(one: np.ndarray, two: np.ndarray) -> np.ndarray:
        apart = np.abs((one["counts"] - two["counts"]).view(np.int8).astype(np.int16)).sum(axis=-1)  # never more than the n-grams that one of them lacks
        return apart <= (1 - least) / (1 + least) * (one["size"].astype(np.int64) + two["size"]) + 1e-6

    def link(table: pa.Table) -> pa.Table:
        marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), _MARK)
        marks = marks[np.lexsort((marks["set"], marks["gram"]))]
        gram, ids = marks["gram"], marks["set"]
        first = np.flatnonzero(np.diff(gram.astype(np.int64), prepend=-1))
        many = np.diff(first, append=len(marks))
        found = [np.zeros((0, 2), np.int64)]
        few = np.repeat(many <= _FEW, many)
        for step in range(1, _FEW):
            i = np.flatnonzero(few[step:] & (gram[step:] == gram[:-step]))
            i = i[may_be_alike(marks[i], marks[i + step])]
            found.append(np.stack([ids[i + step], ids[i]], axis=1))
        for a, n in zip(first[many > _FEW], many[many > _FEW], strict=True):
            left, todo = np.arange(a + 1, a + n), [a]
            while len(left):
                if not todo:
                    todo, left = [left[0]], left[1:]
                i = todo.pop()
                near = may_be_alike(marks[i], marks[left]) if n <= _CROWD else np.ones(len(left), bool)
                found.append(np.stack([ids[left[near]], np.full(near.sum(), ids[i])], axis=1))
                todo += left[near].tolist()
                left = left[~near]
        pairs = np.concatenate(found)
        pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})
    return link


class CountTree:
    """An R-tree over count vectors, packed by repeated halving along the widest axis."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray) -> None:
        leaves, todo = [], [np.arange(len(points))]
        while todo:
            part = todo.pop()
            if len(part) <= _LEAF:
                leaves.append(part)
                continue
            axis = np.ptp(points[part], axis=0).argmax()
            part = part[np.argsort(points[part, axis], kind="stable")]
            todo += [part[:len(part) // 2], part[len(part) // 2:]]
        self.leaves = leaves
        self.levels = [(np.array([points[x].max(axis=0) for x in leaves]), np.array([sizes[x].min() for x in leaves]))]
        while len(self.levels[-1][0]) > 8:
            top, small = self.levels[-1]
            cut = np.arange(0, len(top), 8)
            self.levels.append((np.maximum.reduceat(top, cut), np.minimum.reduceat(small, cut)))

    def search(self, point: np.ndarray, size: int, share: float) -> Iterator[np.ndarray]:
        """Leaves that may hold a set whose overlap is at least ``share`` of both sizes together."""
        among = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            top, small = self.levels[depth]
            among = among[np.minimum(top[among], point).sum(axis=1) >= share * (small[among] + size) - 1e-6]
            if depth:
                among = (among[:, None] * 8 + np.arange(8)).ravel()
                among = among[among < len(self.levels[depth - 1][0])]
        return (self.leaves[i] for i in among)


def link_sets(sets: list[np.ndarray], least: float, left: int | None = None, known: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all sets whose Jaccard similarity is at least ``least``.

    Pairs that earlier links connect already aren't compared, so near copies cost
    about one comparison each; ``known`` has equal values for sets that are connected beforehand.
    With ``left``, only pairs of one of the first ``left`` sets with one of the others are looked for.
    """
    share = least / (1 + least)
    sizes = np.array([len(x) for x in sets])
    points = np.stack([np.bincount(_axis(x), minlength=_AXES) for x in sets]).astype(np.int32)
    group = np.arange(len(sets)) if known is None else np.unique(known, return_inverse=True)[1]
    start = left or 0
    tree, links = CountTree(points[start:], sizes[start:]), []
    for i in range(left or len(sets)):
        for leaf in tree.search(points[i], sizes[i], share):
            leaf = leaf + start
            leaf = leaf[(group[leaf] != group[i]) & ((leaf > i) | (left is not None))]
            leaf = leaf[np.minimum(points[leaf], points[i]).sum(axis=1) >= share * (sizes[leaf] + sizes[i]) - 1e-6]
            for j in leaf:
                if group[j] == group[i]:
                    continue
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if common >= least * (sizes[i] + sizes[j] - common) - 1e-9:
                    links.append((i, int(j)))
                    group[group == group[j]] = group[i]
    return links


def _grams(n: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, size=_TEXT_BYTES):
            values, at = shingle_sets(block.column("text"), n)
            grams = pa.array([values[a:b].tobytes() for a, b in zip(at, at[1:], strict=False)], pa.binary())
            yield pa.RecordBatch.from_arrays([block.column("set_id"), grams], names=["set_id", "grams"])
    return make


def _links_of_blocks(least: float):
    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cluster", "ascending"), ("one", "ascending"), ("two", "ascending"), ("side", "ascending"), ("set_id", "ascending")])
        key = np.stack([table.column(c).to_numpy() for c in ("cluster", "one", "two")], axis=1)
        cuts = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]).any(axis=1), [True]])) if len(key) else []
        ids, side, known = (table.column(c).to_numpy() for c in ("set_id", "side", "label"))
        grams = [np.frombuffer(x, np.uint64) for x in table.column("grams").to_pylist()]
        found = [np.zeros((0, 2), np.int64)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            left = None if key[a, 1] == key[a, 2] else int((side[a:b] == 0).sum())
            if b - a > 1 and left != 0 and left != b - a:
                found += [ids[a + np.array(links)] for links in [link_sets(grams[a:b], least, left, known[a:b])] if links]
        pairs = np.concatenate(found)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})
    return search


def _links_of_clusters(texts: DataFrame, clusters: DataFrame, words: int, least: float, block: int, groups: int) -> DataFrame:
    """Links (a, b) that connect all alike sets of each cluster.

    ``texts`` has set_id and text, ``clusters`` set_id and cluster.
    """
    def search(placed: DataFrame) -> DataFrame:
        """``placed``: set_id, label, cluster, and the two blocks (one, two) that are compared, with the set's side."""
        few = _may_match(texts, placed, "set_id").where("listed").select("set_id", "text")
        grams = few.mapInArrow(_grams(words), "set_id long, grams binary")
        return (grams.join(placed, "set_id").withColumn("group", F.pmod(F.xxhash64("cluster", "one", "two"), F.lit(groups)))
                     .groupBy("group").applyInArrow(_links_of_blocks(least), "a long, b long").checkpoint())

    def block_of(blocks: str) -> Column:
        return F.pmod(F.xxhash64("set_id"), F.col(blocks)).cast("int")

    def labelled(sets: DataFrame, links: DataFrame) -> DataFrame:
        named = connected_components(links).withColumnsRenamed({"node": "set_id", "component": "label"})
        return sets.select("set_id", "cluster").join(named, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))

    links, heads, large, left = None, clusters, None, None
    while True:
        blocks = heads.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
        heads = heads.join(blocks, "cluster").select("set_id", "cluster", "blocks").checkpoint()
        own = block_of("blocks")
        found = search(heads.select("set_id", F.col("set_id").alias("label"), "cluster", own.alias("one"), own.alias("two"), F.lit(0).alias("side")))
        links = found if links is None else links.unionByName(found)
        heads = heads.where("blocks > 1")
        large = heads if large is None else large
        before, left = left, heads.count()
        if not left or (before and left > before / 2):
            break
        heads = labelled(heads, links).where("label = set_id")
    if large.isEmpty():
        return links

    named = labelled(large, links).checkpoint()
    sizes = named.groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("n"))
    parts = (sizes.groupBy("cluster").agg(F.max(F.struct("n", "label")).alias("most"), F.sum("n").alias("n")).where("n > most.n")
                  .select("cluster", F.col("most.label").alias("largest"), F.ceil(F.col("most.n") / (4 * block)).cast("int").alias("inner"),
                          F.ceil((F.col("n") - F.col("most.n")) / (4 * block)).cast("int").alias("outer")))
    inside = F.col("label") == F.col("largest")
    apart = (named.join(parts, "cluster")
                  .withColumn("own", F.when(inside, block_of("inner")).otherwise(F.col("inner") + block_of("outer")))
                  .withColumn("other", F.explode(F.sequence(F.when(inside, F.col("inner")).otherwise(0), F.col("inner") + F.col("outer") - 1))))
    return links.unionByName(search(apart.select("set_id", "label", "cluster", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"),
                                                 (F.col("own") > F.col("other")).cast("int").alias("side"))))


def _may_match(rows: DataFrame, keys: DataFrame, key: str = "uid") -> DataFrame:
    """``rows`` with ``listed``: true for each row whose ``key``, a hash, is among ``keys``, and for few others.

    The keys are hashed into bits, a table of fixed size that every task gets.  So the texts of
    rows that have no match needn't be shuffled to find that out.
    """
    place = F.expr(f"{key} & {_FILTER - 1}")
    bit = F.expr(f"shiftleft(1L, int(shiftrightunsigned({key}, 40) & 63))")
    bits = keys.groupBy(place.alias("_place")).agg(F.bit_or(bit).alias("_bits"))
    joined = rows.join(F.broadcast(bits), place == F.col("_place"), "left")
    return joined.select(*rows.columns, F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False)).alias("listed"))


def _groups(sets: DataFrame, grams: Column) -> int:
    """How many groups n-grams are dealt out to.

    Every task has a row for every group, so there are no more than memory needs, however many partitions a shuffle has.
    """
    return 1 + int(sets.agg(F.sum(grams)).first()[0] or 0) // _GROUP


def _linked_sets(docs: DataFrame, words: int, least: float, block: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Each row's set (doc_id, uid, n_shingles, set_id), each set's owner, and the component of each set that links."""
    spark = docs.sparkSession
    work_dir(spark)
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("uid"))
    sets = rows.mapInArrow(_sets(words, least), "doc_id long, uid long, n_shingles long, n_counted long, set_id long").checkpoint()
    owners = sets.where("set_id >= 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.min("uid").alias("uid"), F.max("n_shingles").alias("size"), F.max("n_counted").alias("counted"))
    groups = _groups(sets, F.col("n_counted"))
    shared = (rows.select("text").mapInArrow(_dealt_grams(words, least, groups), "group int, grams binary, sets binary, counted binary")
                  .groupBy("group").applyInArrow(_shared_grams(groups), "place long, counted binary")
                  .groupBy("place").applyInArrow(_counts_of_sets, "set_id long, shared long"))
    alone = F.col("counted") - F.coalesce("shared", F.lit(0))  # n-grams that no other set has
    likely = owners.join(shared, "set_id", "left").where(alone <= F.col("size") * (1 - least) + 1e-6).select("set_id", "uid", "size").checkpoint()
    texts = _may_match(rows, likely).where("listed").join(likely, "uid").select("set_id", "text").checkpoint()  # one text of each set that may link

    rare = _rare_grams(words, least, _groups(likely, 4 * (F.col("size") * (1 - least) + 1)), _gram_counts(texts, words))  # a mark is as long as four n-grams
    same = (texts.select("text").mapInArrow(rare, "group int, marks binary")
                 .groupBy("group").applyInArrow(_neighbours_by_gram(least), "a long, b long"))
    clusters = connected_components(same).withColumnsRenamed({"node": "set_id", "component": "cluster"})
    links = _links_of_clusters(texts, clusters, words, least, block, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    return sets, owners, connected_components(links).withColumnsRenamed({"node": "set_id"})


def link_documents(docs: DataFrame, words: int = 5, least: float = 0.8, block: int = 1000) -> DataFrame:
    """Connect documents whose sets of ``words``-word n-grams have a Jaccard similarity of at least ``least``.

    Words are runs without ASCII white space, with A-Z lower-cased.  A text with
    fewer words has one n-gram, all of them.  ``docs`` needs doc_id (integer) and
    text; other columns are ignored.  ``block`` is about the most sets of a cluster that
    a task links at once; sets left apart are compared in blocks of four times as many.

    Returns one row per input row: doc_id, n_shingles and component_id, the smallest
    doc_id that links lead to, its own included.  Null and empty texts and those
    of white space have no n-gram and link with nothing.  Rows that repeat a doc_id
    are compared like any others.  A null doc_id is no one's component: its own is null
    unless it links to another.
    """
    sets, owners, named = _linked_sets(docs, words, least, block)
    smallest = (named.join(owners, "set_id").groupBy("component").agg(F.min("doc_id").alias("linked")))
    label = owners.join(named.join(smallest, "component").select("set_id", "linked"), "set_id", "left").select(
        "set_id", F.coalesce("linked", "doc_id").alias("component_id"))
    return (sets.join(label, "set_id", "left")
                .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_each_group(docs: DataFrame, words: int = 5, least: float = 0.8, block: int = 1000) -> DataFrame:
    """One row of each group that ``link_documents`` connects, with all columns of ``docs``.

    The row with the smallest doc_id stays (null last), of several the one with the smallest
    hash of doc_id and text, and of those that are equal in both, the first by the other
    columns.  Texts without n-grams all stay.
    """
    sets, _, named = _linked_sets(docs, words, least, block)
    sets = sets.where("set_id >= 0")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "uid")).alias("first")
    kept = (sets.groupBy("set_id").agg(first).join(named, "set_id", "left")
                .groupBy(F.coalesce("component", "set_id")).agg(F.min("first").alias("first"))
                .select(F.col("first.uid").alias("uid"), F.lit(True).alias("stays")))
    judged = sets.groupBy("uid").agg(F.count(F.lit(1)).alias("n")).join(kept, "uid", "left").where("stays IS NULL OR n > 1").checkpoint()
    repeated = judged.where("stays").select("uid")
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", "text").alias("uid"))
    told = _may_match(keyed, judged)
    left = told.where("NOT listed").select("row.*").unionByName(
        told.where("listed").join(judged.select("uid"), "uid", "left_anti").select("row.*"))
    if repeated.isEmpty():
        return left
    once = _may_match(keyed, repeated).where("listed").join(repeated, "uid", "left_semi").groupBy("uid").agg(F.min("row").alias("row"))
    return left.unionByName(once.select("row.*"))
