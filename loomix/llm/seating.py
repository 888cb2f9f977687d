"""A hierarchical Pitman-Yor language model of word pairs, learned and applied with Spark.

Each word is a context: a restaurant where the words that follow it are customers, seated at tables
that serve one word each.  Every table is a customer of the parent restaurant that all contexts
share, whose own tables draw from smoothed word counts.  How many tables serve a word is sampled by
Gibbs sweeps: the customers of one word are seated anew, one after the other, given all other tables.

Contexts are dealt out to tasks by hash.  During the sweeps a task has its own copy of the parent
restaurant, filled by its own contexts; afterwards the copies are added up.  A context with a thousandth of
all words or more is dealt out in parts; at most a thousand can be that frequent.

Texts are turned into blocks once: a list of distinct words and a position in it for each token.  Counts and
tables travel to the blocks, not tokens to the counts, so a task holds one block or one share of the contexts.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomix.llm.word_hash import hash_words, mix, text_blocks
from loomix.session import new_folder, work_dir

_END = np.uint64(1)  # the token that ends a text, and the context that its first word has
_PARTS = 64
_GUESTS = 200_000  # tokens for each copy of the parent restaurant, at least
_OFTEN = 1000
_LEAST = 256  # hashes from which the number of different followers is told, to about 6 %


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes."""
    raw = values.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True), kind)


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    parts = [unpack(x, kind) for x in column.to_pylist() if x is not None]
    return np.concatenate(parts) if parts else np.zeros(0, kind)


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each write as soon as it is done, instead of when the driver happens to collect garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block of texts."""
    for block in text_blocks(batches):
        hashes, before = hash_words(block.column("text"), lower=True)
        ends = before[1:] + np.arange(1, block.num_rows + 1)  # each text has one token more than words
        tokens = np.full(ends[-1] if len(ends) else 0, _END)
        inside = np.ones(len(tokens), bool)
        inside[ends - 1] = False
        tokens[inside] = hashes
        words, place = np.unique(tokens, return_inverse=True)
        held = block.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
        learned = int(np.diff(ends, prepend=0)[~held].sum())
        yield pa.RecordBatch.from_arrays(
            [pa.array([block.column("doc_id").to_pylist()], pa.list_(pa.int64())), pa.array([pack(held)], pa.binary()), pa.array([pack(ends.astype(np.int64))], pa.binary()),
             pa.array([pack(words)], pa.binary()), pa.array([pack(place.astype(np.uint32))], pa.binary()), pa.array([learned], pa.int64())],
            names=["doc_ids", "held", "ends", "words", "tokens", "learned"])


_BLOCK = "doc_ids array<long>, held binary, ends binary, words binary, tokens binary, learned long"


def _parts(contexts: np.ndarray, followers: np.ndarray, frequent: dict[int, float]) -> np.ndarray:
    """An id for the context of each pair, or for the part of it that the follower belongs to."""
    part = np.where(np.isin(contexts, np.array(list(frequent), np.uint64)), mix(followers) % np.uint64(_PARTS), np.uint64(0))
    return mix(contexts + part)


class _Block:
    """A block's tokens, its distinct pairs by group of contexts, and its words by group."""

    def __init__(self, held: bytes, ends: bytes, words: bytes, tokens: bytes, groups: int, frequent: dict[int, float]) -> None:
        self.held, self.ends, self.words = unpack(held, bool), unpack(ends, np.int64), unpack(words, np.uint64)
        self.tokens = unpack(tokens, np.uint32).astype(np.int64)
        self.learned = np.repeat(~self.held, np.diff(self.ends, prepend=0))
        contexts = np.roll(self.tokens, 1)
        contexts[np.append(0, self.ends[:-1])] = np.searchsorted(self.words, _END)
        codes, self.pair = np.unique(contexts * len(self.words) + self.tokens, return_inverse=True)
        self.contexts, self.followers = codes // len(self.words), codes % len(self.words)
        self.n_pairs = np.bincount(self.pair[self.learned], minlength=len(codes))
        self.n_words = np.bincount(self.tokens[self.learned], minlength=len(self.words))
        self.pair_group = (_parts(self.words[self.contexts], self.words[self.followers], frequent) % np.uint64(groups)).astype(np.int32)
        self.pair_order = np.argsort(self.pair_group, kind="stable")
        self.word_group = (mix(self.words) % np.uint64(groups)).astype(np.int32)
        self.word_order = np.argsort(self.word_group, kind="stable")


def _cut(group: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """The groups that occur in sorted ``group``, and where each lies."""
    cuts = np.flatnonzero(np.diff(group, prepend=-1, append=-1)) if len(group) else np.zeros(1, np.int64)
    return group[cuts[:-1]], [slice(a, b) for a, b in zip(cuts, cuts[1:], strict=False)]


def _rows_of(batch: pa.RecordBatch, groups: int, frequent: dict[int, float]) -> Iterator[tuple[int, _Block]]:
    for i in range(batch.num_rows):
        yield batch.column("block")[i].as_py(), _Block(*(batch.column(c)[i].as_py() for c in ("held", "ends", "words", "tokens")), groups, frequent)


def _often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with a thousandth of a block's tokens, and the least hashes of those that follow them.

    A word that has this share of all tokens has it in a block, too.
    """
    for batch in batches:
        for _, block in _rows_of(batch, 1, {}):
            many = np.flatnonzero(block.n_words * _OFTEN >= max(1, block.n_words.sum()))
            learned = block.n_pairs > 0
            contexts, hashes = block.contexts[learned], (mix(~block.words) >> np.uint64(1)).astype(np.int64)[block.followers[learned]]
            ends = np.searchsorted(contexts, many, "right")
            least = [np.sort(hashes[a:b])[:_LEAST] for a, b in zip(np.searchsorted(contexts, many), ends, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(block.words[many].view(np.int64)), pa.array(block.n_words[many]), pa.array(least, pa.list_(pa.int64()))],
                                             names=["id", "n", "least"])


def _frequent_contexts(blocks: DataFrame, total: int) -> dict[int, float]:
    """The words with a thousandth of all tokens, a thousand at most, and about how many different ones follow each."""
    seen = blocks.mapInArrow(_often, "id long, n long, least array<long>").checkpoint()
    frequent = seen.groupBy("id").agg(F.sum("n").alias("n")).where(F.col("n") * _OFTEN >= total).select("id")
    place = F.row_number().over(Window.partitionBy("id").orderBy("hash"))
    hashes = seen.join(frequent, "id").select("id", F.explode("least").alias("hash")).distinct().withColumn("_place", place).where(F.col("_place") <= _LEAST)
    found = hashes.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.max("hash").alias("last")).collect()
    return {r["id"] % (1 << 64): r["n"] if r["n"] < _LEAST else (_LEAST - 1) * 2.0 ** 63 / r["last"] for r in found}


def _dealt_pairs(groups: int, frequent: dict[int, float]):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, block in _rows_of(batch, groups, frequent):
                order = block.pair_order
                filled, parts = _cut(block.pair_group[order])
                words, n = block.words, block.n_pairs[order].astype(np.uint32)
                columns = words[block.contexts[order]], words[block.followers[order]], n
                yield pa.RecordBatch.from_arrays(
                    [pa.array(filled, pa.int32()), pa.array([key] * len(filled), pa.int64()), *(pa.array([pack(c[p]) for p in parts], pa.binary()) for c in columns)],
                    names=["group", "block", "context", "word", "n"])
    return emit


def _dealt_words(groups: int, frequent: dict[int, float]):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, block in _rows_of(batch, groups, frequent):
                filled, parts = _cut(block.word_group[block.word_order])
                words, n = block.words[block.word_order], block.n_words[block.word_order].astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(filled, pa.int32()), pa.array([key] * len(filled), pa.int64()), pa.array([pack(words[p]) for p in parts], pa.binary()),
                     pa.array([pack(n[p]) for p in parts], pa.binary())], names=["group", "block", "ids", "n"])
    return emit


def seat(customers: np.ndarray, fresh: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Seat the customers of each word one after the other; returns the number of tables.

    ``fresh`` is the weight of a new table; a taken one weighs its customers less ``discount``.  After the first 32
    customers, those that add at most a sixteenth are seated together.
    """
    tables = (customers > 0).astype(np.int64)
    left = np.flatnonzero(customers > 1)
    seated = 1
    while len(left):
        more = np.minimum(max(1, seated // 16) if seated > 32 else 1, customers[left] - seated)
        chance = fresh[left] / (fresh[left] + seated - discount * tables[left])
        tables[left] += rng.binomial(more, np.clip(chance, 0, 1))
        seated += max(1, seated // 16) if seated > 32 else 1
        left = left[customers[left] > seated]
    return tables


def _sample(groups: int, frequent: dict[int, float], discount: float, strength: float, warm: int, sweeps: int):
    """Seat the customers of a group's contexts.

    Returns for each block what its pairs have left after discounts, and for each group of words the
    mean number of tables that a word has as a context and as a follower.
    """

    def sample(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        context, word = (_joined(table.column(c), np.uint64) for c in ("context", "word"))
        part = _parts(context, word, frequent)
        n = _joined(table.column("n"), np.uint32).astype(np.int64)
        order = np.lexsort((word, part))
        new = np.ones(len(order), bool)
        new[1:] = (part[order][1:] != part[order][:-1]) | (word[order][1:] != word[order][:-1])
        pair = np.empty(len(order), np.int64)
        pair[order] = np.cumsum(new) - 1
        first = order[new]
        customers = np.bincount(pair, n, minlength=len(first)).astype(np.int64)
        rooms, room = np.unique(part[first], return_inverse=True)
        names, name = np.unique(word[first], return_inverse=True)
        # of a frequent context this is one part of many; the others have as many tables for each follower
        here = np.bincount(room, customers > 0, minlength=len(rooms))[room]
        scale, known = np.ones(len(first)), np.array(sorted(frequent), np.uint64)
        split = np.isin(context[first], known)
        followers = np.array([frequent[int(x)] for x in known])
        scale[split] = followers[np.searchsorted(known, context[first][split])] / np.maximum(here[split], 1)
        rng = np.random.default_rng([11, int(table.column("group")[0].as_py())])
        tables, mean = (customers > 0).astype(np.int64), np.zeros(len(first))
        for turn in range(warm + sweeps):
            served = np.bincount(name, tables, minlength=len(names))
            parent = (served + 1 / max(1, len(names))) / (served.sum() + 1)
            others = scale * np.bincount(room, tables, minlength=len(rooms))[room] - tables
            tables = seat(customers, (strength + discount * others) * parent[name], discount, rng)
            if turn >= warm:
                mean += tables / sweeps
        kept = (customers - discount * mean).astype(np.float32)[pair]
        sizes = [int.from_bytes(x[:8], "little") // 8 for x in table.column("context").to_pylist()]
        ends = np.cumsum(sizes)
        replies = [pack(kept[b - size:b]) for size, b in zip(sizes, ends, strict=True)]

        ids, place = np.unique(np.concatenate([context[first], word[first]]), return_inverse=True)
        as_context = np.bincount(place[:len(first)], mean, minlength=len(ids))
        as_word = np.bincount(place[len(first):], mean, minlength=len(ids))
        group = (mix(ids) % np.uint64(groups)).astype(np.int32)
        order = np.argsort(group, kind="stable")
        filled, parts = _cut(group[order])
        none = [None] * len(filled)
        columns = [[pack(x[order][p]) for p in parts] for x in (ids, as_context, as_word)]
        return pa.table({"group": pa.array([*table.column("group").to_pylist(), *filled.tolist()], pa.int32()),
                         "block": pa.array([*table.column("block").to_pylist(), *none], pa.int64()), "kept": pa.array([*replies, *none], pa.binary()),
                         **{name: pa.array([None] * len(replies) + x, pa.binary()) for name, x in zip(("ids", "as_context", "as_word"), columns, strict=True)}})
    return sample


def _add_up(discount: float, strength: float, total: int):
    """Counts and tables of each word for the blocks that have it, and their sums over the group."""

    def add(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        lists = [unpack(x, np.uint64) for x in table.column("ids").to_pylist()]
        ids, place = np.unique(np.concatenate(lists), return_inverse=True)
        sums = []
        for column in ("n", "as_context", "as_word"):
            values = np.concatenate([np.zeros(len(a)) if x is None else unpack(x, np.float64) for a, x in zip(lists, table.column(column).to_pylist(), strict=True)])
            sums.append(np.bincount(place, values, minlength=len(ids)))
        n, as_context, as_word = sums
        rng = np.random.default_rng([12, int(table.column("group")[0].as_py())])
        guests = np.ceil(as_word).astype(np.int64)
        tables = seat(guests, strength * (n + 0.5) / (total + 1), discount, rng)
        rows = np.stack([n, as_context, np.maximum(as_word - discount * tables, 0)], axis=1)
        at = np.cumsum([0, *map(len, lists)])
        replies = [(key, pack(rows[place[a:b]])) for key, a, b in zip(table.column("block").to_pylist(), at, at[1:], strict=False) if key is not None]
        sums = [float((n > 0).sum()), float(as_word.sum()), float(tables.sum())]
        return pa.table({"group": pa.array([table.column("group")[0].as_py()] * (len(replies) + 1), pa.int32()),
                         "block": pa.array([*(k for k, _ in replies), None], pa.int64()), "counts": pa.array([*(x for _, x in replies), None], pa.binary()),
                         "sums": pa.array([None] * len(replies) + [sums], pa.list_(pa.float64()))})
    return add


def _score(groups: int, frequent: dict[int, float], discount: float, strength: float, total: int, known: float, guests: float, tables: float):
    def score(blocks: pa.Table, replies: pa.Table) -> pa.Table:
        out = []
        for batch in blocks.to_batches():
            for i, (_, block) in enumerate(_rows_of(batch, groups, frequent)):
                replies = replies.sort_by("group")
                kept, counts = np.zeros(len(block.contexts)), np.zeros((len(block.words), 3))
                kept[block.pair_order] = _joined(replies.column("kept"), np.float32)
                counts[block.word_order] = _joined(replies.column("counts"), np.float64).reshape(-1, 3)
                n, as_context, left = counts.T
                plain = (n + 0.5) / (total + 0.5 * (known + 1))
                parent = (left + (strength + discount * tables) * plain) / (strength + guests)
                room = block.contexts
                chance = (kept + (strength + discount * as_context[room]) * parent[block.followers]) / (strength + n[room])
                starts = np.append(0, block.ends[:-1])
                per_text = lambda values, starts=starts: np.add.reduceat(values, starts)
                out.append(pa.table({
                    "doc_id": batch.column("doc_ids")[i].values.cast(pa.int64()), "held_out": pa.array(block.held), "n_tokens": np.diff(block.ends, prepend=0),
                    "n_known": per_text((n > 0)[block.tokens].astype(np.int64)), "train_tokens": np.full(len(starts), total, np.int64),
                    "base_score": per_text(np.log10(plain)[block.tokens]), "score": per_text(np.log10(chance)[block.pair])}))
        return pa.concat_tables(out)
    return score


def score_texts(docs: DataFrame, held_out: Column, discount: float = 0.75, strength: float = 1.0, warm: int = 4, sweeps: int = 4) -> DataFrame:
    """The log10 probability of every text under a model learned from the rows where ``held_out`` isn't true.

    A-Z are lower-cased; tokens are the runs without ASCII white space and one end of text.  After ``warm`` sweeps,
    the tables of ``sweeps`` more are averaged.  ``docs`` needs doc_id (integer) and text; other columns are
    ignored.  Null and empty texts have the end as their only token.  Rows that repeat are texts of their own.  Without a row to
    learn from, every text gets the probability of unknown words.  An empty table gives no rows.

    Returns one row per input row: doc_id, held_out, n_tokens, n_known (tokens that were learned), train_tokens,
    base_score (by smoothed counts of single tokens) and score.  The perplexity of a text is 10 ** (-score / n_tokens).
    """
    spark = docs.sparkSession
    work_dir(spark)
    result = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    path = new_folder(spark, "text-blocks")
    (docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")).mapInArrow(_blocks, _BLOCK)
         .withColumn("block", F.monotonically_increasing_id()).write.parquet(path))
    blocks = spark.read.parquet(path)
    total = blocks.agg(F.sum("learned")).first()[0]
    if total is None:
        return spark.createDataFrame([], result)
    # a copy of the parent restaurant needs enough guests to tell how likely each word is
    groups = min(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + total // _GUESTS)
    read = blocks.select("block", "held", "ends", "words", "tokens")
    frequent = _frequent_contexts(read, total)
    with _shuffles_removed(spark):
        path = new_folder(spark, "seated")
        (read.mapInArrow(_dealt_pairs(groups, frequent), "group int, block long, context binary, word binary, n binary")
             .groupBy("group").applyInArrow(_sample(groups, frequent, discount, strength, warm, sweeps),
                                            "group int, block long, kept binary, ids binary, as_context binary, as_word binary").write.parquet(path))
        seated = spark.read.parquet(path)
        path = new_folder(spark, "word-counts")
        (read.mapInArrow(_dealt_words(groups, frequent), "group int, block long, ids binary, n binary")
             .unionByName(seated.where("ids IS NOT NULL").drop("kept"), allowMissingColumns=True)
             .groupBy("group").applyInArrow(_add_up(discount, strength, total), "group int, block long, counts binary, sums array<double>").write.parquet(path))
        counted = spark.read.parquet(path)
    known, guests, tables = counted.where("sums IS NOT NULL").agg(*[F.sum(F.col("sums")[i]) for i in range(3)]).first()
    replies = seated.where("kept IS NOT NULL").select("group", "block", "kept").unionByName(
        counted.where("counts IS NOT NULL").drop("sums"), allowMissingColumns=True)
    return (blocks.drop("learned").groupBy("block").cogroup(replies.groupBy("block"))
                  .applyInArrow(_score(groups, frequent, discount, strength, total, known, guests, tables), result))
