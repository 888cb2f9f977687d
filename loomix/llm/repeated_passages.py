"""Removal of repeated passages with prefix-partitioned suffix trees over words.

Every suffix of a document that could share its first words with another one
goes into a tree.  The steps:

1. Each run of ``length`` words has an anchor: the word n-gram with the smallest
   hash in it.  Equal runs have equal anchors, so a run whose anchor occurs only
   once in the corpus is unique, and its suffix needs no tree.
2. The other suffixes are grouped by the prefix at their anchor.  The prefix is
   ``length`` words long, instead of the n-gram, where the n-gram is so frequent
   that its suffixes would overfill a task.
3. Each group's subtree is kept as its sorted leaves and the depth shared by
   neighbours, in blocks of a quarter of ``length`` words.  Leaves that share the
   full depth hang below one deep internal node, which is a repeat: all leaves
   but the earliest are repeated runs.

A task first combines its own suffixes.  Only the earliest of equal ones goes to
the trees, so a passage in a third of all documents is a few rows per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomix.llm.word_hash import hash_words, longs, mix, runs, slide, text_blocks

_NO_ID = np.iinfo(np.int64).max  # a null doc_id comes last
_LEAVES = "group int, depth1 binary, depth2 binary, doc binary, uid binary, start binary"


class _Runs:
    """The runs of ``length`` words of a block of texts."""

    def __init__(self, texts: pa.Array, length: int) -> None:
        self.words, before = hash_words(texts)
        self.gram = max(1, 2 * length // 5)
        self.width = length - self.gram + 1
        self.length = length
        text_of_word = np.repeat(np.arange(len(texts)), np.diff(before))
        n = max(0, len(self.words) - length + 1)
        self.grams = runs(self.words, self.gram)
        self.inside = text_of_word[:n] == text_of_word[length - 1:length - 1 + n]  # no run spans two texts
        self.anchor = slide(np.minimum, self.grams, self.width)
        self.text, self.start = text_of_word[:n], np.arange(n) - before[text_of_word[:n]]
        self.text_of_word = text_of_word

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Each place that is an anchor: its text and hash."""
        pad = np.zeros(self.width - 1, np.uint64)
        chosen = slide(np.maximum, np.concatenate([pad, np.where(self.inside, self.anchor, 0).astype(np.uint64), pad]), self.width)
        at = np.flatnonzero(chosen == self.grams) if len(self.inside) else np.zeros(0, np.int64)
        return self.text_of_word[at], self.grams[at]

    def blocks(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The runs that start at ``at`` as four block symbols of 32 bits, two in each number."""
        cuts = [self.length * i // 4 for i in range(5)]
        symbol = {size: runs(self.words, size) >> np.uint64(32) for size in {b - a for a, b in zip(cuts, cuts[1:], strict=False)} if size}
        parts = [symbol[b - a][at + a] if b > a else np.zeros(len(at), np.uint64) for a, b in zip(cuts, cuts[1:], strict=False)]
        return parts[0] << np.uint64(32) | parts[1], parts[2] << np.uint64(32) | parts[3]


def _later_leaves(one: np.ndarray, two: np.ndarray, doc: np.ndarray, uid: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leaves in tree order, and which of them hang below a deep node but aren't its earliest."""
    order = np.lexsort((start, uid, doc, two, one))
    one, two, doc, uid, start = (x[order] for x in (one, two, doc, uid, start))
    top = np.ones(len(order), bool)  # the depth shared with the leaf before is less than a whole run
    top[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
    first = np.flatnonzero(top)[np.cumsum(top) - 1] if len(order) else order
    return order, (doc != doc[first]) | (uid != uid[first]) | (start != start[first])


def _count_anchors(length: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            values, n = np.unique(_Runs(block.column("text"), length).anchors()[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([longs(values), pa.array(n)], names=["anchor", "n"])
    return count


def _list_anchors(length: int):
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            text, anchor = _Runs(block.column("text"), length).anchors()
            yield pa.RecordBatch.from_arrays([longs(anchor), block.column("uid").take(pa.array(text))], names=["anchor", "uid"])
    return listed


def _leaves(length: int, groups: int):
    """Suffixes of each block by group; those that repeat within the block are already known to be later.

    The known ones have no depths and are dealt out by document to as many groups again.
    """

    def rows(group: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(group, kind="stable")
        group = group[order]
        cuts = np.flatnonzero(np.diff(group, prepend=-1, append=-1)) if len(group) else np.zeros(1, np.int64)
        parts = [[x[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)] for x in (c[order] for c in columns)]
        return pa.RecordBatch.from_arrays([pa.array(group[cuts[:-1]], pa.int32()), *(pa.array(x, pa.binary()) for x in parts)],
                                          names=["group", "depth1", "depth2", "doc", "uid", "start"])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = _Runs(block.column("text"), length)
            edges = np.searchsorted(found.text, np.arange(block.num_rows + 1))
            repeated, crowded = np.zeros(len(found.text), bool), np.zeros(len(found.text), bool)
            for i, (anchors, many) in enumerate(zip(block.column("anchors"), block.column("crowded"), strict=True)):
                a, b = edges[i], edges[i + 1]
                repeated[a:b] = np.isin(found.anchor[a:b], anchors.values.to_numpy().view(np.uint64))
                if len(many):
                    crowded[a:b] = np.isin(found.anchor[a:b], many.values.to_numpy().view(np.uint64))
            uids = block.column("uid").to_numpy()
            once = np.zeros(len(uids), bool)  # a row that the block repeats is one document
            once[np.unique(uids, return_index=True)[1]] = True
            at = np.flatnonzero(repeated & found.inside & once[found.text])
            one, two = found.blocks(at)
            doc = block.column("doc_id").fill_null(_NO_ID).to_numpy()[found.text[at]]
            uid = uids[found.text[at]]
            start = found.start[at].astype(np.int32)
            order, later = _later_leaves(one, two, doc, uid, start)
            known, fresh = order[later], np.sort(order[~later])
            prefix = np.where(crowded[at], mix(one ^ mix(two)), found.anchor[at])[fresh] % np.uint64(groups)
            yield rows(prefix.astype(np.int32), one[fresh], two[fresh], doc[fresh], uid[fresh], start[fresh])
            if len(known):
                known = np.sort(known)
                place = groups + (uid[known].view(np.uint64) % np.uint64(groups)).astype(np.int32)
                none = np.zeros((len(known), 0), np.uint64)
                yield rows(place, none, none, doc[known], uid[known], start[known])
    return emit


def _repeats(table: pa.Table) -> pa.Table:
    """The later leaves of a group's subtree, neighbouring starts of a text joined: uid, doc, first and last start."""
    join = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
    doc, uid, start = join("doc", np.int64), join("uid", np.int64), join("start", np.int32)
    if len(one := join("depth1", np.uint64)):
        order, later = _later_leaves(one, join("depth2", np.uint64), doc, uid, start)
        doc, uid, start = (x[order[later]] for x in (doc, uid, start))
    order = np.lexsort((start, uid, doc))
    doc, uid, start = doc[order], uid[order], start[order]
    new = np.ones(len(order), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (uid[1:] != uid[:-1]) | (start[1:] > start[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(order))[:len(first)] - 1
    return pa.table({"uid": uid[first], "doc": doc[first], "first": start[first], "last": start[last]})


def _cut(length: int):
    """Texts without the words that repeated runs cover."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts = block.column("text").cast(pa.binary())
            sizes, removed, kept = [], [], []
            for text, doc, spans in zip(texts, block.column("doc_id").fill_null(_NO_ID).to_pylist(), block.column("spans").to_pylist(), strict=True):
                words = (text.as_py() or b"").split()
                n, end, parts = len(words), 0, []
                for first, last in sorted((s["first"], s["last"]) for s in spans or () if s["doc"] == doc):
                    if first > end:
                        parts += words[end:first]
                    end = max(end, last + length)
                words = parts + words[end:] if end else words
                sizes.append(n)
                removed.append(n - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"])
    return cut


def remove_repeated_passages(docs: DataFrame, length: int = 20, crowded: int = 100_000) -> DataFrame:
    """Remove every word covered by a run of ``length`` words that also starts earlier.

    Earlier means a smaller doc_id (null last), or the same document and an
    earlier word.  Runs are judged on the input, not on what is left.  ``docs``
    needs doc_id (integer) and text; other columns are ignored.  An anchor with
    more than ``crowded`` occurrences gets the longer prefix.  There are eight groups
    of suffixes per shuffle partition, so size those for the memory of a task.

    Returns one row per input row: doc_id, n_words, n_removed and text (the kept
    words joined by one space).  Null and empty texts have 0 words and an empty
    text; texts shorter than a run stay whole.  Rows with equal doc_id and text
    are one document; rows with equal doc_id and other texts are told apart by
    a hash of the text.
    """
    groups = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("uid"))
    counts = (rows.select("text").mapInArrow(_count_anchors(length), "anchor long, n long")
                  .groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1"))
    listed = rows.select("text", "uid").mapInArrow(_list_anchors(length), "anchor long, uid long")
    many = F.when(F.col("n") > crowded, F.col("anchor"))
    shared = (listed.join(counts, "anchor").groupBy("uid")
                    .agg(F.collect_set("anchor").alias("anchors"), F.collect_set(many).alias("crowded")))
    spans = (rows.join(shared, "uid").mapInArrow(_leaves(length, groups), _LEAVES)
                 .groupBy("group").applyInArrow(_repeats, "uid long, doc long, first int, last int")
                 .groupBy("uid").agg(F.collect_list(F.struct("doc", "first", "last")).alias("spans")))
    return (rows.join(spans, "uid", "left")
                .mapInArrow(_cut(length), "doc_id long, n_words long, n_removed long, text string"))
