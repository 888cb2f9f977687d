"""Word vectors: skip-gram with negative sampling, trained on shares of the texts whose results are averaged.

Each round deals the texts out in shares of bounded size, together with the vectors of the words that occur in them.  A task
trains its copy on its share, and a word's next vector is the mean of its copies, weighted by how often the word
occurs in each share.  So no task and no broadcast holds the whole vocabulary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomix.ml.features import term_counts
from loomix.session import work_dir

_PIECE = 10_000  # longer texts are cut
_BATCH = 512  # pairs trained together
_TOGETHER = 2  # moves of a word that are added up; more are scaled down to so many
_TRAINED = "word string, n bigint, into array<double>, out array<double>"


def _exact_sum(c: Column) -> Column:
    """A sum that is the same in whatever order the rows arrive."""
    return F.sum(c.cast("decimal(38,15)")).cast("double")


def deal_texts(docs: DataFrame, tokens_col: str, share: int) -> DataFrame:
    """(share, place, copies, tokens): distinct pieces of text, dealt out by content; the copies of a frequent one go to many shares."""
    tokens = F.col(tokens_col)
    pieces = F.transform(F.sequence(F.lit(0), F.floor((F.size(tokens) - 1) / _PIECE)), lambda i: F.slice(tokens, (i * _PIECE + 1).cast("int"), _PIECE))
    counted = docs.where(F.size(tokens) > 0).select(F.explode(pieces).alias("tokens")).groupBy("tokens").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = counted.agg(F.sum(F.size("tokens") * F.col("n"))).first()[0] or 0
    shares = 1 + total // share
    parts = F.least(F.col("n"), F.lit(shares))
    dealt = counted.withColumns({"parts": parts, "place": F.xxhash64("tokens")}).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    copies = F.floor(F.col("n") / F.col("parts")) + (F.col("part") < F.col("n") % F.col("parts")).cast("int")
    return dealt.select(F.pmod(F.col("place") + F.col("part"), F.lit(shares)).alias("share"), "place", copies.alias("copies"), "tokens")


def _pairs(tokens: np.ndarray, text: np.ndarray, window: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Words that stand together: each word reaches a random number of places, ``window`` at most, to both sides."""
    reach = rng.integers(1, window + 1, len(tokens))
    centres, others = [], []
    for gap in range(1, min(window, len(tokens) - 1) + 1):
        near = text[gap:] == text[:-gap]
        for centre, other, far in ((slice(None, -gap), slice(gap, None), reach[:-gap]), (slice(gap, None), slice(None, -gap), reach[gap:])):
            kept = near & (far >= gap)
            centres.append(tokens[centre][kept])
            others.append(tokens[other][kept])
    return (np.concatenate(centres), np.concatenate(others)) if centres else (tokens[:0], tokens[:0])


def _step(table: np.ndarray, rows: np.ndarray, moves: np.ndarray) -> None:
    """Add the moves of each row; of many moves, only their direction and a bounded length count, so that frequent words don't overshoot."""
    times = np.bincount(rows, minlength=len(table))
    np.add.at(table, rows, moves / np.maximum(1, times[rows] / _TOGETHER)[:, None])


def train_share(into: np.ndarray, out: np.ndarray, counts: np.ndarray, tokens: np.ndarray, text: np.ndarray, window: int, rate: float, passes: int,
                rng: np.random.Generator, negatives: int = 5) -> None:
    """Train both tables of vectors in place: real neighbours are told from ``negatives`` random words."""
    chance = np.cumsum(counts ** 0.75)
    for _ in range(passes):
        centres, others = _pairs(tokens, text, window, rng)
        order = rng.permutation(len(centres))
        for at in range(0, len(order), _BATCH):
            some = order[at:at + _BATCH]
            drawn = np.searchsorted(chance, rng.random((len(some), negatives)) * chance[-1], "right")
            words = np.column_stack([others[some], np.minimum(drawn, len(counts) - 1)])
            centre = into[centres[some]]
            right = np.zeros(words.shape)
            right[:, 0] = 1
            right[:, 1:][words[:, 1:] == words[:, :1]] = np.nan  # the neighbour itself, drawn by chance
            error = rate * np.nan_to_num(right - 1 / (1 + np.exp(-np.clip((out[words] * centre[:, None]).sum(axis=2), -30, 30))))
            pull = (error[:, :, None] * out[words]).sum(axis=1)
            _step(out, words.ravel(), (error[:, :, None] * centre[:, None]).reshape(-1, out.shape[1]))
            _step(into, centres[some], pull)


def _trainer(turn: int, seed: int, window: int, rate: float, passes: int):
    def train(key: tuple, texts: pa.Table, words: pa.Table) -> pa.Table:
        texts, words = texts.sort_by([("place", "ascending"), ("copies", "ascending")]), words.sort_by("word")
        lists = texts.column("tokens").combine_chunks()
        ids = pc.index_in(lists.flatten(), value_set=words.column("word").combine_chunks()).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lists.value_lengths().to_numpy())
        copies = np.repeat(np.arange(len(ends)), texts.column("copies").to_numpy())
        parts = np.split(ids, ends[:-1])
        tokens, text = np.concatenate([parts[i] for i in copies]), np.repeat(np.arange(len(copies)), [len(parts[i]) for i in copies])
        into, out = (np.array(words.column(c).to_pylist(), np.float64) for c in ("into", "out"))
        train_share(into, out, words.column("n").to_numpy().astype(np.float64), tokens, text, window, rate, passes,
                    np.random.default_rng([seed, turn, int(key[0].as_py())]))
        return pa.table({"word": words.column("word"), "n": words.column("n"), "into": list(into), "out": list(out)})
    return train


def word_vectors(docs: DataFrame, tokens_col: str, size: int, seed: int, window: int = 5, rounds: int = 3, passes: int = 3, rate: float = 0.1,
                 share: int = 500_000) -> DataFrame:
    """(word, v0, v1, ...): a vector of ``size`` for every word, alike for words in similar company.

    ``rounds`` times, tasks make ``passes`` over their share of about ``share`` words and the results are averaged; the
    learning rate falls from ``rate`` to a tenth of it.  Every word starts at a point given by its hash.
    Equal input gives equal vectors, however it is partitioned.
    """
    work_dir(docs.sparkSession)
    texts = deal_texts(docs, tokens_col, share).checkpoint()
    words = (texts.select(F.col("share").alias("part"), "copies", F.explode("tokens").alias("word"))
                  .groupBy("part", "word").agg(F.sum("copies").alias("n")).checkpoint())
    start = F.array(*[(F.pmod(F.xxhash64(F.lit(seed + i), "word"), F.lit(2_000_001)) / 1_000_000.0 - 1.0) / size for i in range(size)])
    vectors = words.select("word").distinct().select("word", start.alias("into"), F.array(*[F.lit(0.0)] * size).alias("out"))
    mean = lambda c, i: (_exact_sum(F.col("n") * F.col(c)[i]) / F.sum("n"))
    for turn in range(rounds):
        trainer = _trainer(turn, seed, window, rate * (1 - 0.9 * turn / max(1, rounds - 1)), passes)
        trained = texts.groupBy("share").cogroup(words.join(vectors, "word").groupBy("part")).applyInArrow(trainer, _TRAINED)
        vectors = trained.groupBy("word").agg(*[F.array(*[mean(c, i) for i in range(size)]).alias(c) for c in ("into", "out")]).checkpoint()
    return vectors.select("word", *[F.col("into")[i].alias(f"v{i}") for i in range(size)])


def mean_vectors(docs: DataFrame, id_col: str, tokens_col: str, vectors: DataFrame) -> DataFrame:
    """(id, vector): the mean vector of a document's words, repeats counted; words without a vector count as zeros."""
    axes = [c for c in vectors.columns if c != "word"]
    used = term_counts(docs, id_col, tokens_col).withColumnRenamed("term", "word").join(vectors, "word", "left").fillna(0.0, axes)
    means = used.groupBy(id_col).agg(F.array(*[_exact_sum(F.col("tf") * F.col(a)) / F.sum("tf") for a in axes]).alias("vector"))
    zeros = F.array(*[F.lit(0.0)] * len(axes))
    return docs.select(id_col).join(means, id_col, "left").select(id_col, F.coalesce("vector", zeros).alias("vector"))
