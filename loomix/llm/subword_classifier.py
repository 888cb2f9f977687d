"""A text classifier over averaged subword embeddings.

A text's features are its words and the character n-grams of the text, hashed into a
table of learned vectors.  Their average goes through a linear softmax.  Both
parts are trained together with numpy, by stochastic gradient descent over a
bounded sample.  As the output is linear in the average, scoring needs only the
product of both parts: one number per feature bucket and class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomix.llm.word_hash import hash_words, text_blocks, text_buffers

BUCKET_BITS = 16
GRAMS = (2, 3, 4)
_BLOCK = 1 << 20  # bytes of text at a time: their features take up to 40 times as much memory


def _letters(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each character of UTF-8 texts (ASCII: its code), and the bounds of the texts among them."""
    start = (data & 0xC0) != 0x80
    start[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    if start.all():
        return data, bounds
    at = np.flatnonzero(start)
    sizes = np.diff(at, append=len(data))
    out = data[at].astype(np.uint32)
    for j in range(1, 4):
        longer = np.flatnonzero(sizes > j)
        out[longer] = out[longer] << np.uint32(6) ^ data[at[longer] + j]
    return out, np.searchsorted(at, bounds)


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature, the bucket of each occurrence and the bounds of the texts among them."""
    words, before = hash_words(texts)
    yield (words >> np.uint64(64 - BUCKET_BITS)).astype(np.uint16), before
    data, bounds = _letters(*text_buffers(texts))
    for n in GRAMS:
        size = max(0, len(data) - n + 1)
        value = np.full(size, n, np.uint32)
        for j in range(n):
            value = value * np.uint32(0x01000193) + data[j:j + size]
        bucket = (value * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS)).astype(np.uint16)
        ends = np.maximum(bounds[1:] - n + 1, bounds[:-1])  # n-grams don't reach into the next text
        inside = np.zeros(size + 1, np.int8)
        full = ends > bounds[:-1]
        np.add.at(inside, bounds[:-1][full], 1)
        np.add.at(inside, ends[full], -1)
        yield bucket[np.cumsum(inside[:-1], dtype=np.int8) > 0], np.concatenate([[0], np.cumsum(ends - bounds[:-1])])


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as its distinct buckets and their shares."""
    for block in text_blocks(batches, size=_BLOCK):
        kinds = list(_features(block.column("text")))
        buckets, shares = [], []
        for i in range(block.num_rows):
            found, n = np.unique(np.concatenate([bucket[at[i]:at[i + 1]] for bucket, at in kinds]), return_counts=True)
            buckets.append(found.tobytes())
            shares.append((n / max(1, n.sum())).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([block.column("label"), pa.array(buckets, pa.binary()), pa.array(shares, pa.binary())],
                                         names=["label", "buckets", "shares"])


@dataclass
class SubwordModel:
    """``table[bucket]`` has what a feature adds to each class; ``scale`` makes the scores calibrated probabilities."""

    labels: list[str]
    table: np.ndarray
    bias: np.ndarray
    scale: float = 1.0
    least: float = 0.0

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        total, n = np.zeros((len(texts), len(self.labels))), np.zeros(len(texts))
        for bucket, at in _features(texts):
            full = np.flatnonzero(np.diff(at))
            n += np.diff(at)
            if len(full):
                for k in range(len(self.labels)):
                    total[full, k] += np.add.reduceat(self.table[k][bucket], at[full], dtype=np.float64)
        return softmax((total / np.maximum(n, 1)[:, None] + self.bias) * self.scale)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def train(bags: list[tuple[str, np.ndarray, np.ndarray]], size: int = 16, passes: int = 5, rate: float = 4.0, seed: int = 7) -> SubwordModel:
    """Fit vectors and softmax on (label, buckets, shares); every eighth text only calibrates.

    Calibration picks the scale with the best likelihood on those texts, and sets
    ``least`` to a confidence that all but one in a thousand of the rightly
    predicted ones reach (half at most).
    """
    labels = sorted({label for label, _, _ in bags})
    random = np.random.default_rng(seed)
    bags = [bags[i] for i in random.permutation(len(bags))]
    held = bags[::8] if len(bags) >= 80 else []
    own = [x for i, x in enumerate(bags) if not held or i % 8]
    vectors = random.uniform(-1 / size, 1 / size, (1 << BUCKET_BITS, size)).astype(np.float32)
    weights, bias = np.zeros((size, len(labels)), np.float32), np.zeros(len(labels), np.float32)
    code = {label: i for i, label in enumerate(labels)}
    steps = passes * len(own)
    for step in range(steps):
        if step % len(own) == 0:
            order = random.permutation(len(own))
        label, buckets, shares = own[order[step % len(own)]]
        found = vectors[buckets]
        average = shares @ found
        error = softmax(average @ weights + bias)
        error[code[label]] -= 1
        now = np.float32(rate * (1 - step / steps))
        back = weights @ error
        weights -= now * 0.1 * np.outer(average, error)
        bias -= now * 0.01 * error
        # a feature's share is small; its vector learns at a rate that doesn't shrink with the text's length
        vectors[buckets] = found - now * np.outer(np.sqrt(shares) * 0.1, back)
    model = SubwordModel(labels, np.ascontiguousarray((vectors @ weights).T), bias.astype(np.float64))
    if held:
        raw = np.array([model.table[:, b] @ s + bias for _, b, s in held])
        right = np.array([code[label] for label, _, _ in held])
        loss = lambda scale: -np.log(softmax(raw * scale)[np.arange(len(held)), right] + 1e-12).mean()
        model.scale = min((2.0 ** (i / 2) for i in range(-6, 9)), key=loss)
        best = softmax(raw * model.scale)
        sure = best.max(axis=1)[best.argmax(axis=1) == right]
        model.least = float(min(0.5, np.quantile(sure, 0.001))) if len(sure) else 0.0
    return model


def fold_of(doc_id: str) -> Column:
    """0 to 3 by the CRC-32 of the id's decimal text; fold 2 is held out from training.  Null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4, F.lit(0))


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 1000) -> SubwordModel | None:
    """Train on at most ``per_label`` labelled documents of each label, picked by a hash of their ids.

    ``labels`` has doc_id and label (string); null labels and the held-out fold
    aren't used.  Returns None where nothing is labelled.
    """
    known = (labels.where(F.col("label").isNotNull() & (fold_of("doc_id") != 2)).groupBy("doc_id").agg(F.max("label").alias("label")))
    known = known.withColumn("_key", F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / float(1 << 53))  # 0 to 1
    sizes = known.groupBy("label").agg(F.count(F.lit(1)).alias("_size"))  # as many rows as the model has classes
    enough = per_label + 6 * per_label ** 0.5 + 20  # so many small keys hold per_label rows all but surely
    near = known.join(F.broadcast(sizes), "label").where(F.col("_key") * F.col("_size") < enough)
    turn = F.row_number().over(Window.partitionBy("label").orderBy("_key", "doc_id"))
    sample = near.withColumn("_turn", turn).where(F.col("_turn") <= per_label).select("doc_id", "label")
    # the sample has at most per_label rows a label
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "text")
                .mapInArrow(_bags, "label string, buckets binary, shares binary").toArrow().to_pydict())
    bags = sorted(zip(rows["label"], rows["buckets"], rows["shares"], strict=True))
    bags = [(a, np.frombuffer(b, np.uint16), np.frombuffer(c, np.float32)) for a, b, c in bags if b]
    return train(bags) if bags else None


def apply_model(docs: DataFrame, model: SubwordModel, columns: list[str], pick: Callable, schema: str) -> DataFrame:
    """Score every whole text: ``pick(model, probabilities)`` makes the columns of ``schema`` that follow ``columns``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, size=_BLOCK):
            made = pick(model, model.probabilities(block.column("text")))
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in columns), *made.values()], names=[*columns, *made])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*columns).schema)
    return docs.select(*dict.fromkeys([*columns, "text"])).mapInArrow(score, f"{kept}, {schema}")
