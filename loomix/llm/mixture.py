"""Mixing sources to target weights.

Every document gets a random key from its id.  Within its source, documents
are read in the order of their keys until the source's budget of words is
used up; a source whose budget is larger than itself is read again from the
start.  The order is a range sort over all tasks, and the words before each
document come from a distributed prefix sum, so no source has to fit in a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomix.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Words of a text column; null texts have none."""
    return F.coalesce(F.expr(f"regexp_count(`{text}`, r'{WORD}')"), F.lit(0)).cast("long")


def cycle_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Deal ``weights`` out in turn to the sources in code-point order, the null source last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int") + 1))


def share_budget(sources: DataFrame, share: float, epochs: float) -> DataFrame:
    """Add ``target`` to one row per source (source, source_size, weight).

    The targets sum up to ``share`` times all sizes and follow the weights.  No
    target is above ``epochs`` times its source's size; what a full source
    leaves goes to the others by weight.  Sources fill up in the order of
    room per weight, so the level at which the rest settles follows from sums
    over that order.
    """
    room = F.col("source_size") * F.lit(float(epochs))
    order = Window.orderBy(room / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    level = ((F.sum("source_size").over(whole) * float(share) - F.coalesce(F.sum(room).over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    levels = sources.withColumn("_level", level).withColumn("_open", F.col("_level") * F.col("weight") < room)
    settled = F.first(F.when(F.col("_open"), F.col("_level")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (levels.withColumn("target", F.when(settled.isNull(), room).otherwise(F.least(room, settled * F.col("weight"))))
                  .drop("_level", "_open"))


def _running_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words before each document among those of its source in this partition, whose rows are sorted by source."""
    source, total = None, 0
    for batch in batches:
        before = []
        for name, size in zip(batch.column("source").to_pylist(), batch.column("size").to_pylist(), strict=True):
            if name != source:
                source, total = name, 0
            before.append(total)
            total += size
        yield batch.append_column("before", pa.array(before, pa.int64()))


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.0, epochs: int = 2, seed: int = 0) -> DataFrame:
    """How much of each document a mix takes.

    ``docs`` needs doc_id, text and source; other columns are ignored.  The mix
    holds ``share`` times the words of all documents, spread over the sources by
    ``weights`` (see ``cycle_weights``), and reads no source more than
    ``epochs`` times.

    Returns doc_id, size, source_size, target, taken (the words that the mix takes from
    the document, repeats counted) and source.  The last document that a
    source's budget reaches is taken in part, so each source gets its target to
    the nearest word.  Null and empty texts have size 0 and take 0; a null
    source is a source of its own; rows that repeat a doc_id are documents of
    their own.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    work_dir(spark)
    sized = docs.select("doc_id", "source", word_count("text").alias("size")).checkpoint()
    sources = cycle_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    budgets = share_budget(sources, share, epochs)

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = sized.withColumn("key", F.xxhash64(F.lit(seed), "doc_id"))
    order = ["source", "key", "doc_id", "size"]
    placed = (keyed.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                   .select("doc_id", "source", "size", F.spark_partition_id().alias("part"))
                   .mapInArrow(_running_sizes, "doc_id long, source string, size long, part int, before long")
                   .checkpoint())
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("source", "part").agg(F.sum("size").alias("_words"))
                     .select(F.col("source").alias("_source"), F.col("part").alias("_part"),
                             F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_offset")))
    plan = offsets.join(budgets, F.col("_source").eqNullSafe(F.col("source"))).drop("source")
    words = F.round("target").cast("long")
    rounds = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(F.lit(0))
    left = words - rounds * F.col("source_size") - F.col("_offset") - F.col("before")
    return (placed.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))
                  .select("doc_id", "size", "source_size", "target",
                          (rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left))).cast("long").alias("taken"), "source"))


def take_mix(docs: DataFrame, weights: list[float], share: float = 1.0, epochs: int = 2, seed: int = 0) -> DataFrame:
    """The documents of a mix (see ``mix_sources``), with the columns of ``docs``.

    A document comes as often as the mix takes it.  A copy that is taken in part
    ends after the last word taken.  Documents without words aren't in a mix.
    """
    names = docs.columns
    rows = docs.select(F.struct(*names).alias("row"), F.xxhash64(*names).alias("uid"))
    told = docs.select(F.xxhash64(*names).alias("doc_id"), "text", "source")
    plan = mix_sources(told, weights, share, epochs, seed).select(F.col("doc_id").alias("uid"), "taken", "size").checkpoint()
    # equal rows have one id here, but each a share of its own: one of them stands for all their entries in the plan
    repeated = plan.groupBy("uid").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("uid")
    if not repeated.isEmpty():
        once = rows.join(repeated, "uid", "left_semi").groupBy("uid").agg(F.first("row").alias("row"))
        rows = rows.join(repeated, "uid", "left_anti").unionByName(once)
    plan = plan.where("taken > 0")
    copies = rows.join(plan, "uid").withColumn(
        "words", F.explode(F.expr("transform(sequence(0, (taken - 1) div size), i -> least(size, taken - i * size))")))
    begun = F.expr(r"array_join(slice(regexp_extract_all(row.text, r'[\x20\x09-\x0D]*[^\x20\x09-\x0D]+', 0), 1, int(words)), '')")
    text = F.when(F.col("words") < F.col("size"), begun).otherwise(F.col("row.text"))
    return copies.select(*[text.alias("text") if name == "text" else F.col("row").getField(name).alias(name) for name in names])
