"""Exact deduplication of texts with an extendible-hash index in shared files.

Texts that meet in a hash value are chained: an aggregate compares their bytes, and
each distinct one gets an entry in the index.  Texts whose hash value occurs once
need none and aren't moved.  An entry's place is a prefix of the text's hash: the
directory doubles (looks at one bit more) until no bucket is overfull, and each
task owns a range of buckets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomix.session import new_folder, work_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def without_spaces(text: str) -> Column:
    """The text without white space; null counts as empty."""
    return F.expr(f"regexp_replace(coalesce(`{text}`, ''), r'{WHITE_SPACE}', '')")


def local_depths(counts: dict[int, int], depth: int, capacity: int) -> list[int]:
    """For each of the ``2 ** depth`` prefixes, the number of leading bits at which its bucket is no longer overfull.

    ``counts`` has the entries of each prefix of ``depth`` bits.
    """
    out = [depth] * (1 << depth)
    level = [counts.get(i, 0) for i in range(1 << depth)]
    for bits in range(depth - 1, -1, -1):
        level = [a + b for a, b in zip(level[::2], level[1::2], strict=True)]
        width = 1 << (depth - bits)
        for i, n in enumerate(level):
            if n <= capacity:
                out[i * width:(i + 1) * width] = [bits] * width
    return out


def index_texts(docs: DataFrame, bucket_entries: int | None = None) -> DataFrame:
    """Find equal texts; white space doesn't count, and null counts as an empty text.

    ``docs`` needs doc_id and text; other columns are ignored.  Of equal texts,
    the row with the most code points in its original text stays, then the one
    with the smallest doc_id (null last).  ``bucket_entries`` is the most a
    bucket of the index may hold; by default each task owns about four buckets.

    Returns one row per input row: doc_id, keep_id (of the row that stays),
    group_size, kept and text_sha256 (of the text without white space).  Rows
    that repeat a doc_id within a group share its ``kept``, as nothing tells them
    apart.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    work_dir(spark)
    plain = docs.select("doc_id", F.coalesce(F.char_length("text"), F.lit(0)).alias("points"), without_spaces("text").alias("plain"))
    plain = plain.withColumn("slot", F.xxhash64("plain"))
    rows = plain.select("doc_id", "points", "slot", F.sha2("plain", 256).alias("text_sha256")).checkpoint()
    met = new_folder(spark, "shared-slots")  # a table of known size: while it is small, texts are looked up in it where they are
    rows.groupBy("slot").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("slot").write.parquet(met)

    best = F.max(F.struct("points", F.bitwise_not("doc_id").alias("id")))  # the smaller id has the larger complement
    shared = plain.join(spark.read.parquet(met), "slot", "left_semi")
    # Grouping by another column than the join's makes tasks combine equal texts before they are sent on.
    chained = (shared.groupBy(F.bitwise_not("slot").alias("other"), "plain").agg(F.count(F.lit(1)).alias("group_size"), best.alias("best"))
                     .select(F.bitwise_not("other").alias("slot"), F.sha2("plain", 256).alias("text_sha256"),
                             F.bitwise_not("best.id").alias("keep_id"), "group_size"))
    entries = chained.checkpoint()

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = entries.count()
    capacity = bucket_entries or max(1, math.ceil(total / (4 * tasks)))
    depth = max(0, math.ceil(math.log2(max(1, total / capacity))) + 1)  # the directory has at most 4 * total / capacity prefixes
    prefix = F.shiftrightunsigned("slot", 64 - depth).cast("long") if depth else F.lit(0).cast("long")
    entries = entries.withColumn("prefix", prefix)
    depths = local_depths(dict(entries.groupBy("prefix").count().collect()), depth, capacity)
    directory = spark.createDataFrame([(i, i >> (depth - d) << (depth - d)) for i, d in enumerate(depths)], "prefix long, bucket long")
    path = new_folder(spark, "text-index")
    (entries.join(directory, "prefix").drop("prefix")
            .repartitionByRange(tasks, "bucket", "slot").sortWithinPartitions("bucket", "slot")
            .write.parquet(path))

    found = spark.read.parquet(path).select("slot", "text_sha256", "keep_id", "group_size")
    alone = F.col("group_size").isNull()
    keep = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return (rows.join(found, ["slot", "text_sha256"], "left")
                .select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256"))
