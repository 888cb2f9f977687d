"""Versioned wide-column data as a long table of cells
(row_key, family, qualifier, version, value).

Writes, retention, deletes and reads are set operations on that table:
aggregates for put resolution, a per-cell top-k for retention, anti joins for
deletes and equi-joins for lookups.  The caller persists the result with any
sink; nothing here depends on a particular store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomix.functions.text import strip_ws
from loomix.functions.numbers import parse_int
from loomix.operators.ranking import top_k_per_group

CELL = ["row_key", "family", "qualifier"]
CELL_COLUMNS = CELL + ["version", "value"]


def cells_from_records(df: DataFrame, key_col: str, family: str, fields: list[str], version: int) -> DataFrame:
    """One cell per non-null field of each record; row key is the key as text.

    Identical cells collapse; conflicting values for one cell and version
    resolve to the greatest value.
    """
    stacked = (df.where(F.col(key_col).isNotNull())
                 .select(F.col(key_col).cast("string").alias("row_key"),
                         *[F.col(f).cast("string").alias(f) for f in fields])
                 .unpivot("row_key", fields, "qualifier", "value")
                 .where(F.col("value").isNotNull()))
    return (stacked.groupBy("row_key", "qualifier").agg(F.max("value").alias("value"))
                   .select("row_key", F.lit(family).alias("family"), "qualifier",
                           F.lit(version).cast("bigint").alias("version"), "value"))


def apply_puts(puts: DataFrame) -> DataFrame:
    """Resolve put batches: per cell version the latest batch wins; within a batch the greatest value."""
    w = F.max(F.struct("batch_no", "value")).alias("_w")
    return puts.groupBy(*CELL, "version").agg(w).select(*CELL, "version", F.col("_w.value").alias("value"))


def upsert(store: DataFrame, puts: DataFrame) -> DataFrame:
    """Apply one batch of puts to an existing store: a put of an existing cell version replaces it,
    new versions are added.  Within the batch the greatest value wins for one cell version."""
    batch = puts.groupBy(*CELL, "version").agg(F.max("value").alias("value"))
    kept = store.select(*CELL_COLUMNS).join(batch.select(*CELL, "version"), CELL + ["version"], "left_anti")
    return kept.unionByName(batch.select(*CELL_COLUMNS))


def retain_versions(store: DataFrame, n: int = 3, rank_col: str | None = None) -> DataFrame:
    """Keep the n highest versions of every cell (optionally keeping their rank, 1 = newest)."""
    kept = top_k_per_group(store, CELL, n, [F.col("version").desc()], rank_col or "_rank")
    return kept if rank_col else kept.drop("_rank")


def apply_deletes(store: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply delete requests to a store of retained cells.

    A request with family and qualifier removes the cell's newest remaining
    version (k such requests remove the k newest); a family alone removes that
    family of the row; no family removes the row.  Row and family deletes wipe
    whole cells, so the outcome does not depend on request order.  A store
    that already carries ``_rank`` (1 = newest, from ``retain_versions``) is
    not ranked again.
    """
    d = requests.where(F.col("op") == "delete")
    rows = d.where(F.col("family").isNull()).select("row_key").distinct()
    fams = d.where(F.col("family").isNotNull() & F.col("qualifier").isNull()).select("row_key", "family").distinct()
    cols = (d.where(F.col("family").isNotNull() & F.col("qualifier").isNotNull())
              .groupBy(*CELL).agg(F.count(F.lit(1)).alias("_k")))
    ranked = store if "_rank" in store.columns else retain_versions(store, n=1 << 30, rank_col="_rank")
    left = ranked.join(rows, "row_key", "left_anti").join(fams, ["row_key", "family"], "left_anti")
    return (left.join(cols, CELL, "left").where(F.col("_k").isNull() | (F.col("_rank") > F.col("_k")))
                .select(*CELL_COLUMNS))


def latest_cells(store: DataFrame) -> DataFrame:
    """The newest version of every cell."""
    w = F.max(F.struct("version", "value")).alias("_w")
    return store.groupBy(*CELL).agg(w).select(*CELL, F.col("_w.version").alias("version"),
                                              F.col("_w.value").alias("value"))


def newest_puts(puts: DataFrame) -> DataFrame:
    """The newest version of every cell straight from its puts: the highest version, as the last batch left it."""
    w = F.max(F.struct("version", "batch_no", "value")).alias("_w")
    return puts.groupBy(*CELL).agg(w).select(*CELL, F.col("_w.version").alias("version"), F.col("_w.value").alias("value"))


def lookup(latest: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer get requests against the newest cells.

    Requests come in three shapes (whole row; one family; one cell) and a
    qualifier without a family is ignored.  Each cell is offered under the
    three match keys it can answer, (row), (row, family) and (row, family,
    qualifier), so a single equi-join serves every shape: the newest-cell
    table is computed once, and a cell request never pairs with the other
    cells of its row.
    """
    g = requests.where(F.col("op") == "get")
    level = (F.when(F.col("family").isNull(), 0).when(F.col("qualifier").isNull(), 1).otherwise(2))
    asks = g.select("request_id", "row_key", level.alias("_lvl"),
                    F.when(level >= 1, F.col("family")).otherwise(F.lit("")).alias("_f"),
                    F.when(level == 2, F.col("qualifier")).otherwise(F.lit("")).alias("_q"))
    offers = latest.select(*CELL_COLUMNS, F.explode(F.array(
        F.struct(F.lit(0).alias("l"), F.lit("").alias("f"), F.lit("").alias("q")),
        F.struct(F.lit(1).alias("l"), F.col("family").alias("f"), F.lit("").alias("q")),
        F.struct(F.lit(2).alias("l"), F.col("family").alias("f"), F.col("qualifier").alias("q")))).alias("_k"))
    offers = offers.select(*CELL_COLUMNS, F.col("_k.l").alias("_lvl"), F.col("_k.f").alias("_f"), F.col("_k.q").alias("_q"))
    matched = asks.join(offers, ["row_key", "_lvl", "_f", "_q"])
    return matched.select("request_id", *CELL_COLUMNS)


def rows_of(store: DataFrame, family: str, text_fields: list[str], int_fields: list[str]) -> DataFrame:
    """One row per row key with cells in ``family``: the newest value of each named qualifier.

    A single aggregation pivots the long table; integer fields are stripped
    and parsed, malformed text gives null.  ``store`` may also be the puts themselves,
    with their batch_no.
    """
    fam = store.where(F.col("family") == family)
    order = [c for c in ("version", "batch_no", "value") if c in store.columns]
    newest = lambda q: F.max(F.when(F.col("qualifier") == q, F.struct(*order)))["value"]
    out = fam.groupBy("row_key").agg(*[newest(q).alias(q) for q in text_fields + int_fields])
    return out.select("row_key", *[F.col(q) for q in text_fields],
                      *[parse_int(strip_ws(F.col(q))).alias(q) for q in int_fields])


def history_of(puts: DataFrame, family: str, text_fields: list[str], int_fields: list[str]) -> DataFrame:
    """Periods in which the named fields of a row key had the same values: row_key, valid_from, valid_to and the fields.

    One aggregate resolves the puts of each version; a window then carries every
    field on from its newest version, and only versions that change something stay.
    """
    fields = text_fields + int_fields
    put = lambda q: F.max(F.when(F.col("qualifier") == q, F.struct("batch_no", "value"))).alias(q)
    versions = (puts.where((F.col("family") == family) & F.col("qualifier").isin(fields))
                    .groupBy("row_key", "version").agg(*[put(q) for q in fields]))
    order = Window.partitionBy("row_key").orderBy("version")
    now = versions.select("row_key", "version", *[F.last(q, ignorenulls=True).over(order)["value"].alias(q) for q in fields])
    read = now.select("row_key", "version", *text_fields, *[parse_int(strip_ws(F.col(q))).alias(q) for q in int_fields])
    profile = F.struct(*fields)
    changed = read.withColumn("_same", profile.eqNullSafe(F.lag(profile).over(order))).where(~F.col("_same"))
    return changed.select("row_key", F.col("version").alias("valid_from"), F.lead("version").over(order).alias("valid_to"), *fields)
