"""Call-chain analysis of service link records (trace_id, src_host, dst_host, kind, node, time).

A host's first record is an arg-min, computed as ``min(struct(...))`` with a
map-side partial step; the per-trace chain is then built from at most one
row per (trace, host), so a long trace never ships its raw hops to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _first(order_key: Column) -> Column:
    """Arg-min struct: smallest order key, then non-null node before null, then smallest node."""
    return F.min(F.struct(order_key.alias("k"), F.col("node").isNull().alias("nn"), F.col("node").alias("node")))


def first_seen(links: DataFrame, by: list[str], order_key: Column | None = None) -> DataFrame:
    """(*by, k, node): the earliest record of each group among rows with a time."""
    key = F.col("time") if order_key is None else order_key
    agg = links.where(F.col("time").isNotNull()).groupBy(*by).agg(_first(key).alias("_f"))
    return agg.select(*by, F.col("_f.k").alias("k"), F.col("_f.node").alias("node"))


def _entry(host: Column, node: Column) -> Column:
    return F.concat(host, F.lit(":"), F.coalesce(node, F.lit("")))


def call_chain(links: DataFrame) -> DataFrame:
    """(trace_id, chain): calling hosts in order of their first call (then host), as ``host:node``."""
    firsts = first_seen(links, ["trace_id", "src_host"])
    packed = firsts.groupBy("trace_id").agg(
        F.sort_array(F.collect_list(F.struct("k", "src_host", "node"))).alias("_c"))
    return packed.select("trace_id", F.transform("_c", lambda s: _entry(s["src_host"], s["node"])).alias("chain"))


def call_chain_with_targets(links: DataFrame) -> DataFrame:
    """Chain variant: destination-only hosts first (by host, as ``host:``), then callers ordered
    by the decimal text of their first time, then host.

    Each record is stacked as its two ends, and one aggregation per (trace,
    host) yields both the host's first call (if it ever calls) and whether it
    is only a destination: one scan and one shuffle before the per-trace list.
    """
    timed = links.where(F.col("time").isNotNull())
    call = F.struct(F.col("time").cast("string").alias("k"), F.col("node").isNull().alias("nn"), F.col("node").alias("node"))
    ends = timed.select("trace_id", F.explode(F.array(
        F.struct(F.col("src_host").alias("host"), call.alias("first")),
        F.struct(F.col("dst_host").alias("host"), F.lit(None).cast(call_type(timed)).alias("first")))).alias("e"))
    per_host = ends.groupBy("trace_id", F.col("e.host").alias("host")).agg(F.min("e.first").alias("f"))
    is_caller = F.col("f").isNotNull()
    entry = F.struct(
        F.when(is_caller, 1).otherwise(0).alias("g"),
        F.coalesce(F.col("f.k"), F.lit("")).alias("k"),
        F.col("host").alias("host"),
        F.when(is_caller, _entry(F.col("host"), F.col("f.node"))).otherwise(F.concat(F.col("host"), F.lit(":"))).alias("e"))
    packed = per_host.groupBy("trace_id").agg(F.sort_array(F.collect_list(entry)).alias("_c"))
    return packed.select("trace_id", F.transform("_c", lambda s: s["e"]).alias("chain"))


def call_type(links: DataFrame) -> str:
    """Type of the first-call struct used by ``call_chain_with_targets``."""
    node_type = links.schema["node"].dataType.simpleString()
    return f"struct<k:string,nn:boolean,node:{node_type}>"


def link_ends(links: DataFrame) -> DataFrame:
    """Both ends of every record, stacked: (trace_id, host, role, node, time); one scan."""
    ends = F.array(F.struct(F.col("src_host").alias("host"), F.lit("src").alias("role")),
                   F.struct(F.col("dst_host").alias("host"), F.lit("dst").alias("role")))
    return (links.select("trace_id", "node", "time", F.explode(ends).alias("_e"))
                 .select("trace_id", F.col("_e.host").alias("host"), F.col("_e.role").alias("role"), "node", "time"))


def dependencies(links: DataFrame) -> DataFrame:
    """Per UTC day, caller and callee: distinct records, their traces, retries and timeouts.

    Records without a time, or with one outside the years 1 to 9999, have a null day.
    """
    day = F.when(F.col("time").between(-62135596800000, 253402300799999),
                 F.date_from_unix_date(F.floor(F.col("time") / 86_400_000).cast("int")))
    # per trace first: the distinct traces of a busy pair are then counted without a set of them
    per_trace = (links.distinct().groupBy(day.alias("day"), "src_host", "dst_host", "trace_id")
                      .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("kind") == "retry").alias("r"),
                           F.count_if(F.col("kind") == "timeout").alias("t")))
    return per_trace.groupBy("day", "src_host", "dst_host").agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("traces"), F.sum("r").alias("retries"), F.sum("t").alias("timeouts"))
