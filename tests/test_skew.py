"""One key holding a third of all rows must still give whole, exact results."""

from pyspark.sql import functions as F

from loomix.operators.links import call_chain
from loomix.operators.ranking import top_k_per_group
from loomix.operators.relational import cogroup_lists, groups_with_any, sorted_value_list

N = 30000


def _skewed(spark):
    ids = spark.range(N)
    key = F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 997).cast("string")))
    return ids.select(key.alias("key"), (F.col("id") % 50).alias("v"), "id")


def test_hot_key_list_is_whole_and_sorted(spark):
    df = _skewed(spark)
    got = {r.key: r.vals for r in sorted_value_list(df, "key", "v", "vals").collect()}
    assert len(got["hot"]) == N // 3 and got["hot"] == sorted(got["hot"])
    assert sum(len(v) for v in got.values()) == N


def test_hot_key_cogroup_sizes(spark):
    df = _skewed(spark)
    got = {r.key: (len(r.a), len(r.b)) for r in cogroup_lists(df, df.where("v < 10"), "key", "v", "id", "a", "b").collect()}
    assert got["hot"][0] == N // 3 and got["hot"][1] == df.where("key = 'hot' and v < 10").count()


def test_hot_group_filter_and_top_k(spark):
    df = _skewed(spark)
    kept = groups_with_any(df, "key", F.col("id") == 0)
    assert kept.count() == N // 3
    top = top_k_per_group(df, ["key"], 3, [F.col("id").desc()])
    assert sorted(r.id for r in top.where("key = 'hot'").collect()) == [N - 9, N - 6, N - 3]


def test_hot_trace_call_chain(spark):
    hops = spark.range(N).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("t"), (F.col("id") % 500).cast("string"))).alias("trace_id"),
        F.concat(F.lit("h"), (F.col("id") % 40).cast("string")).alias("src_host"),
        F.lit("db").alias("dst_host"), F.lit("call").alias("kind"),
        F.concat(F.lit("n"), (F.col("id") % 7).cast("string")).alias("node"), F.col("id").alias("time"))
    chain = call_chain(hops).where("trace_id = 'hot'").first().chain
    hot_hosts = sorted({f"h{i % 40}" for i in range(0, N, 3)}, key=lambda h: min(i for i in range(0, N, 3) if f"h{i % 40}" == h))
    assert [c.split(":")[0] for c in chain] == hot_hosts


def test_adaptive_skew_handling_is_on(spark):
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
