"""The large-data paths give the same answers as the small-data ones."""

import contextlib

from pyspark.sql import functions as F

from ledgerflow import jobs
from ledgerflow.operators.questions import transactions_with_customer
from tests.helpers import canonical


@contextlib.contextmanager
def settings(spark, **conf):
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_rate_join_without_broadcast_gives_same_rows(spark, sf0001):
    expected = canonical(jobs.sales_at_daily_rate(spark, sf0001).collect())
    with settings(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1",
                            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}):
        df = jobs.sales_at_daily_rate(spark, sf0001)
        rows = canonical(df.collect())
        plan = df._jdf.queryExecution().executedPlan().toString()
    assert rows == expected
    assert "BroadcastHashJoin" not in plan


def test_hot_customer_is_split_across_tasks(spark):
    # Made-up sales: one customer holds a third of all rows.
    hot = spark.range(30000).select(
        F.concat(F.lit("t"), F.col("id").cast("string")).alias("transaction_key"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 500).cast("string"))
        .alias("customer_key"),
        (F.col("id") % 97 + 1).cast("double").alias("total_usd"))
    dim = spark.range(500).select(F.col("id").cast("string").alias("customer_key"),
                                  F.lit("X").alias("country"), F.lit("S").alias("segment")) \
        .unionByName(spark.createDataFrame([("hot", "Y", "R")], "customer_key string, country string, segment string"))
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, **conf):
        joined = transactions_with_customer(hot, dim)
        got = joined.groupBy("country").agg(F.count(F.lit(1)).alias("n"), F.sum("total_usd").alias("s"))
        rows = sorted(got.collect())
        joined.collect()
        final = joined._jdf.queryExecution().executedPlan().toString()
    assert [(r.country, r.n) for r in rows] == [("X", 20000), ("Y", 10000)]
    assert "SortMergeJoin(skew=true)" in final
