"""Exact ordered running sums against a single-window brute force, and fold assignments."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from basketlens.operators.ordered import range_bucket, running_sums
from basketlens.operators import splits as sp
from basketlens.plans import models as jobs


def test_running_sums_match_window(spark):
    random.seed(7)
    # Made-up rows: three groups with many tied scores and a skewed group.
    rows = [(g, float(random.randint(0, 30)), i, random.randint(0, 1))
            for i in range(4000) for g in [0 if i % 4 else (i // 4) % 3]]
    df = spark.createDataFrame(rows, "g int, s double, id long, y int")
    got = running_sums(df, ["g"], "s", descending=True, tiebreak=["id"],
                       sum_cols=["y"], next_cols=["y"], buckets=16)
    w = Window.partitionBy("g").orderBy(F.col("s").desc(), "id")
    ref = df.select("g", "id", (F.row_number().over(w) - 1).alias("_pos"),
                    F.sum("y").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum_y"),
                    F.lead("y").over(w).alias("next_y"))
    mine = got.select("g", "id", "_pos", "cum_y", "next_y")
    assert mine.exceptAll(ref).count() == 0 and ref.exceptAll(mine).count() == 0


def test_frequent_value_is_spread_over_buckets(spark):
    # Made-up rows: half of them share the value 0.
    df = spark.range(10000).select("id", F.when(F.col("id") % 2 == 0, 0.0).otherwise(F.col("id") - 5000.0).alias("s"))
    df = df.withColumn("b", range_bucket(df, "s", tiebreak=["id"]))
    assert df.groupBy("b").count().agg(F.max("count")).first()[0] < 500
    got = running_sums(df, [], "s", tiebreak=["id"]).orderBy("_pos").collect()
    assert [r.id for r in got] == [r.id for r in sorted(got, key=lambda r: (r.s, r.id))]


def test_contiguous_inner_folds_sizes(spark):
    df = spark.range(0, 1001).select(F.col("id").alias("customer_id"), F.lit(0).alias("outer_fold"))
    got = sp.contiguous_inner_folds(df, "outer_fold", 3)
    sizes = {r.inner_fold: r["count"] for r in got.groupBy("inner_fold").count().collect()}
    assert sizes == {0: 334, 1: 334, 2: 333}
    firsts = {r.inner_fold: r.lo for r in got.groupBy("inner_fold").agg(F.min("customer_id").alias("lo")).collect()}
    assert firsts == {0: 0, 1: 334, 2: 668}


def test_folds_depend_only_on_id(spark, small_dir):
    folds = jobs.kfold_assignment(spark, small_dir)
    again = jobs.kfold_assignment(spark, small_dir).repartition(5)
    assert folds.exceptAll(again).count() == 0
    ids = spark.range(0, 30000).select(F.col("id").alias("customer_id"))
    shares = [r["count"] / 30000 for r in sp.assign_folds(ids).groupBy("fold").count().collect()]
    assert len(shares) == 3 and all(0.31 <= s <= 0.354 for s in shares)


def test_holdout_share(spark):
    ids = spark.range(0, 20000).select(F.col("id").alias("customer_id"))
    test_share = sp.holdout_split(ids).agg(F.avg((~F.col("is_train")).cast("double"))).first()[0]
    assert abs(test_share - 0.2) <= 0.01
    subset = sp.holdout_split(ids.where(F.col("customer_id") < 5000))
    full = sp.holdout_split(ids).where(F.col("customer_id") < 5000)
    assert subset.exceptAll(full).count() == 0
