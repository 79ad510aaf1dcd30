"""Customer features from the tables of an order system: ``orders``, ``lineitem`` and ``part``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.text import stripped
from basketlens.operators import features as fe
from basketlens.session import materialize
from basketlens.sources.purchases import table_path


def share_maps(rows: DataFrame, key: str, category: str) -> DataFrame:
    """``(key, category_shares)``: the share of each key's rows in every category that occurs anywhere.

    No category is listed beforehand.  Rows without a category do not count.
    """
    counts = materialize(rows.where(F.col(category).isNotNull()).groupBy(key, category).agg(F.count(F.lit(1)).alias("n")))
    # All categories together are the keys of every result row, so they are few.
    every = sorted(r[0] for r in counts.select(category).distinct().collect())
    every = F.array(*map(F.lit, every)).cast("array<string>")
    own = counts.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct(category, "n"))).alias("own"), F.sum("n").alias("total"))
    share = F.transform(every, lambda c: F.coalesce(F.try_element_at("own", c), F.lit(0)) / F.col("total"))
    return own.select(key, F.map_from_arrays(every, share).alias("category_shares"))


def order_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer with kept or returned order lines, up to lifetime value.

    Each order is one purchase, and the lines' part types are the product categories.
    """
    orders, lines, parts = (spark.read.parquet(table_path(data_dir, x)) for x in ("orders", "lineitem", "part"))
    orders = orders.select(
        F.col("o_orderkey").alias("l_orderkey"), F.col("o_custkey").alias("customer_id"),
        F.col("o_orderdate").cast("timestamp_ntz").alias("purchase_ts")).dropna().dropDuplicates(["l_orderkey"])
    kind = F.lower(stripped(F.col("p_type")))
    parts = parts.select(F.col("p_partkey").alias("l_partkey"), F.when(kind != "", kind).alias("category"))
    lines = lines.where(F.col("l_returnflag").isin("R", "A")).select(
        "l_orderkey", "l_partkey", (F.col("l_returnflag") == "R").cast("int").alias("returned"),
        F.coalesce(F.col("l_extendedprice") * (1 - F.col("l_discount")), F.lit(0.0)).alias("amount"))
    rows = materialize(lines.join(orders, "l_orderkey").join(parts, "l_partkey", "left"))
    purchases = rows.groupBy("customer_id", "l_orderkey", "purchase_ts").agg(
        F.sum("amount").alias("amount"), F.sum("returned").alias("returned"), F.count(F.lit(1)).alias("lines"))
    totals = purchases.groupBy("customer_id").agg(
        F.sum("amount").alias("total_purchase"), F.avg("amount").alias("mean_purchase"),
        (F.sum("returned") / F.sum("lines")).alias("return_rate"), F.count(F.lit(1)).alias("num_orders"),
        F.min("purchase_ts").alias("first_purchase_ts"), F.max("purchase_ts").alias("last_purchase_ts"))
    timed = materialize(fe.with_local_timing(totals, fe.purchase_gap_sums(purchases)))
    scored = fe.with_cltv(fe.with_loyalty(fe.with_recency(timed)))
    return scored.join(share_maps(rows, "customer_id", "category"), "customer_id", "left").select(
        "customer_id", "total_purchase", "mean_purchase", "return_rate", "num_orders", *fe.TIMING_COLUMNS,
        "category_shares", "cltv")


# The same result without the shared feature operators.
ORDER_CUSTOMER_FEATURES_SQL = """
WITH rows AS (
    SELECT o_custkey AS customer_id, o_orderkey, o_orderdate, l_returnflag = 'R' AS returned,
           coalesce(l_extendedprice * (1 - l_discount), 0) AS amount, nullif(lower(trim(p_type)), '') AS category
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey LEFT JOIN part ON l_partkey = p_partkey
    WHERE l_returnflag IN ('R', 'A') AND o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
),
dates AS (
    SELECT customer_id, o_orderdate AS t, lag(o_orderdate) OVER (PARTITION BY customer_id ORDER BY o_orderdate) AS before
    FROM (SELECT DISTINCT customer_id, o_orderkey, o_orderdate FROM rows)
),
timed AS (
    SELECT customer_id, count(*) AS num_orders, min(t) AS first_t, max(t) AS last_t,
           coalesce(round_even(avg(floor((epoch(t) - epoch(before)) / 86400)), 0), 0) AS mean_gap_days
    FROM dates GROUP BY customer_id
),
sums AS (
    SELECT customer_id, sum(amount) AS total_purchase, avg(returned::INTEGER) AS return_rate FROM rows GROUP BY customer_id
),
loyal AS (
    SELECT *, total_purchase / num_orders AS mean_purchase,
           (year(last_t) - year(first_t)) * 12 + month(last_t) - month(first_t) AS life_months,
           CAST(floor((epoch(max(last_t) OVER ()) - epoch(last_t)) / 86400) AS BIGINT) AS recency_days,
           num_orders * (max(mean_gap_days) OVER () - mean_gap_days) AS fidelity
    FROM timed JOIN sums USING (customer_id)
),
scaled AS (
    SELECT *, coalesce((mean_purchase - min(mean_purchase) OVER ()) / nullif(max(mean_purchase) OVER () - min(mean_purchase) OVER (), 0), 0)
        * coalesce((fidelity - min(fidelity) OVER ()) / nullif(max(fidelity) OVER () - min(fidelity) OVER (), 0), 0)
        * coalesce((life_months - min(life_months) OVER ()) / nullif(max(life_months) OVER () - min(life_months) OVER (), 0), 0) AS cltv
    FROM loyal
),
shares AS (
    SELECT customer_id, map_from_entries(list((category, n / total) ORDER BY category)) AS category_shares
    FROM (
        SELECT customer_id, c.category, count(*) FILTER (WHERE r.category = c.category) AS n, count(r.category) AS total
        FROM rows AS r, (SELECT DISTINCT category FROM rows WHERE category IS NOT NULL) AS c
        GROUP BY customer_id, c.category
    ) WHERE total > 0 GROUP BY customer_id
)
SELECT customer_id, total_purchase, mean_purchase, return_rate, num_orders, mean_gap_days,
       CAST(life_months AS INTEGER) AS life_months, recency_days, category_shares, cltv
FROM scaled LEFT JOIN shares USING (customer_id)
"""
