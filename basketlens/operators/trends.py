"""Sales over time: monthly, weekday, hourly and calendar roll-ups of purchase rows.

Each roll-up is one grouped aggregation with map-side partial sums; the unfinished-month
cutoff is a scalar subquery over the same rows, so it needs no join and no driver round trip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.calendar import (
    month_key,
    month_start,
    months_apart,
    time_of_day,
    weekday_number,
    weekend_flag,
    whole_hours_between,
    year_weekday_key,
)
from basketlens.operators.features import whole_table


def latest_month_start(df: DataFrame, ts: str = "purchase_ts") -> Column:
    """First instant of the month holding the latest time: the unfinished-month cutoff."""
    return month_start(whole_table(df, latest=F.max(ts)).getField("latest"))


def before_cutoff(df: DataFrame, cutoff: Column | None = None, ts: str = "purchase_ts") -> DataFrame:
    """Rows strictly before ``cutoff`` (default: the start of the latest, unfinished month)."""
    cutoff = latest_month_start(df, ts) if cutoff is None else cutoff
    return df.where(F.col(ts) < cutoff)


def monthly_sales(df: DataFrame, cutoff: Column | None = None) -> DataFrame:
    """Revenue, revenue in millions and orders per month before the cutoff."""
    kept = before_cutoff(df, cutoff)
    return kept.groupBy(month_key(F.col("purchase_ts")).alias("month")).agg(
        F.sum("total_amount").alias("revenue"),
        (F.sum("total_amount") / 1_000_000).alias("revenue_millions"),
        F.count(F.lit(1)).alias("orders"),
    )


def monthly_sales_by(df: DataFrame, segment: str, cutoff: Column | None = None) -> DataFrame:
    """Revenue and orders per month and non-null segment value, before the cutoff."""
    kept = before_cutoff(df, cutoff).where(F.col(segment).isNotNull())
    return kept.groupBy(month_key(F.col("purchase_ts")).alias("month"), segment).agg(
        F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )


def monthly_category_sales(df: DataFrame, cutoff: Column | None = None) -> DataFrame:
    """Revenue, units and orders per month and product category, before the cutoff."""
    kept = before_cutoff(df, cutoff).where(F.col("product_category").isNotNull())
    return kept.groupBy(
        month_key(F.col("purchase_ts")).alias("month"), "product_category"
    ).agg(
        F.sum("total_amount").alias("revenue"),
        F.sum("quantity").alias("units"),
        F.count(F.lit(1)).alias("orders"),
    )


def cohort_retention(df: DataFrame, cutoff: Column | None = None) -> DataFrame:
    """Customers still buying, and their revenue, per month since the cohort's first purchase.

    A cohort is the customers who first bought in one month; months run to the last one before
    the cutoff, those without buyers included.  Purchases are summed per customer and month
    first, so an account with very many purchases has one row per month in the window.
    """
    monthly = before_cutoff(df, cutoff).groupBy(
        "customer_id", month_start(F.col("purchase_ts")).alias("month")
    ).agg(F.sum("total_amount").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = months_apart(F.col("cohort"), F.col("month"))
    active = monthly.withColumn("cohort", first).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue"))
    cohorts = active.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct(since, F.struct("customers", "revenue")))).alias("seen"),
        F.max("month").alias("last"))
    # The window spans one row per cohort.
    latest = F.max("last").over(Window.partitionBy())
    months = cohorts.withColumn("latest", latest).select(
        "cohort", "seen", F.explode(F.sequence(F.lit(0), months_apart(F.col("cohort"), F.col("latest"))))
        .alias("months_since"))
    size = F.col("seen")[F.lit(0)]["customers"]
    then = F.try_element_at("seen", F.col("months_since"))
    buyers = F.coalesce(then["customers"], F.lit(0))
    return months.select(
        month_key(F.col("cohort")).alias("cohort"), "months_since", size.alias("cohort_customers"),
        buyers.alias("active_customers"), (buyers / size).alias("retention"),
        F.coalesce(then["revenue"], F.lit(0)).alias("revenue"))


def year_weekday_sales(df: DataFrame) -> DataFrame:
    """Revenue per (year, weekday), no cutoff, with the ``<year>-<weekday>`` key."""
    ts = F.col("purchase_ts")
    return (
        df.groupBy(F.year(ts).alias("year"), weekday_number(ts).alias("weekday"))
        .agg(F.sum("total_amount").alias("revenue"))
        .select(
            "year",
            "weekday",
            F.concat_ws("-", F.col("year").cast("string"), F.col("weekday").cast("string"))
            .alias("year_weekday"),
            "revenue",
        )
    )


def hourly_activity(df: DataFrame) -> DataFrame:
    """Orders and revenue per hour of the day."""
    return df.groupBy(F.hour("purchase_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue")
    )


def weekday_activity(df: DataFrame) -> DataFrame:
    """Revenue per (weekday, gender) beside the weekday's order count over all genders.

    One aggregation by (weekday, gender) -- null gender kept as its own group -- gives
    both: the weekday total is a window sum over at most a handful of rows per weekday.
    """
    per = df.groupBy(weekday_number(F.col("purchase_ts")).alias("weekday"), "gender").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("revenue")
    )
    orders = F.sum("n").over(Window.partitionBy("weekday"))
    return (
        per.withColumn("orders", orders)
        .where(F.col("gender").isNotNull())
        .select("weekday", "gender", "orders", "revenue")
    )


def weekday_segment_mean(df: DataFrame, segment: str = "gender") -> DataFrame:
    """Per weekday: the mean over segment values of their revenue sums, and how many."""
    per = (
        df.where(F.col(segment).isNotNull())
        .groupBy(weekday_number(F.col("purchase_ts")).alias("weekday"), segment)
        .agg(F.sum("total_amount").alias("revenue"))
    )
    return per.groupBy("weekday").agg(
        F.avg("revenue").alias("mean_revenue"), F.count(F.lit(1)).alias("genders")
    )


def purchase_calendar(df: DataFrame) -> DataFrame:
    """Calendar parts of each purchase time (date, time, year, month, hour, weekday, keys)."""
    ts = F.col("purchase_ts")
    return df.select(
        "purchase_id",
        F.to_date(ts).alias("purchase_date"),
        time_of_day(ts).alias("time_of_day"),
        F.year(ts).alias("year"),
        F.month(ts).alias("month"),
        F.hour(ts).alias("hour"),
        weekday_number(ts).alias("weekday"),
        weekend_flag(ts).alias("is_weekend"),
        month_key(ts).alias("month_key"),
        year_weekday_key(ts).alias("year_weekday"),
    )


def late_arrivals(df: DataFrame, threshold_hours: int = 24) -> DataFrame:
    """Per month of arrival: rows loaded more than ``threshold_hours`` after purchase.

    A row is late when ``loaded_at - purchase_ts`` exceeds the threshold (compared in
    microseconds of clock time); the worst delay is reported in whole hours, rounded down.
    """
    delay_us = F.timestamp_diff("MICROSECOND", F.col("purchase_ts"), F.col("loaded_at"))
    late = delay_us > threshold_hours * 3_600_000_000
    per = df.groupBy(month_key(F.col("loaded_at")).alias("load_month")).agg(
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, whole_hours_between(F.col("purchase_ts"), F.col("loaded_at"))))
        .alias("max_delay_hours"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return per.where(F.col("late_rows") > 0).select(
        "load_month",
        "late_rows",
        "max_delay_hours",
        (F.col("late_rows") / F.col("_rows")).alias("late_share"),
    )


def first_and_last(df: DataFrame, n: int = 5, ts: str = "purchase_ts", tie: str = "purchase_id",
                   columns: tuple[str, ...] = ("purchase_id", "customer_id", "purchase_ts",
                                               "total_amount")) -> DataFrame:
    """The earliest and the latest ``n`` rows by time (ties by id), ranked from each end.

    Each end is a top-k (per-partition top-k merged on one task; only ``n`` rows per
    partition travel), not a sort of the table.
    """
    first = df.orderBy(F.col(ts).asc(), F.col(tie).asc()).limit(n)
    last = df.orderBy(F.col(ts).desc(), F.col(tie).desc()).limit(n)
    rank_first = F.row_number().over(Window.orderBy(F.col(ts).asc(), F.col(tie).asc()))
    rank_last = F.row_number().over(Window.orderBy(F.col(ts).desc(), F.col(tie).desc()))
    return first.select(F.lit("first").alias("end"), rank_first.alias("rank"), *columns).unionByName(
        last.select(F.lit("last").alias("end"), rank_last.alias("rank"), *columns)
    )
