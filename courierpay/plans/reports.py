"""Settlement reports built on the ledger and on the orders it counts.

All of them reuse :mod:`courierpay.plans.ledger`, so the counting rules live
in one place. Aggregations run before any window or join wherever the rules
allow: windows here are partitioned by courier (a bounded number of months
per courier) or run over a handful of rows per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierpay.functions.settlement import (TIERS, at_minimum, five_stars_to_next_tier, on_tier_edge, round_ratio,
                                             tier_share)
from courierpay.plans.ledger import compute_ledger, counted_orders, courier_months
from courierpay.sources.warehouse import Warehouse

SUM = "decimal(24,2)"
MONEY_COLUMNS = ["orders_total_sum", "order_processing_fee", "courier_order_sum",
                 "courier_tips_sum", "courier_reward_sum"]


def _month_index(year: str = "settlement_year", month: str = "settlement_month"):
    return F.col(year) * 12 + F.col(month) - 1


def ledger_monthly_totals(spark: SparkSession, source: str) -> DataFrame:
    """Company-level settlement per month, summed exactly over the rounded ledger rows."""
    ledger = compute_ledger(Warehouse.at(spark, source))
    return (ledger.groupBy("settlement_year", "settlement_month")
            .agg(F.count(F.lit(1)).alias("couriers"),
                 F.sum("orders_count").cast("long").alias("orders"),
                 *[F.sum(c).cast(SUM).alias(c) for c in
                   ["orders_total_sum", "order_processing_fee", "courier_order_sum",
                    "courier_tips_sum", "courier_reward_sum"]]))


def pay_tier_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per month and pay tier: courier-months, orders, orders paid the minimum, value, tier edges.

    Orders at the minimum are counted for every tier in the courier-month
    aggregation and the month's tier picks its count afterwards, so no
    per-order join back to the courier-month is needed.
    """
    facts = counted_orders(Warehouse.at(spark, source))
    t = F.col("order_total")
    at_min = [F.sum(F.when(at_minimum(t, F.lit(pct)), 1).otherwise(0)).alias(f"min{pct}")
              for pct, _ in TIERS]
    months = (facts.groupBy("courier_id", "settlement_year", "settlement_month")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("rate").alias("s"),
                   F.sum("order_total").alias("total"), *at_min))
    share = tier_share(F.col("s"), F.col("n"))
    minimum_orders = F.when(share == TIERS[0][0], F.col(f"min{TIERS[0][0]}"))
    for pct, _ in TIERS[1:]:
        minimum_orders = minimum_orders.when(share == pct, F.col(f"min{pct}"))
    return (months.select("settlement_year", "settlement_month", share.alias("share"), "n",
                          "total", minimum_orders.alias("at_min"),
                          on_tier_edge(F.col("s"), F.col("n")).alias("edge"))
            .groupBy("settlement_year", "settlement_month", "share")
            .agg(F.count(F.lit(1)).alias("couriers"),
                 F.sum("n").cast("long").alias("orders"),
                 F.sum("at_min").cast("long").alias("orders_at_minimum"),
                 F.sum("total").cast(SUM).alias("total_sum"),
                 F.sum(F.col("edge").cast("long")).alias("on_edge")))


def courier_rank_by_reward(spark: SparkSession, source: str) -> DataFrame:
    """Top ten couriers by reward per month; ties share a rank and all ties at the edge stay.

    ``rank() <= 10`` lets Spark limit each month's rows before the shuffle.
    """
    ledger = compute_ledger(Warehouse.at(spark, source))
    w = Window.partitionBy("settlement_year", "settlement_month") \
        .orderBy(F.col("courier_reward_sum").desc())
    return (ledger.withColumn("rank", F.rank().over(w))
            .where(F.col("rank") <= 10)
            .select("settlement_year", "settlement_month", "rank", "courier_id",
                    "courier_name", "courier_reward_sum", "orders_count"))


def _courier_month_sums(wh: Warehouse) -> DataFrame:
    facts = counted_orders(wh)
    return (facts.groupBy("courier_id", "settlement_year", "settlement_month")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("rate").alias("s")))


def tier_changes(spark: SparkSession, source: str) -> DataFrame:
    """Courier-months whose tier differs from the courier's previous ledger month."""
    months = _courier_month_sums(Warehouse.at(spark, source)) \
        .withColumn("share", tier_share(F.col("s"), F.col("n")))
    w = Window.partitionBy("courier_id").orderBy("settlement_year", "settlement_month")
    return (months
            .withColumn("previous_year", F.lag("settlement_year").over(w))
            .withColumn("previous_month", F.lag("settlement_month").over(w))
            .withColumn("previous_share", F.lag("share").over(w))
            .where(F.col("previous_share").isNotNull() & (F.col("previous_share") != F.col("share")))
            .select("courier_id", "settlement_year", "settlement_month", "previous_year",
                    "previous_month", "previous_share", "share"))


def courier_next_tier(spark: SparkSession, source: str) -> DataFrame:
    """Courier-months below the highest tier: five-star orders missing to the next one, and what the same orders would pay there."""
    months = courier_months(Warehouse.at(spark, source)).where("next_share IS NOT NULL")
    return months.select("courier_id", "settlement_year", "settlement_month", F.col("n").alias("orders"), "share", "next_share",
                         five_stars_to_next_tier(F.col("s"), F.col("n")).alias("five_stars_needed"),
                         F.col("pay").cast(SUM).alias("pay"), F.col("next_pay").cast(SUM).alias("next_pay"))


def rolling_rating(spark: SparkSession, source: str) -> DataFrame:
    """Monthly rating beside a three-calendar-month rolling rating weighted by orders."""
    months = _courier_month_sums(Warehouse.at(spark, source)) \
        .withColumn("m", _month_index())
    w = Window.partitionBy("courier_id").orderBy("m").rangeBetween(-2, 0)
    return (months
            .withColumn("n3", F.sum("n").over(w))
            .withColumn("s3", F.sum("s").over(w))
            .select("courier_id", "settlement_year", "settlement_month",
                    F.col("n").cast("long").alias("orders"),
                    F.col("s").cast("long").alias("rating_sum"),
                    round_ratio(F.col("s"), F.col("n"), 4).cast("decimal(6,4)").alias("rate_month"),
                    round_ratio(F.col("s3"), F.col("n3"), 4).cast("decimal(6,4)").alias("rate_3m")))


def courier_yearly_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Ledger totals per courier and year, per year, and overall (a rollup)."""
    ledger = compute_ledger(Warehouse.at(spark, source))
    g = F.grouping_id("settlement_year", "courier_id")
    return (ledger.rollup("settlement_year", "courier_id")
            .agg(g.alias("g"),
                 F.sum("orders_count").cast("long").alias("orders"),
                 *[F.sum(c).cast(SUM).alias(c) for c in
                   ["orders_total_sum", "courier_order_sum", "courier_tips_sum",
                    "courier_reward_sum"]])
            .select(F.when(F.col("g") == 0, "courier_year").when(F.col("g") == 1, "year")
                    .otherwise("all").alias("level"),
                    "courier_id", "settlement_year", "orders", "orders_total_sum",
                    "courier_order_sum", "courier_tips_sum", "courier_reward_sum"))


def rating_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Monthly distribution of ratings over counted orders, with each rating's share."""
    facts = counted_orders(Warehouse.at(spark, source))
    per_rate = facts.groupBy("settlement_year", "settlement_month", "rate") \
        .agg(F.count(F.lit(1)).alias("deliveries"))
    w = Window.partitionBy("settlement_year", "settlement_month")
    return per_rate.select(
        "settlement_year", "settlement_month", "rate", "deliveries",
        round_ratio(F.col("deliveries"), F.sum("deliveries").over(w), 4)
        .cast("decimal(5,4)").alias("share"))


def tip_summary(spark: SparkSession, source: str) -> DataFrame:
    """Tips per courier and month: tipped orders, total, largest tip, share of order value."""
    facts = counted_orders(Warehouse.at(spark, source))
    return (facts.groupBy("courier_id", "settlement_year", "settlement_month")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(F.col("tip_sum") > 0, 1)).alias("tipped_orders"),
                 F.sum("tip_sum").cast(SUM).alias("tips_total"),
                 F.max("tip_sum").alias("max_tip"),
                 F.sum("order_total").alias("value"))
            .select("courier_id", "settlement_year", "settlement_month", "orders",
                    "tipped_orders", "tips_total", "max_tip",
                    round_ratio(F.col("tips_total"), F.col("value"), 4)
                    .cast("decimal(10,4)").alias("tip_rate")))


def courier_activity_span(spark: SparkSession, source: str) -> DataFrame:
    """Each courier's first and last counted order, active months, orders and longest break."""
    facts = counted_orders(Warehouse.at(spark, source), with_time=True)
    months = (facts.groupBy("courier_id", "settlement_year", "settlement_month")
              .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"),
                   F.max("ts").alias("last"))
              .withColumn("m", _month_index()))
    w = Window.partitionBy("courier_id").orderBy("m")
    gaps = months.withColumn("gap", F.col("m") - F.lag("m").over(w) - 1)
    return (gaps.groupBy("courier_id")
            .agg(F.min("first").alias("first_order_ts"),
                 F.max("last").alias("last_order_ts"),
                 F.count(F.lit(1)).cast("int").alias("active_months"),
                 F.sum("n").cast("long").alias("orders"),
                 F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("gap_months")))


def orders_by_hour(spark: SparkSession, source: str) -> DataFrame:
    """Counted orders and their value by hour of day within each settlement month."""
    facts = counted_orders(Warehouse.at(spark, source), with_time=True)
    return (facts.groupBy("settlement_year", "settlement_month", F.hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("order_total").cast(SUM).alias("order_total")))


def courier_daily_activity(spark: SparkSession, source: str) -> DataFrame:
    """Counted orders, value, tips and rating sum per courier and calendar date."""
    facts = counted_orders(Warehouse.at(spark, source), with_time=True)
    return (facts.groupBy("courier_id", F.to_date("ts").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("order_total").cast(SUM).alias("order_total"),
                 F.sum("tip_sum").cast(SUM).alias("tips"),
                 F.sum("rate").cast("long").alias("rating_sum")))


def courier_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Retention by cohort of first settlement month: members active k months later."""
    months = _courier_month_sums(Warehouse.at(spark, source)).withColumn("m", _month_index())
    first = months.groupBy("courier_id").agg(F.min("m").alias("c"))
    tagged = months.join(first, "courier_id").withColumn("month_offset", F.col("m") - F.col("c"))
    sizes = first.groupBy("c").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = tagged.groupBy("c", "month_offset").agg(F.count(F.lit(1)).alias("active"))
    return (active.join(sizes, "c")
            .select(F.floor(F.col("c") / 12).cast("int").alias("cohort_year"),
                    (F.col("c") % 12 + 1).cast("int").alias("cohort_month"),
                    F.col("month_offset").cast("int").alias("month_offset"),
                    "cohort_size", "active"))


def approx_order_total_quantiles(spark: SparkSession, source: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of counted order totals per month.

    ``percentile_approx`` keeps a mergeable quantile summary per month, so it
    aggregates map-side; each reported value is an actual order total whose
    rank is within n / accuracy of the exact quantile's rank.
    """
    facts = counted_orders(Warehouse.at(spark, source))
    q = F.percentile_approx("order_total", [0.5, 0.9, 0.99], accuracy)
    return (facts.groupBy("settlement_year", "settlement_month")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("settlement_year", "settlement_month", "orders",
                    *[F.col("q")[i].cast("decimal(18,2)").alias(name)
                      for i, name in enumerate(["p50", "p90", "p99"])]))


def approx_daily_active_couriers(spark: SparkSession, source: str,
                                 lg_k: int = 16) -> DataFrame:
    """Deliveries and an estimate of distinct active couriers per calendar date.

    A HyperLogLog sketch with 2^16 buckets has a relative standard error of
    about 0.4%, so every day stays within 2% with overwhelming probability.
    The sketch starts as a short exact list and grows with the day's real
    cardinality, and it merges map-side, so a courier with a third of all
    deliveries costs nothing extra.
    """
    wh = Warehouse.at(spark, source)
    deliveries = wh.table("dm_deliveries", "order_id", "courier_id")
    orders = wh.table("dm_orders", "id", "timestamp_id").withColumnRenamed("id", "order_id")
    cal = wh.table("dm_timestamps", "id", "ts").withColumnRenamed("id", "timestamp_id")
    days = deliveries.join(orders, "order_id").join(cal, "timestamp_id")
    return (days.groupBy(F.to_date("ts").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("courier_id", lg_k))
                 .cast("long").alias("active_couriers")))
