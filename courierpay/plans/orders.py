"""Order and product reports over the detail layer, and the orders the ledger skips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierpay.functions.payload import wall_time
from courierpay.functions.settlement import round_ratio
from courierpay.plans.ledger import CLOSED, REPORTING_CUTOFF
from courierpay.sources.warehouse import Warehouse

SUM = "decimal(24,2)"


def _closed_in_period(wh: Warehouse, with_key: bool = False) -> DataFrame:
    cal = (wh.table("dm_timestamps", "id", "ts", "year", "month")
           .where(F.col("ts") >= wall_time(REPORTING_CUTOFF))
           .withColumnRenamed("id", "timestamp_id"))
    orders = (wh.table("dm_orders", "id", "order_key", "timestamp_id", "order_status")
              .where(F.col("order_status") == CLOSED)
              .select(F.col("id").alias("order_id"), "timestamp_id",
                      *(["order_key"] if with_key else [])))
    return orders.join(cal, "timestamp_id").drop("timestamp_id")


def _product_months(wh: Warehouse) -> DataFrame:
    lines = wh.table("fct_product_sales", "order_id", "product_id", "quantity", "total_sum")
    return (lines.join(_closed_in_period(wh), "order_id")
            .groupBy("product_id", "year", "month")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").cast("long").alias("quantity"),
                 F.sum("total_sum").cast(SUM).alias("revenue"),
                 F.countDistinct("order_id").alias("orders")))


def product_sales_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Lines, quantity, revenue and orders per product and month, closed orders from the cutoff."""
    return _product_months(Warehouse.at(spark, source))


def top_products(spark: SparkSession, source: str) -> DataFrame:
    """Ten best-selling products by revenue per month (ties share a rank) and their revenue share.

    The month's total comes from a separate small aggregation rather than a
    window over every product of the month.
    """
    months = _product_months(Warehouse.at(spark, source))
    totals = months.groupBy("year", "month").agg(F.sum("revenue").alias("month_revenue"))
    w = Window.partitionBy("year", "month").orderBy(F.col("revenue").desc())
    top = months.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= 10)
    return (top.join(totals, ["year", "month"])
            .select("year", "month", "rank", "product_id", "revenue",
                    round_ratio(F.col("revenue"), F.col("month_revenue"), 4)
                    .cast("decimal(5,4)").alias("share")))


# Sales lines that one task pairs with those of the same order.
LINES_PER_TASK = 250_000


def products_bought_together(spark: SparkSession, source: str) -> DataFrame:
    """Every pair of products that shares a closed order, and how much more often than chance it does.

    Orders are dealt over as many tasks as their lines need and paired with
    themselves by a join; pairs are counted before they are moved.
    """
    wh = Warehouse.at(spark, source)
    closed = wh.table("dm_orders", "id", "order_status").where(F.col("order_status") == CLOSED).select(F.col("id").alias("order_id"))
    lines = wh.table("fct_product_sales", "order_id", "product_id")
    dealt = lines.repartition(lines.count() // LINES_PER_TASK + 1, "order_id")
    held = dealt.join(closed, "order_id", "left_semi").distinct()
    pairs = (held.withColumnRenamed("product_id", "product_a").join(held.withColumnRenamed("product_id", "product_b"), "order_id")
             .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    counts = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    of = lambda side: counts.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
    orders = held.select(F.countDistinct("order_id").cast("double")).scalar()
    return pairs.join(of("a"), "product_a").join(of("b"), "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (orders * F.col("orders_together") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


# Groups of tasks whose sketches are merged first.
GROUPS = 64


def approx_top_products(spark: SparkSession, source: str, threshold: float = 0.01,
                        tracked: int = 65_536) -> DataFrame:
    """Products on at least ``threshold`` of all sales lines, with approximate line counts.

    Frequent-items sketches of ``GROUPS`` groups of tasks, merged into one, so that
    no task merges those of a whole cluster: the count error is at most 3.5 / ``tracked`` of all lines, far inside the margin between the
    reporting cut (95% of the threshold) and the threshold itself.
    """
    lines = Warehouse.at(spark, source).table("fct_product_sales", "product_id")
    k = int(1 / (threshold * 0.95)) + 1
    groups = (lines.groupBy((F.spark_partition_id() % GROUPS).alias("tasks"))
              .agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k_accumulate(product_id, {tracked})").alias("sketch")))
    top = (groups.agg(F.sum("n").alias("n"), F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
           .select("n", F.expr(f"approx_top_k_estimate(sketch, {k})").alias("top")))
    return (top.select("n", F.explode("top").alias("t"))
            .where(F.col("t.count") >= F.col("n") * F.lit(threshold * 0.95))
            .select(F.col("t.item").cast("long").alias("product_id"),
                    F.col("t.count").cast("long").alias("lines_estimate")))


def orders_by_status_month(spark: SparkSession, source: str) -> DataFrame:
    """Every order by calendar month and stored status: counts, lines, deliveries and value."""
    wh = Warehouse.at(spark, source)
    orders = wh.table("dm_orders", "id", "timestamp_id", "order_status") \
        .withColumnRenamed("id", "order_id")
    cal = wh.table("dm_timestamps", "id", "year", "month").withColumnRenamed("id", "timestamp_id")
    lines = (wh.table("fct_product_sales", "order_id", "total_sum").groupBy("order_id")
             .agg(F.sum("total_sum").alias("order_total"))
             .withColumn("has_lines", F.lit(1)))
    delivered = (wh.table("dm_deliveries", "order_id").distinct()
                 .withColumn("has_delivery", F.lit(1)))
    rows = (orders.join(cal, "timestamp_id", "left")
            .join(lines, "order_id", "left")
            .join(delivered, "order_id", "left"))
    return (rows.groupBy("year", "month", "order_status")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count("has_lines").alias("with_lines"),
                 F.count("has_delivery").alias("delivered"),
                 F.coalesce(F.sum("order_total"), F.lit(0)).cast(SUM).alias("order_total")))


def undelivered_closed_orders(spark: SparkSession, source: str) -> DataFrame:
    """Closed orders in the period with sales lines but no delivery: nobody is paid for them."""
    wh = Warehouse.at(spark, source)
    totals = (wh.table("fct_product_sales", "order_id", "total_sum").groupBy("order_id")
              .agg(F.sum("total_sum").cast("decimal(18,2)").alias("order_total")))
    deliveries = wh.table("dm_deliveries", "order_id")
    return (_closed_in_period(wh, with_key=True)
            .join(totals, "order_id")
            .join(deliveries, "order_id", "left_anti")
            .select("order_id", "order_key", "ts", "order_total"))


def deliveries_on_unclosed_orders(spark: SparkSession, source: str) -> DataFrame:
    """Deliveries whose order's status is not exactly CLOSED, which the ledger skips."""
    wh = Warehouse.at(spark, source)
    orders = (wh.table("dm_orders", "id", "order_status")
              .where(F.col("order_status") != CLOSED)
              .withColumnRenamed("id", "order_id"))
    return (wh.table("dm_deliveries", "id", "order_id", "courier_id", "rate", "tip_sum")
            .join(orders, "order_id")
            .select("id", "order_id", "order_status", "courier_id", "rate", "tip_sum"))


def orders_without_lines(spark: SparkSession, source: str) -> DataFrame:
    """Closed, delivered orders with no sales line, at any date; they drop out of the ledger."""
    wh = Warehouse.at(spark, source)
    orders = (wh.table("dm_orders", "id", "order_key", "timestamp_id", "order_status")
              .where(F.col("order_status") == CLOSED)
              .select(F.col("id").alias("order_id"), "order_key", "timestamp_id"))
    lines = wh.table("fct_product_sales", "order_id")
    cal = wh.table("dm_timestamps", "id", "ts").withColumnRenamed("id", "timestamp_id")
    deliveries = wh.table("dm_deliveries", "order_id", "courier_id")
    return (orders.join(lines, "order_id", "left_anti")
            .join(deliveries, "order_id")
            .join(cal, "timestamp_id", "left")
            .select("order_id", "order_key", "ts", "courier_id"))
