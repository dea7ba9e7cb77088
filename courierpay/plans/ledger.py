"""The monthly courier settlement ledger.

An order counts toward a courier's month when it is closed (status exactly
``CLOSED``), its calendar row is on or after the reporting cutoff, it has at
least one sales line and a delivery, and the delivery's courier is in the
courier dimension. Its total is the sum of its sales lines. The ledger has
one row per courier and calendar month.

Plan shape (one lazy plan; Catalyst prunes columns and pushes the status and
cutoff filters into the Parquet scans):

* sales lines are summed per order first (map-side partial aggregation), so
  the join to orders sees one row per order whatever a product's popularity;
* closed orders in the period are joined to the calendar, the order totals
  and the deliveries on their unique keys;
* pay for all four tiers is summed in the same aggregation that counts
  orders and ratings, and the tier is picked afterwards from the exact rating
  sum and count. The per-order pay therefore needs no window over a
  courier-month, and a courier carrying a third of all orders is handled by
  partial aggregation instead of one oversized task;
* the courier dimension is joined after aggregation, to one row per
  courier-month instead of one per order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierpay.functions.payload import wall_time
from courierpay.functions.settlement import (FEE_SHARE, REWARD_SHARE, TIERS, money,
                                             mean_rating_1dp, next_tier, pay_at, pay_by_share, tier_share)
from courierpay.sources.warehouse import Warehouse

# Start of the reporting period: calendar rows from this time on are settled.
REPORTING_CUTOFF = dt.datetime(2025, 6, 20, 0, 0, 0)
CLOSED = "CLOSED"

LEDGER_COLUMNS = ["courier_id", "courier_name", "settlement_year", "settlement_month",
                  "orders_count", "orders_total_sum", "rate_avg", "order_processing_fee",
                  "courier_order_sum", "courier_tips_sum", "courier_reward_sum"]


def delivered_orders(wh: Warehouse, since: dt.datetime | None = REPORTING_CUTOFF,
                     with_time: bool = False, only: DataFrame | Column | None = None) -> DataFrame:
    """Closed orders in the period with their total and delivery, one row per order and delivery.

    Columns: order_id, courier_id (surrogate), settlement_year, settlement_month,
    order_total (exact sum of the order's lines), delivery_id, rate, tip_sum, and
    ts when ``with_time``. The courier is not yet checked against the dimension;
    see :func:`counted_orders`. ``only`` (a condition, or a table of keys) picks
    orders before any sales line is totalled.
    """
    cal = wh.table("dm_timestamps", "id", "ts", "year", "month")
    if since is not None:
        cal = cal.where(F.col("ts") >= wall_time(since))
    cal = cal.select(F.col("id").alias("timestamp_id"),
                     F.col("year").alias("settlement_year"),
                     F.col("month").alias("settlement_month"),
                     *(["ts"] if with_time else []))
    orders = (wh.table("dm_orders", "id", "timestamp_id", "order_status")
              .where(F.col("order_status") == CLOSED)
              .select(F.col("id").alias("order_id"), "timestamp_id"))
    sales = wh.table("fct_product_sales", "order_id", "total_sum")
    orders = orders.join(cal, "timestamp_id").drop("timestamp_id")
    deliveries = wh.table("dm_deliveries", "order_id", "courier_id", "delivery_id", "rate", "tip_sum")
    if only is not None:
        orders = orders.join(deliveries, "order_id")
        orders = orders.where(only) if isinstance(only, Column) else orders.join(only, only.columns, "left_semi")
        sales = sales.join(orders.select("order_id"), "order_id", "left_semi")
    totals = sales.groupBy("order_id").agg(F.sum("total_sum").alias("order_total"))
    return orders.join(totals, "order_id") if only is not None else orders.join(totals, "order_id").join(deliveries, "order_id")


def counted_orders(wh: Warehouse, since: dt.datetime | None = REPORTING_CUTOFF,
                   with_time: bool = False) -> DataFrame:
    """The orders the ledger counts: :func:`delivered_orders` whose courier is known."""
    known = wh.table("dm_couriers", "id").withColumnRenamed("id", "courier_id")
    return delivered_orders(wh, since, with_time).join(known, "courier_id", "left_semi")


def courier_months(wh: Warehouse, since: dt.datetime | None = REPORTING_CUTOFF,
                   only: DataFrame | Column | None = None) -> DataFrame:
    """Exact per courier-month sums: orders, totals, rating sum, tips and pay at every tier.

    Columns: courier_id (surrogate), settlement_year, settlement_month, n, total,
    s, tips, share, pay, next_share, next_pay. ``pay`` is the exact pay sum at the
    month's tier, ``next_pay`` that at the tier above (null in the highest).
    ``only`` restricts the work to some keys; see :func:`delivered_orders`.
    """
    facts = delivered_orders(wh, since, only=only)
    sums = [F.sum(pay_at(F.col("order_total"), pct)).alias(f"pay{pct}") for pct, _ in TIERS]
    agg = (facts.groupBy("courier_id", "settlement_year", "settlement_month")
           .agg(F.count(F.lit(1)).alias("n"),
                F.sum("order_total").alias("total"),
                F.sum("rate").alias("s"),
                F.sum("tip_sum").alias("tips"),
                *sums))
    share = tier_share(F.col("s"), F.col("n"))
    above = next_tier(share)
    at = lambda tier: F.coalesce(*(F.when(tier == pct, F.col(f"pay{pct}")) for pct, _ in TIERS))
    known = wh.table("dm_couriers", "id", "courier_name").withColumnRenamed("id", "courier_id")
    return (agg.join(known, "courier_id")
            .select("courier_id", "courier_name", "settlement_year", "settlement_month",
                    "n", "total", "s", "tips", share.alias("share"), at(share).alias("pay"),
                    above.alias("next_share"), at(above).alias("next_pay")))


def ledger_rows(months: DataFrame, *more: str) -> DataFrame:
    """Round the exact courier-month sums once into the ledger's columns; ``more`` are passed on."""
    return months.select(
        F.col("courier_id").cast("string").alias("courier_id"),
        "courier_name",
        "settlement_year",
        "settlement_month",
        F.col("n").cast("int").alias("orders_count"),
        money(F.col("total")).alias("orders_total_sum"),
        mean_rating_1dp(F.col("s"), F.col("n")).alias("rate_avg"),
        money(F.col("total") * F.lit(FEE_SHARE)).alias("order_processing_fee"),
        money(F.col("pay")).alias("courier_order_sum"),
        money(F.col("tips")).alias("courier_tips_sum"),
        money((F.col("pay") + F.col("tips")) * F.lit(REWARD_SHARE)).alias("courier_reward_sum"),
        *more,
    )


def compute_ledger(wh: Warehouse, since: dt.datetime | None = REPORTING_CUTOFF,
                   only: DataFrame | Column | None = None) -> DataFrame:
    return ledger_rows(courier_months(wh, since, only))


def courier_ledger(spark: SparkSession, source: str) -> DataFrame:
    """Monthly courier settlement from the reporting cutoff, one row per courier and month."""
    return compute_ledger(Warehouse.at(spark, source))


def ledger_backfill(spark: SparkSession, source: str) -> DataFrame:
    """The ledger over the whole order history, with no reporting cutoff (one-off backfill)."""
    return compute_ledger(Warehouse.at(spark, source), since=None)


def order_pay(wh: Warehouse, since: dt.datetime | None = REPORTING_CUTOFF) -> DataFrame:
    """Order-level settlement lines: each counted order with its courier-month tier and exact pay."""
    facts = counted_orders(wh, since)
    tiers = (facts.groupBy("courier_id", "settlement_year", "settlement_month")
             .agg(tier_share(F.sum("rate"), F.count(F.lit(1))).alias("share")))
    return (facts.join(tiers, ["courier_id", "settlement_year", "settlement_month"])
            .select("order_id", "courier_id", "settlement_year", "settlement_month",
                    F.col("order_total").cast("decimal(18,2)").alias("order_total"),
                    "rate", "tip_sum", "share",
                    pay_by_share(F.col("order_total"), F.col("share"))
                    .cast("decimal(20,4)").alias("pay")))


def courier_order_pay(spark: SparkSession, source: str) -> DataFrame:
    """Order-level lines behind the ledger: total, rating, tip, month, tier share and exact pay."""
    return order_pay(Warehouse.at(spark, source))


def courier_payout_statement(spark: SparkSession, source: str) -> DataFrame:
    """Each paid order line beside the ledger totals of its courier-month, for a courier to check."""
    wh = Warehouse.at(spark, source)
    totals = ledger_rows(courier_months(wh), "share").drop("order_processing_fee")
    lines = delivered_orders(wh, with_time=True).withColumn("courier_id", F.col("courier_id").cast("string"))
    order_total = F.col("order_total").cast("decimal(18,2)").alias("order_total")
    pay = pay_by_share(F.col("order_total"), F.col("share")).cast("decimal(20,4)").alias("pay")
    return lines.join(totals, ["courier_id", "settlement_year", "settlement_month"]).select(
        "courier_id", "courier_name", "settlement_year", "settlement_month", "order_id", "delivery_id",
        F.col("ts").alias("ordered_at"), order_total, "rate", "tip_sum", "share", pay, "orders_count",
        "orders_total_sum", "rate_avg", "courier_order_sum", "courier_tips_sum", "courier_reward_sum")
