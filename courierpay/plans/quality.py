"""Data-quality reports: required columns, range checks, keys, references, ledger arithmetic."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierpay.functions.settlement import FEE_SHARE, REWARD_SHARE, money
from courierpay.operators.checks import duplicates, flagged, nulls, orphans
from courierpay.sources.warehouse import Warehouse

# Tables whose every column is required.
REQUIRED_TABLES = ["stg_couriers", "stg_deliveries", "dm_couriers", "dm_deliveries",
                   "dm_courier_ledger"]

# Primary and unique keys of the warehouse tables.
KEYS = [
    ("stg_couriers", ["id"]), ("stg_couriers", ["object_value"]),
    ("stg_deliveries", ["id"]), ("stg_deliveries", ["object_value"]),
    ("dm_couriers", ["id"]), ("dm_couriers", ["courier_id"]),
    ("dm_deliveries", ["id"]), ("dm_deliveries", ["order_id"]),
    ("dm_courier_ledger", ["id"]),
    ("dm_courier_ledger", ["courier_id", "settlement_year", "settlement_month"]),
    ("dm_orders", ["id"]), ("dm_orders", ["order_key"]),
    ("dm_timestamps", ["id"]),
    ("fct_product_sales", ["id"]),
]

LEDGER_AMOUNTS = ["orders_total_sum", "order_processing_fee", "courier_order_sum",
                  "courier_tips_sum", "courier_reward_sum"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def missing_values(spark: SparkSession, source: str) -> DataFrame:
    """Every NULL in a required column of the staging, dimension, delivery and ledger tables."""
    wh = Warehouse.at(spark, source)
    return _union([nulls(wh.table(t), t) for t in REQUIRED_TABLES])


def check_violations(spark: SparkSession, source: str) -> DataFrame:
    """Values breaking the range checks: rating 1 to 5, tips and ledger amounts not negative."""
    wh = Warehouse.at(spark, source)
    deliveries = wh.table("dm_deliveries", "id", "rate", "tip_sum")
    ledger = wh.table("dm_courier_ledger", "id", *LEDGER_AMOUNTS)
    return _union([
        flagged(deliveries, "id", [
            ("rate", ~F.col("rate").between(1, 5), F.lit("rate_range")),
            ("tip_sum", F.col("tip_sum") < 0, F.lit("tip_not_negative")),
        ], "dm_deliveries"),
        flagged(ledger, "id", [(c, F.col(c) < 0, F.lit("amount_not_negative"))
                               for c in LEDGER_AMOUNTS], "dm_courier_ledger"),
    ])


def duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Key values held by more than one row, for every primary and unique key."""
    wh = Warehouse.at(spark, source)
    return _union([duplicates(wh.table(t, *keys), t, keys) for t, keys in KEYS])


def orphan_rows(spark: SparkSession, source: str) -> DataFrame:
    """Child rows whose foreign key has no parent row."""
    wh = Warehouse.at(spark, source)
    deliveries = wh.table("dm_deliveries", "id", "order_id", "courier_id")
    orders = wh.table("dm_orders", "id", "timestamp_id")
    return _union([
        orphans(deliveries, "order_id", orders, "id", "delivery_order", "dm_deliveries"),
        orphans(deliveries, "courier_id", wh.table("dm_couriers", "id"), "id",
                "delivery_courier", "dm_deliveries"),
        orphans(orders, "timestamp_id", wh.table("dm_timestamps", "id"), "id",
                "order_timestamp", "dm_orders"),
        orphans(wh.table("fct_product_sales", "id", "order_id"), "order_id", orders, "id",
                "sale_order", "fct_product_sales"),
    ])


def ledger_consistency_check(spark: SparkSession, source: str) -> DataFrame:
    """Stored ledger rows whose own arithmetic is off, with the broken rules in a fixed order."""
    ledger = Warehouse.at(spark, source).table("dm_courier_ledger")
    negative = reduce(lambda a, b: a | b, [F.col(c) < 0 for c in LEDGER_AMOUNTS])
    expected_reward = (F.col("courier_order_sum") + F.col("courier_tips_sum")) * F.lit(REWARD_SHARE)
    rules = [
        ("count_not_positive", F.col("orders_count") <= 0),
        ("negative_amount", negative),
        ("fee", F.col("order_processing_fee") != money(F.col("orders_total_sum") * F.lit(FEE_SHARE))),
        ("reward", F.abs(F.col("courier_reward_sum") - expected_reward) > F.lit(Decimal("0.02"))),
        ("rate_range", (F.col("rate_avg") < F.lit(Decimal("1.0"))) | (F.col("rate_avg") > F.lit(Decimal("5.0")))),
        ("pay_floor", F.col("courier_order_sum") < F.col("orders_count") * F.lit(Decimal(100))),
    ]
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return (ledger.select("id", broken.alias("rules"))
            .where(F.size("rules") > 0))


def repeated_sales_lines(spark: SparkSession, source: str) -> DataFrame:
    """Sales lines repeated with identical content under different ids."""
    lines = Warehouse.at(spark, source).table(
        "fct_product_sales", "id", "order_id", "product_id", "quantity", "price", "total_sum")
    return (lines.groupBy("order_id", "product_id", "quantity", "price", "total_sum")
            .agg(F.count(F.lit(1)).alias("lines"), F.sort_array(F.collect_list("id")).alias("ids"))
            .where(F.col("lines") > 1))
