"""Merging computed ledger rows into the stored ledger.

The stored ledger is unique on (courier_id, settlement_year,
settlement_month). A matched stored row keeps its id and its stored courier
name and takes the seven computed measures; a computed row with no match is
added with the courier's current name and a new id; stored rows with no
computed row stay exactly as they are, even when stale. The ledger is
written partitioned by settlement year and month, so a job that recomputes
some months rewrites only those partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from courierpay.plans.ledger import compute_ledger
from courierpay.plans.loads import delivery_load
from courierpay.schemas import LEDGER_KEY, LEDGER_MEASURES
from courierpay.sources.store import Run, start_run
from courierpay.sources.warehouse import Warehouse

LEDGER_ORDER = ["id", "courier_id", "courier_name", "settlement_year", "settlement_month",
                *LEDGER_MEASURES]
AMOUNTS = ["orders_total_sum", "order_processing_fee", "courier_order_sum", "courier_tips_sum",
           "courier_reward_sum"]


class NegativeAmountError(ValueError):
    """A computed ledger amount is negative; nothing is written."""


def store_merged(run: Run, fresh: DataFrame) -> DataFrame:
    """Merge freshly computed rows into the run's ledger, unless an amount is negative; writes only their months.

    The negative amounts are counted while the rows are stored.
    """
    found = Observation()
    counts = [F.count(F.when(F.col(amount) < 0, 1)).alias(amount) for amount in AMOUNTS]
    fresh = run.put("_fresh_ledger", fresh.observe(found, *counts))
    negative = {amount: n for amount, n in found.get.items() if n}
    if negative:
        raise NegativeAmountError(f"ledger rows with negative amounts: {negative}")
    return run.merge("dm_courier_ledger", fresh, LEDGER_KEY, LEDGER_MEASURES, ["settlement_year", "settlement_month", "courier_id"]).select(*LEDGER_ORDER)


def update_courier_ledger(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Merge a fresh computation into the stored ledger; returns the ledger as stored."""
    run = start_run(spark, source, "update_courier_ledger", root)
    ledger = store_merged(run, compute_ledger(run.tables))
    run.commit()
    return ledger


def recompute_ledger_month(spark: SparkSession, source: str, year: int = 2025, month: int = 12,
                           root: str | None = None) -> DataFrame:
    """Recompute one settlement month and write only that month; returns the whole ledger."""
    run = start_run(spark, source, "recompute_ledger_month", root)
    chosen = (F.col("settlement_year") == year) & (F.col("settlement_month") == month)
    ledger = store_merged(run, compute_ledger(run.tables, only=chosen))
    run.commit()
    return ledger


def ledger_diff(spark: SparkSession, source: str) -> DataFrame:
    """Stored against fresh ledger rows: new, stale, changed or same, with both rewards."""
    wh = Warehouse.at(spark, source)
    stored = wh.table("dm_courier_ledger").select(
        *LEDGER_KEY, F.struct(*LEDGER_MEASURES).alias("m_s"),
        F.col("courier_name").alias("name_s"), F.col("courier_reward_sum").alias("stored_reward"),
        F.lit(True).alias("in_s"))
    fresh = compute_ledger(wh).select(
        *LEDGER_KEY, F.struct(*LEDGER_MEASURES).alias("m_f"),
        F.col("courier_name").alias("name_f"), F.col("courier_reward_sum").alias("fresh_reward"),
        F.lit(True).alias("in_f"))
    both = stored.join(fresh, LEDGER_KEY, "full")
    status = (F.when(F.col("in_s").isNull(), "new").when(F.col("in_f").isNull(), "stale")
              .when(F.col("m_s").eqNullSafe(F.col("m_f")), "same").otherwise("changed"))
    return both.select(*LEDGER_KEY, status.alias("status"), "stored_reward", "fresh_reward",
                       F.coalesce(F.col("in_s") & F.col("in_f") & ~F.col("name_s").eqNullSafe(F.col("name_f")),
                                  F.lit(False)).alias("name_differs"))


def ledger_restatements(spark: SparkSession, source: str) -> DataFrame:
    """Ledger rows whose measures changed between two stored versions, with old and new values."""
    wh = Warehouse.at(spark, source)
    old = wh.table("dm_courier_ledger_prev").select("id", F.struct(*LEDGER_MEASURES).alias("old"))
    new = wh.table("dm_courier_ledger").select(*LEDGER_ORDER[:5], F.struct(*LEDGER_MEASURES).alias("new"))
    values = [F.col(f"{version}.{m}").alias(f"{version}_{m}") for m in LEDGER_MEASURES for version in ["old", "new"]]
    return new.join(old, "id").where(~F.col("old").eqNullSafe(F.col("new"))).select(*LEDGER_ORDER[:5], *values)


def touched_keys(wh: Warehouse, old: DataFrame, new: DataFrame) -> DataFrame:
    """Ledger keys (courier, settlement month) of deliveries that came, went or changed courier, rating or tip.

    Both the old and the new courier of a changed delivery are touched. The
    month is that of the order's calendar row.
    """
    version = lambda deliveries, name: deliveries.select("order_id", F.struct("courier_id", "rate", "tip_sum").alias(name))
    changed = version(old, "old").join(version(new, "new"), "order_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    couriers = changed.select("order_id", F.explode(F.array_compact(
        F.array("old.courier_id", "new.courier_id"))).alias("courier_id"))
    orders = wh.table("dm_orders", "id", "timestamp_id").withColumnRenamed("id", "order_id")
    cal = wh.table("dm_timestamps", "id", "year", "month").select(
        F.col("id").alias("timestamp_id"), F.col("year").alias("settlement_year"),
        F.col("month").alias("settlement_month"))
    return (couriers.join(orders, "order_id").join(cal, "timestamp_id")
            .select("courier_id", "settlement_year", "settlement_month").distinct())


def refresh_touched(run: Run, before: DataFrame, after: DataFrame, given: DataFrame | None = None) -> DataFrame:
    """Recompute the courier-months whose deliveries differ between ``before`` and ``after``; write only their months.

    A touched courier-month with no order left keeps its row, or gets back the
    one it has in ``given``, the ledger as it was before a series of refreshes.
    """
    keys = run.put("_touched", touched_keys(run.tables, before, after))
    fresh = run.put("_fresh_touched", compute_ledger(run.tables, only=keys))
    if given is not None:
        emptied = keys.withColumn("courier_id", F.col("courier_id").cast("string")).join(fresh, LEDGER_KEY, "left_anti")
        months = run.touched("dm_courier_ledger", emptied)
        stays = run.parts("dm_courier_ledger", months).join(emptied, LEDGER_KEY, "left_anti").select(*LEDGER_ORDER)
        run.put_parts("dm_courier_ledger", stays.unionByName(given.join(emptied, LEDGER_KEY, "left_semi").select(*LEDGER_ORDER)), months)
    return store_merged(run, fresh)


def incremental_ledger_refresh(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Load deliveries, then recompute only the courier-months that changed; returns the whole ledger."""
    run = start_run(spark, source, "incremental_ledger_refresh", root)
    before = run.tables.table("dm_deliveries")
    delivery_load(run)
    ledger = refresh_touched(run, before, run.tables.table("dm_deliveries"))
    run.commit()
    return ledger
