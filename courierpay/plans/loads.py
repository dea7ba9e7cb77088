"""Incremental loads from staging into the courier dimension and the deliveries table.

Each load reads its mark (the load time of the staging rows it has already
seen) from the load-state table, selects the staging rows strictly newer,
reads their payloads once, picks one winner per key by greatest (update_ts,
staging id), checks it and merges it. It stores the new table, the rows that
could not load (pending: a key the warehouse does not have yet; rejected: a
broken rule) and last the mark, moved to the latest staging load time.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierpay.functions import payload as pl
from courierpay.plans.staging import (advanced_marks, parsed_couriers, typed_deliveries,
                                      version_order)
from courierpay.schemas import WF_COURIER_LOAD, WF_DELIVERY_LOAD, schema
from courierpay.sources.store import Run, start_run
from courierpay.sources.warehouse import Warehouse

# Mark of a workflow that has never run.
INITIAL_MARK = dt.datetime(2025, 1, 1, 0, 0, 0)


def read_mark(settings: DataFrame, workflow_key: str) -> dt.datetime:
    """The stored mark of one workflow (a single value of the small load-state table)."""
    row = (settings.where(F.col("workflow_key") == workflow_key)
           .select("workflow_settings").first())
    if row is None:
        return INITIAL_MARK
    text = json.loads(row[0]).get("last_update_ts")
    if text is None:
        return INITIAL_MARK
    return dt.datetime.fromisoformat(text)


def _since(stg: DataFrame, mark: dt.datetime) -> DataFrame:
    return stg.where(F.col("update_ts") > pl.wall_time(mark))


def courier_load(run: Run) -> DataFrame:
    """Type-1 load of the courier dimension from staging rows newer than the mark."""
    settings = run.tables.table("srv_wf_settings")
    stg = run.tables.table("stg_couriers")
    rows = run.put("_read_couriers", parsed_couriers(_since(stg, read_mark(settings, WF_COURIER_LOAD))))
    winners = (rows.where(F.col("courier_key").isNotNull())
               .groupBy("courier_key")
               .agg(F.max_by(F.struct("id", "courier_name"), version_order()).alias("w"))
               .select(F.col("courier_key").alias("courier_id"), "w.id",
                       F.col("w.courier_name").alias("courier_name")))
    run.put("rejected_couriers", winners.where(F.col("courier_name").isNull())
            .select("id", F.col("courier_id").alias("key"), F.lit("name_missing").alias("rule"))
            .unionByName(rows.where(~F.col("readable") | F.col("courier_key").isNull())
                         .select("id", F.lit(None).cast("string").alias("key"), F.lit("unreadable").alias("rule"))))
    good = winners.where(F.col("courier_name").isNotNull()).select("courier_id", "courier_name")
    table = run.merge("dm_couriers", good, ["courier_id"], ["courier_name"], ["courier_id"])
    stamps = stg.select("update_ts")
    run.put("srv_wf_settings", _only(advanced_marks(settings, stamps, stamps.limit(0)), settings, WF_COURIER_LOAD))
    return table


def _only(updated: DataFrame, original: DataFrame, workflow_key: str) -> DataFrame:
    """Take ``workflow_key``'s row from ``updated`` and every other row from ``original``."""
    return (updated.where(F.col("workflow_key") == workflow_key)
            .unionByName(original.where(F.col("workflow_key") != workflow_key)))


DELIVERY_VALUES = ["delivery_id", "courier_id", "rate", "tip_sum"]

# Rules a winning delivery must pass, in report order.
DELIVERY_RULES = ["rate_missing", "rate_not_whole", "rate_out_of_range", "tip_missing",
                  "tip_negative", "tip_too_large"]


def delivery_load(run: Run, retry_keys: DataFrame | None = None) -> DataFrame:
    """Load deliveries newer than the mark, one per order, with keys resolved to surrogates.

    ``retry_keys`` (a column ``order_key``) re-reads every staged row of those
    orders whatever its load time: orders left pending by an earlier run.
    """
    settings = run.tables.table("srv_wf_settings")
    mark = read_mark(settings, WF_DELIVERY_LOAD)
    stg = run.tables.table("stg_deliveries")
    if retry_keys is None:
        rows = staged_fields(run, _since(stg, mark))
    else:
        again = retry_keys.select("order_key").distinct().withColumn("again", F.lit(True))
        rows = (staged_fields(run, stg).join(again, "order_key", "left")
                .where((F.col("update_ts") > pl.wall_time(mark)) | F.col("again")))
    rows = run.put("_read_deliveries", resolve_keys(run.tables, rows))
    good, rejected = validate_winners(winning_deliveries(rows))
    run.put("pending_deliveries", pending_rows(rows))
    run.put("rejected_deliveries", rejected.unionByName(rows.where(F.array_contains("problems", "unreadable")).select(
        "id", F.lit(None).cast("long").alias("order_id"), F.lit("unreadable").alias("rule"))))
    table = run.merge("dm_deliveries", good, ["order_id"], DELIVERY_VALUES, ["order_id"])
    stamps = stg.select("update_ts")
    run.put("srv_wf_settings", _only(advanced_marks(settings, stamps.limit(0), stamps), settings, WF_DELIVERY_LOAD))
    return table


def staged_fields(run: Run, staged: DataFrame) -> DataFrame:
    """``staged`` deliveries with their fields in place of their text.

    The store keeps the fields of every text a load has parsed, so a text that the
    feed serves again, or an order that is tried again, is not parsed again.
    """
    columns = schema("delivery_fields").names
    if "delivery_fields" not in run.versions:
        fields = run.put("delivery_fields", typed_deliveries(staged).select(*columns))
    else:
        fields = run.tables.table("delivery_fields")
        unread = staged.join(fields.select("id"), "id", "left_anti")
        fresh = run.put("_delivery_fields", typed_deliveries(unread).select(*columns))
        touched = run.touched("delivery_fields", fresh)
        if touched:
            fields = run.put_parts("delivery_fields", run.parts("delivery_fields", touched).unionByName(fresh), touched)
    return staged.select("id", "update_ts").join(fields, "id")


def resolve_keys(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Typed staging rows with courier_sk and order_id, null where the warehouse lacks the key."""
    couriers = wh.table("dm_couriers", "id", "courier_id").select(
        F.col("id").alias("courier_sk"), F.col("courier_id").alias("courier_key"))
    orders = wh.table("dm_orders", "id", "order_key").withColumnRenamed("id", "order_id")
    return rows.join(couriers, "courier_key", "left").join(orders, "order_key", "left")


def pending_rows(resolved: DataFrame) -> DataFrame:
    """Readable rows whose courier or order is not in the warehouse yet."""
    no_courier, no_order = F.col("courier_sk").isNull(), F.col("order_id").isNull()
    return (resolved.where((no_courier | no_order) & ~F.array_contains("problems", "unreadable"))
            .select("id", "order_key", "courier_key",
                    F.when(no_courier & no_order, "both").when(no_courier, "courier").otherwise("order").alias("missing"),
                    "update_ts")
            .dropDuplicates(["id"]))


def winning_deliveries(resolved: DataFrame) -> DataFrame:
    """The newest resolved row of each order, with its staging version and the rules it breaks."""
    return (resolved.where("courier_sk IS NOT NULL AND order_id IS NOT NULL").groupBy("order_id")
            .agg(F.max_by(F.struct("id", "update_ts", "delivery_id", "courier_sk", "rate",
                                   "tip_sum", "problems"), version_order()).alias("w"))
            .select("order_id", F.col("w.id").alias("staging_id"), "w.update_ts",
                    "w.delivery_id", F.col("w.courier_sk").alias("courier_id"), "w.rate",
                    "w.tip_sum", "w.problems"))


def broken_rules() -> Column:
    return F.array_intersect(F.col("problems"), F.array(*[F.lit(r) for r in DELIVERY_RULES]))


def validate_winners(winners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split winners into loadable rows and rejected rows (one per broken rule)."""
    good = winners.where(F.size(broken_rules()) == 0).select(
        "order_id", "delivery_id", "courier_id", "rate", "tip_sum")
    rejected = (winners.where(F.size(broken_rules()) > 0)
                .select(F.col("staging_id").alias("id"), "order_id",
                        F.explode(broken_rules()).alias("rule")))
    return good, rejected


def load_couriers(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Load staging rows newer than the stored mark into the courier dimension; returns it as stored."""
    run = start_run(spark, source, "load_couriers", root)
    table = courier_load(run)
    run.commit()
    return table


def load_deliveries(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Load staging rows newer than the stored mark into the deliveries table; returns it as stored."""
    run = start_run(spark, source, "load_deliveries", root)
    table = delivery_load(run)
    run.commit()
    return table


def retry_pending_deliveries(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Load deliveries, then couriers, then again the deliveries that waited for a courier.

    The stored ``pending_deliveries`` are those still pending after the second load.
    """
    run = start_run(spark, source, "retry_pending_deliveries", root)
    delivery_load(run)
    pending = run.tables.table("pending_deliveries").where("order_key IS NOT NULL")
    courier_load(run)
    table = delivery_load(run, retry_keys=pending)
    run.commit()
    return table


def delivery_load_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """What the next delivery load does with each staged text, and why."""
    wh = Warehouse.at(spark, source)
    mark = read_mark(wh.table("srv_wf_settings"), WF_DELIVERY_LOAD)
    couriers = wh.table("dm_couriers").select(F.col("courier_id").alias("courier_key"), F.lit(True).alias("has_courier"))
    orders = wh.table("dm_orders").select("order_key", F.lit(True).alias("has_order")).distinct()
    rows = typed_deliveries(wh.table("stg_deliveries")).join(couriers, "courier_key", "left").join(orders, "order_key", "left")
    is_read = F.col("update_ts") > pl.wall_time(mark)
    unreadable = F.array_contains("problems", "unreadable")
    # Texts without an order key stand alone, so that they don't gather in one task.
    same_order = Window.partitionBy("order_key", F.when(F.col("order_key").isNull(), F.col("id")))
    newest = F.max(F.when(is_read & F.col("has_courier") & F.col("has_order"), version_order())).over(same_order)
    missing = F.array_compact(F.array(F.when(F.col("has_courier").isNull(), F.lit("courier")),
                                      F.when(F.col("has_order").isNull(), F.lit("order"))))
    has = lambda start: F.exists("problems", lambda problem: problem.startswith(start))
    broken = F.array_compact(F.array(F.when(has("rate_"), F.lit("rate")), F.when(has("tip_"), F.lit("tip_sum"))))
    because = lambda outcome, reasons: F.struct(F.lit(outcome).alias("outcome"), reasons.alias("reasons"))
    none = F.array().cast("array<string>")
    outcome = (F.when(~is_read, because("not_read", none))
               .when(unreadable, because("rejected", F.array(F.lit("unreadable"))))
               .when(F.size(missing) > 0, because("pending", missing))
               .when(version_order() < F.col("newest"), because("superseded", none))
               .when(F.size(broken) > 0, because("rejected", broken))
               .otherwise(because("loaded", none)))
    return rows.withColumn("newest", newest).select("id", "order_key", outcome.alias("o")).select("id", "order_key", "o.*")
