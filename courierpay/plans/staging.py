"""Reports over the staging tables, whose payloads are read from their text form.

Staging keeps one row per distinct payload text with the load time of the
last run that saw it. A record key (``_id`` for couriers, ``order_id`` for
deliveries) can have several rows; the current one is the row with the
greatest (update_ts, id). Choosing it is a grouped ``max_by``, which
aggregates map-side, so a key with very many versions never gathers in one
task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierpay.functions import payload as pl
from courierpay.plans.ledger import REPORTING_CUTOFF
from courierpay.schemas import WF_COURIER_LOAD, WF_DELIVERY_LOAD
from courierpay.session import scratch_dir, stored_once
from courierpay.sources.warehouse import Warehouse

COURIER_FIELDS = ["_id", "name"]
DELIVERY_FIELDS = ["order_id", "order_ts", "delivery_id", "courier_id", "address",
                   "delivery_ts", "rate", "sum", "tip_sum"]

# Parameter default of couriers_as_of.
AS_OF = dt.datetime(2025, 12, 31, 23, 59, 59)

MARK_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def version_order() -> Column:
    """Staging versions order by load time, then by staging id."""
    return F.struct("update_ts", "id")


def parsed_couriers(stg: DataFrame) -> DataFrame:
    """Courier staging rows with courier_key and courier_name read from the payload."""
    p = pl.literal_fields(F.col("object_value"), COURIER_FIELDS)
    return (stg.select("id", "update_ts", p.alias("p"))
            .select("id", "update_ts", F.col("p.readable").alias("readable"),
                    F.col("p._id").alias("courier_key"),
                    F.col("p.name").alias("courier_name")))


def delivery_payloads(stg: DataFrame) -> DataFrame:
    """Delivery staging rows with the payload struct ``p`` (texts and kinds per field)."""
    p = pl.literal_fields(F.col("object_value"), DELIVERY_FIELDS)
    return stg.select("id", "update_ts", p.alias("p"))


def typed_deliveries(stg: DataFrame) -> DataFrame:
    """Every staged delivery with its fields converted and the list of rules it breaks."""
    rows = delivery_payloads(stg)
    p = F.col("p")
    rate_kind = pl.kind(p, "rate")
    tip_kind = pl.kind(p, "tip_sum")
    numeric = [pl.INT, pl.FLOAT]
    rate_value = pl.exact_number(p, "rate")
    rate = pl.whole_number(p, "rate")
    tip_size = F.abs(p["tip_sum"].try_cast("decimal(38,2)"))
    readable = p["readable"]
    problems = F.when(~readable, F.array(F.lit("unreadable"))).otherwise(F.array_compact(F.array(
        F.when(rate_kind.isNull() | (rate_kind == pl.NONE), F.lit("rate_missing")),
        F.when(~rate_kind.isin(*numeric) & (rate_kind != pl.NONE) | (
            rate_kind.isin(*numeric) & (rate_value != F.floor(rate_value))), F.lit("rate_not_whole")),
        F.when(rate_kind.isin(*numeric) & rate_value.isNull() | ~rate.between(1, 5),
               F.lit("rate_out_of_range")),
        F.when(tip_kind.isNull() | ~tip_kind.isin(*numeric), F.lit("tip_missing")),
        F.when(tip_kind.isin(*numeric) & p["tip_sum"].startswith("-") & (p["tip_sum"].try_cast("double") < 0), F.lit("tip_negative")),
        F.when(tip_kind.isin(*numeric) & ~F.coalesce(tip_size < F.lit(10 ** 12), F.lit(False)),
               F.lit("tip_too_large")),
    )))
    return rows.select(
        "id", "update_ts",
        p["order_id"].alias("order_key"),
        pl.as_timestamp(p["order_ts"]).alias("order_ts"),
        p["delivery_id"].alias("delivery_id"),
        p["courier_id"].alias("courier_key"),
        p["address"].alias("address"),
        pl.as_timestamp(p["delivery_ts"]).alias("delivery_ts"),
        F.when(rate.between(-(2 ** 31), 2 ** 31 - 1), rate.cast("int")).alias("rate"),
        pl.cents(p, "sum").alias("order_sum"),
        pl.cents(p, "tip_sum").alias("tip_sum"),
        problems.alias("problems"),
    )


def parsed_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Typed view of every staged delivery text, with the rules each row breaks."""
    return typed_deliveries(Warehouse.at(spark, source).table("stg_deliveries"))


def staging_to_json(spark: SparkSession, source: str) -> DataFrame:
    """Every staged payload as canonical JSON (sorted keys, compact, digits as written)."""
    wh = Warehouse.at(spark, source)
    def one(table: str, label: str) -> DataFrame:
        return wh.table(table, "id", "object_value").select(
            F.lit(label).alias("source"), "id",
            pl.canonical_json(F.col("object_value")).alias("payload_json"))
    return one("stg_couriers", "couriers").unionByName(one("stg_deliveries", "deliveries"))


def courier_name_versions(spark: SparkSession, source: str) -> DataFrame:
    """Name history per courier key, in order of last sighting, with the current text marked."""
    rows = parsed_couriers(Warehouse.at(spark, source).table("stg_couriers")) \
        .where(F.col("courier_key").isNotNull())
    ordered = Window.partitionBy("courier_key").orderBy("update_ts", "id")
    whole = Window.partitionBy("courier_key")
    return (rows.withColumn("version", F.row_number().over(ordered))
            .withColumn("versions", F.count(F.lit(1)).over(whole))
            .select("id", "courier_key", "courier_name", F.col("update_ts").alias("last_seen"),
                    "version", (F.col("version") == F.col("versions")).alias("is_current")))


def couriers_as_of(spark: SparkSession, source: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Courier names as the stored stamps show them at ``as_of``."""
    stg = Warehouse.at(spark, source).table("stg_couriers") \
        .where(F.col("update_ts") <= pl.wall_time(as_of))
    rows = parsed_couriers(stg).where(F.col("courier_key").isNotNull())
    latest = rows.groupBy("courier_key").agg(
        F.max_by("courier_name", version_order()).alias("courier_name"))
    return (latest.where(F.col("courier_name").isNotNull())
            .select(F.col("courier_key").alias("courier_id"), "courier_name"))


def _comparable(p: Column, name: str) -> Column:
    """A field's value for comparison: numbers by value, missing equal to None."""
    k = pl.kind(p, name)
    v = p[name]
    number = v.try_cast("decimal(38,10)")
    return (F.when(k.isNull() | (k == pl.NONE), F.lit("none"))
            .when(k.isin(pl.INT, pl.FLOAT), F.concat(F.lit("n:"), number.cast("string")))
            .otherwise(F.concat(k, F.lit(":"), v)))


def delivery_revisions(spark: SparkSession, source: str) -> DataFrame:
    """Orders with several staged texts: which settlement fields differ, oldest to newest."""
    rows = delivery_payloads(Warehouse.at(spark, source).table("stg_deliveries"))
    p = F.col("p")
    rows = rows.where(p["readable"] & p["order_id"].isNotNull()).select(
        p["order_id"].alias("order_key"), "id", "update_ts",
        F.struct(F.col("id").alias("id"),
                 *[_comparable(p, f).alias(f) for f in ["rate", "tip_sum", "courier_id",
                                                      "delivery_id"]]).alias("v"))
    grouped = rows.groupBy("order_key").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by("v", version_order()).alias("first"),
        F.max_by("v", version_order()).alias("last"))
    def changed(f: str) -> Column:
        return ~F.col(f"first.{f}").eqNullSafe(F.col(f"last.{f}"))
    return (grouped.where(F.col("versions") >= 2)
            .select("order_key", "versions", F.col("first.id").alias("first_id"),
                    F.col("last.id").alias("last_id"),
                    changed("rate").alias("rate_changed"),
                    changed("tip_sum").alias("tip_changed"),
                    changed("courier_id").alias("courier_changed"),
                    changed("delivery_id").alias("delivery_changed")))


def double_delivered_orders(spark: SparkSession, source: str) -> DataFrame:
    """Orders whose staged texts carry two or more distinct delivery ids."""
    rows = delivery_payloads(Warehouse.at(spark, source).table("stg_deliveries"))
    p = F.col("p")
    rows = rows.where(p["readable"] & p["order_id"].isNotNull()).select(
        p["order_id"].alias("order_key"), p["delivery_id"].alias("delivery_id"),
        p["courier_id"].alias("courier_key"), "id", "update_ts")
    grouped = rows.groupBy("order_key").agg(
        F.sort_array(F.collect_set("delivery_id")).alias("delivery_ids"),
        F.sort_array(F.collect_set("courier_key")).alias("couriers"),
        F.max_by("delivery_id", version_order()).alias("latest_delivery_id"))
    return grouped.where(F.size("delivery_ids") >= 2)


def current_deliveries(stg: DataFrame) -> DataFrame:
    """The current staged text per order key: id, order_key, courier_key, update_ts, p."""
    rows = delivery_payloads(stg)
    p = F.col("p")
    rows = rows.where(p["readable"] & p["order_id"].isNotNull())
    latest = rows.groupBy(p["order_id"].alias("order_key")).agg(
        F.max_by(F.struct("id", "update_ts", "p"), version_order()).alias("r"))
    return latest.select("r.id", "order_key", F.col("r.p.courier_id").alias("courier_key"),
                         "r.update_ts", "r.p")


def pending_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Current staged deliveries that cannot load: courier or order not in the warehouse yet."""
    wh = Warehouse.at(spark, source)
    current = current_deliveries(wh.table("stg_deliveries"))
    couriers = wh.table("dm_couriers", "courier_id").distinct() \
        .select(F.col("courier_id").alias("courier_key"), F.lit(True).alias("courier_known"))
    orders = wh.table("dm_orders", "order_key").distinct() \
        .select("order_key", F.lit(True).alias("order_known"))
    rows = current.join(couriers, "courier_key", "left").join(orders, "order_key", "left")
    no_courier = F.col("courier_known").isNull()
    no_order = F.col("order_known").isNull()
    return (rows.where(no_courier | no_order)
            .select("id", "order_key", "courier_key",
                    F.when(no_courier & no_order, "both").when(no_courier, "courier")
                    .otherwise("order").alias("missing"),
                    "update_ts"))


def unknown_couriers(spark: SparkSession, source: str) -> DataFrame:
    """Courier keys named by staged deliveries but missing from the courier dimension."""
    wh = Warehouse.at(spark, source)
    rows = delivery_payloads(wh.table("stg_deliveries"))
    p = F.col("p")
    named = rows.where(p["readable"] & p["courier_id"].isNotNull()).select(
        p["courier_id"].alias("courier_key"), p["order_id"].alias("order_key"),
        pl.as_timestamp(p["order_ts"]).alias("order_ts"))
    known = wh.table("dm_couriers", "courier_id").withColumnRenamed("courier_id", "courier_key")
    staged = (parsed_couriers(wh.table("stg_couriers")).where(F.col("courier_key").isNotNull())
              .select("courier_key").distinct().withColumn("staged", F.lit(True)))
    return (named.join(known, "courier_key", "left_anti")
            .groupBy("courier_key")
            .agg(F.countDistinct("order_key").alias("deliveries"),
                 F.min("order_ts").alias("first_order_ts"),
                 F.max("order_ts").alias("last_order_ts"))
            .join(staged, "courier_key", "left")
            .select("courier_key", "deliveries", "first_order_ts", "last_order_ts",
                    F.coalesce("staged", F.lit(False)).alias("staged")))


def staging_load_runs(spark: SparkSession, source: str) -> DataFrame:
    """Per staging table and load time: texts, distinct record keys and the id range."""
    wh = Warehouse.at(spark, source)
    couriers = parsed_couriers(wh.table("stg_couriers")).select(
        F.lit("couriers").alias("source"), "update_ts", "id", F.col("courier_key").alias("key"))
    deliveries = delivery_payloads(wh.table("stg_deliveries")).select(
        F.lit("deliveries").alias("source"), "update_ts", "id", F.col("p.order_id").alias("key"))
    return (couriers.unionByName(deliveries)
            .groupBy("source", "update_ts")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("key").alias("keys"),
                 F.min("id").alias("min_id"), F.max("id").alias("max_id")))


def order_sum_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Order amounts the delivery feed reports against the warehouse's sales-line totals."""
    wh = Warehouse.at(spark, source)
    current = current_deliveries(wh.table("stg_deliveries")).select(
        "order_key", pl.cents(F.col("p"), "sum").alias("feed_sum"))
    per_order = (wh.table("fct_product_sales", "order_id", "total_sum").groupBy("order_id")
                 .agg(F.sum("total_sum").alias("t")))
    orders = wh.table("dm_orders", "id", "order_key").withColumnRenamed("id", "order_id")
    warehouse = (orders.join(per_order, "order_id", "left").groupBy("order_key")
                 .agg(F.coalesce(F.sum("t"), F.lit(0)).cast("decimal(24,2)").alias("warehouse_sum")))
    rows = current.join(warehouse, "order_key")
    return (rows.where(F.col("feed_sum").isNull() | (F.col("feed_sum") != F.col("warehouse_sum")))
            .select("order_key", "feed_sum", "warehouse_sum",
                    (F.col("feed_sum") - F.col("warehouse_sum")).cast("decimal(24,2)")
                    .alias("difference")))


def couriers_without_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Dimension couriers with no loaded delivery, and how many staged orders name them."""
    wh = Warehouse.at(spark, source)
    couriers = wh.table("dm_couriers", "id", "courier_id", "courier_name")
    loaded = wh.table("dm_deliveries", "courier_id").distinct().withColumnRenamed("courier_id", "id")
    rows = delivery_payloads(wh.table("stg_deliveries"))
    p = F.col("p")
    staged = (rows.where(p["readable"] & p["courier_id"].isNotNull())
              .groupBy(p["courier_id"].alias("courier_id"))
              .agg(F.countDistinct(p["order_id"]).alias("staged_deliveries")))
    return (couriers.join(loaded, "id", "left_anti")
            .join(staged, "courier_id", "left")
            .select("id", "courier_id", "courier_name",
                    F.coalesce("staged_deliveries", F.lit(0)).cast("long").alias("staged_deliveries")))


def courier_name_collisions(spark: SparkSession, source: str) -> DataFrame:
    """Different courier keys whose names match once case and spacing are ignored."""
    couriers = Warehouse.at(spark, source).table("dm_couriers", "courier_id", "courier_name") \
        .where(F.col("courier_name").isNotNull())
    keyed = couriers.select("courier_id", pl.name_key(F.col("courier_name")).alias("name_key"))
    return (keyed.where(F.col("name_key") != "")
            .groupBy("name_key")
            .agg(F.count(F.lit(1)).alias("couriers"),
                 F.sort_array(F.collect_list("courier_id")).alias("courier_ids"))
            .where(F.col("couriers") >= 2))


def mark_text(ts: Column) -> Column:
    """The stored form of a load mark: {"last_update_ts": "YYYY-MM-DD HH:MM:SS.ffffff"}."""
    return F.concat(F.lit('{"last_update_ts": "'), F.date_format(ts, MARK_FORMAT), F.lit('"}'))


def advanced_marks(settings: DataFrame, stg_couriers: DataFrame,
                   stg_deliveries: DataFrame) -> DataFrame:
    """Load state with each detail workflow's mark moved to its staging table's latest stamp."""
    latest = reduce(DataFrame.unionByName, [
        stg.agg(F.max("update_ts").alias("t")).select(F.lit(key).alias("workflow_key"), "t")
        for key, stg in [(WF_COURIER_LOAD, stg_couriers), (WF_DELIVERY_LOAD, stg_deliveries)]])
    return (settings.join(latest, "workflow_key", "left")
            .select("workflow_key",
                    F.when(F.col("t").isNotNull(), mark_text(F.col("t")))
                    .otherwise(F.col("workflow_settings")).alias("workflow_settings"),
                    "layer"))


def advance_load_marks(spark: SparkSession, source: str) -> DataFrame:
    """Load state after the detail loads: marks moved to staging's latest load time."""
    wh = Warehouse.at(spark, source)
    return advanced_marks(wh.table("srv_wf_settings"), wh.table("stg_couriers", "update_ts"),
                          wh.table("stg_deliveries", "update_ts"))


#: How the feed writes times.
FEED_TIME = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}$"


def feed_time(p: Column, field: str) -> Column:
    """A payload's time, null unless it is written as the feed writes times."""
    return F.when(p[field].rlike(FEED_TIME), pl.as_timestamp(p[field]))


def courier_busy_stretches(spark: SparkSession, source: str) -> DataFrame:
    """Unbroken stretches of a courier's work: start, end, deliveries, and the most under way at once.

    Starts and ends are added up over time: a stretch begins where the number of
    orders under way leaves zero. Sums run within each hour and then over a
    courier's hours, so no task holds all of a very busy courier.
    """
    p = F.col("p")
    spans = (current_deliveries(Warehouse.at(spark, source).table("stg_deliveries"))
             .select("courier_key", feed_time(p, "order_ts").alias("start"), feed_time(p, "delivery_ts").alias("end"))
             .where("courier_key IS NOT NULL AND end > start"))
    events = spans.select("courier_key", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("begun"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("at"), F.lit(0).alias("begun"), F.lit(-1).alias("change")))))
    moments = stored_once(events.groupBy("courier_key", "at").agg(F.sum("begun").alias("begun"), F.sum("change").alias("change"))
                          .withColumn("hour", F.struct(F.to_date("at").alias("day"), F.hour("at").alias("hour"))), "courier-moments")
    under_way = running_total(moments, "change", "under_way")
    opens = ((F.col("under_way") > 0) & (F.col("under_way") == F.col("change"))).cast("int")
    return (running_total(under_way.withColumn("opens", opens), "opens", "stretch")
            .groupBy("courier_key", "stretch")
            .agg(F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.sum("begun").alias("deliveries"),
                 F.max("under_way").alias("most_at_once")).drop("stretch"))


def running_total(moments: DataFrame, value: str, name: str) -> DataFrame:
    """``moments`` with ``name``, the sum of ``value`` over a courier's moments up to each one."""
    hours = moments.groupBy("courier_key", "hour").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy("courier_key").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select("courier_key", "hour", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("courier_key", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return (moments.withColumn(name, F.sum(value).over(within)).join(before, ["courier_key", "hour"])
            .withColumn(name, F.col(name) + F.col("_before")).drop("_before"))


def courier_delivery_times(spark: SparkSession, source: str) -> DataFrame:
    """Seconds from order to door per courier and month: count, median, 90th percentile and longest.

    Percentiles are exact: counts per minute find the minute that holds each one,
    and only that minute's deliveries are then put in order.
    """
    p = F.col("p")
    month = ["courier_key", "order_year", "order_month"]
    times = (current_deliveries(Warehouse.at(spark, source).table("stg_deliveries"))
             .select("courier_key", feed_time(p, "order_ts").alias("ordered"), feed_time(p, "delivery_ts").alias("delivered"))
             .select("courier_key", F.year("ordered").alias("order_year"), F.month("ordered").alias("order_month"),
                     F.expr("CAST(CAST(delivered - ordered AS INTERVAL SECOND) AS DECIMAL(18,6))").alias("seconds"))
             .where("courier_key IS NOT NULL AND seconds IS NOT NULL")
             .withColumn("minute", F.floor(F.col("seconds") / 60)))
    path = scratch_dir(spark, "courier_delivery_times")
    times.write.parquet(path)
    times = spark.read.parquet(path)

    whole = Window.partitionBy(*month)
    earlier = whole.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (times.groupBy(*month, "minute").agg(F.count(F.lit(1)).alias("n"), F.max("seconds").alias("longest"))
               .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
               .withColumn("deliveries", F.sum("n").over(whole)).withColumn("max_seconds", F.max("longest").over(whole)))
    wanted = (minutes.withColumn("percent", F.explode(F.array(F.lit(50), F.lit(90))))
              .withColumn("place", F.ceil(F.col("deliveries") * F.col("percent") / 100) - F.col("before"))
              .where("place BETWEEN 1 AND n"))
    in_minute = Window.partitionBy(*month, "minute", "percent").orderBy("seconds")
    found = (times.join(wanted.drop("n", "longest", "before"), [*month, "minute"])
             .withColumn("at", F.row_number().over(in_minute)).where("at = place"))
    return found.groupBy(*month).agg(
        F.max("deliveries").alias("deliveries"),
        F.max(F.when(F.col("percent") == 50, F.col("seconds"))).alias("median_seconds"),
        F.max(F.when(F.col("percent") == 90, F.col("seconds"))).alias("p90_seconds"),
        F.max("max_seconds").alias("max_seconds"))
