"""From captured feed pages to staging: records, audits, the diff with staging, and extracts.

An extract replays one feed snapshot into a staging table. Each distinct
record text is one staging row; a text read again gets the load time of this
run, a new text is appended with a new id, and nothing is deleted. The whole
load carries one load time, so a rerun of the same snapshot changes nothing
but the stamps, and a rerun with the same load time changes nothing at all.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierpay.functions import payload as pl
from courierpay.plans.ledger import REPORTING_CUTOFF
from courierpay.plans.staging import version_order
from courierpay.schemas import WF_COURIER_EXTRACT, WF_DELIVERY_EXTRACT
from courierpay.session import stored_once
from courierpay.sources.captured import latest_pages, records_of, snapshot, success_pages
from courierpay.sources.store import Run, start_run
from courierpay.sources.warehouse import Warehouse

# Time stamped on the staging rows of a load, unless given.
DEFAULT_LOAD_TS = dt.datetime(2026, 2, 1, 11, 0, 0)
PAGE_SIZE = 50
# Records per block when finding each record's predecessor by position.
BLOCK = 4096

ENDPOINTS = {"/couriers": ("stg_couriers", "_id", WF_COURIER_EXTRACT),
             "/deliveries": ("stg_deliveries", "order_id", WF_DELIVERY_EXTRACT)}


def feed_records(spark: SparkSession, source: str) -> DataFrame:
    """Every record of the latest 200 fetch of each page, with its feed position."""
    pages = Warehouse.at(spark, source).table("feed_pages")
    return records_of(latest_pages(success_pages(pages)))


def previous_by_position(records: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Add ``previous`` = ``value`` of the record just before each one by position.

    Done in two levels so no task holds a whole feed: a window inside blocks of
    ``BLOCK`` positions, and a window over the (far smaller) per-block first and
    last values to carry a block's last value into the next non-empty block.
    """
    blocked = records.withColumn("_block", F.floor(F.col("position") / BLOCK))
    inner = Window.partitionBy(*keys, "_block").orderBy("position")
    with_lag = blocked.withColumn("previous", F.lag(value).over(inner))
    edges = (blocked.groupBy(*keys, "_block")
             .agg(F.max_by(value, "position").alias("_last")))
    across = Window.partitionBy(*keys).orderBy("_block")
    carried = edges.withColumn("_carry", F.lag("_last").over(across)).select(*keys, "_block", "_carry")
    first = F.row_number().over(inner) == 1
    return (with_lag.withColumn("_first", first)
            .join(carried, [*keys, "_block"], "left")
            .withColumn("previous", F.when(F.col("_first"), F.col("_carry"))
                        .otherwise(F.col("previous")))
            .drop("_block", "_carry", "_first"))


def feed_page_audit(spark: SparkSession, source: str) -> DataFrame:
    """Per shard and endpoint: pages, errors, repeated fetches, records, short pages, end, order.

    Bodies are read once, into each page's record count and order times.
    """
    pages = Warehouse.at(spark, source).table("feed_pages")
    keys = ["source_shard", "endpoint"]
    counts = (pages.groupBy(*keys)
              .agg(F.countDistinct(F.when(F.col("http_status") == 200, F.col("request_offset")))
                   .alias("pages"),
                   F.count(F.when(F.col("http_status") != 200, 1)).alias("error_pages"),
                   F.count(F.when(F.col("http_status") == 200, 1)).alias("ok_rows")))
    fetched = stored_once(success_pages(pages).select(
        *keys, "request_offset", "page_id", "fetched_at", F.size("records").alias("n"),
        F.when(F.col("endpoint") == "/deliveries", F.col("records")).alias("records")), "feed-page-audit")
    ended = fetched.groupBy(*keys).agg(F.max(F.col("n") == 0).alias("ended"))
    newest = F.struct("fetched_at", "page_id")
    latest = fetched.groupBy(*keys, "request_offset").agg(F.max_by("n", newest).alias("n"))
    is_short = F.col("n").between(1, PAGE_SIZE - 1)
    filled = F.when(F.col("n") > 0, F.col("request_offset"))
    # A shard's last page with records may be short.
    shape = latest.groupBy(*keys).agg(
        F.sum("n").alias("records"),
        (F.count(F.when(is_short, 1)) - F.coalesce(F.max_by(is_short.cast("int"), filled), F.lit(0))).alias("short_pages"))
    records = records_of(latest_pages(fetched.where(F.col("endpoint") == "/deliveries")))
    timed = stored_once(records.select(*keys, "position", pl.as_timestamp(
        pl.literal_fields(F.col("object_value"), ["order_ts"])["order_ts"]).alias("ts")), "feed-order-times")
    late = (previous_by_position(timed, keys, "ts")
            .groupBy(*keys).agg(F.count(F.when(F.col("ts") < F.col("previous"), 1)).alias("out_of_order")))
    return (counts.join(ended, keys, "left").join(shape, keys, "left").join(late, keys, "left")
            .select(*keys, F.col("pages").cast("long"), F.col("error_pages").cast("long"),
                    (F.col("ok_rows") - F.col("pages")).cast("long").alias("repeated_fetches"),
                    F.coalesce("records", F.lit(0)).cast("long").alias("records"),
                    F.coalesce("short_pages", F.lit(0)).cast("long").alias("short_pages"),
                    F.coalesce("ended", F.lit(False)).alias("ended"),
                    F.coalesce("out_of_order", F.lit(0)).cast("long").alias("out_of_order")))


def feed_staging_diff(spark: SparkSession, source: str) -> DataFrame:
    """Keys new to staging, keys whose text changed, and current keys the feed no longer serves.

    Each text, served or staged, is read once. Equal texts have equal keys, so one
    aggregation by text and one by key find all three cases.
    """
    wh = Warehouse.at(spark, source)
    served = stored_once(records_of(latest_pages(success_pages(wh.table("feed_pages")))).select("endpoint", "object_value"),
                         "served-texts")
    found = []
    for endpoint, (table, key_field, _) in ENDPOINTS.items():
        # The staged version of a text, null for one that is only served.
        staged = wh.table(table, "id", "object_value", "update_ts").select("object_value", version_order().alias("version"))
        fed = served.where(F.col("endpoint") == endpoint).select("object_value", F.lit(True).alias("fed"))
        texts = (staged.unionByName(fed, allowMissingColumns=True).groupBy("object_value")
                 .agg(F.max("version").alias("version"), F.coalesce(F.max("fed"), F.lit(False)).alias("fed")))
        # The order time counts for deliveries alone; couriers have none.
        p = pl.literal_fields(F.col("object_value"), [key_field, "order_ts"])
        keys = (texts.select("version", "fed", p.alias("p")).where(F.col("p")[key_field].isNotNull())
                .groupBy(F.col("p")[key_field].alias("key"))
                .agg(F.max("fed").alias("fed"), F.max(F.col("fed") & F.col("version").isNull()).alias("unstaged"),
                     F.max("version").isNotNull().alias("staged"),
                     F.max_by(pl.as_timestamp(F.col("p.order_ts")), "version").alias("order_ts")))
        current = F.col("order_ts") >= pl.wall_time(REPORTING_CUTOFF) if endpoint == "/deliveries" else F.lit(True)
        status = (F.when(~F.col("staged"), "new_key").when(F.col("unstaged"), "changed")
                  .when(~F.col("fed") & current, "vanished"))
        found.append(keys.select(F.lit(endpoint).alias("endpoint"), "key", status.alias("status")).where("status IS NOT NULL"))
    return found[0].unionByName(found[1])


def stage_records(run: Run, table: str, records: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Merge feed records into a staging table, all stamped with one load time; new texts get ids in feed order."""
    texts = (records.groupBy("object_value")
             .agg(F.min(F.struct("source_shard", "position")).alias("first"))
             .select("object_value", F.col("first.source_shard").alias("shard"),
                     F.col("first.position").alias("position"),
                     pl.wall_time(load_ts).alias("update_ts")))
    return run.merge(table, texts, ["object_value"], ["update_ts"], ["shard", "position", "object_value"])


def extract(run: Run, endpoint: str, load_ts: dt.datetime, served: DataFrame | None = None) -> DataFrame:
    """Merge one endpoint's records into its staging table; store it and then the feed offset.

    The records are those ``served`` (as a feed reader returns them), by default
    the latest captured snapshot.
    """
    table, _, workflow_key = ENDPOINTS[endpoint]
    records = run.put("_records", snapshot(run.tables.table("feed_pages"), endpoint) if served is None else served)
    staged = stage_records(run, table, records, load_ts)
    run.put("srv_wf_settings", offset_state(run.tables.table("srv_wf_settings"), records, workflow_key))
    return staged


def offset_state(settings: DataFrame, records: DataFrame, workflow_key: str) -> DataFrame:
    """Feed state after a snapshot: {"last_offset": n}, n the records read over all shards."""
    read = records.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(workflow_key).alias("workflow_key"),
        F.concat(F.lit('{"last_offset": '), F.col("n").cast("string"), F.lit("}")).alias("new"))
    return (settings.join(read, "workflow_key", "left")
            .select("workflow_key", F.coalesce("new", "workflow_settings").alias("workflow_settings"),
                    "layer"))


def extract_couriers(spark: SparkSession, source: str, load_ts: dt.datetime = DEFAULT_LOAD_TS,
                     root: str | None = None) -> DataFrame:
    """Replay the latest /couriers snapshot into courier staging; returns it as stored."""
    run = start_run(spark, source, "extract_couriers", root)
    staged = extract(run, "/couriers", load_ts)
    run.commit()
    return staged


def extract_deliveries(spark: SparkSession, source: str, load_ts: dt.datetime = DEFAULT_LOAD_TS,
                       root: str | None = None) -> DataFrame:
    """Replay the latest /deliveries snapshot into delivery staging; returns it as stored."""
    run = start_run(spark, source, "extract_deliveries", root)
    staged = extract(run, "/deliveries", load_ts)
    run.commit()
    return staged
