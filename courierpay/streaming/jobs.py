"""Streaming versions of the extracts, the delivery load and the ledger upkeep."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courierpay.functions.payload import wall_time
from courierpay.plans.cycle import LIVE_LOAD_TS, keyed_ledger, run_cycle
from courierpay.plans.extract import DEFAULT_LOAD_TS, ENDPOINTS, stage_records
from courierpay.plans.ledger import compute_ledger
from courierpay.plans.ledger_merge import LEDGER_ORDER, refresh_touched, store_merged
from courierpay.plans.loads import broken_rules, read_mark, resolve_keys, winning_deliveries
from courierpay.plans.staging import advanced_marks, typed_deliveries
from courierpay.schemas import WF_DELIVERY_LOAD, schema
from courierpay.session import scratch_dir
from courierpay.sources.captured import latest_pages, records_of, success_pages
from courierpay.sources.live import Transport, feeds_of, mirror_transport, open_feeds, ranges_of, read_ranges, records_in
from courierpay.sources.store import Run, TableStore, part_name
from courierpay.sources.warehouse import Warehouse


def table_files(source: str, table: str) -> str:
    """A path pattern a file stream can watch for one stored table."""
    return f"{source.rstrip('/')}/{table}.parquet*"


def batch_load_time(start: dt.datetime, batch_id: int) -> dt.datetime:
    """The load time of a micro-batch: fixed by its id, so a replay stamps the same time."""
    return start + dt.timedelta(seconds=batch_id)


def feed_to_staging(spark: SparkSession, pages_path: str, base: Warehouse, root: str,
                    checkpoint: str, start: dt.datetime = DEFAULT_LOAD_TS,
                    max_files: int | None = None) -> StreamingQuery:
    """Start a stream merging each micro-batch of feed pages into both staging tables."""
    reader = spark.readStream.schema(schema("feed_pages"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    pages = reader.parquet(pages_path)
    store = TableStore(spark, root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        run = Run(store, f"batch{batch_id:08d}", base)
        records = run.put("_records", records_of(latest_pages(success_pages(batch))))
        for endpoint, (table, _, _) in ENDPOINTS.items():
            stage_records(run, table, records.where(F.col("endpoint") == endpoint), batch_load_time(start, batch_id))
        run.commit()

    return (pages.writeStream.foreachBatch(merge)
            .option("checkpointLocation", checkpoint).start())


def staging_union(wh: Warehouse) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        wh.table(table, "id", "object_value", "update_ts")
        .select(F.lit(endpoint).alias("endpoint"), "id", "object_value", "update_ts")
        for endpoint, (table, _, _) in ENDPOINTS.items()])


def stream_feed_to_staging(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Both staging tables after streaming the captured feed pages into them until drained."""
    root = root or scratch_dir(spark, "stream_feed_to_staging")
    base = Warehouse.at(spark, source)
    q = feed_to_staging(spark, table_files(source, "feed_pages"), base, root, f"{root}/_checkpoint")
    q.processAllAvailable()
    q.stop()
    return staging_union(TableStore(spark, root).current(base))


VERSION = ["staging_id", "update_ts", "delivery_id", "courier_id", "rate", "tip_sum", "problems"]


def deliveries_to_detail(spark: SparkSession, stg_path: str, base: Warehouse, root: str,
                         checkpoint: str, keep_ledger: bool = False,
                         max_files: int | None = None) -> StreamingQuery:
    """Start a stream upserting each micro-batch of delivery staging into the deliveries table.

    The store keeps, per order, the greatest staging version seen so far
    (``delivery_versions``), valid or not, and the id its delivery was given: a
    batch's row replaces it only when its (update_ts, staging id) is greater. The
    deliveries table is the original table merged with the valid versions, which
    is what one batch load of all the rows gives. With ``keep_ledger`` each batch
    also merges the courier-months its changes touch into the ledger (the first
    batch merges a full computation).
    """
    mark = read_mark(base.table("srv_wf_settings"), WF_DELIVERY_LOAD)
    reader = spark.readStream.schema(schema("stg_deliveries"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    rows = reader.parquet(stg_path).where(F.col("update_ts") > wall_time(mark))
    store = TableStore(spark, root)
    original = base.table("dm_deliveries")

    def merge(batch: DataFrame, batch_id: int) -> None:
        run = Run(store, f"batch{batch_id:08d}", base)
        seen = run.put("_seen", winning_deliveries(resolve_keys(run.tables, typed_deliveries(batch))))
        parts = run.touched("dm_deliveries", seen)
        before = run.parts("dm_deliveries", parts)
        given = original.where(part_name("dm_deliveries", run.versions["dm_deliveries"].buckets).isin(parts))
        known = run.parts("delivery_versions", parts).unionByName(seen.join(given.select("order_id", "id"), "order_id", "left"))
        versions = run.put("_versions", known.groupBy("order_id").agg(
            F.max_by(F.struct(*VERSION), F.struct("update_ts", "staging_id")).alias("v"), F.max("id").alias("id"))
            .select("order_id", "v.*", "id"))
        valid = F.size(broken_rules()) == 0
        unnumbered = valid & F.col("id").isNull()
        fresh = run.numbered("dm_deliveries", versions.where(unnumbered).drop("id"), ["order_id"])
        run.put_parts("delivery_versions", versions.where(~unnumbered).unionByName(fresh), parts)
        loaded = run.parts("delivery_versions", parts).where(valid).select(*original.columns)
        run.put_parts("dm_deliveries", given.join(loaded, "order_id", "left_anti").select(*original.columns).unionByName(loaded), parts)
        if keep_ledger and "dm_courier_ledger" in run.start.tables:
            refresh_touched(run, before, run.parts("dm_deliveries", parts), given=base.table("dm_courier_ledger"))
        elif keep_ledger:
            store_merged(run, compute_ledger(run.tables))
        run.commit()

    return (rows.writeStream.foreachBatch(merge)
            .option("checkpointLocation", checkpoint).start())


def _drain(spark: SparkSession, source: str, root: str, keep_ledger: bool) -> Warehouse:
    base = Warehouse.at(spark, source)
    q = deliveries_to_detail(spark, table_files(source, "stg_deliveries"), base, root,
                             f"{root}/_checkpoint", keep_ledger=keep_ledger)
    q.processAllAvailable()
    q.stop()
    # Drained: the mark moves to the latest staging load time.
    run = Run(TableStore(spark, root), "drained", base)
    run.put("srv_wf_settings", advanced_marks(run.tables.table("srv_wf_settings"),
                                              run.tables.table("stg_couriers", "update_ts").limit(0),
                                              run.tables.table("stg_deliveries", "update_ts")))
    run.commit()
    return run.tables


def stream_deliveries_to_detail(spark: SparkSession, source: str,
                                root: str | None = None) -> DataFrame:
    """The deliveries table after streaming delivery staging into it until drained."""
    root = root or scratch_dir(spark, "stream_deliveries_to_detail")
    return _drain(spark, source, root, keep_ledger=False).table("dm_deliveries")


def stream_courier_ledger(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """The stored ledger kept current while delivery changes stream in, once drained."""
    root = root or scratch_dir(spark, "stream_courier_ledger")
    wh = _drain(spark, source, root, keep_ledger=True)
    return wh.table("dm_courier_ledger").select(*LEDGER_ORDER)


def follow_feeds(spark: SparkSession, feeds: list[tuple[int, str]], transport: Transport, source: str, root: str,
                 load_ts: dt.datetime = LIVE_LOAD_TS, ranges: int = 1024) -> StreamingQuery:
    """Start a stream that reads the next ``ranges`` offset ranges of every feed and ends.

    The stream's position is the number of the next range; Spark keeps it in the
    checkpoint, so the query can be started again and again and goes on where it
    stopped. Each batch stores the answers it got. The one that reaches the last
    feed's end refreshes the warehouse from all of them, so the result doesn't
    depend on how they were cut into batches. A batch that is delivered again
    replaces its answers. Each ``load_ts`` is a new look at the feeds from their start.
    """
    base, store = Warehouse.at(spark, source), TableStore(spark, root)
    table = f"served_{load_ts:%Y%m%dT%H%M%S}"

    def land(batch: DataFrame, batch_id: int) -> None:
        run = Run(store, f"range{batch_id:08d}", base)
        numbers = batch.select(F.col("value").alias("number"))
        answers = run.add_part(table, f"batch={batch_id}", read_ranges(ranges_of(numbers, feeds), transport))
        run.commit()
        if not open_feeds(answers, feeds):
            records = records_in(answers)
            run_cycle(spark, source, root, load_ts, feed=lambda endpoint: records.where(F.col("endpoint") == endpoint))

    numbers = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", ranges).load()
    return (numbers.writeStream.foreachBatch(land).trigger(availableNow=True)
            .option("checkpointLocation", f"{root}/_checkpoint-{table}").start())


def stream_live_refresh(spark: SparkSession, source: str, root: str | None = None, ranges: int = 1024) -> DataFrame:
    """The stored ledger, with the feed's courier keys, after following the mirrored live feed to its end."""
    root = root or scratch_dir(spark, "stream_live_refresh")
    pages = Warehouse.at(spark, source).table("live_feed")
    feeds, transport, store = feeds_of(pages), mirror_transport(pages), TableStore(spark, root)
    while feeds and "cycle" not in store.newest().latest:
        follow_feeds(spark, feeds, transport, source, root, ranges=ranges).awaitTermination()
    return keyed_ledger(store.current(Warehouse.at(spark, source)))
