"""Multi-run behaviour: streams equal batch loads, restarts equal clean runs, reruns change nothing."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from courierpay.operators.merge import upsert
from courierpay.plans import cycle, ledger_merge, loads
from courierpay.plans.extract import extract_couriers, extract_deliveries
from courierpay.schemas import LEDGER_KEY, LEDGER_MEASURES
from courierpay.sources.store import TableStore
from courierpay.sources.warehouse import Warehouse
from courierpay.streaming import jobs as streams

LEDGER_VALUES = ["courier_id", "courier_name", "settlement_year", "settlement_month",
                 "orders_count", "orders_total_sum", "rate_avg", "order_processing_fee",
                 "courier_order_sum", "courier_tips_sum", "courier_reward_sum"]


def fresh_root():
    return tempfile.mkdtemp(prefix="courierpay-run-")


def as_set(df, cols=None):
    return set(df.select(*(cols or df.columns)).collect())


def test_stream_deliveries_equals_batch_load(spark, sf0001):
    batch = loads.load_deliveries(spark, sf0001)
    stream = streams.stream_deliveries_to_detail(spark, sf0001, root=fresh_root())
    assert as_set(stream) == as_set(batch)


def test_stream_ledger_equals_ledger_on_final_deliveries(spark, sf0001):
    root = fresh_root()
    got = streams.stream_courier_ledger(spark, sf0001, root=root)
    wh = TableStore(spark, root).current(Warehouse.at(spark, sf0001))
    expected = upsert(
        Warehouse.at(spark, sf0001).table("dm_courier_ledger"),
        ledger_merge.compute_ledger(Warehouse.at(spark, sf0001).replace(
            dm_deliveries=wh.table("dm_deliveries"))), LEDGER_KEY, LEDGER_MEASURES)
    assert as_set(got, LEDGER_VALUES) == as_set(expected, LEDGER_VALUES)


def test_stream_feed_resumes_from_checkpoint(spark, sf0001):
    # Land the captured pages as several files so the stream sees several batches.
    landing = fresh_root()
    pages = spark.read.parquet(os.path.join(sf0001, "feed_pages.parquet"))
    for i, part in enumerate(pages.randomSplit([1.0, 1.0, 1.0], seed=7)):
        part.write.mode("overwrite").parquet(f"{landing}/part{i}")
    root = fresh_root()
    base = Warehouse.at(spark, sf0001)
    check = f"{root}/_checkpoint"
    q = streams.feed_to_staging(spark, f"{landing}/part*/*.parquet", base, root, check, max_files=1)
    q.processAllAvailable()
    q.stop()
    q = streams.feed_to_staging(spark, f"{landing}/part*/*.parquet", base, root, check, max_files=1)
    q.processAllAvailable()
    q.stop()
    got = streams.staging_union(TableStore(spark, root).current(base))
    batch_c = loads_extract(spark, sf0001, "/couriers")
    batch_d = loads_extract(spark, sf0001, "/deliveries")
    assert as_set(got, ["endpoint", "object_value"]) == batch_c | batch_d
    assert got.count() == got.select("endpoint", "id").distinct().count()


def loads_extract(spark, source, endpoint):
    staged = (extract_couriers if endpoint == "/couriers" else extract_deliveries)(spark, source)
    return {(endpoint, r.object_value) for r in staged.select("object_value").collect()}


def test_restart_equals_clean_cycle_and_second_cycle_changes_nothing(spark, sf0001):
    clean_root, restart_root = fresh_root(), fresh_root()
    clean = cycle.refresh_cycle(spark, sf0001, root=clean_root)
    restarted = cycle.refresh_cycle_restart(spark, sf0001, root=restart_root)
    assert as_set(clean) == as_set(restarted)
    base = Warehouse.at(spark, sf0001)
    a = TableStore(spark, clean_root).current(base)
    b = TableStore(spark, restart_root).current(base)
    for table in ["stg_couriers", "stg_deliveries", "dm_couriers", "dm_deliveries",
                  "srv_wf_settings"]:
        assert as_set(a.table(table)) == as_set(b.table(table)), table
    later = dt.datetime(2026, 2, 1, 11, 15, 0)
    cycle.run_cycle(spark, sf0001, clean_root, later)
    c = TableStore(spark, clean_root).current(base)
    for table in ["dm_couriers", "dm_deliveries", "dm_courier_ledger"]:
        assert as_set(c.table(table)) == as_set(a.table(table)), table
