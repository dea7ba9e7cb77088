"""One scheduled refresh cycle: feed pages to the stored ledger.

Steps, each following its own job: both extracts, the courier load, the
delivery load on the new dimension, then the ledger merge. Every step's
table is written before the next step reads it, which cuts the plan's
lineage (a lost executor recomputes one step, not the cycle) and lets the
next step read exactly what was stored. Offsets and marks are committed
only after all data; see :mod:`courierpay.sources.store`.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierpay.plans.extract import DEFAULT_LOAD_TS, ENDPOINTS, extract
from courierpay.plans.ledger import REPORTING_CUTOFF, compute_ledger
from courierpay.plans.ledger_merge import LEDGER_ORDER, store_merged
from courierpay.plans.loads import INITIAL_MARK, courier_load, delivery_load
from courierpay.schemas import LEDGER_MEASURES, WF_COURIER_LOAD, WF_DELIVERY_LOAD, schema
from courierpay.session import scratch_dir
from courierpay.sources.live import live_feed_read
from courierpay.sources.store import Run, TableStore, run_until_stored
from courierpay.sources.warehouse import Warehouse

# Load time of the cycle after the one that read the captured pages.
LIVE_LOAD_TS = DEFAULT_LOAD_TS + dt.timedelta(minutes=15)


class CycleStopped(RuntimeError):
    """Raised when a cycle is told to stop after its data writes, before its state."""


def run_cycle(spark: SparkSession, source: str, root: str,
              load_ts: dt.datetime = DEFAULT_LOAD_TS, stop_before_state: bool = False,
              feed: Callable[[str], DataFrame] | None = None) -> DataFrame:
    """Run one cycle against the store at ``root`` (seeded from the tables at ``source``).

    ``feed`` returns the records an endpoint serves now; without it they come
    from the captured pages. A cycle changes nothing if it or a later one is
    committed already. Returns the stored ledger; the store also keeps the reports
    of pending and rejected rows.
    """
    store = TableStore(spark, root)
    base = Warehouse.at(spark, source)
    name = load_ts.strftime("%Y%m%dT%H%M%S%f")
    if store.newest().latest.get("cycle", "") < name:
        run = Run(store, name, base, kind="cycle")
        for endpoint in ENDPOINTS:
            extract(run, endpoint, load_ts, feed and feed(endpoint))
        courier_load(run)
        delivery_load(run)
        store_merged(run, compute_ledger(run.tables))
        if stop_before_state:
            raise CycleStopped(f"cycle {name} stopped before storing its state")
        run.commit()
    return store.current(base).table("dm_courier_ledger", *LEDGER_ORDER)


def refresh_cycle(spark: SparkSession, source: str, load_ts: dt.datetime = DEFAULT_LOAD_TS,
                  root: str | None = None) -> DataFrame:
    """The stored ledger after one full cycle from the captured feed pages."""
    return run_cycle(spark, source, root or scratch_dir(spark, "refresh_cycle"), load_ts)


def refresh_cycle_restart(spark: SparkSession, source: str,
                          load_ts: dt.datetime = DEFAULT_LOAD_TS,
                          root: str | None = None) -> DataFrame:
    """A cycle stopped after its data writes and run again: it leaves what one clean cycle leaves."""
    root = root or scratch_dir(spark, "refresh_cycle_restart")
    try:
        run_cycle(spark, source, root, load_ts, stop_before_state=True)
    except CycleStopped:
        pass
    return run_cycle(spark, source, root, load_ts)


def rebuild_from_staging(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """The ledger of a warehouse rebuilt from the whole staging history, with the feed's courier keys.

    Couriers, deliveries and ledger start empty, so nothing the warehouse held
    before has an effect.
    """
    empty = {t: spark.createDataFrame([], schema(t)) for t in ["dm_couriers", "dm_deliveries", "dm_courier_ledger"]}
    mark = f'{{"last_update_ts": "{INITIAL_MARK}"}}'
    marks = spark.createDataFrame([(key, mark, "dds") for key in [WF_COURIER_LOAD, WF_DELIVERY_LOAD]], schema("srv_wf_settings"))
    base = Warehouse.at(spark, source).replace(**empty, srv_wf_settings=marks)
    run = Run(TableStore(spark, root or scratch_dir(spark, "rebuild_from_staging")), "rebuild", base)
    couriers = courier_load(run).select(F.col("id").cast("string").alias("courier_id"), F.col("courier_id").alias("courier_key"))
    delivery_load(run)
    ledger = store_merged(run, compute_ledger(run.tables))
    run.commit()
    return ledger.join(couriers, "courier_id").select(
        "courier_key", "courier_name", "settlement_year", "settlement_month", *LEDGER_MEASURES)


def keyed_ledger(wh: Warehouse) -> DataFrame:
    """The stored ledger with the feed's courier keys; a courier the dimension lacks keeps its id."""
    couriers = wh.table("dm_couriers").select(F.col("id").cast("string").alias("courier_id"), F.col("courier_id").alias("known_key"))
    return wh.table("dm_courier_ledger").join(couriers, "courier_id", "left").select(
        F.coalesce("known_key", "courier_id").alias("courier_key"), "courier_name", "settlement_year", "settlement_month", *LEDGER_MEASURES)


def live_refresh_cycles(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """The ledger after a cycle from the captured pages and the next one from the live feed, which is then repeated.

    The second cycle builds on all that the first stored, marks included; its
    repetition finds it committed and changes nothing.
    """
    root = root or scratch_dir(spark, "live_refresh_cycles")
    run_cycle(spark, source, root)
    served = live_feed_read(spark, source)
    for _ in range(2):
        run_cycle(spark, source, root, LIVE_LOAD_TS, feed=lambda endpoint: served.where(F.col("endpoint") == endpoint))
    return keyed_ledger(TableStore(spark, root).current(Warehouse.at(spark, source)))


def backfill(run: Run) -> DataFrame:
    """Merge the ledger of all settlement months before that of the reporting cutoff into the stored one."""
    month = F.col("settlement_year") * 12 + F.col("settlement_month")
    return store_merged(run, compute_ledger(run.tables, since=None, only=month < REPORTING_CUTOFF.year * 12 + REPORTING_CUTOFF.month))


def backfill_during_cycle(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """The ledger after a backfill during which a scheduled cycle stores its results.

    The backfill's first commit is refused, as it was computed on what the cycle
    has replaced; it is done again on the cycle's tables, so neither undoes the other.
    """
    root = root or scratch_dir(spark, "backfill_during_cycle")
    store, base = TableStore(spark, root), Warehouse.at(spark, source)

    def work(run: Run) -> None:
        backfill(run)
        run_cycle(spark, source, root)  # the first time it is due, later it is committed already

    run_until_stored(lambda: Run(store, "backfill", base), work)
    return keyed_ledger(store.current(base))
