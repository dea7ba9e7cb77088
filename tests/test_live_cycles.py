"""Cycles that read the live feed, streams that follow it and a backfill beside a cycle, checked on all they store."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from courierpay.operators.merge import upsert
from courierpay.plans import cycle
from courierpay.plans.extract import ENDPOINTS
from courierpay.plans.ledger import compute_ledger
from courierpay.schemas import LEDGER_KEY, LEDGER_MEASURES, WF_DELIVERY_LOAD
from courierpay.sources.live import live_feed_read
from courierpay.sources.store import TableStore
from courierpay.sources.warehouse import Warehouse
from courierpay.streaming.jobs import stream_live_refresh
from tests.test_live_feed import held

STORED = ["stg_couriers", "stg_deliveries", "dm_couriers", "dm_deliveries", "dm_courier_ledger", "srv_wf_settings"]


def rows(df):
    return sorted(map(str, df.collect()))


def texts(table):
    return {r.object_value: (r.id, r.update_ts) for r in table.collect()}


@pytest.fixture(scope="module")
def cycles(spark, sf0001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("cycles"))
    return cycle.live_refresh_cycles(spark, sf0001, root), TableStore(spark, root), Warehouse.at(spark, sf0001)


def test_the_second_cycle_builds_on_the_first_and_reads_the_live_feed(spark, cycles):
    result, store, given = cycles
    first, last = store.current(given, store.commit_at(1)), store.current(given)
    assert store.newest().number == 2  # the repeated cycle stored nothing
    served = held(given.table("live_feed"))
    for endpoint, (table, _, _) in ENDPOINTS.items():
        before, after = texts(first.table(table)), texts(last.table(table))
        order = defaultdict(list)
        for (shard, end, position), text in served.items():
            if end == endpoint:
                order[text].append((shard, position))
        new = sorted(order.keys() - before.keys(), key=lambda text: min(order[text]))
        top = max(i for i, _ in before.values())
        expected = {t: (i, cycle.LIVE_LOAD_TS if t in order else ts) for t, (i, ts) in before.items()}
        assert after == expected | {t: (top + 1 + n, cycle.LIVE_LOAD_TS) for n, t in enumerate(new)}
    kept = {r.courier_id: r.id for r in last.table("dm_couriers").collect()}
    assert {r.courier_id: r.id for r in first.table("dm_couriers").collect()}.items() <= kept.items()
    merged = upsert(first.table("dm_courier_ledger"), compute_ledger(last), LEDGER_KEY, LEDGER_MEASURES)
    names = {str(i): key for key, i in kept.items()}
    assert rows(result) == sorted(str(type(r)(courier_key=names.get(r.courier_id, r.courier_id), **{k: v for k, v in r.asDict().items() if k not in ("id", "courier_id")}))
                                  for r in merged.collect())
    mark = last.table("srv_wf_settings").where(F.col("workflow_key") == WF_DELIVERY_LOAD).first().workflow_settings
    assert str(cycle.LIVE_LOAD_TS) in mark


@pytest.mark.parametrize("ranges", [2, 1024])
def test_a_stream_over_the_live_feed_ends_like_one_cycle(spark, sf0001, tmp_path, ranges):
    given, served = Warehouse.at(spark, sf0001), live_feed_read(spark, sf0001)
    cycle.run_cycle(spark, sf0001, f"{tmp_path}/cycle", cycle.LIVE_LOAD_TS, feed=lambda endpoint: served.where(F.col("endpoint") == endpoint))
    streamed = rows(stream_live_refresh(spark, sf0001, f"{tmp_path}/stream", ranges))
    expected, found = (TableStore(spark, f"{tmp_path}/{name}").current(given) for name in ("cycle", "stream"))
    assert streamed == rows(cycle.keyed_ledger(expected))
    for table in STORED:
        assert rows(found.table(table)) == rows(expected.table(table)), table


def test_a_backfill_keeps_what_a_cycle_stored_meanwhile(spark, sf0001, tmp_path):
    result = cycle.backfill_during_cycle(spark, sf0001, f"{tmp_path}/both")
    cycle.run_cycle(spark, sf0001, f"{tmp_path}/cycle")
    given = Warehouse.at(spark, sf0001)
    both, alone = (TableStore(spark, f"{tmp_path}/{name}").current(given) for name in ("both", "cycle"))
    for table in set(STORED) - {"dm_courier_ledger"}:
        assert rows(both.table(table)) == rows(alone.table(table)), table
    early = F.make_date("settlement_year", "settlement_month", F.lit(1)) < dt.date(2025, 6, 1)
    whole = compute_ledger(alone, since=None).where(early)
    merged = upsert(alone.table("dm_courier_ledger"), whole, LEDGER_KEY, LEDGER_MEASURES)
    assert whole.count() and rows(both.table("dm_courier_ledger").drop("id")) == rows(merged.drop("id"))
    assert result.count() == merged.count() == both.table("dm_courier_ledger").select("id").distinct().count()
