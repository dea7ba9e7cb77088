"""Loads and merges store tables, reports and state; streams in several batches end like one batch."""

import ast
import datetime as dt
import json
import math
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from courierpay.operators.merge import upsert
from courierpay.plans import cycle, extract, ledger, ledger_merge, loads, staging
from courierpay.schemas import LEDGER_KEY, LEDGER_MEASURES, WF_COURIER_EXTRACT, WF_COURIER_LOAD, WF_DELIVERY_LOAD, schema
from courierpay.sources.store import Run, TableStore
from courierpay.sources.warehouse import Warehouse
from courierpay.streaming.jobs import deliveries_to_detail


def rows(df):
    return sorted(map(str, df.collect()))


def state(wh):
    return {r.workflow_key: json.loads(r.workflow_settings) for r in wh.table("srv_wf_settings").collect()}


def test_a_delivery_load_stores_its_table_reports_and_mark(spark, sf001, tmp_path):
    given = Warehouse.at(spark, sf001)
    table = rows(loads.load_deliveries(spark, sf001, str(tmp_path)))
    stored = TableStore(spark, str(tmp_path)).current(given)
    assert rows(stored.table("dm_deliveries")) == table
    latest = given.table("stg_deliveries").agg(F.max("update_ts")).first()[0]
    before, after = state(given), state(stored)
    assert dt.datetime.fromisoformat(after.pop(WF_DELIVERY_LOAD)["last_update_ts"]) == latest
    assert before.pop(WF_DELIVERY_LOAD) and after == before
    outcomes = defaultdict(set)
    for r in loads.delivery_load_outcomes(spark, sf001).collect():
        outcomes[r.outcome].add(r.id)
    ids = lambda name: {r.id for r in stored.table(name).select("id").collect()}
    assert outcomes["pending"] and ids("pending_deliveries") == outcomes["pending"]
    assert outcomes["rejected"] and ids("rejected_deliveries") == outcomes["rejected"]
    # Nothing is newer than the mark now.
    assert rows(loads.load_deliveries(spark, sf001, str(tmp_path))) == table


def test_outcomes_follow_the_rules_of_the_load(spark, odd):
    wh = Warehouse.at(spark, odd)
    mark = loads.read_mark(wh.table("srv_wf_settings"), WF_DELIVERY_LOAD)
    couriers = {r.courier_id for r in wh.table("dm_couriers").collect()}
    orders = {r.order_key for r in wh.table("dm_orders").collect()}
    texts = {r.id: (r.update_ts, ast.literal_eval(r.object_value)) for r in wh.table("stg_deliveries").collect()}
    newest = defaultdict(lambda: (dt.datetime.min, 0))
    for i, (ts, p) in texts.items():
        if ts > mark and p.get("courier_id") in couriers and p.get("order_id") in orders:
            newest[p["order_id"]] = max(newest[p["order_id"]], (ts, i))

    def expected(i, ts, p):
        missing = [n for n, known in [("courier", p.get("courier_id") in couriers), ("order", p.get("order_id") in orders)] if not known]
        rate, tip = p.get("rate"), p.get("tip_sum")
        broken = ["rate"] * (rate not in (1, 2, 3, 4, 5)) + ["tip_sum"] * (tip is None or isinstance(tip, str) or not 0 <= tip < 10 ** 12 - 0.005)
        if ts <= mark:
            return "not_read", []
        if missing:
            return "pending", missing
        if (ts, i) < newest[p["order_id"]]:
            return "superseded", []
        return ("rejected", broken) if broken else ("loaded", [])

    got = {r.id: (r.outcome, r.reasons) for r in loads.delivery_load_outcomes(spark, odd).collect()}
    assert got == {i: expected(i, ts, p) for i, (ts, p) in texts.items()}


def test_courier_jobs_store_tables_and_state(spark, sf0001, tmp_path):
    root = str(tmp_path)
    staged = rows(extract.extract_couriers(spark, sf0001, root=root))
    loaded = rows(loads.load_couriers(spark, sf0001, root))  # reads the staging just stored
    stored = TableStore(spark, root).current(Warehouse.at(spark, sf0001))
    assert rows(stored.table("stg_couriers")) == staged and rows(stored.table("dm_couriers")) == loaded
    after = state(stored)
    assert after[WF_COURIER_EXTRACT]["last_offset"] > 0
    assert dt.datetime.fromisoformat(after[WF_COURIER_LOAD]["last_update_ts"]) == extract.DEFAULT_LOAD_TS


def test_a_stream_in_several_batches_ends_like_one_load(spark, sf0001, tmp_path):
    root = str(tmp_path / "store")
    # Start from no deliveries, so that orders change courier and lose their delivery between batches.
    mark = [(WF_DELIVERY_LOAD, '{"last_update_ts": "2025-01-01 00:00:00"}', "dds")]
    base = Warehouse.at(spark, sf0001).replace(dm_deliveries=spark.createDataFrame([], schema("dm_deliveries")),
                                               srv_wf_settings=spark.createDataFrame(mark, schema("srv_wf_settings")))
    texts = base.table("stg_deliveries")
    for i in range(3):
        texts.where(F.col("id") % 3 == i).coalesce(1).write.parquet(str(tmp_path / f"landing/part{i}"))
        # A new query each time: the stream stops and resumes between batches.
        query = deliveries_to_detail(spark, str(tmp_path / "landing/part*/*.parquet"), base, root,
                                     str(tmp_path / "checkpoint"), keep_ledger=True, max_files=1)
        query.processAllAvailable()
        query.stop()
    store = TableStore(spark, root)
    ids = defaultdict(set)
    assert store.newest().number == 3
    for n in range(1, 4):
        for r in store.current(base, store.commit_at(n)).table("dm_deliveries").collect():
            ids[r.order_id].add(r.id)
    assert all(len(found) == 1 for found in ids.values())
    assert len(set().union(*ids.values())) == len(ids)

    rebuilt = loads.start_run(spark, sf0001, "one_load", str(tmp_path / "one"))
    rebuilt.tables = base
    expected = loads.delivery_load(rebuilt)
    final = store.current(base)
    values = ["order_id", *loads.DELIVERY_VALUES]
    assert rows(final.table("dm_deliveries", *values)) == rows(expected.select(*values))
    merged = upsert(base.table("dm_courier_ledger"), ledger.compute_ledger(final), LEDGER_KEY, LEDGER_MEASURES)
    got = final.table("dm_courier_ledger", *ledger_merge.LEDGER_ORDER)
    assert rows(got.drop("id")) == rows(merged.drop("id"))
    assert got.select("id").distinct().count() == got.count()


def test_a_rebuilt_warehouse_depends_on_staging_alone(spark, sf0001, tmp_path):
    rebuilt = cycle.rebuild_from_staging(spark, sf0001, str(tmp_path))
    tables = TableStore(spark, str(tmp_path)).current(Warehouse.at(spark, sf0001))
    names = {}
    for r in Warehouse.at(spark, sf0001).table("stg_couriers").orderBy("update_ts", "id").collect():
        p = ast.literal_eval(r.object_value)
        names[p.get("_id")] = p.get("name")
    expected = {k: n for k, n in names.items() if k is not None and n is not None}
    assert {r.courier_id: r.courier_name for r in tables.table("dm_couriers").collect()} == expected
    assert rebuilt.count() == ledger.compute_ledger(tables).count() > 0
    assert all(expected[r.courier_key] == r.courier_name for r in rebuilt.collect())


def test_statement_lines_add_up_to_the_ledger(spark, sf0001):
    cents = lambda x: x.quantize(Decimal("0.01"), "ROUND_HALF_UP")
    months = defaultdict(list)
    for r in ledger.courier_payout_statement(spark, sf0001).collect():
        months[r.courier_id, r.settlement_year, r.settlement_month].append(r)
    stored = {(r.courier_id, r.settlement_year, r.settlement_month): r for r in ledger.courier_ledger(spark, sf0001).collect()}
    assert months.keys() == stored.keys()
    for key, lines in months.items():
        pay, tips = sum(r.pay for r in lines), sum(r.tip_sum for r in lines)
        assert all((r.ordered_at.year, r.ordered_at.month) == key[1:] and r.delivery_id for r in lines)
        assert (len(lines), sum(r.order_total for r in lines), cents(pay), tips, cents((pay + tips) * Decimal("0.95"))) == (
            stored[key].orders_count, stored[key].orders_total_sum, stored[key].courier_order_sum,
            stored[key].courier_tips_sum, stored[key].courier_reward_sum)


def test_restatements_are_the_rows_whose_measures_differ(spark, sf0001):
    wh = Warehouse.at(spark, sf0001)
    measures = lambda t: {r.id: tuple(r[m] for m in ledger_merge.LEDGER_MEASURES) for r in wh.table(t).collect()}
    old, new = measures("dm_courier_ledger_prev"), measures("dm_courier_ledger")
    got = {r.id: (tuple(r[f"old_{m}"] for m in ledger_merge.LEDGER_MEASURES), tuple(r[f"new_{m}"] for m in ledger_merge.LEDGER_MEASURES))
           for r in ledger_merge.ledger_restatements(spark, sf0001).collect()}
    assert got and got == {i: (old[i], new[i]) for i in old.keys() & new.keys() if old[i] != new[i]}


def test_delivery_times_are_exact_percentiles(spark, sf0001):
    latest, times = {}, defaultdict(list)
    for r in Warehouse.at(spark, sf0001).table("stg_deliveries").orderBy("update_ts", "id").collect():
        p = ast.literal_eval(r.object_value)
        latest[p.get("order_id")] = p
    latest.pop(None, None)
    for p in latest.values():
        if p.get("courier_id") and p.get("order_ts") and p.get("delivery_ts"):
            start, end = (dt.datetime.strptime(p[f], "%Y-%m-%d %H:%M:%S.%f") for f in ("order_ts", "delivery_ts"))
            times[p["courier_id"], start.year, start.month].append(Decimal((end - start) // dt.timedelta(microseconds=1)).scaleb(-6))
    least = lambda t, percent: sorted(t)[math.ceil(len(t) * percent / 100) - 1]
    got = {tuple(r[:3]): tuple(r[3:]) for r in staging.courier_delivery_times(spark, sf0001).collect()}
    assert got == {k: (len(t), least(t, 50), least(t, 90), max(t)) for k, t in times.items()}


def test_a_text_is_parsed_by_one_load_only_and_an_older_one_does_not_win(spark, tmp_path, monkeypatch):
    # Made-up rows: order o1 is loaded from its second text; its first and third name a courier who arrives later.
    text = lambda order, courier, rate: str({"order_id": order, "delivery_id": f"{order}-{rate}", "courier_id": courier, "rate": rate, "tip_sum": 1})
    day = lambda n: dt.datetime(2025, 7, n)
    staged = [(1, text("o1", "late", 1), day(2)), (2, text("o1", "known", 2), day(3)), (3, text("o2", "late", 3), day(2))]
    given = lambda table, values: spark.createDataFrame(values, schema(table))
    mark = '{"last_update_ts": "2025-07-01 00:00:00.000000"}'
    base = Warehouse(spark, {
        "stg_deliveries": given("stg_deliveries", staged), "stg_couriers": given("stg_couriers", [(1, "{'_id': 'late', 'name': 'L'}", day(4))]),
        "dm_couriers": given("dm_couriers", [(1, "known", "K")]), "dm_deliveries": given("dm_deliveries", []),
        "dm_orders": given("dm_orders", [(1, "o1", 1, "CLOSED"), (2, "o2", 1, "CLOSED")]),
        "srv_wf_settings": given("srv_wf_settings", [(key, mark, "dds") for key in [WF_COURIER_LOAD, WF_DELIVERY_LOAD]])})
    parsed = []
    whole = loads.typed_deliveries
    monkeypatch.setattr(loads, "typed_deliveries", lambda stg: parsed.append(stg.count()) or whole(stg))
    store = TableStore(spark, str(tmp_path))
    loaded = lambda table: {r.order_id: r.delivery_id for r in table.collect()}

    run = Run(store, "first", base)
    assert loaded(loads.delivery_load(run)) == {1: "o1-2"}
    run.commit()
    run = Run(store, "second", base)
    waiting = run.tables.table("pending_deliveries")
    assert {r.id for r in waiting.collect()} == {1, 3}
    loads.courier_load(run)
    assert loaded(loads.delivery_load(run, retry_keys=waiting)) == {1: "o1-2", 2: "o2-3"}
    run.commit()
    newer = given("stg_deliveries", [*staged, (4, text("o1", "late", 4), day(5))])
    run = Run(store, "third", base.replace(stg_deliveries=newer))
    assert loaded(loads.delivery_load(run)) == {1: "o1-4", 2: "o2-3"}
    assert parsed == [3, 0, 1]
