"""Staging, feed and quality reports against the same rules in plain Python, on clean and on odd tables."""

import ast
import datetime as dt
import json
import unicodedata
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from courierpay.functions.payload import staging_texts
from courierpay.plans import extract, ledger, ledger_merge, loads, quality, staging
from courierpay.sources.warehouse import Warehouse

CUTOFF = "2025-06-20 00:00:00"
TABLES = ["stg_couriers", "stg_deliveries", "dm_couriers", "dm_deliveries", "dm_courier_ledger"]


class Tables:
    """Rows of the stored tables as dicts; staged ones with their payload, oldest version first."""

    def __init__(self, source):
        self.source = source

    def rows(self, table):
        found = duckdb.sql(f"select * from '{self.source}/{table}.parquet'")
        return [dict(zip(found.columns, r)) for r in found.fetchall()]

    def staged(self, table):
        found = []
        for r in sorted(self.rows(table), key=lambda r: (r["update_ts"], r["id"])):
            try:
                found.append(r | {"p": ast.literal_eval(r["object_value"])})
            except (SyntaxError, ValueError):
                pass
        return found

    def deliveries_by(self, field):
        groups = defaultdict(list)
        for r in self.staged("stg_deliveries"):
            if r["p"].get(field) is not None:
                groups[r["p"][field]].append(r)
        return groups


@pytest.fixture(params=["sf0001", "odd"])
def given(request):
    source = request.getfixturevalue(request.param)
    return source, Tables(source)


def same(df, expected):
    plain = lambda v: tuple(v) if isinstance(v, list) else v
    assert Counter(tuple(map(plain, r)) for r in df.collect()) == Counter(tuple(map(plain, r)) for r in expected)


def time(text):
    return dt.datetime.fromisoformat(text) if text else None


def test_staging_load_runs(spark, given):
    source, t = given
    runs = defaultdict(list)
    for name, table, key in (("couriers", "stg_couriers", "_id"), ("deliveries", "stg_deliveries", "order_id")):
        for r in t.staged(table):
            runs[name, r["update_ts"]].append((r["id"], r["p"].get(key)))
    same(staging.staging_load_runs(spark, source), [
        (*run, len(rows), len({k for _, k in rows} - {None}), min(rows, key=lambda r: r[0])[0], max(rows, key=lambda r: r[0])[0]) for run, rows in runs.items()])


def test_couriers_as_of(spark, given):
    source, t = given
    names = {r["p"].get("_id"): r["p"].get("name") for r in t.staged("stg_couriers") if r["update_ts"] <= staging.AS_OF}
    same(staging.couriers_as_of(spark, source), [(k, n) for k, n in names.items() if k is not None and n is not None])


def test_revisions_and_double_deliveries(spark, given):
    source, t = given
    orders = t.deliveries_by("order_id")
    differs = lambda rows, f: rows[0]["p"].get(f) != rows[-1]["p"].get(f)
    same(staging.delivery_revisions(spark, source), [
        (k, len(rows), rows[0]["id"], rows[-1]["id"], *(differs(rows, f) for f in ("rate", "tip_sum", "courier_id", "delivery_id")))
        for k, rows in orders.items() if len(rows) > 1])
    values = lambda rows, f: sorted({r["p"].get(f) for r in rows} - {None})
    same(staging.double_delivered_orders(spark, source), [
        (k, values(rows, "delivery_id"), values(rows, "courier_id"), rows[-1]["p"].get("delivery_id"))
        for k, rows in orders.items() if len(values(rows, "delivery_id")) > 1])


def test_couriers_unknown_and_without_deliveries(spark, given):
    source, t = given
    by_courier, couriers = t.deliveries_by("courier_id"), t.rows("dm_couriers")
    staged, known = {r["p"].get("_id") for r in t.staged("stg_couriers")}, {r["courier_id"] for r in couriers}
    orders = lambda key: len({r["p"].get("order_id") for r in by_courier.get(key, [])} - {None})
    times = lambda rows: [time(r["p"]["order_ts"]) for r in rows if r["p"].get("order_ts")]
    same(staging.unknown_couriers(spark, source), [
        (k, orders(k), min(times(rows), default=None), max(times(rows), default=None), k in staged) for k, rows in by_courier.items() if k not in known])
    busy = {r["courier_id"] for r in t.rows("dm_deliveries")}
    same(staging.couriers_without_deliveries(spark, source), [
        (r["id"], r["courier_id"], r["courier_name"], orders(r["courier_id"])) for r in couriers if r["id"] not in busy])


def test_busy_stretches(spark, given):
    source, t = given
    spans = defaultdict(list)
    for versions in t.deliveries_by("order_id").values():
        p = versions[-1]["p"]
        try:
            start, end = (dt.datetime.strptime(p[f], "%Y-%m-%d %H:%M:%S.%f") for f in ["order_ts", "delivery_ts"])
        except (KeyError, TypeError, ValueError):
            continue
        if p.get("courier_id") is not None and start < end:
            spans[p["courier_id"]].append((start, end))
    expected = []
    for courier, times in spans.items():
        stretches = []
        for start, end in sorted(times):
            if stretches and start <= max(e for _, e in stretches[-1]):
                stretches[-1].append((start, end))
            else:
                stretches.append([(start, end)])
        expected += [(courier, s[0][0], max(e for _, e in s), len(s), max(sum(a <= at < b for a, b in s) for at, _ in s)) for s in stretches]
    assert any(n > 1 for *_, n, _ in expected)
    same(staging.courier_busy_stretches(spark, source), expected)


def test_name_collisions_and_marks(spark, given):
    source, t = given
    names = defaultdict(list)
    for r in t.rows("dm_couriers"):
        names[" ".join(unicodedata.normalize("NFKC", r["courier_name"] or "").casefold().split())].append(r["courier_id"])
    same(staging.courier_name_collisions(spark, source), [(n, len(ids), sorted(ids)) for n, ids in names.items() if n and len(ids) > 1])
    latest = {f"stg_{t_}_to_dds_worflow": max(r["update_ts"] for r in t.rows(f"stg_{t_}")) for t_ in ("couriers", "deliveries")}
    written = lambda r: f'{{"last_update_ts": "{latest[r["workflow_key"]]:%Y-%m-%d %H:%M:%S.%f}"}}' if r["workflow_key"] in latest else r["workflow_settings"]
    same(staging.advance_load_marks(spark, source), [(r["workflow_key"], written(r), r["layer"]) for r in t.rows("srv_wf_settings")])


def test_order_sums(spark, given):
    source, t = given
    cents = lambda v: None if v is None else Decimal(str(v)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    lines, total = Counter(), {}
    for r in t.rows("fct_product_sales"):
        lines[r["order_id"]] += r["total_sum"]
    for r in t.rows("dm_orders"):
        total[r["order_key"]] = total.get(r["order_key"], Decimal(0)) + lines[r["id"]]
    fed = {k: cents(rows[-1]["p"].get("sum")) for k, rows in t.deliveries_by("order_id").items() if k in total}
    same(staging.order_sum_reconciliation(spark, source), [
        (k, v, total[k], None if v is None else v - total[k]) for k, v in fed.items() if v != total[k]])


def test_feed_audit_and_diff(spark, given):
    source, t = given
    feeds, served = defaultdict(list), defaultdict(set)
    for r in t.rows("feed_pages"):
        feeds[r["source_shard"], r["endpoint"]].append(r)
    audit = []
    for (shard, endpoint), pages in feeds.items():
        good = sorted((r for r in pages if r["http_status"] == 200), key=lambda r: (r["fetched_at"], r["page_id"]))
        latest = {r["request_offset"]: staging_texts(r["body"]) for r in good}
        full = [o for o, texts in latest.items() if texts]
        at = {o + i: ast.literal_eval(text) for o, texts in latest.items() for i, text in enumerate(texts)}
        stamps = [time(at[i].get("order_ts")) for i in sorted(at)] if endpoint == "/deliveries" else []
        audit.append((shard, endpoint, len(latest), len(pages) - len(good), len(good) - len(latest), sum(map(len, latest.values())),
                      sum(len(latest[o]) < 50 for o in full if o != max(full)), any(not staging_texts(r["body"]) for r in good),
                      sum(a is not None and b is not None and b < a for a, b in zip(stamps, stamps[1:]))))
        served[endpoint] |= {text for texts in latest.values() for text in texts}
    same(extract.feed_page_audit(spark, source), audit)
    diff = []
    for endpoint, (table, field, _) in extract.ENDPOINTS.items():
        fed = defaultdict(set)
        for text in served[endpoint]:
            fed[ast.literal_eval(text).get(field)].add(text)
        staged = defaultdict(list)
        for r in t.staged(table):
            staged[r["p"].get(field)].append(r)
        for key in (fed.keys() | staged.keys()) - {None}:
            if key not in staged:
                diff.append((endpoint, key, "new_key"))
            elif key not in fed:
                if endpoint == "/couriers" or (staged[key][-1]["p"].get("order_ts") or "") >= CUTOFF:
                    diff.append((endpoint, key, "vanished"))
            elif fed[key] - {r["object_value"] for r in staged[key]}:
                diff.append((endpoint, key, "changed"))
    same(extract.feed_staging_diff(spark, source), diff)


def test_quality_reports(spark, given):
    source, t = given
    same(quality.missing_values(spark, source), [(name, r["id"], c, "not_null") for name in TABLES for r in t.rows(name) for c, v in r.items() if v is None])
    keys = [(name, ["id"]) for name in [*TABLES, "dm_orders", "dm_timestamps", "fct_product_sales"]]
    keys += [("stg_couriers", ["object_value"]), ("stg_deliveries", ["object_value"]), ("dm_couriers", ["courier_id"]), ("dm_deliveries", ["order_id"]),
             ("dm_orders", ["order_key"]), ("dm_courier_ledger", ["courier_id", "settlement_year", "settlement_month"])]
    held = Counter((name, ",".join(key), "|".join(str(r[c]) for c in key)) for name, key in keys for r in t.rows(name) if all(r[c] is not None for c in key))
    same(quality.duplicate_keys(spark, source), [(*key, n) for key, n in held.items() if n > 1])
    broken = []
    for r in t.rows("dm_courier_ledger"):
        total, fee, pay, tips, reward = (r[c] for c in ledger_merge.AMOUNTS)
        known = lambda *values: all(x is not None for x in values)
        rules = [("count_not_positive", known(r["orders_count"]) and r["orders_count"] <= 0),
                 ("negative_amount", any(known(r[c]) and r[c] < 0 for c in ledger_merge.AMOUNTS)),
                 ("fee", known(total, fee) and fee != (total / 4).quantize(Decimal("0.01"), ROUND_HALF_UP)),
                 ("reward", known(pay, tips, reward) and abs(reward - (pay + tips) * Decimal("0.95")) > Decimal("0.02")),
                 ("rate_range", known(r["rate_avg"]) and not 1 <= r["rate_avg"] <= 5),
                 ("pay_floor", known(pay, r["orders_count"]) and pay < 100 * r["orders_count"])]
        if any(hit for _, hit in rules):
            broken.append((r["id"], [name for name, hit in rules if hit]))
    same(quality.ledger_consistency_check(spark, source), broken)


def test_ledger_diff(spark, given):
    source, t = given
    key = lambda r: (r["courier_id"], r["settlement_year"], r["settlement_month"])
    old = {key(r): r for r in t.rows("dm_courier_ledger")}
    new = {key(r): r.asDict() for r in ledger.courier_ledger(spark, source).collect()}
    expected = []
    for k in old.keys() | new.keys():
        a, b = old.get(k), new.get(k)
        status = "new" if not a else "stale" if not b else "same" if all(a[m] == b[m] for m in ledger_merge.LEDGER_MEASURES) else "changed"
        expected.append((*k, status, a and a["courier_reward_sum"], b and b["courier_reward_sum"], bool(a and b and a["courier_name"] != b["courier_name"])))
    same(ledger_merge.ledger_diff(spark, source), expected)


def loaded(t, mark, couriers, deliveries, also=()):
    """A delivery load in plain Python: the new {order id: values}, and the order keys left pending."""
    orders, winners, pending = defaultdict(list), {}, set()
    for r in t.rows("dm_orders"):
        orders[r["order_key"]].append(r["id"])
    for r in t.staged("stg_deliveries"):
        p = r["p"]
        if r["update_ts"] <= mark and p.get("order_id") not in also:
            continue
        if p.get("courier_id") not in couriers or p.get("order_id") not in orders:
            pending.add(p.get("order_id"))
            continue
        winners.update(dict.fromkeys(orders[p["order_id"]], p))
    result = dict(deliveries)
    for order, p in winners.items():
        rate, tip = p.get("rate"), p.get("tip_sum")
        tip = Decimal(str(tip)).quantize(Decimal("0.01"), ROUND_HALF_UP) if isinstance(tip, (int, float)) and tip >= 0 else None
        if rate in (1, 2, 3, 4, 5) and tip is not None and tip < 10 ** 12:
            result[order] = (p.get("delivery_id"), couriers[p["courier_id"]], int(rate), tip)
    return result, pending - {None}


def test_loads_and_retries_of_pending_deliveries(spark, given):
    source, t = given
    setting = next(r["workflow_settings"] for r in t.rows("srv_wf_settings") if r["workflow_key"] == "stg_deliveries_to_dds_worflow")
    mark = time(json.loads(setting)["last_update_ts"])
    before = {r["order_id"]: (r["delivery_id"], r["courier_id"], r["rate"], r["tip_sum"]) for r in t.rows("dm_deliveries")}
    first, pending = loaded(t, mark, {r["courier_id"]: r["id"] for r in t.rows("dm_couriers")}, before)
    values = lambda df: {r.order_id: (r.delivery_id, r.courier_id, r.rate, r.tip_sum) for r in df.collect()}
    assert values(loads.load_deliveries(spark, source)) == first
    couriers = {r.courier_id: r.id for r in loads.load_couriers(spark, source).collect()}
    latest = max(r["update_ts"] for r in t.rows("stg_deliveries"))
    second, _ = loaded(t, latest, couriers, first, also=pending)
    assert values(loads.retry_pending_deliveries(spark, source)) == second


def test_an_incremental_refresh_changes_only_touched_courier_months(spark, given):
    source, t = given
    values = lambda r: (r["courier_id"], r["rate"], r["tip_sum"])
    before = {r["order_id"]: values(r) for r in t.rows("dm_deliveries")}
    deliveries = loads.load_deliveries(spark, source)
    after = {r.order_id: values(r) for r in deliveries.collect()}
    calendar = {r["id"]: (r["year"], r["month"]) for r in t.rows("dm_timestamps")}
    month = {r["id"]: calendar.get(r["timestamp_id"]) for r in t.rows("dm_orders")}
    touched = {(str(v[0]), *month[o]) for o in after if before.get(o) != after[o] and month.get(o) for v in (before.get(o), after[o]) if v}
    key = lambda r: (r["courier_id"], r["settlement_year"], r["settlement_month"])
    measures = lambda r: tuple(r[m] for m in ledger_merge.LEDGER_MEASURES)
    expected = {key(r): measures(r) for r in t.rows("dm_courier_ledger")}
    fresh = ledger.compute_ledger(Warehouse.at(spark, source).replace(dm_deliveries=deliveries)).collect()
    expected |= {key(r): measures(r) for r in fresh if key(r) in touched}
    assert touched and {key(r): measures(r) for r in ledger_merge.incremental_ledger_refresh(spark, source).collect()} == expected
