"""Payload-based jobs against straightforward Python over the same rows."""

import ast
import json

import duckdb
import pytest

from courierpay.functions.payload import parse_any_literal, parse_literal, staging_texts, to_canonical_json
from courierpay.plans import extract, loads, staging


def rows(source, table, cols="*"):
    return duckdb.sql(f"select {cols} from '{source}/{table}.parquet'").fetchall()


def test_parse_literal_matches_literal_eval_on_staging(sf001):
    for (text,) in rows(sf001, "stg_deliveries", "object_value"):
        parsed = parse_literal(text)
        expected = ast.literal_eval(text)
        assert set(parsed) == set(expected)
        for k, (kind, value) in parsed.items():
            v = expected[k]
            if v is None:
                assert kind == "none" and value is None
            elif isinstance(v, str):
                assert value == v
            else:
                assert float(value) == v


def test_unreadable_and_odd_payloads():
    # Made-up payload texts for the test.
    assert parse_literal("not a dict") is None
    assert parse_literal("{'a': [1, 2], 'b': -0.5}")["b"] == ("float", "-0.5")
    assert parse_literal("{'n': \"O'Neil\", 'x': None}")["n"] == ("str", "O'Neil")
    assert to_canonical_json("{'b': 1.50, 'a': \"O'Neil\", 'c': None, 'd': True}") == \
        '{"a":"O\'Neil","b":1.50,"c":null,"d":true}'


def test_plain_payloads_read_as_the_parser_reads_them():
    # Made-up payload texts for the test, well-formed and not.
    values = ["'x'", "''", "'a, b: {c}'", "'\u0443\u043b. \u2028 \U0001F600'", "'say \"hi\"'", "\"O'Neil\"", "'tab\\tend'", "None", "0", "-0", "7",
              "-12", "007", "1.50", "-0.0", "01.5", "1e3", "1_000", ".5", "5.", "True", "[1, 2]", "1" * 40, "'a' 'b'", "nan", "'\n'", "+3"]
    texts = [f"{{'k': {v}, 'rate': {w}}}" for v in values for w in values]
    texts += ["{}", "{'rate': 1, 'rate': 2}", "{'x': 'rate', 'y': 3}", "{'rate':1}", "{'rate': 1,}", " {'rate': 1}", "{'rate': 1}\n",
              "{'rate': 1}\u2028", "{1: 'rate'}", "", "{'rate': 1", "{'k': 'a', 'b'}"]
    for text in texts:
        assert parse_literal(text) == parse_any_literal(text), text


def test_staging_text_round_trip():
    # Made-up feed page body for the test.
    body = '[{"_id": "k1", "name": "O\'Neil"}, {"_id": "k2", "name": null, "v": 12.50}]'
    texts = staging_texts(body)
    assert texts == ["{'_id': 'k1', 'name': \"O'Neil\"}", "{'_id': 'k2', 'name': None, 'v': 12.50}"]
    assert [ast.literal_eval(t)["_id"] for t in texts] == ["k1", "k2"]
    with pytest.raises(ValueError):
        staging_texts('{"message": "rate limited"}')


def test_staging_to_json(spark, sf001):
    got = {(r.source, r.id): r.payload_json for r in staging.staging_to_json(spark, sf001).collect()}
    for label, table in [("couriers", "stg_couriers"), ("deliveries", "stg_deliveries")]:
        for i, text in rows(sf001, table, "id, object_value"):
            obj = ast.literal_eval(text)
            assert json.loads(got[(label, i)]) == json.loads(json.dumps(obj))


def test_feed_records_reproduce_staged_texts(spark, sf001):
    recs = extract.feed_records(spark, sf001).collect()
    staged = {t for (t,) in rows(sf001, "stg_deliveries", "object_value")} | \
             {t for (t,) in rows(sf001, "stg_couriers", "object_value")}
    matched = sum(r.object_value in staged for r in recs)
    assert matched / len(recs) > 0.9
    keys = [(r.source_shard, r.endpoint, r.position) for r in recs]
    assert len(keys) == len(set(keys))


def test_courier_name_versions(spark, sf001):
    got = {r.id: (r.version, r.is_current) for r in staging.courier_name_versions(spark, sf001).collect()}
    by_key = {}
    for i, text, ts in rows(sf001, "stg_couriers", "id, object_value, update_ts"):
        by_key.setdefault(ast.literal_eval(text)["_id"], []).append((ts, i))
    for versions in by_key.values():
        versions.sort()
        for pos, (_, i) in enumerate(versions, start=1):
            assert got[i] == (pos, pos == len(versions))


def _latest_by_order(source):
    latest = {}
    for i, text, ts in rows(source, "stg_deliveries", "id, object_value, update_ts"):
        obj = ast.literal_eval(text)
        key = obj.get("order_id")
        if key is not None and (key not in latest or (ts, i) > latest[key][0]):
            latest[key] = ((ts, i), obj)
    return latest


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_pending_deliveries(spark, request, folder):
    source = request.getfixturevalue(folder)
    couriers = {c for (c,) in rows(source, "dm_couriers", "courier_id")}
    orders = {o for (o,) in rows(source, "dm_orders", "order_key")}
    expected = {}
    for key, ((_, i), obj) in _latest_by_order(source).items():
        nc = obj.get("courier_id") not in couriers
        no = key not in orders
        if nc or no:
            expected[i] = "both" if nc and no else ("courier" if nc else "order")
    got = {r.id: r.missing for r in staging.pending_deliveries(spark, source).collect()}
    assert got == expected


def _mark(source, key):
    for k, v, _ in rows(source, "srv_wf_settings"):
        if k == key:
            return json.loads(v)["last_update_ts"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_load_couriers(spark, request, folder):
    source = request.getfixturevalue(folder)
    mark = _mark(source, "stg_couriers_to_dds_worflow")
    dim = {c: (i, n) for i, c, n in rows(source, "dm_couriers", "id, courier_id, courier_name")}
    winners = {}
    for i, text, ts in rows(source, "stg_couriers", "id, object_value, update_ts"):
        if str(ts) <= mark:
            continue
        obj = ast.literal_eval(text)
        key = obj.get("_id")
        if key is not None and (key not in winners or (ts, i) > winners[key][0]):
            winners[key] = ((ts, i), obj.get("name"))
    top = max(i for i, _ in dim.values())
    got = {r.courier_id: (r.id, r.courier_name) for r in loads.load_couriers(spark, source).collect()}
    for key, (i, name) in dim.items():
        new = winners.get(key)
        assert got[key] == (i, new[1] if new and new[1] is not None else name)
    added = {k for k, (_, n) in winners.items() if k not in dim and n is not None}
    assert set(got) == set(dim) | added
    assert sorted(got[k][0] for k in added) == list(range(top + 1, top + 1 + len(added)))
