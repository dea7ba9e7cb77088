"""Approximate queries stay inside their stated error bounds, checked against exact counts."""

import math
from collections import Counter, defaultdict

import duckdb
import pytest

from courierpay.plans import orders, reports
from courierpay.plans.ledger import counted_orders
from courierpay.sources.warehouse import Warehouse


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_heavy_products(spark, request, folder):
    source = request.getfixturevalue(folder)
    lines = [p for (p,) in duckdb.sql(f"select product_id from '{source}/fct_product_sales.parquet'").fetchall()]
    n = len(lines)
    exact = Counter(lines)
    got = {r.product_id: r.lines_estimate for r in orders.approx_top_products(spark, source).collect()}
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
    for p, est in got.items():
        assert exact[p] >= 0.009 * n
        assert abs(est - exact[p]) <= 0.001 * n


def test_daily_active_couriers(spark, sf001):
    exact = duckdb.sql(f"""
        select cast(t.ts as date) d, count(*) n, count(distinct d.courier_id) c
        from '{sf001}/dm_deliveries.parquet' d
        join '{sf001}/dm_orders.parquet' o on o.id = d.order_id
        join '{sf001}/dm_timestamps.parquet' t on t.id = o.timestamp_id group by 1""").fetchall()
    got = {r.order_date: (r.deliveries, r.active_couriers)
           for r in reports.approx_daily_active_couriers(spark, sf001).collect()}
    assert set(got) == {d for d, _, _ in exact}
    for d, n, c in exact:
        assert got[d][0] == n
        assert abs(got[d][1] - c) <= (1 if c < 50 else 0.02 * c)


def test_order_total_quantiles(spark, sf001):
    totals = defaultdict(list)
    for r in counted_orders(Warehouse.at(spark, sf001)).collect():
        totals[(r.settlement_year, r.settlement_month)].append(r.order_total)
    for r in reports.approx_order_total_quantiles(spark, sf001).collect():
        values = sorted(totals[(r.settlement_year, r.settlement_month)])
        n = len(values)
        assert r.orders == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            rank = math.ceil(q * n)
            below = sum(x < v for x in values)
            at_or_below = sum(x <= v for x in values)
            assert v in values
            assert below <= rank - 1 + 0.01 * n and at_or_below >= rank - 0.01 * n
