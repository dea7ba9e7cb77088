"""Hand-worked ledger cases: tier edges, minimums, rounding and what must not count."""

import datetime as dt
from decimal import Decimal as D

import pytest

from courierpay.plans.ledger import compute_ledger
from courierpay.schemas import schema
from courierpay.sources.warehouse import Warehouse

JULY = dt.datetime(2025, 7, 10, 12, 0, 0)

# (case, ratings, order totals as lists of sales lines, tips, expected row)
CASES = [
    ("G1", [3, 4], [["600", "400"], ["3000"]], ["10", "0"],
     (2, "4000.00", "3.5", "1000.00", "250.00", "247.00")),
    ("G2", [4], [["3000"]], ["0"], (1, "3000.00", "4.0", "750.00", "210.00", "199.50")),
    ("G3", [4, 5], [["1000"], ["5000"]], ["100", "0"],
     (2, "6000.00", "4.5", "1500.00", "500.00", "570.00")),
    ("G4", [5] * 6 + [4], [["2500"]] * 7, ["0"] * 7,
     (7, "17500.00", "4.9", "4375.00", "1400.00", "1330.00")),
    ("G5", [5] * 9 + [4], [["1000"]] * 10, ["0"] * 10,
     (10, "10000.00", "4.9", "2500.00", "2000.00", "1900.00")),
    ("G6", [5, 5], [["2000.05"], ["2000.05"]], ["0", "0"],
     (2, "4000.10", "5.0", "1000.03", "400.01", "380.01")),
    ("G7", [4, 5, 5], [["1000"]] * 3, ["0"] * 3,
     (3, "3000.00", "4.7", "750.00", "525.00", "498.75")),
]


def build(spark):
    couriers, orders, cal, sales, deliveries = [], [], [], [], []
    oid = 0
    for ci, (case, ratings, totals, tips, _) in enumerate(CASES, start=1):
        couriers.append((ci, f"c{ci:03d}", case))
        for rate, lines, tip in zip(ratings, totals, tips):
            oid += 1
            cal.append((oid, JULY, 2025, 7, 10, JULY.date()))
            orders.append((oid, f"o{oid}", oid, "CLOSED"))
            for line in lines:
                sales.append((len(sales) + 1, 1, oid, 1, D(line), D(line)))
            deliveries.append((oid, oid, f"d{oid}", ci, rate, D(tip)))
    # Orders that must not count, all for courier 1: cancelled, lower-case closed,
    # before the cutoff, without sales lines, and without a delivery.
    extra = [("CANCELLED", dt.datetime(2025, 7, 1), True, True),
             ("closed", dt.datetime(2025, 7, 1), True, True),
             ("CLOSED", dt.datetime(2025, 6, 19, 23, 59, 59), True, True),
             ("CLOSED", dt.datetime(2025, 7, 2), False, True),
             ("CLOSED", dt.datetime(2025, 7, 3), True, False)]
    for status, ts, has_line, has_delivery in extra:
        oid += 1
        cal.append((oid, ts, ts.year, ts.month, ts.day, ts.date()))
        orders.append((oid, f"o{oid}", oid, status))
        if has_line:
            sales.append((len(sales) + 1, 1, oid, 1, D("99999"), D("99999")))
        if has_delivery:
            deliveries.append((oid, oid, f"d{oid}", 1, 1, D("5")))
    frames = {
        "dm_couriers": spark.createDataFrame(couriers, schema("dm_couriers")),
        "dm_orders": spark.createDataFrame(orders, schema("dm_orders")),
        "dm_timestamps": spark.createDataFrame(cal, schema("dm_timestamps")),
        "fct_product_sales": spark.createDataFrame(sales, schema("fct_product_sales")),
        "dm_deliveries": spark.createDataFrame(deliveries, schema("dm_deliveries")),
    }
    return Warehouse(spark, frames)


@pytest.fixture(scope="module")
def ledger_rows(spark):
    rows = compute_ledger(build(spark)).collect()
    return {r.courier_name: r for r in rows}


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_golden_case(ledger_rows, case):
    name, _, _, _, (n, total, rate, fee, pay, reward) = case
    r = ledger_rows[name]
    assert (r.settlement_year, r.settlement_month) == (2025, 7)
    assert r.orders_count == n
    assert r.orders_total_sum == D(total)
    assert r.rate_avg == D(rate)
    assert r.order_processing_fee == D(fee)
    assert r.courier_order_sum == D(pay)
    assert r.courier_reward_sum == D(reward)


def test_one_row_per_courier_month(ledger_rows):
    assert len(ledger_rows) == len(CASES)
