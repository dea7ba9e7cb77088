"""Each report with a plain-SQL statement matches it on DuckDB over the sf0.01 tables."""

import pytest

from courierpay.plans import ledger, orders, quality, reports, sql
from tests.compare import assert_same_rows

JOBS = {
    "courier_ledger": ledger.courier_ledger,
    "ledger_backfill": ledger.ledger_backfill,
    "courier_order_pay": ledger.courier_order_pay,
    "ledger_monthly_totals": reports.ledger_monthly_totals,
    "courier_rank_by_reward": reports.courier_rank_by_reward,
    "tip_summary": reports.tip_summary,
    "pay_tier_summary": reports.pay_tier_summary,
    "tier_changes": reports.tier_changes,
    "courier_next_tier": reports.courier_next_tier,
    "rolling_rating": reports.rolling_rating,
    "courier_yearly_rollup": reports.courier_yearly_rollup,
    "courier_activity_span": reports.courier_activity_span,
    "courier_cohorts": reports.courier_cohorts,
    "check_violations": quality.check_violations,
    "rating_distribution": reports.rating_distribution,
    "orders_by_hour": reports.orders_by_hour,
    "courier_daily_activity": reports.courier_daily_activity,
    "product_sales_by_month": orders.product_sales_by_month,
    "top_products": orders.top_products,
    "products_bought_together": orders.products_bought_together,
    "orders_by_status_month": orders.orders_by_status_month,
    "undelivered_closed_orders": orders.undelivered_closed_orders,
    "deliveries_on_unclosed_orders": orders.deliveries_on_unclosed_orders,
    "orders_without_lines": orders.orders_without_lines,
    "repeated_sales_lines": quality.repeated_sales_lines,
    "orphan_rows": quality.orphan_rows,
}


def test_every_statement_has_a_job():
    assert set(sql.available()) - {"counted_orders", "courier_months"} == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_statement(spark, request, name, folder):
    source = request.getfixturevalue(folder)
    assert_same_rows(JOBS[name](spark, source), source, sql.statement(name))
