"""Plan checks: filters reach the scans, no Python in the ledger, no cartesian products."""

from courierpay.plans import ledger, reports


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_ledger_plan_is_pure_jvm_and_pushes_filters(spark, sf001):
    df = ledger.courier_ledger(spark, sf001)
    text = plan_text(df)
    assert "Python" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "EqualTo(order_status,CLOSED)" in text
    assert "GreaterThanOrEqual(ts,2025-06-20" in text


def test_ledger_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(ledger.courier_ledger(spark, sf001))
    assert "ReadSchema: struct<order_id:bigint,total_sum:decimal(14,2)>" in text
    assert "price" not in text and "product_id" not in text


def test_reports_have_no_cartesian_products(spark, sf001):
    for job in [reports.courier_cohorts, reports.courier_activity_span, reports.rolling_rating,
                reports.pay_tier_summary, reports.approx_daily_active_couriers]:
        text = plan_text(job(spark, sf001))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
