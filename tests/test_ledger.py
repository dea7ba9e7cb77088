from courierpay.plans import ledger, sql
from tests.compare import assert_same_rows


def test_courier_ledger_matches_sql(spark, sf001):
    df = ledger.courier_ledger(spark, sf001)
    assert df.columns == ledger.LEDGER_COLUMNS
    assert_same_rows(df, sf001, sql.statement("courier_ledger"))
