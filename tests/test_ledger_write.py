"""Writing the ledger by month: a recomputed month replaces only its own folders."""

from courierpay.plans import ledger_merge
from courierpay.sources.store import TableStore


def test_month_rewrite_leaves_other_partitions(spark, sf001, tmp_path):
    store = TableStore(spark, str(tmp_path))
    whole = set(ledger_merge.update_courier_ledger(spark, sf001, str(tmp_path)).collect())
    before = set(store.newest().tables["dm_courier_ledger"].parts.values())
    again = set(ledger_merge.recompute_ledger_month(spark, sf001, 2025, 12, str(tmp_path)).collect())
    after = set(store.newest().tables["dm_courier_ledger"].parts.values())
    december = "settlement_year=2025/settlement_month=12"
    assert len(before - after) == len(after - before) == 1
    assert all(path.endswith(december) for path in before ^ after)
    assert again == whole
