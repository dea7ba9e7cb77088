"""Repeating finished runs leaves stored tables as they are, and results don't depend on the time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courierpay.plans import ledger
from courierpay.plans.cycle import run_cycle
from courierpay.plans.extract import DEFAULT_LOAD_TS
from courierpay.plans.staging import typed_deliveries
from courierpay.sources.store import TableStore
from courierpay.sources.warehouse import Warehouse
from courierpay.streaming.jobs import feed_to_staging, staging_union, stream_feed_to_staging, table_files


def rows(df):
    return sorted(map(str, df.collect()))


def tables(spark, source, root):
    store = TableStore(spark, root)
    current = store.current(Warehouse.at(spark, source))
    return {name: rows(current.table(name)) for name in store.newest().tables}


def test_a_finished_cycle_run_again_changes_nothing(spark, sf0001, tmp_path):
    root = str(tmp_path)
    run_cycle(spark, sf0001, root, DEFAULT_LOAD_TS)
    before = tables(spark, sf0001, root)
    run_cycle(spark, sf0001, root, DEFAULT_LOAD_TS)
    assert before["stg_couriers"] and tables(spark, sf0001, root) == before


def test_a_replayed_feed_batch_changes_nothing(spark, sf0001, tmp_path):
    first = rows(stream_feed_to_staging(spark, sf0001, f"{tmp_path}/store"))
    # A new checkpoint makes the stream deliver the stored batches again.
    base = Warehouse.at(spark, sf0001)
    query = feed_to_staging(spark, table_files(sf0001, "feed_pages"), base, f"{tmp_path}/store", f"{tmp_path}/again")
    query.processAllAvailable()
    query.stop()
    assert first and rows(staging_union(TableStore(spark, f"{tmp_path}/store").current(base))) == first


@pytest.mark.parametrize("zone", ["America/New_York", "Europe/Berlin"])
def test_the_ledger_is_the_same_in_every_zone(spark, sf0001, zone):
    expected = rows(ledger.courier_ledger(spark, sf0001))
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert rows(ledger.courier_ledger(spark, sf0001)) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_numbers_are_judged_and_rounded_by_their_written_digits(spark):
    # Payloads made up for the test.
    cases = [("5", "1000000000000000", None, ["tip_too_large"]), ("5", "1e+40", None, ["tip_too_large"]),
             ("5", "0.00499999999999", "0.00", []), ("100000000000000000000", "1", "1.00", ["rate_out_of_range"]),
             ("4.99999999999", "1", "1.00", ["rate_not_whole"]), ("4.0", "0.005", "0.01", []), ("3", "-1", "-1.00", ["tip_negative"])]
    texts = [(i, f"{{'order_id': 'o', 'rate': {rate}, 'tip_sum': {tip}}}", dt.datetime(2026, 1, 1)) for i, (rate, tip, _, _) in enumerate(cases)]
    typed = typed_deliveries(spark.createDataFrame([*texts, (99, "{broken", texts[0][2])], "id long, object_value string, update_ts timestamp_ntz"))
    found = {r.id: r for r in typed.withColumn("tip", F.col("tip_sum").cast("string")).collect()}
    for i, (_, _, tip, problems) in enumerate(cases):
        assert (found[i].tip, found[i].problems) == (tip, problems), cases[i]
    assert found[99].problems == ["unreadable"]
