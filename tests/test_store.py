"""Commits, conflicts and partial rewrites of the table store; its rows are made up for the test."""

import datetime as dt

import pytest

from courierpay.schemas import schema
from courierpay.sources.store import OutdatedRun, Run, TableStore, run_until_stored
from courierpay.sources.warehouse import Warehouse

NOON = dt.datetime(2026, 1, 1, 12)


@pytest.fixture
def base(spark):
    couriers = spark.createDataFrame([(i, f"key{i}", f"Name {i}") for i in range(1, 2001)], schema("dm_couriers"))
    return Warehouse(spark, {"dm_couriers": couriers})


def add_courier(run, key, name="New"):
    new = run.store.spark.createDataFrame([(key, name)], "courier_id string, courier_name string")
    return run.merge("dm_couriers", new, ["courier_id"], ["courier_name"], ["courier_id"])


def couriers(store, base):
    return {r.courier_id: (r.id, r.courier_name) for r in store.current(base).table("dm_couriers").collect()}


def test_of_two_overlapping_runs_the_later_commit_is_refused_and_done_again(spark, base, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first, second = Run(store, "first", base), Run(store, "second", base)
    add_courier(first, "one")
    add_courier(second, "two")
    first.commit()
    with pytest.raises(OutdatedRun):
        second.commit()
    assert couriers(store, base).keys() - {f"key{i}" for i in range(1, 2001)} == {"one"}

    started = []

    def start():
        started.append(Run(store, f"attempt{len(started)}", base))
        return started[-1]

    def work(run):
        if len(started) == 1:  # another run commits while this one is at work
            other = Run(store, "other", base)
            add_courier(other, "three")
            other.commit()
        return add_courier(run, "two")

    run_until_stored(start, work)
    found = couriers(store, base)
    assert len(started) == 2 and len(found) == 2003 and {"one", "two", "three"} <= found.keys()
    assert len({i for i, _ in found.values()}) == 2003


def test_a_small_batch_writes_only_the_parts_it_touches(spark, base, tmp_path):
    store = TableStore(spark, str(tmp_path))
    run = Run(store, "whole", base)
    run.merge("dm_couriers", base.table("dm_couriers").select("courier_id", "courier_name"), ["courier_id"], ["courier_name"], ["courier_id"])
    run.commit()
    before = store.newest().tables["dm_couriers"]
    assert before.whole and len(before.parts) == before.buckets == 16
    run = Run(store, "small", base)
    add_courier(run, "key7", "Renamed")
    add_courier(run, "key8", None)
    run.commit()
    after = store.newest().tables["dm_couriers"]
    assert 1 <= len({p for p in before.parts if before.parts[p] != after.parts[p]}) <= 2
    found = couriers(store, base)
    assert len(found) == 2000 and found["key7"] == (7, "Renamed") and found["key8"] == (8, None) and found["key9"] == (9, "Name 9")


def test_parts_that_no_run_wrote_are_read_from_the_given_table(spark, base, tmp_path):
    store = TableStore(spark, str(tmp_path))
    run = Run(store, "small", base)
    add_courier(run, "new")
    run.commit()
    version = store.newest().tables["dm_couriers"]
    assert len(version.parts) == 1 and not version.whole
    found = couriers(store, base)
    assert len(found) == 2001 and found["new"] == (2001, "New")


def test_working_data_goes_with_the_commit_and_old_folders_are_listed(spark, base, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for name in ("one", "two", "three"):
        run = Run(store, name, base)
        add_courier(run, "same", name)
        run.commit()
    assert store.files.names(f"{tmp_path}/_dm_couriers") == []
    assert len(store.unused(keep=1)) == 2 and store.unused(keep=3) == []
    assert couriers(store, base)["same"][1] == "three"
    assert couriers(TableStore(spark, str(tmp_path)), base) == couriers(store, base)
