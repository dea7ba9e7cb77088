"""Tasks hold a bounded share of the rows, however large the tables are."""

from pyspark.sql import functions as F

from courierpay.functions.payload import feed_records
from courierpay.operators import checks
from courierpay.plans import orders


def test_pages_are_read_a_few_at_a_time(spark):
    # Made up: one task with 3,000 pages, of which the last is broken. Its first records come before that one is read.
    pages = spark.range(0, 3000, numPartitions=1).select(F.when(F.col("id") < 2999, F.format_string('[{"_id": "c%d"}]', "id")).otherwise("{}").alias("body"))
    assert pages.select(F.explode(feed_records("body"))).first()[0] == "{'_id': 'c0'}"


def test_key_check_takes_more_tasks_for_more_rows(spark, monkeypatch, capsys):
    monkeypatch.setattr(checks, "ROWS_PER_TASK", 3)
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("A", 1), ("a", None), ("a", None), (None, 1), ("b", 2), ("b", 2), ("b", 2), ("b", 3)], "k string, n int")
    found = checks.duplicates(rows, "t", ["k", "n"])
    found.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and ", 4), REPARTITION_BY_NUM" in plan
    assert sorted(map(tuple, found.collect())) == [("t", "k,n", "a|1", 2), ("t", "k,n", "b|2", 3)]


def test_product_pairs_take_more_tasks_for_more_lines(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(orders, "LINES_PER_TASK", 2)
    spark.createDataFrame([(1, "k1", 1, "CLOSED"), (2, "k2", 1, "CLOSED"), (3, "k3", 1, "CANCELLED")],
                          "id long, order_key string, timestamp_id long, order_status string").write.parquet(f"{tmp_path}/dm_orders.parquet")
    lines = [(1, 10), (1, 20), (1, 20), (2, 10), (2, 20), (2, 30), (3, 30), (3, 40)]
    spark.createDataFrame([(i, p, o, 1) for i, (o, p) in enumerate(lines)], "id long, product_id long, order_id long, quantity int").write.parquet(f"{tmp_path}/fct_product_sales.parquet")
    found = orders.products_bought_together(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [(10, 20, 2, 2, 2, 1.0), (10, 30, 1, 2, 1, 1.0), (20, 30, 1, 2, 1, 1.0)]
    found.explain()
    assert ", 5), REPARTITION_BY_NUM" in capsys.readouterr().out
