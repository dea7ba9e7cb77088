from pyspark.sql import functions as F

from courierpay.operators.merge import in_order, numbered, unmatched, upsert


def test_ids_rise_in_order_above_the_given_one(spark, tmp_path):
    rows = spark.range(0, 1000).select(F.format_string("k%04d", (F.col("id") * 37) % 1000).alias("key"))
    found = []
    for n, parts in enumerate((3, 13)):
        in_order(rows.repartition(parts), ["key"]).write.parquet(f"{tmp_path}/{n}")
        found.append({r.key: r.id for r in numbered(spark.read.parquet(f"{tmp_path}/{n}"), 17).collect()})
    assert found[0] == found[1] == {f"k{i:04d}": 18 + i for i in range(1000)}


def test_no_rows_get_no_ids(spark, tmp_path):
    in_order(spark.createDataFrame([], "key string"), ["key"]).write.parquet(f"{tmp_path}/none")
    assert numbered(spark.read.schema("key string, place long").parquet(f"{tmp_path}/none"), 5).count() == 0


def test_upsert_keeps_ids_updates_and_appends(spark):
    target = spark.createDataFrame([(1, "a", "old", "x"), (2, "b", "keep", "x"), (4, "d", "old", None)], "id long, k string, v string, w string")
    source = spark.createDataFrame([("a", "new", "y"), ("c", None, "y"), ("d", None, "y")], "k string, v string, w string")
    fresh = unmatched(source, target, ["k"]).withColumn("id", F.lit(5))
    out = {r.k: (r.id, r.v, r.w) for r in upsert(target, source, ["k"], ["v"], fresh).collect()}
    assert out == {"a": (1, "new", "x"), "b": (2, "keep", "x"), "c": (5, None, "y"), "d": (4, None, None)}
    assert upsert(target, source.drop("w"), ["k"], ["v"]).where("k = 'c'").first().asDict() == {"id": None, "k": "c", "v": None, "w": None}
