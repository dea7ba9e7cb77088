"""Upserts into Parquet tables with stable surrogate ids.

Parquet has no MERGE, so a merge is a plan: the table joined to the incoming rows,
whose values matched rows take, and the unmatched incoming rows added with new ids.
Nothing is deleted and matched rows keep their id. A small batch is broadcast, so
that the table itself is not moved for the join.

New ids rise in an order the caller gives, without a sort in one task: the rows
are spread over tasks by ranges of that order, numbered in each, and every range
starts where the one before it ends. A rerun over the same rows gives the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Spark numbers the rows of each task from (task << 33).
TASK_BITS = 33


def in_order(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``place``, which rises in ``order`` (a total order on the rows).

    Places hold for one evaluation only: store the result before :func:`numbered`.
    """
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())


def numbered(placed: DataFrame, above: int, id_col: str = "id") -> DataFrame:
    """Give rows ids ``above`` + 1, + 2, ... by the stored places of :func:`in_order`; some of its rows may be left out."""
    task = F.shiftright("place", TASK_BITS)
    counts = placed.groupBy(task.alias("task")).agg(F.count("*").alias("n"))
    # One row for each task that sorted rows.
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("task", (F.coalesce(F.sum("n").over(before), F.lit(0)) + above + 1).alias("start"))
    within = F.row_number().over(Window.partitionBy("task").orderBy("place")) - 1
    return (placed.withColumn("task", task).withColumn("within", within).join(F.broadcast(starts), "task")
            .withColumn(id_col, (F.col("start") + F.col("within")).cast("long")).drop("task", "within", "start", "place"))


def unmatched(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``source`` whose key ``target`` lacks."""
    return source.join(target.select(*keys), list(keys), "left_anti")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], values: Sequence[str], fresh: DataFrame | None = None) -> DataFrame:
    """Merge ``source`` (one row per key) into ``target``; returns the whole new table.

    Matched rows of ``target`` take ``values`` from the source, nulls included,
    and keep every other column. Unmatched ones stay as they are. ``fresh`` holds
    the source's :func:`unmatched` rows with their ids (by default without); they
    are added with the columns they have and null in the others.
    """
    fresh = unmatched(source, target, keys) if fresh is None else fresh
    new = source.select(*keys, F.struct(F.lit(True).alias("row"), *values).alias("new"))
    kept = target.join(new, list(keys), "left").select(
        *(F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)).cast(target.schema[c].dataType).alias(c) if c in values else F.col(c)
          for c in target.columns))
    return kept.unionByName(fresh.select(
        *((F.col(c) if c in fresh.columns else F.lit(None)).cast(target.schema[c].dataType).alias(c) for c in target.columns)))
