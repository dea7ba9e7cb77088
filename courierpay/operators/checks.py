"""Rule checks that report violating rows instead of rejecting a write.

Parquet tables enforce no constraints, so each rule becomes a job that
returns the rows breaking it. Every check is one scan of its table (or one
aggregation or anti-join) with no collect to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flagged(df: DataFrame, id_col: str, flags: Sequence[tuple[str, Column, Column]],
            table: str) -> DataFrame:
    """One row per (row, flag) that fires: table_name, row_id, column_name, rule, value.

    ``flags`` holds (column_name, condition, rule) triples; a NULL condition
    does not fire. The value is the offending column's text.
    """
    entries = [F.when(cond, F.struct(F.lit(name).alias("column_name"), rule.alias("rule"),
                                     F.col(name).cast("string").alias("value")))
               for name, cond, rule in flags]
    return (df.select(F.col(id_col).cast("long").alias("row_id"),
                      F.explode(F.array_compact(F.array(*entries))).alias("v"))
            .select(F.lit(table).alias("table_name"), "row_id", "v.column_name", "v.rule",
                    "v.value"))


def nulls(df: DataFrame, table: str, id_col: str = "id") -> DataFrame:
    """Every NULL in every column: table_name, row_id, column_name, rule 'not_null'."""
    flags = [(c, F.col(c).isNull(), F.lit("not_null")) for c in df.columns]
    return flagged(df, id_col, flags, table).drop("value")


# Rows whose keys one task compares.
ROWS_PER_TASK = 250_000


def duplicates(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Key values held by two or more rows (rows with a NULL key column are skipped).

    Nearly all keys differ, so a task holds about as many as it has rows; the rows
    are dealt over as many tasks as their number needs.
    """
    present = df.where(_all_present(keys)).repartition(df.count() // ROWS_PER_TASK + 1, *keys)
    return (present.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"),
                    F.lit(",".join(keys)).alias("key_columns"),
                    F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_value"),
                    "rows"))


def _all_present(keys: Sequence[str]) -> Column:
    cond = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        cond = cond & F.col(k).isNotNull()
    return cond


def orphans(child: DataFrame, fk: str, parent: DataFrame, parent_key: str, rule: str,
            table: str, id_col: str = "id") -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent key."""
    parents = parent.select(F.col(parent_key).alias(fk))
    return (child.select(id_col, fk).where(F.col(fk).isNotNull())
            .join(parents, fk, "left_anti")
            .select(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"),
                    F.col(id_col).cast("long").alias("row_id"),
                    F.col(fk).cast("long").alias("missing_id")))
