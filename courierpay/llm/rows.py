"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierpay.session import scratch_dir


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def text_of(docs: DataFrame) -> Column:
    """The text column, null as empty."""
    return F.coalesce(docs["text"], F.lit(""))


def packed(docs: DataFrame) -> Column:
    """All columns of a row as one struct, so that working columns never clash with them."""
    return F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row")


def unpacked(df: DataFrame, columns: list[str], **computed: Column) -> DataFrame:
    """The columns of ``row`` again; a computed column replaces one of its name or is added."""
    kept = [computed.pop(c).alias(c) if c in computed else F.col(f"row.`{c}`") for c in columns]
    return df.select(*kept, *(value.alias(name) for name, value in computed.items()))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read again: cuts lineage, survives lost executors."""
    path = scratch_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
