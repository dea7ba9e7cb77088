"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. Each batch of documents is
reduced to one row per digest, joined to the index by sort-merge to drop digests
it already holds, and the rest is appended. Running a batch again appends
nothing and returns the same decisions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierpay.llm.rows import documents, stored, text_of
from courierpay.session import scratch_dir
from courierpay.sources.files import SharedFiles

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only. ``lower`` does that for pure ASCII and is much faster than ``translate``."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


class DigestIndex:
    """A table of (digest, keep_id), one row per distinct text, bucketed and sorted by digest.

    It lives in the files under ``path``: any session that opens the same path finds
    what earlier ones stored, whether its catalog knows ``table`` or not. ``buckets``
    is the number of files each append writes, fixed when the index is first opened;
    a join on the digest reads the index without moving it.
    """

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int = 64):
        made = [name for name in SharedFiles(spark).names(path) if name.startswith("buckets-")]
        self.spark, self.table = spark, table
        self.buckets = int(made[0].removeprefix("buckets-")) if made else buckets
        self.path = f"{path.rstrip('/')}/buckets-{self.buckets}"
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet
                      CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{self.path}'""")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, fresh: DataFrame) -> None:
        (fresh.select("digest", "keep_id").repartition(self.buckets, "digest")
         .write.mode("append").format("parquet").option("path", self.path)
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table))


def deduplicate(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A to Z; null counts as
    empty. Of equal texts new to the index, one row of the largest doc_id stays; a
    text the index holds already keeps the document it was first stored with.
    ``group_size`` counts the equal texts of this batch. Where no row of a text has
    a doc_id, one of them stays and ``keep_id`` is null; when the text comes again
    without a doc_id, it counts as that document.
    """
    digests = stored(docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.unhex(F.sha2(ascii_lower(text_of(docs)), 256)).alias("digest"))
                     .withColumn("row", F.monotonically_increasing_id()), "text-digests")
    groups = digests.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("best"), F.count("*").alias("group_size"))
    known = index.rows().select("digest")
    index.append(groups.select("digest", F.col("best.doc_id").alias("keep_id")).join(known.hint("merge"), "digest", "left_anti"))
    decided = groups.select("digest", F.col("best.row").alias("best"), "group_size").join(index.rows().hint("merge"), "digest")
    return digests.join(decided, "digest").select(
        "doc_id", "keep_id", "group_size", ((F.col("row") == F.col("best")) & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def deduplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate all documents into a new index kept in the shared folder."""
    index = DigestIndex(spark, f"text_digests_{uuid.uuid4().hex}", scratch_dir(spark, "text-digests"))
    return deduplicate(documents(spark, sf_dir), index)
