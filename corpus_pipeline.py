"""Preparation of a text corpus for training: filter, deduplicate, clean and pack.

Each stage reads what the one before it kept. ``run`` writes every stage's result
as Parquet in the cluster's shared folder and reads it again for the next, so a
lost executor costs no more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierpay.llm import line_dedup, near_dedup, packing, secret_scan, toxicity
from courierpay.llm.rows import documents, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose text is more likely toxic than not."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    apart = _apart(docs)
    return toxicity.score(apart, toxicity.train(apart, labels)).where("score < 0.5").select("given.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document of which nothing is left goes."""
    cut = line_dedup.remove_repeated_passages(_apart(docs))
    return _measured(cut.where("lines_removed = 0 or trim(text) != ''"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each class of near duplicates: that of the smallest doc_id, or any where none has one."""
    key = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("none")), "text")
    keyed = docs.select(key.alias("row_key"), "doc_id", "text")
    classes = near_dedup.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("row_key"), "class_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))["row_key"]
    kept = classes.distinct().join(keyed.select("row_key", "doc_id").distinct(), "row_key").groupBy("class_id").agg(first.alias("row_key")).select("row_key")
    return _apart(docs).withColumn("row_key", key).join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select("given.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    apart = _apart(docs)
    return _measured(secret_scan.mask_secrets(apart, secret_scan.scan(apart)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all that is left into sequences of 2,048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _apart(docs: DataFrame) -> DataFrame:
    """What the operators read, and the whole row as ``given``, so that no column they add replaces one of the documents."""
    read = [c for c in ("doc_id", "text", "source") if c in docs.columns]
    return docs.select(*read, F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("given"))


def _measured(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` as given, but for the changed texts and their length."""
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return changed.select(*(new.get(c, F.col(f"given.`{c}`")).alias(c) for c in docs.columns))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the packed sequences."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
