"""Removal of passages that repeat across a corpus, by overlapping three-line windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierpay.llm.rows import documents, packed, stored, text_of, unpacked

WINDOW = 3


def line_windows(docs: DataFrame) -> DataFrame:
    """One row per window of three consecutive non-blank lines: its hashes, document and first and last line."""
    lines = F.filter(
        F.transform(F.split(text_of(docs), "\n"), lambda line, i: F.struct(F.trim(line).alias("line"), i.alias("i"))),
        lambda x: x["line"] != "")
    hashed = docs.select("doc_id", F.xxhash64("text").alias("version"), F.transform(
        lines, lambda x: F.struct(F.xxhash64(x["line"]).alias("h"), x["i"].alias("i"))).alias("lines"))
    last = F.size("lines") - WINDOW
    windows = F.transform(
        F.when(last >= 0, F.sequence(F.lit(0), last)),
        lambda k: F.struct(
            F.xxhash64(*(F.get("lines", k + j)["h"] for j in range(WINDOW))).alias("h"),
            F.hash(*(F.get("lines", k + j)["h"] for j in range(WINDOW))).alias("h2"),
            F.get("lines", k)["i"].alias("first"), F.get("lines", k + WINDOW - 1)["i"].alias("last")))
    return hashed.select("doc_id", "version", F.explode(windows).alias("w")).select("doc_id", "version", "w.*")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``lines_removed``.

    Every window of three consecutive non-blank lines is compared with all
    others, surrounding white space aside. Its first occurrence, by doc_id and
    then position, stays; every later one is removed, and the lines that removed
    windows cover are merged. Each distinct line so survives at least once.
    Blank lines belong to no window and go only inside a removed run. Texts
    under three lines stay as they are, null stays null. Rows that repeat a
    doc_id and its text are one document and share the outcome; a null doc_id
    sorts first.
    """
    windows = line_windows(docs)
    place = F.struct("doc_id", "version", "first")
    repeated = stored(windows.groupBy("h", "h2").agg(F.min(place).alias("kept"), F.max(place).alias("latest"))
                      .where("kept != latest").drop("latest"), "repeated-windows")
    cuts = (windows.join(repeated, ["h", "h2"]).where(place != F.col("kept"))
            .groupBy("doc_id", "version").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("cuts")))
    return _without(docs, cuts)


def _without(docs: DataFrame, cuts: DataFrame) -> DataFrame:
    rows = docs.select(packed(docs), docs["doc_id"].alias("id"), F.xxhash64(docs["text"]).alias("v"))
    joined = rows.join(cuts, rows["id"].eqNullSafe(cuts["doc_id"]) & (rows["v"] == cuts["version"]), "left")
    # What stays: the lines before the first cut, between cuts that neither touch nor overlap, and after the last.
    lines = F.split("row.text", "\n")
    following = lambda i: F.coalesce(F.get("cuts", i + 1)["first"], F.size("lines"))
    gaps = F.concat(
        F.array(F.struct(F.lit(0).alias("start"), F.get("cuts", F.lit(0))["first"].alias("end"))),
        F.transform("cuts", lambda cut, i: F.struct((cut["last"] + 1).alias("start"), following(i).alias("end"))))
    kept = F.flatten(F.transform(F.filter("gaps", lambda g: g["end"] > g["start"]),
                                 lambda g: F.slice("lines", g["start"] + 1, g["end"] - g["start"])))
    cut = F.col("cuts").isNotNull()
    result = (joined.withColumn("lines", F.when(cut, lines)).withColumn("gaps", F.when(cut, gaps))
              .withColumn("kept", F.when(cut, kept)))
    return unpacked(result, docs.columns,
                    text=F.when(cut, F.array_join("kept", "\n")).otherwise(F.col("row.text")),
                    lines_removed=F.when(cut, F.size("lines") - F.size("kept")).otherwise(0))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without passages that an earlier document or line holds."""
    return remove_repeated_passages(documents(spark, sf_dir)).select("doc_id", "text", "lines_removed")
