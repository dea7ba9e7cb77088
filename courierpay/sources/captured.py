"""Captured responses of the paged HTTP feed, as stored in ``feed_pages``.

Each row is one request: shard, endpoint, requested offset, status, fetch
time and body. A 200 body is a JSON array of records; an empty array ends a
shard's endpoint. Error responses are followed by a retry of the same
offset, so an offset can have several rows; the latest 200 fetch counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierpay.functions.payload import feed_records

PAGE_KEY = ["source_shard", "endpoint", "request_offset"]


def success_pages(pages: DataFrame) -> DataFrame:
    """200 responses with their records in staging text form (fails on a non-array body)."""
    return (pages.where(F.col("http_status") == 200)
            .select("page_id", *PAGE_KEY, "fetched_at", "body",
                    feed_records(F.col("body")).alias("records")))


def latest_pages(parsed: DataFrame) -> DataFrame:
    """One page per shard, endpoint and offset: the latest fetch (rows logged twice are alike)."""
    return (parsed.groupBy(*PAGE_KEY)
            .agg(F.max_by(F.struct("page_id", "records"), F.struct("fetched_at", "page_id"))
                 .alias("p"))
            .select(*PAGE_KEY, "p.page_id", "p.records"))


def records_of(pages: DataFrame) -> DataFrame:
    """One row per record: source_shard, endpoint, position and object_value."""
    return pages.select(
        "source_shard", "endpoint", "request_offset",
        F.posexplode("records").alias("index", "object_value")
    ).select("source_shard", "endpoint",
             (F.col("request_offset") + F.col("index")).cast("long").alias("position"),
             "object_value")


def snapshot(pages: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Records of the latest fetch of every page up to each shard's first empty page."""
    if endpoint is not None:
        pages = pages.where(F.col("endpoint") == endpoint)
    latest = latest_pages(success_pages(pages))
    ends = (latest.where(F.size("records") == 0)
            .groupBy("source_shard", "endpoint").agg(F.min("request_offset").alias("end")))
    kept = (latest.join(ends, ["source_shard", "endpoint"], "left")
            .where(F.col("end").isNull() | (F.col("request_offset") < F.col("end"))))
    return records_of(kept)
