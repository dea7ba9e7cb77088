"""Reading live paged feeds in parallel, with requests and responses as rows.

A feed is one endpoint of one server shard. It publishes no total: a request names
an offset and is answered with the records from there to the end of a page, or with
none past the last record. Each feed is cut into ranges of ``STEP`` records that are
asked for independently on the workers; a range takes several requests where pages
are short. More ranges are asked for until every feed has answered with none.

How a request is answered is up to a transport, a function from requests to
responses: :func:`http_transport` asks a server, :func:`mirror_transport` answers
from a table that holds what a server serves.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from courierpay.functions.payload import feed_records, staging_texts
from courierpay.session import scratch_dir
from courierpay.sources.warehouse import Warehouse

FEED = ["source_shard", "endpoint"]
REQUEST = "source_shard int, endpoint string, start long, stop long, position long, attempt int"
RESPONSE = f"{REQUEST}, http_status int, records array<string>"
# Records a range holds, and ranges of each feed asked for first; each later wave asks for twice as many.
STEP, FIRST_RANGES = 50, 64
REFUSED = (429, 500, 502, 503, 504)
ATTEMPTS = 6

Transport = Callable[[DataFrame], DataFrame]


class FeedError(RuntimeError):
    """A feed kept refusing, answered with an error, or served no records before its end."""


def http_transport(url: str, query: dict[str, str] | None = None, headers: dict[str, str] | None = None, timeout: float = 30) -> Transport:
    """Ask ``url``; ``query`` is added to every request, as for a lower bound or an order of the records."""
    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            status, records = [], []
            for r in batch.itertuples():
                asked = urllib.parse.urlencode({"shard": r.source_shard, "offset": r.position, **(query or {})})
                if r.attempt:
                    time.sleep(min(2 ** r.attempt, 30))
                try:
                    with urllib.request.urlopen(urllib.request.Request(f"{url.rstrip('/')}{r.endpoint}?{asked}", headers=headers or {}), timeout=timeout) as page:
                        status.append(page.status)
                        records.append(staging_texts(page.read().decode("utf-8")))
                except urllib.error.HTTPError as error:
                    status.append(error.code)
                    records.append(None)
            yield batch.assign(http_status=status, records=records)

    return lambda requests: requests.mapInPandas(answer, RESPONSE)


def mirror_transport(pages: DataFrame) -> Transport:
    """Answer from a table of pages: page_id, source_shard, endpoint, refusals, body.

    The pages of a feed follow each other by page_id. A request into a page is
    refused as often as ``refusals`` says before it is answered.
    """
    spark = pages.sparkSession
    # Offsets are running sums, taken within the range of pages a task sorted and then over the ranges.
    parsed = _stored(pages.select("page_id", *FEED, "refusals", feed_records("body").alias("records"))
                     .repartitionByRange(*FEED, "page_id").withColumn("task", F.spark_partition_id()), "feed-pages")
    sums = parsed.groupBy(*FEED, "task").agg(F.sum(F.size("records")).alias("n"))
    before = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sums.select(*FEED, "task", before(Window.partitionBy(*FEED).orderBy("task")).alias("start"))
    counted = parsed.select(*FEED, "task", "page_id", "refusals", F.size("records").alias("n"))
    placed = (counted.withColumn("within", before(Window.partitionBy(*FEED, "task").orderBy("page_id"))).join(starts, [*FEED, "task"])
              .select("page_id", "refusals", *FEED, (F.col("start") + F.col("within")).alias("first"), "n").where("n > 0"))
    block = lambda position: F.floor(position / STEP)
    index = _stored(placed.join(parsed.select("page_id", "records"), "page_id")
                    .withColumn("block", F.explode(F.sequence(block(F.col("first")), block(F.col("first") + F.col("n") - 1)))), "feed-index")

    def answer(requests: DataFrame) -> DataFrame:
        asked = requests.withColumn("block", block(F.col("position")))
        page = index.withColumnsRenamed({"records": "page"})
        inside = F.col("position").between(F.col("first"), F.col("first") + F.col("n") - 1)
        held = asked.join(page, [*FEED, "block"]).where(inside)
        left = F.slice("page", (F.col("position") - F.col("first") + 1).cast("int"), F.col("n"))
        columns = requests.columns
        refused = F.col("attempt") < F.col("refusals")
        found = held.select(*columns, F.when(refused, 503).otherwise(200).alias("http_status"), F.when(~refused, left).alias("records"))
        past = requests.join(held.select(*FEED, "start"), [*FEED, "start"], "left_anti")
        return found.unionByName(past.select(*columns, F.lit(200).alias("http_status"), F.array().cast("array<string>").alias("records")))

    return answer


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_ranges(ranges: DataFrame, transport: Transport) -> DataFrame:
    """The answers for ``ranges`` (a feed, start and stop): feed, start, stop, position and records of each.

    Every round asks once for each range that is not covered yet: again where the
    last request was refused, and from the first missing record after a short page.
    An answer without records ends its range.
    """
    asked = ranges.select(*FEED, "start", "stop", F.col("start").alias("position"), F.lit(0).alias("attempt"))
    rounds = []
    answered = F.col("http_status") == 200
    failed = ~answered & (~F.col("http_status").isin(*REFUSED) | (F.col("attempt") + 1 >= ATTEMPTS))
    size = F.when(answered, F.size("records")).otherwise(0)
    after = F.col("position") + size
    unfinished = ~answered | (size > 0) & (after < F.col("stop"))
    while True:
        seen = Observation()  # counted while the answers are stored
        answers = _stored(transport(asked).observe(seen, F.count(F.when(failed, 1)).alias("failed"), F.count(F.when(unfinished, 1)).alias("unfinished")), "feed-answers")
        if seen.get["failed"]:
            worst = answers.where(failed).first()
            raise FeedError(f"{worst.endpoint} of shard {worst.source_shard} answered {worst.http_status} at offset {worst.position}")
        rounds.append(answers.where(answered).select(*FEED, "start", "stop", "position", "records"))
        if not seen.get["unfinished"]:
            return reduce(DataFrame.unionByName, rounds)
        asked = answers.where(unfinished).select(
            *FEED, "start", "stop", after.alias("position"), F.when(answered, 0).otherwise(F.col("attempt") + 1).alias("attempt"))


def records_in(answers: DataFrame) -> DataFrame:
    """One row per record: source_shard, endpoint, position, object_value; what a page holds beyond its range belongs to the next."""
    within = F.slice("records", F.lit(1), F.least(F.size("records"), (F.col("stop") - F.col("position")).cast("int")))
    return answers.select(*FEED, "position", F.posexplode(within).alias("i", "object_value")).select(
        *FEED, (F.col("position") + F.col("i")).alias("position"), "object_value")


def open_feeds(answers: DataFrame, feeds: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """The ``feeds`` that have not answered with no records yet; fails if one served some beyond such an answer."""
    size = F.size("records")
    places = answers.groupBy(*FEED).agg(F.min(F.when(size == 0, F.col("position"))).alias("end"), F.max(F.when(size > 0, F.col("position"))).alias("last"))
    ended = set()
    for feed in places.where("end is not null").collect():
        if feed.last is not None and feed.last > feed.end:
            raise FeedError(f"{feed.endpoint} of shard {feed.source_shard} served no records at offset {feed.end}, but more after it")
        ended.add((feed.source_shard, feed.endpoint))
    return [feed for feed in feeds if feed not in ended]


def ranges_of(numbers: DataFrame, feeds: list[tuple[int, str]]) -> DataFrame:
    """The ranges with the given numbers (column ``number``) of every feed, spread over the workers."""
    each = F.explode(F.array(*(F.struct(F.lit(shard).cast("int").alias("source_shard"), F.lit(endpoint).alias("endpoint")) for shard, endpoint in feeds)))
    return (numbers.select("number", each.alias("feed")).select("feed.*", "number").repartition(*FEED, "number")
            .select(*FEED, (F.col("number") * STEP).alias("start"), ((F.col("number") + 1) * STEP).alias("stop")))


def feeds_of(pages: DataFrame) -> list[tuple[int, str]]:
    """The feeds of a mirror: a handful for each server."""
    return [tuple(r) for r in pages.select(*FEED).distinct().collect()]


def read_feeds(spark: SparkSession, feeds: list[tuple[int, str]], transport: Transport) -> DataFrame:
    """Every record that ``feeds`` (shard and endpoint) serve, once, with its position."""
    waves, first, count, going = [], 0, FIRST_RANGES, feeds
    while going:
        numbers = spark.range(first, first + count).withColumnRenamed("id", "number")
        waves.append(read_ranges(ranges_of(numbers, going), transport))
        going = open_feeds(reduce(DataFrame.unionByName, waves), going)
        first, count = first + count, 2 * count
    if not waves:
        return spark.createDataFrame([], "source_shard int, endpoint string, position long, object_value string")
    return records_in(reduce(DataFrame.unionByName, waves))


def live_feed_read(spark: SparkSession, source: str) -> DataFrame:
    """All records that the mirrored feed server holds: source_shard, endpoint, position, object_value."""
    pages = Warehouse.at(spark, source).table("live_feed")
    return read_feeds(spark, feeds_of(pages), mirror_transport(pages))
