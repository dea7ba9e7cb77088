"""Live feeds: every record once with its position, whatever pages and refusals stand in between."""

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from courierpay.functions.payload import staging_texts
from courierpay.sources import live
from courierpay.sources.warehouse import Warehouse

PAGES = "page_id long, source_shard int, endpoint string, refusals int, body string"


def held(pages):
    """The records of a table of pages in plain Python: {(shard, endpoint, position): text}."""
    feeds = defaultdict(list)
    for r in sorted(pages.collect(), key=lambda r: r.page_id):
        feeds[r.source_shard, r.endpoint] += staging_texts(r.body)
    return {(*feed, i): text for feed, texts in feeds.items() for i, text in enumerate(texts)}


def read(df):
    rows = [(r.source_shard, r.endpoint, r.position, r.object_value) for r in df.collect()]
    found = {r[:3]: r[3] for r in rows}
    assert len(found) == len(rows)
    return found


def made_up(spark, sizes, refusals=lambda i: i % 3):
    """Pages of made-up courier records."""
    rows, n = [], 0
    for shard, pages in enumerate(sizes):
        for i, size in enumerate(pages):
            rows.append((1000 - shard * 100 + i, shard, "/couriers", refusals(i), json.dumps([{"_id": f"c{n + k}"} for k in range(size)])))
            n += size
    return spark.createDataFrame(rows, PAGES)


def test_every_stored_record_comes_out_once(spark, sf0001):
    expected = held(Warehouse.at(spark, sf0001).table("live_feed"))
    assert expected and read(live.live_feed_read(spark, sf0001)) == expected


def test_short_long_and_refused_pages(spark, monkeypatch):
    monkeypatch.setattr(live, "FIRST_RANGES", 2)
    pages = made_up(spark, [[50, 3, 1, 1, 50, 49, 120, 50, 7], [], [1], [50], [50, 50, 50], [50, 1], [50, 50, 7] + [50] * 22 + [27]])
    assert read(live.read_feeds(spark, live.feeds_of(pages), live.mirror_transport(pages))) == held(pages)
    none = pages.limit(0)
    assert live.read_feeds(spark, live.feeds_of(none), live.mirror_transport(none)).count() == 0


def test_a_feed_that_keeps_refusing_fails(spark):
    pages = made_up(spark, [[50, 50]], refusals=lambda i: 99 * i)
    with pytest.raises(live.FeedError, match="answered 503 at offset 50"):
        live.read_feeds(spark, live.feeds_of(pages), live.mirror_transport(pages))


def test_an_empty_answer_before_the_end_fails(spark):
    pages = made_up(spark, [[50, 50, 50]], refusals=lambda i: 0)
    answer = live.mirror_transport(pages)
    lost = F.when(F.col("position") == 50, F.array().cast("array<string>")).otherwise(F.col("records"))
    with pytest.raises(live.FeedError, match="no records at offset 50"):
        live.read_feeds(spark, live.feeds_of(pages), lambda requests: answer(requests).withColumn("records", lost))


def test_requests_to_a_server_name_shard_offset_and_options(spark, monkeypatch):
    asked = []

    class Page:
        status = 200
        __enter__ = lambda self: self
        __exit__ = lambda self, *_: None
        read = lambda self: b'[{"_id": "a"}]'

    def urlopen(request, timeout):
        asked.append((request.full_url, request.headers, timeout))
        if "offset=7" in request.full_url:
            raise live.urllib.error.HTTPError(request.full_url, 429, "slow down", {}, None)
        return Page()

    monkeypatch.setattr(live.urllib.request, "urlopen", urlopen)
    requests = live.pd.DataFrame([(2, "/couriers", 0, 50, 0, 0), (2, "/couriers", 0, 50, 7, 0)], columns=["source_shard", "endpoint", "start", "stop", "position", "attempt"])

    class Requests:
        """Runs the function that would run on the workers here."""
        mapInPandas = staticmethod(lambda answer, schema: next(answer(iter([requests]))))

    answers = live.http_transport("http://feed.example/", {"from": "2025-06-20"}, {"X-key": "k"}, 5)(Requests)
    assert answers["http_status"].tolist() == [200, 429] and answers["records"].tolist() == [["{'_id': 'a'}"], None]
    assert asked[0] == ("http://feed.example/couriers?shard=2&offset=0&from=2025-06-20", {"X-key": "k"}, 5)
