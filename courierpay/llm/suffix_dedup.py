"""Removal of byte strings that repeat anywhere in a corpus, by sharded suffix arrays.

Every string of ``LENGTH`` bytes names one of its own short grams, the one of
least hash, so equal strings name equal grams. A text falls into stretches of
strings that name the same gram; stretches whose gram occurs nowhere else can't
repeat. The others are dealt into shards by their gram. Each shard sorts its
suffixes and finds strings that occur twice; where a gram fills several shards,
their sorted strings are merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierpay.llm.near_dedup import mixed
from courierpay.llm.rows import documents, stored, text_of

LENGTH = 200
GRAM = 32
SLICE = 500_000  # strings of a text that are worked on at once
SHARD = 8_000  # stretches in a shard
LANES = 8192


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64, their inverses, and a random number for each byte."""
    base, n = 0x9E3779B97F4A7C15, 4 * SLICE
    power = lambda b: np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, b, np.uint64)])
    return power(base), power(pow(base, -1, 1 << 64)), mixed(np.arange(1, 257, dtype=np.uint64))


class RollingHash:
    """Hashes of any stretch of a byte array."""

    def __init__(self, data: np.ndarray):
        power, self.inverse, values = _powers()
        self.sums = np.r_[np.uint64(0), np.cumsum(values[data] * power[:len(data)])]

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start])


def stretches(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings of ``LENGTH`` bytes that name the same gram: start, count, the gram's hash, the run's hash."""
    n, window = len(data) - LENGTH + 1, LENGTH - GRAM + 1
    hashes = RollingHash(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = hashes.of(at, at + GRAM)
    keys = (grams & ~np.uint64(0xFFFFFFFF)) | at.astype(np.uint64)  # the leftmost of equal grams
    blocks = np.r_[keys, np.full(-len(keys) % window, ~np.uint64(0))].reshape(-1, window)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    named = (np.minimum(right[:n], left[window - 1:window - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.flatnonzero(np.r_[True, named[1:] != named[:-1]])
    count = np.diff(np.r_[start, n])
    return start, count, grams[named[start]], hashes.of(start, start + count + LENGTH - 1)


def _slices(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    data = np.frombuffer((text or "").encode(), np.uint8)
    for at in range(0, len(data) - LENGTH + 1, SLICE):
        yield at, data[at:at + SLICE + LENGTH - 1]


def _stretches_of(texts: DataFrame) -> DataFrame:
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for key, text in zip(batch["key"], batch["text"]):
                for at, data in _slices(text):
                    start, count, gram, whole = stretches(data)
                    parts.append((np.full(len(start), key), start + at, count, gram.view(np.int64), whole.view(np.int64)))
                if len(parts) >= 1000:
                    yield _frame(parts)
                    parts = []
            if parts:
                yield _frame(parts)

    return texts.mapInPandas(found, "key long, start long, count int, gram long, whole long")


def _frame(parts: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(dict(zip(("key", "start", "count", "gram", "whole"), map(np.concatenate, zip(*parts)))))


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one big-endian number; zeros follow the end."""
    padded = np.r_[data, np.zeros(8, np.uint8)].astype(np.uint64)
    value = np.zeros(len(data), np.uint64)
    for j in range(8):
        value = (value << np.uint64(8)) | padded[j:j + len(data)]
    return value


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Suffixes in order, by Larsson-Sadakane refinement.

    Groups that agree in their first h bytes are ordered by the groups of the
    suffixes h bytes on, which doubles h; groups of one are left alone.
    """
    keys = _words(data)
    order = np.argsort(keys)
    ranked = keys[order]
    new = np.r_[True, ranked[1:] != ranked[:-1]]
    rank = np.empty(len(data) + 1, np.int64)
    group = np.maximum.accumulate(np.where(new, np.arange(len(data)), 0))
    rank[order], rank[-1] = group, -1
    places, h = np.flatnonzero(~(new & np.r_[new[1:], True])), 8
    while len(places):
        suffixes = order[places]
        group, following = rank[suffixes], rank[np.minimum(suffixes + h, len(data))]
        by = np.argsort(group * (len(data) + 2) + following + 1)
        suffixes, group, following = suffixes[by], group[by], following[by]
        order[places] = suffixes
        new = np.r_[True, (group[1:] != group[:-1]) | (following[1:] != following[:-1])]
        rank[suffixes] = np.maximum.accumulate(np.where(new, places, 0))
        places, h = places[~(new & np.r_[new[1:], True])], 2 * h
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """Kasai's common prefix of each suffix in ``order`` with the one before it, up to ``depth`` bytes.

    From one position to the next the prefix shrinks by one byte at most. The
    text is walked in ``LANES`` stretches at once.
    """
    n = len(data)
    before = np.empty(n, np.int64)
    before[order[1:]], before[order[0]] = order[:-1], -1
    words, prefix = np.r_[_words(data), np.zeros(depth + 8, np.uint64)], np.zeros(n, np.int64)
    stride = -(-n // LANES)
    length = np.zeros(-(-n // stride), np.int64)
    for step in range(stride):
        at = np.arange(len(length)) * stride + step
        at = at[at < n]
        length = np.maximum(length[:len(at)] - 1, 0)
        other = before[at]
        length[other < 0] = 0
        open_ = np.flatnonzero((other >= 0) & (length < depth))
        while len(open_):
            unlike = words[at[open_] + length[open_]] ^ words[other[open_] + length[open_]]
            same = np.where(unlike == 0, 8, 7 - (np.frexp(unlike.astype(float))[1] - 1) // 8)
            # A number just below a power of two may round up to it: never claim a byte less than is there.
            same = np.where((unlike != 0) & (same < 7) & (unlike >> (np.uint64(8) * (7 - same).astype(np.uint64)) == 0), same + 1, same)
            length[open_] += same
            open_ = open_[(same == 8) & (length[open_] < depth)]
        prefix[at] = np.minimum(length, np.minimum(depth, n - np.maximum(at, other)))
    return prefix[order]


def _shard(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All strings of a shard's stretches: the text, where each begins, its stretch, and whether it repeats in the shard."""
    data = np.frombuffer(b"".join(rows["bytes"]), np.uint8)
    length = rows["bytes"].str.len().to_numpy()
    count = length - LENGTH + 1
    of = np.repeat(np.arange(len(rows)), count)
    place = np.arange(len(of)) + np.repeat(np.cumsum(length) - length - np.cumsum(count) + count, count)
    order = suffix_array(data)
    group = np.cumsum(common_prefixes(data, order) < LENGTH)
    times = np.zeros(len(data), np.int64)  # how often the string at a position occurs; 0 where a stretch has none
    times[place] = rows["times"].to_numpy()[of]
    total = np.bincount(group, times[order])
    repeated = np.zeros(len(data), bool)
    repeated[order] = total[group] > 1
    return data, place, of, repeated[place]


def _found(rows: pd.DataFrame, of: np.ndarray, repeated: np.ndarray) -> pd.DataFrame:
    """Runs of repeated strings within each stretch, by number of the first string and behind the last."""
    offset = np.arange(len(of)) - np.searchsorted(of, of)
    joined = repeated[1:] & repeated[:-1] & (of[1:] == of[:-1])  # a run ends where its stretch does
    first, last = np.flatnonzero(repeated & ~np.r_[False, joined]), np.flatnonzero(repeated & ~np.r_[joined, False])
    return pd.DataFrame({"gram": rows["gram"].to_numpy()[of[first]], "whole": rows["whole"].to_numpy()[of[first]],
                         "first": offset[first], "end": offset[last] + 1})


RUNS = "gram long, whole long, first int, end int"


def _within_shards(dealt: DataFrame) -> DataFrame:
    def repeats(rows: pd.DataFrame) -> pd.DataFrame:
        _, _, of, repeated = _shard(rows)
        return _found(rows, of, repeated)

    return dealt.groupBy("shard", "salt").applyInPandas(repeats, RUNS)


def _across_shards(split: DataFrame) -> DataFrame:
    """Strings of grams that fill several shards: each shard's sorted digests are searched in all shards' of their range."""
    def sorted_digests(rows: pd.DataFrame) -> pd.DataFrame:
        data, place, of, _ = _shard(rows)
        digests = np.concatenate([RollingHash(np.frombuffer(b, np.uint8)).of(np.arange(len(b) - LENGTH + 1), np.arange(LENGTH, len(b) + 1))
                                  for b in rows["bytes"]])
        order, offset = np.argsort(digests), np.arange(len(of)) - np.searchsorted(of, of)
        digests, of, offset = digests[order], of[order], offset[order]
        ranges = (digests >> np.uint64(32)).astype(np.int64) * int(rows["salts"].iloc[0]) >> 32
        starts = np.flatnonzero(np.r_[True, ranges[1:] != ranges[:-1]])
        cut = lambda x: [part.tobytes() for part in np.split(x, starts[1:])]
        return pd.DataFrame({"gram": rows["gram"].iloc[0], "range": ranges[starts], "digests": cut(digests), "offsets": cut(offset),
                             "wholes": cut(rows["whole"].to_numpy()[of])})

    def searched(runs: pd.DataFrame) -> pd.DataFrame:
        digests, offsets, wholes = (np.frombuffer(b"".join(runs[c]), np.int64) for c in ("digests", "offsets", "wholes"))
        everything = np.sort(digests)
        again = np.searchsorted(everything, digests, "right") - np.searchsorted(everything, digests, "left") > 1
        return pd.DataFrame({"gram": runs["gram"].iloc[0], "whole": wholes[again], "first": offsets[again], "end": offsets[again] + 1})

    return (split.groupBy("gram", "salt").applyInPandas(
                sorted_digests, "gram long, range long, digests binary, offsets binary, wholes binary")
            .groupBy("gram", "range").applyInPandas(searched, RUNS))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """key and spans (start, end) of bytes that a string of ``LENGTH`` bytes covers which starts elsewhere too."""
    every = stored(_stretches_of(texts), "stretches")
    shared = every.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    known = stored(every.join(shared, "gram"), "shared-stretches")
    # Equal stretches are sorted once and count as often as they occur.
    distinct = known.groupBy("gram", "whole").agg(F.count("*").alias("times"), F.min(F.struct("key", "start", "count")).alias("at"))
    wanted = distinct.groupBy("at.key").agg(F.collect_list(F.struct("gram", "whole", "times", "at.start", "at.count")).alias("wanted"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["gram", "whole", "times", "bytes"]
        for batch in batches:
            rows = []
            for text, wanted in zip(batch["text"], batch["wanted"]):
                data = text.encode()
                rows += [(w["gram"], w["whole"], w["times"], data[w["start"]:w["start"] + w["count"] + LENGTH - 1]) for w in wanted]
                if len(rows) > SHARD:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            yield pd.DataFrame(rows, columns=columns)

    pieces = stored(texts.dropDuplicates(["key"]).join(wanted, "key").select("text", "wanted")
                    .mapInPandas(cut, "gram long, whole long, times long, bytes binary"), "stretch-texts")
    shards = max(1, -(-pieces.count() // SHARD))
    large = pieces.groupBy("gram").agg(F.ceil(F.count("*") / SHARD).alias("salts")).where("salts > 1")
    dealt = (pieces.join(large, "gram", "left").withColumn("salt", F.coalesce(F.pmod("whole", "salts"), F.lit(0)))
             .withColumn("shard", F.when(F.col("salts").isNull(), F.pmod("gram", F.lit(shards))).otherwise(F.col("gram"))))
    runs = stored(_within_shards(dealt).unionAll(_across_shards(dealt.where("salts is not null"))), "repeats")
    return (known.join(runs, ["gram", "whole"])
            .groupBy("key").agg(F.sort_array(F.collect_set(F.struct(
                (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("end") + LENGTH - 1).alias("end")))).alias("spans")))


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Each document without its repeated bytes: doc_id, n_bytes, n_removed, n_spans, kept (binary).

    A byte goes if a string of 200 bytes that covers it also starts anywhere
    else, in the same text or another; strings are judged on the input, and every
    copy goes. Null and empty texts, and those under 200 bytes, have nothing to
    remove. Rows that repeat a doc_id and text are copies of each other.
    """
    texts = docs.select("doc_id", text_of(docs).alias("text")).withColumn("key", F.xxhash64("doc_id", "text"))

    def kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
                data, parts, at, n = text.encode(), [], 0, 0
                for span in spans if spans is not None else ():
                    if span["start"] > at or not n:
                        parts.append(data[at:span["start"]])
                        n += 1
                    at = max(at, span["end"])
                parts.append(data[at:])
                rest = b"".join(parts)
                rows.append((doc_id, len(data), len(data) - len(rest), n, rest))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (texts.join(repeated_spans(texts.select("key", "text")), "key", "left").select("doc_id", "text", "spans")
            .mapInPandas(kept, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"))


def documents_without_repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What repeated strings of 200 bytes take from every document, and a digest of what they leave."""
    return remove_repeated_bytes(documents(spark, sf_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
