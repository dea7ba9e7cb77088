"""Near-duplicate groups by weighted MinHash signatures over five-word shingles.

A text is the multiset of its shingles. Each shingle runs Poisson processes over
its discretised weight; the earliest points in each of the signature's slots are
the same for two texts as often as their multisets overlap. Texts that agree in a
band of slots are candidates, and candidates are verified on the exact overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from courierpay.llm.components import connected
from courierpay.llm.rows import documents, stored

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 21, 6
SLOTS = BANDS * ROWS
MARGIN = 0.12  # by which short signatures may understate an overlap
BLOCK = 500  # texts of a block; two blocks are compared at once
LONG = 8_000  # shingles, for each of which a text counts as one more in its block
CHUNK = 300_000  # words worked on at once
ODD = [np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * ODD[1]
    x = (x ^ (x >> np.uint64(27))) * ODD[2]
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    def __init__(self, memory: int = 400_000):
        super().__init__()
        self.memory = memory

    def __missing__(self, word: str) -> int:
        value = xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        if len(self) < self.memory:
            self[word] = value
        return value


def shingles(texts: list[str | None], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text number (ascending), hash, count.

    Case and white space don't matter. A text under five words is one shingle.
    """
    rows = []
    for text in texts:
        words = list(map(hashes.__getitem__, text.lower().split())) if text else []
        rows.append(np.array(words + [0] * (WORDS - len(words)), np.uint64))
    lengths = np.array([len(r) for r in rows])
    flat, row = np.concatenate(rows), np.repeat(np.arange(len(rows)), lengths)
    last = len(flat) - WORDS + 1
    starts = np.flatnonzero(row[:last] == row[WORDS - 1:])
    values = np.zeros(last, np.uint64)
    for j in range(WORDS):
        values = mixed(values * ODD[0] + flat[j:last + j])
    values, row = values[starts], row[starts]
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    first = np.flatnonzero(np.r_[True, (values[1:] != values[:-1]) | (row[1:] != row[:-1])])
    return row[first], values[first], np.diff(np.r_[first, len(values)])


def occurrences(row: np.ndarray, values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each occurrence of a shingle as an item of its own, so that multisets overlap as sets do."""
    number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(row, counts), mixed(np.repeat(values, counts) + number.astype(np.uint64) * ODD[3])


def signatures(row: np.ndarray, values: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """BagMinHash signatures of ``n`` texts: the earliest point in each slot.

    A weight w is the stretch [0, w). It is covered by a hierarchy of intervals
    [0, 1), [1, 2), [2, 4), [4, 8) and so on, each with a Poisson process of its
    length as rate; points of the last interval beyond w don't count. A process
    ends once its next point is later than all slots of its text.
    """
    levels = np.ceil(np.log2(counts)).astype(np.int64) + 1
    row, weight, of = np.repeat(row, levels), np.repeat(counts, levels), np.repeat(values, levels)
    level = np.arange(len(row)) - np.repeat(np.cumsum(levels) - levels, levels)
    start = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    length = np.maximum(start, 1.0)
    seed = mixed(of + level.astype(np.uint64) * ODD[4])
    time = np.zeros(len(row))
    slots = np.full(n * SLOTS, np.inf)
    latest = np.full(n, np.inf)
    while len(row):
        seed = mixed(seed + ODD[0])
        time = time - np.log(((seed >> np.uint64(11)).astype(float) + 1) / 2.0 ** 53) / length
        live = time < latest[row]
        row, weight, start, length, seed, time = (x[live] for x in (row, weight, start, length, seed, time))
        place = mixed(seed ^ ODD[3])
        counted = start + length * ((place >> np.uint64(32)).astype(float) / 2.0 ** 32) < weight
        slot = row * SLOTS + ((place & np.uint64(0xFFFFFFFF)) % np.uint64(SLOTS)).astype(np.int64)
        np.minimum.at(slots, slot[counted], time[counted])
        open_rows = np.unique(row)
        latest[open_rows] = slots.reshape(n, SLOTS)[open_rows].max(axis=1)
    return slots.reshape(n, SLOTS)


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows in runs of about ``CHUNK`` words, by their length."""
    for batch in batches:
        size = batch["text"].str.len().fillna(0).to_numpy().cumsum() // (CHUNK * 6)
        for _, part in batch.groupby(size):
            yield part


def sign(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, ``content`` (equal for equal multisets), bands, a short signature, and ``size`` in shingles."""
    def signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for part in _chunks(batches):
            row, values, counts = shingles(list(part["text"]), hashes)
            of, items = occurrences(row, values, counts)
            ends = np.searchsorted(of, np.arange(len(part)))
            slots = signatures(row, values, counts, len(part)).view(np.uint64)
            bands = np.zeros((len(part), BANDS), np.uint64)
            for j in range(ROWS):
                bands = mixed(bands * ODD[0] + slots[:, j::ROWS])
            yield pd.DataFrame({"doc_id": part["doc_id"], "content": np.add.reduceat(items, ends).view(np.int64),
                                "size": np.diff(np.r_[ends, len(items)]), "bands": list(bands.view(np.int64)),
                                "brief": [s.tobytes() for s in (mixed(slots) >> np.uint64(56)).astype(np.uint8)]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        signed, "doc_id long, content long, size long, bands array<long>, brief binary")


def _items(docs: DataFrame) -> DataFrame:
    """The shingle occurrences of each document, with its content hash."""
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for part in _chunks(batches):
            row, items = occurrences(*shingles(list(part["text"]), hashes))
            ends = np.searchsorted(row, np.arange(len(part)))
            yield pd.DataFrame({"content": np.add.reduceat(items, ends).view(np.int64),
                                "items": np.split((items >> np.uint64(32)).astype(np.uint32).view(np.int32), ends[1:])})

    return docs.select("text").mapInPandas(listed, "content long, items array<int>")


def _verified(pairs: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """``pairs`` (a, b) with ``alike``: whether the exact multiset overlap reaches ``similarity``."""
    both = (pairs.select("a", "b").distinct()
            .join(items.select(F.col("content").alias("a"), F.col("items").alias("x")), "a")
            .join(items.select(F.col("content").alias("b"), F.col("items").alias("y")), "b"))
    shared = F.size(F.array_intersect("x", "y"))
    return both.select("a", "b", (shared >= similarity * (F.size("x") + F.size("y") - shared)).alias("alike"))


def _block_pairs(members: DataFrame) -> DataFrame:
    """``members`` (band, hash, content, label, size) of buckets with several labels, once for each pair of blocks to compare.

    ``block`` is a text's own block, ``left`` and ``right`` are the pair. Texts of a
    large bucket's commonest label have blocks of their own, which are not compared
    with each other: a few strangers in a crowd of copies cost in proportion to it.
    """
    weight = F.sum(F.ceil(F.col("size") / LONG)).alias("n")
    buckets = (members.groupBy("band", "hash", "label").agg(weight).groupBy("band", "hash")
               .agg(F.sum("n").alias("all"), F.max(F.struct("n", "label")).alias("main"), F.count("*").alias("labels")).where("labels > 1"))
    large = F.col("all") > BLOCK
    others = F.when(large, F.ceil((F.col("all") - F.col("main.n")) / BLOCK)).otherwise(1)
    buckets = buckets.select("band", "hash", F.when(large, F.col("main.label")).alias("main"), others.alias("others"),
                             F.when(large, F.ceil(F.col("main.n") / BLOCK)).otherwise(0).alias("mains"))
    number, in_main = F.xxhash64("content"), F.col("label").eqNullSafe(F.col("main"))
    block = F.when(in_main, F.col("others") + F.pmod(number, F.greatest("mains", F.lit(1)))).otherwise(F.pmod(number, "others"))
    met = F.sequence(F.lit(0).cast("long"), F.when(in_main, F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1)
    return (members.join(buckets, ["band", "hash"]).select("band", "hash", "content", "label", block.alias("block"), F.explode(met).alias("met"))
            .select("band", "hash", "content", "label", "block", F.least("block", "met").alias("left"), F.greatest("block", "met").alias("right")))


def _linked_in_blocks(members: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between texts with different labels in each pair of blocks, as chains and not as all pairs.

    Short signatures choose the pairs; only an exact overlap of ``similarity`` links
    them, so that a pair is passed over only where true links join it already.
    """
    def linked(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["block", "content"])
        ids, brief = rows["content"].to_numpy(), np.stack([np.frombuffer(b, np.uint8) for b in rows["brief"]])
        items, group, links = list(rows["items"]), np.unique(rows["label"], return_inverse=True)[1], []
        codes = np.unique(np.concatenate(items), return_inverse=True)[1]
        items = np.split(codes, np.cumsum([len(x) for x in items])[:-1])
        held = np.zeros(codes.max() + 1, bool)
        within, left = key[2] == key[3], int((rows["block"] == key[2]).sum())
        for i in range(0 if within else left, len(ids)):
            end = i if within else left
            close = np.flatnonzero((brief[:end] == brief[i]).mean(axis=1) >= similarity - MARGIN)
            held[items[i]] = True
            for j in close:
                if group[i] != group[j]:
                    shared = np.count_nonzero(held[items[j]])
                    if shared >= similarity * (len(items[i]) + len(items[j]) - shared):
                        group[group == group[i]] = group[j]
                        links.append((ids[j], ids[i]))
            held[items[i]] = False
        return pd.DataFrame(links, columns=["a", "b"])

    return members.groupBy("band", "hash", "left", "right").applyInPandas(linked, "a long, b long")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, class_id (the smallest doc_id of its class) and class_size.

    Two texts are linked when the multisets of their five-word shingles overlap by
    ``similarity`` (shared occurrences over all); classes are what links connect.
    In each band bucket every text is compared with the bucket's first, then with
    the others, except those that links join to it already. Large buckets are split
    into blocks, and each pair of blocks is compared: no bucket is cut short. Equal
    texts are compared once. A text under five words matches its equals only, null
    and blank texts each other. Rows that
    repeat a doc_id count each; rows without doc_id join equal texts only.
    """
    signed = stored(sign(docs), "signatures")
    texts = stored(signed.groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"),
                                                 F.first("brief").alias("brief"), F.first("size").alias("size")), "distinct-texts")
    members = texts.select("content", "size", F.posexplode("bands").alias("band", "hash"))
    firsts = stored(members.groupBy("band", "hash").agg(F.min("content").alias("a"), F.max("content").alias("last"))
                    .where("a != last").drop("last"), "band-buckets")
    candidates = stored(members.join(firsts, ["band", "hash"]).where("content != a")
                        .select("band", "hash", "a", F.col("content").alias("b"), "size"), "candidates")
    wanted = candidates.select(F.explode(F.array("a", "b")).alias("content")).distinct().join(texts, "content").select("doc_id")
    items = stored(_items(docs.join(wanted, "doc_id", "left_semi")).dropDuplicates(["content"]), "shingles")
    checked = stored(_verified(candidates, items, similarity), "checked-pairs")
    labels = connected(checked.where("alike").select("a", "b"))
    # Links to the first don't tell which others are alike: compare those that no links join yet.
    rest = (candidates.select("band", "hash", F.col("b").alias("content"), "size").join(labels.withColumnRenamed("node", "content"), "content", "left")
            .withColumn("label", F.coalesce("label", "content")))
    rest = _block_pairs(stored(rest, "labelled-candidates")).join(texts.select("content", "brief"), "content").join(items, "content")
    links = labels.select(F.col("node").alias("a"), F.col("label").alias("b")).unionByName(_linked_in_blocks(rest, similarity))
    labels = connected(links)
    classed = signed.select("doc_id", "content").join(labels, signed["content"] == labels["node"], "left").select(
        "doc_id", F.coalesce("label", "content").alias("label"))
    sizes = classed.groupBy("label").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return classed.join(sizes, "label").select("doc_id", "class_id", "class_size")


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(documents(spark, sf_dir))
