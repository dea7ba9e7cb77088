"""Exact top-k vector search by distributed selection on score histograms.

Every query is scored against every vector, block by block. A first pass counts
each query's scores in a few wide bins; each further pass looks only into the bin
that holds the k-th highest score, until that score is known exactly. A last pass
keeps the scores above it and breaks ties by the smaller id. What moves between
machines is counts and results, never scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierpay.llm.rows import stored

BINS = 256
BLOCK = 1024
SCALE = 256
BROADCAST = 64 << 20  # bytes of query vectors that are sent to every executor


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and ``floor(scale * x)`` of each component; vectors with a null or non-finite component are left out."""
    values = F.transform("embedding", lambda x: x.cast("double"))
    sound = ~F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & sound)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform(values, lambda x: F.floor(x * scale).cast("double")).alias("v")))


def blocks(vectors: DataFrame, name: str, size: int = BLOCK) -> DataFrame:
    """Vectors gathered into rows of at most ``size``, of one dimension each, as ids and a packed matrix."""
    def gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, rows in batch.groupby(batch["v"].str.len()):
                for at in range(0, len(rows), size):
                    part = rows.iloc[at:at + size]
                    yield pd.DataFrame({"dim": [dim], f"{name}_ids": [part["vec_id"].to_numpy("<i8").tobytes()],
                                        f"{name}s": [np.stack(part["v"]).astype("<f8").tobytes()]})

    return vectors.mapInPandas(gathered, f"dim int, {name}_ids binary, {name}s binary")


def _scores(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and exact integer scores; a query's own row scores below all others."""
    queries, others = np.frombuffer(row.query_ids, "<i8"), np.frombuffer(row.other_ids, "<i8")
    scores = np.frombuffer(row.querys, "<f8").reshape(len(queries), -1) @ np.frombuffer(row.others, "<f8").reshape(len(others), -1).T
    scores[queries[:, None] == others[None, :]] = -np.inf
    return queries, others, scores


def _histograms(pairs: DataFrame) -> DataFrame:
    """Per query the scores in each bin of its range [low, low + BINS * width)."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[bytes, np.ndarray] = {}
        for batch in batches:
            for row in batch.itertuples():
                queries, _, scores = _scores(row)
                low, width = np.frombuffer(row.lows, "<f8"), np.frombuffer(row.widths, "<f8")
                bins = np.floor((scores - low[:, None]) / width[:, None])
                inside = (bins >= 0) & (bins < BINS)
                flat = (bins + np.arange(len(queries))[:, None] * BINS)[inside].astype(np.int64)
                counts = np.bincount(flat, minlength=len(queries) * BINS)
                held[row.query_ids] = held.get(row.query_ids, 0) + counts
                if len(held) >= 64:
                    yield _sparse(held)
                    held = {}
        if held:
            yield _sparse(held)

    return (pairs.mapInPandas(counted, "query_id long, bin int, n long")
            .groupBy("query_id", "bin").agg(F.sum("n").alias("n")))


def _sparse(held: dict[bytes, np.ndarray]) -> pd.DataFrame:
    parts = []
    for ids, counts in held.items():
        at = np.flatnonzero(counts)
        parts.append(pd.DataFrame({"query_id": np.frombuffer(ids, "<i8")[at // BINS], "bin": at % BINS, "n": counts[at]}))
    return pd.concat(parts)


def _query_blocks(vectors: DataFrame, ranges: DataFrame, size: int) -> DataFrame:
    """Query blocks with each query's range beside its vector."""
    def gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, rows in batch.groupby(batch["v"].str.len()):
                for at in range(0, len(rows), size):
                    part = rows.iloc[at:at + size]
                    yield pd.DataFrame({
                        "dim": [dim], "query_ids": [part["vec_id"].to_numpy("<i8").tobytes()],
                        "querys": [np.stack(part["v"]).astype("<f8").tobytes()],
                        **{f"{c}s": [part[c].to_numpy("<f8").tobytes()] for c in ("low", "width", "wanted")}})

    return vectors.join(ranges, "vec_id").mapInPandas(
        gathered, "dim int, query_ids binary, querys binary, lows binary, widths binary, wanteds binary")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, block: int = BLOCK, broadcast: int = BROADCAST) -> DataFrame:
    """The ``k`` highest integer inner products of each query with ``vectors``: query_id, rank, vec_id, score.

    Both inputs hold vec_id and v (see ``integer_vectors``). A query's own row is
    no candidate; vectors of another length are none either. Ties go to the
    smaller vec_id. A query with fewer candidates returns them all, one without
    any returns nothing. Rows that repeat a vec_id and vector are one vector.

    Queries of up to ``broadcast`` bytes go to every executor. More are dealt, with
    the vectors, into lanes: each lane holds all queries and a share of the vectors.
    """
    spark = vectors.sparkSession
    vectors, queries = vectors.distinct(), stored(queries.distinct(), "search-queries")
    candidates = stored(blocks(vectors, "other", block), "search-blocks")
    # All scores of queries with vectors no longer than the longest lie within +-bound.
    longest = lambda df: df.agg(F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))).first()[0] or 0.0
    bound = int((longest(queries) * longest(vectors)) ** 0.5) + 1
    width = 1
    while width * BINS <= 2 * bound:
        width *= BINS
    state = queries.select("vec_id", F.lit(float(-bound)).alias("low"), F.lit(float(width)).alias("width"),
                           F.lit(float(k)).alias("wanted"))

    lanes = spark.sparkContext.defaultParallelism
    few = (queries.agg(F.sum(F.size("v") * F.lit(8))).first()[0] or 0) <= broadcast

    def pairs(state: DataFrame) -> DataFrame:
        # Blocks of the query set against blocks of all vectors.
        asked = stored(_query_blocks(queries, state, block), "search-query-blocks")
        if few:
            return candidates.repartition(lanes).join(F.broadcast(asked), "dim")
        lane = F.pmod(F.xxhash64("other_ids"), F.lit(lanes))
        return (asked.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
                .join(candidates.withColumn("lane", lane).hint("shuffle_merge"), ["dim", "lane"]))

    while True:
        # The bin that holds the wanted-th highest score; the lowest one where there are fewer scores.
        above = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        counts = (_histograms(pairs(state)).withColumn("reached", F.sum("n").over(above))
                  .join(state.withColumnRenamed("vec_id", "query_id"), "query_id"))
        found = counts.groupBy("query_id").agg(
            F.coalesce(F.max(F.when(F.col("reached") >= F.col("wanted"), F.struct("bin", "reached", "n", "low", "width", "wanted"))),
                       F.min(F.struct("bin", "reached", "n", "low", "width", "wanted"))).alias("at"))
        state = stored(found.select(
            F.col("query_id").alias("vec_id"), (F.col("at.low") + F.col("at.bin") * F.col("at.width")).alias("low"),
            F.greatest(F.col("at.width") / BINS, F.lit(1.0)).alias("width"),
            F.greatest(F.col("at.wanted") - (F.col("at.reached") - F.col("at.n")), F.lit(1.0)).alias("wanted")), "search-ranges")
        if width == 1:
            break
        width //= BINS
    return _selected(pairs(state), k)


def _selected(pairs: DataFrame, k: int) -> DataFrame:
    """Scores above each query's k-th highest, and of those equal to it the smallest ids that are still wanted."""
    def chosen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                queries, others, scores = _scores(row)
                order = np.argsort(others, kind="stable")
                others, scores = others[order], scores[:, order]
                kth = np.frombuffer(row.lows, "<f8")[:, None]
                wanted = np.frombuffer(row.wanteds, "<f8")[:, None]
                tied = scores == kth
                q, v = np.nonzero((scores > kth) | tied & (np.cumsum(tied, axis=1) <= np.maximum(wanted, k)))
                yield pd.DataFrame({"query_id": queries[q], "vec_id": others[v], "score": scores[q, v].astype(np.int64)})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInPandas(chosen, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = integer_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))
