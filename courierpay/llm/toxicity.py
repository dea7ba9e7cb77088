"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up words; the factors add what pairs of them mean together,
so an insult beside the mention of a group weighs more than both alone. The
model is fitted on a bounded sample of labelled documents and scores every text
whole.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierpay.llm.rows import documents, packed, unpacked

TERMS = re.compile(r"[^\W\d_]+")
BUCKETS = 1 << 18
STEM = 5
SAMPLE = 20_000


class TermBuckets(dict):
    """Maps a word to the buckets of itself and its stem (its first letters), of those in ``known`` if given."""

    def __init__(self, known: set[int] | None = None, memory: int = 400_000):
        super().__init__()
        self.known, self.memory = known, memory

    def __missing__(self, word: str) -> tuple[int, ...]:
        pair = tuple(zlib.crc32(term.encode("utf-8", "surrogatepass")) % BUCKETS for term in (word, f"^{word[:STEM]}"))
        if self.known is not None:
            pair = tuple(bucket for bucket in pair if bucket in self.known)
        if len(self) < self.memory:
            self[word] = pair
        return pair

    def of(self, text: str | None) -> np.ndarray:
        """The distinct buckets of a text's words, ascending."""
        words = set(TERMS.findall(text.lower())) if text else ()
        return np.array(sorted(set(chain.from_iterable(map(self.__getitem__, words)))), np.int32)


@dataclass
class FactorizationMachine:
    """A bias, and the weight and factors of each bucket in ``buckets`` (ascending); the others count for nothing."""

    bias: float
    buckets: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, terms: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Log odds and factor sums of ``n`` documents; ``terms`` are places in ``buckets``, ``rows`` says whose."""
        v = self.factors[terms]
        sums = np.stack([np.bincount(rows, column, n) for column in v.T], axis=1)
        squares = np.bincount(rows, (v * v).sum(axis=1), n)
        return self.bias + np.bincount(rows, self.weights[terms], n) + ((sums * sums).sum(axis=1) - squares) / 2, sums

    def scores(self, documents: list[np.ndarray]) -> np.ndarray:
        """The probability of label 1 for documents given as buckets of this model."""
        terms, rows = _flat(documents)
        return _odds(self.margins(np.searchsorted(self.buckets, terms), rows, len(documents))[0])


def _flat(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    rows = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    return np.concatenate([np.empty(0, np.int32), *documents]), rows


def _odds(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def telling_buckets(documents: list[np.ndarray], labels: np.ndarray, least: float = 4.0) -> np.ndarray:
    """Buckets whose share of documents differs between the labels by ``least`` standard errors.

    The many neutral words of a long text would otherwise add up to a verdict.
    """
    toxic, clean = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for terms, label in zip(documents, labels):
        (toxic if label else clean)[terms] += 1
    n1, n0 = labels.sum(), (1 - labels).sum()
    share = (toxic + clean + 1) / (n1 + n0 + 2)
    errors = np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0))
    return np.flatnonzero(np.abs(toxic / n1 - clean / n0) >= least * errors)


def fit(documents: list[np.ndarray], labels: np.ndarray, factors: int = 4, epochs: int = 30, batch: int = 128,
        rate: float = 0.1, decay: float = 1e-4, seed: int = 7) -> FactorizationMachine:
    """Adaptive gradient steps on the log loss, over the buckets that tell the labels apart.

    Labels of one class, or none at all, leave a constant: their mean, or 0.
    """
    rng = np.random.default_rng(seed)
    mean = float(np.clip(np.mean(labels), 1e-6, 1 - 1e-6)) if len(labels) else 1e-6
    buckets = telling_buckets(documents, labels) if len(set(labels)) == 2 else np.empty(0, np.int64)
    model = FactorizationMachine(np.log(mean / (1 - mean)), buckets, np.zeros(len(buckets)),
                                 rng.normal(0, 0.01, (len(buckets), factors)))
    if not len(buckets):
        return model
    telling = np.isin(np.arange(BUCKETS), buckets)
    documents = [np.searchsorted(buckets, terms[telling[terms]]) for terms in documents]
    past_w, past_v, past_b = np.full(len(buckets), 1e-4), np.full((len(buckets), factors), 1e-4), 1e-4
    for _ in range(epochs):
        order = rng.permutation(len(documents))
        for at in range(0, len(order), batch):
            part = order[at:at + batch]
            terms, rows = _flat([documents[i] for i in part])
            terms = terms.astype(np.int64)
            margin, sums = model.margins(terms, rows, len(part))
            error = (_odds(margin) - labels[part]) / len(part)
            slope = np.bincount(terms, error[rows], len(buckets)) + decay * model.weights
            pull = error[rows, None] * (sums[rows] - model.factors[terms])
            bend = np.stack([np.bincount(terms, column, len(buckets)) for column in pull.T], axis=1) + decay * model.factors
            past_w, past_v, past_b = past_w + slope ** 2, past_v + bend ** 2, past_b + error.sum() ** 2
            model.weights -= rate * slope / np.sqrt(past_w)
            model.factors -= rate / 4 * bend / np.sqrt(past_v)
            model.bias -= rate * error.sum() / past_b ** 0.5
    return model


def held_out(doc_id: Column) -> Column:
    """The fifth of documents that no model is fitted on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorizationMachine:
    """Fit on up to ``sample`` labelled documents, chosen by a hash of their id; held-out ones are never among them."""
    known = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def bucketed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets = TermBuckets()
        for batch in batches:
            yield pd.DataFrame({"terms": [buckets.of(text).tobytes() for text in batch["text"]], "toxic": batch["toxic"],
                                "doc_id": batch["doc_id"]})

    rows = (docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select(F.col("doc_id").cast("long"), "text", F.col("toxic").cast("int"))
            .mapInPandas(bucketed, "terms binary, toxic int, doc_id long")).toPandas().sort_values(["doc_id", "terms"])
    return fit([np.frombuffer(t, np.int32) for t in rows["terms"]], rows["toxic"].to_numpy(float))


def score(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is toxic.

    Null and empty texts score as the model's bias. Every row is scored by its
    text alone, repeated ones alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = shared.value
        buckets = TermBuckets(set(fitted.buckets.tolist()))
        for texts in batches:
            yield pd.Series(fitted.scores([buckets.of(text) for text in texts]), dtype=float)

    return unpacked(docs.select(packed(docs)), docs.columns, score=scored("row.text"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's score, its prediction, and whether it was held out of training."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
