"""Byte-level BPE encoding and decoding, as recursive DuckDB queries within each partition.

Texts repeat most of their words, so each partition encodes its distinct words
once and strings the results together.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierpay.llm.rows import documents
from courierpay.llm.token_counts import read_ranks

#: The split pattern of the vocabulary: contractions, words, numbers, marks and white space.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: The pattern always splits between a word and the white space after it.
RUN = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
OTHER_SPACE = re.compile(r"[^\S \n]")
CHARACTERS = 2_000_000  # encoded at once
TOKENS = 500_000  # decoded at once
WORDS = 25_000  # contracted at once
MEMORY = 700_000  # words and runs remembered between batches
LONG = 200  # characters; a longer word is contracted in many places at a time

#: Contracts the leftmost pair of least rank in each word; ``following`` is the place of a token's right neighbour.
#: A word without a pair left is done.
ENCODE = """
WITH RECURSIVE contracted AS (
    SELECT word, pos, id, pos + 1 AS following, false AS done FROM pieces
  UNION ALL (
    WITH tokens AS MATERIALIZED (SELECT word, pos, id, following FROM contracted WHERE NOT done),
    pairs AS (
        SELECT l.word, m.merged * 4294967296 + l.pos AS pair, r.pos AS gone, r.following AS beyond
        FROM tokens l JOIN tokens r ON r.word = l.word AND r.pos = l.following
        JOIN merges m ON m.lower = l.id AND m.upper = r.id
    ),
    best AS MATERIALIZED (
        SELECT word, min(pair) AS pair, min_by(gone, pair) AS gone, min_by(beyond, pair) AS beyond FROM pairs GROUP BY word
    )
    SELECT t.word, t.pos, CASE WHEN t.pos = pair % 4294967296 THEN pair // 4294967296 ELSE id END AS id,
           CASE WHEN t.pos = pair % 4294967296 THEN beyond ELSE following END AS following, pair IS NULL AS done
    FROM tokens t LEFT JOIN best USING (word) WHERE pair IS NULL OR t.pos <> gone
  )
)
SELECT word, id FROM contracted WHERE done ORDER BY word, pos
"""

#: One step for long words, which stand in one line with a mark before each. A pair is contracted if no
#: pair of lower rank is near enough to take a part of it first: no token is longer than ``reach`` bytes. Of
#: overlapping pairs of one rank (in "aaaa") every other one goes, from the left, once all of them are free to.
CONTRACT = """
WITH following AS (SELECT pos, id, lead(id) OVER (ORDER BY pos) AS upper FROM line),
pairs AS (SELECT f.pos, f.id, m.merged FROM following f LEFT JOIN merges m ON m.lower = f.id AND m.upper = f.upper),
near AS (
    SELECT *, row_number() OVER (ORDER BY pos) AS place, merged IS DISTINCT FROM lag(merged) OVER (ORDER BY pos) AS opens,
           merged > min(merged) OVER (ORDER BY pos ROWS BETWEEN {reach} PRECEDING AND {reach} FOLLOWING) AS waits
    FROM pairs
),
runs AS (SELECT *, max(CASE WHEN opens THEN place END) OVER (ORDER BY pos) AS run FROM near),
waiting AS (SELECT DISTINCT run FROM runs WHERE waits),
chosen AS (
    SELECT pos, id, merged, merged IS NOT NULL AND (place - run) % 2 = 0 AND w.run IS NULL AS joined
    FROM runs LEFT JOIN waiting w USING (run)
)
SELECT pos, CASE WHEN joined THEN merged ELSE id END AS id
FROM (SELECT *, lag(joined, 1, false) OVER (ORDER BY pos) AS gone FROM chosen) WHERE NOT gone
"""

DECODE = """
SELECT p.word, string_agg(v.bytes, '' ORDER BY p.pos) AS bytes
FROM pieces p JOIN vocabulary v USING (id)
GROUP BY p.word
"""


def split(run: str) -> list[str]:
    """The matches of the pattern; letters alone, with or without a space before them, are one."""
    return [run] if run.removeprefix(" ").isalpha() else PATTERN.findall(run)


class Codec:
    """One vocabulary in an in-memory database, and the words met so far."""

    def __init__(self, ranks_file: str):
        ranks = read_ranks(ranks_file)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.base = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        splits = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items() for i in range(1, len(t))
                  if t[:i] in ranks and t[i:] in ranks]
        self._table("merges", pd.DataFrame(splits, columns=["lower", "upper", "merged"]))
        self.tokens = sorted(ranks, key=len, reverse=True)
        self._table("vocabulary", pd.DataFrame({"id": ranks.values(), "bytes": [t.hex() for t in ranks]}))
        self.known: dict[str, bytes] = {}  # token ids of words, and of runs of words

    def _table(self, name: str, rows: pd.DataFrame) -> None:
        self.base.register("given", rows)
        self.base.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.base.unregister("given")

    def _pieces(self, words: list[str]) -> None:
        """The table of each word's bytes, as ids by position."""
        encoded = [word.encode() for word in words]
        lengths = np.array([len(e) for e in encoded])
        flat = self.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
        self._table("pieces", pd.DataFrame({"word": np.repeat(np.arange(len(words)), lengths), "id": flat,
                                            "pos": np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)}))

    def _learn_words(self, words: list[str]) -> None:
        """Encode words by contracting their leftmost pair of least rank until none is left."""
        short = [w for w in words if len(w) <= LONG]
        for at in range(0, len(short), WORDS):
            part = short[at:at + WORDS]
            self._pieces(part)
            found = self.base.execute(ENCODE).fetchnumpy()
            ids = found["id"].astype("<u4").tobytes()
            ends = (4 * np.searchsorted(found["word"], np.arange(len(part) + 1))).tolist()
            self.known.update(zip(part, map(ids.__getitem__, map(slice, ends, ends[1:]))))
        long = [w for w in words if len(w) > LONG]
        self._learn_long_words([w for w in long if w.isascii()])
        self._learn_long_words([w for w in long if not w.isascii()])

    def _learn_long_words(self, words: list[str]) -> None:
        """The same for words with many pairs, step by step: a recursion would keep every step."""
        if not words:
            return
        encoded = [word.encode() for word in words]
        lengths, flat = np.array([len(e) for e in encoded]), b"".join(encoded)
        held = bytes(set(flat))
        reach = next(len(token) for token in self.tokens if not token.strip(held))  # the longest that these bytes can form
        starts = np.cumsum(lengths + 1) - lengths
        flat = self.byte_ids[np.frombuffer(flat, np.uint8)]
        places = np.arange(len(flat)) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
        ends = pd.DataFrame({"pos": starts - 1, "id": -1})  # a mark before each word, which joins with nothing
        self._table("line", pd.concat([ends, pd.DataFrame({"pos": places, "id": flat})]))
        step = CONTRACT.format(reach=reach)
        left, before = len(flat) + len(words), None
        while left != before:
            self.base.execute(f"CREATE OR REPLACE TABLE line AS {step}")
            before, left = left, self.base.execute("SELECT count(*) FROM line").fetchone()[0]
        ids = self.base.execute("SELECT id FROM line ORDER BY pos").fetchnumpy()["id"]
        parts = np.split(ids, np.flatnonzero(ids == -1))[1:]
        self.known.update((word, part[1:].astype("<u4").tobytes()) for word, part in zip(words, parts))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit integers."""
        if len(self.known) > MEMORY:
            self.known = {}
        runs = [PATTERN.findall(t) if OTHER_SPACE.search(t) else RUN.findall(t) for t in texts]
        new = {run: split(run) for run in set().union(*runs).difference(self.known)}
        self._learn_words(list(set().union(*new.values()).difference(self.known)))
        self.known.update((run, b"".join(map(self.known.__getitem__, words))) for run, words in new.items() if len(words) > 1)
        return [b"".join(map(self.known.__getitem__, r)) for r in runs]

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that the token ids of each text spell; a long text is put together in parts."""
        ids = np.frombuffer(b"".join(encoded), "<u4").astype(np.int64)
        texts = np.repeat(np.arange(len(encoded)), [len(e) // 4 for e in encoded])
        spelled: list[list[bytes]] = [[] for _ in encoded]
        for at in range(0, len(ids), TOKENS):
            part = slice(at, at + TOKENS)
            self._table("pieces", pd.DataFrame({"word": texts[part], "id": ids[part], "pos": np.arange(len(ids[part]))}))
            for text, digits in self.base.execute(DECODE).fetchall():
                spelled[text].append(bytes.fromhex(digits))
        return [b"".join(parts) for parts in spelled]


@lru_cache(maxsize=1)
def _codec(ranks_file: str) -> Codec:
    return Codec(ranks_file)


def _parts(batches: Iterator[pd.DataFrame], column: str) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, part in batch.groupby(batch[column].str.len().to_numpy().cumsum() // CHARACTERS):
            yield part


def encode(docs: DataFrame, ranks_file: str) -> DataFrame:
    """doc_id and ``ids``, the token ids of each text as little-endian unsigned 32-bit integers.

    Special tokens in a text are ordinary text; null and empty texts have no ids.
    Every row is encoded, repeated ones too. ``ranks_file`` must be readable on
    the executors.
    """
    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _parts(batches, "text"):
            yield pd.DataFrame({"doc_id": part["doc_id"], "ids": _codec(ranks_file).encode(list(part["text"]))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(encoded, f"doc_id {kind}, ids binary")


def decode(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``bytes``, the text in UTF-8; null ids decode to nothing."""
    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _parts(batches, "ids"):
            yield part.assign(bytes=_codec(ranks_file).decode(list(part["ids"])))

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("ids")).mapInPandas(
        decoded, f"doc_id {kind}, ids binary, bytes binary")


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return decode(encode(documents(spark, sf_dir), path), path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))
