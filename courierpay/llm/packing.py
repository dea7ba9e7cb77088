"""Packing of documents into training sequences by best-two-fit."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierpay.llm.rows import documents, stored

CAPACITY = 2048
SHARD_PIECES = 50_000
WORD = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-`{-~]*)")  # letters, then ASCII marks but apostrophes


class ChunkIds(dict):
    """Maps a run of text without space or newline to its token ids, as bytes of 32-bit integers.

    The tokenizer drops white space and case and never joins text across white
    space or between letters and the marks after them, so a text's ids are those
    of its words and marks in order. Runs are remembered up to ``memory`` of them.
    """

    def __init__(self, path: str, memory: int = 500_000):
        super().__init__({"": b""})
        from tokenizers import Tokenizer

        self.tokenizer, self.memory = Tokenizer.from_file(path), memory
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()

    def __missing__(self, chunk: str) -> bytes:
        word = WORD.fullmatch(chunk)
        plain = chunk.lower() if "\u03a3" not in chunk else chunk  # capital sigma: its lower case depends on its place
        if word and (word[2] or plain != chunk):
            ids = self[plain[:len(word[1])]] + self[word[2]] if len(plain) == len(chunk) else self._whole(chunk)
        elif word and chunk.isascii():
            ids = np.array([token.id for token in self.tokenizer.model.tokenize(chunk)], "<u4").tobytes()
        else:
            ids = self._whole(chunk)
        if len(self) < self.memory:
            self[chunk] = ids
        return ids

    def _whole(self, chunk: str) -> bytes:
        return np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def _chunk_ids(path: str) -> ChunkIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ChunkIds(path)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Each document's ids and ``end_id``, cut every ``capacity`` tokens: doc_id, piece, start, length, ids_crc32."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunks = _chunk_ids(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = chunks.encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_two_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item; lengths lie between 1 and ``capacity``.

    A bin is filled greedily with the longest item that fits. Then its smallest
    item gives way to the two unpacked items that together fill the gap, widened
    by that item, most tightly, if they fill it better.
    """
    waiting = [[] for _ in range(capacity + 1)]
    for item in np.argsort(lengths, kind="stable")[::-1]:
        waiting[lengths[item]].append(item)
    count = np.array([len(w) for w in waiting])
    sizes = np.arange(capacity + 1)
    longest = np.maximum.accumulate(np.where(count > 0, sizes, 0))  # longest waiting length up to each size
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)

    def change(length: int, by: int) -> None:
        nonlocal longest
        count[length] += by
        if count[length] == max(by, 0):  # the length appeared or ran out
            longest = np.maximum.accumulate(np.where(count > 0, sizes, 0))

    left, number = len(lengths), 0
    while left:
        held, gap = [], capacity
        while gap and (length := int(longest[gap])):
            held.append(length)
            gap -= length
            change(length, -1)
        if gap and len(held) > 1:
            smallest = held[-1]
            room = gap + smallest
            first = sizes[1:room // 2 + 1][count[1:room // 2 + 1] > 0]
            second = longest[room - first]
            second = np.where((second == first) & (count[first] < 2), longest[first - 1], second)
            total = np.where(second > 0, first + second, 0)
            if len(total) and total.max() > smallest:
                best = int(total.argmax())
                held[-1:] = [int(second[best]), int(first[best])]
                change(smallest, 1)
                change(held[-1], -1)
                change(held[-2], -1)
        at = 0
        for length in held:
            item = waiting[length].pop()
            bins[item], offsets[item] = number, at
            at += length
        left, number = left - len(held), number + 1
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = CAPACITY, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """``pieces`` with sequence_id and offset: no sequence holds over ``capacity`` tokens.

    Pieces are dealt evenly into shards of about ``shard_pieces``, packed each by
    itself, so that a task's work is bounded at any size; a shard leaves at most
    a few sequences part empty. Pieces of full length are sequences of their own.
    ``pieces`` must be stored: a lost task has to find its rows in the same order.
    """
    shards = max(1, math.ceil(pieces.count() / shard_pieces))

    def packed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        bins, rows["offset"] = best_two_fit(rows["length"].to_numpy(), capacity)
        rows["sequence_id"] = bins * shards + key[0]
        return rows.drop(columns="shard")

    # By place in the stored rows, so that rows repeated many times spread over all shards too.
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)))
    return dealt.groupBy("shard").applyInPandas(
        packed, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema) + ", offset long, sequence_id long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack the token ids of ``docs`` into sequences: one row per piece of a document.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset. Each
    document ends with id 0; null and empty texts are that id alone. Only longer
    documents are cut. Repeated rows are packed each; without rows there are no
    sequences. ``tokenizer_file`` must be readable on the executors.
    """
    return pack(stored(token_pieces(docs, tokenizer_file, capacity), "token-pieces"), capacity)


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(documents(spark, sf_dir), os.path.join(folder, "word_bpe_49k.json"))
