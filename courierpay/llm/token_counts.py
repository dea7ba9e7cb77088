"""Greedy longest-match token counts in linear time, without building the tokens.

The vocabulary is a trie over bytes. Where a word leaves the trie, the failure
link of the node reached leads to the node that spells what greedy matching has
left over, and the node's count says how many tokens are complete by then. Each
byte is read once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from courierpay.llm.rows import documents

ROOT = 0


class LongestMatchCounter(dict):
    """Maps a word to its number of tokens; ``word`` stands after a space, as vocabularies of this kind spell it.

    Every single byte must be a token, so that each word can be split. Words
    are remembered up to ``memory`` of them; beyond, they are counted anew.
    """

    def __init__(self, vocabulary: Iterable[bytes], memory: int = 500_000):
        super().__init__()
        self.memory = memory
        self.step: dict[int, int] = {}  # node * 256 + byte: next node
        self.token = [False]
        order = []  # (node, parent, byte) by depth
        level = [(ROOT, sorted(set(vocabulary) - {b""}))]
        depth = 0
        while level:
            below = []
            for node, tokens in level:
                start = 0
                while start < len(tokens):
                    byte, end = tokens[start][depth], start
                    while end < len(tokens) and tokens[end][depth] == byte:
                        end += 1
                    child = len(self.token)
                    self.step[node * 256 + byte] = child
                    self.token.append(len(tokens[start]) == depth + 1)
                    order.append((child, node, byte))
                    longer = tokens[start + self.token[child]:end]
                    if longer:
                        below.append((child, longer))
                    start = end
            level, depth = below, depth + 1
        if any(byte not in self.step or not self.token[self.step[byte]] for byte in range(256)):
            raise ValueError("the vocabulary lacks a single byte")
        self.link, self.done = [ROOT] * len(self.token), [0] * len(self.token)
        for node, parent, byte in order:
            if self.token[node]:
                self.done[node] = 1
            else:
                self.done[node], self.link[node] = self._leave(parent, byte)

    def _leave(self, node: int, byte: int) -> tuple[int, int]:
        """Tokens completed until ``byte`` fits again, and the node it then leads to."""
        count, node = self.done[node], self.link[node]
        while node * 256 + byte not in self.step:
            count, node = count + self.done[node], self.link[node]
        return count, self.step[node * 256 + byte]

    def count(self, word: str) -> int:
        step, node, total = self.step, ROOT, 0
        for byte in b" " + word.encode("utf-8", "surrogatepass"):
            following = step.get(node * 256 + byte)
            if following is None:
                done, following = self._leave(node, byte)
                total += done
            node = following
        while node != ROOT:
            total, node = total + self.done[node], self.link[node]
        return total

    def __missing__(self, word: str) -> int:
        count = self.count(word)
        if len(self) < self.memory:
            self[word] = count
        return count


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def _counter(path: str) -> LongestMatchCounter:
    return LongestMatchCounter(read_ranks(path))


def count_tokens(docs: DataFrame, ranks_file: str) -> DataFrame:
    """doc_id, n_words and n_tokens of every document.

    Words are runs without white space; each is split greedily into the longest
    tokens of the vocabulary. Null and blank texts have no words and no tokens.
    Every row is counted, repeated ones and those without doc_id too.
    ``ranks_file`` must be readable on the executors.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lengths = _counter(ranks_file)
        for batch in batches:
            words = [text.split() if text else [] for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": [len(w) for w in words],
                                "n_tokens": [sum(map(lengths.__getitem__, w)) for w in words]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(counted, f"doc_id {kind}, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents for the 50k byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(documents(spark, sf_dir), os.path.join(folder, "byte_bpe_50k.tiktoken"))
