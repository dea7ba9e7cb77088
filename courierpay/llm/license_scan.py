"""License notices in texts, by fixed phrases and by an exact set-similarity join with known notices.

Texts are cut into overlapping blocks of words. A block matches a notice if it
holds at least ``CONTAINMENT`` of the notice's distinct words, in any order. The
join finds every such pair without comparing all: words are ordered from the
rarest in the corpus to the commonest, and a block and a notice that share enough
words must share one near the front of both.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courierpay.llm.rows import documents, stored, text_of

#: Phrases that name a license wherever their words stand in a row.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Usual notices of well-known licenses.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
     with the License. You may obtain a copy of the License at"""),
    ("apache-2.0", """Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
     "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
     following conditions are met"""),
    ("bsd", "Licensed under the BSD License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution International License"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial International License"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike International License"),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License
     as published by the Free Software Foundation"""),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
     provided that the above copyright notice and this permission notice appear in all copies."""),
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
     files (the "Software"), to deal in the Software without restriction"""),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]
#: Share of a notice's distinct words that a block must hold. Short notices differ in one word, so they need all of theirs.
CONTAINMENT = 0.95
#: Texts are cut into blocks together until they have so many bytes.
BYTES_AT_ONCE = 8 << 20

#: Lower-cases A to Z and turns every other ASCII character but digits and letters into a space.
WORD_BYTES = bytes(c if c >= 128 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


def block_size(words: int) -> int:
    """Words of the blocks for a notice of so many words; blocks start every half block, so any such passage lies in one."""
    return 1 << (2 * words - 1).bit_length()


class Vocabulary:
    """Numbers for the words of phrases and notices; ``sets`` has a notice's label, block size and numbers."""

    def __init__(self, phrases: dict[str, str], notices: list[tuple[str, str]]):
        self.number: dict[bytes, int] = {}
        numbers = lambda text: [self.number.setdefault(w, len(self.number)) for w in words_of(text)]
        self.phrases = [(label, numbers(phrase)) for phrase, label in phrases.items()]
        split = [(label, numbers(notice)) for label, notice in notices]
        self.sets = [(label, block_size(len(found)), set(found)) for label, found in split]


def needed(words: int, containment: float) -> int:
    """How many of so many distinct words make up the given share."""
    return max(1, ceil(words * containment - 1e-9))


def _scan(vocabulary: Vocabulary, containment: float):
    """A function over Arrow batches (doc_id, text): words, phrases and the blocks with enough known words for any notice."""
    least = least_needed(vocabulary, containment)
    total = len(vocabulary.number)
    known = {size: np.zeros(total, bool) for size in least}
    for _, size, found in vocabulary.sets:
        known[size][list(found)] = True

    def blocks(numbers: np.ndarray, text_of_word: np.ndarray, place: np.ndarray, size: int) -> Iterator[tuple[int, int, list[int]]]:
        """Text, start and distinct known words of the blocks that hold enough of them."""
        at = np.flatnonzero((numbers >= 0) & known[size][numbers])
        if not len(at):
            return
        half = size // 2
        last = place.max() // half + 2  # blocks of a text, with room for one before the first
        block = text_of_word[at] * last + place[at] // half + 1
        block, number = np.divmod(np.unique(np.r_[block, block - 1] * total + np.r_[numbers[at], numbers[at]]), total)
        starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
        ends = np.r_[starts[1:], len(block)]
        enough = (ends - starts >= least[size]) & (block[starts] % last > 0)
        for start, end in zip(starts[enough].tolist(), ends[enough].tolist()):
            text, n = divmod(int(block[start]), int(last))
            yield text, (n - 1) * half, number[start:end].tolist()

    def rows_of(ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
        words = [words_of(t) for t in texts]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        get = vocabulary.number.get
        numbers = np.fromiter((get(w, -1) for text in words for w in text), np.int64, counts.sum())
        text_of_word = np.repeat(np.arange(len(texts)), counts)
        place = np.arange(len(numbers)) - np.repeat(np.cumsum(counts) - counts, counts)
        phrases, found = [[] for _ in texts], [[] for _ in texts]
        for label, phrase in vocabulary.phrases:
            last = len(numbers) - len(phrase) + 1
            if last > 0:
                same_text = text_of_word[:last] == text_of_word[len(phrase) - 1:]
                for i in np.flatnonzero(np.logical_and.reduce([same_text, *(numbers[i:last + i] == w for i, w in enumerate(phrase))])):
                    phrases[text_of_word[i]].append({"label": label, "start": int(place[i])})
        for size in least:
            for text, start, held in blocks(numbers, text_of_word, place, size):
                found[text].append({"size": size, "start": start, "words": held})
        return pa.RecordBatch.from_arrays([ids, pa.array(counts), pa.array(phrases, PLACES), pa.array(found, BLOCKS)],
                                          ["doc_id", "n_words", "phrases", "blocks"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, start = [], 0
            held = 0
            for i, text in enumerate(batch["text"]):
                texts.append(text.as_py())
                held += len(texts[-1])
                if held >= BYTES_AT_ONCE or i + 1 == len(batch):
                    yield rows_of(batch["doc_id"].slice(start, len(texts)), texts)
                    texts, start, held = [], i + 1, 0

    return scan


PLACES = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))
BLOCKS = pa.list_(pa.struct([("size", pa.int64()), ("start", pa.int64()), ("words", pa.list_(pa.int64()))]))
SCANNED = "n_words long, phrases array<struct<label string, start long>>, blocks array<struct<size long, start long, words array<long>>>"


def least_needed(vocabulary: Vocabulary, containment: float) -> dict[int, int]:
    """For each block size, the fewest known words with which a block can match a notice."""
    least: dict[int, int] = {}
    for _, size, found in vocabulary.sets:
        least[size] = min(least.get(size, len(found)), needed(len(found), containment))
    return least


def matching_blocks(scanned: DataFrame, vocabulary: Vocabulary, containment: float) -> DataFrame:
    """Every block that meets the threshold for a notice: row, start, size, label, containment.

    A block and a notice that share ``need`` words have a common word among the
    first (size - need + 1) of each, and from the first such word on enough words
    are left in both. Only pairs that pass both filters are compared in full.
    """
    spark = scanned.sparkSession
    blocks = scanned.select("row", F.explode("blocks").alias("b")).select("row", "b.*")
    # One count for each word of the notices, whatever the size of the corpus.
    counts = {r.word: r["count"] for r in blocks.select(F.explode("words").alias("word")).groupBy("word").count().collect()}
    order = sorted(range(len(vocabulary.number)), key=lambda w: (counts.get(w, 0), w))
    rank = {word: i for i, word in enumerate(order)}
    firsts = []
    for label, size, found in vocabulary.sets:
        ranks, need = sorted(rank[w] for w in found), needed(len(found), containment)
        firsts += [(size, word, i, label, ranks, need) for i, word in enumerate(ranks[:len(ranks) - need + 1])]
    notices = spark.createDataFrame(firsts, "size long, word int, notice_place int, label string, notice array<int>, need int")
    ranks = F.array(*(F.lit(rank[w]) for w in range(len(rank))))
    least = F.create_map(*(F.lit(x) for pair in least_needed(vocabulary, containment).items() for x in pair))
    ordered = blocks.select("row", "start", "size", F.array_sort(F.transform("words", lambda w: F.get(ranks, w.cast("int")))).alias("words"))
    fronts = ordered.select("*", F.posexplode(F.slice("words", F.lit(1), F.size("words") - F.element_at(least, F.col("size").cast("int")) + 1)).alias("place", "word"))
    left = F.least(F.size("notice") - F.col("notice_place"), F.size("words") - F.col("place"))
    shared = F.size(F.array_intersect("words", "notice"))
    return (fronts.join(F.broadcast(notices), ["size", "word"]).where(left >= F.col("need"))
            .where(shared >= F.col("need"))
            .select("row", "start", "size", "label", (shared / F.size("notice")).alias("containment")).distinct())


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
                  containment: float = CONTAINMENT) -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``n_base`` counts the places of ``phrases`` and ``first_word`` and ``last_word``
    are the smallest and largest of them (null without any). ``labels`` adds those
    of the notices found. ``score`` is 1 for a phrase, else the greatest share of a
    notice that a block holds, 0 below the threshold. Words are runs of digits, a to
    z in either case, and all characters beyond ASCII. Null counts as an empty text;
    repeated rows have a row each; other columns of ``docs`` are not carried.
    """
    vocabulary = Vocabulary(phrases, notices)
    texts = docs.select("doc_id", text_of(docs).alias("text"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {SCANNED}"
    scanned = stored(texts.mapInArrow(_scan(vocabulary, containment), schema).withColumn("row", F.monotonically_increasing_id()), "license-blocks")
    found = (matching_blocks(scanned, vocabulary, containment).groupBy("row")
             .agg(F.collect_set("label").alias("found"), F.max("containment").alias("containment")))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    base, start = F.col("phrases.label"), F.col("phrases.start")
    more = F.coalesce("found", F.array().cast("array<string>"))
    return scanned.join(found, "row", "left").select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(start).alias("first_word"), F.array_max(start).alias("last_word"),
        listed(base).alias("base_labels"), listed(F.concat(base, more)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and notices in all documents."""
    return scan_licenses(documents(spark, sf_dir))
