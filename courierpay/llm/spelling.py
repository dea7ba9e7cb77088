"""Groups of spelling variants: words one edit apart, found by sorting rotations.

A word with an end mark can be turned so that any of its letters comes last.
All rotations that share everything but this last letter stand together once
sorted: the words there differ in that one letter, and the word that has nothing
in its place stands first among them. So one pass over the sorted rotations meets
every replacement, insertion and deletion, and no group is larger than the
alphabet.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import batched
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courierpay.llm.rows import documents, stored, text_of

RUN = re.compile("[A-Za-zÀ-ÿ]+")
END = "$"
SHORTEST, FEWEST = 5, 3
#: One distinct word of a document in so many loses a letter, as a typing slip would.
SLIP_EVERY = 97
#: Distinct words a task counts before it hands them on.
WORDS_HELD = 500_000
#: Letters of the longest part of a rotation that is written out.
LONG = 200
#: Checksums of longer parts are polynomials in BASE modulo PRIME.
PRIME, BASE = 2 ** 127 - 1, 2 ** 89 + 31


def slipped(name: bytes, word: str) -> str:
    """``word``, less one letter where the checksum of the document's name and the word says so."""
    h = crc32(word.encode(), crc32(name))
    if h % SLIP_EVERY:
        return word
    return word[:h % len(word)] + word[h % len(word) + 1:]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[str] = Counter()
    table = lambda: pd.DataFrame({"word": pd.Series(list(counts), dtype=object), "n": list(counts.values())})
    for batch in batches:
        for name, text in zip(batch["name"], batch["text"]):
            lowered = text.encode().lower().decode()  # of bytes, only A to Z change
            start = f"{name}:".encode()
            for run, n in Counter(RUN.findall(lowered)).items():
                word = slipped(start, run)
                if len(word) >= SHORTEST:
                    counts[word] += n
            if len(counts) >= WORDS_HELD:
                yield table()
                counts.clear()
    yield table()


def word_counts(docs: DataFrame) -> DataFrame:
    """Words of at least five letters with at least three occurrences in all texts: word, n.

    A slip drops a letter from about one in 97 of a document's distinct words.
    Null texts have no words; a missing doc_id counts as an empty name.
    """
    named = docs.select(F.coalesce(docs["doc_id"].cast("string"), F.lit("")).alias("name"), text_of(docs).alias("text"))
    return named.mapInPandas(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= FEWEST)


def numbered(words: DataFrame) -> DataFrame:
    """``words`` with ``id``, numbers that rise with the word in code-point order."""
    in_order = words.repartitionByRange("word").sortWithinPartitions("word")
    return stored(in_order.withColumn("id", F.monotonically_increasing_id()), "spelling-words")


def rotations(words: DataFrame) -> DataFrame:
    """Every rotation of every word: rest (without its last letter), last, id, n; last is empty for a rotation taken whole.

    ``first`` is false for a letter that is followed by its like: dropping either
    gives the same word, which counts once. A rest of over ``LONG`` letters is a
    checksum.
    """
    letter = lambda i: F.substring("word", i, 1)
    after = lambda i: F.substring("word", i + 1, F.char_length("word"))
    until = lambda i: F.substring("word", F.lit(1), i)
    without = F.transform(F.sequence(F.lit(1), F.char_length("word")), lambda i: F.struct(
        F.concat(after(i), F.lit(END), until(i - 1)).alias("rest"), letter(i).alias("last"), (letter(i) != letter(i + 1)).alias("first")))
    whole = F.transform(F.sequence(F.lit(0), F.char_length("word")), lambda i: F.struct(
        F.concat(after(i), F.lit(END), until(i)).alias("rest"), F.lit("").alias("last"), F.lit(True).alias("first")))
    is_long = F.char_length("word") > LONG
    short = words.where(~is_long).select("id", "n", F.explode(F.concat(without, whole)).alias("r")).select("id", "n", "r.*")
    return short.unionByName(words.where(is_long).mapInPandas(_long_rotations, "id long, n long, rest string, last string, first boolean"))


def _long_rotations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of :func:`rotations` in time linear in a word's length."""
    def rows(word: str) -> Iterator[tuple]:
        size, sums, powers = len(word), [0], [1]
        for c in word:
            sums.append((sums[-1] * BASE + ord(c)) % PRIME)
            powers.append(powers[-1] * BASE % PRIME)

        def rest(after: int, until: int) -> str:
            if size - after + until <= LONG:
                return word[after:] + END + word[:until]
            end = (sums[size] - sums[after] * powers[size - after]) * BASE + ord(END)
            return f"{(end * powers[until] + sums[until]) % PRIME:x}#{size - after + until}"

        for i, c in enumerate(word, 1):
            yield rest(i, i - 1), c, word[i:i + 1] != c
        for i in range(size + 1):
            yield rest(i, i), "", True

    for batch in batches:
        for row in batch.itertuples():
            for part in batched(rows(row.word), 100_000):
                table = pd.DataFrame(part, columns=["rest", "last", "first"], dtype=object)
                yield table.assign(id=row.id, n=row.n, first=table["first"].astype(bool))[["id", "n", "rest", "last", "first"]]


def neighbours(words: DataFrame) -> DataFrame:
    """For each word with others one edit away: id, n_near (how many), form (id of the commonest, of equals the first) and form_n.

    Each group of sorted rotations holds at most one word taken whole and one for
    each letter. A member's neighbours there are counted, not listed.
    """
    group = Window.partitionBy("rest")
    ranked = group.orderBy(F.desc("n"), "id")
    every = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    best = F.struct((-F.col("n")).alias("less"), "id")
    is_whole = F.col("last") == ""
    met = rotations(words).select(
        "id", "last", "first", F.row_number().over(ranked).alias("place"), F.first(best).over(every).alias("best"),
        F.nth_value(best, 2).over(every).alias("second"), F.count("*").over(every).alias("members"),
        F.count(F.when(is_whole, 1)).over(every).alias("whole"), F.count(F.when(~is_whole & F.col("first"), 1)).over(every).alias("letters"))
    replaced = F.col("members") - F.col("whole") - 1
    others = F.when(is_whole, F.col("letters")).otherwise(replaced + F.when(F.col("first"), F.col("whole")).otherwise(0))
    return (met.where("members > 1")
            .select("id", others.alias("others"), F.when(F.col("place") == 1, F.col("second")).otherwise(F.col("best")).alias("best"))
            .groupBy("id").agg(F.sum("others").alias("n_near"), F.min("best").alias("best"))
            .select("id", "n_near", F.col("best.id").alias("form"), (-F.col("best.less")).alias("form_n")))


def roots(forms: DataFrame) -> DataFrame:
    """For each word that has a form, the last one reached by going from form to form: id, root.

    Each form is at least twice as common as the word before it, so chains are
    short and have an end. Every round doubles the steps taken.
    """
    reached = stored(forms.select("id", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = reached.select(F.col("id").alias("root"), F.col("root").alias("next"))
        if reached.join(onward, "root", "left_semi").isEmpty():
            return reached
        reached = stored(reached.join(onward, "root", "left").select("id", F.coalesce("next", "root").alias("root")), "spelling-roots")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Words of all texts with their likely right spelling: word, form, root, n, n_near, form_n.

    Two words are near if one inserted, deleted or replaced letter turns one into
    the other. A word's form is its commonest near word (of equals the first in
    code-point order) if that is at least twice as common, else null. ``root`` is
    where the forms lead in the end, the word itself if it has none. See
    :func:`word_counts` for null values; an empty table gives no words. Other
    columns of ``docs`` have no effect.
    """
    words = numbered(word_counts(docs))
    common = F.col("form_n") >= 2 * F.col("n")
    met = stored(words.join(neighbours(words), "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("form")).alias("form"), F.when(common, F.col("form_n")).alias("form_n")), "spelling-forms")
    named = lambda name: words.select(F.col("id").alias(name), F.col("word").alias(f"{name}_word"))
    return (met.join(roots(met.where("form is not null")), "id", "left").join(named("form"), "form", "left").join(named("root"), "root", "left")
            .select("word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n"))


def document_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(documents(spark, sf_dir))
