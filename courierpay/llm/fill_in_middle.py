"""Fill-in-the-middle examples: a text cut at two line ends, with its middle moved to the back.

Where the cuts lie follows from the document's number alone, so every run gives
the same examples. The lines of a text stand in an indexable skip list: each link
carries how many lines and how many code points it passes over, so a descent to a
line's rank adds up the place of the cut in the text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from courierpay.llm.rows import documents, text_of

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: A node stands in the next lane about once in 2 ** LANE_BITS.
LANE_BITS = 2


class LineList:
    """An indexable skip list over lines of the given widths in code points.

    ``lanes[0]`` links every line to the next. Each lane above keeps the first
    node and about a quarter of the others; its links carry the lines and code
    points of all links they pass over. Which nodes rise follows from a
    multiplicative hash of their number, which spaces them evenly.
    """

    def __init__(self, widths: np.ndarray):
        self.lines = len(widths)
        node = np.arange(len(widths), dtype=np.uint64)
        units, points = np.ones(len(widths), np.int64), np.asarray(widths, np.int64)
        self.lanes = [(units, points, None)]
        while len(node) > 2 ** LANE_BITS:
            height = LANE_BITS * len(self.lanes)
            rises = (node * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - height) == 0
            below = np.flatnonzero(rises)  # node 0 always rises
            units, points, node = np.add.reduceat(units, below), np.add.reduceat(points, below), node[below]
            self.lanes.append((units, points, below))

    def code_points_before(self, rank: int) -> int:
        """Code points of the first ``rank`` lines."""
        at, lines, total = 0, 0, 0
        for units, points, below in reversed(self.lanes):
            while at < len(units) and lines + units[at] <= rank:
                lines, total, at = lines + int(units[at]), total + int(points[at]), at + 1
            if lines == rank:
                break
            at = int(below[at])
        return total


def line_widths(text: str) -> np.ndarray:
    """Code points of each line with its line feed; nothing follows the last line feed."""
    widths = np.fromiter(map(len, text.split("\n")), np.int64) + 1
    widths[-1] -= 1
    return widths if widths[-1] else widths[:-1]


CUTS = StructType([StructField(name, LongType()) for name in ("lines", "prefix_chars", "middle_chars")])


@F.pandas_udf(CUTS)
def cut_places(text: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
    """Lines of each text, and the code points before and between its cuts after ``first`` and ``second`` modulo lines + 1."""
    rows = []
    for t, a, b in zip(text, first, second):
        lines = LineList(line_widths(t))
        start, end = (lines.code_points_before(rank) for rank in sorted((int(a) % (lines.lines + 1), int(b) % (lines.lines + 1))))
        rows.append((lines.lines, start, end - start))
    return pd.DataFrame(rows, columns=CUTS.names)


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """One row per document: doc_id, n (lines), form, prefix_chars, middle_chars, output.

    ``percent`` of the texts are rearranged, and of these ``suffix_first_percent``
    begin with their suffix (form ``spm``; else ``psm``). The others keep their
    text (form ``plain``, no cuts), as do empty texts and those that hold a
    marker. Null counts as an empty text, a missing doc_id as an empty number.
    Repeated rows give equal examples; other columns of ``docs`` are not carried.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs["doc_id"].cast("string"), F.lit(""))), 256)
    draws = {f"draw{i}": F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)}
    rows = docs.select("doc_id", text_of(docs).alias("text"), digest.alias("digest")).withColumns(draws)
    text = F.col("text")
    plain = (text == "") | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE) | (F.col("draw2") % 100 >= percent)
    form = F.when(plain, "plain").when(F.col("draw3") % 100 < suffix_first_percent, "spm").otherwise("psm")
    cut = rows.select("doc_id", "text", form.alias("form"), cut_places("text", "draw0", "draw1").alias("cut")).select("doc_id", "text", "form", "cut.*")
    end = F.col("prefix_chars") + F.col("middle_chars")
    part = lambda start, length: F.substring(text, (start + 1).cast("int"), length.cast("int"))
    prefix = F.concat(F.lit(PREFIX), part(F.lit(0), F.col("prefix_chars")))
    suffix = F.concat(F.lit(SUFFIX), part(end, F.char_length(text)))
    middle = F.concat(F.lit(MIDDLE), part(F.col("prefix_chars"), F.col("middle_chars")))
    output = (F.when(F.col("form") == "plain", text).when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
              .otherwise(F.concat(prefix, suffix, middle)))
    unless_plain = lambda name: F.when(F.col("form") != "plain", F.col(name)).alias(name)
    return cut.select("doc_id", F.col("lines").alias("n"), "form", unless_plain("prefix_chars"), unless_plain("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from; no part of a rearranged text holds a marker."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    in_order = lambda *places: F.concat(*(F.get(parts, F.lit(i)) for i in places))
    return F.when(form == "plain", output).when(form == "spm", in_order(2, 3, 1)).otherwise(in_order(1, 3, 2))


def document_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """An example from every document, with digests of the example and of the text rebuilt from it."""
    return fill_in_middle(documents(spark, sf_dir)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
