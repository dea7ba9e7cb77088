"""Fill-in-the-middle examples against a plain reading of their rule."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from courierpay.llm import fill_in_middle as fim
from courierpay.llm.rows import documents

ODD = [(1, None), (2, ""), (3, "\n"), (4, "one line"), (5, "a\nb\n"), (6, "a\n\n\nb"), (7, "holds <S> itself\nand more"), (8, "é日本\r\n𝄞𝄞 x\ny"),
       (9, "<\nP>\nS>\n<"), (None, "no\nnumber\n"), (5, "a\nb\n"), (10, "x\n" * 5000 + "end")]


def expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text):
        return doc_id, len(units), "plain", None, None, text, text
    form = "spm" if h[3] % 100 < 50 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, len(units), form, len(prefix), len(middle), output, text


def test_examples_follow_the_rule_and_give_back_their_text(spark, sf0001):
    odd = spark.createDataFrame([(i, t, "other") for i, t in ODD], "doc_id long, text string, output string")
    for docs in (odd, documents(spark, sf0001)):
        made = fim.fill_in_middle(docs).withColumn("again", fim.restored(F.col("output"), F.col("form")))
        assert sorted(map(tuple, made.collect()), key=repr) == sorted((expected(r.doc_id, r.text) for r in docs.collect()), key=repr)
    assert fim.fill_in_middle(odd.limit(0)).count() == 0
    assert {r.form for r in fim.fill_in_middle(odd, percent=0).collect()} == {"plain"}


@pytest.mark.parametrize("lines", [0, 1, 4, 5, 17, 1000, 30_000])
def test_descent_adds_up_the_widths_before_every_rank(lines):
    widths = np.random.default_rng(lines).integers(1, 90, lines)
    found = fim.LineList(widths)
    before = np.r_[0, np.cumsum(widths)]
    ranks = range(lines + 1) if lines < 5000 else range(0, lines + 1, 97)
    assert all(found.code_points_before(k) == before[k] for k in ranks)
    assert len(found.lanes) <= 2 + np.log2(lines + 1) / fim.LANE_BITS
    assert all(len(lane[0]) <= lines / 4 ** i * 1.5 + 4 for i, lane in enumerate(found.lanes))
