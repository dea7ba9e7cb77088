"""Spelling variants against comparing every pair of words."""

import re
from collections import Counter
from zlib import crc32

from courierpay.llm import spelling
from courierpay.llm.rows import documents


LETTERS = "abcdefgh" * 25  # the longest word with its rotations written out


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(rows):
    count = Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            h = crc32(f"{'' if i is None else i}:{word}".encode())
            count[word if h % 97 else word[:h % len(word)] + word[h % len(word) + 1:]] += 1
    n = {w: k for w, k in count.items() if len(w) >= 5 and k >= 3}
    by_length = {}
    for w in n:
        by_length.setdefault(len(w), []).append(w)
    near = {w: [v for k in (-1, 0, 1) for v in by_length.get(len(w) + k, []) if one_edit(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_variants_equal_comparing_all_pairs(spark, sf0001):
    texts = ["aaaaa aaaaaa aaaaaaa " * 3, "House house houses " * 9 + "hause " * 4, "bookkeeper bokkeeper bookeeper " * 3 + "bookkeeper " * 9,
             "Über über ÜBER ÀÀÀÀÀ ×÷×÷× " * 3, None, "", "tiny", "abcde abcdf abcdg " * 3, f"{LETTERS} {LETTERS}y {LETTERS[1:]} {'x' * 30_000} " * 3 + f"{'x' * 29_999} {LETTERS[:90]}q{LETTERS[91:]} " * 7, "chain " * 3, "chaim " * 6, "claim " * 12 + "clam5aims"]
    odd = spark.createDataFrame([*enumerate(texts), (None, "numberless " * 5), (0, texts[0])], "doc_id long, text string").selectExpr("*", "'x' word", "1 n")
    for docs in (odd, documents(spark, sf0001)):
        found = [tuple(r) for r in spelling.spelling_variants(docs).collect()]
        wanted = expected([(r.doc_id, r.text) for r in docs.collect()])
        assert len(found) == len(wanted) and set(found) == wanted
    assert spelling.spelling_variants(odd.limit(0)).count() == 0
