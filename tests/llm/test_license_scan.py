"""License scans against reading every block of every text."""

import re

from courierpay.llm import license_scan as ls
from courierpay.llm.rows import documents

APACHE, MIT = ls.NOTICES[2][1], ls.NOTICES[14][1]
ODD = [(1, None), (2, ""), (3, "CC by, CC-BY cc\nby"), (4, "All rights, reserved. ALL RIGHTS RESERVED"), (5, "général public license; general public license"),
       (6, "x " * 70 + APACHE.replace("implied", "hinted").lower() + " end" * 40), (7, MIT.replace(" ", "\n\n")), (8, "Released under the license of the MIT."),
       (9, "released under the license"), (None, "cc by"), (3, "CC by, CC-BY cc\nby"), (10, "ｃｃ by · " + "all rights " * 30_000), (11, "cc"), (12, "by")]


def expected(doc_id, text, containment):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in ls.PHRASES.items() for i in range(len(words))
              if words[i:i + phrase.count(" ") + 1] == phrase.split()]
    found, best = set(), 0.0
    for label, notice in ls.NOTICES:
        listed = re.findall("[0-9a-z]+", notice.lower())
        half = ls.block_size(len(listed)) // 2
        shares = [len(set(listed) & set(words[i:i + 2 * half])) / len(set(listed)) for i in range(0, len(words), half)]
        if max(shares, default=0) >= containment:
            found.add(label)
            best = max(best, *shares)
    base, at = {label for _, label in places}, [i for i, _ in places]
    return (doc_id, len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(base)), ",".join(sorted(base | found)),
            1.0 if base else best)


def test_scan_equals_reading_every_block(spark, sf0001, monkeypatch):
    monkeypatch.setattr(ls, "BYTES_AT_ONCE", 3000)
    odd = spark.createDataFrame([(i, t, "other") for i, t in ODD], "doc_id long, text string, labels string")
    for docs, containment in ((odd, 0.95), (odd, 0.5), (documents(spark, sf0001), 0.95)):
        found = sorted(map(tuple, ls.scan_licenses(docs, containment=containment).collect()), key=repr)
        assert found == sorted((expected(r.doc_id, r.text, containment) for r in docs.collect()), key=repr)
    labels = {r.doc_id: r.labels for r in ls.scan_licenses(odd).collect()}
    assert (labels[6], labels[7], labels[8], labels[9]) == ("apache-2.0", "mit", "mit", "")
    assert ls.scan_licenses(odd.limit(0)).count() == 0
    assert {r.labels for r in ls.scan_licenses(odd, notices=[]).collect()} == {"", "cc-by", "gpl", "reserved"}
