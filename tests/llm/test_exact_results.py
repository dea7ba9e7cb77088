"""Corpus operators against brute force, exact round trips and small odd rows made up for the test."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from courierpay.llm import byte_bpe, exact_dedup, line_dedup, packing, suffix_dedup, token_counts, topk_search
from courierpay.llm.rows import documents

SCHEMA = "doc_id long, text string, row string, lines_removed string, n long"
PASSAGE = "A first line of the passage.\nA second line of it.\nAnd a third that ends it."
LONG = " ".join(f"word{i}" for i in range(60))
ROWS = [(1, f"Opening.\n{PASSAGE}\nClosing."), (2, f"Another.\n\n{PASSAGE}"), (3, None), (4, ""), (5, "short"), (6, "Short"),
        (7, f"x{LONG}y"), (8, f"{LONG} {LONG}"), (8, f"{LONG} {LONG}"), (None, "no id"), (9, "same\n" * 6), (10, "é日本 ÀB " * 40)]


@pytest.fixture(scope="module")
def odd_rows(spark):
    return spark.createDataFrame([(i, t, "r", None, 1) for i, t in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def collected(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_exact_dedup_keeps_the_largest_id_and_stays_the_same_when_repeated(spark, odd_rows, tmp_path):
    index = exact_dedup.DigestIndex(spark, "digests_of_test", f"file://{tmp_path}/digests", buckets=2)
    first = collected(exact_dedup.deduplicate(odd_rows, index))
    assert collected(exact_dedup.deduplicate(odd_rows, index)) == first
    assert index.rows().count() == 9
    kept = {r[0]: r[1:4] for r in first}
    assert kept[5] == (6, 2, False) and kept[6] == (6, 2, True)
    assert kept[3] == (4, 2, False) and kept[8] == (8, 2, True)
    later = spark.createDataFrame([(99, "SHORT"), (98, "new")], "doc_id long, text string")
    assert {r[0]: r[1:4] for r in collected(exact_dedup.deduplicate(later, index))} == {99: (6, 1, False), 98: (98, 1, True)}


def kept_rows(rows, index):
    """The rule of exact deduplication in plain Python; ``index`` maps texts to the document they were first stored with."""
    groups = {}
    for i, text in rows:
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        groups.setdefault(text, []).append(i)
    for text, ids in groups.items():
        best = max(ids, key=lambda i: (i is not None, i))
        keep = index.setdefault(text, best)
        stays = ids.index(best)
        yield from ((i, keep, len(ids), n == stays and i == keep, hashlib.sha256(text.encode()).hexdigest()) for n, i in enumerate(ids))


def test_exact_dedup_against_plain_python_with_an_index_opened_again(spark, odd_rows, sf0001, tmp_path):
    made = spark.createDataFrame([(None, "Alone"), (None, "twice"), (None, "TWICE"), (4, "ÀB"), (5, "àB"), (6, "SHORT"), (None, None)], "doc_id long, text string")
    held = {}
    for n, docs in enumerate((odd_rows, made, documents(spark, sf0001), made, made.limit(0))):
        # A new name each time: the catalog doesn't know the table, only its files are there.
        index = exact_dedup.DigestIndex(spark, f"digests_opened_{n}", f"file://{tmp_path}/digests", buckets=2 + n)
        expected = sorted(kept_rows([(r.doc_id, r.text) for r in docs.collect()], held), key=repr)
        assert collected(exact_dedup.deduplicate(docs, index)) == expected
        assert index.buckets == 2 and index.rows().count() == len(held)
        spark.sql(f"DROP TABLE digests_opened_{n}")


def test_documents_without_doc_id_keep_their_own_cuts(spark):
    texts = [f"Line {i}.\n{PASSAGE}\nEnd {i}." for i in range(50)]
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    found = Counter(r.text for r in line_dedup.remove_repeated_passages(docs).collect())
    whole = [t for t in found if PASSAGE in t]
    assert len(whole) == 1 and found == Counter([*whole, *(t.replace(f"{PASSAGE}\n", "") for t in texts if t not in whole)])


def passages_removed(rows):
    """The same rule in plain Python: first occurrence by document and line stays."""
    places = {}
    for i, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        lines = [(n, line.strip(" ")) for n, line in enumerate((text or "").split("\n")) if line.strip(" ")]
        for k in range(len(lines) - 2):
            places.setdefault(tuple(x[1] for x in lines[k:k + 3]), []).append((i, lines[k][0], lines[k + 2][0]))
    gone = {(i, n) for found in places.values() for i, a, b in found[1:] for n in range(a, b + 1)}
    return {i: text if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if (i, n) not in gone) for i, text in rows}


def test_repeated_passages_against_plain_python(odd_rows, spark, sf0001):
    for docs in (odd_rows, documents(spark, sf0001)):
        rows = [(r.doc_id, r.text) for r in docs.collect()]
        result = line_dedup.remove_repeated_passages(docs)
        assert set(docs.columns) <= set(result.columns) and result.count() == len(rows)
        assert {r.doc_id: r.text for r in result.collect()} == passages_removed(rows)


def bytes_removed(texts):
    data, n = [(t or "").encode() for t in texts], suffix_dedup.LENGTH
    count = Counter(d[i:i + n] for d in data for i in range(len(d) - n + 1))
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - n + 1):
            if count[d[i:i + n]] > 1:
                gone[i:i + n] = True
        yield len(d), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(d) else 0, np.frombuffer(d, np.uint8)[~gone].tobytes()


@pytest.mark.parametrize("shard", [suffix_dedup.SHARD, 20])
def test_repeated_strings_against_counting_them(odd_rows, spark, sf0001, monkeypatch, shard):
    monkeypatch.setattr(suffix_dedup, "SHARD", shard)
    for docs in (odd_rows, documents(spark, sf0001)):
        rows = docs.select("doc_id", "text").collect()
        expected = sorted(((r.doc_id, *x) for r, x in zip(rows, bytes_removed([r.text for r in rows]))), key=repr)
        found = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_dedup.remove_repeated_bytes(docs).collect()]
        assert sorted(found, key=repr) == expected


def test_byte_bpe_equals_the_tokenizer_and_decodes_to_the_text(odd_rows, spark, odd, vocabulary):
    import tiktoken

    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN.pattern, mergeable_ranks=token_counts.read_ranks(vocabulary), special_tokens={})
    odd_text = spark.createDataFrame([(1, " a\tb \x85 x  \n\n y <|endoftext|> don't\r\n"), (2, "!" * 1100)], "doc_id long, text string")
    for docs in (odd_rows.select("doc_id", "text"), odd_text, documents(spark, odd).select("doc_id", "text").limit(200)):
        texts = Counter((r.text or "") for r in docs.collect())
        decoded = byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary).collect()
        assert Counter(bytes(r.bytes).decode() for r in decoded) == texts
        for r in decoded:
            assert np.frombuffer(r.ids, "<u4").tolist() == plain.encode_ordinary(bytes(r.bytes).decode())


def test_long_words_are_encoded_like_short_ones(vocabulary, monkeypatch):
    import tiktoken

    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN.pattern, mergeable_ranks=token_counts.read_ranks(vocabulary), special_tokens={})
    draw = random.Random(5)
    # Words made up for this test: random letters, few letters, repeated marks and parts of real words.
    made = lambda parts, n: "".join(draw.choice(parts) for _ in range(n))
    kinds = ["abcdefghijklmnopqrstuvwxyz", "ab", "ACGT", "=-!", ["the", "ing", "aaa", "ation", "\u00e9", "\u4e2d"], "=", " "]
    codec = byte_bpe.Codec(vocabulary)
    for longer_than, words in ((200, [made(kinds[0], 950) for _ in range(50)] + [made(kind, 20_000) for kind in kinds]),
                               (0, [made(draw.choice(kinds), draw.randrange(1, 90)) for _ in range(300)])):
        monkeypatch.setattr(byte_bpe, "LONG", longer_than)
        for word, ids in zip(words, codec.encode(words)):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(word)


def test_token_counts_against_greedy_matching(odd_rows, vocabulary):
    tokens = set(token_counts.read_ranks(vocabulary))

    def greedy(word):
        rest, n = b" " + word.encode(), 0
        while rest:
            rest, n = rest[next(k for k in range(len(rest), 0, -1) if rest[:k] in tokens):], n + 1
        return n

    for r in token_counts.count_tokens(odd_rows, vocabulary).join(odd_rows, "doc_id").collect():
        assert r.n_tokens == sum(map(greedy, (r.text or "").split()))


def test_packing_holds_every_token_once(odd_rows, spark, sf0001):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    for docs in (odd_rows, documents(spark, sf0001)):
        pieces = packing.pack_documents(docs, path).toPandas()
        lengths = sum(len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
        assert pieces["length"].sum() == lengths
        for _, held in pieces.sort_values("offset").groupby("sequence_id"):
            assert held["offset"].tolist() == [0, *held["length"].cumsum()[:-1]] and held["length"].sum() <= packing.CAPACITY
        assert pieces["sequence_id"].nunique() <= -(-lengths // packing.CAPACITY) + 1


def test_repeated_pieces_spread_over_all_shards(spark, tmp_path):
    spark.range(0, 4000, 1, 4).selectExpr("7L doc_id", "0 piece", "0L start", "500L length", "1L ids_crc32").write.parquet(f"{tmp_path}/pieces")
    rows = packing.pack(spark.read.parquet(f"{tmp_path}/pieces"), shard_pieces=1000).collect()
    assert len(rows) == 4000 and max(Counter(r.sequence_id % 4 for r in rows).values()) < 1200
    held = Counter(r.sequence_id for r in rows)
    assert max(held.values()) == 4 and len(held) <= 1004
    assert len({(r.sequence_id, r.offset) for r in rows}) == 4000


def test_vector_search_against_all_scores(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.integers(-3, 4, 4).astype(float).tolist()) for i in range(300)]  # many ties
    rows += [(300, None), (301, [1.0, None, 0.0, 0.0]), (302, [1.0, float("nan"), 0.0, 0.0]), (303, [1.0, 2.0]), (304, []), rows[0]]
    vectors = topk_search.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 1)
    queries = vectors.where("vec_id % 10 = 0")
    found = topk_search.top_k(vectors, queries, 5, block=64).collect()
    ids, m = np.arange(300), np.array([r[1] for r in rows[:300]])
    expected = [(q, n + 1, v, int(-s)) for q in range(0, 300, 10)
                for n, (s, v) in enumerate(sorted((-float(m[q] @ m[i]), i) for i in ids if i != q)[:5])]
    assert sorted(map(tuple, found)) == expected
    assert sorted(map(tuple, topk_search.top_k(vectors, queries, 5, block=64, broadcast=0).collect())) == expected


def test_empty_tables_give_empty_results(spark, odd_rows, vocabulary):
    none = odd_rows.limit(0)
    words = os.path.join(os.path.dirname(vocabulary), "word_bpe_49k.json")
    assert line_dedup.remove_repeated_passages(none).count() == 0
    assert suffix_dedup.remove_repeated_bytes(none).count() == 0
    assert token_counts.count_tokens(none, vocabulary).count() == 0
    assert packing.pack_documents(none, words).count() == 0
    vectors = topk_search.integer_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert topk_search.top_k(vectors, vectors).count() == 0
    assert hashlib.sha256(b"").hexdigest() in {r.text_sha256 for r in exact_dedup.deduplicate(
        odd_rows, exact_dedup.DigestIndex(spark, "digests_of_empty", exact_dedup.scratch_dir(spark, "digests"), 2)).collect()}
