"""Near duplicates, toxicity, secrets and the pipeline, on stored tables and on rows made up for the test."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from courierpay.llm import near_dedup, secret_scan, toxicity
from courierpay.llm.components import connected
from courierpay.llm.rows import documents


def overlap(a, b):
    def shingles(text):
        words = (text or "").lower().split()
        words += [""] * (5 - len(words))
        return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))

    a, b = shingles(a), shingles(b)
    return (a & b).total() / (a | b).total()


def test_signatures_agree_as_often_as_multisets_overlap():
    rng = np.random.default_rng(5)
    agree, expected = [], []
    for _ in range(60):
        words = [f"w{i}" for i in rng.integers(0, 30, 200)]
        other = words[:rng.integers(20, 200)] * 2
        texts = [" ".join(words), " ".join(other)]
        slots = near_dedup.signatures(*near_dedup.shingles(texts, near_dedup.WordHashes()), 2)
        agree.append((slots[0] == slots[1]).mean())
        expected.append(overlap(*texts))
    assert abs(np.mean(agree) - np.mean(expected)) < 0.02
    assert np.abs(np.subtract(agree, expected)).max() < 0.2


def test_near_duplicates_are_linked_and_others_are_not(spark):
    rng = np.random.default_rng(6)
    base = [f"w{i}" for i in range(400)]
    near = [" ".join(w if i != k else "changed" for i, w in enumerate(base)) for k in rng.integers(0, 400, 40)]
    texts = [" ".join(base), *near, " ".join(base[:200]), None, "", "one two", "one  TWO", "one three"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {r.doc_id: (r.class_id, r.class_size) for r in near_dedup.near_duplicates(docs).collect()}
    assert {classes[i] for i in range(41)} == {(0, 41)}
    assert classes[41] == (41, 1) and classes[42] == classes[43] == (42, 2)
    assert classes[44] == classes[45] == (44, 2) and classes[46] == (46, 1)


def edited(words, places, mark):
    return [f"{mark}x{i}" if i in places else w for i, w in enumerate(words)]


def compared_with_all_pairs(spark, texts):
    """Classes found, and classes by the overlap of every pair; no text repeats a shingle."""
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    sets, label = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts], np.arange(len(texts))
    for i, a in enumerate(sets):
        for j in range(i):
            if label[i] != label[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                label[(label == label[i]) | (label == label[j])] = min(label[i], label[j])
    return found, dict(enumerate(label.tolist()))


def family_with_twins():
    # Texts of one form, about 0.75 alike; each has a twin that is 0.85 like it.
    rng, base, texts = np.random.default_rng(11), [f"w{i}" for i in range(400)], []
    for n in range(100):
        one = edited(base, set((rng.choice(66, 6, replace=False) * 6).tolist()), n)
        texts += [one, edited(one, set((rng.choice(66, 6, replace=False) * 6 + 3).tolist()), f"{n}b")]
    return texts


def test_twins_are_found_in_a_family_of_similar_texts(spark):
    found, expected = compared_with_all_pairs(spark, family_with_twins())
    assert found == expected and len(set(expected.values())) > 50


def copies_of_one_text():
    # Each copy is 0.86 like the original, but two copies are only about 0.74 alike.
    rng, base = np.random.default_rng(12), [f"v{i}" for i in range(400)]
    return [base, *(edited(base, set((rng.choice(66, 6, replace=False) * 6).tolist()), n) for n in range(200))]


def test_copies_alike_only_through_their_original_are_one_class(spark):
    found, expected = compared_with_all_pairs(spark, copies_of_one_text())
    assert found == expected and set(expected.values()) == {0}


def test_large_buckets_are_compared_whole(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 10)
    found, expected = compared_with_all_pairs(spark, family_with_twins() + copies_of_one_text())
    assert found == expected


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    labels = {r.node: r.label for r in connected(links).collect()}
    assert labels == {**{i: 0 for i in range(201)}, 500: 500, 501: 500}


def test_toxicity_of_held_out_documents(spark, sf001):
    folder = sf001.replace("sf0.01", "sf0.1")
    scores = toxicity.toxicity_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    assert scores.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("double"))).first()[0] > 0.95
    assert scores.where("toxic = 1").agg(F.avg("predicted")).first()[0] > 0.8


def test_pairs_of_words_are_learned():
    rng = np.random.default_rng(8)
    # Toxic only where both words stand together: no weighted sum of single words tells that.
    docs = [np.unique(rng.choice([5, 9], rng.integers(0, 3))).astype(np.int32) for _ in range(3000)]
    labels = np.array([float(len(d) == 2) for d in docs])
    scores = toxicity.fit(docs, labels, epochs=60).scores(docs)
    assert ((scores >= 0.5) == labels).all()
    assert toxicity.fit([], np.array([])).scores([np.empty(0, np.int32)])[0] < 0.01


def test_credentials_are_told_from_other_long_strings(spark, sf001):
    # The credentials are made up for the test.
    rows = [(10_001, 'token = "0123456789abcdef0123456789abcdef01234567" and more'), (10_002, "commit 89abcdef0123456789abcdef0123456789abcdef"),
            (10_003, "an extraordinarilylongword stands here"), (10_004, "password=0a1b2c3d4e5f6a7b8c next"), (10_005, None), (10_006, "")]
    made = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("src"))
    docs = documents(spark, sf001).select("doc_id", "text", "source").unionAll(made)
    masked = {r.doc_id: r.text for r in secret_scan.mask_secrets(docs, secret_scan.scan(docs)).where("doc_id > 10000").collect()}
    assert masked == dict(rows) | {10_001: 'token = "[secret]" and more', 10_004: "password=[secret] next"}


def test_every_long_string_of_a_word_is_a_finding(spark):
    # The credentials are made up for the test.
    key, github, plain = "AKIA" + "ABCDEFGH12345678", "ghp_" + "a1B2c3D4e5F6" * 3, "0123456789abcdef01"
    texts = [f'{{"token":"{github}","user":"bob"}}', f"{key},region=us", f"https://host/?key={plain}&x=1&auth_token_of_user={github}&y=2",
             f"{key},{github};{plain}==,end", f'"secret_access_key_1":"{plain}=="}}']
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.value): r.before.strip() for r in secret_scan.findings(docs).collect()}
    assert found == {(0, github): '"token":"', (1, key): "", (2, plain): "key=", (2, "auth_token_of_user"): "", (2, github): "auth_token_of_user=",
                     (3, key): "", (3, github): "", (3, plain + "=="): "", (4, "secret_access_key_1"): '"', (4, plain + "=="): 'secret_access_key_1":"'}


def test_short_credentials_are_masked_and_stand_ins_are_not(spark, sf001):
    # The credentials are made up for the test.
    rows = [(10_001, "set password=Tr0ub4dor&3 and go"), (10_002, "DB_PASSWORD: hunter2hunter2"), (None, "token=Zx81-plm77q"), (None, "no secret here"),
            (10_005, "password: <password>"), (10_006, "see ?auth_token=q8Wz77xKp&page=2")]
    made = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("src"))
    docs = documents(spark, sf001).select("doc_id", "text", "source").unionAll(made)
    masked = [(r.doc_id, r.text) for r in secret_scan.mask_secrets(docs, secret_scan.scan(docs)).where("doc_id > 10000 or doc_id is null").collect()]
    assert sorted(masked, key=repr) == sorted([
        (10_001, "set password=[secret] and go"), (10_002, "DB_PASSWORD: [secret]"), (None, "token=[secret]"), rows[3], rows[4],
        (10_006, "see ?auth_token=[secret]&page=2")], key=repr)


def test_the_forest_is_better_than_the_names_alone_on_lines_it_has_not_seen(spark, sf001):
    drawn = secret_scan.stored(secret_scan.drawn_findings(spark), "drawn")
    held_out = F.pmod(F.xxhash64("value"), F.lit(5)) == 0
    common = secret_scan.dictionary(documents(spark, sf001))
    rows = secret_scan.classify(drawn.where(held_out), drawn.where(~held_out), common).collect()
    by_name = [bool(re.search(f"(?i)({secret_scan.SECRET_NAMES})", r.before)) for r in rows]
    wrong = lambda verdicts: np.mean([v != bool(r.label) for v, r in zip(verdicts, rows)])
    assert len(rows) > 500 and wrong([r.secret for r in rows]) < min(0.05, wrong(by_name) / 2)


def test_secret_scan_without_examples(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert secret_scan.scan(none).count() == 0


def test_pipeline_keeps_documents_without_doc_id(spark, sf001):
    words = [f"w{i}" for i in range(100)]
    rows = [(None, "a text of its own without a number"), (None, "another one that resembles nothing else"), (None, "twice the same text here"),
            (None, "twice the same text here"), (7, " ".join(words)), (3, " ".join(words[1:])), (None, " ".join(words[:-1])), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, sf001).collect()]
    assert sorted(kept, key=repr) == sorted([rows[0], rows[1], rows[2], rows[5], rows[7]], key=repr)


def test_pipeline_stages_keep_columns_named_like_their_own_and_empty_tables(spark, sf001):
    extra = {name: F.concat(F.lit(f"{name} of "), F.col("doc_id").cast("string")) for name in ("score", "row_key", "lines_removed", "secrets_masked", "row", "given")}
    docs = documents(spark, sf001).withColumns(extra)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns
        assert kept.where(" or ".join(f"{c} != concat('{c} of ', doc_id)" for c in extra)).count() == 0 < kept.count(), name
        assert stage(spark, docs.limit(0), sf001).count() == 0, name


def test_pipeline_stages_keep_clean_documents(spark, sf001):
    docs = documents(spark, sf001)
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns
        docs = corpus_pipeline.stored(kept, f"test-{name}")
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.75 * counts[0]
    assert docs.where(F.col("text").rlike('token = "[0-9a-f]{40}"')).count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == counts[-1]
