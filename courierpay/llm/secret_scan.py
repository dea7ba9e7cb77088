"""A scan for credentials in text, with a random forest that removes false findings.

Findings are long unbroken strings, and whatever is assigned to the name of a
credential. Many are prose, numbers, addresses, checksums or stand-ins; the forest
tells them from credentials by their length, character transitions and dictionary
coverage, the document's path and the words beside them. Its labelled findings are
lines drawn up from known parts, strings that the corpus shows to be no secrets, and
reviewed findings where there are any. Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courierpay.llm.rows import documents, packed, stored, text_of, unpacked

#: Names that credentials are given, and names of other long strings.
SECRET_NAMES = "token|secret|passw|pwd|api.?key|access.?key|private.?key|credential|auth|bearer"
OTHER_NAMES = r"\b(sha[0-9]*|md5|hash|checksum|digest|commit|uuid|guid|isbn|version|example)\b"
#: Published formats of keys: AWS access keys, GitHub, Slack and Stripe tokens.
KEY_FORMATS = "^(AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|xox[abprs]-[0-9A-Za-z-]{10,}|[sr]k_(live|test)_[0-9A-Za-z]{16,})$"
#: A long string with what stands between it and the one before. Equals signs end it as padding, unless a value follows them.
VALUE = r"""\G(?s:(.*?))([A-Za-z0-9+/_.@-]{16,}(?:={1,2}(?!["']?[A-Za-z0-9+/_.@=-]))?)"""
#: What is assigned to the name of a credential: up to a space, quote or comma, or the next field of a query string.
NAMED = rf"""(?i)(?:{SECRET_NAMES})[\w-]*["']?\s*[=:]\s*["']?((?:(?!&\w+=)[^\s"',;]){{6,}})"""
#: Marks between the fields of JSON, query strings and lists.
FIELD_ENDS = "[,;&?{}|]"
#: The dictionary is made of the three-letter parts of so many of the corpus's commonest words.
DICTIONARY_WORDS = 2_000
TRAINING_ROWS = 5_000
#: Lines drawn up for training.
DRAWN_LINES = 6_000
MASK = "[secret]"


def findings(docs: DataFrame, path: str = "source") -> DataFrame:
    """One row per finding: doc_id, doc (a hash of id and text), position (its word's number), value, before (what names it), after, path.

    A word can hold several, as in JSON without spaces; each has the name in its
    own field. A long string within an assigned value is not a finding of its own.
    """
    text = text_of(docs)
    words = F.transform(F.split(text, r"\s+"), lambda w, i: F.struct(w.alias("word"), i.alias("i")))
    assigns = lambda w: w.contains("=") | w.contains(":")
    long_words = F.filter("words", lambda x: (F.length(x["word"]) >= 16) | (F.length(x["word"]) >= 6) & (
        assigns(x["word"]) | assigns(F.coalesce(F.get("words", x["i"] - 1)["word"], F.lit("")))))
    word_at = lambda i: F.get("words", i)["word"]
    found = (docs.select("doc_id", F.xxhash64(docs["doc_id"], text).alias("doc"), words.alias("words"),
                         (docs[path] if path in docs.columns else F.lit(None)).cast("string").alias("path"))
             .select("doc_id", "doc", "path", F.explode(F.transform(long_words, lambda x: F.struct(
                 x["i"].alias("position"), x["word"].alias("word"), F.concat_ws(" ", word_at(x["i"] - 2), word_at(x["i"] - 1)).alias("prior"),
                 F.coalesce(word_at(x["i"] + 1), F.lit("")).alias("after")))).alias("f"))
             .select("doc_id", "doc", "path", "f.*")
             .withColumns({"gaps": F.regexp_extract_all("word", F.lit(VALUE), F.lit(1)), "values": F.regexp_extract_all("word", F.lit(VALUE), F.lit(2)),
                           "assigned": F.regexp_extract_all(F.concat_ws(" ", "prior", "word"), F.lit(NAMED), F.lit(1))}))
    here = F.filter(F.array_distinct("assigned"), lambda value: F.col("word").contains(value) & ~F.array_contains("values", value))
    named = F.transform(here, lambda value: F.struct(value.alias("value"), F.substring("word", F.lit(1), F.instr("word", value) - 1).alias("lead")))
    each = F.transform("values", lambda value, i: F.struct(
        value.alias("value"), F.concat(F.when(i > 0, F.get("values", i - 1)).otherwise(""), F.get("gaps", i)).alias("lead")))
    alone = F.filter(each, lambda x: ~F.exists("named", lambda n: n["value"].contains(x["value"])))
    name = F.element_at(F.split("lead", FIELD_ENDS), -1)
    return (found.withColumn("named", named).select("doc_id", "doc", "position", "prior", "after", "path", F.explode(F.concat("named", alone)).alias("v"))
            .select("*", "v.*").select("doc_id", "doc", "position", "value", F.concat_ws(" ", "prior", name).alias("before"), "after", "path"))


def parts(text: Column) -> Column:
    """The distinct three-letter parts of a text, all else left out."""
    letters = F.regexp_replace(F.lower(text), r"[^\p{L}]+", " ")
    return F.array_distinct(F.filter(F.transform(F.sequence(F.lit(1), F.greatest(F.length(letters) - 2, F.lit(1))), lambda i: F.substring(letters, i, 3)),
                                     lambda part: ~part.contains(" ") & (F.length(part) == 3)))


def dictionary(docs: DataFrame) -> Column:
    """The three-letter parts of the corpus's ``DICTIONARY_WORDS`` commonest words, as a constant."""
    words = docs.select(F.explode(F.split(F.lower(text_of(docs)), r"[^\p{L}]+")).alias("word")).where(F.length("word").between(3, 20))
    common = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS)
    found = common.select(F.explode(parts(F.col("word"))).alias("part")).distinct().agg(F.array_join(F.array_sort(F.collect_list("part")), " ")).first()[0]
    return F.split(F.lit(found), " ")


def _features(value: Column, before: Column, after: Column, path: Column, common: Column) -> dict[str, Column]:
    n = F.length(value)
    left = lambda pattern: F.length(F.regexp_replace(value, pattern, "")) / n
    runs = value
    for kind, mark in (("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "0")):
        runs = F.regexp_replace(runs, kind, mark)
    has = lambda text, pattern: text.rlike(f"(?i){pattern}").cast("double")
    return {
        "length": n.cast("double"),
        "digits": 1 - left("[0-9]"), "capitals": 1 - left("[A-Z]"), "marks": 1 - left("[^A-Za-z0-9]"),
        "transitions": F.length(runs) / n,
        "variety": F.size(F.array_distinct(F.split(value, ""))) / n,
        "dictionary": F.size(F.array_intersect(parts(value), common)) / F.greatest(F.size(parts(value)), F.lit(1)),
        "secret_name": has(before, f"({SECRET_NAMES})"), "other_name": has(F.concat_ws(" ", before, after), OTHER_NAMES),
        "assigned": has(before, "[=:][\"' ]*$"),
        "test_path": F.coalesce(has(path, "test|example|sample|mock|doc"), F.lit(0.0)),
    }


def drawn_findings(spark: SparkSession, lines: int = DRAWN_LINES) -> DataFrame:
    """Findings in made-up lines of code, settings and prose, labelled by what each was drawn up from.

    A credential is a random string, a password of word and digits, or a key in a
    published format, assigned to a credential's name or, for keys, standing alone.
    No credential is a stand-in or setting under such a name, and a checksum, id,
    address, path or compound word under another name or none.
    """
    draw = lambda salt: F.xxhash64("doc_id", F.lit(salt))
    pick = lambda salt, *items: F.get(F.array(*(i if isinstance(i, Column) else F.lit(i) for i in items)), F.pmod(draw(salt), F.lit(len(items))).cast("int"))
    between = lambda salt, low, high: (F.pmod(draw(salt), F.lit(high - low + 1)) + low).cast("int")
    hexes = F.sha2(F.col("doc_id").cast("string"), 512)
    mixed = F.translate(F.base64(F.unhex(hexes)), "+/=", "xYz")
    cut = lambda text, low, high: F.substring(text, F.lit(1), between("length", low, high))
    word = lambda salt: pick(salt, "hunter", "summer", "dragon", "silver", "garden", "monkey", "winter", "orange", "castle", "falcon")
    digits = F.pmod(draw("digits"), F.lit(9999)).cast("string")
    password = pick("password", F.concat(word("a"), digits), F.concat(F.initcap(word("a")), pick("mark", "!", "&", "#", "-", "."), digits),
                    F.concat(word("a"), digits, word("b")), F.concat(cut(mixed, 6, 14), pick("mark", "!", "$", "%", "&", "*")), cut(mixed, 8, 40), cut(hexes, 12, 64))
    key = pick("key", F.concat(F.lit("AKIA"), F.upper(F.substring(mixed, 1, 16))), F.concat(F.lit("ghp_"), F.substring(mixed, 1, 36)),
               F.concat(F.lit("sk_live_"), F.substring(mixed, 1, 24)))
    stand_in = pick("stand-in", "changeme", "<password>", "${PASSWORD}", "********", "required", "disabled", "os.environ", "getpass()", "your-token-here",
                    "placeholder", "undefined", "settings.token", "optional", "string", "required_if_missing", "TokenProvider.from_settings")
    joint = pick("joint", "-", "_", ".")
    compound = F.concat(word("a"), joint, word("b"), joint, word("c"), joint, pick("d", "table", "folder", "report", "handler"))
    other = pick("other", cut(hexes, 32, 64), F.concat_ws("-", *(F.substring(hexes, s, n) for s, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12)))),
                 F.concat(word("a"), F.lit("."), word("b"), digits, F.lit("@mail.example.com")), F.concat(F.lit("/usr/share/"), word("a"), F.lit("/"), compound), compound)
    secret_name = pick("name", "password", "DB_PASSWORD", "token", "api_key", "secret", "auth_token", "access_key", "passwd", "client_secret", "credentials")
    other_name = pick("name", "sha256", "commit", "checksum", "uuid", "etag", "file", "user", "host", "path", "id", "version", "contact")
    sign = pick("sign", "=", ": ", " = ", ':"', '="', ' = "', '": "')
    prose = pick("prose", "", "see the ", "and then ", "we set ", "with ", "it was ")
    kind = F.pmod(draw("kind"), F.lit(8))
    line = lambda lead, drawn, label: F.struct(F.concat(prose, lead).alias("lead"), drawn.alias("drawn"), F.lit(label).alias("label"))
    drawn = (F.when(kind < 3, line(F.concat(secret_name, sign), password, 1))
             .when(kind == 3, line(F.concat(pick("bare", "", secret_name), pick("sign", " ", "=", ": ")), key, 1))
             .when(kind == 4, line(F.concat(secret_name, sign), stand_in, 0))
             .when(kind < 7, line(F.concat(other_name, pick("sign", " ", "=", ": ", ' = "')), other, 0))
             .otherwise(line(F.lit(""), F.when(draw("bare") % 2 == 0, compound).otherwise(other), 0)))
    # Stored, so that the long expressions above are planned once and not in every use of a line.
    lines = stored(spark.range(lines).withColumnRenamed("id", "doc_id").select("doc_id", drawn.alias("line")), "drawn-lines").select("doc_id", "line.*")
    closed = F.when(F.col("lead").rlike('"$'), '"').otherwise("")
    texts = lines.select("doc_id", F.concat("lead", "drawn", closed, F.lit(" "), pick("after", "and", "for", "end", "the", "")).alias("text"))
    return findings(texts).join(lines.select("doc_id", "drawn", "label"), "doc_id").where(F.col("drawn").contains(F.col("value"))).drop("drawn")


def known_findings(found: DataFrame) -> DataFrame:
    """Findings of a corpus that need no review, with ``label``, by evidence that the forest doesn't see.

    1: the value has a published key format. 0: it stands beside different words in
    at least three places, which a credential doesn't, nor a copied text.
    """
    often = found.groupBy("value").agg(F.approx_count_distinct(F.struct("before", "after")).alias("places")).where("places >= 3").select("value")
    keys = found.where(F.col("value").rlike(KEY_FORMATS)).withColumn("label", F.lit(1))
    return keys.unionByName(found.join(often, "value", "left_semi").where(~F.col("value").rlike(KEY_FORMATS)).withColumn("label", F.lit(0)))


def classify(found: DataFrame, labelled: DataFrame, common: Column, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``found`` with ``score``, the forest's probability that a finding is a credential, and ``secret`` (0.5 or more).

    The forest is fitted on up to ``training_rows`` distinct findings of each
    label, chosen by a hash. If ``labelled`` holds one label only, every finding
    gets it; without labels every finding counts as a credential. ``common`` is the
    :func:`dictionary`.
    """
    names = list(_features(*(F.lit("x"),) * 4, F.array(F.lit("x"))))
    ready = lambda df: df.withColumns(_features(*(F.col(c) for c in ("value", "before", "after", "path")), common))
    cases = labelled.where("label is not null").select("value", "before", "after", "path", "label").distinct()
    order = lambda df: df.orderBy(F.xxhash64("value", "before", "after"), "value", "before", "after", "path").limit(training_rows)
    sample = stored(ready(order(cases.where("label = 0")).unionAll(order(cases.where("label = 1")))).select("label", *names), "findings")
    kinds = {row.label for row in sample.select("label").distinct().collect()}
    if len(kinds) < 2:
        scored = found.withColumn("score", F.lit(float(min(kinds, default=1))))
    else:
        assemble = VectorAssembler(inputCols=names, outputCol="features")
        forest = RandomForestClassifier(numTrees=20, maxDepth=8, seed=7, labelCol="label")
        model = forest.fit(assemble.transform(sample))
        scored = (model.transform(assemble.transform(ready(found))).withColumn("score", vector_to_array("probability")[1])
                  .select(*found.columns, "score"))
    return scored.withColumn("secret", F.col("score") >= 0.5)


def scan(docs: DataFrame, reviewed: DataFrame | None = None, path: str = "source") -> DataFrame:
    """Every finding in ``docs`` with the forest's verdict.

    ``reviewed`` holds findings checked by people (value, before, after, path and
    label); they are added to the training rows. Null and empty texts have no
    findings; repeated rows have theirs each.
    """
    found = stored(findings(docs, path), "secret-findings")
    labelled = drawn_findings(docs.sparkSession).unionByName(known_findings(found))
    if reviewed is not None:
        labelled = labelled.unionByName(reviewed, allowMissingColumns=True)
    return classify(found, labelled, dictionary(docs))


def mask_secrets(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by ``[secret]``, and ``secrets_masked``."""
    secrets = (verdicts.where("secret").groupBy("doc")
               .agg(F.reverse(F.array_sort(F.collect_set(F.struct(F.length("value"), "value")))).alias("secrets")))
    joined = docs.select(packed(docs), F.xxhash64(docs["doc_id"], text_of(docs)).alias("doc")).join(secrets, "doc", "left")
    masked = F.aggregate("secrets", F.col("row.text"), lambda text, s: F.replace(text, s["value"], F.lit(MASK)))
    return unpacked(joined, docs.columns, text=F.when(F.col("secrets").isNull(), F.col("row.text")).otherwise(masked),
                    secrets_masked=F.coalesce(F.size("secrets"), F.lit(0)))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Findings in all documents with their verdicts."""
    return scan(documents(spark, sf_dir)).select("doc_id", "position", "value", "before", "score", "secret")
