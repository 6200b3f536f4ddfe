"""Finding credentials left in texts, with false positives removed by a random forest.

Patterns propose candidates: values assigned to a telling name, bearer tokens,
passwords in URLs, private keys, and long tokens that hold a digit. Most are harmless
(checksums, ids, placeholders), so a random forest judges each by its length,
character transitions, dictionary coverage, the path of the text and the words next
to it. The dictionary holds the most common words of the texts themselves, beside
those that fill placeholders. The forest is trained by Spark on labelled findings and
written out as one SQL expression: scanning is a plain projection, with no join and no
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm import trees
from costlens.llm.text import whole_text

# Names that announce a credential, whatever stands before them (``DB_PASSWORD``).
_NAMES = "passw(?:or)?d|passphrase|pwd|secret|token|api[_-]?key|access[_-]?key"
_ASSIGNED = r"""["']?\s{0,3}[=:]\s{0,3}["']?"""
_NAMED = rf"(?i:{_NAMES}){_ASSIGNED}"
_BEARER = r"\b(?i:bearer)\s{1,3}"
_URL_USER = r"""://[^\s/:@"'<>]*+:"""
# What stands before a value in a candidate.
_LEAD = f"(?:{_NAMED}|{_BEARER}|{_URL_USER})"
_KEY_BLOCK = r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,30}PRIVATE KEY-----)?"
# A long token with a digit, unless it is itself the name of an assigned value.
_TOKEN = (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+(?:={1,2}(?![A-Za-z0-9]))?"
          rf"(?!(?<=(?i:word|wd|phrase|secret|token|key)){_ASSIGNED}[^\s])")
CANDIDATE = "|".join([
    _KEY_BLOCK, rf"""{_NAMED}[^\s"'<>]{{8,}}""", rf"""{_BEARER}(?=[^\s"'<>0-9]*+[0-9])[^\s"'<>]{{16,}}""",
    rf"""{_URL_USER}[^\s/@"'<>]++(?=@)""", _TOKEN])

# Words that fill placeholders and names, but hardly ever random values.
PLACEHOLDERS = ["password", "secret", "token", "example", "sample", "changeme", "change", "placeholder", "default", "dummy",
                "test", "your", "here", "insert", "enter", "value", "user", "name", "admin", "demo", "key", "api", "config"]
DICTIONARY_WORDS = 1000
_TEST_PATH = r"(?i)\b(?:tests?|fixtures?|mocks?|examples?|samples?|docs?)\b"
_HARMLESS_NEIGHBOUR = (r"(?i)\b(?:sha-?\d*|md5|checksum|digest|commit|revision|etag|uuid|guid|id|hash|isbn|invoice|"
                       r"card|phone|account|order|build|integrity)\W{0,4}$")
_ISSUER = r"^(?:-----BEGIN|AKIA|ASIA|AIza|gh[pousr]_|xox[abp]-|sk-|eyJ)"

FEATURES = ["length", "transitions", "digit_share", "dictionary", "named", "issuer", "test_path", "harmless_neighbour"]


@dataclass(frozen=True)
class Judge:
    """A trained forest and the dictionary it was trained with."""
    forest: list[trees.Tree]
    dictionary: list[str]


TREES = 15
DEPTH = 6
LABELLED_ROWS = 4000
REDACTED = "[removed]"


def common_words(docs: DataFrame, text: str = "text", size: int = DICTIONARY_WORDS) -> list[str]:
    """The words of four letters or more that most texts use: at most ``size``, fewer in small corpora."""
    words = F.array_distinct(F.filter(F.split(F.lower(whole_text(text)), " "), lambda word: word.rlike("^[a-z]{4,}$")))
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("texts"))
    return [row.word for row in counts.where("texts > 1").orderBy(F.desc("texts"), "word").limit(size).collect()]


def _features(found: Column, before: Column, path: Column, dictionary: list[str]) -> Column:
    """The ``FEATURES`` of a candidate, from the text before it and the path of its document."""
    value = F.regexp_replace(found, f"^{_LEAD}", "")
    length = F.length(value).cast("double")
    turn = r"(?<=[a-z])(?=[0-9A-Z])|(?<=[0-9])(?=[A-Za-z])|(?<=[A-Z])(?=[0-9])"
    # Of words that begin alike the longest counts.
    unknown = F.regexp_replace(F.lower(value), "|".join(sorted({*PLACEHOLDERS, *dictionary}, reverse=True)), "")
    values = [
        length, F.regexp_count(value, F.lit(turn)) / length, F.regexp_count(value, F.lit("[0-9]")) / length,
        1 - F.length(unknown) / length, length < F.length(found), value.rlike(_ISSUER),
        F.coalesce(path, F.lit("")).rlike(_TEST_PATH), before.rlike(_HARMLESS_NEIGHBOUR)]
    return F.struct(found.alias("found"), *[v.cast("double").alias(n) for v, n in zip(values, FEATURES)])


def starter_findings(spark: SparkSession, rows: int = LABELLED_ROWS) -> DataFrame:
    """Labelled findings to start from: ``before``, ``found``, ``path``, ``is_secret``.

    All values are made up from hashes of row numbers; none is a real
    credential. Replace them by findings that people have labelled.
    """
    digest = "sha2(string(id), 256)"
    mixed = f"translate(base64(unhex({digest})), '+/=', 'xyz')"
    upper = f"upper(translate({digest}, '0189', 'wxyz'))"
    word = "element_at(array('the', 'of this', 'in that', 'with a', 'see'), int(id % 5) + 1)"
    filler = ("element_at(array('changeme', 'your-password-here', 'example-token', 'insert-key-here', 'my-secret',"
              " 'test-value', 'default-admin'), int(id % 7) + 1)")
    kinds = [
        # text before, finding, path, is it a secret?
        (word, f"'password=' || left({digest}, int(12 + id % 12))", "'src'", True),
        (word, f"'token = \"' || left({digest}, 40)", "'src'", True),
        (word, f"'api_key: ' || left({mixed}, int(20 + id % 20))", "'app/settings'", True),
        (word, f"'secret=' || left({mixed}, int(12 + id % 30))", "'config'", True),
        (word, f"'DB_PASSWORD=' || left({digest}, int(10 + id % 12))", "'deploy'", True),
        (word, f"'Bearer ' || left({mixed}, int(20 + id % 20))", "'notes'", True),
        (word, f"'://user:' || left({mixed}, int(8 + id % 12))", "'src'", True),
        (word, f"'-----BEGIN PRIVATE KEY-----' || {mixed} || {mixed} || '-----END PRIVATE KEY-----'", "'src'", True),
        (word, f"'://user:' || {filler}", "'docs'", False),
        (word, f"'AKIA' || left({upper}, 16)", "'src'", True),
        (word, f"'ghp_' || left({mixed}, 36)", "'notes'", True),
        ("'commit '", f"left({digest}, 40)", "'src'", False),
        ("'sha256: '", digest, "'downloads'", False),
        ("'id '", f"left({digest}, 8) || '-' || substr({digest}, 9, 4) || '-' || substr({digest}, 13, 12)", "'src'", False),
        (word, "lpad(string(abs(xxhash64(id)) % 10000000000000000), 16, '4')", "'src'", False),
        (word, f"left({digest}, int(16 + id % 24))", "'src'", False),
        (word, f"'password=' || {filler} || string(id % 100)", "'src'", False),
        (word, f"'token = \"' || left({digest}, 40)", "'tests/fixtures'", False),
        (word, "'images/photo-' || string(2000 + id % 30) || '-report-page-' || string(id % 1000)", "'src'", False),
        (word, "'chapter-' || string(id % 50) || '-the-section-and-item'", "'docs'", False),
    ]

    def pick(part: int) -> Column:
        cases = " ".join(f"when {i} then {kind[part]}" for i, kind in enumerate(kinds))
        return F.expr(f"case id div 7 % {len(kinds)} {cases} end")

    return spark.range(rows).select(
        F.concat(pick(0), F.lit(" ")).alias("before"), pick(1).alias("found"), pick(2).alias("path"),
        pick(3).alias("is_secret"))


def train(labelled: DataFrame, dictionary: Sequence[str] = ()) -> Judge:
    """Train the forest on labelled findings (a bounded table; see ``starter_findings``)."""
    dictionary = list(dictionary)
    features = labelled.select(_features(F.col("found"), F.col("before"), F.col("path"), dictionary).alias("x"), "is_secret")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="0.5", seed=7)
    return Judge(trees.fit(forest, features.select("x.*", "is_secret"), FEATURES, "is_secret"), dictionary)


def _judged(rows: DataFrame, judge: Judge) -> DataFrame:
    """Add ``between`` and ``findings`` to rows with a ``text`` and a ``path``.

    ``findings`` holds every candidate in order with its ``score``, the share
    of trees that call it a secret; ``between`` the pieces of text around them.
    """
    has_any = F.col("text").rlike(CANDIDATE)
    rows = rows.withColumns({
        "between": F.when(has_any, F.split("text", CANDIDATE)),
        "found": F.when(has_any, F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)))})
    rows = rows.withColumn("candidates", F.transform("found", lambda x, i: _features(
        x, F.right(F.get("between", i), F.lit(40)), F.col("path"), judge.dictionary)))
    votes = " + ".join(trees.to_sql(tree, [f"x.{name}" for name in FEATURES]) for tree in judge.forest)
    return rows.withColumn("findings", F.expr(
        f"transform(candidates, x -> struct(x.found as found, ({votes}) / {len(judge.forest)} as score))"))


def scan(docs: DataFrame, judge: Judge, doc_id: str = "doc_id", text: str = "text",
         path: str = "source") -> DataFrame:
    """One row per credential in a text: ``doc_id``, ``start`` (from 1), ``length``, ``score``.

    A credential that stands in a text several times gets a row for each place,
    judged by what stands before it there. Texts without any, null and empty
    texts get no row. Repeated rows repeat their findings.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).alias("text"), F.col(path).alias("path"))
    # A finding starts where the pieces and findings before it end; only secrets are collected.
    secrets = F.expr("""aggregate(
        zip_with(between, findings, (piece, x) -> struct(
            length(piece) as gap, coalesce(length(x.found), 0) as length, x.score as score)),
        struct(1 as at, cast(array() as array<struct<start: int, length: int, score: double>>) as secrets),
        (done, x) -> struct(
            done.at + x.gap + x.length as at,
            if(x.score > 0.5, array_append(done.secrets, struct(done.at + x.gap as start, x.length as length,
                                                                x.score as score)), done.secrets) as secrets),
        done -> done.secrets)""")
    rows = _judged(rows, judge).filter(F.exists("findings", lambda x: x.score > 0.5))
    return rows.select("doc_id", F.explode(secrets).alias("x")).select("doc_id", "x.*")


def redact(docs: DataFrame, judge: Judge, text: str = "text", path: str = "source") -> DataFrame:
    """The documents with each credential's value replaced by ``[removed]``.

    All rows and columns stay; texts without credentials stay as they are,
    null included. ``n_chars``, if present, is updated where the text changed.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    rows = _judged(docs.select(row, F.col(text).alias("text"), F.col(path).alias("path")), judge)
    kept = F.transform("findings", lambda x: F.when(x.score <= 0.5, x.found).otherwise(
        F.concat(F.regexp_extract(x.found, f"^{_LEAD}", 0), F.lit(REDACTED))))
    pieces = F.zip_with("between", kept, lambda piece, found: F.concat(piece, F.coalesce(found, F.lit(""))))
    rows = rows.select("document", F.coalesce(F.array_join(pieces, ""), "text").alias("left"))
    changed = {text: F.col("left"), "n_chars": F.when(
        F.col("left").eqNullSafe(F.col(f"document.`{text}`")), F.col("document.n_chars")).otherwise(F.length("left"))}
    return rows.select(*[changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])
