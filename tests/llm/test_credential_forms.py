"""Forms of credentials. All values are made up for the test; none is a real credential."""

import pytest

from costlens.llm import credentials

HEX = "9f3a77c21be04d5a1c6e"
MIXED = "q7Rz2LmX9vTb4KpW8sNd"
KEY = f"-----BEGIN RSA PRIVATE KEY-----\n{MIXED * 3}\n{MIXED}==\n-----END RSA PRIVATE KEY-----"
SECRETS = {
    f"export DB_PASSWORD={HEX[:12]} now": HEX[:12], f"AWS_SECRET_ACCESS_KEY={MIXED * 2}": MIXED * 2,
    f"my_service2_db_password = '{HEX}'": HEX, f"dbPassword: {HEX}": HEX, f'{{"api_key": "{MIXED}"}}': MIXED,
    f"Authorization: Bearer {MIXED}.{MIXED}": f"{MIXED}.{MIXED}", f"see postgres://admin:{HEX}@db.example/app": HEX,
    f"the key\n{KEY}\nis old": KEY, f"token={MIXED * 3}": MIXED * 3}
HARMLESS = [
    f"commit {HEX}{HEX}", f"sha256: {HEX * 3}", "DB_PASSWORD=your-password-here", "the bearer of good news is here",
    "http://example.org:8080/index", "id 3f786850-e387-5503-fdab836ed7e6", "password = changeme",
    "see https://example.org/chapter-12-the-section-and-item", "a" * 5000, "-----BEGIN CERTIFICATE-----"]


@pytest.fixture(scope="module")
def judge(spark):
    return credentials.train(credentials.starter_findings(spark))


def test_each_form_is_found_and_only_its_value_removed(spark, judge):
    docs = spark.createDataFrame([(i, text, "app") for i, text in enumerate([*SECRETS, *HARMLESS])], "doc_id int, text string, source string")
    assert sorted(row.doc_id for row in credentials.scan(docs, judge).collect()) == list(range(len(SECRETS)))
    redacted = [row.text for row in credentials.redact(docs, judge).orderBy("doc_id").collect()]
    assert redacted == [text.replace(value, "[removed]") for text, value in SECRETS.items()] + HARMLESS


def test_long_tokens_are_candidates_wherever_their_digit_stands(spark, judge):
    text = "x" * 300 + "7"
    docs = spark.createDataFrame([(1, text, None)], "doc_id int, text string, path string")
    found = credentials._judged(docs, judge).first()
    assert [finding.found for finding in found.findings] == [text]


def test_the_dictionary_holds_the_most_common_words(spark):
    texts = ["river bank river", "the River stone", "stone 12ab", None, "", "rare"]
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    assert credentials.common_words(docs) == ["river", "stone"]
    assert credentials.common_words(docs, size=1) == ["river"]
    assert credentials.common_words(docs.limit(0)) == []
    # Values made of such words are covered.
    known = credentials.train(credentials.starter_findings(spark), ["river", "stone"])
    docs = spark.createDataFrame([(1, "secret=riverstone-river1", "x")], "doc_id int, text string, path string")
    assert credentials._judged(docs, known).first().candidates[0].dictionary > 0.8
