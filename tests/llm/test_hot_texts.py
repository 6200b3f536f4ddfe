"""Text operators on a corpus in which one text, or one kind of text, has most of the rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from costlens.llm import near_duplicates, quality


@pytest.fixture()
def splitting(spark):
    """Settings under which Spark splits joins at the size of test tables."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {key: spark.conf.get(key) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_copies_of_one_text_are_judged_in_several_tasks(spark, splitting):
    def body(n):
        return " ".join(f"w{n}x{i}" for i in range(40))
    # Made-up pages: 60 different texts with the same footer, and 6000 copies of one of them.
    footer = "all rights reserved by the owner of this page"
    rows = [(n, f"{body(n)}\n{footer}", "host") for n in range(60)] + [(100 + n, f"{body(7)}\n{footer}", "host") for n in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(8)
    judged = quality.judge(docs)
    found = judged.collect()
    assert len(found) == len(rows)
    assert {(r.kept, r.removed_chars) for r in found} == {(True, len(footer))}
    assert "skew=true" in judged._jdf.queryExecution().executedPlan().toString()
    assert {r.text for r in quality.clean(docs).select("text").distinct().collect()} == {body(n) for n in range(60)}


@pytest.mark.parametrize("alike", [False, True])
def test_fingerprints_that_share_a_key_are_split(spark, monkeypatch, alike):
    """Codes that agree on most bits: spread over the others, or all within few bits of one code."""
    pick, count = np.random.default_rng(5), 3000
    if alike:
        codes = {int(sum(1 << int(b) for b in pick.choice(64, 2, replace=False))) for _ in range(count)}
    else:
        codes = {int(x) << 30 | 12345 for x in pick.integers(0, 1 << 33, count)}
        codes |= {code ^ 0b1001 << 40 for code in sorted(codes)[:200]}
    codes = np.array(sorted(codes), dtype=np.uint64)
    table = spark.createDataFrame([(int(np.int64(c)), n) for n, c in enumerate(codes)], "code long, node long")
    whole = table.select(F.lit(1).cast("long").alias("key"), "code", "node")
    monkeypatch.setattr(near_duplicates, "MOST_SHARED", 500)
    split = near_duplicates._split(whole, 4)
    largest = split.groupBy("key").count().agg(F.max("count")).first()[0]
    assert largest == len(codes) if alike else largest <= 500
    sharing = {}
    for row in split.collect():
        sharing.setdefault(row.node, set()).add(row.key)
    for n, code in enumerate(codes):
        for other in np.flatnonzero(np.bitwise_count(codes ^ code) <= 4):
            assert sharing[n] & sharing[int(other)]
