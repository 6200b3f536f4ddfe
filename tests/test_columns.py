"""Exact ratio rounding and UTC time helpers against plain Python arithmetic."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from costlens.functions.columns import (
    epoch_ms_to_seconds_ts, epoch_ms_utc_date, minutes_one_decimal, ratio_half_up,
    truncate_seconds, utc_date, utc_hour, utc_minute)


def _expected(num: Decimal, weight: int, den: Decimal, scale: int):
    if den == 0:
        return None
    exact = num * weight / den
    quantum = Decimal(1).scaleb(-scale)
    magnitude = abs(exact).quantize(quantum, rounding=ROUND_HALF_UP)
    return magnitude if exact >= 0 else -magnitude


def test_ratio_half_up_matches_decimal_rounding(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(300):
        num = Decimal(rng.randint(-10**12, 10**12)).scaleb(-8)
        weight = rng.randint(0, 10**7)
        den = rng.randint(0, 10**8)
        rows.append((num, weight, den))
    # Exact ties at the fourth decimal, both signs, and a zero denominator.
    rows += [(Decimal("0.00005"), 1, 1), (Decimal("-0.00005"), 1, 1), (Decimal("1"), 1, 0),
             (Decimal("2.5"), 1, 10000), (Decimal("-2.5"), 1, 10000)]
    df = spark.createDataFrame(rows, "num decimal(38,8), weight bigint, den bigint")
    out = df.select("num", "weight", "den",
                    ratio_half_up(F.col("num"), 8, F.col("den"), 0, 4, weight=F.col("weight")).alias("r"))
    for row in out.collect():
        assert row.r == _expected(row.num, row.weight, Decimal(row.den), 4), row


def test_ratio_of_decimals_with_different_scales(spark):
    df = spark.createDataFrame([(Decimal("12.35"), Decimal("16.4667"))],
                               "a decimal(38,2), b decimal(38,4)")
    value = df.select(ratio_half_up(F.col("a"), 2, F.col("b"), 4, 2).alias("r")).first().r
    assert value == _expected(Decimal("12.35"), 1, Decimal("16.4667"), 2)


def test_minutes_round_half_up(spark):
    df = spark.createDataFrame([(90000,), (3000,), (2999,), (0,)], "ms bigint")
    got = [r.m for r in df.select(minutes_one_decimal(F.col("ms")).alias("m")).collect()]
    assert got == [1.5, 0.1, 0.0, 0.0]


def test_utc_parts_ignore_session_time_zone(spark):
    ts = dt.datetime(2024, 3, 10, 23, 59, 30, tzinfo=dt.timezone.utc)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.createDataFrame([(ts, int(ts.timestamp() * 1000) + 999)], "ts timestamp, ms bigint")
        row = df.select(utc_date(F.col("ts")).alias("d"), utc_hour(F.col("ts")).alias("h"),
                        utc_minute(F.col("ts")).alias("m"),
                        F.unix_seconds(truncate_seconds(F.col("ts"), 3600)).alias("hour_start"),
                        epoch_ms_utc_date(F.col("ms")).alias("md"),
                        F.unix_seconds(epoch_ms_to_seconds_ts(F.col("ms"))).alias("sec")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.d == dt.date(2024, 3, 10) and row.h == 23 and row.m == 59
    assert row.hour_start == int(dt.datetime(2024, 3, 10, 23, tzinfo=dt.timezone.utc).timestamp())
    assert row.md == dt.date(2024, 3, 10)
    assert row.sec == int(ts.timestamp())
