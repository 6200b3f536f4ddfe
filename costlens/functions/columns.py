"""Column expressions shared by the operators.

Time helpers work on epoch arithmetic, so UTC days, hours and minutes come
out the same whatever the session time zone is. Rounding helpers compute
ratios exactly on unscaled decimal integers and round half away from zero,
which is what a ``round(x, n)`` on an exact decimal gives.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column) -> Column:
    """UTC hour of day (0-23) of a timestamp."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def utc_minute(ts: Column) -> Column:
    """Minute of the hour (0-59) of a timestamp."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(3600)) / 60).cast("int")


def truncate_seconds(ts: Column, seconds: int) -> Column:
    """Timestamp truncated to a whole number of seconds (60 = minute, 3600 = hour)."""
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(seconds)))


def epoch_ms_to_seconds_ts(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp truncated to whole seconds."""
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(1000)))


def epoch_ms_utc_date(ms: Column) -> Column:
    """UTC date of an instant given in epoch milliseconds."""
    return F.date_from_unix_date(F.floor(ms / (SECONDS_PER_DAY * 1000)).cast("int"))


def month_start(date: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(date, "MM")


def blank_to_null(text: Column) -> Column:
    """NULL for empty or whitespace-only text; other text unchanged."""
    return F.when(F.regexp_like(text, F.lit(r"^\s*$")), F.lit(None)).otherwise(text)


def _unscaled(value: Column, scale: int) -> Column:
    """The integer ``value * 10**scale`` as decimal(38,0), exact for a decimal of that scale."""
    if scale == 0:
        return value.cast("decimal(38,0)")
    return (value * F.lit(Decimal(10) ** scale)).cast("decimal(38,0)")


def _floor_div(numerator: Column, denominator: Column) -> Column:
    """Exact floor of a non-negative decimal integer ratio (denominator > 0)."""
    whole = (numerator - numerator % denominator) / denominator
    return whole.cast("decimal(38,0)")


def ratio_half_up(numerator: Column, numerator_scale: int,
                  denominator: Column, denominator_scale: int,
                  scale: int, weight: Column | None = None) -> Column:
    """``round(numerator * weight / denominator, scale)`` exactly, half away from zero.

    ``numerator`` and ``denominator`` are decimals (or integers) with the given
    scales; ``weight`` is an optional integer multiplier. The result is
    decimal(38, scale), NULL when the denominator is zero or any input is NULL.
    Working on unscaled integers avoids the double rounding that a decimal
    division at a fixed result scale would introduce.
    """
    n = _unscaled(numerator, numerator_scale)
    if weight is not None:
        n = (n * weight.cast("decimal(20,0)")).cast("decimal(38,0)")
    d = _unscaled(denominator, denominator_scale)
    shift = scale + denominator_scale - numerator_scale
    if shift >= 0:
        a = _unscaled(n, 0) if shift == 0 else (n * F.lit(Decimal(10) ** shift)).cast("decimal(38,0)")
        b = d
    else:
        a = n
        b = (d * F.lit(Decimal(10) ** (-shift))).cast("decimal(38,0)")
    abs_a, abs_b = F.abs(a), F.abs(b)
    rounded = _floor_div(abs_a * 2 + abs_b, abs_b * 2)
    negative = (a < 0) != (b < 0)
    signed = F.when(negative, -rounded).otherwise(rounded)
    result = (signed / F.lit(Decimal(10) ** scale)) if scale else signed
    return F.when(b == 0, F.lit(None)).otherwise(result.cast(f"decimal(38,{scale})"))


def minutes_one_decimal(duration_ms: Column) -> Column:
    """Milliseconds as minutes, rounded half up to one decimal, as a double."""
    return ratio_half_up(duration_ms, 0, F.lit(60000), 0, 1).cast("double")
