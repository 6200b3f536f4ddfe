"""Monthly rate settings made dense: one row per calendar month.

Settings are sparse (``MM-yyyy -> rate``); a month without one carries the
latest earlier rate forward. Each setting is paired with the next one's
month and expands to the months it covers with ``explode(sequence(...))``,
over an inline relation, so the calendar costs no shuffle and no Python
worker.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens import config


def _parse_month(text: str) -> dt.date:
    month, year = text.split("-")
    return dt.date(int(year), int(month), 1)


def _setting_spans(settings: dict[str, str]) -> list[tuple[dt.date, dt.date | None, str]]:
    """(first month, next setting's month or None for the last, rate), in month order."""
    points = sorted((_parse_month(k), v) for k, v in settings.items())
    spans = []
    for i, (month, rate) in enumerate(points):
        following = points[i + 1][0] if i + 1 < len(points) else None
        spans.append((month, following, rate))
    return spans


def densify_monthly(spark: SparkSession, settings: dict[str, str], value_name: str,
                    value_type: str = "decimal(5,4)") -> DataFrame:
    """``month_date, <value_name>``: every month from the first to the last setting, inclusive."""
    spans = _setting_spans(settings)
    values = ", ".join(
        f"(DATE'{start.isoformat()}', "
        f"{'DATE' + repr(following.isoformat()) if following else 'CAST(NULL AS DATE)'}, "
        f"'{rate}')" for start, following, rate in spans)
    inline = spark.sql(f"SELECT * FROM VALUES {values} AS t(first_month, next_month, rate)")
    last_month = F.coalesce(F.add_months(F.col("next_month"), -1), F.col("first_month"))
    return inline.select(
        F.explode(F.sequence("first_month", last_month, F.expr("interval 1 month")))
        .alias("month_date"),
        F.col("rate").cast(value_type).alias(value_name))


def dbu_discounts(spark: SparkSession, settings: dict[str, str] | None = None) -> DataFrame:
    """``month_date, discount`` for every configured month."""
    return densify_monthly(spark, settings or config.DBU_DISCOUNTS, "discount")


def infra_markups(spark: SparkSession, settings: dict[str, str] | None = None) -> DataFrame:
    """``month_date, amount`` for every configured month."""
    return densify_monthly(spark, settings or config.INFRA_MARKUPS, "amount")


def rate_schedule(spark: SparkSession, discounts: dict[str, str] | None = None,
                  markups: dict[str, str] | None = None) -> DataFrame:
    """``month_date, discount, markup``: the months that have both rates.

    Both calendars have one row per configured month, so the join is
    between two small inline relations.
    """
    markup = infra_markups(spark, markups).withColumnRenamed("amount", "markup")
    return dbu_discounts(spark, discounts).join(F.broadcast(markup), "month_date", "inner")
