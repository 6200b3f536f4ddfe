"""Saved API response pages: one stored page per row, records in a JSON array.

Listing endpoints return pages such as ``{"runs": [...], "next_page_token": ...}``.
These functions turn stored pages into one row per record on the executors,
tagged with the workspace that served the page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens import config

# URL path suffix of each listing endpoint and the body field holding its records.
ENDPOINT_FIELDS = (
    ("/jobs/runs/list", "runs"),
    ("/jobs/list", "jobs"),
    ("/clusters/list", "clusters"),
    ("/pipelines", "statuses"),
    ("/instance-pools/list", "instance_pools"),
    ("/sql/dashboards", "results"),
    ("/sql/warehouses", "warehouses"),
    ("/workspace/list", "objects"),
)


def workspace_id_from_url(url: Column, prefix: str = config.WORKSPACE_URL_PREFIX) -> Column:
    """Digits right after ``prefix`` at the start of the URL, as text; NULL when absent.

    Case-sensitive, untrimmed; leading zeros are kept.
    """
    escaped = "".join("\\" + ch if not ch.isalnum() else ch for ch in prefix)
    digits = F.regexp_extract(url, f"^{escaped}([0-9]+)", 1)
    return F.when(digits == "", F.lit(None)).otherwise(digits)


def url_path(url: Column) -> Column:
    """The URL path after the host, without query or fragment."""
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)


def record_field(path: Column) -> Column:
    """The body field that holds the records of the endpoint at ``path``."""
    expr = None
    for suffix, field in ENDPOINT_FIELDS:
        cond = path.endswith(F.lit(suffix))
        expr = F.when(cond, F.lit(field)) if expr is None else expr.when(cond, F.lit(field))
    return expr.otherwise(F.lit(None))


def read_pages(pages: DataFrame, prefix: str = config.WORKSPACE_URL_PREFIX) -> DataFrame:
    """One row per record of every page whose JSON body holds its endpoint's array.

    Columns: source_url, fetched_at, workspace_id, endpoint, record_field,
    record_index (0-based) and record (the element as JSON text). A page
    stored twice gives its records twice; pages that are not JSON, or lack
    the field, give none. The body is parsed once, into all known fields.
    """
    fields = sorted({field for _, field in ENDPOINT_FIELDS})
    body_type = "struct<" + ",".join(f"`{f}`:array<string>" for f in fields) + ">"
    parsed = pages.select(
        "source_url", "fetched_at",
        workspace_id_from_url(F.col("source_url"), prefix).alias("workspace_id"),
        url_path(F.col("source_url")).alias("endpoint"),
        F.from_json("body", body_type).alias("b"))
    parsed = parsed.withColumn("record_field", record_field(F.col("endpoint")))
    records = None
    for field in fields:
        records = (F.when(F.col("record_field") == field, F.col("b")[field]) if records is None
                   else records.when(F.col("record_field") == field, F.col("b")[field]))
    return (parsed.select("source_url", "fetched_at", "workspace_id", "endpoint", "record_field",
                          F.posexplode(records).alias("record_index", "record"))
            .select("source_url", "fetched_at", "workspace_id", "endpoint", "record_field",
                    F.col("record_index").cast("int").alias("record_index"), "record"))


def endpoint_records(pages: DataFrame, suffix: str, field: str,
                     prefix: str = config.WORKSPACE_URL_PREFIX,
                     ok_only: bool = True) -> DataFrame:
    """Records of one endpoint as JSON text: workspace_id, fetched_at, record_index, record.

    With ``ok_only`` only pages answered with HTTP 200 count, so throttled
    and error pages are skipped.
    """
    selected = pages
    if ok_only:
        selected = selected.where(F.col("status_code") == 200)
    selected = selected.where(url_path(F.col("source_url")).endswith(F.lit(suffix)))
    body = F.from_json("body", f"struct<`{field}`:array<string>>")[field]
    return selected.select(
        workspace_id_from_url(F.col("source_url"), prefix).alias("workspace_id"),
        "fetched_at", F.posexplode(body).alias("record_index", "record"))
