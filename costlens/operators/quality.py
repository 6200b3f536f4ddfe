"""Duplicate handling and data-quality checks.

All of these are aggregations with partial (map-side) aggregation, so a key
that holds a large share of the rows is reduced before the shuffle; no
window ever has to hold one key's rows in a single task.

Maps cannot be compared or grouped in Spark, so whole-row comparisons use
each map's entries sorted by key: two maps are equal when they hold the same
key-value pairs, whatever their order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from costlens.operators.pricing import price_columns, price_match


KEY_SLOTS = 1 << 20


def comparable(df: DataFrame, column: str) -> Column:
    """A column in a form that can be compared and grouped (maps as sorted entries)."""
    field = df.schema[column]
    col = F.col(f"`{column}`")
    if isinstance(field.dataType, MapType):
        return F.array_sort(F.map_entries(col))
    return col


def _row_struct(df: DataFrame) -> Column:
    return F.struct(*[comparable(df, c).alias(c) for c in df.columns])


def row_digest(df: DataFrame) -> Column:
    """A 128-bit digest of a whole row: equal rows have equal ones, and NULL differs from any value."""
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.md5(F.to_json(_row_struct(df), options))


def missing_rows(source: DataFrame, copy: DataFrame) -> DataFrame:
    """One row: how many rows of ``source`` its copy lacks, repeated rows counted each time.

    Rows are compared by the source's columns. Only digests are shuffled, and equal
    ones are counted before that.
    """
    sides = [df.select(row_digest(df.select(source.columns)).alias("row"), F.lit(sign).alias("sign"))
             for df, sign in ((source, 1), (copy, -1))]
    left = sides[0].union(sides[1]).groupBy("row").agg(F.sum("sign").alias("surplus"))
    return left.agg(F.coalesce(F.sum(F.greatest("surplus", F.lit(0))), F.lit(0)).alias("missing"))


def count_duplicates(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row: ``rows - distinct keys``; a NULL key part counts as one value."""
    return df.agg((F.count(F.lit(1)) - F.count_distinct(F.struct(*key))).alias("surplus_rows"))


def surplus_by_table(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """``table_name, key_columns, surplus_rows`` for each (table, identifying key)."""
    parts = [count_duplicates(df, key).select(
        F.lit(name).alias("table_name"), F.lit(",".join(key)).alias("key_columns"),
        F.col("surplus_rows").cast("bigint").alias("surplus_rows"))
        for name, (df, key) in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def list_duplicates(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Every row after the first for its key, the first being the least by ``order``.

    Only rows of repeated keys go further than their scan. They are folded into
    (distinct row, copies); the first row per key is a ``min`` over an ordered
    struct. Each distinct row is then emitted ``copies`` times, one less for the
    key's first row, so exact repeats appear once less than they occur.
    """
    df = _with_repeated_key(df, key)
    comparable_cols = [comparable(df, c).alias(c) for c in df.columns]
    folded = df.groupBy(*comparable_cols).agg(F.count(F.lit(1)).alias("_copies"))
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    ranked = folded.select("*", F.struct(*[F.col(f"`{c}`") for c in order], row).alias("_rank"))
    first = ranked.groupBy(*[F.col(k).alias(f"_key_{k}") for k in key]).agg(
        F.min("_rank").alias("_first"))
    joined = ranked.join(first, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in key], "inner")
    emit = F.when(F.col("_rank") == F.col("_first"), F.col("_copies") - 1).otherwise(F.col("_copies"))
    repeated = joined.select(*[F.col(f"`{c}`") for c in df.columns],
                             emit.alias("_emit")).where(F.col("_emit") > 0)
    return repeat_rows(repeated, "_emit").select(*[_restore(df, c) for c in df.columns])


def _with_repeated_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows whose key occurs more than once; a NULL key part counts as one value.

    The repeated keys may be many, so what every executor gets is only which of
    ``KEY_SLOTS`` hash values they have. That keeps rows with other keys from being
    shuffled; the keys themselves decide about the rest.
    """
    repeated = df.groupBy(*[F.col(k).alias(f"_key_{k}") for k in key]).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    slots = repeated.select(F.pmod(F.xxhash64(*[f"_key_{k}" for k in key]), F.lit(KEY_SLOTS)).alias("_slot")).distinct()
    near = df.join(F.broadcast(slots), F.pmod(F.xxhash64(*key), F.lit(KEY_SLOTS)) == F.col("_slot"), "left_semi")
    return near.join(repeated, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in key]), "left_semi")


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 10000) -> DataFrame:
    """Each row ``count_col`` times, without building one huge array per row.

    A row is first split into chunks of at most ``chunk`` copies, the chunks
    are spread over tasks, and each chunk then expands on its own.
    """
    chunks = df.select("*", F.explode(F.sequence(
        F.lit(0), F.floor((F.col(count_col) - 1) / chunk).cast("int"))).alias("_chunk"))
    hashable = [F.col(f"`{f.name}`") for f in chunks.schema.fields
                if not isinstance(f.dataType, MapType)]
    spread = chunks.repartition(F.xxhash64(*hashable))
    size = F.least(F.lit(chunk), F.col(count_col) - F.col("_chunk") * chunk).cast("int")
    out = spread.select("*", F.explode(F.array_repeat(F.lit(True), size)).alias("_copy"))
    return out.drop("_chunk", "_copy", count_col)


def _restore(df: DataFrame, column: str) -> Column:
    if isinstance(df.schema[column].dataType, MapType):
        return F.map_from_entries(F.col(f"`{column}`")).alias(column)
    return F.col(f"`{column}`")


def remove_duplicates(df: DataFrame, key: Sequence[str], keep: str = "none",
                      order: Sequence[str] = ()) -> DataFrame:
    """Repair duplicated keys.

    ``keep='none'`` keeps rows whose key occurs once, plus rows with a NULL
    key part, and removes every copy of a repeated non-NULL key.
    ``keep='first'`` keeps one row per key instead: the least by ``order``
    (ties broken by the row itself), NULL keys included as one key.
    """
    if keep == "first":
        ordering = F.struct(*[F.col(c) for c in order],
                            *[comparable(df, c).alias(c) for c in df.columns])
        best = df.groupBy(*key).agg(F.min_by(F.struct(*[F.col(f"`{c}`") for c in df.columns]),
                                             ordering).alias("_r"))
        return best.select(*[F.col("_r")[c].alias(c) for c in df.columns])
    if keep != "none":
        raise ValueError(f"keep must be 'none' or 'first', not {keep!r}")
    has_null = F.lit(False)
    for k in key:
        has_null = has_null | F.col(k).isNull()
    repeated = (df.where(~has_null).groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select(*key))
    return df.join(repeated, list(key), "left_anti").select(*df.columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct whole row; maps compare as sets of entries."""
    return (df.select(*[comparable(df, c).alias(c) for c in df.columns]).distinct()
            .select(*[_restore(df, c) for c in df.columns]))


def row_counts(df: DataFrame) -> DataFrame:
    """One row: rows, distinct rows, and distinct rows among rows with no NULL column.

    One aggregation by the whole row (copies fold map-side), then one pass
    over the distinct rows gives all three counts.
    """
    columns = [comparable(df, c).alias(c) for c in df.columns]
    distinct = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    no_nulls = F.lit(True)
    for c in df.columns:
        no_nulls = no_nulls & F.col(f"`{c}`").isNotNull()
    return distinct.agg(F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("row_count"),
                        F.count(F.lit(1)).alias("distinct_rows"),
                        F.count_if(no_nulls).alias("distinct_rows_without_nulls"))


def row_counts_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`row_counts` for several tables, one row per ``table_name``."""
    parts = [row_counts(df).select(F.lit(name).alias("table_name"), "row_count",
                                   "distinct_rows", "distinct_rows_without_nulls")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def link_check(name: str, child: DataFrame, parent_keys: DataFrame,
               keys: Sequence[str]) -> DataFrame:
    """One row: how many ``child`` rows have (``matched``) or lack a parent key.

    The parent side is reduced to distinct keys, so a child row is counted
    once however many parents share its key.
    """
    flagged = parent_keys.select(*keys).distinct().withColumn("_hit", F.lit(True))
    joined = child.select(*keys).join(flagged, list(keys), "left")
    return joined.agg(F.lit(name).alias("check_name"),
                      F.count_if(F.col("_hit").isNotNull()).alias("matched"),
                      F.count_if(F.col("_hit").isNull()).alias("unmatched"))


def usage_price_check(usage: DataFrame, list_prices: DataFrame) -> DataFrame:
    """One row: usage rows with and without a matching price (repeats counted)."""
    u = usage.select("cloud", "sku_name", "usage_start_time", "usage_end_time").alias("u")
    p = price_columns(list_prices).alias("p")
    matched = u.join(p, price_match(u, p), "left_semi").agg(F.count(F.lit(1)).alias("n"))
    total = usage.agg(F.count(F.lit(1)).alias("n")).scalar()
    return matched.select(F.lit("usage_to_prices").alias("check_name"),
                          F.col("n").alias("matched"), (total - F.col("n")).alias("unmatched"))


def usage_metadata_coverage(cost: DataFrame) -> DataFrame:
    """Distinct runs, clusters, warehouses, pools, notebooks and flows that usage refers to."""
    meta = F.col("usage_metadata")
    return cost.agg(
        F.count_distinct(meta["job_run_id"]).alias("job_runs"),
        F.count_distinct(meta["cluster_id"]).alias("clusters"),
        F.count_distinct(meta["warehouse_id"]).alias("warehouses"),
        F.count_distinct(meta["instance_pool_id"]).alias("instance_pools"),
        F.count_distinct(meta["notebook_id"]).alias("notebooks"),
        F.count_distinct(meta["dlt_pipeline_id"]).alias("dlt_pipelines"))


def usage_metadata_filled(cost: DataFrame) -> DataFrame:
    """Which ids billing fills in: usage rows per combination of filled metadata fields.

    ``filled_ids`` lists the names of the fields that are not NULL, in order,
    separated by commas; it is empty where usage carries no id at all.
    """
    names = cost.schema["usage_metadata"].dataType.names
    filled = F.concat_ws(",", *[F.when(F.col("usage_metadata")[n].isNotNull(), F.lit(n)) for n in sorted(names)])
    return cost.groupBy(filled.alias("filled_ids")).agg(F.count(F.lit(1)).alias("usage_rows"))
