"""Incremental and keyed loading into a :class:`~costlens.sources.store.TableStore`.

* :func:`archive_incremental` appends source rows whose cursor is strictly
  above the archive's high watermark (creating the archive when missing);
  the watermark is a literal, so the filter reaches the Parquet scan.
* :func:`snapshot_replace` replaces a table's rows and schema.
* :func:`load_batch` is the keyed load used for runs, tasks and objects:
  skip an empty batch, drop exact duplicates, and append what is new: new keys
  and newer copies of known ones. Readers take the newest copy of each key.
  Reloading the same batch changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.functions.documents import drop_empty_columns
from costlens.operators.quality import distinct_rows, missing_rows
from costlens.session import cut_lineage
from costlens.sources.store import TableStore

EPOCH_FLOOR = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)


def high_watermark(df: DataFrame, cursor: str, by: Sequence[str] = ()) -> DataFrame:
    """Greatest cursor overall (one row) or per ``by`` group, NULL cursors ignored."""
    if by:
        return df.groupBy(*by).agg(F.max(cursor).alias("watermark"))
    return df.agg(F.max(cursor).alias("watermark"))


def _watermark_value(df: DataFrame | None, cursor: str):
    if df is None:
        return None
    return df.agg(F.max(cursor).alias("w")).first()["w"]


def archive_incremental(source: DataFrame, store: TableStore, name: str, cursor: str,
                        floor=EPOCH_FLOOR) -> DataFrame:
    """Append source rows with ``cursor`` strictly above the archive's maximum.

    The maximum is ``floor`` when the archive is missing or empty. Rows at or
    below it (late arrivals) and rows with a NULL cursor are not archived.
    New source columns are added to the archive; older rows read NULL there.
    An empty delta leaves the archive untouched. Returns the archive.
    """
    current = store.read(name)
    watermark = _watermark_value(current, cursor)
    if watermark is None:
        watermark = floor
    delta = source.where(F.col(cursor) > F.lit(watermark))
    if current is None:
        store.replace(name, delta)
    else:
        append_evolving(delta, store, name)
    return store.read(name)


def archive_tables(sources: Mapping[str, tuple[DataFrame, str]], store: TableStore) -> DataFrame:
    """Archive several tables, each by its own cursor column, and report what each run did.

    ``sources`` maps a table's name to its rows and cursor. One row per table:
    ``table_name``, ``cursor_column``, ``watermark`` (the archive's greatest cursor
    before the run, NULL if it had none), ``rows_before``, ``rows_appended``,
    ``rows_after`` and ``rows_left_behind``, the source rows that the archive still
    lacks because they arrived after newer ones. Repeated rows count each time.
    """
    report = []
    for name, (source, cursor) in sources.items():
        before = store.read(name)
        rows, watermark = before.agg(F.count(F.lit(1)), F.max(cursor)).first() if before is not None else (0, None)
        archived = archive_incremental(source, store, name, cursor)
        after = archived.count()
        report.append((name, cursor, watermark, rows, after - rows, after, missing_rows(source, archived).first()[0]))
    spark = store.spark
    return spark.createDataFrame(report, "table_name string, cursor_column string, watermark timestamp, rows_before bigint, "
                                         "rows_appended bigint, rows_after bigint, rows_left_behind bigint")


def append_evolving(df: DataFrame, store: TableStore, name: str) -> DataFrame | None:
    """Append a batch that may add columns; older rows read NULL in them.

    An empty batch leaves the table as it is.
    """
    if not df.isEmpty():
        store.append(name, df)
    return store.read(name)


def snapshot_replace(df: DataFrame, store: TableStore, name: str,
                     skip_empty: bool = False) -> DataFrame | None:
    """Replace the table's rows and schema with ``df``.

    With ``skip_empty`` an empty batch leaves the table as it is (document
    snapshots); otherwise the table is replaced unconditionally (table copies).
    """
    if skip_empty:
        # Materialised once, so the emptiness check and the write share it.
        df = cut_lineage(df)
        if df.isEmpty():
            return store.read(name)
    store.replace(name, df)
    return store.read(name)


def replace_snapshots(tables: Mapping[str, DataFrame], store: TableStore) -> dict[str, DataFrame]:
    """Overwrite the archived copy of each snapshot table with its current contents."""
    return {name: snapshot_replace(df, store, name) for name, df in tables.items()}


def incremental_by_partition(batch: DataFrame, target: DataFrame | None, cursor: str,
                             by: Sequence[str] = ("workspace_id",),
                             inclusive: bool = True) -> DataFrame:
    """Rows of ``batch`` newer than the target's own watermark in their partition.

    ``inclusive`` keeps rows at the watermark (runs re-fetched at the last
    start time); partitions the target has never seen load completely. The
    watermark table has one row per partition value and is joined, not
    collected.
    """
    if target is None:
        return batch
    marks = high_watermark(target, cursor, by)
    joined = batch.join(marks, list(by), "left")
    newer = (F.col(cursor) >= F.col("watermark")) if inclusive else (F.col(cursor) > F.col("watermark"))
    return joined.where(F.col("watermark").isNull() | newer).drop("watermark")


def newest_copies(table: DataFrame, key: Sequence[str], newest: str = "snapshot_time") -> DataFrame:
    """One row per key of a table that keeps every loaded copy: the greatest by ``newest`` (NULL lowest)."""
    values = [c for c in table.columns if c not in key]
    best = table.groupBy(*key).agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in values]), F.struct(newest)).alias("_r"))
    return best.select(*key, *[F.col("_r")[c].alias(c) for c in values])


def not_stored(batch: DataFrame, stored: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose ``columns`` equal those of no stored row, NULL being equal to NULL."""
    known = stored.select(*[F.col(c).alias(f"_stored_{c}") for c in columns]).distinct()
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_stored_{c}")) for c in columns])
    return batch.join(known, same, "left_anti")


def load_batch(batch: DataFrame, store: TableStore, name: str, key: Sequence[str],
               newest: str = "snapshot_time", mode: str = "merge",
               drop_empty: bool = False, month: Column | None = None) -> DataFrame | None:
    """Keyed load of one extracted batch; returns the table after the load, one row per key.

    ``mode='merge'`` adds new keys and newer copies of existing ones;
    ``mode='insert'`` only adds keys that are not yet stored (all rows of a key
    that the batch repeats), and returns every stored row. Rows are only ever
    appended, so a load reads no more of the table than its keys, writes no more
    than the batch, and can be repeated after a stop. ``drop_empty`` leaves out
    columns that are NULL throughout the batch. ``month``, a date or text, puts
    the rows into partitions.
    """
    # The batch is materialised once (in the shared checkpoint folder), so
    # the emptiness check, the comparison and the write do not recompute it.
    batch = cut_lineage(batch)
    current = store.read(name)
    if not batch.isEmpty():
        rows = distinct_rows(drop_empty_columns(batch) if drop_empty else batch)
        if month is not None:
            rows = rows.withColumn("load_month", F.substring(month.cast("string"), 1, 7))
        if current is not None:
            rows = cut_lineage(not_stored(rows, current, key if mode == "insert" else [*key, newest]))
        if current is None or not rows.isEmpty():
            store.append(name, rows, None if month is None else "load_month")
            current = store.read(name)
    return current if current is None or mode == "insert" else newest_copies(current, key, newest)
