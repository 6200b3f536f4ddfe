"""The tables of one warehouse folder: plain Parquet datasets that only grow.

A table is a folder of dated snapshots, each partitioned by load
(``list_prices/snapshot=20240701-020000-000000/load_id=...``). An append is a new
partition, which Spark puts in place as a whole. Replacing a table, rows and
schema, writes the next snapshot, and readers move on to it once it is complete.
Nothing is deleted here: how long old snapshots are kept is up to the storage's
retention rules. Tables with a key keep every copy that was loaded of a row; see
:func:`~costlens.sources.loading.newest_copies`. One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def snapshots(self, name: str) -> list[str]:
        """The folders of a table's complete snapshots, oldest first."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.table_dir(name)}/snapshot=*/load_id=*/_SUCCESS")
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return sorted({status.getPath().getParent().getParent().toString() for status in files.globStatus(path) or []})

    def exists(self, name: str) -> bool:
        return bool(self.snapshots(name))

    def read(self, name: str) -> DataFrame | None:
        """The newest snapshot with the columns of all its files; None if there is no such table."""
        folders = self.snapshots(name)
        return self.spark.read.option("mergeSchema", "true").parquet(folders[-1]).drop("load_id") if folders else None

    def replace(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Write ``df`` as the whole table. It may be computed from the table itself."""
        now = _now()
        rows = _gathered(df, partition_by)
        rows.write.partitionBy(*[partition_by] if partition_by else []).parquet(
            f"{self.table_dir(name)}/snapshot={now}/load_id={now}")

    def append(self, name: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Add rows to the table, creating it when missing. Older rows read NULL in new columns."""
        folders = self.snapshots(name)
        if not folders:
            self.replace(name, df, partition_by)
            return
        # Only partitions that receive rows are overwritten, and those of a new load hold none yet.
        rows = _gathered(df, partition_by).withColumn("load_id", F.lit(_now()))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "load_id", *[partition_by] if partition_by else []).parquet(folders[-1])


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d-%H%M%S-%f")


def _gathered(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Rows dealt so that each partition gets few files, and a large one several."""
    return df.hint("rebalance", partition_by) if partition_by else df
