"""Reading the platform's source tables.

Each table is a Parquet dataset named ``<name>.parquet`` below one folder.
Readers only declare the scan; Catalyst prunes columns and pushes filters
into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = (
    "workspaces", "list_prices", "node_types", "column_catalog",
    "billing_usage", "cluster_history", "node_timeline", "api_pages",
    "query_history",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One source table as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


class SourceTables:
    """Lazy access to the source tables of one folder: ``SourceTables(spark, d).billing_usage``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_TABLES:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.tables_dir, name)
        return self._frames[name]

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)
