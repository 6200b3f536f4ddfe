"""Archiving append-only telemetry as a restartable stream.

A file-source stream over the folder where new Parquet files of a table
land, written by a Parquet file sink. Progress (which files were read) lives
in the checkpoint and the sink's commit log, so a stopped stream restarts
where it left off without losing or repeating rows, and files that arrive
late or out of order are still archived - unlike the batch cursor, which
skips rows at or below its watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def archive_stream(spark: SparkSession, source_dir: str, schema: StructType, target_dir: str,
                   checkpoint_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Process every file currently in ``source_dir`` into ``target_dir``, then stop.

    ``trigger(availableNow=True)`` drains the backlog in bounded batches and
    returns; run it again (for example hourly) to pick up new files. The
    target folder must belong to this stream alone.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    query = (stream.writeStream.format("parquet")
             .option("checkpointLocation", checkpoint_dir)
             .outputMode("append")
             .trigger(availableNow=True)
             .start(target_dir))
    query.awaitTermination()


def read_archive(spark: SparkSession, target_dir: str) -> DataFrame:
    """The committed rows of a stream archive (the sink's log decides which files count)."""
    return spark.read.parquet(target_dir)
