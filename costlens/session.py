"""Session settings and the shared folder that sinks write under."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every costlens job relies on: UTC days, adaptive execution with
# skew-join splitting, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "costlens", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``shuffle_partitions`` is left to the cluster's own setting unless given.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Sinks and lineage cuts write below it, so every executor can read what
    another wrote. It must be set on the session (or the SparkContext).
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that all "
            "executors share (for example an object-store or HDFS path)")
    return configured.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and read it back.

    Later plans start from the checkpoint, so the work before it runs once
    and survives lost executors. The session must name a shared folder.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        # The session names the shared folder; the context checkpoints there.
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared folder for one run's output."""
    return f"{shared_dir(spark)}/costlens/{purpose}-{uuid.uuid4().hex}"
