"""Entities extracted from saved listing pages: jobs, runs, tasks, clusters, inventories.

Every extractor reads the pages of one endpoint answered with HTTP 200,
keeps one copy of each entity (the most recently fetched page wins), and
flattens it into the declared columns. ``snapshot_time`` is the fetch time
of the kept copy. Everything runs on the executors; the only shuffle is the
de-duplication by entity key.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens import config
from costlens.functions.documents import (
    conform, entries_map, flatten_columns, infer_key_types, parse_record, record_entries,
    text_columns, text_schema)
from costlens.sources.pages import endpoint_records


@dataclass(frozen=True)
class EntitySpec:
    """How one endpoint's records become a table."""
    table: str
    suffix: str
    field: str
    key: tuple[str, ...]
    key_types: tuple[str, ...]
    columns: dict[str, str]
    promote: tuple[str, ...] = ()
    drop: tuple[str, ...] = ()
    per_workspace: bool = True
    derived: tuple[str, ...] = field(default=("workspace_id", "snapshot_time"))
    # Columns that live inside a promoted object: column -> object key.
    nested: dict[str, str] = field(default_factory=dict)


JOBS = EntitySpec(
    table="jobs", suffix="/jobs/list", field="jobs",
    key=("job_id",), key_types=("bigint",), promote=("settings", "deployment"),
    nested={**{c: "settings" for c in ("name", "max_concurrent_runs", "timeout_seconds", "format",
                                       "schedule", "email_notifications", "tags")},
            "kind": "deployment", "metadata_file_path": "deployment"},
    columns={
        "job_id": "bigint", "workspace_id": "string", "creator_user_name": "string",
        "created_time": "bigint", "run_as_user_name": "string", "name": "string",
        "max_concurrent_runs": "bigint", "timeout_seconds": "bigint", "format": "string",
        "schedule": "string", "email_notifications": "string", "tags": "string",
        "kind": "string", "metadata_file_path": "string", "snapshot_time": "timestamp"})

RUNS = EntitySpec(
    table="job_runs", suffix="/jobs/runs/list", field="runs",
    key=("run_id",), key_types=("bigint",), promote=("state", "schedule"), drop=("tasks",),
    derived=("id", "workspace_id", "snapshot_time"),
    nested={**{c: "state" for c in ("life_cycle_state", "result_state", "state_message",
                                    "user_cancelled_or_timedout")},
            **{c: "schedule" for c in ("quartz_cron_expression", "timezone_id", "pause_status")}},
    columns={
        "id": "string", "workspace_id": "string", "run_id": "bigint", "job_id": "bigint",
        "creator_user_name": "string", "number_in_job": "bigint",
        "original_attempt_run_id": "bigint", "run_name": "string", "run_type": "string",
        "format": "string", "trigger": "string", "start_time": "bigint", "end_time": "bigint",
        "setup_duration": "bigint", "execution_duration": "bigint",
        "cleanup_duration": "bigint", "run_duration": "bigint", "life_cycle_state": "string",
        "result_state": "string", "state_message": "string",
        "user_cancelled_or_timedout": "string", "quartz_cron_expression": "string",
        "timezone_id": "string", "pause_status": "string", "snapshot_time": "timestamp"})

TASK_COLUMNS = {
    "task_id": "string", "workspace_id": "string", "job_id": "bigint", "run_id": "bigint",
    "task_index": "bigint", "task_key": "string", "attempt_number": "bigint",
    "start_time": "bigint", "end_time": "bigint", "setup_duration": "bigint",
    "execution_duration": "bigint", "cleanup_duration": "bigint", "cluster_id": "string",
    "spark_context_id": "string", "life_cycle_state": "string", "result_state": "string",
    "state_message": "string", "depends_on": "string", "snapshot_time": "timestamp"}

CLUSTERS = EntitySpec(
    table="clusters_pinned", suffix="/clusters/list", field="clusters",
    key=("cluster_id",), key_types=("string",), promote=("cloud_attributes",),
    nested={c: "cloud_attributes" for c in ("availability", "first_on_demand",
                                            "spot_bid_max_price")},
    columns={
        "cluster_id": "string", "workspace_id": "string", "cluster_name": "string",
        "spark_version": "string", "node_type_id": "string", "driver_node_type_id": "string",
        "cluster_source": "string", "state": "string", "state_message": "string",
        "start_time": "bigint", "last_activity_time": "bigint", "creator_user_name": "string",
        "num_workers": "bigint", "autoscale": "string", "data_security_mode": "string",
        "init_scripts": "string", "kind": "string", "availability": "string",
        "first_on_demand": "bigint", "spot_bid_max_price": "double",
        "snapshot_time": "timestamp"})

DLT_PIPELINES = EntitySpec(
    table="dlt_pipelines", suffix="/api/2.0/pipelines", field="statuses",
    key=("pipeline_id",), key_types=("string",),
    columns={
        "pipeline_id": "string", "workspace_id": "string", "name": "string", "state": "string",
        "creator_user_name": "string", "latest_updates": "string",
        "snapshot_time": "timestamp"})

INSTANCE_POOLS = EntitySpec(
    table="instance_pools", suffix="/instance-pools/list", field="instance_pools",
    key=("instance_pool_id",), key_types=("string",),
    columns={
        "instance_pool_id": "string", "workspace_id": "string", "instance_pool_name": "string",
        "node_type_id": "string", "min_idle_instances": "bigint",
        "idle_instance_autotermination_minutes": "bigint", "stats": "string",
        "snapshot_time": "timestamp"})

DASHBOARDS = EntitySpec(
    table="dashboards_preview", suffix="/sql/dashboards", field="results",
    key=("id",), key_types=("string",), promote=("options",),
    nested={c: "options" for c in ("folder_node_status", "run_as_role", "parent")},
    columns={
        "id": "string", "workspace_id": "string", "name": "string", "slug": "string",
        "user_id": "bigint", "folder_node_status": "string", "run_as_role": "string",
        "parent": "string", "tags": "string", "is_archived": "string",
        "snapshot_time": "timestamp"})

WAREHOUSES = EntitySpec(
    table="warehouses", suffix="/sql/warehouses", field="warehouses",
    key=("id",), key_types=("string",),
    columns={
        "id": "string", "workspace_id": "string", "name": "string", "cluster_size": "string",
        "min_num_clusters": "bigint", "max_num_clusters": "bigint", "auto_stop_mins": "bigint",
        "enable_serverless_compute": "string", "state": "string",
        "snapshot_time": "timestamp"})

WORKSPACE_OBJECTS = EntitySpec(
    table="workspace_objects", suffix="/workspace/list", field="objects",
    key=("object_id",), key_types=("bigint",), per_workspace=False,
    columns={
        "object_id": "bigint", "workspace_id": "string", "object_type": "string",
        "path": "string", "language": "string", "created_at": "bigint",
        "modified_at": "bigint", "snapshot_time": "timestamp"})

TASK_NESTED = {"cluster_id": "cluster_instance", "spark_context_id": "cluster_instance",
               "life_cycle_state": "state", "result_state": "state", "state_message": "state"}
TASK_OWN = {k: t for k, t in TASK_COLUMNS.items()
            if k not in ("task_id", "workspace_id", "job_id", "run_id", "task_index",
                         "snapshot_time")}

INVENTORY_SPECS = {
    "dlt_pipelines": DLT_PIPELINES,
    "instance_pools": INSTANCE_POOLS,
    "dashboards": DASHBOARDS,
    "warehouses": WAREHOUSES,
}


def _keyed_records(pages: DataFrame, spec: EntitySpec, prefix: str,
                   extra: dict[str, str] | None = None) -> DataFrame:
    """Records of the spec's endpoint with their typed key (and ``extra`` fields)."""
    records = endpoint_records(pages, spec.suffix, spec.field, prefix)
    wanted = {**dict(zip(spec.key, spec.key_types)), **(extra or {})}
    # Parsed once into its own column: every key column reads that one struct.
    parsed = records.withColumn("_p", F.from_json(F.col("record"), text_schema(wanted)))
    return parsed.select("workspace_id", "fetched_at", "record",
                         *text_columns("_p", wanted))


def latest_copies(keyed: DataFrame, group: list[str], order: list[Column],
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """One record per group: the greatest by ``order``.

    An aggregate with partial aggregation, so a key fetched many times is
    reduced map-side before the shuffle. Equal orders are broken by a hash
    of the record (any copy may win a tie) rather than by comparing record
    texts. ``carry`` columns travel with the chosen record.
    """
    ranked = keyed.groupBy(*group).agg(
        F.max_by(F.struct("record", "fetched_at", *carry),
                 F.struct(*order, F.xxhash64("record"))).alias("_k"))
    return ranked.select(*group, F.col("_k.record").alias("record"),
                         F.col("_k.fetched_at").alias("snapshot_time"),
                         *[F.col(f"_k.{c}").alias(c) for c in carry])


def _flatten(kept: DataFrame, spec: EntitySpec, columns: dict[str, str]) -> DataFrame:
    """Declared columns of the kept records, read with one native JSON parse each."""
    wanted = {k: t for k, t in columns.items() if k not in spec.derived}
    parsed = kept.withColumn("_p", F.from_json(F.col("record"), text_schema(wanted, spec.nested)))
    read = dict(zip(wanted, text_columns("_p", wanted, spec.nested)))
    # One projection in the declared order: derived columns come from the
    # kept copy, the others from the parsed record.
    ordered = [read[name] if name in read else
               (F.col(name).cast(dtype) if name in kept.columns else F.lit(None).cast(dtype)).alias(name)
               for name, dtype in columns.items()]
    return parsed.select(*ordered)


def _flatten_discovered(records: DataFrame, spec: EntitySpec) -> DataFrame:
    """Every key of the records as a column of its widest observed JSON type.

    Records are parsed into ordered variant maps: promoted objects are
    replaced by their children, names sanitised, and on a clash the later
    key wins. One aggregation finds the column types.
    """
    entries = record_entries(parse_record(F.col("record")), spec.promote, spec.drop)
    with_entries = records.withColumn("_e", entries)
    columns = {"workspace_id": "string", **infer_key_types(with_entries, "_e"),
               "snapshot_time": "timestamp"}
    wanted = {k: t for k, t in columns.items() if k not in spec.derived}
    with_map = with_entries.withColumn("_m", entries_map(F.col("_e")))
    flat = with_map.select(*[c for c in spec.derived if c in records.columns],
                           *flatten_columns(F.col("_m"), wanted))
    return conform(flat, columns)


def extract_entities(pages: DataFrame, spec: EntitySpec, columns: dict[str, str] | None = None,
                     prefix: str = config.WORKSPACE_URL_PREFIX) -> DataFrame:
    """Latest copy of every entity of ``spec``, flattened into ``columns``.

    ``columns`` defaults to the spec's declared table columns; see
    :func:`unify_page_schemas` for discovering them from the data instead.
    """
    keyed = _keyed_records(pages, spec, prefix)
    group = (["workspace_id"] if spec.per_workspace else []) + list(spec.key)
    has_key = F.lit(True)
    for k in spec.key:
        has_key = has_key & F.col(k).isNotNull()
    kept = latest_copies(keyed.where(has_key), group, [F.col("fetched_at")])
    return _flatten(kept, spec, spec.columns if columns is None else columns)


def extract_jobs(pages: DataFrame, prefix: str = config.WORKSPACE_URL_PREFIX) -> DataFrame:
    """Job definitions, one row per (workspace, job); settings promoted."""
    return extract_entities(pages, JOBS, prefix=prefix)


def kept_runs(pages: DataFrame, prefix: str = config.WORKSPACE_URL_PREFIX) -> DataFrame:
    """The run records kept per (workspace, run id): the most recently fetched copy."""
    keyed = _keyed_records(pages, RUNS, prefix).where(F.col("run_id").isNotNull())
    return latest_copies(keyed, ["workspace_id", "run_id"], [F.col("fetched_at")])


def runs_from_kept(kept: DataFrame) -> DataFrame:
    """Flatten kept run records; ``id`` is workspace and run id joined by ``_``."""
    with_id = kept.withColumn("id", F.concat_ws("_", "workspace_id", F.col("run_id").cast("string")))
    return _flatten(with_id, RUNS, RUNS.columns)


def extract_job_runs(pages: DataFrame, prefix: str = config.WORKSPACE_URL_PREFIX) -> DataFrame:
    """Runs, one row per (workspace, run id) from its newest snapshot; tasks dropped."""
    return runs_from_kept(kept_runs(pages, prefix))


def tasks_from_kept(kept: DataFrame) -> DataFrame:
    """One row per task attempt nested in the kept runs.

    Workspace, job and run ids come from the parent run; ``task_index`` is the
    1-based position in the run's task array; ``task_id`` joins workspace,
    run id, task key and attempt number with ``_``. A run whose tasks are
    missing, empty or not an array gives no rows.
    """
    task_type = "array<" + text_schema(TASK_OWN, TASK_NESTED) + ">"
    parsed = kept.withColumn("_p", F.from_json(F.col("record"),
                                               f"struct<job_id:string,tasks:{task_type}>"))
    parent = parsed.select("workspace_id", "run_id", "snapshot_time",
                           F.col("_p")["job_id"].try_cast("bigint").alias("job_id"),
                           F.col("_p")["tasks"].alias("_tasks"))
    tasks = parent.select("workspace_id", "run_id", "job_id", "snapshot_time",
                          F.posexplode("_tasks").alias("_pos", "_t"))
    flat = tasks.select(
        "workspace_id", "job_id", "run_id", "snapshot_time",
        (F.col("_pos") + 1).cast("bigint").alias("task_index"),
        *text_columns("_t", TASK_OWN, TASK_NESTED))
    with_id = flat.withColumn("task_id", F.concat_ws(
        "_", "workspace_id", F.col("run_id").cast("string"), "task_key",
        F.col("attempt_number").cast("string")))
    return conform(with_id, TASK_COLUMNS)


def extract_run_tasks(pages: DataFrame, prefix: str = config.WORKSPACE_URL_PREFIX) -> DataFrame:
    """Task attempts of the kept run copies."""
    return tasks_from_kept(kept_runs(pages, prefix))


def extract_clusters(pages: DataFrame, prefix: str = config.WORKSPACE_URL_PREFIX) -> DataFrame:
    """Pinned cluster details, one row per (workspace, cluster); cloud attributes promoted."""
    return extract_entities(pages, CLUSTERS, prefix=prefix)


def extract_inventory(pages: DataFrame, kind: str,
                      prefix: str = config.WORKSPACE_URL_PREFIX) -> DataFrame:
    """Snapshot of ``dlt_pipelines``, ``instance_pools``, ``dashboards`` or ``warehouses``."""
    return extract_entities(pages, INVENTORY_SPECS[kind], prefix=prefix)


def extract_workspace_objects(pages: DataFrame,
                              prefix: str = config.WORKSPACE_URL_PREFIX) -> DataFrame:
    """Object inventory from directory listings, two levels deep, one row per object id.

    Kept: root objects that are not directories, everything inside a
    top-level folder other than ``Users``, and everything inside a user's
    folder. Deeper listings are dropped. An object listed more than once
    keeps the copy with the greatest ``modified_at`` (NULL lowest), then the
    latest fetch.
    """
    keyed = _keyed_records(pages, WORKSPACE_OBJECTS, prefix,
                           {"path": "string", "object_type": "string",
                            "modified_at": "bigint"})
    segments = F.filter(F.split(F.coalesce(F.col("path"), F.lit("")), "/"), lambda s: s != "")
    depth = F.size(segments)
    first = F.try_element_at(segments, F.lit(1))
    keep = (((depth == 1) & ~F.coalesce(F.col("object_type") == "DIRECTORY", F.lit(False)))
            | ((depth == 2) & (first != "Users"))
            | ((depth == 3) & (first == "Users")))
    kept = latest_copies(keyed.where(keep & F.col("object_id").isNotNull()),
                         ["object_id"], [F.col("modified_at"), F.col("fetched_at")],
                         carry=("workspace_id",))
    return _flatten(kept, WORKSPACE_OBJECTS, WORKSPACE_OBJECTS.columns)


def unify_page_schemas(pages: DataFrame, spec: EntitySpec = RUNS,
                       prefix: str = config.WORKSPACE_URL_PREFIX) -> DataFrame:
    """Union of every record of one endpoint, each key a column of its widest observed type.

    Records are not de-duplicated; each keeps its workspace and fetch time
    as ``snapshot_time``. Column names and types are discovered in one
    aggregation over all records.
    """
    records = endpoint_records(pages, spec.suffix, spec.field, prefix)
    kept = records.select("workspace_id", "record", F.col("fetched_at").alias("snapshot_time"))
    return _flatten_discovered(kept, spec)


def run_load_gaps(pages: DataFrame, loaded_until: dt.datetime, prefix: str = config.WORKSPACE_URL_PREFIX) -> DataFrame:
    """Runs that incremental loading never completes.

    The pages fetched before ``loaded_until`` were loaded. The next load of a
    workspace takes only runs that start at or after the latest one stored, so
    what later pages say of earlier runs is lost: runs never seen before
    (``MISSING``) and results of runs that were stored while still unfinished
    (``UNFINISHED``). Workspaces without stored runs load completely.
    """
    stored = extract_job_runs(pages.where(F.col("fetched_at") < F.lit(loaded_until)), prefix)
    later = extract_job_runs(pages.where(F.col("fetched_at") >= F.lit(loaded_until)), prefix)
    cursors = stored.groupBy("workspace_id").agg(F.max("start_time").alias("cursor"))
    first = stored.select("workspace_id", "run_id", F.lit(True).alias("was_stored"),
                          F.col("life_cycle_state").alias("stored_life_cycle_state"),
                          F.col("result_state").alias("stored_result_state"))
    missed = later.join(cursors, "workspace_id").where(F.col("start_time") < F.col("cursor")).join(
        first, ["workspace_id", "run_id"], "left")
    gap = F.when(F.col("was_stored").isNull(), "MISSING").when(
        F.col("stored_result_state").isNull() & F.col("result_state").isNotNull(), "UNFINISHED")
    return missed.select("workspace_id", "run_id", "job_id", gap.alias("gap"), "start_time", "stored_life_cycle_state",
                         "result_state").where(F.col("gap").isNotNull())
