"""Loading extracted entities and archives into a table store.

These are the write side of the refresh: each function reads saved pages or
source tables, applies the incremental rule of its table, and commits to a
:class:`~costlens.sources.store.TableStore`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.columns import utc_date
from costlens.functions.documents import conform
from costlens.operators import extract
from costlens.operators.extract import EntitySpec
from costlens.sources.loading import incremental_by_partition, load_batch, newest_copies, snapshot_replace
from costlens.sources.store import TableStore


# Tables that keep every loaded copy of a row: their key, and what tells the newest copy.
KEYED_TABLES = {
    extract.RUNS.table: {"key": ["id"], "newest": "snapshot_time"},
    "job_runs_tasks": {"key": ["task_id"], "newest": "snapshot_time"},
    extract.WORKSPACE_OBJECTS.table: {"key": ["object_id"], "newest": "modified_at"},
}


def read_loaded(store: TableStore, name: str) -> DataFrame | None:
    """A stored table with one row per key, if it has one."""
    table = store.read(name)
    return newest_copies(table, **KEYED_TABLES[name]) if table is not None and name in KEYED_TABLES else table


def load_runs_and_tasks(pages: DataFrame, store: TableStore) -> tuple[DataFrame, DataFrame]:
    """Load new runs and their tasks; returns the ``job_runs`` and ``job_runs_tasks`` tables.

    Per workspace, runs starting at or after the table's latest start time
    are loaded (all runs of a workspace not seen yet); a run already present
    is replaced by its newer snapshot. Tasks load together with their runs.
    """
    kept = extract.kept_runs(pages)
    runs = extract.runs_from_kept(kept)
    stored = store.read(extract.RUNS.table)
    batch = incremental_by_partition(runs, stored, "start_time", ("workspace_id",), inclusive=True)
    tasks = extract.tasks_from_kept(kept)
    if stored is not None:
        tasks = tasks.join(batch.select("workspace_id", "run_id"), ["workspace_id", "run_id"], "left_semi")
    month = utc_date(F.timestamp_millis(F.col("start_time")))
    # The runs table holds the cursor, so it is written last: a load that stops
    # in between is done again in full, and keyed tasks are not doubled by that.
    task_table = load_batch(tasks, store, "job_runs_tasks", **KEYED_TABLES["job_runs_tasks"], month=month)
    run_table = load_batch(batch, store, extract.RUNS.table, **KEYED_TABLES[extract.RUNS.table], month=month)
    return (conform(run_table, extract.RUNS.columns) if run_table is not None else None,
            conform(task_table, extract.TASK_COLUMNS) if task_table is not None else None)


def load_snapshot(pages: DataFrame, store: TableStore, spec: EntitySpec) -> DataFrame | None:
    """Replace a snapshot table with the entities on the pages; no records leave it untouched."""
    table = snapshot_replace(extract.extract_entities(pages, spec), store, spec.table,
                             skip_empty=True)
    return conform(table, spec.columns) if table is not None else None


def load_cost_entities(pages: DataFrame, store: TableStore) -> None:
    """Load what cost is apportioned by: runs, tasks, jobs and pinned clusters."""
    load_runs_and_tasks(pages, store)
    for spec in (extract.JOBS, extract.CLUSTERS):
        load_snapshot(pages, store, spec)


def load_workspace_objects(pages: DataFrame, store: TableStore) -> DataFrame | None:
    """Load objects modified after each workspace's latest ``modified_at``, keyed on object id."""
    spec = extract.WORKSPACE_OBJECTS
    objects = extract.extract_workspace_objects(pages)
    batch = incremental_by_partition(objects, store.read(spec.table), "modified_at",
                                     ("workspace_id",), inclusive=False)
    table = load_batch(batch.where(F.col("object_id").isNotNull()), store, spec.table, **KEYED_TABLES[spec.table])
    return conform(table, spec.columns) if table is not None else None
