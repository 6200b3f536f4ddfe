"""Run one costlens job from the command line.

    python -m costlens chargeback /data/tables --out /data/reports/chargeback
    python -m costlens hourly_refresh /data/tables --warehouse /data/warehouse
    python -m costlens chargeback /data/tables --warehouse /data/warehouse
    python -m costlens --list

Without ``--out`` the first rows are printed. Report parameters of a job
(for example ``start`` and ``end``) can be given as ``--param name=value``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from costlens.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="costlens", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--warehouse", help="table store that load jobs fill and reports read")
    parser.add_argument("--param", action="append", default=[], help="report parameter name=value")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in job_names():
            summary = (getattr(jobs, name).__doc__ or "").strip().split("\n")[0]
            print(f"{name:30s} {summary}")
        return 0
    if args.job not in job_names() or not args.tables_dir:
        parser.error("give a job name from --list and the tables folder")
    from pyspark.sql import SparkSession
    from costlens.session import RECOMMENDED_CONF
    builder = SparkSession.builder.appName(f"costlens-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    fn = getattr(jobs, args.job)
    signature = inspect.signature(fn).parameters
    kwargs = {}
    for item in args.param:
        name, value = item.split("=", 1)
        default = signature[name].default if name in signature else None
        kwargs[name] = int(value) if isinstance(default, int) else value
    if args.warehouse and "warehouse" in signature:
        kwargs["warehouse"] = args.warehouse
    result = fn(spark, args.tables_dir, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
