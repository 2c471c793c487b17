"""Command line: list the ready-to-run jobs, or run one over a folder of tables.

    python -m orderlake list
    python -m orderlake run top_stores_from_raw /data/orders --show 20

Jobs are the public functions of ``orderlake.jobs`` modules that take ``(spark, root)``.
The session uses UTC and the checkpoint and warehouse folders given in the Spark
configuration (``spark.checkpoint.dir``, ``spark.orderlake.warehouse.dir``).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import orderlake.jobs as jobs_pkg


def discover() -> dict[str, object]:
    """Job name to function, from every module of ``orderlake.jobs``."""
    found: dict[str, object] = {}
    for info in pkgutil.iter_modules(jobs_pkg.__path__):
        mod = importlib.import_module(f"orderlake.jobs.{info.name}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m orderlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and show its rows")
    run.add_argument("job")
    run.add_argument("root", help="folder holding the tables as <name>.parquet")
    run.add_argument("--show", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)

    found = discover()
    if args.command == "list":
        for name in sorted(found):
            doc = (inspect.getdoc(found[name]) or "").splitlines()[0:1]
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    if args.job not in found:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"orderlake-{args.job}").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    found[args.job](spark, args.root).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
