"""Command-line runner: ``python -m sluice list`` and ``python -m sluice run NAME DATA_DIR OUT``.

``run`` builds report or pipeline NAME over the raw tables in DATA_DIR and
writes the result to OUT as Parquet. Under ``spark-submit`` the session comes
from the submit options; otherwise a local session is started.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from sluice.plans import audit_reports, pipelines, telemetry_reports

MODULES = {"telemetry": telemetry_reports, "audit": audit_reports, "tables": pipelines}


def registry() -> dict:
    """Every public ``(spark, data_dir)`` job of the plan modules, as ``group.name``."""
    jobs = {}
    for group, module in MODULES.items():
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and not name.startswith("run_"):
                jobs[f"{group}.{name}"] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sluice", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result as Parquet")
    run.add_argument("name")
    run.add_argument("data_dir")
    run.add_argument("out")
    run.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append"])
    args = parser.parse_args(argv)
    jobs = registry()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            print(f"{name:55s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.name not in jobs:
        parser.error(f"unknown job {args.name!r}; see 'list'")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"sluice {args.name}").getOrCreate()
    jobs[args.name](spark, args.data_dir).write.mode(args.mode).parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
