"""Command line: run the loads of a snapshot folder, resume a stopped run, or run one job.

    spark-submit -m snapkeep run <folder>
    python -m snapkeep resume <folder>
    python -m snapkeep job <name> <folder> [--show N]

The Spark session comes from the environment (spark-submit options or
spark-defaults); the warehouse and checkpoint folders are its settings.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from snapkeep.plans import catalog_jobs, column_jobs, conversions, extract_jobs, load_jobs, member_jobs, merge_jobs, scan_jobs
from snapkeep.streaming import jobs as stream_jobs

MODULES = [conversions, catalog_jobs, column_jobs, scan_jobs, extract_jobs, load_jobs, merge_jobs, member_jobs, stream_jobs]


def job_table() -> dict:
    """Every public job function ``(spark, folder) -> DataFrame`` by name."""
    jobs = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                returns = getattr(fn, "__annotations__", {}).get("return")
                if code is not None and code.co_argcount == 2 and code.co_varnames[:2] == ("spark", "folder") and returns == "DataFrame":
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="snapkeep", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for command in ("run", "resume"):
        p = sub.add_parser(command)
        p.add_argument("folder")
    p = sub.add_parser("job")
    p.add_argument("name", choices=sorted(job_table()))
    p.add_argument("folder")
    p.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"snapkeep-{args.command}").getOrCreate()
    if args.command == "run":
        load_jobs.run_load_specs(spark, args.folder).show(truncate=False)
    elif args.command == "resume":
        load_jobs.resume_load_specs(spark, args.folder).show(truncate=False)
    else:
        job_table()[args.name](spark, args.folder).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
