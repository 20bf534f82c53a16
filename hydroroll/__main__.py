"""Command line: ``python -m hydroroll <command> ...`` (or through spark-submit).

Commands:

* ``states FOLDER OUT``   -- state conversion: reports and layers under OUT
* ``counties FOLDER OUT`` -- county conversion: reports and layers under OUT
* ``all FOLDER OUT``      -- both, after checking the boundary layers
* ``job NAME FOLDER OUT`` -- one job of :mod:`hydroroll.jobs`, written as Parquet
* ``list``                -- names of the jobs

FOLDER holds one ``<table>.parquet`` per input table. Outputs are never
overwritten: a rerun of a conversion completes missing outputs only.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def job_names() -> list[str]:
    from hydroroll import jobs

    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == jobs.__name__ and not n.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m hydroroll", description="Water-use rollups to states and counties on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("states", "counties", "all"):
        p = sub.add_parser(name)
        p.add_argument("folder")
        p.add_argument("out")
    p = sub.add_parser("job")
    p.add_argument("name", choices=job_names())
    p.add_argument("folder")
    p.add_argument("out")
    sub.add_parser("list")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0

    spark = SparkSession.builder.appName(f"hydroroll-{args.command}").getOrCreate()
    from hydroroll import jobs
    from hydroroll.plans import runs

    if args.command == "states":
        runs.convert_states(spark, args.folder, args.out)
    elif args.command == "counties":
        runs.convert_counties(spark, args.folder, args.out)
    elif args.command == "all":
        runs.convert_datasets(spark, args.folder, args.out)
    else:
        getattr(jobs, args.name)(spark, args.folder).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
