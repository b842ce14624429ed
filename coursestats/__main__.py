"""Run one job from the command line.

    python -m coursestats JOB DATA_DIR [--output PATH] [--show N] [--workspace NAME]

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings are taken from the Spark configuration (``spark-defaults.conf`` or
``PYSPARK_SUBMIT_ARGS``).

``JOB`` is a function of ``coursestats.jobs``; ``DATA_DIR`` holds the stored
tables.  With ``--output`` the result is written as Parquet to a new folder
(an existing folder is an error, nothing is overwritten); otherwise the first
``--show`` rows are printed.  ``--workspace`` names the lasting tables of
``continue_portal_load``, so that a later run goes on where this one ended.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from coursestats import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="coursestats", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir")
    parser.add_argument("--output", help="new folder for the result as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--workspace", help="name of the lasting tables to continue")
    args = parser.parse_args(argv)
    options = {"workspace": args.workspace} if args.workspace else {}
    if options and "workspace" not in inspect.signature(getattr(jobs, args.job)).parameters:
        parser.error(f"{args.job} keeps no lasting tables, so --workspace does not apply")
    spark = SparkSession.builder.appName(f"coursestats-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir, **options)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
