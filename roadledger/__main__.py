"""Run one job from the command line.

    python -m roadledger JOB DATA_DIR [--workspace PATH] [--output PATH] [--show N]

``DATA_DIR`` holds the input tables as ``<name>.parquet``.  ``--workspace``
names a kept folder in which loads add up and whose fact table the reports
read.  With
``--output`` the result is written there as Parquet; otherwise its first
rows are printed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from roadledger.jobs import cleaning, loading, reports, streams
from roadledger.sources.workspace import WORKSPACE_SETTING

MODULES = (reports, cleaning, loading, streams)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadledger", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--workspace")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"roadledger-{args.job}").getOrCreate()
    if args.workspace:
        spark.conf.set(WORKSPACE_SETTING, args.workspace)
    result = find_job(args.job)(spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
