"""Run one job from the command line: ``python -m tablesync JOB DATA_DIR OUTPUT`` locally, or on
a cluster with the package shipped to the executors::

    zip -r tablesync.zip tablesync
    spark-submit --py-files tablesync.zip --conf spark.checkpoint.dir=hdfs:///shared/tablesync \\
        tablesync/__main__.py etl_users /data/landing /data/out/etl_users

Reads the input tables of DATA_DIR, runs the job and writes its result as Parquet to OUTPUT.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tablesync.plans import activity, cdc, erasure, messages, replication, users
from tablesync.streaming import cdc_sync, consumer, daily_totals, rewind

MODULES = (users, cdc, messages, replication, activity, erasure, consumer, cdc_sync, daily_totals, rewind)


def find_job(name: str):
    """The job function called ``name`` in the plans and streaming modules."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tablesync", description="Run one tablesync job.")
    parser.add_argument("job", help="job name, e.g. etl_users, cdc_apply_soft, decode_messages")
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", help="where to write the result as Parquet")
    parser.add_argument("--lines-dir", help="etl_users: folder of JSON-lines files to load")
    parser.add_argument("--target-dir", help="etl_users, etl_users_nightly: folder that keeps the collection between loads")
    args = parser.parse_args(argv)
    options = {k: v for k, v in (("lines_dir", args.lines_dir), ("target_dir", args.target_dir)) if v}
    spark = SparkSession.builder.appName(f"tablesync-{args.job}").getOrCreate()
    find_job(args.job)(spark, args.data_dir, **options).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main(sys.argv[1:])
