"""Run one job over a folder of raw tables.

    python -m sparkwell list
    python -m sparkwell <job> <data_dir> [--out PATH] [--show N]

With ``--out`` the result is written as Parquet (replacing earlier output);
otherwise the first rows are shown.  Submit it to a cluster the same way:
``spark-submit --py-files sparkwell.zip -m sparkwell <job> <data_dir> --out PATH``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from .jobs import catalogue


def main(argv: list[str] | None = None) -> int:
    jobs = catalogue()
    parser = argparse.ArgumentParser(prog="sparkwell", description="Run a sparkwell job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(jobs))
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"choose a job from 'list' and give a data folder (got {args.job!r})")
    spark = SparkSession.builder.appName(f"sparkwell-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
