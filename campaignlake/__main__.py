"""Run one job from the command line.

    python -m campaignlake client_profile_scoring /data/bank --out /marts/client_profile_scoring
    python -m campaignlake --list

Lazy marts are written whole to ``--out`` as Parquet (or only counted when
no ``--out`` is given); jobs that write their own output report what they
stored. ``--as-of`` sets the business date of marts that take one.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from campaignlake import AS_OF, jobs
from campaignlake.sources.io import write_parquet


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items() if callable(f) and not n.startswith("_") and getattr(f, "__module__", "").startswith("campaignlake") and n not in {"Tables", "table_job", "workspace"})


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m campaignlake", description="Run one campaignlake job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=AS_OF, help="business date (YYYY-MM-DD)")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.root:
        parser.error("give a job from --list and the table folder")
    spark = SparkSession.builder.appName(f"campaignlake-{args.job}").getOrCreate()
    job = getattr(jobs, args.job)
    params = {"as_of": args.as_of} if "as_of" in inspect.signature(job).parameters else {}
    df = job(spark, args.root, **params)
    if args.out:
        write_parquet(df, args.out)
        df = spark.read.parquet(args.out)
    print(f"{args.job}: {df.count()} rows")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
