"""Run one job from the command line.

    python -m tagtrail JOB FOLDER [--output PATH] [--show N]

JOB is any job of :mod:`tagtrail.plans.jobs` or :mod:`tagtrail.streaming.runs`
(``python -m tagtrail --list`` prints them). Jobs that write take ``--output``;
for the others ``--output`` writes the result there as parquet. The session
comes from ``SparkSession.builder.getOrCreate()``, so ``spark-submit`` options
and ``spark-defaults.conf`` apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tagtrail.config import apply_recommended_conf
from tagtrail.plans import jobs
from tagtrail.streaming import runs


def available_jobs() -> dict:
    found = {}
    for module in (jobs, runs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tagtrail", description="Run a keyword and event analytics job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", help="where the job writes its result")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list:
        print("\n".join(sorted(known)))
        return 0
    if args.job not in known or not args.folder:
        parser.error(f"give a job ({', '.join(sorted(known))}) and a folder")
    spark = SparkSession.builder.appName(f"tagtrail {args.job}").getOrCreate()
    apply_recommended_conf(spark)
    fn = known[args.job]
    takes_output = "output" in inspect.signature(fn).parameters
    result = fn(spark, args.folder, output=args.output) if takes_output else fn(spark, args.folder)
    if args.output and not takes_output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
