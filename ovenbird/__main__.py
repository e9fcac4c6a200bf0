"""Run one job from the command line, e.g. under spark-submit.

    python -m ovenbird customer_spend /data/feeds --show 20
    python -m ovenbird runner_scorecard /data/feeds --output /data/reports/scorecard
    python -m ovenbird --list

Jobs are the functions of ``ovenbird.plans`` and ``ovenbird.streaming.jobs`` called as
``(spark, data_dir)``. ``--output`` writes the result as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ovenbird.plans import pizza, ratings, reports, restaurant, staging
from ovenbird.streaming import jobs as streaming_jobs

_MODULES = (restaurant, pizza, staging, ratings, reports, streaming_jobs)


def available_jobs() -> dict:
    """Public functions of the job modules called as (spark, data_dir), other parameters optional."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            leading = [p.name for p in params[:2]] == ["spark", "data_dir"]
            if leading and all(p.default is not inspect.Parameter.empty for p in params[2:]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ovenbird", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet for each feed")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --output is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    spark = SparkSession.builder.appName(f"ovenbird-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
