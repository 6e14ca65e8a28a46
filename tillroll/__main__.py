"""Run one job from the command line.

    python -m tillroll --list
    python -m tillroll customer_spend /data/tables --show 20
    python -m tillroll loyalty_points /data/tables --output /warehouse/points

Without ``--output`` the first rows are printed; with it the result is
written as Parquet to a folder that must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from tillroll import jobs
from tillroll.session import local_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tillroll", description="Run one purchase-analytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("table_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--cores", type=int, default=8, help="local cores when no cluster session exists")
    args = parser.parse_args(argv)
    if args.list:
        for name in job_names():
            summary = (inspect.getdoc(getattr(jobs, name)) or "").split("\n")[0]
            print(f"{name:40s} {summary}")
        return
    if args.job not in job_names() or not args.table_dir:
        parser.error("give a job from --list and a table folder")
    spark = local_session(cores=args.cores)
    result = getattr(jobs, args.job)(spark, args.table_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
