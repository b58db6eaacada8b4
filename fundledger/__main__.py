"""Run one job from the command line.

    python -m fundledger JOB LEDGER_FOLDER [--year 2017] [--period 6] [--fund 101] [--project CODE]
                                           [--out PATH] [--master local[8]] [--show N]

Without ``--out`` the first rows are printed; with it the result is written as
Parquet to PATH (replacing it).  ``python -m fundledger --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from fundledger import jobs
from fundledger.session import build_session


PARAMETERS = {"year": int, "period": int, "fund": str, "project": str}


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "written"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m fundledger")
    parser.add_argument("job", nargs="?")
    parser.add_argument("source", nargs="?", help="folder holding <table>.parquet for the six tables")
    parser.add_argument("--out")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    for name, kind in PARAMETERS.items():
        parser.add_argument(f"--{name}", type=kind, help="parameter of reports and summaries")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.source:
        parser.error(f"unknown job {args.job!r} or missing ledger folder; see --list")
    job = getattr(jobs, args.job)
    given = {k: getattr(args, k) for k in PARAMETERS if getattr(args, k) is not None}
    if given and "params" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} takes no parameters")
    spark = build_session(args.master)
    df = job(spark, args.source, **given)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
