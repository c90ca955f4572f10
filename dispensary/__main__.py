"""Run one job from the command line.

    python -m dispensary JOB ROOT [--as-of YYYY-MM-DD] [--month YYYY-MM] [--out FOLDER]
                                  [--master URL] [--checkpoint-dir FOLDER] [--show N]

JOB is a job name (``top_medicines``, ``post_sales``, ``report_run``, ...); ROOT
is the folder of tables. The result is written as Parquet to ``--out/result``
when given, else its first ``--show`` rows are printed. Jobs that write
snapshots put them under ``--out`` too.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from dispensary.plans import inventory, ledger, loading, master_data, planning, purchasing, replay, report_run, reports, sales
from dispensary.session import build_session
from dispensary.streaming import daily_sales, purchase_posting, sale_posting

_MODULES = (reports, inventory, ledger, planning, sales, purchasing, master_data, loading, replay, report_run,
            daily_sales, sale_posting, purchase_posting)


def available_jobs() -> dict:
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "root"] and not name.startswith("_"):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="dispensary", description="Run a pharmacy analytics job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("root", help="folder holding one <table>.parquet per table")
    parser.add_argument("--as-of", type=dt.date.fromisoformat)
    parser.add_argument("--month")
    parser.add_argument("--out", help="folder for the result and any snapshots the job writes")
    parser.add_argument("--master")
    parser.add_argument("--checkpoint-dir", help="shared folder, when spark.checkpoint.dir is not set")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = build_session(args.master, checkpoint_dir=args.checkpoint_dir)
    job = jobs[args.job]
    params = inspect.signature(job).parameters
    kwargs = {}
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = args.as_of
    if args.month and "month" in params:
        kwargs["month"] = args.month
    for name in ("out", "base", "folder"):
        if args.out and name in params:
            kwargs[name] = f"{args.out.rstrip('/')}/{args.job}"
    result = job(spark, args.root, **kwargs)
    if isinstance(result, dict):
        result = next(iter(result.values()))
    if args.out:
        result.write.parquet(f"{args.out.rstrip('/')}/result")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
