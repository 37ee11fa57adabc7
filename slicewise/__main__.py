"""Run one report from the command line.

    python -m slicewise REPORT DATA_DIR [--output PATH] [--show N] [--cores N]

Without ``--output`` the first N rows are printed; with it the full result
is written as Parquet to PATH, which must not exist yet. ``python -m slicewise --list``
prints the available reports.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from slicewise.plans import reports


def available() -> dict[str, object]:
    return {
        name: fn
        for name, fn in inspect.getmembers(reports, inspect.isfunction)
        if fn.__module__ == reports.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m slicewise", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?", help="report name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder with one <table>.parquet per raw table")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--cores", type=int, default=8, help="local cores when no cluster session exists")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    args = parser.parse_args(argv)

    reports_by_name = available()
    if args.list:
        for name, fn in sorted(reports_by_name.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.report not in reports_by_name or not args.data_dir:
        parser.error("give a report name from --list and a data folder")

    from pyspark.sql import SparkSession

    from slicewise.session import local_session, tune

    active = SparkSession.getActiveSession()
    spark = tune(active) if active else local_session(args.cores)
    result = reports_by_name[args.report](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
