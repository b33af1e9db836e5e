"""Command line: run one job over a snapshot.

    python -m souq branch_ledger /data/snapshots/2025-01-01
    python -m souq order_change_batch /data/snapshots/2025-01-01 --out /data/snapshots/2025-01-02
    python -m souq --list

Without ``--out`` the result is shown; with it the job writes its result and
the next versions of the tables it changes as a new snapshot.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from souq import jobs
from souq.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == "souq.jobs" and not n.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m souq", description="Run a souq job over a snapshot folder.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("snapshot", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="new folder for the job's output snapshot")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when no --out is given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:30s} {doc[0] if doc else ''}")
        return 0
    if args.job not in job_names() or not args.snapshot:
        parser.error("give a job name from --list and a snapshot folder")
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.snapshot, out=args.out)
    if not args.out:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
