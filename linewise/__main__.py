"""Run one job from the command line.

    python -m linewise JOB TABLES_FOLDER [--output FOLDER] [--master local[8]] [--rows 20]
    python -m linewise --list

Under ``spark-submit`` pass ``--master none`` to keep the launcher's master. With
``--output`` the result is written as Parquet to a new folder; otherwise the first rows
are printed.
"""

from __future__ import annotations

import argparse
import importlib
import sys

MODULES = [
    "board_jobs",
    "movement_jobs",
    "market_jobs",
    "meeting_jobs",
    "quality_jobs",
    "player_jobs",
    "sketch_jobs",
    "model_jobs",
    "feed_jobs",
    "table_jobs",
]


def jobs() -> dict:
    found = {}
    for name in MODULES:
        module = importlib.import_module(f"linewise.plans.{name}")
        for attr in dir(module):
            fn = getattr(module, attr)
            if (
                callable(fn)
                and not attr.startswith("_")
                and getattr(fn, "__module__", "") == module.__name__
                and fn.__code__.co_varnames[:2] == ("spark", "root")
                and fn.__code__.co_argcount - len(fn.__defaults__ or ()) == 2
            ):
                found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m linewise", description="Run a linewise job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding games, meetings, odds, player_stats, payloads")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", default="local[*]", help="Spark master, or 'none' for the launcher's")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)

    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder; see --list")

    from linewise.session import build_session

    spark = build_session(None if args.master == "none" else args.master, f"linewise {args.job}")
    result = available[args.job](spark, args.tables)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
