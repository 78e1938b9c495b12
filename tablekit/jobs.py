"""The catalogue of end-to-end jobs, by name, and a command-line runner.

    python -m tablekit list
    python -m tablekit run coffee_top_revenue /data/tables --show 20
    python -m tablekit run bios_classify /data/tables --out /data/out/classes

``--out`` writes the result as Parquet to a new folder (an existing folder is
refused).
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablekit.plans import athletes, bookkeeping, events, ingest, ledger, results
from tablekit.streaming import jobs as streams


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job that takes (session, data folder) and returns a DataFrame."""
    out = {}
    for module in (ledger, bookkeeping, events, athletes, results, ingest, streams):
        for name in dir(module):
            if name.startswith(("coffee_", "bios_", "results_", "workbook_", "events_")):
                fn = getattr(module, name)
                if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                    out[name] = fn
    return dict(sorted(out.items()))


def main(argv: list[str] | None = None) -> int:
    """Run the command-line interface."""
    parser = argparse.ArgumentParser(prog="python -m tablekit", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding the tables as <name>.parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    run.add_argument("--out", help="write the result as Parquet to this new folder")
    args = parser.parse_args(argv)
    jobs = catalogue()
    if args.command == "list":
        for name, fn in jobs.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from tablekit.session import build_session

    spark = build_session(f"tablekit-{args.job}")
    df = jobs[args.job](spark, args.data_dir)
    if args.out:
        df.write.parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    return 0
