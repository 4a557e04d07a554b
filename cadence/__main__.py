"""Run a job from the command line.

    python -m cadence list
    python -m cadence run total_arr --root /data/feeds --show 20
    python -m cadence run build_warehouse --root /data/feeds
    python -m cadence run mart_invoices --root /data/feeds --output /data/out/mart_invoices

``--output`` writes the result as Parquet to a new folder; otherwise the
first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from cadence.jobs import monthly, operations, pipeline, quality, revenue, subscriptions, warehouse
from cadence.session import build_session

MODULES = (warehouse, revenue, subscriptions, quality, operations, pipeline, monthly)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in ("warehouse", "published_warehouse"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "root"]:
                    found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m cadence")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder holding <feed>.parquet for each feed")
    run.add_argument("--output", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master", help="Spark master (default: from the environment)")
    args = parser.parse_args()
    available = jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = build_session(f"cadence-{args.job}", args.master)
    df = available[args.job](spark, args.root)
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
