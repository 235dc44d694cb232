"""Command line: run one job over a folder of tables and write its result.

    python -m eventlens list
    python -m eventlens run hot_items /data/events /data/out/hot_items [--master local[8]]

The session's ``spark.checkpoint.dir`` must name shared storage (jobs keep
their run folders there); ``--checkpoint-dir`` sets it when the cluster
configuration does not.
"""

from __future__ import annotations

import argparse

from eventlens.plans.catalog import JOBS
from eventlens.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result as parquet")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("base_dir", help="folder holding <table>.parquet")
    run.add_argument("output", help="folder to write the result to")
    run.add_argument("--master", default=None)
    run.add_argument("--checkpoint-dir", default=None)
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None
    spark = build_session(args.master, extra=extra)
    JOBS[args.job](spark, args.base_dir).write.mode("errorifexists").parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
