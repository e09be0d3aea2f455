"""Command line: run named queries over a folder of raw tables.

    python -m souk list
    python -m souk run executive_kpis monthly_revenue --tables /data/raw \\
        --out /data/reports --shared /data/shared [--format csv|parquet|show]

Each result is written to ``<out>/<query>`` (replacing earlier output) or
printed with ``--format show``. ``--shared`` names the folder every executor
can reach, used for lineage cuts and intermediate tables; it defaults to the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from souk import queries
from souk.session import build_session
from souk.sources.files import csv_sink


def query_names() -> list[str]:
    """Public query functions of ``souk.queries`` taking (spark, tables_dir)."""
    names = []
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != queries.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "tables_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m souk")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the query names")
    run = sub.add_parser("run", help="run queries and write their results")
    run.add_argument("names", nargs="+")
    run.add_argument("--tables", required=True, help="folder of raw <table>.parquet files")
    run.add_argument("--out", help="folder for results (one sub-folder per query)")
    run.add_argument("--shared", help="shared folder for lineage cuts (spark.checkpoint.dir)")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "show"])
    run.add_argument("--master", default=None, help="Spark master; default from spark-submit")
    run.add_argument("--partitions", type=int, default=None,
                     help="shuffle partitions; default from spark-submit")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(query_names()))
        return 0
    unknown = sorted(set(args.names) - set(query_names()))
    if unknown:
        parser.error(f"unknown queries: {', '.join(unknown)}")
    if args.format != "show" and not args.out:
        parser.error("--out is required unless --format show")
    extra = {"spark.checkpoint.dir": args.shared} if args.shared else {}
    spark = build_session(args.master, "souk", args.partitions, extra=extra)
    for name in args.names:
        df = getattr(queries, name)(spark, args.tables)
        if args.format == "show":
            df.show(50, truncate=False)
        elif args.format == "csv":
            csv_sink(df, f"{args.out}/{name}")
        else:
            df.write.mode("overwrite").parquet(f"{args.out}/{name}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
