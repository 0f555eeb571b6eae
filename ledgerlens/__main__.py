"""Command line: list the jobs, or run one over a data folder.

    python -m ledgerlens list
    python -m ledgerlens run top_suppliers /data/ledger --show 20
    python -m ledgerlens run supplier_profile /data/ledger --output /shared/out --format parquet
    python -m ledgerlens load /data/csv /data/ledger/payment_lines.parquet --encoding latin-1
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from pyspark.sql import SparkSession

from ledgerlens.session import build_session
from ledgerlens.sources.csv_ledger import read_csv_folder

JOB_MODULES = ("reports", "profiles", "publishing", "categories", "estimates", "links",
               "forecasts", "outputs", "ingest", "streams", "payments", "payees", "stored")


def jobs() -> dict:
    """Every job of the plans package: functions taking (spark, folder) and returning a DataFrame."""
    found = {}
    for name in JOB_MODULES:
        module = importlib.import_module(f"ledgerlens.plans.{name}")
        for fname, fn in vars(module).items():
            if fname.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "folder"] and len(required) == 2:
                found[fname] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a data folder")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding the ledger's Parquet tables")
    run.add_argument("--output", help="write the result here instead of showing it")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    run.add_argument("--replace", action="store_true",
                     help="replace what is at --output (by default an existing output is an error)")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    run.add_argument("--checkpoint-dir", help="shared folder for checkpoints and job outputs")
    load = sub.add_parser("load", help="read a folder of ledger CSV files into a raw Parquet table")
    load.add_argument("csv_folder")
    load.add_argument("output", help="where to write the raw table (must not exist)")
    load.add_argument("--glob", default="*.csv", help="file names to read, e.g. '*.csv'")
    load.add_argument("--encoding", default="latin-1",
                      help="encoding of every file: latin-1, utf-8, utf-8-sig or windows-1252")
    load.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)

    if args.command == "load":
        existing = SparkSession.getActiveSession()
        spark = build_session("ledgerlens-load", master=args.master)
        raw = read_csv_folder(spark, args.csv_folder, args.glob, args.encoding, "source_file",
                              line_numbers=True)
        raw.write.mode("errorifexists").parquet(args.output)
        if existing is None:
            spark.stop()
        return 0
    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; try 'list'", file=sys.stderr)
        return 2
    existing = SparkSession.getActiveSession()
    spark = build_session(f"ledgerlens-{args.job}", master=args.master)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = registry[args.job](spark, args.folder)
    if args.output:
        writer = result.write.mode("overwrite" if args.replace else "errorifexists")
        if args.format == "csv":
            writer.option("header", True).option("escape", '"').csv(args.output)
        else:
            writer.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
