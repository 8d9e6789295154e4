"""Run one report from the command line and write its result.

    python -m cablescope list
    python -m cablescope run capacity_report /data/telemetry /out/capacity --param as_of="2026-01-26 06:00:00"

The session comes from ``SparkSession.builder.getOrCreate()``, so the
cluster's own configuration applies (``spark-submit`` works the same way).
The output folder must not exist yet; ``--format`` is parquet (default),
json or csv.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from cablescope import jobs
from cablescope.sources.tables import JdbcTables, Tables


def reports() -> dict[str, object]:
    """The jobs that need no more than the tables' folder and values."""
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_") and "service" not in inspect.signature(fn).parameters}


def _convert(fn, name: str, text: str):
    default = inspect.signature(fn).parameters[name].default
    if isinstance(default, bool):
        return text.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(text)
    if isinstance(default, float):
        return float(text)
    if isinstance(default, tuple):
        return [part.strip() for part in text.split(",")]
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cablescope")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run a report and write its result")
    run.add_argument("report")
    run.add_argument("tables_dir")
    run.add_argument("output")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    layout = run.add_mutually_exclusive_group()
    layout.add_argument("--landed", action="store_true", help="tables_dir was written by load_source_tables")
    layout.add_argument("--jdbc", metavar="FILE", help="tables_dir is a JDBC address; FILE holds the connection's properties as JSON")
    run.add_argument("--span", metavar="FIRST,LAST", help="dates between which JDBC tables are read in parallel")
    run.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)

    available = reports()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.report not in available:
        parser.error(f"unknown report {args.report!r}; see 'list'")
    fn = available[args.report]
    params = {}
    for item in args.param:
        key, _, value = item.partition("=")
        params[key] = _convert(fn, key, value)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"cablescope {args.report}").getOrCreate()
    tables = args.tables_dir
    if args.landed:
        tables = Tables(spark, tables, layout="landed")
    elif args.jdbc:
        with open(args.jdbc) as file:
            tables = JdbcTables(spark, tables, json.load(file), tuple(args.span.split(",")) if args.span else None)
    result = fn(spark, tables, **params)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
