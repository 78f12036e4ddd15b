"""Command line: run one query over a tables folder.

    python -m larder list
    python -m larder run nearest_supplier --tables /data/tables --show 20
    python -m larder run daily_session_report --tables /data/tables --out /data/reports/daily
    python -m larder sql nearest_supplier

``--out`` writes the result as Parquet to a folder that must not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from larder.catalog import QUERIES, reference_sql


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="larder")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run a query")
    run.add_argument("name", choices=sorted(QUERIES))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet datasets")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--out", default=None, help="write the result as Parquet to this new folder")
    sql = sub.add_parser("sql", help="print a query's reference SQL")
    sql.add_argument("name", choices=sorted(QUERIES))
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(QUERIES):
            doc = (QUERIES[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.command == "sql":
        text = reference_sql(args.name)
        print(text if text is not None else f"{args.name} has no reference SQL")
        return 0

    from larder.session import build_session
    from larder.sources.store import intermediate_tables_removed

    spark = build_session(master=args.master)
    with intermediate_tables_removed(spark):
        df = QUERIES[args.name](spark, args.tables)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
