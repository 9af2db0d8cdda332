"""Command line: run a load, a report job or SQL over a warehouse.

    python -m ledgerline load   --tables DIR --warehouse DIR
    python -m ledgerline load   --csv DIR [--multiline] --warehouse DIR
    python -m ledgerline report NAME --tables DIR [--out DIR]
    python -m ledgerline sql    "SELECT ..." --warehouse DIR [--out DIR]

``report`` runs any job of ``ledgerline.jobs`` by name and either writes its
result as Parquet or shows the first rows.  Spark settings come from the usual
``spark-submit`` options; ``spark.checkpoint.dir`` must name shared storage on
a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from ledgerline import jobs
from ledgerline.plans.warehouse import Warehouse
from ledgerline.session import build_session


def _report_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"] and len(
            [p for p in inspect.signature(fn).parameters.values() if p.default is inspect.Parameter.empty]
        ) == 2:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ledgerline")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="full refresh of a warehouse from statement tables")
    source = load.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder of statement tables")
    source.add_argument("--csv", help="folder of statement CSV files")
    load.add_argument("--multiline", action="store_true", help="CSV cells may hold line breaks")
    load.add_argument("--warehouse", required=True)
    report = sub.add_parser("report", help="run one report job")
    report.add_argument("name", choices=_report_names())
    report.add_argument("--tables", required=True)
    report.add_argument("--out")
    sql = sub.add_parser("sql", help="run SQL over a loaded warehouse")
    sql.add_argument("query")
    sql.add_argument("--warehouse", required=True)
    sql.add_argument("--out")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "load":
        if args.csv:
            counts = jobs.load_csv_folder(spark, args.csv, args.warehouse, args.multiline)
        else:
            counts = jobs.load_into(spark, args.tables, args.warehouse)
        counts.show(truncate=False)
        return
    if args.command == "report":
        df = getattr(jobs, args.name)(spark, args.tables)
    else:
        df = Warehouse(spark, args.warehouse).sql(args.query)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(50, truncate=False)


if __name__ == "__main__":
    main()
