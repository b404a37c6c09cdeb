"""Command line: run one report or start one streaming job.

    python -m shoplens report realtime_total --tables /data/shop --day 2025-03-10
    python -m shoplens report sale_page --tables /data/shop --keyword "防水 pro" --page 2 --out /data/out/page
    python -m shoplens stream dau --tables /data/shop --root hdfs:///serving/dau
    python -m shoplens compact dau --root hdfs:///serving/dau --target hdfs:///serving/dau_days --days 2025-03-10

A report is printed, or written as Parquet with ``--out``. A stream runs until
stopped (``--once`` reads what has landed and stops). ``compact`` copies
finished days of a stream table into a serving copy with few files per day.
"""

from __future__ import annotations

import argparse
import datetime
import inspect

from shoplens.plans import activity, behaviour, dashboard, feeds, kpis, mirror, revenue, search
from shoplens.session import build_session
from shoplens.streaming import dau as dau_streams
from shoplens.streaming.common import compact_days
from shoplens.streaming import feeds as feed_streams
from shoplens.streaming import orders as order_streams

REPORT_MODULES = [activity, revenue, kpis, search, feeds, behaviour, mirror, dashboard]

STREAMS = {
    "dau": lambda spark, a: dau_streams.dau_job(
        spark, a.tables, dau_streams.DauTables(a.root), a.zone, available_now=a.once),
    "orders": lambda spark, a: order_streams.order_job(
        spark, a.tables, order_streams.OrderTables(a.root), available_now=a.once),
    "intake": lambda spark, a: feed_streams.intake_job(spark, a.tables, a.root, available_now=a.once),
    "relay": lambda spark, a: feed_streams.relay_job(spark, a.tables, a.root, available_now=a.once),
    "enrich": lambda spark, a: dau_streams.enrich_job(
        spark, a.tables, f"{a.root}/launches", f"{a.root}/rejects", f"{a.root}/_checkpoint", a.zone,
        available_now=a.once),
    "dedup": lambda spark, a: dau_streams.dedup_job(
        spark, a.tables, f"{a.root}/out", f"{a.root}/_checkpoint", a.zone, available_now=a.once),
}

# Stream tables that can be compacted: (folder under --root, row schema, day column).
COMPACTABLE = {
    "dau": ("dau", dau_streams.schemas.DAU_TABLE, "log_date"),
    "orders": ("orders", order_streams.ORDER_STORE_SCHEMA, "create_date"),
}

# Optional report parameters and their command-line types.
PARAMETERS = {"day": str, "zone": str, "keyword": str, "page": int, "size": int, "k": int,
              "column": str, "level": str, "width": int, "cutoff": str}


def reports() -> dict:
    """Every public job of the report modules that takes ``(spark, tables_dir, ...)``."""
    found = {}
    for module in REPORT_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"] and not {"root", "tables"} & {
                    x for x in params[2:] if inspect.signature(fn).parameters[x].default is inspect.Parameter.empty}:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoplens")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="run one report")
    rep.add_argument("name", choices=sorted(reports()))
    rep.add_argument("--tables", required=True, help="folder holding the input tables")
    rep.add_argument("--out", help="write the result as Parquet here instead of printing it")
    rep.add_argument("--replace", action="store_true", help="replace what is already at --out")
    for name, kind in PARAMETERS.items():
        rep.add_argument(f"--{name}", type=kind)
    stream = sub.add_parser("stream", help="start one streaming job")
    stream.add_argument("name", choices=sorted(STREAMS))
    stream.add_argument("--tables", required=True, help="folder of landed input files")
    stream.add_argument("--root", required=True, help="shared folder for output and checkpoint")
    stream.add_argument("--zone", default="UTC")
    stream.add_argument("--once", action="store_true", help="read what has landed, then stop")
    compact = sub.add_parser("compact", help="copy finished days of a stream table into a serving copy")
    compact.add_argument("name", choices=sorted(COMPACTABLE))
    compact.add_argument("--root", required=True, help="the stream job's --root")
    compact.add_argument("--target", required=True, help="serving copy, partitioned by day")
    compact.add_argument("--days", required=True, help="comma-separated yyyy-MM-dd days")
    args = parser.parse_args(argv)

    spark = build_session(f"shoplens-{args.command}-{args.name}")
    if args.command == "report":
        fn = reports()[args.name]
        accepted = inspect.signature(fn).parameters
        options = {k: getattr(args, k) for k in PARAMETERS if getattr(args, k) is not None and k in accepted}
        result = fn(spark, args.tables, **options)
        if args.out:
            result.write.mode("overwrite" if args.replace else "errorifexists").parquet(args.out)
        else:
            result.show(1000, truncate=False)
    elif args.command == "compact":
        folder, schema, day = COMPACTABLE[args.name]
        days = [datetime.date.fromisoformat(d) for d in args.days.split(",")]
        compact_days(spark, f"{args.root}/{folder}", schema, day, days, args.target)
    else:
        STREAMS[args.name](spark, args).awaitTermination()


if __name__ == "__main__":
    main()
