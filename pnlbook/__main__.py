"""Command line for the scheduled jobs and one-off reports.

    python -m pnlbook nightly-close --book /data/book --store /warehouse/pnl [--as-of 2024-03-01] [--resume]
    python -m pnlbook backfill --book /data/book --store /warehouse/pnl [--as-of ...]
    python -m pnlbook refresh-accounts --book /data/book --store /warehouse/pnl [--as-of ...]
    python -m pnlbook report live_pnl --book /data/book --out /reports/live_pnl [--store ...] [--as-of ...]

Under ``spark-submit`` the session comes from the submit settings; run directly, a
local session is started. Without ``--as-of`` the business date is that of
:func:`pnlbook.sources.book.business_date`. With ``--store`` a report reads last night's
figures from the histories that the close wrote there.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pnlbook import reports
from pnlbook.plans import nightly
from pnlbook.session import build_session
from pnlbook.settings import ReportSettings
from pnlbook.sources.book import Book
from pnlbook.sources.store import SnapshotStore


def _book(spark, args) -> Book:
    settings = ReportSettings(as_of=dt.date.fromisoformat(args.as_of)) if args.as_of else None
    return Book.open(spark, args.book, settings)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m pnlbook", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("nightly-close", "backfill", "refresh-accounts"):
        p = sub.add_parser(name)
        p.add_argument("--book", required=True, help="folder of the input tables ({table}.parquet)")
        p.add_argument("--store", required=True, help="folder of the report histories")
        p.add_argument("--as-of", help="business date, YYYY-MM-DD")
        if name == "nightly-close":
            p.add_argument("--resume", action="store_true", help="skip tables already written for the date")
    p = sub.add_parser("report")
    p.add_argument("name", help="report name, e.g. live_pnl")
    p.add_argument("--book", required=True)
    p.add_argument("--out", required=True, help="Parquet folder to write the report to")
    p.add_argument("--store", help="folder of the report histories, if the nightly close keeps them")
    p.add_argument("--as-of")
    args = parser.parse_args(argv)

    spark = build_session(None if "spark.master" in _submitted() else "local[*]")
    book = _book(spark, args)
    if args.command == "report":
        plan = getattr(reports, args.name, None)
        if plan is None or args.name.startswith("_"):
            parser.error(f"unknown report {args.name!r}")
        settings = {"pnlbook.as_of": args.as_of, "pnlbook.store": args.store}
        given = {key: value for key, value in settings.items() if value}
        before = {key: spark.conf.get(key, None) for key in given}
        for key, value in given.items():
            spark.conf.set(key, value)
        try:
            plan(spark, args.book).write.mode("overwrite").parquet(args.out)
        finally:
            for key, value in before.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)
        return 0
    store = SnapshotStore(spark, args.store)
    if args.command == "nightly-close":
        nightly.nightly_close(book, store, resume=args.resume).show(truncate=False)
    elif args.command == "backfill":
        nightly.nightly_close_backfill(book, store).show(truncate=False)
    else:
        table = reports.publish_accounts(nightly.with_stored_histories(book, store), store)
        print(f"live_account_pnl: {table.count()} rows")
    return 0


def _submitted() -> set[str]:
    """Settings passed by spark-submit (it sets them as JVM system properties)."""
    from pyspark import SparkConf
    return {k for k, _ in SparkConf().getAll()}


if __name__ == "__main__":
    sys.exit(main())
