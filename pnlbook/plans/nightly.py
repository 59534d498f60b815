"""The nightly jobs: write snapshots into the report histories, now or for missed nights.

The close writes the unrealised, account, segment and symbol snapshots for the business
date, each as a replace of that date's partition, and reports the rows written and
quarantined per table. The ledger is read once: its per-(login, symbol) summary is staged
as a written table and all four snapshots roll up from it. Every step can be repeated, and
the store's run log lets a stopped run resume without rewriting the tables it finished.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pnlbook.operators.summary import ledger_summary
from pnlbook.plans.accounts import live_account_pnl, nightly_account_snapshot
from pnlbook.plans.live import live_pnl
from pnlbook.plans.past_ledger import ACCOUNT_SNAPSHOT_CLOCK, moment_of, summaries_at, summary_at
from pnlbook.plans.segments import nightly_daily_pnl_snapshot
from pnlbook.plans.symbols import nightly_symbol_pnl_snapshot
from pnlbook.plans.unrealised import nightly_unrealised_pnl_snapshot
from pnlbook.sources.book import Book
from pnlbook.sources.schemas import HISTORY_TABLES
from pnlbook.sources.store import SnapshotStore

# Tonight's snapshots in the order of the nightly schedule.
SNAPSHOTS = (
    ("hist_unrealised_pnl", nightly_unrealised_pnl_snapshot),
    ("hist_account_pnl", nightly_account_snapshot),
    ("hist_daily_pnl", nightly_daily_pnl_snapshot),
    ("hist_symbol_pnl", nightly_symbol_pnl_snapshot),
)
# When each snapshot is taken, in seconds after 00:00 UTC: 20:30, 20:59 and 21:10.
SCHEDULE = {
    "hist_unrealised_pnl": (20 * 60 + 30) * 60,
    "hist_account_pnl": ACCOUNT_SNAPSHOT_CLOCK,
    "hist_daily_pnl": (21 * 60 + 10) * 60,
    "hist_symbol_pnl": (21 * 60 + 10) * 60,
}
# Histories the book may already hold; the store imports them once.
IMPORTED = ("hist_daily_pnl", "hist_account_pnl")
CLOSE, BACKFILL = "close", "backfill"

SUMMARY = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("effective_date", T.DateType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("quarantined", T.LongType()),
])


def import_histories(book: Book, store: SnapshotStore) -> None:
    """Copy the histories that the book holds into the store, unless that was done before."""
    for name in IMPORTED:
        try:
            given = book.table(name)
        except KeyError:
            continue
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        store.import_history(HISTORY_TABLES[name], given)


def with_stored_histories(book: Book, store: SnapshotStore) -> Book:
    """The book reading its histories from the store, so that each close feeds the next day's reports."""
    import_histories(book, store)
    for name in IMPORTED:
        store.ensure(HISTORY_TABLES[name])
        book = book.with_table(name, store.read(HISTORY_TABLES[name]))
    return book


def _write(store: SnapshotStore, name: str, rows: DataFrame, date: dt.date, job: str) -> tuple[int, int]:
    written, quarantined = store.replace_date(HISTORY_TABLES[name], rows, date)
    store.log_finished(name, date, written, quarantined, job)
    return written, quarantined


def nightly_close(book: Book, store: SnapshotStore, resume: bool = False, parallel: int = 4) -> DataFrame:
    """Write the four snapshots for ``book.settings.as_of``; one summary row per table.

    With ``resume``, tables that the stopped run finished for the date are skipped
    (their logged counts are reported); otherwise every table is rewritten, which
    replaces the date and never duplicates it. Up to ``parallel`` snapshot writes run as
    concurrent Spark jobs, since each is small next to the shared ledger summary.
    """
    as_of = book.settings.as_of
    import_histories(book, store)
    done = {}
    if resume:
        done = {r["table_name"]: (r["row_count"], r["quarantined"])
                for r in store.finished().where(F.col("effective_date") == F.lit(as_of)).collect()}
    todo = [(name, build) for name, build in SNAPSHOTS if name not in done]
    if todo:
        store.log_started([name for name, _ in todo], as_of, CLOSE)
        for name, _ in todo:
            store.ensure(HISTORY_TABLES[name])
        # One ledger scan for all four snapshots, kept as a written table.
        ledger = store.stage("ledger_summary", ledger_summary(book))
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            counts = pool.map(lambda item: _write(store, item[0], item[1](book, ledger), as_of, CLOSE), todo)
            done.update(zip([name for name, _ in todo], counts))
        store.drop_staged()
    out = [(name, as_of, *done[name]) for name, _ in SNAPSHOTS]
    return book.spark.createDataFrame(out, SUMMARY)


def store_snapshot(book: Book, store: SnapshotStore, name: str) -> DataFrame:
    """Write one history's snapshot for the business date; returns every computed row.

    Rows that break the table's limits are returned too, but go to its quarantine.
    """
    import_histories(book, store)
    rows = store.stage(name, dict(SNAPSHOTS)[name](book))
    store.log_started([name], book.settings.as_of, CLOSE)
    _write(store, name, rows, book.settings.as_of, CLOSE)
    return rows


def missed_nights(book: Book, store: SnapshotStore) -> dict[str, list[dt.date]]:
    """Per history, the nights before the business date that it should hold and does not.

    The segment and account histories should hold every night since their first. The
    others start with this store and share the segment history's gaps. A night that the
    store finished with nothing to write is held. Nights are at most one a calendar day.
    """
    log = store.finished().collect()
    gaps = {}
    for name in IMPORTED:
        nights = store.nights(HISTORY_TABLES[name])
        held = nights | {r["effective_date"] for r in log if r["table_name"] == name and r["job"] == CLOSE}
        span = (book.settings.as_of - min(nights)).days if nights else 0
        calendar = [min(nights) + dt.timedelta(days=n) for n in range(span)] if nights else []
        rebuilt = {r["effective_date"] for r in log if r["table_name"] == name and r["job"] == BACKFILL}
        gaps[name] = [night for night in calendar if night not in held or night in rebuilt]
    for name in HISTORY_TABLES.keys() - set(IMPORTED):
        closed = {r["effective_date"] for r in log if r["table_name"] == name and r["job"] == CLOSE}
        gaps[name] = [night for night in gaps["hist_daily_pnl"] if night not in closed]
    return gaps


def nightly_close_backfill(book: Book, store: SnapshotStore, parallel: int = 4) -> DataFrame:
    """Rebuild the snapshots of missed nights; one summary row per history and missed night.

    Each gets the rows that its snapshot would have had at its scheduled time, with the
    open trades of that moment, at today's accounts and rates. Nights that a history
    holds stay as they are, those that an earlier backfill rebuilt included: they are
    only reported again.
    """
    import_histories(book, store)
    gaps = missed_nights(book, store)
    done = {(r["table_name"], r["effective_date"]): (r["row_count"], r["quarantined"])
            for r in store.finished().where(F.col("job") == BACKFILL).collect()}
    missed = [(name, night) for name, _ in SNAPSHOTS for night in gaps[name]]
    todo = [item for item in missed if item not in done]
    if todo:
        for name, night in todo:
            store.ensure(HISTORY_TABLES[name])
        moments = sorted({moment_of(night, SCHEDULE[name]) for name, night in todo})
        ledger = store.stage("past_summaries", summaries_at(book, moments))

        def rebuild(name: str) -> None:
            # One table's nights in turn: two writes into one table at once would meet in its folder.
            for night in [night for table, night in todo if table == name]:
                store.log_started([name], night, BACKFILL)
                summary = summary_at(ledger, moment_of(night, SCHEDULE[name]))
                rows = dict(SNAPSHOTS)[name](book.at(night), summary)
                done[name, night] = _write(store, name, rows, night, BACKFILL)

        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            list(pool.map(rebuild, [name for name, _ in SNAPSHOTS]))
        store.drop_staged()
    return book.spark.createDataFrame([(name, night, *done[name, night]) for name, night in missed], SUMMARY)


def two_day_cycle(book: Book, store: SnapshotStore) -> DataFrame:
    """Close the business date, then report the next day from the histories just stored.

    One row for the broker's live P&L and one per row of the account table.
    """
    nightly_close(book, store)
    next_day = with_stored_histories(book, store).at(book.settings.as_of + dt.timedelta(days=1))
    broker = live_pnl(next_day).select(
        F.lit("BROKER").alias("report"), F.lit(0).cast("long").alias("login"),
        F.col("live_pnl_eur").alias("pnl_eur"), F.lit(None).cast("double").alias("equity_eur"))
    accounts = live_account_pnl(next_day).select(
        F.col("effective_period").alias("report"), "login", F.col("pnl_change").alias("pnl_eur"), "equity_eur")
    return broker.unionByName(accounts)
