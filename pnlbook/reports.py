"""Report entry points: one function per report, taking a session and the folder of
the book's Parquet tables (``{root}/{table}.parquet``).

The business date is that of :func:`pnlbook.sources.book.business_date`. Reports that
write (the nightly jobs, the account table refresh, the cleaned ledger, the quarantines
and the streams) keep their tables in the session's shared checkpoint folder
(``spark.checkpoint.dir``), which a cluster puts on shared storage.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pnlbook.operators.enrich import enriched_ledger as _enriched_ledger
from pnlbook.operators.summary import ledger_summary
from pnlbook.plans import (
    account_updates, accounts, activity, audits, cash, history, live, nightly, past_ledger, restatement, segments, symbols, tickets,
    unrealised)
from pnlbook.session import shared_dir
from pnlbook.sources.book import Book
from pnlbook.sources.schemas import LEDGER_QUARANTINE, LIVE_ACCOUNT_PNL
from pnlbook.sources.store import SnapshotStore
from pnlbook.streaming import ledger_stream as stream
from pnlbook.streaming import live_chart, open_book


def _book(spark: SparkSession, root: str) -> Book:
    """The book at ``root``; with the session setting ``pnlbook.store``, its histories come from that store."""
    book = Book.open(spark, root)
    stored = spark.conf.get("pnlbook.store", None)
    return nightly.with_stored_histories(book, SnapshotStore(spark, stored)) if stored else book


def stream_folder(spark: SparkSession, root: str, name: str) -> str:
    """Where a stream over the book at ``root`` keeps its progress and results.

    It is the same for every call, so a stream that was stopped, or whose source has grown,
    goes on from its saved progress.
    """
    return f"{shared_dir(spark)}/pnlbook/{name}-{hashlib.sha1(root.encode()).hexdigest()[:12]}"


def book_store(spark: SparkSession, root: str, purpose: str = "store") -> SnapshotStore:
    """The snapshot store kept for the book at ``root``, under the shared checkpoint folder.

    The same book always gets the same store, so running a job again is a rerun:
    it replaces the business date's rows instead of starting a new history.
    """
    folder = f"{purpose}-{hashlib.sha1(root.encode()).hexdigest()[:12]}"
    return SnapshotStore(spark, f"{shared_dir(spark)}/pnlbook/{folder}")


def _store_snapshot(spark: SparkSession, root: str, table: str) -> DataFrame:
    return nightly.store_snapshot(Book.open(spark, root), book_store(spark, root), table)


# Live P&L chart
def live_pnl(spark: SparkSession, root: str) -> DataFrame:
    return live.live_pnl(_book(spark, root))


def live_pnl_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return live.live_pnl_breakdown(_book(spark, root))


def live_pnl_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return live.live_pnl_by_segment(_book(spark, root))


def closed_today_pnl(spark: SparkSession, root: str) -> DataFrame:
    return live.closed_today_pnl(_book(spark, root))


def balance_today_pnl(spark: SparkSession, root: str) -> DataFrame:
    return live.balance_today_pnl(_book(spark, root))


def open_pnl(spark: SparkSession, root: str) -> DataFrame:
    return live.open_pnl(_book(spark, root))


def eod_open_pnl(spark: SparkSession, root: str) -> DataFrame:
    return live.eod_open_pnl(_book(spark, root))


def eod_open_pnl_by_currency(spark: SparkSession, root: str) -> DataFrame:
    return live.eod_open_pnl_by_currency(_book(spark, root))


# Segment reports
def segment_closed_pnl(spark: SparkSession, root: str) -> DataFrame:
    return segments.segment_closed_pnl(_book(spark, root))


def segment_open_pnl(spark: SparkSession, root: str) -> DataFrame:
    return segments.segment_open_pnl(_book(spark, root))


def nightly_daily_pnl_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Write the business date's rows of ``hist_daily_pnl`` and return them."""
    return _store_snapshot(spark, root, "hist_daily_pnl")


def closed_pnl_by_close_day(spark: SparkSession, root: str) -> DataFrame:
    return segments.closed_pnl_by_close_day(_book(spark, root))


def segment_open_pnl_change(spark: SparkSession, root: str) -> DataFrame:
    return segments.segment_open_pnl_change(_book(spark, root))


def daily_pnl_eur(spark: SparkSession, root: str) -> DataFrame:
    return segments.daily_pnl_eur(_book(spark, root))


# Instruments
def nightly_symbol_pnl_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Write the business date's rows of ``hist_symbol_pnl`` and return them."""
    return _store_snapshot(spark, root, "hist_symbol_pnl")


def symbol_closed_pnl_by_day(spark: SparkSession, root: str) -> DataFrame:
    return symbols.symbol_closed_pnl_by_day(_book(spark, root))


def open_exposure_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    return symbols.open_exposure_by_symbol(_book(spark, root))


def open_pnl_by_open_day(spark: SparkSession, root: str) -> DataFrame:
    return symbols.open_pnl_by_open_day(_book(spark, root))


def unlisted_symbol_activity(spark: SparkSession, root: str) -> DataFrame:
    return symbols.unlisted_symbol_activity(_book(spark, root))


# Unrealised
def nightly_unrealised_pnl_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Write the business date's rows of ``hist_unrealised_pnl`` and return them."""
    return _store_snapshot(spark, root, "hist_unrealised_pnl")


def unrealised_total(spark: SparkSession, root: str) -> DataFrame:
    return unrealised.unrealised_total(_book(spark, root))


# Accounts
def account_pnl(spark: SparkSession, root: str) -> DataFrame:
    return accounts.account_pnl(_book(spark, root))


def nightly_account_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Write the business date's rows of ``hist_account_pnl`` and return them."""
    return _store_snapshot(spark, root, "hist_account_pnl")


def account_pnl_live(spark: SparkSession, root: str) -> DataFrame:
    return accounts.account_pnl_live(_book(spark, root))


def account_pnl_baseline(spark: SparkSession, root: str) -> DataFrame:
    return accounts.account_pnl_baseline(_book(spark, root))


def account_pnl_daily(spark: SparkSession, root: str) -> DataFrame:
    return accounts.account_pnl_period(_book(spark, root), "DAILY")


def account_pnl_weekly(spark: SparkSession, root: str) -> DataFrame:
    return accounts.account_pnl_period(_book(spark, root), "WEEKLY")


def account_pnl_biweekly(spark: SparkSession, root: str) -> DataFrame:
    return accounts.account_pnl_period(_book(spark, root), "BIWEEKLY")


def account_pnl_monthly(spark: SparkSession, root: str) -> DataFrame:
    return accounts.account_pnl_period(_book(spark, root), "MONTHLY")


def account_period_pivot(spark: SparkSession, root: str) -> DataFrame:
    return accounts.account_period_pivot(_book(spark, root))


def top_losers(spark: SparkSession, root: str) -> DataFrame:
    return accounts.top_losers(_book(spark, root))


def top_winners(spark: SparkSession, root: str) -> DataFrame:
    return accounts.top_winners(_book(spark, root))


def top_movers_by_period(spark: SparkSession, root: str) -> DataFrame:
    return accounts.top_movers_by_period(_book(spark, root))


def pnl_change_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return accounts.pnl_change_quantiles(_book(spark, root))


def account_balance_drift(spark: SparkSession, root: str) -> DataFrame:
    return accounts.account_balance_drift(_book(spark, root))


def accounts_without_rate(spark: SparkSession, root: str) -> DataFrame:
    return accounts.accounts_without_rate(_book(spark, root))


def live_account_pnl_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the account table as a new version and return the published table."""
    return publish_accounts(_book(spark, root), book_store(spark, root))


def publish_accounts(book: Book, store: SnapshotStore) -> DataFrame:
    """Replace the store's ``live_account_pnl`` table in one step and return it."""
    return store.publish("live_account_pnl", accounts.live_account_pnl(book), LIVE_ACCOUNT_PNL,
                         sort=["effective_period", F.asc_nulls_last("pnl_change")])


def account_reports_from_view(book: Book, store: SnapshotStore) -> DataFrame:
    """Store the account snapshot and rebuild the account table from the book's ``account_pnl`` view."""
    nightly.store_snapshot(book, store, "hist_account_pnl")
    return publish_accounts(book, store)


def live_account_pnl_update(spark: SparkSession, root: str) -> DataFrame:
    """Update the account table every hour of the business day; the rows that each update changed."""
    return account_updates.account_day(_book(spark, root), book_store(spark, root, "hourly-accounts"))


def account_monthly_statement(spark: SparkSession, root: str) -> DataFrame:
    return accounts.account_monthly_statement(_book(spark, root))


def negative_balance_spells(spark: SparkSession, root: str) -> DataFrame:
    return accounts.negative_balance_spells(_book(spark, root))


def account_open_pnl_drift(spark: SparkSession, root: str) -> DataFrame:
    return past_ledger.account_open_pnl_drift(_book(spark, root))


def trade_state_history(spark: SparkSession, root: str) -> DataFrame:
    """Publish the gap-free history of every trade's states and return it."""
    return past_ledger.trade_state_history(_book(spark, root), book_store(spark, root))


def broker_pnl_by_day(spark: SparkSession, root: str) -> DataFrame:
    return past_ledger.broker_pnl_by_day(_book(spark, root))


# Cash and channels
def deposits_today(spark: SparkSession, root: str) -> DataFrame:
    return cash.deposits_today(_book(spark, root))


def credit_today(spark: SparkSession, root: str) -> DataFrame:
    return cash.credit_today(_book(spark, root))


def ib_agent_pnl(spark: SparkSession, root: str) -> DataFrame:
    return cash.ib_agent_pnl(_book(spark, root))


def active_accounts_approx(spark: SparkSession, root: str) -> DataFrame:
    return activity.active_accounts(_book(spark, root))


def active_accounts_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Store a sketch of each day's trading accounts, then count accounts per day, week and month from them."""
    return activity.activity_by_period(_book(spark, root), book_store(spark, root))


# Shared ledger views and audits
def enriched_ledger(spark: SparkSession, root: str) -> DataFrame:
    return _enriched_ledger(_book(spark, root))


def account_classification(spark: SparkSession, root: str) -> DataFrame:
    return audits.account_classification(_book(spark, root))


def balance_entry_classification(spark: SparkSession, root: str) -> DataFrame:
    return audits.balance_entry_classification(_book(spark, root))


def ledger_skipped_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write the skipped ledger rows as the business date's quarantine table and return it."""
    book = _book(spark, root)
    store = book_store(spark, root)
    rows = audits.ledger_skipped_rows(book).withColumn("effective_date", F.lit(book.settings.as_of))
    store.replace_date(LEDGER_QUARANTINE, rows, book.settings.as_of)
    return (store.read(LEDGER_QUARANTINE).where(F.col("effective_date") == F.lit(book.settings.as_of))
            .select("ticket", "login", "cmd", "reason"))


def snapshot_column_check(spark: SparkSession, root: str) -> DataFrame:
    book = _book(spark, root)
    summary = book_store(spark, root).stage("ledger_summary", ledger_summary(book))
    return audits.snapshot_column_check(book, summary)


def dimension_key_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return audits.dimension_key_duplicates(_book(spark, root))


def ledger_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return audits.ledger_duplicate_rows(_book(spark, root))


def ledger_ticket_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return audits.ledger_ticket_conflicts(_book(spark, root))


def unconverted_amounts(spark: SparkSession, root: str) -> DataFrame:
    return audits.unconverted_amounts(_book(spark, root))


def excluded_test_group_pnl(spark: SparkSession, root: str) -> DataFrame:
    return audits.excluded_test_group_pnl(_book(spark, root))


def account_equity_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return audits.account_equity_reconciliation(_book(spark, root))


def rate_table_differences(spark: SparkSession, root: str) -> DataFrame:
    return audits.rate_table_differences(_book(spark, root))


# Histories
def history_duplicate_days(spark: SparkSession, root: str) -> DataFrame:
    return history.history_duplicate_days(_book(spark, root))


def history_missing_days(spark: SparkSession, root: str) -> DataFrame:
    return history.history_missing_days(_book(spark, root))


def segment_realised_from_history(spark: SparkSession, root: str) -> DataFrame:
    return history.segment_realised_from_history(_book(spark, root))


def history_pnl_eur_by_day(spark: SparkSession, root: str) -> DataFrame:
    return history.history_pnl_eur_by_day(_book(spark, root))


def history_repair(spark: SparkSession, root: str) -> DataFrame:
    """Publish both histories without repeated rows; per night, what was taken out."""
    return history.history_repair(_book(spark, root), book_store(spark, root))


def segment_history_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Publish the segment history with the entries that were booked after a night's snapshot; what changed."""
    return restatement.restate_segments(_book(spark, root), book_store(spark, root))


def clean_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Publish the ledger with one row per ticket and return it."""
    return tickets.clean_ledger(_book(spark, root), book_store(spark, root))


# Jobs
def nightly_close(spark: SparkSession, root: str) -> DataFrame:
    """Run the nightly close for the business date into the book's store."""
    return nightly.nightly_close(Book.open(spark, root), book_store(spark, root))


def nightly_close_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the nights that the store's histories miss."""
    return nightly.nightly_close_backfill(Book.open(spark, root), book_store(spark, root))


def two_day_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Close the business date, then report the next day from the stored histories."""
    return nightly.two_day_cycle(Book.open(spark, root), book_store(spark, root, "two-days"))


def _run_stream(spark: SparkSession, root: str) -> tuple[Book, str]:
    book = _book(spark, root)
    # The sums depend on the business day, so each day has a stream of its own.
    folder = stream_folder(spark, root, f"ledger-stream-{book.settings.as_of}")
    # A pattern, since a stream takes a single file only by pattern; it fits a folder of part files too.
    source = stream.ledger_stream(spark, f"{root}/trades[.]parquet")
    query = stream.start_login_state(book, source, f"{folder}/state", f"{folder}/checkpoint")
    query.awaitTermination()
    return book, f"{folder}/state"


def live_pnl_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the ledger into per-login state, then read the live P&L from it."""
    book, sink = _run_stream(spark, root)
    return stream.live_pnl_from_state(book, sink)


def account_pnl_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the ledger into per-login state, then read the account view from it."""
    book, sink = _run_stream(spark, root)
    return stream.account_pnl_from_state(book, sink)


def open_book_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the log of trade states, then read the open positions from the newest ones."""
    folder = stream_folder(spark, root, "open-book")
    changes = open_book.change_stream(spark, f"{root}/trade_changes[.]parquet")
    open_book.start(changes, f"{folder}/states", f"{folder}/checkpoint").awaitTermination()
    return open_book.positions(_book(spark, root), f"{folder}/states")


def live_chart_stream(spark: SparkSession, root: str, days: int = 35) -> DataFrame:
    """Stream trade states and cash entries, then read the live chart's hourly curve of the last ``days`` business days."""
    book = _book(spark, root)
    folder = stream_folder(spark, root, "live-chart")
    states = live_chart.start_states(open_book.change_stream(spark, f"{root}/trade_changes[.]parquet"), folder)
    cash = live_chart.start_cash(stream.ledger_stream(spark, f"{root}/trades[.]parquet"), folder, book.settings.cutoff_hours * 3600)
    states.awaitTermination()
    cash.awaitTermination()
    return live_chart.curve(book, folder, book.settings.as_of - dt.timedelta(days=days - 1))
