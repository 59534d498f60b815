"""Unrealised (open) P&L per account currency, and the single total.

The nightly table is keyed by date and currency, as its definition says; the
single total is what the nightly procedure actually summed, kept as its own report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlbook.functions import rules as R
from pnlbook.operators.enrich import account_dimension, per_account, with_accounts, with_rate
from pnlbook.operators.summary import rollup
from pnlbook.sources.book import Book


def _open_per_login(book: Book) -> DataFrame:
    rows = book.trades().where(R.is_market() & R.is_open())
    return per_account(rows, {"net_sum": F.sum(R.net_amount())})


def unrealised_rows(book: Book, summary: DataFrame | None = None) -> DataFrame:
    """Per currency of the reportable accounts: open market-trade P&L in EUR, unrounded."""
    if summary is not None:
        per_login = rollup(summary.where(F.col("open_rows") > 0), {"net_sum": "open_sum"})
    else:
        per_login = _open_per_login(book)
    grouped = with_accounts(per_login, book).groupBy("currency").agg(
        F.sum("net_sum").alias("net_sum"))
    return with_rate(grouped, book.fx_rates()).select(
        "currency", R.to_eur("net_sum").alias("unrealised_pnl"))


def nightly_unrealised_pnl_snapshot(book: Book, summary: DataFrame | None = None) -> DataFrame:
    rows = unrealised_rows(book, summary)
    return rows.select(F.lit(book.settings.as_of).alias("effective_date"), *rows.columns)


def unrealised_total(book: Book) -> DataFrame:
    """One row: open P&L in EUR of every non-test account, with or without a currency."""
    accounts = account_dimension(book).where(
        F.col("group_name").isNotNull() & ~R.contains_test("group_name")).select("login", "currency")
    grouped = _open_per_login(book).join(accounts, "login").groupBy("currency").agg(
        F.sum("net_sum").alias("net_sum"))
    rated = with_rate(grouped, book.fx_rates())
    return rated.agg(F.sum(R.to_eur("net_sum")).alias("unrealised_pnl")).select(
        F.lit(book.settings.as_of).alias("effective_date"), "unrealised_pnl")
