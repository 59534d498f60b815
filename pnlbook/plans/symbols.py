"""Instrument-level P&L: nightly symbol snapshot, daily realised series, open exposure.

Market trades are pre-aggregated per (login, symbol) with the instrument list
applied as a broadcast semi-join inside the scan stage, then joined to the reportable
accounts and converted to EUR once per currency at the nightly rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlbook.functions import rules as R
from pnlbook.operators.enrich import per_account, with_accounts, with_rate
from pnlbook.sources.book import Book


def _market(book: Book) -> DataFrame:
    return book.trades().where(R.is_market() & F.col("symbol").isNotNull())


def listed_market_trades(book: Book) -> DataFrame:
    """Market trades on symbols of the instrument list (exact match, case counts)."""
    return _market(book).join(book.instruments().select("symbol"), "symbol", "left_semi")


def _eur(c: str) -> F.Column:
    return R.round_half_up(R.zero_if_null(R.eur_decimal(c)), 2)


def symbol_pnl_rows(book: Book, summary: DataFrame | None = None) -> DataFrame:
    """Per listed symbol and account currency: all-time closed and current open EUR P&L."""
    if summary is not None:
        listed = (summary.where(F.col("market_rows") > 0)
                  .join(book.instruments().select("symbol"), "symbol", "left_semi"))
        per_login = listed.select("login", "symbol", F.col("closed_market_sum").alias("closed_sum"), "open_sum")
    else:
        per_login = per_account(listed_market_trades(book), {
            "closed_sum": F.sum(F.when(R.is_closed(), R.net_amount())),
            "open_sum": F.sum(F.when(R.is_open(), R.net_amount())),
        }, keys=("symbol",))
    grouped = with_accounts(per_login, book).groupBy("symbol", "currency").agg(
        F.sum("closed_sum").alias("closed_sum"), F.sum("open_sum").alias("open_sum"))
    rated = with_rate(grouped, book.fx_rates())
    return rated.select("symbol", "currency",
                        R.money(_eur("closed_sum")).alias("closed_pnl"),
                        R.money(_eur("open_sum")).alias("open_pnl"))


def nightly_symbol_pnl_snapshot(book: Book, summary: DataFrame | None = None) -> DataFrame:
    rows = symbol_pnl_rows(book, summary)
    return rows.select(F.lit(book.settings.as_of).alias("effective_date"), *rows.columns)


def symbol_closed_pnl_by_day(book: Book) -> DataFrame:
    """Realised EUR P&L and trade count per UTC close date and listed symbol."""
    rows = listed_market_trades(book).where(R.is_closed()).withColumn(
        "close_date", R.utc_day("closing_time"))
    per_login = per_account(rows, {"trades": F.count("*"), "closed_sum": F.sum(R.net_amount())},
                            keys=("symbol", "close_date"))
    by_ccy = with_accounts(per_login, book).groupBy("close_date", "symbol", "currency").agg(
        F.sum("trades").alias("trades"), F.sum("closed_sum").alias("closed_sum"))
    rated = with_rate(by_ccy, book.fx_rates())
    return rated.groupBy("close_date", "symbol").agg(
        F.sum("trades").alias("trades"),
        R.money(R.round_half_up(R.zero_if_null(F.sum(R.eur_decimal("closed_sum"))), 2)).alias("closed_pnl_eur"))


def open_exposure_by_symbol(book: Book) -> DataFrame:
    """Open positions per symbol and side: positions, accounts, lots, floating EUR P&L."""
    rows = _market(book).where(R.is_open())
    per_login = per_account(rows, {
        "positions": F.count("*"), "volume": F.sum("volume"), "net_sum": F.sum(R.net_amount()),
    }, keys=("symbol", "cmd"))
    rated = with_rate(with_accounts(per_login, book), book.fx_rates())
    return rated.groupBy("symbol", F.when(F.col("cmd") == R.BUY, "buy").otherwise("sell").alias("side")).agg(
        F.sum("positions").alias("positions"),
        F.count("*").alias("accounts"),
        (F.sum("volume") / F.lit(100)).cast("double").alias("lots"),
        R.money(R.round_half_up(R.zero_if_null(F.sum(R.eur_decimal("net_sum"))), 2)).alias("open_pnl_eur"),
    )


def unlisted_symbol_activity(book: Book) -> DataFrame:
    """Market trades on symbols missing from the instrument list (exact, case-sensitive)."""
    rows = _market(book).join(book.instruments().select("symbol"), "symbol", "left_anti")
    per_login = per_account(rows, {
        "row_count": F.count("*"), "open_rows": R.count_if(R.is_open()), "net_sum": F.sum(R.net_amount()),
    }, keys=("symbol",))
    rated = with_rate(with_accounts(per_login, book), book.fx_rates())
    return rated.groupBy("symbol").agg(
        F.sum("row_count").alias("row_count"), F.sum("open_rows").alias("open_rows"),
        R.money(R.round_half_up(R.zero_if_null(F.sum(R.eur_decimal("net_sum"))), 2)).alias("net_eur"))


def open_pnl_by_open_day(book: Book) -> DataFrame:
    """Open market positions by the UTC day they were opened and account currency.

    Shows how old the floating exposure is: positions, accounts holding them, their
    net in the account currency and in EUR at the nightly rates (rounded to cents,
    0 when nothing converts).
    """
    rows = book.trades().where(R.is_market() & R.is_open()).withColumn("open_date", R.utc_day("open_time"))
    per_login = per_account(rows, {"positions": F.count("*"), "net_sum": F.sum(R.net_amount())},
                            keys=("open_date",))
    rated = with_rate(with_accounts(per_login, book), book.fx_rates())
    return rated.groupBy("open_date", "currency").agg(
        F.sum("positions").alias("positions"),
        F.count("*").alias("accounts"),
        R.money(F.sum("net_sum")).alias("open_net"),
        R.money(R.round_half_up(R.zero_if_null(F.sum(R.eur_decimal("net_sum"))), 2)).alias("open_pnl_eur"))
