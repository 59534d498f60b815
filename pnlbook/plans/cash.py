"""Cash movements booked today and broker-channel P&L.

Deposits and credit entries are what the P&L figures leave out or count apart;
these reports show them per account currency. Rows are "booked today" when they
close after midnight and carry a stamp after the daily cutoff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlbook.functions import rules as R
from pnlbook.operators.enrich import per_account, with_accounts, with_rate
from pnlbook.sources.book import Book


def _today(book: Book, cmd: int) -> DataFrame:
    s = book.settings
    return book.trades().where((F.col("cmd") == cmd) & R.booked_today(s.day_start_epoch, s.cutoff_epoch))


def _signed_sums(extra: dict) -> dict:
    p = F.col("profit")
    return {"row_count": F.count("*"), "pos": F.sum(F.when(p > 0, p)), "neg": F.sum(F.when(p < 0, p)),
            "net": F.sum(p), **extra}


def deposits_today(book: Book) -> DataFrame:
    """Deposits and withdrawals booked today per account currency, not converted."""
    rows = _today(book, R.BALANCE).where(R.balance_bucket() == R.DEPOSITS)
    per_login = per_account(rows, _signed_sums({}))
    return with_accounts(per_login, book).groupBy("currency").agg(
        F.sum("row_count").alias("row_count"),
        R.money(R.zero_if_null(F.sum("pos"))).alias("deposits_in"),
        R.money(R.zero_if_null(F.sum("neg"))).alias("withdrawals"),
        R.money(R.zero_if_null(F.sum("net"))).alias("net_amount"))


def credit_today(book: Book) -> DataFrame:
    """Credit granted and removed today per account currency, and how many the live chart counts."""
    rows = _today(book, R.CREDIT)
    per_login = per_account(rows, _signed_sums({"live": R.count_if(R.live_note_match())}))
    return with_accounts(per_login, book).groupBy("currency").agg(
        F.sum("row_count").alias("row_count"),
        R.money(R.zero_if_null(F.sum("pos"))).alias("granted"),
        R.money(R.zero_if_null(F.sum("neg"))).alias("removed"),
        R.money(R.zero_if_null(F.sum("net"))).alias("net_amount"),
        F.sum("live").alias("live_counted"))


def ib_agent_pnl(book: Book) -> DataFrame:
    """Closed and open EUR P&L of the accounts each introducing broker brought in."""
    rows = book.trades().where(R.is_market())
    per_login = per_account(rows, {
        "closed_sum": F.sum(F.when(R.is_closed(), R.net_amount())),
        "open_sum": F.sum(F.when(R.is_open(), R.net_amount())),
    })
    accounts = with_accounts(per_login, book).where(F.col("agent_account") > 0)
    rated = with_rate(accounts, book.fx_rates())
    return rated.groupBy("agent_account").agg(
        F.count("*").alias("accounts"),
        R.money(R.round_half_up(R.zero_if_null(F.sum(R.eur_decimal("closed_sum"))), 2)).alias("closed_pnl_eur"),
        R.money(R.round_half_up(R.zero_if_null(F.sum(R.eur_decimal("open_sum"))), 2)).alias("open_pnl_eur"))
