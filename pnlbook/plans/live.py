"""The broker's live P&L for the business day, in EUR at the live rates.

live P&L = 0 - (open - yesterday's stored open + closed today + today's P&L balance
entries). The three ledger parts come from one scan of the ledger, pre-aggregated
per login as exact decimals and converted once per login with the rate that travels
with the broadcast account dimension; yesterday's open P&L comes from the segment
history. Ledger and history rows meet in one global sum. Today's balance entries are
added without conversion, as the live chart always has (see
``ReportSettings.convert_balance_entries``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlbook.functions import rules as R
from pnlbook.operators.enrich import dimension_side, per_account, reportable_accounts, with_rate
from pnlbook.plans.segments import SEGMENT
from pnlbook.sources.book import Book

# Parts of the live P&L: closed today, balance entries today, open, yesterday's open.
LEDGER_PARTS = ("closed_today", "balance_today", "open")


def _conditions(book: Book) -> dict:
    s = book.settings
    ct, cmd = F.col("closing_time"), F.col("cmd")
    return {
        "closed_today": R.is_market() & (ct > s.cutoff_epoch),
        "open": R.is_market() & (ct == 0),
        "balance_today": (cmd.isin(*R.CASH_CMDS) & R.booked_today(s.day_start_epoch, s.cutoff_epoch)
                          & R.live_note_match()),
    }


def ledger_measures(book: Book, parts=LEDGER_PARTS) -> dict:
    """Per-login aggregates of the ledger parts: ``{part}_rows`` and ``{part}_sum``."""
    conds = _conditions(book)
    measures = {}
    for p in parts:
        amount = F.col("profit") if p == "balance_today" else R.net_amount()
        measures[f"{p}_rows"] = R.count_if(conds[p])
        measures[f"{p}_sum"] = F.sum(F.when(conds[p], amount))
    return measures


def ledger_rows(book: Book, parts=LEDGER_PARTS, per_login: DataFrame | None = None) -> DataFrame:
    """Per reportable login: segment labels, and per part its row count and value.

    ``closed_today`` and ``open`` are in EUR at the live rates, ``balance_today`` in
    the account currency (unless ``convert_balance_entries``). Each login's exact
    decimal sums are converted once with its currency's rate, which travels with the
    broadcast account dimension; NULL amounts and missing rates add nothing.
    """
    s = book.settings
    ct, cmd = F.col("closing_time"), F.col("cmd")
    measures = ledger_measures(book, parts)
    if per_login is None:
        # Pushed to the scan: the union of the parts' row filters on raw columns.
        scan = {
            "closed_today": R.is_market() & (ct > s.cutoff_epoch),
            "open": R.is_market() & (ct == 0),
            "balance_today": cmd.isin(*R.CASH_CMDS) & R.booked_today(s.day_start_epoch, s.cutoff_epoch),
        }
        rows = book.trades().where(reduce(lambda a, b: a | b, [scan[p] for p in parts]))
        per_login = per_account(rows, measures)
    accounts = with_rate(reportable_accounts(book), book.live_rates())
    joined = per_login.join(dimension_side(book, accounts), "login")
    out = [F.col(k) for k in SEGMENT]
    for p in parts:
        convert = p != "balance_today" or s.convert_balance_entries
        out.append(F.col(f"{p}_rows"))
        out.append((R.to_eur(f"{p}_sum") if convert else F.col(f"{p}_sum")).alias(p))
    return joined.select(*out)


def ledger_parts(book: Book, keys: tuple[str, ...], parts=LEDGER_PARTS,
                 per_login: DataFrame | None = None) -> DataFrame:
    """Per ``keys`` (a subset of the segment labels, or none for one total row): the
    row counts and values of the ledger parts; see :func:`ledger_rows`."""
    rows = ledger_rows(book, parts, per_login)
    aggs = []
    for p in parts:
        aggs += [F.sum(f"{p}_rows").alias(f"{p}_rows"), F.sum(p).cast("double").alias(p)]
    return rows.groupBy(*keys).agg(*aggs)


def eod_rows(book: Book) -> DataFrame:
    """Yesterday's stored segment rows with their open P&L at today's live rates."""
    hist = book.table("hist_daily_pnl").where(
        F.col("effective_date") == F.lit(book.settings.lookback(1)))
    return with_rate(hist, book.live_rates()).select(
        *SEGMENT, "open_pnl", R.to_eur("open_pnl").alias("eod"))


def eod_parts(book: Book, keys: tuple[str, ...]) -> DataFrame:
    """Per ``keys``: yesterday's stored open P&L (rows, sum, EUR value at live rates)."""
    return eod_rows(book).groupBy(*keys).agg(
        F.count("*").alias("eod_rows"), F.sum("open_pnl").alias("eod_sum"), F.sum("eod").alias("eod"))


def _single(book: Book, part: str, name: str) -> DataFrame:
    return ledger_parts(book, (), (part,)).select(F.col(part).alias(name))


def closed_today_pnl(book: Book) -> DataFrame:
    """EUR net of market trades closed after today's cutoff (strict, no upper bound)."""
    return _single(book, "closed_today", "closed_today_pnl")


def balance_today_pnl(book: Book) -> DataFrame:
    """Today's P&L balance and credit entries, summed in their own currencies."""
    return _single(book, "balance_today", "balance_transactions_pnl")


def open_pnl(book: Book) -> DataFrame:
    """EUR net of all open market trades."""
    return _single(book, "open", "open_pnl_eur")


def eod_open_pnl(book: Book) -> DataFrame:
    """Yesterday's stored open P&L at today's live rates; NULL when nothing converts."""
    return eod_parts(book, ()).select(F.col("eod").alias("eod_open_pnl"))


def eod_open_pnl_by_currency(book: Book) -> DataFrame:
    """Yesterday's stored open P&L per currency, showing which ones cannot convert."""
    return eod_parts(book, ("currency",)).select(
        "currency", F.col("eod_sum").alias("open_pnl"), F.col("eod").alias("eod_open_pnl"),
        F.col("eod_rows").alias("row_count"))


def _combine(k, b, o, e):
    zk, zb, zo, ze = (F.coalesce(c, F.lit(0.0)) for c in (k, b, o, e))
    return F.lit(0.0) - (zo - ze + zk + zb)


def live_pnl_breakdown(book: Book, per_login: DataFrame | None = None) -> DataFrame:
    """One row: the four parts (0 when absent) and the live P&L they make.

    The per-login ledger rows and yesterday's stored rows meet in one global sum.
    ``per_login`` may hold the ledger parts already aggregated per login (as a
    stream maintains them); otherwise they are computed from the book's ledger.
    """
    ledger = ledger_rows(book, per_login=per_login).select("closed_today", "balance_today", "open")
    eod = eod_rows(book).select("eod")
    parts = ledger.unionByName(eod, allowMissingColumns=True)
    total = parts.agg(*[F.coalesce(F.sum(c).cast("double"), F.lit(0.0)).alias(c)
                        for c in ("closed_today", "balance_today", "open", "eod")])
    return total.select(
        F.col("closed_today").alias("closed_today_pnl"),
        F.col("balance_today").alias("balance_transactions_pnl"),
        F.col("open").alias("open_pnl_eur"),
        F.col("eod").alias("eod_open_pnl"),
        _combine(F.col("closed_today"), F.col("balance_today"), F.col("open"), F.col("eod"))
        .alias("live_pnl_eur"),
    )


def live_pnl(book: Book, per_login: DataFrame | None = None) -> DataFrame:
    """One row, ``live_pnl_eur``: the number on the live chart. Always one row."""
    return live_pnl_breakdown(book, per_login).select("live_pnl_eur")


def live_pnl_by_segment(book: Book) -> DataFrame:
    """The live P&L and its parts per segment; segments sum to :func:`live_pnl`."""
    ledger = ledger_parts(book, SEGMENT)
    eod = eod_parts(book, SEGMENT)
    both = ledger.join(eod, list(SEGMENT), "full_outer")
    present = (R.zero_if_null("closed_today_rows") + R.zero_if_null("balance_today_rows")
               + R.zero_if_null("open_rows") + R.zero_if_null("eod_rows")) > 0
    z = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in ("closed_today", "balance_today", "open", "eod")}
    return both.where(present).select(
        *SEGMENT,
        z["closed_today"].alias("closed_today_pnl"),
        z["balance_today"].alias("balance_transactions_pnl"),
        z["open"].alias("open_pnl_eur"),
        z["eod"].alias("eod_open_pnl"),
        _combine(z["closed_today"], z["balance_today"], z["open"], z["eod"]).alias("live_pnl_eur"),
    )
