"""Segment P&L: regulator x sales channel x account currency.

Closed P&L is cumulative over the whole ledger (no date filter) and counts balance
and credit entries whose note marks them as P&L; open P&L nets the open market
trades. Both come from one ledger scan, pre-aggregated per login before the join to
the account dimension, then summed per segment. Amounts stay in the account
currency and are summed as exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlbook.functions import rules as R
from pnlbook.operators.enrich import per_account, with_accounts, with_rate
from pnlbook.operators.summary import rollup
from pnlbook.sources.book import Book

SEGMENT = ("regulator", "ib_vs_retail", "currency")


def _segment_rows(book: Book, summary: DataFrame | None = None) -> DataFrame:
    """Per segment: closed row count and sum of contributions, open row count and net.

    ``summary`` is an optional ledger summary (:mod:`pnlbook.operators.summary`) to
    roll up instead of scanning the ledger.
    """
    names = ("closed_rows", "closed_sum", "open_rows", "open_sum")
    if summary is not None:
        per_login = rollup(summary, {n: n for n in names})
    else:
        t = book.trades()
        closed = R.is_closed() & F.col("cmd").isin(*R.PNL_CMDS)
        opened = R.is_market() & R.is_open()
        rows = t.where(F.col("cmd").isin(*R.PNL_CMDS) & ((F.col("closing_time") > 0) | opened))
        per_login = per_account(rows, {
            "closed_rows": R.count_if(closed),
            "closed_sum": F.sum(F.when(closed, R.closed_contribution())),
            "open_rows": R.count_if(opened),
            "open_sum": F.sum(F.when(opened, R.net_amount())),
        })
    return (with_accounts(per_login, book).groupBy(*SEGMENT).agg(
        F.sum("closed_rows").alias("closed_rows"),
        F.sum("closed_sum").alias("closed_sum"),
        F.sum("open_rows").alias("open_rows"),
        F.sum("open_sum").alias("open_sum"),
    ))


def segment_closed_pnl(book: Book) -> DataFrame:
    """All-time closed P&L per segment, rounded to cents; NULL when every part is NULL."""
    return (_segment_rows(book).where("closed_rows > 0")
            .select(*SEGMENT, R.money(R.round_half_up("closed_sum", 2)).alias("closed_pnl")))


def segment_open_pnl(book: Book) -> DataFrame:
    """Open market-trade P&L per segment, rounded to cents."""
    return (_segment_rows(book).where("open_rows > 0")
            .select(*SEGMENT, R.money(R.round_half_up("open_sum", 2)).alias("open_pnl")))


def daily_pnl_rows(book: Book, summary: DataFrame | None = None) -> DataFrame:
    """The nightly segment snapshot without its date: closed and open P&L in whole units.

    Each side is first rounded to cents and then to whole units. A side with no rows
    is 0; a side whose rows are all NULL stays NULL only when the other side has no
    rows, since the nightly sum adds the other side's zero.
    """
    seg = _segment_rows(book, summary)
    has_closed, has_open = F.col("closed_rows") > 0, F.col("open_rows") > 0
    c = R.round_half_up("closed_sum", 2)
    o = R.round_half_up("open_sum", 2)
    closed = F.when(has_closed & has_open, R.zero_if_null(c)).when(has_closed, c).otherwise(F.lit(0))
    opened = F.when(has_open & has_closed, R.zero_if_null(o)).when(has_open, o).otherwise(F.lit(0))
    return (seg.where(has_closed | has_open)
            .select(*SEGMENT,
                    R.money(F.round(closed, 0)).alias("closed_pnl"),
                    R.money(F.round(opened, 0)).alias("open_pnl")))


def nightly_daily_pnl_snapshot(book: Book, summary: DataFrame | None = None) -> DataFrame:
    """Tonight's rows of the segment history, dated ``as_of``."""
    rows = daily_pnl_rows(book, summary)
    return rows.select(F.lit(book.settings.as_of).alias("effective_date"), *rows.columns)


def closed_pnl_by_close_day(book: Book) -> DataFrame:
    """Realised P&L per UTC close date and segment, with the number of rows counted."""
    t = book.trades().where(F.col("cmd").isin(*R.PNL_CMDS) & R.is_closed())
    t = t.withColumn("close_date", R.utc_day("closing_time"))
    per_login = per_account(t, {
        "row_count": F.count("*"),
        "closed_sum": F.sum(R.closed_contribution()),
    }, keys=("close_date",))
    return (with_accounts(per_login, book)
            .groupBy("close_date", *SEGMENT)
            .agg(R.money(R.round_half_up(F.sum("closed_sum"), 2)).alias("closed_pnl"),
                 F.sum("row_count").alias("row_count")))


def segment_open_pnl_change(book: Book) -> DataFrame:
    """Tonight's open P&L per segment against the open P&L stored last night."""
    today = nightly_daily_pnl_snapshot(book).select(
        *SEGMENT, F.col("open_pnl").alias("today"), F.lit(True).alias("tonight"))
    hist = book.table("hist_daily_pnl").where(F.col("effective_date") == F.lit(book.settings.lookback(1)))
    yesterday = hist.groupBy(*SEGMENT).agg(F.sum("open_pnl").alias("yesterday"))
    both = today.join(yesterday, list(SEGMENT), "full_outer")
    t = F.when(F.col("tonight").isNull(), F.lit(0.0)).otherwise(F.col("today"))
    return both.select(
        *SEGMENT,
        t.cast("double").alias("today"),
        F.col("yesterday").cast("double").alias("yesterday"),
        (t - F.col("yesterday")).cast("double").alias("change"),
    )


def daily_pnl_eur(book: Book) -> DataFrame:
    """Tonight's segment P&L in EUR at the nightly rates, totalled per regulator and channel."""
    snap = with_rate(nightly_daily_pnl_snapshot(book), book.fx_rates())
    return snap.groupBy("regulator", "ib_vs_retail").agg(
        R.money(R.zero_if_null(R.round_half_up(F.sum(R.eur_decimal("closed_pnl")), 2))).alias("closed_pnl_eur"),
        R.money(R.zero_if_null(R.round_half_up(F.sum(R.eur_decimal("open_pnl")), 2))).alias("open_pnl_eur"),
        R.count_if(F.col("fx_to_eur").isNull()).alias("unconverted_segments"),
    )
