"""The ledger summary: one scan of the ledger, aggregated per (login, symbol).

It carries every measure the four nightly snapshots need, so the nightly close reads
the ledger once, writes this much smaller table and derives all snapshots from it.
Sums are exact decimals in the account currency; counts record which kinds of rows
exist, since several reports keep a group whose amounts are all NULL or zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlbook.functions import rules as R
from pnlbook.sources.book import Book



def summary_measures() -> dict:
    cmd = F.col("cmd")
    closed_pnl = R.is_closed() & cmd.isin(*R.PNL_CMDS)
    market_open = R.is_market() & R.is_open()
    market_closed = R.is_market() & R.is_closed()
    bucket = R.balance_bucket()
    m = {
        "closed_rows": R.count_if(closed_pnl),
        "closed_sum": F.sum(F.when(closed_pnl, R.closed_contribution())),
        "open_rows": R.count_if(market_open),
        "open_sum": F.sum(F.when(market_open, R.net_amount())),
        "market_rows": R.count_if(R.is_market()),
        "closed_market_sum": F.sum(F.when(market_closed, R.net_amount())),
        "bonus": F.sum(F.when(cmd == R.CREDIT, F.col("profit"))),
    }
    for b in R.CASH_BUCKETS:
        m[b] = F.sum(F.when((cmd == R.BALANCE) & (bucket == b), F.col("profit")))
    return m


def ledger_summary(book: Book) -> DataFrame:
    """Per (login, symbol) over market, balance and credit rows: the nightly measures."""
    rows = book.trades().where(F.col("cmd").isin(*R.PNL_CMDS))
    return rows.groupBy("login", "symbol").agg(*[agg.alias(n) for n, agg in summary_measures().items()])


def rollup(summary: DataFrame, names: dict[str, str], keys: tuple[str, ...] = ()) -> DataFrame:
    """Sum summary columns per login (and ``keys``); ``names`` maps output to summary column."""
    return summary.groupBy("login", *keys).agg(*[F.sum(src).alias(out) for out, src in names.items()])
