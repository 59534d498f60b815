"""How many accounts trade, per day and for any longer span.

Distinct accounts can't be added up over days, so each day keeps a HyperLogLog sketch of its
accounts. Sketches merge: weeks, months or any other span come from the stored days, without
reading the ledger again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pnlbook.functions import rules as R
from pnlbook.operators.enrich import join_accounts_rowwise, reportable_accounts
from pnlbook.sources.book import Book
from pnlbook.sources.store import SnapshotStore

# Sketches of 2 ** 14 registers: a standard error of 0.8 %, in at most about 16 kB.
PRECISION = 14
ACTIVITY = T.StructType([
    T.StructField("close_date", T.DateType()),
    T.StructField("regulator", T.StringType()),
    T.StructField("trades", T.LongType()),
    T.StructField("logins", T.BinaryType()),
])


def daily_activity(book: Book) -> DataFrame:
    """Market trades closed per UTC day and regulator, and a sketch of the accounts that closed them."""
    rows = book.trades().where(R.is_market() & R.is_closed()).select("login", R.utc_day("closing_time").alias("close_date"))
    rows = join_accounts_rowwise(rows, reportable_accounts(book).select("login", "regulator"), book)
    return rows.where(F.col("regulator").isNotNull()).groupBy("close_date", "regulator").agg(
        F.count("*").alias("trades"), F.hll_sketch_agg("login", PRECISION).alias("logins"))


def _accounts() -> Column:
    return F.hll_sketch_estimate("logins").cast("double").alias("accounts")


def active_accounts(book: Book) -> DataFrame:
    """Per UTC day and regulator the market trades closed and about how many accounts closed them."""
    return daily_activity(book).select("close_date", "regulator", "trades", _accounts())


def accounts_between(activity: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Trades and distinct accounts per regulator from ``first`` to ``last``, both included, from daily sketches."""
    days = activity.where(F.col("close_date").between(F.lit(first), F.lit(last)))
    return days.groupBy("regulator").agg(
        F.sum("trades").alias("trades"), F.hll_union_agg("logins").alias("logins")).select("regulator", "trades", _accounts())


def activity_by_period(book: Book, store: SnapshotStore) -> DataFrame:
    """Publish the daily sketches as ``account_activity``; return trades and accounts per day, week and month.

    Weeks start on Mondays. ``period_start`` is the first day of the period.
    """
    activity = store.publish("account_activity", daily_activity(book), ACTIVITY)
    periods = F.array(*[F.struct(F.lit(unit).alias("period"), F.trunc("close_date", unit).alias("period_start")) for unit in ("week", "month")],
                      F.struct(F.lit("day").alias("period"), F.col("close_date").alias("period_start")))
    return (activity.select("regulator", "trades", "logins", F.inline(periods)).groupBy("period", "period_start", "regulator")
            .agg(F.sum("trades").alias("trades"), F.hll_union_agg("logins").alias("logins"))
            .select("period", "period_start", "regulator", "trades", _accounts()))
