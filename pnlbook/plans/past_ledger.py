"""The ledger as it stood at past moments, rebuilt from the log of trade states.

One pass over the log orders each ticket's states and finds when each began and ended. An open
trade then counts as two steps: its net comes in with the state's start and goes out with its
end. Steps are summed per account and moment, and running sums over them give the open P&L at
any moment, so the work grows with the changes and not with open trades times moments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pnlbook.functions import rules as R
from pnlbook.operators.enrich import per_account, with_accounts, with_rate
from pnlbook.operators.summary import summary_measures
from pnlbook.sources.book import Book
from pnlbook.sources.schemas import TRADE_STATES
from pnlbook.sources.store import SnapshotStore

DAY = 86400
EPOCH = dt.date(1970, 1, 1)
# When the account snapshot is taken each night: 20:59 UTC.
ACCOUNT_SNAPSHOT_CLOCK = (20 * 60 + 59) * 60


def moment_of(day: dt.date, clock: int) -> int:
    """Epoch seconds of ``clock`` seconds after 00:00 UTC on ``day``."""
    return (day - EPOCH).days * DAY + clock


def state_history(changes: DataFrame) -> DataFrame:
    """Every state that a ticket was in, from ``valid_from`` until before ``valid_to`` (NULL while it lasts).

    Of states logged for the same second the one with the greatest ``change_id`` holds. A change
    that leaves the state as it was begins no new one. All steps share one shuffle by ticket.
    """
    columns = ("login", "cmd", "symbol", "closing_time", "profit", "commission", "storage")
    in_order = Window.partitionBy("ticket").orderBy("valid_from", "change_id")
    following = F.lead("valid_from").over(in_order)
    state = F.struct(*columns)
    held = changes.withColumn("next", following).where(F.col("next").isNull() | (F.col("next") != F.col("valid_from")))
    in_order = Window.partitionBy("ticket").orderBy("valid_from")
    held = held.withColumn("before", F.lag(F.struct(state.alias("state"))).over(in_order))
    new = held.where(F.col("before").isNull() | ~F.col("before.state").eqNullSafe(state))
    return new.withColumn("valid_to", F.lead("valid_from").over(in_order)).select("ticket", "valid_from", "valid_to", *columns)


def trade_state_history(book: Book, store: SnapshotStore) -> DataFrame:
    """Publish the history of all trade states as the store's ``trade_states`` table and return it."""
    return store.publish("trade_states", state_history(book.table("trade_changes")), TRADE_STATES)


def open_steps(states: DataFrame) -> DataFrame:
    """When open market trades came and went: ``login``, ``symbol``, ``at``, ``step`` (1 or -1) and the trade's ``net``."""
    opened = states.where(R.is_market() & R.is_open())
    ends = F.array(F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("step")),
                   F.struct(F.col("valid_to").alias("at"), F.lit(-1).alias("step")))
    return opened.select("login", "symbol", R.net_amount().alias("net"), F.inline(ends)).where(F.col("at").isNotNull())


def _first_from(moments: list[int], at: str) -> Column:
    """The first of the ``moments`` that isn't before ``at``."""
    ordered = F.array(*[F.lit(m).cast("long") for m in sorted(moments)])
    return F.array_min(F.filter(ordered, lambda m: m >= F.col(at)))


def summaries_at(book: Book, moments: list[int]) -> DataFrame:
    """The nightly measures per (login, symbol) for past ``moments``, from one ledger scan.

    A closed row counts from the first moment after it. An open trade is added at the first
    moment that sees it and taken off at the first that doesn't; :func:`summary_at` adds up.
    """
    columns = ("login", "symbol", "cmd", "closing_time", "profit", "commission", "storage", "note", "moment")
    closed = book.trades().where(F.col("cmd").isin(*R.PNL_CMDS) & R.is_closed() & (F.col("closing_time") <= max(moments)))
    closed = closed.withColumn("moment", _first_from(moments, "closing_time")).select(*columns)
    closed = closed.groupBy("login", "symbol", "moment").agg(*[m.alias(name) for name, m in summary_measures().items()])
    steps = open_steps(state_history(book.table("trade_changes"))).withColumn("moment", _first_from(moments, "at"))
    opened = steps.where(F.col("moment").isNotNull()).groupBy("login", "symbol", "moment").agg(
        F.sum("step").alias("open_rows"), F.sum("step").alias("market_rows"),
        F.sum(F.col("step") * F.col("net")).alias("open_sum"), F.sum(F.when(F.col("net").isNotNull(), F.col("step"))).alias("open_known"))
    return closed.drop("open_rows", "open_sum").unionByName(opened, allowMissingColumns=True)


def summary_at(summaries: DataFrame, moment: int) -> DataFrame:
    """The ledger summary of one of the moments given to :func:`summaries_at`."""
    names = [c for c in summaries.columns if c not in ("login", "symbol", "moment")]
    total = summaries.where(F.col("moment") <= moment).groupBy("login", "symbol").agg(*[F.sum(c).alias(c) for c in names])
    # Without an open trade whose net is known the sum is NULL, also where others have come and gone.
    total = total.withColumn("open_sum", F.when(F.col("open_known") > 0, F.col("open_sum"))).drop("open_known")
    return total.na.fill(0, ["closed_rows", "open_rows", "market_rows"])


def account_open_pnl_drift(book: Book, tolerance: float = 0.005) -> DataFrame:
    """Stored account snapshots whose open trade total differs from the ledger of that night.

    Each login's steps, summed per night, and its stored rows form one short timeline, and a
    running sum over it gives every stored row the ledger's total.
    """
    steps = open_steps(state_history(book.table("trade_changes"))).withColumn(
        "night", F.ceil((F.col("at") - ACCOUNT_SNAPSHOT_CLOCK) / DAY).cast("int"))
    nightly = per_account(steps, {"net": F.sum(F.col("step") * F.col("net"))}, keys=("night",))
    stored = book.table("hist_account_pnl").select(
        "login", F.unix_date("effective_date").alias("night"), F.lit(1).alias("stored"), "open_trade_totals")
    upto = Window.partitionBy("login").orderBy("night").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    timeline = nightly.unionByName(stored, allowMissingColumns=True).withColumn("total", F.sum("net").over(upto))
    compared = timeline.where(F.col("stored") == 1).select(
        F.date_from_unix_date("night").alias("effective_date"), "login", F.col("open_trade_totals").alias("stored_open"),
        R.money(R.zero_if_null("total")).alias("ledger_open"))
    drift = F.coalesce("stored_open", F.lit(0.0)) - F.col("ledger_open")
    return compared.withColumn("drift", drift).where(F.abs("drift") > tolerance)


def broker_pnl_by_day(book: Book, days: int = 35) -> DataFrame:
    """The live chart's number at the end of each of the last ``days`` business days.

    A business day runs from the daily cutoff (excluded) to the next day's (included).
    Its P&L is 0 less the change of the open P&L, the trades closed and the P&L balance
    entries (not converted, as on the chart), for reportable accounts at today's rates.
    """
    s = book.settings
    first, cutoff = s.lookback(days - 1), s.cutoff_hours * 3600
    begin, end = moment_of(first, cutoff), moment_of(s.as_of, cutoff) + DAY

    def business_day(stamp: str):
        return F.floor((F.col(stamp) - cutoff - 1) / DAY).cast("int")

    def within(stamp: str):
        return (F.col(stamp) > begin) & (F.col(stamp) <= end)

    closed = R.is_market() & within("closing_time")
    booked = F.col("cmd").isin(*R.CASH_CMDS) & within("modified_time") & R.is_closed()
    rows = book.trades().where(closed | booked).withColumn(
        "day", F.when(R.is_market(), business_day("closing_time")).otherwise(business_day("modified_time")))
    counted = R.live_note_match() & (F.col("closing_time") > F.col("day").cast("long") * DAY)
    booked_sums = per_account(rows, {
        "closed": F.sum(F.when(R.is_market(), R.net_amount())),
        "balance": F.sum(F.when(~R.is_market() & counted, F.col("profit"))),
    }, keys=("day",))
    # The open P&L changes by what came in and went out within the day.
    steps = open_steps(state_history(book.table("trade_changes"))).where(within("at")).withColumn("day", business_day("at"))
    open_sums = per_account(steps, {"opened": F.sum(F.col("step") * F.col("net"))}, keys=("day",))
    per_login = booked_sums.unionByName(open_sums, allowMissingColumns=True)
    rated = with_rate(with_accounts(per_login, book), book.live_rates())
    sums = rated.groupBy("day").agg(F.sum(R.to_eur("opened")).alias("opened"), F.sum(R.to_eur("closed")).alias("closed"),
                                    F.sum("balance").cast("double").alias("balance"))
    first_day = (first - EPOCH).days
    calendar = book.spark.range(first_day, first_day + days).select(F.col("id").cast("int").alias("day"))
    whole = calendar.join(sums, "day", "left").na.fill(0.0, ["opened", "closed", "balance"])
    return whole.select(
        F.date_from_unix_date("day").alias("business_date"), F.col("opened").alias("open_change"),
        F.col("closed").alias("closed_pnl"), F.col("balance").alias("balance_pnl"),
        (0 - (F.col("opened") + F.col("closed") + F.col("balance"))).alias("broker_pnl_eur"))
