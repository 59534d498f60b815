"""Keep the live account table current through the day without reading the ledger again.

Every update reads only what the ledger gained since the one before: rows closed since then, and trades
that opened, changed or closed. It stores these movements per account, and an account's balance is the
sum of its movements. Only accounts with movements get new rows; all others keep theirs. The new table
is published in one step, so readers see the old one or the new one whole.

An update can be repeated: it replaces its own movements. After a change of rates or account mappings,
which can touch every account, call :func:`start_accounts` again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pnlbook.functions import rules as R
from pnlbook.operators.enrich import per_account
from pnlbook.plans.accounts import balance_measures, live_account_pnl
from pnlbook.plans.past_ledger import moment_of, open_steps, trade_state_history
from pnlbook.sources.book import Book
from pnlbook.sources.schemas import BALANCE_COLUMNS, LIVE_ACCOUNT_PNL
from pnlbook.sources.store import SnapshotStore

TABLE = "live_account_pnl"
MOVEMENTS = T.StructType([T.StructField("login", T.LongType()), *[T.StructField(c, T.DecimalType(38, 4)) for c in BALANCE_COLUMNS],
                          T.StructField("refreshed_at", T.LongType())])
CHANGES = T.StructType([
    T.StructField("refreshed_at", T.LongType()), T.StructField("login", T.LongType()), T.StructField("effective_period", T.StringType()),
    T.StructField("change", T.StringType()), T.StructField("pnl_change", T.DoubleType()), T.StructField("equity_eur", T.DoubleType())])


def movements(book: Book, states: DataFrame, since: int, until: int) -> DataFrame:
    """Per account what each balance component gained after ``since`` up to and including ``until``."""
    within = lambda at: (F.col(at) > since) & (F.col(at) <= until)
    closed = book.trades().where(F.col("cmd").isin(*R.PNL_CMDS) & within("closing_time"))
    closed = per_account(closed, {name: total for name, total in balance_measures().items() if name != "open_trade_totals"})
    steps = open_steps(states.where(within("valid_from") | within("valid_to"))).where(within("at"))
    opened = per_account(steps, {"open_trade_totals": F.sum(F.col("step") * F.col("net"))})
    both = closed.unionByName(opened, allowMissingColumns=True)
    return both.groupBy("login").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,4)").alias(c) for c in BALANCE_COLUMNS])


def _store_movements(store: SnapshotStore, moved: DataFrame, at: int) -> DataFrame:
    """Write the movements of one update; returns those of all updates up to it."""
    moved.write.mode("overwrite").parquet(f"{store.root}/account_movements/refreshed_at={at}")
    return store.spark.read.schema(MOVEMENTS).parquet(f"{store.root}/account_movements").where(F.col("refreshed_at") <= at)


def _account_rows(book: Book, moved: DataFrame) -> DataFrame:
    return live_account_pnl(book, per_account(moved, {c: F.sum(c) for c in BALANCE_COLUMNS}))


def start_accounts(book: Book, store: SnapshotStore, states: DataFrame, at: int) -> DataFrame:
    """Build and publish the whole account table over the ledger at the moment ``at``."""
    moved = _store_movements(store, movements(book, states, 0, at), at)
    return store.publish(TABLE, _account_rows(book, moved), LIVE_ACCOUNT_PNL)


def update_accounts(book: Book, store: SnapshotStore, states: DataFrame, since: int, until: int) -> DataFrame:
    """Bring the account table from ``since`` to ``until`` and return the rows that this changed."""
    moved = _store_movements(store, movements(book, states, since, until), until)
    logins = moved.where(F.col("refreshed_at") == until).select("login")
    table = store.current(TABLE, LIVE_ACCOUNT_PNL)
    key = ["login", "effective_period"]
    before = table.join(logins, "login", "left_semi").select(*key, F.struct("pnl_change", "equity_eur").alias("before"))
    now = _account_rows(book, moved.join(logins, "login", "left_semi")).select(*key, F.struct("pnl_change", "equity_eur").alias("now"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed")
    changes = before.join(now, key, "full").where(~F.col("before").eqNullSafe(F.col("now"))).select(
        F.lit(until).cast("long").alias("refreshed_at"), *key, change.alias("change"), "now.pnl_change", "now.equity_eur")
    path = f"{store.root}/account_changes/{until}"
    changes.write.mode("overwrite").parquet(path)
    changes = store.spark.read.schema(CHANGES).parquet(path)
    kept = table.join(changes.select(*key), key, "left_anti")
    store.publish(TABLE, kept.unionByName(changes.where("change != 'removed'").select(*LIVE_ACCOUNT_PNL.fieldNames())), LIVE_ACCOUNT_PNL)
    return changes


def account_day(book: Book, store: SnapshotStore, last_hour: int = 20) -> DataFrame:
    """Build the account table at the business day's cutoff, update it every hour, and return all changes."""
    states = trade_state_history(book, store)
    first = book.settings.cutoff_hours
    hours = [moment_of(book.settings.as_of, hour * 3600) for hour in range(first, last_hour + 1)]
    start_accounts(book, store, states, hours[0])
    return reduce(DataFrame.unionByName, [update_accounts(book, store, states, *pair) for pair in zip(hours, hours[1:])])
