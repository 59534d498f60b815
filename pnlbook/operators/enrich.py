"""Joins of the ledger to its account dimension and rates.

The account dimension is one row per login: the users row with its group's currency
and the labels every report groups by. Row-level enrichment joins it to the ledger;
the aggregated reports instead pre-aggregate the ledger per login first
(:func:`per_account`) so the big, skewed ledger is collapsed map-side before any
shuffle and only one row per login meets the dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlbook.functions import rules as R
from pnlbook.sources.book import Book


def account_dimension(book: Book) -> DataFrame:
    """One row per users row: login, group_name, agent_account, player_id, currency,
    reportable, regulator, ib_vs_retail, excluded_test.

    The group currency comes from the group of exactly that name (case and trailing
    spaces count). The groups table is fixed-size and broadcast after its size check.
    """
    users = book.users().select("login", "group_name", "agent_account", "player_id")
    groups = book.groups().select("group_name", "currency")
    return (
        users.join(groups, "group_name", "left")
        .select(
            "login", "group_name", "agent_account", "player_id", "currency",
            R.is_reportable("group_name", "currency").alias("reportable"),
            R.regulator("group_name").alias("regulator"),
            R.ib_vs_retail("agent_account").alias("ib_vs_retail"),
        )
    )


def dimension_side(book: Book, dim: DataFrame) -> DataFrame:
    """The account dimension as a join side: broadcast while the counted users fit."""
    return F.broadcast(dim) if book.fits_broadcast("users") else dim


def join_accounts_rowwise(rows: DataFrame, accounts: DataFrame, book: Book) -> DataFrame:
    """Left join ledger rows to one-row-per-login accounts, safe against very active logins.

    While the counted users fit the broadcast limit the accounts are broadcast and the
    ledger is not shuffled. Otherwise both sides are shuffled on login, and adaptive
    execution splits the ledger side of any partition that a very active login makes large,
    by the sizes it sees in that same shuffle. The ledger is read once either way.
    """
    return rows.join(dimension_side(book, accounts), "login", "left")


def reportable_accounts(book: Book) -> DataFrame:
    """Accounts the P&L reports count, with their segment labels."""
    return account_dimension(book).where("reportable")


def per_account(rows: DataFrame, measures: dict, keys: tuple[str, ...] = ()) -> DataFrame:
    """Aggregate ledger rows per login (and ``keys``) before they meet any dimension.

    ``measures`` maps an output name to an aggregate Column. Spark runs a partial
    aggregate in each map task, so even an account holding a third of the ledger
    leaves each task as a single row per key.
    """
    return rows.groupBy("login", *keys).agg(*[agg.alias(name) for name, agg in measures.items()])


def with_accounts(per_login: DataFrame, book: Book, reportable_only: bool = True) -> DataFrame:
    """Attach account labels to per-login rows (inner join on reportable accounts)."""
    accounts = reportable_accounts(book) if reportable_only else account_dimension(book)
    how = "inner" if reportable_only else "left"
    return per_login.join(dimension_side(book, accounts), "login", how)


def with_rate(df: DataFrame, rates: DataFrame, name: str = "fx_to_eur",
              on: str = "currency") -> DataFrame:
    """Left join the EUR rate of ``on``; a currency without a rate gets NULL."""
    r = rates.select(F.col("currency").alias(on), F.col("fx_to_eur").alias(name))
    return df.join(r, on, "left")


def enriched_ledger(book: Book) -> DataFrame:
    """Every ledger row with its account labels, state, net amount and both EUR values.

    Columns: ticket, login, cmd, symbol, group_name, currency, reportable, regulator,
    ib_vs_retail, state, net decimal(20,4), net_eur_live, net_eur. Repeated rows stay.
    Row-level, joined with :func:`join_accounts_rowwise`.
    """
    t = book.trades().select(
        "ticket", "login", "cmd", "symbol", "closing_time",
        R.net_amount().alias("net"),
    )
    accounts = account_dimension(book).select(
        "login", "group_name", "currency", "reportable", "regulator", "ib_vs_retail")
    joined = join_accounts_rowwise(t, accounts, book)
    joined = with_rate(joined, book.live_rates(), "live_fx_to_eur")
    joined = with_rate(joined, book.fx_rates(), "fx_to_eur")
    return joined.select(
        "ticket", "login", "cmd", "symbol", "group_name", "currency",
        F.coalesce("reportable", F.lit(False)).alias("reportable"),
        F.coalesce("regulator", F.lit("CY")).alias("regulator"),
        F.coalesce("ib_vs_retail", F.lit("RETAIL")).alias("ib_vs_retail"),
        R.trade_state().alias("state"),
        F.col("net").cast("decimal(20,4)").alias("net"),
        R.to_eur("net", "live_fx_to_eur").alias("net_eur_live"),
        R.to_eur("net", "fx_to_eur").alias("net_eur"),
    )
