"""Data-quality audits: what the P&L reports skip, repeat or cannot convert.

Each audit answers a question the totals hide: which ledger rows are left out and
why, which rows or tickets are loaded twice, which dimension keys repeat (and would
multiply amounts in every join), and which amounts have no rate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlbook.functions import rules as R
from pnlbook.operators.checks import column_violations, duplicate_keys
from pnlbook.operators.enrich import account_dimension, join_accounts_rowwise, per_account, with_accounts
from pnlbook.sources.book import Book
from pnlbook.sources.schemas import HISTORY_TABLES, TRADES


def account_classification(book: Book) -> DataFrame:
    """Each account with its regulator, channel, group currency and whether reports count it."""
    return account_dimension(book).select(
        "login", "group_name", "currency", "regulator", "ib_vs_retail", "reportable")


def balance_entry_classification(book: Book) -> DataFrame:
    """Each balance or credit entry with its account bucket and both P&L pattern matches."""
    rows = book.trades().where(F.col("cmd").isin(*R.CASH_CMDS))
    return rows.select(
        "ticket", "login", "cmd", "note",
        R.entry_bucket().alias("bucket"),
        R.live_note_match().alias("live_match"),
        R.nightly_note_match().alias("nightly_match"),
    )


def ledger_skipped_rows(book: Book) -> DataFrame:
    """Every ledger row the P&L reports leave out, with the first reason that applies."""
    users = book.users().select("login", "group_name", F.lit(True).alias("has_user"))
    groups = book.groups().select("group_name", "currency", F.lit(True).alias("has_group"))
    rates = book.fx_rates().select("currency", F.lit(True).alias("has_rate"))
    accounts = users.join(groups, "group_name", "left").join(rates, "currency", "left")
    t = book.trades().select("ticket", "login", "cmd", "symbol", "profit", "commission", "storage")
    j = join_accounts_rowwise(t, accounts, book)
    market = R.is_market()
    reason = (
        F.when(F.col("has_user").isNull(), "no_user")
        .when(F.col("group_name").isNull() | F.col("has_group").isNull(), "no_group")
        .when(R.contains_test("group_name"), "test_group")
        .when(F.col("currency").isNull(), "no_currency")
        .when(~F.col("cmd").isin(*R.PNL_CMDS), "ignored_cmd")
        .when(market & R.net_amount().isNull(), "null_amount")
        .when(market & F.col("symbol").isNull(), "no_symbol")
        .when(market & F.col("has_rate").isNull(), "no_rate")
    )
    return j.select("ticket", "login", "cmd", reason.alias("reason")).where(F.col("reason").isNotNull())


def snapshot_column_check(book: Book, summary: DataFrame | None = None) -> DataFrame:
    """Rows tonight's four snapshots would store that break the history tables' limits.

    With a written ledger ``summary`` all four come from it, else each scans the ledger.
    """
    from pnlbook.plans.accounts import nightly_account_snapshot
    from pnlbook.plans.segments import nightly_daily_pnl_snapshot
    from pnlbook.plans.symbols import nightly_symbol_pnl_snapshot
    from pnlbook.plans.unrealised import nightly_unrealised_pnl_snapshot
    snapshots = {
        "hist_daily_pnl": nightly_daily_pnl_snapshot(book, summary),
        "hist_symbol_pnl": nightly_symbol_pnl_snapshot(book, summary),
        "hist_unrealised_pnl": nightly_unrealised_pnl_snapshot(book, summary),
        "hist_account_pnl": nightly_account_snapshot(book, summary),
    }
    parts = [column_violations(df, HISTORY_TABLES[name]) for name, df in snapshots.items()]
    return reduce(DataFrame.unionByName, parts)


def dimension_key_duplicates(book: Book) -> DataFrame:
    """Key values repeated in the lookup tables, which would multiply joined amounts."""
    keys = (("users", "login"), ("account_groups", "group_name"), ("instruments", "symbol"),
            ("live_rates", "currency"), ("fx_rates", "currency"), ("account_mappings", "login"))
    parts = [
        duplicate_keys(book.table(t).select(F.col(k).cast("string").alias("key_value")), ["key_value"])
        .select(F.lit(t).alias("table_name"), "key_value", "row_count")
        for t, k in keys
    ]
    return reduce(DataFrame.unionByName, parts)


def _ledger_versions(book: Book) -> DataFrame:
    """Each ticket's distinct rows (all columns, NULLs equal) with their copies.

    Rows are told apart by the reported columns and 96 bits of hashes over all columns, so one
    scan suffices and its shuffle carries neither notes nor amounts. Copies are counted in each
    task first. NULLs leave a hash as it is, so where they stand is hashed too.
    """
    names = TRADES.fieldNames()
    nulls = [F.col(c).isNull() for c in names]
    return (book.trades()
            .groupBy("ticket", "login", "cmd", "closing_time", "modified_time",
                     F.xxhash64(*names, *nulls).alias("content"), F.hash(*names, *nulls).alias("check"))
            .agg(F.count("*").alias("copies")))


def ledger_duplicate_rows(book: Book) -> DataFrame:
    """Ledger rows equal in every column that were loaded more than once."""
    return (_ledger_versions(book).where("copies > 1")
            .select("ticket", "login", "cmd", "closing_time", "modified_time", "copies"))


def ledger_ticket_conflicts(book: Book) -> DataFrame:
    """Tickets carried in more than one differing version (e.g. open and closed)."""
    return (_ledger_versions(book).groupBy("ticket").agg(
        F.count("*").alias("versions"),
        F.sum("copies").alias("row_count"),
        R.count_if(F.col("closing_time") == 0).alias("open_versions"),
        F.max("modified_time").alias("latest_modified"),
    ).where("versions > 1"))


def unconverted_amounts(book: Book) -> DataFrame:
    """Market-trade amounts whose account currency is missing from each rate table."""
    per_login = per_account(book.trades().where(R.is_market()), {
        "row_count": F.count("*"), "open_rows": R.count_if(R.is_open()), "net_sum": F.sum(R.net_amount()),
    })
    by_ccy = with_accounts(per_login, book).groupBy("currency").agg(
        F.sum("row_count").alias("row_count"), F.sum("open_rows").alias("open_rows"),
        F.sum("net_sum").alias("net_sum"))
    parts = []
    for name, rates in (("live_rates", book.live_rates()), ("fx_rates", book.fx_rates())):
        missing = by_ccy.join(rates.select("currency"), "currency", "left_anti")
        parts.append(missing.select(F.lit(name).alias("rate_table"), "currency", "row_count", "open_rows",
                                    R.money("net_sum").alias("net_amount")))
    return reduce(DataFrame.unionByName, parts)


def excluded_test_group_pnl(book: Book) -> DataFrame:
    """Market-trade P&L held in test groups (any name containing 'test', any case)."""
    per_login = per_account(book.trades().where(R.is_market()), {
        "row_count": F.count("*"),
        "closed_sum": F.sum(F.when(R.is_closed(), R.net_amount())),
        "open_sum": F.sum(F.when(R.is_open(), R.net_amount())),
    })
    tests = account_dimension(book).where(
        F.col("group_name").isNotNull() & R.contains_test("group_name"))
    j = per_login.join(tests.select("login", "group_name", "currency"), "login")
    return j.groupBy("group_name", "currency").agg(
        F.count("*").alias("accounts"), F.sum("row_count").alias("row_count"),
        R.money(R.zero_if_null(F.sum("closed_sum"))).alias("closed_net"),
        R.money(R.zero_if_null(F.sum("open_sum"))).alias("open_net"),
    ).select("group_name", "currency", "accounts", "row_count", "closed_net", "open_net")


def account_equity_reconciliation(book: Book, tolerance: float = 0.01) -> DataFrame:
    """Stored account snapshots whose equity differs from the sum of its nine components."""
    from pnlbook.sources.schemas import BALANCE_COLUMNS
    hist = book.table("hist_account_pnl").where(F.col("equity").isNotNull())
    components = reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0.0)) for c in BALANCE_COLUMNS])
    return (hist.select("effective_date", "login", "equity", components.alias("components"))
            .withColumn("difference", F.col("equity") - F.col("components"))
            .where(F.abs("difference") > tolerance))


def rate_table_differences(book: Book) -> DataFrame:
    """The two current rate tables side by side, and whether any group uses the currency."""
    live = book.live_rates().select("currency", F.col("fx_to_eur").alias("live_fx_to_eur"))
    fx = book.fx_rates().select("currency", "fx_to_eur")
    used = (book.table("account_groups").where(F.col("currency").isNotNull())
            .select("currency").distinct().withColumn("used_by_groups", F.lit(True)))
    j = live.join(fx, "currency", "full_outer").join(used, "currency", "full_outer")
    return j.select(
        "currency", "live_fx_to_eur", "fx_to_eur",
        ((F.col("live_fx_to_eur") - F.col("fx_to_eur")) / F.col("fx_to_eur")).alias("relative_difference"),
        F.coalesce("used_by_groups", F.lit(False)).alias("used_by_groups"))
