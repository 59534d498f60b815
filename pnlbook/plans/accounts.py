"""Account balances, the live and period P&L table, and the top-ten lists.

The account view sums the ledger per login into nine balance components and equity
(their sum). The live table holds each account's P&L (equity less deposits) and
equity in EUR, at the rate of the currency its account mapping names, and its change
against the stored snapshots exactly 1, 7, 15 and 30 days back. All of it is keyed by
login, so after the ledger's pre-aggregation every join meets on the same key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pnlbook.functions import rules as R
from pnlbook.operators.enrich import dimension_side, per_account, reportable_accounts, with_accounts, with_rate
from pnlbook.operators.summary import rollup
from pnlbook.operators.topk import top_k, top_k_per_group
from pnlbook.sources.book import Book
from pnlbook.sources.schemas import BALANCE_COLUMNS

ACCOUNT_LABELS = ("player_id", "login", "regulator", "ib_vs_retail", "currency")
CENTS = "decimal(38,2)"


def balance_measures() -> dict:
    """Per-login aggregates of the nine balance components (over cmd 0, 1, 6, 7 rows)."""
    cmd = F.col("cmd")
    bucket = R.balance_bucket()
    measures = {b: F.sum(F.when((cmd == R.BALANCE) & (bucket == b), F.col("profit"))) for b in R.CASH_BUCKETS}
    measures["bonus"] = F.sum(F.when(cmd == R.CREDIT, F.col("profit")))
    measures["open_trade_totals"] = F.sum(F.when(R.is_market() & R.is_open(), R.net_amount()))
    measures["close_trade_totals"] = F.sum(F.when(R.is_market() & R.is_closed(), R.net_amount()))
    return measures


def account_balances(book: Book, per_login: DataFrame | None = None) -> DataFrame:
    """Per reportable login with a market, balance or credit row: the nine components
    and equity as exact decimals, in the account currency.

    ``per_login`` may hold :func:`balance_measures` already aggregated per login. A book
    that supplies an ``account_pnl`` view has its rows taken as they are instead."""
    if book.supplies("account_pnl"):
        return book.table("account_pnl").select(
            *ACCOUNT_LABELS, *[F.col(c).cast("decimal(28,8)").alias(c) for c in (*BALANCE_COLUMNS, "equity")])
    if per_login is None:
        t = book.trades().where(F.col("cmd").isin(*R.PNL_CMDS))
        per_login = per_account(t, balance_measures())
    joined = with_accounts(per_login, book)
    parts = {c: F.coalesce(F.col(c), F.lit(0)) for c in BALANCE_COLUMNS}
    equity = reduce(lambda a, b: a + b, parts.values())
    return joined.select(*ACCOUNT_LABELS, *[parts[c].alias(c) for c in BALANCE_COLUMNS],
                         equity.alias("equity"))


def account_pnl(book: Book, per_login: DataFrame | None = None) -> DataFrame:
    """The account view: labels, nine balance components and equity, as doubles."""
    bal = account_balances(book, per_login)
    return bal.select(*ACCOUNT_LABELS, *[R.money(c).alias(c) for c in (*BALANCE_COLUMNS, "equity")])


def nightly_account_snapshot(book: Book, summary: DataFrame | None = None) -> DataFrame:
    """Tonight's rows of the account history: funded accounts (|equity| > threshold)."""
    s = book.settings
    per_login = None
    if summary is not None:
        names = {b: b for b in (*R.CASH_BUCKETS, "bonus")}
        names.update(open_trade_totals="open_sum", close_trade_totals="closed_market_sum")
        per_login = rollup(summary, names)
    bal = account_balances(book, per_login).where(F.abs("equity") > F.lit(s.material_threshold))
    return bal.select(F.lit(s.as_of).alias("effective_date"), *ACCOUNT_LABELS,
                      *[R.money(c).alias(c) for c in (*BALANCE_COLUMNS, "equity")])


def _mapped_rate(df: DataFrame, book: Book) -> DataFrame:
    """Each login's account-mapping rows with the fx rate of the mapped currency.

    A login with two mapping rows appears twice; one with none keeps a NULL rate.
    """
    mappings = book.mappings().select("login", F.col("currency").alias("mapped_currency"))
    return with_rate(df.join(mappings, "login", "left"), book.fx_rates(), on="mapped_currency")


def live_rows(book: Book, per_login: DataFrame | None = None) -> DataFrame:
    """LIVE rows with the rounded values kept as exact cents (pnl_cents, equity_cents)."""
    s = book.settings
    bal = account_balances(book, per_login).select("login", "equity", "deposits")
    material = bal.where(F.abs(F.col("equity") - F.col("deposits")) > F.lit(s.material_threshold))
    rated = _mapped_rate(material, book)
    return rated.groupBy("login").agg(
        R.round_half_up(F.sum(R.eur_decimal(F.col("equity") - F.col("deposits"))), 2).cast(CENTS).alias("pnl_cents"),
        R.round_half_up(F.sum(R.eur_decimal("equity")), 2).cast(CENTS).alias("equity_cents"),
    )


def account_pnl_live(book: Book) -> DataFrame:
    """Each material account's P&L and equity in EUR; effective_period LIVE."""
    return live_rows(book).select(
        "login", R.money("pnl_cents").alias("pnl_change"), R.money("equity_cents").alias("equity_eur"),
        F.lit("LIVE").alias("effective_period"))


def _days_of(book: Book, periods: tuple[int, ...]):
    expr = None
    for days in periods:
        cond = F.col("effective_date") == F.lit(book.settings.lookback(days))
        expr = F.when(cond, F.lit(days)) if expr is None else expr.when(cond, F.lit(days))
    return expr


def baseline_rows(book: Book, periods: tuple[int, ...] | None = None) -> DataFrame:
    """(days, login, base_cents): P&L of the snapshot exactly ``days`` back, at today's rates.

    One scan of the history reads the dates of ``periods`` (by default all of the
    settings') only; no other date stands in.
    """
    periods = periods or tuple(days for _, days in book.settings.periods)
    dates = [book.settings.lookback(days) for days in periods]
    hist = (book.table("hist_account_pnl").where(F.col("effective_date").isin(*dates))
            .select(_days_of(book, periods).cast("int").alias("days"), "login", "equity", "deposits"))
    rated = _mapped_rate(hist, book)
    pnl = F.col("equity").cast("decimal(22,6)") - F.col("deposits").cast("decimal(22,6)")
    return rated.groupBy("days", "login").agg(
        R.round_half_up(F.sum(R.eur_decimal(pnl)), 2).cast(CENTS).alias("base_cents"))


def account_pnl_baseline(book: Book) -> DataFrame:
    return baseline_rows(book).select("days", "login", R.money("base_cents").alias("pnl_change"))


def _label_of(book: Book):
    expr = None
    for label, days in book.settings.periods:
        cond = F.col("days") == days
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def period_rows(book: Book, live: DataFrame | None = None) -> DataFrame:
    """Change of each account's P&L against every period's snapshot (inner join)."""
    live = live if live is not None else live_rows(book)
    joined = live.join(baseline_rows(book), "login", "inner")
    return joined.select(
        "login",
        R.money(F.col("pnl_cents") - F.col("base_cents")).alias("pnl_change"),
        R.money("equity_cents").alias("equity_eur"),
        _label_of(book).alias("effective_period"),
    )


def account_pnl_period(book: Book, label: str) -> DataFrame:
    """The rows of one period label (DAILY, WEEKLY, BIWEEKLY or MONTHLY)."""
    days = dict(book.settings.periods)[label]
    live = live_rows(book)
    base = baseline_rows(book, (days,))
    joined = live.join(base, "login", "inner")
    return joined.select(
        "login",
        R.money(F.col("pnl_cents") - F.col("base_cents")).alias("pnl_change"),
        R.money("equity_cents").alias("equity_eur"),
        F.lit(label).alias("effective_period"),
    )


def live_account_pnl(book: Book, per_login: DataFrame | None = None) -> DataFrame:
    """The whole on-demand account table: LIVE rows and every period's rows."""
    live = live_rows(book, per_login)
    live_out = live.select(
        "login", R.money("pnl_cents").alias("pnl_change"), R.money("equity_cents").alias("equity_eur"),
        F.lit("LIVE").alias("effective_period"))
    return live_out.unionByName(period_rows(book, live))


def account_period_pivot(book: Book, table: DataFrame | None = None) -> DataFrame:
    """One row per account with a LIVE row: live P&L and the four period changes."""
    table = table if table is not None else live_account_pnl(book)
    def pick(label, c):
        return F.max(F.when(F.col("effective_period") == label, F.col(c)))
    names = {"DAILY": "daily_change", "WEEKLY": "weekly_change", "BIWEEKLY": "biweekly_change",
             "MONTHLY": "monthly_change"}
    aggs = [pick("LIVE", "equity_eur").alias("equity_eur"), pick("LIVE", "pnl_change").alias("live_change")]
    aggs += [pick(label, "pnl_change").alias(names.get(label, label.lower() + "_change"))
             for label, _ in book.settings.periods]
    aggs.append(F.max(F.when(F.col("effective_period") == "LIVE", 1)).alias("_live"))
    return table.groupBy("login").agg(*aggs).where("_live = 1").drop("_live")


def _movers(table: DataFrame, label: str, k: int, winners: bool) -> DataFrame:
    rows = table.where((F.col("effective_period") == label) & F.col("pnl_change").isNotNull())
    order = [F.desc("pnl_change") if winners else F.asc("pnl_change"), F.asc("login")]
    return top_k(rows, order, k).select("rank", "login", "pnl_change", "equity_eur")


def top_losers(book: Book, table: DataFrame | None = None) -> DataFrame:
    """The accounts with the lowest DAILY change, rank 1 the lowest; ties by login."""
    table = table if table is not None else live_account_pnl(book)
    return _movers(table, "DAILY", book.settings.top_n, winners=False)


def top_winners(book: Book, table: DataFrame | None = None) -> DataFrame:
    """The accounts with the highest DAILY change, rank 1 the highest; ties by login."""
    table = table if table is not None else live_account_pnl(book)
    return _movers(table, "DAILY", book.settings.top_n, winners=True)


def top_movers_by_period(book: Book, table: DataFrame | None = None) -> DataFrame:
    """Top losers and winners of every period of the account table."""
    table = table if table is not None else live_account_pnl(book)
    rows = table.where(F.col("pnl_change").isNotNull())
    k = book.settings.top_n
    losers = top_k_per_group(rows, ["effective_period"], [F.asc("pnl_change"), F.asc("login")], k)
    winners = top_k_per_group(rows, ["effective_period"], [F.desc("pnl_change"), F.asc("login")], k)
    cols = ["effective_period", "side", "rank", "login", "pnl_change", "equity_eur"]
    return (losers.withColumn("side", F.lit("loser")).select(*cols)
            .unionByName(winners.withColumn("side", F.lit("winner")).select(*cols)))


def pnl_change_quantiles(book: Book, table: DataFrame | None = None, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of pnl_change per period.

    ``percentile_approx`` keeps a mergeable sketch per task, so no period is gathered
    whole; with ``accuracy`` 10,000 the rank error is at most n / 10,000.
    """
    table = table if table is not None else live_account_pnl(book)
    rows = table.where(F.col("pnl_change").isNotNull())
    q = F.percentile_approx("pnl_change", [0.1, 0.5, 0.9], accuracy)
    return (rows.groupBy("effective_period")
            .agg(F.count("*").alias("accounts"), q.alias("q"))
            .select("effective_period", "accounts", F.col("q")[0].alias("q10"),
                    F.col("q")[1].alias("q50"), F.col("q")[2].alias("q90")))


def accounts_without_rate(book: Book) -> DataFrame:
    """Live account rows with no EUR value, and why: no mapping, NULL currency or no rate."""
    missing = live_rows(book).where(F.col("equity_cents").isNull()).select("login")
    mappings = book.mappings().select("login", "currency")
    per_login = mappings.groupBy("login").agg(
        F.count("*").alias("n_map"),
        F.count("currency").alias("n_currency"),
        F.array_join(F.array_sort(F.collect_set("currency")), ",").alias("currencies"),
    )
    j = missing.join(per_login, "login", "left")
    reason = (F.when(F.col("n_map").isNull(), "no_mapping")
              .when(F.col("n_currency") == 0, "null_currency").otherwise("no_rate"))
    return j.select("login", reason.alias("reason"),
                    F.when(F.col("n_currency") > 0, F.col("currencies")).alias("currencies"))


# Stored balance components that the ledger can rebuild for a past night (the open
# trade total cannot be: the ledger keeps only each trade's current state).
CLOSED_COMPONENTS = ("deposits", "balance_from_bonus", "bonus", "balance_fixed", "inactivity_fee",
                     "interest", "brokeree_fee", "close_trade_totals")


def account_balance_drift(book: Book, tolerance: float = 0.01) -> DataFrame:
    """Stored account snapshots whose closed balance differs from the ledger's.

    For each stored row, ``stored_balance`` is the sum of its components other than
    the open trade total (NULL counting 0) and ``ledger_balance`` the same components
    rebuilt from the reportable ledger rows closed on or before that night (UTC): the
    profit of balance and credit rows and the net of closed market trades. Rows whose
    difference exceeds ``tolerance`` are returned; late bookings, corrections and
    repeated ledger rows show up here.

    The ledger is summed per login and close day first; each login's short timeline of
    days and stored nights is then rolled forward with an ordered running sum, so no
    pairs of days and nights are formed.
    """
    rows = book.trades().where(F.col("cmd").isin(*R.PNL_CMDS) & R.is_closed())
    amount = F.when(R.is_market(), R.net_amount()).otherwise(F.col("profit"))
    daily = per_account(rows.withColumn("day", R.utc_day("closing_time")), {"amount": F.sum(amount)},
                        keys=("day",))
    daily = daily.join(dimension_side(book, reportable_accounts(book).select("login")), "login", "left_semi")
    hist = book.table("hist_account_pnl")
    nights = hist.select("login", F.col("effective_date").alias("day")).distinct()
    timeline = (daily.select("login", "day", "amount", F.lit(0).alias("night"))
                .unionByName(nights.select("login", "day", F.lit(None).cast("decimal(38,4)").alias("amount"),
                                           F.lit(1).alias("night"))))
    w = (Window.partitionBy("login").orderBy("day", "night")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rolled = (timeline.withColumn("ledger_balance", F.sum("amount").over(w))
              .where(F.col("night") == 1)
              .select("login", F.col("day").alias("effective_date"),
                      R.money(R.zero_if_null("ledger_balance")).alias("ledger_balance")))
    stored = reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0.0)) for c in CLOSED_COMPONENTS])
    out = hist.select("effective_date", "login", stored.alias("stored_balance")).join(
        rolled, ["login", "effective_date"], "left")
    out = out.select("effective_date", "login", "stored_balance",
                     R.zero_if_null("ledger_balance").cast("double").alias("ledger_balance"))
    return (out.withColumn("difference", F.col("stored_balance") - F.col("ledger_balance"))
            .where(F.abs("difference") > tolerance))


STATEMENT_PARTS = tuple(c for c in BALANCE_COLUMNS if c != "open_trade_totals")


def account_monthly_statement(book: Book) -> DataFrame:
    """Every account's months (UTC, by closing time) with their movements and balances.

    A month's row holds its cash movements, fees and closed trading result in the
    account currency; the balances add up all earlier months. The ledger is summed per
    login and month first, so the running sum passes over months and not over trades.
    """
    rows = book.trades().where(F.col("cmd").isin(*R.PNL_CMDS) & R.is_closed())
    rows = rows.withColumn("month", F.trunc(R.utc_day("closing_time"), "MM"))
    measures = {name: agg for name, agg in balance_measures().items() if name in STATEMENT_PARTS}
    months = with_accounts(per_account(rows, measures, keys=("month",)), book)
    parts = [F.coalesce(F.col(c), F.lit(0)) for c in STATEMENT_PARTS]
    upto = Window.partitionBy("login").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moved = months.withColumn("moved", reduce(lambda a, b: a + b, parts))
    moved = moved.withColumn("closing", F.sum("moved").over(upto))
    return moved.select(
        "login", "month", "currency", R.money(F.col("closing") - F.col("moved")).alias("opening_balance"),
        *[R.money(part).alias(c) for part, c in zip(parts, STATEMENT_PARTS)],
        R.money("closing").alias("closing_balance"))


def negative_balance_spells(book: Book) -> DataFrame:
    """Every spell in which an account's closed balance was below zero, and the corrections booked against it.

    ``negative_until`` is when the balance was next 0 or more, NULL while the spell lasts.
    ``balance_fixed`` sums the account's balance corrections after the spell's start, up to its end.
    Rows are first summed per account and second, which take effect together.
    """
    rows = book.trades().where(F.col("cmd").isin(*R.PNL_CMDS) & R.is_closed())
    amount = F.when(R.is_market(), R.net_amount()).otherwise(F.col("profit"))
    fixed = F.when((F.col("cmd") == R.BALANCE) & (R.balance_bucket() == "balance_fixed"), F.col("profit"))
    moves = with_accounts(per_account(rows, {"amount": F.sum(amount), "fixed": F.sum(fixed)}, keys=("closing_time",)), book)
    in_order = Window.partitionBy("login").orderBy("closing_time")
    upto = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moves = moves.withColumn("balance", F.coalesce(F.sum("amount").over(upto), F.lit(0)))
    below = F.col("balance") < 0
    moves = moves.withColumn("was_below", F.coalesce(F.lag(below).over(in_order), F.lit(False)))
    moves = moves.withColumn("spell", F.sum((below & ~F.col("was_below")).cast("int")).over(upto)).where(below | F.col("was_below"))
    return moves.groupBy("login", "currency", "spell").agg(
        F.min("closing_time").alias("negative_from"),
        F.min(F.when(~below, F.col("closing_time"))).alias("negative_until"),
        R.money(F.min("balance")).alias("lowest_balance"),
        R.money(F.coalesce(F.sum(F.when(F.col("was_below"), F.col("fixed"))), F.lit(0))).alias("balance_fixed")).drop("spell")
