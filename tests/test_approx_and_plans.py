"""Approximate reports within their error bounds, and the shape of the physical plans."""

import contextlib
import datetime as dt
import io
import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from pnlbook.functions import rules as R
from pnlbook.operators.enrich import per_account, with_accounts
from pnlbook.plans import accounts, activity, live, segments, symbols
from pnlbook.settings import ReportSettings
from pnlbook.sources.book import Book
from pnlbook.sources.store import SnapshotStore


@pytest.fixture(scope="module")
def book(spark):
    return Book(spark, data_dir("sf0.01"), ReportSettings(as_of=dt.date(2024, 3, 1)))


def test_active_accounts_within_five_percent(book):
    got = {(r["close_date"], r["regulator"]): r for r in activity.active_accounts(book).collect()}
    rows = book.trades().where(R.is_market() & R.is_closed()).withColumn(
        "close_date", F.to_date(F.timestamp_seconds("closing_time")))
    exact = (with_accounts(per_account(rows, {"n": F.count("*")}, keys=("close_date",)), book)
             .groupBy("close_date", "regulator").agg(F.sum("n").alias("trades"), F.count("*").alias("accounts")))
    exact = {(r["close_date"], r["regulator"]): r for r in exact.collect()}
    assert set(got) == set(exact)
    for k, e in exact.items():
        assert got[k]["trades"] == e["trades"]
        assert abs(got[k]["accounts"] - e["accounts"]) <= max(1, 0.05 * e["accounts"])


def test_quantiles_within_rank_bound(book):
    table = accounts.live_account_pnl(book)
    got = {r["effective_period"]: r for r in accounts.pnl_change_quantiles(book, table).collect()}
    values = {}
    for r in table.where(F.col("pnl_change").isNotNull()).collect():
        values.setdefault(r["effective_period"], []).append(r["pnl_change"])
    assert set(got) == set(values)
    for period, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[period]["accounts"] == n
        for q, col in ((0.1, "q10"), (0.5, "q50"), (0.9, "q90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[period][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("report", [
    live.live_pnl_breakdown, segments.nightly_daily_pnl_snapshot, symbols.nightly_symbol_pnl_snapshot,
    accounts.account_pnl,
])
def test_one_ledger_scan_pushed_filters_no_python(book, report):
    text = plan(report(book))
    scans = [line for line in text.splitlines() if "Location:" in line and "trades.parquet" in line]
    assert len(scans) == 1
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    ledger_block = text.split("trades.parquet")[1].split("ReadSchema")[0]
    assert "PushedFilters: [" in ledger_block and "PushedFilters: []" not in ledger_block


def test_partial_aggregation_before_the_shuffle(book):
    text = plan(segments.nightly_daily_pnl_snapshot(book))
    assert "partial_sum" in text


def test_history_reads_only_the_period_dates(book):
    text = plan(accounts.account_pnl_baseline(book))
    block = text.split("hist_account_pnl.parquet")[1].split("ReadSchema")[0]
    assert "In(effective_date" in block or "Or(" in block


def test_top_movers_limit_each_period_before_the_shuffle(book):
    text = plan(accounts.top_movers_by_period(book))
    tree = text.split("\n\n")[0]
    assert "WindowGroupLimit" in tree
    first_limit = tree.index("WindowGroupLimit")
    assert "Exchange" in tree[first_limit:]


def test_accounts_of_longer_spans_come_from_stored_days(book, scratch_dir):
    store = SnapshotStore(book.spark, f"{scratch_dir}/store")
    got = {(r["period"], r["period_start"], r["regulator"]): r for r in activity.activity_by_period(book, store).collect()}
    accounts_of, trades_of = {}, {}
    rows = book.trades().where(R.is_market() & R.is_closed()).select("login", R.utc_day().alias("day"))
    for r in with_accounts(rows, book).select("login", "day", "regulator").collect():
        starts = {"day": r["day"], "week": r["day"] - dt.timedelta(days=r["day"].weekday()), "month": r["day"].replace(day=1)}
        for key in ((period, start, r["regulator"]) for period, start in starts.items()):
            accounts_of.setdefault(key, set()).add(r["login"])
            trades_of[key] = trades_of.get(key, 0) + 1
    assert {key: r["trades"] for key, r in got.items()} == trades_of
    assert all(abs(got[key]["accounts"] - len(logins)) <= max(1, 0.05 * len(logins)) for key, logins in accounts_of.items())
    stored = store.current("account_activity", activity.ACTIVITY)
    assert "trades.parquet" not in plan(stored)
    february = {r["regulator"]: r["accounts"] for r in activity.accounts_between(stored, dt.date(2024, 2, 1), dt.date(2024, 2, 29)).collect()}
    assert february == {key[2]: r["accounts"] for key, r in got.items() if key[:2] == ("month", dt.date(2024, 2, 1))}


def test_duplicate_audits_scan_once_and_shuffle_no_notes(book):
    from pnlbook.plans.audits import ledger_duplicate_rows, ledger_ticket_conflicts
    for report in (ledger_duplicate_rows, ledger_ticket_conflicts):
        full = plan(report(book))
        tree = full.split("\n\n")[0]
        assert tree.count("Scan parquet") == 1 and "Join" not in tree
        assert all("note#" not in part for part in full.split("\n\n") if ") Exchange" in part)


def test_repartitioned_input_changes_nothing(book):
    shuffled = book.with_table("trades", book.trades().repartition(13))
    for report in (segments.nightly_daily_pnl_snapshot, accounts.account_pnl_live):
        a = sorted(tuple(r) for r in report(book).collect())
        b = sorted(tuple(r) for r in report(shuffled).collect())
        assert a == b


def test_hot_login_is_split_and_gives_the_same_rows(book, spark):
    from pnlbook.operators.enrich import enriched_ledger
    from pnlbook.plans.audits import ledger_skipped_rows
    no_broadcast = Book(spark, book.root, ReportSettings(as_of=book.settings.as_of, broadcast_max_rows=0))
    for report in (enriched_ledger, ledger_skipped_rows):
        assert plan(report(no_broadcast)).split("\n\n")[0].count("Scan parquet") == plan(report(book)).split("\n\n")[0].count("Scan parquet")
        key = lambda r: tuple((v is None, str(v)) for v in r)
        a = sorted((tuple(r) for r in report(book).collect()), key=key)
        b = sorted((tuple(r) for r in report(no_broadcast).collect()), key=key)
        assert a == b
    # With limits fit for the small sample, the partition of the most active login is cut up.
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
              "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}
    before = {name: spark.conf.get(name) for name in limits}
    try:
        for name, value in limits.items():
            spark.conf.set(name, value)
        many = no_broadcast.with_table("trades", book.trades().repartition(16))
        ledger = enriched_ledger(many)
        ledger.collect()
        assert "SortMergeJoin(skew=true)" in ledger._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
