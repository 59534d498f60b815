"""Relations the reports must keep with each other on the sample book."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from pnlbook.plans import accounts, live, segments, symbols, unrealised
from pnlbook.settings import ReportSettings
from pnlbook.sources.book import Book


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def book(spark, request):
    return Book(spark, data_dir(request.param), ReportSettings(as_of=dt.date(2024, 3, 1)))


def total(df, col):
    return sum(r[col] for r in df.collect() if r[col] is not None)


def test_breakdown_adds_up(book):
    r = live.live_pnl_breakdown(book).first()
    assert r["live_pnl_eur"] == pytest.approx(
        0 - (r["open_pnl_eur"] - r["eod_open_pnl"] + r["closed_today_pnl"] + r["balance_transactions_pnl"]))
    assert live.live_pnl(book).first()["live_pnl_eur"] == pytest.approx(r["live_pnl_eur"])


def test_segments_sum_to_the_live_total(book):
    assert total(live.live_pnl_by_segment(book), "live_pnl_eur") == pytest.approx(
        live.live_pnl(book).first()["live_pnl_eur"])


def test_yesterday_by_currency_sums_to_the_total(book):
    assert total(live.eod_open_pnl_by_currency(book), "eod_open_pnl") == pytest.approx(
        live.eod_open_pnl(book).first()["eod_open_pnl"])


def test_unrealised_total_is_the_sum_of_currencies(book):
    assert total(unrealised.nightly_unrealised_pnl_snapshot(book), "unrealised_pnl") == pytest.approx(
        unrealised.unrealised_total(book).first()["unrealised_pnl"])


def test_daily_closed_series_adds_up_to_the_cumulative_figure(book):
    by_day = {}
    n = {}
    for r in segments.closed_pnl_by_close_day(book).collect():
        k = (r["regulator"], r["ib_vs_retail"], r["currency"])
        by_day[k] = by_day.get(k, 0.0) + (r["closed_pnl"] or 0.0)
        n[k] = n.get(k, 0) + 1
    cum = {(r["regulator"], r["ib_vs_retail"], r["currency"]): r["closed_pnl"]
           for r in segments.segment_closed_pnl(book).collect()}
    assert set(by_day) == set(cum)
    for k, v in cum.items():
        assert (v or 0.0) == pytest.approx(by_day[k], abs=0.005 * n[k] + 0.01)


def test_symbol_days_add_up_to_the_symbol_snapshot(book):
    by_day, n = {}, {}
    for r in symbols.symbol_closed_pnl_by_day(book).collect():
        by_day[r["symbol"]] = by_day.get(r["symbol"], 0.0) + r["closed_pnl_eur"]
        n[r["symbol"]] = n.get(r["symbol"], 0) + 1
    snap = {}
    for r in symbols.nightly_symbol_pnl_snapshot(book).collect():
        snap[r["symbol"]] = snap.get(r["symbol"], 0.0) + r["closed_pnl"]
    for sym, v in by_day.items():
        assert snap[sym] == pytest.approx(v, abs=0.005 * (n[sym] + 10) + 0.01)


def test_daily_top_lists_match_the_period_lists(book):
    table = accounts.live_account_pnl(book)
    movers = accounts.top_movers_by_period(book, table).where(F.col("effective_period") == "DAILY")
    losers = [tuple(r) for r in accounts.top_losers(book, table).orderBy("rank").collect()]
    winners = [tuple(r) for r in accounts.top_winners(book, table).orderBy("rank").collect()]
    cols = ["rank", "login", "pnl_change", "equity_eur"]
    assert [tuple(r) for r in movers.where("side = 'loser'").orderBy("rank").select(*cols).collect()] == losers
    assert [tuple(r) for r in movers.where("side = 'winner'").orderBy("rank").select(*cols).collect()] == winners


def test_pivot_matches_the_table(book):
    table = accounts.live_account_pnl(book)
    pivot = {r["login"]: r for r in accounts.account_period_pivot(book, table).collect()}
    for r in table.collect():
        col = {"LIVE": "live_change", "DAILY": "daily_change", "WEEKLY": "weekly_change",
               "BIWEEKLY": "biweekly_change", "MONTHLY": "monthly_change"}[r["effective_period"]]
        assert pivot[r["login"]][col] == r["pnl_change"]


def test_live_pnl_is_one_row_on_an_empty_book(book):
    empty = book.with_table("trades", book.trades().where(F.lit(False))).with_table(
        "hist_daily_pnl", book.table("hist_daily_pnl").where(F.lit(False)))
    rows = live.live_pnl_breakdown(empty).collect()
    assert len(rows) == 1 and rows[0]["live_pnl_eur"] == 0.0
    assert str(rows[0]["live_pnl_eur"]) == "0.0"


def test_unrealised_total_equals_open_pnl_at_the_same_rates(book):
    same = book.with_table("live_rates", book.table("fx_rates"))
    assert unrealised.unrealised_total(same).first()["unrealised_pnl"] == pytest.approx(
        live.open_pnl(same).first()["open_pnl_eur"])
