"""Reports on the twelve-row hand-computed book against values worked out by hand."""

import pytest

from handbook import hand_book, snapshot
from pnlbook.operators.enrich import enriched_ledger
from pnlbook.plans import accounts, audits, live, segments, symbols, unrealised


@pytest.fixture(scope="module")
def book(spark):
    history = [snapshot(1, 1, 1000, 1025), snapshot(14, 1, 1000, 1500), snapshot(30, 1, 1000, 900)]
    return hand_book(spark, history_rows=history)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_live_parts_and_total(book):
    r = one(live.live_pnl_breakdown(book))
    assert r["closed_today_pnl"] == pytest.approx(100)
    assert r["balance_transactions_pnl"] == pytest.approx(-25)
    assert r["open_pnl_eur"] == pytest.approx(-30)
    assert r["eod_open_pnl"] == pytest.approx(-20)
    assert r["live_pnl_eur"] == pytest.approx(-65)
    assert one(live.live_pnl(book))["live_pnl_eur"] == pytest.approx(-65)


def test_live_by_segment_sums_to_total(book):
    rows = live.live_pnl_by_segment(book).collect()
    assert sum(r["live_pnl_eur"] for r in rows) == pytest.approx(-65)


def test_nightly_segments(book):
    got = {(r["regulator"], r["ib_vs_retail"], r["currency"]): (r["closed_pnl"], r["open_pnl"])
           for r in segments.nightly_daily_pnl_snapshot(book).collect()}
    assert got == {("SI", "IB", "USD"): (100.0, -50.0), ("CY", "RETAIL", "EUR"): (53.0, 10.0),
                   ("CY", "RETAIL", "CHF"): (0.0, 7.0)}


def test_symbol_snapshot(book):
    got = {(r["symbol"], r["currency"]): (r["closed_pnl"], r["open_pnl"])
           for r in symbols.nightly_symbol_pnl_snapshot(book).collect()}
    assert got == {("AAA", "USD"): (100.0, -40.0), ("BBB", "EUR"): (20.5, 0.0), ("AAA", "CHF"): (0.0, 0.0)}


def test_unrealised(book):
    got = {r["currency"]: r["unrealised_pnl"] for r in unrealised.nightly_unrealised_pnl_snapshot(book).collect()}
    assert got["USD"] == pytest.approx(-40) and got["EUR"] == pytest.approx(10) and got["CHF"] is None
    assert one(unrealised.unrealised_total(book))["unrealised_pnl"] == pytest.approx(-30)


def test_account_view(book):
    got = {r["login"]: (r["deposits"], r["equity"]) for r in accounts.account_pnl(book).collect()}
    assert got == {1: (1000.0, 1050.0), 2: (0.0, 62.5), 4: (0.0, 7.0)}


def test_live_account_rows_and_periods(book):
    live_rows = {r["login"]: (r["pnl_change"], r["equity_eur"]) for r in accounts.account_pnl_live(book).collect()}
    assert live_rows == {1: (40.0, 840.0), 2: (62.5, 62.5), 4: (None, None)}
    table = {(r["login"], r["effective_period"]): (r["pnl_change"], r["equity_eur"])
             for r in accounts.live_account_pnl(book).collect()}
    periods = {k: v for k, v in table.items() if k[1] != "LIVE"}
    assert periods == {(1, "DAILY"): (20.0, 840.0), (1, "MONTHLY"): (120.0, 840.0)}


def test_test_accounts_change_nothing(spark):
    from handbook import LEDGER
    without = hand_book(spark, ledger=[row for row in LEDGER if row[0] != 3])
    with_test = hand_book(spark)
    for report in (live.live_pnl, segments.nightly_daily_pnl_snapshot, accounts.account_pnl):
        assert sorted(map(tuple, report(without).collect())) == sorted(map(tuple, report(with_test).collect()))


def test_enriched_ledger_labels(book):
    rows = {r["login"]: r for r in enriched_ledger(book).collect()}
    assert rows[1]["regulator"] == "SI" and rows[1]["ib_vs_retail"] == "IB"
    assert rows[3]["reportable"] is False
    assert rows[4]["ib_vs_retail"] == "RETAIL" and rows[4]["net_eur"] is None


def test_balance_classification(book):
    got = {r["note"]: (r["bucket"], r["live_match"], r["nightly_match"])
           for r in audits.balance_entry_classification(book).collect()}
    assert got == {"IAC fee": ("inactivity_fee", True, True), "deposit": ("deposits", False, False),
                   "bonus": ("bonus", False, True), "int02": ("interest", False, True)}


def test_skipped_rows(book):
    got = sorted((r["login"], r["cmd"], r["reason"]) for r in audits.ledger_skipped_rows(book).collect())
    assert got == [(2, 0, "null_amount"), (2, 2, "ignored_cmd"), (3, 0, "test_group"), (4, 0, "no_rate")]


def test_balance_drift(spark):
    import datetime as dt
    from handbook import AS_OF
    matching = (AS_OF, "p2", 2, "CY", "RETAIL", "EUR", 0.0, 0.0, 30.0, 0.0, 0.0, 2.0, 0.0, 10.0, 20.5, 62.5)
    history = [snapshot(1, 1, 1000, 1025), matching]
    book = hand_book(spark, history_rows=history)
    got = [tuple(r) for r in accounts.account_balance_drift(book).collect()]
    assert got == [(AS_OF - dt.timedelta(days=1), 1, 1000.0, 0.0, 1000.0)]


def test_book_from_catalog_tables(spark, book):
    from pnlbook.sources.book import Book
    names = {}
    for name in ("trades", "users", "account_groups", "live_rates", "fx_rates", "instruments",
                 "account_mappings", "hist_daily_pnl", "hist_account_pnl"):
        view = f"handbook_{name}"
        book.table(name).createOrReplaceTempView(view)
        names[name] = view
    from_catalog = Book.from_catalog(spark, names, book.settings)
    assert from_catalog.settings.as_of == book.settings.as_of
    assert one(live.live_pnl(from_catalog))["live_pnl_eur"] == pytest.approx(-65)
    resolved = Book.from_catalog(spark, names)
    assert resolved.settings.as_of == book.settings.as_of
