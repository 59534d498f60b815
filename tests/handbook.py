"""A small hand-computed book: four accounts and twelve ledger rows.

Users: 1 (SI_A, USD, agent 77), 2 (CY_A, EUR, agent 0), 3 (SI_Test, USD, agent 0) and
4 (CY_B, CHF, agent NULL). Both rate tables: EUR 1.0, USD 1.25; CHF has no rate.
Times are hours from 00:00 on the business date 2024-03-01; ``OPEN`` means still open.
"""

import datetime as dt
from decimal import Decimal

from pnlbook.settings import ReportSettings
from pnlbook.sources import schemas as S
from pnlbook.sources.book import Book

AS_OF = dt.date(2024, 3, 1)
T0 = 1709251200
OPEN = None


def _t(hours):
    return 0 if hours is OPEN else T0 + int(hours * 3600)


def _m(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.0001"))


# login, cmd, symbol, profit, commission, storage, closed (hours), stamped (hours), note
LEDGER = [
    (1, 0, "AAA", 130, -4, -1, 3, 3, None),          # closed today after the cutoff
    (1, 1, "AAA", -50, 0, 0, OPEN, 0, None),         # open trade
    (2, 0, "BBB", 20.50, 0, 0, 2, 2, None),          # closed exactly at the cutoff: not today
    (2, 1, "ZZZ", 10, 0, 0, OPEN, 0, None),          # unlisted symbol
    (1, 6, None, -25, 0, 0, 1, 3, "IAC fee"),        # live P&L entry, not converted
    (1, 6, None, 1000, 0, 0, 3, 3, "deposit"),       # a deposit is not P&L
    (2, 7, None, 30, 0, 0, -24, -24, "bonus"),       # credit booked yesterday
    (2, 6, None, 2, 0, 0, 3, 3, "int02"),            # nightly P&L only (any case)
    (3, 0, "AAA", 999, 0, 0, OPEN, 0, None),         # test account
    (4, 0, "AAA", 7, 0, 0, OPEN, 0, None),           # currency without a rate
    (2, 0, "BBB", 5, None, 0, 4, 4, None),           # a NULL part drops the amount
    (2, 2, "AAA", 500, 0, 0, OPEN, 0, None),         # pending order: ignored
]


def hand_book(spark, history_rows=None, daily_rows=None, ledger=None, changes=()) -> Book:
    trades = spark.createDataFrame(
        [(100 + i, login, cmd, sym, 100 if cmd < 2 else 0, T0 - 86400 * 5, 1.0, _t(closed), 1.1,
          _m(p), _m(c), _m(s), _t(stamp) if closed is not OPEN else T0, note)
         for i, (login, cmd, sym, p, c, s, closed, stamp, note) in enumerate(LEDGER if ledger is None else ledger)],
        S.TRADES)
    users = spark.createDataFrame(
        [(1, "SI_A", 77, "p1", 100, dt.datetime(2020, 1, 1)), (2, "CY_A", 0, "p2", 100, dt.datetime(2020, 1, 1)),
         (3, "SI_Test", 0, "p3", 100, dt.datetime(2020, 1, 1)), (4, "CY_B", None, "p4", 100, dt.datetime(2020, 1, 1))],
        S.USERS)
    groups = spark.createDataFrame(
        [("SI_A", "USD", 80), ("CY_A", "EUR", 80), ("SI_Test", "USD", 80), ("CY_B", "CHF", 80)], S.ACCOUNT_GROUPS)
    rates = spark.createDataFrame(
        [("EUR", 1.0, dt.datetime(2024, 3, 1, 20)), ("USD", 1.25, dt.datetime(2024, 3, 1, 20))], S.RATES)
    instruments = spark.createDataFrame(
        [("AAA", "fx", 5, 1.0, "a"), ("BBB", "fx", 5, 1.0, "b")], S.INSTRUMENTS)
    mappings = spark.createDataFrame(
        [(1, "USD", "MT4", 1), (2, "EUR", "MT4", 2), (3, "USD", "MT4", 3), (4, "CHF", "MT4", 4)],
        S.ACCOUNT_MAPPINGS)
    daily = spark.createDataFrame(
        daily_rows if daily_rows is not None else [(AS_OF - dt.timedelta(days=1), "SI", "IB", "USD", 0.0, -25.0)],
        S.HIST_DAILY_PNL)
    history = spark.createDataFrame(history_rows or [], S.HIST_ACCOUNT_PNL)
    log = spark.createDataFrame(
        [(number, start, ticket, login, cmd, sym, closed, _m(p), _m(0), _m(0))
         for number, (start, ticket, login, cmd, sym, closed, p) in enumerate(changes)], S.TRADE_CHANGES)
    tables = {"trades": trades, "trade_changes": log, "users": users, "account_groups": groups, "live_rates": rates,
              "fx_rates": rates, "instruments": instruments, "account_mappings": mappings,
              "hist_daily_pnl": daily, "hist_account_pnl": history}
    return Book(spark, None, ReportSettings(as_of=AS_OF), tables)


def snapshot(days, login, deposits, equity):
    """A stored account row ``days`` before the business date."""
    return (AS_OF - dt.timedelta(days=days), "p", login, "SI", "IB", "USD",
            float(deposits), 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, float(equity))
