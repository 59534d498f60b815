"""The nightly close, the backfill and the account-table refresh, on written tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from handbook import T0, hand_book
from pnlbook import reports
from pnlbook.plans import account_updates, accounts, nightly, past_ledger, restatement, segments
from pnlbook.settings import ReportSettings
from pnlbook.sources.book import Book
from pnlbook.sources.schemas import ACCOUNT_PNL, HIST_DAILY_PNL, HISTORY_TABLES, LIVE_ACCOUNT_PNL
from pnlbook.sources.store import SnapshotStore

AS_OF = dt.date(2024, 3, 1)


@pytest.fixture()
def book(spark):
    return Book(spark, data_dir("sf0.001"), ReportSettings(as_of=AS_OF))


def stored(store, name, date=AS_OF):
    return store.read(HISTORY_TABLES[name]).where(F.col("effective_date") == F.lit(date))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_close_writes_each_table_once_and_rerun_replaces(spark, book, scratch_dir):
    store = SnapshotStore(spark, f"{scratch_dir}/store")
    first = {r["table_name"]: r for r in nightly.nightly_close(book, store).collect()}
    assert set(first) == set(HISTORY_TABLES)
    for name, r in first.items():
        assert stored(store, name).count() == r["row_count"]
    snap = {r["table_name"]: r for r in nightly.nightly_close(book, store).collect()}
    for name in HISTORY_TABLES:
        assert stored(store, name).count() == first[name]["row_count"] == snap[name]["row_count"]
    # Daily rows equal the report; the book's earlier nights were imported unchanged.
    assert rows(stored(store, "hist_daily_pnl")) == rows(segments.nightly_daily_pnl_snapshot(book))
    earlier = store.read(HISTORY_TABLES["hist_daily_pnl"]).where(F.col("effective_date") != F.lit(AS_OF))
    assert rows(earlier) == rows(book.table("hist_daily_pnl"))


def test_quarantine_holds_rows_breaking_limits(spark, book, scratch_dir):
    store = SnapshotStore(spark, f"{scratch_dir}/store")
    summary = {r["table_name"]: r for r in nightly.nightly_close(book, store).collect()}
    from pnlbook.plans.symbols import nightly_symbol_pnl_snapshot
    long_symbols = nightly_symbol_pnl_snapshot(book).where(F.char_length("symbol") > 16).count()
    assert summary["hist_symbol_pnl"]["quarantined"] == long_symbols
    q = spark.table(store.table_name("hist_symbol_pnl_quarantine")).where(F.col("effective_date") == F.lit(AS_OF))
    assert q.count() == long_symbols
    assert {r["reason"] for r in q.collect()} <= {"max_length:symbol"}
    assert stored(store, "hist_symbol_pnl").where(F.char_length("symbol") > 16).count() == 0


def test_resume_skips_finished_tables(spark, book, scratch_dir):
    store = SnapshotStore(spark, f"{scratch_dir}/store")
    first = rows(nightly.nightly_close(book, store))
    again = rows(nightly.nightly_close(book, store, resume=True))
    assert first == again
    assert stored(store, "hist_account_pnl").count() == dict((r[0], r[2]) for r in first)["hist_account_pnl"]


def test_empty_result_clears_the_date(spark, book, scratch_dir):
    store = SnapshotStore(spark, f"{scratch_dir}/store")
    nightly.nightly_close(book, store)
    assert stored(store, "hist_daily_pnl").count() > 0
    empty = book.with_table("trades", book.trades().where(F.lit(False)))
    q = spark.table(store.table_name("hist_symbol_pnl_quarantine")).where(F.col("effective_date") == F.lit(AS_OF))
    assert q.count() > 0
    summary = {r["table_name"]: r["row_count"] for r in nightly.nightly_close(empty, store).collect()}
    assert summary["hist_daily_pnl"] == 0
    assert stored(store, "hist_daily_pnl").count() == 0
    assert q.count() == 0


def test_empty_result_clears_the_date_in_a_dynamic_overwrite_session(spark, book, scratch_dir):
    store = SnapshotStore(spark, f"{scratch_dir}/store")
    nightly.nightly_close(book, store)
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        empty = book.with_table("trades", book.trades().where(F.lit(False)))
        nightly.nightly_close(empty, store)
        assert stored(store, "hist_daily_pnl").count() == 0
        assert stored(store, "hist_daily_pnl", AS_OF - dt.timedelta(days=1)).count() > 0
    finally:
        spark.conf.set(key, before)


def test_next_day_reads_the_stored_night(spark, scratch_dir):
    store = SnapshotStore(spark, f"{scratch_dir}/store")
    cycle = nightly.two_day_cycle(hand_book(spark, daily_rows=[]), store).collect()
    # The night stored USD open -50 (at 1.25: -40) and EUR open 10; CHF has no rate. The open
    # trades did not move, and the next day's ledger parts are empty.
    assert [r["pnl_eur"] for r in cycle if r["report"] == "BROKER"] == [pytest.approx(0)]
    daily = [r["pnl_eur"] for r in cycle if r["report"] == "DAILY"]
    assert daily and set(daily) <= {0.0, None}


def test_backfill_rebuilds_missed_nights_and_keeps_the_others(spark, scratch_dir):
    two_back, one_back = AS_OF - dt.timedelta(days=2), AS_OF - dt.timedelta(days=1)
    changes = [
        (T0 - 86400 * 4, 101, 1, 1, "AAA", 0, -20),                # open through the missed night at -20
        (T0 - 3600 * 2, 101, 1, 1, "AAA", 0, -50),                 # revalued after it
        (T0 - 86400 * 4, 100, 1, 0, "AAA", 0, 70),                 # open that night, closed on the business date
        (T0 - 86400 * 4, 109, 4, 0, "AAA", T0 - 86400 * 3, 7),     # closed before it
    ]
    book = hand_book(spark, daily_rows=[(two_back, "SI", "IB", "USD", 5.0, 6.0)], changes=changes)
    store = SnapshotStore(spark, f"{scratch_dir}/store")
    nightly.nightly_close(book, store)
    closed = rows(stored(store, "hist_daily_pnl"))
    next_day = book.at(AS_OF + dt.timedelta(days=1))
    first = rows(nightly.nightly_close_backfill(next_day, store))
    assert {(r[0], r[1]) for r in first} == {(name, one_back) for name in HISTORY_TABLES if name != "hist_account_pnl"}
    assert rows(stored(store, "hist_daily_pnl", one_back)) == [
        (one_back, "CY", "RETAIL", "EUR", 30.0, 0.0), (one_back, "SI", "IB", "USD", 0.0, 50.0)]
    assert rows(stored(store, "hist_daily_pnl")) == closed
    assert rows(stored(store, "hist_daily_pnl", two_back)) == [(two_back, "SI", "IB", "USD", 5.0, 6.0)]
    assert rows(nightly.nightly_close_backfill(next_day, store)) == first
    assert stored(store, "hist_daily_pnl", one_back).count() == 2


class Stopped(Exception):
    """Stands for a job that is stopped at this point."""


def test_close_resumes_after_a_stop_at_any_table(spark, scratch_dir, monkeypatch):
    book = hand_book(spark)
    store = SnapshotStore(spark, f"{scratch_dir}/store")
    whole = rows(nightly.nightly_close(book, store))
    write = SnapshotStore.replace_date

    def stop_after_emptying(self, table, frame, date):
        if table.name == "hist_daily_pnl":
            write(self, table, frame.limit(0), date)
            raise Stopped
        return write(self, table, frame, date)

    monkeypatch.setattr(SnapshotStore, "replace_date", stop_after_emptying)
    with pytest.raises(Stopped):
        nightly.nightly_close(book, store)
    assert stored(store, "hist_daily_pnl").count() == 0
    monkeypatch.setattr(SnapshotStore, "replace_date", write)
    assert rows(nightly.nightly_close(book, store, resume=True)) == whole
    for name, date, count, _ in whole:
        assert stored(store, name, date).count() == count


def test_import_is_repeated_until_complete(spark, scratch_dir, monkeypatch):
    nights = [AS_OF - dt.timedelta(days=n) for n in (1, 2, 3)]
    book = hand_book(spark, daily_rows=[(night, "SI", "IB", "USD", 1.0, 2.0) for night in nights])
    store = SnapshotStore(spark, f"{scratch_dir}/store")
    insert = SnapshotStore._insert_dynamic

    def stop_after_one_night(self, frame, name):
        insert(self, frame.where(F.col("effective_date") == F.lit(nights[0])), name)
        raise Stopped

    monkeypatch.setattr(SnapshotStore, "_insert_dynamic", stop_after_one_night)
    with pytest.raises(Stopped):
        nightly.import_histories(book, store)
    monkeypatch.setattr(SnapshotStore, "_insert_dynamic", insert)
    nightly.import_histories(book, store)
    assert store.nights(HISTORY_TABLES["hist_daily_pnl"]) == set(nights)


def test_readers_skip_an_unfinished_version(spark, scratch_dir):
    store = SnapshotStore(spark, f"{scratch_dir}/store")
    whole = spark.createDataFrame([(1, 2.0, 3.0, "LIVE"), (2, 2.0, 3.0, "LIVE")], LIVE_ACCOUNT_PNL)
    store.publish("live_account_pnl", whole, LIVE_ACCOUNT_PNL)
    # Left behind by a refresh that was stopped.
    whole.limit(1).write.parquet(f"{store.root}/live_account_pnl/version=99990101T000000")
    spark.sql(f"DROP TABLE {store.table_name('live_account_pnl')}")
    assert SnapshotStore(spark, store.root).current("live_account_pnl", LIVE_ACCOUNT_PNL).count() == 2


def test_reports_from_a_supplied_account_view(spark, scratch_dir):
    view = spark.createDataFrame(
        [("p", login, "SI", "IB", "USD", deposits, *[0.0] * 8, equity)
         for login, deposits, equity in [(1, 10.0, 135.0), (2, 5.0, 5.1), (2, 0.0, 0.1)]], ACCOUNT_PNL)
    store = SnapshotStore(spark, f"{scratch_dir}/store")
    table = reports.account_reports_from_view(hand_book(spark).with_table("account_pnl", view), store)
    assert rows(table) == [(1, 100.0, 108.0, "LIVE")]
    assert sorted(r["equity"] for r in stored(store, "hist_account_pnl").collect()) == [5.1, 135.0]


def test_publish_replaces_whole_table(spark, book, scratch_dir):
    store = SnapshotStore(spark, f"{scratch_dir}/store")
    table = accounts.live_account_pnl(book)
    first = store.publish("live_account_pnl", table.where(F.col("effective_period") == "LIVE"), LIVE_ACCOUNT_PNL)
    n_live = first.count()
    second = store.publish("live_account_pnl", table, LIVE_ACCOUNT_PNL)
    assert second.count() == table.count() > n_live
    assert rows(store.current("live_account_pnl", LIVE_ACCOUNT_PNL)) == rows(table)


def test_command_line_day_feeds_the_next(spark, scratch_dir):
    from pnlbook.__main__ import main
    book_dir, store_dir, out = data_dir("sf0.001"), f"{scratch_dir}/cli-store", f"{scratch_dir}/eod"
    where = ["--book", book_dir, "--store", store_dir]
    assert main(["nightly-close", *where, "--as-of", "2024-03-01"]) == 0
    assert main(["report", "eod_open_pnl", *where, "--as-of", "2024-03-02", "--out", out]) == 0
    assert spark.read.parquet(out).first()["eod_open_pnl"] not in (None, 0.0)
    assert main(["backfill", *where, "--as-of", "2024-03-02"]) == 0
    assert main(["refresh-accounts", *where, "--as-of", "2024-03-02"]) == 0
    table = SnapshotStore(spark, store_dir).current("live_account_pnl", LIVE_ACCOUNT_PNL)
    assert table.where("effective_period = 'DAILY'").count() > 0


def test_a_changed_history_is_imported_again(spark, scratch_dir):
    book = Book(spark, data_dir("sf0.001"), ReportSettings(as_of=AS_OF))
    store = SnapshotStore(spark, f"{scratch_dir}/store")
    table = HISTORY_TABLES["hist_account_pnl"]
    first = rows(nightly.two_day_cycle(book, store))
    own = rows(stored(store, "hist_account_pnl"))
    given = book.table("hist_account_pnl")
    week_before, lost, changed_own = dt.date(2024, 2, 24), dt.date(2024, 2, 10), AS_OF
    night = F.col("effective_date")
    given = given.where(night != F.lit(lost)).withColumn("deposits", F.when(night == F.lit(week_before), F.col("deposits") + 100).otherwise(F.col("deposits")))
    # A row for the night that the store closed itself, and a new night.
    extra = given.where(night == F.lit(week_before)).limit(1)
    given = given.unionByName(extra.withColumn("effective_date", F.lit(changed_own))).unionByName(
        extra.withColumn("effective_date", F.lit(dt.date(2024, 1, 2))))
    second = rows(nightly.two_day_cycle(book.with_table("hist_account_pnl", given), store))
    assert {r[1:] for r in first if r[1] and "WEEKLY" in r} != {r[1:] for r in second if r[1] and "WEEKLY" in r}
    assert [r for r in first if "DAILY" in r] == [r for r in second if "DAILY" in r]
    assert rows(stored(store, "hist_account_pnl")) == own
    assert rows(store.read(table).where(night != F.lit(AS_OF))) == rows(given.where(night != F.lit(AS_OF)))
    missed = nightly.missed_nights(book, store)["hist_account_pnl"]
    assert lost in missed and dt.date(2024, 1, 3) in missed


def ledger_at(book, moment):
    """The ledger's closed rows and open trades as they stood at ``moment``."""
    states = past_ledger.state_history(book.table("trade_changes")).where(
        (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)) & F.col("cmd").isin(0, 1) & (F.col("closing_time") == 0))
    closed = book.trades().where((F.col("closing_time") > 0) & (F.col("closing_time") <= moment))
    return book.with_table("trades", closed.unionByName(states.drop("valid_from", "valid_to"), allowMissingColumns=True))


def test_hourly_updates_equal_a_full_refresh(spark, book, scratch_dir):
    store = SnapshotStore(spark, f"{scratch_dir}/store")
    changes = rows(account_updates.account_day(book, store, last_hour=4))
    moments = [past_ledger.moment_of(AS_OF, hour * 3600) for hour in (2, 3, 4)]
    tables = [{(r.login, r.effective_period): (r.pnl_change, r.equity_eur) for r in accounts.live_account_pnl(ledger_at(book, m)).collect()} for m in moments]
    expected = []
    for moment, before, now in zip(moments[1:], tables, tables[1:]):
        for key in before.keys() | now.keys():
            if before.get(key) != now.get(key):
                change = "added" if key not in before else "changed" if key in now else "removed"
                expected.append((moment, *key, change, *now.get(key, (None, None))))
    assert changes and changes == sorted(expected, key=lambda r: tuple((v is None, str(v)) for v in r))
    assert {(r.login, r.effective_period): (r.pnl_change, r.equity_eur) for r in store.current("live_account_pnl", LIVE_ACCOUNT_PNL).collect()} == tables[-1]


def test_restatement_adds_late_entries_once(spark, scratch_dir):
    nights = [AS_OF - dt.timedelta(days=n) for n in (3, 2, 1)]
    daily = [(night, "SI", "IB", "USD", 100.0, -5.0) for night in nights] + [(nights[1], "CY", "IB", "USD", 1.0, 2.0)] * 2
    ledger = [(1, 6, None, -25, 0, 0, -30, -2, "IAC fee"),   # stamped after the snapshots of two nights
              (2, 7, None, 30.5, 0, 0, -24, -1, "bonus"),    # its segment has no stored row that night
              (1, 6, None, 500, 0, 0, -30, -2, "deposit"),   # not P&L
              (3, 7, None, 9, 0, 0, -30, -2, "bonus")]       # test account
    book = hand_book(spark, daily_rows=daily, ledger=ledger)
    store = SnapshotStore(spark, f"{scratch_dir}/store")
    late = [(nights[1], "SI", "IB", "USD", 1, -25.0, 100.0, 75.0), (nights[2], "CY", "RETAIL", "EUR", 1, 30.5, None, 31.0),
            (nights[2], "SI", "IB", "USD", 1, -25.0, 100.0, 75.0)]
    history = [(nights[0], "SI", "IB", "USD", 100.0, -5.0), (nights[1], "CY", "IB", "USD", 1.0, 2.0), (nights[1], "SI", "IB", "USD", 75.0, -5.0),
               (nights[2], "CY", "RETAIL", "EUR", 31.0, 0.0), (nights[2], "SI", "IB", "USD", 75.0, -5.0)]
    for _ in range(2):
        assert rows(restatement.restate_segments(book, store)) == late
        assert sorted(map(tuple, store.current("hist_daily_pnl_restated", HIST_DAILY_PNL).collect())) == history
