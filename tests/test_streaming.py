"""The ledger stream reaches the batch results, and resumes from its checkpoint."""

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from conftest import data_dir
from pnlbook import reports
from pnlbook.functions.rules import eur_decimal, round_half_up
from pnlbook.plans import accounts, live, past_ledger
from pnlbook.settings import ReportSettings
from pnlbook.sources.book import Book
from pnlbook.streaming import ledger_stream as S
from pnlbook.streaming import live_chart, open_book


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def close(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            assert u == pytest.approx(v) if isinstance(u, float) else u == v


def test_stream_restarts_without_losing_or_repeating_rows(spark, scratch_dir):
    book = Book(spark, data_dir("sf0.01"), ReportSettings(as_of=dt.date(2024, 3, 1)))
    # The ledger cut into files of shuffled rows, delivered in two rounds.
    parts = f"{scratch_dir}/parts"
    book.trades().repartition(6).write.parquet(parts)
    files = sorted(f for f in os.listdir(parts) if f.endswith(".parquet"))
    incoming = f"{scratch_dir}/incoming"
    os.makedirs(incoming)
    for f in files[:3]:
        os.link(f"{parts}/{f}", f"{incoming}/{f}")
    sink, ckpt = f"{scratch_dir}/state", f"{scratch_dir}/checkpoint"

    q = S.start_login_state(book, S.ledger_stream(spark, incoming, max_files_per_trigger=1), sink, ckpt)
    q.awaitTermination()
    partial = S.account_pnl_from_state(book, sink).count()
    assert 0 < partial
    # Compacting between the rounds changes nothing that readers see.
    before = rows(S.read_login_state(spark, sink, book))
    assert S.compact_login_state(spark, sink, book) >= 2
    assert rows(S.read_login_state(spark, sink, book)) == before

    for f in files[3:]:
        os.link(f"{parts}/{f}", f"{incoming}/{f}")
    q = S.start_login_state(book, S.ledger_stream(spark, incoming, max_files_per_trigger=2), sink, ckpt)
    q.awaitTermination()

    close(rows(S.account_pnl_from_state(book, sink)), rows(accounts.account_pnl(book)))
    close(rows(S.live_pnl_from_state(book, sink)), rows(live.live_pnl(book)))


@pytest.mark.parametrize("layout", ["file", "parts", "empty"])
def test_stream_reports_read_any_ledger_layout(spark, scratch_dir, layout):
    root = f"{scratch_dir}/book"
    os.makedirs(root)
    for name in os.listdir(data_dir("sf0.001")):
        if name != "trades.parquet" or layout == "file":
            os.symlink(f"{data_dir('sf0.001')}/{name}", f"{root}/{name}")
    if layout != "file":
        ledger = spark.read.parquet(f"{data_dir('sf0.001')}/trades.parquet")
        ledger.limit(0 if layout == "empty" else ledger.count()).repartition(3).write.parquet(f"{root}/trades.parquet")
    close(rows(reports.live_pnl_stream(spark, root)), rows(reports.live_pnl(spark, root)))
    close(rows(reports.account_pnl_stream(spark, root)), rows(reports.account_pnl(spark, root)))


def test_exact_ties_round_away_from_zero(spark):
    amount = spark.sql("select 0.42D as amount, 1.12D as rate")
    got = amount.select(round_half_up(eur_decimal("amount", "rate")), round_half_up(eur_decimal(-F.col("amount"), "rate"))).first()
    assert tuple(got) == (0.38, -0.38)


def test_live_chart_runs_across_days_and_corrects_earlier_hours(spark, scratch_dir):
    book = Book(spark, data_dir("sf0.001"), ReportSettings(as_of=dt.date(2024, 3, 1)))
    first = dt.date(2024, 2, 27)
    # The second round brings changes of all days, among them states older than those of the first.
    whole, halves = f"{scratch_dir}/whole", f"{scratch_dir}/halves"
    changes = book.table("trade_changes")
    changes.repartition(2).write.parquet(whole)
    cutoff = book.settings.cutoff_hours * 3600

    def run(source, folder):
        live_chart.start_states(open_book.change_stream(spark, source), folder).awaitTermination()
        live_chart.start_cash(S.ledger_stream(spark, f"{book.root}/trades[.]parquet"), folder, cutoff).awaitTermination()
        return rows(live_chart.curve(book, folder, first))

    once = run(whole, f"{scratch_dir}/once")
    changes.where("change_id % 2 = 0").write.parquet(halves)
    half = run(halves, f"{scratch_dir}/twice")
    changes.where("change_id % 2 = 1").write.mode("append").parquet(halves)
    both = run(halves, f"{scratch_dir}/twice")
    assert len(once) == len(half) == 3 * 24 + 18 and half != once
    close(both, once)
    # What the chart shows at the end of a day is that day's P&L.
    days = {r.business_date: r.open_change for r in past_ledger.broker_pnl_by_day(book, 4).collect()}
    at_end = {r[0]: r[1] for r in once}
    for day in (first, dt.date(2024, 2, 28)):
        assert at_end[past_ledger.moment_of(day, cutoff) + 86400] == pytest.approx(days[day], abs=1e-4)
