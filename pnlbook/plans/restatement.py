"""Restate the segment history for cash entries that were booked after a night's snapshot.

A stored night holds the closed P&L of all entries that the ledger had at that moment. An entry
that closed before the snapshot but was stamped after it is missing there, and in every night up
to its stamp. Each entry adds its amount on the first night that lacks it and takes it off on the
first that doesn't; running sums per segment then give every night, so the work grows with the
entries and not with entries times nights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pnlbook.functions import rules as R
from pnlbook.operators.enrich import per_account, with_accounts
from pnlbook.plans.history import distinct_rows
from pnlbook.plans.nightly import SCHEDULE
from pnlbook.plans.segments import SEGMENT
from pnlbook.sources.book import Book
from pnlbook.sources.schemas import HIST_DAILY_PNL
from pnlbook.sources.store import SnapshotStore

HISTORY = "hist_daily_pnl"
_SUMS = ("late_entries", "amounts", "late_sum")


def _first_night(epoch: str) -> Column:
    """The first night whose snapshot runs at or after ``epoch``, in days since 1970."""
    return F.ceil((F.col(epoch) - SCHEDULE[HISTORY]) / 86400).cast("int")


def late_entries(book: Book) -> DataFrame:
    """Per calendar night and segment the entries its snapshot lacked: their number, how many have an amount, and the sum."""
    entries = (book.trades().where(F.col("cmd").isin(*R.CASH_CMDS) & R.is_closed() & (F.col("modified_time") > F.col("closing_time")))
               .where(R.nightly_note_match())
               .withColumn("lacks", _first_night("closing_time")).withColumn("has", _first_night("modified_time")).where("lacks < has"))
    per_login = per_account(entries, {"late_entries": F.count("*"), "amounts": F.count("profit"),
                                      "late_sum": R.zero_if_null(F.sum("profit"))}, keys=("lacks", "has"))
    steps = with_accounts(per_login, book).select(*SEGMENT, F.inline(F.array(
        F.struct(F.col("lacks").alias("day"), *_SUMS), F.struct(F.col("has").alias("day"), *[(-F.col(c)).alias(c) for c in _SUMS]))))
    # At most one row per segment and calendar day from here on.
    steps = steps.groupBy(*SEGMENT, "day").agg(*[F.sum(c).alias(c) for c in _SUMS])
    order = Window.partitionBy(*SEGMENT).orderBy("day")
    spells = steps.select(*SEGMENT, "day", F.lead("day").over(order).alias("next"), *[F.sum(c).over(order).alias(c) for c in _SUMS])
    nights = F.explode(F.sequence("day", F.col("next") - 1)).alias("night")
    return (spells.where("late_entries > 0").select(nights, *SEGMENT, *_SUMS)
            .select(F.date_from_unix_date("night").alias("effective_date"), *SEGMENT, *_SUMS))


def restate_segments(book: Book, store: SnapshotStore) -> DataFrame:
    """Publish the segment history with late entries added; one row per restated night and segment.

    Starts from the given history without repeated rows, never from an earlier restatement, so a
    rerun adds nothing twice. Segments whose stored rows contradict each other are reported
    without a restated amount and left out of the published history, like in its repair. A
    segment that had no row on a stored night gets one, with no open P&L.
    """
    stored = store.stage(f"{HISTORY}_distinct", distinct_rows(book, HISTORY))
    key = ["effective_date", *SEGMENT]
    late = late_entries(book).join(stored.select("effective_date").distinct(), "effective_date", "left_semi")
    given = stored.groupBy(*key).agg(
        F.max("conflict").alias("conflict"), F.max(F.when(~F.col("conflict"), F.col("closed_pnl"))).alias("stored_closed_pnl"))
    total = R.zero_if_null(F.col("stored_closed_pnl").cast("decimal(24,4)")) + F.col("late_pnl")
    restated = store.stage(f"{HISTORY}_late", late.withColumn("late_pnl", F.when(F.col("amounts") > 0, F.col("late_sum")))
                           .join(given, key, "left")
                           .select(*key, "late_entries", R.money("late_pnl").alias("late_pnl"), "stored_closed_pnl",
                                   F.when(~F.coalesce("conflict", F.lit(False)), R.round_half_up(total, 0)).alias("restated_closed_pnl")))
    changes = restated.where("restated_closed_pnl is not null").select(*key, "restated_closed_pnl", F.lit(0.0).alias("no_open"))
    # Rows without a currency or another label never match a change and stay as they are.
    history = stored.where(~F.col("conflict")).withColumn("held", F.lit(True)).join(changes, key, "full")
    store.publish(f"{HISTORY}_restated", history.select(
        *key, F.coalesce("restated_closed_pnl", "closed_pnl").alias("closed_pnl"),
        F.when(F.col("held"), F.col("open_pnl")).otherwise(F.col("no_open")).alias("open_pnl")), HIST_DAILY_PNL)
    return restated
