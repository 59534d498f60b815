"""The ledger with one row per ticket, in its newest state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pnlbook.functions import rules as R
from pnlbook.sources.book import Book
from pnlbook.sources.schemas import TRADES
from pnlbook.sources.store import SnapshotStore


def newest_states(trades: DataFrame) -> DataFrame:
    """Per ticket its row with the greatest ``modified_time``, and whether that is undecided.

    Of the rows with that time the highest and the lowest are kept, in one aggregate: if
    they differ, none can be preferred. A ticket repeated any number of times thus leaves
    each task as one row.
    """
    row = F.struct(*TRADES.fieldNames())
    states = trades.groupBy("ticket").agg(
        F.max(F.struct("modified_time", row.alias("row"))).alias("high"),
        F.min(F.struct((-F.col("modified_time")).alias("age"), row.alias("row"))).alias("low"))
    return states.select("ticket", F.col("high.row").alias("row"),
                         (~F.col("high.row").eqNullSafe(F.col("low.row"))).alias("undecided"))


def clean_ledger(book: Book, store: SnapshotStore) -> DataFrame:
    """Publish the ledger in the store with every ticket once, so that reports count each trade once.

    Tickets whose newest rows differ go to ``ledger_undecided`` with all their rows. The
    ledger itself stays as it is.
    """
    seen = Observation()
    states = newest_states(book.trades()).observe(seen, R.count_if(F.col("undecided")).alias("undecided"))
    clean = store.publish("ledger_clean", states.where(~F.col("undecided")).select("row.*"), TRADES)
    undecided = book.trades().limit(0)
    if seen.get["undecided"]:
        tickets = newest_states(book.trades()).where("undecided").select("ticket")
        undecided = book.trades().join(tickets, "ticket", "left_semi")
    store.publish("ledger_undecided", undecided, TRADES)
    return clean
