"""The live chart's curve, the broker's P&L at every full hour, kept by streams that run on from day to day.

Two streams feed it: the log of trade states and the ledger's cash entries. Neither knows business
days, so nothing restarts at the daily cutoff. The first keeps every ticket's states in Spark's
checkpointed state store and writes those of changed tickets; the second writes the sums that each
micro-batch adds per account and hour. A replayed micro-batch overwrites its own folder, so after a
stop no row counts twice or never.

When the curve is read, each state adds its amount at the first hour that sees it and takes it off at
the first that doesn't. A running sum over a business day's hours gives the curve, and a change that
arrives late thereby corrects all hours that it concerns. Accounts and rates join then too.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pnlbook.functions import rules as R
from pnlbook.operators.enrich import per_account, with_accounts, with_rate
from pnlbook.plans.past_ledger import DAY, moment_of, state_history
from pnlbook.sources.book import Book
from pnlbook.sources.schemas import TRADE_CHANGES

HOUR = 3600
STATES = T.StructType([TRADE_CHANGES["ticket"], T.StructField("states", T.ArrayType(
    T.StructType([f for f in TRADE_CHANGES.fields if f.name != "ticket"]))), T.StructField("batch_id", T.LongType())])
BOOKED = T.StructType([T.StructField("login", T.LongType()), T.StructField("day", T.IntegerType()),
                       T.StructField("hour", T.LongType()), T.StructField("balance", T.DecimalType(38, 4))])
PARTS = ("opened", "closed", "balance")


def _start(rows: DataFrame, mode: str, sink: str, checkpoint: str, schema: T.StructType, processing_time: str | None,
           batch: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> StreamingQuery:
    def write_batch(changed: DataFrame, batch_id: int) -> None:
        batch(changed).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    # An empty batch before the first, so that readers find the folder.
    columns = T.StructType([f for f in schema.fields if f.name != "batch_id"])
    rows.sparkSession.createDataFrame([], columns).write.mode("overwrite").parquet(f"{sink}/batch_id=-1")
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return (rows.writeStream.outputMode(mode).foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def start_states(changes: DataFrame, folder: str, processing_time: str | None = None) -> StreamingQuery:
    """Keep the states of every ticket under ``folder``: once through what has arrived, or every ``processing_time``."""
    fields = [f.name for f in TRADE_CHANGES.fields if f.name != "ticket"]
    states = changes.groupBy("ticket").agg(F.collect_set(F.struct(*fields)).alias("states"))
    return _start(states, "update", f"{folder}/states", f"{folder}/states-progress", STATES, processing_time)


def _business_day(at: str, cutoff: int):
    """The day whose hours see what happens at ``at``: its cutoff itself still ends the day before."""
    return F.floor((F.col(at) - cutoff - 1) / DAY).cast("int")


def _first_hour(at: str):
    return (F.ceil(F.col(at) / HOUR) * HOUR).cast("long")


def start_cash(trades: DataFrame, folder: str, cutoff: int, processing_time: str | None = None) -> StreamingQuery:
    """Keep the cash entries that count as P&L under ``folder``, summed per account and hour of booking."""
    booked = trades.where(F.col("cmd").isin(*R.CASH_CMDS) & R.live_note_match()).select(
        "login", _business_day("modified_time", cutoff).alias("day"), _first_hour("modified_time").alias("hour"), "profit", "closing_time")
    counted = booked.where(F.col("closing_time") > F.col("day").cast("long") * DAY)

    def summed(batch: DataFrame) -> DataFrame:
        return batch.groupBy("login", "day", "hour").agg(F.sum("profit").cast("decimal(38,4)").alias("balance"))

    return _start(counted, "append", f"{folder}/cash", f"{folder}/cash-progress", BOOKED, processing_time, summed)


def _trade_steps(changes: DataFrame, cutoff: int) -> DataFrame:
    """What open and closed trades add to the hours of a business day: ``login``, ``day``, ``hour``, ``opened``, ``closed``."""
    states = state_history(changes).where(R.is_market()).withColumn("net", R.net_amount())
    # A trade closed today counts from when its closed state began, as long as that state holds.
    states = states.withColumn("since", F.greatest("valid_from", "closing_time"))
    states = states.where(F.col("valid_to").isNull() | (F.col("since") < F.col("valid_to")))
    ends = F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("step")), F.struct(F.col("valid_to").alias("at"), F.lit(-1).alias("step")))
    steps = states.select("login", "closing_time", "net", F.inline(ends)).where(F.col("at").isNotNull())
    steps = steps.withColumn("day", _business_day("at", cutoff)).withColumn("hour", _first_hour("at")).withColumn("amount", F.col("step") * F.col("net"))
    today = R.is_closed() & (F.col("day") == _business_day("closing_time", cutoff))
    return steps.where(R.is_open() | today).select(
        "login", "day", "hour", F.when(R.is_open(), F.col("amount")).alias("opened"), F.when(today, F.col("amount")).alias("closed"))


def curve(book: Book, folder: str, first: dt.date, last_hour: int = 20) -> DataFrame:
    """The chart from the first hour after the cutoff of ``first`` to ``last_hour`` of the business date.

    ``chart_time`` is the hour in epoch seconds. The parts are EUR amounts at live rates, balance
    entries in their own currency, all since the business day began.
    """
    cutoff = book.settings.cutoff_hours * HOUR
    written = book.spark.read.schema(STATES).parquet(f"{folder}/states")
    newest = written.groupBy("ticket").agg(F.max_by("states", "batch_id").alias("states"))
    steps = _trade_steps(newest.select("ticket", F.inline("states")), cutoff)
    cash = book.spark.read.schema(BOOKED).parquet(f"{folder}/cash")
    begin, end = moment_of(first, cutoff), moment_of(book.settings.as_of, last_hour * HOUR)
    rows = steps.unionByName(cash.drop("batch_id"), allowMissingColumns=True).where((F.col("hour") > begin) & (F.col("hour") <= end))
    summed = with_accounts(per_account(rows, {part: F.sum(part) for part in PARTS}, keys=("day", "hour")), book)
    summed = with_rate(summed.groupBy("hour", "currency").agg(*[F.sum(part).alias(part) for part in PARTS]), book.live_rates())
    hourly = summed.groupBy("hour").agg(F.sum(R.to_eur("opened")).alias("opened"), F.sum(R.to_eur("closed")).alias("closed"),
                                        F.sum("balance").cast("double").alias("balance"))
    hours = book.spark.range(begin + HOUR, end + 1, HOUR).select(F.col("id").alias("hour"))
    hours = hours.join(hourly, "hour", "left").withColumn("day", _business_day("hour", cutoff))
    so_far = Window.partitionBy("day").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = [F.coalesce(F.sum(part).over(so_far), F.lit(0.0)) for part in PARTS]
    return hours.select(F.col("hour").alias("chart_time"), parts[0].alias("open_change"), parts[1].alias("closed_pnl"), parts[2].alias("balance_pnl")
                        ).withColumn("live_pnl_eur", 0 - (F.col("open_change") + F.col("closed_pnl") + F.col("balance_pnl")))
