"""The book of open positions, kept current from the stream of trade states.

The stream keeps each ticket's newest state in Spark's checkpointed state store, closed
tickets too: a state that arrives after a newer one then changes nothing. Every
micro-batch writes its changed tickets to a folder of its own, which a replay overwrites,
so a restart from the checkpoint loses and repeats nothing. Accounts and rates join when
the positions are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pnlbook.functions import rules as R
from pnlbook.operators.enrich import dimension_side, reportable_accounts, with_rate
from pnlbook.sources.book import Book
from pnlbook.sources.schemas import TRADE_CHANGES

# Ordered so that the greatest state is the newest: by start, then by log number.
STATE = ["valid_from", "change_id", "login", "cmd", "symbol", "closing_time", "profit", "commission", "storage"]
WRITTEN = T.StructType([T.StructField("ticket", T.LongType()),
                        T.StructField("newest", T.StructType([TRADE_CHANGES[c] for c in STATE]))])


def change_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log of trade states as a stream of Parquet files, read with its declared schema."""
    reader = spark.readStream.schema(TRADE_CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start(changes: DataFrame, sink: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Keep each ticket's newest state at ``sink``: once through what has arrived, or every ``processing_time``."""
    def write_batch(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    # An empty batch before the first, so that readers find the folder.
    changes.sparkSession.createDataFrame([], WRITTEN).write.mode("overwrite").parquet(f"{sink}/batch_id=-1")
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    newest = changes.groupBy("ticket").agg(F.max(F.struct(*STATE)).alias("newest"))
    return (newest.writeStream.outputMode("update").foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def positions(book: Book, sink: str) -> DataFrame:
    """Open market positions of reportable accounts, with their net amount and its EUR value at live rates."""
    written = book.spark.read.schema(WRITTEN).parquet(sink)
    newest = written.groupBy("ticket").agg(F.max("newest").alias("newest")).select("ticket", "newest.*")
    accounts = with_rate(reportable_accounts(book).select("login", "currency"), book.live_rates())
    opened = newest.where(R.is_market() & R.is_open()).join(dimension_side(book, accounts), "login")
    return opened.select("ticket", "login", "symbol", "currency", "valid_from",
                         R.net_amount().cast("decimal(20,4)").alias("net"),
                         R.to_eur(R.net_amount()).alias("net_eur"))
