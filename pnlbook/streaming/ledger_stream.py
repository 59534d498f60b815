"""Per-login ledger state maintained by Structured Streaming.

The ledger arrives as Parquet files in any order and batch split. A streaming
aggregation keeps, per login, the same aggregates the batch reports compute (the
live P&L parts and the nine balance components), in Spark's checkpointed state
store. Each micro-batch's changed logins are written to ``batch_id=N`` of the sink
with a dynamic partition overwrite, so a replayed batch rewrites the same files:
after a stop the query restarts from its checkpoint and counts no row twice or
never. Readers take each login's newest row; the dimension joins happen there, so
account and rate changes apply at once.

The live P&L parts depend on the business day's cutoffs, which are fixed when the
stream starts: start each business day's stream with its own state and checkpoint
folders. The account components do not depend on the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pnlbook.functions import rules as R
from pnlbook.plans.accounts import account_pnl, balance_measures
from pnlbook.plans.live import ledger_measures, live_pnl
from pnlbook.sources.book import Book
from pnlbook.sources.schemas import TRADES


def ledger_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The ledger as a stream of Parquet files, read with its declared schema."""
    reader = spark.readStream.schema(TRADES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def login_state_measures(book: Book) -> dict:
    return {**ledger_measures(book), **balance_measures()}


def start_login_state(book: Book, stream: DataFrame, sink_dir: str, checkpoint_dir: str,
                      available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the streaming aggregation of ``stream`` into per-login state at ``sink_dir``."""
    measures = login_state_measures(book)
    state = (stream.where(F.col("cmd").isin(*R.PNL_CMDS))
             .groupBy("login").agg(*[m.alias(n) for n, m in measures.items()]))

    def write_batch(changed: DataFrame, batch_id: int) -> None:
        (changed.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(sink_dir))

    # An empty compaction folder from the start, so readers never probe a missing path.
    book.spark.createDataFrame([], _compaction_schema(book.spark, book)).write.mode("append").parquet(
        f"{sink_dir}/_compacted")
    writer = (state.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def _latest(rows: DataFrame, names: list[str]) -> DataFrame:
    latest = rows.groupBy("login").agg(F.max_by(F.struct(*names), "batch_id").alias("s"))
    return latest.select("login", *[F.col("s")[n].alias(n) for n in names])


def _compaction_schema(spark: SparkSession, book: Book) -> T.StructType:
    """Schema of a compaction: the per-login state columns and the last batch covered."""
    empty = spark.createDataFrame([], TRADES).groupBy("login").agg(
        *[m.alias(n) for n, m in login_state_measures(book).items()])
    return T.StructType(empty.schema.fields + [T.StructField("upto", T.LongType())])


def _compactions(spark: SparkSession, sink_dir: str, book: Book) -> tuple[int | None, DataFrame | None]:
    names = list(login_state_measures(book))
    compacted = spark.read.schema(_compaction_schema(spark, book)).parquet(f"{sink_dir}/_compacted")
    upto = compacted.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, None
    rows = compacted.where(F.col("upto") == upto).select("login", *names, F.lit(upto).alias("batch_id"))
    return int(upto), rows


def _batches(spark: SparkSession, sink_dir: str, book: Book) -> DataFrame:
    """The written batches, read with their declared schema, so that none at all is an empty state."""
    columns = [f for f in _compaction_schema(spark, book).fields if f.name != "upto"]
    return spark.read.schema(T.StructType([*columns, T.StructField("batch_id", T.LongType())])).parquet(sink_dir)


def read_login_state(spark: SparkSession, sink_dir: str, book: Book) -> DataFrame:
    """Each login's newest aggregates: the latest compaction plus the batches after it."""
    names = list(login_state_measures(book))
    upto, compacted = _compactions(spark, sink_dir, book)
    batches = _batches(spark, sink_dir, book)
    if upto is not None:
        batches = compacted.unionByName(batches.where(F.col("batch_id") > upto).select(*compacted.columns))
    return _latest(batches, names)


def compact_login_state(spark: SparkSession, sink_dir: str, book: Book) -> int:
    """Write each login's newest aggregates as one compacted copy; return the last batch it covers.

    Readers then merge the compaction with the later batches only, so reading stays
    proportional to the accounts, not to the number of micro-batches. Batches are
    left in place (the running stream may still replay its last one).
    """
    names = list(login_state_measures(book))
    batches = _batches(spark, sink_dir, book)
    last = batches.agg(F.max("batch_id")).first()[0]
    if last is None:
        return -1
    upto, compacted = _compactions(spark, sink_dir, book)
    rows = batches.where(F.col("batch_id") <= last)
    if upto is not None:
        rows = compacted.unionByName(rows.where(F.col("batch_id") > upto).select(*compacted.columns))
    (_latest(rows, names).withColumn("upto", F.lit(int(last)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("upto").parquet(f"{sink_dir}/_compacted"))
    return int(last)


def live_pnl_from_state(book: Book, sink_dir: str) -> DataFrame:
    """The live P&L over everything the stream has delivered so far."""
    return live_pnl(book, read_login_state(book.spark, sink_dir, book))


def account_pnl_from_state(book: Book, sink_dir: str) -> DataFrame:
    """The account view over everything the stream has delivered so far."""
    return account_pnl(book, read_login_state(book.spark, sink_dir, book))
