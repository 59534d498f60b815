"""The snapshot store: dated report histories as partitioned Parquet catalog tables.

Each history is a catalog table over ``{root}/{name}`` partitioned by
``effective_date``. Writing a date is an ``INSERT OVERWRITE ... PARTITION`` with a
static date, so a rerun replaces that date (an empty result clears it) and leaves the
other dates untouched. Rows that break the table's limits go to
``{name}_quarantine`` with their reason instead. Columns are always written by name.

What is complete is recorded in small append-only logs beside the tables: the nights
written, the histories imported and the versions published. A job that stops leaves no
such record, so the next run does that step again and readers never rely on it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pnlbook.operators.checks import violation_reason
from pnlbook.sources.schemas import HistoryTable

QUARANTINE = T.StructType([
    T.StructField("reason", T.StringType()),
    T.StructField("row_json", T.StringType()),
    T.StructField("effective_date", T.DateType()),
])

RUN_LOG = T.StructType([
    T.StructField("row_count", T.LongType()),
    T.StructField("quarantined", T.LongType()),
    T.StructField("job", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("effective_date", T.DateType()),
    T.StructField("table_name", T.StringType()),
])
IMPORTED = T.StructType([
    T.StructField("fingerprint", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("effective_date", T.DateType()),
    T.StructField("table_name", T.StringType()),
])
PUBLISHED = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("table_name", T.StringType()),
])


def _ddl(schema: T.StructType, partition_cols: tuple[str, ...]) -> str:
    data = [f for f in schema.fields if f.name not in partition_cols]
    parts = [schema[c] for c in partition_cols]
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data + parts)


class SnapshotStore:
    """Report histories under ``root``, registered in the session catalog."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = "pnl_" + hashlib.sha1(self.root.encode()).hexdigest()[:10]
        self._registered: set[str] = set()
        self._staged: list[str] = []

    def table_name(self, name: str) -> str:
        return f"{self.prefix}_{name}"

    def _create(self, name: str, schema: T.StructType, partition_cols: tuple[str, ...]) -> str:
        full = self.table_name(name)
        # Inserts into the table replace only the partitions they name (static), and an
        # empty insert clears them, whatever overwrite mode the session runs with.
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {full} ({_ddl(schema, partition_cols)}) USING parquet "
            f"OPTIONS ('partitionOverwriteMode' = 'static') "
            f"PARTITIONED BY ({', '.join(partition_cols)}) LOCATION '{self.root}/{name}'")
        if full not in self._registered:
            # A store written by an earlier session: register the dates already on disk.
            path, files = self._path(f"{self.root}/{name}")
            if files.exists(path):
                self.spark.sql(f"ALTER TABLE {full} RECOVER PARTITIONS")
            self._registered.add(full)
        return full

    def _insert_dynamic(self, df: DataFrame, name: str) -> None:
        """Replace exactly the dates present in ``df`` (columns in table order, date last).

        Written to the table's folder with a dynamic partition overwrite (a write
        option, so the session's settings are untouched), then registered.
        """
        full = self.table_name(name)
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("effective_date").parquet(f"{self.root}/{name}"))
        self.spark.sql(f"ALTER TABLE {full} RECOVER PARTITIONS")
        self.spark.catalog.refreshTable(full)

    def ensure(self, table: HistoryTable) -> str:
        """Create the history table if needed; returns its catalog name."""
        return self._create(table.name, table.schema, ("effective_date",))

    def _path(self, location: str) -> tuple:
        """``location`` as a Hadoop path, and the file system it lies in."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(location)
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _log(self, folder: str, schema: T.StructType) -> DataFrame:
        """One of the store's logs; empty while nothing was recorded."""
        path, files = self._path(f"{self.root}/{folder}")
        if not files.exists(path):
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{folder}")

    def import_history(self, table: HistoryTable, rows: DataFrame) -> None:
        """Bring the store's copy of an existing history up to date, night by night.

        A night's fingerprint (its number of rows and the sum of their hashes) tells whether it
        was imported as it is now. New and changed nights are copied, and those that the history
        lost are cleared; nights that the store's own jobs wrote are left alone. Fingerprints
        are recorded once their nights are written, so a stop midway loses none.
        """
        full = self.ensure(table)
        # NULLs leave a hash as it is, so where they stand is hashed too.
        hashes = F.sum(F.xxhash64(*table.columns, *[F.col(c).isNull() for c in table.columns]).cast("decimal(38,0)"))
        now = rows.groupBy("effective_date").agg(F.concat_ws("/", F.count("*"), hashes).alias("now"))
        before = self._log("_imported_nights", IMPORTED).where(F.col("table_name") == table.name).groupBy("effective_date").agg(
            F.max_by("fingerprint", "logged_at").alias("before"))
        own = self._log("_run_log", RUN_LOG).where(F.col("table_name") == table.name).select("effective_date").distinct()
        # At most one row for each calendar day.
        changed = (now.join(before, "effective_date", "full").join(own, "effective_date", "left_anti")
                   .where(~F.coalesce("now", F.lit("")).eqNullSafe(F.coalesce("before", F.lit("")))).collect())
        if not changed:
            return
        nights = [r["effective_date"] for r in changed if r["now"]]
        columns = [c for c in table.columns if c != "effective_date"]
        if nights:
            self._insert_dynamic(rows.where(F.col("effective_date").isin(nights)).select(*columns, "effective_date"), table.name)
        for lost in [r["effective_date"] for r in changed if not r["now"]]:
            self._overwrite_date(full, columns, rows.limit(0), lost)
        logged = dt.datetime.now(dt.timezone.utc)
        entries = [(r["now"] or "", logged, r["effective_date"], table.name) for r in changed]
        (self.spark.createDataFrame(entries, IMPORTED).coalesce(1).write.mode("append")
         .partitionBy("effective_date", "table_name").parquet(f"{self.root}/_imported_nights"))

    def _record(self, folder: str, name: str, version: str) -> None:
        (self.spark.range(0, 1, 1, 1).select(F.lit(version).alias("version"))
         .write.mode("append").parquet(f"{self.root}/{folder}/table_name={name}"))

    def read(self, table: HistoryTable) -> DataFrame:
        """The stored history with the declared column order."""
        return self.spark.table(self.table_name(table.name)).select(*table.columns)

    def _overwrite_date(self, full: str, columns: list[str], df: DataFrame, date: dt.date,
                        extra_static: dict[str, str] | None = None) -> None:
        view = f"_pnl_stage_{uuid.uuid4().hex}"
        df.createOrReplaceTempView(view)
        spec = ", ".join([f"effective_date = DATE'{date.isoformat()}'"]
                         + [f"{k} = '{v}'" for k, v in (extra_static or {}).items()])
        cols = ", ".join(f"`{c}`" for c in columns)
        try:
            self.spark.sql(f"INSERT OVERWRITE TABLE {full} PARTITION ({spec}) SELECT {cols} FROM {view}")
        finally:
            self.spark.catalog.dropTempView(view)

    @staticmethod
    def _checked(table: HistoryTable, rows: DataFrame) -> DataFrame:
        """Rows with ``_reason``: the first broken limit, or a repeated key, else NULL."""
        checked = rows.select(*table.columns).withColumn("_reason", violation_reason(table))
        if table.key:
            w = Window.partitionBy(*table.key)
            checked = checked.withColumn("_reason", F.coalesce(
                F.col("_reason"), F.when(F.count("*").over(w) > 1, F.lit("duplicate_key"))))
        return checked

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` once under the store's staging folder and read it back.

        A written table on shared storage cuts the lineage: later steps read it
        instead of recomputing it, and a lost executor costs a re-read.
        """
        path = f"{self.root}/_staging/{name}/{uuid.uuid4().hex}"
        self._staged.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_staged(self) -> None:
        """Delete the copies that this object staged; call it when no result reads them any more."""
        for staged in self._staged:
            path, files = self._path(staged)
            files.delete(path, True)
        self._staged = []

    def _has_partition(self, full: str, date: dt.date) -> bool:
        spec = f"effective_date = DATE'{date.isoformat()}'"
        return len(self.spark.sql(f"SHOW PARTITIONS {full} PARTITION ({spec})").collect()) > 0

    def replace_date(self, table: HistoryTable, rows: DataFrame, date: dt.date) -> tuple[int, int]:
        """Write ``rows`` as the ``date`` partition; rows breaking the limits are quarantined.

        Both counts are observed while the history partition is written. The
        quarantine partition is written when there are rejected rows or an earlier
        run left some for the date, so a clean night costs one job. ``rows`` should be
        cheap to recompute (built from a staged table) since a second job may read it.
        Returns (rows written, rows quarantined).
        """
        full = self.ensure(table)
        data_cols = [c for c in table.columns if c != "effective_date"]
        counts = Observation()
        checked = self._checked(table, rows).observe(
            counts, F.count(F.when(F.col("_reason").isNull(), 1)).alias("ok"), F.count("_reason").alias("bad"))
        good = checked.where(F.col("_reason").isNull())
        if table.sort:
            good = good.sortWithinPartitions(*table.sort)
        self._overwrite_date(full, data_cols, good, date)
        ok, bad_count = int(counts.get["ok"]), int(counts.get["bad"])
        if not (table.not_null or table.max_length or table.key):
            return ok, bad_count
        q_full = self._create(f"{table.name}_quarantine", QUARANTINE, ("effective_date",))
        if bad_count > 0 or self._has_partition(q_full, date):
            bad = self._checked(table, rows).where(F.col("_reason").isNotNull()).select(
                F.col("_reason").alias("reason"), F.to_json(F.struct(*table.columns)).alias("row_json"))
            self._overwrite_date(q_full, ["reason", "row_json"], bad, date)
        return ok, bad_count

    def _log_night(self, name: str, date: dt.date, counts: tuple[int | None, int | None], job: str) -> None:
        values = (*counts, job, dt.datetime.now(dt.timezone.utc))
        entry = self.spark.range(0, 1, 1, 1).select(
            *[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(values, RUN_LOG.fields)])
        entry.write.mode("append").parquet(
            f"{self.root}/_run_log/effective_date={date.isoformat()}/table_name={name}")

    def log_started(self, table_names: list[str], date: dt.date, job: str) -> None:
        """Record that ``job`` is about to rewrite ``date``: older entries no longer count as finished."""
        for name in table_names:
            self._log_night(name, date, (None, None), job)

    def log_finished(self, table_name: str, date: dt.date, row_count: int, quarantined: int, job: str) -> None:
        """Record that ``table_name`` was written for ``date``."""
        self._log_night(table_name, date, (row_count, quarantined), job)

    def finished(self) -> DataFrame:
        """Nights whose newest log entry says finished: effective_date, table_name, row_count, quarantined, job."""
        newest = self._log("_run_log", RUN_LOG).groupBy("effective_date", "table_name").agg(
            F.max(F.struct("logged_at", "row_count", "quarantined", "job")).alias("last"))
        return (newest.where(F.col("last.row_count").isNotNull())
                .select("effective_date", "table_name", "last.row_count", "last.quarantined", "last.job"))

    def nights(self, table: HistoryTable) -> set[dt.date]:
        """The dates with stored rows (at most one per calendar day)."""
        self.ensure(table)
        return {r[0] for r in self.read(table).select("effective_date").distinct().collect()}

    def publish(self, name: str, df: DataFrame, schema: T.StructType, sort: list | None = None) -> DataFrame:
        """Replace a whole table in one step: write a new version, then switch to it.

        Each call writes ``{root}/{name}/version=...``, records it as published, then
        points the catalog table at it with ``ALTER TABLE ... SET LOCATION``, a single
        catalog update. Readers of the table see the old or the
        new version, never a partly written one, and the run never overwrites what
        it reads. Older versions stay for readers still on them.
        """
        version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        path = f"{self.root}/{name}/version={version}"
        out = df.select(*schema.fieldNames())
        if sort:
            out = out.sortWithinPartitions(*sort)
        out.write.parquet(path)
        self._record("_published", name, version)
        full = self.table_name(name)
        if self.spark.catalog.tableExists(full):
            self.spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(full)
        else:
            self.spark.sql(f"CREATE TABLE {full} ({_ddl(schema, ())}) USING parquet LOCATION '{path}'")
        return self.current(name, schema)

    def current(self, name: str, schema: T.StructType) -> DataFrame:
        """The published table: the catalog's current version, or else the newest recorded one."""
        full = self.table_name(name)
        if self.spark.catalog.tableExists(full):
            return self.spark.table(full).select(*schema.fieldNames())
        latest = (self._log("_published", PUBLISHED).where(F.col("table_name") == name)
                  .agg(F.max("version")).first()[0])
        if latest is None:
            raise LookupError(f"{name!r} was never published in {self.root}")
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/version={latest}")
