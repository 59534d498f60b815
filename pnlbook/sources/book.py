"""The book: the set of input tables one reporting run reads.

Tables are read lazily with their declared schemas. The fixed-size dimension tables
(groups, instruments, both rate tables) are broadcast only after their row count has
been checked against ``ReportSettings.broadcast_max_rows``; beyond it they join by
shuffle. The dimensions that grow with the business (users, account mappings) get
the same check, so a small book broadcasts them and a large one shuffles; the
histories and the ledger are never broadcast.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pnlbook.settings import ReportSettings
from pnlbook.sources.schemas import INPUT_SCHEMAS

# Tables small by nature: broadcast candidates, subject to the row-count check.
SMALL_TABLES = ("account_groups", "instruments", "live_rates", "fx_rates")
# Tables that grow with the business: broadcast only while their counted rows are
# within the limit, else joined by shuffle.
GROWING_DIMENSIONS = ("users", "account_mappings")
COUNTED = SMALL_TABLES + GROWING_DIMENSIONS


def business_date(spark: SparkSession) -> dt.date:
    """The session setting ``pnlbook.as_of``, else the environment variable PNLBOOK_AS_OF, else today."""
    stated = spark.conf.get("pnlbook.as_of", None) or os.environ.get("PNLBOOK_AS_OF")
    return dt.date.fromisoformat(stated) if stated else dt.date.today()


class Book:
    """Input tables of one run, read from ``{root}/{name}.parquet`` or from ``tables``.

    ``tables`` maps a table name to a ready DataFrame (a catalog table, a test
    fixture or a filtered view); names missing there are read from ``root``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 settings: ReportSettings | None = None,
                 tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.settings = settings or ReportSettings()
        self._tables = dict(tables or {})
        self._small_counts: dict[str, int] | None = None

    @classmethod
    def open(cls, spark: SparkSession, root: str, settings: ReportSettings | None = None) -> "Book":
        """Open the book at ``root``; without ``settings`` for the date of :func:`business_date`."""
        return cls(spark, root, settings or ReportSettings(as_of=business_date(spark)))

    @classmethod
    def from_catalog(cls, spark: SparkSession, tables: dict[str, str],
                     settings: ReportSettings | None = None, root: str | None = None) -> "Book":
        """A book whose tables are catalog tables, e.g. ``{"trades": "broker.trades"}``.

        Each table is read with ``spark.table`` and cast to its declared schema by name,
        so tables may live in different databases. Names left out are read from
        ``root`` when given.
        """
        frames = {}
        for name, ident in tables.items():
            schema = INPUT_SCHEMAS[name]
            frames[name] = spark.table(ident).select(
                *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        return cls(spark, root, settings or ReportSettings(as_of=business_date(spark)), frames)

    def _row_counts(self) -> dict[str, int]:
        """Row counts of the counted dimensions.

        They are observed while a no-op sink reads the tables, so the pass is a single
        stage with no shuffle.
        """
        if self._small_counts is None:
            union = reduce(DataFrame.unionByName, [self.table(n).select(F.lit(n).alias("name")) for n in COUNTED])
            obs = Observation()
            union = union.observe(obs, *[F.count(F.when(F.col("name") == n, 1)).alias(n) for n in COUNTED])
            union.write.format("noop").mode("overwrite").save()
            self._small_counts = {n: int(obs.get[n]) for n in COUNTED}
        return self._small_counts

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"table {name!r} was not supplied and the book has no root folder")
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name in self._tables:
            return self._tables[name]
        df = self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))
        self._tables[name] = df
        return df

    def with_table(self, name: str, df: DataFrame) -> "Book":
        """A copy of the book in which ``name`` is replaced by ``df``."""
        tables = dict(self._tables)
        tables[name] = df
        book = Book(self.spark, self.root, self.settings, tables)
        if name not in COUNTED:
            book._small_counts = self._small_counts
        return book

    def at(self, as_of: dt.date) -> "Book":
        """The same tables for another business date."""
        book = Book(self.spark, self.root, replace(self.settings, as_of=as_of), self._tables)
        book._small_counts = self._small_counts
        return book

    def supplies(self, name: str) -> bool:
        """Whether ``name`` was handed over as a DataFrame (or already read from the folder)."""
        return name in self._tables

    def fits_broadcast(self, name: str) -> bool:
        """Whether the counted rows of a dimension are within the broadcast limit."""
        return name in COUNTED and self._row_counts()[name] <= self.settings.broadcast_max_rows

    def small(self, name: str) -> DataFrame:
        """A dimension table, broadcast when its checked row count allows it."""
        df = self.table(name)
        return F.broadcast(df) if self.fits_broadcast(name) else df

    # Shorthands for the ledger and dimensions.
    def trades(self) -> DataFrame:
        return self.table("trades")

    def users(self) -> DataFrame:
        return self.table("users")

    def groups(self) -> DataFrame:
        return self.small("account_groups")

    def instruments(self) -> DataFrame:
        return self.small("instruments")

    def live_rates(self) -> DataFrame:
        return self.small("live_rates")

    def fx_rates(self) -> DataFrame:
        return self.small("fx_rates")

    def mappings(self) -> DataFrame:
        return self.small("account_mappings")
