"""Checks of report rows against the limits of the history tables before writing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlbook.sources.schemas import HistoryTable


def violation_reason(table: HistoryTable):
    """First broken limit of a row as text (``not_null:col`` or ``max_length:col``), else NULL."""
    expr = None
    for c in table.not_null:
        cond = F.col(c).isNull()
        expr = F.when(cond, F.lit(f"not_null:{c}")) if expr is None else expr.when(cond, F.lit(f"not_null:{c}"))
    for c, limit in table.max_length.items():
        cond = F.char_length(F.col(c)) > limit
        expr = F.when(cond, F.lit(f"max_length:{c}")) if expr is None else expr.when(cond, F.lit(f"max_length:{c}"))
    return expr if expr is not None else F.lit(None).cast("string")


def column_violations(df: DataFrame, table: HistoryTable) -> DataFrame:
    """One row per (table_name, column_name, rule) broken by at least one row of ``df``.

    All rules are counted in a single aggregation pass; length counts characters and
    a NULL never breaks a length limit.
    """
    rules = [(c, "not_null", F.col(c).isNull()) for c in table.not_null if c in df.columns]
    rules += [(c, "max_length", F.char_length(F.col(c)) > n) for c, n in table.max_length.items()]
    counts = df.agg(*[F.count(F.when(cond, 1)).alias(f"{c}|{rule}") for c, rule, cond in rules])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"),
                 F.col(f"`{c}|{rule}`").alias("violations"))
        for c, rule, _ in rules
    ])).alias("v")).select("v.*")
    return (stacked.where("violations > 0")
            .select(F.lit(table.name).alias("table_name"), "column_name", "rule", "violations"))


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values occurring in more than one row (NULL keys ignored), with their count."""
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return (df.where(not_null).groupBy(*keys).agg(F.count("*").alias("row_count"))
            .where("row_count > 1"))
