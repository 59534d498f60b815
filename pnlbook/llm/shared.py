"""Cutting lineage in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pnlbook.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the folder of ``spark.checkpoint.dir``.

    Later jobs read the copy, also after an executor was lost.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()
