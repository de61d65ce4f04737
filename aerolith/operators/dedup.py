"""Deterministic deduplication: keep the first row per key under an explicit order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per ``keys``: the first under ``order`` (``dropDuplicates`` picks any row).

    ``row_number() == 1`` lets Spark insert a group limit before the shuffle, so repeated
    keys are thinned map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
