"""Data-quality checks that return violation tables; only small summaries reach the driver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "count") -> DataFrame:
    """Keys seen more than once, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def null_counts(df: DataFrame, cols: Sequence[str], prefix: str = "null_") -> list:
    """``sum`` of NULL flags per column (NULL on an empty input, as SQL ``SUM`` gives)."""
    return [
        F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("long").alias(f"{prefix}{c}")
        for c in cols
    ]


def fail_if_rows(df: DataFrame, message: str, limit: int = 20) -> None:
    """Raise with a few example rows when ``df`` is not empty."""
    sample = df.take(limit)
    if sample:
        raise ValueError(f"{message}: {[r.asDict() for r in sample]}")
