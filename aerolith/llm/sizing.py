"""How many partitions a shuffle of texts needs so that each fits in a task's memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partitions_for(texts: DataFrame, column: str, partition_bytes: int = 32 << 20, least: int | None = None) -> int:
    """As many partitions as the texts need at ``partition_bytes`` each, but no fewer than
    ``least``, by default the session's shuffle partitions."""
    total = texts.agg(F.sum(F.octet_length(F.col(column)).cast("long"))).first()[0] or 0
    if least is None:
        least = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-total // partition_bytes))


def encoding_partitions(texts: DataFrame, column: str) -> int:
    """Partitions for tokenizing: large ones, as each has to encode its distinct words anew."""
    return partitions_for(texts, column, 64 << 20, texts.sparkSession.sparkContext.defaultParallelism)


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores appended until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
