"""Dense surrogate ids for new rows without a global sort.

Rows are hash-partitioned into a fixed number of partitions. The per-partition counts
(one small row per partition) give each partition an offset, and a row's id is the
offset plus its index inside the partition (rows sorted by key). Counts are deterministic
for a deterministic input, so ids are unique, and the same input gets the same ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assign_ids(
    df: DataFrame, keys: Sequence[str], start: int, id_col: str, num_partitions: int
) -> DataFrame:
    """Add ``id_col`` = start, start + 1, ... (dense and unique) to every row."""
    # Sorting inside each partition makes the ids repeatable for the same input.
    parts = df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    counts = parts.groupBy(F.spark_partition_id().alias("pid")).count().collect()
    by_pid = {r["pid"]: r["count"] for r in counts}
    offsets, running = [], start
    for pid in range(num_partitions):
        offsets.append(running)
        running += by_pid.get(pid, 0)
    pid = F.spark_partition_id()
    index = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    base = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), pid + 1)
    return parts.withColumn(id_col, base + index)
