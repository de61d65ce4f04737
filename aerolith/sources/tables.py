"""Parquet tables by name under a root folder, and partition-aware writers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aerolith.session import ensure_utc


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet`` (a file or a folder of files)."""
    ensure_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], order: Sequence[str] = ()) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite).

    A partition becomes one file, sorted by ``order``, or several if it is large.
    """
    (
        df.hint("rebalance", *partition_by)
        .sortWithinPartitions(*partition_by, *order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_or_none(spark, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as err:
        # A missing table, or a created one that holds no rows yet, reads as absent.
        if any(m in str(err) for m in ("PATH_NOT_FOUND", "does not exist", "UNABLE_TO_INFER_SCHEMA")):
            return None
        raise


def _fingerprints(df: DataFrame, partition_by: Sequence[str], ignoring: Sequence[str]) -> DataFrame:
    """Per partition: row count and two order-free aggregates of row hashes."""
    from pyspark.sql import functions as F

    cols = [F.col(c) for c in df.columns if c not in partition_by and c not in ignoring]
    h = F.xxhash64(*cols)
    return df.groupBy(*partition_by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.pmod(h, F.lit(2147483647))).alias("s"),
        F.bit_xor(F.hash(*cols)).alias("x"),
    )


def write_changed_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], order: Sequence[str] = (), ignoring: Sequence[str] = ()
) -> int:
    """Rewrite only the partitions whose rows differ from what is stored; returns how many.

    Partitions absent from ``df`` are left alone. A second write of the same rows
    rewrites nothing; a difference in the columns ``ignoring`` alone is none.
    """
    from pyspark.sql import functions as F

    stored = read_or_none(df.sparkSession, path)
    if stored is None:
        overwrite_partitions(df, path, partition_by, order)
        written = read_or_none(df.sparkSession, path)
        return written.select(*partition_by).distinct().count() if written is not None else 0
    mine = _fingerprints(df, partition_by, ignoring)
    theirs = _fingerprints(stored.select(*df.columns), partition_by, ignoring)
    theirs = theirs.select(*partition_by, *[F.col(c).alias(f"o_{c}") for c in ("n", "s", "x")])
    joined = mine.join(theirs, list(partition_by), "left")
    changed = joined.where(
        ~(F.col("n").eqNullSafe(F.col("o_n")) & F.col("s").eqNullSafe(F.col("o_s")) & F.col("x").eqNullSafe(F.col("o_x")))
    ).select(*partition_by)
    # One small row per changed partition; the set is bounded by the partition count.
    changed = changed.select(*[F.col(c).alias(f"_p_{c}") for c in partition_by]).persist()
    n_changed = changed.count()
    if n_changed:
        cond = [F.col(c).eqNullSafe(F.col(f"_p_{c}")) for c in partition_by]
        rows = df.join(F.broadcast(changed), cond, "left_semi")
        overwrite_partitions(rows, path, partition_by, order)
    changed.unpersist()
    return n_changed


def upsert_table(rows: DataFrame, path: str, keys: Sequence[str]) -> int:
    """Updates the stored rows that ``rows`` names by ``keys`` and adds new ones; deletes nothing.

    The table is written again only if that changes it; returns whether it was (1 or 0).
    """
    from aerolith.operators.merge import type1_upsert
    from aerolith.session import materialize

    stored = read_or_none(rows.sparkSession, path)
    if stored is not None:
        if rows.exceptAll(stored.select(*rows.columns)).isEmpty():
            return 0
        rows = type1_upsert(stored.select(*rows.columns), rows, keys)
    # The new content is complete elsewhere before the table that it was read from goes.
    materialize(rows, "upsert").write.mode("overwrite").parquet(path)
    return 1
