"""Insert-only writes to growing tables, reading only that part of them that can hold a repeat.

A write may be repeated after a failure at any point: what the first attempt stored is found
again, and only the rest is added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolith.plans.aqi import POSITION

# Stored ids keep their bucket, so this number must not change for a table in use.
ID_BUCKETS = 64
STORED_ID = "event_id string, bucket int"
# Random ids and raw JSON take about half the space of the default codec.
CODEC = "zstd"


def table_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:  # a table that has not been written yet reads as empty
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            # Known to be empty when planned, so that a join with it moves no row.
            return spark.createDataFrame([], schema).where("false")
        raise


def add_messages(rows: DataFrame, path: str) -> None:
    """Appends the rows whose position in the topic is not stored yet, one for each position.

    Stored rows are only read within the rows' range of offsets.
    """
    span = rows.agg(F.min("offset"), F.max("offset")).first()
    if span[0] is None:
        return
    near = table_or_empty(rows.sparkSession, path, rows.schema).where(F.col("offset").between(*span))
    new = rows.dropDuplicates(POSITION).join(near.select(*POSITION), POSITION, "left_anti")
    new.write.mode("append").parquet(path, compression=CODEC)


def with_bucket(rows: DataFrame) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.xxhash64("event_id"), F.lit(ID_BUCKETS)).cast("int"))


def new_events(rows: DataFrame, buckets: list[int], ids_path: str) -> DataFrame:
    """Rows (with their bucket) whose event id is not stored, of which only ``buckets`` are read."""
    stored = table_or_empty(rows.sparkSession, ids_path, STORED_ID).where(F.col("bucket").isin(buckets))
    # Rows already dealt by event id stay where they are.
    return rows.join(stored.select("event_id"), "event_id", "left_anti")


def add_events(rows: DataFrame, path: str, ids_path: str) -> None:
    """Appends the events whose id was never stored; ``rows`` holds each id once.

    Events are written before their ids. If a failure parts the two, the repeated write finds
    the events in the table itself, where they have the same event time: only that stretch of
    time is read.
    """
    bucketed = with_bucket(rows).persist()
    touched = bucketed.agg(F.collect_set("bucket"), F.min("timestamp_utc"), F.max("timestamp_utc")).first()
    if touched[0]:
        # Both writes work this out from the same stored files, as they were before either.
        new = new_events(bucketed, touched[0], ids_path)
        times = F.col("timestamp_utc").between(F.lit(touched[1]), F.lit(touched[2]))
        near = table_or_empty(rows.sparkSession, path, rows.schema).where(times).select("event_id")
        new.join(near, "event_id", "left_anti").select(*rows.columns).write.mode("append").parquet(path, compression=CODEC)
        # One file for each bucket.
        ids = new.select("event_id", "bucket").repartition("bucket")
        ids.write.mode("append").partitionBy("bucket").parquet(ids_path, compression=CODEC)
    bucketed.unpersist()
