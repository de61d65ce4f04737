"""Streaming snapshot job: each landed snapshot run is saved raw and as Silver, extends
the calendar and is upserted into the weather fact table.

Snapshot responses land as Parquet rows (run_ts, location_ids, payload). Every micro-batch
is handled by ``SnapshotBatch``: it stores the raw runs, their Silver rows and rejects by
run time, adds new dates to the date dimension, and upserts the rows into the fact table,
rewriting only the month partitions whose content changed. A run that arrives again changes
nothing, different runs of one time are kept side by side, and a run that arrives late changes
no fact of a newer one. The fact table is created (and an older one migrated) on first use, so
the job works whether or not the daily job ran before it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerolith.plans import weather_star
from aerolith.session import ensure_utc
from aerolith.sources.tables import overwrite_partitions, write_changed_partitions

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("run_ts", T.TimestampType()),
        T.StructField("location_ids", T.ArrayType(T.LongType())),
        T.StructField("payload", T.StringType()),
    ]
)


def run_key() -> Column:
    return F.date_format("run_ts", "yyyyMMdd'T'HHmmss.SSSSSS")


@dataclass(frozen=True)
class WeatherPaths:
    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as err:
        # A missing table, or a created one that holds no rows yet, reads as absent.
        if any(m in str(err) for m in ("PATH_NOT_FOUND", "does not exist", "UNABLE_TO_INFER_SCHEMA")):
            return None
        raise


class SnapshotBatch:
    """``foreachBatch`` handler; ``sites`` is the registry, ``seed_facts`` the fact table to
    start from when the job has not written one yet."""

    def __init__(self, paths: WeatherPaths, sites: DataFrame, seed_facts: DataFrame | None = None):
        self.paths = paths
        self.sites = sites
        self.seed_facts = seed_facts

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_utc(spark)
        if batch.isEmpty():
            return
        runs = self._land(batch)
        silver = weather_star.snapshot_silver(runs, self.sites).persist()
        try:
            overwrite_partitions(silver.withColumn("run", run_key()), self.paths.table("silver_snapshots"), ["run"])
            rejects = weather_star.snapshot_rejects(runs).withColumn("run", run_key())
            overwrite_partitions(rejects, self.paths.table("snapshot_rejects"), ["run"])
            self._extend_calendar(silver)
            self._upsert(self._newest(silver))
        finally:
            silver.unpersist()

    def _land(self, batch: DataFrame) -> DataFrame:
        """Stores the batch's runs; returns all stored runs of the same times."""
        path, columns = self.paths.table("bronze_snapshots"), SNAPSHOT_SCHEMA.fieldNames()
        runs = batch.select(*columns, run_key().alias("run"))
        times = runs.select("run").distinct()
        stored = _read(batch.sparkSession, path)
        if stored is not None:
            runs = runs.unionByName(stored.join(times, "run", "left_semi").select(*runs.columns))
        overwrite_partitions(runs.dropDuplicates(columns), path, ["run"])
        return batch.sparkSession.read.parquet(path).join(times, "run", "left_semi").select(*columns)

    def _newest(self, silver: DataFrame) -> DataFrame:
        """Rows that no newer stored run has replaced; a run may arrive after its successors."""
        stored = _read(silver.sparkSession, self.paths.table("silver_snapshots"))
        first = silver.agg(F.min("run_ts")).first()[0]
        if stored is None or first is None:
            return silver
        later = stored.where(F.col("run_ts") > F.lit(first).cast("timestamp"))
        newest = later.groupBy(*weather_star.KEY).agg(F.max("run_ts").alias("newest"))
        replaced = F.coalesce(F.col("newest") > F.col("run_ts"), F.lit(False))
        return silver.join(newest, weather_star.KEY, "left").where(~replaced).select(*silver.columns)

    def _extend_calendar(self, silver: DataFrame) -> None:
        spark = silver.sparkSession
        stored = _read(spark, self.paths.table("dim_date"))
        dates = weather_star.dim_date(silver)
        if stored is not None:
            dates = dates.join(stored.select("date_key"), "date_key", "left_anti")
        dates.write.mode("append").parquet(self.paths.table("dim_date"))

    def _upsert(self, silver: DataFrame) -> None:
        """Merge into the months the batch touches only; new ids follow the stored maximum."""
        spark = silver.sparkSession
        path = self.paths.table("fact_weather_hourly")
        stored = _read(spark, path)
        month = (F.col("date_key") / 100).cast("int")
        if stored is None:
            base = self.seed_facts if self.seed_facts is not None else spark.createDataFrame([], weather_star.FACT_SCHEMA)
            merged = weather_star.apply_snapshots(base, silver)
            write_changed_partitions(merged.withColumn("month_key", month), path, ["month_key"])
            return
        touched = silver.select(
            (F.year("timestamp") * 100 + F.month("timestamp")).cast("int").alias("month_key")
        ).distinct()
        target = stored.join(F.broadcast(touched), "month_key", "left_semi").drop("month_key")
        start = (stored.agg(F.max("weather_id")).first()[0] or 0) + 1
        merged = weather_star.apply_snapshots(target, silver, id_start=start)
        write_changed_partitions(merged.withColumn("month_key", month), path, ["month_key"])


def start_snapshots(
    spark: SparkSession,
    landing: str,
    paths: WeatherPaths,
    sites: DataFrame,
    seed_facts: DataFrame | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    writer = (
        spark.readStream.schema(SNAPSHOT_SCHEMA)
        .parquet(landing)
        .writeStream.foreachBatch(SnapshotBatch(paths, sites, seed_facts))
        .option("checkpointLocation", paths.checkpoint("snapshots"))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
