"""Pollution episodes, kept up to date as Silver grows.

An episode is a run of a city's consecutive readings, by event time, above an AQI threshold. A
late reading can prolong, split or join episodes that were already known. So the state is kept
by city and day: each micro-batch works out the runs of just those days again that it brings
readings for, and replaces them. Runs that touch midnight are stitched together on reading,
from two rows a day and city at most. Neither the cut of the input nor a repeated batch matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolith.session import ensure_utc
from aerolith.streaming.aqi import AqiPaths, drain_topic, silver_schema, start_silver

UNHEALTHY = 150.0
EPISODE = ["city", "first_event_id", "started_at", "last_at", "cleared_at", "readings", "peak_aqi"]
DAY = ["city", "day"]


def daily_runs(readings: DataFrame, threshold: float = UNHEALTHY) -> DataFrame:
    """Runs above the threshold of each city and UTC day, and each day's first and last run of any kind.

    ``cleared_at`` is the day's next reading after a run, NULL for the last run.
    """
    by_time = Window.partitionBy(*DAY).orderBy("timestamp_utc", "event_id")
    above = F.col("us_aqi") > threshold
    marked = readings.select(
        "city", F.to_date("timestamp_utc").alias("day"), "event_id", "timestamp_utc", "us_aqi", above.alias("above")
    ).withColumn("turn", F.coalesce(F.lag("above").over(by_time) != F.col("above"), F.lit(True)).cast("int"))
    runs = marked.withColumn("run", F.sum("turn").over(by_time)).groupBy(*DAY, "run", "above").agg(
        F.min(F.struct("timestamp_utc", "event_id")).alias("first"), F.max("timestamp_utc").alias("last_at"),
        F.count(F.lit(1)).alias("readings"), F.max("us_aqi").alias("peak_aqi"),
    )
    by_run = Window.partitionBy(*DAY).orderBy("run")
    placed = runs.withColumn("cleared_at", F.lead("first.timestamp_utc").over(by_run))
    edge = (F.col("run") == 1) | F.col("cleared_at").isNull()
    return placed.withColumn("edge", edge).where("edge or above").select(
        *DAY, "above", "edge", F.col("first.event_id").alias("first_event_id"), F.col("first.timestamp_utc").alias("started_at"),
        "last_at", "cleared_at", "readings", "peak_aqi",
    )


def stitch(runs: DataFrame) -> DataFrame:
    """Whole episodes from daily runs: runs on both sides of midnight are one."""
    by_time = Window.partitionBy("city").orderBy("started_at", "first_event_id")
    edges = runs.where("edge")
    # A day's first and last run are never one: if alike, another lies between them.
    apart = (F.lag("above").over(by_time) != F.col("above")) | (F.lag("day").over(by_time) == F.col("day"))
    joined = edges.withColumns({
        "turn": F.coalesce(apart, F.lit(True)).cast("int"),
        "cleared_at": F.coalesce("cleared_at", F.lead("started_at").over(by_time)),
    }).withColumn("episode", F.sum("turn").over(by_time))
    whole = joined.where("above").groupBy("city", "episode").agg(
        F.min(F.struct("started_at", "first_event_id")).alias("first"), F.max(F.struct("last_at", "started_at", "first_event_id", "cleared_at")).alias("last"),
        F.sum("readings").alias("readings"), F.max("peak_aqi").alias("peak_aqi"),
    ).select(
        "city", "first.first_event_id", "first.started_at", "last.last_at", "last.cleared_at", "readings", "peak_aqi"
    )
    return runs.where("above and not edge").select(*EPISODE).unionByName(whole)


class EpisodeBatch:
    """``foreachBatch`` handler: replaces the runs of the days that the batch has readings for."""

    def __init__(self, paths: AqiPaths, threshold: float = UNHEALTHY):
        self.paths, self.threshold = paths, threshold

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        ensure_utc(batch.sparkSession)
        span = batch.agg(F.date_trunc("day", F.min("timestamp_utc")), F.max("timestamp_utc")).first()
        if span[0] is None:
            return
        days = batch.select("city", F.to_date("timestamp_utc").alias("day")).distinct()
        stored = batch.sparkSession.read.schema(silver_schema(batch.sparkSession)).parquet(self.paths.silver)
        # The time bounds reach the scan; a whole day more covers the last day's rest.
        near = stored.where((F.col("timestamp_utc") >= F.lit(span[0])) & (F.col("timestamp_utc") < F.lit(span[1]) + F.expr("interval 1 day")))
        touched = near.withColumn("day", F.to_date("timestamp_utc")).join(days, DAY, "left_semi")
        daily_runs(touched, self.threshold).write.mode("overwrite").parquet(f"{self.paths.table('episode_runs')}/batch={batch_id}")


def start_episodes(
    spark: SparkSession, paths: AqiPaths, threshold: float = UNHEALTHY, available_now: bool = True, max_files: int | None = None
) -> StreamingQuery:
    reader = spark.readStream.schema(silver_schema(spark))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    writer = (
        reader.parquet(paths.silver)
        .writeStream.foreachBatch(EpisodeBatch(paths, threshold))
        .option("checkpointLocation", paths.checkpoint("episodes"))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_episodes(spark: SparkSession, paths: AqiPaths) -> DataFrame:
    """Every episode once, as all readings so far have it; one without a later reading has no ``cleared_at``."""
    runs = spark.read.parquet(paths.table("episode_runs"))
    newest = runs.groupBy(*DAY).agg(F.max("batch").alias("batch"))
    return stitch(runs.join(newest, [*DAY, "batch"], "left_semi"))


def episodes_job(spark: SparkSession, root: str) -> DataFrame:
    """Episodes of the landed topic, streamed through Bronze and Silver."""
    return read_episodes(spark, drain_topic(spark, root, start_silver, start_episodes))
