"""Streaming air-quality layers: topic -> Bronze -> Silver -> Gold, one checkpoint per layer.

Bronze is a plain append stream. Silver and Gold run ``foreachBatch`` handlers that
reuse the batch operators of ``aerolith.plans.aqi``:

* Lateness is judged per row in arrival order against the running maximum event time,
  which is carried from batch to batch in a state table of two rows. A re-run of a
  batch after a failure reads the state of the batch before it, so the result does not
  depend on where the input was cut into batches, and a restart loses nothing.
* Deduplication keeps no unbounded in-memory state: each batch keeps its first arrival
  per event id, and those whose id is stored are dropped. Stored ids lie in a table of
  hash buckets (``aerolith.streaming.inserts``), of which a batch reads only its own. So a
  replayed batch or a replay of old messages changes nothing.
* The same batch puts refused messages and late events into tables of their own, one row
  for each position of the topic. ``backfill_late`` later adds those events to Silver that
  only ever came late.
* Gold merges the three dimensions before the facts, so a batch that fails half-way is
  repaired by its re-run; facts are merged insert-only on event id.

Tables are Parquet folders. Streams read them with the file source, which requires them
to be append-only; the insert-only merges guarantee that.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from aerolith.plans import aqi, aqi_reports
from aerolith.schemas import BRONZE_COLUMNS, MESSAGE_SCHEMA, SILVER_AQI_COLUMNS
from aerolith.session import ensure_utc, scratch_path
from aerolith.sources.tables import read_or_none
from aerolith.streaming.inserts import CODEC, add_events, add_messages, table_or_empty

STATE_SCHEMA = "batch_id bigint, max_event_time timestamp"


@dataclass(frozen=True)
class AqiPaths:
    """Table and checkpoint folders of one air-quality deployment."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, layer: str) -> str:
        return f"{self.root}/checkpoints/{layer}"

    @property
    def bronze(self) -> str:
        return self.table("bronze")

    @property
    def silver(self) -> str:
        return self.table("silver")

    @property
    def silver_ids(self) -> str:
        return self.table("silver_ids")

    @property
    def silver_state(self) -> str:
        return self.table("silver_state")

    @property
    def rejects(self) -> str:
        return self.table("silver_rejects")

    @property
    def late(self) -> str:
        return self.table("late_events")


def kafka_messages(spark: SparkSession, servers: str, topic: str, starting: str = "latest") -> DataFrame:
    """Topic messages from Kafka with the envelope columns used here."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("failOnDataLoss", "false")
        .load()
    )
    return raw.select("topic", "partition", "offset", F.col("timestamp").alias("broker_ts"), "value")


def landed_messages(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Topic messages landed as Parquet files (the same envelope as Kafka's)."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def start_bronze(messages: DataFrame, paths: AqiPaths, available_now: bool = True) -> StreamingQuery:
    """Append every message to Bronze with its envelope and raw value."""
    ensure_utc(messages.sparkSession)
    writer = (
        aqi.parse_messages(messages)
        .writeStream.format("parquet")
        .option("compression", CODEC)
        .outputMode("append")
        .option("checkpointLocation", paths.checkpoint("bronze"))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(paths.bronze)


def _bronze_schema(spark: SparkSession) -> T.StructType:
    empty = spark.createDataFrame([], MESSAGE_SCHEMA)
    return aqi.parse_messages(empty).schema


class SilverBatch:
    """``foreachBatch`` handler of the Silver layer (see the module docstring).

    An event id is new only if no stored row has it, however long ago that row came.
    """

    def __init__(self, paths: AqiPaths):
        self.paths = paths

    def carried_max(self, spark: SparkSession, batch_id: int):
        """The largest event time before this batch, and the slot for the state after it.

        States take turns in two slots, so writing one never touches the one it follows.
        """
        states = table_or_empty(spark, self.paths.silver_state, f"{STATE_SCHEMA}, slot int")
        last = states.where(F.col("batch_id") < batch_id).orderBy(F.desc("batch_id")).first()
        return (last["max_event_time"], 1 - last["slot"]) if last else (None, 0)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_utc(spark)
        if batch.isEmpty():
            return
        add_messages(aqi.refused(batch), self.paths.rejects)
        carried, slot = self.carried_max(spark, batch_id)
        carried_col = F.lit(carried).cast("timestamp") if carried is not None else None
        # Bronze is columnar: reading a few columns again costs less than keeping whole rows.
        valid = batch.where(aqi.is_valid_event()).drop("value")
        on_time, flagged = aqi.split_lateness(valid, carried_col)
        try:
            add_messages(flagged.where("late").drop("late"), self.paths.late)
            add_events(aqi.first_arrivals(on_time).select(*SILVER_AQI_COLUMNS), self.paths.silver, self.paths.silver_ids)
            batch_max = valid.agg(F.max("timestamp_utc")).first()[0]
        finally:
            flagged.unpersist()
        best = max([t for t in (carried, batch_max) if t is not None], default=None)
        (
            spark.createDataFrame([(batch_id, best)], STATE_SCHEMA)
            .write.mode("overwrite")
            .parquet(f"{self.paths.silver_state}/slot={slot}")
        )


def start_silver(
    spark: SparkSession,
    paths: AqiPaths,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    reader = spark.readStream.schema(_bronze_schema(spark))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    writer = (
        reader.parquet(paths.bronze)
        .writeStream.foreachBatch(SilverBatch(paths))
        .option("checkpointLocation", paths.checkpoint("silver"))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def silver_schema(spark: SparkSession) -> T.StructType:
    empty = spark.createDataFrame([], _bronze_schema(spark))
    return aqi.silver_from_bronze(empty).schema


def backfill_late(spark: SparkSession, paths: AqiPaths) -> None:
    """Adds to Silver the events that only ever came late, each with its first arrival's values.

    Stored events stay as they are, and a second backfill or a replay of the topic adds none
    again. Gold takes the added rows like any others, dimensions first. Minute windows that
    are already closed do not change. Run it while the Silver stream is stopped: two writers
    at once could both take an id for new.
    """
    ensure_utc(spark)
    late = read_or_none(spark, paths.late)
    if late is not None:
        add_events(aqi.first_arrivals(late).select(*SILVER_AQI_COLUMNS), paths.silver, paths.silver_ids)


def read_rejects(spark: SparkSession, paths: AqiPaths) -> DataFrame:
    """The messages that Silver refused, empty if there were none."""
    empty = spark.createDataFrame([], _bronze_schema(spark))
    return table_or_empty(spark, paths.rejects, aqi.refused(empty).schema)


class GoldBatch:
    """``foreachBatch`` handler of the Gold layer: dimensions first, then facts."""

    def __init__(self, paths: AqiPaths):
        self.paths = paths

    def _merge(self, rows: DataFrame, name: str, keys: list[str], since=None) -> None:
        spark = rows.sparkSession
        stored = table_or_empty(spark, self.paths.table(name), rows.schema)
        if since is not None:
            stored = stored.where(F.col("timestamp_utc") >= F.lit(since).cast("timestamp"))
        new = rows.join(stored.select(*keys), keys, "left_anti")
        new.write.mode("append").parquet(self.paths.table(name), compression=CODEC)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        ensure_utc(batch.sparkSession)
        if batch.isEmpty():
            return
        silver = batch.persist()
        try:
            star = aqi.build_star(silver)
            self._merge(star.dim_location, "dim_location", ["city", "latitude", "longitude"])
            self._merge(star.dim_date, "dim_date", ["date_key"])
            self._merge(star.dim_source, "dim_source", ["source"])
            # Silver holds each event id once, so the batch repeats none, and a stored fact for
            # one of its events carries the same event time: only facts from the batch's
            # earliest time on need checking (pushed to the scan; older files are skipped).
            earliest = silver.agg(F.min("timestamp_utc")).first()[0]
            self._merge(star.fact, "fact_air_quality", ["event_id"], earliest)
        finally:
            silver.unpersist()


def start_gold(spark: SparkSession, paths: AqiPaths, available_now: bool = True) -> StreamingQuery:
    writer = (
        spark.readStream.schema(silver_schema(spark))
        .parquet(paths.silver)
        .writeStream.foreachBatch(GoldBatch(paths))
        .option("checkpointLocation", paths.checkpoint("gold"))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_minute_trend(spark: SparkSession, paths: AqiPaths, available_now: bool = True) -> StreamingQuery:
    """Per-city one-minute AQI windows from the Silver stream, emitted once when closed.

    The 24-hour watermark never drops a Silver row: a row was admitted to Silver only if
    it was within 24 hours of every earlier valid row, and the watermark trails the
    largest Silver event time of earlier batches by 24 hours.
    """
    silver = spark.readStream.schema(silver_schema(spark)).parquet(paths.silver)
    writer = (
        aqi_reports.minute_trend(silver.withWatermark("timestamp_utc", aqi.ALLOWED_LATENESS))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", paths.checkpoint("minute_trend"))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(paths.table("minute_trend"))


def run_layers(spark: SparkSession, messages: DataFrame, paths: AqiPaths) -> None:
    """Drain what is available through Bronze, Silver and Gold, then stop."""
    start_bronze(messages, paths).awaitTermination()
    start_silver(spark, paths).awaitTermination()
    start_gold(spark, paths).awaitTermination()


def read_layer(spark: SparkSession, paths: AqiPaths, name: str) -> DataFrame:
    return spark.read.parquet(paths.table(name))


def closed_minute_trend(spark: SparkSession, paths: AqiPaths) -> DataFrame:
    """Every minute window of a topic that has ended: those emitted, and those still open.

    The stream emits windows in order of their ends, so the open ones are exactly those
    that start at or after the last emitted end; only that stretch of Silver is read again.
    """
    emitted = read_layer(spark, paths, "minute_trend")
    last_end = emitted.agg(F.max("window_end")).first()[0]
    silver = spark.read.schema(silver_schema(spark)).parquet(paths.silver)
    if last_end is not None:
        silver = silver.where(F.col("timestamp_utc") >= F.lit(last_end).cast("timestamp"))
    return emitted.unionByName(aqi_reports.minute_trend(silver))


# --- Jobs over a landed topic: drain the layers into new tables and return one -----------


def drain_topic(spark: SparkSession, root: str, *layers: Callable[[SparkSession, AqiPaths], StreamingQuery]) -> AqiPaths:
    """Streams ``aqi_messages`` below ``root`` through Bronze and then the given layers."""
    ensure_utc(spark)
    paths = AqiPaths(scratch_path(spark, "aqi-layers"))
    # As a pattern the path may be one file or a folder of files.
    start_bronze(landed_messages(spark, f"{root.rstrip('/')}/aqi_messages.parquet*"), paths).awaitTermination()
    for start in layers:
        start(spark, paths).awaitTermination()
    return paths


def bronze_job(spark: SparkSession, root: str) -> DataFrame:
    """The Bronze table after streaming the landed topic into it."""
    return read_layer(spark, drain_topic(spark, root), "bronze").select(*BRONZE_COLUMNS)


def silver_job(spark: SparkSession, root: str) -> DataFrame:
    """The Silver table after streaming the landed topic through Bronze."""
    return read_layer(spark, drain_topic(spark, root, start_silver), "silver")


def gold_job(spark: SparkSession, root: str) -> DataFrame:
    """The fact table after streaming the landed topic through Bronze and Silver."""
    return read_layer(spark, drain_topic(spark, root, start_silver, start_gold), "fact_air_quality")


def late_backfill_job(spark: SparkSession, root: str) -> DataFrame:
    """The fact table after streaming the landed topic and then adding what came only late."""
    paths = drain_topic(spark, root, start_silver, start_gold)
    backfill_late(spark, paths)
    start_gold(spark, paths).awaitTermination()
    return read_layer(spark, paths, "fact_air_quality")


def minute_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """All minute windows of the landed topic, streamed from Silver."""
    return closed_minute_trend(spark, drain_topic(spark, root, start_silver, start_minute_trend))
