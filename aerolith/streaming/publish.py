"""Publishes the events of landed poll responses to a topic folder, each exactly once.

Event ids are random, so building a batch again would make other messages. Each batch is
therefore first stored whole, with its ids and its places in the topic, and published from
there: a repeated batch sends the same messages again, and those that the topic has are not
added. Stored batches take turns in two slots, so one is never overwritten by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolith.plans.aqi_events import DEFAULT_SOURCE, build_events, to_message
from aerolith.schemas import MESSAGE_SCHEMA
from aerolith.session import ensure_utc, scratch_path
from aerolith.sources.tables import read_table
from aerolith.streaming.aqi import AqiPaths, landed_messages, read_layer, run_layers
from aerolith.streaming.inserts import add_messages, table_or_empty

TOPIC_PARTITIONS = 8
PLACES_SCHEMA = "batch_id bigint, partition int, next_offset bigint, slot int"
#: What tells readings apart, besides their random ids.
READING = ["timestamp_utc", "city", "latitude", "longitude"]


def number_messages(events: DataFrame, topic: str, partitions: int, next_offsets: dict[int, int]) -> DataFrame:
    """Each event as a message without a key, with its place in the topic.

    Offsets go on from ``next_offsets`` without gaps, in order of time. A message arrives at its
    poll's time. Events are dealt by what they read and not by their ids, which a lost task
    would draw again.
    """
    dealt = events.repartition(partitions, *READING).sortWithinPartitions(*READING)
    partition = F.spark_partition_id()
    index = F.monotonically_increasing_id() - F.shiftleft(partition.cast("long"), 33)
    known = F.lit(0).cast("long")
    for number, offset in next_offsets.items():
        known = F.when(partition == number, F.lit(offset).cast("long")).otherwise(known)
    return dealt.select(
        F.lit(topic).alias("topic"),
        partition.alias("partition"),
        (known + index).alias("offset"),
        F.col("timestamp_utc").cast("timestamp").alias("broker_ts"),
        to_message().cast("binary").alias("value"),
    ).select(*MESSAGE_SCHEMA.fieldNames())


class PublishBatch:
    """``foreachBatch`` handler: poll responses in, topic messages out; polls without events send nothing."""

    def __init__(self, stations: DataFrame, paths: AqiPaths, topic: str = "aqi-events", source: str = DEFAULT_SOURCE):
        self.stations, self.paths, self.topic, self.source = stations, paths, topic, source

    def store(self, polls: DataFrame, batch_id: int) -> int | None:
        """Stores the batch's messages unless they are, and returns their slot, or None if there are none."""
        spark = polls.sparkSession
        places = table_or_empty(spark, self.paths.table("publish_places"), PLACES_SCHEMA)
        # One row for each partition of the topic and slot.
        rows = places.where(F.col("batch_id") <= batch_id).collect()
        last = max((r["batch_id"] for r in rows), default=None)
        before = [r for r in rows if r["batch_id"] == last]
        if last == batch_id:
            return before[0]["slot"]
        slot = 1 - before[0]["slot"] if before else 0
        offsets = {r["partition"]: r["next_offset"] for r in before}
        outbox = f"{self.paths.table('outbox')}/slot={slot}"
        events = build_events(polls, self.stations, self.source)
        number_messages(events, self.topic, TOPIC_PARTITIONS, offsets).write.mode("overwrite").parquet(outbox)
        stored = spark.read.schema(MESSAGE_SCHEMA).parquet(outbox)
        ends = {r["partition"]: r["last"] + 1 for r in stored.groupBy("partition").agg(F.max("offset").alias("last")).collect()}
        if not ends:
            return None
        state = [(batch_id, partition, offset) for partition, offset in (offsets | ends).items()]
        frame = spark.createDataFrame(state, "batch_id bigint, partition int, next_offset bigint").coalesce(1)
        frame.write.mode("overwrite").parquet(f"{self.paths.table('publish_places')}/slot={slot}")
        return slot

    def __call__(self, polls: DataFrame, batch_id: int) -> None:
        ensure_utc(polls.sparkSession)
        slot = self.store(polls, batch_id)
        if slot is not None:
            stored = polls.sparkSession.read.schema(MESSAGE_SCHEMA).parquet(f"{self.paths.table('outbox')}/slot={slot}")
            add_messages(stored, self.paths.table("topic"))


def start_publishing(
    polls: DataFrame, stations: DataFrame, paths: AqiPaths, source: str = DEFAULT_SOURCE, available_now: bool = True
) -> StreamingQuery:
    """Publishes what a stream of poll responses brings; ``stations`` is the list that each poll asks for."""
    writer = polls.writeStream.foreachBatch(PublishBatch(stations, paths, source=source)).option(
        "checkpointLocation", paths.checkpoint("publish")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def landed_polls(spark: SparkSession, path: str) -> DataFrame:
    return spark.readStream.schema("polled_at timestamp, payload string").parquet(path)


def carry_polls(spark: SparkSession, polls_path: str, stations: DataFrame, paths: AqiPaths) -> None:
    """Takes new poll responses through the topic, Bronze and Silver to the fact table, then stops."""
    ensure_utc(spark)
    start_publishing(landed_polls(spark, polls_path), stations, paths).awaitTermination()
    run_layers(spark, landed_messages(spark, paths.table("topic")), paths)


def poll_to_fact_job(spark: SparkSession, root: str) -> DataFrame:
    """The fact table after all landed polls went through new tables: one row for each valid reading."""
    paths = AqiPaths(scratch_path(spark, "aqi-polls"))
    # As a pattern the path may be one file or a folder of files.
    carry_polls(spark, f"{root.rstrip('/')}/aqi_polls.parquet*", read_table(spark, root, "aqi_stations"), paths)
    return read_layer(spark, paths, "fact_air_quality")
