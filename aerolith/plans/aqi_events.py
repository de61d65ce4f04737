"""Event building from raw poll responses, and the message that each event becomes.

A poll response is a JSON array whose i-th result belongs to station i of the fixed
station list. Each complete result (AQI and all six pollutants present) becomes one event
stamped with the poll time in UTC and in India Standard Time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolith.functions.parse import json_elements
from aerolith.schemas import EVENT_COLUMNS, POLLUTANTS

DEFAULT_SOURCE = "aq-feed"
IST_ZONE = "Asia/Kolkata"
IST_SUFFIX = "+05:30"
UTC_SUFFIX = "+00:00"
READING_FIELDS = ["us_aqi"] + POLLUTANTS
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

RESULT_SCHEMA = T.StructType().add(
    "current",
    T.StructType([T.StructField("time", T.StringType())] + [T.StructField(f, T.DoubleType()) for f in READING_FIELDS]),
)


def _iso(ts: Column, zone: str | None, suffix: str) -> Column:
    local = F.from_utc_timestamp(ts, zone) if zone else ts
    return F.concat(F.date_format(local, ISO_MICROS), F.lit(suffix))


def _station_count(stations: DataFrame) -> int:
    return stations.count()


def _results(polls: DataFrame, n_stations: int) -> DataFrame:
    """Polls with ``status`` (NULL when usable) and the text of each of their ``results``."""
    length = F.size("results")
    status = F.when(F.col("results").isNull(), "malformed").when(length != n_stations, "count_mismatch")
    return polls.select("polled_at", json_elements(F.col("payload")).alias("results")).withColumn("status", status)


def _missing(cur: Column) -> Column:
    names = [F.when(cur[f].isNull(), F.lit(f)) for f in READING_FIELDS]
    return F.concat_ws(",", *names)


def _readings(polls: DataFrame, stations: DataFrame) -> DataFrame:
    n = _station_count(stations)
    ok = _results(polls, n).where(F.col("status").isNull())
    texts = ok.select("polled_at", F.posexplode("results").alias("station_no", "r"))
    # Each result is read by itself: one that is no object is incomplete and spoils no other.
    exploded = texts.withColumn("r", F.from_json("r", RESULT_SCHEMA))
    # The station list is a fixed configuration table (tens of rows).
    return exploded.join(F.broadcast(stations), "station_no").withColumn("_missing", _missing(F.col("r.current")))


def build_events(polls: DataFrame, stations: DataFrame, source: str = DEFAULT_SOURCE) -> DataFrame:
    """One event per complete (poll, station) reading, ready to publish."""
    rows = _readings(polls, stations).where(F.col("_missing") == "")
    cur = F.col("r.current")
    return rows.select(
        F.expr("uuid()").alias("event_id"),
        "city",
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        _iso(F.col("polled_at"), None, UTC_SUFFIX).alias("timestamp_utc"),
        _iso(F.col("polled_at"), IST_ZONE, IST_SUFFIX).alias("timestamp_ist"),
        cur["time"].alias("api_timestamp_utc"),
        *[cur[f].alias(f) for f in READING_FIELDS],
        F.lit(source).alias("source"),
    ).select(*EVENT_COLUMNS)


def poll_rejects(polls: DataFrame, stations: DataFrame) -> DataFrame:
    """Polls refused whole, and dropped readings of accepted polls, with the reason."""
    n = _station_count(stations)
    whole = (
        _results(polls, n)
        .where(F.col("status").isNotNull())
        .select(
            "polled_at",
            F.col("status").alias("reason"),
            F.lit(None).cast("int").alias("station_no"),
            F.lit(None).cast("string").alias("missing"),
        )
    )
    partial = (
        _readings(polls, stations)
        .where(F.col("_missing") != "")
        .select(
            "polled_at",
            F.lit("incomplete").alias("reason"),
            F.col("station_no").cast("int"),
            F.col("_missing").alias("missing"),
        )
    )
    return whole.unionByName(partial)


def to_message() -> Column:
    """An event's columns as the JSON text of one message."""
    return F.to_json(F.struct(*EVENT_COLUMNS))
