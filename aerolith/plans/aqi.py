"""Air-quality pipeline: topic messages -> Bronze -> Silver -> star schema (batch form).

The same functions run inside the streaming jobs (``aerolith.streaming.aqi``), one
micro-batch at a time; the batch form processes a whole landed topic at once.

Arrival order of messages is (broker_ts, partition, offset). Silver keeps, for each
event id, the earliest arrival among valid rows that are not late; a valid row is late
when its event time is more than the allowed lateness (24 hours) behind the largest event
time of valid rows that arrived strictly earlier.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolith.functions.airquality import aqi_category, location_key, source_key, utc_date
from aerolith.functions.calendar import aqi_calendar, date_key
from aerolith.functions.parse import iso_instant, json_number, json_object, json_text, minute_or_iso_instant
from aerolith.operators.arrival import DEFAULT_ROWS_PER_UNIT, flag_late, split_late
from aerolith.operators.dedup import keep_first
from aerolith.session import materialize
from aerolith.schemas import (
    BRONZE_COLUMNS,
    ENVELOPE_COLUMNS,
    EVENT_SCHEMA,
    FACT_AQI_COLUMNS,
    SILVER_AQI_COLUMNS,
)

ALLOWED_LATENESS = "24 hours"
ARRIVAL_ORDER = ["broker_ts", "partition", "offset"]
POSITION = ["topic", "partition", "offset"]
REQUIRED_FIELDS = ["event_id", "city", "timestamp_utc"]
NON_NEGATIVE_MEASURES = ["us_aqi", "pm2_5", "pm10"]
# Text fields are first read as they are: the parser would turn a number or an object into text.
UNTYPED_EVENT = T.StructType(
    [T.StructField(f.name, T.VariantType()) if f.dataType == T.StringType() else f for f in EVENT_SCHEMA]
)


def parse_messages(messages: DataFrame, ingestion_ts: Column | None = None) -> DataFrame:
    """Bronze rows with the message envelope kept: one row per message, repeats included.

    ``value`` is read as UTF-8 JSON with the fixed event schema; text that is not a JSON
    object gives NULL in every event column, and a field of another type is NULL. The two
    ISO times honour their offsets; the upstream time reads ``yyyy-MM-ddTHH:mm`` as UTC,
    falling back to ISO-8601.
    """
    ev = json_object(F.col("value").cast("string"), UNTYPED_EVENT)
    stamp = ingestion_ts if ingestion_ts is not None else F.current_timestamp()
    # The one-element generator keeps the parsed struct whole: extracting its fields from
    # a plain projection lets the optimizer split it into one pruned parse per field.
    parsed = messages.select(
        *ENVELOPE_COLUMNS, "value", F.inline(F.array(F.struct(ev.alias("_e"))))
    )
    fields = []
    for f in EVENT_SCHEMA:
        field = F.col(f"_e.{f.name}")
        is_text = f.dataType == T.StringType()
        typed = json_text(field) if is_text else json_number(field, f.name, F.col("value").cast("string"))
        fields.append(typed.alias(f.name))
    typed = parsed.select(*ENVELOPE_COLUMNS, "value", *fields, stamp.alias("ingestion_timestamp"))
    return typed.withColumns({
        "timestamp_utc": iso_instant("timestamp_utc"),
        "timestamp_ist": iso_instant("timestamp_ist"),
        "api_timestamp_utc": minute_or_iso_instant("api_timestamp_utc"),
    })


def materialized_bronze(messages: DataFrame) -> DataFrame:
    """Parsed Bronze rows (envelope kept) written once as Parquet to the checkpoint folder.

    Bronze is a stored layer: later steps read it several times (lateness, dedup,
    metrics), and reading it back is far cheaper than parsing every message again. The
    raw value is replaced by its ``reason`` of refusal (NULL for a valid row).
    """
    parsed = parse_messages(spread(messages))
    return materialize(parsed.withColumn("reason", reject_reason()).drop("value"), "aqi-bronze")


def spread(messages: DataFrame) -> DataFrame:
    """Spread a topic read in fewer splits than the cluster has cores over all of them.

    Parsing JSON is CPU-bound; a small landed topic often arrives as one or two files.
    Large inputs already have many splits and are returned unchanged (no shuffle).
    """
    cores = messages.sparkSession.sparkContext.defaultParallelism
    if messages.rdd.getNumPartitions() < cores:
        return messages.repartition(cores)
    return messages


def bronze_table(messages: DataFrame) -> DataFrame:
    """The 16 Bronze columns only."""
    return parse_messages(messages).select(*BRONZE_COLUMNS)


def is_valid_event() -> Column:
    """Keys present; AQI, PM2.5 and PM10 present, not NaN and non-negative."""
    cond = F.lit(True)
    for c in REQUIRED_FIELDS:
        cond = cond & F.col(c).isNotNull()
    for c in NON_NEGATIVE_MEASURES:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c)) & (F.col(c) >= 0)
    return cond


def reject_reason() -> Column:
    """First reason a Bronze row is refused, or NULL when it is valid."""
    # Only a row without any field needs another look at its text.
    nothing = F.lit(True)
    for c in EVENT_SCHEMA.fieldNames():
        nothing = nothing & F.col(c).isNull()
    malformed = nothing & json_object(F.col("value").cast("string"), UNTYPED_EVENT).isNull()
    missing = F.lit(False)
    for c in REQUIRED_FIELDS:
        missing = missing | F.col(c).isNull()
    bad = F.lit(False)
    for c in NON_NEGATIVE_MEASURES:
        bad = bad | F.col(c).isNull() | F.isnan(F.col(c)) | (F.col(c) < 0)
    return (
        F.when(malformed, "malformed")
        .when(missing, "missing_key")
        .when(bad, "bad_measure")
    )


def flag_lateness(
    valid: DataFrame,
    carried_max: Column | None = None,
    rows_per_unit: int = DEFAULT_ROWS_PER_UNIT,
) -> DataFrame:
    """Valid rows with ``late`` and ``watermark`` columns (arrival-order running maximum)."""
    return flag_late(
        valid,
        "timestamp_utc",
        ARRIVAL_ORDER,
        ALLOWED_LATENESS,
        carried_max=carried_max,
        rows_per_unit=rows_per_unit,
    )


def split_lateness(valid: DataFrame, carried_max: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """On-time valid rows, and those flagged that might be late; few whole rows move (see ``split_late``)."""
    return split_late(valid, "timestamp_utc", ARRIVAL_ORDER, ALLOWED_LATENESS, carried_max)


def first_arrivals(valid: DataFrame) -> DataFrame:
    """First arrival per event id, classified, envelope kept."""
    first = keep_first(valid, ["event_id"], [F.col(c) for c in ARRIVAL_ORDER])
    return first.withColumn("aqi_category", aqi_category(F.col("us_aqi")))


def silver_candidates(flagged: DataFrame) -> DataFrame:
    """First arrival per event id among on-time valid rows, classified, envelope kept."""
    return first_arrivals(flagged.where(~F.col("late")))


def silver_from_bronze(bronze: DataFrame) -> DataFrame:
    """Silver rows (17 columns) from a parsed Bronze frame that keeps its envelope."""
    flagged = flag_lateness(bronze.where(is_valid_event()))
    return silver_candidates(flagged).select(*SILVER_AQI_COLUMNS)


def silver_table(messages: DataFrame) -> DataFrame:
    return silver_from_bronze(materialized_bronze(messages))


def late_events(messages: DataFrame) -> DataFrame:
    """Distinct message positions holding a valid row dropped as late."""
    flagged = flag_lateness(materialized_bronze(messages).where(is_valid_event()))
    return (
        flagged.where(F.col("late"))
        .select("topic", "partition", "offset", "event_id", "timestamp_utc", "broker_ts", "watermark")
        .dropDuplicates(["topic", "partition", "offset"])
    )


def silver_rejects(messages: DataFrame) -> DataFrame:
    """Distinct message positions whose Bronze row is refused, with reason and raw text."""
    return refused(parse_messages(messages)).dropDuplicates(POSITION)


def refused(bronze: DataFrame) -> DataFrame:
    """Refused Bronze rows with reason and raw text, repeats included."""
    rows = bronze.withColumn("reason", reject_reason()).where(F.col("reason").isNotNull())
    return rows.select(*POSITION, "broker_ts", "reason", F.col("value").cast("string").alias("raw"))


# --- Gold: dimensions and facts -------------------------------------------------------


def dim_location(silver: DataFrame) -> DataFrame:
    """Distinct exact (city, latitude, longitude) with the hash key; NULL parts excluded."""
    return (
        silver.where(F.col("city").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select("city", "latitude", "longitude")
        .distinct()
        .select(
            location_key(F.col("city"), F.col("latitude"), F.col("longitude")).alias("location_key"),
            "city",
            "latitude",
            "longitude",
        )
    )


def dim_date(silver: DataFrame) -> DataFrame:
    """Each UTC date carrying a Silver event, Sunday-first weekday numbering."""
    dates = silver.select(utc_date(F.col("timestamp_utc")).alias("date")).where(F.col("date").isNotNull()).distinct()
    return aqi_calendar(dates, "date")


def dim_source(silver: DataFrame) -> DataFrame:
    return (
        silver.where(F.col("source").isNotNull())
        .select("source")
        .distinct()
        .select(source_key(F.col("source")).alias("source_key"), "source")
    )


def facts(silver: DataFrame) -> DataFrame:
    """Fact rows for Silver events whose location and source are known.

    Keys are hashes of natural keys, so they are computed in place rather than looked up:
    the dimension rows for them are merged first and carry the very same key, and no
    shuffle or broadcast against the dimensions is needed.
    """
    known = (
        F.col("city").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & F.col("source").isNotNull()
    )
    return silver.where(known).select(
        "event_id",
        location_key(F.col("city"), F.col("latitude"), F.col("longitude")).alias("location_key"),
        date_key(utc_date(F.col("timestamp_utc"))).alias("date_key"),
        source_key(F.col("source")).alias("source_key"),
        *[c for c in FACT_AQI_COLUMNS if c not in ("event_id", "location_key", "date_key", "source_key")],
    )


@dataclass
class AqiStar:
    fact: DataFrame
    dim_location: DataFrame
    dim_date: DataFrame
    dim_source: DataFrame


def build_star(silver: DataFrame) -> AqiStar:
    return AqiStar(facts(silver), dim_location(silver), dim_date(silver), dim_source(silver))
