"""Reports over the air-quality star and layers: validation queries and dashboard panels.

Dimensions are small; joins against them are left to Spark, whose adaptive execution
measures the built dimension at run time and broadcasts it when it is under the
broadcast threshold (a measured, not assumed, size).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.operators.quality import null_counts
from aerolith.plans.aqi import AqiStar

MEASURE_ROUNDING = 2


def _with_city(star: AqiStar, cities: Sequence[str] = ()) -> DataFrame:
    fact = star.fact.join(star.dim_location.select("location_key", "city"), "location_key")
    if cities:
        fact = fact.where(F.col("city").isin(list(cities)))
    return fact


def city_summary(star: AqiStar) -> DataFrame:
    """Per city name: readings, rounded mean and peak AQI, rounded mean particulates."""
    r = MEASURE_ROUNDING
    return (
        _with_city(star)
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.round(F.avg("us_aqi"), r).alias("avg_aqi"),
            F.round(F.max("us_aqi"), r).alias("max_aqi"),
            F.round(F.avg("pm2_5"), r).alias("avg_pm2_5"),
            F.round(F.avg("pm10"), r).alias("avg_pm10"),
        )
        .orderBy(F.desc("avg_aqi"), "city")
    )


def most_polluted(star: AqiStar, k: int = 5) -> DataFrame:
    """The ``k`` cities with the highest rounded mean AQI, ties by name, ranked 1..k."""
    top = city_summary(star).orderBy(F.desc("avg_aqi"), F.asc("city")).limit(k)
    return top.select(
        F.row_number().over(_rank_window()).cast("int").alias("rank"),
        "city",
        "readings",
        "avg_aqi",
        "max_aqi",
        "avg_pm2_5",
        "avg_pm10",
    )


def _rank_window():
    from pyspark.sql import Window

    # At most k rows reach this window (after the top-k limit).
    return Window.orderBy(F.desc("avg_aqi"), F.asc("city"))


def category_distribution(star: AqiStar) -> DataFrame:
    r = MEASURE_ROUNDING
    return (
        star.fact.groupBy("aqi_category")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.round(F.avg("us_aqi"), r).alias("avg_aqi"),
            F.round(F.avg("pm2_5"), r).alias("avg_pm2_5"),
            F.round(F.avg("pm10"), r).alias("avg_pm10"),
        )
        .orderBy(F.desc("record_count"), "aqi_category")
    )


def kpis(star: AqiStar, cities: Sequence[str] = ()) -> DataFrame:
    """One row of unrounded headline figures, optionally for chosen cities."""
    return _with_city(star, cities).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("us_aqi").alias("avg_aqi"),
        F.max("us_aqi").alias("max_aqi"),
        F.avg("pm2_5").alias("avg_pm2_5"),
        F.avg("pm10").alias("avg_pm10"),
    )


def current_by_city(star: AqiStar) -> DataFrame:
    """Each city's newest reading; ties on time go to the smaller event id.

    ``min_by`` over (-time, event_id) is an aggregate with map-side partial results, so a
    city holding a large share of events does not become one oversized task.
    """
    fact = _with_city(star)
    order = F.struct((-F.unix_micros("timestamp_utc")).alias("t"), F.col("event_id").alias("e"))
    row = F.struct("event_id", "timestamp_utc", "us_aqi", "aqi_category", "pm2_5", "pm10")
    return (
        fact.where(F.col("timestamp_utc").isNotNull())
        .groupBy("city")
        .agg(F.min_by(row, order).alias("r"))
        .select("city", "r.*")
    )


def fact_max_time(star: AqiStar) -> datetime | None:
    return star.fact.agg(F.max("timestamp_utc")).first()[0]


def trend_last_hour(star: AqiStar, as_of: datetime | None = None) -> DataFrame:
    """Per city and minute over (as_of - 1 hour, as_of]: readings and mean AQI."""
    fact = _with_city(star)
    if as_of is None:
        as_of = fact_max_time(star)
    upper = F.lit(as_of).cast("timestamp")
    window = (F.col("timestamp_utc") > upper - F.expr("INTERVAL 1 HOUR")) & (F.col("timestamp_utc") <= upper)
    return (
        fact.where(window)
        .groupBy("city", F.date_trunc("minute", "timestamp_utc").alias("minute"))
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("us_aqi").alias("avg_aqi"))
    )


def category_mix_by_city(star: AqiStar, cities: Sequence[str] = ()) -> DataFrame:
    """Share of each category in a city's readings; shares of a city sum to 1."""
    counts = _with_city(star, cities).groupBy("city", "aqi_category").agg(F.count(F.lit(1)).alias("record_count"))
    totals = counts.groupBy("city").agg(F.sum("record_count").alias("_total"))
    return counts.join(totals, "city").select(
        "city", "aqi_category", "record_count", (F.col("record_count") / F.col("_total")).alias("share")
    )


def daily_city_rollup(star: AqiStar) -> DataFrame:
    """Per city and UTC date: readings, mean and peak AQI, mean particulates, worst band."""
    fact = _with_city(star).join(star.dim_date.select("date_key", "date"), "date_key")
    return fact.groupBy("city", "date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("us_aqi").alias("avg_aqi"),
        F.max("us_aqi").alias("max_aqi"),
        F.avg("pm2_5").alias("avg_pm2_5"),
        F.avg("pm10").alias("avg_pm10"),
        F.max_by("aqi_category", "us_aqi").alias("worst_category"),
    )


def latest_readings(star: AqiStar, n: int = 10) -> DataFrame:
    """The ``n`` newest facts overall with city and source (ties: smaller event id)."""
    fact = star.fact.join(star.dim_location.select("location_key", "city"), "location_key").join(
        star.dim_source, "source_key"
    )
    return (
        fact.orderBy(F.desc_nulls_last("timestamp_utc"), F.asc("event_id"))
        .limit(n)
        .select(
            "event_id",
            "city",
            "timestamp_utc",
            "timestamp_ist",
            "us_aqi",
            "aqi_category",
            "pm2_5",
            "pm10",
            "source",
        )
    )


def fact_null_profile(star: AqiStar) -> DataFrame:
    """Total rows and NULLs in the key and AQI columns (NULL counts on an empty fact)."""
    cols = ["event_id", "location_key", "date_key", "source_key", "us_aqi"]
    return star.fact.agg(F.count(F.lit(1)).alias("total_records"), *null_counts(star.fact, cols))


def duplicate_events(star: AqiStar) -> DataFrame:
    return (
        star.fact.groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .where(F.col("duplicate_count") > 1)
    )


def orphan_counts(star: AqiStar) -> DataFrame:
    """Fact rows whose location, date or source key has no dimension row (NULL is orphan).

    One pass over the fact: three left joins that carry a match flag, then one aggregate.
    """
    f = star.fact.select("location_key", "date_key", "source_key")
    loc = star.dim_location.select("location_key").distinct().withColumn("_l", F.lit(1))
    day = star.dim_date.select("date_key").distinct().withColumn("_d", F.lit(1))
    src = star.dim_source.select("source_key").distinct().withColumn("_s", F.lit(1))
    j = f.join(loc, "location_key", "left").join(day, "date_key", "left").join(src, "source_key", "left")
    return j.agg(
        F.count_if(F.col("_l").isNull()).alias("orphan_location_records"),
        F.count_if(F.col("_d").isNull()).alias("orphan_date_records"),
        F.count_if(F.col("_s").isNull()).alias("orphan_source_records"),
    )


def layer_counts(bronze: DataFrame, silver: DataFrame, fact: DataFrame) -> DataFrame:
    spark = bronze.sparkSession
    counts = [
        ("Bronze", bronze.count()),
        ("Silver", silver.count()),
        ("Gold Fact", fact.count()),
    ]
    return spark.createDataFrame(counts, "layer string, record_count bigint")


def dim_counts(star: AqiStar) -> DataFrame:
    spark = star.fact.sparkSession
    counts = [
        ("dim_location", star.dim_location.count()),
        ("dim_date", star.dim_date.count()),
        ("dim_source", star.dim_source.count()),
    ]
    return spark.createDataFrame(counts, "table_name string, record_count bigint")


def city_percentiles_approx(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of AQI per city (rank error at most n / ``accuracy``)."""
    q = F.percentile_approx("us_aqi", [0.5, 0.9, 0.99], accuracy)
    return (
        silver.groupBy("city")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("city", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def distinct_events_approx(bronze: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: arrivals (exact) and distinct event ids (HyperLogLog++, ~1% error)."""
    rows = bronze.where(F.col("event_id").isNotNull() & F.col("timestamp_utc").isNotNull())
    return rows.groupBy(F.to_date("timestamp_utc").alias("date")).agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.approx_count_distinct("event_id", rsd).alias("distinct_events"),
    )


def station_staleness(silver: DataFrame, stations: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Per configured station: events up to ``as_of``, the last one and minutes of silence."""
    if as_of is None:
        as_of = silver.agg(F.max("timestamp_utc")).first()[0]
    upper = F.lit(as_of).cast("timestamp")
    per_station = (
        silver.where(F.col("timestamp_utc") <= upper)
        .groupBy("city", "latitude", "longitude")
        .agg(F.count(F.lit(1)).alias("events"), F.max("timestamp_utc").alias("last_event"))
    )
    joined = stations.join(per_station, ["city", "latitude", "longitude"], "left")
    silent = F.floor((F.unix_micros(upper) - F.unix_micros("last_event")) / F.lit(60_000_000))
    return joined.select(
        "station_no",
        "city",
        F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"),
        "last_event",
        F.when(F.col("last_event").isNotNull(), silent).cast("long").alias("minutes_silent"),
    )


def minute_trend(silver: DataFrame) -> DataFrame:
    """Per city and one-minute window [start, start + 1 minute): readings, mean and peak AQI.

    This is the final state of the streaming job ``aerolith.streaming.aqi.start_minute_trend``
    once every window has closed.
    """
    return (
        silver.groupBy("city", F.window("timestamp_utc", "1 minute").alias("w"))
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("us_aqi").alias("avg_aqi"), F.max("us_aqi").alias("max_aqi"))
        .select(
            "city",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "readings",
            "avg_aqi",
            "max_aqi",
        )
    )
