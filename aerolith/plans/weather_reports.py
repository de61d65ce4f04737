"""Weather reports over the fact table and the Silver series.

Trend reports use on-the-hour rows only: snapshot rows at :15, :30 and :45 sit beside
the hourly ones and would be counted twice. Per-site windows (gaps, calendars) are
bounded by the calendar, not by data volume: Silver holds at most one row per site and
hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolith.functions.calendar import day_period

# Compass sectors of 45 degrees centred on their bearing, clockwise from north.
SECTORS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def hourly_rows(facts: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Fact rows at minute 0 joined to their site."""
    on_hour = facts.where(F.minute("timestamp") == 0)
    return on_hour.join(dim_location, "location_id")


def _measures() -> list[Column]:
    return [
        F.min("temperature_2m").alias("min_temperature"),
        F.avg("temperature_2m").alias("avg_temperature"),
        F.max("temperature_2m").alias("max_temperature"),
        F.sum("precipitation").alias("total_precipitation"),
        F.avg("relative_humidity_2m").alias("avg_humidity"),
        F.count(F.lit(1)).alias("hours"),
    ]


def daily_trends(facts: DataFrame, dim_location: DataFrame) -> DataFrame:
    rows = hourly_rows(facts, dim_location)
    return rows.groupBy("location_id", "city", F.to_date("timestamp").alias("date")).agg(*_measures())


def monthly_trends(facts: DataFrame, dim_location: DataFrame) -> DataFrame:
    rows = hourly_rows(facts, dim_location)
    return rows.groupBy(
        "location_id", "city", F.year("timestamp").alias("year"), F.month("timestamp").alias("month")
    ).agg(*_measures())


def temperature_patterns(facts: DataFrame, dim_location: DataFrame) -> DataFrame:
    rows = hourly_rows(facts, dim_location)
    reading_site = F.when(F.col("temperature_2m").isNotNull(), F.col("location_id"))
    return rows.groupBy(
        F.month("timestamp").alias("month"), day_period(F.hour("timestamp")).alias("day_period")
    ).agg(
        F.avg("temperature_2m").alias("avg_temperature"),
        F.count("temperature_2m").alias("readings"),
        F.countDistinct(reading_site).alias("sites"),
    )


def compass_sector(direction: Column) -> Column:
    index = F.floor(F.pmod(direction + F.lit(22.5), F.lit(360.0)) / F.lit(45.0)).cast("int")
    return F.element_at(F.array(*[F.lit(s) for s in SECTORS]), index + 1)


def wind_conditions(facts: DataFrame, dim_location: DataFrame) -> DataFrame:
    rows = hourly_rows(facts, dim_location).where(F.col("wind_direction_10m").isNotNull())
    return rows.groupBy("location_id", compass_sector(F.col("wind_direction_10m")).alias("sector")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("wind_speed_10m").alias("avg_speed"),
        F.max("wind_gusts_10m").alias("max_gust"),
    )


def city_comparison(facts: DataFrame, dim_location: DataFrame) -> DataFrame:
    rows = hourly_rows(facts, dim_location)
    return rows.groupBy("location_id", "city", "state", "latitude", "longitude").agg(
        F.avg("temperature_2m").alias("avg_temperature"),
        F.min("temperature_2m").alias("min_temperature"),
        F.max("temperature_2m").alias("max_temperature"),
        F.sum("precipitation").alias("total_precipitation"),
        F.avg("relative_humidity_2m").alias("avg_humidity"),
        F.count(F.lit(1)).alias("hours"),
    )


def state_comparison(facts: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Per (country, state): sites, temperatures, precipitation per site-day, humidity."""
    rows = hourly_rows(facts, dim_location)
    site_days = rows.groupBy("country", "state", "location_id", F.to_date("timestamp").alias("d")).agg(
        F.sum("precipitation").alias("_p"),
        F.sum("temperature_2m").alias("_ts"),
        F.count("temperature_2m").alias("_tn"),
        F.min("temperature_2m").alias("_tmin"),
        F.max("temperature_2m").alias("_tmax"),
        F.sum("relative_humidity_2m").alias("_hs"),
        F.count("relative_humidity_2m").alias("_hn"),
    )
    return site_days.groupBy("country", "state").agg(
        F.countDistinct("location_id").alias("sites"),
        (F.sum("_ts") / F.sum("_tn")).alias("avg_temperature"),
        F.min("_tmin").alias("min_temperature"),
        F.max("_tmax").alias("max_temperature"),
        (F.sum("_p") / F.count(F.lit(1))).alias("avg_daily_precipitation"),
        (F.sum("_hs") / F.sum("_hn")).alias("avg_humidity"),
    )


def recent_vs_history(facts: DataFrame) -> DataFrame:
    """Latest realtime reading of each site beside its historical means."""
    latest = (
        facts.where(F.col("data_granularity") == "realtime")
        .groupBy("location_id")
        .agg(F.max_by(F.struct("timestamp", "temperature_2m", "relative_humidity_2m"), "timestamp").alias("_r"))
    )
    history = (
        facts.where(F.col("data_granularity") == "historical")
        .groupBy("location_id")
        .agg(
            F.avg("temperature_2m").alias("hist_avg_temperature"),
            F.avg("relative_humidity_2m").alias("hist_avg_humidity"),
        )
    )
    return latest.join(history, "location_id", "left").select(
        "location_id",
        F.col("_r.timestamp").alias("latest_timestamp"),
        F.col("_r.temperature_2m").alias("latest_temperature"),
        F.col("_r.relative_humidity_2m").alias("latest_humidity"),
        "hist_avg_temperature",
        "hist_avg_humidity",
        (F.col("_r.temperature_2m") - F.col("hist_avg_temperature")).alias("temperature_delta"),
    )


def missing_hours(silver: DataFrame) -> DataFrame:
    """Maximal runs of absent hours between each site's first and last on-the-hour row."""
    rows = silver.where(F.minute("timestamp") == 0).select("location_id", "timestamp")
    w = Window.partitionBy("location_id").orderBy("timestamp")
    prev = rows.withColumn("_prev", F.lag("timestamp").over(w))
    step = F.unix_micros(F.col("timestamp").cast("timestamp")) - F.unix_micros(F.col("_prev").cast("timestamp"))
    hours = (step / F.lit(3_600_000_000)).cast("long")
    gaps = prev.where(F.col("_prev").isNotNull() & (hours > 1))
    return gaps.select(
        "location_id",
        (F.col("_prev") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
        (F.col("timestamp") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
        (hours - 1).alias("missing_hours"),
    )


def daily_completeness(silver: DataFrame) -> DataFrame:
    """Hours present against 24 for every day between a site's first and last row."""
    spans = silver.groupBy("location_id").agg(
        F.to_date(F.min("timestamp")).alias("_first"), F.to_date(F.max("timestamp")).alias("_last")
    )
    days = spans.select("location_id", F.explode(F.sequence("_first", "_last")).alias("date"))
    present = (
        silver.where(F.minute("timestamp") == 0)
        .groupBy("location_id", F.to_date("timestamp").alias("date"))
        .agg(F.countDistinct("timestamp").alias("_n"))
    )
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("int")
    return days.join(present, ["location_id", "date"], "left").select(
        "location_id",
        "date",
        n.alias("hours_present"),
        (F.lit(24) - n).cast("int").alias("hours_missing"),
        (n == 24).alias("complete"),
    )


def temperature_percentiles_approx(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p10, p50 and p90 temperature per site and month (exact n)."""
    rows = silver.where(F.col("temperature_2m").isNotNull())
    q = F.percentile_approx("temperature_2m", [0.1, 0.5, 0.9], accuracy)
    return (
        rows.groupBy("location_id", F.year("timestamp").alias("year"), F.month("timestamp").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "location_id",
            F.col("year").cast("int"),
            F.col("month").cast("int"),
            "n",
            F.col("_q")[0].alias("p10"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p90"),
        )
    )


def snapshot_daily_rollup(snapshot_rows: DataFrame) -> DataFrame:
    """Per site and local date of the snapshot time: runs, readings and temperature range."""
    return snapshot_rows.groupBy("location_id", F.to_date("timestamp").alias("date")).agg(
        F.countDistinct("run_ts").alias("runs"),
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature_2m").alias("min_temperature"),
        F.avg("temperature_2m").alias("avg_temperature"),
        F.max("temperature_2m").alias("max_temperature"),
    )
