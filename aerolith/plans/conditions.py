"""Hourly air quality beside the weather at the nearest registered site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.operators.nearest import nearest_site
from aerolith.plans import aqi_jobs, weather_jobs
from aerolith.plans.aqi import AqiStar

LOCAL_OFFSET = "interval 330 minutes"  # the sites' clock, UTC+05:30 all year
WEATHER = ["temperature_2m", "relative_humidity_2m", "precipitation", "wind_speed_10m", "wind_direction_10m"]


def hourly_conditions(air: AqiStar, weather_facts: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per air-quality location and local hour with a fact; weather is NULL where its site has none.

    Only weather rows exactly on the hour count. Locations are few next to facts, so facts are
    averaged by location key before anything is joined.
    """
    hour = F.date_trunc("hour", F.col("timestamp_utc") + F.expr(LOCAL_OFFSET)).cast("timestamp_ntz").alias("hour")
    readings = air.fact.groupBy("location_key", hour).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("us_aqi").alias("avg_aqi"), F.avg("pm2_5").alias("avg_pm2_5")
    )
    # A key stands for one location; should two ever share one, its facts still count once.
    places = air.dim_location.groupBy("location_key").agg(F.min(F.struct("city", "latitude", "longitude")).alias("p")).select("location_key", "p.*")
    nearest = nearest_site(places, sites, "location_key", "location_id")
    on_the_hour = weather_facts.where(F.date_trunc("hour", "timestamp") == F.col("timestamp"))
    weather = on_the_hour.select("location_id", F.col("timestamp").alias("hour"), *WEATHER)
    return readings.join(places, "location_key").join(nearest, "location_key", "left").join(weather, ["location_id", "hour"], "left").select(
        "city", "latitude", "longitude", "hour", "location_id", "distance_km", "readings", "avg_aqi", "avg_pm2_5", *WEATHER
    )


def weather_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Conditions of all landed air-quality events, after the daily weather job."""
    run = weather_jobs.daily_run(weather_jobs.inputs(spark, root))
    return hourly_conditions(aqi_jobs.air_star(spark, root), run.facts, run.dim_location)
