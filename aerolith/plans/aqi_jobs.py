"""Air-quality jobs over a folder of landed tables: each takes (spark, root) and returns a frame.

``root`` holds ``aqi_messages``, ``aqi_polls`` and ``aqi_stations`` as Parquet. Every job
recomputes its inputs from the landed topic, so it can run alone; the streaming jobs in
``aerolith.streaming.aqi`` produce the same tables incrementally.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.plans import aqi, aqi_events, aqi_reports
from aerolith.session import materialize
from aerolith.sources.tables import read_table


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "aqi_messages")


def air_star(spark: SparkSession, root: str) -> aqi.AqiStar:
    """Facts and dimensions over one stored copy of Silver, which all four are derived from."""
    return aqi.build_star(materialize(aqi.silver_table(_messages(spark, root)), "aqi-silver"))


def bronze(spark: SparkSession, root: str) -> DataFrame:
    return aqi.bronze_table(_messages(spark, root))


def bronze_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return bronze(spark, root).limit(n)


def silver(spark: SparkSession, root: str) -> DataFrame:
    return aqi.silver_table(_messages(spark, root))


def silver_rejects(spark: SparkSession, root: str) -> DataFrame:
    return aqi.silver_rejects(_messages(spark, root))


def late_events(spark: SparkSession, root: str) -> DataFrame:
    return aqi.late_events(_messages(spark, root))


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    return air_star(spark, root).dim_location


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return air_star(spark, root).dim_date


def dim_source(spark: SparkSession, root: str) -> DataFrame:
    return air_star(spark, root).dim_source


def fact(spark: SparkSession, root: str) -> DataFrame:
    return air_star(spark, root).fact


def city_summary(spark: SparkSession, root: str) -> DataFrame:
    return aqi_reports.city_summary(air_star(spark, root))


def most_polluted(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return aqi_reports.most_polluted(air_star(spark, root), k)


def category_distribution(spark: SparkSession, root: str) -> DataFrame:
    return aqi_reports.category_distribution(air_star(spark, root))


def kpis(spark: SparkSession, root: str, cities: Sequence[str] = ()) -> DataFrame:
    return aqi_reports.kpis(air_star(spark, root), cities)


def current_by_city(spark: SparkSession, root: str) -> DataFrame:
    return aqi_reports.current_by_city(air_star(spark, root))


def trend_last_hour(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    return aqi_reports.trend_last_hour(air_star(spark, root), as_of)


def category_mix_by_city(spark: SparkSession, root: str, cities: Sequence[str] = ()) -> DataFrame:
    return aqi_reports.category_mix_by_city(air_star(spark, root), cities)


def daily_city_rollup(spark: SparkSession, root: str) -> DataFrame:
    return aqi_reports.daily_city_rollup(air_star(spark, root))


def latest_readings(spark: SparkSession, root: str) -> DataFrame:
    return aqi_reports.latest_readings(air_star(spark, root))


def fact_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return aqi_reports.fact_null_profile(air_star(spark, root))


def duplicate_events(spark: SparkSession, root: str) -> DataFrame:
    return aqi_reports.duplicate_events(air_star(spark, root))


def orphan_counts(spark: SparkSession, root: str) -> DataFrame:
    return aqi_reports.orphan_counts(air_star(spark, root))


def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    messages = _messages(spark, root)
    parsed = aqi.materialized_bronze(messages)
    silver_rows = aqi.silver_from_bronze(parsed)
    return aqi_reports.layer_counts(parsed, silver_rows, aqi.facts(silver_rows))


def dim_counts(spark: SparkSession, root: str) -> DataFrame:
    return aqi_reports.dim_counts(air_star(spark, root))


def city_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return aqi_reports.city_percentiles_approx(silver(spark, root))


def distinct_events_approx(spark: SparkSession, root: str) -> DataFrame:
    return aqi_reports.distinct_events_approx(bronze(spark, root))


def station_staleness(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    return aqi_reports.station_staleness(silver(spark, root), read_table(spark, root, "aqi_stations"), as_of)


def stream_metrics(spark: SparkSession, root: str) -> DataFrame:
    """One row of run totals; messages = malformed + missing_key + bad_measure + late
    + duplicates + silver_rows."""
    parsed = aqi.materialized_bronze(_messages(spark, root))
    reasons = parsed.select("reason").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reason") == "malformed").alias("malformed"),
        F.count_if(F.col("reason") == "missing_key").alias("missing_key"),
        F.count_if(F.col("reason") == "bad_measure").alias("bad_measure"),
    ).first()
    flagged = aqi.flag_lateness(parsed.where(aqi.is_valid_event())).persist()
    late = flagged.agg(F.count_if(F.col("late")).alias("late"), F.count_if(~F.col("late")).alias("on_time")).first()
    silver_rows = aqi.silver_candidates(flagged).select(*aqi.SILVER_AQI_COLUMNS).persist()
    n_silver = silver_rows.count()
    n_fact = aqi.facts(silver_rows).count()
    flagged.unpersist()
    silver_rows.unpersist()
    row = (
        reasons["messages"],
        reasons["malformed"],
        reasons["missing_key"],
        reasons["bad_measure"],
        late["late"],
        late["on_time"] - n_silver,
        n_silver,
        n_fact,
    )
    return spark.createDataFrame(
        [row],
        "messages bigint, malformed bigint, missing_key bigint, bad_measure bigint, late bigint, "
        "duplicates bigint, silver_rows bigint, fact_rows bigint",
    )


def event_build(spark: SparkSession, root: str, source: str = aqi_events.DEFAULT_SOURCE) -> DataFrame:
    return aqi_events.build_events(
        read_table(spark, root, "aqi_polls"), read_table(spark, root, "aqi_stations"), source
    )


def poll_rejects(spark: SparkSession, root: str) -> DataFrame:
    return aqi_events.poll_rejects(read_table(spark, root, "aqi_polls"), read_table(spark, root, "aqi_stations"))



def minute_trend(spark: SparkSession, root: str) -> DataFrame:
    return aqi_reports.minute_trend(silver(spark, root))


def landed_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Topic positions landed more than once, with the number of copies and whether the
    copies agree (a position is one message, so differing copies mean a landing fault)."""
    messages = _messages(spark, root)
    return (
        messages.groupBy("topic", "partition", "offset")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            (F.countDistinct(F.sha2(F.col("value"), 256), "broker_ts") == 1).alias("identical"),
        )
        .where(F.col("copies") > 1)
    )
