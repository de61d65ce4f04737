"""Checks, gates and reports on tables with faults planted for the test."""

import dataclasses
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from aerolith.plans import aqi, aqi_jobs, aqi_reports, weather, weather_jobs, weather_reports, weather_star
from aerolith.schemas import LOCATION_TEXT_LIMITS
from aerolith.session import scratch_path
from aerolith.sources.tables import read_table
from aerolith.streaming import weather as weather_streams


@pytest.fixture(scope="module")
def star(spark, small):
    return aqi.build_star(aqi_jobs.silver(spark, small).persist())


@pytest.fixture(scope="module")
def weather_tables(spark, small):
    run = weather_jobs.daily_run(weather_jobs.inputs(spark, small))
    return [run.dim_location.persist(), run.dim_time.persist(), run.dim_date.persist(), run.facts.persist()]


def test_orphans_are_counted(star):
    location, day = star.dim_location.first(), star.dim_date.first()
    lost = dataclasses.replace(
        star,
        dim_location=star.dim_location.where(F.col("location_key") != location.location_key),
        dim_date=star.dim_date.where(F.col("date_key") != day.date_key),
        fact=star.fact.withColumn("source_key", F.when(F.col("location_key") != location.location_key, F.col("source_key"))),
    )
    here = star.fact.where(F.col("location_key") == location.location_key).count()
    row = aqi_reports.orphan_counts(lost).first()
    assert row.orphan_location_records == row.orphan_source_records == here > 0
    assert row.orphan_date_records == star.fact.where(F.col("date_key") == day.date_key).count() > 0


def test_means_are_rounded_exactly(spark):
    # Made-up readings whose means end in a half of the last digit.
    rows = [("a", 1, "x", 0.125, 1.0, 2.0), ("b", 1, "x", 0.125, 1.25, 2.0), ("c", 2, "x", 2.675, 7.0, 8.0)]
    fact = spark.createDataFrame(rows, "event_id string, location_key long, s string, us_aqi double, pm2_5 double, pm10 double")
    cities = spark.createDataFrame([(1, "Pune"), (2, "Agra")], "location_key long, city string")
    out = {r.city: r for r in aqi_reports.city_summary(aqi.AqiStar(fact, cities, None, None)).collect()}

    def rounded(*values):
        return float(Decimal(str(fmean(values))).quantize(Decimal("0.01"), ROUND_HALF_UP))

    assert (out["Pune"].avg_aqi, out["Pune"].avg_pm2_5) == (rounded(0.125, 0.125), rounded(1.0, 1.25)) == (0.13, 1.13)
    assert (out["Agra"].avg_aqi, out["Agra"].max_aqi) == (2.68, 2.68)


def test_preview_holds_bronze_rows(spark, small):
    shown, bronze = aqi_jobs.bronze_preview(spark, small, 7), aqi_jobs.bronze(spark, small)
    assert shown.columns == bronze.columns and shown.count() == 7
    assert shown.drop("ingestion_timestamp").exceptAll(bronze.drop("ingestion_timestamp")).count() == 0


def test_gate_names_what_failed(weather_tables):
    locations, hours, dates, facts = weather_tables
    weather_star.enforce_gate(weather_star.gold_gate(*weather_tables))
    doubled = facts.unionByName(facts.limit(1))
    for tables, check in (
        ((locations.limit(0), hours, dates, facts), "locations"),
        ((locations, hours.where("time_key > 0"), dates, facts), "hours"),
        ((locations, hours, dates, facts.limit(0)), "facts"),
        ((locations, hours, dates, doubled), "fact_duplicate_keys"),
    ):
        with pytest.raises(ValueError, match=rf"\['{check}'\]"):
            weather_star.enforce_gate(weather_star.gold_gate(*tables))


def test_violated_constraints_are_counted(weather_tables):
    locations, hours, dates, facts = weather_tables
    first = facts.orderBy("weather_id").limit(1).persist()
    strange = first.withColumn("weather_id", F.lit(-1).cast("long")).withColumn("location_id", F.lit(-5).cast("long"))
    lost = first.withColumn("weather_id", F.lit(-2).cast("long")).withColumn("time_key", F.lit(None).cast("int"))
    text, limit = next(iter(LOCATION_TEXT_LIMITS.items()))
    nameless = locations.limit(1).withColumn("city", F.lit(None).cast("string"))
    wordy = locations.limit(1).withColumn(text, F.lit("x" * (limit + 1)))
    other_days = dates.where(F.col("date_key") != first.first().date_key)
    found = weather_star.gold_constraints(
        locations.unionByName(nameless).unionByName(wordy), hours, other_days, facts.unionByName(first).unionByName(strange).unionByName(lost)
    )
    counts = {r.constraint_name: r.violations for r in found.collect()}
    that_day = facts.where(F.col("date_key") == first.first().date_key).count()
    assert counts == {
        "fact_id_unique": 2, "fact_key_unique": 3, "fact_location_ref": 1, "fact_date_ref": that_day + 3,
        "fact_time_ref": 1, "fact_not_null": 1, "location_city_not_null": 1, "location_text_length": 1,
    }


def test_an_empty_load_fails(spark, small):
    with pytest.raises(ValueError, match="no Silver rows"):
        weather.require_rows(weather_jobs.silver_build(spark, small).limit(0), "Silver rows")


def test_state_comparison_by_hand(spark):
    # Made-up sites: two in one state, of which one lacks a temperature.
    sites = spark.createDataFrame([(1, "IN", "S"), (2, "IN", "S"), (3, "IN", "T")], "location_id long, country string, state string")
    rows = [
        (1, datetime(2026, 1, 1, 0), 10.0, 1.0, 50.0), (1, datetime(2026, 1, 1, 1), 20.0, 2.0, 60.0), (1, datetime(2026, 1, 2, 0), 30.0, 0.0, 70.0),
        (2, datetime(2026, 1, 1, 0), None, 3.0, 80.0), (3, datetime(2026, 1, 1, 0), 5.0, 4.0, 90.0), (3, datetime(2026, 1, 1, 0, 15), 99.0, 9.0, 9.0),
    ]
    facts = spark.createDataFrame(rows, "location_id long, timestamp timestamp_ntz, temperature_2m double, precipitation double, relative_humidity_2m double")
    out = {r.state: tuple(r)[2:] for r in weather_reports.state_comparison(facts, sites).collect()}
    assert out == {"S": (2, 20.0, 10.0, 30.0, 2.0, 65.0), "T": (1, 5.0, 5.0, 5.0, 4.0, 90.0)}


def test_daily_run_after_snapshots_keeps_older_facts(spark, small):
    base = scratch_path(spark, "unseeded")
    paths = weather_streams.WeatherPaths(base)
    handler = weather_streams.SnapshotBatch(paths, read_table(spark, small, "weather_sites"))
    handler(read_table(spark, small, "weather_snapshots"), 0)
    warehouse = paths.table("fact_weather_hourly").rsplit("/", 1)[0]
    before = {(r.location_id, r.timestamp): r.weather_id for r in spark.read.parquet(f"{warehouse}/fact_weather_hourly").collect()}
    weather_jobs.write_daily_run(spark, small, warehouse)
    after = spark.read.parquet(f"{warehouse}/fact_weather_hourly").collect()
    ids = {(r.location_id, r.timestamp): r.weather_id for r in after}
    landed = {(r.location_id, r.timestamp) for r in read_table(spark, small, "hourly_facts").collect()}
    assert len(ids) == len(after) == len(set(ids.values()))
    assert landed <= set(ids) and before.items() <= ids.items() and not landed <= set(before)
    again = weather_jobs.write_daily_run(spark, small, warehouse)
    assert again["facts"] == 0


def test_silver_partitions_are_sorted(spark, small):
    import pyarrow.parquet as pq

    warehouse = scratch_path(spark, "sorted")
    weather_jobs.write_daily_run(spark, small, warehouse)
    files = spark.read.parquet(f"{warehouse}/silver").inputFiles()
    for file in files:
        times = pq.ParquetFile(file.removeprefix("file://")).read(["timestamp"])["timestamp"].to_pylist()
        assert times == sorted(times)
    assert files
