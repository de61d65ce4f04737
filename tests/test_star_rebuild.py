"""A star rebuilt from raw data replaces the stored one only when it is sound."""

import pytest
from pyspark.sql import functions as F

from aerolith.plans import weather_jobs
from aerolith.session import scratch_path


def test_failed_rebuild_keeps_the_stored_star(spark, small):
    base = scratch_path(spark, "star-rebuild")
    first = weather_jobs.rebuild_star(spark, small, f"{base}/warehouse").drop("weather_id").collect()
    again = weather_jobs.rebuild_star(spark, small, f"{base}/warehouse").drop("weather_id").collect()
    assert first and sorted(first, key=str) == sorted(again, key=str)
    for name in ("weather_sites", "weather_series", "series_manifests", "hourly_facts", "weather_snapshots"):
        table = spark.read.parquet(f"{small}/{name}.parquet")
        if name in ("weather_series", "weather_snapshots"):
            table = table.where(F.lit(False))
        table.write.parquet(f"{base}/landed/{name}.parquet")
    with pytest.raises(ValueError, match="facts"):
        weather_jobs.rebuild_star(spark, f"{base}/landed", f"{base}/warehouse")
    stored = spark.read.parquet(f"{base}/warehouse/fact_weather_hourly")
    assert stored.count() == len(first)
