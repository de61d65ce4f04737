"""Job parameters: city filters, reference times, subsets of sites and years."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from aerolith.plans import aqi_jobs, weather_jobs


def test_city_filters(spark, small):
    summary = {r.city: r.readings for r in aqi_jobs.city_summary(spark, small).collect()}
    some = sorted(summary)[:2]
    k = aqi_jobs.kpis(spark, small, cities=some).first()
    assert k.readings == sum(summary[c] for c in some)
    mix = aqi_jobs.category_mix_by_city(spark, small, cities=some)
    assert {r.city for r in mix.collect()} == set(some)
    shares = mix.groupBy("city").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in shares)
    assert aqi_jobs.kpis(spark, small, cities=["no such city"]).first().readings == 0


def test_reference_times(spark, small):
    latest = aqi_jobs.fact(spark, small).agg(F.max("timestamp_utc")).first()[0]
    early = datetime(2026, 6, 15, 12, 0)
    trend = aqi_jobs.trend_last_hour(spark, small, as_of=early).collect()
    assert all(early.replace(hour=11) <= r.minute <= early for r in trend)
    stale = {r.station_no: r for r in aqi_jobs.station_staleness(spark, small, as_of=early).collect()}
    assert len(stale) == 40
    assert all(r.last_event is None or r.last_event <= early for r in stale.values())
    assert all(r.minutes_silent is None or r.minutes_silent >= 0 for r in stale.values())
    assert latest is not None


def test_subset_plan(spark, small):
    plan = weather_jobs.backfill_plan(spark, small)
    ids = sorted({r.location_id for r in plan.collect()})
    sub = weather_jobs.subset_plan(spark, small, ids=ids[:1], years=[2020, 2021])
    assert {(r.location_id, r.year) for r in sub.collect()} <= {(ids[0], 2020), (ids[0], 2021)}
    with pytest.raises(ValueError, match="unknown location ids"):
        weather_jobs.subset_plan(spark, small, ids=[-42])


def test_most_polluted_k(spark, small):
    top = aqi_jobs.most_polluted(spark, small, k=3).collect()
    assert [r.rank for r in top] == [1, 2, 3]
    assert [r.avg_aqi for r in top] == sorted((r.avg_aqi for r in top), reverse=True)
