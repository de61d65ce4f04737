"""Nearest sites against brute force, and hourly air quality beside the weather, on made-up places."""

import math
import random
from collections import defaultdict
from datetime import timedelta

from aerolith.operators.nearest import nearest_site
from aerolith.plans import aqi_jobs, conditions, weather_jobs


def haversine(a, b):
    la, lb = math.radians(a[0]), math.radians(b[0])
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371 * math.asin(min(math.sqrt(h), 1))


def test_nearest_sites_equal_brute_force(spark):
    rng = random.Random(4)
    sites = [(k, rng.uniform(8, 30), rng.uniform(70, 90)) for k in range(10, 60)] + [(70, -89.0, 10.0), (71, 0.0, 179.9)]
    sites += [(5, *sites[3][1:]), (72, None, 3.0)]
    places = [(k, rng.uniform(-90, 90), rng.uniform(-180, 180)) for k in range(80)] + [(k, rng.uniform(8, 30), rng.uniform(70, 90)) for k in range(80, 160)]
    places += [(200, 0.1, -179.9), (201, 90.0, 0.0), (202, *sites[3][1:]), (203, None, 1.0)]
    schema = "{} long, latitude double, longitude double"
    tables = [spark.createDataFrame(rows, schema.format(key)) for rows, key in ((places, "place"), (sites, "site"))]
    found = {r.place: (r.site, r.distance_km) for r in nearest_site(*tables, "place", "site").collect()}
    assert set(found) == {p[0] for p in places[:-1]}
    for key, *at in places[:-1]:
        distance, site = min((haversine(at, s[1:]), s[0]) for s in sites[:-1])
        assert abs(found[key][1] - distance) < 1e-6 and found[key][0] == site
    assert found[202] == (5, 0.0)


def test_hourly_conditions(spark, small):
    rows = conditions.weather_conditions(spark, small).collect()
    star = aqi_jobs.air_star(spark, small)
    expected = defaultdict(list)
    for r in star.fact.join(star.dim_location, "location_key").select("city", "latitude", "longitude", "timestamp_utc", "us_aqi").collect():
        local = r.timestamp_utc + timedelta(minutes=330)
        expected[(r.city, r.latitude, r.longitude, local.replace(minute=0, second=0, microsecond=0))].append(r.us_aqi)
    assert {tuple(r[:4]): r.readings for r in rows} == {k: len(v) for k, v in expected.items()} and len(rows) == len(expected)
    assert all(abs(r.avg_aqi - sum(v) / len(v)) < 1e-9 for r in rows for v in [expected[tuple(r[:4])]])
    weather = {(w.location_id, w.timestamp): w.temperature_2m for w in weather_jobs.fact_load(spark, small).collect()}
    assert all(r.temperature_2m == weather.get((r.location_id, r.hour)) for r in rows)
    assert any(r.temperature_2m is not None for r in rows)
