"""Pollution episodes from a stream, however it is cut, against a plain pass over all readings."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from aerolith.session import scratch_path
from aerolith.streaming import aqi as streams
from aerolith.streaming import episodes


def plain_episodes(readings, threshold):
    found = []
    for city in {r[1] for r in readings}:
        current = None
        for event, _, at, aqi in sorted((r for r in readings if r[1] == city), key=lambda r: (r[2], r[0])):
            if aqi > threshold:
                if current is None:
                    current = [city, event, at, at, None, 0, aqi]
                    found.append(current)
                current[3], current[5], current[6] = at, current[5] + 1, max(current[6], aqi)
            elif current is not None:
                current[4], current = at, None
    return sorted(map(tuple, found), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_episodes_do_not_depend_on_batches(spark, seed):
    # Made-up readings over four days, some at one time, some days wholly bad, in random order of arrival.
    rng = random.Random(seed)
    start = datetime(2026, 7, 1, 20)
    readings = []
    for k in range(400):
        at = start + timedelta(minutes=15 * rng.randrange(360))
        bad = at.day == 3 or rng.random() < 0.5
        readings.append((f"e{k}", rng.choice(["a", "b ", "B"]), at, rng.choice([150.5, 180.0, 300.0] if bad else [150.0, 20.0])))
    rng.shuffle(readings)
    schema = streams.silver_schema(spark)
    paths = streams.AqiPaths(scratch_path(spark, "episodes"))
    kept = ["event_id", "city", "timestamp_utc", "us_aqi"]
    for part in (readings[:150], readings[150:160], readings[160:]):
        rows = spark.createDataFrame(part, "event_id string, city string, timestamp_utc timestamp, us_aqi double")
        others = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema if f.name not in kept]
        rows.select("*", *others).select(*schema.fieldNames()).repartition(3).write.mode("append").parquet(paths.silver)
        episodes.start_episodes(spark, paths, max_files=2).awaitTermination()
    got = sorted((tuple(r) for r in episodes.read_episodes(spark, paths).select(*episodes.EPISODE).collect()), key=str)
    assert got == plain_episodes(readings, 150.0)
    assert any(e[4] is None for e in got) and any(e[2].date() != e[3].date() for e in got)


def test_episodes_of_a_landed_topic(spark, small):
    found = [tuple(r) for r in episodes.episodes_job(spark, small).collect()]
    silver = streams.silver_job(spark, small).select("event_id", "city", "timestamp_utc", "us_aqi").collect()
    assert found and sorted(found, key=str) == plain_episodes([tuple(r) for r in silver], 150.0)
