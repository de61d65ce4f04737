"""From poll responses to facts: every valid reading once, whatever fails on the way."""

import json
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from aerolith.schemas import POLLUTANTS
from aerolith.session import scratch_path
from aerolith.sources.tables import read_table
from aerolith.streaming import aqi as streams
from aerolith.streaming import publish

MEASURES = ["us_aqi", *POLLUTANTS]


def readings_by_hand(polls, stations):
    """(instant, measures) of each complete and valid reading, by a plain reading of the responses."""
    out = Counter()
    for poll in polls:
        try:
            results = json.loads(poll.payload)
        except (TypeError, ValueError):
            continue
        if not isinstance(results, list) or len(results) != stations:
            continue
        for result in results:
            now = result.get("current") or {}
            values = [now.get(m) for m in MEASURES]
            if None not in values and min(now["us_aqi"], now["pm2_5"], now["pm10"]) >= 0:
                out[(poll.polled_at, *map(float, values))] += 1
    return out


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_each_reading_becomes_one_fact(spark, request, tables):
    root = request.getfixturevalue(tables)
    expected = readings_by_hand(read_table(spark, root, "aqi_polls").collect(), read_table(spark, root, "aqi_stations").count())
    facts = publish.poll_to_fact_job(spark, root)
    rows = facts.collect()
    assert len({r.event_id for r in rows}) == len(rows) == expected.total() > 0
    assert Counter((r.timestamp_utc, *(r[m] for m in MEASURES)) for r in rows) == expected
    assert all(r.timestamp_utc == r.timestamp_ist for r in rows)


class Stopped(Exception):
    pass


def test_stopping_any_stage_loses_and_doubles_nothing(spark, monkeypatch):
    # Made-up responses of two stations.
    stations = spark.createDataFrame([(0, "Pune", 18.5, 73.9), (1, "Agra", 27.2, 78.0)], "station_no int, city string, latitude double, longitude double")
    base = scratch_path(spark, "publishing")
    paths, landing = streams.AqiPaths(f"{base}/lake"), f"{base}/polls"
    start = datetime(2026, 7, 1, tzinfo=timezone.utc)

    def land(*minutes, complete=True):
        now = {"time": "2026-07-01T00:00"} | {m: 5.0 for m in (MEASURES if complete else MEASURES[1:])}
        rows = [(start + timedelta(minutes=m), json.dumps([{"current": now}] * 2)) for m in minutes]
        spark.createDataFrame(rows, "polled_at timestamp, payload string").write.mode("append").parquet(landing)

    def topic():
        return sorted((r.partition, r.offset, bytes(r.value)) for r in spark.read.parquet(paths.table("topic")).collect())

    def carry():
        publish.carry_polls(spark, landing, stations, paths)

    def stop(*args):
        raise Stopped

    land(0, 1, 1)
    with monkeypatch.context() as broken:  # stored, but not yet published
        broken.setattr(publish, "add_messages", stop)
        with pytest.raises(Exception, match="Stopped"):
            carry()
    stored = spark.read.parquet(f"{paths.table('outbox')}/slot=0").select("value").collect()
    carry()
    assert sorted(m[2] for m in topic()) == sorted(bytes(r.value) for r in stored) and len(stored) == 6

    first = topic()
    handler = publish.PublishBatch(stations, paths)
    handler(spark.read.parquet(landing), 0)  # the batch comes again after it was published
    assert topic() == first

    land(2, complete=False)  # nothing to send
    carry()
    assert topic() == first
    land(3, 4)
    with monkeypatch.context() as broken:  # published, but Silver stops before its ids are stored
        broken.setattr(streams, "add_events", stop)
        with pytest.raises(Exception, match="Stopped"):
            carry()
    carry()
    carry()
    whole = topic()
    assert len(whole) == 10 and set(first) <= set(whole)
    for partition in {m[0] for m in whole}:
        offsets = [m[1] for m in whole if m[0] == partition]
        assert offsets == list(range(len(offsets)))
    sent = {json.loads(m[2])["event_id"] for m in whole}
    for layer in ("silver", "fact_air_quality"):
        ids = [r.event_id for r in streams.read_layer(spark, paths, layer).select("event_id").collect()]
        assert sorted(ids) == sorted(sent)
