"""Silver's side tables, its id table and the backfill of late events, over replays and failures."""

import json
from datetime import datetime, timedelta

import pytest

from aerolith.plans import aqi_jobs
from aerolith.schemas import MESSAGE_SCHEMA
from aerolith.session import scratch_path
from aerolith.streaming import aqi as streams
from aerolith.streaming import inserts

START = datetime(2026, 7, 1)


def message(offset, event_id, hours, aqi=60.0, text=None):
    """A made-up message that arrives ``offset`` minutes after the start."""
    event = {
        "event_id": event_id, "city": "Pune", "latitude": 18.5, "longitude": 73.9, "source": "s",
        "timestamp_utc": (START + timedelta(hours=hours)).isoformat() + "+00:00",
        "us_aqi": aqi, "pm2_5": 1.0, "pm10": 2.0,
    }
    value = text if text is not None else json.dumps(event)
    return ("air", 0, offset, START + timedelta(minutes=offset), value.encode())


class Lake:
    def __init__(self, spark):
        base = scratch_path(spark, "silver-inserts")
        self.spark, self.landing, self.paths = spark, f"{base}/landing", streams.AqiPaths(f"{base}/lake")

    def land(self, *messages):
        names = {"topic": 0, "partition": 1, "offset": 2, "broker_ts": 3, "value": 4}
        rows = [tuple(m[names[f.name]] for f in MESSAGE_SCHEMA) for m in messages]
        self.spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(self.landing)
        self.run()

    def run(self):
        streams.run_layers(self.spark, streams.landed_messages(self.spark, self.landing), self.paths)

    def values(self, name):
        rows = streams.read_layer(self.spark, self.paths, name).select("event_id", "us_aqi").collect()
        return sorted(tuple(r) for r in rows)


def test_late_events_are_added_once(spark):
    lake = Lake(spark)
    first = [
        message(1, "a", 100), message(2, "late", 10, 70.0), message(3, "late", 12, 80.0),
        message(4, "both", 11, 90.0), message(5, "both", 99, 95.0), message(6, "", 0, text="no json"),
    ]
    lake.land(*first)
    assert lake.values("silver") == [("a", 60.0), ("both", 95.0)]
    lake.land(message(7, "later", 5, 75.0), message(8, "a", 3000, 1.0))  # an id used again months later
    on_time = lake.values("fact_air_quality")
    assert on_time == [("a", 60.0), ("both", 95.0)]

    streams.backfill_late(spark, lake.paths)
    lake.run()
    whole = sorted([*on_time, ("late", 70.0), ("later", 75.0)])
    assert lake.values("silver") == lake.values("fact_air_quality") == whole
    streams.backfill_late(spark, lake.paths)
    lake.land(*first)
    streams.backfill_late(spark, lake.paths)
    lake.run()
    assert lake.values("silver") == lake.values("fact_air_quality") == whole
    assert [r["offset"] for r in streams.read_rejects(spark, lake.paths).collect()] == [6]
    assert streams.read_layer(spark, lake.paths, "silver_state").count() == 2


@pytest.mark.parametrize("lost", ["ids", "nothing"])
def test_events_are_added_once_after_a_failure(spark, small, lost):
    base = scratch_path(spark, "add-events")
    rows = aqi_jobs.silver(spark, small).persist()
    inserts.add_events(rows.limit(100), f"{base}/silver", f"{base}/ids")
    # With another table of ids the repeated write sees what a failure between both writes leaves.
    ids = f"{base}/new-ids" if lost == "ids" else f"{base}/ids"
    inserts.add_events(rows, f"{base}/silver", ids)
    stored = spark.read.parquet(f"{base}/silver")
    assert stored.count() == stored.select("event_id").distinct().count() == rows.count()
    assert spark.read.parquet(ids).select("event_id").distinct().count() == rows.count()


def test_only_the_buckets_of_a_batch_are_read(spark, small):
    base = scratch_path(spark, "id-buckets")
    rows = aqi_jobs.silver(spark, small).persist()
    inserts.add_events(rows, f"{base}/silver", f"{base}/ids")
    one = inserts.with_bucket(rows.limit(1)).persist()
    plan = inserts.new_events(one, [one.first()["bucket"]], f"{base}/ids")
    assert plan.count() == 0
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert any("bucket#" in part.split("]")[0] for part in text.split("PartitionFilters: [")[1:])


def test_rejects_of_the_stream_equal_the_batch(spark, odd):
    paths = streams.drain_topic(spark, odd, streams.start_silver)
    got, expected = streams.read_rejects(spark, paths), aqi_jobs.silver_rejects(spark, odd)
    assert got.columns == expected.columns and expected.count() > 0
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_first_events_move_for_no_comparison(spark, small):
    rows = inserts.with_bucket(spark.read.parquet(f"{small}/aqi_messages.parquet").selectExpr("string(offset) as event_id"))
    plan = inserts.new_events(rows, [1], scratch_path(spark, "no-ids"))
    assert plan.count() == rows.count()
    assert "Join" not in plan._jdf.queryExecution().executedPlan().toString()
