"""Fetch retries and aborts with a fake transport; streaming layers against batch results."""

import json
import sys
import time
from datetime import datetime

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Window
from pyspark.sql import functions as F

from aerolith.plans import aqi_jobs, aqi_reports, weather_jobs
from aerolith.session import scratch_path
from aerolith.sources import fetch
from aerolith.sources.tables import read_table
from aerolith.streaming import aqi as streams


# The fake transport below runs inside Spark tasks; ship this module's code with it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FlakyTransport:
    """Made-up service: request 'a' fails once, 'b' always fails, 'c' hits the daily limit."""

    def __init__(self):
        self.calls = {}

    def __call__(self, url, params):
        key = params["k"]
        self.calls[key] = self.calls.get(key, 0) + 1
        if key == "a":
            return (500, "busy") if self.calls[key] == 1 else (200, "ok-a")
        if key == "b":
            return 503, "down"
        return 429, "Daily API request limit exceeded"


def test_fetch_retries_and_aborts(spark):
    requests = spark.createDataFrame(
        [("a", "u", '{"k": "a"}'), ("b", "u", '{"k": "b"}'), ("c", "u", '{"k": "c"}')],
        "request_id string, url string, params string",
    )
    got = {
        r.request_id: r
        for r in fetch.fetch(requests.coalesce(1), FlakyTransport(), sleep=lambda s: None, concurrency=1).collect()
    }
    assert (got["a"].outcome, got["a"].attempts, got["a"].body) == ("ok", 2, "ok-a")
    assert (got["b"].outcome, got["b"].attempts) == ("failed", 3)
    assert got["c"].outcome == "aborted" and got["c"].attempts == 1


def test_daily_limit_detection():
    assert fetch.is_daily_limit(429, "Daily API request limit exceeded")
    assert not fetch.is_daily_limit(429, "Minutely limit")
    assert not fetch.is_daily_limit(500, "daily limit")


def test_streams_in_chunks_equal_batch(spark, small):
    base = scratch_path(spark, "stream-test")
    landing, paths = f"{base}/landing", streams.AqiPaths(f"{base}/lake")
    messages = read_table(spark, small, "aqi_messages")
    order = Window.orderBy("broker_ts", "partition", "offset")  # test-sized input
    chunks = messages.withColumn("_c", F.ntile(3).over(order))
    for i in range(1, 4):
        chunks.where(F.col("_c") == i).drop("_c").write.mode("append").parquet(landing)
        time.sleep(0.01)
        streams.run_layers(spark, streams.landed_messages(spark, landing), paths)
    # A replay of the whole topic changes nothing.
    messages.write.mode("append").parquet(landing)
    streams.run_layers(spark, streams.landed_messages(spark, landing), paths)

    def same(a, b):
        return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

    silver = streams.read_layer(spark, paths, "silver").drop("ingestion_timestamp")
    assert same(silver, aqi_jobs.silver(spark, small).drop("ingestion_timestamp").select(*silver.columns))
    fact = streams.read_layer(spark, paths, "fact_air_quality").drop("ingestion_timestamp")
    assert same(fact, aqi_jobs.fact(spark, small).drop("ingestion_timestamp").select(*fact.columns))
    for dim in ("dim_location", "dim_date", "dim_source"):
        batch = getattr(aqi_jobs, dim)(spark, small)
        assert same(streams.read_layer(spark, paths, dim).select(*batch.columns), batch)

    streams.start_minute_trend(spark, paths).awaitTermination()
    emitted = streams.read_layer(spark, paths, "minute_trend")
    final = aqi_reports.minute_trend(aqi_jobs.silver(spark, small))
    assert emitted.count() > 0
    assert emitted.exceptAll(final.select(*emitted.columns)).count() == 0
    assert same(streams.closed_minute_trend(spark, paths), final.select(*emitted.columns))


def test_stream_jobs_equal_batch(spark, odd):
    for job, batch in (
        (streams.bronze_job, aqi_jobs.bronze),
        (streams.gold_job, aqi_jobs.fact),
        (streams.minute_trend_job, aqi_jobs.minute_trend),
    ):
        got, expected = job(spark, odd).drop("ingestion_timestamp"), batch(spark, odd).drop("ingestion_timestamp")
        assert got.columns == expected.columns
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_catchup_equals_single_run(spark, small):
    keys = ["location_id", "timestamp"]
    once = weather_jobs.daily_run_facts(spark, small).drop("weather_id")
    stepwise = weather_jobs.daily_catchup(spark, small)
    assert stepwise.groupBy(*keys).count().where("count > 1").count() == 0
    assert stepwise.groupBy("weather_id").count().where("count > 1").count() == 0
    stepwise = stepwise.drop("weather_id")
    assert once.exceptAll(stepwise).count() == 0 and stepwise.exceptAll(once).count() == 0


def test_snapshot_stream_equals_batch(spark, small):
    from aerolith.plans import weather_star
    from aerolith.streaming import weather as weather_streams

    base = scratch_path(spark, "snapshot-stream")
    landing, paths = f"{base}/landing", weather_streams.WeatherPaths(f"{base}/lake")
    snapshots = read_table(spark, small, "weather_snapshots")
    sites = read_table(spark, small, "weather_sites")
    facts = read_table(spark, small, "hourly_facts")
    cut = snapshots.agg(F.percentile_approx(F.unix_micros("run_ts"), 0.5)).first()[0]
    first = snapshots.where(F.unix_micros("run_ts") <= cut)
    second = snapshots.where(F.unix_micros("run_ts") > cut)
    for part in (first, second):
        part.write.mode("append").parquet(landing)
        time.sleep(0.01)
        weather_streams.start_snapshots(spark, landing, paths, sites, facts).awaitTermination()
    streamed = spark.read.parquet(paths.table("fact_weather_hourly")).drop("month_key")
    batch = weather_jobs.snapshot_run(spark, small)
    keys = ["location_id", "timestamp"]
    assert streamed.count() == batch.count()
    assert streamed.drop("weather_id").exceptAll(batch.drop("weather_id")).count() == 0
    stored_ids = facts.select(*keys, "weather_id")
    assert streamed.join(stored_ids, keys + ["weather_id"]).count() == facts.count()
    assert streamed.groupBy("weather_id").count().where("count > 1").count() == 0
    silver = spark.read.parquet(paths.table("silver_snapshots"))
    assert silver.count() == weather_star.snapshot_silver(snapshots, sites).count()


def test_late_and_repeated_snapshot_runs(spark, small):
    from aerolith.streaming import weather as weather_streams

    # Made-up runs of one site: both report the same quarter hour, the newer one arrives first.
    def run(minute, temperature):
        payload = json.dumps([{"current": {"time": "2026-08-01T10:00", "temperature_2m": temperature}}, {"current": {}}])
        schema = weather_streams.SNAPSHOT_SCHEMA
        return spark.createDataFrame([(datetime(2026, 8, 1, 4, minute), [7, 8], payload)], schema)

    paths = weather_streams.WeatherPaths(scratch_path(spark, "late-snapshots"))
    handle = weather_streams.SnapshotBatch(paths, read_table(spark, small, "weather_sites"))
    for batch_id, batch in enumerate([run(45, 22.0), run(30, 21.0), run(30, 21.0)]):
        handle(batch, batch_id)
    facts = spark.read.parquet(paths.table("fact_weather_hourly")).collect()
    assert [(r.location_id, r.temperature_2m) for r in facts] == [(7, 22.0)]
    assert spark.read.parquet(paths.table("silver_snapshots")).count() == 2
    assert spark.read.parquet(paths.table("snapshot_rejects")).count() == 2


def test_different_snapshot_runs_of_one_time(spark, small):
    from aerolith.plans import weather_star
    from aerolith.streaming import weather as weather_streams

    # Made-up runs: two within one second, and two with one time but other sites; some results lack a time.
    def run(micros, sites, *results):
        payload = json.dumps([{"current": r} for r in results])
        return spark.createDataFrame([(datetime(2026, 8, 1, 4, 0, 0, micros), sites, payload)], weather_streams.SNAPSHOT_SCHEMA)

    def at(hour):
        return {"time": f"2026-08-01T{hour}:00", "temperature_2m": 20.0}

    runs = [run(0, [1], at(10)), run(5, [2], at(10)), run(5, [3, 4, 5], at(10), {}, at(11)), run(5, [6, 7], {}, at(11))]
    paths = weather_streams.WeatherPaths(scratch_path(spark, "equal-times"))
    handle = weather_streams.SnapshotBatch(paths, read_table(spark, small, "weather_sites"))
    for batch_id, batch in enumerate([*runs, runs[2]]):
        handle(batch, batch_id)
    silver = spark.read.parquet(paths.table("silver_snapshots"))
    assert sorted(r.location_id for r in silver.collect()) == [1, 2, 3, 5, 7]
    assert spark.read.parquet(paths.table("fact_weather_hourly")).count() == 5
    rejects = spark.read.parquet(paths.table("snapshot_rejects")).collect()
    assert sorted((r.location_id, r.results) for r in rejects) == [(4, 3), (6, 2)]
    together = runs[2].unionByName(runs[3])
    assert sorted((r.location_id, r.results) for r in weather_star.snapshot_rejects(together).collect()) == [(4, 3), (6, 2)]


def test_responses_leave_a_task_one_by_one():
    sent = []

    def transport(url, params):
        sent.append(params)
        return 200, "body"

    batch = pd.DataFrame({"request_id": ["a", "b"], "url": "u", "params": ["{}", "{}"]})
    responses = fetch.send(iter([batch]), transport, attempts=3, waits=[0], sleep=lambda s: None, pause=0)
    assert len(next(responses)) == len(sent) == 1
    assert len(next(responses)) == 1 and len(sent) == 2


def test_many_requests_go_out_in_few_waves(spark, monkeypatch):
    waves, fetched = [], fetch.fetch
    monkeypatch.setattr(fetch, "fetch", lambda requests, *args, **options: waves.append(requests.count()) or fetched(requests, *args, **options))
    requests = spark.range(100).selectExpr("string(id) as request_id", "'u' as url", "'{}' as params")
    answers = fetch.fetch_until_limit(requests, lambda url, params: (200, "body"), wave=10)
    assert answers.where("outcome = 'ok'").select("request_id").distinct().count() == answers.count() == 100
    assert sum(waves) == 100 and waves[0] == 10 and len(waves) == 4
