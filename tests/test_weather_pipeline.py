"""Weather rules on small hand-made documents, and whole-table invariants."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from aerolith.plans import weather, weather_jobs, weather_star
from aerolith.schemas import FACT_COLUMNS, HOURLY_SCHEMA, MEASURES
from aerolith.sources.tables import read_table

SERIES_SCHEMA = f"location_id bigint, year int, fetch_kind string, fetched_at timestamp, hourly {HOURLY_SCHEMA.simpleString()}"
MANIFEST_SCHEMA = (
    "location_id bigint, city string, district string, state string, country string, latitude double, "
    "longitude double, timezone string, year int, record_count bigint"
)


def doc(times, fetched, kind="backfill", year=2026, loc=7, **measures):
    hourly = {"time": times}
    for m in MEASURES:
        hourly[m] = measures.get(m, ["1"] * len(times) if times is not None else None)
    return (loc, year, kind, fetched, hourly)


def manifest(loc=7, year=2026, count=0):
    # Made-up site for the test.
    return (loc, "  São   Tomé ", "D", "S", "C", 1.0, 2.0, "Asia/Kolkata", year, count)


def frames(spark, docs, manifests):
    return spark.createDataFrame(docs, SERIES_SCHEMA), spark.createDataFrame(manifests, MANIFEST_SCHEMA)


def test_zero_fill_before_range_rules(spark):
    times = [f"2026-01-01T0{i}:00" for i in range(5)]
    series, manifests = frames(
        spark,
        [doc(times, datetime(2026, 1, 2), rain=[None, "x", "-1", "1000", "1000.1"],
             relative_humidity_2m=["0", "100", "100.1", None, "50"], temperature_2m=["999"] * 5)],
        [manifest()],
    )
    rows = weather.silver_rows(series, manifests).orderBy("timestamp").collect()
    assert [r.rain for r in rows] == [0.0, 0.0, None, 1000.0, None]
    assert [r.relative_humidity_2m for r in rows] == [0.0, 100.0, None, None, 50.0]
    assert all(r.temperature_2m == 999.0 for r in rows)
    assert rows[0].city == "Sao Tome"


def test_first_row_per_hour_and_bad_times(spark):
    times = ["2026-01-01T01:00", "junk", "2026-01-01T01:00", "2026-01-01T00:00"]
    series, manifests = frames(spark, [doc(times, datetime(2026, 1, 2), temperature_2m=["1", "2", "3", "4"])], [manifest()])
    rows = weather.silver_rows(series, manifests).orderBy("timestamp").collect()
    assert [(r.timestamp.hour, r.temperature_2m) for r in rows] == [(0, 4.0), (1, 1.0)]


def test_ragged_and_timeless_documents_rejected(spark):
    series, manifests = frames(
        spark,
        [
            doc(["2026-01-01T00:00", "2026-01-01T01:00"], datetime(2026, 1, 2), rain=["1"]),
            doc(None, datetime(2026, 1, 3)),
            doc(["2026-01-01T00:00"], datetime(2026, 1, 4), loc=8),
            doc(["2026-01-01T00:00"], datetime(2026, 1, 5)),
        ],
        [manifest()],
    )
    got = {(r.location_id, r.fetched_at.day): r.reason for r in weather.silver_rejects(series, manifests).collect()}
    assert got == {(7, 2): "ragged", (7, 3): "no_time", (8, 4): "no_manifest"}
    assert weather.silver_rows(series, manifests).count() == 1


def test_append_keeps_stored_values(spark):
    series, _ = frames(
        spark,
        [
            doc(["2026-01-01T00:00"], datetime(2026, 1, 2), temperature_2m=[None]),
            doc(["2026-01-01T00:00", "2026-01-01T01:00"], datetime(2026, 1, 3), kind="increment", temperature_2m=["5", "6"]),
        ],
        [],
    )
    row = weather.append_partitions(series).first()
    assert row.time == ["2026-01-01T00:00", "2026-01-01T01:00"]
    assert row.temperature_2m == [None, "6"]
    assert (row.record_count, row.first_time, row.last_time) == (2, "2026-01-01T00:00", "2026-01-01T01:00")


def test_append_keeps_a_partition_without_valid_times(spark):
    series, _ = frames(spark, [doc(["junk", None], datetime(2026, 1, 2)), doc(["2026-01-01T00:00"], datetime(2026, 1, 2), loc=8)], [])
    rows = {r.location_id: r for r in weather.append_partitions(series).collect()}
    assert (rows[7].time, rows[7].rain, rows[7].record_count, rows[7].first_time, rows[7].last_time) == ([], [], 0, None, None)
    assert rows[8].record_count == 1


def test_snapshot_results_are_read_one_by_one(spark):
    # Made-up responses for the test.
    good = '{"current": {"time": "2026-01-01T10:15", "rain": 2}}'
    payloads = [f"[3, {good}]", good, f"[{good}] and more", "5", f"[{good}]"]
    sites = [[7, 8], [7], [7], [7], [7, 8]]
    runs = [(datetime(2026, 1, 1, hour), ids, text) for hour, (ids, text) in enumerate(zip(sites, payloads))]
    snapshots = spark.createDataFrame(runs, "run_ts timestamp, location_ids array<bigint>, payload string")
    registry = spark.createDataFrame([manifest()], MANIFEST_SCHEMA)
    silver = weather_star.snapshot_silver(snapshots, registry).collect()
    assert sorted((r.run_ts.hour, r.location_id, r.rain) for r in silver) == [(0, 8, 2.0), (1, 7, 2.0)]
    rejects = weather_star.snapshot_rejects(snapshots).collect()
    assert sorted((r.run_ts.hour, r.reason, r.position, r.location_id, r.results) for r in rejects) == [
        (0, "no_time", 0, 7, 2),
        (2, "malformed", None, None, None),
        (3, "malformed", None, None, None),
        (4, "count_mismatch", None, None, 1),
    ]


def test_expected_hours_and_increment_range(spark):
    sites = spark.createDataFrame([(7,)], "location_id bigint")
    parts = {r.year: r.expected_hours for r in weather.expected_partitions(sites).collect()}
    assert (parts[2020], parts[2021], parts[2026]) == (8784, 8760, 5832)
    cal = weather.Calendar(last_year=2026, last_year_end=date(2026, 12, 31))
    series, manifests = frames(spark, [doc(["2026-09-01T13:00"], datetime(2026, 9, 2))], [manifest(count=1)])
    plan = weather.backfill_plan(sites, series, manifests, as_of=date(2026, 9, 4), cal=cal)
    inc = plan.where(F.col("year") == 2026).first()
    assert (inc.action, inc.start_date, inc.end_date) == ("increment", date(2026, 9, 2), date(2026, 9, 3))
    later = weather.backfill_plan(sites, series, manifests, as_of=date(2026, 9, 2), cal=cal)
    assert later.where(F.col("year") == 2026).count() == 0


def _facts(spark, rows):
    schema = (
        "weather_id bigint, location_id bigint, date_key int, time_key int, timestamp timestamp_ntz, "
        "data_granularity string, " + ", ".join(f"{m} {'int' if m == 'weather_code' else 'double'}" for m in MEASURES)
    )
    return spark.createDataFrame(rows, schema)


def _fact_row(wid, ts, label, temp):
    return (wid, 7, 0, 0, ts, label, temp) + (None,) * 12


def test_archive_upsert_keeps_label_and_id(spark):
    ts = datetime(2026, 6, 1, 10, 0)
    target = _facts(spark, [_fact_row(5, ts, "realtime", 20.0)])
    source = spark.createDataFrame(
        [(7, ts, None, 1.9), (7, datetime(2026, 6, 1, 11, 0), 3.0, -1.5)],
        "location_id bigint, timestamp timestamp_ntz, temperature_2m double, weather_code double",
    )
    for m in MEASURES:
        if m not in source.columns:
            source = source.withColumn(m, F.lit(None).cast("double"))
    out = {r.timestamp.hour: r for r in weather_star.load_facts(target, source).collect()}
    assert (out[10].weather_id, out[10].data_granularity, out[10].temperature_2m, out[10].weather_code) == (5, "realtime", None, 1)
    assert out[10].date_key == 20260601 and out[10].time_key == 10
    assert (out[11].weather_id, out[11].data_granularity, out[11].weather_code) == (6, "historical", -1)


def test_snapshot_upsert_relabels(spark):
    ts = datetime(2026, 6, 1, 10, 0)
    target = _facts(spark, [_fact_row(5, ts, "historical", 20.0)])
    snap = spark.createDataFrame(
        [(datetime(2026, 6, 1, 4, 30), 7, ts, 21.0), (datetime(2026, 6, 1, 4, 45), 7, ts, 22.0)],
        "run_ts timestamp, location_id bigint, timestamp timestamp_ntz, temperature_2m double",
    )
    for m in MEASURES:
        if m not in snap.columns:
            snap = snap.withColumn(m, F.lit(None).cast("double"))
    out = weather_star.apply_snapshots(target, snap).collect()
    assert [(r.weather_id, r.data_granularity, r.temperature_2m) for r in out] == [(5, "realtime", 22.0)]


def test_migration_adds_column_in_place(spark):
    facts = _facts(spark, [_fact_row(5, datetime(2026, 6, 1), "realtime", 1.0)]).drop("data_granularity")
    migrated = weather_star.with_granularity(facts)
    assert migrated.columns == FACT_COLUMNS
    assert migrated.first().data_granularity == "historical"
    assert weather_star.with_granularity(migrated).columns == FACT_COLUMNS


def test_registry_problems(spark):
    sites = spark.createDataFrame(
        [(1, "a", None), (1, "b", "x"), (2, None, "y")], "location_id bigint, city string, district string"
    )
    got = {(r.check, r.subject): r.occurrences for r in weather_star.registry_problems(sites).collect()}
    assert got[("duplicate_id", "1")] == 2
    assert got[("null_value", "city")] == 1 and got[("null_value", "district")] == 1
    assert got[("missing_column", "timezone")] == 0
    with pytest.raises(ValueError):
        weather_star.dim_location(sites)


def test_daily_run_invariants(spark, small):
    run = weather_jobs.daily_run(weather_jobs.inputs(spark, small))
    facts = run.facts
    assert facts.columns == FACT_COLUMNS
    assert facts.groupBy("location_id", "timestamp").count().where("count > 1").count() == 0
    assert facts.groupBy("weather_id").count().where("count > 1").count() == 0
    stored = read_table(spark, small, "hourly_facts")
    kept = stored.join(facts.select("location_id", "timestamp", F.col("weather_id").alias("w2")), ["location_id", "timestamp"])
    assert kept.where(F.col("weather_id") != F.col("w2")).count() == 0
    assert kept.count() == stored.count()
    constraints = {r.constraint_name: r.violations for r in weather_jobs.gold_constraints(spark, small).collect()}
    assert len(constraints) == 8 and all(v == 0 for v in constraints.values())
    # Loading the same Silver again changes nothing.
    again = weather_star.load_facts(facts, run.silver)
    assert again.exceptAll(facts).count() == 0 and facts.exceptAll(again).count() == 0


def test_silver_metrics_balance(spark, odd):
    m = {(r.metric, r.measure): r.value for r in weather_jobs.silver_metrics(spark, odd).collect()}
    assert m[("rows_in", None)] == m[("rows_without_time", None)] + m[("duplicates_removed", None)] + m[("rows_out", None)]
    assert m[("rows_out", None)] == weather_jobs.silver_build(spark, odd).count()
    assert len(m) == 6 + 3 * len(MEASURES)


def test_missing_hours_and_completeness_agree(spark, small):
    gaps = weather_jobs.missing_hours(spark, small).agg(F.sum("missing_hours")).first()[0] or 0
    days = weather_jobs.daily_completeness(spark, small)
    silver = weather_jobs.silver_build(spark, small).where(F.minute("timestamp") == 0)
    span = silver.groupBy("location_id").agg(
        ((F.unix_seconds(F.max("timestamp").cast("timestamp")) - F.unix_seconds(F.min("timestamp").cast("timestamp"))) / 3600 + 1).alias("h")
    )
    expected_hours = span.agg(F.sum("h")).first()[0]
    assert expected_hours == silver.count() + gaps
    assert days.agg(F.sum("hours_present")).first()[0] == silver.count()


def test_written_run_is_idempotent(spark, small):
    from aerolith.session import scratch_path

    warehouse = scratch_path(spark, "weather-warehouse")
    first = weather_jobs.write_daily_run(spark, small, warehouse)
    assert first["facts"] > 0 and first["silver"] > 0
    second = weather_jobs.write_daily_run(spark, small, warehouse)
    assert all(v == 0 for v in second.values()), second
    stored = spark.read.parquet(f"{warehouse}/fact_weather_hourly").drop("month_key", "weather_id")
    merged = weather_jobs.daily_run(weather_jobs.inputs(spark, small)).facts.select(*stored.columns)
    assert stored.exceptAll(merged).count() == 0 and merged.exceptAll(stored).count() == 0
    manifests = spark.read.parquet(f"{warehouse}/manifests")
    assert manifests.where("ingested_at_utc is null or city is null").count() == 0
    newest = manifests.where("year = 2026").agg(F.max("last_incremental_end")).first()[0]
    assert newest == "2026-08-30"  # the document of the 31st has no times and is refused
    silver = spark.read.parquet(f"{warehouse}/silver")
    files = silver.select("location_id", "year", F.input_file_name().alias("file")).distinct()
    assert files.groupBy("location_id", "year").count().where("count > 1").count() == 0


def test_table_creation_is_idempotent(spark):
    from aerolith.plans import ddl
    from aerolith.session import scratch_path

    base = scratch_path(spark, "ddl")
    created = ddl.create_all(spark, f"{base}/weather", f"{base}/aqi")
    assert len(created) == 10
    assert ddl.create_all(spark, f"{base}/weather", f"{base}/aqi") == []
    schema = ddl.weather_star_tables(spark)["fact_weather_hourly"].schema
    facts = spark.read.schema(schema).parquet(f"{base}/weather/fact_weather_hourly")
    assert facts.drop("month_key").columns == FACT_COLUMNS and facts.count() == 0
    assert spark.read.parquet(f"{base}/aqi/tables/silver").count() == 0
