"""Weather jobs over a folder of landed tables: each takes (spark, root) and returns a frame.

``root`` holds ``weather_sites``, ``weather_series``, ``series_manifests``,
``hourly_facts`` and ``weather_snapshots`` as Parquet.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.operators.ids import assign_ids
from aerolith.plans import weather, weather_reports, weather_star
from aerolith.schemas import FACT_COLUMNS
from aerolith.session import materialize, scratch_path
from aerolith.sources import lake
from aerolith.sources.tables import read_or_none, read_table, upsert_table, write_changed_partitions


@dataclass
class WeatherInputs:
    sites: DataFrame
    series: DataFrame
    manifests: DataFrame
    facts: DataFrame
    snapshots: DataFrame | None = None


def inputs(spark: SparkSession, root: str, snapshots: bool = False) -> WeatherInputs:
    return WeatherInputs(
        read_table(spark, root, "weather_sites"),
        read_table(spark, root, "weather_series"),
        read_table(spark, root, "series_manifests"),
        read_table(spark, root, "hourly_facts"),
        read_table(spark, root, "weather_snapshots") if snapshots else None,
    )


@dataclass
class DailyRun:
    """Outputs of one daily run, all as frames."""

    plan: DataFrame
    appended: DataFrame
    silver: DataFrame
    dim_location: DataFrame
    dim_date: DataFrame
    dim_time: DataFrame
    facts: DataFrame
    gate: DataFrame


def daily_run(w: WeatherInputs, as_of: date = weather.DEFAULT_AS_OF, check_gate: bool = True) -> DailyRun:
    """Registry check, plan, partition append, Silver, dimensions, fact upsert and gate."""
    loc = weather_star.dim_location(w.sites)  # validates the registry first
    plan = weather.backfill_plan(w.sites, w.series, w.manifests, as_of)
    appended = weather.append_partitions(w.series)
    # Silver and the merged facts are stored layers; writing them once keeps the
    # id assignment, dimensions and gate from recomputing them.
    silver = weather.require_rows(materialize(weather.silver_rows(w.series, w.manifests), "weather-silver"), "Silver rows")
    facts = materialize(weather_star.load_facts(w.facts, silver), "weather-facts")
    dates = weather_star.dim_date(silver, w.facts)
    hours = weather_star.dim_time(w.facts)
    gate = weather_star.gold_gate(loc, hours, dates, facts)
    if check_gate:
        weather_star.enforce_gate(gate)
    return DailyRun(plan, appended, silver, loc, dates, hours, facts, gate)


# --- Registered jobs ------------------------------------------------------------------


def registry_check(spark: SparkSession, root: str) -> DataFrame:
    return weather_star.registry_problems(read_table(spark, root, "weather_sites"))


def backfill_plan(spark: SparkSession, root: str, as_of: date = weather.DEFAULT_AS_OF) -> DataFrame:
    w = inputs(spark, root)
    return weather.backfill_plan(w.sites, w.series, w.manifests, as_of)


def subset_plan(
    spark: SparkSession,
    root: str,
    ids: Sequence[int] = (),
    years: Sequence[int] = (),
    as_of: date = weather.DEFAULT_AS_OF,
) -> DataFrame:
    w = inputs(spark, root)
    return weather.subset_plan(weather.backfill_plan(w.sites, w.series, w.manifests, as_of), w.sites, ids, years)


def partition_completeness(spark: SparkSession, root: str) -> DataFrame:
    w = inputs(spark, root)
    return weather.partition_completeness(w.sites, w.series, w.manifests)


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    return weather.high_water_marks(read_table(spark, root, "weather_series"))


def bronze_append(spark: SparkSession, root: str) -> DataFrame:
    return weather.append_partitions(read_table(spark, root, "weather_series"))


def silver_build(spark: SparkSession, root: str) -> DataFrame:
    w = inputs(spark, root)
    return weather.silver_rows(w.series, w.manifests)


def silver_rejects(spark: SparkSession, root: str) -> DataFrame:
    w = inputs(spark, root)
    return weather.silver_rejects(w.series, w.manifests)


def silver_metrics(spark: SparkSession, root: str) -> DataFrame:
    w = inputs(spark, root)
    return weather.silver_metrics(w.series, w.manifests)


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    return weather_star.dim_location(read_table(spark, root, "weather_sites"))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    w = inputs(spark, root)
    return weather_star.dim_date(weather.silver_rows(w.series, w.manifests), w.facts)


def dim_time(spark: SparkSession, root: str) -> DataFrame:
    return weather_star.dim_time(read_table(spark, root, "hourly_facts"))


def fact_load(spark: SparkSession, root: str) -> DataFrame:
    w = inputs(spark, root)
    return weather_star.load_facts(w.facts, weather.silver_rows(w.series, w.manifests))


def daily_run_facts(spark: SparkSession, root: str) -> DataFrame:
    """The fact table that the whole daily job leaves in a new warehouse."""
    warehouse = scratch_path(spark, "weather-warehouse")
    write_daily_run(spark, root, warehouse)
    return spark.read.parquet(f"{warehouse}/fact_weather_hourly").select(*FACT_COLUMNS)


def gold_gate(spark: SparkSession, root: str) -> DataFrame:
    return daily_run(inputs(spark, root)).gate


def gold_constraints(spark: SparkSession, root: str) -> DataFrame:
    run = daily_run(inputs(spark, root), check_gate=False)
    return weather_star.gold_constraints(run.dim_location, run.dim_time, run.dim_date, run.facts)


def snapshot_silver(spark: SparkSession, root: str) -> DataFrame:
    return weather_star.snapshot_silver(
        read_table(spark, root, "weather_snapshots"), read_table(spark, root, "weather_sites")
    )


def snapshot_rejects(spark: SparkSession, root: str) -> DataFrame:
    return weather_star.snapshot_rejects(read_table(spark, root, "weather_snapshots"))


def snapshot_run(spark: SparkSession, root: str) -> DataFrame:
    w = inputs(spark, root, snapshots=True)
    return weather_star.apply_snapshots(w.facts, weather_star.snapshot_silver(w.snapshots, w.sites))


def migrate_facts(facts: DataFrame) -> DataFrame:
    return weather_star.with_granularity(facts)


def _report_input(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    run = daily_run(inputs(spark, root))
    return run.facts, run.dim_location


def daily_trends(spark: SparkSession, root: str) -> DataFrame:
    return weather_reports.daily_trends(*_report_input(spark, root))


def monthly_trends(spark: SparkSession, root: str) -> DataFrame:
    return weather_reports.monthly_trends(*_report_input(spark, root))


def temperature_patterns(spark: SparkSession, root: str) -> DataFrame:
    return weather_reports.temperature_patterns(*_report_input(spark, root))


def wind_conditions(spark: SparkSession, root: str) -> DataFrame:
    return weather_reports.wind_conditions(*_report_input(spark, root))


def city_comparison(spark: SparkSession, root: str) -> DataFrame:
    return weather_reports.city_comparison(*_report_input(spark, root))


def state_comparison(spark: SparkSession, root: str) -> DataFrame:
    return weather_reports.state_comparison(*_report_input(spark, root))


def recent_vs_history(spark: SparkSession, root: str) -> DataFrame:
    w = inputs(spark, root, snapshots=True)
    after_daily = daily_run(w).facts
    after_snapshots = weather_star.apply_snapshots(after_daily, weather_star.snapshot_silver(w.snapshots, w.sites))
    return weather_reports.recent_vs_history(after_snapshots)


def missing_hours(spark: SparkSession, root: str) -> DataFrame:
    return weather_reports.missing_hours(silver_build(spark, root))


def daily_completeness(spark: SparkSession, root: str) -> DataFrame:
    return weather_reports.daily_completeness(silver_build(spark, root))


def temperature_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return weather_reports.temperature_percentiles_approx(silver_build(spark, root))


def daily_catchup(spark: SparkSession, root: str) -> DataFrame:
    """Replay the landed increments day by day, each landed day as its own daily run.

    The first run loads the backfill documents into the stored facts. Each later run adds
    the increments fetched on the next landing day and upserts only the Silver rows of
    the partitions those increments touch. Within a day, as across days, the earlier
    fetch wins for an hour already stored, so the order of application inside a day does
    not change the result, and the final table equals one daily run over all documents
    (ids of inserted keys may differ). The fact table is written back after every run,
    which keeps each plan short; the loop runs once per landing day, not per document.
    """
    w = inputs(spark, root)
    weather_star.validate_registry(w.sites)
    backfill = w.series.where(F.col("fetch_kind") == "backfill")
    increments = w.series.where(F.col("fetch_kind") != "backfill").withColumn("_day", F.to_date("fetched_at"))
    facts = materialize(weather_star.load_facts(w.facts, weather.silver_rows(backfill, w.manifests)), "weather-catchup")
    # One small row per landing day: the schedule of daily runs.
    days = [r[0] for r in increments.select("_day").distinct().orderBy("_day").collect()]
    for day in days:
        landed = w.series.where(
            (F.col("fetch_kind") == "backfill") | (F.to_date("fetched_at") <= F.lit(day))
        )
        touched = increments.where(F.col("_day") == F.lit(day)).select("location_id", "year").distinct()
        silver = weather.silver_rows(landed.join(touched, ["location_id", "year"], "left_semi"), w.manifests)
        facts = materialize(weather_star.load_facts(facts, silver), "weather-catchup")
    weather_star.enforce_gate(
        weather_star.gold_gate(
            weather_star.dim_location(w.sites),
            weather_star.dim_time(facts),
            weather_star.dim_date(facts),
            facts,
        )
    )
    return facts


def write_daily_run(spark: SparkSession, root: str, warehouse: str, as_of: date = weather.DEFAULT_AS_OF) -> dict:
    """The daily job with its writes: request list, raw partitions and manifests, Silver,
    dimensions and facts, each rewriting only partitions whose content changed. A bad
    registry fails the run before any write; the gate then judges the stored star.
    Returns run metrics (partitions rewritten)."""
    w = inputs(spark, root)
    locations = weather_star.dim_location(w.sites)
    site_year = ["location_id", "year"]
    metrics = {}
    plan = weather.backfill_plan(w.sites, w.series, w.manifests, as_of)
    plan.write.mode("overwrite").parquet(f"{warehouse}/fetch_requests")
    appended = materialize(weather.append_partitions(w.series), "weather-partitions")
    metrics["raw"] = write_changed_partitions(appended, f"{warehouse}/raw", site_year)
    manifests = weather.appended_manifests(appended, w.series, w.manifests, w.sites)
    metrics["manifests"] = write_changed_partitions(
        manifests, f"{warehouse}/manifests", site_year, ignoring=["ingested_at_utc"]
    )
    silver = weather.require_rows(materialize(weather.silver_rows(w.series, w.manifests), "weather-silver"), "Silver rows")
    metrics["silver"] = write_changed_partitions(silver, f"{warehouse}/silver", site_year, order=["timestamp"])
    weather.silver_rejects(w.series, w.manifests).write.mode("overwrite").parquet(f"{warehouse}/silver_quarantine")
    weather.silver_metrics(w.series, w.manifests).write.mode("overwrite").parquet(f"{warehouse}/silver_metrics")
    for name, key, dim in (
        ("dim_location", "location_id", locations),
        ("dim_date", "date_key", weather_star.dim_date(silver, w.facts)),
        ("dim_time", "time_key", weather_star.dim_time(w.facts)),
    ):
        metrics[name] = upsert_table(dim, f"{warehouse}/{name}", [key])
    metrics["facts"] = merge_fact_months(spark, silver, w.facts, f"{warehouse}/fact_weather_hourly")
    star = [spark.read.parquet(f"{warehouse}/{t}") for t in ("dim_location", "dim_time", "dim_date", "fact_weather_hourly")]
    weather_star.enforce_gate(weather_star.gold_gate(*star))
    spark.createDataFrame(sorted(metrics.items()), "table string, partitions_rewritten bigint").write.mode(
        "overwrite"
    ).parquet(f"{warehouse}/run_metrics")
    return metrics


def rebuild_star(spark: SparkSession, root: str, warehouse: str) -> DataFrame:
    """Builds the star again from landed documents and snapshots alone; returns its facts.

    For use after a loss, or when a cleaning rule has changed. An invalid registry fails the job.
    Snapshots are applied first, then the archive, whose measures count where both have an hour.
    The new star is complete and has passed the gate before it replaces the stored one, so a
    rebuild that fails leaves the old tables as they are.
    """
    w = inputs(spark, root, snapshots=True)
    locations = weather_star.dim_location(w.sites)
    readings = materialize(weather_star.snapshot_silver(w.snapshots, w.sites), "rebuild-snapshots")
    silver = materialize(weather.silver_rows(w.series, w.manifests), "rebuild-silver")
    nothing = spark.createDataFrame([], weather_star.FACT_SCHEMA)
    realtime = materialize(weather_star.apply_snapshots(nothing, readings), "rebuild-realtime")
    star = {
        "dim_location": locations,
        "dim_date": weather_star.dim_date(silver, readings),
        "dim_time": weather_star.dim_time(nothing),
        "fact_weather_hourly": weather_star.load_facts(realtime, silver),
    }
    star = {name: materialize(table, f"rebuild-{name}") for name, table in star.items()}
    weather_star.enforce_gate(
        weather_star.gold_gate(star["dim_location"], star["dim_time"], star["dim_date"], star["fact_weather_hourly"])
    )
    facts = star.pop("fact_weather_hourly")
    for name, dim in star.items():
        dim.write.mode("overwrite").parquet(f"{warehouse}/{name}")
    by_month = facts.withColumn("month_key", month_key("date_key")).repartition("month_key")
    writer = by_month.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month_key")
    writer.parquet(f"{warehouse}/fact_weather_hourly")
    return spark.read.parquet(f"{warehouse}/fact_weather_hourly").select(*FACT_COLUMNS)


def rebuilt_facts(spark: SparkSession, root: str) -> DataFrame:
    """The fact table of a star rebuilt into a new warehouse."""
    return rebuild_star(spark, root, scratch_path(spark, "weather-rebuilt"))


def month_key(ts_or_date_key):
    return (F.col(ts_or_date_key) / 100).cast("int")


def _mark_seeded(spark: SparkSession, path: str) -> None:
    spark.range(1).select(F.current_timestamp().alias("seeded_at")).write.mode("overwrite").parquet(f"{path}_seeded")


def add_missing_facts(stored: DataFrame, seed: DataFrame, path: str) -> None:
    """Appends the facts of ``seed`` whose site and time are not stored; their ids follow the largest of both tables.

    Stored facts keep their ids and values, as they came later.
    """
    missing = weather_star.with_granularity(seed).join(stored.select(*weather_star.KEY), weather_star.KEY, "left_anti")
    largest = [t.agg(F.max("weather_id")).first()[0] or 0 for t in (stored, seed)]
    partitions = int(seed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    added = assign_ids(missing.drop("weather_id"), weather_star.KEY, max(largest) + 1, "weather_id", partitions)
    by_month = added.select(*FACT_COLUMNS, month_key("date_key").alias("month_key"))
    materialize(by_month, "seed-facts").repartition("month_key").write.mode("append").partitionBy("month_key").parquet(path)


def merge_fact_months(spark: SparkSession, silver: DataFrame, seed: DataFrame, path: str) -> int:
    """Upsert Silver into the stored fact table, reading and rewriting only touched months.

    The table is partitioned by ``month_key`` (yyyyMM). Only the months that Silver
    touches are read (partition pruning on a broadcast list of months) and merged; new ids
    continue after the largest stored id. ``seed`` (the fact table as it stood before this job)
    is taken in once, also if another job has stored facts before.
    """
    stored = read_or_none(spark, path)
    if stored is None:
        merged = weather_star.load_facts(seed, silver)
        changed = write_changed_partitions(merged.withColumn("month_key", month_key("date_key")), path, ["month_key"])
        _mark_seeded(spark, path)
        return changed
    if read_or_none(spark, f"{path}_seeded") is None:
        add_missing_facts(stored, seed, path)
        _mark_seeded(spark, path)
        stored = spark.read.parquet(path)
    months = silver.select((F.year("timestamp") * 100 + F.month("timestamp")).cast("int").alias("month_key")).distinct()
    touched = stored.join(F.broadcast(months), "month_key", "left_semi").drop("month_key")
    start = (stored.agg(F.max("weather_id")).first()[0] or 0) + 1
    merged = materialize(weather_star.load_facts(touched, silver, id_start=start), "weather-months")
    return write_changed_partitions(merged.withColumn("month_key", month_key("date_key")), path, ["month_key"])


def snapshot_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    return weather_reports.snapshot_daily_rollup(snapshot_silver(spark, root))


def import_lake(spark: SparkSession, registry: str, documents: str, warehouse: str) -> DataFrame:
    """Loads a lake of files into a new star below ``warehouse``; returns its facts with their sites.

    ``registry`` is the site registry's CSV file; below ``documents`` lie a ``weather_raw.json`` and
    a ``metadata.json`` for each site and year. An invalid registry fails the job before any write.
    Only registered sites are loaded. Files and documents that are refused are stored with their
    reason in ``import_rejects``. The dimensions are written before the facts.
    """
    sites = lake.read_registry(spark, registry)
    locations = weather_star.dim_location(sites)
    raw = materialize(lake.read_documents(spark, documents, "weather_raw.json", lake.DOCUMENT), "lake-documents")
    described = lake.read_documents(spark, documents, "metadata.json", lake.MANIFEST)
    # Files do not say when they were fetched: of two years with the same hour the earlier one counts.
    series = raw.where("reason is null").select(
        "location_id", "year", F.lit("backfill").alias("fetch_kind"), F.make_date("year", F.lit(1), F.lit(1)).cast("timestamp").alias("fetched_at"), "hourly"
    )
    manifests = described.where("reason is null").drop("file", "reason")
    refused = weather.silver_rejects(series, manifests).select("location_id", "year", "reason")
    unread = raw.unionByName(described, allowMissingColumns=True).where("reason is not null").select("file", "location_id", "year", "reason")
    unread.unionByName(refused, allowMissingColumns=True).write.parquet(f"{warehouse}/import_rejects")

    registered = series.join(locations.select("location_id"), "location_id", "left_semi")
    silver = weather.require_rows(materialize(weather.silver_rows(registered, manifests), "weather-silver"), "Silver rows")
    empty = spark.createDataFrame([], weather_star.FACT_SCHEMA)
    for name, dim in (("dim_location", locations), ("dim_date", weather_star.dim_date(silver)), ("dim_time", weather_star.dim_time(empty))):
        dim.write.parquet(f"{warehouse}/{name}")
    merge_fact_months(spark, silver, empty, f"{warehouse}/fact_weather_hourly")
    star = [spark.read.parquet(f"{warehouse}/{t}") for t in ("dim_location", "dim_time", "dim_date", "fact_weather_hourly")]
    weather_star.enforce_gate(weather_star.gold_gate(*star))
    facts = star[3].drop("month_key", "weather_id", "data_granularity")
    return facts.join(star[0], "location_id").select(*locations.columns, *[c for c in facts.columns if c != "location_id"])
