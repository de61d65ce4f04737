"""Weather star schema: registry checks, dimensions, fact upserts, snapshots and gates.

The fact table is keyed by (location_id, timestamp) with a surrogate ``weather_id`` that
survives updates. Archive rows update measures and keep the stored granularity label;
snapshot rows update measures and relabel the row 'realtime'.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolith.functions.calendar import date_key, hour_dimension, weather_calendar
from aerolith.functions.parse import json_elements, json_object, local_minute, nan_to_null, truncate_to_int
from aerolith.operators.dedup import keep_first
from aerolith.operators.ids import assign_ids
from aerolith.operators.merge import partial_upsert, type1_upsert
from aerolith.operators.quality import fail_if_rows
from aerolith.plans.weather import clean_sites
from aerolith.schemas import (
    FACT_COLUMNS,
    LOCATION_TEXT_LIMITS,
    MEASURES,
    REGISTRY_COLUMNS,
    SNAPSHOT_SILVER_COLUMNS,
)

KEY = ["location_id", "timestamp"]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("weather_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("date_key", T.IntegerType()),
        T.StructField("time_key", T.IntegerType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("data_granularity", T.StringType()),
    ]
    + [T.StructField(m, T.IntegerType() if m == "weather_code" else T.DoubleType()) for m in MEASURES]
)
HISTORICAL = "historical"
REALTIME = "realtime"

# --- Registry -------------------------------------------------------------------------


def registry_problems(sites: DataFrame) -> DataFrame:
    """One row per problem: missing columns, repeated ids, columns with NULL cells."""
    spark = sites.sparkSession
    schema = "check string, subject string, occurrences bigint"
    missing = [c for c in REGISTRY_COLUMNS if c not in sites.columns]
    out = spark.createDataFrame([("missing_column", c, 0) for c in missing], schema)
    if "location_id" in sites.columns:
        dups = (
            sites.groupBy("location_id")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(
                F.lit("duplicate_id").alias("check"),
                F.col("location_id").cast("string").alias("subject"),
                F.col("occurrences").cast("long"),
            )
        )
        out = out.unionByName(dups)
    present = [c for c in REGISTRY_COLUMNS if c in sites.columns]
    if present:
        counts = sites.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in present])
        stacked = counts.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("subject"), F.col(c).cast("long").alias("occurrences")) for c in present])
            ).alias("p")
        ).select(F.lit("null_value").alias("check"), "p.subject", "p.occurrences")
        out = out.unionByName(stacked.where(F.col("occurrences") > 0))
    return out


def validate_registry(sites: DataFrame) -> None:
    fail_if_rows(registry_problems(sites), "the site registry is invalid")


def dim_location(sites: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Registry with cleaned text, after validation; type-1 upsert into ``existing``."""
    validate_registry(sites)
    dim = clean_sites(sites.select(*REGISTRY_COLUMNS))
    return type1_upsert(existing, dim, ["location_id"]) if existing is not None else dim


def dim_date(*timestamps: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Every local date among the given frames' ``timestamp`` columns."""
    dates = None
    for df in timestamps:
        d = df.select(F.to_date("timestamp").alias("full_date"))
        dates = d if dates is None else dates.unionByName(d)
    dim = weather_calendar(dates.where(F.col("full_date").isNotNull()).distinct(), "full_date")
    return type1_upsert(existing, dim, ["date_key"]) if existing is not None else dim


def dim_time(facts: DataFrame) -> DataFrame:
    """The 24 hours of the day, for the star that ``facts`` belongs to."""
    hours = facts.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
    return hour_dimension(hours, "hour")


# --- Facts ----------------------------------------------------------------------------


def fact_values(rows: DataFrame) -> DataFrame:
    """Key, date and time keys and measures of incoming rows (NaN to NULL, integer code)."""
    measures = [
        (truncate_to_int(F.col(m)) if m == "weather_code" else nan_to_null(F.col(m).cast("double"))).alias(m)
        for m in MEASURES
    ]
    return rows.select(
        F.col("location_id").cast("long").alias("location_id"),
        date_key(F.col("timestamp")).alias("date_key"),
        F.hour("timestamp").cast("int").alias("time_key"),
        F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
        *measures,
    )


def with_new_ids(
    target: DataFrame, source: DataFrame, partitions: int | None = None, start: int | None = None
) -> DataFrame:
    """Source rows with ``weather_id`` filled for keys the target lacks (NULL otherwise).

    New ids start after the target's largest id, or at ``start`` when the target is only
    part of the table. ``partitions`` defaults to the session's shuffle parallelism.
    """
    if partitions is None:
        partitions = int(source.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    new_keys = source.select(*KEY).join(target.select(*KEY), KEY, "left_anti")
    if start is None:
        start = (target.agg(F.max("weather_id")).first()[0] or 0) + 1
    ids = assign_ids(new_keys, KEY, start, "weather_id", partitions)
    return source.join(ids, KEY, "left")


def upsert_facts(
    target: DataFrame,
    source: DataFrame,
    granularity_on_match: str | None,
    granularity_on_insert: str,
    id_start: int | None = None,
) -> DataFrame:
    """Merge fact rows on (location_id, timestamp).

    Matched keys keep ``weather_id``; date and time keys and every measure take the
    source's value (NULL included). ``granularity_on_match`` relabels matched rows (None
    keeps the stored label). New keys get a fresh id and ``granularity_on_insert``.
    """
    src = with_new_ids(target, fact_values(source), start=id_start)
    on_update = {}
    if granularity_on_match is not None:
        on_update["data_granularity"] = F.lit(granularity_on_match)
    return partial_upsert(
        target.select(*FACT_COLUMNS),
        src,
        KEY,
        update=["date_key", "time_key", *MEASURES],
        on_update=on_update,
        on_insert={"data_granularity": F.lit(granularity_on_insert), "weather_id": F.col("s.weather_id")},
    )


def load_facts(facts: DataFrame, silver: DataFrame, id_start: int | None = None) -> DataFrame:
    """Archive upsert: stored labels (even 'realtime') are kept; inserts are 'historical'."""
    return upsert_facts(with_granularity(facts), silver, None, HISTORICAL, id_start)


def with_granularity(facts: DataFrame, default: str = HISTORICAL) -> DataFrame:
    """Additive migration: add ``data_granularity`` (reading ``default``) if it is absent,
    at its place after ``timestamp``. A table that has it is returned unchanged."""
    if "data_granularity" in facts.columns:
        return facts
    cols = []
    for c in facts.columns:
        cols.append(F.col(c))
        if c == "timestamp":
            cols.append(F.lit(default).alias("data_granularity"))
    return facts.select(*cols)


# --- Snapshots ------------------------------------------------------------------------

CURRENT_SCHEMA = T.StructType().add(
    "current",
    T.StructType([T.StructField("time", T.StringType())] + [T.StructField(m, T.DoubleType()) for m in MEASURES]),
)


def _snapshot_runs(snapshots: DataFrame) -> DataFrame:
    """Distinct runs with their results' texts and a refusal status (NULL when usable).

    A payload that is one object is a single result.
    """
    runs = snapshots.dropDuplicates(["run_ts", "location_ids", "payload"])
    payload = F.col("payload")
    single = F.when(json_object(payload, CURRENT_SCHEMA).isNotNull(), F.array(payload))
    results = F.coalesce(json_elements(payload), single)
    n = F.size("results")
    status = F.when(F.col("results").isNull(), "malformed").when(n != F.size("location_ids"), "count_mismatch")
    return runs.select("run_ts", "location_ids", results.alias("results")).withColumn("status", status)


def _snapshot_results(snapshots: DataFrame) -> DataFrame:
    ok = _snapshot_runs(snapshots).where(F.col("status").isNull())
    size = F.size("results").cast("int").alias("results")
    texts = ok.select("run_ts", "location_ids", size, F.posexplode("results").alias("position", "r"))
    exploded = texts.withColumn("r", F.from_json("r", CURRENT_SCHEMA))
    return exploded.select(
        "run_ts",
        "results",
        F.col("position").cast("int").alias("position"),
        F.col("location_ids")[F.col("position")].alias("location_id"),
        F.col("r.current").alias("current"),
        local_minute(F.col("r.current.time")).alias("timestamp"),
    )


def snapshot_silver(snapshots: DataFrame, sites: DataFrame) -> DataFrame:
    """Snapshot Silver: result i of a run belongs to the run's i-th requested site.

    Measures are taken as reported (no cleaning). Site columns come from the registry as
    they are, NULL for an unregistered id.
    """
    rows = _snapshot_results(snapshots).where(F.col("timestamp").isNotNull())
    first = keep_first(rows, ["run_ts", "location_id", "timestamp"], [F.col("position")])
    registry = sites.select(*REGISTRY_COLUMNS).dropDuplicates(["location_id"])
    joined = first.join(registry, "location_id", "left")
    return joined.select(
        "run_ts",
        *REGISTRY_COLUMNS,
        "timestamp",
        F.lit(REALTIME).alias("data_granularity"),
        *[F.col(f"current.{m}").alias(m) for m in MEASURES],
    ).select(*SNAPSHOT_SILVER_COLUMNS)


def snapshot_rejects(snapshots: DataFrame) -> DataFrame:
    """Runs refused whole, and results skipped for a missing or unparseable time."""
    runs = _snapshot_runs(snapshots)
    whole = runs.where(F.col("status").isNotNull()).select(
        "run_ts",
        F.col("status").alias("reason"),
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("long").alias("location_id"),
        F.when(F.col("results").isNotNull(), F.size("results")).cast("int").alias("results"),
    )
    skipped = _snapshot_results(snapshots).where(F.col("timestamp").isNull()).select(
        "run_ts", F.lit("no_time").alias("reason"), "position", "location_id", "results"
    )
    return whole.unionByName(skipped)


def apply_snapshots(facts: DataFrame, snapshot_rows: DataFrame, id_start: int | None = None) -> DataFrame:
    """Upsert snapshot rows; per key the latest run wins and touched rows become 'realtime'."""
    latest = keep_first(snapshot_rows, KEY, [F.col("run_ts").desc()])
    return upsert_facts(with_granularity(facts), latest, REALTIME, REALTIME, id_start)


# --- Gates and constraints ------------------------------------------------------------


def gold_gate(dim_loc: DataFrame, dim_hours: DataFrame, dim_dates: DataFrame, facts: DataFrame) -> DataFrame:
    """Row counts and key uniqueness of the loaded star, as (check, observed, passed)."""
    spark = facts.sparkSession
    locations = dim_loc.count()
    hours = dim_hours.count()
    dates = dim_dates.count()
    per_key = facts.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n"))
    fact_stats = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("facts"), F.count_if(F.col("_n") > 1).alias("dup")
    ).first()
    n_facts, dup = int(fact_stats["facts"]), int(fact_stats["dup"])
    rows = [
        ("locations", locations, locations > 0),
        ("hours", hours, hours == 24),
        ("facts", n_facts, n_facts > 0),
        ("fact_duplicate_keys", dup, dup == 0),
        ("dates", dates, True),
    ]
    return spark.createDataFrame(rows, "check string, observed bigint, passed boolean")


def enforce_gate(gate: DataFrame) -> DataFrame:
    failed = [r["check"] for r in gate.collect() if not r["passed"]]
    if failed:
        raise ValueError(f"weather gold gate failed: {failed}")
    return gate


def gold_constraints(
    dim_loc: DataFrame, dim_hours: DataFrame, dim_dates: DataFrame, facts: DataFrame
) -> DataFrame:
    """Violations per database constraint of the star; all eight rows always appear."""
    spark = facts.sparkSession

    def rows_in_dup(keys: Sequence[str]) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0))

    id_dup = facts.groupBy("weather_id").agg(F.count(F.lit(1)).alias("_n")).agg(rows_in_dup(["weather_id"])).first()[0]
    key_dup = facts.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n")).agg(rows_in_dup(KEY)).first()[0]
    loc = dim_loc.select("location_id").distinct().withColumn("_l", F.lit(1))
    day = dim_dates.select("date_key").distinct().withColumn("_d", F.lit(1))
    hrs = dim_hours.select("time_key").distinct().withColumn("_h", F.lit(1))
    refs = (
        facts.select("location_id", "date_key", "time_key", "timestamp")
        .join(loc, "location_id", "left")
        .join(day, "date_key", "left")
        .join(hrs, "time_key", "left")
        .agg(
            F.count_if(F.col("_l").isNull()).alias("fact_location_ref"),
            F.count_if(F.col("_d").isNull()).alias("fact_date_ref"),
            F.count_if(F.col("_h").isNull()).alias("fact_time_ref"),
            F.count_if(
                F.col("location_id").isNull() | F.col("date_key").isNull() | F.col("time_key").isNull() | F.col("timestamp").isNull()
            ).alias("fact_not_null"),
        )
        .first()
    )
    too_long = F.lit(False)
    for c, limit in LOCATION_TEXT_LIMITS.items():
        too_long = too_long | (F.length(c) > limit)
    locs = dim_loc.agg(
        F.count_if(F.col("city").isNull()).alias("location_city_not_null"),
        F.count_if(too_long).alias("location_text_length"),
    ).first()
    rows = [
        ("fact_id_unique", int(id_dup)),
        ("fact_key_unique", int(key_dup)),
        ("fact_location_ref", refs["fact_location_ref"]),
        ("fact_date_ref", refs["fact_date_ref"]),
        ("fact_time_ref", refs["fact_time_ref"]),
        ("fact_not_null", refs["fact_not_null"]),
        ("location_city_not_null", locs["location_city_not_null"]),
        ("location_text_length", locs["location_text_length"]),
    ]
    return spark.createDataFrame(rows, "constraint_name string, violations bigint")
