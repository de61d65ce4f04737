"""Weather history pipeline: raw archive documents -> planned fetches -> Silver -> star.

Raw documents hold one fetched range for one site: a ``time`` array of local wall-clock
minutes and 13 parallel measure arrays of number text. Documents are never exploded
before they are checked and joined to their (small) manifest, and per-document facts
such as the latest time are computed with array functions, without an explode.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.functions.parse import decimal_text, is_unparseable_number, local_minute
from aerolith.functions.text import clean_text
from aerolith.operators.dedup import keep_first
from aerolith.schemas import (
    MEASURES,
    RANGE_RULES,
    REGISTRY_COLUMNS,
    REGISTRY_TEXT_COLUMNS,
    SILVER_COLUMNS,
    ZERO_FILL_MEASURES,
)

FIRST_YEAR = 2020
LAST_YEAR = 2026
# The archive's last stored year ends early: 31 August.
LAST_YEAR_END = date(2026, 8, 31)
DEFAULT_AS_OF = date(2026, 9, 1)


@dataclass(frozen=True)
class Calendar:
    """Years covered by the archive and where the last one stops."""

    first_year: int = FIRST_YEAR
    last_year: int = LAST_YEAR
    last_year_end: date = LAST_YEAR_END

    def years(self) -> list[int]:
        return list(range(self.first_year, self.last_year + 1))


def year_start(year: Column) -> Column:
    return F.make_date(year, F.lit(1), F.lit(1))


def year_end(year: Column, cal: Calendar) -> Column:
    return F.when(year == cal.last_year, F.lit(cal.last_year_end)).otherwise(
        F.make_date(year, F.lit(12), F.lit(31))
    )


def expected_hours(year: Column, cal: Calendar) -> Column:
    """Inclusive days of the year's span x 24."""
    return ((F.datediff(year_end(year, cal), year_start(year)) + 1) * 24).cast("int")


# --- Document checks ------------------------------------------------------------------


def document_reason(hourly: str = "hourly") -> Column:
    """'no_time' when time is NULL or empty, 'ragged' when a measure array is NULL or of
    another length, else NULL (accepted)."""
    t = F.col(f"{hourly}.time")
    ragged = F.lit(False)
    for m in MEASURES:
        arr = F.col(f"{hourly}.{m}")
        ragged = ragged | arr.isNull() | (F.size(arr) != F.size(t))
    return F.when(t.isNull() | (F.size(t) == 0), "no_time").when(ragged, "ragged")


def latest_valid_time(hourly: str = "hourly") -> Column:
    """Largest element of ``time`` that parses as a local minute (NULL if none)."""
    return F.array_max(F.transform(F.col(f"{hourly}.time"), lambda t: local_minute(t)))


def document_facts(series: DataFrame) -> DataFrame:
    """One small row per document: status, length and latest parseable time (no arrays)."""
    return series.select(
        "location_id",
        "year",
        "fetch_kind",
        "fetched_at",
        document_reason().alias("reason"),
        F.when(F.col("hourly.time").isNotNull(), F.size("hourly.time")).alias("positions"),
        latest_valid_time().alias("latest_time"),
    )


def accepted_documents(series: DataFrame) -> DataFrame:
    return series.where(document_reason().isNull())


def distinct_manifests(manifests: DataFrame) -> DataFrame:
    """One manifest per (location_id, year); repeated rows are copies."""
    return manifests.dropDuplicates(["location_id", "year"])


def registry_ids(sites: DataFrame) -> DataFrame:
    return sites.select("location_id").where(F.col("location_id").isNotNull()).distinct()


def expected_partitions(sites: DataFrame, cal: Calendar = Calendar()) -> DataFrame:
    """Every registered site for every archive year, with the year's span and hours."""
    years = F.sequence(F.lit(cal.first_year), F.lit(cal.last_year))
    parts = registry_ids(sites).select("location_id", F.explode(years).alias("year"))
    y = F.col("year")
    return parts.select(
        "location_id",
        y.cast("int").alias("year"),
        year_start(y).alias("span_start"),
        year_end(y, cal).alias("span_end"),
        expected_hours(y, cal).alias("expected_hours"),
    )


def partition_state(
    sites: DataFrame, series: DataFrame, manifests: DataFrame, cal: Calendar = Calendar()
) -> DataFrame:
    """Per expected partition: manifest count, stored count, completeness and the mark."""
    docs = document_facts(series)
    latest_backfill = (
        docs.where(F.col("fetch_kind") == "backfill")
        .groupBy("location_id", "year")
        .agg(F.max_by(F.struct("reason", "positions"), "fetched_at").alias("_b"))
        .select(
            "location_id",
            "year",
            F.when(F.col("_b.reason").isNull(), F.col("_b.positions")).cast("long").alias("stored_count"),
        )
    )
    marks = (
        docs.where(F.col("reason").isNull())
        .groupBy("location_id", "year")
        .agg(F.max("latest_time").alias("mark"))
    )
    manifest_counts = distinct_manifests(manifests).select(
        "location_id", "year", F.col("record_count").cast("long").alias("manifest_count")
    )
    state = (
        expected_partitions(sites, cal)
        .join(manifest_counts, ["location_id", "year"], "left")
        .join(latest_backfill, ["location_id", "year"], "left")
        .join(marks, ["location_id", "year"], "left")
    )
    complete = F.coalesce(
        (F.col("manifest_count") == F.col("expected_hours")) & (F.col("stored_count") == F.col("expected_hours")),
        F.lit(False),
    )
    return state.withColumn("complete", complete)


def partition_completeness(
    sites: DataFrame, series: DataFrame, manifests: DataFrame, cal: Calendar = Calendar()
) -> DataFrame:
    return partition_state(sites, series, manifests, cal).select(
        "location_id", "year", "expected_hours", "manifest_count", "stored_count", "complete"
    )


def backfill_plan(
    sites: DataFrame,
    series: DataFrame,
    manifests: DataFrame,
    as_of: date = DEFAULT_AS_OF,
    cal: Calendar = Calendar(),
) -> DataFrame:
    """Per site and year: fetch the year whole ('full'), extend it ('increment') or skip.

    Past years that are not complete are fetched whole. The last year is extended from
    the day after its high-water mark to the day before ``as_of`` (capped at the year's
    end), and fetched whole when it has no mark.
    """
    state = partition_state(sites, series, manifests, cal).where(~F.col("complete"))
    is_last = F.col("year") == cal.last_year
    inc_start = F.date_add(F.to_date("mark"), 1)
    inc_end = F.least(F.date_sub(F.lit(as_of), 1), F.col("span_end"))
    action = F.when(~is_last | F.col("mark").isNull(), F.lit("full")).otherwise(F.lit("increment"))
    start = F.when(action == "full", F.col("span_start")).otherwise(inc_start)
    end = F.when(action == "full", F.col("span_end")).otherwise(inc_end)
    return (
        state.select("location_id", "year", action.alias("action"), start.alias("start_date"), end.alias("end_date"))
        .where(F.col("start_date") <= F.col("end_date"))
    )


def subset_plan(
    plan: DataFrame, sites: DataFrame, ids: Sequence[int] = (), years: Sequence[int] = ()
) -> DataFrame:
    """The plan restricted to chosen sites and years; an unknown id is an error."""
    if ids:
        spark = plan.sparkSession
        wanted = spark.createDataFrame([(int(i),) for i in ids], "location_id bigint")
        unknown = [r[0] for r in wanted.join(registry_ids(sites), "location_id", "left_anti").collect()]
        if unknown:
            raise ValueError(f"unknown location ids: {sorted(unknown)}")
        plan = plan.where(F.col("location_id").isin([int(i) for i in ids]))
    if years:
        plan = plan.where(F.col("year").isin([int(y) for y in years]))
    return plan


def high_water_marks(series: DataFrame) -> DataFrame:
    """Latest stored hour per raw partition with an accepted document, and the next day."""
    docs = document_facts(series).where(F.col("reason").isNull())
    return (
        docs.groupBy("location_id", "year")
        .agg(F.max("latest_time").alias("latest_time"))
        .select(
            "location_id",
            "year",
            F.col("latest_time").cast("timestamp_ntz").alias("latest_time"),
            F.date_add(F.to_date("latest_time"), 1).alias("next_start"),
        )
    )


# --- Entries: positions of accepted documents -----------------------------------------


def entries(docs: DataFrame) -> DataFrame:
    """One row per array position: ``pos``, ``time_text`` and the 13 measure texts."""
    zipped = F.arrays_zip(F.col("hourly.time").alias("time"), *[F.col(f"hourly.{m}").alias(m) for m in MEASURES])
    base = ["location_id", "year", "fetched_at"]
    exploded = docs.select(*base, F.posexplode(zipped).alias("pos", "_e"))
    return exploded.select(
        *base, "pos", F.col("_e.time").alias("time_text"), *[F.col(f"_e.{m}").alias(m) for m in MEASURES]
    )


def _field(name: str):
    return lambda x: x[name]


def append_partitions(series: DataFrame) -> DataFrame:
    """Fold every partition's documents into one series; stored (earlier) values win.

    Entries with an invalid time are dropped; for a repeated time the entry of the
    earliest fetch, then the lower position, is kept. A partition is one site-year, so a
    group holds at most a year of hours. One without any valid time has empty arrays.
    """
    accepted = accepted_documents(series)
    e = entries(accepted).where(local_minute(F.col("time_text")).isNotNull())
    first = keep_first(e, ["location_id", "year", "time_text"], [F.col("fetched_at"), F.col("pos")])
    nested = first.groupBy("location_id", "year").agg(
        F.sort_array(F.collect_list(F.struct(F.col("time_text").alias("time"), *MEASURES))).alias("_s")
    )
    partitions = accepted.select("location_id", "year").distinct().join(nested, ["location_id", "year"], "left")
    return partitions.withColumn("_s", F.coalesce("_s", F.array().cast(nested.schema["_s"].dataType))).select(
        "location_id",
        "year",
        F.transform("_s", lambda x: x["time"]).alias("time"),
        *[F.transform("_s", _field(m)).alias(m) for m in MEASURES],
        F.size("_s").cast("long").alias("record_count"),
        F.get("_s", F.lit(0))["time"].alias("first_time"),
        F.try_element_at("_s", F.lit(-1))["time"].alias("last_time"),
    )


def last_increments(series: DataFrame) -> DataFrame:
    """First and last day of the newest accepted increment of each partition that has one."""
    times = F.transform("hourly.time", lambda t: local_minute(t))
    days = F.struct(*[F.to_date(end(times)).cast("string").alias(n) for n, end in (("first", F.array_min), ("last", F.array_max))])
    increments = accepted_documents(series).where(F.col("fetch_kind") == "increment")
    return increments.groupBy("location_id", "year").agg(F.max_by(days, "fetched_at").alias("increment"))


def appended_manifests(appended: DataFrame, series: DataFrame, manifests: DataFrame, sites: DataFrame) -> DataFrame:
    """Fresh manifests for appended partitions: count, observed range and last increment.

    Lineage and site columns are those of the manifest before; a partition without one
    takes its site columns from the registry.
    """
    key = ["location_id", "year"]
    attributes = [c for c in REGISTRY_COLUMNS if c != "location_id"]
    registry = sites.select("location_id", F.struct(*attributes).alias("site")).dropDuplicates(["location_id"])
    old = distinct_manifests(manifests).drop("start_date", "end_date", "record_count", "ingested_at_utc")
    fresh = appended.select(
        *key,
        F.substring("first_time", 1, 10).alias("start_date"),
        F.substring("last_time", 1, 10).alias("end_date"),
        "record_count",
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'+00:00'").alias("ingested_at_utc"),
    )
    joined = fresh.join(old, key, "left").join(registry, "location_id", "left").join(last_increments(series), key, "left")
    return joined.withColumns(
        {c: F.coalesce(F.col(c), F.col(f"site.{c}")) for c in attributes}
        | {
            "last_incremental_start": F.coalesce("increment.first", "last_incremental_start"),
            "last_incremental_end": F.coalesce("increment.last", "last_incremental_end"),
        }
    ).drop("site", "increment")


# --- Silver ---------------------------------------------------------------------------


def clean_sites(df: DataFrame) -> DataFrame:
    """Registry attributes with cleaned text (accents folded, whitespace collapsed)."""
    return df.select(
        *[clean_text(F.col(c)).alias(c) if c in REGISTRY_TEXT_COLUMNS else F.col(c) for c in df.columns]
    )


def parse_measures(rows: DataFrame) -> DataFrame:
    """Number text to doubles, then zero fill, then range rules (in that order)."""
    values = {m: decimal_text(F.col(m)) for m in MEASURES}
    for m in ZERO_FILL_MEASURES:
        values[m] = F.coalesce(values[m], F.lit(0.0))
    for m, (lo, hi) in RANGE_RULES.items():
        values[m] = F.when(values[m].between(lo, hi), values[m])
    return rows.withColumns(values)


@dataclass
class SilverParts:
    """Intermediate frames of one Silver build, for metrics and quarantine."""

    used: DataFrame  # accepted documents with a manifest
    timed: DataFrame  # entries with a parsed timestamp, before deduplication
    silver: DataFrame


def build_silver_parts(series: DataFrame, manifests: DataFrame) -> SilverParts:
    sites = clean_sites(distinct_manifests(manifests).select(*REGISTRY_COLUMNS, "year"))
    used = accepted_documents(series).join(sites.select("location_id", "year"), ["location_id", "year"], "left_semi")
    e = entries(used)
    timed = e.withColumn("timestamp", local_minute(F.col("time_text"))).where(F.col("timestamp").isNotNull())
    cleaned = parse_measures(timed)
    first = keep_first(cleaned, ["location_id", "timestamp"], [F.col("fetched_at"), F.col("pos")])
    # Site columns come last, so that deduplication does not shuffle them with every hour.
    placed = first.join(sites, ["location_id", "year"])
    silver = placed.withColumn("year", F.year("timestamp")).select(*SILVER_COLUMNS)
    return SilverParts(used, timed, silver)


def silver_rows(series: DataFrame, manifests: DataFrame) -> DataFrame:
    """Clean, keyed hourly rows with site attributes: the weather Silver layer."""
    return build_silver_parts(series, manifests).silver


def silver_rejects(series: DataFrame, manifests: DataFrame) -> DataFrame:
    """Documents the Silver build ignores: no time, ragged arrays or no manifest."""
    keys = distinct_manifests(manifests).select("location_id", "year").withColumn("_m", F.lit(True))
    docs = series.select(
        "location_id",
        "year",
        "fetched_at",
        "fetch_kind",
        document_reason().alias("_r"),
        F.when(F.col("hourly.time").isNotNull(), F.size("hourly.time")).cast("int").alias("positions"),
    ).dropDuplicates(["location_id", "year", "fetched_at", "fetch_kind"])
    reason = F.coalesce(F.col("_r"), F.when(F.col("_m").isNull(), F.lit("no_manifest")))
    return (
        docs.join(keys, ["location_id", "year"], "left")
        .select("location_id", "year", "fetched_at", "fetch_kind", reason.alias("reason"), "positions")
        .where(F.col("reason").isNotNull())
    )


def silver_metrics(series: DataFrame, manifests: DataFrame) -> DataFrame:
    """Long-form run metrics of a Silver build (``measure`` is NULL for totals)."""
    spark = series.sparkSession
    parts = build_silver_parts(series, manifests)
    documents_read = series.count()
    rejected = silver_rejects(series, manifests).count()
    rows_in = parts.used.agg(F.coalesce(F.sum(F.size("hourly.time")), F.lit(0))).first()[0]
    per = []
    for m in MEASURES:
        parsed = decimal_text(F.col(m))
        per.append(F.count_if(is_unparseable_number(F.col(m))).alias(f"unparseable|{m}"))
        if m in ZERO_FILL_MEASURES:
            per.append(F.count_if(parsed.isNull()).alias(f"zero_filled|{m}"))
        if m in RANGE_RULES:
            lo, hi = RANGE_RULES[m]
            filled = F.coalesce(parsed, F.lit(0.0)) if m in ZERO_FILL_MEASURES else parsed
            per.append(F.count_if(filled.isNotNull() & ~filled.between(lo, hi)).alias(f"out_of_range|{m}"))
    timed_stats = parts.timed.agg(F.count(F.lit(1)).alias("_timed"), *per).first().asDict()
    rows_out = parts.silver.count()
    timed = timed_stats.pop("_timed")
    rows = [
        ("documents_read", None, documents_read),
        ("documents_rejected", None, rejected),
        ("rows_in", None, int(rows_in)),
        ("rows_without_time", None, int(rows_in) - timed),
        ("duplicates_removed", None, timed - rows_out),
        ("rows_out", None, rows_out),
    ]
    for m in MEASURES:
        for metric in ("unparseable", "zero_filled", "out_of_range"):
            rows.append((metric, m, int(timed_stats.get(f"{metric}|{m}", 0))))
    return spark.createDataFrame(rows, "metric string, measure string, value bigint")


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when ``df`` is empty (an empty load is an error, not a no-op)."""
    if df.isEmpty():
        raise ValueError(f"no {what} to load")
    return df

