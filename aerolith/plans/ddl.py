"""Idempotent creation of the layer tables: empty Parquet tables with fixed schemas.

Schemas are taken from the builders themselves (applied to empty input), so a table
created here always matches what the jobs write. Existing tables are left untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.plans import aqi, weather_star
from aerolith.schemas import MESSAGE_SCHEMA, REGISTRY_COLUMNS
from aerolith.session import ensure_utc


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


def ensure_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> bool:
    """Create an empty table with ``df``'s schema at ``path`` unless one exists."""
    spark = df.sparkSession
    if _exists(spark, path):
        return False
    writer = df.limit(0).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def weather_star_tables(spark: SparkSession) -> dict[str, DataFrame]:
    sites = spark.createDataFrame(
        [], "location_id bigint, city string, district string, state string, country string, "
        "latitude double, longitude double, timezone string"
    ).select(*REGISTRY_COLUMNS)
    facts = spark.createDataFrame([], weather_star.FACT_SCHEMA)
    return {
        "dim_location": sites,
        "dim_date": weather_star.dim_date(facts),
        "dim_time": weather_star.dim_time(facts).limit(0),
        "fact_weather_hourly": facts.withColumn("month_key", F.lit(None).cast("int")),
    }


def aqi_tables(spark: SparkSession) -> dict[str, DataFrame]:
    bronze = aqi.parse_messages(spark.createDataFrame([], MESSAGE_SCHEMA))
    silver = aqi.silver_candidates(
        bronze.withColumn("late", F.lit(False)).withColumn("watermark", F.lit(None).cast("timestamp"))
    ).select(*aqi.SILVER_AQI_COLUMNS)
    star = aqi.build_star(silver)
    return {
        "bronze": bronze,
        "silver": silver,
        "dim_location": star.dim_location,
        "dim_date": star.dim_date,
        "dim_source": star.dim_source,
        "fact_air_quality": star.fact,
    }


def create_all(spark: SparkSession, weather_root: str, aqi_root: str) -> list[str]:
    """Create every missing table; returns the paths created."""
    ensure_utc(spark)
    created = []
    for name, df in weather_star_tables(spark).items():
        path = f"{weather_root}/{name}"
        parts = ("month_key",) if name == "fact_weather_hourly" else ()
        if ensure_table(df, path, parts):
            created.append(path)
    for name, df in aqi_tables(spark).items():
        path = f"{aqi_root}/tables/{name}"
        if ensure_table(df, path):
            created.append(path)
    return created
