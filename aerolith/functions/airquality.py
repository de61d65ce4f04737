"""Air-quality expressions: US AQI bands and the hash keys of the air-quality star."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# US AQI bands: (inclusive upper bound, label); anything above the last bound is Hazardous.
AQI_BANDS = [
    (50.0, "Good"),
    (100.0, "Moderate"),
    (150.0, "Unhealthy for Sensitive Groups"),
    (200.0, "Unhealthy"),
    (300.0, "Very Unhealthy"),
]
TOP_BAND = "Hazardous"


def aqi_category(aqi: Column) -> Column:
    expr = None
    for bound, label in AQI_BANDS:
        expr = F.when(aqi <= bound, label) if expr is None else expr.when(aqi <= bound, label)
    return expr.otherwise(TOP_BAND)


def location_key(city: Column, latitude: Column, longitude: Column) -> Column:
    """|xxhash64(city, latitude, longitude)| over string, double, double."""
    return F.abs(F.xxhash64(city.cast("string"), latitude.cast("double"), longitude.cast("double")))


def source_key(source: Column) -> Column:
    """|xxhash64(source)| modulo 2147483647, as an int."""
    return F.pmod(F.abs(F.xxhash64(source.cast("string"))), F.lit(2147483647)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC (the session zone is UTC)."""
    return F.to_date(ts)
