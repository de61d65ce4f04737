"""Exact nearest sites on the globe, found in grid cells that grow until a site is near enough."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.session import materialize

EARTH_KM = 6371.0
FINEST, WHOLE = 2.0**-6, 2.0  # sides of cells, in earth radii; no two places are further apart than WHOLE


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance along a sphere, by the haversine formula."""
    def half(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(b - a) / 2), 2)

    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _cell(side: float, step: Column | None = None) -> Column:
    """The cube of space that a place lies in, or the neighbour that ``step`` (-1, 0, 1 an axis) leads to."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return F.struct(*[
        (F.floor(v / side) + (F.lit(0) if step is None else step[a])).cast("long").alias(a) for a, v in axes.items()
    ])


def nearest_site(places: DataFrame, sites: DataFrame, key: str, site_key: str) -> DataFrame:
    """Per place its ``key``, the ``site_key`` of the nearest site and ``distance_km``.

    Both tables have latitude and longitude. Places look for sites in the cells around their own,
    first in small ones; a site no further away than a cell is wide is the nearest of all. Places
    without one look again among cells twice as wide. Ties go to the smaller ``site_key``. Rows
    without a coordinate take no part, and without sites nothing is found.
    """
    located = "latitude is not null and longitude is not null"
    steps = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    around = places.where(located).select(key, "latitude", "longitude")
    known = sites.where(located).select(F.col(site_key), F.col("latitude").alias("site_lat"), F.col("longitude").alias("site_lon"), "latitude", "longitude")
    side, found = FINEST, None
    while True:
        looked = around.select("*", F.explode(steps).alias("x")).select("*", F.explode(steps).alias("y")).select("*", F.explode(steps).alias("z"))
        looked = looked.withColumn("cell", _cell(side, F.struct("x", "y", "z"))).drop("x", "y", "z")
        near = looked.join(known.select(site_key, "site_lat", "site_lon", _cell(side).alias("cell")), "cell")
        distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("site_lat"), F.col("site_lon"))
        best = near.groupBy(key).agg(F.min(F.struct(distance.alias("distance_km"), F.col(site_key))).alias("best"))
        # A little less than the width, as the straight way is shorter than that along the sphere.
        sure = materialize(best.where((F.col("best.distance_km") <= side * EARTH_KM * 0.999) | F.lit(side >= WHOLE)), "nearest")
        found = sure if found is None else found.unionByName(sure)
        around = around.join(sure.select(key), key, "left_anti")
        if side >= WHOLE or around.isEmpty():
            return found.select(key, f"best.{site_key}", "best.distance_km")
        side *= 2
