"""Distances between cities.

Cities are filed in the cells of a three-dimensional grid around the globe, so that
only cities in nearby cells are ever compared.  Unlike a grid of degrees, it needs no
special case at the poles or the date line.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance of two points given in degrees along the surface of a sphere."""
    lat, lon, other_lat, other_lon = (F.radians(c) for c in (lat, lon, other_lat, other_lon))
    half = F.pow(F.sin((other_lat - lat) / 2), 2) + F.cos(lat) * F.cos(other_lat) * F.pow(F.sin((other_lon - lon) / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def city_cells(cities: DataFrame, within_km: float) -> DataFrame:
    """``city, lat, lon`` and its grid cell ``x, y, z`` for all cities with both coordinates.

    Any two cities in one cell are at most ``within_km`` apart, and cities as close as that
    are at most two cells apart on each axis.  Of a city listed more than once, the
    least coordinates count.
    """
    if not within_km > 0:
        raise ValueError("the distance must be positive")
    # The straight line between two points at that distance is the longest one that fits into a cell.
    side = 2 * math.sin(min(within_km / EARTH_RADIUS_KM, math.pi) / 2) / math.sqrt(3) * (1 - 1e-9)
    located = cities.where(F.col("city").isNotNull() & (F.abs("lat") <= 90) & (F.abs("lon") <= 360))
    once = located.groupBy("city").agg(F.min(F.struct("lat", "lon")).alias("at")).select("city", "at.lat", "at.lon")
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return once.select("*", *[F.floor(a / F.lit(side)).alias(n) for n, a in axes.items()])


def neighbouring_cities(cells: DataFrame, within_km: float, same_cell: bool = True) -> DataFrame:
    """``city, neighbour, km`` for all pairs at most ``within_km`` apart, in both directions.

    ``cells`` come from :func:`city_cells` for the same distance.  Pairs within a cell
    can be left out, as they need no check.
    """
    steps = F.array(*[F.lit(i) for i in range(-2, 3)])
    here = cells
    for axis in "xyz":
        here = here.withColumn("step", F.explode(steps)).withColumn(f"to_{axis}", F.col(axis) + F.col("step")).drop("step")
    there = cells.select(*[F.col(c).alias(f"other_{c}") for c in cells.columns])
    close = [F.col(f"to_{axis}") == F.col(f"other_{axis}") for axis in "xyz"] + [F.col("city") != F.col("other_city")]
    if not same_cell:
        close.append(F.struct("x", "y", "z") != F.struct("to_x", "to_y", "to_z"))
    km = great_circle_km(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon"))
    return here.join(there, close).select("city", F.col("other_city").alias("neighbour"), km.alias("km")).where(F.col("km") <= within_km)
