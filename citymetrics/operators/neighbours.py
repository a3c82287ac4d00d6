"""Estimates of missing PM2.5 from the nearest cities that reported that day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citymetrics.operators.forecast import usable
from citymetrics.operators.gaps import impute_air
from citymetrics.operators.places import city_cells, neighbouring_cities
from citymetrics.workspace import stored


def known_days(metrics: DataFrame) -> DataFrame:
    """``city, date, value`` of all usable stored means."""
    return metrics.where(usable(F.col("pm25_avg")) & F.col("city").isNotNull()).select("city", "date", F.col("pm25_avg").alias("value"))


def days_without_value(metrics: DataFrame, cities: DataFrame) -> DataFrame:
    """``city, date`` of every tracked, located city and calendar day of the table that lacks a usable value."""
    span = metrics.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    calendar = span.where("first IS NOT NULL").select(F.sequence("first", "last").alias("days")).scalar()
    located = cities.where("tracked AND lat IS NOT NULL AND lon IS NOT NULL").select("city").distinct()
    return located.withColumn("date", F.explode(calendar)).join(known_days(metrics), ["city", "date"], "left_anti")


def estimate_days(days: DataFrame, metrics: DataFrame, cities: DataFrame, most: int = 5, within_km: float = 1000.0) -> DataFrame:
    """Mean PM2.5 of the nearest other cities with a usable value on each of the given city days.

    At most ``most`` cities count, none farther than ``within_km``; equally near ones go
    by name.  ``donors`` is their number and ``farthest_km`` the distance of the last
    one.  A day without donors stays, without an estimate.

    Most days find enough donors among the first few neighbours.  Only the others look
    at more, four times as many in each step, so that the work hardly depends on how
    many cities lie within the distance.
    """
    days, known = stored(days, "days"), known_days(metrics).withColumnRenamed("city", "neighbour")
    of_city = Window.partitionBy("city")
    near = neighbouring_cities(city_cells(cities, within_km), within_km)
    near = near.withColumn("place", F.row_number().over(of_city.orderBy("km", "neighbour"))).withColumn("others", F.count("*").over(of_city))
    near = stored(near, "neighbours")
    all_places = near.agg(F.max("place")).first()[0] or 0
    seen, reach, found, pending = 0, 2 * most, [], days
    while not found or seen < all_places:
        options = near.where((F.col("place") <= reach) & (F.col("others") > seen))
        offers = pending.join(options, "city").join(known, ["neighbour", "date"]).select("city", "date", "place", "km", "value", "others")
        rank = F.row_number().over(Window.partitionBy("city", "date").orderBy("place"))
        best = offers.withColumn("rank", rank).where(F.col("rank") <= most).groupBy("city", "date").agg(
            F.avg("value").alias("pm25"), F.count("*").cast("int").alias("donors"), F.max("km").alias("farthest_km"), F.max("others").alias("others")
        )
        settled = best.where((F.col("donors") >= most) | (F.col("others") <= reach)).drop("others")
        found.append(stored(settled, "estimates"))
        pending = pending.join(found[-1], ["city", "date"], "left_anti")
        seen, reach = reach, 4 * reach
    estimates = days.join(reduce(DataFrame.union, found), ["city", "date"], "left")
    return estimates.select("city", "date", "pm25", F.coalesce("donors", F.lit(0)).alias("donors"), "farthest_km")


def estimate_error(metrics: DataFrame, cities: DataFrame, most: int = 5, within_km: float = 1000.0) -> DataFrame:
    """One row: mean absolute error on known days, estimated as if missing, beside that of the placeholders."""
    tracked = cities.where("tracked AND lat IS NOT NULL AND lon IS NOT NULL").select("city")
    known = known_days(metrics).join(tracked, "city", "left_semi")
    estimates = estimate_days(known.select("city", "date"), metrics, cities, most, within_km).select("city", "date", "pm25")
    placeholders = impute_air(known.select("city", F.col("date").alias("run_date")), cities)
    placeholders = placeholders.select("city", F.col("run_date").alias("date"), F.col("pm25").alias("placeholder"))
    compared = known.join(estimates.where("pm25 IS NOT NULL"), ["city", "date"]).join(placeholders, ["city", "date"])
    return compared.agg(
        F.count("*").alias("days"), F.avg(F.abs(F.col("value") - F.col("pm25"))).alias("error"),
        F.avg(F.abs(F.col("value") - F.col("placeholder"))).alias("placeholder_error"),
    )
