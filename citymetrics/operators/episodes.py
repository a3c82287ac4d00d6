"""Regional smog episodes: polluted city days that join up across space and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citymetrics.functions.bands import UNHEALTHY_OR_WORSE
from citymetrics.operators.components import connected_components
from citymetrics.operators.places import city_cells, neighbouring_cities
from citymetrics.workspace import stored


def smog_episodes(metrics: DataFrame, cities: DataFrame, within_km: float = 1000.0) -> DataFrame:
    """One row per episode, with its span, first city, size and peak.

    A polluted day is a city day labelled Unhealthy or worse.  Two of them are linked if
    they are consecutive days of one city, or fall on the same date in cities at most
    ``within_km`` apart; an episode is everything linked directly or through others.
    Cities without coordinates only link to themselves.  ``first_city`` is the least
    name on the first day, ``peak_pm25`` the greatest value that is a number.

    Instead of linking all pairs of a crowded region, every city day is linked to two
    meeting points: its city's unbroken run of polluted days, and its map cell on that
    date, inside which all cities are close enough.  Only cities in different cells are
    compared, once for all dates.
    """
    polluted = metrics.where(F.col("pollution_category").isin(*UNHEALTHY_OR_WORSE) & F.col("city").isNotNull() & F.col("date").isNotNull())
    # Within a run of consecutive days, date and rank grow alike.
    place = F.dense_rank().over(Window.partitionBy("city").orderBy("date"))
    run = F.concat_ws("|", F.lit("run"), F.date_sub("date", place), "city")
    cells = stored(city_cells(cities, within_km), "city-cells")
    cell = F.when(F.col("x").isNotNull(), F.concat_ws("|", F.lit("cell"), "date", "x", "y", "z"))
    days = polluted.select("city", "date", "pm25_avg", run.alias("run")).join(cells.select("city", "x", "y", "z"), "city", "left")
    days = stored(days.select("city", "date", "pm25_avg", "run", cell.alias("cell")), "polluted-days")

    pairs = neighbouring_cities(cells, within_km, same_cell=False).where("city < neighbour").select("city", "neighbour")
    here, there = days.select("city", "date", F.col("cell").alias("a")), days.select(F.col("city").alias("neighbour"), "date", F.col("cell").alias("b"))
    across = here.join(pairs, "city").join(there, ["neighbour", "date"]).select("a", "b").distinct()
    links = days.where("cell IS NOT NULL").select(F.col("run").alias("a"), F.col("cell").alias("b")).union(across)
    # A run that meets no cell is an episode by itself.
    component = F.coalesce("component", "run")
    grouped = days.join(connected_components(links), F.col("run") == F.col("node"), "left").groupBy(component.alias("episode"))
    return grouped.agg(
        F.min("date").alias("start_date"),
        F.min(F.struct("date", "city"))["city"].alias("first_city"),
        F.max("date").alias("end_date"),
        F.countDistinct("city").alias("cities"),
        F.count("*").alias("city_days"),
        F.max(F.when(~F.isnan("pm25_avg"), F.col("pm25_avg"))).alias("peak_pm25"),
    ).drop("episode")
