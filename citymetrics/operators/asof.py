"""The weather as it was known when an air reading landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citymetrics.operators.cleaning import clean_air, clean_weather

HOUR_MICROS = 3_600_000_000


def weather_at_landing(air_raw: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """Each clean air reading with its city's newest weather reading landed by then.

    Of weather readings landed at the same moment, the one with the greatest id counts;
    readings without any value don't.  An air reading without earlier weather stays,
    with NULLs.  Re-landed copies count once.

    The latest weather is carried along within each hour of each city, and from hour to
    hour through one row per hour, so a city with very many readings is spread over
    tasks by time.
    """
    air = clean_air(air_raw, ["reading_id", "landed_at"]).dropDuplicates(["reading_id"]).select("reading_id", "city", "landed_at", "pm25")
    weather = clean_weather(weather_raw, ["reading_id", "landed_at"]).dropDuplicates(["reading_id"])
    weather = weather.where("(temperature IS NOT NULL OR humidity IS NOT NULL) AND landed_at IS NOT NULL")
    known = F.struct("landed_at", "reading_id", "temperature", "humidity")
    hour = F.floor(F.unix_micros("landed_at") / F.lit(HOUR_MICROS)).alias("hour")
    weather = weather.select("city", hour, "landed_at", "reading_id", known.alias("known"))

    both = air.select("*", hour).unionByName(weather, allowMissingColumns=True)
    # Weather comes before air readings of the same moment.
    so_far = Window.partitionBy("city", "hour").orderBy("landed_at", F.col("known").isNull(), "reading_id").rowsBetween(Window.unboundedPreceding, 0)
    within = both.withColumn("latest", F.last("known", ignorenulls=True).over(so_far)).where("known IS NULL")

    newest = weather.groupBy("city", "hour").agg(F.max("known").alias("newest"))
    # An hour whose first air readings come before any weather takes over from the hours before it.
    asked = within.where("latest IS NULL AND landed_at IS NOT NULL").select("city", "hour").distinct()
    hours = asked.unionByName(newest, allowMissingColumns=True)
    before = Window.partitionBy("city").orderBy("hour", F.col("newest").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.withColumn("carried", F.last("newest", ignorenulls=True).over(before)).where("newest IS NULL")
    found = within.join(carried.select("city", "hour", "carried"), ["city", "hour"], "left")
    weather_then = F.coalesce("latest", "carried")
    return found.select(
        "reading_id",
        "city",
        "landed_at",
        "pm25",
        weather_then["reading_id"].alias("weather_reading_id"),
        weather_then["landed_at"].alias("weather_landed_at"),
        weather_then["temperature"].alias("temperature"),
        weather_then["humidity"].alias("humidity"),
    )
