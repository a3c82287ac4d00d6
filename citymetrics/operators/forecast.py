"""Forecasts of daily PM2.5 per city, with a back-test.

Daily values scatter widely around a level that moves slowly, so the forecast is the
median of a city's newest values.  How many of them count is each city's own choice:
the number that would have forecast its past best.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Numbers of newest values whose median is tried; 1 repeats the last value.
MEMORIES = [1, 7, 14, 28, 56, 112, 366]
#: Earlier periods, each as long as the forecast, on which the memories compete.
TRIALS = 6


def usable(pm25: Column) -> Column:
    """Whether a stored mean can be trusted: from 0 to 1000 and not missing."""
    return F.coalesce(pm25.between(0, 1000), F.lit(False))


def levels(metrics: DataFrame, first_day: dt.date, horizon: int) -> DataFrame:
    """``city, level, last_value``: what is expected on each day from ``first_day`` on.

    Learns from usable values before ``first_day`` only.  A city without enough past
    for a trial takes all of its newest values.
    """
    past = metrics.where(usable(F.col("pm25_avg")) & (F.col("date") < F.lit(first_day)) & F.col("city").isNotNull())
    past = past.select("city", "date", F.col("pm25_avg").alias("value"))
    # Period 0 is the forecast itself, the others lie before it.
    starts = F.array(*[F.struct(F.lit(i).alias("trial"), F.lit(first_day - dt.timedelta(i * horizon)).alias("start")) for i in range(TRIALS + 1)])
    known = past.withColumn("period", F.explode(F.filter(starts, lambda s: s["start"] > F.col("date"))))
    age = F.row_number().over(Window.partitionBy("city", "period").orderBy(F.desc("date")))
    medians = [F.median(F.when(F.col("age") <= n, F.col("value"))).alias(f"m{n}") for n in MEMORIES]
    levels = known.withColumn("age", age).where(F.col("age") <= max(MEMORIES)).groupBy("city", "period.trial").agg(*medians)
    trial = F.ceil(F.datediff(F.lit(first_day), "date") / F.lit(horizon)).cast("int")
    errors = past.withColumn("trial", trial).join(levels, ["city", "trial"]).groupBy("city").agg(
        *[F.sum(F.abs(F.col("value") - F.col(f"m{n}"))).alias(f"e{n}") for n in MEMORIES]
    )
    # The least error wins, ties go to the longest memory.
    best = F.array_min(F.array(*[F.struct(F.coalesce(f"e{n}", F.lit(0.0)), F.lit(-n), F.col(f"m{n}").alias("level")) for n in MEMORIES]))
    return levels.where("trial = 0").join(errors, "city", "left").select("city", best["level"].alias("level"), F.col("m1").alias("last_value"))


def forecast_days(expected: DataFrame, first_day: dt.date, horizon: int) -> DataFrame:
    """``city, date, forecast`` for every city and each of the ``horizon`` days from ``first_day`` on."""
    days = F.sequence(F.lit(first_day), F.lit(first_day + dt.timedelta(horizon - 1)))
    return expected.select("city", F.explode(days).alias("date"), F.col("level").alias("forecast"))


def forecast_error(expected: DataFrame, metrics: DataFrame, first_day: dt.date, horizon: int) -> DataFrame:
    """One row: mean absolute error of the forecast and of repeating the last value, over usable stored days."""
    last_day = first_day + dt.timedelta(horizon - 1)
    actual = metrics.where(usable(F.col("pm25_avg")) & F.col("date").between(F.lit(first_day), F.lit(last_day)))
    return actual.join(expected, "city").agg(
        F.count("*").alias("days"),
        F.avg(F.abs(F.col("pm25_avg") - F.col("level"))).alias("error"),
        F.avg(F.abs(F.col("pm25_avg") - F.col("last_value"))).alias("last_value_error"),
    )
