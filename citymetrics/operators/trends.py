"""Monthly PM2.5 with the effect of the weather taken out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citymetrics.operators.forecast import usable

#: Fewest days on which the weather's effect is estimated.
LEAST_DAYS = 10
#: Share of the weather's spread below which temperature and humidity count as one and the same.
_FLAT = 1e-12


def weather_adjusted_trend(metrics: DataFrame) -> DataFrame:
    """Per city and month: days, mean PM2.5, and the mean it would have had in the city's usual weather.

    A linear fit of PM2.5 on temperature and humidity over all of a city's days gives
    the effect of each; it is taken out of the months' means.  Only days with a usable
    PM2.5 and both weather values count.  Cities with few days, or whose weather doesn't
    allow a unique fit, have no adjusted value.

    The fit needs nothing but sums, so that both passes aggregate before they shuffle.
    """
    t, h, p = "temperature_avg", "humidity_avg", "pm25_avg"
    finite = [F.abs(c) < float("inf") for c in (t, h)]  # false for NaN, NULL without a value
    days = metrics.where(usable(F.col(p)) & finite[0] & finite[1] & F.col("city").isNotNull() & F.col("date").isNotNull())
    fit = days.groupBy("city").agg(
        F.count("*").alias("n"), F.avg(t).alias("mean_t"), F.avg(h).alias("mean_h"),
        F.var_pop(t).alias("tt"), F.var_pop(h).alias("hh"), F.covar_pop(t, h).alias("th"), F.covar_pop(p, t).alias("pt"), F.covar_pop(p, h).alias("ph"),
    )
    spread = F.col("tt") * F.col("hh") - F.col("th") * F.col("th")
    unique = (F.col("n") >= LEAST_DAYS) & (F.col("tt") > 0) & (F.col("hh") > 0) & (spread > _FLAT * F.col("tt") * F.col("hh"))
    slope_t = F.when(unique, (F.col("pt") * F.col("hh") - F.col("ph") * F.col("th")) / spread)
    slope_h = F.when(unique, (F.col("ph") * F.col("tt") - F.col("pt") * F.col("th")) / spread)
    months = days.groupBy("city", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("days"), F.avg(p).alias("pm25"), F.avg(t).alias("month_t"), F.avg(h).alias("month_h")
    )
    weather = F.col("slope_t") * (F.col("month_t") - F.col("mean_t")) + F.col("slope_h") * (F.col("month_h") - F.col("mean_h"))
    return months.join(fit.select("city", "mean_t", "mean_h", slope_t.alias("slope_t"), slope_h.alias("slope_h")), "city").select(
        "city", "month", "days", "pm25", (F.col("pm25") - weather).alias("pm25_adjusted")
    )
