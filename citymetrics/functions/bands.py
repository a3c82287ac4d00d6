"""PM2.5 severity bands as native Spark expressions.

The bands follow the US EPA PM2.5 breakpoints.  Upper bounds are inclusive.
Negative values, NULL and text that is not a number are ``Unknown``; anything
above the last bound, +Infinity and NaN are ``Hazardous`` (Spark orders NaN
above every number, so NaN falls through every ``<=`` test).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive upper bound of each band in µg/m³, with its label, in rising order.
PM25_BANDS: list[tuple[float, str]] = [
    (12.0, "Good"),
    (35.4, "Moderate"),
    (55.4, "Unhealthy for Sensitive Groups"),
    (150.4, "Unhealthy"),
    (250.4, "Very Unhealthy"),
]
# Label of everything above the last bound.
HAZARDOUS = "Hazardous"
# Label of missing, negative or unreadable values.
UNKNOWN = "Unknown"
# Labels in severity order; a label's position is its rank (0 to 5).
CATEGORY_LABELS: list[str] = [label for _, label in PM25_BANDS] + [HAZARDOUS]
# Labels counted as "Unhealthy or worse" by the streak and summary reports.
UNHEALTHY_OR_WORSE: list[str] = ["Unhealthy", "Very Unhealthy", "Hazardous"]


def categorize_pm25(value: Column) -> Column:
    """Severity label of a PM2.5 value given as a double column."""
    expr = F.when(value.isNull() | (value < F.lit(0.0)), F.lit(UNKNOWN))
    for upper, label in PM25_BANDS:
        expr = expr.when(value <= F.lit(upper), F.lit(label))
    return expr.otherwise(F.lit(HAZARDOUS))


def category_rank(category: Column) -> Column:
    """Severity rank 0..5 of an exact label; -1 for anything else or NULL."""
    expr = None
    for rank, label in enumerate(CATEGORY_LABELS):
        cond = category == F.lit(label)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr.otherwise(F.lit(-1)).cast("int")
