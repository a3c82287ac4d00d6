"""Column expressions shared by the operators."""

from citymetrics.functions.bands import (
    CATEGORY_LABELS,
    PM25_BANDS,
    UNKNOWN,
    categorize_pm25,
    category_rank,
)
from citymetrics.functions.dates import parse_reading_day, utc_date
from citymetrics.functions.numbers import parse_measure, rounded_mean
from citymetrics.functions.hashing import uniform

__all__ = [
    "CATEGORY_LABELS",
    "PM25_BANDS",
    "UNKNOWN",
    "categorize_pm25",
    "category_rank",
    "parse_reading_day",
    "utc_date",
    "parse_measure",
    "rounded_mean",
    "uniform",
]
