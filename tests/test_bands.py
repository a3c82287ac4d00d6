import math

import pytest
from pyspark.sql import functions as F

from citymetrics.functions import categorize_pm25, category_rank, parse_measure

# The upper limit of each band, the value just above it, and one well inside the next.
CASES = [
    (0.0, "Good"), (7.3, "Good"), (12.0, "Good"), (math.nextafter(12.0, 13), "Moderate"),
    (21.7, "Moderate"), (35.4, "Moderate"), (35.41, "Unhealthy for Sensitive Groups"),
    (55.4, "Unhealthy for Sensitive Groups"), (55.43, "Unhealthy"), (97.2, "Unhealthy"),
    (150.4, "Unhealthy"), (150.6, "Very Unhealthy"), (250.4, "Very Unhealthy"), (250.5, "Hazardous"),
    (8123.5, "Hazardous"), (None, "Unknown"), (-3.2, "Unknown"), (-0.001, "Unknown"),
    (math.nan, "Hazardous"), (math.inf, "Hazardous"), (-math.inf, "Unknown"),
]


@pytest.mark.parametrize("value,label", CASES)
def test_band_of_number(spark, value, label):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(categorize_pm25(F.col("v"))).first()[0] == label


@pytest.mark.parametrize(
    "text,label", [("8.25", "Good"), ("offline", "Unknown"), ("12 µg", "Unknown"), ("  33.1", "Moderate"), ("4e2", "Hazardous")]
)
def test_band_of_text(spark, text, label):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(categorize_pm25(parse_measure(F.col("v")))).first()[0] == label


def test_ranks(spark):
    labels = ["Good", "Moderate", "Unhealthy for Sensitive Groups", "Unhealthy", "Very Unhealthy", "Hazardous",
              "Unknown", "", None, "good"]
    df = spark.createDataFrame([(x,) for x in labels], "c string")
    got = [r[0] for r in df.select(category_rank(F.col("c"))).collect()]
    assert got == [0, 1, 2, 3, 4, 5, -1, -1, -1, -1]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("12", 12.0), ("-1", -1.0), (" 15 ", 15.0), ("1e3", 1000.0), ("2.5E-1", 0.25), ("NaN", math.nan),
        ("nan", math.nan), ("Infinity", math.inf), ("-INFINITY", -math.inf), ("12,5", None), ("≈14", None),
        ("n/a", None), ("", None), ("-", None), ("null", None), ("1d", None), ("x", None), (None, None),
        ("+Infinity", math.inf), (".5", 0.5), ("5.", 5.0), ("1e", None), ("+-1", None), ("0x1p3", None),
        ("1_000", None), ("12\n", None), ("15000", 15000.0), ("-0.01", -0.01),
    ],
)
def test_measure_text(spark, text, expected):
    got = spark.createDataFrame([(text,)], "v string").select(parse_measure(F.col("v"))).first()[0]
    if expected is None:
        assert got is None
    elif math.isnan(expected):
        assert math.isnan(got)
    else:
        assert got == expected
