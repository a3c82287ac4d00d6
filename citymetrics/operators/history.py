"""Every past version of the metrics rows.

A load adds only the rows that are new or differ from what the table held, each
marked with the load's number.  A version stands until the next one of its city day, so
nothing stored ever has to be changed, and repeating a load replaces just its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citymetrics.tables import CURATED_COLUMNS, CURATED_SCHEMA

KEY = ["city", "date"]
VALUES = [c for c in CURATED_COLUMNS if c not in KEY]
VERSIONS = T.StructType([*CURATED_SCHEMA.fields, T.StructField("first_load", T.IntegerType())])


def _versions(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(VERSIONS).parquet(store)


def metrics_as_of(spark: SparkSession, store: str, load: int) -> DataFrame:
    """The curated columns of the table as it stood after a load."""
    latest = _versions(spark, store).where(F.col("first_load") <= load).groupBy(*KEY).agg(F.max_by(F.struct(*VALUES), "first_load").alias("v"))
    return latest.select(*KEY, "v.*")


def add_load(spark: SparkSession, store: str, load: int, batch: DataFrame) -> None:
    """Store the versions that a load brings: rows of the batch that were missing or differ.

    Loads are numbered from 0 and added in order.  NULL equals NULL and NaN equals NaN.
    """
    rows = batch.select(*CURATED_COLUMNS)
    if load > 0:
        before = metrics_as_of(spark, store, load - 1).select(*KEY, F.struct(*VALUES).alias("before"))
        same = F.col("before").eqNullSafe(F.struct(*VALUES))
        rows = rows.join(before, KEY, "left").where(~same).select(*CURATED_COLUMNS)
    rows.write.mode("overwrite").parquet(f"{store}/first_load={load}")


def versions(spark: SparkSession, store: str) -> DataFrame:
    """All versions with ``first_load`` and ``last_load``, the last load after which they stood; NULL while current."""
    following = F.lead("first_load").over(Window.partitionBy(*KEY).orderBy("first_load"))
    return _versions(spark, store).withColumn("last_load", (following - 1).cast("int"))
