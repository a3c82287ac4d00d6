"""Relational export of the metrics table through Spark's JDBC source.

The merge itself runs in Spark: rows already in the database table whose
keys the export does not carry are read back and kept, the union is staged
to Parquet (so the table is never read and overwritten by the same plan), and
the result replaces the table contents with ``truncate``, which keeps the
table definition.  The rows are written by a single task, so the insert is
one database transaction; the metrics table holds one row per city and day,
a size a relational database is meant for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citymetrics.operators.merge import merge_rows
from citymetrics.tables import METRICS_COLUMNS, METRICS_SCHEMA

# Column type of the text key when the export creates the table: key columns need a
# bounded type.  Other text columns keep the dialect's default, which also binds NULLs.
CREATE_COLUMN_TYPES = "city VARCHAR(512)"


def _options(url: str) -> dict[str, str]:
    opts = {"url": url}
    if url.startswith("jdbc:derby:"):
        opts["driver"] = "org.apache.derby.jdbc.EmbeddedDriver"
    return opts


def read_table(spark: SparkSession, url: str, table: str) -> DataFrame:
    """Read a metrics table back from the database, columns in table order."""
    df = spark.read.format("jdbc").options(**_options(url), dbtable=table).load()
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in METRICS_SCHEMA.fields])


def _existing(spark: SparkSession, url: str, table: str) -> DataFrame | None:
    try:
        df = read_table(spark, url, table)
        df.schema  # resolves the table, failing when it is absent
        return df
    except Exception:  # the table does not exist yet
        return None


def upsert_table(spark: SparkSession, merged: DataFrame, url: str, table: str, staging_path: str) -> None:
    """Make the database table hold ``merged`` plus its own rows for keys ``merged`` lacks."""
    rows = merged.select(*METRICS_COLUMNS)
    existing = _existing(spark, url, table)
    if existing is not None:
        rows = merge_rows(existing, rows)
    rows.write.mode("overwrite").parquet(staging_path)
    staged = spark.read.schema(METRICS_SCHEMA).parquet(staging_path).select(*METRICS_COLUMNS)
    (
        staged.coalesce(1)
        .write.format("jdbc")
        .options(**_options(url), dbtable=table)
        .option("truncate", "true")
        .option("createTableColumnTypes", CREATE_COLUMN_TYPES)
        .mode("overwrite")
        .save()
    )

