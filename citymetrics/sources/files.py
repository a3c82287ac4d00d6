"""File layers: the landed raw layer, curated Parquet and CSV outputs, published copies.

* The raw layer is Parquet partitioned by ``run_date``.  Landing a run date
  uses dynamic partition overwrite, so a rerun replaces only its own dates and
  repeating a run changes nothing.
* The curated output is Parquet partitioned by ``date`` plus a headed CSV.
  NULL is written as an empty cell and read back as NULL (never NaN), NaN as
  ``NaN``, empty text as ``""``; timestamps keep microseconds and their offset.
* Every read declares its schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options shared by writer and reader so a round trip is lossless.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "nanValue": "NaN",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    # City spellings with surrounding spaces are distinct cities: never trim.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_partitioned(
    df: DataFrame, path: str, partition_col: str, fmt: str = "parquet", keyed: bool = True
) -> None:
    """Write ``df`` under ``path`` partitioned by one column, replacing only the partitions it holds.

    A ``keyed`` table has at most one row per city in each partition, so each
    partition becomes one file, and as many tasks write as the session has shuffle
    partitions.  In other layers a partition can hold an outsized share of the rows;
    they are rebalanced instead, which splits large partitions over several tasks.
    """
    if keyed:
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartition(tasks, partition_col)
    else:
        df = df.hint("rebalance", partition_col)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .format(fmt)
        .save(path)
    )


def replace_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace everything under ``path`` by a keyed table partitioned by one column, one file each."""
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartition(tasks, partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(partition_col)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a partitioned Parquet folder with a declared schema, columns in schema order."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[f.name for f in schema.fields])


def write_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with headed CSV files of ``df``."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


# On reading, blank (unquoted empty) cells already come back as NULL; a marker that never
# occurs as the NULL spelling keeps a quoted empty cell ("") as empty text.  Quoted cells
# may hold line breaks.
_CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "multiLine": "true"}


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files with a declared schema; a folder without files is an error."""
    df = spark.read.schema(schema).options(**_CSV_READ_OPTIONS).csv(path)
    if not df.inputFiles():
        raise FileNotFoundError(f"no CSV files under {path}")
    return df


def publish(df: DataFrame, target: str | None, partition_col: str) -> bool:
    """Make a target location (any Hadoop URI) an exact copy of a layer; skip quietly without a target.

    Partitions that the layer no longer holds disappear from the target.
    """
    if not target:
        return False
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(partition_col)
        .parquet(target)
    )
    return True


def _read_json_lines(spark: SparkSession, path: str, measures: list[str]) -> DataFrame:
    """JSON lines with all values as text; ``broken_line`` holds the text of a line that is not valid JSON."""
    fields = [T.StructField(c, T.StringType()) for c in ["city", "date", *measures, "source"]]
    fields += [T.StructField("run_date", T.DateType()), T.StructField("broken_line", T.StringType())]
    options = {"multiLine": "false", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "broken_line"}
    return spark.read.schema(T.StructType(fields)).options(**options).json(path)


def broken_json_lines(spark: SparkSession, path: str, measures: list[str]) -> DataFrame:
    """Lines of raw JSON files that can not be read, whole, with the fields found before the break."""
    return _read_json_lines(spark, path, measures).where("broken_line IS NOT NULL").select("run_date", "city", "date", "broken_line")


def read_raw_json(
    spark: SparkSession, path: str, measures: list[str], run_date=None
) -> DataFrame:
    """Read a raw layer stored as JSON (JSON Lines, or one JSON array per file).

    Measures are read as text whatever their JSON type (``12.3`` and ``"12.3"``
    both give ``"12.3"``), so cleaning applies one rule to both.  Files are read
    line by line, which keeps them splittable; a top-level array on a line gives
    one row per element.  A ``run_date`` column found in the files or in
    ``run_date=...`` folders is kept; otherwise ``run_date`` (the run the files
    belong to) fills it.  A broken line gives no reading, even if some of its
    fields can be read (see :func:`broken_json_lines`).  Returns the landed-reading
    layout, with ``reading_id`` and ``landed_at`` NULL.
    """
    # Spark refuses to read the text of broken lines alone, as a mere count would; naming a second column prevents that.
    df = _read_json_lines(spark, path, measures).where("broken_line IS NULL AND coalesce(length(city), 0) >= 0")
    if run_date is not None:
        df = df.withColumn("run_date", F.coalesce(F.col("run_date"), F.lit(run_date).cast("date")))
    return df.select(
        F.lit(None).cast("bigint").alias("reading_id"),
        "run_date",
        "city",
        "date",
        *measures,
        "source",
        F.lit(None).cast("timestamp").alias("landed_at"),
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table (file or folder with files) exists at ``path``.

    Any other failure, such as a storage or permission error, is raised: a table
    that can not be read right now must not be taken for a missing one.
    """
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def complete(spark: SparkSession, path: str) -> bool:
    """Whether a table stored by :func:`publish` or :func:`replace_partitioned` was written to its end.

    Spark marks a folder once all its files are in place; a copy that was stopped
    midway lacks the mark.
    """
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)
