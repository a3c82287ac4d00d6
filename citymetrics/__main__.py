"""Command-line entry for spark-submit.

    spark-submit --py-files citymetrics.zip citymetrics/__main__.py daily \
        --tables DIR [--run-date YYYY-MM-DD] [--work DIR] [--fail-on-quality] [--no-fill]
    ... citymetrics/__main__.py curate   --tables DIR --out DIR
    ... citymetrics/__main__.py curate   --air-json DIR --weather-json DIR [--run-date YYYY-MM-DD] --out DIR
    ... citymetrics/__main__.py backfill --tables DIR --first YYYY-MM-DD --last YYYY-MM-DD --table DIR

(or ``python -m citymetrics ...`` against a local session).  Work folders
default to fresh folders under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import sys

from pyspark.sql import SparkSession

from citymetrics.plans import jobs


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="citymetrics")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="one whole daily run")
    daily.add_argument("--tables", required=True)
    daily.add_argument("--run-date", type=_date)
    daily.add_argument("--run-id")
    daily.add_argument("--work")
    daily.add_argument("--fail-on-quality", action="store_true")
    daily.add_argument("--no-fill", action="store_true", help="add no placeholders for cities that were not fetched")
    cur = sub.add_parser("curate", help="curate the landed raw tables, or folders of raw JSON files, into Parquet and CSV")
    cur.add_argument("--tables")
    cur.add_argument("--air-json")
    cur.add_argument("--weather-json")
    cur.add_argument("--run-date", type=_date, help="run date of JSON readings that name none")
    cur.add_argument("--out", required=True)
    back = sub.add_parser("backfill", help="recompute and upsert a range of days")
    back.add_argument("--tables", required=True)
    back.add_argument("--first", type=_date, required=True)
    back.add_argument("--last", type=_date, required=True)
    back.add_argument("--table", required=True, help="metrics table to update (created from the stored one if absent)")
    back.add_argument("--run-id")
    args = parser.parse_args(argv)
    if args.command == "curate" and not args.tables and not (args.air_json and args.weather_json):
        parser.error("curate needs --tables, or --air-json and --weather-json")

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    spark = SparkSession.builder.appName(f"citymetrics-{args.command}").getOrCreate()
    if args.command == "daily":
        row = jobs.run_daily_job(
            spark, args.tables, args.run_id, args.run_date, args.work, fail_on_quality=args.fail_on_quality, fill=not args.no_fill
        ).first()
        logging.getLogger("citymetrics").info("run finished: %s", row.asDict() if row else None)
        return 0 if row is not None and row["status"] == "success" else 1
    if args.command == "curate":
        if args.tables:
            jobs.curate_landed_readings(spark, args.tables, args.out)
        else:
            jobs.curate_json_folders(spark, args.air_json, args.weather_json, args.out, args.run_date)
        return 0
    jobs.backfill_date_range(spark, args.tables, args.first, args.last, args.run_id, table_path=args.table)
    return 0


if __name__ == "__main__":
    sys.exit(main())
