"""Batch readers with fixed schemas.

A table is addressed by a folder and a name and stored as
``<folder>/<name>.parquet`` (a file or a folder of Parquet files).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickpulse import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` of ``data_dir`` with its fixed schema."""
    schema = schema or schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_raw_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_visit_action")


def read_user_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_info")


def read_product_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_info")


def read_city_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "city_area")


def read_ad_click_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_click_log")


def read_ad_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_blacklist")


def read_ad_user_click_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_user_click_count")


def log_date_between(start_date: str | dt.date, end_date: str | dt.date) -> Column:
    """Inclusive range on the raw ``yyyy-MM-dd`` log date.

    The comparison is on the raw text, which orders like the calendar date for
    this fixed-width form, so the predicate is pushed into the Parquet scan (and
    prunes ``date`` partitions of a table written by ``ingest_user_actions``).
    """
    return (F.col("date") >= F.lit(str(start_date))) & (F.col("date") <= F.lit(str(end_date)))


def scan_actions(
    spark: SparkSession, data_dir: str, start_date: str | dt.date, end_date: str | dt.date
) -> DataFrame:
    """Raw action rows whose log date lies in ``[start_date, end_date]``.

    Rows are chosen by the log ``date`` only: a session crossing an edge keeps
    only its in-range rows, and repeated deliveries are all kept.
    """
    return read_raw_actions(spark, data_dir).where(log_date_between(start_date, end_date))


def read_stored_actions(
    spark: SparkSession, path: str, start_date: dt.date | None = None, end_date: dt.date | None = None
) -> DataFrame:
    """Typed actions from a table that ``ingest_user_actions_to`` wrote, optionally of some log dates only.

    The table is partitioned by date, so other dates are not read.
    """
    stored = spark.read.schema(schemas.ACTIONS).parquet(path).select(*schemas.ACTIONS.fieldNames())
    if start_date is not None:
        stored = stored.where(F.col("date") >= F.lit(start_date))
    if end_date is not None:
        stored = stored.where(F.col("date") <= F.lit(end_date))
    return stored
