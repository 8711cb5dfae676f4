"""The corpus tables, and small tables made on the driver."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.session import run_folder

WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents: doc_id, text, lang, source and further columns."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items: item_id and text."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")


def small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A few rows known on the driver, as a table made by JVM expressions alone."""
    rows_json = F.from_json(F.lit(json.dumps(rows)), F.lit(f"array<struct<{schema}>>"))
    return spark.range(1).select(F.inline(rows_json))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then read files that every executor sees, instead of computing
    ``df`` again when an executor is lost or a second action needs it.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
