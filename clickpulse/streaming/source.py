"""The ad-click message stream: a Kafka topic or a folder of Parquet message files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse import schemas


def read_ad_stream(
    spark: SparkSession,
    path: str | None = None,
    kafka_options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Messages ``(msg_offset, msg_partition, ingest_ts, value)`` from the earliest one on.

    With ``kafka_options`` (at least ``kafka.bootstrap.servers`` and
    ``subscribe``) the topic is read from the earliest offset and its value kept
    as text.  Otherwise ``path`` names Parquet message files with the log's
    schema, read in file order.
    """
    if kafka_options:
        raw = (
            spark.readStream.format("kafka")
            .options(**{"startingOffsets": "earliest", **kafka_options})
            .load()
        )
        return raw.select(
            F.col("offset").alias("msg_offset"),
            F.col("partition").alias("msg_partition"),
            F.col("timestamp").alias("ingest_ts"),
            F.col("value").cast("string").alias("value"),
        )
    if path is None:
        raise ValueError("give a message path or Kafka options")
    reader = spark.readStream.schema(schemas.AD_CLICK_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_file(spark, path):
        # A file source watches a folder; a single file is its folder filtered to that name.
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()
