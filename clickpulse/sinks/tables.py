"""Table writers: full replace, tagged report append and named views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Drop whatever is at ``path`` and write ``df`` there (static overwrite of all partitions).

    Rows are first brought together by partition, so each one gets few, large files; a
    large partition is still written by many tasks.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_report(df: DataFrame, path: str, task_id: str, jdbc: dict[str, str] | None = None) -> DataFrame:
    """Tag rows with ``task_id`` (first column) and append them to the report table at ``path``.

    With ``jdbc`` options (``url``, ``dbtable`` and credentials) the rows are
    also appended to that database table through Spark's JDBC writer, which
    batches inserts per partition.  Returns the rows of this task read back
    from the Parquet table.
    """
    tagged = df.select(F.lit(task_id).alias("task_id"), *df.columns)
    tagged.write.mode("append").parquet(path)
    written = read_report(df.sparkSession, path, task_id, tagged.schema)
    if jdbc:
        written.write.format("jdbc").options(**jdbc).mode("append").save()
    return written


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a pipeline stage so SQL can query it (``spark.sql("select ... from name")``)."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def read_report(spark: SparkSession, path: str, task_id: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path).where(F.col("task_id") == F.lit(task_id))
