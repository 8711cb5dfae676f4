"""Messages already taken from the bus, kept as ranges of offsets.

A bus partition numbers its messages without end, and almost all of them arrive.  So the messages
seen so far are a few ranges for each bus partition: their number grows with the gaps
that are still open, not with the messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = "msg_partition int, first bigint, last bigint"

# Offsets are compared in blocks of 65,536, so a busy bus partition spreads over many tasks.
BLOCK_BITS = 16


def _block(column: str):
    return F.shiftright(column, BLOCK_BITS)


def unseen(messages: DataFrame, seen: DataFrame) -> DataFrame:
    """Each message of ``messages`` once, without those whose offset lies in the ranges ``seen``.

    Repeated deliveries of a message are equal.  Comparing and de-duplicating share one shuffle.
    """
    placed = messages.withColumn("_block", _block("msg_offset")).repartition("msg_partition", "_block")
    once = placed.dropDuplicates(["msg_partition", "_block", "msg_offset"])
    blocks = messages.select("msg_partition", _block("msg_offset").alias("_block")).distinct()
    near = blocks.join(seen, "msg_partition").where(F.col("_block").between(_block("first"), _block("last")))
    known = near.select(F.col("msg_partition").alias("_partition"), F.col("_block").alias("_near"), "first", "last")
    same = (F.col("msg_partition") == F.col("_partition")) & (F.col("_block") == F.col("_near"))
    return once.join(known, same & F.col("msg_offset").between(F.col("first"), F.col("last")), "left_anti").select(*messages.columns)


def with_offsets(seen: DataFrame, messages: DataFrame) -> DataFrame:
    """The ranges ``seen`` and the offsets of ``messages`` together, as few ranges as possible."""
    order = Window.partitionBy("msg_partition", "_block").orderBy("msg_offset")
    offsets = messages.select("msg_partition", "msg_offset", _block("msg_offset").alias("_block")).distinct()
    runs = (
        offsets.withColumn("_run", F.col("msg_offset") - F.row_number().over(order))
        .groupBy("msg_partition", "_block", "_run")
        .agg(F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last"))
    )
    ranges = seen.select("msg_partition", "first", "last").unionByName(runs.select("msg_partition", "first", "last"))
    by_first = Window.partitionBy("msg_partition").orderBy("first", "last")
    reached = F.max("last").over(by_first.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int")
    return (
        ranges.withColumn("_opens", opens)
        .withColumn("_range", F.sum("_opens").over(by_first.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("msg_partition", "_range")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .select("msg_partition", "first", "last")
    )
