"""Even shards by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring.  A row hashes to a place on the ring and
belongs to the shard of the next point clockwise.  A shard takes no more rows than
its bound; rows that find it full go on clockwise to the next shard with room.
The bounds add up to the number of rows, so shard counts differ by one at most,
and all rows that fit keep their shard when a table or the shard count changes.

The ring is cut into equal slices.  Spark counts the rows of each slice, the driver
fills the shards from these counts (a table whose size depends on the parameters
alone), and a second pass ranks the rows of each slice to hand out places.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.tables import read_documents, small_table

SHARDS = 40
POINTS_PER_SHARD = 64
SLICE_BITS = 13


def ring_points(shards: int, points_per_shard: int, slice_bits: int) -> list[tuple[int, int]]:
    """Sorted (slice, shard) of every virtual node."""
    points = []
    for shard in range(shards):
        for k in range(points_per_shard):
            place = int.from_bytes(hashlib.sha256(f"{shard}/{k}".encode()).digest()[:8], "big")
            points.append((place >> (64 - slice_bits), shard))
    return sorted(points)


def fill_shards(counts: dict[int, int], points: list[tuple[int, int]], shards: int) -> list[dict]:
    """Hand each slice's rows to shards: rows ``lo`` to ``hi`` - 1 of a slice start at ``slot`` of ``shard``.

    First every slice fills its own shard as far as the bound allows, then the
    rest of each slice continues clockwise.  Each step empties a slice or fills a
    shard, so there are at most as many pieces as slices and shards together.
    """
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    used, pieces, rest = [0] * shards, [], []

    def place(part: int, lo: int, hi: int, shard: int) -> int:
        taken = min(hi - lo, room[shard] - used[shard])
        if taken:
            pieces.append({"slice": part, "lo": lo, "hi": lo + taken, "shard": shard, "first": used[shard]})
            used[shard] += taken
        return lo + taken

    for part in sorted(counts):
        shard = points[bisect_left(points, (part, -1)) % len(points)][1]
        if (lo := place(part, 0, counts[part], shard)) < counts[part]:
            rest.append((part, lo))
    free = [p for p in points if used[p[1]] < room[p[1]]]
    for part, lo in rest:
        while lo < counts[part]:
            shard = free[bisect_left(free, (part, -1)) % len(free)][1]
            lo = place(part, lo, counts[part], shard)
            if used[shard] == room[shard]:
                free = [p for p in free if p[1] != shard]
    return pieces


def assign_shards(
    docs: DataFrame,
    shards: int = SHARDS,
    keys: tuple[str, ...] = ("doc_id", "text"),
    ties: tuple[str, ...] = (),
    points_per_shard: int = POINTS_PER_SHARD,
    slice_bits: int = SLICE_BITS,
) -> DataFrame:
    """``docs`` with ``shard`` (0 to shards - 1) and ``slot`` (0, 1, 2 ... within the shard).

    A row's place on the ring comes from ``keys``; nulls count as a value.  ``ties``
    are further columns that order rows with equal keys.  Rows
    that repeat an id are spread by their text, and equal rows get slots of their
    own.  Columns of ``docs`` named shard or slot are replaced.  An empty table
    gives an empty result.  ``docs`` is read twice and must give the same rows.
    """
    docs = docs.drop("shard", "slot")
    place = F.xxhash64(*keys)
    part = F.shiftrightunsigned(place, 64 - slice_bits).cast("int")
    counts = {r[0]: r[1] for r in docs.groupBy(part.alias("slice")).count().collect()}
    pieces = fill_shards(counts, ring_points(shards, points_per_shard, slice_bits), shards)
    plan = small_table(
        docs.sparkSession, pieces, "slice: int, lo: bigint, hi: bigint, shard: int, first: bigint"
    ).select(F.struct("*").alias("_piece"))
    order = Window.partitionBy("_slice").orderBy("_place", *keys, *ties)
    ranked = (
        docs.withColumns({"_slice": part, "_place": place}).withColumn("_rank", F.row_number().over(order) - F.lit(1))
    )
    piece: Column = F.col("_piece")
    return (
        ranked.join(
            F.broadcast(plan),
            (F.col("_slice") == piece["slice"]) & (F.col("_rank") >= piece["lo"]) & (F.col("_rank") < piece["hi"]),
        )
        .select(
            *[F.col(f"`{c}`") for c in docs.columns],
            piece["shard"].alias("shard"),
            (piece["first"] + F.col("_rank") - piece["lo"]).alias("slot"),
        )
    )


def assign_shards_in_order(docs: DataFrame, **options) -> DataFrame:
    """``docs``, read from files, with ``shard`` and ``slot``; slots follow the order in which the rows were written.

    The ring of :func:`assign_shards` chooses the shard by doc_id and text.  Within a
    shard, slots are numbered by file name and row, so a table written in training
    order keeps it, and a document that stands in it twice keeps both places.  Only hashes
    and numbers are sorted, not texts.
    """
    at = {"_file": F.col("_metadata.file_path"), "_at": F.col("_metadata.row_index")}
    keys = docs.select(F.xxhash64("doc_id", "text").alias("_key"), *[c.alias(name) for name, c in at.items()])
    dealt = assign_shards(keys, keys=("_key",), ties=("_file", "_at"), **options)
    order = Window.partitionBy("shard").orderBy("_file", "_at")
    slots = dealt.select(
        F.xxhash64("_file").alias("_file"), "_at", "shard", (F.row_number().over(order) - F.lit(1)).cast("long").alias("slot")
    )
    placed = docs.withColumns(at | {"_file": F.xxhash64(at["_file"])}).drop("shard", "slot")
    return placed.join(slots.hint("shuffle_hash"), ["_file", "_at"]).drop("_file", "_at")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot, with the size and checksum of its text.

    Shard counts differ by one at most.  A null text has size 16 and checksum 0.
    """
    docs = read_documents(spark, data_dir).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return assign_shards(docs, keys=("doc_id", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
