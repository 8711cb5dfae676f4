"""Passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the bytes of a text; a chunk ends where the hash of the last 16
bytes has zeros in its top bits.  Ends depend on the text nearby alone, so an
insertion changes the chunks around it and leaves all others as they were.  Chunks
are compared by digest over the whole corpus.  Neighbouring repeated chunks form a
passage; short passages are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.tables import read_documents, stored
from clickpulse.llm.words import hashed_pieces, mix, slices, text_bytes

CHUNK_BITS = 5
SHORTEST_CHUNK = 8
SHORTEST_PASSAGE = 80

_GEAR = mix(np.arange(256, dtype=np.uint64) + np.uint64(7)).astype(np.uint16)


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places after which the gear hash cuts ``data``; cuts inside a character or close behind another cut are dropped.

    Hash and distance start afresh at the ``offsets`` of the texts, so a text has the same cuts whatever stands before it.
    """
    value = _GEAR[data]
    for step in (1, 2, 4, 8):
        before = np.zeros_like(value)
        before[step:] = value[:-step] << np.uint16(step)
        firsts = (offsets[:-1, None] + np.arange(step)).ravel()
        before[firsts[firsts < len(data)]] = 0
        value += before
    cuts = np.flatnonzero(value < np.uint16(1 << (16 - CHUNK_BITS))) + 1
    # The byte before a cut tells its text; a cut at a text's end belongs to that text.
    first = np.diff(np.searchsorted(offsets, cuts - 1, side="right"), prepend=-1) != 0
    cuts = cuts[first | (np.diff(cuts, prepend=0) >= SHORTEST_CHUNK)]
    return cuts[(np.append(data, 0)[cuts] & 0xC0) != 0x80]


def chunks(docs: DataFrame) -> DataFrame:
    """digest, doc_id, version (a hash of the text), start and end in bytes of every chunk."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most_bytes=1 << 19):
                data, offsets = text_bytes(part.column("text"))
                edges = np.union1d(chunk_ends(data, offsets), offsets)
                digest = hashed_pieces(data, edges)
                owner = np.searchsorted(offsets, edges[:-1], side="right") - 1
                take = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(digest.view(np.int64)),
                        part.column("doc_id").take(take),
                        part.column("version").take(take),
                        pa.array((edges[:-1] - offsets[owner]).astype(np.int32)),
                        pa.array((edges[1:] - offsets[owner]).astype(np.int32)),
                    ],
                    ["digest", "doc_id", "version", "start", "end"],
                )

    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text")
    return texts.where("doc_id is not null and text != ''").mapInArrow(
        rows, "digest long, doc_id long, version long, start int, end int"
    )


def repeated_passages(docs: DataFrame, shortest: int = SHORTEST_PASSAGE) -> DataFrame:
    """doc_id, version, ``passages`` (start, end in bytes) and ``first_in`` for texts that repeat earlier ones.

    The document with the smallest doc_id keeps a passage; it is listed for all others,
    and ``first_in`` names the documents that keep theirs.  What a text repeats of itself
    alone is left to rules on quality.  Passages of less than ``shortest`` bytes are left alone.  Null and empty
    texts, and rows without a doc_id, have no passages.  Equal rows have one result.
    """
    found = stored(chunks(docs), "chunks")
    firsts = found.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    repeats = found.join(firsts.where("first < last"), "digest").where("doc_id > first")
    # Chunks that follow each other without a gap form one passage.
    text = Window.partitionBy("doc_id", "version").orderBy("start", "end")
    opens = F.col("start") > F.coalesce(F.lag("end").over(text), F.lit(-1))
    return (
        repeats.select("doc_id", "version", "start", "end", "first")
        .withColumn("opens", opens.cast("int"))
        .withColumn("run", F.sum("opens").over(text.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "version", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.collect_set("first").alias("firsts"))
        .where(F.col("end") - F.col("start") >= shortest)
        .groupBy("doc_id", "version")
        .agg(
            F.array_sort(F.collect_list(F.struct("start", "end"))).alias("passages"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("firsts")))).alias("first_in"),
        )
    )


def _without(texts: pd.Series, passages: pd.Series) -> pd.Series:
    """Texts without the given byte ranges."""

    def cut(text: str, ranges) -> str:
        data, at, kept = text.encode(), 0, []
        for r in ranges:
            kept.append(data[at : r["start"]])
            at = r["end"]
        return b"".join([*kept, data[at:]]).decode()

    return pd.Series([cut(t, r) for t, r in zip(texts, passages, strict=True)], dtype=object)


def remove_repeats(docs: DataFrame, shortest: int = SHORTEST_PASSAGE) -> DataFrame:
    """``docs`` without the repeated passages of :func:`repeated_passages`; all rows stay, some with an empty text."""
    found = repeated_passages(docs, shortest).select(F.struct("*").alias("_found"))
    same = (F.col("doc_id") == F.col("_found.doc_id")) & (F.xxhash64("text") == F.col("_found.version"))
    passages = F.coalesce("_found.passages", F.array().cast("array<struct<start: int, end: int>>"))
    shorter = F.pandas_udf(_without, "string")(F.coalesce("text", F.lit("")), passages)
    cut = F.when(F.col("_found").isNotNull(), shorter).otherwise(F.col("text"))
    return docs.join(found, same, "left").withColumn("text", cut).drop("_found")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat passages of earlier ones: the byte ranges, their total, and the documents that keep them."""
    length = F.aggregate("passages", F.lit(0), lambda n, p: n + p["end"] - p["start"])
    return repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id", length.cast("long").alias("repeated_bytes"), "passages", "first_in"
    )
