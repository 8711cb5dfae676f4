"""Repeated lines across documents, found by overlapping windows of three lines.

Every three consecutive lines are hashed together.  The first place of a window in the
corpus keeps its lines; at every later place the window's lines are removed, overlaps
counting once.  Single lines that many texts share by chance stay.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.tables import read_documents, stored

WINDOW_LINES = 3


def _windows(lines, size: int):
    """Array of the hashes of all windows; fewer lines than ``size`` give one window."""
    last = F.greatest(F.size(lines) - size, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice(lines, i + 1, size)))


def repeated_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """doc_id, version (a hash of the text) and ``starts``, the first lines of windows seen before.

    Lines are parted by line feeds and compared with white space at their ends cut
    off.  Blank lines count as lines, but a window of blank lines repeats nothing.  A
    window's first place is that of the smallest doc_id, then the smallest line.  A text
    of fewer than three lines is one window.  Null texts and rows without a doc_id repeat
    nothing, and equal rows have one result.
    """
    lines = F.transform(F.split("text", "\n", -1), lambda line: F.trim(F.translate(line, "\t\r\x0b\x0c", "    ")))
    places = stored(
        docs.where("doc_id is not null and trim(text) != ''")
        .select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), lines.alias("lines"))
        .select("doc_id", "version", F.posexplode(_windows(F.col("lines"), window_lines)).alias("line", "window")),
        "line-windows",
    )
    blank = [F.xxhash64(F.array(*[F.lit("")] * n)) for n in range(1, window_lines + 1)]
    firsts = (
        places.where(~F.col("window").isin(*blank))
        .groupBy("window")
        .agg(F.min(F.struct("doc_id", "version", "line")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    again = places.join(firsts, "window").where(F.struct("doc_id", "version", "line") != F.col("first"))
    return again.groupBy("doc_id", "version").agg(F.array_sort(F.collect_set("line")).alias("starts"))


def _without(texts: pd.Series, starts: pd.Series, size: pd.Series) -> pd.DataFrame:
    """Texts without the lines that the windows at ``starts`` cover."""

    def cut(text: str, at, n: int) -> tuple[str, int, int]:
        lines = text.split("\n")
        gone = {k for i in at for k in range(i, min(i + n, len(lines)))}
        return "\n".join(line for k, line in enumerate(lines) if k not in gone), len(lines), len(gone)

    rows = [cut(*row) for row in zip(texts, starts, size, strict=True)]
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_removed"])


def remove_repeated_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """``docs`` without lines seen before, with ``n_removed``; all rows stay, some with an empty text.

    See :func:`repeated_lines`.  A column of ``docs`` named n_removed is replaced.
    """
    found = repeated_lines(docs, window_lines).select(F.struct("*").alias("_found"))
    same = (F.col("doc_id") == F.col("_found.doc_id")) & (F.xxhash64("text") == F.col("_found.version"))
    joined = docs.drop("n_removed").join(found, same, "left")
    changed = F.col("_cut").isNotNull()
    cut = F.when(
        F.col("_found").isNotNull(),
        F.pandas_udf(_without, "text string, n_lines int, n_removed int")(
            F.coalesce("text", F.lit("")), F.coalesce("_found.starts", F.array().cast("array<int>")), F.lit(window_lines)
        ),
    )
    return (
        joined.withColumn("_cut", cut)
        .withColumns(
            {
                "text": F.when(changed, F.col("_cut.text")).otherwise(F.col("text")),
                "n_removed": F.when(changed, F.col("_cut.n_removed")).otherwise(F.lit(0)),
            }
        )
        .drop("_found", "_cut")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines seen before, and the number of lines removed."""
    return remove_repeated_lines(read_documents(spark, data_dir).select("doc_id", "text"))
