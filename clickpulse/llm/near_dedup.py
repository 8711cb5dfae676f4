"""Near-duplicate documents by MinHash signatures and exact comparison of shingle sets.

1. Every text becomes its set of word shingles.  Equal sets are one text from here on.
2. The minima of many universal hash functions over a set, two bytes of each, are its
   signature, and bands of a few minima are its band keys.  Two sets with a similarity of
   0.8 share no key with a probability of 5e-8.
3. Texts that share a key are verified by signature: only those that agree in about as
   many minima as similar sets do are linked.  Connected components of these links are
   the groups to compare.
4. Within a group, all sets are compared exactly: the product of their membership
   matrix with itself counts what two sets share.
5. Connected components of the confirmed links are the result.

Steps 3 and 4 work in blocks of bounded size, every two of which meet in a task of their
own, and return a spanning forest of the links, not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.components import connected_components
from clickpulse.llm.tables import read_documents, stored
from clickpulse.llm.words import hashed_words, mix, shingles, slices

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
BANDS = 32
ROWS = 4
BLOCK = 512
BLOCK_SHINGLES = 1 << 22
COLUMNS = 4096


def _universal(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and shifts of ``n`` hash functions a * x + b modulo 2^32."""
    values = mix(np.arange(1, 2 * n + 1, dtype=np.uint64)).astype(np.uint32)
    return values[:n] | np.uint32(1), values[n:]


def _distinct(words: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Sorted distinct shingles of every text."""
    all_of, at = shingles(words, offsets, size)
    return [np.unique(all_of[at[k] : at[k + 1]]) for k in range(len(at) - 1)]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row for each non-empty set, with two bytes of its least value under each hash function."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    low = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    found = np.empty((BANDS * ROWS, len(sets)), dtype=np.uint16)
    for k, (factor, shift) in enumerate(zip(*_universal(BANDS * ROWS), strict=True)):
        found[k] = mix(np.minimum.reduceat(low * factor + shift, starts).astype(np.uint64)).astype(np.uint16)
    return np.ascontiguousarray(found.T)


def band_keys(signature: str) -> Column:
    """Array of BANDS keys; equal minima in a band give equal keys."""
    size = 2 * ROWS
    return F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda band: F.xxhash64(band, F.substring(F.col(signature), band * size + 1, F.lit(size))),
    )


def sketch(docs: DataFrame, shingle_words: int) -> DataFrame:
    """_row, doc_id, number of distinct shingles, the set's digest and its signature (null without words)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most_bytes=1 << 19):
                sets = _distinct(*hashed_words(part.column("text"), lower=True), shingle_words)
                full = [s for s in sets if len(s)]
                drawn = iter(signatures(full)) if full else iter(())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("_row"),
                        part.column("doc_id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                        pa.array([next(drawn).tobytes() if len(s) else None for s in sets], pa.binary()),
                    ],
                    ["_row", "doc_id", "n_shingles", "digest", "signature"],
                )

    return docs.select("_row", F.col("doc_id").cast("long"), "text").mapInArrow(
        rows, "_row long, doc_id long, n_shingles long, digest binary, signature binary"
    )


def _forest(ids: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between ``ids`` that connect what the matrix ``linked`` connects."""
    np.fill_diagonal(linked, True)
    label = np.arange(len(ids))
    while True:
        lower = np.where(linked, label[None, :], len(ids)).min(axis=1)
        lower = np.minimum(lower, lower[lower])
        if (lower == label).all():
            break
        label = lower
    moved = np.flatnonzero(label != np.arange(len(ids)))
    return ids[moved], ids[label[moved]]


def spanning_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between ``ids`` that connect exactly the ids whose sets are linked by similarity."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for at in range(0, int(shared.sum()), COLUMNS):
        lo, hi = np.searchsorted(column, [at, at + COLUMNS])
        member = np.zeros((len(sets), min(COLUMNS, int(shared.sum()) - at)), dtype=np.float32)
        member[owner[lo:hi], column[lo:hi] - at] = 1
        common += member @ member.T
    return _forest(ids, 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common))


def least_agreement(percent: int) -> int:
    """Minima in which signatures of sets with this similarity agree, but for one pair in ten million."""
    n, share = BANDS * ROWS, percent / 100
    return max(1, int(n * share - 5.5 * sqrt(n * share * (1 - share))))


def agreeing_links(ids: np.ndarray, drawn: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between ``ids`` that connect those whose signatures agree in ``least`` minima or more."""
    linked = np.empty((len(ids), len(ids)), dtype=bool)
    for k, own in enumerate(drawn):
        linked[k] = np.count_nonzero(drawn == own, axis=1) >= least
    return _forest(ids, linked)


def likely_links(texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between ``texts`` (node, signature) that share a band key and pass the signature test."""
    keys = texts.select("node", F.explode(band_keys("signature")).alias("key"))
    buckets = (
        keys.groupBy("key")
        .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"), F.min("node").alias("least"))
        .where("n > 1")
        # Near copies meet under many keys; one of them will do for each set of members.
        .groupBy("n", "members", "least")
        .agg(F.min("key").alias("key"))
        .select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    members = keys.join(buckets, "key").join(texts.select("node", "signature"), "node")
    least = least_agreement(percent)

    def compare(table: pa.Table) -> pa.Table:
        drawn = np.frombuffer(b"".join(table.column("signature").to_pylist()), dtype=np.uint16).reshape(table.num_rows, -1)
        a, b = agreeing_links(table.column("node").to_numpy(), drawn, least)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    met = _met(members.withColumn("own", _block())).select("key", "i", "j", "node", "signature")
    return met.groupBy("key", "i", "j").applyInArrow(compare, "a long, b long")


def _block() -> Column:
    return F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")


def _met(members: DataFrame) -> DataFrame:
    """``members`` once for each pair of blocks (i, j) that holds their ``own`` one; a single block meets itself."""
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own"))
    )
    return members.withColumn("other", F.explode(others)).withColumns(
        {"i": F.least("own", "other"), "j": F.greatest("own", "other")}
    )


def confirmed_links(docs: DataFrame, groups: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) between rows of the same group (node, component, n_shingles) whose sets are similar.

    Groups of more than BLOCK documents or BLOCK_SHINGLES shingles are cut into blocks.
    """
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    sizes = groups.groupBy("component").agg(blocks.alias("blocks"))
    placed = groups.join(sizes, "component").select("node", "component", "blocks", _block().alias("own"))
    texts = docs.select(F.col("_row").alias("node"), "text")
    members = texts.join(placed.hint("shuffle_hash"), "node")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = _distinct(*hashed_words(part.column("text"), lower=True), shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("node", "component", "blocks", "own")), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["node", "component", "blocks", "own", "shingles"],
                )

    sets = members.select("node", "component", "blocks", "own", "text").mapInArrow(
        rows, "node long, component long, blocks int, own int, shingles binary"
    )

    def compare(table: pa.Table) -> pa.Table:
        values = [np.frombuffer(s, dtype=np.uint64) for s in table.column("shingles").to_pylist()]
        a, b = spanning_links(table.column("node").to_numpy(), values, percent)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return _met(sets).select("component", "i", "j", "node", "shingles").groupBy("component", "i", "j").applyInArrow(
        compare, "a long, b long"
    )


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row in ``_row``, written once so that all later steps see the same numbers."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "documents")


def _judged(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """_row, doc_id, n_shingles, component_id and kept for every row of numbered ``docs``."""
    drawn = stored(sketch(docs, shingle_words), "sketches")
    # The smallest doc_id comes first, then the first row with it; null ids come last.
    best = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    firsts = drawn.where("digest is not null").groupBy("digest").agg(
        F.min(best).alias("best"),
        F.min_by(F.struct("signature", "n_shingles"), "_row").alias("set"),
        F.count("*").alias("copies"),
    )
    firsts = stored(firsts.select("digest", "best", "copies", "set.*", F.col("best._row").alias("node")), "texts")
    groups = connected_components(likely_links(firsts, percent)).join(firsts.select("node", "n_shingles"), "node")
    links = confirmed_links(docs, groups, shingle_words, percent)
    components = connected_components(links)
    linked = firsts.select("node", "best").join(components, "node")
    tops = linked.groupBy("component").agg(F.min("best").alias("top"))
    top_of = linked.join(tops, "component").select("node", "top")
    shared = (
        firsts.join(top_of, "node", "left")
        .where("copies > 1 or top is not null")
        .select("digest", F.coalesce("top", "best").alias("top"))
    )
    return drawn.join(shared, "digest", "left").select(
        "_row",
        "doc_id",
        "n_shingles",
        F.when(F.col("top").isNull(), F.col("doc_id")).otherwise(F.col("top.doc_id")).alias("component_id"),
        (F.col("top").isNull() | (F.col("top._row") == F.col("_row"))).alias("kept"),
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs``.

    Words are runs of characters other than ASCII white space, with A-Z folded; a text
    with fewer than ``shingle_words`` words is one shingle.  Two rows are linked
    if their sets share ``percent`` of their union.  ``component_id`` is the smallest
    doc_id that links lead to, and ``kept`` is true for exactly one row of each group,
    one with that id.  Null, empty and blank texts are linked with nothing.  Each row is
    compared by its own text, also where rows repeat a doc_id or have none; a group
    without any doc_id has a null component_id.
    """
    return _judged(_numbered(docs.select("doc_id", "text")), shingle_words, percent).drop("_row")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, one with the smallest doc_id."""
    numbered = _numbered(docs)
    found = _judged(numbered, shingle_words, percent).where(~F.col("kept")).select("_row")
    return numbered.join(stored(found, "copies"), "_row", "left_anti").drop("_row")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate component over shingles of four words."""
    return near_duplicates(read_documents(spark, data_dir), shingle_words=4)
