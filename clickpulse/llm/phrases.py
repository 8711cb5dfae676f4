"""Collocations: phrases whose words stand together far more often than apart, for each language.

Frequent phrases are mined by proposing them from a sample and counting exactly:

1. The sample's frequent phrases are found with a lowered threshold.
2. A full pass counts them together with their negative border: every phrase that was
   not proposed, but whose parts without the last and without the first word were.
   Single words are all counted.
3. If a phrase of the border is frequent, longer phrases may be frequent that nobody
   has counted.  Another full pass counts the border of all phrases known by then, until
   no border phrase turns out frequent.  The result is exact, whatever the sample held.
4. A last pass spells out the frequent phrases and counts them by their text.

Passes count 64-bit hashes.  Two phrases with the same hash share a count, which can
only let too many phrases through to the last pass, never too few.  Known phrases reach
the tasks as a bit filter of fixed size; with more phrases it lets more through, which
costs time but changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.tables import read_documents, stored
from clickpulse.llm.words import hashed_pieces, lowered, mix, slices, text_bytes

LONGEST = 4
LEAST = 30
TOP = 2000
COVERED_PERCENT = 80
SAMPLE_SHARE = 0.1
UNKNOWN = "und"

FILTER_BITS = 26
BLOCK_BYTES = 1 << 16
SLICE_BYTES = 1 << 18
BUFFERED = 1 << 22

_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2


class Words(NamedTuple):
    """The words of some texts: hashes, first and last byte in ``data``, and the piece and text each stands in."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    piece: np.ndarray
    text: np.ndarray


def _language_seeds(langs: pa.Array) -> np.ndarray:
    coded = langs.dictionary_encode()
    seeds = [int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in coded.dictionary.to_pylist()]
    return np.array(seeds, dtype=np.uint64)[coded.indices.to_numpy()]


def split_words(texts: pa.Array, langs: pa.Array) -> Words:
    """Words of lower-cased ``texts``; equal words of different ``langs`` get different hashes.

    Temporary memory stays near the block size, however long a text is.
    """
    data, offsets = text_bytes(pc.binary_join_element_wise(texts.fill_null(""), "", "\n"))
    data = lowered(data)
    hashes, starts, ends, pieces, at, before = [], [], [], [], 0, 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        while not _KIND[data[end - 1]]:
            gaps = np.flatnonzero(_KIND[data[end : end + BLOCK_BYTES]])
            end = end + 1 + int(gaps[0]) if len(gaps) else end + BLOCK_BYTES
        kind = _KIND[data[at:end]]
        gap = np.concatenate([[True], kind > 0])
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        if len(edges):
            hashes.append(hashed_pieces(data[at:end], edges)[::2])
            starts.append(edges[::2] + at)
            ends.append(edges[1::2] + at)
        marks = np.cumsum(kind == 2)
        pieces.append(marks[edges[::2]] + before)
        before += int(marks[-1])
        at = end
    if not hashes:
        none = np.zeros(0, dtype=np.int64)
        return Words(data, none.astype(np.uint64), none, none, none, none)
    starts = np.concatenate(starts)
    text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    return Words(
        data, mix(np.concatenate(hashes) ^ _language_seeds(langs)[text]), starts, np.concatenate(ends), np.concatenate(pieces), text
    )


def phrase_hashes(words: Words, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1, 2, ... words: the hash of the phrase that starts at each word, and whether it lies within a piece.

    The hash's two lowest bits hold its number of words less one, up to three.
    """
    total = np.zeros(len(words.hashes), dtype=np.uint64)
    for k in range(longest):
        n = max(0, len(words.hashes) - k)
        weight = mix(np.array([k + 1], dtype=np.uint64))[0] | np.uint64(1)
        total = total[:n] + words.hashes[k:] * weight
        yield mix(total) & ~np.uint64(3) | np.uint64(min(k, 3)), words.piece[:n] == words.piece[k:]


def is_in(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash is set in the bit filter ``known``; a few others pass as well."""
    place = hashes >> np.uint64(64 - FILTER_BITS)
    return (known[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _by_text(docs: DataFrame) -> DataFrame:
    return docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang")).where("text != ''")


def count_border(docs: DataFrame, known: np.ndarray, counted: np.ndarray | None, longest: int) -> DataFrame:
    """``phrase`` (hash) and ``n`` of every phrase whose parts are ``known``, except those counted before.

    ``counted`` is the filter of the pass before; without one, single words are counted too.
    """
    shared = docs.sparkSession.sparkContext.broadcast((known, counted))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        new, old = shared.value
        found, size = [], 0
        for batch in batches:
            for part in slices(batch, most_bytes=SLICE_BYTES):
                words = split_words(part.column("text"), part.column("lang"))
                # Per phrase: 0 if a part is unknown, 1 if its parts are known only now, 2 if they were before.
                parts = np.full(len(words.hashes), 1 if old is None else 2, dtype=np.uint8)
                for k, (hashes, whole) in enumerate(phrase_hashes(words, longest)):
                    if k:
                        parts = np.minimum(parts[:-1], parts[1:]) * whole
                    found.append(hashes[parts == 1])
                    size += len(found[-1])
                    if k < longest - 1:
                        at = np.flatnonzero(parts)
                        inside = is_in(new, hashes[at]).view(np.uint8)
                        if old is not None:
                            inside += is_in(old, hashes[at])
                        parts[at] = np.minimum(parts[at], inside)
                if size >= BUFFERED:
                    yield _tallied(found)
                    found, size = [], 0
        if size:
            yield _tallied(found)

    return docs.mapInArrow(rows, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n"))


def _tallied(found: list[np.ndarray]) -> pa.RecordBatch:
    hashes, n = np.unique(np.concatenate(found), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n, pa.int64())], ["phrase", "n"])


def bit_filters(phrases: DataFrame, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Bit filters of the hashes in ``phrases``, and of those with fewer than ``longest`` words; 8 MB each at any number."""
    place = F.shiftrightunsigned("phrase", 64 - FILTER_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(phrase, {64 - FILTER_BITS}) & 63 as int))")
    is_short = F.col("phrase").bitwiseAND(3) < longest - 1
    bits = phrases.groupBy(F.shiftright(place, 6).cast("int").alias("word")).agg(
        F.bit_or(bit).alias("all"), F.coalesce(F.bit_or(F.when(is_short, bit)), F.lit(0)).alias("short")
    ).toArrow()
    result = np.zeros((2, 1 << FILTER_BITS - 6), dtype=np.int64)
    result[:, bits.column("word").to_numpy()] = bits.column("all").to_numpy(), bits.column("short").to_numpy()
    return tuple(result.view(np.uint64))


def frequent_filter(docs: DataFrame, least: int, longest: int, proposed: np.ndarray | None = None) -> np.ndarray:
    """Bit filter of all phrases of up to ``longest`` words that occur ``least`` times in ``docs`` (text, lang).

    Starts from the ``proposed`` phrases and expands until no border phrase is frequent.
    """
    known = np.zeros(1 << FILTER_BITS - 6, dtype=np.uint64) if proposed is None else proposed
    frequent, counted = np.zeros_like(known), None
    while True:
        counts = count_border(docs, known, counted, longest)
        found, extendable = bit_filters(counts.where(F.col("n") >= least), longest)
        frequent |= found
        if not (extendable & ~known).any():
            return frequent
        known, counted = known | extendable, known


def spelled_counts(docs: DataFrame, frequent: np.ndarray, least: int, longest: int) -> DataFrame:
    """lang, phrase (text) and n of phrases that occur ``least`` times; the phrase is null for all words of a language."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most_bytes=SLICE_BYTES):
                words = split_words(part.column("text"), part.column("lang"))
                langs = part.column("lang")
                within = np.ones(len(words.hashes), dtype=bool)
                for k, (hashes, whole) in enumerate(phrase_hashes(words, longest)):
                    within = within[:-1] & within[1:] & whole if k else within
                    at = np.flatnonzero(within)
                    at = at[is_in(shared.value, hashes[at])]
                    within = np.zeros(len(hashes), dtype=bool)
                    within[at] = True
                    _, first, n = np.unique(hashes[at], return_index=True, return_counts=True)
                    first = at[first]
                    yield _named(langs.take(pa.array(words.text[first])), _cut_out(words.data, words.starts[first], words.ends[first + k]), n)
                each = np.bincount(words.text, minlength=len(langs))
                yield _named(langs, pa.nulls(len(langs), pa.string()), each)

    counts = docs.mapInArrow(rows, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counts.where((F.col("n") >= least) | F.col("phrase").isNull())


def _named(langs: pa.Array, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([langs, phrases, pa.array(n, pa.int64())], ["lang", "phrase", "n"])


def _cut_out(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts between ``starts`` and ``ends``, with one space between words."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    chars = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
    texts = pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(chars))
    return pc.replace_substring_regex(texts, r"[ \t]+", " ").cast(pa.string())


def scored(counts: DataFrame, covered_percent: int) -> DataFrame:
    """lang, phrase, a, l, r and score of the phrases of two words or more in ``counts`` (lang, phrase, n).

    A phrase that a longer one covers in ``covered_percent`` of its occurrences is left out.
    """
    words = F.split("phrase", " ")
    phrases = counts.where("phrase is not null").withColumn("size", F.size(words))
    longer = phrases.where("size > 1")
    parts = phrases.select("lang", F.col("phrase").alias("part"), "n")
    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", F.col("n").alias("a"), "k",
        F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("right"),
    )
    cuts = cuts.join(parts.withColumnsRenamed({"part": "left", "n": "l"}), ["lang", "left"])
    cuts = cuts.join(parts.withColumnsRenamed({"part": "right", "n": "r"}), ["lang", "right"])
    score = F.expr("cast(2000000 * cast(a as decimal(28, 0)) div (cast(l as decimal(20, 0)) + r) as long)")
    weakest = cuts.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inside = (
        longer.where("size > 2")
        .withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
        .groupBy("lang", F.array_join(F.slice(words, F.col("at"), F.col("length")), " ").alias("phrase"))
        .agg(F.max("n").alias("around"))
    )
    kept = weakest.join(inside, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < covered_percent * F.col("a"))
    )
    return kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(
    docs: DataFrame,
    least: int = LEAST,
    longest: int = LONGEST,
    top: int = TOP,
    covered_percent: int = COVERED_PERCENT,
    sample_share: float = SAMPLE_SHARE,
) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (text, lang): lang, rank, phrase, a, l, r, n and score.

    A phrase has two to ``longest`` (four at most) words, stands ``least`` times (``a``) within
    lines and between the marks ``.,;:!?``, and A-Z count as a-z.  Its score is
    2,000,000 a / (l + r), rounded down, where ``l`` and ``r`` count the two parts it
    is cut into; the cut with the lowest score counts.  ``n`` is the number of words of
    the language.  Documents without a language belong to ``und``.  Null, empty and
    blank texts have no words, equal rows count each by itself, and an empty table gives no
    rows.  ``docs`` is read once for each pass, and other columns are never read.
    """
    if not 2 <= longest <= 4:
        raise ValueError("phrases have two to four words")
    docs = _by_text(docs)
    sample = stored(docs.where(F.pmod(F.xxhash64("text", F.monotonically_increasing_id()), F.lit(1000)) < 1000 * sample_share), "sample")
    proposed = frequent_filter(sample, max(2, int(0.7 * least * sample_share)), longest)
    frequent = frequent_filter(docs, least, longest, proposed)
    counts = stored(spelled_counts(docs, frequent, least, longest), "phrase-counts")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored(counts, covered_percent).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("phrase is null").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in the documents."""
    return collocations(read_documents(spark, data_dir))
