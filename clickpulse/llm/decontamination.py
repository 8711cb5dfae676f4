"""Documents that hold passages of a benchmark, found by spaced seeds.

A seed mask says which words of a window count.  Windows of benchmark and documents
with equal counting words are hits, so a changed word at an ignored place does not
hide a passage.  Around each hit the two word sequences are laid side by side, and a
passage is the longest stretch in which enough words agree.  Items shorter than a
passage have masks of their own length, which count one piece of the item each.

The benchmark's words are broadcast in parts of a fixed largest size, one pass over
the documents for each part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.tables import read_benchmark, read_documents, stored
from clickpulse.llm.words import hashed_words, is_gap, slices

# 1: the word counts, 0: it is ignored.  A window with one changed word fits one of them.
MASKS = ("1101100101", "1011010011", "111000111")
LEAST_WORDS = 13
# Items with fewer words must appear unchanged.
LEAST_CHANGEABLE = 9
LEAST_AGREEING = 0.8
PART_BYTES = 32 << 20
LEAK = "array<struct<item_id: long, first_word: int, n_words: int, n_equal: int>>"


def seeds(words: np.ndarray, offsets: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Places where a window of ``mask`` fits inside a text, and the seed hash at each."""
    n = max(0, len(words) - len(mask) + 1)
    value = np.zeros(n, dtype=np.uint64)
    for k, counts in enumerate(mask):
        if counts == "1":
            value = (value + words[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
    inside = np.ones(n, dtype=bool)
    for k in range(1, len(mask)):
        edges = offsets - k
        inside[edges[(edges >= 0) & (edges < n)]] = False
    at = np.flatnonzero(inside)
    return at, value[at]


def longest_agreement(equal: np.ndarray, share: float) -> tuple[int, int]:
    """Longest stretch (start, end) of ``equal`` of which ``share`` is true, with true ends."""
    height = np.concatenate([[0.0], np.cumsum(equal - share)]) + 1e-9 * np.arange(len(equal) + 1)
    best = (0, 0)
    for start in np.flatnonzero(equal):
        ends = np.flatnonzero(height[start + 1 :] >= height[start])
        if len(ends) and ends[-1] + 1 > best[1] - best[0]:
            best = (int(start), int(start + ends[-1] + 1))
    start, end = best
    while end > start and not equal[end - 1]:
        end -= 1
    return start, end


def most_changed(n: int) -> int:
    """Words that may differ in a short item of ``n`` words."""
    return n - int(np.ceil(LEAST_AGREEING * n)) if n >= LEAST_CHANGEABLE else 0


def short_masks(n: int) -> list[str]:
    """Masks for items of ``n`` words: as many pieces as leave one whole whichever words are changed."""
    edges = np.linspace(0, n, most_changed(n) + 2).astype(int)
    return ["0" * a + "1" * (b - a) + "0" * (n - b) for a, b in zip(edges, edges[1:])]


def _apart(leaks: list[dict]) -> list[dict]:
    """The best of ``leaks`` of one item at each place, by equal words and then by position."""
    chosen, taken = [], set()
    for leak in sorted(leaks, key=lambda x: (-x["n_equal"], x["first_word"])):
        place = range(leak["first_word"], leak["first_word"] + leak["n_words"])
        if taken.isdisjoint(place):
            taken.update(place)
            chosen.append(leak)
    return chosen


class Benchmark:
    """Word hashes and sorted seeds of benchmark items."""

    def __init__(self, items: pa.Table):
        table = items.combine_chunks()
        self.ids = table.column("item_id").to_pylist()
        texts = table.column("text")
        self.words, self.offsets = hashed_words(pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string()), True, is_gap)
        counts = np.diff(self.offsets)
        self.seeds = []
        for mask in MASKS:
            at, value = seeds(self.words, self.offsets, mask)
            self._add(mask, at, value, counts[np.searchsorted(self.offsets, at, side="right") - 1] >= LEAST_WORDS)
        for n in np.unique(counts[(counts > 0) & (counts < LEAST_WORDS)]).tolist():
            for mask in short_masks(n):
                at, value = seeds(self.words, self.offsets, mask)
                self._add(mask, at, value, np.isin(at, self.offsets[:-1][counts == n]))

    def _add(self, mask: str, at: np.ndarray, value: np.ndarray, use: np.ndarray) -> None:
        if use.any():
            order = np.argsort(value[use], kind="stable")
            self.seeds.append((mask, value[use][order], at[use][order]))

    def _alignments(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Distinct (text, item, shift) of all seed hits."""
        found = [np.zeros((0, 3), dtype=np.int64)]
        for mask, known, places in self.seeds:
            at, value = seeds(words, offsets, mask)
            lo = np.searchsorted(known, value)
            hit = np.flatnonzero(known[np.minimum(lo, len(known) - 1)] == value)
            times = np.searchsorted(known, value[hit], side="right") - lo[hit]
            nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            mine, theirs = np.repeat(at[hit], times), places[np.repeat(lo[hit], times) + nth]
            text = np.searchsorted(offsets, mine, side="right") - 1
            item = np.searchsorted(self.offsets, theirs, side="right") - 1
            found.append(np.unique(np.stack([text, item, mine - theirs], axis=1), axis=0))
        return np.unique(np.concatenate(found), axis=0)

    def _agreement(self, words: np.ndarray, text: tuple[int, int], item: tuple[int, int], shift: int) -> tuple[int, int, int] | None:
        """Start, end and equal words of the passage at one alignment, in words of the benchmark, or None."""
        lo, hi = max(item[0], text[0] - shift), min(item[1], text[1] - shift)
        equal = self.words[lo:hi] == words[lo + shift : hi + shift]
        n = item[1] - item[0]
        if n < LEAST_WORDS:
            # One or two words say nothing unless they are the whole text.
            enough = hi - lo == n and equal.sum() >= n - most_changed(n) and (n > 2 or text[1] - text[0] == n)
            return (lo, hi, int(equal.sum())) if enough else None
        start, end = longest_agreement(equal, LEAST_AGREEING)
        return (lo + start, lo + end, int(equal[start:end].sum())) if end - start >= LEAST_WORDS else None

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        """Passages of the benchmark in each text, by place; those of one item do not overlap."""
        words, offsets = hashed_words(texts, True, is_gap)
        by_item: dict[tuple[int, int], list[dict]] = {}
        for t, i, shift in self._alignments(words, offsets).tolist():
            text = (int(offsets[t]), int(offsets[t + 1]))
            passage = self._agreement(words, text, (int(self.offsets[i]), int(self.offsets[i + 1])), shift)
            if passage:
                start, end, equal = passage
                leak = {"item_id": self.ids[i], "first_word": start + shift - text[0], "n_words": end - start, "n_equal": equal}
                by_item.setdefault((t, i), []).append(leak)
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for (t, _), leaks in by_item.items():
            found[t] += _apart(leaks)
        return [sorted(leaks, key=lambda x: x["first_word"]) for leaks in found]


def _finder(shared: Broadcast):
    """Column function from texts to their leaks of a broadcast Benchmark."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), *[(c, pa.int32()) for c in ("first_word", "n_words", "n_equal")]]))

    def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = slices(pa.RecordBatch.from_arrays([texts], ["text"]))
            yield pa.array([found for part in parts for found in shared.value.leaks(part.column(0))], kind)

    # Marked so that the planner never searches the texts a second time to filter on the result.
    return F.arrow_udf(leaks, LEAK).asNondeterministic()


def with_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``leaks``: item_id, first word, length and equal words of each benchmark passage.

    Words are runs of letters and digits, with A-Z folded.  A passage has 13 words or
    more, of which four in five agree.  An item with fewer words must appear from end
    to end, with fewer than nine also unchanged, and one of one or two words must be the
    whole text.  Passages of one item do not overlap: the best one counts.  Null and empty
    texts have no leaks.  A column of ``docs`` named leaks is replaced.

    A benchmark beyond PART_BYTES takes a pass for each part, which writes the documents
    found so far, so no worker ever holds more than one part.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // PART_BYTES) or 1
    docs = docs.withColumn("leaks", F.array().cast(LEAK))
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        shared = spark.sparkContext.broadcast(Benchmark(own.toArrow()))
        docs = docs.withColumn("leaks", F.concat("leaks", _finder(shared)(F.col("text"))))
        if part < parts - 1:
            docs = stored(docs, "leaks")
            shared.unpersist()
    return docs


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows of ``docs`` without any passage of the benchmark."""
    judged = with_leaks(docs.withColumnRenamed("leaks", "_leaks"), benchmark)
    return judged.where(F.size("leaks") == 0).drop("leaks").withColumnRenamed("_leaks", "leaks")


def find_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage in a document: doc_id, item_id, first word, length and equal words."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return with_leaks(docs, read_benchmark(spark, data_dir)).select("doc_id", F.inline("leaks"))
