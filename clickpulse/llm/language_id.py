"""Language of a text by multinomial naive Bayes over hashed character n-grams.

Letters are lower-cased and everything else counts as a gap between words.  All runs
of one to three characters are hashed into a fixed number of buckets.  The model is a
matrix of log probabilities, languages by buckets, of 128 KB a language, and is
broadcast.  Counting and scoring go over blocks of its languages, so what they need
besides does not grow with the number of languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.tables import read_documents

BUCKETS = 1 << 15
LONGEST = 3
BLOCK_LANGUAGES = 256
FIT_DOCUMENTS = 20_000
PIECE_CHARS = 1 << 16
UNKNOWN = "und"

_GAP = 32


def _letter_table() -> np.ndarray:
    """Lower-cased code of every character, or a gap where it is no letter."""
    chars = [chr(c) for c in range(0x110000)]
    return np.array([ord(c.lower()[0]) if c.isalpha() else _GAP for c in chars], dtype=np.uint32)


_LETTERS = _letter_table()


def _pieces(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Letters of consecutive texts, the starts of the texts' parts in them, and the texts' numbers.

    A piece holds about PIECE_CHARS characters; longer texts go over several pieces.
    """
    parts, owners, size = [], [], 0
    for k, text in enumerate(texts):
        text = text or ""
        for at in range(0, len(text), PIECE_CHARS):
            # The last characters of the part before are repeated, so no n-gram is lost at the cut.
            part = text[max(0, at - LONGEST + 1) : at + PIECE_CHARS]
            parts.append(part + " ")
            owners.append(k)
            size += len(part) + 1
            if size >= PIECE_CHARS:
                yield _joined(parts, owners)
                parts, owners, size = [], [], 0
    if parts:
        yield _joined(parts, owners)


def _joined(parts: list[str], owners: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letters = _LETTERS[codes]
    starts = np.cumsum([0, *map(len, parts[:-1])])
    return letters, starts, np.array(owners)


def _grams(letters: np.ndarray) -> list[np.ndarray]:
    """Buckets of the n-grams that end at each character, one array for each n; -1 for gaps alone."""
    mixed = letters * np.uint32(0x9E3779B1)
    value, result, empty = np.zeros_like(letters), [], letters == _GAP
    inside = ~empty
    for n in range(1, LONGEST + 1):
        shifted = np.zeros_like(mixed)
        shifted[n - 1 :] = mixed[: len(mixed) - n + 1]
        value = (value ^ shifted) * np.uint32(0x85EBCA6B) + np.uint32(n)
        value ^= value >> np.uint32(15)
        bucket = (value * np.uint32(0xC2B2AE35) >> np.uint32(17)).astype(np.int32) % BUCKETS
        if n > 1:
            inside = inside | np.concatenate([np.zeros(n - 1, dtype=bool), ~empty[: len(empty) - n + 1]])
        bucket[~inside] = -1
        result.append(bucket)
    return result


@dataclass(frozen=True)
class LanguageModel:
    """Languages in code-point order and their log probabilities; the last column is 0, for gaps."""

    languages: tuple[str, ...]
    log_p: np.ndarray

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """Most probable language and its score for each text; UNKNOWN and 0 without any letter or language."""
        best = np.zeros(len(texts), dtype=np.int64)
        top = np.full(len(texts), -np.inf)
        odds = np.zeros(len(texts))
        known = np.zeros(len(texts), dtype=bool)
        for first in range(0, len(self.languages), BLOCK_LANGUAGES):
            scores, counts = self._scores(texts, self.log_p[first : first + BLOCK_LANGUAGES])
            known = counts > 0
            # The posterior of an average word of five letters: that of a whole text is 0 or 1 almost always.
            scale = 5 / np.maximum(counts, 5)
            highest = np.maximum(top, scores.max(axis=1))
            odds = odds * np.exp((top - highest) * scale) + np.exp((scores - highest[:, None]) * scale[:, None]).sum(axis=1)
            best = np.where(highest > top, first + scores.argmax(axis=1), best)
            top = highest
        names = np.array([*self.languages, UNKNOWN], dtype=object)
        return pd.DataFrame(
            {
                "language": names[np.where(known, best, len(self.languages))],
                "score": np.where(known, 1 / np.where(known, odds, 1), 0.0),
            }
        )

    @staticmethod
    def _scores(texts: list[str | None], log_p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each text in each language of ``log_p``, and the texts' numbers of letters."""
        scores = np.zeros((len(texts), len(log_p)))
        counts = np.zeros(len(texts))
        for letters, starts, owners in _pieces(texts):
            np.add.at(counts, owners, np.add.reduceat((letters != _GAP).astype(np.int64), starts))
            for bucket in _grams(letters):
                for k in range(len(log_p)):
                    np.add.at(scores[:, k], owners, np.add.reduceat(log_p[k][bucket], starts, dtype=np.float64))
        return scores, counts


def fit_languages(labelled: DataFrame, most_documents: int = FIT_DOCUMENTS) -> LanguageModel:
    """Fit a model on ``labelled`` (text, lang); rows without text or language are left out.

    About ``most_documents`` documents of each language are used at most, chosen by a
    hash of the text; they are what a model of this size needs, however large the
    corpus is.  Without any labelled text the model has no languages and recognises none.
    ``labelled`` is read once more for every BLOCK_LANGUAGES languages.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    counts = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    languages = tuple(sorted(counts))
    log_p = np.zeros((len(languages), BUCKETS + 1), dtype=np.float32)
    for first in range(0, len(languages), BLOCK_LANGUAGES):
        block = languages[first : first + BLOCK_LANGUAGES]
        smooth = _gram_counts(labelled, {lang: min(1.0, most_documents / counts[lang]) for lang in block}) + 0.5
        log_p[first : first + len(block), :BUCKETS] = np.log(smooth / smooth.sum(axis=1, keepdims=True))
    return LanguageModel(languages, log_p)


def _gram_counts(labelled: DataFrame, shares: dict[str, float]) -> np.ndarray:
    """Counts of n-grams, languages by buckets, over the given share of each language's texts."""
    languages = tuple(shares)
    share = F.lit(0.0)
    for lang in languages:
        share = F.when(F.col("lang") == lang, shares[lang]).otherwise(share)
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(place < share).select("lang", "text")

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), BUCKETS), dtype=np.int64)
        for batch in batches:
            langs, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for k, lang in enumerate(languages):
                for letters, _, _ in _pieces([t for t, own in zip(texts, langs, strict=True) if own == lang]):
                    for bucket in _grams(letters):
                        totals[k] += np.bincount(bucket[bucket >= 0], minlength=BUCKETS)
        k, bucket = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(k * BUCKETS + bucket, pa.int64()), pa.array(totals[k, bucket], pa.int64())], ["cell", "n"]
        )

    totals = np.zeros(len(languages) * BUCKETS)
    rows = sample.mapInArrow(count_grams, "cell long, n long").groupBy("cell").sum("n").toArrow()
    totals[rows.column(0).to_numpy()] = rows.column(1).to_numpy()
    return totals.reshape(len(languages), BUCKETS)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` from the whole text alone.

    A text that is null or has no letter gets ``und`` and 0.  Columns of ``docs`` with
    these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield shared.value.predict(texts.tolist())

    found = docs.withColumn("_found", predict(F.col("text")))
    return found.withColumns({"lang_pred": F.col("_found.language"), "score": F.col("_found.score")}).drop("_found")


def held_out(key: str = "doc_id", folds: int = 5) -> Column:
    """One in ``folds`` documents, by the checksum of the id as text; null ids are held out."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == 0, F.lit(True))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read_documents(spark, data_dir)
    model = fit_languages(docs.where(~held_out()))
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def keep_known_languages(docs: DataFrame, model: LanguageModel, least_score: float = 0.4) -> DataFrame:
    """Rows of ``docs`` whose language the model recognises with ``least_score`` at least."""
    judged = with_language(docs.withColumnsRenamed({"lang_pred": "_lang_pred", "score": "_score"}), model)
    kept = judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score)).drop("lang_pred", "score")
    return kept.withColumnsRenamed({"_lang_pred": "lang_pred", "_score": "score"})
