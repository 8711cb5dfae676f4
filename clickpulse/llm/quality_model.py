"""Quality of a text by a small convolutional network over its bytes.

Learned filters, each of five bytes, slide over the whole text.  Their strongest answers within
overlapping chunks of 256 bytes are averaged over all chunks, and a logistic unit turns the
averages into one probability.  A filter holds a weight for every byte value at
each of its places, so applying it is a sum of table rows.

The model is fitted with numpy on a bounded sample of labelled documents and sent to the tasks; it has
80 KB.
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
from clickpulse.llm.words import slices, text_bytes

WIDTH = 5
FILTERS = 16
BLOCK = 64
CHUNK_BLOCKS = 4
FIT_DOCUMENTS = 1500
FIT_CHUNKS = 16
EPOCHS = 12
BATCH = 50
RATE = 0.02
SMOOTH = 1e-5


def _laid_out(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, each from the start of a block on and with zeros behind, and the n + 1 first blocks."""
    blocks = np.array([(len(t) + WIDTH - 1) // BLOCK + 1 for t in texts], dtype=np.int64)
    first = np.concatenate([[0], np.cumsum(blocks)])
    data = np.zeros(WIDTH - 1 + first[-1] * BLOCK, dtype=np.uint8)
    for text, at in zip(texts, first[:-1] * BLOCK + WIDTH - 1, strict=True):
        data[at : at + len(text)] = text
    return data, first


def _chunks(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First block and end of every chunk, alternating, and the n + 1 first chunks of the texts.

    Neighbouring chunks share a block.
    """
    blocks = np.diff(first)
    counts = np.maximum(1, -(-(blocks - 1) // (CHUNK_BLOCKS - 1)))
    starts = np.concatenate([[0], np.cumsum(counts)])
    begin = (np.arange(starts[-1]) - np.repeat(starts[:-1], counts)) * (CHUNK_BLOCKS - 1) + np.repeat(first[:-1], counts)
    return np.stack([begin, np.minimum(begin + CHUNK_BLOCKS, np.repeat(first[1:], counts))], axis=1), starts


@dataclass
class QualityModel:
    """``tables``: weights by place in the filter, byte and filter; ``weights`` and ``bias`` of the logistic unit."""

    tables: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def answers(self, data: np.ndarray) -> np.ndarray:
        """Every filter's answer at every byte but the first few."""
        total = self.tables[0].take(data[WIDTH - 1 :], axis=0)
        for k in range(1, WIDTH):
            total += self.tables[k].take(data[WIDTH - 1 - k : len(data) - k], axis=0)
        return total

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Probability of good quality for each text, given as bytes."""
        data, first = _laid_out(texts)
        strongest = np.empty((first[-1] + 1, FILTERS), dtype=np.float32)
        for at in range(0, first[-1], 128):
            end = min(at + 128, first[-1])
            answers = self.answers(data[at * BLOCK : end * BLOCK + WIDTH - 1])
            strongest[at:end] = answers.reshape(end - at, BLOCK, FILTERS).max(axis=1)
        ranges, starts = _chunks(first)
        pooled = np.maximum(np.maximum.reduceat(strongest, ranges.ravel())[::2], 0)
        means = np.add.reduceat(pooled, starts[:-1], dtype=np.float64) / np.diff(starts)[:, None]
        return 1 / (1 + np.exp(-(means @ self.weights + self.bias[0])))

    def gradients(self, texts: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slope of the mean logistic loss for tables, weights and bias."""
        data, first = _laid_out(texts)
        answers = self.answers(data).reshape(-1, BLOCK, FILTERS)
        place = answers.argmax(axis=1)
        strongest = np.take_along_axis(answers, place[:, None], axis=1)[:, 0]
        ranges, starts = _chunks(first)
        within = ranges[:, :1] + np.arange(CHUNK_BLOCKS)
        within = np.minimum(within, ranges[:, 1:] - 1)
        best = strongest[within].argmax(axis=1)
        block = np.take_along_axis(within, best, axis=1)
        pooled = np.maximum(np.take_along_axis(strongest, block, axis=0), 0)
        counts = np.diff(starts)
        means = np.add.reduceat(pooled, starts[:-1]) / counts[:, None]
        error = (1 / (1 + np.exp(-(means @ self.weights + self.bias[0]))) - labels) / len(labels)
        slope = np.repeat(error / counts, counts)[:, None] * self.weights * (pooled > 0)
        byte = block * BLOCK + np.take_along_axis(place, block, axis=0) + WIDTH - 1
        tables = np.empty_like(self.tables)
        for k in range(WIDTH):
            cell = data[byte - k].astype(np.int64) * FILTERS + np.arange(FILTERS)
            tables[k] = np.bincount(cell.ravel(), slope.ravel(), 256 * FILTERS).reshape(256, FILTERS)
        return tables, means.T @ error, np.array([error.sum()])


def fit_quality(texts: list[bytes], labels: list[int], seed: int = 11, epochs: int = EPOCHS) -> QualityModel:
    """Fit a model by stochastic gradient steps (Adam); without both labels it gives every text their share."""
    rng = np.random.default_rng(seed)
    share = float(np.clip(np.mean(labels), 0.01, 0.99)) if len(labels) else 0.5
    model = QualityModel(
        rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
        np.zeros(FILTERS),
        np.array([np.log(share / (1 - share))]),
    )
    if len(set(labels)) < 2:
        return model
    model.weights = rng.normal(0, 0.3, FILTERS)
    raw, wanted = [np.frombuffer(t, dtype=np.uint8) for t in texts], np.array(labels, dtype=np.float64)
    values = [model.tables, model.weights, model.bias]
    mean, spread, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for epoch in range(epochs):
        order = rng.permutation(len(raw))
        for at in range(0, len(order), BATCH):
            own = order[at : at + BATCH]
            step += 1
            rate = RATE * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for k, slope in enumerate(model.gradients([raw[i] for i in own], wanted[own])):
                slope = slope + SMOOTH * values[k]
                mean[k] += 0.1 * (slope - mean[k])
                spread[k] += 0.001 * (slope * slope - spread[k])
                values[k] -= (rate * mean[k] / (np.sqrt(spread[k]) + 1e-8)).astype(values[k].dtype)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, most_documents: int = FIT_DOCUMENTS) -> tuple[list[bytes], list[int]]:
    """Bytes and labels of ``most_documents`` documents at most of each label, 0 and 1, chosen by a hash of the id.

    ``labels`` has doc_id and label; rows without either are left out.  Of a text of more than
    FIT_CHUNKS chunks, this many are taken from even distances over the whole text.
    """
    order = F.xxhash64("doc_id")
    chosen = [labels.where(F.col("label") == k).select("doc_id", "label").orderBy(order, "doc_id").limit(most_documents) for k in (0, 1)]
    size = BLOCK * CHUNK_BLOCKS

    def excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            out = []
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                if b - a > FIT_CHUNKS * size:
                    starts = np.linspace(a, b - size, FIT_CHUNKS).astype(np.int64)
                    out.append(b"".join(data[s : s + size].tobytes() for s in starts))
                else:
                    out.append(data[a:b].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(out, pa.binary())], ["label", "excerpt"])

    # The chosen labels are at most twice most_documents rows of two numbers.
    found = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    rows = found.select(F.col("label").cast("int").alias("label"), "text").mapInArrow(excerpts, "label int, excerpt binary")
    pairs = sorted((bytes(r["excerpt"]), r["label"]) for r in rows.collect())
    return [t for t, _ in pairs], [k for _, k in pairs]


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the probability of good quality by the whole text alone, and ``predicted``, 1 from 0.5 on.

    A null text is an empty one, and both get the score that the model gives to no bytes at all.
    Columns of ``docs`` with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            column = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], ["text"])
            found = []
            for part in slices(column, most_bytes=1 << 20):
                data, offsets = text_bytes(part.column("text"))
                found.append(shared.value.score([data[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]))
            yield pd.Series(np.concatenate(found) if found else [], dtype="float64")

    return docs.withColumn("score", score(F.col("text"))).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(key: str = "doc_id") -> Column:
    """One document in three, by the checksum of the id as text; null ids are held out."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(True))


def predict_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of two thirds of them."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").where(~held_out())
    model = fit_quality(*labelled_sample(docs, labels.select("doc_id", F.col("quality").alias("label"))))
    return with_quality(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
