"""Token-id files with short-document access: one zstandard frame a document.

A folder of token files holds two Parquet tables:

* ``dictionary``: one row with the zstandard dictionary, trained on id arrays of a
  sample, and its SHA-256;
* ``packs``: rows in document order, each with the frames of many documents end to end
  (``data``), the documents' ids, the frames' ends in ``data`` and their numbers of
  tokens, and the hash of the dictionary they need.

A frame holds a document's ids as little-endian unsigned 32-bit integers.  Any document
is read by decompressing its own frame alone.  Spark writes and reads the tables, so
the folder may be in any store that Spark reaches.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickpulse.llm.tables import read_documents
from clickpulse.session import run_folder
from clickpulse.llm.words import hashed_pieces, is_gap, slices, text_bytes

END_ID = 0
SAMPLE_DOCUMENTS = 1000
SAMPLE_CHARS = 20_000
DICTIONARY_BYTES = 1 << 16
PACK_BYTES = 1 << 20
CACHED_PIECES = 700_000

PACKS = (
    "part int, pack int, first_token long, data binary, doc_ids array<long>, "
    "ends array<long>, n_tokens array<long>, dictionary_sha256 string"
)


# Punctuation at which a word ends; "'" may go on with it, and "|" stands inside special tokens.
_ENDS_WORD = np.zeros(256, dtype=bool)
_ENDS_WORD[list(b"!#$%&*+,-./:;?")] = True
_BYTES = np.arange(256, dtype=np.uint8)
_IN_WORD = ~is_gap(_BYTES) & (_BYTES < 128)


class Encoder:
    """Ids of a byte-level BPE tokenizer, with each distinct piece of text encoded once.

    The tokenizer splits a text before a space that a visible character follows, and
    between a letter or digit and punctuation, and encodes each part by itself.  So
    texts are cut there, and equal pieces share their ids.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self._forget()

    def _forget(self) -> None:
        """Start an empty cache: numbers of known pieces by hash, and each one's place in ``ids`` and number of ids."""
        self.numbers: dict[int, int] = {}
        self.ids = np.zeros(0, dtype=np.uint32)
        self.begins = self.counts = np.zeros(0, dtype=np.int64)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of every text, with END_ID behind them; null is an empty text."""
        data, offsets = text_bytes(texts)
        after = np.append(data[1:], 0)
        # Letters from U+00C0 to U+00FF start with byte 0xC3; other characters beyond ASCII may be spaces.
        begins = np.zeros(len(data) + 1, dtype=bool)
        begins[:-1] = (data == 32) & (((after > 32) & (after < 127)) | (after == 0xC3))
        begins[1:-1] |= _ENDS_WORD[data[1:]] & _IN_WORD[data[:-1]]
        begins[offsets] = True
        edges = np.flatnonzero(begins)
        piece, hashes = pd.factorize(hashed_pieces(data, edges))
        first = np.empty(len(hashes), dtype=np.int64)
        # Written from the last piece to the first, so the first of equal ones stays.
        first[piece[::-1]] = np.arange(len(piece) - 1, -1, -1)
        known = self._numbered(hashes, data, edges[first], edges[first + 1])[piece]
        sizes = self.counts[known]
        ends = np.cumsum(sizes)
        tokens = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.begins[known] - ends + sizes, sizes)]
        total = np.concatenate([[0], ends])[np.searchsorted(edges, offsets)]
        return [np.append(tokens[a:b], np.uint32(END_ID)) for a, b in zip(total[:-1], total[1:], strict=True)]

    def _numbered(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The pieces' numbers in the cache; new ones are encoded."""
        if len(self.numbers) > CACHED_PIECES:
            self._forget()
        found = np.fromiter(map(self.numbers.get, hashes.tolist(), repeat(-1)), np.int64, len(hashes))
        new = np.flatnonzero(found < 0)
        raw = data.tobytes()
        texts = [raw[a:b].decode() for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
        ids = [encoding.ids for encoding in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        found[new] = np.arange(len(self.counts), len(self.counts) + len(new))
        self.numbers.update(zip(hashes[new].tolist(), found[new].tolist(), strict=True))
        self.begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32, counts.sum())])
        return found


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> Encoder:
    """One encoder for all tasks that a Python worker runs."""
    return Encoder(tokenizer_json)


def train_dictionary(docs: DataFrame, tokenizer_json: str) -> bytes:
    """A zstandard dictionary from SAMPLE_DOCUMENTS documents at most, of SAMPLE_CHARS characters each.

    Empty if the sample is too small to learn from.
    """
    sample = docs.where("text != ''").select(F.left("text", F.lit(SAMPLE_CHARS)).alias("text")).limit(SAMPLE_DOCUMENTS)
    encoder = Encoder(tokenizer_json)
    texts = sample.toArrow().column(0).combine_chunks()
    texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
    ids = [x.tobytes() for x in encoder.encode(texts)] if len(texts) else []
    size = min(DICTIONARY_BYTES, sum(map(len, ids)) // 10)
    try:
        return zstandard.train_dictionary(size, ids).as_bytes() if size >= 1024 and len(ids) >= 10 else b""
    except zstandard.ZstdError:
        return b""


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Encode all texts of ``docs`` (doc_id, text) and write them to ``path`` by ascending doc_id.

    Rows without a doc_id come first; rows that share one follow each other by text.  A
    null or empty text is END_ID alone.  An empty table writes no packs.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    dictionary = train_dictionary(docs, tokenizer_json)
    digest = sha256(dictionary).hexdigest()
    spark.range(1).select(
        F.unhex(F.lit(dictionary.hex())).alias("dictionary"), F.lit(digest).alias("sha256")
    ).write.parquet(f"{path}/dictionary")
    shared = spark.sparkContext.broadcast((tokenizer_json, dictionary))

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, trained = shared.value
        encoder = shared_encoder(text)
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
        part, number, first = TaskContext.get().partitionId(), 0, 0
        ids, frames, counts = [], [], []

        def pack() -> pa.RecordBatch:
            row = {
                "part": part, "pack": number, "first_token": first, "data": b"".join(frames), "doc_ids": ids,
                "ends": np.cumsum([len(f) for f in frames]).tolist(), "n_tokens": counts, "dictionary_sha256": digest,
            }
            return pa.RecordBatch.from_pylist([row], schema=PACK_SCHEMA)

        for batch in batches:
            for piece in slices(batch, most_bytes=1 << 19):
                tokens = encoder.encode(piece.column("text"))
                ids += piece.column("doc_id").to_pylist()
                frames += [packer.compress(x.astype("<u4").tobytes()) for x in tokens]
                counts += map(len, tokens)
                if sum(map(len, frames)) >= PACK_BYTES:
                    yield pack()
                    number, first = number + 1, first + sum(counts)
                    ids, frames, counts = [], [], []
        if ids:
            yield pack()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(packs, PACKS).write.option("compression", "none").parquet(
        f"{path}/packs"
    )


PACK_SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        ("pack", pa.int32()),
        ("first_token", pa.int64()),
        ("data", pa.binary()),
        ("doc_ids", pa.list_(pa.int64())),
        ("ends", pa.list_(pa.int64())),
        ("n_tokens", pa.list_(pa.int64())),
        ("dictionary_sha256", pa.string()),
    ]
)


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """doc_id, ``start`` (tokens of all documents before it) and ``ids`` as bytes, from files at ``path``.

    With ``doc_ids``, only these documents' frames are decompressed.
    """
    dictionary = spark.read.parquet(f"{path}/dictionary").first()
    trained, digest = bytes(dictionary["dictionary"]), dictionary["sha256"]
    wanted = None if doc_ids is None else set(doc_ids)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(trained) if trained else None)
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_sha256"] != digest:
                    raise ValueError(f"pack {row['part']}/{row['pack']} needs another dictionary")
                start, begin, out = row["start"], 0, []
                for doc_id, end, n in zip(row["doc_ids"], row["ends"], row["n_tokens"], strict=True):
                    if wanted is None or doc_id in wanted:
                        out.append((doc_id, start, opener.decompress(row["data"][begin:end])))
                    start, begin = start + n, end
                if out:
                    columns = zip(*out, strict=True)
                    kinds = (pa.int64(), pa.int64(), pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "start", "ids"]
                    )

    packs = spark.read.parquet(f"{path}/packs")
    if wanted is not None:
        packs = packs.where(F.arrays_overlap("doc_ids", F.lit(sorted(wanted)).cast("array<long>")))
    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        spark.read.parquet(f"{path}/packs").groupBy("part").agg(F.sum(size).alias("tokens"))
        .select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    )
    placed = packs.join(parts, "part").withColumn("start", F.col("before") + F.col("first_token")).drop("before")
    return placed.mapInArrow(documents, "doc_id long, start long, ids binary")


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and read them back: place, number and checksum of each one's ids.

    The tokenizer is byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    path = run_folder(spark, "token-files")
    write_token_files(read_documents(spark, data_dir), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
