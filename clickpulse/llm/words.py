"""Vectorised splitting of UTF-8 text batches into hashed words.

Words are the maximal runs of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  All of these are single bytes in UTF-8, so
splitting bytes and splitting characters give the same words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 16

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | (data - np.uint8(9) < 5)


def is_gap(data: np.ndarray) -> np.ndarray:
    """ASCII bytes other than letters and digits."""
    return (data < 128) & ((data | np.uint8(32)) - np.uint8(97) >= 26) & (data - np.uint8(48) >= 10)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def lowered(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z folded to a-z."""
    return data + ((data - np.uint8(65) < 26).view(np.uint8) << 5)


class _Powers:
    """Powers of the hash multiplier and of its inverse, grown to the longest block seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _MULTIPLIER)]).astype(np.uint64))
            self.down = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, _INVERSE)]).astype(np.uint64))
        return self.up, self.down


_POWERS = _Powers()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenated UTF-8 bytes of an Arrow string array and its n + 1 offsets; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, dtype=kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def hashed_words(texts: pa.Array, lower: bool = False, between=is_space) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word, and the n + 1 offsets of each text's words.

    ``between`` tells which bytes part words.  ``lower`` folds A-Z to a-z.  The batch is worked on in blocks cut between
    words, so memory stays near the block size however long a text is.
    """
    data, offsets = text_bytes(texts)
    total = len(data)
    hashes, starts, at = [], [], 0
    while at < total:
        end = _cut(data, offsets, at, total)
        block = data[at:end]
        space = between(block)
        before = np.concatenate([[True], space[:-1]])
        edges = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        before[edges] = True
        first = np.flatnonzero(~space & before)
        after = np.concatenate([before[1:], [True]])
        after[:-1] |= space[1:]
        last = np.flatnonzero(~space & after) + 1
        up, down = _POWERS.upto(len(block) + 1)
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        codes = (lowered(block) if lower else block).astype(np.uint64)
        codes += np.uint64(1)
        codes *= up[: len(block)]
        np.cumsum(codes, out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * down[first]))
        starts.append(first + at)
        at = end
    if not hashes:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def _cut(data: np.ndarray, offsets: np.ndarray, at: int, total: int) -> int:
    """End of the block that starts at ``at``: a text's edge or a space, near BLOCK_BYTES further on."""
    end = at + BLOCK_BYTES
    if end >= total:
        return total
    edge = offsets[np.searchsorted(offsets, end, side="right") - 1]
    if edge > at:
        return int(edge)
    spaces = np.flatnonzero(is_space(data[at + 1 : end]))
    if len(spaces):
        return at + 1 + int(spaces[-1])
    beyond = int(offsets[np.searchsorted(offsets, end)])
    while end < beyond:
        spaces = np.flatnonzero(is_space(data[end : end + BLOCK_BYTES]))
        if len(spaces):
            return min(beyond, end + int(spaces[0]))
        end += BLOCK_BYTES
    return beyond


def hashed_pieces(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes between each edge and the next; memory grows with ``data``."""
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    sums = sums[edges]
    return mix((sums[1:] - sums[:-1]) * down[edges[:-1]])


def shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` consecutive words within a text, and the texts' offsets.

    A text with fewer words, but at least one, gives its whole sequence as one shingle.
    """
    counts = np.diff(offsets)
    sizes = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(sizes)])
    short = np.flatnonzero((counts > 0) & (counts < size))
    weights = [mix(np.array([k + 1], dtype=np.uint64))[0] | np.uint64(1) for k in range(size)]
    runs = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for k, weight in enumerate(weights):
        runs += words[k : k + len(runs)] * weight
    inside = np.arange(out[-1]) + np.repeat(offsets[:-1] - out[:-1], sizes)
    result = np.zeros(out[-1], dtype=np.uint64)
    whole = np.ones(len(result), dtype=bool)
    whole[out[short]] = False
    result[whole] = runs[inside[whole]]
    for i in short:
        own = words[offsets[i] : offsets[i + 1]]
        result[out[i]] = np.bitwise_xor.reduce(mix(own + np.arange(1, len(own) + 1, dtype=np.uint64)) * np.uint64(len(own) * 2 + 1))
    return mix(result), out


def slices(batch: pa.RecordBatch, column: str = "text", most_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with about ``most_bytes`` of text each; a longer text has a part of its own."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end
