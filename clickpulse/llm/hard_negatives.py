"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Anchors meet all rows in blocks: a task holds one block of anchors and one of rows and
returns the best few rows for each anchor, so what leaves a task does not grow with the
number of pairs.  Within a task, scores are searched by threshold:

1. Dimensions go from the heaviest to the lightest.  An anchor's last dimensions stay out of the
   inverted index as long as their norm, times the largest norm of a row, is below the threshold:
   alone they can't lift a row over it.
2. The lists of the index add up partial scores.  Pairs whose partial score and remaining
   norms stay below the threshold are out; the others are computed exactly.
3. Anchors with a window that is not full yet are searched again with a lower threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.llm.tables import stored

POSITIVES = 5
NEGATIVES = 10
LEAST_PERCENT = 30
MOST_PERCENT = 90
SCALE = 256

ROW_BLOCK = 1 << 14
ANCHOR_BLOCK = 1 << 13
TOGETHER = 256
LIST_DIMENSIONS = 8
LEVELS = (0.8, 0.6, 0.45, 0.3, 0.15, 0.0)
ANY = 1 << 62

_MATCH = "anchor long, slot int, row long, vec_id long, score long"


class Index:
    """Inverted index over anchors: for each few dimensions, the anchors that have not left them out.

    Anchors that keep more dimensions come first, so every list is a range of anchors.
    """

    def __init__(self, anchors: np.ndarray, row_suffix: np.ndarray, thresholds: np.ndarray):
        """``row_suffix`` holds the largest norm of a row's dimensions from each one on."""
        size = anchors.shape[1]
        suffix = np.sqrt(np.cumsum((anchors**2)[:, ::-1], axis=1)[:, ::-1])
        suffix = np.concatenate([suffix, np.zeros((len(anchors), 1))], axis=1)
        # The norm shrinks from one dimension to the next, so those that matter are the first ones.
        kept = (suffix * row_suffix[0] >= thresholds[:, None]).sum(axis=1)
        kept = np.minimum(-(-kept // LIST_DIMENSIONS) * LIST_DIMENSIONS, size)
        self.order = np.argsort(-kept, kind="stable")
        kept = kept[self.order]
        self.anchors = anchors[self.order].astype(np.float32)
        self.needed = (thresholds[self.order] - suffix[self.order, kept] * row_suffix[kept]).astype(np.float32)
        self.lists = [(at, int((kept > at).sum())) for at in range(0, size, LIST_DIMENSIONS)]

    def candidates(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (anchor, row) that may reach the anchor's threshold."""
        partial = np.zeros((len(self.anchors), len(rows)), dtype=np.float32)
        for at, n in self.lists:
            if n:
                own = slice(at, at + LIST_DIMENSIONS)
                partial[:n] += self.anchors[:n, own] @ rows[:, own].T
        # Scores of unit vectors: single precision errs by far less than this margin.
        anchor, row = np.nonzero(partial >= self.needed[:, None] - np.float32(1e-4))
        return self.order[anchor], row


def _exact(anchors: np.ndarray, rows: np.ndarray, a: np.ndarray, r: np.ndarray) -> np.ndarray:
    parts = [np.einsum("ij,ij->i", anchors[a[k : k + 8192]], rows[r[k : k + 8192]]) for k in range(0, len(a), 8192)]
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)


def fill_windows(
    anchors: np.ndarray, rows: np.ndarray, allowed, order: np.ndarray, low: np.ndarray, high: np.ndarray, most: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ``most`` best rows in every window of every anchor: anchor, window, row and score.

    ``anchors`` and ``rows`` are whole-number vectors, and ``low`` and ``high`` (anchors by windows) the
    lowest and highest score of each window.  ``allowed(a, r)`` tells which pairs count.
    Equal scores go by ``order`` of the rows.
    """
    weight = np.argsort(-(anchors.astype(np.float64) ** 2).sum(axis=0), kind="stable")
    anchors, rows = anchors[:, weight], rows[:, weight]
    norm = lambda x: max(1.0, float(np.sqrt((x.astype(np.float64) ** 2).sum(axis=1).max(initial=0))))
    a_norm, r_norm = norm(anchors), norm(rows)
    near, far = anchors / a_norm, (rows / r_norm).astype(np.float32)
    row_suffix = np.sqrt(np.cumsum((rows / r_norm)[:, ::-1] ** 2, axis=1)[:, ::-1]).max(axis=0, initial=0)
    row_suffix = np.append(row_suffix, 0)
    reach = np.sqrt((near**2).sum(axis=1)) * row_suffix[0] * a_norm * r_norm * 1.001 + 1
    top, bottom = np.minimum(high.max(axis=1), reach), np.maximum(low.min(axis=1), -reach)
    active, found = np.flatnonzero(top >= bottom), []
    for level in LEVELS:
        thresholds = bottom[active] + level * (top[active] - bottom[active])
        a, r = Index(near[active], row_suffix, thresholds / (a_norm * r_norm)).candidates(far)
        fits = allowed(active[a], r)
        a, r = a[fits], r[fits]
        score = _exact(anchors, rows, active[a], r)
        reached = score >= thresholds[a]
        a, r, score = a[reached], r[reached], score[reached]
        best = np.lexsort((order[r], -score, a))
        a, r, score = a[best], r[best], score[best]
        ends = np.searchsorted(a, np.arange(len(active) + 1))
        open_ = []
        for k, anchor in enumerate(active):
            own = score[ends[k] : ends[k + 1]]
            begin = np.searchsorted(-own, -high[anchor])
            end = np.minimum(np.searchsorted(-own, -low[anchor], side="right"), begin + most)
            if level and ((end - begin < most) & (low[anchor] < thresholds[k]) & (low[anchor] <= high[anchor])).any():
                open_.append(anchor)
                continue
            for window, (i, j) in enumerate(zip(begin + ends[k], end + ends[k], strict=True)):
                if i < j:
                    found.append((np.full(j - i, anchor), np.full(j - i, window), r[i:j], score[i:j]))
        active = np.array(open_, dtype=np.int64)
        if not len(active):
            break
    if not found:
        return (np.zeros(0, dtype=np.int64),) * 4
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """Whole-number vectors as rows; shorter ones go on with zeros."""
    values = column.combine_chunks()
    values = pa.concat_arrays(values.chunks) if isinstance(values, pa.ChunkedArray) else values
    sizes = values.value_lengths().to_numpy()
    result = np.zeros((len(sizes), size), dtype=np.int64)
    result[np.arange(size) < sizes[:, None]] = values.flatten().to_numpy()
    return result


def best_matches(rows: DataFrame, anchors: DataFrame, most: int, same_label: bool) -> DataFrame:
    """anchor, slot, row, vec_id and score: the ``most`` best rows in every window of every anchor.

    ``rows`` has row, vec_id, label and vector; ``anchors`` has windows (slot, low, high) besides.
    Only rows of the same label, or only of others, count; a row never matches itself.
    """
    n_rows = max(1, -(-rows.count() // ROW_BLOCK))
    n_anchors = max(1, -(-anchors.count() // ANCHOR_BLOCK))
    place = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("i", place(n_anchors)).withColumn("j", every(n_rows))
    right = rows.withColumn("j", place(n_rows)).withColumn("i", every(n_anchors))

    def search(near: pa.Table, far: pa.Table) -> pa.Table:
        out = [pa.table({f.name: pa.array([], f.type) for f in _MATCH_SCHEMA})]
        size = max([1, *(max(t.column("vector").combine_chunks().value_lengths().to_pylist(), default=0) for t in (near, far))])
        row, vec_id, label = (far.column(c).to_numpy() for c in ("row", "vec_id", "label"))
        vectors, order = _matrix(far.column("vector"), size), np.empty(len(row), dtype=np.int64)
        order[np.lexsort((row, vec_id))] = np.arange(len(row))
        for at in range(0, near.num_rows if len(row) else 0, TOGETHER):
            part = near.slice(at, TOGETHER)
            own_row, own_label = part.column("row").to_numpy(), part.column("label").to_numpy()
            windows = part.column("windows").to_pylist()
            low = np.full((len(windows), max(map(len, windows))), ANY)
            high = np.full_like(low, -ANY)
            for k, own in enumerate(windows):
                for n, window in enumerate(own):
                    low[k, n], high[k, n] = window["low"], window["high"]
            allowed = lambda a, r: ((own_label[a] == label[r]) == same_label) & (own_row[a] != row[r])
            a, slot, r, score = fill_windows(_matrix(part.column("vector"), size), vectors, allowed, order, low, high, most)
            names = np.array([[w["slot"] for w in own] + [0] * (low.shape[1] - len(own)) for own in windows], dtype=np.int32)
            columns = own_row[a], names[a, slot], row[r], vec_id[r], score
            out.append(pa.table([pa.array(c, f.type) for c, f in zip(columns, _MATCH_SCHEMA, strict=True)], schema=_MATCH_SCHEMA))
        return pa.concat_tables(out)

    found = left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInArrow(search, _MATCH)
    best = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


_MATCH_SCHEMA = pa.schema(
    [("anchor", pa.int64()), ("slot", pa.int32()), ("row", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    most_percent: int = MOST_PERCENT,
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` among rows of another label.

    ``vectors`` has vec_id, label and embedding.  A score is the inner product of vectors whose numbers are
    multiplied by 256 and rounded down; it must fit 64 bits.  Positives share the
    anchor's label.  Negatives score between ``least_percent`` and ``most_percent`` of the positive.
    Equal scores go by the smaller vec_id.  Rows without vec_id, label or embedding, and those
    with a missing or infinite number, take no part; shorter embeddings go on with zeros.
    Repeated rows are rows of their own.  Anchors without positives or negatives give no rows.
    """
    usable = (
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    )
    rows = stored(
        vectors.where(usable).select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("long").alias("vec_id"),
            F.col("label").cast("long").alias("label"),
            F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")).cast("long")).alias("vector"),
            F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        ),
        "vectors",
    )
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    everything = F.array(F.struct(F.lit(0).alias("slot"), F.lit(-ANY).alias("low"), F.lit(ANY).alias("high")))
    near = stored(best_matches(rows, anchors.withColumn("windows", everything), positives, same_label=True), "positives")
    window = F.struct(
        F.col("rank").alias("slot"),
        F.expr(f"({least_percent} * score + 99) div 100").alias("low"),
        F.expr(f"({most_percent} * score) div 100").alias("high"),
    )
    # Between two shares of a negative score lies nothing.
    windows = near.where("score >= 0").groupBy("anchor").agg(F.sort_array(F.collect_list(window)).alias("windows"))
    searched = stored(anchors.join(windows.withColumnRenamed("anchor", "row"), "row"), "anchors")
    far = best_matches(rows, searched, negatives, same_label=False)
    ids = anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    pairs = near.select("anchor", F.col("rank").alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(pairs, ["anchor", "slot"]).join(ids, "anchor").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
