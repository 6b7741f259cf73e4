"""Hard negatives for contrastive training: rows of another label that score close below an anchor's positives.

A score is the inner product of two vectors of whole numbers.  Every anchor is scored against all rows, but most
pairs only as far as needed: each vector is cut into segments, of which the mean and the deviation (the length
of what is left without the mean) are stored.  A pair's score lies within the sum over segments of

    length * mean * mean' - deviation * deviation'   and   length * mean * mean' + deviation * deviation'

Pairs whose bounds rule them out are dropped, first with long segments, then with shorter ones.  The rest get
their exact score.

Rows are dealt to shards of at most ``SHARD`` rows.  A task holds one shard and streams all anchors past it in
blocks, so memory is bounded whatever the number of either.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed

SHARD = 1 << 17
SEGMENTS = (16, 4)  # components per segment, coarse to fine
_ROWS, _ANCHORS = 2048, 256  # rows and anchors that are compared at once
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


def quantised(vector: str, scale: int = 256) -> Column:
    """The components of a vector of floats times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: str) -> Column:
    """True for vectors of floats without a null or non-finite component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~F.coalesce(bad, F.lit(True))


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows, filled up with zeros to whole segments."""
    sizes = np.diff(vectors.offsets.to_numpy())
    width = -(-max(sizes.max(initial=0), 1) // SEGMENTS[0]) * SEGMENTS[0]
    full = np.zeros((len(vectors), width), np.int64)
    full[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return full


@dataclass
class Vectors:
    """Vectors of whole numbers with their keys, labels and segment summaries."""

    keys: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    summaries: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, keys: np.ndarray, labels: np.ndarray, values: np.ndarray) -> Vectors:
        summaries = []
        for length in SEGMENTS:
            parts = values.reshape(len(values), -1, length).astype(np.float64)
            mean = parts.mean(2)
            deviation = np.linalg.norm(parts - mean[:, :, None], axis=2)
            summaries.append((mean * length ** 0.5, deviation))
        return cls(keys, labels, values, summaries)

    def some(self, places: np.ndarray | slice) -> Vectors:
        return Vectors(self.keys[places], self.labels[places], self.values[places], [(m[places], d[places]) for m, d in self.summaries])


def _scores(rows: Vectors, anchors: Vectors) -> np.ndarray:
    """Exact inner products; in floating point where that is exact, as it is faster."""
    width = min(rows.values.shape[1], anchors.values.shape[1])
    a, b = rows.values[:, :width], anchors.values[:, :width]
    largest = [np.abs(x).max(initial=0).astype(float) for x in (a, b)]
    if largest[0] * largest[1] * width < 2 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def _possible(rows: Vectors, anchors: Vectors, level: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Pairs whose score may lie between their anchor's ``low`` and ``high``, by the segments of one level."""
    (m, d), (n, e) = rows.summaries[level], anchors.summaries[level]
    width = min(m.shape[1], n.shape[1])
    middle, spread = m[:, :width] @ n[:, :width].T, d[:, :width] @ e[:, :width].T
    spread += 1 + 1e-9 * (np.abs(middle) + spread)  # rounding
    return (middle + spread >= low) & (middle - spread <= high)


class _Best:
    """The best ``k`` rows per anchor and band of scores, as far as rows have been seen."""

    def __init__(self, bands: np.ndarray, k: int):
        self.bands, self.k = bands, k  # bands: anchor, band, (lowest, highest)
        self.floor = bands[:, :, 0].copy()  # what a row must reach to count
        self.found = np.empty((0, 4), np.int64)  # anchor, band, score, key

    def add(self, anchor: np.ndarray, score: np.ndarray, key: np.ndarray) -> None:
        fresh = [self.found]
        for band in range(self.bands.shape[1]):
            fits = (score >= self.floor[anchor, band]) & (score <= self.bands[anchor, band, 1])
            fresh.append(np.stack([anchor[fits], np.full(fits.sum(), band), score[fits], key[fits]], axis=1))
        every = np.concatenate(fresh)
        every = every[np.lexsort((every[:, 3], ~every[:, 2], every[:, 1], every[:, 0]))]
        group = every[:, 0] * self.bands.shape[1] + every[:, 1]
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        place = np.arange(len(every)) - np.repeat(starts, np.diff(starts, append=len(every)))
        self.found = every[place < self.k]
        last = every[place == self.k - 1]
        self.floor[last[:, 0], last[:, 1]] = last[:, 2]


def _search(rows: Vectors, anchors: Vectors, bands: np.ndarray, k: int, same_label: bool) -> np.ndarray:
    """The best ``k`` rows per anchor and band, among those with the anchor's label or among the others."""
    best = _Best(bands, k)
    at, size = 0, 8 * k
    while at < len(rows.keys):
        now, seen = rows.some(slice(at, at + size)), np.arange(len(anchors.keys))
        at, size = at + size, min(4 * size, _ROWS)  # few rows first: they set the floor for the others
        low, high = best.floor.min(1), bands[:, :, 1].max(1)
        maybe = (now.labels[:, None] == anchors.labels) == same_label
        left = anchors
        for level in range(len(SEGMENTS)):
            maybe &= _possible(now, left, level, low[seen], high[seen])
            rows_left, anchors_left = maybe.any(1), maybe.any(0)
            now, left, seen, maybe = now.some(rows_left), left.some(anchors_left), seen[anchors_left], maybe[rows_left][:, anchors_left]
        if not maybe.size:
            continue
        score = _scores(now, left)
        row, anchor = np.nonzero(maybe & (score >= low[seen]) & (score <= high[seen]))
        best.add(seen[anchor], score[row, anchor], now.keys[row])
    return best.found


def _nearest(shards: DataFrame, n_shards: int, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``(anchor, band, score, key)``: the best ``k`` rows of each shard for every anchor and band of scores.

    ``shards`` holds ``shard``, ``key``, ``label`` and ``vector``; ``anchors`` holds ``anchor``, ``label``, ``vector``
    and ``bands``, an array of ``[lowest, highest]``.
    """
    every = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("shard"), F.col("anchor").alias("key"),
                           "label", "vector", "bands")
    both = shards.select("shard", "key", "label", "vector", F.lit(None).cast("array<array<bigint>>").alias("bands")).union(every)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, rows = None, [], None
        for batch in batches:
            numbers = batch.column(0).to_numpy()
            asks = batch.column(4).is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(numbers)]):
                if numbers[start] != shard:
                    shard, parts, rows = numbers[start], [], None
                for first in range(start, stop, _ANCHORS) if asks[start] else [start]:
                    now = batch.slice(first, min(_ANCHORS, stop - first) if asks[start] else stop - start)
                    data = now.column(1).to_numpy(), now.column(2).to_numpy(), _matrix(now.column(3))
                    if not asks[start]:
                        parts.append(data)
                        continue
                    if not parts and rows is None:
                        continue
                    if rows is None:
                        width = max(p[2].shape[1] for p in parts)
                        rows = Vectors.of(*(np.concatenate([p[i] for p in parts]) for i in (0, 1)),
                                          np.concatenate([np.pad(p[2], ((0, 0), (0, width - p[2].shape[1]))) for p in parts]))
                        parts = []
                    counts = np.diff(now.column(4).offsets.to_numpy())
                    flat = now.column(4).flatten().flatten().to_numpy().reshape(-1, 2)
                    bands = np.tile(np.array([_HIGHEST, _LOWEST]), (len(counts), counts.max(), 1))  # empty, unless asked for
                    bands[np.arange(counts.max()) < counts[:, None]] = flat
                    found = _search(rows, Vectors.of(*data), bands, k, same_label)
                    yield pa.record_batch([pa.array(data[0][found[:, 0]]), pa.array(found[:, 1]), pa.array(found[:, 2]),
                                           pa.array(found[:, 3])], names=["anchor", "band", "score", "key"])

    return (both.repartition(n_shards, "shard").sortWithinPartitions("shard", F.col("bands").isNotNull())
            .mapInArrow(run, "anchor long, band long, score long, key long"))


def _best_of(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of the rows that the shards found, with their ``place`` from 1."""
    order = Window.partitionBy("anchor", "band").orderBy(F.desc("score"), "key")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
                   key: str = "vec_id", label: str = "label", vector: str = "vector") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the anchors among ``rows``.

    An anchor's positives are its best ``positives`` other rows of the same label.  For each of them, the best
    ``negatives`` rows of other labels that score between ``least`` and ``most`` % of the positive are returned.
    Equal scores go by the smaller key.

    ``vector`` is an array of whole numbers, ``key`` and ``label`` are integers.  Scores must fit 64 bits.  Shorter
    vectors count as filled up with zeros.  Rows with a null in any of the three, or within the vector, take no
    part.  Rows that repeat a key count as rows of their own.
    """
    taken = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull()))
    data = checkpointed(taken.select(F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"),
                                     F.col(vector).cast("array<bigint>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("asks")))
    spark = rows.sparkSession
    n_shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-data.count() // SHARD))
    deal = F.pmod(F.monotonically_increasing_id(), F.lit(n_shards)).cast("int")
    shards = data.withColumn("shard", deal)
    own = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x)
    anchors = checkpointed(data.where("asks").select(F.monotonically_increasing_id().alias("anchor"), "key", "label", "vector", own.alias("own")))

    every = F.array(F.array(F.lit(_LOWEST).cast("long"), F.lit(_HIGHEST).cast("long")))
    # One row more than needed, as the anchor finds itself, or a row that looks the same.
    near = _best_of(_nearest(shards, n_shards, anchors.withColumn("bands", every), positives + 1, True), positives + 1)
    near = near.select("anchor", "score", F.col("key").alias("positive_id")).join(
        anchors.select("anchor", F.col("key").alias("anchor_id"), "own"), "anchor")
    itself = (F.col("positive_id") == F.col("anchor_id")) & (F.col("score") == F.col("own"))
    by_rank = Window.partitionBy("anchor").orderBy(F.desc("score"), "positive_id")
    near = (near.withColumn("itself", F.row_number().over(Window.partitionBy("anchor").orderBy(F.desc(itself))) == 1)
            .where(~(F.col("itself") & itself)).withColumn("band", (F.row_number().over(by_rank) - 1).cast("long"))
            .where(F.col("band") < positives).select("anchor", "anchor_id", "band", "positive_id", F.col("score").alias("positive_score")))
    near = checkpointed(near)

    part = lambda share: F.col("positive_score").cast("decimal(38,0)") * share / 100
    band = F.array(F.ceil(part(least)).cast("long"), F.floor(part(most)).cast("long"))
    bands = near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("band", band.alias("range")))).alias("b"))
    asking = anchors.join(bands.select("anchor", F.col("b.range").alias("bands")), "anchor")
    found = _best_of(_nearest(shards, n_shards, asking, negatives, False), negatives)
    return found.join(near, ["anchor", "band"]).select(
        "anchor_id", "positive_id", F.col("place").cast("int").alias("rank"), F.col("key").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
