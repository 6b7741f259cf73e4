"""Quality classifier for graded ratings: one weight per hashed word, and an ordered threshold per grade.

P(grade >= k) is the logistic function of the text's score minus the k-th threshold, with the same weights
for all grades (a cumulative-link model).  It gives an expected grade and the probability of the top grade,
by which documents are selected.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


BINS = 1 << 17
MIN_DOCUMENTS, MIN_DEVIATIONS = 5, 4
_TOKEN = re.compile(r"\w+|[^\w\s]+")


@lru_cache(1 << 18)
def _bin(token: str) -> int:
    return zlib.crc32(token.encode("utf-8", "replace")) % BINS


def features(text: str | None) -> np.ndarray:
    """Distinct hashed tokens of a text: lower-case words, runs of signs, and how much it repeats or shouts."""
    tokens = _TOKEN.findall(text or "")
    kinds = set(map(str.lower, tokens))
    capitals = sum(map(str.isupper, tokens))
    style = [f"distinct {10 * len(kinds) // max(len(tokens), 1)} {len(tokens).bit_length()}", f"capitals {10 * capitals // max(len(tokens), 1)}"]
    return np.unique(np.fromiter(map(_bin, [*kinds, *style]), np.int32))


class GradeModel:
    """Weights by bin and rising thresholds; ``grades`` lists the ratings in order."""

    def __init__(self, grades: list, weights: np.ndarray, thresholds: np.ndarray):
        self.grades, self.weights, self.thresholds = grades, weights, thresholds

    def tails(self, rows: list[np.ndarray]) -> np.ndarray:
        """P(grade >= k) for every grade but the lowest, one row per document."""
        score = np.array([self.weights[r].sum() for r in rows])
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -50, 50)))


def fit(rows: list[np.ndarray], ratings: list, passes: int = 12, rate: float = 0.5, shrink: float = 1e-5) -> GradeModel:
    """Maximum likelihood by gradient steps whose size falls with each weight's past gradients.

    Only tokens that go with the ratings get a weight: in ``MIN_DOCUMENTS`` documents or more, of which some
    grade's share is ``MIN_DEVIATIONS`` standard errors off its overall share.  Else the many rare words of a long text drown
    the few that matter.
    """
    grades = sorted(set(ratings))
    level = np.searchsorted(grades, ratings)
    if len(grades) > 1:
        every, times = np.concatenate(rows), [len(r) for r in rows]
        n = np.bincount(every, minlength=BINS)
        telling = np.zeros(BINS, bool)
        for k in range(len(grades)):
            is_k = level == k
            share = np.bincount(every, np.repeat(is_k, times), BINS) / np.maximum(n, 1)
            telling |= np.abs(share - is_k.mean()) * np.sqrt(n) >= MIN_DEVIATIONS * is_k.std()
        telling &= n >= MIN_DOCUMENTS
        rows = [r[telling[r]] for r in rows]
    cuts = max(len(grades) - 1, 0)
    above = (level[:, None] > np.arange(cuts)).mean(0) if cuts > 0 else np.zeros(0)
    first, gaps = (-np.log(above[0] / (1 - above[0])), np.zeros(cuts - 1)) if cuts > 0 else (0.0, np.zeros(0))
    model = GradeModel(grades, np.zeros(BINS), np.zeros(cuts))
    squares, cut_squares = np.ones(BINS), np.full(max(cuts, 1), 1e-8)
    if cuts > 1:
        gaps = np.log(np.maximum(np.diff(-np.log(above / (1 - above))), 1e-2))
    rng = np.random.default_rng(0)
    for _ in range(passes if cuts > 0 else 0):
        for batch in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 32)):
            model.thresholds = first + np.concatenate(([0.0], np.cumsum(np.exp(gaps))))
            tail = np.hstack([np.ones((len(batch), 1)), model.tails([rows[i] for i in batch]), np.zeros((len(batch), 1))])
            at, k = np.arange(len(batch)), level[batch]
            high, low = tail[at, k], tail[at, k + 1]
            share = np.maximum(high - low, 1e-9)
            slope_high, slope_low = high * (1 - high) / share, low * (1 - low) / share
            pull = slope_high - slope_low  # of the log-likelihood, by the score
            bins = np.concatenate([rows[i] for i in batch])
            used, back = np.unique(bins, return_inverse=True)
            grad = np.bincount(back, np.repeat(pull, [len(rows[i]) for i in batch])) - shrink * len(rows) * model.weights[used]
            squares[used] += grad ** 2
            model.weights[used] += rate * grad / np.sqrt(squares[used])
            by_cut = np.bincount(k, slope_low, cuts + 1)[:cuts] - np.bincount(k, slope_high, cuts + 1)[1:]
            step = np.concatenate(([by_cut.sum()], np.cumsum(by_cut[::-1])[::-1][1:] * np.exp(gaps)))
            cut_squares += step ** 2
            step = rate * step / np.sqrt(cut_squares)
            first, gaps = first + step[0], np.clip(gaps + step[1:], -8, 4)
    if cuts > 0:
        model.thresholds = first + np.concatenate(([0.0], np.cumsum(np.exp(gaps))))
    return model


def learn_grades(docs: DataFrame, ratings: DataFrame, key: str = "doc_id", text: str = "text", rating: str = "rating",
                 max_documents: int = 10_000) -> GradeModel:
    """A model fitted on at most ``max_documents`` rated documents, chosen by the hash of their key.

    Null ratings are left out; of several ratings of a key the lowest counts.
    """
    rated = ratings.where(F.col(rating).isNotNull()).groupBy(F.col(key).alias("k")).agg(F.min(rating).alias("rating"))
    chosen = rated.orderBy(F.xxhash64("k"), "k").limit(max_documents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = pa.array([features(t.as_py()) for t in batch.column(0)], pa.list_(pa.int32()))
            yield pa.record_batch([bins, batch.column(1)], names=["bins", "rating"])

    kind = ratings.schema[rating].dataType.simpleString()
    # At most max_documents keys and ratings, some 100 kB.
    rows = (docs.join(F.broadcast(chosen), docs[key] == chosen["k"]).select(F.col(text), chosen["rating"])
            .mapInArrow(run, f"bins array<int>, rating {kind}").collect())
    rows.sort(key=lambda r: (r.rating, r.bins))
    return fit([np.array(r.bins, np.int32) for r in rows], [r.rating for r in rows])


def grade_documents(docs: DataFrame, model: GradeModel, expected: str = "expected_grade", top: str = "top_probability",
                    text: str = "text") -> DataFrame:
    """``docs`` with the expected grade and the probability of the highest one.

    Grades count from 0 in the order of the ratings.  Null and empty texts are graded like any other, by their
    lack of words.  A model of fewer than two grades gives grade 0 and probability 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tails = shared.value.tails([features(t.as_py()) for t in batch.column(place)])
            best = tails[:, -1] if tails.shape[1] else np.ones(len(tails))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tails.sum(1)), pa.array(best)],
                                             names=[*batch.schema.names, expected, top])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(expected, T.DoubleType()),
                                              T.StructField(top, T.DoubleType())]))
