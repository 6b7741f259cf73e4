"""Language-model scores: how well a small network predicts each word from the words on both sides.

A word is known by the ``CODE_BITS`` bits of its hash, so any text can be read without a list of words, and
the memory of a task is the same for every corpus.  Words with equal codes share a probability.  The network
sees two words before and two after a masked word, and predicts its code in ``DIGITS`` digits: each digit
starts from its frequency after the digits before it, counted in all documents, and the context shifts it.
A document's score is the mean log-probability of its words (a pseudo-likelihood).

Every word of every document trains.  Documents are dealt by hash to shares of about
``NETWORK_WORDS`` words.  Each share trains a network from the same start, and the weights are averaged by the
number of words learnt.  The number of shares follows from the corpus, not from the machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from .columns import free_name, words

DIGITS, BASE_BITS = 5, 4
CODE_BITS, BASE = DIGITS * BASE_BITS, 1 << BASE_BITS
SEEN_BITS = 16  # of a neighbour's code, as many bits choose its embedding
WINDOW, EMBED, HIDDEN = 2, 12, 32
NETWORK_WORDS = 1 << 22
_GAP = 1 << CODE_BITS  # stands between texts
_AROUND = [i for i in range(-WINDOW, WINDOW + 1) if i]
_LANES, _RUN, _SCORE_RUN, _RATE = 32, 64, 2048, 0.05
_ROWS = 1 << 12  # rows of a weight table that travel together


def encoded(docs: DataFrame, text: str, codes: str) -> DataFrame:
    """``docs`` with the codes of the lower-case words of ``text`` in order; none for null."""
    return docs.withColumn(codes, F.transform(words(F.lower(text)), lambda w: F.pmod(F.xxhash64(w), F.lit(1 << CODE_BITS)).cast("int")))


def code_counts(coded: DataFrame, codes: str) -> np.ndarray:
    """How often each code occurs in all documents: ``2 ** CODE_BITS`` numbers, whatever the corpus."""
    found = coded.select(F.explode(codes).alias("code")).groupBy("code").count().toArrow()
    counts = np.zeros(1 << CODE_BITS)
    counts[found.column(0).to_numpy()] = found.column(1).to_numpy()
    return counts


def digit_frequencies(counts: np.ndarray) -> np.ndarray:
    """Log-frequency of each digit after the digits before it: the rows of the first digit, the second, and so on."""
    levels, below = [], counts + 0.01
    for _ in range(DIGITS):
        below = below.reshape(-1, BASE)
        levels.append(np.log(below / below.sum(1, keepdims=True)))
        below = below.sum(1)
    return np.concatenate(levels[::-1]).astype(np.float32)


class Network:
    """Embeddings of the neighbours, a hidden layer, and the shift that it gives to each value of each digit."""

    def __init__(self, frequencies: np.ndarray):
        rng = np.random.default_rng(0)
        shapes = ((1 << SEEN_BITS) + 1, EMBED), (len(_AROUND) * EMBED, HIDDEN), (1, HIDDEN), (HIDDEN, DIGITS * BASE)
        self.tables = [rng.standard_normal(s, np.float32) * np.float32(0.1) for s in shapes]
        self.frequencies = frequencies

    def forward(self, line: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple, np.ndarray]:
        """For runs of codes with ``WINDOW`` more at both ends: the neighbours' embeddings, the hidden layer,
        the odds of each digit's values with their sum, and the log-probability of each word."""
        embed, w1, b1, w2 = self.tables
        size = line.shape[1] - 2 * WINDOW
        each = embed.take(line >> CODE_BITS - SEEN_BITS, 0)
        seen = np.concatenate([each[:, WINDOW + i:WINDOW + i + size] for i in _AROUND], 2).reshape(-1, len(w1))
        hidden = np.tanh(seen @ w1 + b1)
        word = np.minimum(line[:, WINDOW:WINDOW + size].ravel(), _GAP - 1)[:, None]
        level = np.arange(DIGITS)
        row = (word >> BASE_BITS * (DIGITS - level)) + ((1 << BASE_BITS * level) - 1) // (BASE - 1)
        digit = np.arange(len(word) * DIGITS) * BASE + ((word >> BASE_BITS * (DIGITS - 1 - level)) & BASE - 1).ravel()
        share = (hidden @ w2).reshape(-1, BASE)
        share += self.frequencies.take(row.ravel(), 0)
        np.minimum(share, 80, out=share)
        chosen = share.ravel().take(digit)
        np.exp(share, out=share)
        total = share @ np.ones(BASE, share.dtype)
        return seen, hidden, (share, total, digit), (chosen - np.log(total)).reshape(-1, DIGITS).sum(1)

    def learn(self, line: np.ndarray, squares: list[np.ndarray]) -> None:
        """One step of gradient descent, with step sizes by each table row's past mean squared gradients (``squares``)."""
        embed, w1, _, w2 = self.tables
        size = line.shape[1] - 2 * WINDOW
        seen, hidden, (error, total, digit), _ = self.forward(line)
        error /= total[:, None]
        is_word = line[:, WINDOW:WINDOW + size].ravel() != _GAP
        error.ravel()[digit] -= 1
        error = error.reshape(len(hidden), -1)
        error *= (is_word / max(is_word.sum(), 1)).astype(error.dtype)[:, None]
        back = (error @ w2.T) * (1 - hidden * hidden)
        to_seen = (back @ w1.T).reshape(len(line), size, len(_AROUND), EMBED)
        each = np.zeros((*line.shape, EMBED), back.dtype)
        for k, i in enumerate(_AROUND):
            each[:, WINDOW + i:WINDOW + i + size] += to_seen[:, :, k]
        rows = (line >> CODE_BITS - SEEN_BITS).ravel()
        order = np.argsort(rows)
        rows = rows[order]
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        every = slice(None)
        steps = [(rows[starts], np.add.reduceat(each.reshape(-1, EMBED).take(order, 0), starts, axis=0)),
                 (every, seen.T @ back), (every, back.sum(0, keepdims=True)), (every, hidden.T @ error)]
        for table, past, (at, step) in zip(self.tables, squares, steps):
            past[at] += np.einsum("ij,ij->i", step, step) / step.shape[1]
            table[at] -= step * (_RATE / (np.sqrt(past[at]) + 1e-6))[:, None]


def _joined(codes: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' codes in one line with gaps around each text, and each text's number of words."""
    counts = codes.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = codes.flatten().to_numpy(zero_copy_only=False)
    line = np.full(len(flat) + WINDOW * (len(counts) + 1), _GAP, np.int32)
    line[np.arange(len(flat)) + WINDOW * (1 + np.repeat(np.arange(len(counts)), counts))] = flat
    return line, counts


def _runs(line: np.ndarray, lanes: int, run: int) -> Iterator[np.ndarray]:
    """``line`` cut into ``lanes`` parts that are read side by side, ``run`` words of each at a time with their neighbours."""
    steps = max(-(-(len(line) - 2 * WINDOW) // (lanes * run)), 0)
    line = np.pad(line, (0, max(lanes * run * steps + 2 * WINDOW - len(line), 0)), constant_values=_GAP)
    at = np.arange(lanes)[:, None] * (run * steps) + np.arange(run + 2 * WINDOW)
    for k in range(steps):
        yield line[at + k * run]


def _packed(network: Network, squares: list[np.ndarray], seen: int) -> Iterator[pa.RecordBatch]:
    """The rows of each weight table that have learnt, in blocks of ``_ROWS``."""
    for k, (table, past) in enumerate(zip(network.tables, squares)):
        for at in range(0, len(table), _ROWS):
            rows = np.flatnonzero(past[at:at + _ROWS]).astype(np.int32)
            if len(rows):
                yield _block(k, at, seen, rows, table[at + rows])


def _block(part: int, first: int, seen: int, rows: np.ndarray, weights: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array([part], pa.int32()), pa.array([first], pa.int32()), pa.array([seen], pa.int64()),
                            pa.array([rows.tobytes()]), pa.array([weights.astype(np.float32).tobytes()])],
                           names=["part", "first", "seen", "rows", "weights"])


def _averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block: the mean of each row over the networks that met it, by the words they learnt."""
    sums: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for part, first, seen, rows, weights in zip(*(c.to_pylist() for c in batch.columns)):
            rows = np.frombuffer(rows, np.int32)
            weights = np.frombuffer(weights, np.float32).reshape(len(rows), -1)
            if (part, first) not in sums:
                sums[part, first] = np.zeros((_ROWS, weights.shape[1])), np.zeros(_ROWS)
            total, count = sums[part, first]
            total[rows] += weights * np.float64(seen)
            count[rows] += seen
    for (part, first), (total, count) in sums.items():
        rows = np.flatnonzero(count).astype(np.int32)
        yield _block(part, first, 0, rows, total[rows] / count[rows, None])


def train(coded: DataFrame, codes: str, *keys: str) -> Network:
    """The average of the networks that the shares of the documents train.

    ``keys`` are columns that tell copies of a text apart, so that many copies spread over the shares.
    """
    counts = code_counts(coded, codes)
    network = Network(digit_frequencies(counts))
    shared = coded.sparkSession.sparkContext.broadcast(network.frequencies)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, seen = Network(shared.value), 0
        squares = [np.zeros(len(t), np.float32) for t in own.tables]
        for batch in batches:
            line, lengths = _joined(batch.column(0))
            seen += int(lengths.sum())
            for part in _runs(line, _LANES, _RUN):
                own.learn(part, squares)
        yield from _packed(own, squares, seen)

    kind = "part int, first int, seen long, rows binary, weights binary"
    shares = int(counts.sum()) // NETWORK_WORDS + 1
    # Sorted, so that every run learns from the texts in the same order.
    dealt = (coded.select(codes, F.xxhash64(codes, *keys).alias("share")).where(F.size(codes) > 0)
             .repartition(shares, "share").sortWithinPartitions("share").select(codes))
    means = dealt.mapInArrow(run, kind).repartition("part", "first").mapInArrow(_averaged, kind).toArrow()
    shared.unpersist()
    for part, first, _, rows, weights in zip(*(c.to_pylist() for c in means.columns)):
        rows = np.frombuffer(rows, np.int32)
        network.tables[part][first + rows] = np.frombuffer(weights, np.float32).reshape(len(rows), -1)
    return network


def score_documents(coded: DataFrame, network: Network, codes: str, n_words: str = "lm_words",
                    log_prob: str = "lm_log_prob", score: str = "lm_score") -> DataFrame:
    """``coded`` with the number of words, their summed log-probability and its mean per word, without ``codes``.

    Texts that are null or have no words have 0 words, a sum of 0 and a null mean.  Columns of the new names are replaced.
    """
    shared = coded.sparkSession.sparkContext.broadcast(network)
    result = free_name(coded, "result")
    kept = [f for f in coded.schema.fields if f.name not in (codes, n_words, log_prob, score)]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in batches:
            line, counts = _joined(batch.column(len(names)))
            found = [net.forward(part)[3] for part in _runs(line, 1, _SCORE_RUN)]
            sums = np.zeros(len(counts))
            if found:
                log_p = np.concatenate(found)[:len(line) - 2 * WINDOW][line[WINDOW:-WINDOW] != _GAP]
                sums = np.bincount(np.repeat(np.arange(len(counts)), counts), log_p, len(counts))
            mean = [s / n if n else None for s, n in zip(sums.tolist(), counts.tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(counts), pa.array(sums), pa.array(mean, pa.float64())],
                                             names=[*names, n_words, log_prob, score])

    return coded.select(*names, F.col(codes).alias(result)).mapInArrow(run, StructType(
        [*kept, StructField(n_words, LongType()), StructField(log_prob, DoubleType()), StructField(score, DoubleType())]))
