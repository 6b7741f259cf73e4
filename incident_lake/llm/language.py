"""Language identification by cross-parsing: how few phrases of a language's text spell a document.

For each language a suffix automaton holds a sample of labelled text.  A document is parsed greedily
into the longest phrases that occur in that sample; related text needs few, long phrases.  The number of
phrases, normalised by the logarithm of the sample's length, estimates the cross entropy, and the
language with the smallest value wins.

The automata are transition tables over at most 255 distinct bytes, and a batch of documents is parsed
side by side, in pieces of ``PIECE`` bytes, one byte of all pieces at a time.  A piece's end closes a
phrase for every language alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .columns import free_name

PIECE = 512
UNKNOWN = "und"
_LANES = 1 << 15


def _normalised(text: str) -> bytes:
    """Lower-case letters in UTF-8, with every run of other characters as one space."""
    return re.sub(r"[\W\d_]+", " ", text.lower()).encode("utf-8", "replace")


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions by state of the smallest automaton that reads exactly the substrings of ``text``."""
    step, link, length = [{}], [-1], [0]
    last = 0
    for symbol in text:
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and symbol not in step[at]:
            step[at][symbol] = new
            at = link[at]
        if at >= 0:
            to = step[at][symbol]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(step)
                step.append(dict(step[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                while at >= 0 and step[at].get(symbol) == to:
                    step[at][symbol] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    return step


class LanguageModel:
    """One transition table per language, over a shared alphabet; row 0 is the start."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        seen = sorted(set(b"".join(samples.values())))[:255]
        self.symbol = np.zeros(256, np.uint8)  # 0: a byte that no sample holds
        self.symbol[seen] = np.arange(1, len(seen) + 1)
        self.width = len(seen) + 1
        self.tables, self.scale = [], []
        for language in self.languages:
            states = suffix_automaton(samples[language])
            table = np.zeros((len(states), self.width), np.int32)
            for i, moves in enumerate(states):
                for byte, to in moves.items():
                    table[i, self.symbol[byte]] = to * self.width
            self.tables.append(table.reshape(-1))
            self.scale.append(np.log2(len(samples[language]) + 2))

    def entropies(self, texts: list[bytes]) -> np.ndarray:
        """Bits per byte of each text under each language."""
        size = np.array([len(t) for t in texts], np.int64)
        owner = np.repeat(np.arange(len(texts)), -(-size // PIECE))
        phrases = np.zeros((len(texts), len(self.languages)))
        data = np.frombuffer(b"".join(t.ljust(-(-len(t) // PIECE) * PIECE, b"\0") for t in texts), np.uint8)
        used = np.minimum(PIECE, size[owner] - PIECE * (np.arange(len(owner)) - np.searchsorted(owner, owner)))
        order = np.argsort(-used, kind="stable")
        lanes = data.reshape(-1, PIECE)
        for at in range(0, len(owner), _LANES):
            rows = order[at:at + _LANES]
            symbols = np.ascontiguousarray(self.symbol[lanes[rows]].T)
            live = np.searchsorted(-used[rows], -np.arange(PIECE), side="left")  # rows longer than each position
            for k, table in enumerate(self.tables):
                counts = np.ones(len(rows), np.int32)
                state = np.zeros(len(rows), np.int32)
                for i in range(int(used[rows[0]])):
                    n = live[i]
                    now = symbols[i, :n]
                    state = table[state[:n] + now]
                    ended = np.flatnonzero(state == 0)
                    if len(ended):
                        counts[ended] += 1
                        state[ended] = table[now[ended]]
                phrases[:, k] += np.bincount(owner[rows], counts, len(texts))
        return phrases * np.array(self.scale) / np.maximum(size, 1)[:, None]


def learn_languages(docs: DataFrame, learn_from: Column, key: str = "doc_id", text: str = "text", lang: str = "lang",
                    docs_per_language: int = 64, max_chars: int = 4000, bytes_per_language: int = 20_000) -> LanguageModel:
    """A model of every non-null ``lang`` among the rows where ``learn_from`` is true.

    It is fitted on a bounded sample: per language ``docs_per_language`` documents in an order given by the
    hash of ``key``, of those with a letter; of each the ``max_chars`` characters from its first letter on; and of
    their joined text ``bytes_per_language`` bytes.
    """
    excerpt = F.regexp_extract(text, rf"(?s)\p{{L}}.{{0,{max_chars - 1}}}", 0)
    fit = docs.where(learn_from & F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).withColumn(text, excerpt)
    rank = F.row_number().over(Window.partitionBy(lang).orderBy(F.xxhash64(key), key))
    name = free_name(docs, "rank")
    rows = fit.select(lang, text, key).withColumn(name, rank).where(F.col(name) <= docs_per_language).collect()
    samples: dict[str, list[bytes]] = {}
    for row in sorted(rows, key=lambda r: r[name]):
        samples.setdefault(row[lang], []).append(_normalised(row[text]))
    return LanguageModel({k: b" ".join(v)[:bytes_per_language] for k, v in samples.items()})


def identify(docs: DataFrame, model: LanguageModel, lang_pred: str = "lang_pred", score: str = "score",
             text: str = "text") -> DataFrame:
    """``docs`` with the predicted language and a score from 0 to 1: the runner-up's lead over the winner.

    Only the text is looked at.  Texts that are null or have no letter get ``und`` and score 0, as do all
    texts when the model knows no language.  Ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            texts = batch.column(place).to_pylist()
            found, lead = [UNKNOWN] * len(texts), np.zeros(len(texts))
            rows = [i for i, t in enumerate(texts) if t and known.languages and any(map(str.isalpha, t))]
            if rows:
                bits = known.entropies([_normalised(texts[i]) for i in rows])
                best = bits.argmin(1)
                ranked = np.sort(bits, axis=1)
                lead[rows] = 1 - ranked[:, 0] / ranked[:, 1] if bits.shape[1] > 1 else 1.0
                for i, k in zip(rows, best):
                    found[i] = known.languages[k]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()), pa.array(lead)],
                                             names=[*batch.schema.names, lang_pred, score])

    added = [T.StructField(lang_pred, T.StringType()), T.StructField(score, T.DoubleType())]
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *added]))
