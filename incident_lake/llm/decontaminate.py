"""Benchmark decontamination: find and remove passages of test items in training documents.

The items become one suffix automaton over words.  Each document streams through it once, word by word,
keeping the length of the longest run of words that any item holds.  A run of ``window`` words or more is
a leak, as is the whole of an item shorter than that.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: ASCII digits and lower-case letters, and every byte of a character beyond ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def leak_words(text: str | None) -> list[bytes]:
    """A text's words after lower-casing ASCII letters; none for null."""
    return _WORD.findall((text or "").encode("utf-8", "replace").lower())


class ItemAutomaton:
    """A suffix automaton of all items' words, with the items that each state's passages come from."""

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int):
        self.window = window
        self.moves: list[dict] = [{}]
        self.link, self.length = [-1], [0]
        ends: dict[int, set] = {}
        whole: dict[int, list] = {}
        for item, words in items:
            last = 0
            for n, word in enumerate(words, 1):
                last = self._extend(last, word)
                if n >= window:
                    ends.setdefault(last, set()).add(item)
            if 0 < len(words) < window:
                whole.setdefault(last, []).append((len(words), item))
        self._settle(ends, whole)

    def _split(self, at: int, word: bytes, to: int) -> int:
        """The state for passages of ``at`` plus ``word``, apart from the longer ones that ``to`` also holds."""
        if self.length[to] == self.length[at] + 1:
            return to
        copy = len(self.moves)
        self.moves.append(dict(self.moves[to]))
        self.link.append(self.link[to])
        self.length.append(self.length[at] + 1)
        self.link[to] = copy
        while at >= 0 and self.moves[at].get(word) == to:
            self.moves[at][word] = copy
            at = self.link[at]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.moves[last]:  # an earlier item holds this passage
            return self._split(last, word, self.moves[last][word])
        new = len(self.moves)
        self.moves.append({})
        self.link.append(0)
        self.length.append(self.length[last] + 1)
        while last >= 0 and word not in self.moves[last]:
            self.moves[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.moves[last][word])
        return new

    def _settle(self, ends: dict[int, set], whole: dict[int, list]) -> None:
        """Hands items up the suffix links to the states of ``window`` words, and short items down."""
        order = sorted(range(1, len(self.moves)), key=self.length.__getitem__)
        for state in reversed(order):
            up = self.link[state]
            if state in ends and self.length[up] >= self.window:
                ends.setdefault(up, set()).update(ends[state])
        self.items: list = [()] * len(self.moves)   # items holding the last ``window`` words read
        self.short: list = [()] * len(self.moves)   # (words, item): short items that end here
        for state in order:
            up = self.link[state]
            if self.length[state] >= self.window:
                self.items[state] = self.items[up] if self.length[up] >= self.window else tuple(ends.get(state, ()))
            self.short[state] = (*self.short[up], *whole.get(state, ()))
        self.marked = [bool(i or s) for i, s in zip(self.items, self.short)]

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Leaked word ranges ``(first, end)``, disjoint and in order, and the items they come from."""
        moves, link, length, marked, window = self.moves, self.link, self.length, self.marked, self.window
        spans: list[tuple[int, int]] = []
        found: set = set()
        state = size = 0
        for i, word in enumerate(words, 1):
            to = moves[state].get(word)
            while to is None and state:
                state = link[state]
                size = length[state]
                to = moves[state].get(word)
            if to is None:
                continue
            state, size = to, size + 1
            if marked[state]:
                run = 0
                if size >= window:
                    run = size
                    found.update(self.items[state])
                for n, item in self.short[state]:
                    if n <= size:
                        run = max(run, n)
                        found.add(item)
                if run:
                    first = i - run
                    while spans and spans[-1][1] >= first:
                        first = min(first, spans.pop()[0])
                    spans.append((first, i))
        return spans, found


def item_automata(items: DataFrame, window: int, key: str, text: str, max_words: int) -> Iterator[ItemAutomaton]:
    """Automata of at most ``max_words`` words each (or one item), which bounds what a task holds at a time."""
    part: list = []
    held = 0
    for row in items.select(key, text).toLocalIterator():
        words = leak_words(row[1])
        if part and held + len(words) > max_words:
            yield ItemAutomaton(part, window)
            part, held = [], 0
        part.append((row[0], words))
        held += len(words)
    yield ItemAutomaton(part, window)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def find_leaks(docs: DataFrame, items: DataFrame, leaks: str = "leaks", window: int = 10, text: str = "text",
               item_key: str = "item_id", item_text: str = "text", max_words: int = 200_000) -> DataFrame:
    """``docs`` with a struct ``leaks``: ``n_words``, ``spans`` (leaked word ranges) and ``items`` (their keys).

    Null and blank texts have no words and no leaks, and such items match nothing.  A benchmark of more than
    ``max_words`` words is searched in parts, one after another on each batch of documents.
    """
    kind = items.schema[item_key].dataType
    span = T.StructType([T.StructField("first", T.IntegerType()), T.StructField("end", T.IntegerType())])
    found = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("spans", T.ArrayType(span)),
                          T.StructField("items", T.ArrayType(kind))])
    place, width = docs.columns.index(text), len(docs.columns)
    out = docs
    for part, automaton in enumerate(item_automata(items, window, item_key, item_text, max_words)):
        shared = docs.sparkSession.sparkContext.broadcast(automaton)

        def run(batches: Iterator[pa.RecordBatch], shared=shared, part=part) -> Iterator[pa.RecordBatch]:
            from pyspark.sql.pandas.types import to_arrow_type

            for batch in batches:
                rows = []
                earlier = batch.column(width).to_pylist() if part else None
                for i, value in enumerate(batch.column(place)):
                    words = leak_words(value.as_py())
                    spans, keys = shared.value.scan(words)
                    if part:
                        spans = _merged([*spans, *((s["first"], s["end"]) for s in earlier[i]["spans"])])
                        keys |= set(earlier[i]["items"])
                    rows.append({"n_words": len(words), "spans": [{"first": a, "end": b} for a, b in spans],
                                 "items": list(keys)})
                yield pa.RecordBatch.from_arrays([*batch.columns[:width], pa.array(rows, to_arrow_type(found))],
                                                 names=[*batch.schema.names[:width], leaks])

        out = out.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(leaks, found)]))
    return out


def remove_leaks(docs: DataFrame, items: DataFrame, max_coverage: float = 0.5, text: str = "text", **search) -> DataFrame:
    """``docs`` without leaked passages: each becomes a line break, and the text around it stays as it was.

    Documents of which more than ``max_coverage`` of the words leaked are dropped whole.  ``search`` goes to
    ``find_leaks``.  Documents without leaks are returned unchanged.
    """
    from pyspark.sql import functions as F

    from .columns import free_name

    leaks = free_name(docs, "leaks")
    found = find_leaks(docs, items, leaks, text=text, **search)
    hit = F.aggregate(f"{leaks}.spans", F.lit(0), lambda n, s: n + s.end - s.first)
    kept = found.where(hit <= max_coverage * F.col(leaks).n_words)
    place, at = docs.columns.index(text), len(docs.columns)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).to_pylist()
            for i, spans in enumerate(batch.column(at).field("spans").to_pylist()):
                if spans:
                    data = texts[i].encode("utf-8", "replace")
                    words = [m.span() for m in _WORD.finditer(data.lower())]
                    parts, done = [], 0
                    for s in spans:
                        parts.append(data[done:words[s["first"]][0]])
                        done = words[s["end"] - 1][1]
                    texts[i] = b"\n".join([*parts, data[done:]]).decode("utf-8")
            columns = batch.columns[:at]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:at])

    return kept.mapInArrow(cut, docs.schema)
