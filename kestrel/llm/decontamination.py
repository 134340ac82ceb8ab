"""Find and cut out passages of benchmark items that leaked into training texts.

All items go into one generalised suffix automaton. Each text streams through it word by word while it
tracks the longest run of words that some item also has; runs of ``window`` words or more are hits. An
array lookup of short word groups first skips the texts' parts that no item can match.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.storage import read_table, stored
from kestrel.llm.textscan import NOT_ALPHANUMERIC, Chunk, Spans, find_words, text_chunks, word_values

# Characters of benchmark text that go into one automaton; larger benchmarks take several passes. At about 120 bytes
# a word (measured) an automaton of usual text takes some 200 MB, and one of single letters 600 MB.
_BLOCK_CHARS = 10_000_000


class SuffixAutomaton:
    """All runs of words of the items, with the items that each window of them comes from.

    ``items`` holds the words of each item as numbers from 0. An item of fewer than ``window`` words is a window as
    a whole. Most states have one way on and one item, so these stand in arrays; only further ones take a dict or set.
    """

    def __init__(self, items: list[np.ndarray], window: int) -> None:
        self.window = window
        self.word, self.after = array("i", [-1]), array("i", [0])
        self.branches: dict[int, dict[int, int]] = {}
        self.link, self.length = array("i", [-1]), array("i", [0])
        for words in items:
            last = 0
            for word in words.tolist():
                last = self._extend(last, word)
        self.item = array("i", [-1]) * len(self.link)
        self.more_items: dict[int, set[int]] = {}
        # Whole short items (length, item) by state.
        self.short: dict[int, list[tuple[int, int]]] = {}
        for item, words in enumerate(items):
            state = 0
            for i, word in enumerate(words.tolist(), 1):
                state = self._next(state, word)
                if i >= window:
                    self._add_item(self._holding(state, window), item)
            if 0 < len(words) < window:
                self.short.setdefault(self._holding(state, len(words)), []).append((len(words), item))
        # The nearest state with short items on each state's way to the root.
        self.short_above = array("i", [0]) * len(self.link)
        if self.short:
            for state in np.argsort(np.frombuffer(self.length, dtype=np.int32), kind="stable")[1:].tolist():
                self.short_above[state] = state if state in self.short else self.short_above[self.link[state]]

    def _add_item(self, state: int, item: int) -> None:
        if self.item[state] < 0:
            self.item[state] = item
        elif self.item[state] != item:
            self.more_items.setdefault(state, {self.item[state]}).add(item)

    def _items(self, state: int) -> Iterable[int]:
        return self.more_items.get(state) or (self.item[state],)

    def _next(self, state: int, word: int) -> int:
        """The state after ``word``, or -1."""
        if self.word[state] == word:
            return self.after[state]
        branches = self.branches.get(state)
        return branches.get(word, -1) if branches else -1

    def _lead(self, state: int, word: int, after: int) -> None:
        if self.word[state] in (-1, word):
            self.word[state], self.after[state] = word, after
        else:
            self.branches.setdefault(state, {})[word] = after

    def _new(self, length: int, link: int) -> int:
        self.word.append(-1)
        self.after.append(0)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _split(self, before: int, word: int) -> int:
        """The state for ``before`` and then ``word``, which must not stand for anything longer."""
        after = self._next(before, word)
        if self.length[after] == self.length[before] + 1:
            return after
        copy = self._new(self.length[before] + 1, self.link[after])
        self.word[copy], self.after[copy] = self.word[after], self.after[after]
        if after in self.branches:
            self.branches[copy] = dict(self.branches[after])
        self.link[after] = copy
        while before >= 0 and self._next(before, word) == after:
            self._lead(before, word, copy)
            before = self.link[before]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if self._next(last, word) >= 0:
            return self._split(last, word)
        state = self._new(self.length[last] + 1, 0)
        while last >= 0 and self._next(last, word) < 0:
            self._lead(last, word, state)
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word)
        return state

    def _holding(self, state: int, length: int) -> int:
        """The state that stands for the last ``length`` words of a match in ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def matches(self, words: list[int]) -> Iterator[tuple[int, int, Iterable[int]]]:
        """(first word, word after the last, items) of each window that occurs in ``words``."""
        state = matched = 0
        for i, word in enumerate(words):
            after = self._next(state, word)
            while state and after < 0:
                state = self.link[state]
                matched = self.length[state]
                after = self._next(state, word)
            if after < 0:
                continue
            state = after
            matched += 1
            if matched >= self.window:
                yield i + 1 - self.window, i + 1, self._items(self._holding(state, self.window))
            short = self.short_above[state]
            while short:
                for length, item in self.short[short]:
                    if length <= matched:
                        yield i + 1 - length, i + 1, (item,)
                short = self.short_above[self.link[short]]


@lru_cache(maxsize=1)
def _automaton(words: bytes, sizes: bytes, window: int) -> SuffixAutomaton:
    """The automaton of items given as 32-bit word numbers end to end; a worker builds it once for all its tasks."""
    ends = np.cumsum(np.frombuffer(sizes, dtype=np.int32))[:-1]
    return SuffixAutomaton(np.split(np.frombuffer(words, dtype=np.int32), ends), window)


def _item_words(texts: list[str | None]) -> list[np.ndarray]:
    out: list[np.ndarray] = []
    for chunk in text_chunks(pa.array(texts, pa.string())):
        words = find_words(chunk, NOT_ALPHANUMERIC)
        values = word_values(chunk, words, lower=True)
        out += [values[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:])]
    return out


def _matcher(items: list[tuple[str | None, str | None]], window: int):
    """Arrow function that adds the hits of ``items`` to those that the rows already have."""
    names = [name for name, _ in items]
    values = _item_words([text for _, text in items])
    sizes = [len(v) for v in values if len(v)]
    group = min([4, window, *sizes])
    needed = min([window, *sizes])
    known = [Spans(v).windows(group)[: max(0, len(v) - group + 1)] for v in values if len(v)]
    groups = np.unique(np.concatenate(known)) if known else np.zeros(0, np.uint64)
    vocabulary, numbers = np.unique(np.concatenate([np.zeros(0, np.uint64), *values]), return_inverse=True)
    item_words = numbers.astype(np.int32).tobytes()
    item_sizes = np.array([len(v) for v in values], dtype=np.int32).tobytes()
    del values, known, numbers

    def candidates(values: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, first word, word after the last) of the runs whose word groups all occur in items."""
        found = Spans(values).windows(group)
        if not len(groups) or not len(found):
            return
        known = groups[np.minimum(np.searchsorted(groups, found), len(groups) - 1)] == found
        ends = bounds[1:-1]
        for back in range(1, group):  # groups that cross into the next text
            crossing = ends - back
            known[crossing[(crossing >= 0) & (crossing < len(known))]] = False
        edge = np.diff(np.concatenate([[0], known.view(np.int8), [0]]))
        starts, stops = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) + group - 1
        # Runs of two texts never touch: a group that ends one text and one that starts the next are apart.
        cut = np.searchsorted(bounds, starts, side="right") - 1
        for row, start, stop in zip(cut.tolist(), starts.tolist(), stops.tolist()):
            while start < stop:
                end = min(stop, int(bounds[row + 1]))
                if end - start >= needed:
                    yield row, start, end
                start, row = end, row + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(item_words, item_sizes, window)
        for batch in batches:
            old_hits, old_items = batch.column("hits").to_pylist(), batch.column("items").to_pylist()
            totals, hits, leaked = [], [], []
            for chunk in text_chunks(batch.column("text")):
                words = find_words(chunk, NOT_ALPHANUMERIC)
                values = word_values(chunk, words, lower=True)
                hit = np.zeros(len(values) + 1, dtype=np.int32)
                found: dict[int, set[str]] = {}
                for row, start, end in candidates(values, words.bounds):
                    # All words of a candidate stand in items, so each has its number.
                    run_words = np.searchsorted(vocabulary, values[start:end]).tolist()
                    for first, last, which in automaton.matches(run_words):
                        hit[start + first] += 1
                        hit[start + last] -= 1
                        found.setdefault(row, set()).update(names[i] for i in which if names[i] is not None)
                        found[row].discard(None)
                rows = len(words.bounds) - 1
                for row in range(rows):
                    first = words.bounds[row]
                    for start, end in old_hits[chunk.first_row + row] or ():
                        hit[first + start] += 1
                        hit[first + end] -= 1
                covered = np.concatenate([[False], np.cumsum(hit[:-1]) > 0, [False]])
                edges = np.flatnonzero(covered[1:] != covered[:-1])
                spans = _by_text(edges[::2], edges[1::2], words.bounds)
                totals += np.diff(words.bounds).tolist()
                hits += spans
                leaked += [sorted(found.get(r, set()) | set(old_items[chunk.first_row + r] or ())) for r in range(rows)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    batch.column("text"),
                    pa.array(totals, pa.int64()),
                    pa.array(hits, pa.list_(pa.list_(pa.int32()))),
                    pa.array(leaked, pa.list_(pa.string())),
                ],
                names=["row", "text", "n_words", "hits", "items"],
            )

    return run


def _by_text(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> list[list[list[int]]]:
    """Runs of words by text, counted from the text's first word; a run over a border is split there."""
    out: list[list[list[int]]] = [[] for _ in range(len(bounds) - 1)]
    rows = np.searchsorted(bounds, starts, side="right") - 1
    for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist()):
        while start < end:
            stop = min(end, int(bounds[row + 1]))
            if stop > start:
                out[row].append([start - int(bounds[row]), stop - int(bounds[row])])
            start, row = stop, row + 1
    return out


def find_contamination(docs: DataFrame, benchmark: DataFrame, *, window: int = 10) -> DataFrame:
    """Words of ``docs`` that stand inside ``window`` consecutive words of a benchmark item.

    ``docs`` needs text, ``benchmark`` item_id and text. Words are runs of ASCII letters and digits and of
    non-ASCII characters, A-Z as a-z. An item with fewer words than ``window`` counts as a whole, one without
    words never.

    Returns one row per row of ``docs``: ``row`` (the input row as a struct, so no column can clash), text,
    n_words, ``hits`` (runs of hit words as [first, after the last]) and ``items`` (ids of the items with
    occurring windows, as sorted strings; an item without an id hits but isn't listed).
    """
    found = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.lit(None).cast("array<array<int>>").alias("hits"),
        F.lit(None).cast("array<string>").alias("items"),
    )
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // _BLOCK_CHARS + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        found = found.mapInArrow(_matcher([tuple(r) for r in part.collect()], window), found.schema)
        if block + 1 < blocks:
            found = stored(found, "contamination")  # one automaton in memory at a time
    return found


def _cut_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts without their hit words; what separates a hit word from the next one goes with it."""
    for batch in batches:
        spans = batch.column("hits").to_pylist()
        texts: list[str | None] = []
        for chunk in text_chunks(batch.column("text")):
            texts += _without(chunk, spans[chunk.first_row : chunk.first_row + len(chunk.bounds) - 1])
        whole = batch.column("text").to_pylist()
        clean = pa.array([w if not s else t for w, s, t in zip(whole, spans, texts)], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("row"), clean], names=["row", "clean"])


def _without(chunk: Chunk, spans: list[list[list[int]] | None]) -> list[str | None]:
    words = find_words(chunk, NOT_ALPHANUMERIC)
    out: list[str | None] = []
    for row, hits in enumerate(spans):
        if not hits:
            out.append(None)
            continue
        first, at, end = words.bounds[row], int(chunk.bounds[row]), int(chunk.bounds[row + 1])
        kept = []
        for start, stop in hits:
            kept.append(chunk.data[at : words.starts[first + start]].tobytes())
            at = int(words.starts[first + stop]) if first + stop < words.bounds[row + 1] else end
        out.append(b"".join([*kept, chunk.data[at:end].tobytes()]).decode())
    return out


def decontaminate(docs: DataFrame, benchmark: DataFrame, *, window: int = 10, max_share: float = 0.5) -> DataFrame:
    """``docs`` without the benchmark passages that leaked into their texts.

    Runs of ``window`` words or more that an item also has are cut out of the text. A document goes as a
    whole if more than ``max_share`` of its words are hit. Other columns and null texts stay as they are.
    """
    found = find_contamination(docs, benchmark, window=window)
    n_hit = F.aggregate("hits", F.lit(0), lambda total, run: total + run[1] - run[0])
    kept = found.where(n_hit <= F.col("n_words") * max_share).select("row", "text", "hits")
    cut = kept.mapInArrow(_cut_rows, T.StructType([kept.schema["row"], T.StructField("clean", T.StringType())]))
    return cut.select(*[F.col("clean").alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and a digest of the items they come from."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    found = find_contamination(docs, read_table(spark, tables_dir, "benchmark", "item_id", "text"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, run: total + run[1] - run[0])
    return found.select(
        "row.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
