"""Stretches of text that also stand in a document with a smaller id, exact to the last word or byte.

Looking up every window of every text would shuffle one row per word or byte. Instead each window
is represented by an *edge*: the k-gram in it with the smallest hash. Equal windows have equal edges,
and neighbouring windows mostly share theirs, so one row in about fifteen symbols is enough.

1. Every edge goes out with a hash of its *context*, the stretch that all windows around it cover.
   Edges found in one document only end here.
2. Where the whole context stands in an earlier document too, all its windows repeat: the path through
   the edge does not branch, and one comparison settles it.
3. Edges that branch, because their contexts differ between documents, are settled window by window;
   one document stands for all that have the same context.

A few edges may hold much of the table: a line that every page has, or one word over and over. These are counted
first. Their rows are compared in parts, each a share of the documents, so that no task gets them all. The first
document of each part then stands for it, and what differs between these is settled window by window as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.llm.storage import stored
from kestrel.llm.textscan import U64, Chunk, Spans, mix, sliding, text_chunks

# Values and text bounds of a chunk: one value per symbol (a word or a byte).
Symbols = Callable[[Chunk], tuple[np.ndarray, np.ndarray]]

# An edge is split if it alone brings a task this many times its usual rows; Spark's own skew handling has the same factor.
_SKEW_FACTOR = 5

_COUNT_SCHEMA = "edge long, n long"
_EDGE_SCHEMA = "part int, doc_id long, copy int, at int, edge long, context long"
_WINDOW_SCHEMA = "part int, doc_id long, copy int, at int, window long"


class _Edges:
    """The edges of a chunk's windows of ``length`` symbols; an edge is a k-gram of ``gram`` symbols."""

    def __init__(self, values: np.ndarray, bounds: np.ndarray, length: int, gram: int) -> None:
        self.spans = Spans(values)
        self.bounds, self.length, self.gram = bounds, length, gram
        self.width = length - gram + 1
        sizes = np.diff(bounds)
        self.hashes = self.spans.windows(gram)
        # Smallest k-gram of the window that starts at each symbol; 0 where the text ends before the window does.
        self.smallest = sliding(self.hashes, self.width, np.minimum, 2**64 - 1)
        left = np.repeat(bounds[1:], sizes)[: len(self.smallest)] - np.arange(len(self.smallest))
        self.smallest[left < length] = 0

    def positions(self) -> np.ndarray:
        """Starts of all k-grams that are the smallest of some window."""
        if not len(self.smallest):
            return np.zeros(0, dtype=np.int64)
        edge = np.zeros(self.width - 1, dtype=np.uint64)
        around = sliding(np.concatenate([edge, self.smallest, edge]), self.width, np.maximum, 0)
        return np.flatnonzero(around == self.hashes[: len(around)])

    def contexts(self, at: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the stretch covered by the windows that contain each k-gram."""
        return (
            np.maximum(self.bounds[rows], at - (self.length - self.gram)),
            np.minimum(self.bounds[rows + 1], at + self.length),
        )


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


class _FrequentEdges:
    """Edges too frequent for one task, and into how many parts of the documents each is split."""

    def __init__(self, parts: dict[int, int]) -> None:
        self.edges = np.array(sorted(parts), dtype=np.int64)
        self.parts = np.array([parts[e] for e in sorted(parts)], dtype=np.uint64)

    def part(self, edges: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The part, from 1, of each row of a frequent edge; 0 for all other edges."""
        if not len(self.edges):
            return np.zeros(len(edges), dtype=np.int32)
        nearest = np.minimum(np.searchsorted(self.edges, edges), len(self.edges) - 1)
        part = mix(ids.astype(np.int64).view(np.uint64)) % self.parts[nearest] + U64(1)
        return np.where(self.edges[nearest] == edges, part, 0).astype(np.int32)


def _edge_counts(symbols: Symbols, length: int, gram: int, keys: int):
    """Per chunk: its number of edge rows (edge null), and the edges that hold at least 1 in ``keys`` of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                edges = _Edges(*symbols(chunk), length, gram)
                at = edges.positions()
                found, counts = np.unique(_signed(edges.hashes[at]), return_counts=True)
                many = counts * keys >= len(at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([None, *found[many].tolist()], pa.int64()), pa.array([len(at), *counts[many].tolist()], pa.int64())],
                    names=["edge", "n"],
                )

    return run


def _frequent_edges(texts: DataFrame, symbols: Symbols, length: int, gram: int, tasks: int) -> _FrequentEdges:
    """All edges that hold more than ``_SKEW_FACTOR`` times the usual load of one of ``tasks`` tasks.

    An edge is counted where it holds half that share of a chunk's rows, 1 in ``keys``. What this leaves out of its
    count is less than 1 in ``keys`` of all rows, so it still reaches that share. No more than ``keys`` edges can.
    """
    keys = max(1, round(2 * tasks / _SKEW_FACTOR))
    counts = (
        texts.select("text")
        .mapInArrow(_edge_counts(symbols, length, gram, keys), _COUNT_SCHEMA)
        .groupBy("edge")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"))
        .limit(keys + 1)
        .collect()
    )
    total = sum(row.n for row in counts if row.edge is None)
    return _FrequentEdges({r.edge: -(-r.n * tasks // total) for r in counts if r.edge is not None and r.n * keys >= total})


def _edge_rows(symbols: Symbols, length: int, gram: int, frequent: _FrequentEdges):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            copies = batch.column("copy").to_numpy(zero_copy_only=False)
            for chunk in text_chunks(batch.column("text")):
                values, bounds = symbols(chunk)
                edges = _Edges(values, bounds, length, gram)
                at = edges.positions()
                rows = np.searchsorted(bounds, at, side="right") - 1
                start, end = edges.contexts(at, rows)
                context = edges.spans.hash(start, end) + (at - start).astype(np.uint64)
                edge, owners = edges.hashes[at], ids[chunk.first_row + rows]
                part = frequent.part(_signed(edge), owners)
                # Rows of a frequent edge meet only those with the same context, in their part.
                edge = np.where(part > 0, mix(edge ^ mix(context + part.astype(np.uint64))), edge)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(part),
                        pa.array(owners),
                        pa.array(copies[chunk.first_row + rows]),
                        pa.array((at - bounds[rows]).astype(np.int32)),
                        pa.array(_signed(edge)),
                        pa.array(_signed(context)),
                    ],
                    names=["part", "doc_id", "copy", "at", "edge", "context"],
                )

    return run


def mark_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bounds and values of an array<int> column; a null list is empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), column.flatten().to_numpy(zero_copy_only=False)


def _window_rows(symbols: Symbols, length: int, gram: int, frequent: _FrequentEdges):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("branching").is_valid())
            if not batch.num_rows:
                continue
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            copies = batch.column("copy").to_numpy(zero_copy_only=False)
            branching = mark_lists(batch.column("branching"))
            for chunk in text_chunks(batch.column("text")):
                values, bounds = symbols(chunk)
                edges = _Edges(values, bounds, length, gram)
                rows, at = chunk_marks(branching, chunk)
                at = bounds[rows] + at
                # A window belongs to a marked edge if it contains it and has no smaller k-gram.
                starts = (at[:, None] - np.arange(edges.width)[None, :]).ravel()
                wanted = np.repeat(edges.hashes[at], edges.width)
                inside = (starts >= np.repeat(bounds[rows], edges.width)) & (starts < len(edges.smallest))
                starts, wanted = starts[inside], wanted[inside]
                starts = np.unique(starts[edges.smallest[starts] == wanted])
                rows = np.searchsorted(bounds, starts, side="right") - 1
                owners = ids[chunk.first_row + rows]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(frequent.part(_signed(edges.smallest[starts]), owners)),
                        pa.array(owners),
                        pa.array(copies[chunk.first_row + rows]),
                        pa.array((starts - bounds[rows]).astype(np.int32)),
                        pa.array(_signed(edges.spans.hash(starts, starts + length))),
                    ],
                    names=["part", "doc_id", "copy", "at", "window"],
                )

    return run


def repeated_stretches(docs: DataFrame, symbols: Symbols, length: int, gram: int) -> DataFrame:
    """The texts of ``docs`` (doc_id, text) with the places where they repeat documents with smaller ids.

    Returns every row as doc_id, text, ``paths`` (starts of the edges whose whole context repeats) and
    ``windows`` (starts of further windows that repeat); both are null where nothing repeats. A text
    without an id repeats nothing and is no source. Rows with equal ids are copies or variants of one
    document and no sources for each other.
    """
    # Equal ids with different texts stay apart by ``copy``.
    texts = docs.select("doc_id", "text", F.hash("text").alias("copy"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    known = texts.where("doc_id IS NOT NULL")
    frequent = _frequent_edges(known, symbols, length, gram, parts)
    edge, context = Window.partitionBy("edge"), Window.partitionBy("edge", "context")
    marks = (
        known.mapInArrow(_edge_rows(symbols, length, gram, frequent), _EDGE_SCHEMA)
        .repartition(parts, "edge")
        .withColumn("source", F.min("doc_id").over(context))
        .withColumn("branches", F.min("context").over(edge) < F.max("context").over(edge))
        .withColumn("shared", F.min("doc_id").over(edge) < F.max("doc_id").over(edge))
        .withColumn("repeats", F.col("doc_id") > F.col("source"))
        .where("repeats OR part > 0 OR (shared AND branches)")
        .groupBy("doc_id", "copy")
        .agg(
            F.collect_list(F.when(F.col("repeats"), F.col("at"))).alias("paths"),
            F.collect_list(F.when(~F.col("repeats"), F.col("at"))).alias("branching"),
        )
    )
    # Written once: the texts meet these rows twice, and a lost executor must not start the search again.
    marks = stored(marks, "repeats")
    smallest_id = lambda *keys: F.min("doc_id").over(Window.partitionBy(*keys))
    windows = (
        texts.join(marks.select("doc_id", "copy", "branching").hint("shuffle_hash"), ["doc_id", "copy"], "left")
        .mapInArrow(_window_rows(symbols, length, gram, frequent), _WINDOW_SCHEMA)
        .withColumn("repeats", F.col("doc_id") > smallest_id("window", "part"))
        .where("repeats OR part > 0")
    )
    if len(frequent.edges):
        # The first documents of the parts meet again; rows that are settled stay spread.
        settled = F.when(F.col("repeats"), F.xxhash64("doc_id", "at"))
        windows = (
            windows.withColumn("settled", settled)
            .withColumn("source", smallest_id("window", "settled"))
            .where("repeats OR doc_id > source")
        )
    hits = windows.groupBy("doc_id", "copy").agg(F.collect_list("at").alias("windows"))
    found = marks.select("doc_id", "copy", "paths").join(hits, ["doc_id", "copy"], "full")
    return texts.join(found.hint("shuffle_hash"), ["doc_id", "copy"], "left").drop("copy")


def covered_symbols(
    bounds: np.ndarray, paths: tuple[np.ndarray, np.ndarray], windows: tuple[np.ndarray, np.ndarray], length: int, gram: int
) -> np.ndarray:
    """True for each symbol of a chunk that a repeated window covers; marks come as (row, start in the text)."""
    change = np.zeros(int(bounds[-1]) + 1, dtype=np.int32)
    for (rows, at), before, after in ((paths, length - gram, length), (windows, 0, length)):
        start = np.maximum(bounds[rows], bounds[rows] + at - before)
        end = np.minimum(bounds[rows + 1], bounds[rows] + at + after)
        np.add.at(change, start, 1)
        np.add.at(change, end, -1)
    return np.cumsum(change[:-1]) > 0


def chunk_marks(column: tuple[np.ndarray, np.ndarray], chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The marks of one chunk's texts as (row in the chunk, start in the text)."""
    firsts, marks = column
    firsts = firsts[chunk.first_row : chunk.first_row + len(chunk.bounds)]
    return np.repeat(np.arange(len(firsts) - 1), np.diff(firsts)), marks[firsts[0] : firsts[-1]].astype(np.int64)


def removal(symbols_kept, symbols: Symbols, length: int, gram: int):
    """Arrow function that turns repeated stretches into kept text.

    ``symbols_kept(chunk, keep)`` returns the kept bytes of a chunk's texts end to end and their bounds.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, windows = mark_lists(batch.column("paths")), mark_lists(batch.column("windows"))
            for chunk in text_chunks(batch.column("text")):
                _, bounds = symbols(chunk)
                gone = covered_symbols(bounds, chunk_marks(paths, chunk), chunk_marks(windows, chunk), length, gram)
                total = np.concatenate([[0], np.cumsum(gone)])
                opens = gone & ~np.concatenate([[False], gone[:-1]])
                opens[bounds[:-1][bounds[:-1] < len(gone)]] = gone[bounds[:-1][bounds[:-1] < len(gone)]]
                runs = np.concatenate([[0], np.cumsum(opens)])
                kept, ends = symbols_kept(chunk, ~gone)
                rows = len(bounds) - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(chunk.first_row, rows),
                        pa.array(np.diff(bounds)),
                        pa.array(total[bounds[1:]] - total[bounds[:-1]]),
                        pa.array(runs[bounds[1:]] - runs[bounds[:-1]]),
                        pa.Array.from_buffers(
                            pa.binary(), rows, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(kept)]
                        ),
                    ],
                    names=["doc_id", "n_symbols", "n_removed", "n_spans", "kept"],
                )

    return run


def without_repeats(docs: DataFrame, symbols_kept, symbols: Symbols, length: int, gram: int) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_symbols, n_removed, n_spans (removed runs) and the kept bytes."""
    return repeated_stretches(docs, symbols, length, gram).mapInArrow(
        removal(symbols_kept, symbols, length, gram),
        "doc_id long, n_symbols long, n_removed long, n_spans long, kept binary",
    )
