"""Rank all documents for each query item by the weighted terms they share.

Scores are computed term at a time, the rarest term first. Each document that a term brings in gets an
accumulator for its score. Once the terms that are left can't lift a new document to the k-th best partial
score, no more accumulators are created; those that exist are still updated by every term, so they end exact.
Spark counts the statistics, spreads the documents over the tasks, and merges each task's best ones.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window

from kestrel.llm.storage import read_table, stored
from kestrel.llm.textscan import NOT_ALPHANUMERIC, find_words, text_chunks, word_values

# Items whose terms are held in memory together, in characters; a larger item table takes more passes.
_BLOCK_CHARS = 20_000_000

_INDEX = "doc_id long, n long, terms array<int>, counts array<int>"


class Query(NamedTuple):
    """An item's distinct terms, as places in the vocabulary, and how often it has each."""

    item_id: object
    terms: np.ndarray
    repeats: np.ndarray


def _read_items(rows: list) -> tuple[np.ndarray, list[Query]]:
    """The sorted vocabulary of all items, and each item's terms in it. Terms are known by 64-bit hashes."""
    values = []
    for chunk in text_chunks(pa.array([text for _, text in rows], pa.string())):
        words = find_words(chunk, NOT_ALPHANUMERIC)
        hashes = word_values(chunk, words, lower=True)
        values += [hashes[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:])]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *values]))
    queries = []
    for (item_id, _), found in zip(rows, values):
        terms, repeats = np.unique(np.searchsorted(vocabulary, found), return_counts=True)
        queries.append(Query(item_id, terms, repeats))
    return vocabulary, queries


def _index(vocabulary: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function from doc_id and text to each document's length and its counts of vocabulary terms."""
    size = max(1, len(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column("text")):
                words = find_words(chunk, NOT_ALPHANUMERIC)
                values = word_values(chunk, words, lower=True)
                lengths = np.diff(words.bounds)
                place = np.searchsorted(vocabulary, values)
                known = np.flatnonzero(np.append(vocabulary, np.uint64(0))[place] == values) if len(vocabulary) else place[:0]
                text = np.repeat(np.arange(len(lengths)), lengths)[known]
                pairs, counts = np.unique(text * size + place[known], return_counts=True)
                bounds = np.searchsorted(pairs, np.arange(len(lengths) + 1) * size).astype(np.int32)
                lists = [pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int32))) for x in (pairs % size, counts)]
                doc_id = batch.column("doc_id").slice(chunk.first_row, len(lengths))
                yield pa.RecordBatch.from_arrays([doc_id, pa.array(lengths, pa.int64()), *lists], names=["doc_id", "n", "terms", "counts"])

    return run


class _Postings:
    """The terms of a batch of documents: for each term the rows that have it, and what each occurrence is worth."""

    def __init__(self, batch: pa.RecordBatch, docs: int, total: int, size: int) -> None:
        self.rows = batch.num_rows
        terms = batch.column("terms").flatten().to_numpy()
        counts = batch.column("counts").flatten().to_numpy().astype(np.int64)
        rows = np.repeat(np.arange(self.rows), np.diff(batch.column("terms").offsets.to_numpy()))
        length = 100 - 25 + (25 * batch.column("n").to_numpy() * docs) // max(1, total)
        order = np.argsort(terms, kind="stable")
        self._gains = ((1_000_000_000 * counts) // (1000 * counts + 12 * length[rows]))[order]
        self._rows = rows[order]
        self._bounds = np.searchsorted(terms[order], np.arange(size + 1))
        held = np.flatnonzero(np.diff(self._bounds))
        self.most = np.zeros(size, np.int64)
        if len(held):
            self.most[held] = np.maximum.reduceat(self._gains, self._bounds[held])

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self._bounds[term], self._bounds[term + 1])
        return self._rows[part], self._gains[part]


def _scores(postings: _Postings, terms: np.ndarray, weights: np.ndarray, top: int, floor: int) -> np.ndarray:
    """Score by row; exact for every row that can be among the ``top`` best and reaches ``floor``, else maybe too low.

    ``terms`` come rarest first. ``floor`` is the score that the ``top`` best documents seen before have at least.
    """
    scores = np.zeros(postings.rows, np.int64)
    left = np.cumsum((weights * postings.most[terms])[::-1])[::-1]
    survivors = None
    for term, weight, bound in zip(terms.tolist(), weights.tolist(), left.tolist()):
        if survivors is None:
            kth = np.partition(scores, -top)[-top] if len(scores) >= top else 0
            if bound < max(floor, kth):
                survivors = scores > 0
                if not survivors.any():
                    break
        rows, gains = postings.of(term)
        if survivors is not None:
            held = survivors[rows]
            rows, gains = rows[held], gains[held]
        scores[rows] += weight * gains
    return scores


def _rank(queries: list[Query], weights: np.ndarray, order: np.ndarray, docs: int, total: int, top: int, id_type: pa.DataType):
    """Arrow function from indexed documents to the ``top`` best of each item among all that the task reads."""
    plans = []
    for query in queries:
        rarest = np.argsort(order[query.terms], kind="stable")
        terms = query.terms[rarest]
        plans.append((terms, weights[terms] * query.repeats[rarest]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(plans)
        for batch in batches:
            postings = _Postings(batch, docs, total, len(weights))
            doc_id = batch.column("doc_id").to_numpy()
            for i, (terms, gains) in enumerate(plans):
                ids, known = best[i]
                floor = int(known[-1]) if len(known) == top else 0
                scores = _scores(postings, terms, gains, top, floor)
                rows = np.flatnonzero(scores >= max(1, floor))
                if len(rows):
                    ids, known = np.append(ids, doc_id[rows]), np.append(known, scores[rows])
                    first = np.lexsort((ids, -known))[:top]
                    best[i] = ids[first], known[first]
        sizes = [len(ids) for ids, _ in best]
        item = pa.array([q.item_id for q, size in zip(queries, sizes) for _ in range(size)], id_type)
        columns = [np.concatenate([none, *[pair[k] for pair in best]]) for k in (0, 1)]
        yield pa.RecordBatch.from_arrays([item, *[pa.array(c) for c in columns]], names=["item_id", "doc_id", "score"])

    return run


def rank_documents(docs: DataFrame, items: DataFrame, *, top: int = 20) -> DataFrame:
    """The ``top`` highest-scoring documents of each item; fewer if fewer share a term with it.

    ``docs`` needs doc_id (a whole number) and text, ``items`` item_id and text; other columns are ignored. Terms
    are runs of ASCII letters and digits and of non-ASCII characters, A-Z as a-z. Rare terms weigh more, repeats
    in a document count ever less, and long documents need more of them. Repeated terms of an item count each time.

    A null or empty text has no terms. Repeated item rows count once; different texts with one item_id are one
    item. Rows without doc_id count in the statistics but aren't returned, nor are items without item_id.
    Repeated document rows are documents of their own. Equal scores rank by doc_id.

    Returns item_id, rank (from 1), doc_id and score.
    """
    id_type = items.schema["item_id"].dataType
    schema = T.StructType([T.StructField("item_id", id_type), T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    named = items.where("item_id IS NOT NULL").select("item_id", "text").distinct()
    named = named.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text"))
    blocks = (named.agg(F.sum(F.length("text"))).first()[0] or 0) // _BLOCK_CHARS + 1
    found = []
    for block in range(blocks):
        part = named.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id")
        vocabulary, queries = _read_items([tuple(r) for r in part.collect()])
        texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        index = stored(texts.mapInArrow(_index(vocabulary), _INDEX), "term-counts")
        with_terms, total = index.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = np.zeros(len(vocabulary), np.int64)
        for term, count in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = count
        weights = np.array([math.floor(1000 * math.log((2 * with_terms + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
        rank = _rank(queries, weights, holding, with_terms, total, top, to_arrow_type(id_type))
        found.append(index.where("doc_id IS NOT NULL").mapInArrow(rank, schema))
    merged = found[0]
    for more in found[1:]:
        merged = merged.union(more)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = merged.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best documents for each benchmark item, to see what the corpus knows of it."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    return rank_documents(docs, read_table(spark, tables_dir, "benchmark", "item_id", "text"))
