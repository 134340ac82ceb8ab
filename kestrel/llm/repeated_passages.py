"""Remove long word passages that an earlier document already has.

Each window of words is represented by the k-word run in it with the smallest hash. Where the text around such a
run is the same in an earlier document, one comparison settles all its windows; elsewhere the windows are compared
one by one. Texts are compared by 64-bit hashes (``kestrel.llm.repeats``).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.repeats import without_repeats
from kestrel.llm.storage import read_table
from kestrel.llm.textscan import Chunk, find_words, word_values


def _symbols(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    words = find_words(chunk)
    return word_values(chunk, words), words.bounds


def _kept_words(chunk: Chunk, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kept words joined by one space."""
    words = find_words(chunk)
    counts = np.concatenate([[0], np.cumsum(keep)])[words.bounds]
    starts, sizes = words.starts[keep], (words.ends - words.starts)[keep] + 1
    ends = np.cumsum(sizes)
    taken = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)
    joined = np.append(chunk.data, np.uint8(0x20))[taken]
    joined[ends - 1] = 0x20
    # The last word of a text has no space after it.
    last = np.unique(counts[1:][np.diff(counts) > 0]) - 1
    joined = np.delete(joined, ends[last] - 1)
    bounds = np.concatenate([[0], ends])[counts]
    return joined, bounds - np.concatenate([[0], np.cumsum(np.diff(counts) > 0)])


def remove_repeated_passages(docs: DataFrame, *, words: int = 50, edge_words: int = 16) -> DataFrame:
    """Drop every word covered by a run of ``words`` words that also starts in a document with a smaller id.

    ``docs`` needs doc_id (integer) and text; other columns are ignored. Words are separated by ASCII
    white space. Runs are judged on the texts as given, so removals don't depend on each other.

    Returns one row per input row: doc_id, n_words, n_removed, n_spans and ``text``, the kept words
    joined by one space. A null or empty text, or one of fewer than ``words`` words, loses nothing (a null
    text becomes empty). A text without an id is kept whole and is no source. Repeated rows get equal results.
    """
    return without_repeats(docs, _kept_words, _symbols, words, edge_words).select(
        "doc_id",
        F.col("n_symbols").alias("n_words"),
        "n_removed",
        "n_spans",
        F.col("kept").cast("string").alias("text"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words removed as repeated passages, and a digest of what is left."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
