"""Remove byte strings that an earlier document already has."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.repeats import without_repeats
from kestrel.llm.storage import read_table
from kestrel.llm.textscan import Chunk, byte_values


def _symbols(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    return byte_values(chunk), chunk.bounds


def _kept_bytes(chunk: Chunk, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return chunk.data[keep], np.concatenate([[0], np.cumsum(keep)])[chunk.bounds]


def remove_repeated_bytes(docs: DataFrame, *, length: int = 50, edge_bytes: int = 20) -> DataFrame:
    """Drop every byte covered by a string of ``length`` bytes that also starts in a document with a smaller id.

    ``docs`` needs doc_id (integer) and text; other columns are ignored. Texts are taken as UTF-8 bytes;
    no match crosses from one text to the next. Strings are judged on the texts as given.

    Returns one row per input row: doc_id, n_bytes, n_removed, n_spans (removed runs) and ``kept``, the
    remaining bytes, which may end inside a character. A null text counts as empty. A text without an id
    is kept whole and is no source. Repeated rows get equal results.
    """
    return without_repeats(docs, _kept_bytes, _symbols, length, edge_bytes).withColumnRenamed("n_symbols", "n_bytes")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes, bytes removed as repeated strings, removed runs, and a digest of what is left."""
    kept = remove_repeated_bytes(read_table(spark, tables_dir, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
