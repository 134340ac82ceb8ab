"""Repeated passages and strings against a plain reading of their definition."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from kestrel.llm import repeats
from kestrel.llm.repeated_bytes import remove_repeated_bytes, repeated_bytes
from kestrel.llm.repeated_passages import remove_repeated_passages, repeated_passages
from kestrel.llm.textscan import Spans, byte_values, text_chunks
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, source string, edge string, copy string"


def brute_force(rows, split, length):
    """doc_id, symbols, removed, runs and kept symbols of each row, by comparing every window."""
    first = {}
    symbols = [(doc_id, split(text or "")) for doc_id, text in rows]
    for doc_id, parts in symbols:
        for i in range(len(parts) - length + 1) if doc_id is not None else ():
            window = tuple(parts[i : i + length])
            first[window] = min(doc_id, first.get(window, doc_id))
    out = []
    for doc_id, parts in symbols:
        gone = [False] * len(parts)
        for i in range(len(parts) - length + 1) if doc_id is not None else ():
            if first[tuple(parts[i : i + length])] < doc_id:
                gone[i : i + length] = [True] * length
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((doc_id, len(parts), sum(gone), runs, [p for p, g in zip(parts, gone) if not g]))
    return out


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def bytes_of(text):
    return list(text.encode())


def odd_rows():
    """Made-up texts: copies, edited copies, shared passages, periodic text, and odd rows."""
    rng = random.Random(7)
    vocabulary = ["the", "of", "é", "Ω", "a", "x1", "and", "　", "word", "to"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    base, passage = text(300), text(70)
    rows = [(0, base), (5, base), (3, base), (None, base), (9, None), (10, ""), (11, " \n\t "), (12, "one"), (3, base), (3, text(90))]
    for i in range(20, 45):
        parts = base.split()
        for _ in range(rng.randrange(5)):
            parts[rng.randrange(len(parts))] = text(1)
        rows.append((i, "\n".join(parts)))
        rows.append((i + 100, text(rng.randrange(60)) + "  " + passage + " " + text(rng.randrange(60))))
    rows += [(200, "ab " * 400), (201, "ab " * 90), (202, "x" * 3000), (203, "y" + "x" * 120), (204, passage + " " + passage)]
    return rows


@pytest.mark.parametrize("length,gram", [(50, 16), (8, 3), (5, 5)])
def test_passages_match_brute_force(spark, length, gram):
    rows = odd_rows()
    docs = spark.createDataFrame([(i, t, "s", "e", "c") for i, t in rows], SCHEMA).repartition(5)
    got = [tuple(r) for r in remove_repeated_passages(docs, words=length, edge_words=gram).collect()]
    want = [(i, n, gone, runs, " ".join(kept)) for i, n, gone, runs, kept in brute_force(rows, words_of, length)]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("length,gram,skew", [(50, 20, 5), (12, 4, 5), (12, 4, 0.5)])
def test_bytes_match_brute_force(spark, monkeypatch, length, gram, skew):
    monkeypatch.setattr(repeats, "_SKEW_FACTOR", skew)  # 0.5 splits many edges
    rows = odd_rows()
    docs = spark.createDataFrame([(i, t, "s", "e", "c") for i, t in rows], SCHEMA).repartition(5)
    got = [(*r[:4], bytes(r.kept)) for r in remove_repeated_bytes(docs, length=length, edge_bytes=gram).collect()]
    want = [(i, n, gone, runs, bytes(kept)) for i, n, gone, runs, kept in brute_force(rows, bytes_of, length)]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_a_frequent_edge_removes_nothing_that_differs_around_it(spark):
    # Random letters around one 20-byte string whose hash is small enough to be the edge of all windows that hold it.
    grams = [f"{i:-^20}" for i in range(20000)]
    hashes = Spans(byte_values(next(text_chunks(pa.array(["".join(grams)]))))).windows(20)[::20]
    gram = grams[int(np.argmin(hashes))]
    letters = np.random.default_rng(1).integers(97, 123, (60000, 60), dtype=np.uint8).tobytes().decode()
    texts = [letters[i : i + 30] + gram + letters[i + 30 : i + 60] for i in range(0, len(letters), 60)]
    docs = spark.createDataFrame(pd.DataFrame({"doc_id": range(len(texts)), "text": texts}))
    assert remove_repeated_bytes(docs, length=50, edge_bytes=20).where("n_removed > 0").count() == 0


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
    assert remove_repeated_bytes(spark.createDataFrame([], SCHEMA)).collect() == []


def test_queries_over_the_documents(spark):
    folder = data_dir("sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()]
    digest = lambda data: hashlib.sha256(data).hexdigest()
    assert {tuple(r) for r in repeated_passages(spark, folder).collect()} == {
        (i, n, gone, digest(" ".join(kept).encode())) for i, n, gone, _, kept in brute_force(rows, words_of, 50)
    }
    assert {tuple(r) for r in repeated_bytes(spark, folder).collect()} == {
        (i, n, gone, runs, digest(bytes(kept))) for i, n, gone, runs, kept in brute_force(rows, bytes_of, 50)
    }
