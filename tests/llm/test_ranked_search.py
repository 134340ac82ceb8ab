"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from kestrel.llm import ranked_search
from kestrel.llm.ranked_search import rank_documents
from kestrel.llm.storage import read_table
from tests.conftest import data_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def best_by_hand(docs, items, top=20):
    counted = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    n = sum(1 for _, c in counted if c)
    total = sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    rows = set()
    for item_id, text in items:
        scores = []
        for doc_id, c in counted:
            m = 75 + (25 * c.total() * n) // max(1, total)
            score = 0
            for t in terms_of(text):
                if c[t]:
                    w = math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                    score += w * ((1_000_000_000 * c[t]) // (1000 * c[t] + 12 * m))
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        rows |= {(item_id, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top])}
    return rows


@pytest.mark.parametrize("block", [20_000_000, 300])
def test_equals_scoring_everything(spark, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "_BLOCK_CHARS", block)
    # Made-up words with very different frequencies; many documents tie.
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Über", "ß", "日本"]
    text = lambda most: " ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.randrange(most)))
    docs = [(i, text(40)) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, "?!"), (None, "w1 w2 w3"), (2003, "w5 " * 3000)]
    items = [(f"i{i}", text(15)) for i in range(25)] + [("none", None), ("blank", " "), ("new", "unseen"), ("twice", "w9 W9 w9-w40")]
    docs_frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3)
    items_frame = spark.createDataFrame([*items, items[0], (None, "w1")], "item_id string, text string")
    assert {tuple(r) for r in rank_documents(docs_frame, items_frame).collect()} == best_by_hand(docs, items)


def test_accumulators_stop_early_and_stay_exact(spark):
    # Made-up words: "rare" decides, "the" is everywhere.
    docs = [(i, "the " + ("rare words " if i % 10 == 0 else "common words ") + f"t{i}") for i in range(1000)]
    items = [(1, "the rare words")]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert {tuple(r) for r in rank_documents(*frames, top=5).collect()} == best_by_hand(docs, items, top=5)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).collect() == []
    assert rank_documents(docs, items.limit(0)).collect() == []


def test_given_tables(spark):
    docs = read_table(spark, data_dir("sf0.001"), "documents", "doc_id", "text")
    items = read_table(spark, data_dir("sf0.001"), "benchmark", "item_id", "text")
    want = best_by_hand([tuple(r) for r in docs.collect()], [tuple(r) for r in items.collect()])
    assert {tuple(r) for r in rank_documents(docs, items).collect()} == want
