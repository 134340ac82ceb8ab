"""Benchmark leaks against a comparison of every window."""

from __future__ import annotations

import hashlib
import os
import random
import re

from kestrel.llm import decontamination
from kestrel.llm.decontamination import benchmark_leaks, decontaminate, find_contamination
from tests.conftest import data_dir

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, window):
    windows = {}
    for name, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            windows.setdefault(tuple(words[i : i + window]), set()).add(name)
    sizes = {len(w) for w in windows}
    out = []
    for key, text in docs:
        words, hit, found = words_of(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(words[i : i + size])]
        out.append((key, len(words), len(hit), ",".join(sorted(str(n) for n in found if n is not None))))
    return out


def odd_tables():
    """Made-up items and texts that hold parts of them."""
    rng = random.Random(5)
    text = lambda n, words=("a", "b", "the", "Ωé", "x1"): " ".join(rng.choice(words) for _ in range(n))
    items = [(i, text(rng.choice([3, 9, 10, 11, 30, 60]))) for i in range(25)]
    items += [(7, items[7][1]), (90, None), (91, "..."), (None, text(12)), (92, items[4][1]), (93, "zz")]
    docs = [(0, None), (1, ""), (2, "zz"), (3, "ZZ!zz")]
    for i in range(60):
        parts = [text(rng.randrange(12), ("a", "q", "the")) for _ in range(4)]
        for name, item in rng.sample(items[:25], 3):
            words = item.split()
            first = rng.randrange(len(words))
            parts.insert(rng.randrange(5), rng.choice([", ", " "]).join(words[first : first + rng.randrange(40)]).upper())
        docs.append((10 + i, rng.choice([" ", "\n-- "]).join(parts)))
    return docs, items


def measured(found):
    return sorted(
        (r["row"]["doc_id"], r.n_words, sum(b - a for a, b in r.hits), ",".join(r["items"])) for r in found.collect()
    )


def test_hits_match_brute_force(spark, monkeypatch):
    docs, items = odd_tables()
    d = spark.createDataFrame([(i, t, "c") for i, t in docs], "doc_id long, text string, hits string").repartition(3)
    b = spark.createDataFrame(items, "item_id long, text string")
    for window in (10, 4):
        assert measured(find_contamination(d, b, window=window)) == sorted(brute_force(docs, items, window))
    monkeypatch.setattr(decontamination, "_BLOCK_CHARS", 900)
    assert measured(find_contamination(d, b)) == sorted(brute_force(docs, items, 10))


def test_passages_are_cut_and_mostly_leaked_texts_go(spark):
    leak = " ".join(f"w{i}" for i in range(12))
    docs = [(1, f"Some own words stand here and go on for a while. {leak.upper()}. And more.", "a"), (2, leak, "b"), (3, None, "c"), (4, "é  kept\n", "d")]
    d = spark.createDataFrame(docs, "doc_id long, text string, row string")
    clean = decontaminate(d, spark.createDataFrame([(1, leak)], "item_id long, text string"))
    assert clean.columns == d.columns
    assert sorted(tuple(r) for r in clean.collect()) == [
        (1, "Some own words stand here and go on for a while. And more.", "a"),
        (3, None, "c"),
        (4, "é  kept\n", "d"),
    ]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    d = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert measured(find_contamination(d, none)) == [(1, 2, 0, "")]
    assert find_contamination(d.limit(0), none).collect() == []


def test_query_over_the_documents(spark):
    folder = data_dir("sf0.001")
    read = lambda name, *c: [tuple(r) for r in spark.read.parquet(os.path.join(folder, f"{name}.parquet")).select(*c).collect()]
    want = [
        (i, n, hit, len(found.split(",")) if found else 0, hashlib.sha256(found.encode()).hexdigest(), hit > 0)
        for i, n, hit, found in brute_force(read("documents", "doc_id", "text"), read("benchmark", "item_id", "text"), 10)
    ]
    got = sorted(tuple(r) for r in benchmark_leaks(spark, folder).collect())
    assert got == sorted(want) and any(r[2] for r in got)
