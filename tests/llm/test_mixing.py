"""Mixes meet their targets to the word, whatever the sizes, and don't depend on how rows are spread."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from kestrel.llm import mixing
from kestrel.llm.mixing import copy_counts, mix_sources, source_targets
from kestrel.llm.storage import read_table
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, source string, size string"


def targets_by_hand(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Share out words by weight, and share out again what some sources can't take."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_sources, out = share * sum(sizes.values()), set(order), {}
    while open_sources:
        rate = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if rate * weight[s] >= most * sizes[s]}
        if not full:
            return out | {s: rate * weight[s] for s in open_sources}
        out |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_sources -= full
    return out


def check(docs, rows):
    size = {d[0]: len((d[1] or "").split()) for d in docs}
    source = {d[0]: d[2] for d in docs}
    sizes, taken, uneven = defaultdict(int), defaultdict(int), defaultdict(int)
    for doc_id, words in size.items():
        sizes[source[doc_id]] += words
    targets = targets_by_hand(dict(sizes))
    assert sorted(r.doc_id for r in rows) == sorted(size)
    for r in rows:
        s = source[r.doc_id]
        assert (r["size"], r.source_size) == (size[r.doc_id], sizes[s])
        assert abs(r.target - targets[s]) < 1e-6 * max(1, targets[s])
        assert 0 <= r.taken <= 2 * r["size"]
        if r["size"]:
            assert abs(r.taken / r["size"] - r.target / r.source_size) < 1 + 1e-9
        taken[s] += r.taken
        uneven[s] += r.taken != r.copies * r["size"]
    for s, target in targets.items():
        assert abs(taken[s] - target) <= 1
        assert uneven[s] <= 1


def test_sources_meet_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_GROUP_ROWS", 40)
    # Made-up texts: one source with a third of all rows, small sources, and a few very long documents.
    rng = random.Random(5)
    names = ["hot"] * 5 + ["a", "B", "é", "", None, "small", "z", "𐐷", "￮"]
    docs = [(i, "w " * int(rng.paretovariate(0.9) * 3), rng.choice(names), "x") for i in range(900)]
    docs += [(2000, None, "a", "x"), (2001, "", "a", "x"), (2002, " \n", "blank", "x"), (2003, "one", "single", "x")]
    rows = mix_sources(spark.createDataFrame(docs, SCHEMA)).collect()
    check(docs, rows)
    rng.shuffle(docs)
    again = mix_sources(spark.createDataFrame(docs, SCHEMA).repartition(7)).collect()
    assert sorted(again) == sorted(rows)


def test_expected_copies_are_equal(spark):
    docs = spark.range(40).select(F.lit("s").alias("source"), F.col("id").alias("doc_id"), (F.col("id") % 7 * 10 + 1).alias("size"))
    total = docs.agg(F.sum("size")).first()[0]
    targets = spark.createDataFrame([("s", total, 0.3 * total)], "source string, source_size long, target double")
    copies = defaultdict(float)
    for seed in range(25):
        for r in copy_counts(docs, targets, seed=seed).collect():
            copies[r["size"]] += r.whole + r.part
    # 125 to 150 draws per size with chance 0.3 each.
    for size, n in copies.items():
        draws = 25 * docs.where(F.col("size") == size).count()
        assert abs(n / draws - 0.3) < 0.17


def test_targets_stop_at_twice_the_size(spark):
    sizes = {"a": 10, "b": 1000, "c": 100, "d": 5, "e": 0}
    frame = spark.createDataFrame([(s, n, float(w)) for (s, n), w in zip(sizes.items(), (3, 1, 2, 3, 1))], "source string, source_size long, weight double")
    got = {r.source: round(r.target, 6) for r in source_targets(frame).collect()}
    assert got == {s: round(t, 6) for s, t in targets_by_hand(sizes).items()}


def test_repeated_rows_and_empty_tables(spark):
    frame = spark.createDataFrame([(1, "a b c", "s", "x")] * 5 + [(None, "a", None, "x")] * 2, SCHEMA)
    rows = mix_sources(frame).collect()
    assert len(rows) == 7
    assert sum(r.taken for r in rows if r.doc_id) == round(next(r.target for r in rows if r.doc_id))
    assert mix_sources(frame.limit(0)).collect() == []


def test_given_documents(spark):
    docs = read_table(spark, data_dir("sf0.001"), "documents", "doc_id", "text", "source")
    rows = mix_sources(docs).collect()
    space = str.maketrans({c: " " for c in "\t\n\v\f\r"} | {c: "x" for c in "\x1c\x1d\x1e\x1f\x85\xa0  　"})
    check([(r.doc_id, (r.text or "").translate(space), r.source, None) for r in docs.collect()], rows)
