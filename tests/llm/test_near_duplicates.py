"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from kestrel.llm import near_duplicates
from kestrel.llm.components import connected_components
from kestrel.llm.near_duplicates import drop_near_duplicates, link_near_duplicates, near_duplicate_groups
from tests.conftest import data_dir


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if 0 < len(found) < words:
        return {tuple(found)}
    return {tuple(found[i : i + words]) for i in range(len(found) - words + 1)}


def components(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def brute_force(rows, words, percent):
    sets = [(i, shingles(t, words)) for i, t in rows]
    named = [(i, s) for i, s in sets if i is not None]
    links = [
        (i, j)
        for k, (i, s) in enumerate(named)
        for j, t in named[:k]
        if s and t and min(len(s), len(t)) * 100 >= percent * max(len(s), len(t)) and 100 * len(s & t) >= percent * len(s | t)
    ]
    group = components({i for i, _ in named}, links)
    return [(i, len(s), None if i is None else group[i]) for i, s in sets]


def odd_rows():
    """Made-up texts: copies with growing edits, chains of edits, short texts and odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 5)))
    rows = [(0, None), (1, ""), (2, "one"), (3, "ONE"), (4, "one two"), (5, " one\ttwo "), (6, "É a b"), (7, "é a b"), (None, "one"), (8, "one"), (8, "one")]
    next_id = 1000
    for size in (9, 12, 19, 25, 60, 150, 400):
        base = [word() for _ in range(size)]
        rows.append((next_id, " ".join(base)))
        chain = list(base)
        for step in range(12):
            edited = list(base)
            for _ in range(step):
                edited[rng.randrange(size)] = word()
            chain[rng.randrange(size)] = word()
            rows += [(next_id - step - 1, "\n".join(edited)), (next_id + step + 1, " ".join(chain))]
        next_id += 100
    return rows


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80), (1, 60)])
def test_groups_match_all_pairs(spark, words, percent):
    rows = odd_rows()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, set_id int").repartition(4)
    got = [tuple(r) for r in link_near_duplicates(docs, words=words, percent=percent).collect()]
    assert sorted(got, key=repr) == sorted(brute_force(rows, words, percent), key=repr)


def test_large_groups_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_BLOCK", 5)
    rows = odd_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [tuple(r) for r in link_near_duplicates(docs, words=3, percent=90).collect()]
    assert sorted(got, key=repr) == sorted(brute_force(rows, 3, 90), key=repr)


def test_one_document_of_each_group_stays(spark):
    rows = odd_rows()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    kept = drop_near_duplicates(docs, words=3, percent=90)
    assert kept.columns == docs.columns
    want = {i for i, _, group in brute_force(rows, 3, 90) if group == i}
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(want - {None})
    assert kept.where("doc_id IS NULL").count() == 1


def test_different_texts_with_one_id_are_judged_apart(spark):
    # Made-up texts.
    rows = [(1, "a b c d e"), (2, "a b c d e"), (2, "v w x y z"), (2, ""), (3, "k l m n o"), (3, "p q r s t"), (3, "p q r s t"), (4, " "), (4, "")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=90)
    want = [(1, "a b c d e"), (2, ""), (2, "v w x y z"), (3, "k l m n o"), (3, "p q r s t"), (4, ""), (4, " ")]
    assert sorted(tuple(r) for r in kept.collect()) == want


def test_an_id_with_two_texts_of_which_one_has_a_near_copy(spark):
    # Made-up texts: document 5 has a text like document 9's and an unrelated one.
    long = [f"w{i}" for i in range(60)]
    near, other = " ".join([*long, "end"]), " ".join(reversed(long))
    docs = spark.createDataFrame([(5, " ".join(long)), (5, other), (9, near)], "doc_id long, text string")
    found = sorted((r.doc_id, r.component_id) for r in link_near_duplicates(docs, words=3, percent=90).collect())
    assert found == [(5, 5), (5, 5), (9, 5)]
    assert sorted(tuple(r) for r in drop_near_duplicates(docs, words=3, percent=90).collect()) == sorted([(5, " ".join(long)), (5, other)])


def test_a_large_group_is_compared_through_its_pivot(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_BLOCK", 20)
    # Made-up near copies of one text, each with one word of its own.
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*base[:i], "new", *base[i + 1 :]])) for i in range(200)]
    placed = []
    places = near_duplicates._first_places

    def counted(visits):
        home, rest = places(visits)
        placed.append(home.count())
        return home, lambda roots: placed.append(rest(roots).count()) or rest(roots)

    monkeypatch.setattr(near_duplicates, "_first_places", counted)
    found = link_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=90).collect()
    assert {r.component_id for r in found} == {0}
    # Ten blocks and a pivot in each; nothing is left to compare.
    assert placed[0] <= 2 * 200 and placed[1] == 0


def test_empty_table(spark):
    assert link_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_long_chains_are_one_component(spark):
    edges = [(i, i + 1) for i in range(0, 300)] + [(500, 400), (400, 400), (500, 400), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(301)}, 400: 400, 500: 400}


def test_query_over_the_documents(spark):
    folder = data_dir("sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()]
    assert sorted(tuple(r) for r in near_duplicate_groups(spark, folder).collect()) == sorted(brute_force(rows, 3, 90))


def test_large_groups_are_compared_in_little_memory():
    rng = np.random.default_rng(5)
    n, sets, links = 3000, [], set()
    for first in range(0, n, 2):
        own, missing = rng.choice(1500, 40, replace=False), int(rng.integers(16))
        sets += [own.tolist(), own[missing:].tolist()]
        if 100 * (40 - missing) >= 80 * 40:
            links.add((first + 1, first))
    table = pa.table({"set_id": pa.array(range(n)), "shingles": pa.array(sets, pa.list_(pa.int64()))})
    tracemalloc.start()
    found = near_duplicates._linked_rows(table, 80)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(zip(found["a"].to_pylist(), found["b"].to_pylist())) == links
    # Four bytes for each count and one for each answer, and what a strip takes.
    assert peak < 5 * n * n + (64 << 20)
