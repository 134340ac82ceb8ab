"""The prefix trie against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kestrel.llm.prefix_trie import prefix_trie, shared_prefixes
from kestrel.llm.storage import read_table
from tests.conftest import data_dir

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def rule():
    """Each conversation starts with up to five turns of its hundred's first one."""
    return {"base": F.expr("conv_id - conv_id % 100"), "head": F.expr("crc32(cast(conv_id AS string)) % 6"), "longest_head": 5}


def trie_by_hand(rows):
    own = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    rebuilt = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        rebuilt[c] = tuple(own.get(c - c % 100, [])[:h] + turns[h:])
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in rebuilt.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[: d - 1]].add(turns[:d])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[b] for b in below) or 1
        saved[node] = sum(saved[b] for b in below) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    out = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(rebuilt[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        sha = hashlib.sha256(ends.encode()).hexdigest()
        out.add((min(convs), len(node), parent, len(convs), len(children[node]), leaves[node], saved[node], sha))
    return out


@pytest.mark.parametrize("first", [0, 50])
def test_equals_a_trie_built_by_hand(spark, first):
    # Made-up turns from few texts, so that many prefixes are equal; with first = 50 some bases don't exist.
    rng = random.Random(first)
    rows = []
    for conv in range(first, 330):
        long = 300 if conv == 120 else rng.randrange(1, 9)
        if conv % 3 == 0:
            rows += [(conv, t, "user" if t % 2 == 0 else "assistant", f"copy {t}", "x") for t in range(long)]
        else:
            rows += [(conv, rng.choice([t, t, None]), rng.choice(["user", "user", None]), rng.choice(["a", "", None, "é𐐷", "b b"]), "x") for t in range(long)]
    rows += [rows[5]] * 3 + [(None, 1, "user", "nobody's", "x")]
    rng.shuffle(rows)
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA), **rule())
    assert got.count() == len(trie_by_hand(rows))
    assert {tuple(r) for r in got.collect()} == trie_by_hand(rows)


def test_many_ends_in_one_node(spark):
    copies = spark.range(25_000).select(F.col("id").alias("conv_id"), F.lit(0).alias("turn"), F.lit("user").alias("role"), F.lit("hi").alias("text"))
    got = prefix_trie(copies, base=F.col("conv_id"), head=F.lit(0), longest_head=0).collect()
    ids = hashlib.sha256(",".join(map(str, range(25_000))).encode()).hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert {tuple(r) for r in got} == {(0, 0, None, 25_000, 1, 1, 49_998, empty), (0, 1, 0, 25_000, 0, 1, 49_998, ids)}


def test_without_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA), **rule()).collect() == []


def test_given_conversations(spark):
    rows = [tuple(r) for r in read_table(spark, data_dir("sf0.01"), "conversations", "conv_id", "turn", "role", "text").collect()]
    assert {tuple(r) for r in shared_prefixes(spark, data_dir("sf0.01")).collect()} == trie_by_hand(rows)
