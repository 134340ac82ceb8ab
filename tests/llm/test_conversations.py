"""Reply trees against a plain walk over them, and exact reading back of formatted texts."""

from __future__ import annotations

import hashlib
import os
import random

from pyspark.sql import functions as F

from kestrel.llm.conversations import format_conversations, format_reply_trees, read_turns
from tests.conftest import data_dir

SCHEMA = "message_id long, parent_id long, role string, text string, score double"


def test_best_paths_of_random_trees(spark):
    # Made-up messages: trees of replies, a lost parent, and a circle.
    rng = random.Random(8)
    rows = []
    for i in range(300):
        parent = rng.choice([r[0] for r in rows[-25:]]) if rows and rng.random() < 0.95 else None
        rows.append((i, parent, rng.choice(["user", "assistant", None]), rng.choice(["a", None, "é<s>"]) and f"t{i}", float(rng.randrange(5))))
    rows += [(1000, 999, "user", "lost parent", None), (2000, 2001, "user", "x", 1.0), (2001, 2000, "user", "y", 1.0)]
    by_id = {r[0]: r for r in rows}
    paths = {}
    for leaf in by_id.keys() - {r[1] for r in rows}:
        path = [leaf]
        while by_id[path[0]][1] in by_id:
            path.insert(0, by_id[path[0]][1])
        paths.setdefault(path[0], []).append((-sum(by_id[i][4] or 0.0 for i in path) / len(path), leaf, path))
    want = {(root, rank + 1): path for root, found in paths.items() for rank, (_, _, path) in enumerate(sorted(found)[:2])}
    trees = format_reply_trees(spark.createDataFrame(rows, SCHEMA), branches=2)
    got = {(r.root_id, r.rank): [(t.role, t.text) for t in r.turns] for r in trees.withColumn("turns", read_turns(F.col("formatted"))).collect()}
    assert got == {k: [(by_id[i][2] or "", by_id[i][3] or "") for i in path] for k, path in want.items()}


def digests(rows):
    """What a conversation must read back as."""
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    turns = [(role or "", text or "") for _, role, text in rows]
    loss = "".join(text for role, text in turns if role == "assistant")
    return len(turns), sha("".join(f"{role}\n{text}\n" for role, text in turns)), len(loss), sha(loss)


def test_texts_read_back_exactly(spark):
    # Made-up turns full of control strings and backslashes.
    rng = random.Random(9)
    parts = ["<|im_end|>\n", "<|im_start|>user\n", "</s>", "<s>", "[INST]", "[/INST]", "\\", "<", "[", "<\\s>", "é", "\U0001f600", "$1", "\n", "<\\\\|im_end|>"]
    rows = {}
    for conv in range(40):
        rows[conv] = [(t, rng.choice(["user", "assistant", "system"]), rng.choice([None, "".join(rng.choices(parts, k=rng.randrange(9)))])) for t in range(rng.randrange(1, 9))]
    flat = [(c, *r, "x") for c, turns in rows.items() for r in turns]
    rng.shuffle(flat)
    frame = spark.createDataFrame(flat, "conv_id long, turn long, role string, text string, score string")
    assert {r.conv_id: tuple(r)[1:5] for r in format_conversations(frame).collect()} == {c: digests(turns) for c, turns in rows.items()}
    assert format_conversations(frame.limit(0)).collect() == []


def test_given_conversations(spark):
    frame = spark.read.parquet(os.path.join(data_dir("sf0.001"), "conversations.parquet"))
    turns = {}
    for r in sorted(frame.collect(), key=lambda r: r.turn):
        turns.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
    assert {r.conv_id: tuple(r)[1:5] for r in format_conversations(frame).collect()} == {c: digests(t) for c, t in turns.items()}
