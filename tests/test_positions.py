"""Saved consumer positions: what a resumed relay forwards, and what it saves."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from kestrel.operators.deliveries import add_offsets
from kestrel.plans import topics
from kestrel.sources.tables import CONSUMER_OFFSETS_SCHEMA, TOPIC_RECORD_SCHEMA
from tests.conftest import data_dir
from tests.helpers import duck, multiset

T0 = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)


def write_tables(spark, folder, offsets, saved=()):
    """Archived records by partition, all made up for the test, and saved positions."""
    rows = [("edge-events", p, o, T0, b"k", str(o).encode()) for p, found in offsets.items() for o in found]
    spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).write.parquet(f"{folder}/topic_messages.parquet")
    spark.createDataFrame([(*s, T0) for s in saved], CONSUMER_OFFSETS_SCHEMA).write.parquet(f"{folder}/consumer_offsets.parquet")
    return folder


def saved(frame):
    return {(r.group_id, r.partition): (r.offset, r.relayed) for r in frame.collect()}


@pytest.mark.parametrize("folder", [f for f in ("sf0.001", "odd") if os.path.isdir(data_dir(f))])
def test_positions_after_a_relay(spark, folder):
    got = topics.topic_relay_save_positions(spark, data_dir(folder)).drop("saved_at").collect()
    assert multiset(got) == multiset(duck(data_dir(folder)).execute(topics.SAVED_POSITIONS_SQL).fetchall())


def test_runs_continue_where_the_last_one_ended(spark, scratch):
    run = lambda tables, group: saved(topics.topic_relay_save_positions(spark, tables, group=group, positions_dir=f"{scratch}/positions"))
    before = [("main", "edge-events", 0, 12), ("main", "edge-events", 1, 3), ("main", "edge-events", 9, 70), ("other", "edge-events", 0, 1)]
    first = write_tables(spark, f"{scratch}/a", {0: [10, 11, 12, 12, 15], 1: [5, 6], 2: [8]}, before)
    want = {("main", 0): (16, 2), ("main", 1): (7, 2), ("main", 2): (9, 1), ("main", 9): (70, 0), ("other", 0): (1, 0)}
    assert run(first, "main") == want
    # Nothing new: nothing is relayed and no position moves.
    assert run(first, "main") == {k: (offset, 0) for k, (offset, _) in want.items()}
    later = write_tables(spark, f"{scratch}/b", {0: [15, 16, 18], 1: [6], 2: [8], 3: [0, 1]})
    assert run(later, "main") == {("main", 0): (19, 2), ("main", 1): (7, 0), ("main", 2): (9, 0), ("main", 3): (2, 2), ("main", 9): (70, 0), ("other", 0): (1, 0)}


def test_a_group_without_positions_gets_what_arrives_later(spark, scratch):
    run = lambda tables: saved(topics.topic_relay_save_positions(spark, tables, group="new", positions_dir=f"{scratch}/positions"))
    assert run(write_tables(spark, f"{scratch}/a", {0: [1, 2, 3]})) == {("new", 0): (4, 0)}
    assert run(write_tables(spark, f"{scratch}/b", {0: [1, 2, 3, 4, 6], 1: [0]})) == {("new", 0): (7, 2), ("new", 1): (1, 1)}


def test_start_positions_are_fixed_once_per_checkpoint(spark, scratch):
    tables = write_tables(spark, f"{scratch}/a", {0: [1, 2, 3]})
    run = lambda: sorted(r.offset for r in topics.topic_relay_from_saved(spark, tables, group="new", out_dir=f"{scratch}/out").collect())
    assert run() == []
    more = [("edge-events", 0, o, T0, b"k", b"v") for o in (4, 5, 6)]
    spark.createDataFrame(more, TOPIC_RECORD_SCHEMA).write.mode("append").parquet(f"{tables}/topic_messages.parquet")
    assert run() == [4, 5, 6]


def test_seen_offsets_are_kept_as_merged_intervals():
    rng = np.random.default_rng(4)
    bounds, seen = np.zeros(0, np.int64), set()
    for _ in range(60):
        new = np.setdiff1d(rng.integers(0, 500, 20), list(seen))
        bounds = add_offsets(bounds, new)
        seen |= set(new.tolist())
        assert {o for a, b in bounds.reshape(-1, 2).tolist() for o in range(a, b)} == seen
        assert (np.diff(bounds) > 0).all()
    assert add_offsets(np.array([0, 10]), np.arange(10, 100_000)).tolist() == [0, 100_000]
