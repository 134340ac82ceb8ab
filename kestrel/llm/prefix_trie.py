"""Prefix trie of conversations that are rebuilt from the head of one and the rest of another.

No rebuilt text is ever put together. Each turn is stored once, as a reference (a digest of its role and text)
and a hash. The fingerprint of a sequence is a sum of turn hashes times powers of a base, so those of a head and
of a rest combine by one multiplication and one addition. Equal fingerprints make a node, and the references of
its members' last turns confirm that they are equal.
"""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.llm.storage import read_table, stored

_PRIME = (1 << 31) - 1
_PRINTS = ["f0", "f1", "f2"]
_NODE = ["depth", *_PRINTS]
# Ids are joined into strings by ranges of this many, so that no group of members becomes one value.
_ID_RANGE = 10_000


def _power(base: int, exponent: Column) -> Column:
    """``base`` to the power of ``exponent`` (0 to 2^31 - 1), modulo the prime."""
    out = F.lit(1).cast("long")
    for bit in range(31):
        out = out * F.when(exponent.bitwiseAND(F.lit(1 << bit)) != 0, F.lit(pow(base, 1 << bit, _PRIME))).otherwise(F.lit(1)) % _PRIME
    return out


def _turn_hash(base: int) -> Column:
    return F.pmod(F.xxhash64("ref", F.lit(base)), F.lit(_PRIME))


def _running(rows: DataFrame, order: str, **values: Column) -> DataFrame:
    """``rows`` with running sums of ``values`` over each conversation.

    Rows are ordered by part, then ``order``. Parts are summed apart and get the sums of those before them, so a
    very long conversation is spread over many tasks.
    """
    rows = rows.withColumns({f"_{name}": value for name, value in values.items()})
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("conv_id", "part").agg(*[F.sum(f"_{name}").alias(name) for name in values])
    carried = parts.select("conv_id", "part", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"before_{name}") for name in values])
    inside = Window.partitionBy("conv_id", "part").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = rows.withColumns({name: F.sum(f"_{name}").over(inside) for name in values}).join(carried, ["conv_id", "part"])
    return summed.withColumns({name: F.col(name) + F.col(f"before_{name}") for name in values}).drop(*[f"{p}_{name}" for name in values for p in ("", "before")])


def _stored_turns(turns: DataFrame) -> DataFrame:
    """conv_id, part, n (from 1), chars and ref of each turn, in order. Texts are read once and not kept."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    ordered = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role, text)
    ordered = ordered.orderBy("conv_id", "turn", "role", "text")
    ref = F.unhex(F.sha2(F.concat_ws(" ", F.length("role"), "role", "text"), 256))
    placed = ordered.select("conv_id", F.monotonically_increasing_id().alias("place"), F.length("text").cast("long").alias("chars"), ref.alias("ref"))
    # The upper bits of a place number the sorted partition.
    placed = stored(placed.withColumn("part", F.shiftright("place", 33)), "turns")
    return _running(placed, "place", n=F.lit(1)).drop("place")


def _members(turns: DataFrame, bases: list[int], base: Column, head: Column, longest_head: int) -> DataFrame:
    """A row per rebuilt conversation and depth: conv_id, part, depth, fingerprint, chars and ref of the last turn, and length."""
    # Hash products of each conversation's first n turns.
    own = _running(turns, "n", **{f: _turn_hash(b) * _power(b, F.col("n")) % _PRIME for f, b in zip(_PRINTS, bases)})
    own = stored(own.withColumns({f: F.col(f) % _PRIME for f in _PRINTS}), "turn-products")
    first = F.when(F.col("n") <= longest_head, F.struct("n", "chars", "ref", *_PRINTS))
    heads = stored(own.groupBy("conv_id").agg(F.max("n").alias("turns"), F.sort_array(F.collect_list(first)).alias("first")), "heads")

    def product(of: str, n: Column, f: str) -> Column:
        return F.coalesce(F.get(F.col(of), n.cast("int") - 1)[f], F.lit(0))

    plan = heads.select("conv_id", "turns", "first", base.alias("base"), head.alias("head"))
    plan = plan.join(heads.select(F.col("conv_id").alias("base"), F.col("turns").alias("base_turns"), F.col("first").alias("base_first")), "base", "left")
    plan = plan.withColumn("taken", F.least("head", F.coalesce("base_turns", F.lit(0))))
    plan = plan.withColumn("length", F.col("taken") + F.greatest(F.col("turns") - F.col("head"), F.lit(0)))
    for f in _PRINTS:
        plan = plan.withColumn(f"end_{f}", product("base_first", F.col("taken"), f))
        plan = plan.withColumn(f"cut_{f}", product("first", F.least("head", "turns"), f))
    plan = stored(plan, "rebuilt")

    root = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("chars"), F.lit(b"").alias("ref"), *[F.lit(0).cast("long").alias(f) for f in _PRINTS])
    from_base = F.slice(F.coalesce("base_first", F.array()), F.lit(1), F.col("taken").cast("int"))
    heads_of = plan.select("conv_id", "length", F.explode(F.concat(F.array(root), from_base)).alias("turn"))
    heads_of = heads_of.select("conv_id", F.lit(-1).cast("long").alias("part"), F.col("turn.n").alias("depth"), "turn.chars", "turn.ref", *[f"turn.{f}" for f in _PRINTS], "length")

    # A shorter head moves the rest up: its products lose as many factors of the base.
    moved = (F.col("head") - F.col("taken")).cast("int")
    rest = own.join(plan.drop("turns", "first", "base_first"), "conv_id").where(F.col("n") > F.col("head"))

    def combined(f: str, b: int) -> Column:
        shift = F.array(*[F.lit(pow(b, -k, _PRIME)).cast("long") for k in range(longest_head + 1)])
        return ((F.pmod(F.col(f) - F.col(f"cut_{f}"), F.lit(_PRIME)) * F.get(shift, moved) + F.col(f"end_{f}")) % _PRIME).alias(f)

    rest = rest.select("conv_id", "part", (F.col("n") - moved).alias("depth"), "chars", "ref", *[combined(f, b) for f, b in zip(_PRINTS, bases)], "length")
    return stored(heads_of.union(rest), "members")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node from its joined ids, which come in order and may continue in the next batch."""
    names, now, digest = [*_NODE, "ends_sha256"], None, hashlib.sha256()
    for batch in batches:
        done = []
        for *node, ids in zip(*[batch.column(c).to_pylist() for c in [*_NODE, "ids"]]):
            if node == now:
                digest.update(b",")
            else:
                if now:
                    done.append([*now, digest.hexdigest()])
                now, digest = node, hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=names)
    if now:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in [*now, digest.hexdigest()]], names=names)


def _end_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, ascending and joined by commas."""
    ranges = members.where("depth = length").groupBy(*_NODE, F.floor(F.col("conv_id") / _ID_RANGE).alias("range"))
    joined = ranges.agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))
    ordered = joined.repartition(*_NODE).sortWithinPartitions(*_NODE, "range").drop("range")
    return ordered.mapInArrow(_digests, "depth long, f0 long, f1 long, f2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, *, base: Column, head: Column, longest_head: int) -> DataFrame:
    """The trie of all rebuilt conversations of ``turns`` (conv_id, turn, role, text; other columns are ignored).

    Each conversation starts with the first ``head`` turns of the conversation ``base`` (all it has, if fewer; none
    if it doesn't exist) and goes on with its own turns after its first ``head``. Both are expressions of conv_id, and
    ``head`` is ``longest_head`` at most. Turns come by turn (null first); equal ones by role, then text. Null roles and texts are
    empty, repeated rows are turns of their own, and rows without conv_id are left out.

    Returns a row per distinct sequence of first turns, the empty one included; without conversations, none. conv_id
    is the smallest conversation that starts with it, depth its turns, parent_conv_id the parent's conv_id, n_convs
    the conversations that start with it, n_children and n_leaves the nodes right below and the childless ones below
    or at it, saved_tokens the characters that sharing saves in its subtree, and ends_sha256 the digest of the ids of
    the conversations that end there.
    """
    own = stored(_stored_turns(turns), "numbered-turns")
    draw = random.Random(1)
    while True:
        bases = [draw.randrange(1 << 20, _PRIME) for _ in _PRINTS]
        members = _members(own, bases, base, head, longest_head)
        nodes = members.groupBy(*_NODE).agg(
            F.count("*").alias("n_convs"),
            F.min("conv_id").alias("conv_id"),
            F.count_if(F.col("depth") < F.col("length")).alias("going_on"),
            F.min("ref").alias("ref"),
            F.max("ref").alias("other"),
        )
        nodes = stored(nodes, "nodes")
        # Different turns under one fingerprint: next to impossible, and other bases tell them apart.
        if nodes.where("ref <> other").isEmpty():
            break

    # Without its last turn, a node's fingerprint is its parent's.
    above = {f: F.pmod(F.col(f) - _turn_hash(b) * _power(b, F.col("depth")) % _PRIME, F.lit(_PRIME)).alias(f) for f, b in zip(_PRINTS, bases)}
    below = nodes.where("depth > 0").select(F.col("conv_id").alias("child"), (F.col("depth") - 1).alias("depth"), *above.values())
    links = stored(below.join(nodes.select(*_NODE, "conv_id"), _NODE).select("child", "depth", "conv_id"), "links")
    parents = links.select(F.col("child").alias("conv_id"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    children = links.groupBy("conv_id", "depth").agg(F.count("*").alias("n_children"))

    # A node's smallest conversation stands for it; what the others have in common with it is saved.
    first = nodes.select("conv_id", "depth", (F.col("going_on") == 0).alias("leaf"))
    marked = members.join(first, ["conv_id", "depth"], "left").withColumns({"part": -F.col("part"), "up": -F.col("depth")})
    leaves, saved = F.coalesce(F.col("leaf").cast("long"), F.lit(0)), F.when(F.col("leaf").isNull(), F.col("chars")).otherwise(0)
    subtrees = _running(marked, "up", n_leaves=leaves, saved_tokens=saved).groupBy(*_NODE).agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    found = nodes.join(subtrees, _NODE).join(_end_digests(members), _NODE, "left")
    found = found.join(parents, ["conv_id", "depth"], "left").join(children, ["conv_id", "depth"], "left")
    return found.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )


def shared_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the conversations share when each starts with a few turns of its hundred's first one."""
    conv_id = F.col("conv_id")
    return prefix_trie(
        read_table(spark, tables_dir, "conversations", "conv_id", "turn", "role", "text"),
        base=conv_id - conv_id % 100,
        head=F.crc32(conv_id.cast("string")) % 6,
        longest_head=5,
    )
