"""Mix sources to target weights by dependent rounding of copy numbers.

Every document of a source should be copied equally often, which is rarely a whole number of times. Pairs of
documents trade the fractional parts: one gives words and the other takes as many, in a random direction, until
one of them has a whole number of copies. The words of a source stay the same in every trade and each document
keeps its expected number of copies. Each group of documents ends with one fraction at most; the fractions left
by many groups are traded among each other, level by level, until a source has only one.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from kestrel.llm.storage import read_table, stored
from kestrel.llm.textscan import find_words, text_chunks

# Documents whose fractions one task trades at once.
_GROUP_ROWS = 10_000
_TINY = 1e-9

_ROWS = "source string, doc_id long, size long, whole long, part double, bucket long"


@F.arrow_udf(T.LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Number of runs without ASCII white space in each text; a null text has none."""
    return pa.array(np.concatenate([np.zeros(0, np.int64), *[np.diff(find_words(chunk).bounds) for chunk in text_chunks(texts)]]))


def source_targets(sizes: DataFrame, *, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``target`` words of each source: ``share`` of all words, divided by weight.

    ``sizes`` has source (unique), source_size and weight (above 0). No target exceeds ``most`` times its source's
    size; what is too much goes to the others by weight, again and again until none exceeds it.
    """
    limit = F.col("source_size") * F.lit(float(most))
    total, weights = sizes.agg(F.sum("source_size"), F.sum("weight")).first()
    wanted = (total or 0) * min(share, most)
    rate, full = (wanted / weights if weights else 0.0), 0
    while True:
        capped = F.col("weight") * F.lit(rate) >= limit
        count, held, free = sizes.agg(F.count_if(capped), F.sum(F.when(capped, limit)), F.sum(F.when(~capped, F.col("weight")))).first()
        if count == full or not free:
            break
        rate, full = max(rate, (wanted - held) / free), count
    return sizes.withColumn("target", F.least(limit, F.col("weight") * F.lit(rate)))


def _trade(rows: list[list], seed: str) -> None:
    """Make the parts of ``rows`` (size, whole, part) whole numbers, all but one at most."""
    draw = random.Random(seed).random
    open_row = None
    for row in rows:
        if open_row is None:
            open_row = row if row[2] else None
            continue
        if not row[2]:
            continue
        (a_size, _, a), (b_size, _, b) = open_row, row
        # Words that can move from b to a, and from a to b, before one of the two is whole.
        up = min((1 - a) * a_size, b * b_size)
        down = min(a * a_size, (1 - b) * b_size)
        moved = up if draw() * (up + down) < down else -down
        open_row[2], row[2] = a + moved / a_size, b - moved / b_size
        still = []
        for side in (open_row, row):
            if side[2] < _TINY or side[2] > 1 - _TINY:
                side[1], side[2] = side[1] + round(side[2]), 0.0
            else:
                still.append(side)
        open_row = still[0] if still else None


def _trade_groups(seed: int, level: int):
    """Arrow function over the rows of one source and bucket."""

    def run(table: pa.Table) -> pa.Table:
        # Rows that are equal in these columns are interchangeable, so every run gives the same rows.
        table = table.sort_by([(c, "ascending") for c in ("doc_id", "size", "whole", "part")])
        rows = [list(r) for r in zip(*(table.column(c).to_pylist() for c in ("size", "whole", "part")))]
        _trade(rows, f"{seed}/{level}/{table.column('source')[0].as_py()}/{table.column('bucket')[0].as_py()}")
        for i, column in enumerate(("whole", "part"), 1):
            at = table.schema.get_field_index(column)
            table = table.set_column(at, table.schema.field(at), pa.array([r[i] for r in rows], table.schema.field(at).type))
        return table

    return run


def copy_counts(docs: DataFrame, targets: DataFrame, *, seed: int = 0) -> DataFrame:
    """How often to copy each document so that every source gives its ``target`` words.

    ``docs`` needs source, doc_id and size (words); ``targets`` source, source_size and target. Both may have a
    null source. Returns source, doc_id, size, ``whole`` copies and the ``part`` of one more copy, which is above
    0 for one document of each source at most. Copies differ from target / source_size by less than 1, and equal
    rows and seeds give equal results. Documents without words get no copies.
    """
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanted = F.when(F.abs(rate - F.round(rate)) < _TINY, F.round(rate)).otherwise(rate)
    now = docs.join(targets.select(F.col("source").alias("of"), "source_size", "target"), F.col("source").eqNullSafe(F.col("of")))
    now = now.select("source", "doc_id", "size", F.floor(wanted).alias("whole"), (wanted - F.floor(wanted)).alias("part"))
    now = stored(now, "copies")
    out, left, level = now.where("part = 0"), now.where("part > 0"), 0
    while (most := left.groupBy("source").count().agg(F.max("count")).first()[0] or 0) > 1:
        bucket = F.pmod(F.xxhash64("doc_id", "size", F.lit(level)), F.lit(most // _GROUP_ROWS + 1))
        groups = left.withColumn("bucket", bucket).groupBy("source", "bucket")
        now = stored(groups.applyInArrow(_trade_groups(seed, level), _ROWS).drop("bucket"), "copies")
        out, left, level = out.union(now.where("part = 0")), now.where("part > 0"), level + 1
    return out.union(left)


def _numbered(values: DataFrame, column: str) -> DataFrame:
    """``values`` with ``number``, their place in the order of ``column``, nulls last. No task sees all of them."""
    parts = stored(values.orderBy(F.asc_nulls_last(column)).withColumn("part", F.spark_partition_id()), "numbered")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("part").orderBy(F.asc_nulls_last(column)))
    return parts.withColumn("inside", inside).join(starts, "part").withColumn("number", F.col("before") + F.col("inside") - 1).drop("part", "inside", "before")


def mix_sources(docs: DataFrame, *, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """Words that each document of ``docs`` (doc_id, text, source) gives to a mix of all sources.

    Sources in the order of their names, null last, take ``weights`` in turn. The mix has ``share`` times the words
    of all documents, but no document gives more than ``most`` times its own; see ``source_targets``. Words are
    runs without ASCII white space; null and empty texts have none and give none.

    A source meets its target to the word: documents are copied as a whole, but for one in each source, whose last
    copy may be cut. Returns one row per row of ``docs``: doc_id, size, source_size, target (both of its source),
    taken (words, copies included) and copies (whole ones).
    """
    names = F.col("source").cast("string").alias("source"), F.col("doc_id").cast("long").alias("doc_id")
    sized = stored(docs.select(*names, word_count("text").alias("size")), "sizes")
    sources = _numbered(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    targets = stored(source_targets(stored(sources.withColumn("weight", weight), "sources"), share=share, most=most), "targets")
    copies = copy_counts(sized, targets, seed=seed)
    named = targets.select(F.col("source").alias("of"), "source_size", "target")
    return copies.join(named, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("whole") * F.col("size") + F.round(F.col("part") * F.col("size"))).cast("long").alias("taken"),
        F.col("whole").alias("copies"),
    )


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into the training mix."""
    return mix_sources(read_table(spark, tables_dir, "documents", "doc_id", "text", "source"))
