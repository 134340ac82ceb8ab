"""Streaming jobs over text lines: ingest, word counts per 5-second interval, running counts, preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions.text import space_tokens
from kestrel.functions.time import interval_start
from kestrel.operators.text import word_count, words
from kestrel.streaming.common import BATCH_INTERVAL, finish, start_table_sink, with_trigger, write_batch

INTERVAL_SECONDS = 5


def start_line_ingest(
    lines: DataFrame, out_dir: str, checkpoint: str, *, available_now: bool = False, interval: str = BATCH_INTERVAL
) -> StreamingQuery:
    """Store every line of the stream once per occurrence, values untouched, in a Parquet table."""
    return start_table_sink(lines, out_dir, checkpoint, available_now=available_now, interval=interval)


def interval_word_counts(lines: DataFrame, seconds: int = INTERVAL_SECONDS, time_col: str = "received_at") -> DataFrame:
    """Token counts per (interval start, word) of the given rows."""
    tokens = lines.select(
        interval_start(F.col(time_col), seconds).alias("batch_start"),
        F.explode(space_tokens(F.col("value"))).alias("word"),
    )
    return tokens.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("word_count"))


def start_word_count_per_interval(
    lines: DataFrame,
    out_dir: str,
    checkpoint: str,
    *,
    seconds: int = INTERVAL_SECONDS,
    available_now: bool = False,
    interval: str = BATCH_INTERVAL,
) -> StreamingQuery:
    """Count words per ``seconds``-long interval of ``received_at``, nothing carried between intervals.

    Each micro-batch writes the counts of its own rows, keyed by interval, to its
    own ``batch_id`` folder, replacing a replayed batch's rows; no state is kept,
    so a line that arrives late still lands in its own interval.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(interval_word_counts(batch, seconds), out_dir, batch_id)

    writer = lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return finish(with_trigger(writer, available_now, interval).start(), available_now)


def word_counts_per_interval(spark: SparkSession, out_dir: str) -> DataFrame:
    """The per-interval counts written so far: one row per (batch_start, word)."""
    return (
        spark.read.parquet(out_dir)
        .groupBy("batch_start", "word")
        .agg(F.sum("word_count").cast("bigint").alias("word_count"))
    )


def start_word_count_per_batch(
    lines: DataFrame, out_dir: str, checkpoint: str, *, available_now: bool = False, interval: str = BATCH_INTERVAL
) -> StreamingQuery:
    """Count words within each micro-batch as it arrives, nothing carried over between batches.

    Each batch's counts are written to ``out_dir/batch_id=<id>`` (replacing a
    replayed batch's rows), so the output is ``batch_id, word, word_count``.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(word_count(batch), out_dir, batch_id)

    writer = lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return finish(with_trigger(writer, available_now, interval).start(), available_now)


def word_counts_per_batch(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts written so far by ``start_word_count_per_batch``: ``batch_id, word, word_count``."""
    return spark.read.parquet(out_dir).select("batch_id", "word", "word_count")


def start_running_word_count(
    lines: DataFrame, out_dir: str, checkpoint: str, *, available_now: bool = False, interval: str = BATCH_INTERVAL
) -> StreamingQuery:
    """Maintain cumulative word counts since the stream began.

    The counts live in the query's state store (one entry per distinct word);
    each micro-batch emits only the words whose count changed and writes them
    to its own ``batch_id`` folder, so the output grows with the changes rather
    than with the vocabulary.
    """
    counts = words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
    )
    return finish(with_trigger(writer, available_now, interval).start(), available_now)


def running_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest cumulative count per word from the changes written so far."""
    return (
        spark.read.parquet(out_dir)
        .groupBy("word")
        .agg(F.max_by("word_count", "batch_id").cast("bigint").alias("word_count"))
    )


def start_batch_preview(
    lines: DataFrame,
    out_dir: str,
    checkpoint: str,
    *,
    n: int = 10,
    available_now: bool = False,
    interval: str = BATCH_INTERVAL,
) -> StreamingQuery:
    """Print the ``n`` most frequent words of each micro-batch, and keep what was printed.

    Only ``n`` rows per batch reach the driver. The printed rows are also written
    to ``out_dir/batch_id=<id>`` for later inspection.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        top = word_count(batch).orderBy(F.desc("word_count"), F.asc("word")).limit(n)
        rows = top.collect()
        print(f"-------- batch {batch_id}: top {n} words --------")
        for row in rows:
            print(f"{row['word_count']:>10}  {row['word']}")
        shown = batch.sparkSession.createDataFrame(
            [(row["word"], row["word_count"], rank) for rank, row in enumerate(rows, start=1)],
            "word string, word_count bigint, rank int",
        )
        write_batch(shown.coalesce(1), out_dir, batch_id)

    writer = lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return finish(with_trigger(writer, available_now, interval).start(), available_now)
