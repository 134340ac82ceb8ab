"""Streaming jobs that read a table of the folder as a stream and return their output table.

Each job starts its query with ``available_now``, which reads everything present
and stops, then returns what the query wrote. Started without ``available_now``,
the same queries run every 5 seconds until stopped, and resume from their
checkpoint after a stop without losing or repeating input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import run_dir
from kestrel.sources.streams import line_stream
from kestrel.sources.tables import read_table, stream_table
from kestrel.streaming import lines as line_jobs
from kestrel.streaming.reports import report_table, start_annual_sales, start_hourly_traffic


def stream_line_ingest(spark: SparkSession, tables_dir: str, source: str = "table") -> DataFrame:
    """Ingest ``word_lines`` as a stream into a Parquet table; return the stored rows."""
    out = run_dir(spark, "stream_line_ingest")
    stream = line_stream(spark, source, path=tables_dir)
    line_jobs.start_line_ingest(stream, f"{out}/lines", f"{out}/checkpoint", available_now=True)
    return spark.read.schema(stream.schema).parquet(f"{out}/lines")


def stream_custom_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the ``value`` column of ``word_lines`` through the retrying ``linefeed`` source."""
    out = run_dir(spark, "stream_custom_source")
    stream = line_stream(
        spark,
        "linefeed",
        path=tables_dir,
        file_glob="word_lines.parquet",
        options={"format": "parquet", "column": "value"},
    )
    line_jobs.start_line_ingest(stream, f"{out}/lines", f"{out}/checkpoint", available_now=True)
    return spark.read.schema(stream.schema).parquet(f"{out}/lines")


def stream_word_count_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per 5-second interval of ``received_at``; nothing carried between intervals."""
    out = run_dir(spark, "stream_word_count_per_batch")
    stream = line_stream(spark, "table", path=tables_dir)
    line_jobs.start_word_count_per_interval(stream, f"{out}/counts", f"{out}/checkpoint", available_now=True)
    return line_jobs.word_counts_per_interval(spark, f"{out}/counts")


def stream_word_count_running(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative word counts over the stream."""
    out = run_dir(spark, "stream_word_count_running")
    stream = line_stream(spark, "table", path=tables_dir)
    line_jobs.start_running_word_count(stream, f"{out}/counts", f"{out}/checkpoint", available_now=True)
    return line_jobs.running_word_counts(spark, f"{out}/counts")


def stream_batch_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print the top ten words of each micro-batch; return the printed rows per batch."""
    out = run_dir(spark, "stream_batch_preview")
    stream = line_stream(spark, "table", path=tables_dir)
    line_jobs.start_batch_preview(stream, f"{out}/preview", f"{out}/checkpoint", available_now=True)
    return spark.read.parquet(f"{out}/preview").select("batch_id", "rank", "word", "word_count")


def cdn_hourly_traffic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly traffic kept current as ``cdn_log`` lines arrive; rejected lines quarantined per batch."""
    out = run_dir(spark, "cdn_hourly_traffic_stream")
    start_hourly_traffic(
        stream_table(spark, tables_dir, "cdn_log"),
        f"{out}/checkpoint",
        report_dir=f"{out}/report",
        partials_dir=f"{out}/partials",
        quarantine_dir=f"{out}/quarantine",
        available_now=True,
    )
    return report_table(spark, f"{out}/report", "hour int, total_bytes bigint, requests bigint")


def annual_sales_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly sales report kept current while ``stock_details`` arrives as a stream."""
    out = run_dir(spark, "annual_sales_stream")
    start_annual_sales(
        stream_table(spark, tables_dir, "stock_details"),
        read_table(spark, tables_dir, "stock_orders"),
        read_table(spark, tables_dir, "stock_dates"),
        f"{out}/checkpoint",
        report_dir=f"{out}/report",
        available_now=True,
    )
    report = report_table(spark, f"{out}/report", "theyear int, order_count bigint, total_amount double")
    return report.orderBy(F.col("theyear"))


# Reference SQL: an ingest keeps every input row, repeats included, values unchanged.
STREAM_LINE_INGEST_SQL = "SELECT line_id, received_at, value FROM word_lines"

# The custom line source delivers each text line once per occurrence, unchanged.
STREAM_CUSTOM_SOURCE_SQL = "SELECT value FROM word_lines"
