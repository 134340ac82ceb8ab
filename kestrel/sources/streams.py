"""Streaming readers: text lines and topic records, each from a choice of transport.

Every reader returns a streaming DataFrame; progress (which files or offsets
were read) lives in the checkpoint of the query that consumes it.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kestrel.operators.topics import from_start_offsets, of_topic
from kestrel.sources.tables import stream_table

LINE_SOURCES = ("table", "text", "socket", "linefeed")
TOPIC_TRANSPORTS = ("archive", "kafka")


def line_stream(
    spark: SparkSession,
    source: str = "table",
    *,
    path: str | None = None,
    name: str = "word_lines",
    file_glob: str | None = None,
    host: str | None = None,
    port: int | None = None,
    max_files_per_trigger: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """A stream of text lines from the chosen ``source``.

    - ``table``: Parquet files of table ``name`` landing in folder ``path``
      (columns ``line_id, received_at, value``).
    - ``text``: text files landing in folder ``path``, one row per line (``value``).
    - ``socket``: lines from a TCP server at ``host:port`` (``value``); this
      source cannot replay after a failure, so use it for watching only.
    - ``linefeed``: the retrying custom source of ``kestrel.sources.linefeed``
      over ``path`` (``value``); extra ``options`` are passed to it.
    """
    if source == "table":
        return stream_table(spark, path, name, file_glob=file_glob, max_files_per_trigger=max_files_per_trigger)
    if source == "text":
        reader = spark.readStream
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
        return reader.text(path)
    if source == "socket":
        return spark.readStream.format("socket").option("host", host).option("port", int(port)).load()
    if source == "linefeed":
        from kestrel.sources.linefeed import register_linefeed

        register_linefeed(spark)
        reader = spark.readStream.format("linefeed").option("path", path)
        if file_glob:
            reader = reader.option("pattern", file_glob)
        for key, value in (options or {}).items():
            reader = reader.option(key, value)
        return reader.load()
    raise ValueError(f"unknown line source {source!r}; choose one of {LINE_SOURCES}")


def kafka_starting_offsets(topic: str, offsets: Mapping[int, int]) -> str:
    """Kafka ``startingOffsets`` JSON for explicit per-partition positions."""
    return json.dumps({topic: {str(int(p)): int(o) for p, o in sorted(offsets.items())}})


def topic_stream(
    spark: SparkSession,
    topic: str,
    transport: str = "kafka",
    *,
    brokers: str | None = None,
    starting_offsets: str | Mapping[int, int] = "latest",
    fail_on_data_loss: bool = True,
    archive_dir: str | None = None,
    archive_name: str = "topic_messages",
    archive_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Records of one ``topic`` as a stream of ``topic, partition, offset, timestamp, key, value``.

    ``kafka`` subscribes to the topic on ``brokers``. A first run starts at
    ``starting_offsets`` ('latest' by default, so only new records are relayed,
    or 'earliest', or explicit per-partition offsets); a restarted query resumes
    from its checkpoint instead. The connector discovers partitions added later.
    With ``fail_on_data_loss=False`` a position already deleted by retention is
    skipped to the earliest record still held rather than failing the query.
    ``max_offsets_per_trigger`` bounds how many records one micro-batch takes,
    so a backlog is worked off in batches of known size.

    ``archive`` reads Parquet files of delivered records (same columns) landing
    in ``archive_dir`` from the first file, or only those at or after explicit
    per-partition ``starting_offsets``.
    """
    if transport == "kafka":
        start = starting_offsets
        if not isinstance(start, str):
            start = kafka_starting_offsets(topic, start)
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", brokers)
            .option("subscribe", topic)
            .option("startingOffsets", start)
            .option("failOnDataLoss", str(bool(fail_on_data_loss)).lower())
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
        try:
            stream = reader.load()
        except AnalysisException as error:
            if "kafka" not in str(error).lower():
                raise
            raise RuntimeError(
                "the Kafka source needs the spark-sql-kafka connector on the classpath, e.g. "
                "--packages org.apache.spark:spark-sql-kafka-0-10_2.13:<spark version>"
            ) from error
        return stream.select("topic", "partition", "offset", "timestamp", "key", "value")
    if transport == "archive":
        records = stream_table(
            spark, archive_dir, archive_name, file_glob=archive_glob, max_files_per_trigger=max_files_per_trigger
        )
        records = of_topic(records, topic)
        return records if isinstance(starting_offsets, str) else from_start_offsets(records, starting_offsets)
    raise ValueError(f"unknown transport {transport!r}; choose one of {TOPIC_TRANSPORTS}")
