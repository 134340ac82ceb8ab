"""Declared schemas of the project's input tables and their batch and stream readers.

Inputs are read with these schemas rather than inferred ones, so a job fails at
once on a changed layout and a stream can be started before any file exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from kestrel.session import table_path


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Order headers: one row per line of the header file.
ORDER_HEADER_SCHEMA = _schema(
    ("ordernumber", StringType()), ("locationid", StringType()), ("dateid", StringType())
)

# Order lines: one row per line of the detail file.
ORDER_LINE_SCHEMA = _schema(
    ("ordernumber", StringType()),
    ("rownum", IntegerType()),
    ("itemid", StringType()),
    ("number", IntegerType()),
    ("price", DoubleType()),
    ("amount", DoubleType()),
)

# Calendar: one row per day, keyed by the unpadded ``yyyy-M-d`` text.
CALENDAR_SCHEMA = _schema(
    ("dateid", StringType()),
    ("years", IntegerType()),
    ("theyear", IntegerType()),
    ("month", IntegerType()),
    ("day", IntegerType()),
    ("weekday", IntegerType()),
    ("week", IntegerType()),
    ("quarter", IntegerType()),
    ("period", IntegerType()),
    ("halfmonth", IntegerType()),
)

# Raw CDN access-log lines with the file they came from.
ACCESS_LOG_SCHEMA = _schema(("log_file", StringType()), ("value", StringType()))

# Received text lines.
WORD_LINES_SCHEMA = _schema(
    ("line_id", LongType()), ("received_at", TimestampType()), ("value", StringType())
)

# One JSON document per row.
JSON_LINES_SCHEMA = _schema(("value", StringType()))

# Topic records with the columns a Kafka source produces.
TOPIC_RECORD_SCHEMA = _schema(
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("key", BinaryType()),
    ("value", BinaryType()),
)

# Saved consumer positions: the next offset to read per group, topic and partition.
CONSUMER_OFFSETS_SCHEMA = _schema(
    ("group_id", StringType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("saved_at", TimestampType()),
)

# What a relay read of each partition in each batch, and when it forwarded it.
RELAY_BATCHES_SCHEMA = _schema(
    ("batch_id", LongType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("from_offset", LongType()),
    ("until_offset", LongType()),
    ("relayed_at", TimestampType()),
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "stock_orders": ORDER_HEADER_SCHEMA,
    "stock_details": ORDER_LINE_SCHEMA,
    "stock_dates": CALENDAR_SCHEMA,
    "cdn_log": ACCESS_LOG_SCHEMA,
    "word_lines": WORD_LINES_SCHEMA,
    "people_json": JSON_LINES_SCHEMA,
    "topic_messages": TOPIC_RECORD_SCHEMA,
    "consumer_offsets": CONSUMER_OFFSETS_SCHEMA,
    "relay_batches": RELAY_BATCHES_SCHEMA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch-read table ``name`` of ``tables_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of table ``name`` that land in ``folder``.

    The table is ``<name>.parquet``, one file or a folder of part files. With
    ``file_glob``, all matching files of ``folder`` are read instead, as for a
    landing folder that receives only this table. Spark's file source remembers
    which files it has read in the query checkpoint, so a restarted query picks
    up only files that arrived since.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # Braces make the path a pattern, which matches a single file as well as a folder.
    return reader.parquet(folder if file_glob else f"{folder.rstrip('/')}/{{{name}}}.parquet")
