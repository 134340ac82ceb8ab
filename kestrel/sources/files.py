"""Batch file readers and writers: text lines and JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CORRUPT_COLUMN = "_corrupt_record"


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path`` (column ``value``)."""
    return spark.read.text(path)


def json_scan(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Rows of JSON-lines files; a missing field is null.

    Without ``schema`` Spark infers one in a distributed pass over the files.
    With a declared schema, lines that do not parse keep their raw text in
    ``_corrupt_record`` so they can be set aside with ``json_rejects``.
    """
    reader = spark.read.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
    if schema is None:
        return reader.json(path)
    declared = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if CORRUPT_COLUMN not in declared.fieldNames():
        declared = StructType(declared.fields + [StructType.fromDDL(f"{CORRUPT_COLUMN} string").fields[0]])
    return reader.schema(declared).json(path)


def json_rows(scanned: DataFrame) -> DataFrame:
    """The well-formed rows of ``json_scan``, without the corrupt-record column."""
    if CORRUPT_COLUMN not in scanned.columns:
        return scanned
    return scanned.filter(F.col(CORRUPT_COLUMN).isNull()).drop(CORRUPT_COLUMN)


def json_rejects(scanned: DataFrame) -> DataFrame:
    """Lines ``json_scan`` could not parse: their raw text as ``value``, then whatever fields were read.

    The parsed fields stay in the result because Spark does not scan JSON files
    for the corrupt-record column alone.
    """
    fields = [c for c in scanned.columns if c != CORRUPT_COLUMN]
    return scanned.filter(F.col(CORRUPT_COLUMN).isNotNull()).select(F.col(CORRUPT_COLUMN).alias("value"), *fields)


def json_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as JSON lines under ``path``; null fields are left out of each object."""
    df.write.mode(mode).json(path)
