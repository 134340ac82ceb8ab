"""Looking at results: a bounded, ordered preview and a schema report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def preview(df: DataFrame, order_by: Sequence[str | Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a stable order (ascending, nulls last, for plain column names).

    Spark plans an ordered limit as a bounded top-k per task, so only ``n`` rows
    per task reach the final merge; ``show`` on the result prints them.
    """
    keys = [F.asc_nulls_last(k) if isinstance(k, str) else k for k in order_by]
    return df.orderBy(*keys).limit(n)


def describe_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Column name, type and nullability of a DataFrame's schema (driver metadata only)."""
    rows = [(f.name, f.dataType.simpleString(), f.nullable) for f in df.schema.fields]
    return spark.createDataFrame(rows, "name string, type string, nullable boolean")
