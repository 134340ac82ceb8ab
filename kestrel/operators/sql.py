"""The SQL surface: named views and SQL text over them."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Name each table for SQL as a session temporary view, replacing any earlier view of that name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_query(spark: SparkSession, text: str, args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run SQL over the registered views; ``args`` binds named ``:parameters``."""
    return spark.sql(text, args=dict(args) if args else None)
