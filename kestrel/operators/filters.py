"""Row filters shared by the reports; each is a predicate Catalyst can push toward the scan."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_threshold(table: DataFrame, column: str, bound: Any) -> DataFrame:
    """Rows whose ``column`` is greater than ``bound``; a null value drops out."""
    return table.filter(F.col(column) > F.lit(bound))


def filter_suffix(table: DataFrame, column: str, suffix: str) -> DataFrame:
    """Rows whose ``column`` ends with ``suffix`` (case-sensitive, exact text)."""
    return table.filter(F.col(column).endswith(suffix))
