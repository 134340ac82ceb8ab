"""Headerless comma-separated text files read into typed tables, with a quarantine.

Lines are split at every comma (no quoting, no header). Fields after the last
declared one are ignored; a line with fewer fields is rejected. Numeric fields
must parse completely, optionally after trimming spaces, or the line is
rejected with a reason naming the first bad field.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.rows import rows_where

# Whole-field patterns for numeric text.
INT_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\z"


@dataclass(frozen=True)
class Field:
    """One declared field: its name, type ('string', 'int' or 'double') and whether spaces are trimmed first."""

    name: str
    kind: str = "string"
    trim: bool = False


# Order header file: ordernumber,locationid,dateid
ORDER_HEADER_FIELDS = (Field("ordernumber"), Field("locationid"), Field("dateid"))

# Order line file: ordernumber,rownum,itemid,number,price,amount
ORDER_LINE_FIELDS = (
    Field("ordernumber"),
    Field("rownum", "int"),
    Field("itemid"),
    Field("number", "int", trim=True),
    Field("price", "double", trim=True),
    Field("amount", "double", trim=True),
)

# Calendar file: dateid then nine integer fields.
CALENDAR_FIELDS = (Field("dateid"),) + tuple(
    Field(name, "int")
    for name in ("years", "theyear", "month", "day", "weekday", "week", "quarter", "period", "halfmonth")
)


def _typed(text: Column, field: Field) -> tuple[Column, Column]:
    """(value, ok) for one field's text."""
    if field.kind == "string":
        return text, F.lit(True)
    source = F.trim(text) if field.trim else text
    if field.kind == "int":
        value = F.when(source.rlike(INT_PATTERN), source.try_cast("int"))
    elif field.kind == "double":
        value = F.when(source.rlike(DECIMAL_PATTERN), source.try_cast("double"))
    else:
        raise ValueError(f"unknown field type {field.kind!r}")
    return value, value.isNotNull()


def parse_delimited(lines: DataFrame, fields: tuple[Field, ...], value_col: str = "value") -> DataFrame:
    """Classify text lines against ``fields``.

    Returns the typed fields (null on rejected lines), ``valid``, ``reason`` and
    ``raw`` (the line text, kept for rejected lines only).
    """
    parts = F.split(F.col(value_col), ",", -1)
    staged = lines.select(F.col(value_col).alias("_raw"), parts.alias("_p"))
    typed = [_typed(F.get(F.col("_p"), i), f) for i, f in enumerate(fields)]
    reason = F.when(F.size("_p") < len(fields), F.lit(f"fewer than {len(fields)} fields"))
    for f, (_, ok) in zip(fields, typed):
        reason = reason.when(~ok, F.lit(f"bad {f.name}"))
    checked = staged.select("_raw", *[v.alias(f.name) for f, (v, _) in zip(fields, typed)], reason.alias("reason"))
    valid = F.col("reason").isNull()
    return checked.select(
        *[F.when(valid, F.col(f.name)).alias(f.name) for f in fields],
        valid.alias("valid"),
        "reason",
        F.when(~valid, F.col("_raw")).alias("raw"),
    )


def accepted_rows(classified: DataFrame, fields: tuple[Field, ...]) -> DataFrame:
    """The typed rows of accepted lines (selected so that each line is split once)."""
    return rows_where(classified, F.col("valid"), [f.name for f in fields])


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines with their raw text and reason."""
    rejected = rows_where(classified, ~F.col("valid"), ["raw", "reason"])
    return rejected.select(F.col("raw").alias("value"), "reason")


def delimited_scan(spark: SparkSession, path: str, fields: tuple[Field, ...]) -> DataFrame:
    """Read headerless comma-separated files under ``path`` and classify each line."""
    return parse_delimited(spark.read.text(path), fields)
