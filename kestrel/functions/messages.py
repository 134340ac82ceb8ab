"""Expressions for topic records: UTF-8 decoding and the relay's message text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(data: Column) -> Column:
    """Binary decoded as UTF-8, each invalid byte sequence replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(data.cast("string"))


def relay_message(key: Column, value: Column) -> Column:
    """'key:<key> value:<value>'; a null key is written as 'null'."""
    return F.format_string("key:%s value:%s", key, value)
