"""Time buckets as a table operator: hour of day and a '<day>_<hour>' key from a time column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.time import epoch_millis_wall_time, time_buckets


def add_time_buckets(df: DataFrame, column: str, zone: str = "UTC", epoch_millis: bool = False) -> DataFrame:
    """Add ``hour`` (0..23) and ``day_hour`` ('<day of month>_<hour>', unpadded) to ``df``.

    ``column`` is a wall-clock timestamp, or, with ``epoch_millis``, epoch
    milliseconds as a number or as text, which is read in ``zone``. Text that
    is not a whole number gives null buckets.
    """
    if epoch_millis:
        millis = F.col(column).cast("string").try_cast("bigint")
        ts = epoch_millis_wall_time(millis, zone)
    else:
        ts = F.col(column)
    return df.withColumns(time_buckets(ts))
