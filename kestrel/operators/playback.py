"""Playback errors that players report, beside the requests that the same clients made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.messages import utf8_text
from kestrel.functions.time import wall_seconds
from kestrel.operators.people import json_object, json_string
from kestrel.operators.rows import rows_where

_CLIENT_PREFIX = "user-"


def playback_errors(records: DataFrame) -> DataFrame:
    """``partition, offset, timestamp, ip`` of each record whose value is a JSON object with ``ev`` 'error'.

    The key names the client as 'user-<ip>'; records with another key or none are left out.
    """
    key = utf8_text(F.col("key"))
    event = json_string(json_object(utf8_text(F.col("value")), "ev")["ev"])
    columns = ["partition", "offset", "timestamp", "ip"]
    parsed = records.select(*columns[:3], F.substr(key, F.lit(len(_CLIENT_PREFIX) + 1)).alias("ip"), (key.startswith(_CLIENT_PREFIX) & (event == "error")).alias("_error"))
    # Copies of a record are equal, and few of its columns are left to compare.
    return rows_where(parsed, F.col("_error"), columns).distinct()


def errors_with_requests(errors: DataFrame, log: DataFrame, minutes: int = 10, log_offset_hours: int = 8) -> DataFrame:
    """``errors`` with the requests that their client made in the ``minutes`` up to them, and how many of those failed.

    ``log`` needs ip, ts (wall-clock time, ``log_offset_hours`` ahead of UTC) and http_status. Requests are counted per
    client and second, and errors with equal bounds are looked up once. Both meet in blocks of ``minutes``, so two sides
    of a busy client meet a few hundred rows at a time. Both ends of the interval count.
    """
    length = minutes * 60
    second = wall_seconds(F.col("ts")) - log_offset_hours * 3600
    requests = log.groupBy("ip", second.alias("_second")).agg(
        F.count("*").alias("requests"), F.count_if(F.col("http_status").between(400, 599)).alias("failed_requests")
    )
    requests = requests.withColumn("_block", F.floor(F.col("_second") / length))
    micros = F.unix_micros("timestamp")
    # Log times are whole seconds: the first and the last one inside the interval.
    bounded = errors.withColumns({"_first": -F.floor(-micros / 1_000_000) - length, "_last": F.floor(micros / 1_000_000)})
    bounds = ["ip", "_first", "_last"]
    blocks = F.sequence(F.floor(F.col("_first") / length), F.floor(F.col("_last") / length))
    counted = (
        bounded.select(*bounds).distinct()
        .withColumn("_block", F.explode(blocks))
        .join(requests, ["ip", "_block"])
        .filter(F.col("_second").between(F.col("_first"), F.col("_last")))
        .groupBy(*bounds)
        .agg(F.sum("requests").alias("requests"), F.sum("failed_requests").alias("failed_requests"))
    )
    found = bounded.join(counted, bounds, "left").drop("_first", "_last")
    return found.select(*errors.columns, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("requests", "failed_requests")])
