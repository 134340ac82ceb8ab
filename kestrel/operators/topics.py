"""Operators over topic records (Kafka's columns: topic, partition, offset, timestamp, key, value).

A record is identified by (topic, partition, offset). An archive of delivered
records can hold the same record more than once; those copies are identical.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.messages import relay_message, utf8_text
from kestrel.functions.time import epoch_millis_wall_time, hour_of_day
from kestrel.operators.deliveries import first_deliveries
from kestrel.operators.people import json_integer, json_object
from kestrel.operators.rows import rows_where

RECORD_KEY = ["topic", "partition", "offset"]


def of_topic(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic."""
    return records.filter(F.col("topic") == F.lit(topic))


def distinct_records(records: DataFrame) -> DataFrame:
    """Each record once.

    On a stream the query's state keeps the offsets seen, as intervals. On a table, where
    repeated deliveries of a record are identical rows, whole rows are
    de-duplicated: a hash aggregate on all columns, which avoids the sort that
    keeping the first value per id would need for binary columns.
    """
    if records.isStreaming:
        return first_deliveries(records)
    return records.distinct()


def decode_records(records: DataFrame) -> DataFrame:
    """``partition, offset, timestamp`` unchanged; ``key`` and ``value`` as UTF-8 text (U+FFFD for bad bytes)."""
    return records.select(
        "partition",
        "offset",
        "timestamp",
        utf8_text(F.col("key")).alias("key"),
        utf8_text(F.col("value")).alias("value"),
    )


def format_messages(decoded: DataFrame) -> DataFrame:
    """``partition, offset, message`` with message 'key:<key> value:<value>'."""
    return decoded.select("partition", "offset", relay_message(F.col("key"), F.col("value")).alias("message"))


def partition_extents(records: DataFrame) -> DataFrame:
    """Per partition: the earliest offset present and the end offset (largest plus 1)."""
    return records.groupBy("partition").agg(
        F.min("offset").alias("earliest_offset"), (F.max("offset") + F.lit(1)).alias("end_offset")
    )


def start_offsets(
    records: DataFrame, saved: DataFrame, topic: str, group: str, skip_expired: bool = True
) -> DataFrame:
    """Where a resumed reader of ``topic`` starts in each partition present in ``records``.

    A saved position below the earliest record still held (deleted by retention)
    is raised to that record when ``skip_expired`` is on, and ``expired`` reports
    how many offsets were skipped. A partition without a saved position starts at
    its earliest record. When ``group`` saved nothing for the topic at all, every
    partition starts at its end, as a first run starts at the newest record.
    """
    extents = partition_extents(of_topic(records, topic))
    positions = (
        saved.filter((F.col("group_id") == F.lit(group)) & (F.col("topic") == F.lit(topic)))
        .groupBy("partition")
        .agg(F.max("offset").alias("saved_offset"))
    )
    # Both sides hold one row per partition of one topic.
    both = extents.join(positions, "partition", "full_outer")
    any_saved = F.max(F.col("saved_offset").isNotNull().cast("int")).over(Window.partitionBy()) > 0
    saved_off = F.col("saved_offset")
    earliest = F.col("earliest_offset")
    raised = F.greatest(saved_off, earliest) if skip_expired else saved_off
    start = (
        F.when(~F.col("_any_saved"), F.col("end_offset"))
        .when(saved_off.isNull(), earliest)
        .otherwise(raised)
    )
    expired = F.when(saved_off < earliest, F.col("start_offset") - saved_off).otherwise(F.lit(0))
    return (
        both.withColumn("_any_saved", any_saved)
        .filter(F.col("earliest_offset").isNotNull())
        .withColumn("start_offset", start)
        .select(
            "partition",
            "saved_offset",
            "earliest_offset",
            "end_offset",
            "start_offset",
            expired.cast("bigint").alias("expired"),
        )
    )


def from_start_offsets(records: DataFrame, starts: Mapping[int, int]) -> DataFrame:
    """Records at or after their partition's start offset; partitions without one (they appeared later) from their first.

    The offsets become a plain filter, so a Parquet scan skips what lies before them.
    """
    if not starts:
        return records
    partition, offset = F.col("partition"), F.col("offset")
    known = [(partition == F.lit(int(p))) & (offset >= F.lit(int(o))) for p, o in sorted(starts.items())]
    return records.filter(reduce(lambda a, b: a | b, known, ~partition.isin([int(p) for p in starts])))


def consumer_lag(records: DataFrame, saved: DataFrame, block: int = 10_000) -> DataFrame:
    """For each saved position: the partition's end offset, the lag and the distinct records still to read.

    Records are counted once per ``block`` of offsets, whatever the number of consumer groups. A position adds up the
    blocks after its own; only records of its own block are compared with it one by one. A position without an offset
    has nothing to read.
    """
    place = ["topic", "partition", "block"]
    block_of = lambda offset: F.coalesce(F.floor(F.col(offset) / F.lit(block)), F.lit(0)).alias("block")
    saved_rows = saved.select("group_id", "topic", "partition", F.col("offset").alias("saved_offset"), block_of("offset"))
    offsets = records.select("topic", "partition", "offset", block_of("offset")).distinct()
    counts = offsets.groupBy(*place).agg(F.count("*").alias("records"), F.max("offset").alias("last"))
    # Positions join the running total as places without records, since their own block may be empty.
    places = counts.unionByName(saved_rows.select(*place).distinct(), allowMissingColumns=True)
    partition = Window.partitionBy("topic", "partition")
    later = partition.orderBy(F.desc("block")).rangeBetween(Window.unboundedPreceding, -1)
    totals = (
        places.withColumn("later", F.coalesce(F.sum("records").over(later), F.lit(0)))
        .withColumn("end_offset", F.max("last").over(partition) + F.lit(1))
        .filter(F.col("records").isNull())
        .select(*place, "later", "end_offset")
    )
    within = (
        offsets.join(saved_rows.distinct(), place)
        .filter(F.col("offset") >= F.col("saved_offset"))
        .groupBy("group_id", "topic", "partition", "saved_offset")
        .agg(F.count("*").alias("within"))
    )
    return (
        saved_rows.join(totals, place, "left")
        .join(within, ["group_id", "topic", "partition", "saved_offset"], "left")
        .select(
            "group_id",
            "topic",
            "partition",
            "saved_offset",
            "end_offset",
            (F.col("end_offset") - F.col("saved_offset")).alias("lag"),
            F.coalesce(F.when(F.col("saved_offset").isNotNull(), F.col("later") + F.coalesce("within", F.lit(0))), F.lit(0))
            .cast("bigint")
            .alias("pending_records"),
        )
    )


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Per (topic, partition): rows delivered, distinct records and records delivered more than once."""
    per_record = records.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("copies"))
    return per_record.groupBy("topic", "partition").agg(
        F.sum("copies").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("copies") > 1).alias("repeated_records"),
    )


def messages_per_hour(records: DataFrame, topic: str, zone: str = "UTC") -> DataFrame:
    """Distinct records per hour of day (in ``zone``) of the epoch-millisecond ``ts`` inside each JSON value.

    Records whose value is not a JSON object with an integer ``ts`` count nowhere.
    """
    texts = of_topic(records, topic).select("partition", "offset", utf8_text(F.col("value")).alias("text"))
    millis = json_integer(json_object(F.col("text"), "ts")["ts"])
    # Copies of a record carry the same value, so de-duplicating the small
    # (partition, offset, millis) rows counts each record once without
    # shuffling message bodies.
    parsed = texts.select("partition", "offset", millis.alias("millis"))
    stamped = rows_where(parsed, F.col("millis").isNotNull(), ["partition", "offset", "millis"]).distinct()
    return stamped.groupBy(hour_of_day(epoch_millis_wall_time(F.col("millis"), zone)).alias("hour")).agg(
        F.count(F.lit(1)).alias("messages")
    )


def offset_ranges(records: DataFrame) -> DataFrame:
    """Per partition: smallest offset, largest plus 1, and distinct offsets read."""
    return records.groupBy("partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + F.lit(1)).alias("until_offset"),
        F.countDistinct("offset").alias("records"),
    )


def relay_lag_per_batch(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch of a relay: its records and how long after their own time they were relayed, in seconds.

    ``batches`` names the offsets [from_offset, until_offset) that each batch read of a partition and when it relayed
    them. Ranges may overlap; a record counts in each. Repeated rows of either table count once. Both sides meet in
    blocks of offsets about as long as a usual range, so no partition's history is joined as a whole.
    """
    ranges = batches.select("batch_id", "topic", "partition", "from_offset", "until_offset", "relayed_at").distinct()
    length = F.col("until_offset") - F.col("from_offset")
    usual = ranges.agg(F.ceil(F.avg(F.when(length > 0, length)))).first()[0] or 1
    block = lambda offset: F.floor(offset / F.lit(int(usual)))
    spread = ranges.filter(length > 0).withColumn("_block", F.explode(F.sequence(block(F.col("from_offset")), block(F.col("until_offset") - 1))))
    stamped = records.select("topic", "partition", "offset", "timestamp").distinct().withColumn("_block", block(F.col("offset")))
    delay = F.unix_micros("relayed_at") - F.unix_micros("timestamp")
    relayed = (
        stamped.join(spread, ["topic", "partition", "_block"])
        .filter((F.col("offset") >= F.col("from_offset")) & (F.col("offset") < F.col("until_offset")))
        .groupBy("batch_id")
        .agg(F.count("*").alias("records"), F.sum(delay).alias("_sum"), F.max(delay).alias("_max"))
    )
    return ranges.select("batch_id").distinct().join(relayed, "batch_id", "left").select(
        "batch_id",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        (F.col("_sum") / F.col("records") / F.lit(1e6)).alias("avg_delay_s"),
        (F.col("_max") / F.lit(1e6)).alias("max_delay_s"),
    )
