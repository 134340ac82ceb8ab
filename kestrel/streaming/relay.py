"""The topic-to-topic relay and its offset audit, as one restartable Structured Streaming query.

Each source record (partition, offset) is relayed once as 'key:<key> value:<value>'.
The query checkpoint holds the source positions; Spark writes a batch's commit
only after ``foreachBatch`` returns, that is after the target accepted the
batch, and a restart resumes after the last committed batch. Partitions that
appear later are picked up by the source (Kafka discovers them; an archive
folder simply receives their files).

Delivery: with the archive (Parquet folder) target, every batch replaces its
own ``batch_id`` folder, so a replayed batch leaves exactly one copy. A Kafka
target cannot retract records, so a batch replayed after a crash can be
published twice there (at-least-once), as with any Kafka producer.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions.messages import relay_message, utf8_text
from kestrel.operators.topics import distinct_records
from kestrel.sources.tables import RELAY_BATCHES_SCHEMA
from kestrel.streaming.common import BATCH_INTERVAL, finish, read_written, with_trigger, write_batch
from kestrel.streaming.positions import GroupPositions

SINKS = ("archive", "kafka")


def relay_records(records: DataFrame, *, keyed: bool = False, dedupe: bool = True) -> DataFrame:
    """``topic, partition, offset[, key], value`` where value is the relay message of each distinct record."""
    source = distinct_records(records) if dedupe else records
    key, value = utf8_text(F.col("key")), utf8_text(F.col("value"))
    return source.select("topic", "partition", "offset", *([key.alias("key")] if keyed else []), relay_message(key, value).alias("value"))


def _previous_ends(spark: SparkSession, audit_dir: str, batch_id: int) -> DataFrame | None:
    """Per partition, the offsets between which the ranges recorded before ``batch_id`` lie.

    Each batch keeps the full map in ``_positions/batch_id=<id>`` (one row per
    partition ever read), so a batch reads only its predecessor's map; the whole
    audit is scanned only when that map is missing.
    """
    ends = "topic string, partition int, from_offset bigint, until_offset bigint"
    before = read_written(spark, f"{audit_dir}/_positions/batch_id={batch_id - 1}", ends)
    if before is None:
        before = read_written(spark, audit_dir, f"{ends}, batch_id bigint")
        if before is None:
            return None
        before = before.filter(F.col("batch_id") < F.lit(batch_id))
    return before.groupBy("topic", "partition").agg(F.min("from_offset").alias("_first"), F.max("until_offset").alias("_end"))


def write_offset_audit(batch: DataFrame, audit_dir: str, batch_id: int, relayed_at: datetime | None = None) -> None:
    """Record the offsets that this batch (topic, partition, offset) read of each partition, replacing a replayed batch's rows.

    A partition's range starts where its previous batch's range ended, so ranges
    meet without holes even across offset gaps, and never overlap. Late records
    within the ranges so far are counted in ``records`` and move no range. Late
    records from below them all get a range of their own, which ends where the
    others begin; only then has a partition two rows. Partitions the batch did not
    read get none. The per-partition map of ends is kept beside the audit
    (``_positions``, ignored by readers of the audit), so the work per batch does
    not grow with the number of earlier batches.
    """
    spark = batch.sparkSession
    previous = _previous_ends(spark, audit_dir, batch_id)
    if previous is None:
        previous = spark.createDataFrame([], "topic string, partition int, _first bigint, _end bigint")
    offset, key = F.col("offset"), ["topic", "partition"]
    placed = batch.join(previous, key, "left").withColumn("_below", F.coalesce(offset < F.col("_first"), F.lit(False)))
    ranges = placed.groupBy(*key, "_below", "_first", "_end").agg(F.min("offset").alias("_min"), F.max("offset").alias("_max"), F.count("*").alias("records"))
    ranges = ranges.select(
        *key,
        F.when(F.col("_below"), F.col("_min")).otherwise(F.coalesce("_end", "_min")).alias("from_offset"),
        F.when(F.col("_below"), F.col("_first")).otherwise(F.greatest("_end", F.col("_max") + 1)).alias("until_offset"),
        "records",
        F.lit(relayed_at or datetime.now(timezone.utc)).alias("relayed_at"),
    )
    # A row or two per partition read in this batch, so keeping them for two writes is cheap.
    ranges = ranges.persist()
    try:
        write_batch(ranges.coalesce(1), audit_dir, batch_id)
        known = previous.select(*key, F.col("_first").alias("from_offset"), F.col("_end").alias("until_offset"))
        ends = ranges.select(known.columns).union(known).groupBy(*key).agg(F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset"))
        write_batch(ends.coalesce(1), f"{audit_dir}/_positions", batch_id)
    finally:
        ranges.unpersist()


def offset_audit(spark: SparkSession, audit_dir: str) -> DataFrame:
    """The audit table: ``batch_id, partition, from_offset, until_offset, records``."""
    return spark.read.parquet(audit_dir).select("batch_id", "partition", "from_offset", "until_offset", "records")


def relay_batches(spark: SparkSession, audit_dir: str) -> DataFrame:
    """The audit as a table of batches: ``batch_id, topic, partition, from_offset, until_offset, relayed_at``."""
    written = read_written(spark, audit_dir, RELAY_BATCHES_SCHEMA)
    return spark.createDataFrame([], RELAY_BATCHES_SCHEMA) if written is None else written.select(*RELAY_BATCHES_SCHEMA.names)


def offset_audit_summary(spark: SparkSession, audit_dir: str) -> DataFrame:
    """One row per partition over all batches: first offset, end offset and records read."""
    return offset_audit(spark, audit_dir).groupBy("partition").agg(
        F.min("from_offset").alias("from_offset"),
        F.max("until_offset").alias("until_offset"),
        F.sum("records").cast("bigint").alias("records"),
    )


def start_relay(
    records: DataFrame,
    checkpoint: str,
    *,
    target_topic: str,
    sink: str = "kafka",
    brokers: str | None = None,
    target_dir: str | None = None,
    keyed: bool = False,
    dedupe: bool = True,
    audit_dir: str | None = None,
    positions: GroupPositions | None = None,
    available_now: bool = False,
    interval: str = BATCH_INTERVAL,
) -> StreamingQuery:
    """Relay a stream of topic records to ``target_topic``.

    ``sink='kafka'`` publishes to ``brokers``; ``sink='archive'`` writes the
    target topic as Parquet under ``target_dir/target_topic``, a folder for this
    ``checkpoint`` alone, since batches replace folders by number. ``keyed`` sends
    the source key with each record (otherwise no key). ``dedupe`` drops repeated
    deliveries of a record (needed for archives; a Kafka source never repeats an
    offset). ``audit_dir`` also records per-batch offset ranges and relay times.
    ``positions`` saves how far its group has read, once the target accepted a batch.
    """
    if sink not in SINKS:
        raise ValueError(f"unknown sink {sink!r}; choose one of {SINKS}")
    relayed = relay_records(records, keyed=keyed, dedupe=dedupe)
    out_columns = ["key", "value"] if keyed else ["value"]
    target_path = f"{target_dir}/{target_topic}" if sink == "archive" else None

    # The batch is read again only when something is recorded about it.
    recorded = audit_dir is not None or positions is not None

    def publish(batch: DataFrame, batch_id: int) -> None:
        if recorded:
            batch = batch.persist()
        try:
            out = batch.select(*out_columns)
            if sink == "kafka":
                (
                    out.write.format("kafka")
                    .option("kafka.bootstrap.servers", brokers)
                    .option("topic", target_topic)
                    .save()
                )
            else:
                write_batch(out, target_path, batch_id)
            read = batch.select("topic", "partition", "offset")
            if audit_dir:
                write_offset_audit(read, audit_dir, batch_id, datetime.now(timezone.utc))
            if positions:
                positions.save_batch(read, batch_id)
        finally:
            if recorded:
                batch.unpersist()

    writer = relayed.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return finish(with_trigger(writer, available_now, interval).start(), available_now)


def archived_topic(spark: SparkSession, target_dir: str, target_topic: str, keyed: bool = False) -> DataFrame:
    """The records an archive-sink relay has published to ``target_topic``."""
    columns = ["key", "value"] if keyed else ["value"]
    schema = "key string, value string" if keyed else "value string"
    written = read_written(spark, f"{target_dir}/{target_topic}", schema)
    return spark.createDataFrame([], schema) if written is None else written.select(*columns)
