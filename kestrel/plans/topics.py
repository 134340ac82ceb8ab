"""Topic jobs over a folder holding ``topic_messages`` (archived records) and ``consumer_offsets``.

Batch audits read the archive directly. Relay jobs read it as a stream, the
same way they would read a live topic, and publish to a target topic kept as
Parquet under the run folder. The ``*_SQL`` constants state in portable SQL
what the batch audits return; they serve as independent checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import topics
from kestrel.session import run_dir
from kestrel.sources.streams import topic_stream
from kestrel.sources.tables import read_table
from kestrel.streaming.common import read_written, start_table_sink
from kestrel.streaming.positions import GroupPositions, import_positions, saved_positions
from kestrel.streaming.relay import archived_topic, offset_audit_summary, start_relay

SOURCE_TOPIC = "edge-events"
TARGET_TOPIC = "edge-events-relayed"
RELAY_GROUP = "relay-main"


def _archive_stream(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    return topic_stream(spark, topic, "archive", archive_dir=tables_dir)


def topic_message_decode(spark: SparkSession, tables_dir: str, topic: str = SOURCE_TOPIC) -> DataFrame:
    """Stream the topic from its earliest record into a table of decoded records, each once."""
    out = run_dir(spark, "topic_message_decode")
    records = topics.decode_records(topics.distinct_records(_archive_stream(spark, tables_dir, topic)))
    start_table_sink(records, f"{out}/records", f"{out}/checkpoint", available_now=True)
    return spark.read.parquet(f"{out}/records")


def topic_message_format(spark: SparkSession, tables_dir: str, topic: str = SOURCE_TOPIC) -> DataFrame:
    """Each distinct record of the topic as 'key:<key> value:<value>'."""
    records = topics.of_topic(read_table(spark, tables_dir, "topic_messages"), topic)
    return topics.format_messages(topics.decode_records(topics.distinct_records(records)))


def _relay(spark: SparkSession, tables_dir: str, keyed: bool, label: str, audit: bool = False) -> tuple[str, bool]:
    out = run_dir(spark, label)
    start_relay(
        _archive_stream(spark, tables_dir, SOURCE_TOPIC),
        f"{out}/checkpoint",
        target_topic=TARGET_TOPIC,
        sink="archive",
        target_dir=f"{out}/topics",
        keyed=keyed,
        audit_dir=f"{out}/audit" if audit else None,
        available_now=True,
    )
    return out, keyed


def topic_relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the relay over everything in the source topic; return the target topic's records."""
    out, keyed = _relay(spark, tables_dir, False, "topic_relay")
    return archived_topic(spark, f"{out}/topics", TARGET_TOPIC, keyed)


def topic_relay_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The relay that keeps each record's source key on the target record."""
    out, keyed = _relay(spark, tables_dir, True, "topic_relay_keyed")
    return archived_topic(spark, f"{out}/topics", TARGET_TOPIC, keyed)


def topic_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the relay with its offset audit; return the audit summed per partition."""
    out, _ = _relay(spark, tables_dir, False, "topic_offset_ranges", audit=True)
    return offset_audit_summary(spark, f"{out}/audit")


def topic_start_offsets(
    spark: SparkSession, tables_dir: str, topic: str = SOURCE_TOPIC, group: str = RELAY_GROUP, skip_expired: bool = True
) -> DataFrame:
    """Per partition: saved, earliest and end offsets and where a resumed relay starts."""
    return topics.start_offsets(
        read_table(spark, tables_dir, "topic_messages"),
        read_table(spark, tables_dir, "consumer_offsets"),
        topic,
        group,
        skip_expired,
    )


def _open_at_saved(spark: SparkSession, tables_dir: str, positions: GroupPositions, topic: str) -> DataFrame:
    """The topic as a stream from the group's saved positions on."""
    starts = positions.open(read_table(spark, tables_dir, "topic_messages"), topic)
    return topic_stream(spark, topic, "archive", archive_dir=tables_dir, starting_offsets=starts)


def topic_relay_from_saved(
    spark: SparkSession, tables_dir: str, topic: str = SOURCE_TOPIC, group: str = RELAY_GROUP, out_dir: str | None = None
) -> DataFrame:
    """Relay the topic from the group's saved positions (expired ones raised to the earliest record).

    The stream opens at the saved positions; the forwarded records are returned with their partition and offset.
    A second run on the same ``out_dir`` resumes the first.
    """
    out = out_dir or run_dir(spark, "topic_relay_from_saved")
    positions = GroupPositions(f"{out}/positions", group, f"{out}/checkpoint")
    if read_written(spark, positions.folder, "offset bigint") is None:
        import_positions(read_table(spark, tables_dir, "consumer_offsets"), positions.folder)
    records = _open_at_saved(spark, tables_dir, positions, topic)
    forwarded = topics.format_messages(topics.decode_records(topics.distinct_records(records)))
    start_table_sink(forwarded, f"{out}/forwarded", f"{out}/checkpoint", available_now=True)
    return spark.read.schema(forwarded.schema).parquet(f"{out}/forwarded")


def topic_relay_save_positions(
    spark: SparkSession,
    tables_dir: str,
    topic: str = SOURCE_TOPIC,
    group: str = RELAY_GROUP,
    positions_dir: str | None = None,
) -> DataFrame:
    """Relay what waits behind the group's saved positions, and return all positions as saved afterwards.

    The positions are kept at ``positions_dir``, which starts as a copy of ``consumer_offsets``; a later run on it,
    with a new stream of its own, goes on where this one ended.
    """
    out = run_dir(spark, "topic_relay_save_positions")
    positions = GroupPositions(positions_dir or f"{out}/positions", group, f"{out}/checkpoint")
    if read_written(spark, positions.folder, "offset bigint") is None:
        import_positions(read_table(spark, tables_dir, "consumer_offsets"), positions.folder)
    start_relay(
        _open_at_saved(spark, tables_dir, positions, topic),
        positions.checkpoint,
        target_topic=TARGET_TOPIC,
        sink="archive",
        target_dir=f"{out}/topics",
        positions=positions,
        available_now=True,
    )
    return saved_positions(spark, positions.folder, positions.run)


def topic_relay_lag_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and end-to-end delay of each batch that an earlier relay recorded in ``relay_batches``."""
    return topics.relay_lag_per_batch(read_table(spark, tables_dir, "topic_messages"), read_table(spark, tables_dir, "relay_batches"))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each saved consumer position trails the end of its partition."""
    return topics.consumer_lag(
        read_table(spark, tables_dir, "topic_messages"), read_table(spark, tables_dir, "consumer_offsets")
    )


def topic_duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: deliveries, distinct records and records delivered more than once."""
    return topics.duplicate_deliveries(read_table(spark, tables_dir, "topic_messages"))


def topic_messages_per_hour(
    spark: SparkSession, tables_dir: str, topic: str = SOURCE_TOPIC, zone: str = "UTC"
) -> DataFrame:
    """Distinct records per hour of day of the epoch-millisecond time inside each message."""
    return topics.messages_per_hour(read_table(spark, tables_dir, "topic_messages"), topic, zone)


# ---------------------------------------------------------------------------
# Reference SQL.

TOPIC_START_OFFSETS_SQL = """
WITH extents AS (
    SELECT "partition", MIN("offset") AS earliest_offset, MAX("offset") + 1 AS end_offset
    FROM topic_messages WHERE topic = 'edge-events' GROUP BY "partition"
),
saved AS (
    SELECT "partition", MAX("offset") AS saved_offset
    FROM consumer_offsets WHERE group_id = 'relay-main' AND topic = 'edge-events' GROUP BY "partition"
),
any_saved AS (SELECT COUNT(*) > 0 AS yes FROM saved),
started AS (
    SELECT e."partition", s.saved_offset, e.earliest_offset, e.end_offset,
           CASE WHEN NOT (SELECT yes FROM any_saved) THEN e.end_offset
                WHEN s.saved_offset IS NULL THEN e.earliest_offset
                ELSE GREATEST(s.saved_offset, e.earliest_offset) END AS start_offset
    FROM extents e LEFT JOIN saved s ON e."partition" = s."partition"
)
SELECT "partition", saved_offset, earliest_offset, end_offset, start_offset,
       CASE WHEN saved_offset < earliest_offset THEN start_offset - saved_offset ELSE 0 END AS expired
FROM started
"""

CONSUMER_LAG_SQL = """
WITH ends AS (
    SELECT topic, "partition", MAX("offset") + 1 AS end_offset FROM topic_messages GROUP BY topic, "partition"
)
SELECT c.group_id, c.topic, c."partition", c."offset" AS saved_offset, e.end_offset,
       e.end_offset - c."offset" AS lag,
       (SELECT COUNT(DISTINCT m."offset") FROM topic_messages m
        WHERE m.topic = c.topic AND m."partition" = c."partition" AND m."offset" >= c."offset") AS pending_records
FROM consumer_offsets c LEFT JOIN ends e ON e.topic = c.topic AND e."partition" = c."partition"
"""

TOPIC_DUPLICATE_DELIVERIES_SQL = """
WITH per_record AS (
    SELECT topic, "partition", "offset", COUNT(*) AS copies FROM topic_messages GROUP BY topic, "partition", "offset"
)
SELECT topic, "partition", CAST(SUM(copies) AS BIGINT) AS deliveries, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE copies > 1) AS repeated_records
FROM per_record GROUP BY topic, "partition"
"""

TOPIC_OFFSET_RANGES_SQL = """
SELECT "partition", MIN("offset") AS from_offset, MAX("offset") + 1 AS until_offset,
       COUNT(DISTINCT "offset") AS records
FROM topic_messages WHERE topic = 'edge-events' GROUP BY "partition"
"""

# Positions after a relay: each partition's end, unless a larger position was saved before. The time of saving is left out.
SAVED_POSITIONS_SQL = """
WITH ends AS (
    SELECT "partition", MAX("offset") + 1 AS end_offset FROM topic_messages WHERE topic = 'edge-events' GROUP BY "partition"
),
saved AS (SELECT * FROM consumer_offsets WHERE group_id = 'relay-main' AND topic = 'edge-events'),
any_saved AS (SELECT COUNT(*) > 0 AS yes FROM saved)
SELECT 'relay-main' AS group_id, 'edge-events' AS topic, COALESCE(e."partition", s."partition") AS "partition",
       GREATEST(e.end_offset, s."offset") AS "offset",
       (SELECT COUNT(DISTINCT m."offset") FROM topic_messages m
        WHERE (SELECT yes FROM any_saved) AND m.topic = 'edge-events' AND m."partition" = e."partition"
          AND m."offset" >= COALESCE(s."offset", 0)) AS relayed
FROM ends e FULL OUTER JOIN saved s ON e."partition" = s."partition"
UNION ALL
SELECT group_id, topic, "partition", "offset", 0 FROM consumer_offsets
WHERE group_id <> 'relay-main' OR topic <> 'edge-events'
"""

TOPIC_RELAY_LAG_PER_BATCH_SQL = """
WITH batches AS (SELECT DISTINCT * FROM relay_batches),
records AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_messages)
SELECT b.batch_id, COUNT(r."offset") AS records,
       SUM(epoch_us(b.relayed_at) - epoch_us(r."timestamp")) / COUNT(r."offset") / 1e6 AS avg_delay_s,
       MAX(epoch_us(b.relayed_at) - epoch_us(r."timestamp")) / 1e6 AS max_delay_s
FROM batches b LEFT JOIN records r
  ON r.topic = b.topic AND r."partition" = b."partition" AND r."offset" >= b.from_offset AND r."offset" < b.until_offset
GROUP BY b.batch_id
"""
