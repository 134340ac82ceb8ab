"""Saved positions of consumer groups: the next offset that each group reads of each partition.

Positions are a table of saves. A relay saves after its target accepted a batch; the position of a partition is
the largest one saved, so a save that is repeated after a failure changes nothing and no position moves back.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.topics import start_offsets
from kestrel.streaming.common import read_written

_SAVED = "group_id string, topic string, partition int, offset bigint, saved_at timestamp, relayed bigint"


@dataclass(frozen=True)
class GroupPositions:
    """The positions of ``group`` in the table at ``folder``, as saved by the query with ``checkpoint``."""

    folder: str
    group: str
    checkpoint: str

    @property
    def run(self) -> str:
        """Marks this query's saves; a restarted query has the same mark."""
        return "run-" + hashlib.sha256(self.checkpoint.encode()).hexdigest()[:16]

    def save(self, read: DataFrame, name: str) -> None:
        """Save ``read`` (topic, partition, offset, relayed), replacing what was saved under ``name`` before."""
        rows = read.select(
            F.lit(self.group).alias("group_id"),
            "topic",
            "partition",
            "offset",
            F.lit(datetime.now(timezone.utc)).alias("saved_at"),
            F.col("relayed").cast("bigint").alias("relayed"),
        )
        rows.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/save={self.run}-{name}")

    def save_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Save the positions behind the records of ``batch`` (topic, partition, offset), each record once."""
        read = batch.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("offset"), F.count("*").alias("relayed"))
        self.save(read, str(int(batch_id)))

    def open(self, records: DataFrame, topic: str) -> dict[int, int]:
        """The offset from which this query reads each partition of ``topic``; fixed when the query first opens.

        ``records`` are those available now; see ``start_offsets``. The result is saved as well, so a group that had
        no positions yet goes on from here, and gets what arrives between two runs.
        """
        spark = records.sparkSession
        name = "start"
        path = f"{self.folder}/save={self.run}-{name}"
        opened = read_written(spark, path, _SAVED)
        if opened is None or opened.isEmpty():
            starts = start_offsets(records, saved_positions(spark, self.folder), topic, self.group)
            self.save(starts.select(F.lit(topic).alias("topic"), "partition", F.col("start_offset").alias("offset"), F.lit(0).alias("relayed")), name)
            opened = spark.read.schema(_SAVED).parquet(path)
        # One row per partition of one topic.
        return {r.partition: r.offset for r in opened.select("partition", "offset").collect()}


def import_positions(positions: DataFrame, folder: str) -> None:
    """Start a table of positions at ``folder`` with those of another (group_id, topic, partition, offset, saved_at)."""
    positions.withColumn("relayed", F.lit(0).cast("bigint")).write.parquet(f"{folder}/save=imported")


def saved_positions(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """``group_id, topic, partition, offset, saved_at, relayed``: the current position of each group and partition.

    ``relayed`` counts the records that were relayed, only those of one ``run`` if it is given.
    """
    saves = read_written(spark, folder, f"{_SAVED}, save string")
    if saves is None:
        return spark.createDataFrame([], _SAVED)
    counted = F.col("relayed") if run is None else F.when(F.startswith(F.col("save"), F.lit(run)), F.col("relayed")).otherwise(0)
    return saves.groupBy("group_id", "topic", "partition").agg(
        F.max("offset").alias("offset"), F.max("saved_at").alias("saved_at"), F.sum(counted).alias("relayed")
    )
