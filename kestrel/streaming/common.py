"""Shared pieces of the streaming jobs: triggers and idempotent per-batch writes."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Processing-time interval of every streaming job unless told otherwise.
BATCH_INTERVAL = "5 seconds"


def with_trigger(writer: DataStreamWriter, available_now: bool = False, interval: str = BATCH_INTERVAL):
    """Run a batch every ``interval``, or, with ``available_now``, drain what is there and stop."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to ``path/batch_id=<id>``, replacing that batch's earlier rows.

    A batch that is replayed after a failure (same id, same input) overwrites its
    own earlier, possibly partial, output instead of adding to it.
    """
    df.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={int(batch_id)}")


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet rows under ``path``, or None where nothing has been written yet; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def finish(query: StreamingQuery, available_now: bool) -> StreamingQuery:
    """Wait for an ``available_now`` run to drain its input; return a continuous query as it is."""
    if available_now:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise error
    return query


def start_table_sink(
    stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    *,
    available_now: bool = False,
    interval: str = BATCH_INTERVAL,
    partition_by: tuple[str, ...] = (),
) -> StreamingQuery:
    """Append a stream to a Parquet table at ``out_dir`` with exactly-once output.

    The file sink commits each batch's files to its own log inside ``out_dir``
    only after they are written, and readers of ``out_dir`` see committed files
    only, so neither a replayed batch nor a crash mid-write duplicates rows.
    """
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return finish(with_trigger(writer, available_now, interval).start(), available_now)
