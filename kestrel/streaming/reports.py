"""Reports kept current while their input arrives as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from kestrel.operators.sales import MONEY_SCALE, join_calendar, money
from kestrel.operators.weblog import hourly_traffic, parse_access_log, rejected_log, valid_log
from kestrel.streaming.common import BATCH_INTERVAL, finish, read_written, with_trigger, write_batch


def start_hourly_traffic(
    log_lines: DataFrame,
    checkpoint: str,
    *,
    report_dir: str,
    partials_dir: str,
    quarantine_dir: str,
    available_now: bool = False,
    interval: str = BATCH_INTERVAL,
) -> StreamingQuery:
    """Keep bytes and requests per hour of day current as access-log lines arrive.

    Each micro-batch parses its lines once, writes its rejected lines to the
    quarantine and its own hourly subtotals (at most 24 rows) to
    ``partials_dir/batch_id=<id>``, both replacing a replayed batch's rows; then
    the previous batch's report plus these subtotals is written as this batch's
    version, ``report_dir/batch_id=<id>``, so the work per batch does not grow
    with the number of earlier batches (the report is rebuilt from all subtotals
    only when the previous version is missing). No line is dropped for arriving
    late, since a line only ever adds to its own hour.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        classified = parse_access_log(batch).persist()
        try:
            write_batch(rejected_log(classified), quarantine_dir, batch_id)
            write_batch(hourly_traffic(valid_log(classified)).coalesce(1), partials_dir, batch_id)
        finally:
            classified.unpersist()
        spark = batch.sparkSession
        previous = _report_version(spark, report_dir, batch_id - 1)
        if previous is None:
            totals = spark.read.parquet(partials_dir)
        else:
            current = spark.read.parquet(f"{partials_dir}/batch_id={int(batch_id)}")
            totals = previous.unionByName(current)
        report = totals.groupBy("hour").agg(
            F.sum("total_bytes").cast("bigint").alias("total_bytes"), F.sum("requests").cast("bigint").alias("requests")
        )
        write_batch(report.coalesce(1), report_dir, batch_id)

    writer = log_lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return finish(with_trigger(writer, available_now, interval).start(), available_now)


def _report_version(spark: SparkSession, report_dir: str, batch_id: int) -> DataFrame | None:
    return read_written(spark, f"{report_dir}/batch_id={int(batch_id)}", "hour int, total_bytes bigint, requests bigint")


def start_annual_sales(
    lines: DataFrame,
    headers: DataFrame,
    calendar: DataFrame,
    checkpoint: str,
    *,
    report_dir: str,
    scale: int = MONEY_SCALE,
    available_now: bool = False,
    interval: str = BATCH_INTERVAL,
) -> StreamingQuery:
    """Keep the yearly sales report current while order lines arrive as a stream.

    Arriving lines are joined to the static headers and calendar. Amounts add
    up per year; an order counts toward its year the first time it is seen,
    which a streaming de-duplication on (theyear, ordernumber) decides from the
    query's state store. Both feed one per-year aggregation, so each batch costs
    work in proportion to its own lines, and after every batch the whole report
    (one row per year) is written as that batch's version, ``report_dir/batch_id=<id>``.
    """
    dated = join_calendar(headers.select("ordernumber", "dateid"), calendar.select("dateid", "theyear"))
    joined = lines.select("ordernumber", "amount").join(dated.select("ordernumber", "theyear"), "ordernumber")
    amount_type = DecimalType(38, scale)
    amounts = joined.select(
        "theyear", money(F.col("amount"), scale).alias("amount"), F.lit(0).alias("first_sight")
    )
    firsts = (
        joined.select("theyear", "ordernumber")
        .dropDuplicates(["theyear", "ordernumber"])
        .select("theyear", F.lit(None).cast(amount_type).alias("amount"), F.lit(1).alias("first_sight"))
    )
    report = amounts.unionByName(firsts).groupBy("theyear").agg(
        F.sum("first_sight").cast("bigint").alias("order_count"),
        F.sum("amount").cast("double").alias("total_amount"),
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.coalesce(1), report_dir, batch_id)

    writer = (
        report.writeStream.outputMode("complete")
        .foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
    )
    return finish(with_trigger(writer, available_now, interval).start(), available_now)


def report_table(spark: SparkSession, report_dir: str, schema: str) -> DataFrame:
    """The newest version of a report written by a streaming report job (empty before its first batch)."""
    versions = read_written(spark, report_dir, f"{schema}, batch_id bigint")
    if versions is None:
        return spark.createDataFrame([], schema)
    newest = versions.agg(F.max("batch_id").alias("batch_id"))
    columns = [c.split()[0] for c in schema.split(",")]
    return versions.join(newest, "batch_id", "inner").select(*columns)
