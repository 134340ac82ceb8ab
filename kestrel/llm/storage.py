"""Reading tables and keeping intermediate results in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import run_dir, table_path


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Columns of one table of ``tables_dir``; all of them if none is named."""
    table = spark.read.parquet(table_path(tables_dir, name))
    return table.select(*columns) if columns else table


# Spark removes the shuffle files of a query when the query ends, and not at some later collection of garbage.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written under ``spark.checkpoint.dir`` and read back, so later steps don't compute it again.

    The shuffle files behind it are freed as soon as it is written: nothing reads them any more.
    """
    spark = df.sparkSession
    path = run_dir(spark, label)
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
