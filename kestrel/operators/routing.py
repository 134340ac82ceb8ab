"""Routing rows to numbered buckets by the last digit of a key.

Each row goes to bucket ``d mod n`` where ``d`` is the key's last character, an
ASCII digit. Keys that are empty or end in anything else are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def route_by_key_suffix(df: DataFrame, n: int, key: str = "ordernumber") -> DataFrame:
    """Adds ``bucket`` (INT, null for a rejected key) to every row; nothing is dropped here."""
    if n < 1:
        raise ValueError("n must be at least 1")
    last = F.substring(F.col(key), -1, 1)
    digit = F.when(last.rlike(r"\A[0-9]\z"), last.cast("int"))
    return df.withColumn("bucket", F.pmod(digit, F.lit(n)).cast("int"))


def accepted_routes(routed: DataFrame) -> DataFrame:
    """Routed rows whose key ends in a digit."""
    return routed.filter(F.col("bucket").isNotNull())


def rejected_routes(routed: DataFrame) -> DataFrame:
    """Rows whose key is empty or does not end in a digit, without the bucket column."""
    return routed.filter(F.col("bucket").isNull()).drop("bucket")


def place_by_bucket(accepted: DataFrame, n: int) -> DataFrame:
    """Put every row in the Spark partition whose index is its bucket (``n`` partitions).

    This is the in-memory form of the routing, for consumers that address
    partitions by number. Its task sizes follow the bucket sizes, so a hot bucket
    makes one large task; ``write_buckets`` does not have that limit.
    """
    return accepted.repartitionById(n, F.col("bucket"))


def write_buckets(accepted: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write accepted rows as one ``bucket=<b>`` folder per bucket under a new ``path``.

    Each task writes its own rows straight into the bucket folders, so no shuffle
    happens and a bucket holding a third of all rows is still written by every
    task in parallel.
    """
    accepted.write.mode(mode).partitionBy("bucket").parquet(path)


def bucket_profile(spark: SparkSession, accepted: DataFrame, n: int, key: str = "ordernumber") -> DataFrame:
    """One row per bucket 0..n-1, empty buckets included: rows, distinct keys, smallest and largest key."""
    # Counting rows per key first leaves one row per key for the text minimum and maximum, which need a sort.
    per_key = accepted.groupBy("bucket", key).agg(F.count(F.lit(1)).alias("_rows"))
    stats = per_key.groupBy("bucket").agg(
        F.sum("_rows").alias("row_count"),
        F.count(key).alias("distinct_keys"),
        F.min(key).alias("min_key"),
        F.max(key).alias("max_key"),
    )
    buckets = spark.range(n).select(F.col("id").cast("int").alias("bucket"))
    return buckets.join(stats, "bucket", "left").select(
        "bucket",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"),
        "min_key",
        "max_key",
    )
