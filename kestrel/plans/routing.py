"""Routing jobs over a folder holding the ``stock_orders`` table.

The ``*_SQL`` constants state in portable SQL what each job returns over the raw
``stock_orders`` table; they serve as independent checks of the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import routing
from kestrel.session import run_dir
from kestrel.sources.tables import read_table

ROUTED_SCHEMA = "ordernumber string, locationid string, dateid string, status string, bucket int"


def route_orders_by_key_suffix(
    spark: SparkSession, tables_dir: str, n: int = 5, out_dir: str | None = None
) -> DataFrame:
    """Route order headers into ``n`` buckets by the last digit of the order number.

    One pass writes accepted rows as one folder per bucket under
    ``<out>/status=accepted/bucket=<b>`` and rejected rows (no trailing digit)
    under ``<out>/status=rejected``. Each task writes its own rows straight into
    the folders, so nothing is shuffled or cached. The accepted rows are returned
    as read back, with their bucket.
    """
    out = out_dir or run_dir(spark, "route_orders_by_key_suffix")
    routed = routing.route_by_key_suffix(read_table(spark, tables_dir, "stock_orders"), n)
    status = F.when(F.col("bucket").isNotNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    routed.withColumn("status", status).write.partitionBy("status", "bucket").parquet(out)
    return spark.read.schema(ROUTED_SCHEMA).parquet(out).where("status = 'accepted'").drop("status")


def bucket_profile(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """What each of the ``n`` buckets holds, empty buckets included."""
    routed = routing.route_by_key_suffix(read_table(spark, tables_dir, "stock_orders"), n)
    return routing.bucket_profile(spark, routing.accepted_routes(routed), n)


# ---------------------------------------------------------------------------
# Reference SQL.

ROUTE_ORDERS_BY_KEY_SUFFIX_SQL = """
SELECT ordernumber, locationid, dateid, CAST(CAST(right(ordernumber, 1) AS INTEGER) % 5 AS INTEGER) AS bucket
FROM stock_orders
WHERE regexp_full_match(right(ordernumber, 1), '[0-9]')
"""

BUCKET_PROFILE_SQL = """
WITH routed AS (
    SELECT ordernumber, CAST(right(ordernumber, 1) AS INTEGER) % 5 AS bucket
    FROM stock_orders
    WHERE regexp_full_match(right(ordernumber, 1), '[0-9]')
)
SELECT CAST(b.bucket AS INTEGER) AS bucket,
       COUNT(r.ordernumber) AS row_count,
       COUNT(DISTINCT r.ordernumber) AS distinct_keys,
       MIN(r.ordernumber) AS min_key,
       MAX(r.ordernumber) AS max_key
FROM range(5) b(bucket) LEFT JOIN routed r ON r.bucket = b.bucket
GROUP BY b.bucket
"""
