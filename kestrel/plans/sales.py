"""Sales report jobs over a folder holding ``stock_orders``, ``stock_details`` and ``stock_dates``.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. The ``*_SQL``
constants state in portable SQL what each report returns; they serve as
independent checks of the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import baskets, forecast, sales
from kestrel.operators.sql import register_views, sql_query
from kestrel.session import run_dir
from kestrel.sources.delimited import (
    CALENDAR_FIELDS,
    ORDER_HEADER_FIELDS,
    ORDER_LINE_FIELDS,
    Field,
    accepted_rows,
    delimited_scan,
)
from kestrel.sources.tables import ORDER_LINE_SCHEMA, read_table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, tables_dir, "stock_orders"),
        read_table(spark, tables_dir, "stock_details"),
        read_table(spark, tables_dir, "stock_dates"),
    )


# The yearly report through SQL over the three named views. Lines are summed per
# order and repeated headers counted before the two meet.
ANNUAL_SALES_SPARK_SQL = """
WITH line_totals AS (
    SELECT ordernumber, SUM(CAST(amount AS DECIMAL(38, {scale}))) AS amount_sum
    FROM stock_details
    GROUP BY ordernumber
),
dated_orders AS (
    SELECT a.ordernumber, c.theyear, CAST(COUNT(*) AS DECIMAL(20, 0)) AS copies
    FROM stock_orders a JOIN stock_dates c ON a.dateid = c.dateid
    GROUP BY a.ordernumber, c.theyear
)
SELECT d.theyear AS theyear,
       COUNT(DISTINCT d.ordernumber) AS order_count,
       CAST(SUM(t.amount_sum * d.copies) AS DOUBLE) AS total_amount
FROM dated_orders d JOIN line_totals t ON d.ordernumber = t.ordernumber
GROUP BY d.theyear
ORDER BY d.theyear
"""


def annual_sales(spark: SparkSession, tables_dir: str, scale: int = sales.MONEY_SCALE) -> DataFrame:
    """Distinct orders and total line amount per calendar year, sorted by year (the flagship report)."""
    headers, lines, calendar = _inputs(spark, tables_dir)
    register_views({"stock_orders": headers, "stock_details": lines, "stock_dates": calendar})
    return sql_query(spark, ANNUAL_SALES_SPARK_SQL.format(scale=int(scale)))


def annual_sales_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly report with an HLL-estimated distinct-order count."""
    return sales.annual_sales_approx(*_inputs(spark, tables_dir))


def monthly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders and total amount per calendar year-month code."""
    return sales.monthly_sales(*_inputs(spark, tables_dir))


def sales_by_location_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct orders and total amount per store location and year."""
    return sales.sales_by_location_year(*_inputs(spark, tables_dir))


def yearly_largest_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The amount of each year's largest order."""
    return sales.yearly_largest_order(*_inputs(spark, tables_dir))


def yearly_best_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's best-selling item or items by total amount."""
    return sales.yearly_best_item(*_inputs(spark, tables_dir))


def dated_sales_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the denormalized sales fact table as Parquet and return it as read back."""
    out = out_dir or run_dir(spark, "dated_sales_lines")
    sales.dated_sales_lines(*_inputs(spark, tables_dir)).write.parquet(out)
    return spark.read.parquet(out)


def orders_without_calendar_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order headers the sales report drops because their date text has no calendar row."""
    headers, lines, calendar = _inputs(spark, tables_dir)
    return sales.orders_without_calendar_date(headers, lines, calendar)


def orphan_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines without a header row, per order number."""
    headers, lines, _ = _inputs(spark, tables_dir)
    return sales.orphan_order_lines(headers, lines)


def duplicate_calendar_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar dates present more than once."""
    return sales.duplicate_calendar_dates(read_table(spark, tables_dir, "stock_dates"))


def delimited_text_ingest(
    spark: SparkSession, text_dir: str, fields: tuple[Field, ...], out_dir: str | None = None, label: str = "text_ingest"
) -> DataFrame:
    """Load headerless comma-separated files into a typed table, setting rejected lines aside.

    One scan writes both outputs as folders of one table: typed rows under
    ``status=valid`` and rejected lines, with their raw text and a reason, under
    ``status=rejected``. The typed rows are returned as read back.
    """
    out = out_dir or run_dir(spark, label)
    classified = delimited_scan(spark, text_dir, fields)
    status = F.when(F.col("valid"), F.lit("valid")).otherwise(F.lit("rejected"))
    table = classified.select(*[f.name for f in fields], "reason", "raw", status.alias("status"))
    table.write.partitionBy("status").parquet(out)
    return accepted_rows(spark.read.schema(table.schema).parquet(out).withColumn("valid", F.col("status") == F.lit("valid")), fields)


def order_line_text_ingest(spark: SparkSession, text_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load order-line text files (6 fields) into the typed line table."""
    rows = delimited_text_ingest(spark, text_dir, ORDER_LINE_FIELDS, out_dir, "order_line_text_ingest")
    return rows.select([rows[f.name].cast(t.dataType) for f, t in zip(ORDER_LINE_FIELDS, ORDER_LINE_SCHEMA.fields)])


def calendar_text_ingest(spark: SparkSession, text_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load calendar text files (10 fields, all integers but ``dateid``) into the typed calendar."""
    return delimited_text_ingest(spark, text_dir, CALENDAR_FIELDS, out_dir, "calendar_text_ingest")


def annual_sales_from_text(
    spark: SparkSession, headers_dir: str, lines_dir: str, calendar_dir: str, scale: int = sales.MONEY_SCALE
) -> DataFrame:
    """The yearly report computed straight from headerless header, line and calendar text files.

    Each file set goes through the same delimited reader; lines that do not
    parse are left out of the report.
    """
    headers = accepted_rows(delimited_scan(spark, headers_dir, ORDER_HEADER_FIELDS), ORDER_HEADER_FIELDS)
    lines = accepted_rows(delimited_scan(spark, lines_dir, ORDER_LINE_FIELDS), ORDER_LINE_FIELDS)
    calendar = accepted_rows(delimited_scan(spark, calendar_dir, CALENDAR_FIELDS), CALENDAR_FIELDS)
    return sales.annual_sales(headers, lines, calendar, scale)


def items_bought_together(spark: SparkSession, tables_dir: str, per_mille: int = 1) -> DataFrame:
    """Pairs of items that many orders hold together, for placement and offers."""
    return baskets.items_bought_together(read_table(spark, tables_dir, "stock_details"), per_mille)


def location_sales_forecast(spark: SparkSession, tables_dir: str, year: int = 2011) -> DataFrame:
    """Each location's monthly sales of ``year`` as forecast from the years before, beside the actual ones."""
    headers, lines, calendar = _inputs(spark, tables_dir)
    months = forecast.location_months(headers, lines, calendar)
    path = run_dir(spark, "location_months")
    months.write.parquet(path)
    forecasts = forecast.forecast_locations(spark.read.schema(months.schema).parquet(path), year)
    return forecasts.join(calendar.select("years").distinct(), "years", "left_semi").select("locationid", "years", "forecast_amount", "actual_amount")


# ---------------------------------------------------------------------------
# Reference SQL: what each report returns, stated over the raw tables.

ANNUAL_SALES_SQL = """
SELECT CAST(c.theyear AS INTEGER) AS theyear,
       COUNT(DISTINCT a.ordernumber) AS order_count,
       CAST(SUM(CAST(b.amount AS DECIMAL(38, 6))) AS DOUBLE) AS total_amount
FROM stock_orders a
JOIN stock_details b ON a.ordernumber = b.ordernumber
JOIN stock_dates c ON a.dateid = c.dateid
GROUP BY c.theyear
ORDER BY c.theyear
"""

MONTHLY_SALES_SQL = """
SELECT CAST(c.years AS INTEGER) AS years,
       COUNT(DISTINCT a.ordernumber) AS order_count,
       CAST(SUM(CAST(b.amount AS DECIMAL(38, 6))) AS DOUBLE) AS total_amount
FROM stock_orders a
JOIN stock_details b ON a.ordernumber = b.ordernumber
JOIN stock_dates c ON a.dateid = c.dateid
GROUP BY c.years
ORDER BY c.years
"""

SALES_BY_LOCATION_YEAR_SQL = """
SELECT CAST(c.theyear AS INTEGER) AS theyear, a.locationid,
       COUNT(DISTINCT a.ordernumber) AS order_count,
       CAST(SUM(CAST(b.amount AS DECIMAL(38, 6))) AS DOUBLE) AS total_amount
FROM stock_orders a
JOIN stock_details b ON a.ordernumber = b.ordernumber
JOIN stock_dates c ON a.dateid = c.dateid
GROUP BY c.theyear, a.locationid
"""

YEARLY_LARGEST_ORDER_SQL = """
WITH order_totals AS (
    SELECT c.theyear, a.ordernumber, SUM(CAST(b.amount AS DECIMAL(38, 6))) AS order_total
    FROM stock_orders a
    JOIN stock_details b ON a.ordernumber = b.ordernumber
    JOIN stock_dates c ON a.dateid = c.dateid
    GROUP BY c.theyear, a.ordernumber
)
SELECT CAST(theyear AS INTEGER) AS theyear, CAST(MAX(order_total) AS DOUBLE) AS max_order_amount
FROM order_totals
WHERE order_total IS NOT NULL
GROUP BY theyear
"""

YEARLY_BEST_ITEM_SQL = """
WITH item_totals AS (
    SELECT c.theyear, b.itemid, SUM(CAST(b.amount AS DECIMAL(38, 6))) AS item_amount
    FROM stock_orders a
    JOIN stock_details b ON a.ordernumber = b.ordernumber
    JOIN stock_dates c ON a.dateid = c.dateid
    GROUP BY c.theyear, b.itemid
    HAVING SUM(CAST(b.amount AS DECIMAL(38, 6))) IS NOT NULL
),
ranked AS (
    SELECT *, MAX(item_amount) OVER (PARTITION BY theyear) AS best FROM item_totals
)
SELECT CAST(theyear AS INTEGER) AS theyear, itemid, CAST(item_amount AS DOUBLE) AS item_amount
FROM ranked
WHERE item_amount = best
"""

DATED_SALES_LINES_SQL = """
SELECT a.ordernumber, a.locationid, a.dateid, CAST(c.theyear AS INTEGER) AS theyear,
       b.rownum, b.itemid, b.number, b.price, b.amount
FROM stock_orders a
JOIN stock_details b ON a.ordernumber = b.ordernumber
JOIN stock_dates c ON a.dateid = c.dateid
"""

ORDERS_WITHOUT_CALENDAR_DATE_SQL = """
WITH missing AS (
    SELECT DISTINCT a.ordernumber, a.dateid
    FROM stock_orders a
    WHERE a.dateid IS NULL OR NOT EXISTS (SELECT 1 FROM stock_dates c WHERE c.dateid = a.dateid)
)
SELECT m.ordernumber, m.dateid,
       CAST((SELECT COUNT(*) FROM stock_details b WHERE b.ordernumber = m.ordernumber) AS BIGINT) AS line_rows
FROM missing m
"""

ORPHAN_ORDER_LINES_SQL = """
SELECT b.ordernumber,
       COUNT(*) AS line_rows,
       CAST(SUM(CAST(b.amount AS DECIMAL(38, 6))) AS DOUBLE) AS total_amount
FROM stock_details b
WHERE NOT EXISTS (SELECT 1 FROM stock_orders a WHERE a.ordernumber = b.ordernumber)
GROUP BY b.ordernumber
"""

DUPLICATE_CALENDAR_DATES_SQL = """
SELECT dateid, COUNT(*) AS copies
FROM stock_dates
GROUP BY dateid
HAVING COUNT(*) > 1
"""

# Order lines that the text loader accepts: those with every numeric field present.
ORDER_LINE_TEXT_INGEST_SQL = """
SELECT ordernumber, rownum, itemid, number, price, amount
FROM stock_details
WHERE rownum IS NOT NULL AND number IS NOT NULL AND price IS NOT NULL AND amount IS NOT NULL
"""

CALENDAR_TEXT_INGEST_SQL = """
SELECT dateid, years, theyear, month, day, weekday, week, quarter, period, halfmonth FROM stock_dates
"""

# The yearly report over the rows the text loader accepts (lines with every numeric field present).
ANNUAL_SALES_FROM_TEXT_SQL = ANNUAL_SALES_SQL.replace(
    "JOIN stock_details b ON",
    "JOIN (SELECT * FROM stock_details WHERE rownum IS NOT NULL AND number IS NOT NULL"
    " AND price IS NOT NULL AND amount IS NOT NULL) b ON",
)

# Pairs held by at least two orders and by one in a thousand.
ITEMS_BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT ordernumber, itemid FROM stock_details),
n AS (SELECT COUNT(DISTINCT ordernumber) AS orders FROM stock_details),
items AS (SELECT itemid, COUNT(*) AS orders FROM held GROUP BY itemid),
pairs AS (
    SELECT a.itemid AS item_a, b.itemid AS item_b, COUNT(*) AS pair_orders
    FROM held a JOIN held b ON a.ordernumber = b.ordernumber AND a.itemid < b.itemid
    GROUP BY 1, 2
)
SELECT p.item_a, p.item_b, p.pair_orders, a.orders AS orders_a, b.orders AS orders_b,
       p.pair_orders * n.orders / (a.orders * b.orders) AS lift
FROM pairs p JOIN items a ON a.itemid = p.item_a JOIN items b ON b.itemid = p.item_b, n
WHERE p.pair_orders >= 2 AND p.pair_orders * 1000 >= n.orders
"""
