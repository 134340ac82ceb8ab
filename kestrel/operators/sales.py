"""Sales operators over order headers, order lines and a calendar.

Joins compare key text exactly: ``ordernumber`` between header and line, and the
unpadded ``dateid`` text between header and calendar. Repeated rows on any side
multiply the joined rows, as a plain inner join does.

Reports do not build the full three-way join. Order lines are first summed per
order (a map-side partial aggregate shrinks them before the shuffle), headers
are matched to the broadcast calendar, and only then are the two joined on
``ordernumber``. Both sides arrive hash-partitioned by ``ordernumber``, which
also satisfies the distinct-order count, so the only further shuffle is the tiny
per-report merge. Amounts are summed as DECIMAL so that the total does not depend
on row order; each line amount is rounded to ``scale`` decimals first, which is
exact for amounts in cents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY_SCALE = 6

HEADER_COLUMNS = ["ordernumber", "locationid", "dateid"]
LINE_COLUMNS = ["ordernumber", "rownum", "itemid", "number", "price", "amount"]


def money(amount: Column, scale: int = MONEY_SCALE) -> Column:
    """A double amount as an exact DECIMAL(38, scale)."""
    return amount.cast(DecimalType(38, scale))


def join_order_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner equi-join of headers to their lines on exact ``ordernumber`` text."""
    return headers.join(lines, "ordernumber", "inner")


def join_calendar(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Inner equi-join to the calendar on exact ``dateid`` text; Spark broadcasts the calendar if it is small."""
    return sales.join(calendar, "dateid", "inner")


def dated_sales_lines(headers: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every order line with its header fields and calendar year (the denormalized fact table)."""
    dated = join_calendar(headers.select(*HEADER_COLUMNS), calendar.select("dateid", "theyear"))
    return join_order_lines(dated, lines.select(*LINE_COLUMNS)).select(
        "ordernumber", "locationid", "dateid", "theyear", "rownum", "itemid", "number", "price", "amount"
    )


def order_line_totals(lines: DataFrame, by: Sequence[str] = (), scale: int = MONEY_SCALE) -> DataFrame:
    """Exact amount sum per order (and ``by`` columns); null when all amounts are null."""
    return lines.groupBy("ordernumber", *by).agg(F.sum(money(F.col("amount"), scale)).alias("amount_sum"))


def dated_order_totals(
    headers: DataFrame,
    lines: DataFrame,
    calendar: DataFrame,
    *,
    header_columns: Sequence[str] = (),
    calendar_columns: Sequence[str] = ("theyear",),
    line_columns: Sequence[str] = (),
    scale: int = MONEY_SCALE,
) -> DataFrame:
    """Line totals per order and key columns, times the header and calendar rows that repeat the order's lines.

    Summing ``amount_sum`` over these rows equals summing ``amount`` over the full
    three-way join. Repeated headers are counted before the join, so an order with
    many of them sends one row per task and key, not one per header.
    """
    calendar_part = calendar.select("dateid", *calendar_columns)
    dated = join_calendar(headers.select("ordernumber", "dateid", *header_columns), calendar_part)
    orders = dated.groupBy("ordernumber", *header_columns, *calendar_columns).agg(F.count("*").alias("_copies"))
    facts = orders.join(order_line_totals(lines, line_columns, scale), "ordernumber", "inner")
    repeated = (F.col("amount_sum") * F.col("_copies").cast("decimal(20,0)")).cast(DecimalType(38, scale))
    return facts.withColumn("amount_sum", repeated).drop("_copies")


def sales_summary(
    headers: DataFrame,
    lines: DataFrame,
    calendar: DataFrame,
    keys: Sequence[str],
    *,
    header_columns: Sequence[str] = (),
    calendar_columns: Sequence[str] = ("theyear",),
    scale: int = MONEY_SCALE,
) -> DataFrame:
    """Distinct orders and total amount per ``keys`` over the joined sales rows."""
    facts = dated_order_totals(
        headers, lines, calendar, header_columns=header_columns, calendar_columns=calendar_columns, scale=scale
    )
    return facts.groupBy(*keys).agg(
        F.countDistinct("ordernumber").alias("order_count"),
        F.sum("amount_sum").cast("double").alias("total_amount"),
    )


def annual_sales(headers: DataFrame, lines: DataFrame, calendar: DataFrame, scale: int = MONEY_SCALE) -> DataFrame:
    """Distinct orders and total line amount per calendar year, sorted by year."""
    return sales_summary(headers, lines, calendar, ["theyear"], scale=scale).orderBy("theyear")


def annual_sales_approx(
    headers: DataFrame, lines: DataFrame, calendar: DataFrame, lg_config_k: int = 14, scale: int = MONEY_SCALE
) -> DataFrame:
    """Yearly report whose distinct-order count is an HLL sketch estimate (fixed memory per year)."""
    facts = dated_order_totals(headers, lines, calendar, scale=scale)
    return (
        facts.groupBy("theyear")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("ordernumber", lg_config_k)).alias("order_count_approx"),
            F.sum("amount_sum").cast("double").alias("total_amount"),
        )
        .orderBy("theyear")
    )


def monthly_sales(headers: DataFrame, lines: DataFrame, calendar: DataFrame, scale: int = MONEY_SCALE) -> DataFrame:
    """Distinct orders and total amount per calendar year-month code ``years``, sorted."""
    return sales_summary(headers, lines, calendar, ["years"], calendar_columns=("years",), scale=scale).orderBy(
        "years"
    )


def sales_by_location_year(
    headers: DataFrame, lines: DataFrame, calendar: DataFrame, scale: int = MONEY_SCALE
) -> DataFrame:
    """Distinct orders and total amount per (theyear, locationid); a null location is its own group."""
    return sales_summary(
        headers, lines, calendar, ["theyear", "locationid"], header_columns=("locationid",), scale=scale
    ).select("theyear", "locationid", "order_count", "total_amount")


def yearly_largest_order(
    headers: DataFrame, lines: DataFrame, calendar: DataFrame, scale: int = MONEY_SCALE
) -> DataFrame:
    """The largest order total of each year; orders whose amounts are all null take no part."""
    facts = dated_order_totals(headers, lines, calendar, scale=scale)
    per_order = (
        facts.groupBy("theyear", "ordernumber")
        .agg(F.sum("amount_sum").alias("order_total"))
        .filter(F.col("order_total").isNotNull())
    )
    return per_order.groupBy("theyear").agg(F.max("order_total").cast("double").alias("max_order_amount"))


def yearly_best_item(headers: DataFrame, lines: DataFrame, calendar: DataFrame, scale: int = MONEY_SCALE) -> DataFrame:
    """Per year, every item whose total amount equals the year's highest item total.

    Totals are exact decimals, so ties are exact. The per-year maximum has one row
    per year and is joined back, instead of ranking inside one window partition
    per year, which would put all of a year's items in a single task.
    """
    facts = dated_order_totals(headers, lines, calendar, line_columns=("itemid",), scale=scale)
    per_item = (
        facts.groupBy("theyear", "itemid")
        .agg(F.sum("amount_sum").alias("item_amount"))
        .filter(F.col("item_amount").isNotNull())
    )
    best = per_item.groupBy("theyear").agg(F.max("item_amount").alias("item_amount"))
    return per_item.join(best, ["theyear", "item_amount"], "inner").select(
        "theyear", "itemid", F.col("item_amount").cast("double").alias("item_amount")
    )


def orders_without_calendar_date(headers: DataFrame, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct (ordernumber, dateid) headers whose date text has no calendar row, with their line count.

    Only the lines of those orders are counted: the lines are first semi-joined
    to the (usually few) missing order numbers, which Spark broadcasts when they
    are small, so the full line table need not be aggregated whole.
    """
    missing = (
        headers.select("ordernumber", "dateid")
        .join(calendar.select("dateid"), "dateid", "left_anti")
        .distinct()
    )
    wanted = missing.select("ordernumber").distinct()
    line_rows = (
        lines.select("ordernumber")
        .join(wanted, "ordernumber", "left_semi")
        .groupBy("ordernumber")
        .agg(F.count(F.lit(1)).alias("line_rows"))
    )
    return missing.join(line_rows, "ordernumber", "left").select(
        "ordernumber", "dateid", F.coalesce("line_rows", F.lit(0)).cast("bigint").alias("line_rows")
    )


def orphan_order_lines(headers: DataFrame, lines: DataFrame, scale: int = MONEY_SCALE) -> DataFrame:
    """Lines whose order number has no header row: count and total amount per order number.

    Lines are summed per order before the anti-join, so the shuffle carries one
    row per order rather than one per line.
    """
    totals = lines.groupBy("ordernumber").agg(
        F.count(F.lit(1)).alias("line_rows"), F.sum(money(F.col("amount"), scale)).alias("total_amount")
    )
    return totals.join(headers.select("ordernumber").distinct(), "ordernumber", "left_anti").select(
        "ordernumber", "line_rows", F.col("total_amount").cast("double").alias("total_amount")
    )


def duplicate_calendar_dates(calendar: DataFrame) -> DataFrame:
    """Calendar dates that occur in two or more rows, with their number of copies."""
    return (
        calendar.groupBy("dateid")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )
