"""Items that are often bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def items_bought_together(lines: DataFrame, per_mille: int = 1) -> DataFrame:
    """Pairs of items that at least ``per_mille`` in a thousand orders hold, and two orders at least.

    A pair is never in more orders than either of its items, so rarer items go before pairs are built. What is left
    per order is bounded: only so many items can be in so large a share of the orders. Repeated rows, quantities and
    amounts don't matter. Returns item_a, item_b (the larger id), pair_orders, orders_a, orders_b and lift.
    """
    held = lines.select("ordernumber", "itemid").distinct()
    orders = lines.agg(F.count_distinct("ordernumber")).first()[0]
    often = lambda count: (F.col(count) >= 2) & (F.col(count) * 1000 >= F.lit(orders * per_mille))
    items = held.groupBy("itemid").agg(F.count("*").alias("orders")).filter(often("orders"))
    baskets = held.join(items, "itemid").groupBy("ordernumber").agg(F.sort_array(F.collect_list(F.struct("itemid", "orders"))).alias("items"))
    # One row per item and one per partner behind it, so a large basket is never squared in memory.
    first = baskets.select("items", F.posexplode("items").alias("at", "a"))
    pairs = first.select("a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b"))
    counted = pairs.groupBy(
        F.col("a.itemid").alias("item_a"), F.col("b.itemid").alias("item_b"), F.col("a.orders").alias("orders_a"), F.col("b.orders").alias("orders_b")
    ).agg(F.count("*").alias("pair_orders"))
    lift = F.col("pair_orders") * F.lit(orders) / (F.col("orders_a") * F.col("orders_b"))
    return counted.filter(often("pair_orders")).select("item_a", "item_b", "pair_orders", "orders_a", "orders_b", lift.alias("lift"))
