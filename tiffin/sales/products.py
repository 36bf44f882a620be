"""Product sales rankings and market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count_distinct, desc, size

from tiffin.functions import money, times
from tiffin.operators.itemsets import find_frequent_itemsets
from tiffin.operators.keyed import first_per_key, join_lookup, top_n_per_key
from tiffin.plans.dimensions import is_closed
from tiffin.storage.scratch import materialize


def find_best_sellers(
    lines: DataFrame, orders: DataFrame, products: DataFrame, count: int
) -> DataFrame:
    """Return the top `count` products by settled revenue per restaurant and month."""
    closed_orders = orders.filter(is_closed()).select(
        col("order_key").alias("order_id"),
        "restaurant_id",
        times.format_month(col("order_ts")).alias("month"),
    )
    settled_lines = join_lookup(
        lines.filter(col("product_id").isNotNull()), closed_orders, ["order_id"]
    )
    totals = settled_lines.groupBy("restaurant_id", "month", "product_id").agg(
        money.sum_or_zero("product_cost").alias("revenue"),
        money.sum_or_zero("quantity").alias("quantity_sum"),
    )
    top_products = top_n_per_key(
        totals, ["restaurant_id", "month"], [desc("revenue"), "product_id"], count
    )
    product_key = ["restaurant_id", "product_id"]
    latest_products = first_per_key(products, product_key, [desc("restaurant_from")])
    return top_products.join(
        latest_products.select(*product_key, "product_name"), product_key, "left"
    ).select(
        "restaurant_id",
        "month",
        "place",
        "product_id",
        "product_name",
        "revenue",
        "quantity_sum",
    )


def find_hot_products(lines: DataFrame, one_in: int) -> DataFrame:
    """Find products on at least 1/`one_in` of payment lines, with product and total line counts.

    Partial aggregation emits one counter per product and task, far less data than the upstream
    event deduplication shuffles. A sketch would save little, so the counts are exact.
    """
    product_lines = lines.filter(col("product_id").isNotNull())
    counts = materialize(
        product_lines.groupBy("product_id").agg(F.count("*").alias("estimated_lines"))
    )
    counts_with_total = counts.withColumn(
        "total_lines", counts.agg(F.sum("estimated_lines")).scalar()
    )
    return counts_with_total.filter(
        col("estimated_lines") * one_in >= col("total_lines")
    )


def find_bundle_candidates(
    lines: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Find itemsets of up to `max_size` products purchased in at least `min_baskets` orders."""
    purchases = lines.select(
        col("order_id").alias("basket"), col("product_id").alias("item")
    )
    basket_items = materialize(purchases.dropna().distinct())
    total_baskets = basket_items.agg(count_distinct("basket")).scalar()
    return find_frequent_itemsets(basket_items, min_baskets, max_size).select(
        array_join("items", ",").alias("products"),
        size("items").alias("set_size"),
        "basket_count",
        (col("basket_count") / total_baskets).alias("support"),
    )
