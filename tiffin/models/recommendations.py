"""Recommend products that a user has not bought yet.

Users tend to reorder from restaurants they know. Each product belongs to two groups (the `shelf`
column): the restaurant that sells it most, and a global group of all products. Its score for a
user is the maximum, over both groups, of the user's group affinity times the product's share.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    sequence,
    when,
)

from tiffin.operators.keyed import first_per_key, join_lookup, top_n_per_key
from tiffin.operators.sequences import add_window_columns, count_before
from tiffin.plans.dimensions import is_closed
from tiffin.storage.scratch import materialize

# Every user's fixed affinity for the global group, expressed as a number of purchases.
EXPLORATION_WEIGHT = 10.0
_GLOBAL_GROUP = "all"


def get_purchases(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the line items of closed orders with each order's user and restaurant."""
    closed_orders = orders.filter(is_closed() & col("user_id").isNotNull())
    order_lookup = closed_orders.select(
        col("order_key").alias("order_id"), "user_id", "restaurant_id"
    )
    purchases = join_lookup(
        lines.filter(col("product_id").isNotNull()), order_lookup, ["order_id"]
    )
    return purchases.select("user_id", "restaurant_id", "product_id", "event_ts")


def recommend(purchases: DataFrame, count: int) -> DataFrame:
    """Return up to `count` top-scoring products that each user in `purchases` has not bought.

    If a user has bought n products from a group, the best remaining ones are in its top
    n + `count`. Scoring only these candidates is equivalent to scoring every user-product pair.
    """
    purchase_counts = materialize(
        purchases.groupBy("user_id", "restaurant_id", "product_id").count()
    )
    restaurant_sales = purchase_counts.groupBy("product_id", "restaurant_id").agg(
        F.sum("count").alias("sales")
    )
    top_restaurants = first_per_key(
        restaurant_sales, ["product_id"], [desc("sales"), "restaurant_id"]
    )
    restaurant_group = concat_ws(":", lit("restaurant"), "restaurant_id")
    user_products = purchase_counts.groupBy("user_id", "product_id").agg(
        F.sum("count").alias("times")
    )
    group_purchases = materialize(
        join_lookup(
            user_products, top_restaurants.drop("sales"), ["product_id"]
        ).select(
            *user_products.columns,
            explode(array(restaurant_group, lit(_GLOBAL_GROUP))).alias("shelf")
        )
    )

    affinity = when(col("shelf") == _GLOBAL_GROUP, EXPLORATION_WEIGHT).otherwise(
        F.sum("times")
    )
    user_affinities = group_purchases.groupBy("user_id", "shelf").agg(
        affinity.alias("interest"),
        sequence(lit(0), F.count("*") + count - 1).alias("ranks"),
    )
    candidates = user_affinities.select(
        "user_id", "shelf", "interest", explode("ranks").alias("rank")
    )
    scores = (
        join_lookup(
            candidates, _rank_products_by_group(group_purchases), ["shelf", "rank"]
        )
        .groupBy("user_id", "product_id")
        .agg(F.max(col("interest") * col("share")).alias("score"))
        .join(purchase_counts.hint("merge"), ["user_id", "product_id"], "left_anti")
    )
    top_products = top_n_per_key(
        scores, ["user_id"], [desc("score"), "product_id"], count
    )
    return top_products.select("user_id", "place", "product_id", "score")


def _rank_products_by_group(group_purchases: DataFrame) -> DataFrame:
    """Return each product's zero-based `rank` and `share` within its group, by buyer count."""
    products = group_purchases.groupBy("shelf", "product_id").agg(
        F.count("*").alias("buyers")
    )
    products = products.withColumn("obscurity", -col("buyers"))
    ranked = add_window_columns(
        products, ["shelf"], ["obscurity", "product_id"], rank=count_before()
    )
    share = (col("buyers") / col("count")).alias("share")
    with_totals = join_lookup(
        ranked, group_purchases.groupBy("shelf").count(), ["shelf"]
    )
    return with_totals.select("shelf", "rank", "product_id", share)
