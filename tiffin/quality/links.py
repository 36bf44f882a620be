"""Referential integrity checks between payment lines and the dimension tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
)

from tiffin.operators.keyed import join_lookup
from tiffin.operators.pairs import tiled_join
from tiffin.plans import dimensions
from tiffin.storage.scratch import materialize


def audit_daily_references(
    lines: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Count lines per event date by missing reference and number of matching product versions."""
    known_products = products.select(
        "product_id", lit(True).alias("has_product")
    ).distinct()
    known_orders = orders.select("order_key", lit(True)).toDF("order_id", "has_order")
    joined = dimensions.join_product_version(
        lines.select("event_ts", "order_id", "product_id"), products
    )
    joined = join_lookup(joined, known_products, ["product_id"], "left")
    joined = join_lookup(joined, known_orders, ["order_id"], "left")
    match_count = col("matches")
    return joined.groupBy(col("event_ts").cast("date").alias("event_date")).agg(
        count("*").alias("line_count"),
        count_if(col("has_order").isNull()).alias("no_order"),
        count_if(col("has_product").isNull()).alias("unknown_product"),
        count_if(col("has_product") & (match_count == 0)).alias("no_valid_version"),
        count_if(match_count == 1).alias("one_version"),
        count_if(match_count > 1).alias("several_versions"),
    )


def find_overlapping_versions(products: DataFrame) -> DataFrame:
    """Find pairs of a product's versions at different restaurants with overlapping validity.

    Validity intervals end at midnight, so two overlap if and only if both cover the start date
    of the later one. Joining on that date avoids generating non-overlapping pairs.
    """
    valid_versions = materialize(
        products.filter(col("active_from") < col("active_to")).select(
            "product_id",
            col("active_from").cast("date").alias("first_day"),
            date_sub(col("active_to").cast("date"), 1).alias("last_day"),
            struct(
                "restaurant_id",
                "restaurant_from",
                "active_from",
                "active_to",
                "product_price",
            ).alias("version"),
        )
    )
    product_stats = valid_versions.groupBy("product_id").agg(
        (F.min("version.restaurant_id") != F.max("version.restaurant_id")).alias(
            "is_shared"
        ),
        F.max("first_day").alias("last_start"),
    )
    shared_versions = materialize(
        join_lookup(valid_versions, product_stats.filter("is_shared"), ["product_id"])
    )
    days = explode(sequence("first_day", least("last_day", "last_start")))
    active_by_day = shared_versions.select(
        "product_id", days.alias("day"), col("version").alias("earlier")
    )
    starts_by_day = shared_versions.select(
        "product_id", col("first_day").alias("day"), col("version").alias("later")
    )

    def build_sort_key(side: str) -> Column:
        return struct(f"{side}.active_from", f"{side}.restaurant_id")

    pairs = tiled_join(active_by_day, starts_by_day, ["product_id", "day"]).filter(
        build_sort_key("earlier") < build_sort_key("later")
    )
    a = least("earlier", "later")
    b = greatest("earlier", "later")
    return pairs.filter(a["restaurant_id"] != b["restaurant_id"]).select(
        "product_id",
        a["restaurant_id"].alias("restaurant_a"),
        a["restaurant_from"].alias("from_a"),
        b["restaurant_id"].alias("restaurant_b"),
        b["restaurant_from"].alias("from_b"),
        col("later.active_from").alias("overlap_from"),
        least("earlier.active_to", "later.active_to").alias("overlap_to"),
        (~a["product_price"].eqNullSafe(b["product_price"])).alias("price_differs"),
    )
