"""The typed base tables of the model, computed from a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tiffin.operators.intervals import add_active_to
from tiffin.operators.sequences import add_window_columns, next_row
from tiffin.plans.dimensions import ORDER_COLUMNS
from tiffin.plans.star import Star


def order_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all order versions as typed rows, flagging the current one with `is_latest`."""
    versions = Star.from_folder(spark, source_dir).order_versions
    with_successor = add_window_columns(
        versions, ["order_key"], ["update_ts"], successor=next_row("update_ts")
    )
    return with_successor.select(
        *ORDER_COLUMNS, col("successor").isNull().alias("is_latest")
    )


def payment_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one typed row per product payment in a bonus transaction."""
    return Star.from_folder(spark, source_dir).lines


def sales_asof_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each payment line with the menu item valid at its event timestamp.

    Uses exact bounds, as the product dimension's truncated bounds leave sales unmatched on days
    when the menu changes.
    """
    return Star.from_folder(spark, source_dir).priced_lines.select(
        "event_id",
        "line_no",
        "product_id",
        "event_ts",
        "restaurant_id",
        "restaurant_from",
        "product_name",
        "product_price",
    )


def restaurant_validity_unkeyed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return validity intervals that each end at the next restaurant's update timestamp.

    This reproduces an unpartitioned `lead`, for comparison with a warehouse loaded that way.
    `is_empty` flags the restaurants that lost all their orders in such a warehouse.
    """
    latest = Star.from_folder(spark, source_dir).latest_restaurants
    restaurants = latest.select("restaurant_id", "restaurant_name", "active_from")
    intervals = add_active_to(restaurants, key=[], order=["restaurant_id"])
    return intervals.withColumn("is_empty", col("active_to") <= col("active_from"))
