"""History reports built from a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tiffin.history import menus, orders, users
from tiffin.plans.star import Star


def user_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return user name and login validity intervals, ignoring updates that changed neither."""
    return users.name_periods(Star.from_folder(spark, source_dir).user_versions)


def menu_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the products added, removed, repriced or renamed in each menu version."""
    return menus.build_change_log(Star.from_folder(spark, source_dir).menu_versions)


def product_price_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the product dimension compacted into periods of constant price."""
    return menus.price_periods(Star.from_folder(spark, source_dir).menu_versions)


def daily_menu_snapshot(
    spark: SparkSession, source_dir: str, report_date: date = date(2024, 2, 29)
) -> DataFrame:
    """Return each restaurant's name, menu size and price range at the start of every day."""
    return menus.daily_snapshot(Star.from_folder(spark, source_dir).menus, report_date)


def order_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order status transition counts with exact median, p95 and maximum durations."""
    return orders.aggregate_transition_times(
        Star.from_folder(spark, source_dir).order_versions
    )
