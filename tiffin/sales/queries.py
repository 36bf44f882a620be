"""Sales reports over a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.plans.dimensions import explode_menus
from tiffin.plans.star import Star
from tiffin.sales import demand, products, statements
from tiffin.storage.warehouse import Warehouse


def settlement_monthly_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build monthly restaurant statements with subtotals, grand total and distinct order counts."""
    return statements.build_monthly_statements(
        Star.from_folder(spark, source_dir).settled_orders
    )


def restaurant_rolling_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each restaurant's daily sales, rolling seven-day totals and cumulative reward."""
    return statements.compute_rolling_sales(
        Star.from_folder(spark, source_dir).settlement
    )


def settlement_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find outliers in each restaurant's daily settlement totals for review before payout."""
    return statements.find_outlier_days(Star.from_folder(spark, source_dir).settlement)


def top_products_per_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top five products by settled revenue per restaurant and month."""
    star = Star.from_folder(spark, source_dir)
    return products.find_best_sellers(
        star.lines, star.orders, explode_menus(star.menu_versions), count=5
    )


def approx_hot_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find products that account for at least 0.1% of payment lines."""
    return products.find_hot_products(
        Star.from_folder(spark, source_dir).lines, one_in=1000
    )


def frequent_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find bundle candidates: product pairs and triples purchased in at least five orders."""
    lines = Star.from_folder(spark, source_dir).lines
    return products.find_bundle_candidates(lines, min_baskets=5, max_size=3)


def hourly_order_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each restaurant's order counts and cancellation rate by weekday and hour."""
    return demand.compute_weekly_demand(Star.from_folder(spark, source_dir).orders)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of settled order value per restaurant."""
    return demand.estimate_order_value_quantiles(
        Star.from_folder(spark, source_dir).settled_orders
    )


def approx_restaurant_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each restaurant's monthly and overall distinct customers from stored sketches."""
    table = demand.get_customer_sketch_table(Warehouse.temporary(spark).marts)
    orders = Star.from_folder(spark, source_dir).latest_orders
    table.merge(demand.build_monthly_customer_sketches(orders))
    return demand.estimate_distinct_customers(table.read())
