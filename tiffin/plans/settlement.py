"""Daily sales, fees and payouts per restaurant."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tiffin.functions import money

REPORT_KEY = ["restaurant_id", "restaurant_from", "settlement_date"]
# `orders_count` is the quantity of products sold; report consumers know it by that name.
MEASURES = [
    "orders_count",
    "orders_total_sum",
    "orders_bonus_payment_sum",
    "orders_bonus_granted_sum",
    "order_processing_fee",
    "restaurant_reward_sum",
]


def aggregate_line_totals(lines: DataFrame, *key: str) -> DataFrame:
    """Aggregate payment lines into the six measures by `key`. Fees are computed per line first."""
    cost = col("product_cost")
    amounts = [
        "quantity",
        "product_cost",
        "bonus_payment",
        "bonus_grant",
        money.processing_fee(cost),
        money.restaurant_reward(cost, col("bonus_payment")),
    ]
    totals = [
        money.total(amount).alias(name) for name, amount in zip(MEASURES, amounts)
    ]
    return lines.groupBy(*key).agg(*totals)


def sum_measures() -> list[Column]:
    """Return sum expressions that roll up the six measures, keeping their column names."""
    return [money.total(name).alias(name) for name in MEASURES]


def settlement_date() -> Column:
    """Return the settlement date, which is the date the order was placed."""
    return col("order_ts").cast("date").alias("settlement_date")


def build_settlement_report(settled_orders: DataFrame) -> DataFrame:
    """Sum the measures of closed orders per restaurant version and day."""
    grouped = settled_orders.groupBy(
        "restaurant_id", "restaurant_from", settlement_date(), "restaurant_name"
    )
    return grouped.agg(*sum_measures())


def aggregate_daily_totals(report: DataFrame) -> DataFrame:
    """Roll up a settlement report by restaurant and day, treating null measures as 0."""
    return report.groupBy("restaurant_id", "settlement_date").agg(
        money.sum_or_zero("orders_total_sum").alias("day_total"),
        money.sum_or_zero("order_processing_fee").alias("day_fee"),
        money.sum_or_zero("restaurant_reward_sum").alias("day_reward"),
    )
