"""Forecast daily closed orders for each restaurant.

Most restaurants have too few orders to estimate their own weekly seasonality, so the forecast
multiplies each restaurant's exponentially smoothed level by a global weekday factor.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    floor,
    get,
    greatest,
    lit,
    sequence,
    when,
)

from tiffin.plans.dimensions import is_closed

# Weight of each week of history relative to the following week.
WEEKLY_DECAY = 0.8


def count_daily_orders(orders: DataFrame) -> DataFrame:
    """Count closed `orders` per restaurant and `day`. Days with no closed orders are omitted."""
    closed_orders = orders.filter(is_closed()).dropna(
        subset=["restaurant_id", "order_ts"]
    )
    grouped = closed_orders.groupBy(
        "restaurant_id", col("order_ts").cast("date").alias("day")
    )
    return grouped.agg(count("*").alias("orders"))


def forecast(daily_orders: DataFrame, first_day: date, days: int) -> DataFrame:
    """Return `predicted_orders` for `days` days starting at `first_day`, using only earlier data."""
    age = datediff(lit(first_day), "day")
    history = daily_orders.filter(col("day") < first_day).select(
        "restaurant_id",
        age.alias("age"),
        F.weekday("day").alias("weekday"),
        (col("orders") * F.pow(lit(WEEKLY_DECAY), floor((age - 1) / 7))).alias(
            "weighted"
        ),
    )

    # Exposure is the total weight of all days since the first order, including days with no orders.
    # Use at least a week so that one busy opening day does not inflate the level.
    span = greatest(F.max("age"), lit(7))
    oldest_weight = F.pow(lit(WEEKLY_DECAY), floor(span / 7))
    exposure = 7 * (1 - oldest_weight) / (1 - WEEKLY_DECAY) + (span % 7) * oldest_weight
    levels = history.groupBy("restaurant_id").agg(
        (F.sum("weighted") / exposure).alias("level")
    )

    # Add-one smoothing prevents a short history from producing a zero weekday factor.
    weekday_totals = [
        F.sum(when(col("weekday") == weekday, col("weighted")).otherwise(0)) + 1
        for weekday in range(7)
    ]
    factors = history.agg(
        array(*[7 * total / (F.sum("weighted") + 7) for total in weekday_totals])
    )

    horizon = sequence(lit(first_day), lit(first_day + timedelta(days=days - 1)))
    predicted = col("level") * get(factors.scalar(), F.weekday("day"))
    return levels.withColumn("day", explode(horizon)).select(
        "restaurant_id", "day", predicted.alias("predicted_orders")
    )
