"""Train and apply the models using a time-based split of a folder of source tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tiffin.functions import times
from tiffin.models import cancellations, demand, recommendations
from tiffin.plans.star import Star
from tiffin.storage.scratch import materialize, create_scratch_folder


def order_cancellation_model(
    spark: SparkSession, source_dir: str, cutoff: datetime = datetime(2024, 2, 1)
) -> DataFrame:
    """Train and save a cancellation model on orders before `cutoff`, then score later orders."""
    orders = materialize(Star.from_folder(spark, source_dir).latest_orders)
    is_before_cutoff = col("order_ts") < times.literal(cutoff)
    model_dir = create_scratch_folder(spark, "model")
    cancellations.train(orders.filter(is_before_cutoff), model_dir)
    scored = cancellations.score(orders.filter(~is_before_cutoff), model_dir)
    return scored.select("order_key", cancellations.label(), "cancel_probability")


def restaurant_demand_forecast(
    spark: SparkSession, source_dir: str, first_day: date = date(2024, 2, 16)
) -> DataFrame:
    """Return two weeks of predicted and actual closed orders per restaurant and day."""
    daily_orders = materialize(
        demand.count_daily_orders(Star.from_folder(spark, source_dir).latest_orders)
    )
    predictions = demand.forecast(daily_orders, first_day, days=14)
    return predictions.join(daily_orders, ["restaurant_id", "day"], "left").select(
        "restaurant_id",
        col("day").alias("forecast_date"),
        coalesce("orders", lit(0)).alias("actual_orders"),
        "predicted_orders",
    )


def product_recommendations(
    spark: SparkSession, source_dir: str, cutoff: datetime = datetime(2024, 2, 1)
) -> DataFrame:
    """Recommend ten products each user has not yet bought, based on purchases before `cutoff`."""
    star = Star.from_folder(spark, source_dir)
    training_lines = star.lines.filter(col("event_ts") < times.literal(cutoff))
    purchases = recommendations.get_purchases(training_lines, star.latest_orders)
    return recommendations.recommend(purchases, count=10)
