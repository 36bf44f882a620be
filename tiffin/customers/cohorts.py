"""User cohort retention analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff

from tiffin.functions import times
from tiffin.plans.dimensions import is_closed


def weekly_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly retention, with cohorts defined by the week of a user's first closed order.

    Both windows have one row per week in each partition, regardless of order count or cohort size.
    """
    closed_orders = orders.filter(is_closed()).dropna(subset=["user_id", "order_ts"])
    user_weeks = closed_orders.groupBy(
        "user_id", times.week_start(col("order_ts")).alias("week")
    ).count()
    user_weeks = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    activity = user_weeks.groupBy("cohort_week", weeks_since).agg(
        F.sum("count").alias("order_count"), count("*").alias("active_users")
    )
    # Every user is active in the cohort's first week, so the maximum equals the cohort size.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    cohort_stats = activity.withColumn("cohort_users", cohort_users)
    return cohort_stats.withColumn(
        "retention", col("active_users") / col("cohort_users")
    )
