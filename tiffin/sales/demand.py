"""Restaurant demand metrics: order timing, order values and distinct customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    lit,
    try_divide,
    xxhash64,
)

from tiffin.functions import times
from tiffin.operators.quantiles import compute_approx_percentiles
from tiffin.plans.dimensions import CANCELLED, is_closed
from tiffin.sales.statements import ALL
from tiffin.storage.scratch import materialize
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Marts

# 2^13 registers give a standard error of about 1.2% in at most 8 KB.
SKETCH_PRECISION = 13


def compute_weekly_demand(orders: DataFrame) -> DataFrame:
    """Compute order counts and cancellation rate per restaurant, weekday (Monday = 1) and hour."""
    weekday = (F.weekday(col("order_ts").cast("date")) + 1).alias("weekday")
    counts = orders.groupBy(
        "restaurant_id", weekday, hour("order_ts").alias("hour")
    ).agg(
        count("*").alias("order_count"),
        count_if(is_closed()).alias("closed_count"),
        count_if(col("order_status") == CANCELLED).alias("cancelled_count"),
    )
    finished_count = col("closed_count") + col("cancelled_count")
    return counts.withColumn(
        "cancel_rate", try_divide("cancelled_count", finished_count)
    )


def estimate_order_value_quantiles(settled_orders: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of each restaurant's settled order values."""
    order_values = settled_orders.select(
        "restaurant_id", col("orders_total_sum").alias("value")
    )
    percentiles = {"p50": 50, "p90": 90, "p99": 99}
    estimates = compute_approx_percentiles(
        materialize(order_values.dropna()), ["restaurant_id"], "value", percentiles
    )
    return estimates.withColumnsRenamed({"count": "order_count", "max": "max_value"})


def get_customer_sketch_table(marts: Marts) -> Table:
    """Return the mart table that stores the output of `build_monthly_customer_sketches`."""
    ddl = "restaurant_id string, month string, order_count bigint, customers binary"
    return marts.table("dm_customer_sketches", ddl, "restaurant_id", "month")


def build_monthly_customer_sketches(orders: DataFrame) -> DataFrame:
    """Count closed orders and build a HyperLogLog sketch of user IDs per restaurant and month."""
    closed_orders = orders.filter(is_closed()).dropna(
        subset=["restaurant_id", "user_id", "order_ts"]
    )
    # Hash the IDs first, since the sketch would otherwise ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("user_id"), SKETCH_PRECISION)
    return closed_orders.groupBy(
        "restaurant_id", times.format_month(col("order_ts")).alias("month")
    ).agg(count("*").alias("order_count"), sketch.alias("customers"))


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and overall distinct customers from sketches, without rescanning orders."""
    overall = sketches.groupBy("restaurant_id", lit(ALL).alias("month")).agg(
        F.sum("order_count").alias("order_count"),
        hll_union_agg("customers").alias("customers"),
    )
    return sketches.unionByName(overall).withColumn(
        "customers", hll_sketch_estimate("customers")
    )
