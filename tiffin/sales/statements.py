"""Statements, trends and outliers derived from settlement data.

Window functions run over one row per restaurant and day, so partition size is bounded by date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    get,
    grouping_id,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    when,
)

from tiffin.functions import money, times
from tiffin.plans.settlement import aggregate_daily_totals

# Placeholder for a rolled-up dimension in subtotal rows.
ALL = "ALL"

# Outlier threshold in median absolute deviations (MAD), and the minimum days per restaurant.
OUTLIER_DEVIATIONS = 5
OUTLIER_MIN_DAYS = 10

_STATEMENT_SUMS = {
    "quantity_sum": "orders_count",
    "total_sum": "orders_total_sum",
    "fee_sum": "order_processing_fee",
    "reward_sum": "restaurant_reward_sum",
}


def build_monthly_statements(settled_orders: DataFrame) -> DataFrame:
    """Aggregate orders by restaurant and month, with subtotals for each and a grand total."""
    month = times.format_month(col("order_ts")).alias("month")
    # Each order belongs to one restaurant and month, so totals at this grain are additive.
    monthly_totals = settled_orders.groupBy("restaurant_id", month).agg(
        count("*").alias("orders"),
        *[
            money.total(measure).alias(name)
            for name, measure in _STATEMENT_SUMS.items()
        ],
    )
    levels = lit(["restaurant_month", "restaurant", "month", "total"])
    statements = monthly_totals.cube("restaurant_id", "month").agg(
        get(levels, grouping_id().cast("int")).alias("level"),
        F.sum("orders").alias("distinct_orders"),
        *[money.total(name).alias(name) for name in _STATEMENT_SUMS],
    )
    labelled = statements.fillna(ALL, ["restaurant_id", "month"])
    return labelled.select(
        "level", "restaurant_id", "month", "distinct_orders", *_STATEMENT_SUMS
    )


def compute_rolling_sales(report: DataFrame) -> DataFrame:
    """Compute gap-filled daily sales per restaurant with seven-day totals and cumulative reward."""
    date_window = Window.partitionBy("restaurant_id").orderBy("settlement_date")
    span_end = coalesce(
        lead("settlement_date").over(date_window) - 1, "settlement_date"
    )
    spans = aggregate_daily_totals(report).withColumn(
        "days", sequence("settlement_date", span_end)
    )
    is_sales_day = col("offset") == 0
    daily_series = spans.select(
        "restaurant_id",
        posexplode("days").alias("offset", "settlement_date"),
        "day_total",
        "day_reward",
    ).withColumns({c: when(is_sales_day, col(c)) for c in ("day_total", "day_reward")})

    def window_sum(column: str, start: int, end: int) -> Column:
        return money.amount_or_zero(
            F.sum(column).over(date_window.rowsBetween(start, end))
        )

    return daily_series.select(
        "restaurant_id",
        "settlement_date",
        money.amount_or_zero("day_total").alias("day_total"),
        window_sum("day_total", -6, 0).alias("week_total"),
        window_sum("day_total", -13, -7).alias("previous_week_total"),
        window_sum("day_reward", Window.unboundedPreceding, 0).alias("reward_to_date"),
    )


def find_outlier_days(report: DataFrame) -> DataFrame:
    """Find outliers in each restaurant's daily totals using the median absolute deviation."""
    day_count = count("*").over(Window.partitionBy("restaurant_id"))
    daily_totals = aggregate_daily_totals(report).withColumn("days", day_count)
    daily_totals = daily_totals.filter(col("days") >= OUTLIER_MIN_DAYS)
    daily_totals = _add_lower_median(daily_totals, "day_total", "median_total")
    abs_deviation = F.abs(col("day_total") - col("median_total")).cast(money.TOTAL_TYPE)
    daily_totals = _add_lower_median(
        daily_totals.withColumn("distance", abs_deviation),
        "distance",
        "median_deviation",
    )
    mad = col("median_deviation")
    return daily_totals.filter(
        (mad > 0) & (col("distance") > mad * OUTLIER_DEVIATIONS)
    ).select(
        "restaurant_id",
        "settlement_date",
        "day_total",
        "median_total",
        "median_deviation",
    )


def _add_lower_median(
    daily_totals: DataFrame, column: str, output_column: str
) -> DataFrame:
    window = Window.partitionBy("restaurant_id")
    is_median_row = row_number().over(window.orderBy(column)) == ceil(col("days") / 2)
    with_median = daily_totals.withColumn(
        output_column, when(is_median_row, col(column))
    )
    return with_median.withColumn(output_column, F.max(output_column).over(window))
