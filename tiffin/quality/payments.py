"""Payment quality checks and reconciliation from the outbox to the settlement mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from tiffin.functions import money
from tiffin.operators.keyed import join_lookup
from tiffin.plans import dimensions, payments
from tiffin.storage.scratch import materialize


def find_duplicate_payments(events: DataFrame) -> DataFrame:
    """Find transactions with the same order ID and lines as a transaction with a lower event ID.

    Line order is ignored. Each event's typed lines are sorted and hashed in the stage that
    parses them, which avoids both regrouping the lines and comparing duplicates pairwise.
    """
    payloads = payments.parse_payloads(payments.filter_dated_transactions(events))
    typed_lines = transform(
        "product_payments", lambda item: struct(*payments.extract_line_fields(item))
    )
    transactions = payloads.filter(
        col("order_id").isNotNull() & (size("product_payments") > 0)
    )
    transactions = transactions.withColumn("lines", sort_array(typed_lines))
    total_sum = aggregate(
        array_compact("lines.product_cost"),
        lit(None).cast(money.TOTAL_TYPE),
        lambda total, cost: (money.amount_or_zero(total) + cost).cast(money.TOTAL_TYPE),
    )
    hashed_events = materialize(
        transactions.select(
            "event_id",
            "order_id",
            "event_ts",
            sha2(to_json(struct("order_id", "lines")), 256).alias("digest"),
            size("lines").cast("bigint").alias("line_count"),
            total_sum.alias("total_sum"),
        )
    )
    digest_stats = hashed_events.groupBy("digest").agg(
        F.min("event_id").alias("first_event_id"), count("*").alias("copies")
    )
    return (
        join_lookup(
            hashed_events,
            materialize(digest_stats.filter(col("copies") > 1)),
            ["digest"],
        )
        .filter(col("event_id") != col("first_event_id"))
        .select(
            "event_id",
            "order_id",
            "event_ts",
            "first_event_id",
            "line_count",
            "total_sum",
        )
    )


def find_price_mismatches(priced_lines: DataFrame) -> DataFrame:
    """Count and sum differences between charged and menu prices per restaurant and product."""
    difference = col("price") - col("product_price")
    overcharge = when(
        difference != 0, money.extended_price(col("quantity"), difference)
    )
    return (
        priced_lines.groupBy("restaurant_id", "product_id")
        .agg(
            count(difference).alias("compared_lines"),
            count_if(difference > 0).alias("lines_above"),
            count_if(difference < 0).alias("lines_below"),
            money.sum_or_zero(overcharge).alias("net_difference"),
        )
        .filter(col("lines_above") + col("lines_below") > 0)
    )


def unpaid(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return closed orders that have no payment lines and are therefore never settled."""
    paid_order_keys = lines.select(col("order_id").alias("order_key")).distinct()
    return orders.filter(dimensions.is_closed()).join(
        paid_order_keys, "order_key", "left_anti"
    )


def reconcile(lines: DataFrame, placed_orders: DataFrame) -> DataFrame:
    """Aggregate all payment lines by event date and outcome: settled, or the exclusion reason."""
    event_totals = lines.groupBy("event_id", "event_ts", "order_id").agg(
        count("*").alias("lines"),
        F.sum("product_cost").alias("cost"),
        F.sum("bonus_payment").alias("bonus"),
    )
    bucket = (
        when(col("restaurant_from").isNull(), "order_held")
        .when(dimensions.is_closed(), "settled")
        .otherwise("not_closed")
    )
    orders = placed_orders.select(
        col("order_key").alias("order_id"), bucket.alias("bucket")
    )
    grouped = join_lookup(event_totals, orders, ["order_id"], "left").groupBy(
        col("event_ts").cast("date").alias("event_date"),
        coalesce("bucket", lit("order_unknown")).alias("bucket"),
    )
    return grouped.agg(
        F.sum("lines").alias("line_count"),
        count("*").alias("event_count"),
        money.sum_or_zero("cost").alias("total_sum"),
        money.sum_or_zero("bonus").alias("bonus_payment_sum"),
    )
