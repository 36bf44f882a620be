"""Order status transitions and their durations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, equal_null

from tiffin.functions import times
from tiffin.operators.quantiles import compute_exact_percentiles
from tiffin.operators.sequences import add_window_columns, previous_row
from tiffin.storage.scratch import materialize


def get_status_transitions(versions: DataFrame) -> DataFrame:
    """Return each order status change, with the time spent in the previous status as `micros`."""
    statuses = versions.filter(col("order_status").isNotNull())
    statuses = statuses.select("order_key", "update_ts", "order_status")
    previous = previous_row("order_status", "update_ts")
    updates = add_window_columns(
        statuses, ["order_key"], ["update_ts"], earlier=previous
    )
    changes = updates.filter(~equal_null("order_status", "earlier.order_status")).drop(
        "earlier"
    )
    transitions = add_window_columns(
        changes, ["order_key"], ["update_ts"], earlier=previous
    )
    return transitions.filter(col("earlier").isNotNull()).select(
        "order_key",
        col("earlier.order_status").alias("from_status"),
        col("order_status").alias("to_status"),
        times.micros_between(col("earlier.update_ts"), col("update_ts")).alias(
            "micros"
        ),
    )


def aggregate_transition_times(versions: DataFrame) -> DataFrame:
    """Compute transition counts and duration percentiles for each pair of statuses."""
    transitions = materialize(get_status_transitions(versions))
    group_keys = ["from_status", "to_status"]
    counts = transitions.groupBy(*group_keys).agg(
        count("*").alias("transitions"),
        count_distinct("order_key").alias("order_count"),
    )
    percentiles = {"median_micros": 50, "p95_micros": 95, "max_micros": 100}
    return counts.join(
        compute_exact_percentiles(transitions, group_keys, "micros", percentiles),
        group_keys,
    )
