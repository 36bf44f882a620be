"""Source delivery metrics: volume, duplicates, late arrivals and outages."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, sha2, struct, unhex

from tiffin.functions import times
from tiffin.operators.batches import MAX_BATCH_SIZE
from tiffin.operators.sequences import add_window_columns, max_before, previous_row
from tiffin.plans.payments import filter_dated_transactions
from tiffin.sources.folder import is_event
from tiffin.storage.scratch import materialize

RUN_INTERVAL = times.QUARTER_HOUR


def profile_feeds_by_day(feeds: DataFrame, cap: int = MAX_BATCH_SIZE) -> DataFrame:
    """Report rows, changes, documents, conflicts and peak interval volume per `collection` and day."""
    timestamped = feeds.filter(times.is_known_time("update_ts"))
    # Compare values by hash to avoid shuffling the full documents.
    hashed = timestamped.withColumn("digest", unhex(sha2("object_value", 256)))
    changes = materialize(
        hashed.groupBy("collection", "object_id", "update_ts")
        .agg(
            count("*").alias("rows"),
            (F.min("digest") != F.max("digest")).alias("conflict"),
        )
        .withColumn("change_date", col("update_ts").cast("date"))
    )
    group_keys = ["collection", "change_date"]

    interval_stats = changes.groupBy(
        *group_keys, times.floor_to(col("update_ts"), RUN_INTERVAL)
    ).agg(
        F.sum("rows").alias("rows"),
        count("*").alias("slot_changes"),
        count_if("conflict").alias("conflicts"),
    )
    volume = interval_stats.groupBy(*group_keys).agg(
        F.sum("rows").alias("row_count"),
        F.sum("slot_changes").alias("changes"),
        F.sum("conflicts").alias("conflicts"),
        F.max("slot_changes").alias("peak_changes"),
        count_if(col("slot_changes") > cap).alias("slots_over_cap"),
    )

    # Deduplicate first so that the window processes one row per document and day.
    first_date = F.min("change_date").over(
        Window.partitionBy("collection", "object_id")
    )
    document_counts = (
        changes.select(*group_keys, "object_id")
        .distinct()
        .withColumn("is_new", col("change_date") == first_date)
        .groupBy(*group_keys)
        .agg(count("*").alias("objects"), count_if("is_new").alias("new_objects"))
    )
    count_cols = ["row_count", "changes", "objects", "new_objects", "conflicts"]
    return volume.join(document_counts, group_keys).select(
        *group_keys, *count_cols, "peak_changes", "slots_over_cap"
    )


def find_event_gaps(
    outbox: DataFrame, threshold: timedelta = RUN_INTERVAL
) -> DataFrame:
    """Find gaps between consecutive events that are longer than `threshold`.

    Such a gap cannot fit in a time bucket of that size, so only each bucket's first and last
    events are needed.
    """
    event = struct("event_ts", "id")
    buckets = (
        outbox.filter(is_event() & times.is_known_time("event_ts"))
        .groupBy(times.floor_to(col("event_ts"), threshold).alias("slot"))
        .agg(F.min(event).alias("first"), F.max(event).alias("last"))
    )
    previous_event = col("earlier.last")
    next_event = col("first")
    gaps = add_window_columns(
        buckets, [], ["slot"], earlier=previous_row("last")
    ).select(
        previous_event["event_ts"].alias("silent_from"),
        next_event["event_ts"].alias("silent_to"),
        times.micros_between(previous_event["event_ts"], next_event["event_ts"]).alias(
            "silent_micros"
        ),
        previous_event["id"].alias("last_id"),
        next_event["id"].alias("next_id"),
    )
    return gaps.filter(col("silent_micros") > threshold // times.MICROSECOND)


def find_late_transactions(outbox: DataFrame) -> DataFrame:
    """Find transactions whose event time is at or before the maximum of earlier commits."""
    events = filter_dated_transactions(outbox.filter(is_event()))
    events = events.select(col("id").alias("event_id"), "event_ts").distinct()
    with_watermark = add_window_columns(
        events, [], ["event_id"], running_mark=max_before(col("event_ts"))
    )
    lateness = times.micros_between(col("event_ts"), col("running_mark"))
    return with_watermark.withColumn("late_micros", lateness).filter(
        col("late_micros") >= 0
    )
