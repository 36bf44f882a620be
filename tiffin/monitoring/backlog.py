"""Measure the backlog after each watermark and plan the batches needed to load it."""

from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    percentile_approx,
    sequence,
    when,
)

from tiffin.functions import times
from tiffin.operators.batches import MAX_BATCH_SIZE, get_next_batch
from tiffin.operators.chains import follow_chain
from tiffin.operators.keyed import first_per_key
from tiffin.operators.partitions import union_all
from tiffin.operators.quantiles import SKETCH_ACCURACY
from tiffin.operators.sequences import (
    add_window_columns,
    next_row,
    previous_row,
    count_before,
    sum_before,
)
from tiffin.plans.documents import CHANGE_KEY
from tiffin.plans.payments import is_transaction
from tiffin.sources.folder import Sources
from tiffin.sources.mark_logs import FEED_BY_LOAD


def compute_backlog(watermarks: DataFrame, sources: Sources) -> DataFrame:
    """Return the pending row count, key count and next watermark for each of the ten loads."""

    def get_pending_rows(load: Row) -> DataFrame:
        if load.workflow_key == "outbox":
            pending = sources.outbox().filter(col("id") > load.mark_id)
            key = "id"
            watermark_col = col("id").alias("mark_id")
        elif load.workflow_key == "fct_product_sales":
            is_new = col("event_ts") > times.literal(load.mark_ts)
            pending = sources.outbox().filter(is_transaction() & is_new)
            key = "id"
            watermark_col = col("event_ts").alias("mark_ts")
        else:
            feed = sources.feed(FEED_BY_LOAD[load.workflow_key])
            pending = feed.filter(col("update_ts") > times.literal(load.mark_ts))
            key = "object_id"
            watermark_col = col("update_ts").alias("mark_ts")
        load_columns = [
            lit(load[column]).alias(column) for column in ("layer", "workflow_key")
        ]
        return pending.select(
            *load_columns, col(key).cast("string").alias("key"), watermark_col
        )

    # Collect the watermarks as literals so that each scan can skip files that are already loaded.
    combined = union_all([watermarks, *map(get_pending_rows, watermarks.collect())])
    return combined.groupBy("layer", "workflow_key").agg(
        F.count("key").alias("waiting_rows"),
        count_distinct("key").alias("waiting_keys"),
        F.max("mark_ts").alias("next_mark_ts"),
        F.max("mark_id").alias("next_mark_id"),
    )


def get_capped_changes(
    feed: DataFrame, watermark: datetime, cap: int = MAX_BATCH_SIZE
) -> DataFrame:
    """Return the next capped batch with its `next_mark`, keeping the maximum value per change."""
    batch = get_next_batch(feed, "update_ts", watermark, cap, key=["object_id"])
    batch_df = feed.filter(batch.condition) if batch else feed.limit(0)
    next_watermark = times.literal(batch.next_mark if batch else watermark).alias(
        "next_mark"
    )
    changes = first_per_key(batch_df, CHANGE_KEY, [desc("object_value")])
    return changes.select(*CHANGE_KEY, "object_value", next_watermark)


def plan_catch_up_batches(pending: DataFrame, cap: int = MAX_BATCH_SIZE) -> DataFrame:
    """Plan the capped batches that drain `pending`: feed rows with `collection` and `mark` columns.

    Each batch boundary depends on the previous one, so every possible batch is modeled as a step
    between two cumulative change counts. The plan is the chain of steps starting at offset 0.
    """
    change_counts = pending.groupBy("collection", "mark", "update_ts").agg(
        count_distinct("object_id").alias("changes")
    )
    cumulative_counts = add_window_columns(
        change_counts,
        ["collection"],
        ["update_ts"],
        before=sum_before(col("changes")),
        successor=next_row("update_ts"),
    )
    offset = col("before")
    end_offset = col("before") + col("changes")
    # A batch ends at the timestamp where it reaches `cap` changes, or else at the last timestamp.
    min_start = greatest(offset - cap + 1, lit(0))
    max_start = when(col("successor").isNull(), offset).otherwise(
        least(offset, end_offset - cap)
    )
    steps = cumulative_counts.filter(min_start <= max_start).select(
        "collection",
        "mark",
        col("update_ts").alias("to_mark"),
        explode(sequence(min_start, max_start)).alias("start"),
        end_offset.alias("end"),
    )
    batches = follow_chain(steps, "collection", reach=2 * cap)
    runs = add_window_columns(
        batches,
        ["collection"],
        ["start"],
        done=count_before(),
        last=previous_row("to_mark"),
    )
    return runs.select(
        "collection",
        (col("done") + 1).alias("run_no"),
        coalesce("last.to_mark", "mark").alias("from_mark"),
        "to_mark",
        (col("end") - col("start")).alias("changes"),
    )


def plan_backfill_ranges(feed: DataFrame, count: int) -> DataFrame:
    """Split a feed into `count` similarly sized `update_ts` ranges and report exact row counts."""
    position = times.epoch_micros(col("update_ts")).cast("double")
    timestamps = feed.filter(times.is_known_time("update_ts")).select(
        "update_ts", position.alias("position")
    )
    fractions = [i / count for i in range(1, count + 1)]
    boundaries = (
        timestamps.agg(
            percentile_approx("position", fractions, SKETCH_ACCURACY)
        ).first()[0]
        or []
    )

    range_number = sum(
        ((col("position") > boundary).cast("int") for boundary in boundaries[:-1]),
        lit(1),
    )
    range_stats = timestamps.groupBy(range_number.alias("own_range")).agg(
        F.count("*").alias("rows"), F.max("update_ts").alias("latest")
    )
    # Propagate each non-empty range's maximum timestamp to all later ranges, which may be empty.
    propagated = range_stats.withColumn(
        "range_no", explode(sequence("own_range", lit(count)))
    )
    is_current_range = col("own_range") == col("range_no")
    previous_upper_ts = F.max(when(~is_current_range, col("latest")))
    return propagated.groupBy("range_no").agg(
        coalesce(previous_upper_ts, times.literal(times.TIME_FLOOR)).alias("lower_ts"),
        F.max("latest").alias("upper_ts"),
        F.sum(when(is_current_range, col("rows")).otherwise(0)).alias("row_count"),
    )
