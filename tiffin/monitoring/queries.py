"""Monitoring reports over a folder of source tables and their watermark logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tiffin.functions import times
from tiffin.monitoring import backlog, delivery
from tiffin.operators.partitions import union_all
from tiffin.sources import mark_logs
from tiffin.sources.folder import Sources, union_collections


def current_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each of the ten loads resumes."""
    sources = Sources(spark, source_dir)
    return union_all(
        mark_logs.get_current_watermarks(sources.table(f"{layer}_marks"), layer)
        for layer in mark_logs.WORKFLOWS
    )


def load_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the number of pending source rows and the next watermark for each load."""
    return backlog.compute_backlog(
        current_marks(spark, source_dir), Sources(spark, source_dir)
    )


def capped_change_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each collection's next capped batch, keeping changes with equal timestamps together."""
    sources = Sources(spark, source_dir)
    watermarks = sources.marks("staging")
    return union_collections(
        lambda name: backlog.get_capped_changes(sources.feed(name), watermarks[name])
    )


def capped_catch_up_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan the capped runs, with their watermarks, needed to drain each collection's backlog."""
    sources = Sources(spark, source_dir)
    watermarks = sources.marks("staging")

    def get_pending_rows(collection: str) -> DataFrame:
        watermark = times.literal(watermarks[collection])
        return (
            sources.feed(collection)
            .filter(col("update_ts") > watermark)
            .withColumn("mark", watermark)
        )

    return backlog.plan_catch_up_batches(union_collections(get_pending_rows))


def approx_backfill_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the order feed by `update_ts` into 32 backfill ranges with similar row counts."""
    return backlog.plan_backfill_ranges(
        Sources(spark, source_dir).feed("orders"), count=32
    )


def feed_delivery_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each feed's daily volume, duplicates, new documents and intervals over the batch cap."""
    return delivery.profile_feeds_by_day(
        union_collections(Sources(spark, source_dir).feed)
    )


def outbox_silences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find event gaps longer than one run interval, which may indicate outages or data loss."""
    return delivery.find_event_gaps(Sources(spark, source_dir).outbox())


def late_outbox_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find late-arriving transactions, which an event-time watermark can skip permanently."""
    return delivery.find_late_transactions(Sources(spark, source_dir).outbox())
