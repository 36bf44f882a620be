"""Compact an event log by removing the duplicates appended by repeated runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length

from tiffin.sources.folder import is_event, deduplicate_events
from tiffin.sources.schemas import OUTBOX_SCHEMA
from tiffin.storage.layout import Layout
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Staging


def get_event_archive(staging: Staging) -> Table:
    """Return the table of compacted events, partitioned by day."""
    ddl = f"{OUTBOX_SCHEMA}, event_day string"
    layout = Layout(day_column="event_day", large_days=True)
    return staging.table("bonussystem_events_by_day", ddl, "id", layout=layout)


def compact_events(archive: Table, events_df: DataFrame) -> int:
    """Overwrite the archive with deduplicated events. The input may be read from the archive."""
    return archive.replace(
        deduplicate_events(events_df).withColumn("event_day", _event_day())
    )


def summarize_archive_by_day(archive: Table, events_df: DataFrame) -> DataFrame:
    """Return the event count, id range, payload size and duplicates removed per archived day."""
    stats_df = (
        archive.read()
        .groupBy("event_day")
        .agg(
            count("*").alias("events"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.sum(coalesce(octet_length("event_value"), lit(0))).alias("payload_bytes"),
        )
    )
    raw_counts_df = (
        events_df.filter(is_event()).groupBy(_event_day().alias("event_day")).count()
    )
    duplicate_count = (col("count") - col("events")).alias("copies_removed")
    return stats_df.join(raw_counts_df, "event_day").select(
        *stats_df.columns, duplicate_count
    )


def _event_day() -> Column:
    return coalesce(col("event_ts").cast("date").cast("string"), lit("unknown"))
