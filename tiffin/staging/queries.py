"""Queries that run extracts into a temporary warehouse and return the stored results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tiffin.functions import times
from tiffin.functions.json_values import DOCUMENT
from tiffin.operators.batches import MAX_BATCH_SIZE
from tiffin.operators.keyed import join_as_struct
from tiffin.operators.partitions import union_all
from tiffin.plans import documents
from tiffin.sources import extended_json, mark_logs
from tiffin.sources.folder import Sources, union_collections
from tiffin.sources.schemas import TABLE_SCHEMAS
from tiffin.staging import compaction
from tiffin.storage.marks import format_watermark
from tiffin.storage.warehouse import Staging, Warehouse


def _read_staged_documents(staging: Staging) -> DataFrame:
    def read_with_watermark(collection: str) -> DataFrame:
        watermark = lit(
            format_watermark(staging.marks.current(collection, times.TIME_FLOOR))
        )
        return staging.documents[collection].read().withColumn("mark", watermark)

    return union_collections(read_with_watermark)


def outbox_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate the event log into daily partitions and return a summary of each day."""
    outbox_df = Sources(spark, source_dir).outbox()
    archive = compaction.get_event_archive(Warehouse.temporary(spark).staging)
    compaction.compact_events(archive, outbox_df)
    return compaction.summarize_archive_by_day(archive, outbox_df)


def documents_to_extended_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert the typed restaurant collection to Extended JSON staging rows."""
    restaurants_df = Sources(spark, source_dir).table("restaurant_collection")
    feed_df = extended_json.to_feed(
        restaurants_df.filter(times.is_known_time("update_ts"))
    )
    update_text = times.format_timestamp(col("update_ts")).alias("update_text")
    return feed_df.select("object_id", "object_value", update_text)
