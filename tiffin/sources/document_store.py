"""Incremental reads from a document store through a configurable Spark connector."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import TimestampType

from tiffin.functions import times
from tiffin.operators.batches import Batch, get_next_batch
from tiffin.sources.extended_json import to_feed


@dataclass(frozen=True)
class Collection:
    """A document collection, defined by its connector format, options and document schema.

    If `cap` is set, each pull is limited to approximately that many changes, oldest first.
    """

    spark: SparkSession
    format: str
    options: Mapping[str, str] = field(repr=False)
    schema: str
    id_field: str = "_id"
    cap: int | None = None

    def pull(self, watermark: datetime) -> tuple[Batch, DataFrame] | None:
        """Return the next batch after `watermark` and its feed rows; zoned timestamps use UTC."""
        reader = self.spark.read.format(self.format).options(**self.options)
        documents = reader.schema(self.schema).load()
        # Filter on the connector's native column and type so pushdown can use the store's index.
        is_tz_aware = isinstance(documents.schema["update_ts"].dataType, TimestampType)
        lower_bound = (
            lit(watermark.replace(tzinfo=UTC))
            if is_tz_aware
            else times.literal(watermark)
        )
        feed = to_feed(documents.filter(col("update_ts") > lower_bound), self.id_field)
        batch = get_next_batch(
            feed, "update_ts", watermark, self.cap, key=["object_id"]
        )
        return batch and (batch, feed.filter(batch.condition))
