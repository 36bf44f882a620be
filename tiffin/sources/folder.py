"""Read source tables stored as `<name>.parquet` files or directories under a base path."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tiffin.functions import times
from tiffin.operators.key_filters import split_by_duplicate_keys
from tiffin.operators.keyed import first_per_key
from tiffin.operators.partitions import is_large, repartition_if_small, union_all
from tiffin.sources import mark_logs
from tiffin.sources.schemas import COLLECTIONS, FEED_TABLES, TABLE_SCHEMAS
from tiffin.storage.marks import Watermark


class ChangeSource(Protocol):
    """Input interface for the star schema, implemented by the sources and the staging layer."""

    def feed(self, collection: str) -> DataFrame:
        """Return every delivered version of a collection's documents."""

    def events(self, after: int | None = None) -> DataFrame:
        """Return deduplicated outbox events, optionally only those with an ID above `after`."""


def union_collections(read_collection: Callable[[str], DataFrame]) -> DataFrame:
    """Union all three collections, adding a leading `collection` column to identify each."""
    return union_all(
        read_collection(name).select(lit(name).alias("collection"), "*")
        for name in COLLECTIONS
    )


def is_event() -> Column:
    """Return a predicate matching outbox rows that are events; event IDs start at 1."""
    return col("id") > 0


def deduplicate_events(outbox: DataFrame) -> DataFrame:
    """Deduplicate redelivered events. Rows with the same ID are identical in all columns.

    The key excludes the payload, so it is never hashed and is only read when needed. It includes
    the timestamp and type so that filters on them are still pushed down to the scan. For a large
    outbox, only duplicated events are shuffled.
    """
    events = outbox.filter(is_event())
    key = ["id", "event_ts", "event_type"]
    if not is_large(events):
        return first_per_key(repartition_if_small(events, "id"), key, ["id"])
    duplicate_events, unique_events = split_by_duplicate_keys(events, ["id"])
    return unique_events.union(first_per_key(duplicate_events, key, ["id"]))


@dataclass(frozen=True)
class Sources:
    """Reader for both source systems; `limits` excludes rows past the given watermarks."""

    spark: SparkSession
    location: str
    limits: Mapping[str, Watermark] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        """Read a full source table with its declared schema."""
        reader = self.spark.read.schema(TABLE_SCHEMAS[name])
        return reader.parquet(f"{self.location}/{name}.parquet")

    def feed(self, collection: str) -> DataFrame:
        """Read the change feed for `restaurants`, `users` or `orders`."""
        return self._limited(
            self.table(FEED_TABLES[collection]), collection, "update_ts"
        )

    def outbox(self) -> DataFrame:
        """Read the bonus system's raw event log, including duplicates."""
        return self._limited(self.table("bonus_outbox"), "outbox", "id")

    def events(self, after: int | None = None) -> DataFrame:
        """Return deduplicated bonus events, optionally only those with an ID above `after`."""
        outbox = self.outbox()
        return deduplicate_events(
            outbox if after is None else outbox.filter(col("id") > after)
        )

    def marks(self, layer: str) -> dict[str, Watermark]:
        """Return the current `staging` or `core` watermarks, as logged by previous runs."""
        return mark_logs.collect_watermarks(self.table(f"{layer}_marks"), layer)

    def up_to(self, **watermarks: Watermark) -> "Sources":
        """Return a copy that excludes rows past `watermarks`, keyed by collection or `outbox`."""
        return replace(self, limits=watermarks)

    def as_last_staged(self) -> "Sources":
        """Return the sources as of the last logged staging run."""
        return self.up_to(**self.marks("staging"))

    def _limited(self, df: DataFrame, key: str, column: str) -> DataFrame:
        if key not in self.limits:
            return df
        return df.filter(col(column) <= times.literal(self.limits[key]))
