"""The six incremental loads of the core layer, each tracked by its own watermark."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from tiffin.core.orders import upsert_orders
from tiffin.core.restaurants import (
    quarantine_menu_items,
    store_products,
    store_restaurants,
)
from tiffin.core.sales import repair_foreign_keys, append_sales
from tiffin.functions import times
from tiffin.operators.batch_keys import BatchKeys
from tiffin.operators.batches import Batch, get_next_batch
from tiffin.operators.keyed import first_per_key
from tiffin.operators.partitions import coalesce_if_tiny
from tiffin.plans import dimensions, documents
from tiffin.session import run_concurrently
from tiffin.sources.folder import ChangeSource
from tiffin.sources.mark_logs import FEED_BY_LOAD
from tiffin.storage.changes import get_last_consumed_version, unseen_changes
from tiffin.storage.scratch import materialize_and_count, scratch_scope
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Core, Staging, Warehouse

# The fact table's watermark is an event id, or a timestamp if the warehouse loads by event time.
SALES_ID_WATERMARK = "fct_product_sales_event_id"
SALES_TIME_WATERMARK = "fct_product_sales"

_MEMBERS_BY_COLLECTION = {
    "users": documents.user_members,
    "restaurants": documents.menu_members,
    "orders": documents.order_members,
}


def parse_or_quarantine_documents(
    core: Core,
    collection: str,
    df: DataFrame,
    extractor: documents.FieldExtractor | None = None,
) -> DataFrame:
    """Parse change feed rows into typed document versions, quarantining malformed rows."""
    is_rejected = ~col("readable")
    parsed_df = documents.sift(df, extractor or _MEMBERS_BY_COLLECTION[collection])
    parsed_df, rejected_count = materialize_and_count(
        parsed_df, is_rejected, dense=True
    )
    if rejected_count:
        core.rejected_documents[collection].insert_missing(
            parsed_df.filter(is_rejected)
        )
    return parsed_df.filter("readable").drop("readable", "object_value")


def _build_batch_key_filter(
    table: Table, batch_df: DataFrame, column: str
) -> Column | None:
    return (
        BatchKeys(batch_df, column).admit_in(table.read(), column)
        if table.version()
        else None
    )


class CoreLoad:
    """A single run of the core load over staged changes.

    Regardless of how changes are batched or where a run fails, the next successful run produces
    the same tables as a full load. The load methods are defined in dependency order.

    With `read_menus_ahead`, the restaurant load also parses menus, saving the product load a scan
    of the change feed. Disable it for runs that do not load products.
    """

    def __init__(self, core: Core, staged: ChangeSource, read_menus_ahead: bool = True):
        self.core = core
        self.staged = staged
        self.read_menus_ahead = read_menus_ahead
        # Cache parsed batches: the restaurant and order feeds are each read by two loads, usually
        # from the same watermark.
        self._taken: dict[tuple, tuple[Batch | None, DataFrame | None]] = {}

    def users(self) -> None:
        """Upsert the current state of changed users."""
        with self._new_versions("users") as versions:
            if versions is not None:
                users = dimensions.to_user_dimension(versions)
                latest = first_per_key(users, ["user_id"], [desc("update_ts")])
                self.core.users.merge(
                    latest,
                    within=_build_batch_key_filter(self.core.users, users, "user_id"),
                )

    def restaurants(self) -> None:
        """Insert new restaurant versions and expire the versions they supersede."""
        with self._new_versions("restaurants") as versions:
            if versions is not None:
                store_restaurants(
                    self.core, dimensions.to_restaurant_dimension(versions)
                )

    def products(self) -> None:
        """Insert products from new restaurant versions and expire superseded product versions."""
        with self._new_versions("products") as versions:
            if versions is not None:
                menus = dimensions.to_restaurant_dimension(versions)
                run_concurrently(
                    self.core.spark,
                    partial(store_products, self.core, menus),
                    partial(quarantine_menu_items, self.core, menus),
                )

    def timestamps(self) -> None:
        """Add the order timestamps of changed orders to the time dimension, regardless of age."""
        with self._new_versions("timestamps") as versions:
            if versions is not None:
                table = self.core.timestamps
                ids = versions.select(
                    dimensions.timestamp_id(col("order_ts")).alias("id")
                )
                time_dim = dimensions.build_time_dimension(coalesce_if_tiny(versions))
                table.insert_missing(
                    time_dim, _build_batch_key_filter(table, ids, "id")
                )

    def orders(self) -> None:
        """Upsert changed orders and retry pending orders whose restaurant has new versions."""
        with self._new_versions("orders") as versions:
            upsert_orders(
                self.core,
                None if versions is None else dimensions.to_order_dimension(versions),
            )

    def sales(self) -> None:
        """Repair foreign keys on existing fact rows and append new transactions.

        The watermark is an event id, which increases in commit order, so late-committed events
        with old timestamps are still loaded.
        """
        repair_foreign_keys(self.core)
        watermark = self.core.marks.current(SALES_ID_WATERMARK, 0)
        events = self.staged.events(after=watermark)
        batch = get_next_batch(events, "id", watermark)
        if batch:
            target_filter = batch._replace(column="event_id").condition
            append_sales(self.core, events.filter(batch.condition), target_filter)
            self.core.marks.log(SALES_ID_WATERMARK, batch.next_mark)

    def sales_by_event_time(self) -> None:
        """Like `sales`, but use an event-time watermark, which skips late-arriving events.

        The watermark advances only to the latest event time written to the fact table.
        """
        repair_foreign_keys(self.core)
        watermark = self.core.marks.current(SALES_TIME_WATERMARK, times.TIME_FLOOR)
        is_new = col("event_ts") > times.literal(watermark)
        append_sales(self.core, self.staged.events().filter(is_new), is_new)
        loaded_batch = get_next_batch(self.core.sales.read(), "event_ts", watermark)
        if loaded_batch:
            self.core.marks.log(SALES_TIME_WATERMARK, loaded_batch.next_mark)

    def side_by_side(self, *loads: Callable[[], None]) -> None:
        """Run independent loads concurrently."""
        run_concurrently(self.core.spark, *loads)

    def products_and_orders(self) -> None:
        """Load the two dimensions the fact table references; users can be loaded in a later run."""
        self.side_by_side(self.restaurants, self.timestamps)
        self.side_by_side(self.products, self.orders)

    @scratch_scope()
    def everything(self) -> None:
        """Run all six loads in dependency order.

        Each dimension validates that its surrogate keys are unique before they are referenced.
        """
        self.side_by_side(self.users, self.restaurants, self.timestamps)
        self.side_by_side(self.products, self.orders)
        self.sales()

    @contextmanager
    def _new_versions(self, watermark_key: str) -> Iterator[DataFrame | None]:
        """Yield unprocessed versions, or None, and advance the watermark if the block succeeds."""
        collection = FEED_BY_LOAD[watermark_key]
        watermark = self.core.marks.current(watermark_key, times.TIME_FLOOR)
        extractor = _MEMBERS_BY_COLLECTION[collection]
        if watermark_key == "restaurants" and not self.read_menus_ahead:
            extractor = documents.restaurant_members
        with self._arrivals(watermark_key) as (consumed_version, changes):
            if (extractor, watermark, consumed_version) not in self._taken:
                batch, df = self._due_rows(collection, watermark, changes)
                if df is not None:
                    df = parse_or_quarantine_documents(
                        self.core, collection, df, extractor
                    )
                self._taken[extractor, watermark, consumed_version] = batch, df
            batch, versions = self._taken[extractor, watermark, consumed_version]
            yield versions
        if batch:
            self.core.marks.log(watermark_key, batch.next_mark)

    @contextmanager
    def _arrivals(self, watermark_key: str) -> Iterator[tuple[int, DataFrame | None]]:
        """Yield the last consumed feed version and the changes since, if the feed is versioned."""
        yield 0, None

    def _due_rows(
        self, collection: str, watermark: datetime, changes: DataFrame | None
    ) -> tuple[Batch | None, DataFrame | None]:
        return _read_after_watermark(self.staged.feed(collection), watermark)


class StagedCoreLoad(CoreLoad):
    """A core load from staging, where exports and streams can add rows behind the watermark.

    Late-arriving rows are detected among the changes staged since the last run, and only the
    affected documents are reprocessed.
    """

    staged: Staging

    def sales(self) -> None:
        """Load late-arriving events at or below the watermark, then run `CoreLoad.sales`."""
        watermark = self.core.marks.current(SALES_ID_WATERMARK, 0)
        event_log = self.staged.event_log
        with unseen_changes(
            self.core.seen_versions, SALES_ID_WATERMARK, event_log
        ) as changes:
            if changes is not None and watermark:
                late_events = changes.filter(col("id") <= watermark)
                if late_keys := BatchKeys(late_events, "id"):
                    append_sales(
                        self.core, late_events, late_keys.admit("id", "event_id")
                    )
        super().sales()

    @contextmanager
    def _arrivals(self, watermark_key: str) -> Iterator[tuple[int, DataFrame | None]]:
        change_log = self.staged.changes[FEED_BY_LOAD[watermark_key]]
        with unseen_changes(
            self.core.seen_versions, watermark_key, change_log
        ) as changes:
            yield get_last_consumed_version(
                self.core.seen_versions, watermark_key, change_log
            ), changes

    def _due_rows(
        self, collection: str, watermark: datetime, changes: DataFrame | None
    ) -> tuple[Batch | None, DataFrame | None]:
        change_log = self.staged.changes[collection]
        batch, df = _read_after_watermark(
            change_log.read(since=watermark + times.MICROSECOND), watermark
        )
        if changes is None or watermark == times.TIME_FLOOR:
            return batch, df
        is_behind_watermark = col("update_ts") <= times.literal(watermark)
        if late_keys := BatchKeys(
            changes.filter(is_behind_watermark), "object_id", "update_ts"
        ):
            # Reread later versions of these documents too, as they determine a late row's effect.
            recent_df = change_log.read(since=late_keys.least("update_ts"))
            replay_df = late_keys.match(
                recent_df.filter(is_behind_watermark), "object_id"
            )
            df = replay_df if df is None else df.union(replay_df)
        return batch, df


def _read_after_watermark(
    feed: DataFrame, watermark: datetime
) -> tuple[Batch | None, DataFrame | None]:
    batch = get_next_batch(feed, "update_ts", watermark)
    return batch, batch and feed.filter(batch.condition)


def load_core(core: Core, staged: ChangeSource) -> None:
    """Incrementally load the core layer from the changes after its watermarks."""
    CoreLoad(core, staged).everything()


def load_from_staging(warehouse: Warehouse) -> None:
    """Load the core layer from staging, including late-arriving rows so that none are skipped."""
    StagedCoreLoad(warehouse.core, warehouse.staging).everything()
