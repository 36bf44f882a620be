"""Streaming loads for the staging and core layers. They share merge logic with the batch loads."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tiffin.core.restaurants import (
    quarantine_menu_items,
    store_products,
    store_restaurants,
)
from tiffin.core.sales import repair_foreign_keys, append_sales
from tiffin.operators.batch_keys import BatchKeys
from tiffin.plans import dimensions, documents
from tiffin.session import run_concurrently
from tiffin.sources.folder import deduplicate_events
from tiffin.sources.schemas import FEED_SCHEMA
from tiffin.staging.order_system import store_changes
from tiffin.storage.layout import Layout
from tiffin.storage.scratch import materialize
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming.state import JobState, resolve_latest_documents


def stage_documents(
    warehouse: Warehouse, feed: DataFrame, collection: str
) -> DataStreamWriter:
    """Upsert a collection's documents into staging; an older version never replaces a newer one."""
    staging = warehouse.staging
    store_batch = partial(store_changes, staging, collection)
    output_tables = [staging.documents[collection], staging.changes[collection]]
    return JobState(warehouse, f"stage_{collection}").each_batch(
        feed, store_batch, *output_tables
    )


def stage_events(warehouse: Warehouse, outbox: DataFrame) -> DataStreamWriter:
    """Store each event exactly once, no matter how far apart its duplicates arrive."""
    event_log = warehouse.staging.event_log

    def append_batch(batch: DataFrame) -> None:
        event_log.insert_missing(
            deduplicate_events(batch), BatchKeys(batch, "id").admit("id")
        )

    return JobState(warehouse, "stage_events").each_batch(
        outbox, append_batch, event_log
    )


def get_restaurant_text_table(warehouse: Warehouse) -> Table:
    """Return the table of raw text per restaurant version, which `load_restaurants` uses to break ties."""
    state = JobState(warehouse, "load_restaurants")
    layout = Layout(("object_id",), ("object_id",))
    return state.table(
        "version_texts", FEED_SCHEMA, *documents.CHANGE_KEY, layout=layout
    )


def load_restaurants(warehouse: Warehouse, feed: DataFrame) -> DataStreamWriter:
    """Incrementally update the restaurant and product dimensions.

    A late-arriving version splits the validity interval that it falls into. If it wins a timestamp
    tie, it replaces the stored version and all of that version's products.
    """
    core = warehouse.core
    state = JobState(warehouse, "load_restaurants")
    text_table = get_restaurant_text_table(warehouse)

    def merge_batch(batch: DataFrame) -> None:
        parsed_docs = materialize(
            documents.extract_typed_fields(batch, documents.no_members)
        )
        key_filter = BatchKeys(parsed_docs, "object_id").admit("object_id")
        latest_docs = resolve_latest_documents(
            text_table, parsed_docs.filter("readable"), key_filter
        )
        latest_docs = materialize(
            documents.extract_typed_fields(latest_docs, documents.menu_members)
        )
        versions = dimensions.to_restaurant_dimension(latest_docs)
        rejected_docs = parsed_docs.filter(~col("readable")).distinct()
        run_concurrently(
            batch.sparkSession,
            partial(store_restaurants, core, versions),
            partial(quarantine_menu_items, core, versions),
            partial(
                core.rejected_documents["restaurants"].insert_missing, rejected_docs
            ),
            partial(text_table.merge, latest_docs, within=key_filter),
        )
        store_products(core, versions)

    return state.each_batch(
        feed, merge_batch, text_table, core.restaurants, core.products
    )


def load_sales(warehouse: Warehouse, outbox: DataFrame) -> DataStreamWriter:
    """Append to the sales fact table, resolving foreign keys against the dimensions loaded so far."""

    def append_batch(batch: DataFrame) -> None:
        repair_foreign_keys(warehouse.core)
        key_filter = BatchKeys(batch, "id").admit("id", "event_id")
        append_sales(warehouse.core, deduplicate_events(batch), key_filter)

    return JobState(warehouse, "load_sales").each_batch(
        outbox, append_batch, warehouse.core.sales
    )
