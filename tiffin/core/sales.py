"""Append to the sales fact table and repair its foreign keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, struct, when

from tiffin.functions.times import MICROSECOND
from tiffin.operators.batch_keys import BatchKeys
from tiffin.operators.keyed import join_lookup, keys_equal_null_safe
from tiffin.operators.partitions import is_small, union_all
from tiffin.plans import dimensions, payments
from tiffin.session import run_concurrently
from tiffin.storage.changes import get_last_consumed_version, unseen_changes
from tiffin.storage.scratch import materialize, materialize_and_count
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Core

# Maps payment line columns to their names in the fact table.
FACT_COLUMN_MAPPING = {"quantity": "count", "product_cost": "total_sum"}


def append_sales(core: Core, events: DataFrame, within: Column | None = None) -> None:
    """Append payment lines not yet in the fact table, and quarantine malformed payloads.

    `within` is a predicate on `event_id` or `event_ts` that all events must satisfy. It limits
    the scan for previously loaded lines.
    """
    payloads = payments.parse_payloads(payments.filter_dated_transactions(events))
    rejected_text = when(~col("readable"), col("event_value"))
    exploded = payments.explode_payment_lines(
        payloads.withColumn("event_value", rejected_text)
    )
    materialized, rejected_count = materialize_and_count(
        exploded, ~col("readable"), dense=True
    )
    lines = materialized.filter(col("line_no").isNotNull()).select(
        *payments.LINE_COLUMNS
    )

    def append_facts() -> None:
        new_lines = core.sales.missing(
            lines.withColumnsRenamed(FACT_COLUMN_MAPPING), within
        )
        core.sales.append(_resolve_foreign_keys(core, new_lines, batch=lines))

    def quarantine_payloads() -> None:
        if rejected_count:
            core.rejected_payloads.insert_missing(
                materialized.filter(~col("readable")), within
            )

    run_concurrently(core.spark, append_facts, quarantine_payloads)


def repair_foreign_keys(core: Core) -> None:
    """Update foreign keys after orders are inserted or deleted, or product validity changes.

    No facts are added or removed. Unmatched facts keep a null `order_sk` until their order arrives.
    """
    checkpoints = core.seen_versions
    consumer = core.sales.name
    with (
        unseen_changes(
            checkpoints, consumer, core.orders, with_deleted_flag=True
        ) as orders,
        unseen_changes(
            checkpoints, consumer, core.products, with_deleted_flag=True
        ) as products,
    ):
        candidates = []
        if orders is not None and core.sales.version():
            candidates.append(
                _find_facts_with_stale_order_key(core.sales.read(), orders)
            )
        if products is not None and core.sales.version():
            previous = core.products.read(
                get_last_consumed_version(checkpoints, consumer, core.products)
            )
            candidates.append(
                _find_sales_after_product_change(core.sales, products, previous)
            )
        if candidates:
            facts = union_all(candidates).drop("order_sk", "product_sk")
            facts, count = materialize_and_count(
                facts.distinct() if len(candidates) > 1 else facts
            )
            if count:
                in_batch = BatchKeys(facts, "event_id").admit("event_id")
                core.sales.merge(
                    _resolve_foreign_keys(core, facts, batch=facts), within=in_batch
                )


def _find_facts_with_stale_order_key(
    facts: DataFrame, changed_orders: DataFrame
) -> DataFrame:
    """Return facts of changed orders where `order_sk` is null or the order was deleted.

    Surrogate keys are stable across updates, so other facts need no repair.
    """
    changed = changed_orders.select(col("order_key").alias("order_id"), "deleted")
    facts = BatchKeys(changed, "order_id").narrow(facts, "order_id")
    is_stale = keys_equal_null_safe(["order_id"]) & (
        col("order_sk").isNull() | col("other.deleted")
    )
    return facts.join(changed.select(struct("*").alias("other")), is_stale, "left_semi")


def _find_sales_after_product_change(
    sales: Table, changed_products: DataFrame, previous: DataFrame
) -> DataFrame:
    """Return sales that occurred after the earliest validity change of their product.

    For a version in `previous` that still exists, only the end of its interval can have changed,
    so sales before both the old and the new `active_to` are unaffected.
    """
    keys = BatchKeys(changed_products, "id", "product_id", "active_from")
    facts = keys.narrow(sales.read(since=keys.least("active_from")), "product_id")
    version_key = ["id", "product_id", "active_from"]
    previous_intervals = keys.narrow(previous, "id").select(
        *version_key, col("active_to").alias("known_to")
    )
    is_update = col("known_to").isNotNull() & ~col("deleted")
    last_unchanged = least("active_to", "known_to") - lit(MICROSECOND)
    changed_from = greatest("active_from", when(is_update, last_unchanged))
    compared = join_lookup(changed_products, previous_intervals, version_key, "left")
    changes = compared.groupBy("product_id").agg(
        F.min(changed_from).alias("changed_from")
    )
    changes = changes if is_small(facts) else materialize(changes)
    candidates = join_lookup(facts, changes, ["product_id"])
    return candidates.filter(col("event_ts") > col("changed_from")).drop("changed_from")


def _resolve_foreign_keys(core: Core, lines: DataFrame, batch: DataFrame) -> DataFrame:
    """Add `product_sk` and `order_sk` to `lines`, which must be a subset of `batch`.

    Only `batch` is scanned more than once.
    """
    keys = BatchKeys(batch, "product_id", "order_id", "event_ts")
    min_event_ts = keys.least("event_ts") if core.sales.version() else None
    products = keys.narrow(core.products.read(since=min_event_ts), "product_id")
    orders = core.orders.read().select(
        col("order_key").alias("order_id"), col("id").alias("order_sk")
    )
    enriched = dimensions.join_product_version(lines, products, "id")
    enriched = enriched.select(*lines.columns, col("match.id").alias("product_sk"))
    return join_lookup(enriched, keys.narrow(orders, "order_id"), ["order_id"], "left")
