"""Data-quality reports over a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tiffin.operators.partitions import repartition_if_small
from tiffin.plans.star import Star
from tiffin.quality import drift, links, payments
from tiffin.quality.quarantine import Quarantine, validate_documents, validate_payments
from tiffin.sources.folder import Sources, union_collections
from tiffin.storage.warehouse import Warehouse


def document_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the three feeds and return rows rejected from the dimensions, with reasons."""
    quarantine = Quarantine(Warehouse.temporary(spark))
    validate_documents(quarantine, union_collections(Sources(spark, source_dir).feed))
    return quarantine.rejected_documents.read().select(
        "collection", "object_id", "update_ts", "object_value", "reason", "copies"
    )


def payment_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate bonus transactions and their lines, and return each failure with its reason."""
    quarantine = Quarantine(Warehouse.temporary(spark))
    validate_payments(quarantine, Sources(spark, source_dir).events())
    return quarantine.payment_findings.read().drop("event_value")


def json_member_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile top-level JSON fields for schema drift: type, frequency and first occurrence."""
    sources = Sources(spark, source_dir)
    feeds = union_collections(sources.feed).select(
        "collection", "object_value", "update_ts"
    )
    outbox = sources.outbox().select(lit("outbox"), "event_value", "event_ts")
    payloads = feeds.union(outbox).toDF("source", "text", "ts")
    return drift.profile_json_fields(repartition_if_small(payloads, "text"))


def source_staging_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find restaurant deletes and silent updates that a timestamp-based extract would miss."""
    sources = Sources(spark, source_dir)
    collection = sources.table("restaurant_collection")
    return drift.diff_collection(collection, Star(sources).latest_restaurants)


def duplicate_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find payments resent under a new event ID, which are double-counted in the settlement."""
    return payments.find_duplicate_payments(Sources(spark, source_dir).events())


def price_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report differences between charged and effective menu prices per restaurant and product."""
    return payments.find_price_mismatches(
        Star.from_folder(spark, source_dir).priced_lines
    )


def settlement_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile daily outbox totals into settled amounts and excluded amounts by reason."""
    star = Star.from_folder(spark, source_dir)
    return payments.reconcile(star.lines, star.placed_orders)


def unpaid_closed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find closed orders with no payment lines, for which the restaurant receives no payout."""
    star = Star.from_folder(spark, source_dir)
    unpaid_orders = payments.unpaid(star.orders, star.lines)
    return unpaid_orders.select(
        "order_key", "restaurant_id", "restaurant_from", "order_ts"
    )


def fact_reference_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count sales fact lines with no matching order or product version, by day and reason."""
    star = Star.from_folder(spark, source_dir)
    return links.audit_daily_references(star.lines, star.products, star.orders)


def product_validity_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find overlapping product versions, which would duplicate sales rows in a naive join."""
    return links.find_overlapping_versions(Star.from_folder(spark, source_dir).products)
