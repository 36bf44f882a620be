"""Queries that replay a folder of source tables through a streaming job and return its output.

Rows arrive in three batches in random order, and each job is stopped and resumed partway through.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tiffin.core import views
from tiffin.core.load import CoreLoad
from tiffin.functions import money
from tiffin.sources.folder import Sources
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming import loads
from tiffin.streaming.files import replay
from tiffin.streaming.orders import LifecycleStream, PaymentMatchStream
from tiffin.streaming.settlement import (
    SettlementStream,
    monitor_sales,
    get_quarter_hour_table,
)


def stream_document_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage orders from the change stream and return the staging table."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    replay(
        partial(loads.stage_documents, warehouse, collection="orders"),
        sources.feed("orders"),
    )
    return warehouse.staging.documents["orders"].read()


def stream_outbox_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage an outbox stream that contains duplicates and return the deduplicated events."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    replay(partial(loads.stage_events, warehouse), sources.outbox())
    return warehouse.staging.events()


def stream_restaurant_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load restaurants and products from a stream and return each version with its menu totals."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    replay(partial(loads.load_restaurants, warehouse), sources.feed("restaurants"))
    menu_totals = (
        warehouse.core.products.read()
        .groupBy(col("restaurant_sk").alias("id"))
        .agg(
            count("*").alias("product_count"),
            money.total("product_price").alias("price_sum"),
        )
    )
    versions = (
        warehouse.core.restaurants.read().join(menu_totals, "id", "left").fillna(0)
    )
    return versions.select(
        "restaurant_id",
        "active_from",
        "restaurant_name",
        "active_to",
        "product_count",
        "price_sum",
    )


def stream_fact_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and return the sales fact table from the outbox stream, using preloaded dimensions."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    CoreLoad(warehouse.core, sources).products_and_orders()
    replay(partial(loads.load_sales, warehouse), sources.outbox())
    return views.sales(warehouse.core)


def stream_settlement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Update the settlement mart from the order and payment streams and return it."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    CoreLoad(warehouse.core, sources).restaurants()
    replay(SettlementStream(warehouse).writer, sources.feed("orders"), sources.outbox())
    return warehouse.marts.settlement.read()


def stream_quarter_hour_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the outbox stream and return payments, bonuses and fees per 15-minute window."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    replay(partial(monitor_sales, warehouse), sources.outbox())
    return get_quarter_hour_table(warehouse).read()


def stream_order_payment_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match the order and outbox streams and return each closing's payments within two hours."""
    sources = Sources(spark, source_dir)
    job = PaymentMatchStream(Warehouse.temporary(spark))
    replay(job.writer, sources.feed("orders"), sources.outbox())
    return job.closings.read()


def stream_order_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track orders from the change stream and flag those that take over two hours to finish."""
    job = LifecycleStream(Warehouse.temporary(spark))
    replay(job.writer, Sources(spark, source_dir).feed("orders"))
    return job.states()
