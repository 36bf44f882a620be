"""Queries that run the core loads in a temporary warehouse and return the stored results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tiffin.core import views
from tiffin.core.load import SALES_TIME_WATERMARK, CoreLoad, load_core
from tiffin.core.sales import repair_foreign_keys
from tiffin.core.serial_keys import number_orders, serial_key_table
from tiffin.functions import times
from tiffin.operators.key_filters import prefilter_by_keys
from tiffin.operators.keyed import join_as_struct
from tiffin.operators.partitions import union_all
from tiffin.sources.folder import Sources
from tiffin.storage.warehouse import Warehouse


def _create_initial_load(sources: Sources, read_menus_ahead: bool = True) -> CoreLoad:
    return CoreLoad(Warehouse.temporary(sources.spark).core, sources, read_menus_ahead)


def dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the user dimension: one current row per user."""
    load = _create_initial_load(Sources(spark, source_dir))
    load.users()
    return load.core.users.read()


def dim_restaurants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the restaurant dimension (SCD Type 2): every version with its validity interval."""
    load = _create_initial_load(Sources(spark, source_dir))
    load.restaurants()
    return load.core.restaurants.read()


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the product dimension: the priced menu items of every restaurant version."""
    load = _create_initial_load(Sources(spark, source_dir))
    load.restaurants()
    load.products()
    return load.core.products.read().drop("restaurant_sk")


def dim_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the time dimension: calendar fields for every order timestamp."""
    load = _create_initial_load(Sources(spark, source_dir))
    load.timestamps()
    return load.core.timestamps.read()


def dim_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the order dimension: each order with its user, timestamp and restaurant version."""
    load = _create_initial_load(Sources(spark, source_dir), read_menus_ahead=False)
    load.side_by_side(load.users, load.restaurants, load.timestamps)
    load.orders()
    return views.orders(load.core)


def pending_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load orders and return those awaiting a valid restaurant version, with the reason."""
    load = _create_initial_load(Sources(spark, source_dir), read_menus_ahead=False)
    load.side_by_side(load.restaurants, load.timestamps)
    load.orders()
    pending = load.core.pending_orders.read()
    return pending.select(
        "order_key", "restaurant_id", "order_ts", "order_status", "reason"
    )


def fact_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the sales fact: every payment line with its order and point-in-time product version."""
    load = _create_initial_load(Sources(spark, source_dir))
    load.products_and_orders()
    load.sales()
    return views.sales(load.core)


def staging_to_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the full core load and return the facts joined to all five dimensions."""
    core = Warehouse.temporary(spark).core
    load_core(core, Sources(spark, source_dir))
    return views.denormalize_sales(core)


def restaurant_versions_resume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resume the restaurant load from its watermark and return inserted and closed versions."""
    sources = Sources(spark, source_dir)
    initial_load = _create_initial_load(
        sources.up_to(restaurants=sources.marks("core")["restaurants"])
    )
    initial_load.restaurants()
    table = initial_load.core.restaurants
    version = table.version()
    before = table.read().select("id")
    CoreLoad(initial_load.core, sources).restaurants()

    action = when(col("other").isNull(), "inserted").otherwise("closed")
    return join_as_struct(table.changes_since(version), before, ["id"]).select(
        "restaurant_id",
        "active_from",
        "restaurant_name",
        "active_to",
        action.alias("action"),
    )


def orders_resume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resume the order load from its watermark and return the action for each changed order."""
    sources = Sources(spark, source_dir)
    watermark = sources.marks("core")["orders"]
    initial_load = _create_initial_load(
        sources.up_to(orders=watermark), read_menus_ahead=False
    )
    initial_load.side_by_side(
        initial_load.users, initial_load.restaurants, initial_load.timestamps
    )
    initial_load.orders()
    core = initial_load.core
    before = core.orders.read().select("order_key", "order_status")
    incremental_load = CoreLoad(core, sources)
    incremental_load.timestamps()
    incremental_load.orders()

    after = core.orders.read().unionByName(
        core.pending_orders.read(), allowMissingColumns=True
    )
    changed = after.filter(col("update_ts") > times.literal(watermark))
    was_loaded = col("other").isNotNull()
    is_loaded = col("id").isNotNull()
    action = (
        when(was_loaded & is_loaded, "updated")
        .when(is_loaded, "inserted")
        .when(was_loaded, "withdrawn")
        .otherwise("held")
    )
    return join_as_struct(changed, before, ["order_key"]).select(
        "order_key",
        "update_ts",
        action.alias("action"),
        col("other.order_status").alias("old_status"),
        when(is_loaded, col("order_status")).alias("new_status"),
    )


def fact_resume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resume the fact load from its event-time watermark and return the appended facts."""
    sources = Sources(spark, source_dir)
    load = _create_initial_load(sources)
    load.products_and_orders()
    watermarks = load.core.marks
    watermarks.log(SALES_TIME_WATERMARK, sources.marks("core")[SALES_TIME_WATERMARK])
    load.sales_by_event_time()
    new_watermark = times.literal(
        watermarks.current(SALES_TIME_WATERMARK, times.TIME_FLOOR)
    )
    return views.sales(load.core).withColumn("new_mark", new_watermark)


def late_order_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill foreign keys for late-arriving orders and return each retried fact's outcome."""
    sources = Sources(spark, source_dir)
    initial_load = _create_initial_load(sources.as_last_staged())
    initial_load.products_and_orders()
    initial_load.sales()
    core = initial_load.core
    orphan_keys = (
        core.sales.read().filter(col("order_sk").isNull()).select(*core.sales.key)
    )

    incremental_load = CoreLoad(core, sources)
    incremental_load.side_by_side(
        incremental_load.restaurants, incremental_load.timestamps
    )
    incremental_load.orders()
    repair_foreign_keys(core)

    key = list(core.sales.key)
    retried = prefilter_by_keys(core.sales.read(), orphan_keys, key).join(
        orphan_keys, key, "left_semi"
    )
    outcome = when(col("order_key").isNull(), "still_missing").otherwise("repaired")
    return views.join_dimension(
        retried, "order_sk", core.orders, "order_key", "order_status"
    ).select(
        "event_id",
        "line_no",
        "order_id",
        "total_sum",
        outcome.alias("outcome"),
        "order_status",
    )


def held_order_retry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retry orders after late restaurant versions and return those affected or still pending."""
    sources = Sources(spark, source_dir)
    lagging_sources = sources.up_to(restaurants=sources.marks("staging")["restaurants"])
    initial_load = _create_initial_load(lagging_sources, read_menus_ahead=False)
    initial_load.side_by_side(
        initial_load.users, initial_load.restaurants, initial_load.timestamps
    )
    initial_load.orders()
    core = initial_load.core

    def read_orders_with_version(alias: str) -> DataFrame:
        orders = views.join_dimension(
            core.orders.read(), "restaurant_sk", core.restaurants, "active_from"
        )
        return orders.withColumnRenamed("active_from", alias)

    before = read_orders_with_version("old_restaurant_from").select(
        "order_key", "old_restaurant_from"
    )
    incremental_load = CoreLoad(core, sources)
    incremental_load.restaurants()
    incremental_load.orders()

    after = union_all(
        [read_orders_with_version("new_restaurant_from"), core.pending_orders.read()]
    )
    old = col("old_restaurant_from")
    new = col("new_restaurant_from")
    outcome = (
        when(old.isNull() & new.isNull(), "still_held")
        .when(old.isNull(), "released")
        .when(new.isNull(), "withdrawn")
        .when(old != new, "moved")
    )
    compared = after.join(before, "order_key", "left").filter(outcome.isNotNull())
    order_columns = ["order_key", "restaurant_id", "order_ts", "order_status"]
    return compared.select(*order_columns, old, new, outcome.alias("outcome"))


def late_product_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair facts after late menu versions and return those whose product foreign key changed."""
    sources = Sources(spark, source_dir)
    initial_load = _create_initial_load(
        sources.up_to(restaurants=sources.marks("staging")["restaurants"])
    )
    core = initial_load.core
    incremental_load = CoreLoad(initial_load.core, sources)

    def with_product_version(facts: DataFrame, prefix: str) -> DataFrame:
        aliases = {
            f"{prefix}_{column}": column
            for column in ("restaurant_id", "restaurant_from")
        }
        return views.join_dimension(facts, "product_sk", core.products, **aliases)

    for load_step in (
        initial_load.restaurants,
        initial_load.products,
        initial_load.sales,
    ):
        load_step()
    version = core.sales.version()
    key = list(core.sales.key)
    before = core.sales.read()
    incremental_load.restaurants()
    incremental_load.products()
    repair_foreign_keys(core)

    line_columns = [*key, "product_id", "event_ts", "total_sum", "product_sk"]
    changed = core.sales.changes_since(version).select(*line_columns)
    before = prefilter_by_keys(before, changed, key).select(*key, "product_sk")
    changed = changed.join(with_product_version(before, "old"), key)
    outcome = (
        when(col("old_restaurant_id").isNull(), "linked")
        .when(col("new_restaurant_id").isNull(), "unlinked")
        .otherwise("relinked")
    )
    return with_product_version(changed, "new").withColumn("outcome", outcome)


def order_serial_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign gapless order ids in two loads, split at the watermark, and return the key table."""
    sources = Sources(spark, source_dir)
    key_table = serial_key_table(Warehouse.temporary(spark).core)
    feed = sources.feed("orders")
    was_staged = col("update_ts") <= times.literal(sources.marks("staging")["orders"])
    number_orders(key_table, feed.filter(was_staged), load_no=1)
    number_orders(key_table, feed.filter(~was_staged), load_no=2)
    return key_table.read()
