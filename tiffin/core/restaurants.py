"""Merge restaurant versions into the restaurant and product dimensions (SCD Type 2).

Versions may arrive out of order or more than once. Only the restaurants in the batch are updated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline

from tiffin.operators.batch_keys import BatchKeys
from tiffin.operators.keyed import matching, anti_join
from tiffin.plans import dimensions
from tiffin.storage.scratch import materialize
from tiffin.storage.warehouse import Core

_VERSION_KEY = ["restaurant_id", "restaurant_from"]


def store_restaurants(core: Core, versions: DataFrame) -> None:
    """Upsert restaurant versions, closing each existing version at the start of its successor."""
    table = core.restaurants
    updates = versions.select("restaurant_id", "active_from", "restaurant_name")
    if not table.version():
        table.merge(dimensions.add_validity_intervals(updates))
        return
    keys = BatchKeys(updates, "restaurant_id")
    history = keys.match(table.read(), "restaurant_id").select(*updates.columns)
    updates = updates.union(anti_join(history, updates, table.key))
    table.merge(
        dimensions.add_validity_intervals(updates), within=keys.admit("restaurant_id")
    )


def store_products(core: Core, versions: DataFrame) -> None:
    """Upsert the menu items of versions already loaded into the restaurant dimension.

    Products of each immediately preceding version inherit that version's new `active_to`. If a
    version is redelivered with a different menu, products it no longer lists are deleted.
    """
    table = core.products
    menus = versions.select("restaurant_id", "active_from", "menu")
    items = dimensions.explode_menus(menus).drop("active_from")
    restaurants = core.restaurants.read().select(
        col("id").alias("restaurant_sk"),
        "restaurant_id",
        col("active_from").alias("restaurant_from"),
        "active_to",
    )
    if not table.version():
        table.merge(
            dimensions.truncate_product_validity(items.join(restaurants, _VERSION_KEY))
        )
        return

    restaurants = BatchKeys(menus, "restaurant_id").narrow(restaurants, "restaurant_id")
    boundaries = restaurants.withColumn(
        "active_from", explode(array("restaurant_from", "active_to"))
    )
    affected_versions = matching(boundaries, menus, ["restaurant_id", "active_from"])
    restaurants = materialize(affected_versions.drop("active_from").distinct())
    keys = BatchKeys(restaurants, "restaurant_sk")
    history = keys.match(table.read(), "restaurant_sk")
    incoming_menus = menus.withColumnRenamed("active_from", "restaurant_from")
    items = items.union(
        anti_join(history, incoming_menus, _VERSION_KEY).select(*items.columns)
    )
    products = dimensions.truncate_product_validity(
        items.join(restaurants, _VERSION_KEY)
    )
    table.merge(products, within=keys.admit("restaurant_sk"), replacing=history)


def quarantine_menu_items(core: Core, versions: DataFrame) -> None:
    """Quarantine menu items with a null product id, since no sale can reference them."""
    items_without_id = F.filter("menu", lambda item: item["product_id"].isNull())
    restaurant_from = col("active_from").alias("restaurant_from")
    rejected_items = versions.select(
        "restaurant_id", restaurant_from, inline(items_without_id)
    )
    if not rejected_items.isEmpty():
        core.rejected_menu_items.insert_missing(rejected_items)
