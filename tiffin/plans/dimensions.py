"""Transformations that build dimensions from document versions and join records to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, day, get, inline, lit, month, struct, when, year

from tiffin.functions import times
from tiffin.operators.intervals import as_of_join, add_active_to
from tiffin.operators.keyed import join_lookup

CLOSED = "CLOSED"
CANCELLED = "CANCELLED"

ORDER_COLUMNS = [
    "order_key",
    "update_ts",
    "order_ts",
    "restaurant_id",
    "user_id",
    "order_status",
]


def is_closed() -> Column:
    """Check whether an order is closed. The status must match exactly."""
    return col("order_status") == CLOSED


def to_order_dimension(versions: DataFrame) -> DataFrame:
    """Map order versions to the order dimension schema."""
    return versions.withColumnRenamed("object_id", "order_key").select(*ORDER_COLUMNS)


def to_user_dimension(versions: DataFrame) -> DataFrame:
    """Map user versions to the user dimension schema."""
    user_id = col("object_id").alias("user_id")
    return versions.select(user_id, "update_ts", "user_name", "user_login")


def to_restaurant_dimension(versions: DataFrame) -> DataFrame:
    """Map restaurant versions to the restaurant dimension schema."""
    column_mapping = {"object_id": "restaurant_id", "update_ts": "active_from"}
    return versions.withColumnsRenamed(column_mapping).drop("object_value", "readable")


def add_validity_intervals(restaurants: DataFrame) -> DataFrame:
    """Set each version's `active_to` to the start of the same restaurant's next version."""
    return add_active_to(restaurants, ["restaurant_id"], ["active_from"])


def valid_menu_items() -> Column:
    """Filter the sorted `menu` to the first item per product id, dropping items without an id."""

    def is_first_occurrence(item: Column, index: Column) -> Column:
        return ~item["product_id"].eqNullSafe(get("menu", index - 1)["product_id"])

    return F.filter("menu", is_first_occurrence)


def explode_menus(restaurants: DataFrame) -> DataFrame:
    """Return one row per restaurant version and product, with the version's validity interval."""
    menu_items = restaurants.select("*", inline(valid_menu_items())).drop(
        "menu", "item_no"
    )
    return menu_items.withColumn("restaurant_from", col("active_from"))


def truncate_product_validity(menu_items: DataFrame) -> DataFrame:
    """Round `active_from` to the second and truncate `active_to` to midnight.

    With these product dimension bounds, a version replaced on its first day has an empty interval,
    and a product has no valid version between midnight and a menu change.
    """
    return menu_items.withColumns(
        {
            "active_from": times.round_to_second(col("restaurant_from")),
            "active_to": times.day_start(col("active_to")),
        }
    )


def timestamp_id(ts: Column) -> Column:
    """Return a timestamp's time dimension id, which is unique by design and needs no lookup."""
    return times.epoch_micros(ts)


def build_time_dimension(orders: DataFrame) -> DataFrame:
    """Build one row of calendar fields per distinct order timestamp."""
    ts = col("ts")
    timestamps = orders.filter(times.is_known_time("order_ts")).select(
        col("order_ts").alias("ts")
    )
    return timestamps.distinct().select(
        timestamp_id(ts).alias("id"),
        ts,
        year(ts).alias("year"),
        month(ts).alias("month"),
        day(ts).alias("day"),
        times.format_time_of_day(ts).alias("time"),
        ts.cast("date").alias("date"),
    )


def join_restaurant_version(
    orders: DataFrame, restaurants: DataFrame, *columns: str
) -> DataFrame:
    """Add a `match` struct with `columns` from the restaurant version valid at `order_ts`."""
    joined = as_of_join(
        orders, restaurants, "restaurant_id", "order_ts", struct(*columns)
    )
    return joined.drop("matches")


def join_product_version(
    lines: DataFrame, products: DataFrame, *columns: str, include_start: bool = False
) -> DataFrame:
    """Add `match`, the product version valid at `event_ts`, and `matches`, the candidate count.

    A product id can be on several restaurants' menus at once. Ties are broken by most recent menu,
    then by lowest restaurant id. `match` contains `restaurant_id` and `columns`.
    """
    age = (-times.epoch_micros(col("restaurant_from"))).alias("age")
    match_priority = struct(age, "restaurant_id", *columns)
    return as_of_join(
        lines, products, "product_id", "event_ts", match_priority, include_start
    )


def add_hold_reason(held_orders: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Add a `reason` column explaining why each order has no valid restaurant version."""
    first_versions = restaurants.groupBy("restaurant_id").agg(
        F.min("active_from").alias("opened")
    )
    boundaries = restaurants.select(
        "restaurant_id",
        col("active_from").alias("order_ts"),
        lit(True).alias("on_boundary"),
    )
    reason = (
        when(col("order_ts").isNull(), "no_date")
        .when(col("restaurant_id").isNull(), "no_restaurant")
        .when(col("opened").isNull(), "unknown_restaurant")
        .when(col("order_ts") < col("opened"), "before_first_version")
        .when(col("on_boundary"), "on_boundary")
        .otherwise("after_last_version")
    )
    return (
        join_lookup(held_orders, first_versions, ["restaurant_id"], "left")
        .join(boundaries, ["restaurant_id", "order_ts"], "left")
        .select(*held_orders.columns, reason.alias("reason"))
    )
