"""Menu history derived from restaurant versions, each of which contains a full menu."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    date_add,
    explode,
    inline,
    least,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    sequence,
    size,
    struct,
    when,
)

from tiffin.functions import times
from tiffin.operators.sequences import (
    add_window_columns,
    next_row,
    previous_row,
    count_before,
)
from tiffin.plans.dimensions import valid_menu_items


def build_change_log(versions: DataFrame) -> DataFrame:
    """Return the products added, removed, repriced or renamed in each version."""
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(_fields_differ(old, new, "product_price"), "repriced")
        .otherwise("renamed")
    )
    return _diff_menus(
        _sequence_versions(versions), "product_price", "product_name"
    ).select(
        "restaurant_id",
        col("active_from").alias("changed_ts"),
        "product_id",
        change_type.alias("change"),
        old["product_name"].alias("old_name"),
        new["product_name"].alias("new_name"),
        old["product_price"].alias("old_price"),
        new["product_price"].alias("new_price"),
    )


def price_periods(versions: DataFrame) -> DataFrame:
    """Return the contiguous periods in which a restaurant offered a product at the same price."""
    sequenced_versions = _sequence_versions(versions)
    price_changes = _diff_menus(sequenced_versions, "product_price").drop("old")
    # Products in the latest version are still on offer, so add a sentinel version at OPEN_END.
    sentinel_rows = sequenced_versions.filter(col("successor").isNull()).select(
        "restaurant_id",
        times.literal(times.OPEN_END).alias("active_from"),
        (col("version_no") + 1).alias("version_no"),
        explode("products.product_id").alias("product_id"),
    )
    periods = add_window_columns(
        price_changes.unionByName(sentinel_rows, allowMissingColumns=True),
        ["restaurant_id", "product_id"],
        ["version_no"],
        end=next_row("active_from", "version_no"),
    )
    return periods.filter(col("new").isNotNull()).select(
        "restaurant_id",
        "product_id",
        col("active_from").alias("valid_from"),
        col("end.active_from").alias("valid_to"),
        "new.product_price",
        (col("end.version_no") - col("version_no")).alias("version_count"),
    )


def daily_snapshot(menus: DataFrame, report_date: date) -> DataFrame:
    """Return a snapshot of each restaurant as of every midnight through `report_date`."""

    def last_midnight_before(column: str) -> Column:
        return (col(column) - lit(times.MICROSECOND)).cast("date")

    first_day = date_add(last_midnight_before("active_from"), 1)
    last_day = least(last_midnight_before("active_to"), lit(report_date))
    prices = coalesce(valid_menu_items()["product_price"], array())
    active_menus = menus.filter(first_day <= last_day).withColumn("prices", prices)
    summaries = active_menus.select(
        "restaurant_id",
        sequence(first_day, last_day).alias("snapshot_date"),
        col("active_from").alias("restaurant_from"),
        "restaurant_name",
        size("prices").cast("bigint").alias("product_count"),
        array_min("prices").alias("min_price"),
        array_max("prices").alias("max_price"),
    )
    return summaries.withColumn("snapshot_date", explode("snapshot_date"))


def _sequence_versions(versions: DataFrame) -> DataFrame:
    return add_window_columns(
        versions.select(
            "restaurant_id", "active_from", valid_menu_items().alias("products")
        ),
        ["restaurant_id"],
        ["active_from"],
        version_no=count_before(),
        predecessor=previous_row("products"),
        successor=next_row("active_from"),
    )


def _fields_differ(old: Column, new: Column, *fields: str) -> Column:
    def select_fields(item: Column) -> Column:
        return struct(*[item[field].alias(field) for field in ("product_id", *fields)])

    return select_fields(old) != select_fields(new)


def _diff_menus(sequenced_versions: DataFrame, *fields: str) -> DataFrame:
    """Return the `old` and `new` item for each product added, removed or changed in `fields`.

    Consecutive menus are compared within a row to avoid exploding the many unchanged items.
    """

    def index_by_product_id(column: str) -> Column:
        items = coalesce(column, array())
        return map_from_arrays(items["product_id"], items)

    item_pairs = map_zip_with(
        index_by_product_id("predecessor.products"),
        index_by_product_id("products"),
        lambda key, old, new: struct(
            key.alias("product_id"), old.alias("old"), new.alias("new")
        ),
    )
    changes = F.filter(
        map_values(item_pairs), lambda pair: _fields_differ(pair.old, pair.new, *fields)
    )
    return sequenced_versions.select(
        "restaurant_id", "active_from", "version_no", inline(changes)
    )
