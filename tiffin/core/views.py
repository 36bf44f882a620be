"""Views over the star schema that resolve surrogate keys to dimension attributes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tiffin.operators.keyed import join_lookup
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Core

FACT_AMOUNTS = ["count", "price", "total_sum", "bonus_payment", "bonus_grant"]


def join_dimension(
    rows: DataFrame, foreign_key: str, dimension: Table, *columns: str, **renamed: str
) -> DataFrame:
    """Left join a dimension, replacing `foreign_key` with the selected dimension columns."""
    aliases = [col(column).alias(name) for name, column in renamed.items()]
    lookup = dimension.read().select(col("id").alias(foreign_key), *columns, *aliases)
    return join_lookup(rows, lookup, [foreign_key], "left").drop(foreign_key)


def orders(core: Core) -> DataFrame:
    """Return the order dimension with its foreign keys resolved to natural keys."""
    foreign_keys = ["timestamp_sk", "user_sk", "restaurant_sk"]
    rows = core.orders.read().select("id", "order_key", "order_status", *foreign_keys)
    rows = join_dimension(rows, "timestamp_sk", core.timestamps, order_ts="ts")
    rows = join_dimension(rows, "user_sk", core.users, "user_id")
    return join_dimension(
        rows,
        "restaurant_sk",
        core.restaurants,
        "restaurant_id",
        restaurant_from="active_from",
    )


def sales(core: Core) -> DataFrame:
    """Return the sales facts with the natural keys of their product version and order."""
    # Join orders first: an order's lines are stored together, and this join widens rows the least.
    rows = join_dimension(_read_facts(core), "order_sk", core.orders, "order_key")
    aliases = {
        "product_restaurant_id": "restaurant_id",
        "product_restaurant_from": "restaurant_from",
    }
    rows = join_dimension(rows, "product_sk", core.products, "product_id", **aliases)
    return rows.select(
        *core.sales.key, "product_id", *aliases, "order_key", *FACT_AMOUNTS
    )


def denormalize_sales(core: Core) -> DataFrame:
    """Return the sales facts with attributes from all five dimensions.

    Order-level foreign keys are resolved once per order, before the join to the facts.
    """
    foreign_keys = ["user_sk", "restaurant_sk", "timestamp_sk"]
    order_sk = col("id").alias("order_sk")
    orders_df = core.orders.read().select(
        order_sk, "order_key", "order_status", *foreign_keys
    )
    orders_df = join_dimension(orders_df, "user_sk", core.users, "user_login")
    orders_df = join_dimension(
        orders_df, "restaurant_sk", core.restaurants, "restaurant_name"
    )
    orders_df = join_dimension(
        orders_df, "timestamp_sk", core.timestamps, order_date="date", order_time="time"
    )
    product_columns = ["product_id", "product_name", "product_price"]
    rows = join_dimension(
        _read_facts(core), "product_sk", core.products, *product_columns
    )
    return join_lookup(rows, orders_df, ["order_sk"], "left").drop("order_sk")


def _read_facts(core: Core) -> DataFrame:
    return core.sales.read().select(
        "event_id", "line_no", *FACT_AMOUNTS, "product_sk", "order_sk"
    )
