"""Upsert orders into the order dimension, or keep them pending until their restaurant is loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tiffin.operators.batch_keys import BatchKeys
from tiffin.operators.keyed import first_per_key, join_lookup, matching
from tiffin.operators.partitions import coalesce_if_tiny, is_small, union_all
from tiffin.plans import dimensions
from tiffin.plans.dimensions import ORDER_COLUMNS
from tiffin.storage.changes import unseen_changes
from tiffin.storage.scratch import (
    materialize,
    materialize_and_count,
    materialize_if_needed,
)
from tiffin.storage.warehouse import Core


def upsert_orders(core: Core, versions: DataFrame | None) -> None:
    """Upsert new order versions, if any, and reprocess orders affected by dimension changes.

    An order's latest row in `versions` must not be older than its stored version.
    """
    with (
        unseen_changes(
            core.seen_versions, core.orders.name, core.restaurants
        ) as restaurants,
        unseen_changes(core.seen_versions, core.orders.name, core.users) as users,
    ):
        candidate_dfs = [] if versions is None else [versions]
        if restaurants is not None:
            changed_keys = BatchKeys(restaurants, "id", "restaurant_id")
            if core.pending_orders.version():
                candidate_dfs.append(
                    changed_keys.match(core.pending_orders.read(), "restaurant_id")
                )
            if core.orders.version():
                affected_orders = core.orders.read().filter(
                    changed_keys.admit("id", "restaurant_sk")
                )
                candidate_dfs.append(
                    _find_orders_with_expired_version(affected_orders, restaurants)
                )
        if users is not None and core.orders.version():
            orders_missing_user = core.orders.read().filter(col("user_sk").isNull())
            candidate_dfs.append(
                BatchKeys(users, "user_id").match(orders_missing_user, "user_id")
            )
        if candidate_dfs:
            # On equal timestamps, prefer the incoming version: it already won the tie-break
            # against the stored one.
            ranked_dfs = (
                df.select(*ORDER_COLUMNS, lit(rank).alias("precedence"))
                for rank, df in enumerate(candidate_dfs)
            )
            _upsert_or_hold_orders(core, materialize_if_needed(union_all(ranked_dfs)))


def _find_orders_with_expired_version(
    orders: DataFrame, changed_restaurants: DataFrame
) -> DataFrame:
    """Return stored orders whose restaurant version now expires at or before the order time."""
    version_ends = changed_restaurants.groupBy(col("id").alias("restaurant_sk")).agg(
        F.min("active_to").alias("active_to")
    )
    min_end_sk = changed_restaurants.agg(
        dimensions.timestamp_id(F.min("active_to"))
    ).scalar()
    joined_df = join_lookup(
        orders.filter(col("timestamp_sk") >= min_end_sk),
        version_ends,
        ["restaurant_sk"],
    )
    return joined_df.filter(col("order_ts") >= col("active_to"))


def _upsert_or_hold_orders(core: Core, versions: DataFrame) -> None:
    """Upsert each order's latest version, or keep it pending if no restaurant version matches."""
    keys = BatchKeys(versions, "order_key", "restaurant_id", "user_id")
    if not keys:
        return
    latest_first = [desc("update_ts"), "precedence"]
    orders = first_per_key(coalesce_if_tiny(versions), ["order_key"], latest_first)
    restaurants = keys.narrow(core.restaurants.read(), "restaurant_id")
    users = core.users.read().select("user_id", col("id").alias("user_sk"))
    users = keys.narrow(users, "user_id")
    orders_with_restaurant = dimensions.join_restaurant_version(
        orders, restaurants, "id"
    )
    is_pending = col("restaurant_sk").isNull()
    joined_df, pending_count = materialize_and_count(
        join_lookup(orders_with_restaurant, users, ["user_id"], "left").select(
            *ORDER_COLUMNS,
            "user_sk",
            col("match.id").alias("restaurant_sk"),
            dimensions.timestamp_id(col("order_ts")).alias("timestamp_sk"),
        ),
        is_pending,
        dense=True,
    )
    resolved_df = joined_df.filter(~is_pending)
    pending_df = joined_df.filter(is_pending).select(*ORDER_COLUMNS)

    # Write each order to its new table before deleting it from the old, so a failure can't lose it.
    had_pending = core.pending_orders.version() > 0
    retracted_df = None
    batch_filter = keys.admit_in(core.orders.read(), "order_key")
    if pending_count:
        if not is_small(pending_df):
            # Materialize for an accurate size estimate, so looking up these few rows doesn't
            # shuffle the dimension.
            pending_df = materialize(pending_df, dense=True)
        core.pending_orders.merge(
            dimensions.add_hold_reason(pending_df, restaurants), within=batch_filter
        )
        retracted_df = matching(
            core.orders.read().filter(batch_filter), pending_df, ["order_key"]
        )
    core.orders.merge(resolved_df, within=batch_filter, replacing=retracted_df)
    if had_pending:
        core.pending_orders.delete(resolved_df, within=batch_filter)
