"""Bonus programme reports: account reconciliation, spending, loyalty ranks and balances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from tiffin.functions import money
from tiffin.operators.keyed import first_per_key, join_lookup
from tiffin.operators.sequences import add_window_columns, sum_before


def reconcile_accounts(accounts: DataFrame, users: DataFrame) -> DataFrame:
    """Return the bonus account count and link state of each user in the order or bonus system."""
    account_counts = (
        accounts.filter(col("order_user_id").isNotNull())
        .groupBy(col("order_user_id").alias("user_id"))
        .agg(count("*").alias("account_count"), F.min("id").alias("first_account_id"))
    )
    known_users = users.select("user_id", "user_login", lit(True).alias("is_known"))
    link_state = (
        when(col("is_known").isNull(), "unknown_user")
        .when(col("account_count") == 0, "no_account")
        .when(col("account_count") == 1, "linked")
        .otherwise("several_accounts")
    )
    joined = known_users.join(account_counts, "user_id", "full").fillna(
        0, ["account_count"]
    )
    return joined.withColumn("link_state", link_state).drop("is_known")


def aggregate_user_spending(users: DataFrame, settled_orders: DataFrame) -> DataFrame:
    """Aggregate settled orders and total spend per user, including users with no orders."""
    totals = settled_orders.groupBy("user_id").agg(
        count("*").alias("order_count"),
        F.max("order_ts").alias("last_order_ts"),
        money.total("orders_total_sum").alias("total_spent"),
    )
    return users.select("user_id").join(totals, "user_id", "left").fillna(0)


def with_loyalty_rank(user_spending: DataFrame, ranks: DataFrame) -> DataFrame:
    """Add the rank with the highest threshold that `total_spent` meets, breaking ties by lowest id.

    The number of ranks is small and independent of user count, so they are collected into an array.
    """
    threshold = "min_payment_threshold"
    unique_ranks = first_per_key(ranks.dropna(subset=[threshold]), [threshold], ["id"])
    rank_struct = struct(threshold, "id", "name", "bonus_percent")
    sorted_ranks = unique_ranks.agg(
        sort_array(collect_list(rank_struct), asc=False)
    ).scalar()
    eligible_ranks = F.filter(
        "ladder", lambda rank: rank[threshold] <= col("total_spent")
    )
    ranked = user_spending.withColumn("ladder", sorted_ranks).withColumn(
        "rank", get(eligible_ranks, 0)
    )
    return ranked.select(
        *user_spending.columns,
        col("rank.id").alias("rank_id"),
        col("rank.name").alias("rank_name"),
        "rank.bonus_percent",
    )


def build_bonus_ledger(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the points granted and spent per transaction, with the user's running balance."""
    events = lines.groupBy("event_id", "event_ts", "order_id").agg(
        money.sum_or_zero("bonus_grant").alias("granted"),
        money.sum_or_zero("bonus_payment").alias("spent"),
    )
    order_users = orders.select(col("order_key").alias("order_id"), "user_id").dropna()
    entries = join_lookup(events, order_users, ["order_id"]).drop("order_id")
    net_change = col("granted") - col("spent")
    spent = col("spent")
    balances = add_window_columns(
        entries, ["user_id"], ["event_ts", "event_id"], before=sum_before(net_change)
    )
    return balances.select(
        "event_id",
        "user_id",
        "event_ts",
        "granted",
        "spent",
        (col("before") + net_change).cast(money.TOTAL_TYPE).alias("balance"),
        ((spent > 0) & (spent > col("before"))).alias("overdrawn"),
    )
