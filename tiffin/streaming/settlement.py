"""Streaming jobs that maintain the settlement and sales aggregates."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from tiffin.functions import money, times
from tiffin.operators.batch_keys import BatchKeys
from tiffin.operators.keyed import matching, anti_join
from tiffin.operators.partitions import union_all
from tiffin.plans import dimensions, documents, payments, settlement
from tiffin.plans.settlement import MEASURES, REPORT_KEY
from tiffin.session import run_concurrently
from tiffin.sources.folder import is_event, deduplicate_events
from tiffin.sources.schemas import FEED_SCHEMA
from tiffin.storage.layout import Layout
from tiffin.storage.scratch import materialize
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming.state import JobState


class SettlementStream(JobState):
    """Incrementally updates the settlement mart to match a full report over all data received.

    Each batch recomputes only the groups that gain or lose orders or receive payments. Amounts are
    therefore retracted when an order is cancelled or changes date or restaurant, and empty groups
    are deleted. The restaurant dimension must be loaded beforehand.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "settlement")
        self.warehouse = warehouse
        # Each order's latest raw document, and the report group it belongs to if it is settled.
        self.orders = self.table(
            "orders",
            f"""{FEED_SCHEMA}, restaurant_id string, restaurant_from timestamp_ntz, settlement_date date,
            restaurant_name string, is_settled boolean""",
            "object_id",
            layout=Layout(
                ("settlement_date", "restaurant_id"), ("object_id", "restaurant_id")
            ),
        )
        measures_ddl = ", ".join(f"{name} {money.TOTAL_TYPE}" for name in MEASURES)
        ddl = f"event_id bigint, object_id string, {measures_ddl}"
        payments_layout = Layout(("event_id",), ("object_id",))
        self.payments = self.table("payments", ddl, "event_id", layout=payments_layout)

    def writer(self, order_feed: DataFrame, outbox: DataFrame) -> DataStreamWriter:
        """Build the stream writer. Both streams feed one query, so the mart has a single writer."""
        combined_stream = union_all([order_feed, outbox])
        return self.each_batch(
            combined_stream, self._apply, self.warehouse.marts.settlement
        )

    def _apply(self, batch: DataFrame) -> None:
        changed_orders, new_payments = run_concurrently(
            batch.sparkSession,
            partial(self._orders_of, batch),
            partial(self._payments_of, batch),
        )
        batch_keys = BatchKeys(union_all([changed_orders, new_payments]), "object_id")
        # Update the mart before upserting the orders, so a retried batch can still find their old groups.
        self._update_mart(changed_orders, new_payments, batch_keys)
        run_concurrently(
            batch.sparkSession,
            partial(
                self.orders.upsert, changed_orders, within=batch_keys.admit("object_id")
            ),
            partial(self.payments.append, new_payments),
        )

    def _orders_of(self, batch: DataFrame) -> DataFrame:
        """Return the batch's orders that are new or more recent than their stored version."""
        latest_orders = materialize(
            documents.get_latest_versions(batch, documents.order_members), dense=True
        )
        batch_keys = BatchKeys(latest_orders, "object_id", "restaurant_id")
        restaurants = batch_keys.narrow(
            self.warehouse.core.restaurants.read(), "restaurant_id"
        )
        changed_orders = self.orders.newer(
            latest_orders, documents.RECENCY_COLUMNS, batch_keys.admit("object_id")
        )
        joined = dimensions.join_restaurant_version(
            changed_orders, restaurants, "active_from", "restaurant_name"
        )
        enriched_orders = joined.select(
            "*",
            col("match.active_from").alias("restaurant_from"),
            settlement.settlement_date(),
            "match.restaurant_name",
            (dimensions.is_closed() & col("match").isNotNull()).alias("is_settled"),
        )
        return materialize(
            enriched_orders.select(*self.orders.schema.names), dense=True
        )

    def _payments_of(self, batch: DataFrame) -> DataFrame:
        """Return payment totals for the batch's events that are not stored yet."""
        lines = payments.payment_lines(deduplicate_events(batch))
        event_totals = settlement.aggregate_line_totals(
            lines.dropna(subset=["order_id"]), "event_id", "order_id"
        )
        batch_payments = materialize(
            event_totals.withColumnRenamed("order_id", "object_id"), dense=True
        )
        if not self.payments.version():
            return batch_payments
        key_filter = BatchKeys(batch_payments, "object_id").admit("object_id")
        return materialize(
            self.payments.missing(batch_payments, key_filter), dense=True
        )

    def _update_mart(
        self, changed_orders: DataFrame, new_payments: DataFrame, batch_keys: BatchKeys
    ) -> None:
        stored_settled = self.orders.read().filter("is_settled")
        batch_settled = changed_orders.filter("is_settled")
        affected_orders = batch_keys.match(stored_settled, "object_id").union(
            batch_settled
        )
        affected_groups = materialize(affected_orders.select(*REPORT_KEY).distinct())
        group_keys = BatchKeys(affected_groups, "restaurant_id", "settlement_date")
        if not group_keys:
            return
        key_filter = group_keys.admit("restaurant_id") & group_keys.admit(
            "settlement_date"
        )

        stored_group_orders = matching(
            stored_settled.filter(key_filter), affected_groups, REPORT_KEY
        )
        unchanged_orders = anti_join(stored_group_orders, changed_orders, ["object_id"])
        group_orders = materialize(
            unchanged_orders.union(batch_settled).drop("object_value"), dense=True
        )
        payment_events = self.payments.read().unionByName(new_payments)
        payment_events = BatchKeys(group_orders, "object_id").narrow(
            payment_events, "object_id"
        )
        order_totals = payment_events.groupBy("object_id").agg(
            *settlement.sum_measures()
        )
        report_groups = group_orders.join(order_totals, "object_id").groupBy(
            *REPORT_KEY, "restaurant_name"
        )

        mart = self.warehouse.marts.settlement
        stale_rows = matching(
            mart.read().filter(key_filter), affected_groups, REPORT_KEY
        )
        mart.merge(
            report_groups.agg(*settlement.sum_measures()),
            within=key_filter,
            replacing=stale_rows,
        )


def get_quarter_hour_table(warehouse: Warehouse) -> Table:
    """Return the table holding the latest sales totals for each 15-minute event-time window."""
    ddl = f"""window_start timestamp_ntz, window_end timestamp_ntz, event_count bigint,
        line_count bigint, total_sum {money.TOTAL_TYPE}, bonus_payment_sum {money.TOTAL_TYPE},
        bonus_grant_sum {money.TOTAL_TYPE}, fee_sum {money.TOTAL_TYPE}"""
    return warehouse.marts.table("dm_quarter_hour_sales", ddl, "window_start")


def monitor_sales(warehouse: Warehouse, outbox: DataFrame) -> DataStreamWriter:
    """Sum payments, bonuses and fees per 15-minute window, updating it when late events arrive.

    The state store holds one id per event and one row per window.
    """
    events = payments.filter_dated_transactions(
        outbox.filter(is_event())
    ).dropDuplicates(["id"])
    window_start = times.floor_to(col("event_ts"), times.QUARTER_HOUR).alias(
        "window_start"
    )
    window_totals = (
        payments.payment_lines(events)
        .groupBy(window_start)
        .agg(
            count_if(col("line_no") == 1).alias("event_count"),
            count("*").alias("line_count"),
            money.sum_or_zero("product_cost").alias("total_sum"),
            money.sum_or_zero("bonus_payment").alias("bonus_payment_sum"),
            money.sum_or_zero("bonus_grant").alias("bonus_grant_sum"),
            money.sum_or_zero(money.processing_fee(col("product_cost"))).alias(
                "fee_sum"
            ),
        )
    )
    sales_metrics = window_totals.withColumn(
        "window_end", col("window_start") + lit(times.QUARTER_HOUR)
    )
    table = get_quarter_hour_table(warehouse)
    return JobState(warehouse, "monitor_sales").each_batch(
        sales_metrics, table.merge, table
    )
