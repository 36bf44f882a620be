"""Streaming jobs for order lifecycle tracking and payment matching."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, lit, max_by, size, when
from pyspark.sql.streaming import DataStreamWriter

from tiffin.functions import times
from tiffin.operators.batch_keys import BatchKeys
from tiffin.operators.intervals import as_of_join
from tiffin.operators.partitions import union_all
from tiffin.plans import documents, payments
from tiffin.plans.dimensions import CANCELLED, CLOSED, is_closed
from tiffin.session import run_concurrently
from tiffin.sources.folder import deduplicate_events
from tiffin.storage.layout import Layout
from tiffin.storage.scratch import materialize
from tiffin.storage.warehouse import Warehouse
from tiffin.streaming.state import JobState

# Maximum time for an order to finish, and maximum gap between a payment and its order's closing.
COMPLETION_WINDOW = timedelta(hours=2)
PAYMENT_MATCH_WINDOW = timedelta(hours=2)

_ORDER_KEY_LAYOUT = Layout(("order_key",), ("order_key",))


class _OrderHistory(JobState):
    """Base job that stores every order version, with its raw text to break ties with late data."""

    def __init__(self, warehouse: Warehouse, job: str):
        super().__init__(warehouse, job)
        ddl = "order_key string, update_ts timestamp_ntz, object_value string, order_status string"
        self.versions = self.table(
            "versions", ddl, "order_key", "update_ts", layout=_ORDER_KEY_LAYOUT
        )

    def _versions_of(self, batch: DataFrame) -> DataFrame:
        versions = documents.versions(batch, documents.order_members)
        versions = versions.withColumnRenamed("object_id", "order_key")
        return materialize(versions.select(*self.versions.schema.names), dense=True)

    def _remember(self, versions: DataFrame, batch_keys: BatchKeys) -> None:
        key_filter = batch_keys.admit("order_key")
        self.versions.merge(
            versions, newest_by=documents.RECENCY_COLUMNS, within=key_filter
        )


class LifecycleStream(_OrderHistory):
    """Maintains one state row per order with its start time, finish time and current status."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "order_lifecycle")
        self.orders = self.table(
            "orders",
            """order_key string, first_ts timestamp_ntz, finished_ts timestamp_ntz,
            version_count bigint, order_status string, last_ts timestamp_ntz""",
            "order_key",
            layout=_ORDER_KEY_LAYOUT,
        )

    def writer(self, order_feed: DataFrame) -> DataStreamWriter:
        """Build the stream writer for this job."""
        return self.each_batch(order_feed, self._apply)

    def states(self) -> DataFrame:
        """Classify orders as `on_time`, `slow`, `stuck` or `running` as of the latest change to any order."""
        orders = self.orders.read()
        deadline = col("first_ts") + lit(COMPLETION_WINDOW)
        state = (
            when(col("finished_ts") <= deadline, "on_time")
            .when(col("finished_ts").isNotNull(), "slow")
            .when(orders.agg(F.max("last_ts")).scalar() > deadline, "stuck")
            .otherwise("running")
        )
        return orders.withColumn("state", state).drop("last_ts")

    def _apply(self, batch: DataFrame) -> None:
        versions = self._versions_of(batch)
        batch_keys = BatchKeys(versions, "order_key")
        self._remember(versions, batch_keys)
        is_finished = col("order_status").isin(CLOSED, CANCELLED)
        # Rows with a null `update_ts` flag the batch's orders, so one shuffle finds and aggregates them.
        history_parts = [
            batch_keys.narrow(self.versions.read(), "order_key"),
            batch_keys.batch,
        ]
        summaries = (
            union_all(history_parts)
            .groupBy("order_key")
            .agg(
                F.min("update_ts").alias("first_ts"),
                F.min(when(is_finished, col("update_ts"))).alias("finished_ts"),
                count("update_ts").alias("version_count"),
                max_by("order_status", "update_ts").alias("order_status"),
                F.max("update_ts").alias("last_ts"),
                bool_or(isnull("update_ts")).alias("is_touched"),
            )
        )
        self.orders.merge(
            summaries.filter("is_touched"), within=batch_keys.admit("order_key")
        )


class PaymentMatchStream(_OrderHistory):
    """Matches each order closing to the payments within `PAYMENT_MATCH_WINDOW` before or after it.

    A stream-stream outer join would need watermarks, which drop late rows and hold back the last
    unmatched closings. It also could not retract a closing that later loses a tie-break.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "payment_match")
        self.payments = self.table(
            "payments",
            "event_id bigint, order_key string, event_ts timestamp_ntz",
            "event_id",
            layout=_ORDER_KEY_LAYOUT,
        )
        self.closings = self.table(
            "closings",
            "order_key string, closed_ts timestamp_ntz, payments bigint, first_event_id bigint",
            "order_key",
            "closed_ts",
            layout=_ORDER_KEY_LAYOUT,
        )

    def writer(self, order_feed: DataFrame, outbox: DataFrame) -> DataStreamWriter:
        """Build the stream writer. Both streams feed one query, so each table has a single writer."""
        return self.each_batch(union_all([order_feed, outbox]), self._apply)

    def _payments_of(self, batch: DataFrame) -> DataFrame:
        payloads = payments.parse_payloads(
            payments.filter_dated_transactions(deduplicate_events(batch))
        )
        valid_payments = payloads.filter(
            col("order_id").isNotNull() & (size("product_payments") > 0)
        )
        order_key = col("order_id").alias("order_key")
        return materialize(valid_payments.select("event_id", order_key, "event_ts"))

    def _apply(self, batch: DataFrame) -> None:
        versions, batch_payments = run_concurrently(
            batch.sparkSession,
            partial(self._versions_of, batch),
            partial(self._payments_of, batch),
        )
        batch_keys = BatchKeys(union_all([versions, batch_payments]), "order_key")
        key_filter = batch_keys.admit("order_key")
        run_concurrently(
            batch.sparkSession,
            partial(self._remember, versions, batch_keys),
            partial(self.payments.insert_missing, batch_payments, key_filter),
        )

        filter_to_batch_orders = partial(batch_keys.match, column="order_key")
        closings = filter_to_batch_orders(self.versions.read().filter(is_closed()))
        closings = closings.select("order_key", col("update_ts").alias("closed_ts"))
        # Each payment matches an interval around its event time. The join's bounds are exclusive,
        # so widen the interval by a microsecond on each side.
        tolerance = lit(PAYMENT_MATCH_WINDOW + times.MICROSECOND)
        payment_intervals = batch_keys.narrow(
            self.payments.read(), "order_key"
        ).withColumns(
            {
                "active_from": col("event_ts") - tolerance,
                "active_to": col("event_ts") + tolerance,
            }
        )
        matched = as_of_join(
            closings, payment_intervals, "order_key", "closed_ts", col("event_id")
        )
        matched = matched.withColumnsRenamed(
            {"matches": "payments", "match": "first_event_id"}
        )
        stale_closings = filter_to_batch_orders(self.closings.read())
        self.closings.merge(matched, within=key_filter, replacing=stale_closings)
