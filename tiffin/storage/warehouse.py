"""Table definitions for the warehouse's staging, core and mart layers.

Columns ending in `_sk` hold the surrogate key (`id`) of a dimension row. Columns ending in `_id` or
`_key` hold natural keys from the source systems.

Large tables are sorted by time, so that recent changes only touch recent files, and are indexed on
every column that incremental runs use for lookups.
"""

from pyspark.sql import DataFrame, SparkSession

from tiffin.functions.money import AMOUNT_TYPE, TOTAL_TYPE
from tiffin.sources.schemas import COLLECTIONS, FEED_SCHEMA, OUTBOX_SCHEMA
from tiffin.storage.layout import Layout
from tiffin.storage.marks import WatermarkLog
from tiffin.storage.scratch import create_scratch_folder
from tiffin.storage.table import Dimension, Table

_FEED_ROW_KEY = ("object_id", "update_ts", "object_value")
_TIME_AND_DOCUMENT_LAYOUT = Layout(
    ("update_ts",), ("object_id",), time_column="update_ts"
)
_ORDER_SCHEMA = """order_key string, update_ts timestamp_ntz, order_ts timestamp_ntz,
    restaurant_id string, user_id string, order_status string"""


class Layer:
    """A folder of tables with a watermark log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.marks = WatermarkLog(spark, f"{path}/marks")

    def table(self, name: str, ddl: str, *key: str, layout: Layout = Layout()) -> Table:
        """Return the table with the given name in this layer's folder."""
        return Table(self.spark, f"{self.path}/{name}", ddl, key, layout)

    def tables(self) -> list[Table]:
        """Return all tables declared by this layer, including per-collection tables."""
        groups = [
            v.values() if isinstance(v, dict) else [v] for v in vars(self).values()
        ]
        return [
            table for group in groups for table in group if isinstance(table, Table)
        ]


class Staging(Layer):
    """Staging layer holding raw source rows.

    For each collection, `documents` holds the latest version of every document and `changes` holds
    the full change history as delivered, which the core layer needs to version its dimensions.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.documents = {
            name: self.table(
                f"ordersystem_{name}",
                FEED_SCHEMA,
                "object_id",
                layout=_TIME_AND_DOCUMENT_LAYOUT,
            )
            for name in COLLECTIONS
        }
        self.changes = {
            name: self.table(
                f"ordersystem_{name}_changes",
                FEED_SCHEMA,
                *_FEED_ROW_KEY,
                layout=_TIME_AND_DOCUMENT_LAYOUT,
            )
            for name in COLLECTIONS
        }
        self.ranks = self.table(
            "bonussystem_ranks",
            f"""id bigint, name string, bonus_percent {AMOUNT_TYPE}, min_payment_threshold {AMOUNT_TYPE},
            last_pulled_ts timestamp_ntz""",
            "id",
        )
        self.accounts = self.table(
            "bonussystem_users", "id bigint, order_user_id string", "id"
        )
        self.event_log = self.table(
            "bonussystem_events", OUTBOX_SCHEMA, "id", layout=Layout(("id",))
        )
        rejected_line_ddl = "export string, line string, reason string, copies bigint"
        self.rejected_lines = {
            name: self.table(
                f"rejected_{name}_lines", rejected_line_ddl, "export", "line"
            )
            for name in COLLECTIONS
        }

    def feed(self, collection: str) -> DataFrame:
        """Return all staged changes for a collection."""
        return self.changes[collection].read()

    def events(self, after: int | None = None) -> DataFrame:
        """Return the deduplicated outbox events, optionally only those with an id above `after`."""
        events = self.event_log.read()
        return events if after is None else events.filter(events["id"] > after)


class Core(Layer):
    """Core layer holding the star schema and the tables of pending and rejected rows."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        # Tracks the version of each upstream table that each load last saw.
        self.seen_versions = WatermarkLog(spark, f"{path}/seen_versions")
        self.users = self._dimension(
            "dm_users",
            "id bigint, user_id string, user_name string, user_login string",
            "user_id",
            layout=Layout(("user_id",), ("user_id", "id")),
        )
        self.restaurants = self._dimension(
            "dm_restaurants",
            """id bigint, restaurant_id string, restaurant_name string,
            active_from timestamp_ntz, active_to timestamp_ntz""",
            "restaurant_id",
            "active_from",
            layout=Layout(("restaurant_id", "active_from"), ("restaurant_id", "id")),
        )
        self.products = self._dimension(
            "dm_products",
            f"""id bigint, restaurant_sk bigint, restaurant_id string,
            restaurant_from timestamp_ntz, product_id string, product_name string,
            product_price {AMOUNT_TYPE}, active_from timestamp_ntz, active_to timestamp_ntz""",
            "restaurant_id",
            "restaurant_from",
            "product_id",
            layout=Layout(
                ("date(active_to)", "restaurant_sk"),
                ("product_id", "restaurant_sk", "id"),
                time_column="active_to",
            ),
        )
        self.timestamps = self.table(
            "dm_timestamps",
            "id bigint, ts timestamp_ntz, year int, month int, day int, time string, date date",
            "ts",
            layout=Layout(("id",), ("id",)),
        )
        self.orders = self._dimension(
            "dm_orders",
            f"id bigint, {_ORDER_SCHEMA}, user_sk bigint, restaurant_sk bigint, timestamp_sk bigint",
            "order_key",
            layout=Layout(
                ("date(order_ts)", "restaurant_sk"),
                ("order_key", "restaurant_sk", "user_id", "id"),
            ),
        )
        self.sales = self.table(
            "fct_product_sales",
            f"""event_id bigint, line_no int, event_ts timestamp_ntz, order_id string,
            product_id string, order_sk bigint, product_sk bigint, count {AMOUNT_TYPE}, price {AMOUNT_TYPE},
            total_sum {AMOUNT_TYPE}, bonus_payment {AMOUNT_TYPE}, bonus_grant {AMOUNT_TYPE}""",
            "event_id",
            "line_no",
            layout=Layout(
                ("event_id",), ("order_id", "product_id"), time_column="event_ts"
            ),
        )
        self.pending_orders = self.table(
            "pending_orders",
            f"{_ORDER_SCHEMA}, reason string",
            "order_key",
            layout=Layout(("restaurant_id",), ("order_key", "restaurant_id")),
        )
        self.rejected_documents = {
            name: self.table(f"rejected_{name}", FEED_SCHEMA, *_FEED_ROW_KEY)
            for name in COLLECTIONS
        }
        self.rejected_menu_items = self.table(
            "rejected_menu_items",
            f"""restaurant_id string, restaurant_from timestamp_ntz, item_no int,
            product_name string, product_price {AMOUNT_TYPE}""",
            "restaurant_id",
            "restaurant_from",
            "item_no",
        )
        self.rejected_payloads = self.table(
            "rejected_payloads",
            "event_id bigint, event_ts timestamp_ntz, event_value string",
            "event_id",
        )

    def dimensions(self) -> list[Table]:
        """Return the five dimension tables in load order."""
        return [
            self.users,
            self.restaurants,
            self.products,
            self.timestamps,
            self.orders,
        ]

    def _dimension(self, name: str, ddl: str, *key: str, layout: Layout) -> Dimension:
        return Dimension(self.spark, f"{self.path}/{name}", ddl, key, layout)


class Marts(Layer):
    """Data mart layer holding the reporting tables."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.settlement = self.table(
            "dm_settlement_report",
            f"""restaurant_id string, restaurant_from timestamp_ntz, settlement_date date,
            restaurant_name string, orders_count {TOTAL_TYPE}, orders_total_sum {TOTAL_TYPE},
            orders_bonus_payment_sum {TOTAL_TYPE}, orders_bonus_granted_sum {TOTAL_TYPE},
            order_processing_fee {TOTAL_TYPE}, restaurant_reward_sum {TOTAL_TYPE}""",
            "restaurant_id",
            "restaurant_from",
            "settlement_date",
            layout=Layout(("restaurant_id",), day_column="settlement_date"),
        )


class Warehouse:
    """All layers under one root folder. The object is stateless; all state is kept in storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.staging = Staging(spark, f"{self.path}/staging")
        self.core = Core(spark, f"{self.path}/core")
        self.marts = Marts(spark, f"{self.path}/marts")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in shared scratch space."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def tables(self) -> list[Table]:
        """Return the tables of all layers."""
        return [*self.staging.tables(), *self.core.tables(), *self.marts.tables()]
