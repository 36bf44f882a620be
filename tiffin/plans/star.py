"""Star schema computed directly from change feeds, for reports that need no persisted warehouse."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tiffin.plans import dimensions, documents, payments, settlement
from tiffin.sources.folder import ChangeSource, Sources


class Star:
    """Dimensions, payment lines and the settlement report, joined on their natural keys.

    Each DataFrame is built on first access and reads only the sources and fields it needs. Pass a
    precomputed or filtered DataFrame as a keyword argument to override the property of that name.
    """

    def __init__(self, changes: ChangeSource, **overrides: DataFrame):
        self.changes = changes
        vars(self).update(overrides)

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str) -> "Star":
        """Build the star schema from all rows of the source tables under `source_dir`."""
        return cls(Sources(spark, source_dir))

    @cached_property
    def user_versions(self) -> DataFrame:
        """All versions of each user."""
        feed = self.changes.feed("users")
        return dimensions.to_user_dimension(
            documents.versions(feed, documents.user_members)
        )

    @cached_property
    def users(self) -> DataFrame:
        """The latest version of each user."""
        feed = self.changes.feed("users")
        return dimensions.to_user_dimension(
            documents.get_latest_versions(feed, documents.user_members)
        )

    @cached_property
    def restaurants(self) -> DataFrame:
        """Every restaurant version with its validity interval."""
        versions = documents.versions(
            self.changes.feed("restaurants"), documents.restaurant_members
        )
        return dimensions.add_validity_intervals(
            dimensions.to_restaurant_dimension(versions)
        )

    @cached_property
    def latest_restaurants(self) -> DataFrame:
        """The latest version of each restaurant, with its menu."""
        feed = self.changes.feed("restaurants")
        return dimensions.to_restaurant_dimension(
            documents.get_latest_versions(feed, documents.menu_members)
        )

    @cached_property
    def menu_versions(self) -> DataFrame:
        """Every restaurant version with its menu."""
        feed = self.changes.feed("restaurants")
        return dimensions.to_restaurant_dimension(
            documents.versions(feed, documents.menu_members)
        )

    @cached_property
    def menus(self) -> DataFrame:
        """Every restaurant version with its menu and its validity interval."""
        return dimensions.add_validity_intervals(self.menu_versions)

    @cached_property
    def products(self) -> DataFrame:
        """Every product version, with the product dimension's truncated validity interval."""
        return dimensions.truncate_product_validity(
            dimensions.explode_menus(self.menus)
        )

    @cached_property
    def order_versions(self) -> DataFrame:
        """All versions of each order."""
        feed = self.changes.feed("orders")
        return dimensions.to_order_dimension(
            documents.versions(feed, documents.order_members)
        )

    @cached_property
    def latest_orders(self) -> DataFrame:
        """The latest version of each order."""
        feed = self.changes.feed("orders")
        return dimensions.to_order_dimension(
            documents.get_latest_fields(feed, documents.order_members)
        )

    @cached_property
    def placed_orders(self) -> DataFrame:
        """Current orders with their restaurant version; `restaurant_from` is null if unmatched."""
        joined = dimensions.join_restaurant_version(
            self.latest_orders, self.restaurants, "active_from", "restaurant_name"
        )
        restaurant_from = col("match.active_from").alias("restaurant_from")
        return joined.select(
            *dimensions.ORDER_COLUMNS, restaurant_from, "match.restaurant_name"
        )

    @cached_property
    def orders(self) -> DataFrame:
        """The order dimension: current orders that have a valid restaurant version."""
        return self.placed_orders.filter(col("restaurant_from").isNotNull())

    @cached_property
    def lines(self) -> DataFrame:
        """Payment lines, one row per product payment."""
        return payments.payment_lines(self.changes.events())

    @cached_property
    def priced_lines(self) -> DataFrame:
        """Payment lines with the menu item valid at `event_ts`, using exact half-open intervals."""
        columns = ["restaurant_from", "product_name", "product_price"]
        menu_items = dimensions.explode_menus(self.menus)
        joined = dimensions.join_product_version(
            self.lines, menu_items, *columns, include_start=True
        )
        match_columns = [f"match.{column}" for column in ["restaurant_id", *columns]]
        return joined.select(*payments.LINE_COLUMNS, *match_columns)

    @cached_property
    def settled_orders(self) -> DataFrame:
        """Closed orders that have payment lines, with the settlement measures of those lines.

        Lines are pre-aggregated per order, so the join is one-to-one regardless of order size.
        """
        order_totals = settlement.aggregate_line_totals(self.lines, "order_id")
        closed_orders = self.orders.filter(dimensions.is_closed())
        return closed_orders.join(
            order_totals.withColumnRenamed("order_id", "order_key"), "order_key"
        )

    @cached_property
    def settlement(self) -> DataFrame:
        """The settlement report."""
        return settlement.build_settlement_report(self.settled_orders)
