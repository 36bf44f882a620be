"""Gapless sequential order ids, for consumers that expect ids from a database sequence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tiffin.operators.surrogates import assign_sequential_ids
from tiffin.plans import documents
from tiffin.storage.scratch import scratch_scope
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Core


def serial_key_table(core: Core) -> Table:
    """Return the table that maps each order key to its sequential id."""
    ddl = "order_key string, id bigint, first_ts timestamp_ntz, load_no int"
    return core.table("order_serial_keys", ddl, "order_key")


@scratch_scope()
def number_orders(keys: Table, feed: DataFrame, load_no: int) -> int:
    """Assign sequential ids to new orders in the feed, oldest first, and return their count."""
    versions = documents.extract_typed_fields(feed, documents.no_members).filter(
        "readable"
    )
    orders = versions.groupBy(col("object_id").alias("order_key")).agg(
        F.min("update_ts").alias("first_ts")
    )
    numbered = assign_sequential_ids(
        orders, keys.read(), keys.key, order=["first_ts", "order_key"]
    )
    return keys.insert_missing(numbered.withColumn("load_no", lit(load_no)))
