"""Detection of schema and data drift in the sources that the loads would otherwise miss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    lit,
    posexplode_outer,
    when,
)

from tiffin.functions.json_values import DOCUMENT, kind, with_parsed_document
from tiffin.storage.scratch import materialize


def profile_json_fields(raw_df: DataFrame) -> DataFrame:
    """Profile the top-level JSON fields in `text` per `source`, with their first and last `ts`.

    No schema is assumed, so new fields and type changes show up automatically.
    """
    parsed = with_parsed_document(raw_df, "text").filter("readable")
    exploded_field = posexplode_outer(DOCUMENT.members()).alias(
        "index", "member", "value"
    )
    fields = parsed.select("source", "ts", exploded_field)
    # Every object, even an empty one, has exactly one first row, so `first_rows` counts objects.
    profile = materialize(
        fields.groupBy("source", "member", kind(col("value")).alias("kind")).agg(
            count("*").alias("row_count"),
            count_if(coalesce("index", lit(0)) == 0).alias("first_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    object_counts = profile.groupBy("source").agg(F.sum("first_rows").alias("objects"))
    share = (col("row_count") / col("objects")).alias("share")
    return (
        profile.filter(col("member").isNotNull())
        .join(object_counts, "source")
        .select("source", "member", "kind", "row_count", share, "first_ts", "last_ts")
    )


def diff_collection(collection: DataFrame, loaded_df: DataFrame) -> DataFrame:
    """Return restaurants whose latest loaded version differs from the full source collection."""
    item_count = coalesce(array_size("menu"), lit(0))
    source_df = collection.select(
        col("id").alias("restaurant_id"),
        col("update_ts").alias("source_ts"),
        col("name").alias("source_name"),
        item_count.alias("source_items"),
    )
    warehouse_df = loaded_df.select(
        "restaurant_id",
        col("active_from").alias("loaded_ts"),
        col("restaurant_name").alias("loaded_name"),
        item_count.alias("loaded_items"),
    )
    finding = (
        when(col("loaded_items").isNull(), "not_loaded")
        .when(col("source_items").isNull(), "deleted_at_source")
        .when(~equal_null("source_ts", "loaded_ts"), "time_differs")
        .when(~equal_null("source_name", "loaded_name"), "silent_change")
        .when(col("source_items") != col("loaded_items"), "silent_change")
    )
    diff_df = source_df.join(warehouse_df, "restaurant_id", "full").withColumn(
        "finding", finding
    )
    return diff_df.filter(col("finding").isNotNull()).select(
        "restaurant_id",
        "finding",
        "source_ts",
        "loaded_ts",
        "source_name",
        "loaded_name",
    )
