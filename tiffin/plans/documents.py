"""Parse raw change feeds into typed document versions.

A feed row is *readable* if its payload is a single well-formed JSON object. A *version* is a
readable row with a valid update timestamp. Ties on id and timestamp are broken by the
lexicographically greatest payload, so results do not depend on row order or batch boundaries.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, sort_array, struct, transform, when

from tiffin.functions.json_values import (
    DOCUMENT,
    Json,
    with_parsed_document,
    with_text_members,
)
from tiffin.functions.times import is_known_time
from tiffin.operators.key_filters import split_by_duplicate_keys
from tiffin.operators.keyed import first_per_key, matching
from tiffin.operators.partitions import is_large, is_small, repartition_if_small
from tiffin.storage.scratch import materialize, materialize_and_count

FieldExtractor = Callable[[Json], list[Column]]

CHANGE_KEY = ["object_id", "update_ts"]
# Sort key for a document's rows: greater values are more recent.
RECENCY_COLUMNS = ["update_ts", "object_value"]
# Fields that are read as strings although clients sometimes send numbers.
_STRING_FIELDS = ["$oid", "final_status", "name", "login"]


def order_members(doc: Json) -> list[Column]:
    """Extract an order's timestamp, restaurant id, user id and status."""
    return [
        doc["date"].moment().alias("order_ts"),
        doc["restaurant"]["id"].object_id().alias("restaurant_id"),
        doc["user"]["id"].object_id().alias("user_id"),
        doc["final_status"].text().alias("order_status"),
    ]


def user_members(doc: Json) -> list[Column]:
    """Extract a user's name and login."""
    return [
        doc["name"].text().alias("user_name"),
        doc["login"].text().alias("user_login"),
    ]


def restaurant_members(doc: Json) -> list[Column]:
    """Extract a restaurant's name."""
    return [doc["name"].text().alias("restaurant_name")]


def menu_members(doc: Json) -> list[Column]:
    """Extract a restaurant's name and its `menu`, sorted by product id and then menu position."""

    def parse_menu_item(element: Column, index: Column) -> Column:
        item = Json(element)
        return struct(
            item["_id"].object_id().alias("product_id"),
            (index + 1).alias("item_no"),
            item["name"].text().alias("product_name"),
            item["price"].amount().alias("product_price"),
        )

    menu = sort_array(transform(doc["menu"].elements(), parse_menu_item))
    return [*restaurant_members(doc), menu.alias("menu")]


def no_members(_doc: Json) -> list[Column]:
    """Extract no fields, for callers that only need the `readable` flag."""
    return []


def get_latest_rows(feed: DataFrame) -> DataFrame:
    """Return each document's latest row with a valid timestamp, even if it is malformed."""
    newest_first = [desc(column) for column in RECENCY_COLUMNS]
    return first_per_key(
        feed.filter(is_known_time("update_ts")), ["object_id"], newest_first
    )


def parse_feed(feed: DataFrame, with_prices: bool = True) -> DataFrame:
    """Parse each payload and add `readable`. Exact prices require an extra pass over the JSON."""
    feed = repartition_if_small(feed, *CHANGE_KEY)
    return with_parsed_document(
        feed, "object_value", _STRING_FIELDS, ["price"] if with_prices else []
    )


def extract_typed_fields(feed: DataFrame, members: FieldExtractor) -> DataFrame:
    """Return the rows with a valid timestamp, adding `readable` and the typed fields.

    Small feeds use the shorter query plan; other batch feeds without prices use the cheaper parser.
    """
    timestamped_df = feed.filter(is_known_time("update_ts"))
    with_prices = members is menu_members
    if with_prices or feed.isStreaming or is_small(feed):
        parsed_df = parse_feed(timestamped_df, with_prices)
        return parsed_df.select(
            *CHANGE_KEY, "object_value", "readable", *members(DOCUMENT)
        )
    raw_df = repartition_if_small(timestamped_df, *CHANGE_KEY).select(
        *CHANGE_KEY, "object_value"
    )
    return with_text_members(raw_df, "object_value", members, _STRING_FIELDS)


def versions(feed: DataFrame, members: FieldExtractor) -> DataFrame:
    """Return all versions of each document, with the raw payload and typed fields."""
    return _deduplicate_by_max_text(
        feed, lambda df: _filter_readable(extract_typed_fields(df, members)), CHANGE_KEY
    )


def get_latest_versions(feed: DataFrame, members: FieldExtractor) -> DataFrame:
    """Return the latest version of each document, with the raw payload and typed fields."""
    return get_latest_rows(_filter_readable(extract_typed_fields(feed, members)))


def get_latest_fields(feed: DataFrame, members: FieldExtractor) -> DataFrame:
    """Return the same rows as `get_latest_versions`, without the raw payload.

    In a large feed, a document's earlier rows are parsed only if its latest row is malformed.
    """
    if not is_large(feed):
        return get_latest_versions(feed, members).drop("object_value")
    is_malformed = ~col("readable")
    latest_df = extract_typed_fields(get_latest_rows(feed), members).drop(
        "object_value"
    )
    latest_df, malformed_count = materialize_and_count(latest_df, is_malformed)
    if not malformed_count:
        return _filter_readable(latest_df)
    malformed_ids = materialize(latest_df.filter(is_malformed).select("object_id"))
    fallback_df = get_latest_versions(
        matching(feed, malformed_ids, ["object_id"]), members
    )
    return _filter_readable(latest_df).union(fallback_df.drop("object_value"))


def sift(feed: DataFrame, members: FieldExtractor) -> DataFrame:
    """Parse the feed once and return its versions and distinct malformed rows.

    Only malformed rows retain their raw payload.
    """
    rejected_text = when(~col("readable"), col("object_value"))

    def parse(df: DataFrame) -> DataFrame:
        return extract_typed_fields(df, members).withColumn(
            "rejected_text", rejected_text
        )

    deduplicated_df = _deduplicate_by_max_text(
        feed, parse, [*CHANGE_KEY, "readable", "rejected_text"]
    )
    return deduplicated_df.drop("object_value").withColumnRenamed(
        "rejected_text", "object_value"
    )


def _filter_readable(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("readable").drop("readable")


def _deduplicate_by_max_text(
    feed: DataFrame, parse: Callable[[DataFrame], DataFrame], key: list[str]
) -> DataFrame:
    """Return the parsed row with the greatest payload per `key`, which must include `CHANGE_KEY`.

    Duplicate change keys are rare, so in a large feed only the rows that have one are shuffled.
    """
    payload_desc = [desc("object_value")]
    if not is_large(feed):
        return first_per_key(parse(feed), key, payload_desc)
    duplicate_df, unique_df = split_by_duplicate_keys(
        feed.filter(is_known_time("update_ts")), CHANGE_KEY
    )
    return parse(unique_df).union(first_per_key(parse(duplicate_df), key, payload_desc))
