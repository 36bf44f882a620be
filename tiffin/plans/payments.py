"""Parse outbox events into typed payment lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode_outer

from tiffin.functions.json_values import DOCUMENT, Json, with_parsed_document
from tiffin.functions.times import is_known_time

TRANSACTION_TYPE = "bonus_transaction"
LINE_AMOUNTS = ["quantity", "price", "product_cost", "bonus_payment", "bonus_grant"]
LINE_COLUMNS = [
    "event_id",
    "line_no",
    "event_ts",
    "order_id",
    "product_id",
    *LINE_AMOUNTS,
]


def is_transaction() -> Column:
    """Check whether an outbox row is a payment event."""
    return col("event_type") == TRANSACTION_TYPE


def filter_dated_transactions(events: DataFrame) -> DataFrame:
    """Return payment events with a valid event timestamp."""
    return events.filter(is_transaction() & is_known_time("event_ts"))


def parse_payloads(transactions: DataFrame) -> DataFrame:
    """Parse each event's payload into `readable`, `order_id` and untyped `product_payments`."""
    parsed = with_parsed_document(
        transactions, "event_value", ["order_id", "product_id"], LINE_AMOUNTS
    )
    return parsed.select(
        col("id").alias("event_id"),
        "event_ts",
        "event_value",
        "readable",
        DOCUMENT["order_id"].text().alias("order_id"),
        DOCUMENT["product_payments"].elements().alias("product_payments"),
    )


def extract_line_fields(element: Column) -> list[Column]:
    """Extract the product id and the five amounts from one `product_payments` element."""
    payment = Json(element)
    amounts = [payment[name].amount().alias(name) for name in LINE_AMOUNTS]
    return [payment["product_id"].text().alias("product_id"), *amounts]


def explode_payment_lines(payloads: DataFrame) -> DataFrame:
    """Explode to one row per product payment; events with none get one row with null `line_no`."""
    event_columns = [
        column for column in payloads.columns if column != "product_payments"
    ]
    exploded = payloads.select(
        *event_columns, posexplode_outer("product_payments").alias("index", "item")
    )
    line_no = (col("index") + 1).alias("line_no")
    return exploded.select(*event_columns, line_no, *extract_line_fields(col("item")))


def payment_lines(events: DataFrame) -> DataFrame:
    """Return one typed row per product payment. `events` must already be deduplicated."""
    lines = explode_payment_lines(parse_payloads(filter_dated_transactions(events)))
    return lines.filter(col("line_no").isNotNull()).select(*LINE_COLUMNS)
