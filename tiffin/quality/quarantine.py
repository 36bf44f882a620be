"""Validate documents and payments, and quarantine invalid records with a rejection reason."""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from tiffin.functions import money
from tiffin.functions.json_values import with_column_evaluated_once
from tiffin.functions.times import is_unknown_time
from tiffin.operators.key_filters import split_by_keys
from tiffin.operators.keyed import first_per_key, join_lookup, matching
from tiffin.plans import documents, payments
from tiffin.session import run_concurrently
from tiffin.sources.schemas import FEED_SCHEMA
from tiffin.storage.scratch import materialize, scratch_scope
from tiffin.storage.warehouse import Layer, Warehouse

# Maximum allowed difference between a line's cost and quantity * price.
COST_TOLERANCE = Decimal("0.01")

_CHANGE_KEY_COLUMNS = ["collection", *documents.CHANGE_KEY]


class Quarantine(Layer):
    """Tables holding the latest validation results; each run overwrites the previous results."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, f"{warehouse.path}/quarantine")
        document_schema = f"collection string, {FEED_SCHEMA}"
        self.accepted_documents = self.table(
            "accepted_documents", document_schema, *_CHANGE_KEY_COLUMNS
        )
        self.rejected_documents = self.table(
            "rejected_documents",
            f"{document_schema}, reason string, copies bigint",
            *_CHANGE_KEY_COLUMNS,
            "object_value",
        )
        self.payment_findings = self.table(
            "payment_findings",
            "event_id bigint, line_no int, reason string, event_value string",
            "event_id",
            "line_no",
        )


def classify_documents(feeds: DataFrame) -> DataFrame:
    """Deduplicate feed rows, adding a `copies` count and a rejection `reason` (null if valid)."""
    row_error = (
        when(is_unknown_time("update_ts"), "no_change_time")
        .when(col("object_value").isNull(), "no_value")
        .when(~col("readable"), "unreadable")
    )
    validated = documents.parse_feed(feeds).withColumn("reason", row_error)
    grouped = validated.groupBy(*_CHANGE_KEY_COLUMNS, "object_value", "reason")
    distinct_rows = materialize(grouped.agg(count("*").alias("copies")))

    # Ties are rare, so detect them on the key columns before comparing payloads.
    valid_rows = distinct_rows.filter(col("reason").isNull())
    tied_keys = materialize(
        valid_rows.groupBy(*_CHANGE_KEY_COLUMNS).count().filter(col("count") > 1)
    )
    winners = first_per_key(
        matching(valid_rows, tied_keys, _CHANGE_KEY_COLUMNS),
        _CHANGE_KEY_COLUMNS,
        [desc("object_value")],
    )
    winners = materialize(
        winners.select(*_CHANGE_KEY_COLUMNS, col("object_value").alias("winner"))
    )
    tie_candidates, untied_rows = split_by_keys(
        distinct_rows, winners, _CHANGE_KEY_COLUMNS
    )
    reason = coalesce("reason", when(col("object_value") < col("winner"), "lost_tie"))
    resolved = join_lookup(
        tie_candidates, winners, _CHANGE_KEY_COLUMNS, "left"
    ).withColumn("reason", reason)
    return untied_rows.union(resolved.drop("winner"))


@scratch_scope()
def validate_documents(quarantine: Quarantine, feeds: DataFrame) -> None:
    """Write accepted and rejected rows to separate tables; `feeds` needs a `collection` column."""
    classified = classify_documents(feeds)
    run_concurrently(
        quarantine.spark,
        partial(
            quarantine.accepted_documents.replace,
            classified.filter(col("reason").isNull()),
        ),
        partial(
            quarantine.rejected_documents.replace,
            classified.filter(col("reason").isNotNull()),
        ),
    )


def payment_findings(events: DataFrame) -> DataFrame:
    """Return invalid transactions (as line 0) and invalid lines of the remaining transactions."""
    lines = payments.explode_payment_lines(
        payments.parse_payloads(events.filter(payments.is_transaction()))
    )
    event_error = (
        when(is_unknown_time("event_ts"), "no_time")
        .when(~col("readable"), "unreadable")
        .when(col("line_no").isNull(), "no_lines")
        .when(col("order_id").isNull(), "no_order_id")
    )
    cost = col("product_cost")
    quantity = col("quantity")
    price = col("price")
    line_error = (
        when(col("product_id").isNull(), "no_product_id")
        .when(greatest(*map(isnull, payments.LINE_AMOUNTS)), "bad_amount")
        .when(least(*payments.LINE_AMOUNTS) < 0, "negative_amount")
        .when(
            ~money.is_cost_within_tolerance(cost, quantity, price, COST_TOLERANCE),
            "cost_mismatch",
        )
    )
    is_first_row = coalesce("line_no", lit(1)) == 1
    candidate_lines = lines.filter(event_error.isNull() | is_first_row)
    classified = with_column_evaluated_once(
        candidate_lines, "reason", coalesce(event_error, line_error)
    )
    line_no = when(event_error.isNull(), col("line_no")).otherwise(0).alias("line_no")
    return classified.dropna(subset=["reason"]).select(
        "event_id", line_no, "reason", "event_value"
    )


def validate_payments(quarantine: Quarantine, events: DataFrame) -> int:
    """Write payment validation errors with their event payloads and return the error count."""
    return quarantine.payment_findings.replace(payment_findings(events))
