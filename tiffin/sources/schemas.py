"""Explicit schemas for the source tables; schema inference is never used."""

from tiffin.functions.money import AMOUNT_TYPE

FEED_SCHEMA = "object_id string, object_value string, update_ts timestamp_ntz"
OUTBOX_SCHEMA = (
    "id bigint, event_ts timestamp_ntz, event_type string, event_value string"
)
WATERMARK_LOG_SCHEMA = "id bigint, workflow_key string, workflow_settings string"

# Maps each order system collection to its change feed table.
FEED_TABLES = {
    "restaurants": "restaurant_docs",
    "users": "user_docs",
    "orders": "order_docs",
}
COLLECTIONS = tuple(FEED_TABLES)

# Columns of the bonus system tables that are extracted as full snapshots.
PULLED_COLUMNS = {
    "bonus_users": "id bigint, order_user_id string",
    "bonus_ranks": f"""id bigint, name string, bonus_percent {AMOUNT_TYPE},
        min_payment_threshold {AMOUNT_TYPE}""",
}

TABLE_SCHEMAS = {
    "restaurant_docs": FEED_SCHEMA,
    "user_docs": FEED_SCHEMA,
    "order_docs": FEED_SCHEMA,
    "bonus_outbox": OUTBOX_SCHEMA,
    **{
        name: f"{columns}, pulled_ts timestamp_ntz"
        for name, columns in PULLED_COLUMNS.items()
    },
    "restaurant_collection": """id string, name string,
        menu array<struct<id: string, name: string, price: double>>, update_ts timestamp_ntz""",
    "staging_marks": WATERMARK_LOG_SCHEMA,
    "core_marks": WATERMARK_LOG_SCHEMA,
}
