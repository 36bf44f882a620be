"""Parse logs of string-encoded watermarks, handling malformed entries and rewinds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, max_by, when

from tiffin.functions import times
from tiffin.storage.marks import Watermark

# Workflow keys under which each layer's loads log their watermarks.
WORKFLOWS = {
    "staging": ["restaurants", "users", "orders", "outbox"],
    "core": [
        "users",
        "restaurants",
        "products",
        "timestamps",
        "orders",
        "fct_product_sales",
    ],
}
# The feed that each document load reads.
FEED_BY_LOAD = {
    "users": "users",
    "restaurants": "restaurants",
    "products": "restaurants",
    "timestamps": "orders",
    "orders": "orders",
}


def parse_log_entries(log: DataFrame) -> DataFrame:
    """Parse each watermark into `time`, or `number` for the outbox; invalid values become null."""
    is_outbox = col("workflow_key") == "outbox"
    raw_value = col("workflow_settings")
    return log.select(
        "id",
        "workflow_key",
        when(~is_outbox, times.parse_plain(raw_value)).alias("time"),
        when(
            is_outbox & raw_value.rlike(r"\A\d+\z"), raw_value.try_cast("bigint")
        ).alias("number"),
    )


def get_current_watermarks(log: DataFrame, layer: str) -> DataFrame:
    """Return the watermark and valid entry count for each load in a layer, even if never logged.

    Timestamp watermarks use the maximum logged value. The outbox watermark uses the latest
    logged value, so an operator can rewind it to replay events.
    """
    workflows = WORKFLOWS[layer]
    one_row = log.sparkSession.range(1, numPartitions=1)
    expected_keys = one_row.select(explode(lit(workflows)).alias("workflow_key"))
    parsed_entries = parse_log_entries(log.filter(col("workflow_key").isin(workflows)))
    entries = parsed_entries.unionByName(expected_keys, allowMissingColumns=True)

    is_outbox = col("workflow_key") == "outbox"
    max_timestamp = coalesce(F.max("time"), times.literal(times.TIME_FLOOR))
    latest_offset = max_by("number", when(col("number").isNotNull(), col("id")))
    return entries.groupBy(lit(layer).alias("layer"), "workflow_key").agg(
        when(~is_outbox, max_timestamp).alias("mark_ts"),
        when(is_outbox, coalesce(latest_offset, lit(0))).alias("mark_id"),
        (count("time") + count("number")).alias("entries"),
    )


def collect_watermarks(log: DataFrame, layer: str) -> dict[str, Watermark]:
    """Collect a layer's watermarks (at most six) to the driver for use in scan filters."""
    return {
        row.workflow_key: row.mark_ts or row.mark_id
        for row in get_current_watermarks(log, layer).collect()
    }
