"""Load JSON Lines collection exports into staging."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tiffin.functions.json_values import DOCUMENT, with_parsed_document
from tiffin.functions.times import is_unknown_time
from tiffin.session import run_concurrently
from tiffin.staging.order_system import store_changes
from tiffin.storage.scratch import materialize
from tiffin.storage.warehouse import Staging


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read an export as change feed rows with a rejection `reason`, null for valid rows."""
    lines_df = spark.read.schema("object_value string").text(export_dir)
    parsed_df = with_parsed_document(lines_df, "object_value", ["$oid"]).select(
        DOCUMENT["_id"].object_id().alias("object_id"),
        "object_value",
        DOCUMENT["update_ts"].moment().alias("update_ts"),
        "readable",
    )
    rejection_reason = (
        when(~col("readable"), "unreadable")
        .when(col("object_id").isNull(), "no_id")
        .when(is_unknown_time("update_ts"), "no_change_time")
    )
    return parsed_df.withColumn("reason", rejection_reason).drop("readable")


def ingest_export(staging: Staging, collection: str, export_dir: str) -> DataFrame:
    """Stage an export's valid documents, quarantine invalid lines, and return the accepted lines.

    Ingestion is idempotent. The extract's watermark is not updated, because an export does not
    indicate what the change feed has delivered.
    """
    lines_df = materialize(read_export(staging.spark, export_dir))
    accepted_df = lines_df.filter(col("reason").isNull()).drop("reason")
    rejected_df = (
        lines_df.filter(col("reason").isNotNull())
        .groupBy(col("object_value").alias("line"), "reason")
        .agg(count("*").alias("copies"))
        .withColumn("export", lit(export_dir))
    )
    run_concurrently(
        staging.spark,
        partial(staging.rejected_lines[collection].merge, rejected_df),
        partial(store_changes, staging, collection, accepted_df),
    )
    return accepted_df


def get_staged_with_line_counts(
    staging: Staging, collection: str, accepted_df: DataFrame
) -> DataFrame:
    """Return the staged record and accepted line count for each document in an export."""
    counts_df = accepted_df.groupBy("object_id").agg(count("*").alias("line_count"))
    return staging.documents[collection].read().join(counts_df, "object_id")
